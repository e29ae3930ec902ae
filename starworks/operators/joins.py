"""Skew-aware joins from a large table to a table with one match per join key.

Dimensions are never given a broadcast hint: Spark broadcasts one only if it is below the session's
broadcast threshold, and otherwise shuffles it and splits the skewed partitions.
"""

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    datediff,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    unix_date,
    when,
)

from starworks.sources.scratch import materialize_to_parquet

_BLOCK_DAYS = 128
_DENSE_PERIODS_THRESHOLD = 8
_OTHER_BLOCKS = -(2**31)
_RANGE_CELLS = 1024
_MAX_RANGES = 16
_ROWS_PER_TASK = 1_000_000
_SHARES_PER_TASK = 50
_SAMPLES_PER_SHARE = 20
_SMALL_KEY_COUNT = 1_000_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def repartition_by_keys(rows: DataFrame, *keys: str, at_least: int = 1) -> DataFrame:
    """Repartition by ``keys`` into the session's shuffle partition count, or ``at_least`` if larger.

    Use before a step that needs far more memory than its input size. The count is explicit, because
    Spark would otherwise coalesce the partitions by compressed size just before they grow.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(num_partitions, at_least), *keys)


def estimate_partition_count(rows: DataFrame) -> int:
    """Count the rows. Return 1 if they fit a task, else one per million, at least one per core."""
    num_partitions = math.ceil(rows.count() / _ROWS_PER_TASK)
    return (
        max(num_partitions, rows.sparkSession.sparkContext.defaultParallelism)
        if num_partitions > 1
        else 1
    )


def lookup_join(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join ``rows`` to ``dimension`` so that a hot key of ``rows`` is spread over many tasks.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle and no later step reuses its partitioning. Deduplicating the dimension by the join key
    just before would prevent that, as would grouping by it afterwards. Joining on a copy of the key
    that is opaque to the optimizer gives the join its own shuffles.
    """
    right_keys = [f"_their_{key}" for key in keys]
    left_keys = ["_our_key", *keys[1:]]
    rows = rows.withColumn(keys[0], _optimizer_barrier(keys[0])).withColumnRenamed(
        keys[0], left_keys[0]
    )
    dimension = dimension.withColumnsRenamed(dict(zip(keys, right_keys, strict=True)))
    dimension = dimension.withColumn(right_keys[0], _optimizer_barrier(right_keys[0]))
    predicates = [
        col(left) == col(right)
        for left, right in zip(left_keys, right_keys, strict=True)
    ]
    predicates += [] if condition is None else [condition]
    joined = rows.join(dimension, predicates, how).drop(*right_keys)
    return joined.withColumn(
        left_keys[0], _optimizer_barrier(left_keys[0])
    ).withColumnRenamed(left_keys[0], keys[0])


def hash_lookup_join(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Run :func:`lookup_join` as a shuffle hash join, for a few columns of a growing dimension.

    The rows are streamed against a hash table, so they are neither sorted nor spilled, and adjacent
    rows stay together and compress well. The dimension is never broadcast. Each of its shuffle
    partitions must fit in a task's memory.
    """
    return lookup_join(rows, dimension.hint("shuffle_hash"), keys, how, condition)


def balanced_lookup_join(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    source: DataFrame,
    salt_by: Sequence[str],
) -> DataFrame:
    """Run a salted :func:`hash_lookup_join`, for rows that tasks then buffer, as in a sorted write.

    AQE detects skew by compressed size, and leaves many millions of a hot key's rows in one task.
    Here the partition count scales with the row count, and hot or null keys are salted with a hash
    of the ``salt_by`` columns. ``source`` has roughly the same keys as ``rows`` and should be cheap
    to read. It is sampled to find the hot keys, which affects only partitioning, not the result.
    """
    num_partitions = estimate_partition_count(source)
    if (
        num_partitions == 1
        or len({df.schema[key].dataType for df in (rows, dimension, source)}) > 1
    ):
        return hash_lookup_join(rows, dimension, [key])
    num_partitions = max(num_partitions, estimate_partition_count(dimension))
    hot_keys = broadcast(_find_hot_keys(source, key))
    num_salts = coalesce("_shares", lit(1))
    row_hash = F.hash(*salt_by)
    row_salt = when(isnull(key), row_hash).otherwise(pmod(row_hash, num_salts))
    all_salts = explode(sequence(lit(0), num_salts - 1))

    def repartition_with_salt(df: DataFrame, salt: Column) -> DataFrame:
        salted = df.join(hot_keys, key, "left").select(
            *df.columns, salt.alias("_share")
        )
        return salted.repartition(num_partitions, key, "_share")

    # Rename after the shuffle, or Spark would use the session's partition count for both sides.
    right_names = {key: "_their_key", "_share": "_their_share"}
    replicated = (
        repartition_with_salt(dimension, all_salts)
        .withColumnsRenamed(right_names)
        .hint("shuffle_hash")
    )
    predicates = [col(left) == col(right) for left, right in right_names.items()]
    return (
        repartition_with_salt(rows, row_salt)
        .join(replicated, predicates, "left")
        .drop("_share", *right_names.values())
    )


def _find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the keys that need several salt buckets (``_shares``), at most a few dozen per task."""
    sample_rate = min(1.0, _SAMPLES_PER_SHARE * _SHARES_PER_TASK / _ROWS_PER_TASK)
    num_salts = ceil(count("*") / _SAMPLES_PER_SHARE).cast("int").alias("_shares")
    sampled = rows.select(key).sample(fraction=sample_rate, seed=0)
    return materialize_to_parquet(
        sampled.groupBy(key).agg(num_salts).filter("_shares > 1")
    )


def _optimizer_barrier(column: str) -> Column:
    return explode(array(column))


def with_membership(
    rows: DataFrame, members: DataFrame, key: str, name: str, source: DataFrame
) -> DataFrame:
    """Add a flag ``name`` for whether a row's key is in the distinct ``members``; false for null.

    ``source`` must contain every key of ``rows`` and should be cheap to read. If it has fewer
    non-member keys than there are members, the rows are joined to the non-members instead. Up to a
    million keys are broadcast, which avoids shuffling the rows however many members there are.
    """
    members = members.select(key)
    non_members = materialize_to_parquet(
        source.select(key).distinct().join(members, key, "left_anti")
    )
    non_member_count = non_members.count()
    member_count = members.count()
    use_non_members = non_member_count < member_count
    lookup_keys = (non_members if use_non_members else members).withColumn(
        name, lit(True)
    )
    if min(non_member_count, member_count) <= _SMALL_KEY_COUNT:
        lookup_keys = broadcast(lookup_keys)
    is_member = isnull(name) & isnotnull(key) if use_non_members else isnotnull(name)
    return lookup_join(rows, lookup_keys, [key]).withColumn(name, is_member)


def as_of_join(
    rows: DataFrame, periods: DataFrame, key: str, date_column: str
) -> DataFrame:
    """Left join each row to the validity period of its key that covers ``date_column``.

    A period runs from ``from_day`` (inclusive) to ``until_day`` (exclusive, null if open-ended).
    Periods of a key must not overlap. They share one default bucket per key, except in dense blocks
    of days where many periods start: each such block gets its own bucket. A row is thus shuffled
    once and never compared with a long history, and no period is in more than three buckets.
    """
    attributes = [
        name for name in periods.columns if name not in (key, "from_day", "until_day")
    ]
    first_day = col("from_day")
    last_day = date_sub("until_day", 1)
    duration = datediff("until_day", "from_day")
    in_period = (col(date_column) >= first_day) & (
        isnull("until_day") | (col(date_column) < col("until_day"))
    )

    periods = periods.filter(duration.isNull() | (duration > 0))
    periods = periods.select(
        key, "from_day", "until_day", struct(*attributes).alias("_found")
    )
    start_counts = periods.groupBy(key, _block(first_day).alias("_block")).count()
    dense_blocks = start_counts.filter(col("count") > _DENSE_PERIODS_THRESHOLD).groupBy(
        key
    )
    dense_blocks = materialize_to_parquet(
        dense_blocks.agg(collect_list("_block").alias("_crowded"))
    )

    def get_bucket(date: Column) -> Column:
        is_dense = array_contains("_crowded", _block(date))
        return when(is_dense, _block(date)).otherwise(_OTHER_BLOCKS)

    # Only a period's first and last blocks can be dense, since no other period starts in between.
    middle_bucket = when(duration <= _BLOCK_DAYS, get_bucket(first_day)).otherwise(
        _OTHER_BLOCKS
    )
    buckets = array_distinct(
        array(get_bucket(first_day), middle_bucket, get_bucket(last_day))
    )
    periods = (
        lookup_join(periods, dense_blocks, [key])
        .withColumn("_list", explode(buckets))
        .drop("_crowded")
    )
    rows = (
        lookup_join(rows, dense_blocks, [key])
        .withColumn("_list", get_bucket(col(date_column)))
        .drop("_crowded")
    )
    rows = hash_lookup_join(rows, periods, [key, "_list"], condition=in_period)
    rows = rows.withColumns({name: col("_found")[name] for name in attributes})
    return rows.drop("_found", "_list", "from_day", "until_day")


def _block(day: Column) -> Column:
    return floor(unix_date(day) / _BLOCK_DAYS)


def prune_to_batch_ranges(
    stored: DataFrame, batch: DataFrame, column: str
) -> DataFrame:
    """Filter stored rows to a few ranges covering the batch's values, so the scan can skip files.

    Integer ranges are split at their widest gaps, so that a few late-arriving rows do not widen a
    nightly batch's range to years.
    """
    value = col(column)
    bounds = F.min(value).alias("low"), F.max(value).alias("high")
    low, high = batch.agg(*bounds).first()
    if not isinstance(low, int) or high - low < _RANGE_CELLS:
        return stored.filter(value.between(low, high))

    bin_width = (high - low) / _RANGE_CELLS
    bins = batch.filter(value.isNotNull()).groupBy(
        floor((value.cast("double") - low) / bin_width)
    )
    bin_bounds = sorted(bins.agg(*bounds).select("low", "high").collect())
    gaps = {
        i: bin_bounds[i].low - bin_bounds[i - 1].high for i in range(1, len(bin_bounds))
    }
    split_points = sorted((i for i in gaps if gaps[i] > bin_width), key=gaps.get)[
        1 - _MAX_RANGES :
    ]
    segments = pairwise([0, *sorted(split_points), len(bin_bounds)])
    predicates = (
        value.between(bin_bounds[start].low, bin_bounds[end - 1].high)
        for start, end in segments
    )
    return stored.filter(reduce(or_, predicates))
