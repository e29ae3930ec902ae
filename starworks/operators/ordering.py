"""Distributed row numbering, ranking and running totals.

A window that is unpartitioned, or partitioned by something as coarse as the year, sorts its rows in
one task. These operators range-partition the rows instead, total each partition, and offset each
local result by the totals of the preceding partitions. Only one number per partition is collected.
"""

from collections.abc import Sequence
from decimal import localcontext
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    get,
    lag,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    split,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from starworks.operators.joins import lookup_join
from starworks.sources.scratch import checkpoint_dataframe

SortOrder = Sequence[Column | str]

# monotonically_increasing_id() stores the row's position within its partition in the lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


def _range_partition(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort into numbered range partitions, checkpointed because their bounds are sampled.

    Ties are broken by source partition ID, so that a very large tie spreads over several
    partitions. Unlike a random number, that ID is stable across task retries.
    """
    ordered = df.withColumn("_origin", spark_partition_id()).orderBy(
        *order_by, "_origin"
    )
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK) + 1
    indexed = ordered.withColumns(
        {"_range": spark_partition_id(), "_position": position}
    )
    return checkpoint_dataframe(indexed.drop("_origin"))


def _partition_offset(partitioned: DataFrame, value: Column) -> Column:
    """Return, for each row, the sum of ``value`` over all preceding partitions."""
    partition_totals = partitioned.groupBy("_range").agg(F.sum(value).alias("total"))
    totals = dict(partition_totals.collect())
    # Python's default decimal precision is only 28 digits.
    with localcontext(prec=80):
        preceding_totals = (
            totals.get(partition_id) or 0
            for partition_id in range(max(totals, default=0))
        )
        offsets = ",".join(map(str, accumulate(preceding_totals, initial=0)))
    # Pass the offsets as one string, because a literal per offset is slow for thousands of partitions.
    array_type = ArrayType(partition_totals.schema["total"].dataType)
    return get(split(lit(offsets), ",").cast(array_type), col("_range"))


def number_rows(
    df: DataFrame, order_by: SortOrder, output_column: str, after: int = 0
) -> DataFrame:
    """Add ``output_column`` with consecutive row numbers starting at ``after + 1``."""
    partitioned = _range_partition(df, order_by)
    row_number = _partition_offset(partitioned, lit(1)) + col("_position") + after
    return partitioned.withColumn(output_column, row_number).drop("_range", "_position")


def running_total(
    df: DataFrame, order_by: SortOrder, value_column: str, output_column: str
) -> DataFrame:
    """Add ``output_column`` with the sum of ``value_column`` up to and including each row."""
    partitioned = _range_partition(df, order_by)
    window = Window.partitionBy("_range").orderBy("_position")
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = _partition_offset(partitioned, col(value_column)) + coalesce(
        F.sum(value_column).over(window), lit(0)
    )
    return partitioned.withColumn(output_column, total).drop("_range", "_position")


def rank_within(
    df: DataFrame, group_by: Sequence[str], value_column: str, tie_break: SortOrder
) -> DataFrame:
    """Add ``dense_rank``, ``rank`` and ``row_number`` by descending ``value_column`` per group.

    Null values sort last, and a null group key forms its own group. Rows are first ranked locally
    within each partition. One summary row per partition and group then supplies the offsets, and
    accounts for ties that continue from the previous partition.
    """
    partitioned = _range_partition(df, [*group_by, desc(value_column), *tie_break])
    window = Window.partitionBy("_range", "_group")
    local_ranks = partitioned.withColumn("_group", struct(*group_by)).withColumns(
        {
            "row_number": F.row_number().over(
                window.orderBy(desc(value_column), "_position")
            ),
            "rank": F.rank().over(window.orderBy(desc(value_column))),
            "dense_rank": dense_rank().over(window.orderBy(desc(value_column))),
        }
    )
    ranked = local_ranks.join(
        _rank_offsets(local_ranks, value_column), ["_range", "_group"]
    )
    boundary_tie_rank = when(col("rank") == 1, col("_tie_rank"))
    return ranked.select(
        *df.columns,
        (col("_values_before") + col("dense_rank")).alias("dense_rank"),
        coalesce(boundary_tie_rank, col("_rows_before") + col("rank")).alias("rank"),
        (col("_rows_before") + col("row_number")).alias("row_number"),
    )


def _rank_offsets(local_ranks: DataFrame, value_column: str) -> DataFrame:
    """Return row and dense rank offsets per partition and group, plus any continuing tie's rank."""
    summaries = local_ranks.groupBy("_range", "_group").agg(
        count("*").alias("rows"),
        F.max("dense_rank").alias("values"),
        F.max("rank").alias("last_rank"),
        struct(min_by(value_column, "_position")).alias("first"),
        struct(max_by(value_column, "_position")).alias("last"),
    )
    window = Window.partitionBy("_group").orderBy("_range")
    row_count = col("rows")
    distinct_count = col("values")
    continues_tie = col("goes_on")
    summaries = summaries.withColumns(
        {
            "goes_on": lag("last").over(window).eqNullSafe(col("first")),
            "_rows_before": F.sum(row_count).over(window) - row_count,
        }
    )
    new_last_rank = when(
        ~continues_tie | (distinct_count > 1), col("_rows_before") + col("last_rank")
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return summaries.select(
        "_range",
        "_group",
        "_rows_before",
        (
            F.sum(distinct_count - continues_tie.cast("int")).over(window)
            - distinct_count
        ).alias("_values_before"),
        when(continues_tie, F.max(new_last_rank).over(preceding_window)).alias(
            "_tie_rank"
        ),
    )


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: SortOrder,
    n: int,
    output_column: str,
) -> DataFrame:
    """Return the rows ranked up to ``n`` in their group; ties share a rank.

    For ``n`` up to 1000, Spark applies the group limit within each task before the shuffle.
    """
    rank = F.rank().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(output_column, rank).filter(col(output_column) <= n)


def preview(df: DataFrame, order_by: SortOrder, limit: int = 10) -> DataFrame:
    """Return the first rows in a given order, so that the preview is deterministic."""
    return df.orderBy(*order_by).limit(limit)


def lower_median(df: DataFrame, key: str, value_column: str) -> DataFrame:
    """Return each non-null key's exact lower ``median`` of ``value_column`` and its ``row_count``.

    One global cumulative count is computed over the distinct (key, value) pairs. A key's median is
    the value whose rows cover the midpoint of that key's range of the cumulative count.
    """
    counts = df.groupBy(key, value_column).agg(count("*").alias("_rows"))
    cumulative_counts = running_total(counts, [key, value_column], "_rows", "_through")
    midpoints = cumulative_counts.groupBy(key).agg(
        F.sum("_rows").alias("row_count"),
        (F.max("_through") - shiftright(F.sum("_rows"), 1)).alias("_middle"),
    )
    contains_midpoint = col("_middle").between(
        col("_through") - col("_rows") + 1, col("_through")
    )
    medians = lookup_join(
        cumulative_counts, midpoints, [key], "inner", contains_midpoint
    )
    return medians.select(key, col(value_column).alias("median"), "row_count")
