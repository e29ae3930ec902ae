"""Tests for dimension lookup joins, as-of joins and range pruning."""

import random
from datetime import date, timedelta
from itertools import zip_longest

from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from starworks.operators.joins import as_of_join, lookup_join, prune_to_batch_ranges
from tests.helpers import multiset, make_df, get_physical_plan, collect_rows


def test_lookup_keeps_unmatched_rows_and_never_matches_null(spark):
    df = make_df(spark, "id int", zip([1, 1, 2, None]))
    dimension = make_df(spark, "id int, name string", [(1, "one"), (None, "nobody")])
    assert collect_rows(lookup_join(df, dimension, ["id"])) == multiset(
        (1, "one"), (1, "one"), (2, None), (None, None)
    )


def test_skew_join_applies_between_aggregations_on_join_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "24",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    sales = spark.range(0, 60_000, 1, 8).select(
        key.alias("key"), xxhash64("id").alias("sale")
    )
    dimension = (
        spark.range(5000).groupBy((col("id") % 1000).alias("key")).agg(F.max("id"))
    )
    totals = (
        lookup_join(sales, dimension, ["key"])
        .groupBy("key")
        .agg(F.max("sale"), F.max("max(id)"))
    )
    totals.collect()
    assert "skew=true" in get_physical_plan(totals)


def test_as_of_join_matches_brute_force_lookup(spark):
    rng = random.Random(5)
    days = [date(2022, 1, 1) + timedelta(days=n) for n in range(900)]
    periods = []
    for key, num_changes in enumerate([1, 3, 8, 200]):
        starts = sorted(
            rng.choices(days, k=num_changes)
            + ([date.min, date.max] if key == 1 else [])
        )
        periods += [(key, *interval) for interval in zip_longest(starts, starts[1:])]
    periods = [(*period, period_id) for period_id, period in enumerate(periods)]
    rows = [
        (key, day) for key in [None, 0, 1, 2, 3, 9] for day in [None, date.max, *days]
    ]

    def find_period_id(key, day):
        for period_key, start, end, period_id in periods:
            if (
                period_key == key
                and day
                and start <= day
                and (end is None or day < end)
            ):
                return period_id
        return None

    result = as_of_join(
        make_df(spark, "key int, day date", rows),
        make_df(spark, "key int, from_day date, until_day date, number int", periods),
        "key",
        "day",
    )
    assert collect_rows(result) == multiset(
        *((*row, find_period_id(*row)) for row in rows)
    )


def test_range_pruning_is_inclusive_and_returns_no_rows_for_empty_batch(spark):
    target = spark.range(10)
    assert collect_rows(
        prune_to_batch_ranges(target, spark.range(3, 6, 2), "id")
    ) == multiset((3,), (4,), (5,))
    assert prune_to_batch_ranges(target, spark.range(0), "id").isEmpty()


def test_late_arriving_outliers_do_not_widen_batch_range(spark):
    batch = make_df(spark, "id long", zip([7, 40_000, None, *range(99_000, 99_100)]))
    assert collect_rows(
        prune_to_batch_ranges(spark.range(100_000), batch, "id")
    ) == collect_rows(batch.dropna())
    sparse_ids = spark.range(-(2**62), 2**62, 2**55)
    assert prune_to_batch_ranges(sparse_ids, sparse_ids, "id").count() == 256
