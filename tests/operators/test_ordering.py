"""Tests for row numbering and ranking across range partitions, checked against plain sorting."""

import random
from collections import defaultdict
from decimal import Decimal
from itertools import accumulate
from statistics import median_low

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    count,
    dense_rank,
    desc,
    lit,
    rank,
    row_number,
    spark_partition_id,
)

from starworks.operators.dedupe import get_latest_records
from starworks.operators.ordering import (
    lower_median,
    number_rows,
    preview,
    rank_within,
    running_total,
    top_n_per_group,
)
from tests.helpers import multiset, make_df, collect_rows


def test_row_numbers_are_consecutive_ordered_and_start_after_offset(spark):
    ids = random.Random(1).sample(range(-(10**15), 10**15), 500)
    numbered = number_rows(
        make_df(spark, "id long", zip(ids)), ["id"], "key", after=2**40
    )
    assert dict(numbered.collect()) == {
        id: 2**40 + n for n, id in enumerate(sorted(ids), 1)
    }


def test_number_rows_spreads_tied_rows_across_partitions(spark):
    numbered = number_rows(
        spark.range(0, 900, 1, 6).select(lit(7).alias("x")), ["x"], "n"
    )
    assert sorted(row.n for row in numbered.collect()) == list(range(1, 901))
    assert max(collect_rows(numbered, spark_partition_id()).values()) <= 450


def test_dense_rank_rank_and_row_number_differ_only_on_ties(spark):
    orders = make_df(
        spark, "id int, year int, amount int", [(2, 1, 10), (1, 1, 10), (3, 1, 5)]
    )
    ranked = rank_within(orders, ["year"], "amount", ["id"])
    assert collect_rows(ranked, "id", "dense_rank", "rank", "row_number") == multiset(
        (1, 1, 1, 1), (2, 1, 1, 2), (3, 2, 3, 3)
    )


@pytest.mark.parametrize("ranges", [3, 40])
def test_ranks_match_window_functions_with_nulls_duplicates_and_many_ties(
    spark, configure, ranges
):
    configure({"spark.sql.shuffle.partitions": ranges})
    rng = random.Random(2)
    years = [None, 2023, 2024, 2024, 2024]
    amounts = [None, -1, 3, 8, *[5] * 12]
    rows = [(n, rng.choice(years), rng.choice(amounts)) for n in range(400)]
    orders = make_df(spark, "id int, year int, amount int", rows + rows[:20])
    window = Window.partitionBy("year").orderBy(desc("amount"))
    expected = orders.select(
        "*",
        dense_rank().over(window),
        rank().over(window),
        row_number().over(window.orderBy(desc("amount"), "id")),
    )
    assert collect_rows(
        rank_within(orders, ["year"], "amount", ["id"])
    ) == collect_rows(expected)


def test_running_total_is_exact_and_skips_nulls(spark):
    amounts = [None, *(Decimal(f"{n * 10**20}.01") for n in range(60)), None]
    df = make_df(spark, "id int, amount decimal(38,2)", enumerate(amounts))
    totals = running_total(df, ["id"], "amount", "total")
    expected = accumulate(amount or 0 for amount in amounts)
    assert collect_rows(totals, "id", "total") == multiset(*enumerate(expected))


def test_lower_median_handles_key_spanning_range_partitions(spark):
    rng = random.Random(3)
    rows = [(rng.choice([1, 2, 2, 2, 2, 3]), rng.randrange(90)) for _ in range(300)]
    rows += [(4, 7), (5, 1), (5, 9)]
    values_by_key = defaultdict(list)
    for key, value in rows:
        values_by_key[key].append(value)
    medians = lower_median(make_df(spark, "key int, value long", rows), "key", "value")
    assert collect_rows(medians) == multiset(
        *((key, median_low(v), len(v)) for key, v in values_by_key.items())
    )


def test_top_n_per_group_keeps_ties(spark):
    sales = [("a", 9), ("a", 5), ("a", 5), ("a", 1), (None, 2)]
    df = make_df(spark, "shop string, sales int", sales)
    assert collect_rows(
        top_n_per_group(df, ["shop"], [desc("sales")], 2, "place")
    ) == multiset(("a", 9, 1), ("a", 5, 2), ("a", 5, 2), (None, 2, 1))


def test_preview_is_independent_of_partitioning(spark):
    assert collect_rows(preview(spark.range(50).repartition(7), ["id"], 2)) == multiset(
        (0,), (1,)
    )


def test_get_latest_records_keeps_whole_row_and_treats_null_times_as_oldest(spark):
    df = make_df(
        spark,
        "key int, time int, record int, value string",
        [
            (1, 5, 1, "old"),
            (1, 5, 2, None),
            (1, None, 9, "untimed"),
            (2, None, 3, "only"),
        ],
    )
    latest = get_latest_records(df, ["key"], ["time", "record"], rows_seen=count("*"))
    assert collect_rows(latest) == multiset((1, 5, 2, None, 3), (2, None, 3, "only", 1))
    assert collect_rows(
        get_latest_records(df.filter("record > 1"), ["key"], ["time"]), "record"
    ) == multiset((2,), (3,))
