"""Tests for SCD Type 2 operators, checked against plain Python reference implementations."""

import random
from datetime import date, datetime, timedelta
from itertools import groupby, zip_longest

import pytest
from pyspark.sql.functions import spark_partition_id

from starworks.operators.history import (
    get_current_versions,
    diff_tables,
    record_status,
    versions,
    versions_from_snapshots,
    with_preceding_max,
)
from tests.helpers import multiset, make_df, collect_rows

CHANGE_SCHEMA = "key int, at timestamp_ntz, value double"


def hour(number):
    return datetime(2024, 1, 1) + timedelta(hours=number)


def moment(number):
    """Map an index to a timestamp, with four timestamps per second and twenty per day."""
    return hour(number // 20 * 24) + timedelta(seconds=number % 20 / 4)


@pytest.mark.parametrize("clock", [hour, moment])
@pytest.mark.parametrize("hours", [30, 200, 5000], ids=["same day", "mixed", "sparse"])
def test_versions_collapse_consecutive_equal_values(spark, hours, clock):
    rng = random.Random(hours)
    changes, expected = [], []
    for key in range(15):
        offsets = sorted(rng.sample(range(hours), 2 * key + 1))
        key_changes = [
            (key, clock(offset), rng.choice([None, 1.0, 1.0, 1.0, 2.0]))
            for offset in offsets
        ]
        starts = [
            next(run) for _, run in groupby(key_changes, key=lambda change: change[2])
        ]
        ends = [start[1] for start in starts[1:]]
        changes += key_changes
        expected += [(*start, end) for start, end in zip_longest(starts, ends)]
    rng.shuffle(changes)
    history = versions(make_df(spark, CHANGE_SCHEMA, changes), ["key"], "at", ["value"])
    assert collect_rows(history, "key", "start_at", "value", "end_at") == multiset(
        *expected
    )


def test_changes_for_single_key_and_day_are_balanced_across_partitions(spark):
    timestamp_expr = (
        "timestampadd(MILLISECOND, id * 10, TIMESTAMP_NTZ '2024-01-01') AS at"
    )
    changes = spark.range(30_000).selectExpr(
        "1 AS key", timestamp_expr, "id % 2 AS value"
    )
    partition_counts = (
        versions(changes, ["key"], "at", ["value"])
        .groupBy(spark_partition_id())
        .count()
    )
    assert [8000 < row["count"] < 12_000 for row in partition_counts.collect()] == [
        True
    ] * 3


def test_consecutive_nans_share_a_version_and_latest_version_is_active(spark):
    changes = [
        (1, hour(0), float("nan")),
        (1, hour(50), float("nan")),
        (1, hour(99), 3.0),
    ]
    history = versions(make_df(spark, CHANGE_SCHEMA, changes), ["key"], "at", ["value"])
    assert collect_rows(history, "start_at", record_status()) == multiset(
        (hour(0), "EXPIRED"), (hour(99), "ACTIVE")
    )
    assert collect_rows(get_current_versions(history), "value") == multiset((3.0,))


def test_key_missing_from_snapshot_is_removed_and_reappears_as_new_version(spark):
    days = [date(2024, month, 1) for month in range(1, 7)]
    snapshot_rows = [
        (1, days[0], "a"),
        (1, days[1], "a"),
        (1, days[3], "a"),
        (1, days[4], None),
    ]
    history = versions_from_snapshots(
        make_df(
            spark,
            "key int, day date, value string",
            [*snapshot_rows, (1, days[5], None)],
        ),
        make_df(spark, "day date", zip(days)),
        ["key"],
        "day",
        ["value"],
    )
    assert collect_rows(history) == multiset(
        (1, "a", days[0], days[2], "removed"),
        (1, "a", days[3], days[4], "changed"),
        (1, None, days[4], None, None),
    )


@pytest.mark.parametrize("clock", [hour, moment])
def test_preceding_max_excludes_rows_with_same_timestamp(spark, clock):
    rng = random.Random(4)
    rows = [
        (rng.randrange(3), clock(rng.randrange(90)), rng.random()) for _ in range(150)
    ]

    def get_preceding_max(key, time, _):
        return max(
            (value for k, t, value in rows if k == key and t < time), default=None
        )

    result = with_preceding_max(
        make_df(spark, CHANGE_SCHEMA, rows), "key", "at", "value", "earlier"
    )
    assert collect_rows(result) == multiset(
        *((*row, get_preceding_max(*row)) for row in rows)
    )


def test_diff_tables_distinguishes_null_values_from_missing_rows(spark):
    schema = "key int, a string, b int"
    old_df = make_df(
        spark, schema, [(1, None, None), (2, "x", 1), (3, None, 1), (5, None, None)]
    )
    new_df = make_df(
        spark, schema, [(2, "x", 2), (3, "", None), (4, None, None), (5, None, None)]
    )
    result = diff_tables(old_df, new_df, ["key"], ["a", "b"])
    assert collect_rows(result, "key", "change", "changed_columns") == multiset(
        (1, "delete", None),
        (2, "update", "b"),
        (3, "update", "a,b"),
        (4, "insert", None),
    )
