"""Test dropping, counting and quarantining rows that violate named data quality rules."""

import pytest
from pyspark.sql.functions import col

from starworks.operators.expectations import expect_all_or_drop, compute_rule_metrics
from starworks.quality.quarantine import validate_and_quarantine
from starworks.sources.tables import Table
from tests.helpers import multiset, make_df, collect_rows


@pytest.fixture
def rules(spark):
    return {"has id": "id IS NOT NULL", "is priced": col("price") > 0}


@pytest.fixture
def rows(spark):
    return make_df(
        spark, "id int, price int", [(1, 5), (None, 5), (3, 0), (3, 0), (None, None)]
    )


def test_null_rule_result_counts_as_violation(rows, rules):
    valid_df, violations = expect_all_or_drop(rows, rules)
    assert collect_rows(valid_df) == multiset((1, 5))
    assert violations.get == {"has id": 2, "is priced": 3}


def test_metrics_count_each_row_per_rule_and_once_overall(rows, rules):
    assert collect_rows(compute_rule_metrics(rows, rules)) == multiset(
        ("has id", 3, 2, 0.4), ("is priced", 2, 3, 0.6), ("all", 1, 4, 0.8)
    )


def test_every_row_is_either_accepted_or_quarantined(spark, tmp_path, rows, rules):
    accepted_table, quarantine_table = (
        Table(spark, str(tmp_path / name)) for name in ("accepted", "held")
    )
    assert validate_and_quarantine(rows, rules, accepted_table, quarantine_table) == {
        "has id": 2,
        "is priced": 3,
    }
    assert collect_rows(accepted_table.read()) == multiset((1, 5))
    assert collect_rows(quarantine_table.read()) == multiset(
        (None, 5, "has id"),
        (3, 0, "is priced"),
        (3, 0, "is priced"),
        (None, None, "has id,is priced"),
    )
