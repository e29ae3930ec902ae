"""Check queries with no SQL equivalent against exact values or a Python reference."""

import json
import math
import re
import unicodedata
from collections import Counter
from decimal import Decimal

from starworks.plain_sql import with_star_ctes
from starworks.quality.queries import approx_hot_keys
from starworks.replays.bronze import bronze_rescue_drift
from starworks.replays.facts import star_sample
from starworks.reports.queries import (
    approx_distinct_buyers,
    products_brand_upper,
)
from tests.helpers import run_sql
from tests.queries.cases import parametrize_queries

# Numeric columns of the saved order schema: (minimum, exclusive maximum, fractional-part regex).
NUMBER_COLUMNS = {
    **dict.fromkeys(["order_id", "customer_id", "product_id"], (-(2**63), 2**63, "")),
    "quantity": (-(2**31), 2**31, ""),
    **dict.fromkeys(
        ["unit_price", "total_amount"],
        (Decimal("-9999999999.99"), 10**10, r"(\.[0-9]{1,2})?"),
    ),
}


def run_reference_sql(data_dir, statement):
    rows = run_sql(data_dir, with_star_ctes(statement)).to_pylist()
    return [tuple(row.values()) for row in rows]


def cast_or_none(column, value):
    if column not in NUMBER_COLUMNS:
        return value if column in ("record_id", "landed_at", "order_date") else None
    lower_bound, upper_bound, fraction_pattern = NUMBER_COLUMNS[column]
    if value is None or not re.fullmatch(f"-?[0-9]+{fraction_pattern}", str(value)):
        return None
    return Decimal(value) if lower_bound <= Decimal(value) < upper_bound else None


@parametrize_queries([bronze_rescue_drift])
def test_every_drifted_value_is_cast_or_rescued(result, data_dir):
    source_rows = [
        (source, row)
        for source in ("wide", "text")
        for row in run_sql(data_dir, f"FROM raw_orders_{source}").to_pylist()
    ]
    originals = {(source, row["record_id"]): row for source, row in source_rows}
    rows = result.to_pylist()
    assert Counter((row["source"], row["record_id"]) for row in rows) == Counter(
        (source, row["record_id"]) for source, row in source_rows
    )
    for row in rows:
        original = originals[row["source"], row["record_id"]]
        for column in ["landed_at", "order_date", *NUMBER_COLUMNS]:
            assert row[column] == cast_or_none(column, original.get(column))
        expected_rescued = {
            column: value
            for column, value in original.items()
            if value is not None and cast_or_none(column, value) is None
        }
        rescued = json.loads(row["_rescued_data"] or "{}")
        if "ship_to" in rescued:
            rescued["ship_to"] = {"city": None, "state": None} | rescued["ship_to"]
        assert rescued == expected_rescued
        assert row["rescued_columns"] == (",".join(sorted(expected_rescued)) or None)


@parametrize_queries([products_brand_upper])
def test_brand_uppercasing_uses_full_unicode_case_mapping(result, data_dir):
    rows = run_reference_sql(
        data_dir, "SELECT record_id, product_id, brand FROM raw_products"
    )
    expected = Counter((*row, row[2] and row[2].upper()) for row in rows)
    assert Counter(tuple(row.values()) for row in result.to_pylist()) == expected


@parametrize_queries([approx_distinct_buyers])
def test_buyer_estimates_are_within_five_percent(result, data_dir):
    statement = """
        SELECT category, period, count(*), count(DISTINCT customer_id)
        FROM dated_lines LEFT JOIN products USING (product_id),
             unnest([order_date[:7], order_date[:4], 'all']) AS periods(period)
        WHERE customer_id IS NOT NULL GROUP BY ALL"""
    exact_counts = {row[:2]: row[2:] for row in run_reference_sql(data_dir, statement)}
    assert result.num_rows == len(exact_counts)
    for row in result.to_pylist():
        line_count, buyer_count = exact_counts[row["category"], row["period"]]
        assert row["line_count"] == line_count
        assert abs(row["buyers"] - buyer_count) <= max(2, 0.05 * buyer_count)


@parametrize_queries([approx_hot_keys])
def test_all_hot_keys_are_reported_with_counts_within_tolerance(result, data_dir):
    for column in ("customer_id", "product_id"):
        values = [
            value
            for (value,) in run_reference_sql(
                data_dir, f"SELECT {column} FROM raw_orders"
            )
        ]
        counts, total = Counter(value for value in values if value is not None), len(
            values
        )
        rows = [row for row in result.to_pylist() if row["column_name"] == column]
        reported_keys = {row["key_value"] for row in rows}
        assert reported_keys >= {
            value for value, count in counts.items() if count >= 0.005 * total
        }
        for row in rows:
            assert row["total_rows"] == total
            assert counts[row["key_value"]] >= 0.004 * total
            assert abs(row["row_estimate"] - counts[row["key_value"]]) <= 0.001 * total


@parametrize_queries([star_sample])
def test_sample_contains_ten_percent_of_customers_with_all_their_lines(
    result, data_dir
):
    statement = """
        SELECT customer_id, count(order_id), count(DISTINCT p.product_id),
               coalesce(sum(total_amount), 0)
        FROM customers LEFT JOIN lines USING (customer_id) LEFT JOIN products p USING (product_id)
        GROUP BY customer_id"""
    all_customers = run_reference_sql(data_dir, statement)
    assert {tuple(row.values()) for row in result.to_pylist()} <= set(all_customers)
    assert (
        abs(result.num_rows - len(all_customers) / 10)
        <= 1.5 * math.sqrt(len(all_customers)) + 1
    )
