"""Tests for the persisted SCD Type 2 star schema: late-arriving changes, failures and reruns."""

from datetime import datetime

import pytest

from starworks.plans.history_star import HistoryStar
from tests.helpers import (
    Outage,
    multiset,
    bronze,
    fail_next_write,
    collect_rows,
    silver,
)

# (record ID, entity ID, day of change, dummy value). The last two arrive late.
CHANGES = [(1, 1, 10, 10), (2, 1, 20, 20), (3, 2, 10, 30), (4, 1, 1, 5), (5, 1, 14, 20)]
# (order ID, shared customer and product ID, day of order).
LINES = [(1, 1, 5), (2, 1, 12), (3, 1, 15), (4, 1, 25), (5, 2, 25)]


def make_feeds(spark, changes, lines):
    change_metadata = [
        {"record_id": row[0], "changed_at": datetime(2023, 1, row[2])}
        for row in changes
    ]
    pairs = list(zip(change_metadata, changes, strict=True))
    customers = (
        metadata | {"customer_id": row[1], "email": str(row[3])}
        for metadata, row in pairs
    )
    products = (
        metadata | {"product_id": row[1], "price": row[3]} for metadata, row in pairs
    )
    orders = (
        {
            "record_id": order_id,
            "order_id": order_id,
            "customer_id": id,
            "product_id": id,
        }
        | {"order_date": f"2023-01-{day:02}"}
        for order_id, id, day in lines
    )
    return (
        silver(spark, "orders", *orders),
        bronze(spark, "customers", *customers),
        silver(spark, "products", *products),
    )


def test_late_changes_preserve_surrogate_keys_and_rekey_fact_rows(
    spark, monkeypatch, tmp_path
):
    def collect_joined_lines(star):
        lines = star.fact_orders.join(star.dim_customers, "dim_customer_key")
        lines = lines.join(star.dim_products, "dim_product_key")
        assert lines.filter(
            "dim_customer_key != dim_product_key OR email != price"
        ).isEmpty()
        return collect_rows(lines, "order_id", "dim_customer_key", "price")

    history_star = HistoryStar(spark, str(tmp_path))
    expected_initial = multiset((2, 1, 10), (3, 1, 10), (4, 2, 20), (5, 3, 30))
    assert (
        collect_joined_lines(history_star.load(*make_feeds(spark, CHANGES[:3], LINES)))
        == expected_initial
    )

    fail_next_write(monkeypatch, history_star.fact_orders)
    with pytest.raises(Outage):
        history_star.load(*make_feeds(spark, CHANGES[3:], []))
    assert collect_joined_lines(history_star.read()) == expected_initial

    expected_updated = multiset(
        (1, 4, 5), (2, 1, 10), (3, 5, 20), (4, 5, 20), (5, 3, 30)
    )
    assert (
        collect_joined_lines(history_star.load(*make_feeds(spark, CHANGES[3:], [])))
        == expected_updated
    )
    assert (
        collect_joined_lines(history_star.load(*make_feeds(spark, CHANGES, LINES)))
        == expected_updated
    )
    rewritten_df = history_star.fact_orders.snapshot().read_appended(1)
    assert collect_rows(rewritten_df, "order_id") == multiset((1,), (3,), (4,))
