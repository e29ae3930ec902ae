"""Tests for incremental dimension loads and reruns."""

from datetime import datetime

import pytest

from starworks.plans.customers import load_dim_customers, load_with_placeholders
from starworks.plans.products import load_keyed_versions
from starworks.plans.silver import overwrite_silver
from starworks.sources.merged import MergedTable
from tests.helpers import multiset, bronze, collect_rows, silver, unique_name

FIRST_RUN = datetime(2024, 1, 1)
SECOND_RUN = datetime(2024, 2, 1)


@pytest.fixture
def table(spark, tmp_path):
    return MergedTable(spark, str(tmp_path), unique_name())


def make_customer(record_id, customer_id, state=None):
    return {"record_id": record_id, "customer_id": customer_id, "state": state}


def test_overwrite_silver_is_idempotent(spark, table):
    for _ in range(2):
        overwrite_silver(
            "regions", bronze(spark, "regions", {"state": "N"}, {"state": "N"}), table
        )
    assert collect_rows(spark.table(table.name)) == multiset(
        (None, None, "N"), (None, None, "N")
    )


def test_new_customer_with_lower_id_preserves_existing_surrogate_keys(spark, table):
    null_id_customer = make_customer(3, None)
    first_batch = silver(
        spark,
        "customers",
        make_customer(1, 20, "a"),
        make_customer(2, 30, "b"),
        null_id_customer,
    )
    second_batch = silver(
        spark, "customers", make_customer(4, 10, "c"), make_customer(5, 30)
    )
    load_dim_customers(first_batch, table, FIRST_RUN)
    columns = ["customer_id", "dim_customer_key", "state", "create_date", "update_date"]
    for _ in range(2):
        assert collect_rows(
            load_dim_customers(second_batch, table, SECOND_RUN).read(), *columns
        ) == multiset(
            (20, 1, "a", FIRST_RUN, FIRST_RUN),
            (30, 2, None, FIRST_RUN, SECOND_RUN),
            (10, 3, "c", SECOND_RUN, SECOND_RUN),
        )


def test_inferred_member_is_resolved_and_never_overwrites_real_customer(spark, table):
    orders = silver(spark, "orders", *({"customer_id": id} for id in (1, 2, 3, None)))
    for customer in (make_customer(1, 2, "a"), make_customer(2, 1, "b")):
        load_with_placeholders(
            silver(spark, "customers", customer), orders, table, FIRST_RUN
        )
    assert collect_rows(
        table.read(), "customer_id", "dim_customer_key", "state", "status"
    ) == multiset(
        (1, 1, "b", "resolved"), (2, 2, "a", "regular"), (3, 3, None, "inferred")
    )


def test_surrogate_key_of_removed_version_is_not_reused(spark, table):
    changes = [
        {
            "record_id": record_id,
            "product_id": 1,
            "changed_at": datetime(2024, 1, day),
            "price": price,
        }
        for record_id, day, price in [
            (1, 1, 1.0),
            (2, 2, 2.0),
            (3, 2, 1.0),
            (4, 3, 5.0),
        ]
    ]
    for num_changes in (2, 3, 4):
        load_keyed_versions(silver(spark, "products", *changes[:num_changes]), table)
    assert collect_rows(table.read(), "dim_product_key", "price") == multiset(
        (1, 1.0), (3, 5.0)
    )
