"""Tests for operations on a loaded warehouse: rebuilds, PII erasure, audits and reports."""

import shutil
from datetime import datetime
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from starworks import cli
from starworks.plans.stored import export_report, run_gold_report
from starworks.plans.warehouse import Warehouse
from starworks.quality.warehouse_audit import audit_warehouse
from tests.helpers import (
    Outage,
    multiset,
    write_landing_file,
    fail_next_write,
    feed,
    make_df,
    collect_rows,
    unique_name,
)

FIRST, SECOND, THIRD = (datetime(2024, month, 1) for month in (1, 2, 3))
RULES = {
    "orders": {"order_date": "trim(order_date)"},
    "customers": {"state": "upper(state)"},
    "products": {"brand": "upper(brand)"},
}


@pytest.fixture
def load(spark, tmp_path):
    """Return a function that lands and loads a customer, two product changes and an order line."""
    prefix, record_ids = unique_name(), count()

    def load_batch(id, state, run_time):
        attributes = {
            "first_name": f"Person{id}",
            "email": f"person{id}@mail.example",
            "state": state,
        }
        rows_by_entity = {
            "customers": [{"customer_id": id, **attributes}],
            "products": [
                {"product_id": id, "brand": brand, "changed_at": datetime(2023, 1, day)}
                for day, brand in [(1, "acme"), (2, "Acme")]
            ],
            "orders": [
                {
                    "order_id": id,
                    "customer_id": id,
                    "product_id": id,
                    "order_date": " 2023-05-01",
                }
            ],
        }
        for entity, rows in rows_by_entity.items():
            records = ({"record_id": next(record_ids), **row} for row in rows)
            write_landing_file(tmp_path / "source" / entity, feed(entity, *records))
        warehouse = Warehouse(spark, str(tmp_path / "warehouse"), prefix)
        warehouse.load(str(tmp_path / "source"), run_time)
        return warehouse

    return load_batch


def test_rebuild_applies_rules_to_gold_and_later_loads_and_preserves_keys(
    monkeypatch, load
):
    load(9, "north", FIRST)
    warehouse = load(5, "SOUTH", SECOND)
    with pytest.raises(ValueError, match="no columns"):
        warehouse.rebuild({"customers": {"stat": "upper(state)"}}, THIRD)
    fail_next_write(monkeypatch, warehouse.dim_products)
    with pytest.raises(Outage):
        warehouse.rebuild(RULES, THIRD)
    warehouse.rebuild(RULES, datetime(2030, 1, 1))
    assert collect_rows(warehouse.star().fact_orders, "year") == multiset(
        (2023,), (2023,)
    )

    customers, products, lines = load(1, "west", THIRD).star()
    assert collect_rows(
        customers, "dim_customer_key", "state", "create_date", "update_date"
    ) == multiset(
        (1, "NORTH", FIRST, THIRD),
        (2, "SOUTH", SECOND, SECOND),
        (3, "WEST", THIRD, THIRD),
    )
    assert collect_rows(products, "product_id", "brand") == multiset(
        (9, "ACME"), (5, "ACME"), (1, "ACME")
    )
    assert collect_rows(lines, "order_id", "dim_customer_key", "year") == multiset(
        (9, 1, 2023), (5, 2, 2023), (1, 3, 2023)
    )


def test_erased_pii_is_purged_from_all_versions_and_not_reloaded(spark, tmp_path, load):
    load(9, "North", FIRST)
    warehouse = load(5, "South", SECOND)
    erasure_requests = make_df(spark, "customer_id long", zip([9, 9, None]))
    folders = warehouse.erase(erasure_requests, THIRD)
    snapshots = [table.snapshot() for table in warehouse.customer_tables]
    assert warehouse.erase(erasure_requests, THIRD) == folders
    for snapshot in snapshots:
        assert snapshot.table.snapshot() == snapshot
        for read in snapshot.table.read, snapshot.read_appended:
            with pytest.raises(FileNotFoundError, match="withdrawn"):
                read(1)

    for folder in folders:
        shutil.rmtree(folder.removeprefix("file:"))
    customers, _, lines = load(9, "West", THIRD).star()
    assert collect_rows(
        customers, "dim_customer_key", "full_name", "domains", "state"
    ) == multiset((1, None, None, "West"), (2, "Person5 Test", "mail.example", "South"))
    assert collect_rows(lines, "dim_customer_key") == multiset((1,), (2,))
    files = (tmp_path / "warehouse").rglob("*.parquet")
    contents = str([pq.ParquetFile(file).read().to_pylist() for file in files]).lower()
    assert "person5" in contents
    assert "person9" not in contents


def test_audit_detects_integrity_violations_without_modifying_tables(
    spark, monkeypatch, load
):
    warehouse = load(9, "North", FIRST)
    warehouse.fact_orders.append(warehouse.fact_orders.read())
    warehouse.dim_customers.overwrite(warehouse.dim_customers.read().limit(0))
    before = [table.snapshot() for table in warehouse.tables.values()]
    audit = audit_warehouse(spark, warehouse.path)
    assert collect_rows(audit.counts) == multiset((0, 2, 2))
    expected_failures = multiset(
        ("dangling_customer_fk", 2, 20), ("repeated_line", 1, 10)
    )
    assert collect_rows(audit.checks.filter("failed > 0")) == expected_failures

    monkeypatch.setattr(cli, "build_session", lambda: spark)
    with pytest.raises(SystemExit, match="dangling_customer_fk, repeated_line"):
        cli.main(["validate", warehouse.path])
    assert [table.snapshot() for table in warehouse.tables.values()] == before


def test_export_accepts_arbitrary_query_and_overwrites_on_rerun(spark, tmp_path, load):
    query = """WITH brands AS (SELECT product_id, max(brand) || '{}' AS top FROM dim_products
               GROUP BY 1) SELECT order_id, top FROM fact_orders JOIN brands USING (product_id);"""
    for id in 9, 5:
        path = load(id, "North", FIRST).path
        exported = export_report(spark, path, query, str(tmp_path / "export"))
    assert collect_rows(exported.read()) == multiset((9, "acme{}"), (5, "acme{}"))
    with pytest.raises(PySparkException):
        run_gold_report(spark, path, "DROP VIEW fact_orders")
