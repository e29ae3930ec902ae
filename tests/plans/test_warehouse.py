"""End-to-end tests for the warehouse load, through the Python API and the CLI."""

import os
import shutil
import threading
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from starworks import cli
from starworks.plans.silver import overwrite_silver
from starworks.plans.warehouse import Warehouse, load_warehouse
from starworks.session import run_concurrently
from tests.helpers import (
    Outage,
    multiset,
    write_landing_file,
    fail_next_write,
    feed,
    collect_rows,
    unique_name,
)

FIRST_RUN = datetime(2024, 1, 1)
SECOND_RUN = datetime(2024, 2, 1)


def write_nightly_delivery(source, batch_id, member, ordered):
    """Write landing files with a customer, a product, a product with no ID and an order line."""
    rows_by_entity = {
        "customers": [{"customer_id": member, "_rescued_data": "{}"}],
        "products": [{"product_id": member}, {}],
        "orders": [
            {"order_id": batch_id, "customer_id": ordered, "product_id": ordered}
        ],
    }
    for entity, rows in rows_by_entity.items():
        write_landing_file(
            source / entity,
            feed(entity, *({"record_id": batch_id, **row} for row in rows)),
        )


def test_load_recovers_from_failure_at_each_step(spark, monkeypatch, tmp_path):
    source = tmp_path / "source"
    path = str(tmp_path / "warehouse")
    prefix = unique_name()
    write_nightly_delivery(source, 1, member=9, ordered=5)
    report = load_warehouse(spark, str(source), path, FIRST_RUN, prefix).first()
    rescued_counts = {"orders": 0, "customers": 1, "products": 0, "regions": 0}
    assert tuple(report) == (
        FIRST_RUN,
        1,
        1,
        1,
        1,
        1,
        {"rule 1": 1, "rule 2": 0},
        rescued_counts,
    )

    write_nightly_delivery(source, 2, member=5, ordered=9)
    warehouse = Warehouse(spark, path, prefix)
    steps = [
        [
            warehouse.bronze["orders"],
            warehouse.silver["customers"],
            warehouse.product_stage,
        ],
        [warehouse.silver["orders"], warehouse.dim_customers, warehouse.dim_products],
        [warehouse.fact_orders],
        [warehouse.load_log],
    ]
    for tables in steps:
        for table in tables:
            fail_next_write(monkeypatch, table)
        with pytest.raises((Outage, StreamingQueryException)):
            warehouse.load(str(source), SECOND_RUN)
        assert [table.count() for table in warehouse.star()] == [1, 1, 1]

    report = load_warehouse(spark, str(source), path, SECOND_RUN, prefix).first()
    rescued_counts["customers"] = 2
    assert tuple(report) == (
        SECOND_RUN,
        2,
        2,
        2,
        0,
        0,
        {"rule 1": 2, "rule 2": 0},
        rescued_counts,
    )
    fact_df = spark.table(f"{prefix}gold.fact_orders")
    assert collect_rows(fact_df, "order_id", "dim_customer_key") == multiset(
        (1, 2), (2, 1)
    )
    assert spark.table(f"{prefix}silver.orders").count() == 2
    assert collect_rows(
        warehouse.star(load_no=1).fact_orders, "dim_customer_key"
    ) == multiset((None,))


def test_catalog_readers_see_previous_snapshot_during_writes(
    spark, monkeypatch, tmp_path
):
    source = tmp_path / "source"
    warehouse = Warehouse(spark, str(tmp_path / "w"), unique_name())
    write_nightly_delivery(source, 1, member=9, ordered=5)
    warehouse.load(str(source), FIRST_RUN)
    write_nightly_delivery(source, 2, member=5, ordered=9)

    def make_concurrent_reader(table):
        """Return a reader that runs after the table's files are written but before the commit."""
        before = collect_rows(table.read())
        original_claim = table.folder.claim
        barrier = threading.Barrier(2)

        def blocking_claim(*names):
            barrier.wait(120)
            barrier.wait(120)
            return original_claim(*names)

        def read():
            barrier.wait(120)
            actual = collect_rows(spark.table(table.name))
            barrier.wait(120)
            assert actual == before

        monkeypatch.setattr(table.folder, "claim", blocking_claim)
        return read

    gold_tables = warehouse.dim_customers, warehouse.dim_products, warehouse.fact_orders
    readers = map(make_concurrent_reader, gold_tables)
    run_concurrently(spark, *readers, lambda: warehouse.load(str(source), SECOND_RUN))
    assert [spark.table(table.name).count() for table in gold_tables] == [2, 2, 2]


def test_missing_source_folder_raises_instead_of_loading_empty_delivery(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), unique_name())
    with pytest.raises(FileNotFoundError, match="no source folder"):
        warehouse.load(str(tmp_path / "missing"), FIRST_RUN)
    assert not warehouse.load_log.snapshot().exists


def test_maintenance_between_loads_does_not_lose_or_duplicate_rows(
    spark, monkeypatch, capsys, tmp_path
):
    source = tmp_path / "source"
    prefix = unique_name()
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(command, *args):
        cli.main(
            [command, str(tmp_path / "warehouse"), *map(str, args), "--prefix", prefix]
        )
        return capsys.readouterr().out

    def delete_unused_folders():
        folders = run_cli("unused", "--keep-loads", 1).splitlines()
        for folder in folders:
            assert folder.startswith(f"file:{tmp_path}/warehouse/")
            shutil.rmtree(folder.removeprefix("file:"))
        return folders

    write_nightly_delivery(source, 1, member=1, ordered=1)
    assert "null_customer_fk" in run_cli("load", source)
    drifted_columns = {
        "record_id": [2],
        "order_id": [2],
        "product_id": [1],
        "quantity": [2**40],
    }
    write_landing_file(
        source / "orders", pa.table({**drifted_columns, "channel": ["web"]})
    )
    run_cli("ingest", source, "orders", "--drift", "evolve")
    run_cli("compact")
    deleted = delete_unused_folders()
    run_cli("rebuild", "orders", "--rule", "channel", "upper(channel)")
    deleted += delete_unused_folders()
    run_cli("load", source)
    run_cli("backfill", 2023)
    deleted += delete_unused_folders()
    assert {folder.split("/warehouse/")[1].split("/_")[0] for folder in deleted} >= {
        "bronze/orders",
        "silver/orders",
        "gold/fact_orders",
    }

    assert collect_rows(spark.table(f"{prefix}silver.orders"), "channel") == multiset(
        (None,), ("WEB",)
    )
    assert spark.table(f"{prefix}gold.product_stage").count() == 1
    assert str(2**40 + 1) in run_cli(
        "sql", f"SELECT sum(quantity) FROM {prefix}gold.fact_orders"
    )
    run_cli(
        "sql",
        f"SELECT * FROM {prefix}gold.fact_orders",
        "--rows",
        1,
        "--output",
        tmp_path / "all",
    )
    assert spark.read.parquet(str(tmp_path / "all")).count() == 2
    assert "missing_line" in run_cli("validate")


def test_unsequenced_rows_are_ordered_by_delivery_then_file_name_then_position(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), unique_name(), schemas={})
    product = {
        "product_id": "P1",
        "product_name": "Lamp",
        "category": "Home",
        "brand": "Acme",
    }
    for prices_per_file in [[1.0, 2.0, 2.0], [1.0, 3.0]], [[4.0]]:
        for prices in prices_per_file:
            changes = pa.Table.from_pylist(
                [{**product, "price": price} for price in prices]
            )
            # Give each file an earlier modification time than the previous one.
            os.utime(
                write_landing_file(tmp_path / "source" / "products", changes),
                (0, 10**9 - prices[-1]),
            )
        warehouse.ingest("products", str(tmp_path / "source"))
        silver = warehouse.refine("products")
    history = warehouse.load_products().read().orderBy("start_at").collect()
    assert [version.price for version in history] == [1.0, 2.0, 1.0, 3.0, 4.0]
    rebuilt = overwrite_silver(
        "products", warehouse.bronze["products"].read(), silver.table
    )
    assert collect_rows(rebuilt.read()) == collect_rows(silver.read())
