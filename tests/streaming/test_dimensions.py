"""Tests for streaming maintenance of dimension tables."""

import random
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from starworks.plans.silver import overwrite_silver
from starworks.plans.star import product_versions
from starworks.schemas import ENTITY_SCHEMAS
from starworks.sources.files import read_parquet_stream
from starworks.sources.merged import MergedTable
from starworks.sources.tables import Table
from starworks.streaming.customers import maintain_dim_customers
from starworks.streaming.products import (
    apply_product_changes,
    stage_products,
    get_violation_counts,
)
from tests.helpers import (
    multiset,
    bronze,
    write_landing_file,
    fail_next_write,
    feed,
    collect_rows,
    silver,
)


@pytest.fixture
def tables(spark, tmp_path):
    staging = Table(spark, str(tmp_path / "stage"), partition_by="part")
    return (
        Table(spark, str(tmp_path / "silver")),
        staging,
        MergedTable(spark, str(tmp_path / "gold")),
    )


def day(day_of_month):
    return datetime(2024, 1, day_of_month)


def make_product_change(record_id, product_id, change_day, price):
    return {
        "record_id": record_id,
        "product_id": product_id,
        "changed_at": day(change_day),
        "price": price,
    }


def test_late_change_splits_collapsed_scd2_version(spark, tables):
    products, staging, dimension = tables
    for batch in (
        [make_product_change(1, 7, 1, 1.0), make_product_change(2, 7, 3, 1.0)],
        [make_product_change(3, 7, 2, 2.0)],
    ):
        products.append(silver(spark, "products", *batch))
        stage_products(products, staging)
        apply_product_changes(staging, dimension)
    assert collect_rows(dimension.read(), "price", "start_at", "end_at") == multiset(
        (1.0, day(1), day(2)), (2.0, day(2), day(3)), (1.0, day(3), None)
    )


def test_out_of_order_batches_produce_same_versions_as_single_batch(spark, tables):
    products, staging, dimension = tables
    rng = random.Random(9)
    changes = [
        make_product_change(
            record_id, rng.randrange(9), rng.randint(1, 6), rng.choice([1.0, 2.0])
        )
        for record_id in rng.sample(range(40), 40)
    ]
    products.append(silver(spark, "products", *changes).repartition(4))
    stage_products(products, staging, max_files_per_batch=1)
    dim_snapshot = apply_product_changes(staging, dimension, max_files_per_batch=1)
    assert dim_snapshot.version > 3
    assert collect_rows(dim_snapshot.read()) == collect_rows(
        product_versions(products.read())
    )


def test_staging_skips_rewrites_and_counts_each_violation_once(
    spark, monkeypatch, tables
):
    products, staging, _ = tables
    records = [
        {"product_id": id, "product_name": name}
        for id in (1, None)
        for name in ("", None)
    ]
    products.append(silver(spark, "products", *records))
    stage_products(products, staging)
    products.overwrite(products.read().withColumn("price", lit(0.0)))
    products.append(silver(spark, "products", {"product_id": 3}, {}))

    fail_next_write(monkeypatch, staging)
    with pytest.raises(StreamingQueryException, match="Outage"):
        stage_products(products, staging)
    staging_snapshot = stage_products(products, staging)
    assert collect_rows(staging_snapshot.read(), "product_id", "price") == multiset(
        (1, 10.0), (3, 10.0)
    )
    assert get_violation_counts(staging_snapshot) == {"rule 1": 3, "rule 2": 2}


def test_product_update_reads_only_its_partition_and_writes_only_its_rows(
    spark, tmp_path, tables
):
    products, staging, dimension = tables
    products.append(
        silver(
            spark,
            "products",
            *(make_product_change(id, id, 1, 1.0) for id in range(60)),
        )
    )
    stage_products(products, staging)
    before = apply_product_changes(staging, dimension)
    target_partition = staging.read().filter("product_id = 7").first().part
    for file in (tmp_path / "stage").glob("_version=*/*/*/*.parquet"):
        if file.parent.name != f"part={target_partition}":
            file.write_text("made unreadable for this test")

    products.append(silver(spark, "products", make_product_change(99, 7, 2, 2.0)))
    stage_products(products, staging)
    after = apply_product_changes(staging, dimension)
    assert set(before.folders) < set(after.folders)
    assert collect_rows(after.read_appended(before.version), "product_id") == multiset(
        (7,), (7,)
    )
    assert after.read().count() == 61


def test_silver_overwrite_propagates_to_staging_and_dimension(spark, tables):
    products, staging, dimension = tables
    for changes in [make_product_change(1, 7, 1, 1.0)], [
        make_product_change(1, 7, 1, 5.0),
        make_product_change(2, 8, 1, 2.0),
        {},
    ]:
        overwrite_silver("products", bronze(spark, "products", *changes), products)
        staging_snapshot = stage_products(products, staging)
        dim_snapshot = apply_product_changes(staging, dimension)
    assert collect_rows(dim_snapshot.read(), "product_id", "price") == multiset(
        (7, 5.0), (8, 2.0)
    )
    assert get_violation_counts(staging_snapshot) == {"rule 1": 1, "rule 2": 0}
    assert stage_products(products, staging) == staging_snapshot
    assert apply_product_changes(staging, dimension) == dim_snapshot


def test_customer_upsert_writes_only_affected_rows(spark, tmp_path):
    dimension = MergedTable(spark, str(tmp_path / "dimension"))
    snapshots = []
    for record_id, customer_ids in enumerate([range(60), [7], [99]]):
        batch = ({"record_id": record_id, "customer_id": id} for id in customer_ids)
        write_landing_file(tmp_path / "bronze", feed("customers", *batch))
        stream = read_parquet_stream(
            spark, str(tmp_path / "bronze"), ENTITY_SCHEMAS["customers"]
        )
        snapshots.append(maintain_dim_customers(stream, dimension, day(9)))
    before, _, after = snapshots
    assert set(before.folders) < set(after.folders)
    appended_df = after.read_appended(before.version)
    assert collect_rows(appended_df, "customer_id", "dim_customer_key") == multiset(
        (7, 8), (99, 61)
    )
    assert after.read().count() == 61


def test_customer_upsert_preserves_surrogate_key_and_ignores_stale_changes(
    spark, tmp_path
):
    batches = [
        [{"record_id": 1, "customer_id": 9, "state": "now", "changed_at": day(5)}],
        [
            {"record_id": 2, "customer_id": 9, "state": "before", "changed_at": day(4)},
            {"record_id": 3, "customer_id": 1, "state": "new"},
        ],
    ]
    dimension = MergedTable(spark, str(tmp_path / "dimension"))
    for batch in batches:
        write_landing_file(tmp_path / "bronze", feed("customers", *batch))
        stream = read_parquet_stream(
            spark, str(tmp_path / "bronze"), ENTITY_SCHEMAS["customers"]
        )
        maintain_dim_customers(stream, dimension, day(9))
    assert collect_rows(
        dimension.read(), "customer_id", "dim_customer_key", "state"
    ) == multiset((9, 1, "now"), (1, 2, "new"))
