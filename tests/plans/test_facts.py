"""Tests for the fact and derived tables: corrections, late-arriving dimensions and failures."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from starworks.plans import facts
from starworks.plans.sample import is_sampled_customer
from starworks.plans.star import FeedStar, deduplicate_order_lines
from starworks.plans.summary import RevenueSummary
from starworks.quality.validation import validate_star
from starworks.sources.merged import MergedTable
from starworks.sources.tables import Table
from tests.helpers import (
    Outage,
    multiset,
    bronze,
    fail_next_write,
    make_df,
    collect_rows,
    silver,
)


@pytest.fixture
def fact(spark, tmp_path):
    return MergedTable(spark, str(tmp_path / "fact"), partition_by="year")


def make_order_line(record_id, order_id, **values):
    return {"record_id": record_id, "order_id": order_id, **values}


def make_dimensions(spark, *ids):
    """Return customers with surrogate key 100 + id, and products with two versions each."""
    versions = [(id, end_at) for id in ids for end_at in (datetime(2023, 1, 1), None)]
    return (
        make_df(
            spark,
            "customer_id long, dim_customer_key long",
            [(id, 100 + id) for id in ids],
        ),
        make_df(spark, "product_id long, end_at timestamp_ntz", versions),
    )


def test_late_dimensions_and_corrections_update_lines_without_duplicates(spark, fact):
    first_batch = silver(
        spark,
        "orders",
        make_order_line(1, 1),
        make_order_line(2, 2, customer_id=2),
        make_order_line(3, 3, product_id=2),
    )
    second_batch = silver(
        spark,
        "orders",
        make_order_line(4, 3, product_id=2, customer_id=None, quantity=3),
    )
    facts.load_fact(first_batch, *make_dimensions(spark, 1), fact)
    for _ in range(2):
        fact_df = facts.load_fact(
            second_batch, *make_dimensions(spark, 1, 2), fact
        ).read()
        assert collect_rows(
            fact_df, "order_id", *facts.FOREIGN_KEYS, "extended_amount"
        ) == multiset((1, 101, 1, 10), (2, 102, 1, 10), (3, None, 2, 30))


def test_unknown_members_are_counted_and_repair_is_idempotent(spark, fact):
    unknown_key = facts.UNKNOWN_MEMBER
    orders = silver(
        spark, "orders", make_order_line(1, 1), make_order_line(2, 2, customer_id=None)
    )
    facts.load_fact(orders, *make_dimensions(spark), fact, unknown_key)
    updated_dimensions = make_dimensions(spark, 1)
    repaired = facts.repair_fact(*updated_dimensions, fact, unknown_key)
    assert collect_rows(repaired.read(), *facts.FOREIGN_KEYS) == multiset(
        (101, 1), (unknown_key, 1)
    )
    assert collect_rows(
        validate_star(*updated_dimensions, repaired.read(), unknown_key)
    ) == multiset((1, 2, 2, 1, 0))
    assert (
        facts.repair_fact(*updated_dimensions, fact, unknown_key).version
        == repaired.version
    )


def test_incremental_merge_does_not_rewrite_history(spark, large_dir, fact):
    star = FeedStar(spark, large_dir)
    batch_date = date(2024, 10, 1)
    customers = star.customers.withColumn("dim_customer_key", col("customer_id"))
    dimensions = customers, star.product_versions
    orders = star.silver("orders")
    landed_date = col("landed_at").cast("date")
    initial = facts.load_fact(
        orders.filter(landed_date < batch_date), *dimensions, fact
    )
    merged = facts.load_fact(
        orders.filter(landed_date == batch_date), *dimensions, fact
    )

    initial_count = initial.read().count()
    written_count = merged.read_appended(initial.version).count()
    assert set(merged.folders) == {
        *initial.folders,
        *merged.appended_folders(initial.version),
    }
    assert merged.read().count() - initial_count < written_count < 0.005 * initial_count
    expected = deduplicate_order_lines(orders.filter(landed_date <= batch_date))
    columns = ["order_id", "record_id"]
    assert collect_rows(merged.read(), *columns) == collect_rows(expected, *columns)


def test_repair_does_not_scan_existing_fact_files(spark, fact):
    lines = (
        make_order_line(1, 1),
        make_order_line(2, 2, customer_id=2),
        make_order_line(3, 3, customer_id=2),
    )
    facts.load_fact(silver(spark, "orders", *lines), *make_dimensions(spark, 1), fact)
    facts.load_fact(
        silver(spark, "orders", make_order_line(4, 3)), *make_dimensions(spark, 1), fact
    )
    facts.compact_fact(fact)
    files = Path(fact.path.removeprefix("file:")).glob("_version=*/**/*.parquet")
    contents = {file: file.read_bytes() for file in files}
    for file in contents:
        file.write_text("made unreadable for this test")
    repaired = facts.repair_fact(*make_dimensions(spark, 1, 2), fact)
    for file, content in contents.items():
        file.write_bytes(content)
    keys = collect_rows(repaired.read(), "record_id", "dim_customer_key")
    assert keys == multiset((1, 101), (2, 102), (4, 101))


def test_repair_includes_lines_written_by_another_job(spark, fact):
    facts.load_fact(
        silver(spark, "orders", make_order_line(1, 1)), *make_dimensions(spark), fact
    )
    corrected_df = facts.build_fact_rows(
        silver(spark, "orders", make_order_line(2, 1), make_order_line(3, 2)),
        *make_dimensions(spark),
    )
    facts.backfill_year(corrected_df, fact, 2023)
    repaired = facts.repair_fact(*make_dimensions(spark, 1), fact)
    assert collect_rows(repaired.read(), "record_id", "dim_customer_key") == multiset(
        (2, 101), (3, 101)
    )


def test_backfill_moves_lines_across_partitions_and_preserves_unaffected_years(
    spark, fact
):
    def make_lines(record_id, years):
        rows = [
            make_order_line(record_id, order_id, order_date=f"{year}-06-01")
            for order_id, year in enumerate(years)
        ]
        return deduplicate_order_lines(silver(spark, "orders", *rows))

    before = fact.overwrite(make_lines(1, [2021, 2022, 2023]))
    after = facts.backfill_year(
        make_lines(2, [2021, 2023, 2024, 2023, 2024]), fact, 2023
    )
    assert collect_rows(after.read(), "order_id", "record_id", "year") == multiset(
        (0, 1, 2021), (1, 2, 2023), (2, 2, 2024), (3, 2, 2023)
    )
    rerun = facts.backfill_year(after.read(), fact, 2023)
    assert rerun.folders == after.folders
    assert [
        folder[-4:] for folder in set(before.folders) & set(rerun.fold().folders)
    ] == ["2021"]


def test_delivery_is_logged_once_despite_fact_write_failure(
    spark, monkeypatch, tmp_path, fact
):
    change_log = Table(spark, str(tmp_path / "log"))
    first_batch = facts.extract_bronze_lines(
        bronze(spark, "orders", make_order_line(1, 1), make_order_line(2, 2))
    )
    second_batch = facts.extract_bronze_lines(
        bronze(
            spark, "orders", make_order_line(3, 1), make_order_line(4, 2, quantity=None)
        )
    )
    facts.merge_and_log_changes(first_batch, fact, change_log, delivery=1)
    fail_next_write(monkeypatch, fact)
    with pytest.raises(Outage):
        facts.merge_and_log_changes(second_batch, fact, change_log, delivery=2)
    for delivery in (2, 3):
        facts.merge_and_log_changes(second_batch, fact, change_log, delivery)
    assert collect_rows(fact.read(), "record_id") == multiset((3,), (4,))
    assert collect_rows(
        change_log.read(), "delivery", "order_id", "action"
    ) == multiset((1, 1, "insert"), (1, 2, "insert"), (2, 2, "update"))


def test_summary_applies_address_changes_and_corrections_after_failure(
    spark, monkeypatch, tmp_path
):
    def refresh(record_id, state, *lines):
        customer = {"record_id": record_id, "customer_id": 1, "state": state}
        totals = summary.refresh(
            silver(spark, "orders", *lines), silver(spark, "customers", customer)
        )
        return collect_rows(totals.read())

    summary = RevenueSummary(spark, str(tmp_path))
    may, june = date(2023, 5, 1), date(2023, 6, 1)
    assert refresh(
        1, "North", make_order_line(1, 1), make_order_line(2, 2)
    ) == multiset((may, "North", 2, 20))
    fail_next_write(monkeypatch, summary.totals)
    with pytest.raises(Outage):
        refresh(2, "South", make_order_line(3, 2, order_date="2023-06-09"))
    for _ in range(2):
        assert refresh(3, "West", make_order_line(4, 3, customer_id=8)) == multiset(
            (may, "West", 1, 10), (june, "West", 1, 10), (may, None, 1, 10)
        )
    assert refresh(4, None) == multiset((may, None, 2, 20), (june, None, 1, 10))


def test_sampling_depends_only_on_id_rate_and_seed(spark):
    def sample_customer_ids(count, rate, seed):
        customers = (
            spark.range(count)
            .toDF("customer_id")
            .filter(is_sampled_customer(rate, seed))
        )
        return {id for (id,) in customers.collect()}

    sampled_ids = sample_customer_ids(5000, 0.1, 1)
    assert 420 < len(sampled_ids) < 580
    assert sample_customer_ids(1000, 0.1, 1) == {id for id in sampled_ids if id < 1000}
    assert sampled_ids < sample_customer_ids(5000, 0.2, 1)
    assert len(sampled_ids & sample_customer_ids(5000, 0.1, 2)) < 100
