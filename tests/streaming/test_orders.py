"""Tests for tables maintained incrementally from the order stream."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from starworks.schemas import ENTITY_SCHEMAS
from starworks.sources.files import read_parquet_stream
from starworks.sources.merged import MergedTable
from starworks.sources.tables import Table
from starworks.streaming.batches import following, run_batches
from starworks.streaming.ingest import ingest_into
from starworks.streaming.orders import (
    maintain_daily_revenue,
    maintain_flat_orders,
    maintain_silver_orders,
    monitor_deliveries,
)
from starworks.streaming.waiting_room import PendingOrderBuffer
from tests.helpers import (
    multiset,
    write_landing_file,
    fail_next_write,
    feed,
    make_df,
    collect_rows,
)


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a function that writes a landing file for an entity and streams all its files."""

    def write_and_stream(entity, *records):
        write_landing_file(tmp_path / entity, feed(entity, *records))
        return read_parquet_stream(
            spark, str(tmp_path / entity), ENTITY_SCHEMAS[entity]
        )

    return write_and_stream


@pytest.fixture
def target(spark, tmp_path):
    return MergedTable(spark, str(tmp_path / "target"))


def day(offset):
    return datetime(2024, 1, 1) + timedelta(days=offset)


def test_micro_batches_enable_aqe_for_skew_handling(arrive, target):
    aqe_settings = []

    def capture_aqe_setting(batch_df, _):
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    run_batches(arrive("orders", {"record_id": 1}), target, capture_aqe_setting)
    assert aqe_settings == ["true"]


def test_deduplicates_records_across_batches(arrive, target):
    for record_ids in ([5, 5, 1], [5, 3]):
        maintain_silver_orders(
            arrive("orders", *({"record_id": id} for id in record_ids)), target
        )
    assert collect_rows(target.read(), "record_id") == multiset((1,), (3,), (5,))


def test_flat_orders_keep_latest_correction_regardless_of_arrival_order(
    spark, arrive, target
):
    customers_df = make_df(
        spark, "customer_id long, state string", [(1, "North"), (2, "South")]
    )
    products_df = make_df(spark, "product_id long, category string, brand string", [])
    for record_id, customer_id in [(1, 1), (3, 2), (2, 1)]:
        stream = arrive(
            "orders",
            {"record_id": record_id, "order_id": 1, "customer_id": customer_id},
        )
        maintain_flat_orders(stream, customers_df, products_df, target)
    assert collect_rows(target.read(), "record_id", "state", "category") == multiset(
        (3, "South", None)
    )


def test_daily_revenue_applies_corrections_after_write_failure(
    spark, monkeypatch, tmp_path, arrive, target
):
    ledger = Table(spark, str(tmp_path / "ledger"))
    initial_orders = [{"record_id": 1, "order_id": 1}, {"record_id": 2, "order_id": 2}]
    maintain_daily_revenue(arrive("orders", *initial_orders), ledger, target)
    stream = arrive(
        "orders",
        {"record_id": 3, "order_id": 1, "order_date": "2099-12-31", "quantity": -2},
        {"record_id": 4, "order_id": 2, "order_date": "unreadable"},
    )
    fail_next_write(monkeypatch, target)
    with pytest.raises(StreamingQueryException, match="Outage"):
        maintain_daily_revenue(stream, ledger, target)
    assert collect_rows(target.read()) == multiset((date(2023, 5, 1), 2, 2, 20))
    maintain_daily_revenue(stream, ledger, target)
    assert collect_rows(target.read()) == multiset((date(2099, 12, 31), 1, -2, 10))


def test_stream_resumes_after_bronze_and_ledger_compaction(spark, tmp_path, target):
    bronze, ledger = (
        Table(spark, str(tmp_path / name)) for name in ("bronze", "ledger")
    )
    for record_id in (1, 2, 3):
        write_landing_file(
            tmp_path / "source",
            feed("orders", {"record_id": record_id, "order_id": record_id % 2}),
        )
        ingest_into(bronze, str(tmp_path / "source")).compact()
        with following(bronze, target) as stream:
            maintain_daily_revenue(stream, ledger, target)
        ledger.snapshot().compact()
    assert collect_rows(target.read()) == multiset((date(2023, 5, 1), 2, 2, 20))


def test_weekly_metrics_are_idempotent_on_batch_replay(tmp_path, arrive, target):
    monitor_deliveries(
        arrive("orders", {"landed_at": day(6), "order_date": "2023-12-30"}), target
    )
    for commit_file in (tmp_path / "target" / "_checkpoint" / "commits").iterdir():
        commit_file.unlink()
    monitor_deliveries(
        arrive("orders", {"landed_at": day(6), "order_date": "2023-12-31"}), target
    )
    assert collect_rows(
        target.read(), "week_start", "row_count", "late_rows", "max_delay"
    ) == multiset((date(2024, 1, 1), 2, 1, 8))


def test_orders_awaiting_customers_are_released_after_write_failure(
    spark, monkeypatch, tmp_path, arrive
):
    def make_records(landed_at, *customer_ids):
        return [
            {"record_id": id or 0, "customer_id": id, "landed_at": landed_at}
            for id in customer_ids
        ]

    buffer = PendingOrderBuffer(spark, str(tmp_path / "room"))
    orders_stream = arrive("orders", *make_records(day(0), None, 1, 2, 3))
    buffer.admit(orders_stream, arrive("customers", *make_records(day(0), 1)))
    assert collect_rows(buffer.waiting.read(), "customer_id") == multiset((2,), (3,))

    orders_stream = arrive(
        "orders", *make_records(day(0), 1, 2), *make_records(day(29), 4)
    )
    customers_stream = arrive(
        "customers", *make_records(day(30), 1, 2), *make_records(day(31), 3)
    )
    fail_next_write(monkeypatch, buffer.waiting)
    with pytest.raises(StreamingQueryException, match="Outage"):
        buffer.admit(orders_stream, customers_stream)
    buffer.admit(orders_stream, customers_stream)
    assert collect_rows(
        buffer.close().read(), "customer_id", "status", "released_at"
    ) == multiset(
        (None, "no_customer", day(0)),
        (1, "ready", day(0)),
        (2, "waited", day(30)),
        (3, "expired", day(30)),
        (4, "expired", day(59)),
    )


@pytest.mark.parametrize("files_per_batch", [1, 2, 100])
def test_released_orders_are_independent_of_file_order_and_batch_size(
    spark, tmp_path, files_per_batch
):
    def write_and_stream(entity, *files):
        for file_rows in files:
            records = (
                {"record_id": id, "customer_id": id, "landed_at": day(offset)}
                for id, offset in file_rows
            )
            write_landing_file(tmp_path / entity, feed(entity, *records))
        return read_parquet_stream(
            spark, str(tmp_path / entity), ENTITY_SCHEMAS[entity], files_per_batch
        )

    buffer = PendingOrderBuffer(spark, str(tmp_path / "room"))
    orders_stream = write_and_stream("orders", [(1, 5), (2, 5), (3, 5), (4, 95)])
    buffer.admit(
        orders_stream,
        write_and_stream("customers", [(3, 99), (1, 20)], [(1, 0)], [(2, 9)]),
    )
    arrivals_before = buffer.arrivals.snapshot()
    buffer.admit(orders_stream, write_and_stream("customers", [(4, 100), (1, 100)]))
    assert collect_rows(
        buffer.released.read(), "customer_id", "status", "released_at"
    ) == multiset(
        (1, "ready", day(5)),
        (2, "waited", day(9)),
        (3, "expired", day(35)),
        (4, "waited", day(100)),
    )
    arrivals_after = buffer.arrivals.snapshot()
    assert set(arrivals_before.folders) < set(arrivals_after.folders)
    assert collect_rows(
        arrivals_after.read_appended(arrivals_before.version), "customer_id"
    ) == multiset((4,))
