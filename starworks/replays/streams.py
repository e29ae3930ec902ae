"""Replay scenarios for streaming jobs. Each stops after a delivery and resumes from a checkpoint."""

from pyspark.sql import DataFrame, SparkSession

from starworks.functions.dates import day_of
from starworks.plans.star import CUSTOMER_KEY, CUSTOMER_ATTRIBUTES, LINE_KEY, FeedStar
from starworks.replays.deliveries import Delivery, iter_deliveries
from starworks.schemas import ENTITY_SCHEMAS
from starworks.sources.files import read_parquet_stream
from starworks.sources.merged import MergedTable
from starworks.sources.scratch import new_scratch_path
from starworks.sources.tables import Table
from starworks.streaming import orders
from starworks.streaming.customers import maintain_dim_customers
from starworks.streaming.waiting_room import PendingOrderBuffer


def _landed(delivery: Delivery, root: str, entity: str) -> DataFrame:
    """Write the delivery's files to the entity's directory and read that directory as a stream."""
    delivery.land(f"{root}/bronze", entity)
    return read_parquet_stream(
        delivery.spark, f"{root}/bronze/{entity}", ENTITY_SCHEMAS[entity]
    )


def stream_silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append streamed orders to silver, deduplicating retried records.

    Keeps silver current without overwriting the table. Corrections are retained, and late-arriving
    rows are never dropped.
    """
    root = new_scratch_path(spark)
    silver = Table(spark, f"{root}/silver", partition_by="year")
    for delivery in iter_deliveries(spark, data_dir):
        orders.maintain_silver_orders(_landed(delivery, root, "orders"), silver)
    id_columns = ["record_id", "order_id", "customer_id", "product_id"]
    measures = ["quantity", "unit_price", "total_amount"]
    return silver.read().select(*id_columns, "order_date", "year", *measures)


def stream_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each micro-batch of the change stream into the SCD Type 1 customer dimension.

    A customer is assigned a surrogate key when first seen. Replayed batches and late-arriving
    changes older than the stored record have no effect.
    """
    root = new_scratch_path(spark)
    dimension = MergedTable(spark, f"{root}/dim_customers")
    for delivery in iter_deliveries(spark, data_dir):
        maintain_dim_customers(
            _landed(delivery, root, "customers"), dimension, delivery.run_time
        )
    return dimension.read().select(
        "customer_id", CUSTOMER_KEY, *CUSTOMER_ATTRIBUTES, "changed_at"
    )


def stream_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed order lines into a denormalized dashboard table.

    Each line is enriched with the customer's state and the product's category and brand, so
    dashboards need no joins. A correction overwrites the existing line.
    """
    root = new_scratch_path(spark)
    star = FeedStar(spark, data_dir)
    flat_orders = MergedTable(spark, f"{root}/flat", partition_by="year")
    for delivery in iter_deliveries(spark, data_dir):
        stream = _landed(delivery, root, "orders")
        orders.maintain_flat_orders(stream, star.customers, star.products, flat_orders)
    attributes = ["state", "category", "brand"]
    return flat_orders.read().select(
        *LINE_KEY,
        "customer_id",
        day_of("order_date"),
        *attributes,
        "quantity",
        "total_amount",
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain revenue per order date, accounting for late-arriving rows and corrections.

    A correction retracts the line's previous contribution, even if it was on a different date.
    Dates with no remaining lines are removed.
    """
    root = new_scratch_path(spark)
    ledger = Table(spark, f"{root}/ledger")
    totals = Table(spark, f"{root}/totals")
    for delivery in iter_deliveries(spark, data_dir):
        orders.maintain_daily_revenue(_landed(delivery, root, "orders"), ledger, totals)
    return totals.read()


def stream_delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing keys, invalid dates, rescued data and late rows in the order stream by week.

    Shows when an exporter's data quality began to degrade. Rows are grouped by arrival week, and a
    row is late if it landed more than seven days after its order date.
    """
    root = new_scratch_path(spark)
    metrics = Table(spark, f"{root}/metrics")
    for delivery in iter_deliveries(spark, data_dir):
        orders.monitor_deliveries(_landed(delivery, root, "orders"), metrics)
    return metrics.read()


def stream_orders_await_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer each order record until its customer arrives or a 30-day timeout expires.

    Intended for consumers that must not see an order before its customer. Every record is returned:
    ``status`` indicates whether it was buffered, and ``released_at`` is its release time.
    """
    root = new_scratch_path(spark)
    order_buffer = PendingOrderBuffer(spark, f"{root}/waiting_room")
    for delivery in iter_deliveries(spark, data_dir):
        order_buffer.admit(
            _landed(delivery, root, "orders"), _landed(delivery, root, "customers")
        )
    return order_buffer.close().read().drop("landed_at")
