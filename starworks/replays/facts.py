"""Replay scenarios for fact table loads and their downstream datasets."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, struct

from starworks.functions.amounts import sum_money, sum_units
from starworks.functions.dates import day_of
from starworks.operators.joins import lookup_join, union_by_name
from starworks.operators.sieve import split_candidate_matches
from starworks.plans import facts
from starworks.plans.customers import load_customer_history, load_dim_customers
from starworks.plans.facts import FOREIGN_KEYS, UNKNOWN_MEMBER
from starworks.plans.history_star import HistoryStar
from starworks.plans.products import load_keyed_versions
from starworks.plans.sample import write_sample
from starworks.plans.star import (
    LINE_KEY,
    FeedStar,
    deduplicate_order_lines,
    product_versions,
)
from starworks.plans.summary import RevenueSummary
from starworks.plans.warehouse import Warehouse
from starworks.replays.deliveries import (
    Delivery,
    iter_deliveries,
    create_scratch_warehouse,
)
from starworks.session import run_concurrently
from starworks.sources.feeds import read_feed
from starworks.sources.merged import MergedTable
from starworks.sources.scratch import new_scratch_path
from starworks.sources.tables import Table

_MEASURES = ["quantity", "unit_price", "extended_amount"]
_HISTORY_FACT_COLUMNS = [*LINE_KEY, *FOREIGN_KEYS, "order_date", *_MEASURES]


def _dimensions(warehouse: Warehouse, *so_far: Delivery) -> list[DataFrame]:
    """Load and return the customer and product dimensions as of the last delivery in ``so_far``."""
    latest_delivery = so_far[-1]
    product_history = product_versions(
        union_by_name(delivery.silver("products") for delivery in so_far)
    )
    customer_changes = latest_delivery.silver("customers")
    snapshots = run_concurrently(
        warehouse.spark,
        partial(
            load_dim_customers,
            customer_changes,
            warehouse.dim_customers,
            latest_delivery.run_time,
        ),
        partial(warehouse.dim_products.overwrite, product_history),
    )
    return [snapshot.read() for snapshot in snapshots]


def gold_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order fact table with dimension keys from one delivery, then merge in the next.

    The grain is one row per order line. A foreign key is null until its dimension member arrives.
    The product key is the product ID, which is shared by all versions of the product.
    """
    warehouse = create_scratch_warehouse(spark)
    deliveries = []
    for delivery in iter_deliveries(spark, data_dir):
        deliveries.append(delivery)
        run_concurrently(
            spark,
            partial(_dimensions, warehouse, *deliveries),
            partial(warehouse.silver["orders"].append, delivery.silver("orders")),
        )
        warehouse.load_orders()
    value_columns = ["order_date", "year", *_MEASURES, "total_amount"]
    return warehouse.fact_orders.read().select(*LINE_KEY, *FOREIGN_KEYS, *value_columns)


def fact_orders_history_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with the keys of the SCD Type 2 versions valid on their order date.

    Joining on these surrogate keys gives point-in-time names and prices without a date predicate.
    """
    warehouse = create_scratch_warehouse(spark)
    star = FeedStar(spark, data_dir)
    customer_changes = read_feed(spark, data_dir, "customers")
    customers, products = run_concurrently(
        spark,
        partial(load_customer_history, customer_changes, warehouse.dim_customers),
        partial(load_keyed_versions, star.silver("products"), warehouse.dim_products),
    )
    fact_df = facts.with_history_keys(star.lines, customers.read(), products.read())
    return fact_df.select(*_HISTORY_FACT_COLUMNS)


def history_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table of an SCD Type 2 star after a second load with late-arriving changes.

    Remaining versions keep their surrogate keys and new versions get the next keys in sequence.
    Existing order lines are rekeyed to the version that now covers their order date.
    """
    history_star = HistoryStar(spark, new_scratch_path(spark))
    for delivery in iter_deliveries(spark, data_dir):
        dimension_changes = delivery.bronze("customers"), delivery.silver("products")
        star = history_star.load(delivery.silver("orders"), *dimension_changes)
    return star.fact_orders.select(*_HISTORY_FACT_COLUMNS)


def fact_late_dimension_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines loaded with the unknown member key (-1), after a late-arriving dimension repair.

    The -1 key supports tools that cannot join on null keys. The repair does not reread source
    orders. ``repaired`` is the number of foreign keys resolved on each line.
    """
    warehouse = create_scratch_warehouse(spark)
    fact = warehouse.fact_orders
    first, second = iter_deliveries(spark, data_dir)
    orders = first.silver("orders")
    initial_snapshot = facts.load_fact(
        orders, *_dimensions(warehouse, first), fact, UNKNOWN_MEMBER
    )
    repaired_snapshot = facts.repair_fact(
        *_dimensions(warehouse, first, second), fact, UNKNOWN_MEMBER
    )

    unresolved_df = initial_snapshot.read().filter(
        facts.has_unknown_member(UNKNOWN_MEMBER)
    )
    before_df = unresolved_df.select(*LINE_KEY, struct(*FOREIGN_KEYS).alias("before"))
    repaired_count = sum(
        (col(key) != col("before")[key]).cast("int") for key in FOREIGN_KEYS
    )
    after_df, _ = split_candidate_matches(repaired_snapshot.read(), before_df, LINE_KEY)
    joined_df = after_df.join(before_df, LINE_KEY)
    return joined_df.select(
        *LINE_KEY, "customer_id", *FOREIGN_KEYS, repaired_count.alias("repaired")
    )


def fact_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts and updates logged when merging the second delivery into the fact table.

    Downstream systems can consume this change log instead of rescanning the fact table. Lines that
    were resent unchanged are excluded.
    """
    root = new_scratch_path(spark)
    fact = MergedTable(spark, f"{root}/fact", partition_by="year")
    change_log = Table(spark, f"{root}/changes")
    first, second = iter_deliveries(spark, data_dir)
    fact.overwrite(facts.extract_bronze_lines(first.bronze("orders")))
    batch = facts.extract_bronze_lines(second.bronze("orders"))
    facts.merge_and_log_changes(batch, fact, change_log, second.number)
    return change_log.read().drop("delivery")


def fact_backfill_year(
    spark: SparkSession, data_dir: str, year: int = 2023
) -> DataFrame:
    """Load the fact table from the first delivery, then backfill one year from the full feed.

    Restates a single year while leaving the other partitions as previously reported.
    """
    columns = [
        *LINE_KEY,
        "record_id",
        day_of("order_date"),
        "year",
        "quantity",
        "total_amount",
    ]
    fact = MergedTable(spark, new_scratch_path(spark), partition_by="year")
    first, _ = iter_deliveries(spark, data_dir)
    fact.overwrite(deduplicate_order_lines(first.silver("orders")).select(*columns))
    return facts.backfill_year(
        FeedStar(spark, data_dir).lines.select(*columns), fact, year
    ).read()


def summary_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by month and state before and after an incremental refresh.

    The refresh applies only the second delivery. It retracts the old values of corrected lines and
    reassigns the revenue of customers who changed state, so the result matches a full recompute.
    """
    summary = RevenueSummary(spark, new_scratch_path(spark))
    old_snapshot, new_snapshot = (
        summary.refresh(delivery.silver("orders"), delivery.silver("customers"))
        for delivery in iter_deliveries(spark, data_dir)
    )
    old_df = old_snapshot.read().withColumnsRenamed(
        {"line_count": "old_lines", "revenue": "old_revenue"}
    )
    return (
        union_by_name([old_df, new_snapshot.read()])
        .groupBy("month", "state")
        .agg(
            sum_units("old_lines").alias("old_lines"),
            sum_money("old_revenue").alias("old_revenue"),
            sum_units("line_count").alias("line_count"),
            sum_money("revenue").alias("revenue"),
        )
    )


def star_sample(
    spark: SparkSession, data_dir: str, rate: float = 0.1, seed: int = 0
) -> DataFrame:
    """Write a star schema sample and return line count, product count and revenue per customer.

    Gives developers a small dataset that preserves join relationships. The same seed always selects
    the same customers.
    """
    star = FeedStar(spark, data_dir)
    path = new_scratch_path(spark)
    sample = write_sample(star.customers, star.lines, star.products, path, rate, seed)
    known_products = sample.products.select(
        "product_id", col("product_id").alias("known_product")
    )
    lines = lookup_join(sample.lines, known_products, ["product_id"])
    return (
        union_by_name([sample.customers.select("customer_id"), lines])
        .groupBy("customer_id")
        .agg(
            count("order_id").alias("line_count"),
            count_distinct("known_product").alias("known_products"),
            sum_money("total_amount").alias("revenue"),
        )
    )
