"""Replay scenarios for dimension loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from starworks.operators.history import diff_tables
from starworks.plans import customers, products
from starworks.plans.star import (
    CHANGE_ORDER,
    CUSTOMER_KEY,
    PRODUCT_KEY,
    PRODUCT_ATTRIBUTES,
    FeedStar,
)
from starworks.replays.deliveries import (
    LAST_RUN,
    iter_deliveries,
    create_scratch_warehouse,
)
from starworks.sources.feeds import read_export, read_feed


def gold_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 1 customer dimension in two runs, each reading all silver customers.

    Existing customers are updated but keep their surrogate key and ``create_date``, so stored facts
    stay valid. New customers are assigned the next keys in customer ID order.
    """
    warehouse = create_scratch_warehouse(spark)
    for delivery in iter_deliveries(spark, data_dir):
        silver = warehouse.silver["customers"].append(delivery.silver("customers"))
        customers.load_dim_customers(
            silver.read(), warehouse.dim_customers, delivery.run_time
        )
    return warehouse.dim_customers.read().drop(*CHANGE_ORDER)


def dim_customers_merge_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the second delivery incrementally and return each customer with its merge action.

    The merge reads only the target table and the new rows. A late-arriving change that is older
    than the stored record is marked 'stale' and is not applied.
    """
    dimension = create_scratch_warehouse(spark).dim_customers
    for delivery in iter_deliveries(spark, data_dir):
        customers.merge_customer_changes(delivery.bronze("customers"), dimension)
    return dimension.read().drop("record_id")


def dim_customers_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension with inferred members for late-arriving customers.

    Every buyer has a surrogate key from their first order onward. A placeholder row is 'inferred'
    until the customer record arrives, then becomes 'resolved' and keeps the same key.
    """
    dimension = create_scratch_warehouse(spark).dim_customers
    for delivery in iter_deliveries(spark, data_dir):
        customers.load_with_placeholders(
            delivery.silver("customers"),
            delivery.silver("orders"),
            dimension,
            delivery.run_time,
        )
    return dimension.read().select(
        "customer_id", CUSTOMER_KEY, "email", "state", "status"
    )


def dim_customers_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer dimension with keys, effective and end dates and record status.

    Supports point-in-time lookups of a customer's name and contact details. Changes to city or
    state do not create a new version.
    """
    changes = read_feed(spark, data_dir, "customers")
    return customers.load_customer_history(
        changes, create_scratch_warehouse(spark).dim_customers
    ).read()


def customer_keys_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate legacy customer keys and assign new customers keys above the existing maximum.

    Allows migrating from a legacy warehouse without rekeying its facts. Existing keys never change,
    and gaps are not filled.
    """
    legacy_keys = read_export(spark, data_dir, "customer_keys")
    return customers.migrate_legacy_keys(
        legacy_keys, read_feed(spark, data_dir, "customers"), LAST_RUN
    )


def gold_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream silver into the SCD Type 2 product dimension, restarting between deliveries.

    Returns one row per version, valid from ``start_at`` (inclusive) to ``end_at`` (exclusive). The
    order in which changes arrive does not affect the result.
    """
    warehouse = create_scratch_warehouse(spark)
    for delivery in iter_deliveries(spark, data_dir):
        warehouse.silver["products"].append(delivery.silver("products"))
        warehouse.load_products()
    return warehouse.dim_products.read()


def dim_products_version_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild product versions with late-arriving changes, preserving their surrogate keys.

    Stable keys let facts reference a specific version. New versions get the next keys in sequence,
    and the keys of removed versions are never reused.
    """
    dimension = create_scratch_warehouse(spark).dim_products
    first, _ = iter_deliveries(spark, data_dir)
    products.load_keyed_versions(first.silver("products"), dimension)
    products.load_keyed_versions(
        FeedStar(spark, data_dir).silver("products"), dimension
    )
    return dimension.read().select(
        PRODUCT_KEY, "product_id", "start_at", "end_at", "price", "record_status"
    )


def dim_products_from_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 product history from full catalogue dumps.

    The source has no change feed, so changes are detected by comparing consecutive dumps. A product
    missing from a dump is marked 'removed', and gets a new version if it reappears.
    """
    dumps = read_export(spark, data_dir, "product_dumps")
    return products.load_dump_history(
        dumps, create_scratch_warehouse(spark).dim_products
    ).read()


def product_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row-level changes from overwriting the previous dump with the latest one.

    Lets consumers of a fully refreshed table process only the inserts, deletes and updates.
    """
    dumps = read_export(spark, data_dir, "product_dumps")
    dump_dates = dumps.select("dump_date").distinct().orderBy(desc("dump_date")).take(2)
    latest_date, previous_date, *_ = [row.dump_date for row in dump_dates] + [
        None,
        None,
    ]
    catalogue = create_scratch_warehouse(spark).silver["products"]
    old_snapshot = products.publish_catalogue_dump(dumps, previous_date, catalogue)
    products.publish_catalogue_dump(dumps, latest_date, catalogue)
    changes = diff_tables(
        old_snapshot.read(),
        spark.table(catalogue.name),
        ["product_id"],
        PRODUCT_ATTRIBUTES,
    )
    return changes.select(
        "product_id",
        "change",
        "changed_columns",
        col("old.price").alias("old_price"),
        col("new.price").alias("new_price"),
    )
