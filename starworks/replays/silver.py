"""Replay scenarios for silver jobs. Each overwrites its table and reads it back by name."""

from pyspark.sql import DataFrame, SparkSession

from starworks.functions.rules import register_discount
from starworks.plans.silver import overwrite_silver
from starworks.replays.deliveries import create_scratch_warehouse
from starworks.sources.feeds import read_feed


def _publish_silver(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    silver = create_scratch_warehouse(spark).silver[entity]
    overwrite_silver(entity, read_feed(spark, data_dir, entity), silver)
    return spark.table(silver.name)


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order rows with the order date parsed and its year added.

    Dates that do not exactly match ``yyyy-MM-dd`` become null instead of failing the job.
    Duplicates and corrections are retained for the gold layer to resolve.
    """
    return _publish_silver(spark, data_dir, "orders")


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customer rows with email domain and full name added.

    ``domains`` is null for an email without '@', and ``full_name`` is null if either name is null.
    """
    return _publish_silver(spark, data_dir, "customers")


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """All product rows with a discounted price; SQL gets the same rule as ``discount(price)``.

    The price is not rounded, and rows without an id or a name stay until the expectations see them.
    """
    register_discount(spark)
    return _publish_silver(spark, data_dir, "products")


def silver_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all region rows into silver, reading the bronze table by name.

    Regions need no cleaning; only the rescued data column is dropped.
    """
    warehouse = create_scratch_warehouse(spark)
    bronze = warehouse.bronze["regions"]
    silver = warehouse.silver["regions"]
    bronze.append(read_feed(spark, data_dir, "regions"))
    overwrite_silver("regions", spark.table(bronze.name), silver)
    return spark.table(silver.name)
