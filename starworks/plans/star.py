"""Grain and deduplication rules for order lines, customers and product versions.

The feeds contain duplicates, corrections and out-of-order records. All loads and reports share
these definitions so that their results are consistent.
"""

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from starworks.functions.dates import day_of
from starworks.operators.dedupe import get_latest_records
from starworks.operators.history import versions_from_feed
from starworks.operators.joins import hash_lookup_join
from starworks.operators.sieve import split_candidate_duplicates
from starworks.plans.silver import CLEANERS
from starworks.sources.feeds import read_feed

LINE_KEY = ["order_id", "product_id"]
LINE_VALUE_COLUMNS = [
    "customer_id",
    "order_date",
    "quantity",
    "unit_price",
    "total_amount",
]
CUSTOMER_KEY = "dim_customer_key"
CUSTOMER_ATTRIBUTES = ["email", "city", "state", "domains", "full_name"]
PRODUCT_KEY = "dim_product_key"
PRODUCT_ATTRIBUTES = ["product_name", "category", "brand", "price"]

# Order lines are sequenced by arrival (later records are corrections), master data by change time.
DELIVERY_ORDER = ["record_id"]
CHANGE_ORDER = ["changed_at", "record_id"]

# The expectations that a product row must meet to reach the gold layer.
PRODUCT_RULES = {
    "rule 1": "product_id IS NOT NULL",
    "rule 2": "product_name IS NOT NULL",
}


def has_line_key() -> Column:
    """Return whether both ``order_id`` and ``product_id`` are non-null."""
    return col("order_id").isNotNull() & col("product_id").isNotNull()


def deduplicate_order_lines(orders: DataFrame) -> DataFrame:
    """Return the latest record for each order and product, by arrival order.

    Lines without duplicates are neither shuffled nor held in memory.
    """
    candidate_duplicates, unique_lines = split_candidate_duplicates(
        orders.filter(has_line_key()), LINE_KEY
    )
    return get_latest_records(
        candidate_duplicates, LINE_KEY, DELIVERY_ORDER
    ).unionByName(unique_lines)


def filter_valid_dates(lines: DataFrame) -> DataFrame:
    """Keep lines with a non-null ``order_date``, and add the date as ``day``."""
    return lines.filter(col("order_date").isNotNull()).withColumn(
        "day", day_of("order_date")
    )


def filter_with_customer_id(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``customer_id``."""
    return df.filter(col("customer_id").isNotNull())


def get_current_customers(customers: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest record for each customer; a null ``changed_at`` sorts as oldest."""
    return get_latest_records(
        filter_with_customer_id(customers), ["customer_id"], CHANGE_ORDER, **aggregates
    )


def filter_valid_products(products: DataFrame) -> DataFrame:
    """Keep product rows that pass ``PRODUCT_RULES`` and have a non-null ``changed_at``."""
    return products.filter(
        " AND ".join([*PRODUCT_RULES.values(), "changed_at IS NOT NULL"])
    )


def get_current_products(products: DataFrame) -> DataFrame:
    """Return the latest valid record for each product."""
    return get_latest_records(
        filter_valid_products(products), ["product_id"], CHANGE_ORDER
    )


def deduplicate_product_changes(products: DataFrame) -> DataFrame:
    """Keep the valid row with the highest ``record_id`` for each product and change time."""
    return get_latest_records(
        filter_valid_products(products), ["product_id", "changed_at"], DELIVERY_ORDER
    )


def product_versions(products: DataFrame) -> DataFrame:
    """Return the SCD Type 2 history of silver products, breaking ties by highest ``record_id``."""
    changes = filter_valid_products(products)
    history = versions_from_feed(
        changes, "product_id", "changed_at", DELIVERY_ORDER, PRODUCT_ATTRIBUTES
    )
    return history.select(
        "product_id", *PRODUCT_ATTRIBUTES, "discounted_price", "start_at", "end_at"
    )


def with_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add the current category of each line's product, or null for unknown products."""
    return hash_lookup_join(
        lines, products.select("product_id", "category"), ["product_id"]
    )


def with_state(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the current ``state`` of each line's customer, or null for unknown customers."""
    return hash_lookup_join(
        lines, customers.select("customer_id", "state"), ["customer_id"]
    )


class GoldStar(NamedTuple):
    """A consistent snapshot of the three gold tables from a single load."""

    dim_customers: DataFrame
    dim_products: DataFrame
    fact_orders: DataFrame


class FeedStar:
    """Star schema tables derived on the fly from a directory of feed exports.

    They include the gold table columns that reports use, so a report can run on either source.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def bronze(self, entity: str) -> DataFrame:
        """Return all raw rows of an entity."""
        return read_feed(self._spark, self._data_dir, entity)

    def silver(self, entity: str) -> DataFrame:
        """Return all cleaned rows of an entity."""
        return CLEANERS[entity](self.bronze(entity))

    @cached_property
    def lines(self) -> DataFrame:
        """One row per order line."""
        return deduplicate_order_lines(self.silver("orders"))

    @cached_property
    def customers(self) -> DataFrame:
        """One row per customer."""
        return get_current_customers(self.silver("customers"))

    @cached_property
    def products(self) -> DataFrame:
        """One row per product."""
        return get_current_products(self.silver("products"))

    @cached_property
    def product_versions(self) -> DataFrame:
        """One row per version of a product."""
        return product_versions(self.silver("products"))
