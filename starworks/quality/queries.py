"""Data quality queries that run on a loaded warehouse or a folder of feed exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starworks.operators.expectations import Rules, compute_rule_metrics
from starworks.plans.facts import build_fact_rows
from starworks.plans.star import (
    CUSTOMER_KEY,
    PRODUCT_RULES,
    get_current_customers,
    get_current_products,
    deduplicate_order_lines,
)
from starworks.plans.stored import open_star
from starworks.quality import audits, profiles, quarantine, rescued, validation
from starworks.schemas import ENTITY_SCHEMAS, RESCUED_DATA_COLUMN
from starworks.sources.feeds import read_export
from starworks.sources.scratch import new_scratch_path
from starworks.sources.tables import Table


def star_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the three gold tables and null foreign keys in the fact table.

    Runs the post-load check on a stored star schema or on one derived from exports.
    Missing keys are reported but do not fail the job.
    """
    star = open_star(spark, data_dir)
    customers, fact = star.customers, star.lines
    if CUSTOMER_KEY not in fact.columns:
        # The counts do not depend on the key values, so skip surrogate key generation.
        customers = customers.withColumn(CUSTOMER_KEY, col("customer_id"))
        fact = build_fact_rows(star.silver("orders"), customers, star.product_versions)
    return validation.validate_star(customers, star.product_versions, fact)


def product_expectation_metrics(
    spark: SparkSession, data_dir: str, rules: Rules = PRODUCT_RULES
) -> DataFrame:
    """Count passing and failing product rows, per expectation and overall.

    Shows what the staging table would drop, so a new rule can be tested before it is enforced.
    """
    return compute_rule_metrics(open_star(spark, data_dir).bronze("products"), rules)


def orders_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid order rows to a quarantine table and read them back with their failed rules.

    Invalid rows are kept for repair instead of being dropped; valid rows go to an accepted table.
    Zero and negative numbers pass, since returns are negative.
    """
    scratch_dir = new_scratch_path(spark)
    accepted_table = Table(spark, f"{scratch_dir}/accepted")
    quarantine_table = Table(spark, f"{scratch_dir}/quarantine")
    orders = open_star(spark, data_dir).bronze("orders")
    quarantine.validate_and_quarantine(
        orders, quarantine.get_order_rules(), accepted_table, quarantine_table
    )
    return quarantine_table.read().drop("landed_at", "unit_price", RESCUED_DATA_COLUMN)


def fact_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer and product IDs in orders with no dimension row, and the affected revenue.

    Helps master data owners prioritize missing records. Lines without a customer ID are grouped
    into one row with a null ``natural_key``.
    """
    star = open_star(spark, data_dir)
    return validation.find_orphan_keys(
        deduplicate_order_lines(star.silver("orders")), star.customers, star.products
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile order row counts and amounts from bronze to the fact table.

    Explains why the fact table is smaller than the feed: a row is a 'copy', has 'no_key', is
    'superseded' by a correction or is 'loaded'. Counts and amounts add up to the feed totals.
    """
    return validation.reconcile_orders(open_star(spark, data_dir).silver("orders"))


def extended_amount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly discrepancies between billed totals and quantity times unit price.

    Discounts show up as 'under' and misplaced decimal points as large discrepancies. A line missing
    any of the three values is 'incomplete'.
    """
    return validation.summarize_amount_discrepancies(open_star(spark, data_dir).lines)


def fact_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source record lineage of each fact row.

    Use it to trace a disputed value to its source batches. ``source_records`` counts the line's
    distinct record IDs, and ``last_input`` is the latest arrival time of the records in use.
    """
    star = open_star(spark, data_dir)
    dimensions = get_current_customers(star.silver("customers")), get_current_products(
        star.silver("products")
    )
    return validation.build_line_lineage(star.silver("orders"), *dimensions)


def merge_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with duplicate merge keys, whether their values match or conflict.

    A plain merge would reject or duplicate these keys. A 'copy' repeats one record, a 'resent' line
    has the same values under new record IDs, and a 'conflict' has different values.
    """
    return audits.classify_duplicate_lines(open_star(spark, data_dir).bronze("orders"))


def product_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with conflicting changes at the same timestamp or out-of-order changes.

    Both make history unreliable: conflicts are resolved only by arrival order, and a late record
    rewrites versions that reports have already used.
    """
    return audits.find_sequence_violations(
        open_star(spark, data_dir).bronze("products")
    )


def customer_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null, duplicate, one-to-many and many-to-one mappings in the legacy customer key table.

    Run it before migrating another warehouse's keys. A valid table returns no rows; gaps in the key
    sequence are allowed.
    """
    return audits.find_key_violations(read_export(spark, data_dir, "customer_keys"))


def order_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines billed at over ten times, or under a tenth of, the product's median unit amount.

    Catches misplaced decimal points. Uses the exact median, which is robust to outliers.
    Returns and products with fewer than five lines are excluded.
    """
    return audits.find_amount_outliers(open_star(spark, data_dir).lines)


def rescued_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields in each entity's rescued data and the share of rows containing them.

    Shows what silver will drop, and therefore which columns to add to the schema. Text that is not
    a JSON object is counted under a null ``field_name``.
    """
    star = open_star(spark, data_dir)
    return rescued.count_rescued_fields(
        {name: star.bronze(name) for name in ENTITY_SCHEMAS}
    )


def orders_recover_rescued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order rows with null quantities and totals filled from their rescued data.

    Only plain numeric strings are used, so '3 pcs' and '12,50' stay null. Non-null values are
    never overwritten.
    """
    return rescued.recover_order_values(
        open_star(spark, data_dir).bronze("orders")
    ).select(
        "record_id", "order_id", "product_id", "quantity", "total_amount", "recovered"
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, cardinality, skew and string lengths of order, customer and product columns.

    All statistics are exact. A ``top_count`` close to the row count suggests a default value or a
    hot key that would skew a join.
    """
    star = open_star(spark, data_dir)
    entities = ("orders", "customers", "products")
    return profiles.profile_columns(
        {entity: star.bronze(entity) for entity in entities}
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare files from the newer and older order exporters with the expected schema.

    Helps decide whether to evolve the schema or rescue the data. ``filled_rows`` and ``first_seen``
    show how many rows a difference affects and when it first appeared.
    """
    expected_schema = (
        read_export(spark, data_dir, "raw_orders").drop(RESCUED_DATA_COLUMN).schema
    )
    exporters = ("wide", "text")
    sources = {
        name: read_export(spark, data_dir, f"raw_orders_{name}") for name in exporters
    }
    return profiles.build_schema_drift_report(expected_schema, sources)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and products that account for roughly 0.5% or more of all order rows.

    Gives early warning of skew and shared accounts, in one scan without shuffling the rows.
    """
    orders = open_star(spark, data_dir).bronze("orders")
    return profiles.find_hot_keys(orders, ["customer_id", "product_id"])
