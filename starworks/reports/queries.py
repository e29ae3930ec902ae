"""Report queries that run against a loaded warehouse or a directory of feed exports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from starworks.functions.rules import UPPER_CASE_RULE, register_text_rule
from starworks.operators.ordering import preview, rank_within
from starworks.plans.facts import with_product_version_as_of_order
from starworks.plans.star import CUSTOMER_ATTRIBUTES, LINE_KEY, get_current_customers
from starworks.plans.stored import open_star
from starworks.reports import customers
from starworks.schemas import RESCUED_DATA_COLUMN
from starworks.sources.scratch import new_scratch_path
from starworks.sources.tables import Table

REPORT_DAY = date(2025, 1, 1)
MAIN_DOMAINS = ("postbox.example", "quillmail.example", "inkwire.example")


def orders_rank_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver order rows with dense rank, rank and row number by amount within each year.

    Amounts 10, 10 and 5 get ``flag`` 1, 1, 2, ``rank_flag`` 1, 1, 3 and ``row_flag`` 1, 2, 3. Null
    amounts sort last, and rows with a null year are ranked as a separate group.
    """
    orders = open_star(spark, data_dir).silver("orders")
    orders = orders.select("record_id", "order_id", "year", "total_amount")
    return rank_within(
        orders, ["year"], "total_amount", ["record_id"]
    ).withColumnsRenamed(
        {"dense_rank": "flag", "rank": "rank_flag", "row_number": "row_flag"}
    )


def fact_orders_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line with the product's category and list price as of the order date.

    The point-in-time join prevents later price or category changes from affecting past sales. It
    uses the version valid at the start of the order date; unmatched lines are kept with nulls.
    """
    star = open_star(spark, data_dir)
    history = star.product_versions.select(
        "product_id", "start_at", "end_at", "category", "price"
    )
    return with_product_version_as_of_order(star.lines, history).select(
        *LINE_KEY,
        col("day").alias("order_date"),
        col("start_at").alias("version_start"),
        "category",
        col("price").alias("list_price"),
    )


def customers_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each customer and the number of rows dropped by deduplication.

    Shows what the dimension load will keep. All values come from the latest record, so nulls are
    not filled from older records.
    """
    bronze_df = (
        open_star(spark, data_dir)
        .bronze("customers")
        .drop("landed_at", RESCUED_DATA_COLUMN)
    )
    return get_current_customers(bronze_df, dropped_rows=count("*") - 1)


def customers_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten current customers with the lowest IDs.

    Provides a deterministic preview of the cleaned data.
    """
    current_df = open_star(spark, data_dir).customers
    return preview(
        current_df.select("customer_id", *CUSTOMER_ATTRIBUTES), ["customer_id"]
    )


def customer_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver customer rows per email domain, ranked by descending count.

    Shows the most common email providers and how many addresses are malformed. Every row with a
    customer ID is counted, so a customer with several changes is counted several times.
    """
    return customers.count_by_domain(open_star(spark, data_dir).silver("customers"))


def customers_by_domain(
    spark: SparkSession, data_dir: str, domains: Sequence[str] = MAIN_DOMAINS
) -> DataFrame:
    """Return the silver customer rows for the given email domains.

    Useful for provider-specific analysis. Domains must match exactly, including case and
    whitespace.
    """
    filtered_df = customers.filter_by_domains(
        open_star(spark, data_dir).silver("customers"), domains
    )
    return filtered_df.select(
        "record_id", "customer_id", "email", "full_name", "domains"
    )


def customer_value_scores(
    spark: SparkSession, data_dir: str, report_day: date = REPORT_DAY
) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value (RFM) from 1 to 5.

    Useful for targeting loyalty and win-back campaigns. Each score is the customer's quintile among
    all buyers, with 5 being the best. Tied values get the same score.
    """
    rfm_df = customers.compute_rfm_metrics(open_star(spark, data_dir).lines, report_day)
    return customers.compute_rfm_scores(rfm_df)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention for each monthly cohort of first-time buyers.

    Distinguishes customer acquisition from repeat purchases. ``age_months`` counts calendar months
    since the cohort month, and ``retention`` is the fraction of the cohort that bought at that age.
    """
    return customers.compute_cohort_retention(open_star(spark, data_dir).lines)


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily and trailing 30-day buyer counts, with trailing revenue.

    The rolling window smooths out daily fluctuations. Days without orders are included if their
    window contains at least one order line.
    """
    return customers.count_rolling_buyers(open_star(spark, data_dir).lines)


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per category and period from stored monthly sketches.

    Distinct counts are not additive, but sketches can be merged, so yearly and all-time rollups
    avoid rescanning the order lines. Estimates are typically within one percent.
    """
    star = open_star(spark, data_dir)
    sketches = Table(spark, new_scratch_path(spark))
    sketches.overwrite(customers.build_buyer_sketches(star.lines, star.products))
    return customers.estimate_distinct_buyers(sketches.read())


def products_brand_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all product rows with the brand uppercased by a text rule called from SQL.

    Full Unicode case mapping applies regardless of locale, so 'ß' becomes 'SS'. A null brand
    stays null.
    """
    register_text_rule(spark, "upper_case", UPPER_CASE_RULE)
    return spark.sql(
        "SELECT record_id, product_id, brand, upper_case(brand) AS brand_upper FROM {products}",
        products=open_star(spark, data_dir).bronze("products"),
    )
