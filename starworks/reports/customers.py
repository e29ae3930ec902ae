"""Reports on customer segmentation, purchase frequency and retention."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    substring,
    when,
)

from starworks.functions.amounts import MONEY_TYPE, sum_money, ratio, sum_units
from starworks.functions.dates import month_index, month_start
from starworks.operators.ordering import number_rows, running_total
from starworks.plans.star import (
    filter_valid_dates,
    with_category,
    filter_with_customer_id,
)
from starworks.sources.scratch import checkpoint_dataframe

# 2**14 registers per sketch: at most 16 KiB, with a standard error of 0.8%.
_SKETCH_BITS = 14


def count_by_domain(customers: DataFrame) -> DataFrame:
    """Count silver customer rows per email domain, with each domain's rank in ``place``."""
    counts = customers.groupBy("domains").agg(
        count("customer_id").alias("total_customers")
    )
    return number_rows(
        counts, [desc("total_customers"), asc_nulls_last("domains")], "place"
    )


def filter_by_domains(customers: DataFrame, domains: Sequence[str]) -> DataFrame:
    """Return the silver customer rows whose email domain exactly matches one of ``domains``."""
    return customers.filter(col("domains").isin(list(domains)))


def compute_rfm_metrics(lines: DataFrame, report_day: date) -> DataFrame:
    """Return each buyer's recency in days, order count and spend before ``report_day``."""
    return (
        filter_with_customer_id(filter_valid_dates(lines))
        .filter(col("day") < report_day)
        .groupBy("customer_id")
        .agg(
            datediff(lit(report_day), F.max("day")).alias("recency_days"),
            count_distinct("order_id").alias("order_count"),
            sum_money("total_amount").alias("spend"),
        )
    )


def compute_rfm_scores(rfm_df: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score recency, frequency and spend by the fraction of customers who rank strictly lower.

    Only the exact score thresholds are collected to the driver. Customers are then scored against
    them without a shuffle or sort.
    """
    rfm_df = checkpoint_dataframe(rfm_df)
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("order_count"),
        "m_score": col("spend"),
    }
    thresholds = _compute_score_thresholds(
        rfm_df, list(metrics.values()), num_buckets
    ).collect()
    scores = {}
    for index, (name, metric) in enumerate(metrics.items()):
        metric_thresholds = [row for row in thresholds if row.merit == index]
        candidate_scores = [
            when(metric >= row.value, row.grade) for row in metric_thresholds
        ]
        scores[name] = array_max(array(lit(1), *candidate_scores))
    return rfm_df.withColumns(scores)


def _compute_score_thresholds(
    rfm_df: DataFrame, metrics: Sequence[Column], num_buckets: int
) -> DataFrame:
    """Return the minimum ``value`` for each metric index (``merit``) and score (``grade``)."""
    customer_count = rfm_df.count()
    metric_values = posexplode(array(*(metric.cast(MONEY_TYPE) for metric in metrics)))
    counts = (
        rfm_df.select(metric_values.alias("merit", "value"))
        .groupBy("merit", "value")
        .count()
    )
    # The running total spans all metrics, so subtract the customer count once per preceding metric.
    count_below = (
        col("through") - col("count") - col("merit").cast("bigint") * customer_count
    )
    return (
        running_total(counts, ["merit", "value"], "count", "through")
        .withColumn("worse", count_below)
        .groupBy(
            "merit",
            expr(f"1 + {num_buckets} * worse div {max(customer_count, 1)}").alias(
                "grade"
            ),
        )
        .agg(F.min("value").alias("value"))
    )


def compute_cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    customer_months = (
        filter_with_customer_id(filter_valid_dates(lines))
        .groupBy("customer_id", month_start("day").alias("month"))
        .agg(F.sum("total_amount").alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    )
    age_months = month_index("month") - month_index("cohort")
    cohort_activity = customer_months.groupBy(
        "cohort", age_months.alias("age_months")
    ).agg(count("*").alias("active"), sum_money("revenue").alias("revenue"))
    cohort_size = F.max("active").over(Window.partitionBy("cohort"))
    return cohort_activity.select(
        "cohort",
        "age_months",
        "active",
        cohort_size.alias("cohort_size"),
        ratio(col("active"), cohort_size).alias("retention"),
        "revenue",
    )


def count_rolling_buyers(lines: DataFrame, window_days: int = 30) -> DataFrame:
    """Return daily buyers, plus exact distinct buyers and revenue over a trailing window.

    The window includes the current day. A customer is active from each purchase until their next,
    for at most ``window_days``. A customer's intervals never overlap, so they can be aggregated by
    start date and length before being exploded into days.
    """
    next_purchase = lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    active_intervals = (
        filter_valid_dates(lines)
        .groupBy("customer_id", "day")
        .agg(F.sum("total_amount").alias("revenue"))
        .withColumn("length", least(datediff(next_purchase, "day"), lit(window_days)))
        .groupBy("day", "length")
        .agg(count("customer_id").alias("buyers"), F.sum("revenue").alias("revenue"))
    )
    day_offset, buyers = col("age"), col("buyers")
    return (
        active_intervals.withColumn(
            "age", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy(date_add("day", day_offset).alias("day"))
        .agg(
            sum_units(when(day_offset == 0, buyers)).alias("buyers"),
            sum_units(when(day_offset < col("length"), buyers)).alias(
                f"buyers_{window_days}d"
            ),
            sum_money("revenue").alias(f"revenue_{window_days}d"),
        )
    )


def build_buyer_sketches(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of buyers per category and month, to be stored for reuse."""
    return (
        with_category(filter_with_customer_id(filter_valid_dates(lines)), products)
        .groupBy("category", month_start("day").alias("month"))
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("customer_id", _SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct buyers per category by month, year and 'all'."""
    month = col("month").cast("string")
    periods = array(substring(month, 1, 7), substring(month, 1, 4), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("category", "period")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
        )
    )
