"""Models trained on a directory of feed exports. Later orders are held out for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starworks.models.categories import predict_categories
from starworks.models.forecast import forecast_demand
from starworks.models.recommendations import recommend
from starworks.models.repeat_purchase import predict_repeat_purchases
from starworks.models.segments import segment_customers
from starworks.plans.stored import open_star
from starworks.reports.customers import compute_rfm_metrics
from starworks.reports.queries import REPORT_DAY

# First day of the holdout period for the predictive models.
CUTOFF = date(2024, 7, 1)


def customer_segments(
    spark: SparkSession, data_dir: str, report_day: date = REPORT_DAY
) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and spend (RFM).

    Use this to target data-driven segments instead of fixed tiers. Segment IDs are unordered
    labels.
    """
    return segment_customers(
        compute_rfm_metrics(open_star(spark, data_dir).lines, report_day)
    )


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, horizon_days: int = 184
) -> DataFrame:
    """Return each buyer's probability of reordering within six months, with the actual outcome.

    Use this to find customers at risk of churn. The model uses only orders before ``cutoff``.
    """
    return predict_repeat_purchases(
        open_star(spark, data_dir).lines, cutoff, horizon_days
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the top ten ranked product recommendations for each buyer.

    Recommendations are based on customers with similar purchase histories, and exclude products
    that the customer bought before ``cutoff``.
    """
    return recommend(open_star(spark, data_dir).lines, cutoff)


def category_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return forecast and actual units per category for 26 weeks.

    Use this for inventory planning. Trend and seasonality are fitted on the three years before
    ``cutoff``, which should be a Monday.
    """
    star = open_star(spark, data_dir)
    return forecast_demand(star.lines, star.products, cutoff)


def product_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every product, holding out the labels of IDs divisible by 5.

    Use this to impute missing categories. Compare ``predicted`` with ``label`` in the 'test' rows
    to estimate accuracy on the 'unlabelled' rows.
    """
    return predict_categories(
        open_star(spark, data_dir).products, col("product_id") % 5 == 0
    )
