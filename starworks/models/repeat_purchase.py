"""Repeat purchase prediction using logistic regression on each customer's order dates."""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    log1p,
    when,
)

from starworks.plans.star import filter_valid_dates, filter_with_customer_id
from starworks.sources.scratch import checkpoint_dataframe

_RECENT_DAYS = (91, 182, 365)

# Added to a customer's active span so that a single order does not imply a daily order rate.
_SPAN_PRIOR_DAYS = 90


def predict_repeat_purchases(
    lines: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Predict whether each existing buyer orders again within ``horizon_days`` from ``cutoff``.

    The model is trained on features as of one horizon earlier, whose labels are known by the
    cutoff. ``bought`` is the actual outcome, for evaluation; it does not affect ``probability``.
    """
    train_cutoff = cutoff - timedelta(days=horizon_days)
    examples = checkpoint_dataframe(
        _build_examples(lines, [train_cutoff, cutoff], horizon_days)
    )
    train_df = examples.filter(col("asked_on") == train_cutoff)
    scoring_df = examples.filter(col("asked_on") == cutoff)

    total, positives = train_df.agg(count("*"), count_if("bought")).first()
    if 0 < positives < total:
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, predictionCol="probability"
        )
        model = regression.fit(
            train_df.withColumn("label", col("bought").cast("double"))
        )
        scoring_df = model.transform(scoring_df)
    else:
        scoring_df = scoring_df.withColumn(
            "probability", lit((positives + 1) / (total + 2))
        )
    return scoring_df.select("customer_id", "probability", "bought")


def _build_examples(
    lines: DataFrame, as_of_dates: list[date], horizon_days: int
) -> DataFrame:
    """Build each buyer's point-in-time features and label for each of ``as_of_dates``."""
    order_days = (
        filter_with_customer_id(filter_valid_dates(lines))
        .select("customer_id", "day")
        .distinct()
    )
    days_ago = datediff("asked_on", "day")
    past_order_age = when(days_ago > 0, days_ago)
    recency = F.min(past_order_age)
    tenure = F.max(past_order_age)
    frequency = count(past_order_age)
    missed_orders = recency * frequency / (tenure - recency + _SPAN_PRIOR_DAYS)
    recent_counts = [count_if(past_order_age <= lookback) for lookback in _RECENT_DAYS]
    features = map(log1p, [recency, tenure, frequency, missed_orders, *recent_counts])
    return (
        order_days.withColumn("asked_on", explode(lit(as_of_dates)))
        .groupBy("customer_id", "asked_on")
        .agg(
            when(frequency > 0, array(*features)).alias("features"),
            bool_or(days_ago.between(1 - horizon_days, 0)).alias("bought"),
        )
        .filter(col("features").isNotNull())
        .withColumn("features", array_to_vector("features"))
    )
