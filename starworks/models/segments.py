"""Customer segmentation using k-means on recency, frequency and spend (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, greatest, lit, log1p, stddev_pop

from starworks.functions.amounts import MONEY_TYPE
from starworks.sources.scratch import checkpoint_dataframe

_RFM_COLUMNS = ("recency_days", "order_count", "spend")


def segment_customers(
    rfm_df: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add a zero-based ``segment`` to each customer's RFM metrics, clipping negative spend to 0.

    The metrics are long-tailed, so they are log-transformed and standardised before clustering.
    """
    rfm_df = checkpoint_dataframe(
        rfm_df.withColumn("spend", greatest("spend", lit(0).cast(MONEY_TYPE)))
    )
    log_metrics = [log1p(name) for name in _RFM_COLUMNS]
    stats = rfm_df.agg(
        *(array(avg(col), stddev_pop(col)) for col in log_metrics)
    ).first()
    if stats[0][0] is None:
        return rfm_df.withColumn("segment", lit(0))

    scaled_metrics = [
        (col - mean) / stddev if stddev else lit(0.0)
        for col, (mean, stddev) in zip(log_metrics, stats, strict=True)
    ]
    features_df = rfm_df.withColumn("features", array_to_vector(array(*scaled_metrics)))
    model = KMeans(
        k=num_segments, seed=seed, predictionCol="segment", maxIter=50, tol=0.01
    ).fit(features_df)
    return model.transform(features_df).drop("features")
