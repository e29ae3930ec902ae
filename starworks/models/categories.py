"""Predict product categories from the brand and the words in the product name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    count_distinct,
    explode_outer,
    lit,
    lower,
    max_by,
    regexp_extract_all,
    struct,
    when,
)

from starworks.functions.text import normalize_text
from starworks.operators.joins import lookup_join
from starworks.sources.scratch import materialize_to_parquet

_WORD_PATTERN = r"[\p{L}\p{M}]+"

# Votes are scaled to integers so that their sum does not depend on aggregation order.
_VOTE_SCALE = 1_000_000


def predict_categories(products: DataFrame, is_held_out: Column) -> DataFrame:
    """Return each product's normalized category ``label``, its ``role`` and a ``predicted`` label.

    Each feature (word or brand) votes for its most frequent label in the training set, weighted by
    label purity. Products with no known features fall back to the most frequent label overall.
    """
    label = col("label")
    role = (
        when(label.isNull(), "unlabelled").when(is_held_out, "test").otherwise("train")
    )
    words = regexp_extract_all(lower("product_name"), lit(_WORD_PATTERN), 0)
    brand = concat(lit("brand "), normalize_text("brand"))
    features = materialize_to_parquet(
        products.withColumn("label", normalize_text("category")).select(
            "product_id",
            "label",
            role.alias("role"),
            explode_outer(array_distinct(array_append(words, brand))).alias("clue"),
        )
    )
    train_features = features.filter(col("role") == "train")

    freq = col("count")
    votes = (
        train_features.groupBy("clue", "label")
        .count()
        .groupBy("clue")
        .agg(
            _argmax("label", freq).alias("choice"),
            (F.pow(F.max(freq) / (F.sum(freq) + 1), 2) * _VOTE_SCALE)
            .cast("bigint")
            .alias("vote"),
        )
    )
    label_counts = train_features.groupBy("label").agg(
        count_distinct("product_id").alias("count")
    )
    majority_label = label_counts.agg(_argmax("label", freq)).scalar()
    return (
        lookup_join(features, votes, ["clue"])
        .groupBy("product_id", "label", "role", "choice")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("product_id", "label", "role")
        .agg(_argmax("choice", col("votes")).alias("predicted"))
        .withColumn("predicted", coalesce("predicted", majority_label))
    )


def _argmax(column: str, score: Column) -> Column:
    return max_by(column, struct(score, column))
