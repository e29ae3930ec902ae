"""Market basket analysis: find products that are frequently ordered together."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, size

from starworks.operators.itemsets import (
    find_frequent_pairs,
    find_frequent_itemsets,
    find_frequent_items,
)
from starworks.operators.joins import lookup_join
from starworks.plans.star import LINE_KEY, has_line_key
from starworks.sources.scratch import materialize_to_parquet


def _build_baskets(orders: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct (basket, item) rows of the orders, and the number of baskets."""
    items = orders.filter(has_line_key()).select(*LINE_KEY).toDF("basket", "item")
    items = materialize_to_parquet(items.distinct())
    return items, items.select("basket").distinct().count()


def compute_pair_lift(orders: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Return frequent product pairs with their lift (observed over expected co-occurrence)."""
    items, n_baskets = _build_baskets(orders)
    pairs = find_frequent_pairs(items, min_baskets)
    counts = find_frequent_items(items, min_baskets)
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs, counts.toDF(f"item_{side}", f"baskets_{side}"), [f"item_{side}"]
        )
    support_product = col("baskets_a").cast("double") * col("baskets_b")
    return pairs.withColumn(
        "lift", col("together").cast("double") * n_baskets / support_product
    ).withColumnsRenamed({"item_a": "product_a", "item_b": "product_b"})


def find_bundle_candidates(
    orders: DataFrame,
    min_baskets: int = 10,
    min_support: Fraction = Fraction(1, 10_000),
) -> DataFrame:
    """Return all product itemsets that meet both the minimum basket count and relative support."""
    items, n_baskets = _build_baskets(orders)
    return find_frequent_itemsets(
        items, max(min_baskets, math.ceil(n_baskets * min_support))
    ).select(
        array_join(col("items").cast("array<string>"), ",").alias("product_ids"),
        size("items").alias("set_size"),
        "baskets",
        "is_maximal",
    )
