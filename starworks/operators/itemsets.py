"""Exact frequent pair and itemset mining for baskets of any size.

The input has one row per ``basket`` and ``item`` and is scanned several times, so it should be
materialized. No basket is ever collected into a single row or task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_remove,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    element_at,
    explode,
    explode_outer,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from starworks.operators.joins import lookup_join, union_by_name
from starworks.operators.ordering import top_n_per_group
from starworks.sources.scratch import materialize_to_parquet, passes, staged

# These two settings only tune how work is distributed; neither affects the results.
_BLOCK_ITEMS = 64
_MAX_DEFERRED_BASKETS = 16

_SIDES = ("a", "b")


def find_frequent_items(items: DataFrame, min_baskets: int) -> DataFrame:
    """Return the items in at least ``min_baskets``, with their support count as ``baskets``."""
    counts = items.groupBy("item").agg(count("*").alias("baskets"))
    return counts.filter(col("baskets") >= min_baskets)


def find_frequent_pairs(items: DataFrame, min_baskets: int) -> DataFrame:
    """Return pairs ``item_a`` < ``item_b`` with support (``together``) of at least ``min_baskets``.

    Pair generation is quadratic in basket size, so each item defers its largest baskets, fewer than
    ``min_baskets`` of them. A frequent pair is still generated from its smallest shared basket,
    since both items have too many larger baskets to defer that one. The deferred baskets are then
    probed only for these candidate pairs, to complete their support counts.
    """
    items = lookup_join(
        items, find_frequent_items(items, min_baskets), ["item"], "left_semi"
    )
    sizes = items.groupBy("basket").agg(count("*").alias("size"))
    items = materialize_to_parquet(
        lookup_join(items, sizes.filter(col("size") > _BLOCK_ITEMS), ["basket"])
    )
    small_baskets = items.filter(isnull("size"))
    large_baskets = items.filter(isnotnull("size"))

    deferred = _largest_baskets(
        large_baskets, min(min_baskets - 1, _MAX_DEFERRED_BASKETS)
    )
    is_deferred = array_contains("aside", col("basket")).eqNullSafe(True)
    non_deferred = (
        lookup_join(large_baskets, deferred, ["item"])
        .filter(~is_deferred)
        .drop("aside")
    )
    candidates = _count_pairs(small_baskets.unionByName(non_deferred))
    return _add_deferred_baskets(candidates, deferred, large_baskets, min_baskets)


def _largest_baskets(items: DataFrame, n: int) -> DataFrame:
    """Collect each item's ``n`` largest baskets into the array column ``aside``."""
    largest = top_n_per_group(
        items, ["item"], [desc("size"), desc("basket")], n, "place"
    )
    return largest.groupBy("item").agg(collect_list("basket").alias("aside"))


def _add_deferred_baskets(
    candidates: DataFrame, deferred: DataFrame, items: DataFrame, min_baskets: int
) -> DataFrame:
    """Add each candidate pair's support from deferred baskets, and keep the frequent pairs."""
    for side in _SIDES:
        candidates = lookup_join(
            candidates, deferred.toDF(f"item_{side}", f"aside_{side}"), [f"item_{side}"]
        )
    deferred_baskets = array_union(
        *(coalesce(f"aside_{side}", array()) for side in _SIDES)
    )
    could_be_frequent = col("together") + size(deferred_baskets) >= min_baskets
    probes = candidates.filter(could_be_frequent).select(
        "item_a", "item_b", "together", explode_outer(deferred_baskets).alias("basket")
    )
    for side in _SIDES:
        membership = items.select(
            "basket",
            col("item").alias(f"item_{side}"),
            lit(True).alias(f"holds_{side}"),
        )
        probes = lookup_join(probes, membership, ["basket", f"item_{side}"])
    support = F.max("together") + count_if(col("holds_a") & col("holds_b"))
    pairs = probes.groupBy("item_a", "item_b").agg(support.alias("together"))
    return pairs.filter(col("together") >= min_baskets)


def _count_pairs(items: DataFrame) -> DataFrame:
    """Count pair co-occurrences with a salted self-join that splits large baskets into blocks."""
    num_blocks = coalesce(ceil(col("size") / _BLOCK_ITEMS), lit(1))
    all_salts = explode(sequence(lit(0), num_blocks - 1))
    item_salt = pmod(xxhash64("item"), num_blocks)
    left = items.select("basket", col("item").alias("item_a"), all_salts.alias("block"))
    right = items.select(
        "basket", col("item").alias("item_b"), item_salt.alias("block")
    )
    return (
        left.join(right, ["basket", "block"])
        .filter(col("item_a") < col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(count("*").alias("together"))
    )


def find_frequent_itemsets(items: DataFrame, min_baskets: int) -> DataFrame:
    """Return all itemsets of size two or more in at least ``min_baskets``, with ``is_maximal``.

    Each pass extends the itemsets by one item, using only frequent pairs in the same basket.
    """
    pairs = materialize_to_parquet(find_frequent_pairs(items, min_baskets))
    levels = [
        pairs.select(array("item_a", "item_b"), "together").toDF("items", "baskets")
    ]
    with staged(
        _pairs_by_basket(items, pairs, min_baskets)
    ) as basket_pairs, passes() as stage:
        basket_itemsets = basket_pairs.select(
            "basket", array("item_a", "item_b").alias("items")
        )
        while not levels[-1].isEmpty():
            prefixes = basket_itemsets.withColumn("item_a", element_at("items", -1))
            extensions = lookup_join(
                prefixes, basket_pairs, ["basket", "item_a"], "inner"
            )
            extended_itemset = array_append("items", col("item_b")).alias("items")
            candidates = stage(extensions.select("basket", extended_itemset))
            counts = candidates.groupBy("items").agg(count("*").alias("baskets"))
            levels.append(
                materialize_to_parquet(counts.filter(col("baskets") >= min_baskets))
            )
            basket_itemsets = lookup_join(
                candidates, levels[-1], ["items"], "left_semi"
            )

    itemsets = union_by_name(levels)
    subsets = transform("items", lambda item: array_remove("items", item))
    non_maximal = itemsets.select(
        explode(subsets).alias("items"), lit(False).alias("is_maximal")
    )
    return itemsets.join(non_maximal.distinct(), "items", "left").fillna(
        {"is_maximal": True}
    )


def _pairs_by_basket(items: DataFrame, pairs: DataFrame, min_baskets: int) -> DataFrame:
    """Return the baskets containing each frequent pair, joining on the less frequent item first."""
    counts = find_frequent_items(items, min_baskets)
    for side in _SIDES:
        pairs = lookup_join(
            pairs, counts.toDF(f"item_{side}", f"baskets_{side}"), [f"item_{side}"]
        )
    a = col("item_a")
    b = col("item_b")
    a_is_rarer = col("baskets_a") < col("baskets_b")
    oriented_pairs = pairs.select(
        when(a_is_rarer, a).otherwise(b).alias("item"),
        when(a_is_rarer, b).otherwise(a).alias("partner"),
    )
    candidates = lookup_join(items, oriented_pairs, ["item"], "inner")
    membership = items.withColumnRenamed("item", "partner")
    return lookup_join(
        candidates, membership, ["basket", "partner"], "left_semi"
    ).select(
        "basket",
        least("item", "partner").alias("item_a"),
        greatest("item", "partner").alias("item_b"),
    )
