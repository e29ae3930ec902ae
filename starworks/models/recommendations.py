"""Product recommendations based on product groups clustered from co-purchases.

A product's score is its buyer count, weighted by the customer's affinity for its group relative to
other customers. The ranking within a group is therefore the same for everyone: if a customer has
bought ``n`` of its products, their top ``k`` unpurchased ones are among its first ``n + k``. This
gives exact top-k results from short candidate lists, without a customer-product cross join.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    bool_and,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    nullif,
    sequence,
    sqrt,
    try_divide,
    zip_with,
)

from starworks.operators.joins import (
    hash_lookup_join,
    repartition_by_keys,
    union_by_name,
)
from starworks.operators.ordering import rank_within, top_n_per_group
from starworks.plans.star import filter_valid_dates, filter_with_customer_id
from starworks.sources.scratch import materialize_to_parquet

# Group of all products, used as the fallback for groups that a customer has never bought from.
_GLOBAL_GROUP = -1

# Smoothing prior: each customer gets this many pseudo-purchases with average group affinity.
_PRIOR_PURCHASES = 10

# Votes are scaled to integers so that their sum does not depend on aggregation order.
_VOTE_SCALE = 1_000_000

_PLACES_PER_PAGE = 1000
_CANDIDATES_PER_TASK = 1_000_000
_PURCHASES_PER_TASK = 500_000


def recommend(
    lines: DataFrame, cutoff: date, offers: int = 10, groups: int = 24, passes: int = 3
) -> DataFrame:
    """Rank each buyer's top unpurchased products, using only purchases before ``cutoff``."""
    history = filter_with_customer_id(filter_valid_dates(lines)).filter(
        col("day") < cutoff
    )
    keys = ["customer_id", "product_id"]
    history = materialize_to_parquet(
        repartition_by_keys(history.select(*keys), *keys).distinct()
    )
    products = _cluster_products(history, groups, passes)

    rankings = products.withColumn("group", explode(array("group", lit(_GLOBAL_GROUP))))
    rankings = rank_within(rankings.dropna(), ["group"], "buyers", ["product_id"])
    candidate_ranks = _generate_candidate_ranks(history, products, offers)
    join_keys = ["group", "row_number"]
    on_first_page = col("row_number") <= _PLACES_PER_PAGE
    # Nearly all candidates are on the first page. One page per group is small enough to broadcast.
    first_page = candidate_ranks.filter("page = 1").join(
        broadcast(rankings.filter(on_first_page)), join_keys
    )
    later_pages = hash_lookup_join(
        candidate_ranks.filter("page > 1"), rankings, join_keys, "inner"
    )
    scored = union_by_name([first_page, later_pages]).select(
        "customer_id", "product_id", (col("buyers") * col("taste")).alias("score")
    )
    num_partitions = history.count() * offers // _CANDIDATES_PER_TASK + 1
    # Range partitioning co-locates a customer's candidates, so only the best are shuffled again.
    unpurchased = (
        union_by_name([scored, history])
        .repartitionByRange(
            max(num_partitions, lines.sparkSession.sparkContext.defaultParallelism),
            *keys,
        )
        .groupBy(*keys)
        .agg(
            F.max("score").alias("score"), bool_and(isnotnull("score")).alias("is_new")
        )
        .filter("is_new")
    )
    top_products = top_n_per_group(
        unpurchased, ["customer_id"], [desc("score"), "product_id"], offers, "place"
    )
    return top_products.select("customer_id", "place", "product_id")


def _cluster_products(history: DataFrame, groups: int, passes: int) -> DataFrame:
    """Return each product's ``buyers`` and ``group``, seeding each group with a best seller."""
    products = history.groupBy("product_id").agg(count("*").alias("buyers"))
    seeds = products.orderBy(desc("buyers"), "product_id").take(groups)
    seed_ids = lit([row.product_id for row in seeds]).cast("array<bigint>")
    seed_position = nullif(array_position(seed_ids, col("product_id")), lit(0))
    products = products.withColumn("group", (seed_position - 1).cast("int"))
    for iteration in range(passes):
        products = _reassign_groups(
            history, products, groups, keeps_own_vote=iteration == 0
        )
    return products


def _count_purchases_by_group(purchases: DataFrame, groups: int) -> DataFrame:
    counts = array(*(count_if(col("group") == group) for group in range(groups)))
    return purchases.groupBy("customer_id").agg(
        counts.alias("bought_in"), count("product_id").alias("bought")
    )


def _reassign_groups(
    history: DataFrame, products: DataFrame, groups: int, keeps_own_vote: bool
) -> DataFrame:
    """Reassign each product to the group with the highest Pearson residual of buyer votes.

    Each buyer has one vote, split across groups in proportion to their purchases, so high-volume
    accounts get no extra weight. The purchase of the product itself counts only if
    ``keeps_own_vote``, which keeps the seeds in their groups while other products are unassigned.
    """
    # Limit rows per partition, since a task holds one value per group for each buyer and product.
    # Purchases are deduplicated, so the catalogue size bounds the rows of any one buyer.
    min_partitions = history.count() // _PURCHASES_PER_TASK
    purchases = hash_lookup_join(history, products, ["product_id"])
    purchases = repartition_by_keys(purchases, "customer_id", at_least=min_partitions)
    purchase_counts = _count_purchases_by_group(purchases, groups)

    def sum_votes(group: int) -> Column:
        own_vote = (
            lit(0) if keeps_own_vote else col("group").eqNullSafe(group).cast("int")
        )
        share = (col("bought_in")[group] - own_vote) / col("bought")
        return F.sum(floor(share * _VOTE_SCALE))

    product_votes = materialize_to_parquet(
        purchases.join(purchase_counts.hint("shuffle_hash"), "customer_id")
        .groupBy("product_id")
        .agg(
            count("*").alias("buyers"),
            array(*map(sum_votes, range(groups))).alias("votes"),
        )
    )
    totals = product_votes.agg(
        *(F.sum(col("votes")[group]) for group in range(groups))
    ).first()
    grand_total = sum(total or 0 for total in totals)
    shares = lit([total / grand_total if total else 0.0 for total in totals])

    def pearson_residual(observed: Column, share: Column) -> Column:
        expected = col("cast") * share
        return try_divide(observed - expected, sqrt(expected))

    residuals = col("surprises")
    return materialize_to_parquet(
        product_votes.withColumn(
            "cast", aggregate("votes", lit(0.0), lambda acc, x: acc + x)
        )
        .withColumn("surprises", zip_with("votes", shares, pearson_residual))
        .select(
            "product_id",
            "buyers",
            (array_position(residuals, array_max(residuals)) - 1)
            .cast("int")
            .alias("group"),
        )
    )


def _generate_candidate_ranks(
    history: DataFrame, products: DataFrame, offers: int
) -> DataFrame:
    """Generate the ranks in each group that could hold one of a customer's recommendations."""
    # One row per product group, so it is small enough to broadcast.
    shares = products.groupBy("group").agg(F.sum("buyers").alias("buyers"))
    shares = shares.select(
        "group", (col("buyers") / products.agg(F.sum("buyers")).scalar()).alias("share")
    )
    purchase_counts = (
        hash_lookup_join(history, products, ["product_id"])
        .withColumn("group", explode(array("group", lit(_GLOBAL_GROUP))))
        .dropna()
        .groupBy("customer_id", "group")
        .agg(count("*").alias("bought"))
        .join(broadcast(shares), "group", "left")
    )
    affinity = coalesce(col("bought") / col("share"), lit(0)) + _PRIOR_PURCHASES
    max_rank = col("bought") + offers
    # Spread pages of ranks over tasks to avoid skew from accounts that bought most products.
    page_starts = sequence(lit(1), max_rank, lit(_PLACES_PER_PAGE))
    pages = purchase_counts.withColumn("page", explode(page_starts))
    ranks = sequence("page", least(col("page") + _PLACES_PER_PAGE - 1, max_rank))
    return repartition_by_keys(pages, "customer_id", "page").select(
        "customer_id",
        "group",
        "page",
        affinity.alias("taste"),
        explode(ranks).alias("row_number"),
    )
