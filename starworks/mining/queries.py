"""Pattern mining queries over a loaded warehouse or a directory of feed exports."""

from pyspark.sql import DataFrame, SparkSession

from starworks.mining import baskets, identities
from starworks.plans.stored import open_star


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer with their cluster of accounts linked by shared emails.

    Use this to count people instead of accounts. Historical addresses are included; malformed
    addresses and the 'no email' placeholder are excluded from matching.
    """
    return identities.cluster_by_email(open_star(spark, data_dir).bronze("customers"))


def customer_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of current customers in the same city and state with equal or similar names.

    These are merge candidates for accounts that share no email. Case and surrounding spaces are
    ignored; ``distance`` is 0 for equal names and 1 for one insertion, deletion or substitution.
    """
    return identities.find_similar_names(open_star(spark, data_dir).bronze("customers"))


def customer_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer with their cluster of fuzzy name matches in the same city and state.

    Unlike the pairwise output, this has one row per customer however many share a name and
    location.
    """
    return identities.cluster_by_name(open_star(spark, data_dir).bronze("customers"))


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least five orders, with their lift.

    Use this for cross-selling: a ``lift`` above 1 means that two products co-occur more often than
    expected if they were ordered independently.
    """
    return baskets.compute_pair_lift(open_star(spark, data_dir).bronze("orders"))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent product itemsets of any size, as candidates for bundles.

    An itemset must appear in at least ten orders and at least 0.01% of all orders. ``is_maximal``
    flags the itemsets that have no frequent superset.
    """
    return baskets.find_bundle_candidates(open_star(spark, data_dir).bronze("orders"))
