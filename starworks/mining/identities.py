"""Identity resolution: find customer accounts that likely belong to the same person."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from starworks.functions.text import normalize_text, full_name
from starworks.operators.components import find_component_roots
from starworks.operators.joins import lookup_join
from starworks.operators.near_matches import find_fuzzy_links, find_fuzzy_pairs
from starworks.plans.star import get_current_customers, filter_with_customer_id

# Addresses that mean "no email" and are excluded from matching.
PLACEHOLDER_EMAILS = ("none@nomail.example",)

_EMAIL_PATTERN = r"\A[^@]+@[^@]+\z"
_LOCATION_COLUMNS = ["city", "state"]


def cluster_by_email(
    changes: DataFrame, placeholders: Sequence[str] = PLACEHOLDER_EMAILS
) -> DataFrame:
    """Cluster customers linked directly or transitively by any current or historical email.

    Each account is linked only to the smallest ID with the same address, so a widely shared address
    adds one edge per account instead of one per pair. ``group_id`` is the cluster's smallest ID.
    """
    accounts = filter_with_customer_id(changes)
    email = col("email")
    emails = accounts.select("customer_id", normalize_text(email).alias("email"))
    emails = emails.filter(
        email.rlike(_EMAIL_PATTERN) & ~email.isin(list(placeholders))
    )
    id_ranges = emails.groupBy(email).agg(
        F.min("customer_id").alias("first_user"),
        F.max("customer_id").alias("last_user"),
    )
    shared = id_ranges.filter(col("first_user") < col("last_user"))
    edges = lookup_join(emails, shared, ["email"], "inner").select(
        "customer_id", "first_user"
    )
    return _assign_groups(accounts.select("customer_id").distinct(), edges)


def _assign_groups(customer_ids: DataFrame, edges: DataFrame) -> DataFrame:
    components = find_component_roots(edges).toDF("customer_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    members = customer_ids.join(components, "customer_id", "left")
    members = members.withColumn("group_id", coalesce("group_id", "customer_id"))
    return lookup_join(members, group_sizes, ["group_id"]).fillna({"group_size": 1})


def _normalize_customers(customers: DataFrame) -> DataFrame:
    return customers.select(
        "customer_id",
        full_name(normalize_text("first_name"), normalize_text("last_name")).alias(
            "name"
        ),
        normalize_text("city").alias("city"),
        normalize_text("state").alias("state"),
    ).dropna()


def find_similar_names(changes: DataFrame) -> DataFrame:
    """Pair customers in the same city and state whose current names are within edit distance 1."""
    pairs = find_fuzzy_pairs(
        _normalize_customers(get_current_customers(changes)),
        "customer_id",
        "name",
        _LOCATION_COLUMNS,
    )
    return pairs.toDF("customer_a", "customer_b", "distance")


def cluster_by_name(changes: DataFrame) -> DataFrame:
    """Cluster customers into the connected components of :func:`find_similar_names` pairs.

    ``group_id`` is the cluster's smallest ID.
    """
    customers = get_current_customers(changes)
    edges = find_fuzzy_links(
        _normalize_customers(customers), "customer_id", "name", _LOCATION_COLUMNS
    )
    return _assign_groups(customers.select("customer_id"), edges)
