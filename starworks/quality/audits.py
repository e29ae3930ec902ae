"""Audits that detect rows that would make a load ambiguous or a metric incorrect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    expr,
    struct,
    when,
)

from starworks.operators.history import with_preceding_max
from starworks.operators.joins import lookup_join
from starworks.operators.ordering import lower_median
from starworks.plans.star import (
    CUSTOMER_KEY,
    LINE_KEY,
    LINE_VALUE_COLUMNS,
    PRODUCT_ATTRIBUTES,
    has_line_key,
    filter_valid_products,
)
from starworks.sources.scratch import materialize_to_parquet


def classify_duplicate_lines(bronze: DataFrame) -> DataFrame:
    """Classify each duplicated order line as 'copy', 'resent' or 'conflict'.

    Most lines are unique, so rows are first filtered to duplicate keys using a key-only count.
    """
    keyed_df = bronze.filter(has_line_key())
    duplicate_keys = keyed_df.groupBy(*LINE_KEY).count().filter(col("count") > 1)
    duplicates_df = lookup_join(keyed_df, duplicate_keys, LINE_KEY, "left_semi")
    records = duplicates_df.groupBy(*LINE_KEY, *LINE_VALUE_COLUMNS, "record_id").count()
    variants = records.groupBy(*LINE_KEY, *LINE_VALUE_COLUMNS).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("records"),
        F.max("record_id").alias("record_id"),
    )
    lines = variants.groupBy(*LINE_KEY).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("records").alias("records"),
        count("*").alias("variants"),
        F.max("record_id").alias("last_record_id"),
    )
    duplicate_kind = when(col("variants") > 1, "conflict").when(
        col("records") > 1, "resent"
    )
    return lines.select(
        *LINE_KEY,
        "row_count",
        "records",
        "variants",
        duplicate_kind.otherwise("copy").alias("kind"),
        "last_record_id",
    )


def find_sequence_violations(products: DataFrame) -> DataFrame:
    """Return products with conflicting changes at the same timestamp or out-of-order changes."""
    columns = [
        "product_id",
        "record_id",
        "landed_at",
        "changed_at",
        *PRODUCT_ATTRIBUTES,
    ]
    records = materialize_to_parquet(
        filter_valid_products(products).select(*columns).distinct()
    )
    records = with_preceding_max(
        records, "product_id", "landed_at", "changed_at", "known_until"
    )
    attributes = struct(*PRODUCT_ATTRIBUTES)
    timestamp_stats = records.groupBy("product_id", "changed_at").agg(
        count("*").alias("records"),
        (F.min(attributes) != F.max(attributes)).alias("clashes"),
        count_if(col("known_until") > col("changed_at")).alias("late_records"),
    )
    product_stats = timestamp_stats.groupBy("product_id").agg(
        F.sum("records").alias("records"),
        count_if("clashes").alias("clashes"),
        F.sum("late_records").alias("late_records"),
    )
    return product_stats.filter((col("clashes") > 0) | (col("late_records") > 0))


def find_key_violations(
    dimension: DataFrame,
    natural_key: str = "customer_id",
    surrogate_key: str = CUSTOMER_KEY,
) -> DataFrame:
    """Return one row per null or uniqueness violation for each natural/surrogate key pair."""
    key_pairs = dimension.groupBy(natural_key, surrogate_key).agg(
        count("*").alias("row_count")
    )
    has_both_keys = col(natural_key).isNotNull() & col(surrogate_key).isNotNull()
    flagged_pairs = key_pairs
    for key, flag in ((natural_key, "several_keys"), (surrogate_key, "shared_key")):
        ambiguous_keys = (
            key_pairs.groupBy(key)
            .agg((count_if(has_both_keys) > 1).alias(flag))
            .filter(flag)
        )
        flagged_pairs = lookup_join(flagged_pairs, ambiguous_keys, [key])
    checks = {
        "null_key": col(surrogate_key).isNull(),
        "null_customer": col(natural_key).isNull(),
        "repeated": col("row_count") > 1,
        "several_keys": has_both_keys & col("several_keys"),
        "shared_key": has_both_keys & col("shared_key"),
    }
    violations = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return flagged_pairs.select(
        natural_key, surrogate_key, explode(violations).alias("problem"), "row_count"
    )


def find_amount_outliers(
    lines: DataFrame, factor: int = 10, min_lines: int = 5
) -> DataFrame:
    """Return lines whose unit amount is over ``factor`` times above or below the product median."""
    priced_lines = lines.filter((col("quantity") > 0) & (col("total_amount") > 0))
    unit_cents = expr("bigint(total_amount * 100) div quantity").alias("unit_cents")
    priced_lines = materialize_to_parquet(priced_lines.select(*LINE_KEY, unit_cents))
    medians = lower_median(priced_lines, "product_id", "unit_cents")
    medians = medians.filter(col("row_count") >= min_lines)
    cents = col("unit_cents")
    median = col("median")
    is_outlier = (cents > median * factor) | (cents * factor < median)
    outliers = lookup_join(priced_lines, medians, ["product_id"], "inner", is_outlier)
    return outliers.select(*LINE_KEY, "unit_cents", median.alias("median_cents"))
