"""On-demand audit of a stored warehouse, using only its silver and gold tables."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from starworks.functions.amounts import sum_money, sum_units
from starworks.operators.joins import union_by_name
from starworks.operators.sieve import split_candidate_matches
from starworks.plans.star import (
    CUSTOMER_KEY,
    LINE_KEY,
    PRODUCT_KEY,
    GoldStar,
    deduplicate_order_lines,
)
from starworks.plans.stored import STAR_TABLES, WarehouseTables
from starworks.quality.validation import validate_star
from starworks.sources.scratch import materialize_to_parquet


class AuditResult(NamedTuple):
    """Gold table row counts (a single row) and check results (one row per check)."""

    counts: DataFrame
    checks: DataFrame


def audit_warehouse(spark: SparkSession, warehouse_dir: str) -> AuditResult:
    """Run a read-only audit of the latest table versions, regardless of which job wrote them.

    Each check reports its ``failed`` row count and their total ``amount``. The checks cover null or
    dangling foreign keys, duplicate fact rows, and silver order lines missing from the fact table.
    While a load is running, lines that it has not merged yet count as missing.
    """
    warehouse = WarehouseTables(spark, warehouse_dir)
    star = GoldStar(*(warehouse.tables[name].read() for name in STAR_TABLES))
    checks = [
        _run_key_checks(star),
        _run_line_checks(star.fact_orders, warehouse.silver["orders"].read()),
    ]
    return AuditResult(
        validate_star(*star).select(*GoldStar._fields), union_by_name(checks)
    )


def _aggregate_checks(
    df: DataFrame, checks: dict[str, tuple[Column, Column]]
) -> DataFrame:
    """Aggregate the failed row count and amount for each check in one pass."""
    results = (
        struct(
            lit(name).alias("check_name"),
            sum_units(failed.cast("long")).alias("failed"),
            sum_money(amount).alias("amount"),
        )
        for name, (failed, amount) in checks.items()
    )
    return df.agg(array(*results).alias("results")).select(inline("results"))


def _run_key_checks(star: GoldStar) -> DataFrame:
    dimension_keys = {
        "customer": star.dim_customers.select(CUSTOMER_KEY),
        "product": star.dim_products.select(col("product_id").alias(PRODUCT_KEY)),
    }
    results = []
    for name, keys in dimension_keys.items():
        (key,) = keys.columns
        referenced_keys = star.fact_orders.groupBy(key).agg(
            count("*").alias("lines"), F.sum("total_amount").alias("amount")
        )
        referenced_keys = referenced_keys.join(
            keys.distinct().withColumn("is_member", lit(True)), key, "left"
        )
        violations = {
            "null": isnull(key),
            "dangling": isnotnull(key) & isnull("is_member"),
        }
        checks = {
            f"{kind}_{name}_fk": (
                when(condition, col("lines")),
                when(condition, col("amount")),
            )
            for kind, condition in violations.items()
        }
        results.append(_aggregate_checks(referenced_keys, checks))
    return union_by_name(results)


def _find_missing_or_duplicate_lines(fact: DataFrame, orders: DataFrame) -> DataFrame:
    """Return line keys from either table that do not appear exactly once in the fact table."""
    keys = union_by_name(
        [fact.select(*LINE_KEY, lit(1).alias("stored")), orders.select(*LINE_KEY)]
    )
    # Keys rarely repeat within a task, so partial aggregation before the shuffle would not help.
    counts = (
        keys.repartition(*LINE_KEY)
        .groupBy(*LINE_KEY)
        .agg(count("stored").alias("stored"))
    )
    return counts.filter(col("stored") != 1)


def _run_line_checks(fact: DataFrame, orders: DataFrame) -> DataFrame:
    mismatched_keys = materialize_to_parquet(
        _find_missing_or_duplicate_lines(fact, orders)
    )
    fact, orders = (
        split_candidate_matches(df, mismatched_keys, LINE_KEY)[0]
        for df in (fact, orders)
    )
    latest_amount = zeroifnull(
        max_by("total_amount", struct("record_id", "total_amount"))
    )
    duplicate_stats = fact.groupBy(*LINE_KEY).agg(
        (count("*") - 1).alias("extra_rows"),
        (F.sum("total_amount") - latest_amount).alias("extra"),
    )
    lines = (
        deduplicate_order_lines(orders)
        .select(*LINE_KEY, "total_amount")
        .join(duplicate_stats, LINE_KEY, "full")
    )
    is_missing = isnull("extra_rows")
    checks = {
        "repeated_line": (col("extra_rows"), col("extra")),
        "missing_line": (is_missing, when(is_missing, col("total_amount"))),
    }
    return _aggregate_checks(lines, checks)
