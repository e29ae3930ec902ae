"""Validate order rows and quarantine those that fail a rule."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from starworks.functions.dates import parse_day
from starworks.operators.expectations import (
    Rules,
    expect_all_or_drop,
    failed_rules,
    passes_all,
)
from starworks.session import run_concurrently
from starworks.sources.tables import Table


def get_order_rules() -> Rules:
    """Return the validation rules for bronze orders: non-null IDs and amounts, a parseable date."""
    return {
        "order_id": isnotnull("order_id"),
        "customer_id": isnotnull("customer_id"),
        "product_id": isnotnull("product_id"),
        "order_date": isnotnull(parse_day("order_date")),
        "quantity": isnotnull("quantity"),
        "total_amount": isnotnull("total_amount"),
    }


def validate_and_quarantine(
    df: DataFrame, rules: Rules, accepted_table: Table, quarantine_table: Table
) -> dict[str, int]:
    """Split rows between the two tables, overwriting both, and return violation counts per rule.

    Quarantined rows keep all their columns and list every violated rule in ``failed_rules``.
    """
    valid_df, violations = expect_all_or_drop(df, rules)
    invalid_df = df.filter(~passes_all(rules)).withColumn(
        "failed_rules", failed_rules(rules)
    )
    run_concurrently(
        df.sparkSession,
        lambda: accepted_table.overwrite(valid_df),
        lambda: quarantine_table.overwrite(invalid_df),
    )
    return violations.get
