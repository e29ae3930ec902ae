"""Business rules exposed as SQL functions."""

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# List price multiplier for the standard 10% discount.
DISCOUNT_FACTOR = 0.90

_DISCOUNT_RULE = f"price * {DISCOUNT_FACTOR}D"


def upper_case_sql(expr: str) -> str:
    """Return SQL that uppercases an expression regardless of the JVM locale."""
    return f"collate(upper(collate({expr}, 'UNICODE')), 'UTF8_BINARY')"


UPPER_CASE_RULE = upper_case_sql("text")


def discounted_price() -> Column:
    """Apply the discount rule to the ``price`` column, without rounding."""
    return F.expr(_DISCOUNT_RULE)


def register_discount(spark: SparkSession, name: str = "discount") -> None:
    """Make the discount rule callable from SQL as ``discount(price)``."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(price DOUBLE) RETURNS DOUBLE "
        f"RETURN {_DISCOUNT_RULE}"
    )


def register_text_rule(
    spark: SparkSession, name: str, rule: str | Callable[[str], str]
) -> None:
    """Register a string-to-string rule as the SQL function ``name(text)``.

    Prefer a SQL expression over ``text``, which Spark inlines into the calling query. Use a Python
    function for logic that SQL cannot express. It runs in a pandas UDF, once per distinct value
    in each Arrow batch, and never receives nulls.
    """
    if isinstance(rule, str):
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING) RETURNS STRING RETURN {rule}"
        )
        return

    def apply_rule(texts: pd.Series) -> pd.Series:
        results = {text: rule(text) for text in set(texts.dropna())}
        return texts.map(results.get)

    spark.udf.register(name, pandas_udf(apply_rule, "string"))
