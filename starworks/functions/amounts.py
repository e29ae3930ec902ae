"""Exact arithmetic on money and quantities. Sums ignore nulls and default to 0."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

MONEY_TYPE = "decimal(38,2)"


def sum_money(amount: Column | str) -> Column:
    """Sum monetary amounts to two decimal places."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TYPE)


def sum_units(quantity: Column | str) -> Column:
    """Sum integer quantities."""
    return coalesce(F.sum(quantity), lit(0))


def extended_amount() -> Column:
    """Return an order line's quantity times its unit price."""
    return col("quantity") * col("unit_price")


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles to avoid decimal rounding; null if ``denominator`` is zero or null."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
