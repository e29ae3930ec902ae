"""Post-load validation: row counts, foreign keys, and bronze-to-fact reconciliation and lineage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    dense_rank,
    greatest,
    inline,
    lead,
    lit,
    struct,
    when,
)

from starworks.functions.amounts import extended_amount, sum_money
from starworks.functions.dates import day_of, month_start
from starworks.operators.joins import hash_lookup_join, union_by_name
from starworks.plans.star import (
    CUSTOMER_KEY,
    LINE_KEY,
    PRODUCT_KEY,
    has_line_key,
    deduplicate_order_lines,
)


def validate_star(
    dim_customers: DataFrame,
    dim_products: DataFrame,
    fact_orders: DataFrame,
    unknown_key: int | None = None,
) -> DataFrame:
    """Return one row with gold table row counts and the fact table's null foreign key counts.

    If the fact table stores ``unknown_key`` in place of null, that key is counted instead.
    """
    counts = union_by_name(
        [
            dim_customers.agg(count("*").alias("dim_customers")),
            dim_products.agg(count("*").alias("dim_products")),
            fact_orders.agg(
                count("*").alias("fact_orders"),
                count_if(col(CUSTOMER_KEY).eqNullSafe(unknown_key)).alias(
                    "null_customer_fk"
                ),
                count_if(col(PRODUCT_KEY).eqNullSafe(unknown_key)).alias(
                    "null_product_fk"
                ),
            ),
        ]
    )
    return counts.agg(*(F.max(name).alias(name) for name in counts.columns))


def find_orphan_keys(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return customer and product IDs in order lines that have no matching dimension row."""
    dimensions = {"customer": customers, "product": products}
    key_structs = {
        name: struct(
            lit(name).alias("dimension"), col(f"{name}_id").alias("natural_key")
        )
        for name in dimensions
    }
    referenced_keys = (
        lines.select(inline(array(*key_structs.values())), "total_amount", "landed_at")
        .groupBy("dimension", "natural_key")
        .agg(
            count("*").alias("line_count"),
            sum_money("total_amount").alias("revenue"),
            F.min("landed_at").alias("first_landed"),
        )
    )
    dimension_keys = union_by_name(
        df.select(key_structs[name].alias("id")) for name, df in dimensions.items()
    )
    return referenced_keys.join(
        dimension_keys.select("id.*"), ["dimension", "natural_key"], "left_anti"
    )


def reconcile_orders(orders: DataFrame) -> DataFrame:
    """Total silver order rows by year and outcome: 'copy', 'no_key', 'superseded' or 'loaded'.

    The rows removed by each deduplication step are derived from the difference in totals before
    and after it, which avoids comparing each row with the others that share its key.
    """
    all_rows = orders.select("record_id", *LINE_KEY, "year", "total_amount")
    distinct_rows = all_rows.distinct()
    record_outcome = when(has_line_key(), "superseded").otherwise("no_key")

    def aggregate_step(
        df: DataFrame, outcome: Column, previous_outcome: str | None
    ) -> DataFrame:
        return df.groupBy("year", outcome.alias("enters")).agg(
            lit(previous_outcome).cast("string").alias("leaves"),
            count("*").alias("row_count"),
            sum_money("total_amount").alias("amount"),
        )

    step_totals = [
        aggregate_step(all_rows, lit("copy"), None),
        aggregate_step(distinct_rows, record_outcome, "copy"),
        aggregate_step(deduplicate_order_lines(all_rows), lit("loaded"), "superseded"),
    ]
    deltas = union_by_name(step_totals).selectExpr(
        "year",
        "stack(2, enters, row_count, amount, leaves, -row_count, -amount)"
        " AS (outcome, row_count, amount)",
    )
    return (
        deltas.filter(col("outcome").isNotNull())
        .groupBy("year", "outcome")
        .agg(F.sum("row_count").alias("row_count"), sum_money("amount").alias("amount"))
        .filter(col("row_count") > 0)
    )


def summarize_amount_discrepancies(lines: DataFrame) -> DataFrame:
    """Compare billed totals with quantity times unit price, and aggregate by month and result."""
    discrepancy = col("total_amount") - extended_amount()
    match_status = (
        when(discrepancy == 0, "equal")
        .when(discrepancy < 0, "under")
        .when(discrepancy > 0, "over")
        .otherwise("incomplete")
    )
    month = month_start(day_of("order_date"))
    return lines.groupBy(month.alias("month"), match_status.alias("verdict")).agg(
        count("*").alias("line_count"),
        sum_money(extended_amount()).alias("extended_amount"),
        sum_money("total_amount").alias("total_amount"),
        sum_money(discrepancy).alias("gap"),
    )


def build_line_lineage(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the source record IDs for each order line and its current customer and product."""
    records = orders.filter(has_line_key())
    records = records.select(*LINE_KEY, "record_id", "landed_at", "customer_id")
    # Use one window to count distinct records and find the latest, so only one shuffle is needed.
    window = Window.partitionBy(*LINE_KEY).orderBy("record_id")
    window_columns = {
        "source_records": dense_rank().over(window).cast("bigint"),
        "first_landed": F.min("landed_at").over(window),
        "is_last": lead("order_id").over(window).isNull(),
    }
    lines = records.withColumns(window_columns).filter("is_last")
    for name, dimension in (("customer", customers), ("product", products)):
        dimension_lineage = dimension.select(
            f"{name}_id",
            col("record_id").alias(f"{name}_record"),
            col("landed_at").alias(f"{name}_landed"),
        )
        lines = hash_lookup_join(lines, dimension_lineage, [f"{name}_id"])
    return lines.select(
        *LINE_KEY,
        col("record_id").alias("order_record"),
        "customer_record",
        "product_record",
        "source_records",
        "first_landed",
        greatest("landed_at", "customer_landed", "product_landed").alias("last_input"),
    )
