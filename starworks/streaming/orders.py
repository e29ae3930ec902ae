"""Tables maintained incrementally from the bronze order stream.

Rows arrive over a year late and some carry dates far in the future, so a watermark would drop valid
rows. Per-record and per-line state is persisted in tables instead of the streaming state store.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff

from starworks.functions.amounts import sum_money, sum_units
from starworks.functions.dates import day_of, parse_day, week_start
from starworks.operators.joins import hash_lookup_join, prune_to_batch_ranges
from starworks.operators.ledger import apply_delta_to_totals, post_to_ledger
from starworks.plans.facts import upsert_lines
from starworks.plans.silver import clean_orders
from starworks.plans.star import (
    DELIVERY_ORDER,
    LINE_KEY,
    filter_valid_dates,
    has_line_key,
    deduplicate_order_lines,
)
from starworks.schemas import RESCUED_DATA_COLUMN
from starworks.sources.merged import MergedTable
from starworks.sources.scratch import staged
from starworks.sources.tables import CommitMarker, Snapshot, Table
from starworks.streaming.batches import run_batches

_LINE_COLUMNS = [*LINE_KEY, *DELIVERY_ORDER, "order_date", "quantity", "total_amount"]


def deduplicate_new_records(batch_df: DataFrame, target: Snapshot) -> DataFrame:
    """Deduplicate the batch and drop records that already exist in the target.

    Record IDs increase with each delivery, so the anti join skips nearly all target files.
    """
    distinct_df = batch_df.distinct()
    if not target.folders:
        return distinct_df
    return distinct_df.join(
        prune_to_batch_ranges(target.read(), batch_df, "record_id"),
        "record_id",
        "left_anti",
    )


def maintain_silver_orders(bronze_df: DataFrame, silver: Table) -> Snapshot:
    """Append cleaned order records, deduplicating within and across batches."""

    def append_new_records(batch_df: DataFrame, marker: CommitMarker) -> None:
        target = silver.snapshot()
        target.append(deduplicate_new_records(batch_df, target), marker)

    return run_batches(clean_orders(bronze_df), silver, append_new_records)


def maintain_flat_orders(
    bronze_df: DataFrame,
    customers_df: DataFrame,
    products_df: DataFrame,
    target: MergedTable,
) -> Snapshot:
    """Upsert order lines enriched with the current customer state, product category and brand."""
    orders_df = clean_orders(bronze_df).select(*_LINE_COLUMNS, "year", "customer_id")
    with (
        staged(customers_df.select("customer_id", "state")) as customer_lookup_df,
        staged(
            products_df.select("product_id", "category", "brand")
        ) as product_lookup_df,
    ):

        def upsert_enriched(batch_df: DataFrame, marker: CommitMarker) -> None:
            lines_df = hash_lookup_join(
                deduplicate_order_lines(batch_df), customer_lookup_df, ["customer_id"]
            )
            upsert_lines(
                target.snapshot(),
                hash_lookup_join(lines_df, product_lookup_df, ["product_id"]),
                marker,
            )

        return run_batches(orders_df, target, upsert_enriched)


def maintain_daily_revenue(
    bronze_df: DataFrame, ledger: Table, totals: Table
) -> Snapshot:
    """Incrementally aggregate line count, units and revenue by order date into ``totals``.

    ``ledger`` records each line's contribution, so that a correction can retract it.
    """

    def update_totals(batch_df: DataFrame, marker: CommitMarker) -> None:
        ledger_snapshot = post_to_ledger(
            ledger.snapshot(),
            deduplicate_order_lines(batch_df),
            LINE_KEY,
            DELIVERY_ORDER,
            marker,
        )
        totals_snapshot = totals.snapshot()
        sign = col("sign").cast("bigint")
        delta_df = (
            filter_valid_dates(
                ledger_snapshot.read_appended(totals_snapshot.counters.get("ledger", 0))
            )
            .groupBy(col("day").alias("order_date"))
            .agg(
                F.sum(sign).alias("line_count"),
                sum_units(sign * col("quantity")).alias("units"),
                sum_money(sign * col("total_amount")).alias("revenue"),
            )
        )
        totals_df = apply_delta_to_totals(
            totals_snapshot, delta_df, ["order_date"], "line_count"
        )
        totals_snapshot.overwrite(totals_df, marker, ledger=ledger_snapshot.version)

    return run_batches(
        clean_orders(bronze_df).select(*_LINE_COLUMNS), totals, update_totals
    )


def compute_weekly_quality(bronze_df: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Count invalid and late order rows by arrival week, for a streaming or batch DataFrame."""
    landed_date = day_of("landed_at")
    delay = col("delay")
    return (
        bronze_df.withColumn("delay", datediff(landed_date, parse_day("order_date")))
        .groupBy(week_start(landed_date).alias("week_start"))
        .agg(
            count("*").alias("row_count"),
            count_if(~has_line_key() | col("customer_id").isNull()).alias(
                "missing_keys"
            ),
            count_if(delay.isNull()).alias("bad_dates"),
            count(RESCUED_DATA_COLUMN).alias("rescued_rows"),
            count_if(delay > late_after_days).alias("late_rows"),
            F.max(delay).alias("max_delay"),
        )
    )


def monitor_deliveries(
    bronze_df: DataFrame, metrics: Table, late_after_days: int = 7
) -> Snapshot:
    """Write weekly data quality metrics after each batch. Streaming state is one row per week."""
    weekly_metrics_df = compute_weekly_quality(bronze_df, late_after_days)
    return run_batches(weekly_metrics_df, metrics, metrics.overwrite, "complete")
