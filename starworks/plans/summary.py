"""Incrementally maintained summary table of revenue by month and customer state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starworks.functions.amounts import sum_money
from starworks.functions.dates import month_start
from starworks.operators.history import diff_tables
from starworks.operators.joins import lookup_join
from starworks.operators.ledger import apply_delta_to_totals, post_to_ledger
from starworks.plans.star import (
    CHANGE_ORDER,
    DELIVERY_ORDER,
    LINE_KEY,
    get_current_customers,
    filter_valid_dates,
    deduplicate_order_lines,
    with_state,
)
from starworks.session import run_concurrently
from starworks.sources.tables import Snapshot, Table

_SUMMARY_INPUT_COLUMNS = ["order_date", "total_amount"]


class RevenueSummary:
    """Revenue totals, plus the order line ledger and customer states they are derived from."""

    def __init__(self, spark: SparkSession, path: str):
        self.totals = Table(spark, f"{path}/totals")
        self.ledger = Table(spark, f"{path}/ledger")
        self._states = Table(spark, f"{path}/states")

    def refresh(self, orders: DataFrame, customers: DataFrame) -> Snapshot:
        """Idempotently apply a batch of silver rows to the summary.

        The totals record which ledger and state table versions they reflect, so if a refresh fails
        between writes, the next one completes it.
        """
        ledger, states = run_concurrently(
            self.totals.spark,
            lambda: self._post(orders),
            lambda: self._update_states(customers),
        )
        totals = self.totals.snapshot()
        applied_versions = totals.counters
        entries = with_state(
            ledger.read_appended(applied_versions.get("ledger", 0)), states.read()
        )
        entries = entries.select(*_SUMMARY_INPUT_COLUMNS, "state", "sign")
        if totals.exists:
            applied_entries = self.ledger.read(applied_versions["ledger"])
            state_deltas = _build_state_change_deltas(
                applied_entries,
                self._states.read(applied_versions["states"]),
                states.read(),
            )
            entries = entries.unionByName(state_deltas)

        delta = (
            filter_valid_dates(entries)
            .groupBy(month_start("day").alias("month"), "state")
            .agg(
                F.sum("sign").alias("line_count"),
                sum_money(col("sign") * col("total_amount")).alias("revenue"),
            )
        )
        updated_totals = apply_delta_to_totals(
            totals, delta, ["month", "state"], "line_count"
        )
        return totals.overwrite(
            updated_totals, ledger=ledger.version, states=states.version
        )

    def _post(self, orders: DataFrame) -> Snapshot:
        lines = deduplicate_order_lines(
            orders.select(
                *LINE_KEY, *DELIVERY_ORDER, "customer_id", *_SUMMARY_INPUT_COLUMNS
            )
        )
        return post_to_ledger(self.ledger.snapshot(), lines, LINE_KEY, DELIVERY_ORDER)

    def _update_states(self, customers: DataFrame) -> Snapshot:
        snapshot = self._states.snapshot()
        changes = customers.select("customer_id", "state", *CHANGE_ORDER)
        if snapshot.exists:
            changes = changes.unionByName(snapshot.read())
        return snapshot.overwrite(get_current_customers(changes))


def _build_state_change_deltas(
    entries: DataFrame, previous_states: DataFrame, current_states: DataFrame
) -> DataFrame:
    """For customers whose state changed, reverse entries in the old state and add them to the new."""
    state_changes = diff_tables(
        previous_states, current_states, ["customer_id"], ["state"]
    )
    return lookup_join(entries, state_changes, ["customer_id"], "inner").selectExpr(
        *_SUMMARY_INPUT_COLUMNS,
        "stack(2, old.state, -sign, new.state, sign) AS (state, sign)",
    )
