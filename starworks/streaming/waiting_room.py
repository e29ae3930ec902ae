"""Buffer order records until their late-arriving customer record is available.

Streaming state keyed by customer would be skewed, sending all guest account orders to one task.
Pending records are stored in a table instead and matched by a join that Spark can parallelize.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, make_dt_interval, when

from starworks.functions.dates import to_epoch_micros, from_epoch_micros
from starworks.operators.joins import lookup_join, union_by_name
from starworks.operators.merge import upsert
from starworks.plans.star import filter_with_customer_id
from starworks.sources.merged import MergedTable
from starworks.sources.scratch import staged
from starworks.sources.tables import CommitMarker, Snapshot, Table
from starworks.streaming.batches import run_batches
from starworks.streaming.orders import deduplicate_new_records

_RECORD_COLUMNS = ["record_id", "order_id", "customer_id", "landed_at"]


class PendingOrderBuffer:
    """Releases each order record exactly once, with a ``status`` and a ``released_at`` timestamp.

    The status is 'no_customer', 'ready' (the customer already existed), 'waited' (the customer
    arrived within ``timeout``) or 'expired'. Customer deliveries must be complete and ordered by
    ``landed_at`` across runs. Within a run, file order and batching do not matter, and the order
    stream may lead or lag the customer stream.
    """

    def __init__(
        self, spark: SparkSession, path: str, timeout: timedelta = timedelta(days=30)
    ):
        self.released = Table(spark, f"{path}/released")
        self.waiting = Table(spark, f"{path}/waiting")
        self.arrivals = MergedTable(spark, f"{path}/arrivals")
        self._deadline = col("landed_at") + make_dt_interval(
            secs=lit(timeout.total_seconds())
        )

    def admit(self, orders_df: DataFrame, customers_df: DataFrame) -> None:
        """Process new records from both bronze streams.

        All available customers are read first, so that no status is based on a partial delivery.
        """
        customer_events_df = customers_df.select(
            "customer_id", (-to_epoch_micros("landed_at")).alias("earliness")
        )
        self.arrivals.create(customer_events_df.schema)
        arrivals = run_batches(customer_events_df, self.arrivals, self._note_arrivals)
        pending = run_batches(
            orders_df.select(*_RECORD_COLUMNS), self.waiting, self._settle
        )
        if pending.exists and pending.counters["arrivals"] < arrivals.version:
            self._settle(pending.read().limit(0))

    def close(self) -> Snapshot:
        """Release all pending records as expired. Call after both streams have ended."""
        pending = self.waiting.snapshot()
        released = self.released.snapshot()
        if not pending.exists:
            return released
        expired_df = deduplicate_new_records(pending.read(), released).withColumns(
            {"status": lit("expired"), "released_at": self._deadline}
        )
        released = released.append(expired_df)
        pending.overwrite(pending.read().limit(0))
        return released

    def _note_arrivals(
        self, customer_events_df: DataFrame, marker: CommitMarker
    ) -> None:
        """Upsert each customer's earliest arrival time and advance the high-water mark."""
        target = self.arrivals.snapshot()
        latest_micros = customer_events_df.agg(-F.min("earliness")).first()[0]
        if latest_micros is not None:
            first_arrival = F.max("earliness").alias("earliness")
            first_arrivals_df = (
                filter_with_customer_id(customer_events_df)
                .groupBy("customer_id")
                .agg(first_arrival)
            )
            high_water_mark = max(
                latest_micros, target.counters.get("read_until", latest_micros)
            )
            keys, order_by = ["customer_id"], ["earliness"]
            upsert(
                target,
                first_arrivals_df,
                keys,
                order_by,
                marker,
                known_unique=True,
                read_until=high_water_mark,
            )

    def _settle(
        self, records_df: DataFrame, marker: CommitMarker | None = None
    ) -> None:
        """Release new and pending records whose status is resolved, and buffer the rest."""
        arrivals = self.arrivals.snapshot()
        pending = self.waiting.snapshot()
        released = self.released.snapshot()
        records_df = (
            union_by_name([records_df, pending.read()])
            if pending.exists
            else records_df
        )
        with staged(self._decide(records_df, arrivals)) as status_df:
            released.append(
                deduplicate_new_records(
                    status_df.filter(isnotnull("status")), released
                ),
                marker,
            )
            unresolved_df = (
                status_df.filter(isnull("status")).select(*_RECORD_COLUMNS).distinct()
            )
            pending.overwrite(unresolved_df, marker, arrivals=arrivals.version)

    def _decide(self, records_df: DataFrame, arrivals: Snapshot) -> DataFrame:
        """Add status and release time. Status is null if the customer may still arrive in time."""
        arrived_at = from_epoch_micros(-col("earliness"))
        high_water_mark = from_epoch_micros(
            lit(arrivals.counters.get("read_until")).cast("long")
        )
        status = (
            when(col("customer_id").isNull(), "no_customer")
            .when(arrived_at <= col("landed_at"), "ready")
            .when(arrived_at <= self._deadline, "waited")
            .when(high_water_mark > self._deadline, "expired")
        )
        released_at = (
            when(col("status") == "waited", arrived_at)
            .when(col("status") == "expired", self._deadline)
            .otherwise(col("landed_at"))
        )
        joined_df = lookup_join(
            records_df, arrivals.read(), ["customer_id"]
        ).withColumn("status", status)
        return joined_df.select(
            *_RECORD_COLUMNS, "status", released_at.alias("released_at")
        )
