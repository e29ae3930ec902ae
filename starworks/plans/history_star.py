"""A persisted SCD Type 2 star schema: lines reference dimension versions as of their order date."""

from collections.abc import Callable
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    least,
    lit,
    percentile_approx,
    unix_date,
    year,
)

from starworks.functions.dates import day_of
from starworks.operators.joins import lookup_join, union_by_name
from starworks.operators.sieve import flag_candidate_matches, split_candidate_matches
from starworks.plans.customers import load_customer_history
from starworks.plans.facts import FOREIGN_KEYS, upsert_lines, with_history_keys
from starworks.plans.products import load_keyed_versions
from starworks.plans.star import (
    DELIVERY_ORDER,
    LINE_KEY,
    GoldStar,
    deduplicate_order_lines,
)
from starworks.session import run_concurrently
from starworks.sources.merged import MergedTable
from starworks.sources.scratch import staged
from starworks.sources.tables import Snapshot, Table
from starworks.streaming.orders import deduplicate_new_records

_LINE_COLUMNS = [
    *LINE_KEY,
    *DELIVERY_ORDER,
    "customer_id",
    "order_date",
    "year",
    "quantity",
    "unit_price",
]


class _Dimension:
    """An SCD Type 2 dimension and the change log it is built from."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        kind: str,
        write_versions: Callable[..., Snapshot],
    ):
        self.kind = kind
        self.member = f"{kind}_id"
        self._store = write_versions
        self.versions = MergedTable(spark, f"{path}/dim_{kind}s")
        self._log = Table(spark, f"{path}/{kind}_changes", packed=True)

    def update(self, changes: DataFrame) -> Snapshot:
        """Append new changes to the log and recompute the versions of the affected members."""
        log_snapshot = self._log.create(changes.schema)
        with staged(deduplicate_new_records(changes, log_snapshot)) as new_changes:
            log_snapshot = (
                log_snapshot
                if new_changes.isEmpty()
                else log_snapshot.append(new_changes)
            )
        pending, mark = log_snapshot.pending_for(self.versions.snapshot())
        affected_ids = pending.select(self.member).distinct()
        if not self.versions.snapshot().exists:
            return self._store(pending, self.versions, mark)
        candidates, _ = split_candidate_matches(
            log_snapshot.read(), affected_ids, [self.member]
        )
        with staged(
            lookup_join(candidates, affected_ids, [self.member], "left_semi")
        ) as histories:
            return self._store(histories, self.versions, mark)

    def known_to(self, fact: Snapshot) -> Snapshot:
        """Return the dimension snapshot used to resolve the foreign keys in ``fact``."""
        return self.versions.snapshot(fact.counters[self.kind])

    def news_for(self, fact: Snapshot) -> DataFrame:
        """Return each member's earliest change date not yet applied to ``fact``, as ``since``."""
        changes, _ = self._log.snapshot().pending_for(self.known_to(fact))
        return changes.groupBy(self.member).agg(
            F.min(day_of("changed_at")).alias("since")
        )


class HistoryStar:
    """The SCD Type 2 customer and product dimensions and the fact table, under one directory.

    A version's surrogate key is stable, but a late-arriving change can close, split or remove the
    version. Each load therefore repeats the key lookups for lines on or after the change date, and
    replaces those whose keys changed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.fact_orders = MergedTable(
            spark, f"{path}/fact_orders", partition_by="year"
        )
        self._dimensions = (
            _Dimension(spark, path, "customer", load_customer_history),
            _Dimension(spark, path, "product", load_keyed_versions),
        )
        self.dim_customers, self.dim_products = (
            dimension.versions for dimension in self._dimensions
        )

    def load(
        self, orders: DataFrame, customers: DataFrame, products: DataFrame
    ) -> GoldStar:
        """Load silver orders, bronze customers and silver products, in full or incrementally.

        Loads are idempotent, and a failed load can be completed by rerunning it.
        """
        feeds = zip(self._dimensions, (customers, products), strict=True)
        updates = (partial(dimension.update, changes) for dimension, changes in feeds)
        dim_customers, dim_products = run_concurrently(self.fact_orders.spark, *updates)

        fact = self.fact_orders.snapshot()
        rows = orders.withColumn("order_date", day_of("order_date")).select(
            *_LINE_COLUMNS
        )
        versions = {"customer": dim_customers.version, "product": dim_products.version}
        with ExitStack() as stack:
            if fact.exists:
                rows = rows.unionByName(
                    stack.enter_context(staged(self._doubtful_lines(fact)))
                )
            keyed_lines = with_history_keys(
                deduplicate_order_lines(rows), dim_customers.read(), dim_products.read()
            )
            upsert_lines(fact, keyed_lines, derived=FOREIGN_KEYS, **versions)
        return self.read()

    def read(self) -> GoldStar:
        """Return the fact table with its matching dimension snapshots, even during a load."""
        fact = self.fact_orders.snapshot()
        lines = fact.read()
        return GoldStar(
            *(dimension.known_to(fact).read() for dimension in self._dimensions), lines
        )

    def _doubtful_lines(self, fact: Snapshot) -> DataFrame:
        """Return lines whose keys may be stale, pruning years before the earliest new change."""
        pending_changes = {
            dimension.member: dimension.news_for(fact) for dimension in self._dimensions
        }
        first_year = (
            union_by_name(pending_changes.values()).agg(year(F.min("since"))).first()[0]
        )
        lines = fact.read().filter(col("year") >= lit(first_year))
        # Only late-arriving changes affect lines up to the cutoff, so use them as a prefilter.
        # Any cutoff gives the same result; the 99th percentile leaves few lines to shuffle.
        cutoff = lines.agg(
            percentile_approx(unix_date("order_date"), 0.99, 500)
        ).first()[0]
        cutoff = date_from_unix_date(lit(cutoff).cast("int"))
        is_candidate = col("order_date") > cutoff
        for id_column, changes in pending_changes.items():
            late_changes = changes.filter(col("since") <= cutoff)
            lines = flag_candidate_matches(
                lines, late_changes, [id_column], f"{id_column}_late"
            )
            is_candidate |= col(f"{id_column}_late")
        lines = lines.filter(is_candidate)
        for id_column, changes in pending_changes.items():
            lines = lookup_join(
                lines,
                changes.withColumnRenamed("since", f"{id_column}_since"),
                [id_column],
            )
        earliest_change_date = least(
            *(f"{id_column}_since" for id_column in pending_changes)
        )
        return lines.filter(col("order_date") >= earliest_change_date).select(
            *_LINE_COLUMNS
        )
