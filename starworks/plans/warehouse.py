"""Warehouse orchestration: load new files through the bronze, silver and gold layers."""

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit
from pyspark.sql.types import StructType

from starworks.functions.dates import timestamp_ntz_literal
from starworks.functions.rules import register_discount
from starworks.plans import facts
from starworks.plans.customers import load_dim_customers, restate_dim_customers
from starworks.plans.erasure import (
    blanked,
    erase_customer_data,
    register_erasure_requests,
)
from starworks.plans.silver import (
    CleaningRules,
    append_silver,
    overwrite_silver,
    get_rescued_row_count,
    apply_cleaning_rules,
)
from starworks.plans.stored import STAR_TABLES, WarehouseTables
from starworks.quality.validation import validate_star
from starworks.schemas import ENTITY_SCHEMAS
from starworks.session import run_concurrently
from starworks.sources.catalog import ensure_namespace
from starworks.sources.files import DATA_FILE_GLOB
from starworks.sources.folders import Folder
from starworks.sources.tables import CommitMarker, Snapshot
from starworks.streaming.ingest import SchemaDriftMode, ingest_into
from starworks.streaming.products import (
    apply_product_changes,
    stage_products,
    get_violation_counts,
)


class Warehouse(WarehouseTables):
    """Warehouse write jobs. Tables are registered as ``<prefix><layer>.<table>`` on initialization.

    Every step is incremental and commits its checkpoint together with its output. If a load,
    rebuild or erasure fails at any point, the next one completes it.

    ``schemas`` declares the feed schemas; for an entity not listed, the schema is inferred from its
    first files. ``drift`` controls how ingestion handles schema drift, and the ``file_filter`` glob
    selects the files to ingest.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        prefix: str = "",
        schemas: Mapping[str, StructType] = ENTITY_SCHEMAS,
        drift: SchemaDriftMode = "rescue",
        file_filter: str = DATA_FILE_GLOB,
    ):
        super().__init__(spark, path, prefix)
        self.schemas = schemas
        self.drift = drift
        self.file_filter = file_filter
        register_discount(spark)
        for layer in ("bronze", "silver", "gold"):
            ensure_namespace(
                spark, f"{prefix}{layer}", f"{self.path}/_namespaces/{layer}"
            )
        for table in self.tables.values():
            table.snapshot().register()

    def load(self, source_dir: str, run_time: datetime) -> DataFrame:
        """Load new files in ``source_dir`` through every layer and return the load report.

        The report is one row with gold table row counts, the fact table's null foreign key counts,
        and cumulative counts of product expectation violations and rows with rescued data.
        """
        self.start_load(source_dir, run_time)
        return self.finish_load(run_time)

    def start_load(self, source_dir: str | None, run_time: datetime) -> None:
        """Ingest ``source_dir``, if given, and bring silver and both dimensions up to date."""

        def load_entity(entity: str, *gold_steps: Callable[[], object]) -> None:
            if source_dir is not None:
                self.ingest(entity, source_dir)
            self.refine(entity)
            for step in gold_steps:
                step()

        run_concurrently(
            self.spark,
            partial(load_entity, "products", self.load_products),
            partial(
                load_entity,
                "customers",
                partial(self.load_customers, run_time),
                self._apply_erasures,
            ),
            partial(load_entity, "orders"),
            partial(load_entity, "regions"),
        )

    def finish_load(self, run_time: datetime) -> DataFrame:
        """Load the fact table, publish the new table versions and return the load report."""
        self.load_orders()
        return self._publish(run_time, *self.tables)

    def ingest(self, entity: str, source_dir: str) -> Snapshot:
        """Append the new files in ``source_dir/<entity>`` to bronze.

        A missing entity folder is allowed; a missing ``source_dir`` raises ``FileNotFoundError``.
        """
        if not Folder(self.spark, source_dir).exists():
            raise FileNotFoundError(f"There is no source folder {source_dir}.")
        run_ingest = partial(
            ingest_into, self.bronze[entity], f"{source_dir}/{entity}", self.drift
        )
        if entity == "customers":
            run_ingest = partial(
                run_ingest,
                screen=partial(blanked, erased=self.erased_customers.snapshot()),
            )
        return run_ingest(self.schemas.get(entity), self.file_filter)

    def refine(self, entity: str) -> Snapshot:
        """Clean an entity's new bronze rows into silver, or all rows if a rebuild is pending."""
        bronze = self.bronze[entity].snapshot()
        rules_snapshot = self.cleaning_rules.snapshot()
        rules = _read_rules_by_entity(rules_snapshot).get(entity)
        silver = append_silver(entity, bronze, self.silver[entity], rules)
        rebuild_marker = CommitMarker(
            "cleaning_rules", rules_snapshot.counters.get(entity, 0)
        )
        if (
            rebuild_marker.position
            and bronze.exists
            and not silver.has_applied(rebuild_marker)
        ):
            return overwrite_silver(
                entity, bronze.read(), self.silver[entity], rules, rebuild_marker
            )
        return silver

    def load_customers(self, run_time: datetime) -> Snapshot:
        """Merge new silver customers into the SCD Type 1 dimension."""
        silver = self.silver["customers"].snapshot()
        pending_df, marker = silver.pending_for(self.dim_customers.snapshot())
        dim_snapshot = load_dim_customers(
            pending_df, self.dim_customers, run_time, marker
        )
        if pending_restatement := dim_snapshot.missed_restatement(silver):
            return restate_dim_customers(
                silver.read(), self.dim_customers, run_time, pending_restatement
            )
        return dim_snapshot

    def load_products(self) -> Snapshot:
        """Apply expectations to new silver products and merge them into the SCD Type 2 dimension."""
        stage_products(self.silver["products"], self.product_stage)
        return apply_product_changes(self.product_stage, self.dim_products)

    def load_orders(self) -> Snapshot:
        """Merge new silver orders into the fact table and resolve late-arriving dimension keys."""
        silver = self.silver["orders"].snapshot()
        products = self.dim_products.snapshot()
        pending_df, marker = silver.pending_for(self.fact_orders.snapshot())
        dimensions = self.dim_customers.read(), products.read()
        if self.fact_orders.snapshot().has_applied(marker):
            fact_snapshot = facts.repair_fact(*dimensions, self.fact_orders)
        else:
            fact_snapshot = facts.load_fact(
                pending_df, *dimensions, self.fact_orders, mark=marker
            )
        if pending_restatement := fact_snapshot.missed_restatement(silver, products):
            return fact_snapshot.restate(
                facts.build_fact_rows(silver.read(), *dimensions), pending_restatement
            )
        return fact_snapshot

    def backfill(self, year: int, run_time: datetime) -> DataFrame:
        """Reload one year of the fact table from all silver orders and return the load report."""
        dimensions = self.dim_customers.read(), self.dim_products.read()
        lines = facts.build_fact_rows(self.silver["orders"].read(), *dimensions)
        facts.backfill_year(lines, self.fact_orders, year)
        return self._publish(run_time, *STAR_TABLES)

    def rebuild(
        self, changed_rules: Mapping[str, CleaningRules], run_time: datetime
    ) -> DataFrame:
        """Rebuild silver from bronze for the given entities, restate gold and return the report.

        The changed rules are upserted by column into the stored rules and also apply to later loads.
        Customer surrogate keys and create dates are preserved.
        """
        for entity, rules in changed_rules.items():
            # Dry-run the rules so an invalid one fails now instead of breaking every later load.
            apply_cleaning_rules(self.bronze[entity].read(), rules).write.format(
                "noop"
            ).mode("append").save()
        rules_snapshot = self.cleaning_rules.snapshot()
        existing_rules = _read_rules_by_entity(rules_snapshot)
        rows = [
            (entity, *rule)
            for entity in ENTITY_SCHEMAS
            for rule in {
                **existing_rules.get(entity, {}),
                **changed_rules.get(entity, {}),
            }.items()
        ]
        rules = self.spark.createDataFrame(
            rows, "entity string, column_name string, rule string"
        )
        rules_snapshot.overwrite(
            rules.coalesce(1),
            **dict.fromkeys(changed_rules, rules_snapshot.version + 1),
        )
        self.start_load(None, run_time)
        return self.finish_load(run_time)

    def erase(self, requests: DataFrame, run_time: datetime) -> list[str]:
        """Erase personal data for each requested ``customer_id`` from stored and future batches.

        Earlier customer table versions, and therefore earlier loads, become unreadable. Returns
        their folders; erasure is complete only once these and the source files are deleted.
        """
        id_type = self.dim_customers.read().schema["customer_id"].dataType
        register_erasure_requests(
            requests.select(col("customer_id").cast(id_type)), self.erased_customers
        )
        self.start_load(None, run_time)
        self.finish_load(run_time)
        return [
            folder
            for table in self.customer_tables
            for folder in table.unused_folders(
                table.snapshot().counters["readable_from"]
            )
        ]

    def _apply_erasures(self) -> None:
        erased = self.erased_customers.snapshot()
        for table in self.customer_tables if erased.exists else ():
            erase_customer_data(table, erased)

    def _publish(self, run_time: datetime, *table_names: str) -> DataFrame:
        """Validate the gold tables and log the report with the versions of ``table_names``."""
        rescued_counts = {
            entity: get_rescued_row_count(table.snapshot())
            for entity, table in self.silver.items()
        }
        report = validate_star(
            *(self.tables[name].read() for name in STAR_TABLES)
        ).select(
            timestamp_ntz_literal(run_time).alias("run_time"),
            "*",
            _to_map_column(get_violation_counts(self.product_stage.snapshot())).alias(
                "product_violations"
            ),
            _to_map_column(rescued_counts).alias("rescued_rows"),
        )
        versions = {name: self.tables[name].snapshot().version for name in table_names}
        log = self.load_log.snapshot().append(report, **versions)
        return log.read_appended(log.version - 1)

    def compact(self) -> None:
        """Compact small files and remove superseded rows from the gold tables."""
        gold = self.product_stage, self.dim_customers, self.dim_products
        for table in (*self.bronze.values(), *self.silver.values(), *gold):
            table.snapshot().compact()
        facts.compact_fact(self.fact_orders)

    def unused_folders(self, keep_loads: int = 2) -> list[str]:
        """List folders not needed by the last ``keep_loads`` loads or any later load.

        Nothing is deleted: only the operator knows when the last reader has finished.
        """
        if keep_loads < 1:
            raise ValueError("At least the last load must be kept.")
        oldest_load = self.load_log.snapshot(
            max(0, self.load_log.snapshot().version - keep_loads + 1)
        )
        unresolved = facts.get_unresolved_lines_table(self.fact_orders)
        min_versions = {
            self.tables[name]: version for name, version in oldest_load.counters.items()
        }
        min_versions[unresolved] = unresolved.snapshot().version
        return [
            name
            for table, version in min_versions.items()
            for name in table.unused_folders(version)
        ]


def _read_rules_by_entity(snapshot: Snapshot) -> dict[str, dict[str, str]]:
    """Read the stored cleaning rules by entity and column. Each column has at most one rule."""
    rules = {}
    for entity, column, rule in snapshot.read().collect() if snapshot.exists else ():
        rules.setdefault(entity, {})[column] = rule
    return rules


def _to_map_column(counts: Mapping[str, int]) -> Column:
    entries = (lit(part) for entry in counts.items() for part in entry)
    return create_map(*entries).cast("map<string,bigint>")


def load_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    run_time: datetime,
    prefix: str = "",
) -> DataFrame:
    """Load the files in ``source_dir/<entity>`` and return row and null foreign key counts."""
    return Warehouse(spark, warehouse_dir, prefix).load(source_dir, run_time)
