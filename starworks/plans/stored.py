"""Read access to a persisted warehouse, without running loads or modifying its tables."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starworks.operators.history import get_current_versions
from starworks.plans.star import FeedStar, GoldStar
from starworks.schemas import ENTITY_SCHEMAS, INGEST_METADATA_COLUMNS
from starworks.sources.folders import Folder
from starworks.sources.merged import MergedTable
from starworks.sources.tables import Snapshot, Table

STAR_TABLES = [f"gold.{name}" for name in GoldStar._fields]


class WarehouseTables:
    """The tables under one directory. If ``prefix`` is set, writes also register them for SQL."""

    def __init__(self, spark: SparkSession, path: str, prefix: str | None = None):
        self.spark = spark
        self.path = Folder(spark, path).path
        self.prefix = prefix
        self.tables: dict[str, Table] = {}
        self.bronze = {
            entity: self._open(f"bronze.{entity}") for entity in ENTITY_SCHEMAS
        }
        self.erased_customers = self._open("bronze.erased_customers")
        self.silver = {
            entity: self._open(f"silver.{entity}") for entity in ENTITY_SCHEMAS
        }
        self.cleaning_rules = self._open("silver.cleaning_rules")
        self.dim_customers = self._open("gold.dim_customers", MergedTable)
        self.product_stage = self._open("gold.product_stage", partition_by="part")
        self.dim_products = self._open("gold.dim_products", MergedTable)
        self.fact_orders = self._open(
            "gold.fact_orders", MergedTable, partition_by="year"
        )
        self.load_log = self._open("gold.load_log")

    @property
    def customer_tables(self) -> list[Table]:
        """The tables that contain customer PII."""
        return [self.bronze["customers"], self.silver["customers"], self.dim_customers]

    def _open(
        self, name: str, table_cls: type[Table] = Table, partition_by: str | None = None
    ) -> Table:
        sql_name = None if self.prefix is None else self.prefix + name
        path = f"{self.path}/{name.replace('.', '/')}"
        self.tables[name] = table_cls(
            self.spark, path, sql_name, partition_by, packed=True
        )
        return self.tables[name]

    def loaded(self, *names: str, load_no: int | None = None) -> list[DataFrame]:
        """Read tables as of a completed load (the latest by default), even during another load.

        Loads, backfills, rebuilds and erasures share one number sequence, starting at 1.
        """
        log = self.load_log.snapshot(load_no)
        if not log.exists:
            raise FileNotFoundError(f"No load has finished at {self.path}.")
        return [self.tables[name].read(log.counters[name]) for name in names]

    def star(self, load_no: int | None = None) -> GoldStar:
        """Return the three gold tables as of a completed load (the latest by default)."""
        return GoldStar(*self.loaded(*STAR_TABLES, load_no=load_no))


class StoredStar:
    """The same tables as :class:`FeedStar`, read from a warehouse's latest completed load."""

    def __init__(self, spark: SparkSession, warehouse_dir: str):
        self._tables = WarehouseTables(spark, warehouse_dir)
        self._load_no = self._tables.load_log.snapshot().version

    def _read(self, name: str) -> DataFrame:
        return self._tables.loaded(name, load_no=self._load_no)[0]

    def bronze(self, entity: str) -> DataFrame:
        """Return all raw rows of an entity."""
        return self._read(f"bronze.{entity}").drop(*INGEST_METADATA_COLUMNS)

    def silver(self, entity: str) -> DataFrame:
        """Return all cleaned rows of an entity."""
        return self._read(f"silver.{entity}")

    @cached_property
    def lines(self) -> DataFrame:
        """One row per order line."""
        return self._read("gold.fact_orders")

    @cached_property
    def customers(self) -> DataFrame:
        """One row per customer."""
        return self._read("gold.dim_customers")

    @cached_property
    def products(self) -> DataFrame:
        """One row per product."""
        return get_current_versions(self.product_versions)

    @cached_property
    def product_versions(self) -> DataFrame:
        """One row per version of a product."""
        return self._read("gold.dim_products")


def open_star(spark: SparkSession, path: str) -> FeedStar | StoredStar:
    """Open ``path`` for reporting: as a warehouse if it has a load log, else as feed exports."""
    is_warehouse = Folder(spark, path).exists("gold/load_log")
    return StoredStar(spark, path) if is_warehouse else FeedStar(spark, path)


def run_gold_report(spark: SparkSession, warehouse_dir: str, query: str) -> DataFrame:
    """Run a SQL query over ``dim_customers``, ``dim_products`` and ``fact_orders`` of one load."""
    tables = WarehouseTables(spark, warehouse_dir).star()._asdict()
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    escaped_query = (
        query.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    )
    return spark.sql(f"WITH {ctes} (\n{escaped_query}\n)", **tables)


def export_report(
    spark: SparkSession, warehouse_dir: str, query: str, output_dir: str
) -> Snapshot:
    """Write the full result of :func:`run_gold_report` to a table, overwriting it atomically."""
    return Table(spark, output_dir, packed=True).overwrite(
        run_gold_report(spark, warehouse_dir, query)
    )
