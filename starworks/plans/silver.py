"""The silver layer: every bronze row, typed and with derived columns, without rescued data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, expr, lit, unix_micros, year
from pyspark.sql.types import StringType

from starworks.functions.dates import day_of, parse_day, from_epoch_micros
from starworks.functions.rules import discounted_price
from starworks.functions.text import email_domain, full_name
from starworks.operators.joins import lookup_join
from starworks.schemas import (
    ENTITY_SCHEMAS,
    INGEST_METADATA_COLUMNS,
    RESCUED_DATA_COLUMN,
)
from starworks.sources.scratch import materialize_to_parquet
from starworks.sources.tables import CommitMarker, Snapshot, Table

# Maps bronze column names to SQL cleaning expressions, applied before any columns are derived.
CleaningRules = Mapping[str, str]


def _drop_ingest_metadata(bronze: DataFrame) -> DataFrame:
    return bronze.drop(RESCUED_DATA_COLUMN, *INGEST_METADATA_COLUMNS)


def clean_orders(bronze: DataFrame) -> DataFrame:
    """Convert ``order_date`` to a midnight timestamp (null if unparseable) and add ``year``."""
    to_day = (
        parse_day if bronze.schema["order_date"].dataType == StringType() else day_of
    )
    parsed = _drop_ingest_metadata(bronze).withColumn(
        "order_date", to_day("order_date")
    )
    return parsed.withColumns(
        {
            "order_date": col("order_date").cast("timestamp_ntz"),
            "year": year("order_date"),
        }
    )


def clean_customers(bronze: DataFrame) -> DataFrame:
    """Add the email domain as ``domains``, and replace first and last name with ``full_name``."""
    derived = {
        "domains": email_domain("email"),
        "full_name": full_name("first_name", "last_name"),
    }
    return (
        _drop_ingest_metadata(bronze)
        .withColumns(derived)
        .drop("first_name", "last_name")
    )


def clean_products(bronze: DataFrame) -> DataFrame:
    """Add ``discounted_price``."""
    return _drop_ingest_metadata(bronze).withColumn(
        "discounted_price", discounted_price()
    )


def clean_regions(bronze: DataFrame) -> DataFrame:
    """Drop ingest metadata and rescued data, leaving the region columns unchanged."""
    return _drop_ingest_metadata(bronze)


CLEANERS = {
    "orders": clean_orders,
    "customers": clean_customers,
    "products": clean_products,
    "regions": clean_regions,
}


def apply_cleaning_rules(bronze: DataFrame, rules: CleaningRules | None) -> DataFrame:
    """Apply cleaning rules, preserving column types. Each rule must target an existing column."""
    column_types = {field.name: field.dataType for field in bronze.schema}
    if unknown_columns := sorted(set(rules or ()) - set(column_types)):
        raise ValueError(f"There are no columns {unknown_columns} to clean.")
    cleaned = {
        name: expr(rule).cast(column_types[name])
        for name, rule in (rules or {}).items()
    }
    return bronze.withColumns(cleaned)


def overwrite_silver(
    entity: str,
    bronze: DataFrame,
    silver: Table,
    rules: CleaningRules | None = None,
    mark: CommitMarker | None = None,
) -> Snapshot:
    """Fully overwrite an entity's silver table. The gold jobs then restate their tables too."""
    rows, clock = _add_sequence_columns(entity, apply_cleaning_rules(bronze, rules), 0)
    return silver.snapshot().restate(CLEANERS[entity](rows), mark, clock=clock)


def append_silver(
    entity: str, bronze: Snapshot, silver: Table, rules: CleaningRules | None = None
) -> Snapshot:
    """Append unprocessed bronze rows to the silver table, exactly once.

    Rows whose rescued data is dropped here are counted in the same pass; see
    :func:`get_rescued_row_count`.
    """
    target = silver.snapshot()
    if not bronze.exists:
        return target
    rows, mark = bronze.pending_for(target)
    if target.has_applied(mark):
        return target
    rows, clock = _add_sequence_columns(
        entity, apply_cleaning_rules(rows, rules), target.counters.get("clock", 0)
    )
    rescued_metrics = Observation()
    rows = rows.observe(
        rescued_metrics, count(RESCUED_DATA_COLUMN).alias("rescued_rows")
    )
    return target.append(
        CLEANERS[entity](rows), mark, tally=rescued_metrics, clock=clock
    )


def get_rescued_row_count(silver: Snapshot) -> int:
    """Return the cumulative count of appended rows that had rescued data in bronze."""
    return silver.counters.get("rescued_rows", 0)


def _add_sequence_columns(
    entity: str, bronze: DataFrame, clock: int
) -> tuple[DataFrame, int]:
    """Generate ``record_id`` and ``changed_at`` if missing; return the rows and the new clock.

    Each row advances a logical clock by one microsecond, ordered by ingest run, file name and row
    position. A run starts at its latest file timestamp or at the previous run's final ``clock``,
    whichever is later.
    """
    sequence_exprs = {
        "record_id": col("_moment"),
        "changed_at": from_epoch_micros(col("_moment")),
    }
    missing_columns = set(sequence_exprs) & set(ENTITY_SCHEMAS[entity].names) - set(
        bronze.columns
    )
    if not missing_columns:
        return bronze, clock
    per_file = bronze.groupBy("source_file", "run_no").agg(
        (F.max("source_row") + 1).alias("rows"),
        unix_micros(F.max("source_time")).alias("time"),
    )
    file_stats = materialize_to_parquet(per_file)
    run_starts = []
    run_stats = file_stats.groupBy("run_no").agg(F.max("time"), F.sum("rows"))
    for run_no, latest_file_time, row_count in sorted(run_stats.collect()):
        run_starts += [run_no, max(clock, latest_file_time)]
        clock = run_starts[-1] + row_count
    run_start = create_map(*map(lit, run_starts)).cast("map<int, bigint>")[
        col("run_no")
    ]
    cumulative_rows = F.sum("rows").over(
        Window.partitionBy("run_no").orderBy("source_file")
    )
    file_offsets = file_stats.select(
        "source_file", (run_start + cumulative_rows - col("rows")).alias("_moment")
    )
    sequenced = lookup_join(bronze, file_offsets, ["source_file"])
    sequenced = sequenced.withColumn("_moment", col("_moment") + col("source_row"))
    return (
        sequenced.withColumns(
            {name: sequence_exprs[name] for name in sorted(missing_columns)}
        ).drop("_moment"),
        clock,
    )
