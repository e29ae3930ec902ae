"""Replay scenarios for bronze ingestion."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    json_object_keys,
    lit,
    sort_array,
    split_part,
)

from starworks.functions.amounts import sum_money
from starworks.functions.dates import day_of, month_start
from starworks.operators.joins import union_by_name
from starworks.replays.deliveries import iter_deliveries
from starworks.schemas import ENTITY_SCHEMAS, RESCUED_DATA_COLUMN
from starworks.session import run_concurrently
from starworks.sources.feeds import read_export
from starworks.sources.scratch import new_scratch_path
from starworks.streaming.ingest import ingest


def _get_scratch_paths(spark: SparkSession) -> tuple[str, str]:
    root = new_scratch_path(spark)
    return f"{root}/source", f"{root}/bronze"


def bronze_ingest(
    spark: SparkSession, data_dir: str, entity: str = "orders"
) -> DataFrame:
    """Return bronze rows with their ``run_no`` after two deliveries and a no-op third run.

    Each file is ingested exactly once with its values unchanged, so bronze can always be
    reprocessed.
    """
    source_dir, bronze_dir = _get_scratch_paths(spark)
    run_ingest = partial(ingest, spark, entity, source_dir, bronze_dir, drift="evolve")
    for delivery in iter_deliveries(spark, data_dir):
        delivery.land(source_dir, entity)
        run_ingest()
    return run_ingest().read().drop("source_file", "source_time", "source_row")


def bronze_ingest_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows added to each entity's bronze table in three runs, the last being a no-op.

    The same job ingests every feed, each with its own schema and checkpoint. Counts are read from
    the written tables.
    """
    source_dir, bronze_dir = _get_scratch_paths(spark)

    def ingest_and_count(entity: str) -> DataFrame:
        counts, last_version = [], 0
        for run_no, delivery in enumerate(
            [*iter_deliveries(spark, data_dir), None], start=1
        ):
            if delivery:
                delivery.land(source_dir, entity)
            bronze = ingest(spark, entity, source_dir, bronze_dir, drift="evolve")
            is_new = (col("run_no") == bronze.counters["run_no"]) & lit(
                bronze.version > last_version
            )
            counts.append(
                bronze.read().agg(
                    lit(entity).alias("entity"),
                    lit(run_no).alias("run_no"),
                    count_if(is_new).alias("rows_added"),
                    count("*").alias("rows_total"),
                )
            )
            last_version = bronze.version
        return union_by_name(counts)

    return union_by_name(
        run_concurrently(
            spark, *(partial(ingest_and_count, entity) for entity in ENTITY_SCHEMAS)
        )
    )


def bronze_rescue_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest two exports with schema drift, rescuing data that does not fit the saved schema.

    Schema drift must not fail the load or lose data. ``rescued_columns`` lists unexpected columns
    and columns whose values did not match the declared type.
    """
    source_dir, bronze_dir = _get_scratch_paths(spark)

    def land_export(exporter: str) -> None:
        export_df = read_export(spark, data_dir, f"raw_orders_{exporter}")
        export_df.write.parquet(f"{source_dir}/orders/{exporter}")

    run_concurrently(spark, partial(land_export, "wide"), partial(land_export, "text"))
    ingest(
        spark,
        "orders",
        source_dir,
        bronze_dir,
        drift="rescue",
        schema=ENTITY_SCHEMAS["orders"],
    )
    rerun = ingest(spark, "orders", source_dir, bronze_dir, drift="rescue")
    return rerun.read().select(
        split_part("source_file", lit("/"), lit(-2)).alias("source"),
        *ENTITY_SCHEMAS["orders"].names,
        array_join(sort_array(json_object_keys(RESCUED_DATA_COLUMN)), ",").alias(
            "rescued_columns"
        ),
    )


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return old and new order rows from one table after newer files evolve the saved schema.

    Earlier files are not re-ingested or rewritten. Columns missing from a row's source file are
    null.
    """
    source_dir, bronze_dir = _get_scratch_paths(spark)
    for export in ("raw_orders", "raw_orders_wide"):
        read_export(spark, data_dir, export).write.parquet(
            f"{source_dir}/orders", mode="append"
        )
        bronze = ingest(spark, "orders", source_dir, bronze_dir, drift="evolve")
    return bronze.read().select(
        "record_id",
        "order_id",
        "product_id",
        "order_date",
        "quantity",
        "unit_price",
        "total_amount",
        "channel",
        array_size("coupon_codes").alias("coupon_count"),
        col("ship_to.city").alias("ship_city"),
        col("ship_to.state").alias("ship_state"),
    )


def bronze_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals from a bronze table compacted between two ingestion runs.

    The first delivery is partitioned by month, which leaves bronze with many small files.
    """
    source_dir, bronze_dir = _get_scratch_paths(spark)
    first, second = iter_deliveries(spark, data_dir)
    landed_month = month_start(day_of("landed_at")).alias("landed_month")
    orders_df = first.bronze("orders").select("*", landed_month)
    orders_df.write.parquet(f"{source_dir}/orders", partitionBy="landed_month")
    ingest(spark, "orders", source_dir, bronze_dir, schema=orders_df.schema).compact()
    second.land(source_dir, "orders")
    return (
        ingest(spark, "orders", source_dir, bronze_dir)
        .read()
        .groupBy(landed_month)
        .agg(
            count("*").alias("row_count"),
            count_distinct("record_id").alias("records"),
            count(RESCUED_DATA_COLUMN).alias("rescued_rows"),
            sum_money("total_amount").alias("amount"),
        )
    )
