"""Readers for feed exports: a folder with each feed's full history as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from starworks.schemas import ENTITY_SCHEMAS


def read_feed(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Read the raw 'orders', 'customers', 'products' or 'regions' feed with its declared schema."""
    return spark.read.schema(ENTITY_SCHEMAS[entity]).parquet(
        f"{data_dir}/raw_{entity}.parquet"
    )


def read_export(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an export using the merged schema of its files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet", mergeSchema=True)
