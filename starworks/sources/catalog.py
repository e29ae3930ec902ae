"""Catalog registration for versioned tables.

A table's folder is registered as an external table covering all versions. Users query a view
over the active partitions, so a single ``ALTER VIEW`` switches every reader to a new version.
"""

import hashlib
from collections.abc import Collection, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from starworks.functions.text import quoted

# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def ensure_namespace(spark: SparkSession, name: str, path: str) -> None:
    """Create a namespace if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_to_sql_literal(path)}")


def register_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_columns: Sequence[str],
) -> str:
    """Register a folder as a partitioned external table and return the table's name.

    The name includes a hash of the path and schema, so changing either needs no ``DROP TABLE``.
    """
    table_name = f"{name}__files_{hashlib.sha256((path + schema.json()).encode()).hexdigest()[:12]}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({schema.toDDL()}) USING PARQUET "
        f"PARTITIONED BY ({', '.join(partition_columns)}) LOCATION {_to_sql_literal(path)}"
    )
    return table_name


def build_partition_relation(
    spark: SparkSession, table_name: str, folders: Collection[str]
) -> str:
    """Add ``folders`` as partitions of an external table and return a subquery limited to them."""
    if folders:
        spark.sql(
            f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(map(_build_partition_spec, folders))}"
        )
    return f"(SELECT * FROM {table_name} WHERE {build_partition_predicate(folders)})"


def create_or_update_view(
    spark: SparkSession, name: str, columns: Sequence[str], relation: str
) -> None:
    """Create or alter the view ``name`` to select ``columns`` from a SQL relation."""
    command = "ALTER" if spark.catalog.tableExists(name) else "CREATE"
    spark.sql(
        f"{command} VIEW {name} AS SELECT {', '.join(map(quoted, columns))} FROM {relation}"
    )


def build_partition_predicate(folders: Collection[str]) -> str:
    """Return a SQL predicate on the partition columns that matches exactly these folders."""
    if not folders:
        return "false"
    partitions = list(map(_parse_partition_path, folders))
    column_exprs = [
        f"nvl(string({column}), '{NULL_PARTITION}')" for column in partitions[0]
    ]
    literals = [
        _to_sql_literal("/".join(partition.values())) for partition in partitions
    ]
    return f"concat_ws('/', {', '.join(column_exprs)}) IN ({', '.join(literals)})"


def _parse_partition_path(folder: str) -> dict[str, str]:
    return dict(segment.split("=") for segment in folder.split("/"))


def _build_partition_spec(folder: str) -> str:
    assignments = [
        f"{column} = {'null' if value == NULL_PARTITION else _to_sql_literal(value)}"
        for column, value in _parse_partition_path(folder).items()
    ]
    return f"PARTITION ({', '.join(assignments)})"


def _to_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
