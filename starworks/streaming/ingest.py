"""Bronze layer: ingest every row of every source file exactly once.

The bronze table's schema is the target schema. ``drift`` controls how schema drift is handled:

* 'rescue' moves data that does not match the schema into the JSON column ``_rescued_data``.
* 'evolve' first updates the target schema with new columns, nested fields and wider types.
* 'ignore' is for fixed-schema feeds: unknown columns are not read, and a type change fails.

The stream is only used to discover new files, so that each micro-batch can read its files with
their actual schemas. Directories named ``column=value`` become partition columns. Source columns
that collide with ingest metadata are prefixed, e.g. ``source_file`` becomes ``sent_source_file``.
"""

import re
from collections.abc import Callable
from functools import reduce
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructField, StructType

from starworks.functions.text import quoted
from starworks.operators.conform import conform_to_schema
from starworks.operators.joins import union_by_name
from starworks.schemas import INGEST_METADATA_COLUMNS, bronze_schema, widened
from starworks.sources.files import (
    DATA_FILE_GLOB,
    MAX_FILES_PER_BATCH,
    SchemaFileGroup,
    LandingFolder,
    extract_partition_value,
)
from starworks.sources.tables import CommitMarker, Snapshot, Table
from starworks.streaming.batches import run_batches

SchemaDriftMode = Literal["rescue", "evolve", "ignore"]

_COLLISION_PREFIX = "sent_"
# Reserved names that already have the prefix are prefixed again, so escaped names stay unique.
_RESERVED_NAME_PATTERN = re.compile(
    f"({_COLLISION_PREFIX})*({'|'.join(INGEST_METADATA_COLUMNS)})", re.IGNORECASE
)


def ingest(
    spark: SparkSession,
    entity: str,
    source_dir: str,
    bronze_dir: str,
    drift: SchemaDriftMode = "rescue",
    schema: StructType | None = None,
    file_filter: str = DATA_FILE_GLOB,
) -> Snapshot:
    """Ingest ``source_dir/<entity>`` into ``bronze_dir/<entity>``; see :func:`ingest_into`."""
    bronze = Table(spark, f"{bronze_dir}/{entity}")
    return ingest_into(bronze, f"{source_dir}/{entity}", drift, schema, file_filter)


def ingest_into(
    bronze: Table,
    folder: str,
    drift: SchemaDriftMode = "rescue",
    schema: StructType | None = None,
    file_filter: str = DATA_FILE_GLOB,
    max_files_per_batch: int = MAX_FILES_PER_BATCH,
    screen: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> Snapshot:
    """Append the unprocessed files in ``folder`` that match the glob ``file_filter``.

    The first run saves ``schema``, or infers one from all files, resolving type conflicts in favor
    of the oldest file. Each row gets metadata columns for its file's path and modification time,
    its row index, and ``run_no``, which counts the runs that found new files. ``screen`` can redact
    values that must never be stored.
    """
    if drift not in get_args(SchemaDriftMode):
        raise ValueError(
            f"drift must be one of {get_args(SchemaDriftMode)}, not {drift!r}."
        )
    landing = LandingFolder(bronze.spark, folder, file_filter, max_files_per_batch)
    initial_snapshot = bronze.snapshot()
    source_exists = landing.folder.exists()
    if not initial_snapshot.exists and schema is None and source_exists:
        source_schemas = (
            _get_escaped_schema(files)
            for batch in landing.batches()
            for files in landing.read(batch)
        )
        schema = reduce(widened, source_schemas, StructType())
    if schema:
        initial_snapshot = bronze.create(bronze_schema(schema))
    if not (initial_snapshot.exists and source_exists):
        return initial_snapshot
    run_no = initial_snapshot.counters.get("run_no", 0) + 1

    def append_files(batch_df: DataFrame, commit_marker: CommitMarker) -> None:
        # Safe to collect: the batch holds at most max_files_per_batch paths and no file contents.
        paths = [file.path for file in sorted(batch_df.collect())]
        target = bronze.snapshot()
        target_schema = bronze_schema(target.schema)
        file_groups = landing.read(
            paths, _to_source_schema(target_schema) if drift == "ignore" else None
        )
        if drift == "evolve":
            target_schema = reduce(
                widened, map(_get_escaped_schema, file_groups), target_schema
            )
        if file_groups:
            conformed_df = union_by_name(
                conform_to_schema(_add_ingest_metadata(files, run_no), target_schema)
                for files in file_groups
            )
            target.append(screen(conformed_df), commit_marker, run_no=run_no)

    return run_batches(landing.stream(), bronze, append_files)


def _escape_column_name(name: str) -> str:
    return _COLLISION_PREFIX + name if _RESERVED_NAME_PATTERN.fullmatch(name) else name


def _to_source_schema(target_schema: StructType) -> StructType:
    def unescape_column_name(name: str) -> str:
        return (
            name[len(_COLLISION_PREFIX) :]
            if _RESERVED_NAME_PATTERN.fullmatch(name)
            else name
        )

    data_fields = (
        field for field in target_schema if field.name not in INGEST_METADATA_COLUMNS
    )
    return StructType(
        [
            StructField(unescape_column_name(field.name), field.dataType)
            for field in data_fields
        ]
    )


def _get_escaped_schema(files: SchemaFileGroup) -> StructType:
    fields = widened(files.rows.schema, StructType(list(files.folder_columns)))
    return StructType(
        [
            StructField(_escape_column_name(field.name), field.dataType)
            for field in fields
        ]
    )


def _add_ingest_metadata(files: SchemaFileGroup, run_no: int) -> DataFrame:
    """Add ingest metadata columns, and partition values as strings.

    A non-null value in the file takes precedence over the partition value.
    """
    file_metadata = files.rows.metadataColumn("_metadata")
    columns = {name: col(quoted(name)) for name in files.rows.columns}
    data_fields_by_name = {field.name.lower(): field for field in files.rows.schema}
    for field in files.folder_columns:
        partition_value = extract_partition_value(file_metadata.file_path, field.name)
        data_field = data_fields_by_name.get(field.name.lower())
        if data_field is None:
            columns[field.name] = partition_value
        else:
            columns[data_field.name] = coalesce(
                columns[data_field.name], partition_value.try_cast(data_field.dataType)
            )
    return files.rows.select(
        *(column.alias(_escape_column_name(name)) for name, column in columns.items()),
        lit(run_no).alias("run_no"),
        file_metadata.file_path.alias("source_file"),
        file_metadata.file_modification_time.alias("source_time"),
        file_metadata.row_index.alias("source_row"),
    )
