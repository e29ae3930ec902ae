"""Read landed Parquet files as a stream or in batches grouped by schema."""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache, partial
from itertools import islice
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, regexp_extract, replace, try_url_decode
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from starworks.sources.catalog import NULL_PARTITION
from starworks.sources.folders import Folder, literal_path

DATA_FILE_GLOB = "*.parquet"
MAX_FILES_PER_BATCH = 10_000

_MAX_FOOTER_READERS = 32


def _create_stream_reader(
    spark: SparkSession, file_filter: str, max_files_per_batch: int
) -> DataStreamReader:
    return spark.readStream.options(
        recursiveFileLookup=True,
        pathGlobFilter=file_filter,
        maxFilesPerTrigger=max_files_per_batch,
        # By default Spark skips late-arriving files whose modification time is over a week old.
        maxFileAge="36500d",
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_batch: int = MAX_FILES_PER_BATCH,
    file_filter: str = DATA_FILE_GLOB,
) -> DataFrame:
    """Stream the Parquet files under ``path`` with an explicit schema, oldest file first."""
    reader = _create_stream_reader(spark, file_filter, max_files_per_batch)
    return reader.schema(schema).parquet(literal_path(path))


class SchemaFileGroup(NamedTuple):
    """Rows from files with compatible schemas, and the partition columns in their paths."""

    rows: DataFrame
    folder_columns: tuple[StructField, ...]


class LandingFolder:
    """A landing zone whose files matching the glob ``file_filter`` are read in bounded batches."""

    def __init__(
        self, spark: SparkSession, path: str, file_filter: str, max_files_per_batch: int
    ):
        self._spark = spark
        self._filter = file_filter
        self._batch_files = max_files_per_batch
        self.folder = Folder(spark, path)

    def stream(self) -> DataFrame:
        """Stream file modification times and paths, oldest first, without opening the files."""
        reader = _create_stream_reader(
            self._spark, self._filter, self._batch_files
        ).format("binaryFile")
        schema = "path string, modificationTime timestamp, length long, content binary"
        files_df = reader.schema(schema).load(literal_path(self.folder.path))
        return files_df.select("modificationTime", "path")

    def batches(self) -> Iterator[list[str]]:
        """Yield the paths of all existing files in batches, oldest first."""
        reader = self._spark.read.options(
            recursiveFileLookup=True, pathGlobFilter=self._filter
        )
        files_df = reader.load(literal_path(self.folder.path), "binaryFile")
        files = (
            files_df.orderBy("modificationTime", "path")
            .select("path")
            .toLocalIterator()
        )
        while batch := [file.path for file in islice(files, self._batch_files)]:
            yield batch

    def read(
        self, paths: Sequence[str], schema: StructType | None = None
    ) -> list[SchemaFileGroup]:
        """Read a batch with ``schema`` or inferred schemas; return groups in first-seen order."""
        groups = defaultdict(list)
        for path in paths:
            groups[self._folder_columns(path)].append(path)
        return [
            SchemaFileGroup(df, partition_columns)
            for partition_columns, group_paths in groups.items()
            for df in self._read_by_schema(group_paths, schema)
        ]

    def _folder_columns(self, path: str) -> tuple[StructField, ...]:
        partition = dict(
            re.findall("/([^/=]+)=([^/]*)(?=/)", path.removeprefix(self.folder.path))
        )
        return tuple(
            StructField(name, _infer_partition_type(value))
            for name, value in partition.items()
            if value != NULL_PARTITION
        )

    def _read_by_schema(
        self, paths: Sequence[str], schema: StructType | None
    ) -> list[DataFrame]:
        """Use ``schema`` or merge schemas in one job, grouping files only if types conflict."""
        if schema is not None:
            return [self._spark.read.schema(schema).parquet(*map(literal_path, paths))]
        try:
            return [
                self._spark.read.parquet(*map(literal_path, paths), mergeSchema=True)
            ]
        except (Py4JJavaError, PySparkException) as error:
            if "CANNOT_MERGE" not in str(error):
                raise
        file_groups = _group_files_by_schema(self._spark, paths)
        return [
            self._spark.read.parquet(*map(literal_path, group)) for group in file_groups
        ]


def _infer_partition_type(value: str) -> DataType:
    """Infer an integer type only if the partition value round-trips to the same string."""
    if not re.fullmatch("0|-?[1-9][0-9]{0,17}", value):
        return StringType()
    return IntegerType() if abs(int(value)) < 2**31 else LongType()


def extract_partition_value(file_uri: Column, name: str) -> Column:
    """Extract the partition value from the innermost ``name=...`` directory of a file URI."""

    def url_decode(text: Column) -> Column:
        return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)

    return url_decode(
        regexp_extract(url_decode(file_uri), rf".*/\Q{name}\E=([^/]*)/", 1)
    )


def _group_files_by_schema(
    spark: SparkSession, paths: Sequence[str]
) -> list[list[str]]:
    """Group files by the schema in their Parquet footers."""
    get_folder = cache(partial(Folder, spark))

    def read_footer_schema(path: str) -> str:
        parent, _, name = path.rpartition("/")
        return get_folder(parent).parquet_layout(name)

    paths_by_schema = defaultdict(list)
    with ThreadPoolExecutor(_MAX_FOOTER_READERS) as pool:
        for path, schema in zip(
            paths, pool.map(read_footer_schema, paths), strict=True
        ):
            paths_by_schema[schema].append(path)
    return list(paths_by_schema.values())
