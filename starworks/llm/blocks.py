"""Apply Python functions to texts in size-limited blocks to bound worker memory."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starworks.llm.corpus import whole_text
from starworks.session import ship_library

BLOCK_BYTES = 1 << 20
# For work done once per distinct word in a block, which larger blocks amortize better.
LARGE_BLOCK_BYTES = 8 << 20

# Per-row overhead, so that blocks of empty texts are also bounded.
_ROW_BYTES = 16

# Maps a block of texts to either columns keyed by name or a list of row tuples.
BatchFunction = Callable[[pa.Array], Mapping[str, Sequence] | list[tuple]]


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Split a batch at row boundaries into slices of about ``block_bytes`` each."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).to_numpy() + _ROW_BYTES, dtype=np.int64
    )
    split_indices = np.flatnonzero(np.diff(end_offsets // block_bytes)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *split_indices.tolist(), len(texts)])
    ]


def make_text_udf(
    spark: SparkSession,
    batch_fn: BatchFunction,
    schema_ddl: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[..., Column]:
    """Build an Arrow UDF that maps non-null string or binary values to ``schema_ddl`` structs."""
    ship_library(spark)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in block_slices(texts, block_bytes):
                yield _to_record_batch(
                    batch_fn(texts[block]), arrow_schema
                ).to_struct_array()
        _release_memory()

    return arrow_udf(process_batches, schema)


def map_documents(
    docs: DataFrame,
    batch_fn: BatchFunction,
    schema_ddl: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id`` and the columns that ``batch_fn`` computes from its text."""
    result_col = make_text_udf(docs.sparkSession, batch_fn, schema_ddl, block_bytes)(
        whole_text()
    )
    return docs.select("doc_id", result_col.alias("found")).select("doc_id", "found.*")


def map_blocks(docs: DataFrame, batch_fn: BatchFunction, schema_ddl: str) -> DataFrame:
    """Map each block of texts to any number of rows, such as partial counts."""
    ship_library(docs.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in block_slices(batch["text"], LARGE_BLOCK_BYTES):
                yield _to_record_batch(batch_fn(batch["text"][block]), arrow_schema)
        _release_memory()

    return docs.select(whole_text().alias("text")).mapInArrow(
        process_batches, schema_ddl
    )


def _release_memory() -> None:
    """Release unused Arrow memory, since the worker is reused and its next task may not need it."""
    pa.default_memory_pool().release_unused()


def _to_record_batch(
    results: Mapping[str, Sequence] | list[tuple], schema: pa.Schema
) -> pa.RecordBatch:
    if isinstance(results, Mapping):
        return pa.RecordBatch.from_pydict(results, schema)
    return pa.RecordBatch.from_struct_array(pa.array(results, pa.struct(schema)))
