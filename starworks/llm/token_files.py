"""Store token IDs in ORC files that give a trainer random access to documents.

Each row is a document with its token IDs as an integer array, which ORC stores with run-length
encoding. Rows are sorted by ``doc_id`` within and across files. Small stripes let many tasks split
a file, and the row index and Bloom filters on ``doc_id`` let a lookup skip nearly all of it.
"""

import json
import os
import zlib
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, size, spark_partition_id
from tokenizers import AddedToken, Tokenizer

from starworks.llm.blocks import LARGE_BLOCK_BYTES, map_documents
from starworks.llm.words import lengths_to_offsets, split_words
from starworks.operators.ordering import running_total
from starworks.sources.folders import literal_path
from starworks.sources.scratch import materialize_to_parquet

_WORDS_PER_CALL = 256
_MEMO_BYTES = 64 << 20


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    stripe_bytes: int = 16 << 20,
    index_stride: int = 1000,
) -> None:
    """Encode every text, append ``end_id``, and write ``doc_id``, ``n_tokens`` and ``token_ids``.

    ``path`` must not exist. The tokenizer file is loaded with the tokenizers library and applied
    without added special tokens, truncation or padding. A null or empty text yields only
    ``end_id``. Null document IDs sort first, and rows with duplicate IDs are all written. Texts are
    sorted before encoding because they are smaller than their token IDs, and so that sampling for
    range partitioning does not trigger tokenization.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(_Encoder(tokenizer_path))

    def encode_batch(texts: pa.Array) -> dict:
        ids, offsets = encoder.value.encode(texts)
        with_eos = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        return {
            "n_tokens": np.diff(offsets),
            "token_ids": pa.ListArray.from_arrays(offsets, with_eos),
        }

    # Also sort by source partition to spread a skewed doc_id across several files.
    df = docs.select("doc_id", "text", spark_partition_id().alias("origin"))
    df = df.orderBy("doc_id", "origin")
    options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.encoding.strategy": "COMPRESSION",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": 256,
        "orc.create.index": True,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    encoded = map_documents(
        df, encode_batch, "n_tokens long, token_ids array<int>", LARGE_BLOCK_BYTES
    )
    encoded.write.options(**options).orc(path)


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Sequence | None = None
) -> DataFrame:
    """Read all documents, or only those in ``doc_ids``. Files are split across tasks by stripe.

    Any other predicate on ``doc_id`` is pushed down to the ORC indexes in the same way.
    """
    df = spark.read.orc(literal_path(path))
    return df if doc_ids is None else df.filter(col("doc_id").isin(list(doc_ids)))


def build_token_index(tokenized_docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` for each stored document.

    ``start`` is the document's offset in the token stream ordered by ascending ``doc_id``, with
    ties broken by checksum. The checksum covers the token IDs as little-endian 32-bit integers.
    """
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    doc_stats = materialize_to_parquet(
        tokenized_docs.select(
            "doc_id", n_tokens, _crc32("token_ids").alias("ids_crc32")
        )
    )
    with_offsets = running_total(doc_stats, ["doc_id", "ids_crc32"], "n_tokens", "end")
    start = (col("end") - col("n_tokens")).alias("start")
    return with_offsets.select("doc_id", start, "n_tokens", "ids_crc32")


def _crc32(column: str) -> Column:
    def compute_checksums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ids = batch.values.to_numpy().astype("<i4", copy=False)
            spans = pairwise(batch.offsets.to_pylist())
            yield pa.array(
                [zlib.crc32(ids[start:end]) for start, end in spans], pa.int64()
            )

    return arrow_udf(compute_checksums, "long")(column)


class _Encoder:
    """Tokenizer wrapper that is serialized as the contents of the tokenizer's JSON file.

    If the tokenizer discards whitespace, words can be encoded independently, so each distinct word
    is encoded once and reused while it remains in a bounded cache. Otherwise, texts are encoded
    whole.
    """

    def __init__(self, path: str):
        self._saved = Path(path).read_text(encoding="utf-8")
        self._memo = pa.schema(
            {"word": pa.string(), "ids": pa.large_binary()}
        ).empty_table()
        self._by_word = self._drops_white_space()

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._saved)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _drops_white_space(self) -> bool:
        tokenizer = self._load()
        words = ["To", "ken", "'s", "1", "2", "!", "?", "e", "\u0301"]
        texts = [sep + sep.join(words) + sep for sep in (*" \t\n\v\f\r", " \n ")]
        word_encodings = tokenizer.encode_batch(words, add_special_tokens=False)
        text_encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
        expected = [id_ for encoding in word_encodings for id_ in encoding.ids]
        added_tokens = (
            token["content"] for token in json.loads(self._saved)["added_tokens"]
        )
        return all(encoding.ids == expected for encoding in text_encodings) and all(
            token.split() == [token] for token in added_tokens
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = self._load()
        if self._by_word:
            # Words contain no newlines, so a newline token can delimit many words in one call.
            tokenizer.add_special_tokens([AddedToken("\n", normalized=False)])
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs of all texts as a flat array, and the offsets of the texts in it."""
        if not self._by_word:
            text_ids = [self._library_ids([text]) for text in texts.to_pylist()]
            return np.concatenate(text_ids), lengths_to_offsets(
                [len(ids) for ids in text_ids]
            )
        words = split_words(texts)
        packed = self._word_ids(words.distinct).take(words.ids)
        _, offsets_buffer, data_buffer = packed.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[words.bounds] // 4
        return np.frombuffer(data_buffer, np.int32, offsets[-1]), offsets

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Return the packed token IDs of distinct words, encoding only the cache misses."""
        indices = pc.index_in(self._memo["word"], words)
        hits = indices.drop_null().to_numpy()
        cached_ids = self._memo["ids"].filter(indices.is_valid())
        misses = np.setdiff1d(np.arange(len(words)), hits, assume_unique=True)
        encoded = pa.table(
            {"word": words.take(misses), "ids": self._ask_library(words.take(misses))}
        )
        # Frequent words are cached early, so evict the newer half when the cache is full.
        n_retained = (
            len(self._memo) // 2 if self._memo.nbytes > _MEMO_BYTES else len(self._memo)
        )
        self._memo = pa.concat_tables(
            [self._memo[:n_retained], encoded]
        ).combine_chunks()
        packed = pa.concat_arrays([*cached_ids.chunks, *encoded["ids"].chunks])
        return packed.take(np.argsort(np.append(hits, misses)))

    def _ask_library(self, words: pa.Array) -> pa.Array:
        offsets = [*range(0, len(words), _WORDS_PER_CALL), len(words)]
        batches = pc.binary_join(pa.ListArray.from_arrays(offsets, words), "\n")
        ids = self._library_ids([f"{batch}\n" for batch in batches.to_pylist()])
        is_delimiter = ids == self._tokenizer.token_to_id("\n")
        ends = np.flatnonzero(is_delimiter) - np.arange(len(words))
        buffers = map(
            pa.py_buffer, (np.append(0, ends) * ids.itemsize, ids[~is_delimiter])
        )
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, *buffers])

    def _library_ids(self, texts: list[str]) -> np.ndarray:
        encode = self._tokenizer.encode_batch_fast
        text_ids = (encode([text], add_special_tokens=False)[0].ids for text in texts)
        return np.fromiter(chain.from_iterable(text_ids), np.int32)
