"""Test that token files match the reference tokenizer, are sorted and support data skipping."""

import struct
import zlib

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.sql.functions import col, sha2, spark_partition_id
from tokenizers import Tokenizer

from starworks.llm import queries, token_files
from starworks.llm.corpus import get_tokenizer_path
from starworks.llm.token_files import (
    read_token_files,
    build_token_index,
    write_token_files,
)
from tests.helpers import multiset, collect_rows
from tests.llm.texts import make_documents_df, make_edge_case_rows


def expected_index(rows, vocabulary):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(vocabulary))
    offset = 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        yield doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        offset += len(ids)


def count_scanned_rows(df):
    """Execute the query and return the number of rows output by its scan node."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize(
    "vocabulary", [queries.WORD_VOCABULARY, queries.BYTE_VOCABULARY]
)
@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), [(1, None)], []], ids=["odd", "wordless", "empty"]
)
def test_edge_case_rows_round_trip(spark, tmp_path, vocabulary, rows):
    path = str(tmp_path / "tokens")
    write_token_files(
        make_documents_df(spark, rows), path, get_tokenizer_path(vocabulary), end_id=2
    )
    index_df = build_token_index(read_token_files(spark, path))
    assert collect_rows(index_df) == multiset(*expected_index(rows, vocabulary))


def test_per_word_encoding_matches_full_text_encoding_on_cache_overflow(monkeypatch):
    monkeypatch.setattr(token_files, "_MEMO_BYTES", 500)
    path = get_tokenizer_path(queries.WORD_VOCABULARY)
    encoder = token_files._Encoder(path)
    tokenizer = Tokenizer.from_file(path)
    fragments = st.sampled_from(
        [*" \n\u00a0\u0301Σ1", "'s", "word", "<|endoftext|>"]
    ) | st.characters(codec="utf-8")

    @given(st.lists(st.lists(fragments).map("".join), min_size=1))
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert pa.ListArray.from_arrays(offsets, ids).to_pylist() == expected

    assert_matches_reference()


def test_query_matches_reference_tokenizer(spark, sample_dir, sample_texts):
    expected = expected_index(sample_texts.items(), queries.WORD_VOCABULARY)
    assert collect_rows(queries.token_file_index(spark, sample_dir)) == multiset(
        *expected
    )


def test_orc_files_are_sorted_splittable_and_support_predicate_pushdown(
    spark, tmp_path, configure
):
    path = tmp_path / "tokens"
    docs_df = spark.range(30_000).select(
        (col("id") * 7919 % 30_000 * 2).alias("doc_id"),
        sha2(col("id").cast("string"), 512).alias("text"),
    )
    tokenizer_path = get_tokenizer_path(queries.WORD_VOCABULARY)
    write_token_files(docs_df, str(path), tokenizer_path, 2, stripe_bytes=1 << 16)

    files = [orc.ORCFile(file) for file in sorted(path.glob("*.orc"))]
    stored_ids = [
        id_ for file in files for id_ in file.read(["doc_id"])["doc_id"].to_pylist()
    ]
    assert stored_ids == list(range(0, 60_000, 2))
    assert all(file.nstripes > 1 and file.row_index_stride == 1000 for file in files)

    assert 0 < count_scanned_rows(read_token_files(spark, str(path), [20_000])) <= 1000
    # This missing id is within a row group's min/max range, so only the Bloom filter can skip it.
    assert count_scanned_rows(read_token_files(spark, str(path), [20_001])) == 0

    configure({"spark.sql.files.maxPartitionBytes": "100k"})
    partition_counts_df = (
        read_token_files(spark, str(path)).groupBy(spark_partition_id()).count()
    )
    assert partition_counts_df.count() > len(files)
