"""Test that each corpus pipeline stage removes exactly the content it targets."""

import hashlib
import struct

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from starworks.llm.corpus import read_table
from starworks.llm.secret_scan import MASK
from starworks.sources.scratch import materialize_to_parquet
from tests.helpers import multiset, make_df
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, generate_text

# Synthetic toxic word, benchmark question and credential.
TOXIC_WORD = "grobnick"
QUESTION = generate_text(900, 30)
SECRET_TOKEN = hashlib.sha1(b"made up").hexdigest()

CLEAN_DOCS = {doc_id: generate_text(doc_id, 90) for doc_id in range(100)} | dict(
    enumerate(EDGE_CASE_TEXTS, 100)
)
CLEAN_DOCS[None] = "a text without an id"
TOXIC_DOCS = {
    id_: f"{generate_text(id_, id_ % 40)} {TOXIC_WORD} {generate_text(-id_ - 999, 50)}"
    for id_ in range(200, 240)
}
DUPLICATE_DOCS = {300: CLEAN_DOCS[1], 301: f"{CLEAN_DOCS[2]} and more"}
CONTAMINATED_DOCS = {400: f"{generate_text(400, 50)}\n{QUESTION}"}
SECRET_DOCS = {500: f'{generate_text(500, 50)} token = "{SECRET_TOKEN}"'}
MASKED_DOCS = {500: SECRET_DOCS[500].replace(SECRET_TOKEN, MASK)}


def write_corpus(spark, output_dir, rows):
    docs_df = make_documents_df(spark, rows).withColumn(
        "source", lit(None).cast("string")
    )
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id, _ in rows]
    tables = {
        "documents": docs_df.withColumn("n_chars", length("text").cast("long")),
        "labels": make_df(spark, "doc_id long, toxic int", labels),
        "benchmark": make_df(
            spark, "item_id long, text string", [(1, QUESTION)][: len(rows)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    rows = list(
        (
            CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS | SECRET_DOCS
        ).items()
    )
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), [*rows, rows[0]])


def test_each_stage_cleans_documents_and_preserves_schema(spark, corpus_dir):
    expected_by_stage = {
        "toxicity": CLEAN_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS | SECRET_DOCS,
        "near_duplicates": CLEAN_DOCS | CONTAMINATED_DOCS | SECRET_DOCS,
        "decontamination": CLEAN_DOCS | SECRET_DOCS,
        "secrets": CLEAN_DOCS | MASKED_DOCS,
    }
    docs_df = read_table(spark, corpus_dir, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = materialize_to_parquet(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == input_df.dtypes
        assert (
            dict(docs_df.select("doc_id", "text").collect()) == expected_by_stage[name]
        )
        assert docs_df.filter("n_chars != length(text)").isEmpty()


def test_output_decodes_to_cleaned_documents(spark, corpus_dir, library):
    decoded = []
    for row in corpus_pipeline.run(spark, corpus_dir).collect():
        ids = struct.unpack(f"<{row.n_tokens}I", row.token_ids)
        text = library.decode(ids, skip_special_tokens=False)
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
        decoded.append((row.doc_id, text))
    assert multiset(*decoded) == multiset(
        *((id_, text or "") for id_, text in (CLEAN_DOCS | MASKED_DOCS).items())
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
