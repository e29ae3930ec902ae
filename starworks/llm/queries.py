"""Queries that run each operator on a full corpus with production settings.

A corpus is a directory with ``documents.parquet`` (doc_id, text, source), ``labels.parquet``
(doc_id, toxic) and ``benchmark.parquet`` (item_id, text). Vocabularies are in ``$TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    octet_length,
    sha2,
    size,
)

from starworks.llm.bpe_stream import ID_BYTES, round_trip
from starworks.llm.compression import fit_bands, evaluate_quality
from starworks.llm.corpus import fold, read_table, get_tokenizer_path
from starworks.llm.decontamination import find_leaks
from starworks.llm.jaccard_join import cluster_near_duplicates
from starworks.llm.language_model import score_texts
from starworks.llm.lattice import PieceModel
from starworks.llm.licenses import find_license_notices, extract_labels
from starworks.llm.secret_examples import generate_synthetic_findings
from starworks.llm.secret_scan import SecretClassifier, find_secrets
from starworks.llm.token_counts import count_tokens
from starworks.llm.token_files import (
    read_token_files,
    build_token_index,
    write_token_files,
)
from starworks.llm.toxicity import fit_toxicity, score_toxicity
from starworks.llm.window_classifier import WindowClassifier
from starworks.sources.scratch import new_scratch_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
WORD_VOCABULARY = "word_bpe_49k.json"
END_ID = 2
CONTEXT_TOKENS = 512
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def lattice_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a subword model fitted on 90% of the corpus.

    Text with a low likelihood for its length is an outlier in the corpus, and often low quality.
    """
    model = PieceModel.from_sentencepiece(get_tokenizer_path(PIECE_VOCABULARY))
    return score_texts(
        read_table(spark, data_dir, "documents"), model, held_out=fold(10) == 0
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 80%."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    docs = read_table(spark, data_dir, "documents")
    counts_df = count_tokens(docs, get_tokenizer_path(BYTE_VOCABULARY))
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark and a digest of matched item ids."""
    docs, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag texts that are short, repetitive for this corpus or incompressible, with the reason."""
    docs = read_table(spark, data_dir, "documents")
    quality_df = evaluate_quality(docs, fit_bands(docs))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "reason", "ratio"
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> WindowClassifier:
    """Train a toxicity classifier on the corpus labels, holding out one third for evaluation."""
    labels_df = read_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels_df.filter(~_label_is_held_out()))


def _label_is_held_out() -> Column:
    return fold(3) == 1


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, and flag those whose labels were held out of training."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = score_toxicity(docs, train_toxicity_model(docs, data_dir))
    return scored_df.select(
        "doc_id", _label_is_held_out().alias("held_out"), "score", "predicted"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return round_trip(docs, get_tokenizer_path(BYTE_VOCABULARY)).select(
        "doc_id",
        (octet_length("token_ids") / ID_BYTES).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the credentials in each document, and return a digest of the redacted text."""
    docs = read_table(spark, data_dir, "documents")
    return find_secrets(
        docs, SecretClassifier(generate_synthetic_findings(spark)), path_column="source"
    ).select(
        "doc_id",
        "n_candidates",
        size("secrets").cast("long").alias("n_secrets"),
        "secrets",
        sha2("redacted", 256).alias("redacted_sha256"),
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus's token ids to ORC files, then read them back to build a document index."""
    path = new_scratch_path(spark)
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, path, get_tokenizer_path(WORD_VOCABULARY), END_ID)
    return build_token_index(read_token_files(spark, path))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document by the license notices it contains.

    The base columns cover only exact matches of ``BASE_PHRASES``, as a baseline for fuzzy matching.
    """

    def is_baseline_match(finding: Column) -> Column:
        return (finding.edits == 0) & finding.phrase.isin(*BASE_PHRASES)

    notices_df = find_license_notices(read_table(spark, data_dir, "documents"))
    return notices_df.withColumn(
        "base", F.filter("findings", is_baseline_match)
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        array_join(extract_labels(col("base")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


QUERIES = (
    lattice_scores,
    near_duplicate_groups,
    token_counts,
    benchmark_leaks,
    compression_quality,
    toxicity_scores,
    bpe_round_trip,
    secret_findings,
    token_file_index,
    license_notices,
)
