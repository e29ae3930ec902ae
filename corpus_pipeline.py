"""Pipeline that filters, deduplicates and tokenizes a raw corpus.

Each stage takes the session, the previous stage's output and the corpus directory. All stages but
the last preserve the input columns. Results are materialized to Parquet between stages, so losing
an executor only reruns tasks of the current stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, octet_length, sha2

from starworks.llm.bpe_stream import ID_BYTES, round_trip
from starworks.llm.corpus import read_table, get_tokenizer_path
from starworks.llm.decontamination import remove_contaminated_docs
from starworks.llm.jaccard_join import remove_near_duplicates
from starworks.llm.queries import BYTE_VOCABULARY, train_toxicity_model
from starworks.llm.secret_examples import generate_synthetic_findings
from starworks.llm.secret_scan import SecretClassifier, redact_secrets
from starworks.llm.toxicity import remove_toxic_docs
from starworks.sources.scratch import materialize_to_parquet, releasing_shuffles


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the corpus labels and drop the documents it flags."""
    return remove_toxic_docs(
        docs, train_toxicity_model(read_table(spark, sf_dir, "documents"), sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return remove_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return remove_contaminated_docs(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``, keeping every document."""
    redacted_df = redact_secrets(
        docs, SecretClassifier(generate_synthetic_findings(spark)), path_column="source"
    )
    return redacted_df.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token count, token ids and the SHA-256 of the decoded text."""
    return round_trip(docs, get_tokenizer_path(BYTE_VOCABULARY)).select(
        "doc_id",
        (octet_length("token_ids") / ID_BYTES).cast("long").alias("n_tokens"),
        "token_ids",
        sha2("text", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        with releasing_shuffles(spark):
            docs = materialize_to_parquet(stage_df)
    return docs
