"""Helpers for reading corpus tables, locating tokenizer files and assigning documents to folds."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, make_valid_utf8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the 'documents', 'labels' or 'benchmark' table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def fold(n_folds: int) -> Column:
    """Assign each document to a fold by hashing its id. A null id is treated as an empty string."""
    return (
        crc32(coalesce(col("doc_id").cast("string"), lit("")).cast("binary")) % n_folds
    )


def whole_text(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))
