"""Bloom filtering to select the rows that may match a set of keys, without shuffling the rest.

The filter has a bounded size and is stored as a table of 64-bit words. It has false positives but
no false negatives, so an exact check must follow. Tens of millions of keys saturate it: more rows
then reach the exact check, but the result stays the same.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StringType

from starworks.operators.joins import estimate_partition_count

# A fingerprint's upper 21 bits select one of two million words; its lower 18 select three bits in it.
_WORD_BITS, _PLACE_BITS = 21, 18


def _fingerprint(rows: DataFrame, reference: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the key, excluding columns in which equal values can have different bytes."""

    def is_hash_compatible(key: str) -> bool:
        data_type = rows.schema[key].dataType
        is_collated = isinstance(data_type, StringType) and data_type != StringType()
        return data_type == reference.schema[key].dataType and not is_collated

    key_hash = xxhash64(lit(0), *filter(is_hash_compatible, keys))
    return shiftrightunsigned(key_hash, 64 - _WORD_BITS - _PLACE_BITS)


def _flag_by_fingerprint(
    rows: DataFrame, fingerprint: Column, fingerprints: DataFrame, name: str
) -> DataFrame:
    word_index = shiftright("_print", _PLACE_BITS)
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(_print, {shift}) & 63))" for shift in (0, 6, 12)
    )
    mask = expr(" | ".join(bit_exprs))
    bloom_filter = fingerprints.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    return (
        rows.withColumn("_print", fingerprint)
        .join(broadcast(bloom_filter), word_index == col("_word"), "left")
        .withColumn(name, col("_bits").bitwiseAND(mask).eqNullSafe(mask))
        .drop("_print", "_word", "_bits")
    )


def _split_by_flag(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    return flagged.filter("_passes").drop("_passes"), flagged.filter(
        "NOT _passes"
    ).drop("_passes")


def flag_candidate_matches(
    rows: DataFrame, reference: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a flag ``name`` for whether a row's key may be in ``reference``."""
    fingerprint = _fingerprint(rows, reference, keys)
    return _flag_by_fingerprint(
        rows, fingerprint, reference.select(fingerprint.alias("_print")), name
    )


def split_candidate_matches(
    rows: DataFrame, reference: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows whose key may be in ``reference``, and those whose key definitely is not."""
    return _split_by_flag(flag_candidate_matches(rows, reference, keys, "_passes"))


def split_candidate_duplicates(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows whose key may be duplicated, and those whose key is definitely unique.

    Only fingerprints are shuffled. The rows are counted eagerly and scanned three more times, so
    they should be backed by files.
    """
    fingerprint = _fingerprint(rows, rows, keys)
    fingerprints = rows.select(fingerprint.alias("_print"))
    num_partitions = estimate_partition_count(rows)
    if num_partitions > 1:
        # Nearly all fingerprints are distinct, so map-side aggregation would only buffer a whole split.
        fingerprints = fingerprints.repartition(num_partitions, "_print")
    duplicates = fingerprints.groupBy("_print").count().filter(col("count") > 1)
    return _split_by_flag(
        _flag_by_fingerprint(rows, fingerprint, duplicates, "_passes")
    )
