"""Fuzzy matching of strings within edit distance 1, without comparing all pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    lag,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    split,
    struct,
    substr,
    when,
    xxhash64,
)

from starworks.operators.joins import lookup_join, union_by_name
from starworks.sources.scratch import materialize_to_parquet

_BLOCK_ROWS = 1000


def find_fuzzy_pairs(
    df: DataFrame, id_column: str, text_column: str, blocking_keys: Sequence[str]
) -> DataFrame:
    """Return pairs ``id_a`` < ``id_b`` with equal ``blocking_keys`` and edit ``distance`` 0 or 1.

    Matching runs on distinct strings, which are then expanded to row pairs. IDs must be unique, and
    no column may be null.
    """
    members, entries = _distinct_entries(df, id_column, text_column, blocking_keys)
    duplicates = entries.filter(col("rows") > 1)
    exact_matches = duplicates.select(
        "entry", col("entry").alias("other"), lit(0).alias("distance")
    )
    fuzzy_matches = _find_single_edit_pairs(entries).select(
        "entry", "other", lit(1).alias("distance")
    )
    return _expand_member_pairs(
        union_by_name([exact_matches, fuzzy_matches]), members, entries
    )


def find_fuzzy_links(
    df: DataFrame, id_column: str, text_column: str, blocking_keys: Sequence[str]
) -> DataFrame:
    """Return fewer pairs than :func:`find_fuzzy_pairs`, with the same connected components.

    Each row is linked to the lowest ID with the same string, and only those IDs to each other.
    """
    members, entries = _distinct_entries(df, id_column, text_column, blocking_keys)
    exact_matches = lookup_join(
        members, entries.withColumnRenamed("id", "other_id"), ["entry"], "inner"
    )
    return union_by_name(
        links.select("id", "other_id")
        for links in (exact_matches, _find_single_edit_pairs(entries))
    )


def _distinct_entries(
    df: DataFrame, id_column: str, text_column: str, blocking_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``entry`` (scope and text), and each entry's lowest ID and row count."""
    entry = struct(
        struct(*blocking_keys).alias("scope"), col(text_column).alias("text")
    )
    members = materialize_to_parquet(
        df.select(col(id_column).alias("id"), entry.alias("entry"))
    )
    entries = members.groupBy("entry").agg(
        F.min("id").alias("id"), count("*").alias("rows")
    )
    return members, materialize_to_parquet(entries)


def _find_single_edit_pairs(entries: DataFrame) -> DataFrame:
    """Return each pair of entries at edit distance 1 once, by joining on deletion variants.

    Two strings differ by a substitution if deleting the code point at the same position makes them
    equal, and by an insertion if a deletion from one gives the other. The join yields only true
    matches, apart from hash collisions, which the final check removes.
    """
    entries = entries.select("id", "entry")
    variants = materialize_to_parquet(_hash_deletion_variants(entries))
    shared_variants = materialize_to_parquet(
        variants.groupBy("variant").count().filter(col("count") > 1)
    )
    variants = variants.join(shared_variants, "variant", "left_semi")

    # All deletions in a run of equal characters are the same, so only the first probes for insertions.
    probe_positions = when(col("starts_run"), array("gap", lit(0))).otherwise(
        array("gap")
    )
    probes = variants.filter(col("gap") > 0).withColumn(
        "other_gap", explode(probe_positions)
    )
    other_variants = variants.selectExpr(
        "variant", "id AS other_id", "gap AS other_gap"
    )
    candidates = probes.join(other_variants, ["variant", "other_gap"]).filter(
        "other_gap = 0 OR id < other_id"
    )

    pairs = lookup_join(candidates, entries, ["id"], "inner")
    pairs = lookup_join(pairs, entries.toDF("other_id", "other"), ["other_id"], "inner")
    is_match = _delete_code_point("entry", "gap") == _delete_code_point(
        "other", "other_gap"
    )
    return pairs.filter(is_match).select("id", "entry", "other_id", "other")


def _delete_code_point(entry_column: str, position_column: str) -> Column:
    text = col(f"{entry_column}.text")
    position = col(position_column)
    variant = concat(F.left(text, position - 1), substr(text, position + 1))
    return struct(f"{entry_column}.scope", variant.alias("text"))


def _hash_deletion_variants(entries: DataFrame) -> DataFrame:
    """Hash each entry with the code point at each position ``gap`` deleted; 0 means no deletion.

    A string's hash is the XOR of the hashes of its (character, position) pairs. Prefix XORs then
    give all deletion variants in time linear in the length, where building them would be quadratic.
    """
    texts = entries.select("id", xxhash64("entry.scope").alias("scope"), "entry.text")
    # A leading space takes position 0, and its row represents the unmodified string.
    indexed_chars = posexplode(split(concat(lit(" "), "text"), "")).alias(
        "gap", "letter"
    )
    chars = texts.repartition("id").select("id", "scope", indexed_chars)

    window = Window.partitionBy("id").orderBy("gap")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    char_hash = xxhash64("letter", "gap")
    shifted_hash = xxhash64("letter", col("gap") - 1)
    prefix_hash = bit_xor(char_hash).over(running_window).bitwiseXOR(char_hash)
    suffix_hash = (
        bit_xor(shifted_hash)
        .over(full_window)
        .bitwiseXOR(bit_xor(shifted_hash).over(running_window))
    )
    deletion_hash = prefix_hash.bitwiseXOR(suffix_hash)
    variant_hash = when(
        col("gap") == 0, bit_xor(char_hash).over(full_window)
    ).otherwise(deletion_hash)
    starts_run = (col("gap") == 1) | (col("letter") != lag("letter").over(window))
    return chars.withColumns(
        {"variant": variant_hash.bitwiseXOR(col("scope")), "starts_run": starts_run}
    ).drop("scope", "letter")


def _expand_member_pairs(
    matches: DataFrame, members: DataFrame, entries: DataFrame
) -> DataFrame:
    """Expand matching entries to row pairs, salting the join to spread very common strings."""
    salt_counts = entries.select(
        col("entry").alias("other"), ceil(col("rows") / _BLOCK_ROWS).alias("blocks")
    ).filter(col("blocks") > 1)
    num_salts = coalesce("blocks", lit(1))
    left = lookup_join(
        members, matches.join(salt_counts, "other", "left"), ["entry"], "inner"
    )
    left = left.withColumn("block", explode(sequence(lit(0), num_salts - 1)))
    right = lookup_join(members.toDF("other_id", "other"), salt_counts, ["other"])
    right = right.select(
        "other_id", "other", pmod(xxhash64("other_id"), num_salts).alias("block")
    )
    pairs = left.join(right, ["other", "block"])
    return pairs.filter((col("distance") == 1) | (col("id") < col("other_id"))).select(
        least("id", "other_id").alias("id_a"),
        greatest("id", "other_id").alias("id_b"),
        "distance",
    )
