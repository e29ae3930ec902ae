"""Benchmark decontamination: find corpus passages that overlap with test questions or answers.

All word n-grams of the normalised benchmark are compiled into one Aho-Corasick automaton, which
scans each document once without a shuffle. A benchmark too large for worker memory is partitioned:
the corpus is scanned once per partition, and the findings are merged to give the same result.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cached_property

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    unhex,
    xxhash64,
)

from starworks.llm.blocks import make_text_udf
from starworks.llm.corpus import whole_text
from starworks.llm.words import NormalizedText, normalized_words, to_utf8_bytes
from starworks.operators.joins import lookup_join, union_by_name
from starworks.sources.scratch import materialize_to_parquet

# An automaton uses about 50 bytes of memory per pattern byte.
MAX_PATTERN_BYTES = 4 << 20

_FINDINGS_SCHEMA = (
    "n_words long, item_ids array<string>,"
    " spans array<struct<first_word: long, end_word: long, start: long, end: long>>"
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    ngram_size: int = 10,
    max_pattern_bytes: int = MAX_PATTERN_BYTES,
) -> DataFrame:
    """Return each row's ``n_words``, leaked ``item_ids``, ``spans`` and ``n_hit`` (words matched).

    ``benchmark`` has an ``item_id`` and ``text_columns``, such as question and answer. A text with
    fewer than ``ngram_size`` words yields one pattern; a text with no words yields none. A span is
    a maximal run of matched words, given as half-open ranges of word indices and of code points in
    the original text. Item ids are deduplicated and sorted as strings; an item with a null id still
    matches but is not listed. Null and empty documents have no words, and duplicate rows each get
    the same findings.
    """
    partitions = _partition_patterns(
        benchmark, text_columns, ngram_size, max_pattern_bytes
    )
    if len(partitions) == 1:
        findings = docs.select("doc_id", _scan(partitions[0]).alias("found")).select(
            "doc_id", "found.*"
        )
    else:
        n_words = size(normalized_words(whole_text())).cast("long").alias("n_words")
        findings = lookup_join(
            docs.select("doc_id", n_words, _text_hash_key()),
            _scan_and_merge_findings(docs, partitions),
            ["key"],
        )
        filled_arrays = {
            name: coalesce(name, array()) for name in ("item_ids", "spans")
        }
        findings = findings.withColumns(filled_arrays).drop("key")
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    return findings.withColumn("n_hit", n_hit)


def remove_contaminated_docs(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    ngram_size: int = 10,
    max_pattern_bytes: int = MAX_PATTERN_BYTES,
) -> DataFrame:
    """Return the rows in which :func:`find_leaks` finds no match, preserving all columns."""
    partitions = _partition_patterns(
        benchmark, text_columns, ngram_size, max_pattern_bytes
    )
    if len(partitions) == 1:
        return docs.filter(size(_scan(partitions[0]).spans) == 0)
    contaminated = materialize_to_parquet(
        _scan_and_merge_findings(docs, partitions).select("key")
    )
    return docs.join(contaminated, _text_hash_key() == contaminated["key"], "left_anti")


def _partition_patterns(
    benchmark: DataFrame, text_columns: Sequence[str], ngram_size: int, max_bytes: int
) -> list[DataFrame]:
    """Hash distinct (pattern, item_id) pairs into the fewest partitions of about ``max_bytes``."""
    texts = array(*(normalized_words(whole_text(column)) for column in text_columns))
    items = benchmark.select(
        col("item_id").cast("string"), explode(texts).alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - ngram_size + 1, lit(1)))
    ngrams = items.filter(size("words") > 0).withColumn("start", explode(starts))
    pattern = concat_ws(" ", lit(""), F.slice("words", "start", ngram_size), lit(""))
    patterns = ngrams.select(pattern.alias("pattern"), "item_id").distinct()

    n_bytes = patterns.agg(
        F.sum(octet_length(concat_ws("", "pattern", "item_id")))
    ).first()[0]
    n_partitions = math.ceil((n_bytes or 1) / max_bytes)
    partition_id = pmod(xxhash64("pattern", "item_id"), lit(n_partitions))
    return [patterns.filter(partition_id == i) for i in range(n_partitions)]


def _scan(patterns: DataFrame) -> Column:
    spark = patterns.sparkSession
    scanner = spark.sparkContext.broadcast(_PatternScanner(patterns.toArrow()))

    def scan_texts(texts: pa.Array) -> list[tuple]:
        return [
            scanner.value.scan(NormalizedText(data)) for data in to_utf8_bytes(texts)
        ]

    return make_text_udf(spark, scan_texts, _FINDINGS_SCHEMA)(whole_text())


class _PatternScanner:
    """Pattern matcher that is broadcast as a table and builds its automaton once per worker."""

    def __init__(self, patterns: pa.Table):
        self._patterns = patterns

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        ids_by_pattern = defaultdict(set)
        for row in self._patterns.to_pylist():
            ids_by_pattern[row["pattern"]].add(row["item_id"])
        automaton = ahocorasick.Automaton()
        for pattern, ids in ids_by_pattern.items():
            automaton.add_word(
                pattern, (pattern.count(" ") - 1, frozenset(ids - {None}))
            )
        automaton.make_automaton()
        return automaton

    def scan(self, doc: NormalizedText) -> tuple:
        matches, id_sets = [], set()
        for offset, (n_words, ids) in (
            self._automaton.iter(doc.text) if self._automaton else ()
        ):
            end_word = doc.gap_from(offset)
            matches.append((end_word - n_words, end_word))
            id_sets.add(ids)
        spans = [(*span, *doc.original_span(*span)) for span in _merge_ranges(matches)]
        return doc.n_words, sorted(set().union(*id_sets)), spans


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping or adjacent ranges."""
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _text_hash_key() -> Column:
    return unhex(sha2(whole_text(), 256)).alias("key")


def _scan_and_merge_findings(
    docs: DataFrame, partitions: Sequence[DataFrame]
) -> DataFrame:
    """Scan with each pattern partition in turn and merge the findings per distinct matched text."""
    scans = (
        docs.select(_text_hash_key(), _scan(part).alias("found")) for part in partitions
    )
    findings = union_by_name(
        materialize_to_parquet(scan.filter(size("found.spans") > 0)) for scan in scans
    )
    findings = findings.select("key", "found.*").distinct()
    item_ids = array_sort(array_distinct(flatten(collect_list("item_ids"))))

    window = Window.partitionBy("key").orderBy("first_word", "end_word")
    prev_end = F.max("end_word").over(window.rowsBetween(Window.unboundedPreceding, -1))
    spans = findings.select("key", inline("spans")).withColumn(
        "gap", col("first_word") > prev_end
    )
    span = struct(
        F.min("first_word").alias("first_word"),
        F.max("end_word").alias("end_word"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )
    runs = spans.withColumn("run", count_if("gap").over(window))
    runs = runs.groupBy("key", "run").agg(span.alias("span"))
    merged = runs.groupBy("key").agg(array_sort(collect_list("span")).alias("spans"))
    return findings.groupBy("key").agg(item_ids.alias("item_ids")).join(merged, "key")
