"""Tests that word metrics match brute force and compression ratio bands reject low-quality text."""

import base64
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from starworks.llm.compression import (
    RatioBands,
    _count_repeated_words,
    fit_bands,
    evaluate_quality,
)
from starworks.llm.queries import compression_quality
from tests.helpers import multiset, collect_rows
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_rows,
    split_on_whitespace,
    generate_text,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def brute_force_metrics(doc_id, text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    lengths = len(words), sum(map(len, words))
    return (
        doc_id,
        *lengths,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), [(1, None)], []], ids=["odd", "wordless", "empty"]
)
def test_metrics_match_brute_force_on_edge_cases(spark, rows):
    quality_df = evaluate_quality(make_documents_df(spark, rows))
    assert collect_rows(quality_df, *BASE_COLUMNS) == multiset(
        *(brute_force_metrics(*row) for row in rows)
    )
    assert quality_df.filter("base_failed AND kept").isEmpty()


def test_bands_reject_low_quality_text_that_passes_word_rules(spark):
    # Synthetic low-quality text with no repeated words: templated URLs and base64 random bytes.
    template = " ".join(
        f"https://shop.example/catalogue/item?page={page}" for page in range(200)
    )
    encoded = base64.encodebytes(random.Random(1).randbytes(6000)).decode()
    texts_by_reason = {
        None: [generate_text(1, length) for length in (60, 500, 30_000)]
        + [generate_text(2, 9000) + encoded],
        "repetitive": [template, generate_text(3, 1500) + template],
        "incompressible": [encoded, generate_text(4, 1500) + encoded],
    }
    cases = [
        (reason, text) for reason, texts in texts_by_reason.items() for text in texts
    ]
    docs_df = make_documents_df(
        spark, [(doc_id, text) for doc_id, (_, text) in enumerate(cases)]
    )
    results = evaluate_quality(docs_df).orderBy("doc_id").collect()
    assert [(row.reason, row.kept) for row in results] == [
        (reason, not reason) for reason, _ in cases
    ]
    # Mixed-quality documents have a normal overall ratio; only chunk-level checks detect them.
    assert all(
        row.lowest_ratio < row.ratio < row.highest_ratio for row in results[5::2]
    )


def make_varied_length_rows():
    return [
        (doc_id, generate_text(doc_id, round(60 * 2 ** (doc_id / 200))))
        for doc_id in range(800)
    ]


def test_fitted_bands_reject_padding_that_default_bands_accept(spark):
    # Synthetic low-quality text: prose with markup after every word.
    padded = generate_text(1, 80).replace(" ", " &nbsp;|&nbsp; ")
    docs_df = make_documents_df(
        spark, [*make_varied_length_rows(), (-1, padded + generate_text(2, 80))]
    )
    assert evaluate_quality(docs_df).filter("NOT kept").isEmpty()
    rejected_df = evaluate_quality(docs_df, fit_bands(docs_df)).filter("NOT kept")
    assert collect_rows(rejected_df, "doc_id", "reason") == multiset((-1, "repetitive"))


def make_markup_padded_text(n_words):
    """Return synthetic low-quality text: prose with markup after every other word."""
    return re.sub(r"(\S+ \S+) ", r"\1 &nbsp;|&nbsp; ", generate_text(-n_words, n_words))


@pytest.mark.parametrize("step", [1, 4, 16], ids=["800 rows", "200 rows", "50 rows"])
def test_padding_is_rejected_at_rare_lengths_and_in_small_tables(spark, step):
    padded_rows = [
        (-n_words, make_markup_padded_text(n_words)) for n_words in (400, 900, 30_000)
    ]
    docs_df = make_documents_df(
        spark,
        [
            *make_varied_length_rows()[::step],
            (800, generate_text(800, 20_000)),
            *padded_rows,
        ],
    )
    assert evaluate_quality(docs_df).filter("NOT kept").isEmpty()
    rejected_df = evaluate_quality(docs_df, fit_bands(docs_df)).filter("NOT kept")
    is_below_band = col("ratio") < col("lowest_ratio")
    assert collect_rows(rejected_df, "doc_id", "reason") == multiset(
        *((doc_id, "repetitive") for doc_id, _ in padded_rows)
    )
    assert rejected_df.filter(~is_below_band).isEmpty()


def test_fit_bands_ignores_repetitive_docs_that_dominate_a_length_range(spark):
    # Synthetic low-quality documents: the same text twice, longer than any clean document.
    repetitive_rows = [
        (-1, f"{generate_text(i, 500 + 10 * i)} " * 2) for i in range(200)
    ]
    clean_df, mixed_df = (
        make_documents_df(spark, make_varied_length_rows() + rows)
        for rows in ([], repetitive_rows)
    )
    assert fit_bands(mixed_df) == fit_bands(clean_df)


def test_large_duplicate_clusters_do_not_cause_false_rejections(spark):
    exact_duplicates = [(-1, generate_text(1, 150))] * 1000
    near_duplicates = [(-2, f"{generate_text(2, 300)} {i}") for i in range(1000)]
    docs_df = make_documents_df(
        spark, [*make_varied_length_rows(), *exact_duplicates, *near_duplicates]
    )
    assert evaluate_quality(docs_df, fit_bands(docs_df)).filter("NOT kept").isEmpty()


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), [(1, None)], []], ids=["odd", "wordless", "empty"]
)
def test_fit_bands_returns_defaults_for_too_few_documents(spark, rows):
    assert fit_bands(make_documents_df(spark, rows)) == RatioBands()


def test_ratio_bounds_decrease_with_length():
    bounds = np.array([RatioBands().at(length) for length in (100, 700, 3000, 10**5)])
    assert (np.diff(bounds, axis=0) < 0).all()


def test_ngrams_do_not_collide_in_large_vocabulary():
    assert _count_repeated_words(np.array([0, 1, 2, 2**20, 1, 2]), 2**22) == 0


def test_query_matches_brute_force_and_keeps_high_quality_documents(
    spark, sample_dir, sample_texts
):
    quality_df = compression_quality(spark, sample_dir)
    assert collect_rows(quality_df, *BASE_COLUMNS) == multiset(
        *(brute_force_metrics(*row) for row in sample_texts.items())
    )
    high_quality_labels = pq.read_table(
        f"{sample_dir}/labels.parquet", filters=[("quality", "=", 1)]
    )
    rejected_ids = {
        row.doc_id
        for row in quality_df.filter("NOT kept AND NOT base_failed").collect()
    }
    assert rejected_ids.isdisjoint(high_quality_labels["doc_id"].to_pylist())
