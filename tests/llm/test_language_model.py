"""Test lattice scores against enumerated segmentations and baseline scores against word counts."""

import math
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starworks.llm.corpus import fold, read_table, get_tokenizer_path
from starworks.llm.language_model import score_texts
from starworks.llm.lattice import END_TOKEN, NODES_PER_BATCH, Lattice, PieceModel
from starworks.llm.queries import PIECE_VOCABULARY, lattice_scores
from tests.llm.texts import (
    make_documents_df,
    lowercase_ascii,
    make_edge_case_rows,
    split_on_whitespace,
)

_WEIGHTS = {
    b" a": 5,
    b"a": 4,
    b"b": 3,
    b"ab": 3,
    b"ba": 2,
    b" abab": 2,
    b"aa": 1,
    END_TOKEN: 1,
}
MODEL = PieceModel({piece: math.log(weight) for piece, weight in _WEIGHTS.items()})
LOG_PROBS = dict(zip(MODEL.pieces, MODEL.log_probs, strict=True))


def iter_segmentations(data):
    if not data:
        yield []
    for end in range(1, len(data) + 1):
        if data[:end] in LOG_PROBS:
            yield from ([data[:end], *rest] for rest in iter_segmentations(data[end:]))


def score_whole_text(text):
    """Compute the log10 probability of the full text with the forward algorithm."""
    data = "".join(
        f" {word}" for word in split_on_whitespace(lowercase_ascii(text))
    ).encode()
    log_alpha = [0.0]
    for end in range(1, len(data) + 1):
        starts = [
            start
            for start in range(max(0, end - 5), end)
            if data[start:end] in LOG_PROBS
        ]
        log_alpha.append(
            np.logaddexp.reduce(
                [log_alpha[start] + LOG_PROBS[data[start:end]] for start in starts]
            )
        )
    return (log_alpha[-1] + LOG_PROBS[END_TOKEN]) / math.log(10)


def assert_baseline(scored_rows, rows, is_held_out):
    tokens = {
        doc_id: [*split_on_whitespace(lowercase_ascii(text)), None]
        for doc_id, text in rows
    }
    counts = Counter(
        token for id_, _ in rows if not is_held_out(id_) for token in tokens[id_]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored_rows:
        frequencies = [counts[token] for token in tokens[row.doc_id]]
        assert row[1:5] == (
            is_held_out(row.doc_id),
            len(frequencies),
            sum(map(bool, frequencies)),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((freq + 0.1) / smoothed_total) for freq in frequencies)
        )


@pytest.mark.parametrize("slab_nodes", [2, 5, NODES_PER_BATCH])
@given(words=st.lists(st.text("abé", min_size=1, max_size=7), min_size=1, max_size=4))
def test_log_probs_and_expected_counts_match_enumerated_segmentations(
    slab_nodes, words
):
    lattice = Lattice(MODEL, pa.array(words), slab_nodes)
    piece_counts = Counter()
    for word, log_prob in zip(words, lattice.log_probs(), strict=True):
        segmentations = list(iter_segmentations(f" {word}".encode()))
        weights = [
            math.exp(sum(map(LOG_PROBS.get, segmentation)))
            for segmentation in segmentations
        ]
        assert log_prob == pytest.approx(math.log(sum(weights)))
        for segmentation, weight in zip(segmentations, weights, strict=True):
            for piece in segmentation:
                piece_counts[piece] += 2 * weight / sum(weights)
    expected = [piece_counts[piece] for piece in MODEL.pieces]
    assert lattice.expected_uses(np.full(len(words), 2)) == pytest.approx(expected)


def test_long_text_without_spaces_is_fully_scored_within_memory_limit():
    word = "".join(random.Random(1).choices("ab", k=100_000))
    tracemalloc.start()
    try:
        lattice = Lattice(MODEL, pa.array([word]), slab_nodes=1000)
        (log_prob,), piece_counts = lattice.log_probs(), lattice.expected_uses(
            np.ones(1)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 40 * len(word)
    assert (log_prob + LOG_PROBS[END_TOKEN]) / math.log(10) == pytest.approx(
        score_whole_text(word)
    )
    assert piece_counts @ [len(piece) for piece in MODEL.pieces] == pytest.approx(
        len(word) + 1
    )


@pytest.mark.parametrize("max_broadcast_words", [0, 300, 10**6])
def test_edge_case_scores_are_independent_of_broadcast_limit(
    spark, max_broadcast_words
):
    rows = make_edge_case_rows()
    held_out = col("doc_id") % 4 == 1
    docs_df = make_documents_df(spark, rows)
    scored = score_texts(
        docs_df, MODEL, held_out, False, max_broadcast_words=max_broadcast_words
    )
    scored = scored.collect()
    assert_baseline(scored, rows, lambda doc_id: doc_id is not None and doc_id % 4 == 1)
    for row in scored:
        assert row.score == pytest.approx(score_whole_text(dict(rows)[row.doc_id]))


@pytest.mark.parametrize(
    "rows", [[(1, "a b"), (2, None)], []], ids=["all held out", "empty"]
)
def test_empty_training_set_uses_initial_model(spark, rows):
    scored = score_texts(make_documents_df(spark, rows), MODEL, lit(True)).collect()
    assert_baseline(scored, rows, lambda _: True)
    for row in scored:
        assert row.score == pytest.approx(score_whole_text(dict(rows)[row.doc_id]))


def test_held_out_texts_are_excluded_from_training(spark):
    def score_training_doc(held_out_text):
        docs_df = make_documents_df(spark, [(1, "abab ba"), (2, held_out_text)])
        return (
            score_texts(docs_df, MODEL, col("doc_id") == 2)
            .orderBy("doc_id")
            .first()
            .score
        )

    assert score_training_doc("aa aa aa") == pytest.approx(score_training_doc("abab b"))


def test_query_outperforms_unfitted_model_on_held_out_texts(
    spark, sample_dir, sample_texts
):
    scored = lattice_scores(spark, sample_dir).collect()
    assert_baseline(
        scored, sample_texts.items(), lambda id_: zlib.crc32(b"%d" % id_) % 10 == 0
    )
    model = PieceModel.from_sentencepiece(get_tokenizer_path(PIECE_VOCABULARY))
    unfitted_df = score_texts(
        read_table(spark, sample_dir, "documents"), model, fold(10) == 0, False
    )
    unfitted_score = unfitted_df.filter("held_out").agg(F.sum("score")).first()[0]
    assert 0.8 * unfitted_score < sum(row.score for row in scored if row.held_out) < 0
