"""Language-model scoring: text probability marginalised over all subword segmentations.

No piece crosses a word boundary, so a text's lattice is the concatenation of its word lattices, and
the forward algorithm runs once per distinct word. The vocabulary grows with the corpus, so it stays
in a DataFrame. A bounded number of the most frequent words are broadcast: they make up most of the
text and would be hot keys in a join. Only the remaining words are scored through a shuffle join.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from starworks.llm.blocks import (
    LARGE_BLOCK_BYTES,
    block_slices,
    map_blocks,
    make_text_udf,
)
from starworks.llm.corpus import whole_text
from starworks.llm.lattice import NODES_PER_BATCH, Lattice, PieceModel
from starworks.llm.words import lengths_to_offsets, split_words
from starworks.operators.joins import lookup_join
from starworks.sources.scratch import materialize_to_parquet, staged

_MAX_COMMON_WORD_BYTES = 32
_SUM_COLUMNS = ("n_known", "base_score", "score")


class _VocabularyStats(NamedTuple):
    """Training token counts (including end tokens) and the minimum count to broadcast a word."""

    ends: int
    tokens: int
    distinct: int
    common_from: int


def score_texts(
    docs: DataFrame,
    model: PieceModel,
    held_out: Column,
    adapt: bool = True,
    smoothing: float = 0.1,
    max_broadcast_words: int = 1 << 19,
) -> DataFrame:
    """Return each row's log10 probability ``score`` under ``model``, and a word-count baseline.

    A text is tokenised into ASCII-lowercased words plus one end token; a null or empty text has
    only the end token. Rows where ``held_out`` is not true form the training set, including
    duplicates. With ``adapt``, the model's weights are first refitted on the training set in one
    forward-backward pass. ``base_score`` is the log10 probability under the training word counts
    with additive ``smoothing``, ``n_known`` counts the tokens seen in training and ``train_tokens``
    is the total number of training tokens. If the training set is empty, the model is unchanged
    and ``base_score`` is 0.
    """
    texts = docs.select(
        "doc_id", "text", coalesce(held_out, lit(False)).alias("held_out")
    )
    training = texts.filter(~col("held_out"))
    with staged(_count_words(training, texts.filter("held_out"))) as counts:
        stats = _compute_vocabulary_stats(counts, training.count(), max_broadcast_words)
        smoothed_total = stats.tokens + smoothing * (stats.distinct + 1)
        if adapt:
            model = model.adapted(
                _compute_expected_counts(counts.filter(col("trained") > 0), model)
            )
        scored_words = counts.select(
            "word",
            _is_common(stats).alias("common"),
            (col("trained") > 0).cast("long").alias("n_known"),
            log10((col("trained") + smoothing) / smoothed_total).alias("base_score"),
            _word_score(counts, model).alias("score"),
        )
        vocabulary = materialize_to_parquet(scored_words)

    common_sums = materialize_to_parquet(
        _sum_common_words(texts, vocabulary.filter("common"))
    )
    rare = common_sums.select("row", explode("rare_words").alias("word"))
    rare = lookup_join(rare, vocabulary.filter(~col("common")), ["word"], "inner")
    rare_sums = rare.groupBy("row").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in _SUM_COLUMNS)
    )
    end_token = {
        "n_known": min(stats.ends, 1),
        "base_score": math.log10((stats.ends + smoothing) / smoothed_total),
        "score": float(model.log_probs[0]) / math.log(10),
    }
    sums = {
        name: col(name) + zeroifnull(f"rare_{name}") + end_token[name]
        for name in _SUM_COLUMNS
    }
    scored = common_sums.join(rare_sums, "row", "left").withColumns(sums)
    return scored.select(
        "doc_id",
        "held_out",
        (col("n_words") + 1).alias("n_tokens"),
        "n_known",
        lit(stats.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def _count_words(training: DataFrame, held_out: DataFrame) -> DataFrame:
    """Count each ``word`` across all texts (``seen``) and in the training set (``trained``)."""

    def count_block(texts: pa.Array) -> dict:
        words = split_words(pc.ascii_lower(texts))
        return {"word": words.distinct, "seen": np.bincount(words.ids)}

    train_counts, held_out_counts = (
        map_blocks(df, count_block, "word string, seen long")
        for df in (training, held_out)
    )
    counts = train_counts.withColumn("trained", col("seen")).union(
        held_out_counts.select("*", lit(0))
    )
    return counts.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in ("seen", "trained"))
    )


def _compute_vocabulary_stats(
    counts: DataFrame, n_texts: int, max_common: int
) -> _VocabularyStats:
    """Compute vocabulary statistics from a log-scale count histogram (four bins per doubling)."""
    histogram = counts.groupBy(floor(4 * log2("seen"))).agg(
        F.max("seen").alias("most"),
        count("*").alias("words"),
        F.sum("trained").alias("tokens"),
        count_if(col("trained") > 0).alias("distinct"),
    )
    bins = sorted(histogram.collect(), key=lambda row: -row.most)
    cutoff = np.searchsorted(
        np.cumsum([row.words for row in bins]), max_common, side="right"
    )
    return _VocabularyStats(
        n_texts,
        n_texts + sum(row.tokens for row in bins),
        min(n_texts, 1) + sum(row.distinct for row in bins),
        bins[cutoff].most + 1 if cutoff < len(bins) else 0,
    )


def _is_common(stats: _VocabularyStats) -> Column:
    is_short = octet_length("word") <= _MAX_COMMON_WORD_BYTES
    return is_short & (col("seen") >= stats.common_from)


def _compute_expected_counts(counts: DataFrame, model: PieceModel) -> np.ndarray:
    model_bc = counts.sparkSession.sparkContext.broadcast(model)

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expected = np.zeros(len(model_bc.value.pieces))
        for batch in batches:
            for block in block_slices(batch["word"], NODES_PER_BATCH):
                lattice = Lattice(model_bc.value, batch["word"][block])
                expected += lattice.expected_uses(batch["trained"][block].to_numpy())
        yield pa.record_batch(
            {"piece": np.flatnonzero(expected), "uses": expected[expected > 0]}
        )

    partial = counts.select("word", "trained").mapInArrow(
        count_pieces, "piece long, uses double"
    )
    totals = partial.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(model.pieces)
    )


def _word_score(counts: DataFrame, model: PieceModel) -> Column:
    model_bc = counts.sparkSession.sparkContext.broadcast(model)

    def score_words(words: pa.Array) -> dict:
        blocks = block_slices(words, NODES_PER_BATCH)
        log_probs = [
            Lattice(model_bc.value, words[block]).log_probs() for block in blocks
        ]
        return {"score": np.concatenate(log_probs) / math.log(10)}

    return make_text_udf(counts.sparkSession, score_words, "score double")("word").score


def _sum_common_words(texts: DataFrame, common_vocab: DataFrame) -> DataFrame:
    """Sum each text's common-word scores, list its ``rare_words`` and add a unique ``row`` id."""
    spark = texts.sparkSession
    vocab_bc = spark.sparkContext.broadcast(
        common_vocab.drop("common").toArrow().combine_chunks()
    )

    def score_block(block: pa.Array) -> dict:
        words = split_words(pc.ascii_lower(block))
        indices = pc.index_in(words.distinct, vocab_bc.value["word"])
        values = vocab_bc.value.select(_SUM_COLUMNS).take(indices)
        sums = {
            name: words.sums(values[name].fill_null(0).to_numpy())
            for name in _SUM_COLUMNS
        }
        is_rare = indices.is_null().to_numpy(zero_copy_only=False)[words.ids]
        rare = words.distinct.take(words.ids[is_rare])
        rare_words = pa.ListArray.from_arrays(
            lengths_to_offsets(is_rare)[words.bounds], rare
        )
        return {"n_words": words.counts, **sums, "rare_words": rare_words}

    schema = "n_words long, n_known long, base_score double, score double"
    schema += ", rare_words array<string>"
    summed = make_text_udf(spark, score_block, schema, LARGE_BLOCK_BYTES)(whole_text())
    scored = texts.select("doc_id", "held_out", summed.alias("summed"))
    row_id = monotonically_increasing_id().alias("row")
    return scored.select(row_id, "doc_id", "held_out", "summed.*")
