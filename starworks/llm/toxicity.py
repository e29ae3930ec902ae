"""Toxicity scoring with a sliding-window recurrent network trained on a bounded labelled sample."""

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, octet_length, xxhash64

from starworks.llm.blocks import block_slices, make_text_udf
from starworks.llm.corpus import whole_text
from starworks.llm.shingles import build_shingle_sets
from starworks.llm.window_classifier import ClassifierSettings, WindowClassifier
from starworks.operators.joins import lookup_join, union_by_name
from starworks.sources.scratch import staged

THRESHOLD = 0.7

# Texts that share any of their few smallest shingle hashes are treated as near-duplicates.
_SIGNATURE_HASHES = 3
_SIGNATURE_WORDS = 5


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    texts_per_class: int = 2500,
    bytes_per_class: int = 8 << 20,
    settings: ClassifierSettings = ClassifierSettings(),
) -> WindowClassifier:
    """Train on documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    Documents are sampled by ID hash, up to ``texts_per_class`` whole texts and ``bytes_per_class``
    bytes per class, and near-duplicates are removed from the sample. Null labels are ignored, and
    an ID with conflicting labels is toxic. If either class has no examples, all scores are 0.
    """
    labels = labels.filter(col("toxic").isin(0, 1)).groupBy("doc_id")
    labels = labels.agg((F.max("toxic") == 1).alias("toxic"))
    labels = labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    ranked = labels.withColumn("rank", xxhash64("doc_id"))
    sampled_labels = union_by_name(
        ranked.filter(col("toxic") == is_toxic).orderBy("rank").limit(texts_per_class)
        for is_toxic in (False, True)
    )
    texts = docs.select("doc_id", whole_text().alias("text"))
    examples = lookup_join(texts, broadcast(sampled_labels), ["doc_id"], "inner")
    with staged(
        examples.groupBy("rank", "toxic").agg(F.max("text").alias("text"))
    ) as examples:
        capped_examples = examples.filter(_within_budget(examples, bytes_per_class))
        sample = capped_examples.toArrow().sort_by("rank")
    texts = sample["text"].combine_chunks()
    is_toxic = sample["toxic"].to_numpy()
    dedup_mask = _first_occurrence_mask(texts, is_toxic)
    return WindowClassifier(texts.filter(dedup_mask), is_toxic[dedup_mask], settings)


def score_toxicity(
    docs: DataFrame, model: WindowClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``score`` (the maximum over its windows) and ``predicted`` label (0 or 1).

    Scores depend only on the text. Null texts and texts with no words score 0, and duplicate rows
    are scored separately.
    """
    scored = docs.select("doc_id", _toxicity_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def remove_toxic_docs(
    docs: DataFrame, model: WindowClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` flags as toxic, preserving all columns."""
    return docs.filter(_toxicity_score(docs, model) < threshold)


def _toxicity_score(docs: DataFrame, model: WindowClassifier) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> dict:
        return {"score": broadcast_model.value.scores(texts)}

    return make_text_udf(docs.sparkSession, score_batch, "score double")(
        whole_text()
    ).score


def _within_budget(examples: DataFrame, max_bytes: int) -> Column:
    """Return a predicate selecting examples greedily by rank, up to ``max_bytes`` per class."""
    remaining_bytes = {False: max_bytes, True: max_bytes}
    selected_ranks = []
    sizes = examples.select("rank", "toxic", octet_length("text"))
    for rank, is_toxic, size in sorted(sizes.collect()):
        if size <= remaining_bytes[is_toxic]:
            remaining_bytes[is_toxic] -= size
            selected_ranks.append(rank)
    return expr(f"rank IN ({', '.join(map(str, selected_ranks)) or 'NULL'})")


def _first_occurrence_mask(texts: pa.Array, is_toxic: np.ndarray) -> np.ndarray:
    """Return a mask of the texts that are not near-duplicates of an earlier text in their class.

    Without deduplication, every word of a repeated toxic text would appear toxic.
    """
    seen, mask = set(), []
    blocks = (
        build_shingle_sets(texts[block], _SIGNATURE_WORDS)
        for block in block_slices(texts)
    )
    for shingles, label in zip(chain.from_iterable(blocks), is_toxic, strict=True):
        signature = {(label, shingle) for shingle in shingles[:_SIGNATURE_HASHES]}
        mask.append(seen.isdisjoint(signature))
        seen |= signature
    return np.array(mask, bool)
