"""A text classifier that scores overlapping windows of words and returns the maximum score.

Each word's input is its embedding concatenated with the pooled embeddings of its character n-grams,
which also cover out-of-vocabulary words. Labels apply to whole texts, so training uses
multiple-instance learning: every window of a negative text is negative, and a positive text is
represented by its current highest-scoring window.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starworks.llm.recurrent import (
    Adam,
    ForwardPass,
    Weights,
    initialize_weights,
    sigmoid,
)
from starworks.llm.words import (
    TokenizedTexts,
    blanked,
    lengths_to_offsets,
    split_words,
    to_utf8_bytes,
)

_NGRAM_BYTES = 6
_NGRAM_BITS = 22
# 2**32 divided by the golden ratio, the standard odd multiplier for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_WINDOW_BATCH_SIZE = 1024


@dataclass(frozen=True)
class ClassifierSettings:
    """Network, window and training hyperparameters.

    Only words and n-grams whose class association has a log-likelihood ratio of at least
    ``min_evidence`` get their own embeddings, up to ``max_embeddings`` of each. The network could
    otherwise overfit the few positive texts.
    """

    window: int = 32
    stride: int = 24
    embedding_size: int = 4
    hidden: int = 8
    min_evidence: float = 8.0
    max_embeddings: int = 1 << 14
    epochs: int = 4
    steps_per_epoch: int = 100
    batch: int = 256
    rate: float = 0.01
    seed: int = 7


class _Grams(NamedTuple):
    """Hashed character n-grams: word ``i`` has the buckets ``cells[bounds[i]:bounds[i + 1]]``."""

    cells: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> "_Grams":
        """Hash the n-grams starting at each word's leading space and at each of its bytes.

        N-grams are truncated at the word boundary.
        """
        data = np.frombuffer(
            b" ".join([b"", *to_utf8_bytes(words), b" " * _NGRAM_BYTES]), np.uint8
        )
        bounds = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
        hashes = data[: bounds[-1]] * _HASH_MULTIPLIER
        in_word = True
        for offset in range(1, _NGRAM_BYTES):
            next_bytes = data[offset : offset + bounds[-1]]
            hashes = (hashes + next_bytes * in_word) * _HASH_MULTIPLIER
            in_word = in_word & (next_bytes != ord(" "))
        return cls(hashes >> (32 - _NGRAM_BITS), bounds)

    def take(self, words: np.ndarray) -> "_Grams":
        """Return the n-grams of the words at the given indices."""
        lengths = self.bounds[words + 1] - self.bounds[words]
        bounds = lengths_to_offsets(lengths)
        indices = np.arange(bounds[-1]) + (self.bounds[words] - bounds[:-1]).repeat(
            lengths
        )
        return _Grams(self.cells[indices], bounds)


class _Windows:
    """Sliding windows over a batch of texts.

    A text's last window is aligned to its end. An empty text still gets one window.
    """

    def __init__(self, words: TokenizedTexts, settings: ClassifierSettings):
        last_starts = np.maximum(words.counts - settings.window, 0)
        self.bounds = lengths_to_offsets(-(-last_starts // settings.stride) + 1)
        self.text = np.repeat(np.arange(len(last_starts)), np.diff(self.bounds))
        starts = (np.arange(len(self.text)) - self.bounds[self.text]) * settings.stride
        self._starts = words.bounds[self.text] + np.minimum(
            starts, last_starts[self.text]
        )
        self._ends = words.bounds[self.text + 1]
        self._ids = np.append(words.ids, -1)
        self._steps = np.arange(settings.window)[:, None]

    def ids(self, indices: np.ndarray | slice) -> np.ndarray:
        """Return the selected windows' word IDs with shape (step, window), padded with -1."""
        positions = self._starts[indices] + self._steps
        return self._ids[np.where(positions < self._ends[indices], positions, -1)]

    def batches(self) -> Iterator[np.ndarray]:
        """Yield the word IDs of all windows in batches."""
        for start in range(0, len(self.text), _WINDOW_BATCH_SIZE):
            yield self.ids(slice(start, start + _WINDOW_BATCH_SIZE))

    def best(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of each text's highest-scoring window."""
        return np.lexsort((scores, self.text))[self.bounds[1:] - 1]


class WindowClassifier:
    """Binary classifier trained at construction time on texts and their boolean labels.

    Unless both classes have a text with words, training is skipped and every score is 0.
    """

    def __init__(
        self,
        texts: pa.Array,
        labels: np.ndarray,
        settings: ClassifierSettings = ClassifierSettings(),
    ):
        self._settings, self._weights = settings, None
        words = _tokenize(texts)
        pa.default_memory_pool().release_unused()
        if len(set(labels[words.counts > 0])) == 2:
            self._train(words, labels)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's highest window probability, or 0 if it has no words."""
        words = _tokenize(texts)
        if self._weights is None or not len(words.ids):
            return np.zeros(len(texts))
        windows = _Windows(words, self._settings)
        logits = self._logits(
            self._word_rows(words.distinct), _Grams.of(words.distinct), windows
        )
        max_logits = np.maximum.reduceat(logits, windows.bounds[:-1])
        return np.where(words.counts > 0, sigmoid(max_logits.astype(float)), 0)

    def _word_rows(self, words: pa.Array) -> np.ndarray:
        return pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy() + 1

    def _vectors(self, word_rows: np.ndarray, ngrams: _Grams) -> np.ndarray:
        """Return an input vector for each word, followed by a zero vector for padding."""
        pooled = np.zeros((len(word_rows), self._settings.embedding_size), np.float32)
        word_ids, ngram_rows, scales = self._pooling(ngrams)
        np.add.at(pooled, word_ids, self._weights["grams"][ngram_rows] * scales)
        return np.pad(
            np.hstack([self._weights["words"][word_rows], pooled]), ((0, 1), (0, 0))
        )

    def _pooling(self, ngrams: _Grams) -> tuple[np.ndarray, ...]:
        """Return the word ID, embedding row and mean-pooling scale of each embedded n-gram."""
        rows = self._gram_rows.take(ngrams.cells)
        indices = np.flatnonzero(rows >= 0)
        word_ids = np.searchsorted(ngrams.bounds, indices, side="right") - 1
        return (
            word_ids,
            rows[indices],
            1 / np.diff(ngrams.bounds)[word_ids, None].astype(np.float32),
        )

    def _read(self, vectors: np.ndarray, ids: np.ndarray) -> ForwardPass:
        return ForwardPass(self._weights, vectors.take(ids, axis=0).mT, ids >= 0)

    def _logits(
        self, word_rows: np.ndarray, ngrams: _Grams, windows: _Windows
    ) -> np.ndarray:
        vectors = self._vectors(word_rows, ngrams)
        return np.concatenate(
            [self._read(vectors, ids).logits for ids in windows.batches()]
        )

    def _train(self, words: TokenizedTexts, labels: np.ndarray) -> None:
        settings = self._settings
        rng = np.random.default_rng(self._settings.seed)
        ngrams = _Grams.of(words.distinct)
        windows = _Windows(words, settings)
        self._choose_embeddings(words, ngrams, labels)
        self._weights |= initialize_weights(
            2 * settings.embedding_size, settings.hidden, rng
        )
        word_rows = self._word_rows(words.distinct)
        optimizer = Adam(self._weights, settings.rate)

        # The network is untrained in the first epoch, so rank windows by word polarity instead.
        polarity = self._vectors(word_rows, ngrams).sum(1)
        prior_scores = np.concatenate(
            [polarity[ids].max(0) for ids in windows.batches()]
        )
        negatives = np.flatnonzero(~labels[windows.text])
        n_per_pool = settings.batch // 4
        targets = np.arange(4 * n_per_pool) < n_per_pool
        for epoch in range(settings.epochs):
            best = windows.best(
                self._logits(word_rows, ngrams, windows) if epoch else prior_scores
            )
            pools = (
                best[labels & (words.counts > 0)],
                best[~labels],
                best[~labels],
                negatives,
            )
            for _ in range(settings.steps_per_epoch):
                ids = windows.ids(
                    np.concatenate([rng.choice(pool, n_per_pool) for pool in pools])
                )
                optimizer.step(self._gradients(ids, targets, word_rows, ngrams))

    def _choose_embeddings(
        self, words: TokenizedTexts, ngrams: _Grams, labels: np.ndarray
    ) -> None:
        """Select words and n-grams, and initialize their embeddings from their class polarity.

        Row 0 of the word embeddings is shared by all out-of-vocabulary words.
        """
        texts = np.split(words.ids, words.bounds[1:-1])
        word_ids, word_polarity = _select_features(
            texts, len(words.distinct), labels, self._settings
        )
        text_ngrams = (ngrams.take(ids).cells for ids in texts)
        buckets, ngram_polarity = _select_features(
            text_ngrams, 1 << _NGRAM_BITS, labels, self._settings
        )
        self._vocabulary = words.distinct.take(word_ids)
        self._gram_rows = np.full(
            1 << _NGRAM_BITS, -1, np.min_scalar_type(-len(buckets) - 1)
        )
        self._gram_rows[buckets] = np.arange(len(buckets))
        unit_vector = np.eye(1, self._settings.embedding_size)
        self._weights = {
            "words": np.outer(np.append(0, word_polarity), unit_vector).astype(
                np.float32
            ),
            "grams": np.outer(ngram_polarity, unit_vector).astype(np.float32),
        }

    def _gradients(
        self,
        ids: np.ndarray,
        targets: np.ndarray,
        word_rows: np.ndarray,
        ngrams: _Grams,
    ) -> Weights:
        """Return the gradients of the mean cross-entropy loss over a batch of windows."""
        unique_ids, inverse = np.unique(ids, return_inverse=True)
        unique_ids, ids = unique_ids[unique_ids >= 0], inverse - (unique_ids[0] < 0)
        word_rows = word_rows[unique_ids]
        ngrams = ngrams.take(unique_ids)
        forward = self._read(self._vectors(word_rows, ngrams), ids)
        gradients, d_inputs = forward.gradients(
            (sigmoid(forward.logits) - targets) / len(targets)
        )

        d_vectors = _scatter_sum(d_inputs.mT[ids >= 0], ids[ids >= 0], len(unique_ids))
        d_words, d_pooled = np.hsplit(d_vectors, 2)
        word_ids, ngram_rows, scales = self._pooling(ngrams)
        return gradients | {
            "words": _scatter_sum(d_words, word_rows, len(self._weights["words"])),
            "grams": _scatter_sum(
                d_pooled[word_ids] * scales, ngram_rows, len(self._weights["grams"])
            ),
        }


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(
        pa.array(map(blanked, to_utf8_bytes(pc.utf8_lower(texts))), pa.string())
    )


def _scatter_sum(rows: np.ndarray, indices: np.ndarray, size: int) -> np.ndarray:
    return np.array(
        [np.bincount(indices, column, size) for column in rows.T], np.float32
    ).T


def _select_features(
    texts: Iterable[np.ndarray],
    n_features: int,
    labels: np.ndarray,
    settings: ClassifierSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Given each text's features, return the most discriminative ones and their class polarity."""
    doc_freq = np.zeros((2, n_features), np.int32)
    for features, is_positive in zip(texts, labels, strict=True):
        doc_freq[
            0 if is_positive else 1, features
        ] += 1  # Duplicate indices are incremented once.
    candidates = np.flatnonzero(doc_freq[0] + doc_freq[1] > 1)
    observed = doc_freq[:, candidates]
    expected = np.outer([labels.mean(), 1 - labels.mean()], observed.sum(0))
    log_likelihood_ratio = (observed * np.log(np.maximum(observed, 1) / expected)).sum(
        0
    )

    selected = np.argsort(-log_likelihood_ratio, kind="stable")[
        : settings.max_embeddings
    ]
    selected = selected[log_likelihood_ratio[selected] >= settings.min_evidence]
    lift = (observed[:, selected] + 0.5) / (expected[:, selected] + 0.5)
    return candidates[selected], np.tanh(np.log(lift[0] / lift[1]) / 4)
