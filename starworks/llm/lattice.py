"""A unigram model over subword pieces, and the lattice of all subword segmentations of words."""

from collections.abc import Mapping
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import sentencepiece

from starworks.llm.words import lengths_to_offsets, to_utf8_bytes

# The end-of-text token is the empty piece. It sorts first, so its piece id is 0.
END_TOKEN = b""
# Offset in the Zipf-Mandelbrot law used to convert ranks to weights.
_RANK_OFFSET = 2.7
# Number of nodes whose outgoing edges are held in memory at once, at about 300 bytes per node.
NODES_PER_BATCH = 1 << 18
# Sentinel start node with probability one, shared by every independent section of a lattice.
_FRESH = -1


class PieceModel:
    """A unigram model over byte strings. Each word is encoded with one leading space.

    Single bytes and the end token default to the minimum of the given weights, so every text has a
    non-zero probability.
    """

    def __init__(self, log_weights: Mapping[bytes, float]):
        required_pieces = [END_TOKEN, *(bytes([byte]) for byte in range(256))]
        weights = dict.fromkeys(required_pieces, min(log_weights.values())) | dict(
            log_weights
        )
        self.pieces = sorted(weights)
        logits = np.array([weights[piece] for piece in self.pieces], float)
        self.log_probs = logits - np.logaddexp.reduce(logits)

    @classmethod
    def from_sentencepiece(cls, path: str) -> Self:
        """Load the pieces and scores of a SentencePiece model.

        A unigram model's scores are log probabilities. A BPE model's scores are integers that only
        rank its pieces, so they are converted to weights using Zipf's law.
        """
        sp = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = sp.is_control, sp.is_unknown, sp.is_unused, sp.is_byte
        ids = [
            i
            for i in range(sp.vocab_size())
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array([sp.get_score(i) for i in ids])
        if np.array_equal(scores, scores.round()):
            ranks = np.searchsorted(np.sort(-scores), -scores, side="right")
            scores = -np.log(ranks + _RANK_OFFSET)
        pieces = (sp.id_to_piece(i).replace("▁", " ").encode() for i in ids)
        return cls(dict(zip(pieces, scores.tolist(), strict=True)))

    def adapted(self, piece_counts: np.ndarray) -> Self:
        """Return a model re-estimated from ``piece_counts``, using this model as the prior."""
        weights = np.log(piece_counts + len(self.pieces) * np.exp(self.log_probs))
        return type(self)(dict(zip(self.pieces, weights.tolist(), strict=True)))

    @cached_property
    def _trie(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted trie node keys (parent * 256 + last byte) and each node's piece id, or -1."""
        prefixes = {
            piece[:end] for piece in self.pieces for end in range(len(piece) + 1)
        }
        prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: i for i, prefix in enumerate(prefixes)}
        piece_ids = {piece: i for i, piece in enumerate(self.pieces)}
        keys = [
            -1,
            *(node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[1:]),
        ]
        return np.array(keys), np.array(
            [piece_ids.get(prefix, -1) for prefix in prefixes], np.int32
        )

    def matches(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return start, end and id of each piece in ``data`` that fits ``max_lengths[start]``."""
        keys, piece_ids = self._trie
        starts = np.flatnonzero(max_lengths).astype(np.int32)
        nodes = np.zeros(len(starts), np.int64)
        length = 0
        results = []
        while len(starts):
            child_keys = nodes * 256 + data[starts + length]
            nodes = np.searchsorted(keys, child_keys).clip(max=len(keys) - 1)
            exists = keys[nodes] == child_keys
            length = length + 1
            is_piece = exists & (piece_ids[nodes] >= 0)
            results.append(
                [
                    starts[is_piece],
                    starts[is_piece] + length,
                    piece_ids[nodes[is_piece]],
                ]
            )
            can_extend = exists & (max_lengths[starts] > length)
            starts = starts[can_extend]
            nodes = nodes[can_extend]
        return tuple(np.hstack(results))


class _Edges(NamedTuple):
    """Lattice edges. Edges between consecutive ``layers`` offsets are mutually independent."""

    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray
    weights: np.ndarray
    layers: list[int]


class Lattice:
    """Segmentation lattice for an array of words. Nodes are byte boundaries and edges are pieces.

    A node that no edge spans is a cut node, which every path must visit. The sections between cut
    nodes are independent, so the recursion is vectorised across them, even within one word. Edges
    are built for one batch of nodes at a time, so even a text with no spaces fits in memory.
    """

    def __init__(
        self, model: PieceModel, words: pa.Array, slab_nodes: int = NODES_PER_BATCH
    ):
        # The trailing space is never read; it gives each word its own final node.
        padded_words = [b" " + word + b" " for word in to_utf8_bytes(words)]
        self._model, self._slab_nodes = model, slab_nodes
        self._bounds = lengths_to_offsets([len(word) for word in padded_words])
        self._data = np.frombuffer(b"".join(padded_words), np.uint8)
        self._slabs = range(0, len(self._data) - 1, slab_nodes)
        self._is_cut = np.ones(len(self._data) + 1, bool)
        self._forward = np.full(len(self._data) + 1, -np.inf)
        self._forward[self._bounds[:-1]] = self._forward[_FRESH] = 0
        for offset in self._slabs:
            self._last_edges = starts, ends, _, weights, layers = self._edges(offset)
            for low, high in pairwise(layers):
                incoming = self._forward[starts[low:high]] + weights[low:high]
                np.logaddexp.at(self._forward, ends[low:high], incoming)

    def log_probs(self) -> np.ndarray:
        """Return each word's natural-log probability, marginalised over all its segmentations."""
        return np.add.reduceat(
            np.where(self._is_cut, self._forward, 0), self._bounds[:-1]
        )

    def expected_uses(self, word_counts: np.ndarray) -> np.ndarray:
        """Return each piece's expected count, weighting segmentations by their probability."""
        expected = np.zeros(len(self._model.pieces))
        # Initialise with each section's inverse probability so its path posteriors sum to one.
        backward = np.where(self._is_cut, -self._forward, -np.inf)
        for offset in reversed(self._slabs):
            edges = (
                self._last_edges if offset == self._slabs[-1] else self._edges(offset)
            )
            starts, ends, piece_ids, weights, layers = edges
            for high, low in pairwise(reversed(layers)):
                outgoing = backward[ends[low:high]] + weights[low:high]
                np.logaddexp.at(backward, starts[low:high], outgoing)
            posteriors = np.exp(self._forward[starts] + weights + backward[ends])
            word_ids = np.searchsorted(self._bounds, ends, side="right") - 1
            expected += np.bincount(
                piece_ids, posteriors * word_counts[word_ids], len(expected)
            )
        return expected

    def _edges(self, offset: int) -> _Edges:
        """Build the edges for the batch starting at node ``offset`` and update the cut nodes."""
        nodes = np.arange(offset, min(offset + self._slab_nodes, len(self._data)))
        max_lengths = (
            self._bounds[np.searchsorted(self._bounds, nodes, side="right")] - 1 - nodes
        )
        starts, ends, piece_ids = self._model.matches(self._data[offset:], max_lengths)
        in_degree = np.bincount(ends)
        is_cut = self._is_cut[offset : offset + len(in_degree)]
        is_cut &= (
            np.cumsum(np.bincount(starts + 1, minlength=len(in_degree)) - in_degree)
            == 0
        )

        positions = np.arange(len(is_cut))
        depths = (positions - np.maximum.accumulate(positions * is_cut))[starts]
        order = np.argsort(depths, kind="stable")
        starts = starts[order]
        ends = ends[order]
        piece_ids = piece_ids[order]
        starts = np.where(is_cut[starts], _FRESH, starts + offset)
        layers = lengths_to_offsets(np.bincount(depths)).tolist()
        return _Edges(
            starts, ends + offset, piece_ids, self._model.log_probs[piece_ids], layers
        )
