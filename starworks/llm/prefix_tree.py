"""Set-similarity self-join of a bounded number of sets, using a prefix tree.

Elements follow one global order. Each tree level covers the next 64 elements that occur in at least
two sets, and each edge label is a 64-bit mask of the ones a set contains. Sets with a common prefix
share a path. The join traverses all node pairs level by level: the overlap of two paths is computed
once for all sets below them, and a pair of subtrees is pruned as soon as even their longest
suffixes cannot reach the required overlap.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from starworks.llm.words import lengths_to_offsets

_LABEL_BITS = 64


class Members(NamedTuple):
    """Set memberships as parallel arrays: set ``owners[i]`` contains ``elements[i]``."""

    owners: np.ndarray
    elements: np.ndarray

    def shared(self) -> "Members":
        """Filter to elements that occur in at least two sets, sorted and renumbered from 0."""
        order = np.argsort(self.elements)
        elements = self.elements[order]
        is_duplicate = np.zeros(len(elements) + 1, bool)
        is_duplicate[1:-1] = elements[1:] == elements[:-1]
        is_shared = is_duplicate[:-1] | is_duplicate[1:]
        return Members(
            self.owners[order[is_shared]], np.cumsum(~is_duplicate[:-1][is_shared]) - 1
        )


def join_similar_sets(
    sets: Members,
    exclusion_keys: Members,
    multiplicities: np.ndarray,
    threshold_pct: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Link sets with Jaccard similarity of at least ``threshold_pct`` and no shared exclusion key.

    ``multiplicities`` gives the number of copies each non-empty set represents. Returns, for each
    set, the total multiplicity of its linked sets and the representative of its connected component.
    """
    count = len(multiplicities)
    sizes = np.bincount(sets.owners, minlength=count)
    traversal = _NodePairTraversal(count)
    for labels in _iter_level_labels(exclusion_keys.shared(), count):
        traversal.keep(traversal.descend(labels) == 0)

    def prune() -> None:
        max_remaining = traversal.per_node(np.maximum, remaining)
        min_size = traversal.per_node(np.minimum, sizes)
        max_overlap = traversal.overlap + np.minimum(
            max_remaining[traversal.left], max_remaining[traversal.right]
        )
        scaled_min_overlap = threshold_pct * (
            min_size[traversal.left] + min_size[traversal.right]
        )
        traversal.keep((100 + threshold_pct) * max_overlap >= scaled_min_overlap)

    shared = sets.shared()
    remaining = np.bincount(shared.owners, minlength=count)
    for labels in _iter_level_labels(shared, count):
        common_bits = traversal.descend(labels)
        traversal.overlap += np.bitwise_count(common_bits)
        remaining -= np.bitwise_count(labels)
        prune()
        if not len(traversal.left):
            break
    # After a final split by size, no elements remain and all sets in a leaf are equivalent,
    # so the bound is exact.
    traversal.descend(sizes)
    prune()
    link_counts = _count_links(traversal, multiplicities)
    return link_counts, np.where(
        link_counts > 0, _find_components(traversal), np.arange(count)
    )


def _iter_level_labels(shared: Members, count: int) -> Iterator[np.ndarray]:
    """Yield every set's edge label (a bitmask), one tree level at a time."""
    levels, bits = np.divmod(shared.elements, _LABEL_BITS)
    for start, end in pairwise(lengths_to_offsets(np.bincount(levels)).tolist()):
        labels = np.zeros(count, np.uint64)
        np.add.at(
            labels, shared.owners[start:end], 1 << bits[start:end].astype(np.uint64)
        )
        yield labels


class _NodePairTraversal:
    """The current tree level and its candidate node pairs, with ``left <= right``."""

    def __init__(self, count: int):
        self.node = np.zeros(count, np.int64)
        self.left, self.right, self.overlap = np.zeros((3, 1), np.int64)
        # Set indices sorted by node, and each node's start offset in that order.
        self._order = np.arange(count)
        self._starts = np.zeros(1, np.int64)

    def per_node(self, reduction: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate per-set values by node."""
        return reduction.reduceat(values[self._order], self._starts)

    def keep(self, mask: np.ndarray) -> None:
        """Keep only the candidate pairs selected by ``mask``."""
        if not mask.all():
            self.left, self.right = self.left[mask], self.right[mask]
            self.overlap = self.overlap[mask]

    def descend(self, labels: np.ndarray) -> np.ndarray:
        """Advance to the next level and return the bitwise AND of each pair's edge labels."""
        self._order = np.lexsort((labels, self.node))
        parents = self.node[self._order]
        labels = labels[self._order]
        is_first = np.append(
            True, (parents[1:] != parents[:-1]) | (labels[1:] != labels[:-1])
        )
        self._starts = np.flatnonzero(is_first)
        self.node[self._order] = np.cumsum(is_first) - 1
        if len(self._starts) > parents[-1] + 1:
            self._pair_children(np.bincount(parents[self._starts]))
        edge_labels = labels[self._starts]
        return edge_labels[self.left] & edge_labels[self.right]

    def _pair_children(self, child_counts: np.ndarray) -> None:
        """Replace each pair with its first children, then append the remaining child pairs."""
        first_child = lengths_to_offsets(child_counts)
        branch_indices = np.flatnonzero(
            (child_counts > 1)[self.left] | (child_counts > 1)[self.right]
        )
        right_counts = child_counts[self.right[branch_indices]]
        n_extra = child_counts[self.left[branch_indices]] * right_counts - 1
        flat_indices = (
            np.arange(n_extra.sum())
            - np.repeat(lengths_to_offsets(n_extra)[:-1], n_extra)
            + 1
        )
        left_offsets, right_offsets = np.divmod(
            flat_indices, np.repeat(right_counts, n_extra)
        )

        self.left, self.right, branch_indices = (
            first_child[self.left],
            first_child[self.right],
            branch_indices.repeat(n_extra),
        )
        left = self.left[branch_indices] + left_offsets
        right = self.right[branch_indices] + right_offsets
        is_ordered = left <= right
        self.left = np.append(self.left, left[is_ordered])
        self.right = np.append(self.right, right[is_ordered])
        self.overlap = np.append(self.overlap, self.overlap[branch_indices[is_ordered]])


def _count_links(leaves: _NodePairTraversal, multiplicities: np.ndarray) -> np.ndarray:
    weights = leaves.per_node(np.add, multiplicities)
    is_self_pair = leaves.left == leaves.right
    link_counts = np.zeros(len(weights), np.int64)
    np.add.at(link_counts, leaves.left, weights[leaves.right])
    np.add.at(
        link_counts, leaves.right[~is_self_pair], weights[leaves.left[~is_self_pair]]
    )
    return link_counts[leaves.node] - multiplicities * np.isin(
        leaves.node, leaves.left[is_self_pair]
    )


def _find_components(leaves: _NodePairTraversal) -> np.ndarray:
    min_set_ids = leaves.per_node(np.minimum, np.arange(len(leaves.node)))
    roots = np.arange(len(min_set_ids))
    left = leaves.left
    right = leaves.right
    while (needs_merge := left != right).any():
        left = left[needs_merge]
        right = right[needs_merge]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        left, right = roots[left], roots[right]
    return min_set_ids[roots[leaves.node]]
