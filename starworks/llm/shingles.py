"""Convert texts to sets of hashed word n-grams (shingles), globally ordered with rare ones first."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starworks.llm.blocks import map_blocks
from starworks.llm.words import split_words, to_utf8_bytes

# A shingle is a 63-bit hash whose high bits select its cell in the count sketch.
_CELL_BITS = 22
_REST_BITS = 63 - _CELL_BITS
# 2**64 divided by the golden ratio, the usual odd multiplier for mixing bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct word shingles of each text, after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words yields one shingle; one with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_utf8_bytes(words.distinct)), np.uint64
    )
    return [
        _distinct_shingles(word_hashes, shingle_size)
        for word_hashes in words.by_text(hashes)
    ]


def _distinct_shingles(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    if not len(word_hashes):
        return np.empty(0, np.int64)
    shingle_size = min(shingle_size, len(word_hashes))
    shingles = np.zeros(len(word_hashes) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        shingles = (
            shingles + word_hashes[offset : offset + len(shingles)]
        ) * _HASH_MULTIPLIER
        shingles ^= shingles >> 32
    shingles = np.sort((shingles >> 1).view(np.int64))
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def hash_shingle_set(shingles: np.ndarray) -> bytes:
    """Return a 128-bit fingerprint that identifies a sorted shingle set."""
    return xxhash.xxh3_128_digest(shingles.tobytes())


class ShingleFrequencyOrder:
    """A global shingle ordering by frequency, from a fixed-size count sketch of the corpus.

    The join result is the same for any ordering; this one keeps boilerplate out of set prefixes.
    A shingle is counted only when it recurs across the distinct sets of a block, as all frequent
    ones do, so the vast majority that occur once are never shuffled.
    """

    def __init__(self, docs: DataFrame, shingle_size: int):
        def count_repeated_shingles(texts: pa.Array) -> dict:
            distinct_sets = {
                hash_shingle_set(shingles): shingles
                for shingles in build_shingle_sets(texts, shingle_size)
            }
            shingles = np.sort(np.concatenate(list(distinct_sets.values())))
            duplicates = shingles[1:][shingles[1:] == shingles[:-1]]
            cells, counts = np.unique(duplicates >> _REST_BITS, return_counts=True)
            return {"cell": cells, "count": counts}

        partial_counts_df = map_blocks(
            docs, count_repeated_shingles, "cell int, count long"
        )
        sketch = (
            partial_counts_df.groupBy("cell")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts = np.zeros(1 << _CELL_BITS, np.float32)
        counts[sketch["cell"].to_numpy()] = sketch["count"].to_numpy()
        self._ranks = np.empty(len(counts), np.int32)
        self._ranks[np.argsort(counts, kind="stable")] = np.arange(
            len(counts), dtype=np.int32
        )
        self._width = shingle_size

    def ordered_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingles, sorted after replacing their cell bits with the cell rank."""
        return [
            self._ranked(shingles)
            for shingles in build_shingle_sets(texts, self._width)
        ]

    def _ranked(self, shingles: np.ndarray) -> np.ndarray:
        ranks = self._ranks[shingles >> _REST_BITS].astype(np.int64)
        return np.sort(ranks << _REST_BITS | shingles & (1 << _REST_BITS) - 1)
