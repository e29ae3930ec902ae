"""Quality filtering by compression ratio: prose falls within a band, and most junk does not.

Repeated lines and templates compress far better than prose, and encoded data barely compresses. The
ratio is computed over the full text to detect long-range repetition, and over fixed-size chunks to
detect low-quality sections that would average out. It decreases with length, so the bounds depend
on the length. The default bands accept any prose; :func:`fit_bands` tightens them for one corpus.
"""

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, log2, octet_length, when, xxhash64

from starworks.llm.blocks import map_documents, make_text_udf
from starworks.llm.corpus import whole_text
from starworks.llm.ratio_curve import CLASSES_PER_DOUBLING, RatioCurve
from starworks.llm.words import split_words, to_utf8_bytes

_SYMBOLS = b"#*$%&|<>"
# The magic number, frame header and block header that zstandard adds to any input.
_FRAME_BYTES = 9
# A string in Spark has fewer than 2 ** 31 bytes.
_DOUBLINGS = 31
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " ratio double, lowest_ratio double, highest_ratio double,"
    " n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long"
)


@dataclass(frozen=True)
class RatioBands:
    """Accepted ratios of compressed to original size. The defaults suit alphabetic scripts.

    Each entry in ``limits`` is (length in bytes, minimum ratio, maximum ratio). Bounds between
    entries are interpolated over log length. A text fails if it is outside its band, or if more
    than ``chunk_share`` of its chunks are outside theirs on the same side.
    """

    limits: tuple[tuple[int, float, float], ...] = (
        (64, 0.45, 1.00),
        (256, 0.35, 0.97),
        (1 << 10, 0.27, 0.77),
        (1 << 12, 0.22, 0.71),
        (1 << 16, 0.16, 0.66),
        (1 << 20, 0.10, 0.64),
    )
    chunk_bytes: int = 1024
    chunk_share: float = 0.3
    level: int = 3

    @cached_property
    def _arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lengths, lower, upper = zip(*self.limits, strict=True)
        return np.log(lengths), np.array(lower), np.array(upper)

    def at(self, length: int) -> tuple[float, float]:
        """Return the lower and upper ratio bounds for a text of ``length`` bytes."""
        log_lengths, lower, upper = self._arrays
        log_length = np.log(max(length, 1))
        return float(np.interp(log_length, log_lengths, lower)), float(
            np.interp(log_length, log_lengths, upper)
        )

    def compressor(self) -> zstandard.ZstdCompressor:
        """Return the compressor that the bounds are calibrated for."""
        return zstandard.ZstdCompressor(level=self.level, write_content_size=False)


def fit_bands(
    docs: DataFrame,
    bands: RatioBands = RatioBands(),
    deviations: float = 4.0,
    min_texts: int = 30,
    max_repeat_percent: int = 50,
) -> RatioBands:
    """Raise the lower bounds to ``deviations`` below the corpus's typical ratio at each length.

    Every length gets a bound: sparse length buckets are pooled with their neighbours to reach
    ``min_texts`` texts, and the trend is extrapolated beyond the observed lengths. Texts are
    deduplicated and nulls are treated as empty. Outliers, which fall outside ``bands`` or have more
    than ``max_repeat_percent`` repeated words, are excluded from the fit. ``bands`` is returned
    unchanged only if fewer than ``min_texts`` texts remain in total. Fit each writing system
    separately: a rare one that compresses better than the rest would be flagged as repetitive.
    """

    def compute_ratios(texts: pa.Array) -> dict:
        compressor = bands.compressor()
        words = split_words(texts)
        vocab_size = len(words.distinct)
        ratios = []
        for data, ids in zip(
            to_utf8_bytes(texts), words.by_text(np.arange(vocab_size)), strict=True
        ):
            ratio, (lower, upper) = _compression_ratio(data, compressor), bands.at(
                len(data)
            )
            exceeds_repeat_limit = 100 * _count_repeated_words(
                ids, vocab_size
            ) > max_repeat_percent * len(ids)
            ratios.append(
                ratio if lower <= ratio <= upper and not exceeds_repeat_limit else None
            )
        return {"ratio": ratios}

    text = whole_text()
    ratio = make_text_udf(docs.sparkSession, compute_ratios, "ratio double")(text).ratio
    length_bucket = F.round(CLASSES_PER_DOUBLING * log2(octet_length(text) + 1)).alias(
        "class"
    )
    # Rounding bounds the histogram size regardless of the corpus size.
    rounded_ratio = (ceil(ratio * 1000) / 1000).alias("ratio")
    ratios_df = docs.select(length_bucket, rounded_ratio, xxhash64(text))
    bin_counts = ratios_df.distinct().groupBy("class", "ratio").count().collect()
    histogram = [tuple(row) for row in bin_counts if row.ratio is not None]
    if not histogram or sum(count for *_, count in histogram) < min_texts:
        return bands
    return _raise_lower_limits(bands, RatioCurve(histogram, min_texts), deviations)


def _raise_lower_limits(
    bands: RatioBands, curve: RatioCurve, deviations: float
) -> RatioBands:
    """Return bands whose lower bounds are at least the fitted ones at every possible length."""
    buckets = range(_DOUBLINGS * CLASSES_PER_DOUBLING + 1)
    lengths = {round(2 ** (bucket / CLASSES_PER_DOUBLING)) for bucket in buckets}
    limits = []
    for length in sorted(lengths.union(limit[0] for limit in bands.limits)):
        lower, upper = bands.at(length)
        limits.append(
            (length, min(max(lower, curve.fence(length, deviations)), upper), upper)
        )
    return replace(bands, limits=tuple(limits))


def evaluate_quality(
    docs: DataFrame,
    bands: RatioBands = RatioBands(),
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return each row's word and compression metrics, rejection ``reason`` and ``kept`` flag.

    ``base_failed`` flags texts with fewer than ``min_words`` plain words, or with more than
    ``max_repeat_percent`` of them in repeated trigrams. The reason is the first of 'short',
    'repeated_words', 'repetitive' and 'incompressible' that applies, or null. Null and empty
    texts are 'short', with ratio 1. Rows are evaluated independently, so duplicates have no effect.
    """

    def compute_metrics(texts: pa.Array) -> list[tuple]:
        compressor = bands.compressor()
        words = split_words(texts)
        word_lengths = pc.utf8_length(words.distinct).to_numpy()
        id_sequences = words.by_text(np.arange(len(word_lengths)))
        return [
            (
                len(ids),
                int(word_lengths[ids].sum()),
                len(data) - len(data.translate(None, _SYMBOLS)),
                _count_duplicate_lines(data),
                _count_repeated_words(ids, len(word_lengths)),
                *_compute_compression_stats(data, bands, compressor),
            )
            for data, ids in zip(to_utf8_bytes(texts), id_sequences, strict=True)
        ]

    is_short = col("n_words") < min_words
    exceeds_repeat_limit = 100 * col("n_repeat_words") > max_repeat_percent * col(
        "n_words"
    )
    max_outlier_chunks = col("n_chunks") * bands.chunk_share
    is_repetitive = (col("ratio") < col("lowest_ratio")) | (
        col("n_repetitive_chunks") > max_outlier_chunks
    )
    exceeds_max_ratio = col("ratio") > col("highest_ratio")
    reason = (
        when(is_short, "short")
        .when(exceeds_repeat_limit, "repeated_words")
        .when(is_repetitive, "repetitive")
        .when(
            exceeds_max_ratio | (col("n_incompressible_chunks") > max_outlier_chunks),
            "incompressible",
        )
    )
    quality_cols = {
        "base_failed": is_short | exceeds_repeat_limit,
        "reason": reason,
        "kept": reason.isNull(),
    }
    return map_documents(docs, compute_metrics, _METRICS_SCHEMA).withColumns(
        quality_cols
    )


def _compression_ratio(data: bytes, compressor: zstandard.ZstdCompressor) -> float:
    return (len(compressor.compress(data)) - _FRAME_BYTES) / len(data) if data else 1.0


def _compute_compression_stats(
    data: bytes, bands: RatioBands, compressor: zstandard.ZstdCompressor
) -> tuple:
    # Align the last chunk to the end of the text, overlapping the previous one, to keep sizes equal.
    chunk_size = min(bands.chunk_bytes, len(data))
    offsets = [
        *range(0, len(data) - chunk_size, bands.chunk_bytes),
        len(data) - chunk_size,
    ]
    chunk_ratios = [
        _compression_ratio(data[start : start + chunk_size], compressor)
        for start in offsets
    ]
    lower, upper = bands.at(chunk_size)
    outlier_counts = sum(ratio < lower for ratio in chunk_ratios), sum(
        ratio > upper for ratio in chunk_ratios
    )
    return (
        _compression_ratio(data, compressor),
        *bands.at(len(data)),
        len(chunk_ratios),
        *outlier_counts,
    )


def _count_duplicate_lines(data: bytes) -> int:
    lines = [line for line in data.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(ids: np.ndarray, vocab_size: int) -> int:
    """Count the words covered by a trigram that occurs more than once."""
    if len(ids) < 4:
        return 0
    bigram_ids = ids[:-2] * vocab_size + ids[1:-1]
    if vocab_size**3 >= 2**63:
        bigram_ids = np.unique(bigram_ids, return_inverse=True)[1]
    _, trigram_ids, counts = np.unique(
        bigram_ids * vocab_size + ids[2:], return_inverse=True, return_counts=True
    )
    return int(np.count_nonzero(np.convolve(counts[trigram_ids] > 1, [1, 1, 1])))
