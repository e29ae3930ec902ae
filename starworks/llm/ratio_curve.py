"""Robust estimates of a corpus's expected compression ratio and its spread, by text length.

On a log-log scale, the ratio is nearly linear over a few doublings of the length. Each length gets
a local linear fit over the nearest length buckets, using more buckets where data is sparse. All
estimates are medians, which are robust to outliers. Bucket weights are capped, so a bucket
dominated by near-duplicates is outweighed by its neighbours.
"""

from collections.abc import Sequence

import numpy as np

CLASSES_PER_DOUBLING = 4
# Minimum number of length buckets per estimate, if the corpus has that many.
_MIN_CLASSES = 5
# Median absolute deviation (MAD) of a normal distribution, in standard deviations.
_MAD_PER_STDDEV = 0.6745
# Minimum relative spread: near-duplicates share a ratio, but unrelated texts vary at least this much.
_MIN_SPREAD = 0.01


class RatioCurve:
    """Compression ratio curves fitted to a histogram of (length bucket, ratio, text count)."""

    def __init__(self, histogram: Sequence[tuple[float, float, int]], min_texts: int):
        buckets, ratios, counts = np.array(sorted(histogram), dtype=float).T
        self._classes = np.unique(buckets)
        self._min_texts = min_texts
        groups = [
            (np.log(ratios[buckets == bucket]), counts[buckets == bucket])
            for bucket in self._classes
        ]
        self._texts = np.minimum(
            [frequencies.sum() for _, frequencies in groups], max(min_texts, 1)
        )
        self._votes = np.sqrt(self._texts)
        self._medians = np.array([_weighted_median(*group) for group in groups])
        median_deviations = [
            _weighted_median(np.abs(log_ratios - self._centre(bucket)), frequencies)
            for bucket, (log_ratios, frequencies) in zip(
                self._classes, groups, strict=True
            )
        ]
        self._spreads = np.array(median_deviations) / _MAD_PER_STDDEV

    def fence(self, n_bytes: int, n_stddevs: float) -> float:
        """Return the outlier threshold ``n_stddevs`` below the expected ratio for this length."""
        log_length = CLASSES_PER_DOUBLING * np.log2(n_bytes + 1)
        # Estimating the spread needs more samples than estimating the median.
        neighbours = self._pool(log_length, _MIN_CLASSES * self._min_texts)
        spread = max(
            _weighted_median(self._spreads[neighbours], self._votes[neighbours]),
            _MIN_SPREAD,
        )
        return float(
            np.exp(self._centre(log_length))
            * (1 - n_stddevs * spread * self._doubt(log_length))
        )

    def _pool(self, log_length: float, min_texts: int) -> np.ndarray:
        """Return indices of the nearest buckets that total ``min_texts``, or all if too few."""
        nearest = np.argsort(np.abs(self._classes - log_length), kind="stable")
        n_buckets = np.searchsorted(np.cumsum(self._texts[nearest]), min_texts) + 1
        return nearest[: max(n_buckets, _MIN_CLASSES)]

    def _centre(self, log_length: float) -> float:
        """Return the expected log ratio, from a Theil-Sen fit to the bucket medians."""
        neighbours = self._pool(log_length, self._min_texts)
        buckets = self._classes[neighbours]
        medians = self._medians[neighbours]
        weights = self._votes[neighbours]
        if len(neighbours) == 1:
            return medians[0]
        i, j = np.triu_indices(len(neighbours), 1)
        dx = buckets[i] - buckets[j]
        dy = medians[i] - medians[j]
        slope = min(_weighted_median(dy / dx, weights[i] * weights[j]), 0)
        return _weighted_median(medians + slope * (log_length - buckets), weights)

    def _doubt(self, log_length: float) -> float:
        """Return the factor by which the prediction interval widens away from the fitted data."""
        neighbours = self._pool(log_length, self._min_texts)
        buckets = self._classes[neighbours]
        counts = self._texts[neighbours]
        mean = np.average(buckets, weights=counts)
        # Log lengths within a unit-width bucket have a variance of 1/12.
        sum_squares = np.sum(counts * ((buckets - mean) ** 2 + 1 / 12))
        return np.sqrt(1 + (log_length - mean) ** 2 / sum_squares)


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = np.argsort(values)
    cum_weights = np.cumsum(weights[order])
    median_indices = [
        np.searchsorted(cum_weights, cum_weights[-1] / 2, side)
        for side in ("left", "right")
    ]
    return float(values[order[median_indices]].mean())
