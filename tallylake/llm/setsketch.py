"""SetSketch: a mergeable, locality-sensitive summary of a set.

Based on Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (VLDB 2021). Each element generates
one exponential random value per register. A register stores the minimum, quantized to the exponentially spaced
levels ``BASE ** -k``. The fraction of equal registers in two sketches approximates their sets' Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from tallylake.llm.arrays import GOLDEN_RATIO_64, lengths_to_run_ids, mix64

REGISTERS = 192
REGISTER_TYPE = np.dtype("<u2")
BASE = 1.001
RATE = 20.0
FALSE_NEGATIVE_RATE = 1e-6


def sketch_sets(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of registers per set of 64-bit hashes. Empty sets produce all zeros.

    Each element generates Poisson process arrival times, each assigned to a random register. These increase,
    so an element is dropped once it can no longer lower any register minimum. Most need only one sample.
    """
    minima = np.full((len(offsets) - 1, REGISTERS), np.inf)
    set_ids = lengths_to_run_ids(np.diff(offsets))
    states = elements
    last_arrivals = np.zeros(len(elements))
    while len(states):
        steps = np.arange(
            1, np.clip(minima.size // len(states), 1, REGISTERS) + 1, dtype=np.uint64
        )
        states = states + (steps * GOLDEN_RATIO_64)[:, None]
        bits = mix64(states)
        interarrival_times = np.log(
            ((bits >> np.uint64(24)).astype(np.int64) + 0.5) / 2.0**40
        ) / -(RATE * REGISTERS)
        arrivals = np.cumsum(np.vstack([last_arrivals, interarrival_times]), axis=0)[1:]
        registers = (bits & np.uint64(2**24 - 1)).astype(np.int64) * REGISTERS >> 24
        np.minimum.at(
            minima.ravel(), (set_ids * REGISTERS + registers).ravel(), arrivals.ravel()
        )
        active = np.flatnonzero(arrivals[-1] < minima.max(axis=1)[set_ids])
        set_ids = set_ids[active]
        states = states[-1][active]
        last_arrivals = arrivals[-1][active]
    levels = np.floor(1 - np.log(minima) / np.log(BASE))
    return np.clip(levels, 0, np.iinfo(REGISTER_TYPE).max).astype(REGISTER_TYPE)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair of sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


def band_width(similarity: float) -> int:
    """Return the largest LSH band width that meets ``FALSE_NEGATIVE_RATE`` at this similarity, or 1 if none does."""
    widths = range(1, REGISTERS + 1)
    return max(
        (
            w
            for w in widths
            if (1 - similarity**w) ** (REGISTERS // w) <= FALSE_NEGATIVE_RATE
        ),
        default=1,
    )


class SketchComparison:
    """Joint similarity estimator for pairs of sketches whose sets have known, positive cardinalities.

    When two registers differ, the higher one indicates which set contains an element missing from the other.
    The likelihood accounts for this, giving a more precise estimate than the fraction of equal registers.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> None:
        self._higher = (left > right).sum(axis=-1, dtype=np.int16).astype(float)
        self._lower = (left < right).sum(axis=-1, dtype=np.int16).astype(float)
        self._left = left_sizes / (left_sizes + right_sizes)
        self._right = right_sizes / (left_sizes + right_sizes)

    def estimate(self) -> np.ndarray:
        """Return the maximum-likelihood Jaccard similarity, using the closed form for a base close to one."""
        left = self._left**2 * (REGISTERS - self._higher)
        right = self._right**2 * (REGISTERS - self._lower)
        product = self._left * self._right
        root = np.sqrt(
            (left - right) ** 2 + 4 * self._higher * self._lower * product**2
        )
        return (left + right - root) / (2 * REGISTERS * product)

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of the observed register comparisons at the given similarity."""
        p_higher = _higher_register_probability(self._left - self._right * similarity)
        p_lower = _higher_register_probability(self._right - self._left * similarity)
        p_equal = np.maximum(1 - p_higher - p_lower, 1e-300)
        num_equal = REGISTERS - self._higher - self._lower
        return (
            self._higher * np.log(p_higher)
            + self._lower * np.log(p_lower)
            + num_equal * np.log(p_equal)
        )

    def may_reach(self, similarity: float) -> np.ndarray:
        """Test by likelihood ratio whether pairs may reach ``similarity``, missing about ``FALSE_NEGATIVE_RATE``."""
        mle = self.estimate()
        log_ratio = self.log_likelihood(
            np.maximum(mle, similarity)
        ) - self.log_likelihood(mle)
        upper_bound = np.minimum(self._left, self._right) / np.maximum(
            self._left, self._right
        )
        return (log_ratio >= np.log(FALSE_NEGATIVE_RATE)) & (
            upper_bound >= similarity - 1e-9
        )


def _higher_register_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that a set's register is higher, given the fraction of the union unique to that set."""
    return np.maximum(
        -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / np.log(BASE), 1e-300
    )
