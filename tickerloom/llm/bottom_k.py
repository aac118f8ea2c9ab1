"""Bottom-k sketches and pairwise comparison of a few hundred sets within a task.

A set is a sorted array of 64-bit hashes, and its sketch is its first k values. The k smallest values of two sketches
form the sketch of the sets' union: a sample without replacement, in which the fraction of common values estimates
the Jaccard similarity (Broder, "On the resemblance and containment of documents", 1997).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

import numpy as np

_LISTS_PER_BATCH = 4_096
_PAIRS_PER_BATCH = 8_192
_PADDING = np.iinfo(np.int64).max


class SketchRule:
    """A Jaccard similarity threshold, with a candidate filter based on sketches of ``size`` values.

    The filter's false negative rate is at most ``miss_rate``, and is zero for small sets.
    """

    def __init__(self, threshold: float, size: int, miss_rate: float):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        ratio = Fraction(threshold).limit_denominator(10**6)
        self.shared = ratio.numerator
        self.union = ratio.denominator
        self.size = size
        binomial_pmf = (
            math.comb(size, n) * (1 - ratio) ** n * ratio ** (size - n)
            for n in range(size + 1)
        )
        # Maximum number of values in the union's sketch that may belong to only one of the two sets.
        self.slack = next(
            n for n, cdf in enumerate(accumulate(binomial_pmf)) if 1 - cdf <= miss_rate
        )
        if self.slack == size:
            raise ValueError(
                "Sketches of this size are too small for this threshold and miss rate."
            )

    def allowed_difference(self, total_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size of two matching sets whose sizes sum to ``total_size``."""
        return total_size * (self.union - self.shared) // (self.union + self.shared)

    def candidates(
        self, sets: Sequence[np.ndarray], sizes: np.ndarray, pairs: np.ndarray
    ) -> np.ndarray:
        """Filter ``pairs``, a 2 x n array of set indices, to those that the sketches cannot rule out.

        ``sets`` may hold full sets or just their sketches; ``sizes`` are the sizes of the full sets.
        """
        sketches, (size_a, size_b) = [values[: self.size] for values in sets], sizes[
            pairs
        ]
        overlap = count_overlaps(sketches)[*pairs]
        max_difference = self.allowed_difference(size_a + size_b)
        sample_size = np.minimum(
            np.minimum(size_a, self.size) + np.minimum(size_b, self.size) - overlap,
            self.size,
        )
        min_overlap = sample_size - np.minimum(max_difference, self.slack)
        is_candidate = (overlap >= min_overlap) & (
            np.abs(size_a - size_b) <= max_difference
        )
        candidate_pairs = pairs[:, is_candidate]
        return (
            candidate_pairs[
                :,
                count_common_in_union(sketches, candidate_pairs, self.size)
                >= min_overlap[is_candidate],
            ]
            if candidate_pairs.size
            else candidate_pairs
        )

    def links(
        self, sets: Sequence[np.ndarray], sizes: np.ndarray, pairs: np.ndarray
    ) -> np.ndarray:
        """Return the pairs whose exact Jaccard similarity, computed on the full sets, meets the threshold."""
        overlap = count_overlaps(sets)[*pairs]
        return pairs[
            :,
            overlap * self.union >= (sizes[pairs].sum(axis=0) - overlap) * self.shared,
        ]


def count_overlaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the intersection size for every pair of different sets, using an inverted index.

    Posting lists with more than one member become columns of a binary incidence matrix, multiplied in bounded batches.
    """
    set_ids = np.repeat(np.arange(len(sets)), [len(values) for values in sets])
    values = np.concatenate(sets)
    order = values.argsort()
    is_duplicate = np.diff(values[order]) == 0
    equals_previous = np.append(False, is_duplicate)
    equals_next = np.append(is_duplicate, False)
    is_shared = equals_previous | equals_next
    member_ids = set_ids[order[is_shared]]
    list_ids = np.cumsum(~equals_previous[is_shared]) - 1

    counts = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, list_ids.max(initial=-1) + 1, _LISTS_PER_BATCH):
        batch = slice(*list_ids.searchsorted([start, start + _LISTS_PER_BATCH]))
        columns = list_ids[batch] - start
        incidence = np.zeros((len(sets), columns[-1] + 1), np.float32)
        incidence[member_ids[batch], columns] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    return counts


def count_common_in_union(
    sketches: Sequence[np.ndarray], pairs: np.ndarray, size: int
) -> np.ndarray:
    """For each pair of sketches, count how many of the ``size`` smallest values of their union are in both."""
    padded = np.full((len(sketches), size), _PADDING)
    for row, sketch in zip(padded, sketches):
        row[: len(sketch)] = sketch
    counts = []
    for start in range(0, pairs.shape[1], _PAIRS_PER_BATCH):
        merged = np.sort(
            np.hstack(padded[pairs[:, start : start + _PAIRS_PER_BATCH]]), axis=1
        )
        is_duplicate = (merged[:, 1:] == merged[:, :-1]) & (merged[:, 1:] != _PADDING)
        counts.append(
            (
                is_duplicate & (np.cumsum(~is_duplicate, axis=1, dtype=np.int32) < size)
            ).sum(axis=1)
        )
    return np.concatenate(counts)
