"""Shingle sets, their bitmap signatures, and pairwise comparison of two signature batches within a task.

The signature filter follows Sandes, Teodoro and Melo, "Bitmap Filter: Speeding up Exact Set Similarity
Joins with Bitwise Operations" (2017).
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerloom.llm.words import (
    lengths_to_offsets,
    run_sums,
    sorted_distinct,
    split_words,
    window_hashes,
)

# Unrelated sets differ in about 32 bits of each signature word, and only rarely in fewer than this.
_MIN_BITS_PER_WORD = 24
_MAX_SET_SIZE = 2**31


class SignatureBatch(NamedTuple):
    """The sizes of a batch of sets, and their signatures as rows of 64-bit words."""

    sizes: np.ndarray
    signatures: np.ndarray


class JaccardRule:
    """Matches two sets if their Jaccard similarity is at least ``threshold``, using integer arithmetic."""

    def __init__(self, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        self.shared, self.union = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )
        ratio = min(Fraction(self.shared, self.union), Fraction(19, 20))
        edges = [1]
        while edges[-1] < _MAX_SET_SIZE:
            edges.append(int(edges[-1] / ratio) + 1)
        self.edges = np.array(edges)

    def band(self, sizes: np.ndarray) -> np.ndarray:
        """Return the band of each set size. Matching sets fall in the same or adjacent bands."""
        return np.searchsorted(self.edges, sizes, side="right") - 1

    def largest(self, band: int) -> int:
        """Return the largest set size in a band."""
        return int(self.edges[band + 1]) - 1

    def allowed_difference(self, total_size):
        """Return the maximum symmetric difference of two matching sets whose sizes sum to ``total_size``."""
        return total_size * (self.union - self.shared) // (self.union + self.shared)

    def most_differences(self, size: int) -> int:
        """Return the maximum symmetric difference of two matching sets when either has ``size`` elements."""
        return size * (self.union - self.shared) // self.shared

    def signature_bits(self, band: int) -> int:
        """Return a power-of-two width at which a band's unrelated sets differ in far more bits than matches can."""
        return (
            1
            << (3 * self.allowed_difference(2 * self.largest(band)) + 100).bit_length()
        )

    def candidates(
        self, left: SignatureBatch, right: SignatureBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of candidate pairs that may meet the threshold, with no false negatives.

        Each differing bit implies at least one unshared element, so the overlap is at most
        (left size + right size - Hamming distance) / 2. All pairs are compared on the leading signature words,
        and only those that pass are compared on the rest.
        """
        max_difference = self.allowed_difference(left.sizes.max() + right.sizes.max())
        n_words = left.signatures.shape[1]
        n_leading = min(n_words, max_difference // _MIN_BITS_PER_WORD + 1)
        hamming = np.zeros(
            (len(left.sizes), len(right.sizes)), np.min_scalar_type(64 * n_leading)
        )
        for left_words, right_words in zip(
            left.signatures.T[:n_leading], right.signatures.T[:n_leading].copy()
        ):
            hamming += np.bitwise_count(left_words[:, None] ^ right_words)
        rows, columns = np.divmod(
            np.flatnonzero(hamming <= int(max_difference)), len(right.sizes)
        )

        hamming = hamming[rows, columns].astype(np.int64)
        for word in range(n_leading, n_words if len(rows) else 0):
            hamming += np.bitwise_count(
                left.signatures[rows, word] ^ right.signatures[columns, word]
            )
        left_sizes = left.sizes[rows]
        right_sizes = right.sizes[columns]
        is_candidate = np.maximum(
            hamming, np.abs(left_sizes - right_sizes)
        ) <= self.allowed_difference(left_sizes + right_sizes)
        return rows[is_candidate], columns[is_candidate]


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles, ASCII-lowercased, as sorted 64-bit hashes.

    A text with fewer than ``width`` words yields one shingle of all its words; a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    counts = words.counts()
    # Zero-pad each text so that short texts still produce a full-width shingle.
    padded = np.zeros(len(words.codes) + width * len(texts), np.uint64)
    padded[np.arange(len(words.codes)) + width * words.owners()] = words.hashes()[
        words.codes
    ]
    shingles = window_hashes(padded, width)
    starts = words.bounds[:-1] + width * np.arange(len(texts))
    ends = starts + np.maximum(counts - width + 1, counts > 0)
    return [sorted_distinct(shingles[start:end]) for start, end in zip(starts, ends)]


def compute_signature(shingles: np.ndarray, n_bits: int) -> bytes:
    """Build a bitmap signature by toggling the bit that each shingle hashes to."""
    flips = np.bincount(shingles.view(np.int64) & (n_bits - 1), minlength=n_bits)
    return np.packbits(flips & 1).tobytes()


def fold_signatures(signatures: list[bytes], n_bits: int) -> np.ndarray:
    """XOR-fold equal-width signatures into those of the same sets at the smaller or equal width ``n_bits``."""
    words = np.frombuffer(b"".join(signatures), np.uint64).reshape(
        len(signatures), -1, n_bits // 64
    )
    return np.bitwise_xor.reduce(words, axis=1)


def count_overlaps(shingles: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Return the exact intersection size of the sorted set ``shingles`` with each set in ``others``."""
    probes = np.concatenate(others)
    found = shingles.take(np.searchsorted(shingles, probes), mode="clip") == probes
    return run_sums(found, lengths_to_offsets([len(other) for other in others]))
