"""The gap-weighted subsequence kernel between words (Lodhi et al., "Text Classification using String Kernels", 2002).

Each word is padded with boundary markers and represented by its fixed-length subsequences. Each occurrence is
weighted by ``decay`` raised to the number of skipped letters, so an insertion weakens a match but does not break it.
Occurrences that skip more than ``max_gaps`` letters are dropped, which keeps the cost linear in word length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from tickerloom.llm.words import (
    lengths_to_offsets,
    mix_hash,
    owners,
    concat_ranges,
    run_starts,
)

_LETTERS_PER_BATCH = 2**14
_HASH_BITS, _GAP_BITS, _FILTER_BITS = 44, 4, 20


@dataclass(frozen=True)
class SubsequenceKernel:
    """Cosine similarity between two words' weighted subsequence vectors, raised to the power ``degree``."""

    length: int = 4
    max_gaps: int = 3
    decay: float = 0.8
    degree: int = 2

    def vectors(
        self, words: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode words as sparse unit vectors, returned as arrays of word indices, subsequence hashes and weights."""
        offsets = lengths_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words)) + 2
        )
        padded = " " + "  ".join(words) + " " * (1 + self.length + self.max_gaps)
        code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        char_word_ids = owners(offsets)
        remaining_chars = offsets[char_word_ids + 1] - np.arange(len(char_word_ids))

        # Extend subsequences one letter at a time, tracking each one's span and a hash for every start position.
        subsequences = [
            (
                1,
                mix_hash(
                    np.ones(len(char_word_ids), np.uint64),
                    code_points[: len(char_word_ids)],
                ),
            )
        ]
        for size in range(2, self.length + 1):
            extensions = [
                (last, hashes)
                for span, hashes in subsequences
                for last in range(span, size + self.max_gaps)
            ]
            subsequences = [
                (
                    last + 1,
                    mix_hash(hashes, code_points[last : last + len(char_word_ids)]),
                )
                for last, hashes in extensions
            ]
        prefix = char_word_ids.astype(np.uint64) << _HASH_BITS
        keys = [
            ((prefix | hashes >> 64 - _HASH_BITS) << _GAP_BITS | span - self.length)[
                remaining_chars >= span
            ]
            for span, hashes in subsequences
        ]
        keys = np.sort(np.concatenate(keys))

        entries = keys >> _GAP_BITS
        gaps = (keys & 2**_GAP_BITS - 1).view(np.int64)
        is_first = run_starts(entries)
        weights = np.bincount(
            np.cumsum(is_first) - 1, (self.decay ** np.arange(self.max_gaps + 1))[gaps]
        )
        entries = entries[is_first].view(np.int64)
        word_ids = entries >> _HASH_BITS
        return (
            word_ids,
            entries & 2**_HASH_BITS - 1,
            weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
        )


class LandmarkIndex:
    """An inverted index from subsequences to a small set of landmark words, used to compare other words to them."""

    def __init__(self, words: Sequence[str], kernel: SubsequenceKernel):
        self.words, self.kernel = list(words), kernel
        landmark_ids, hashes, weights = kernel.vectors(self.words)
        order = np.argsort(hashes, kind="stable")
        self.landmark = landmark_ids[order]
        self.weights = weights[order]
        self.hashes, self.starts, self.counts = np.unique(
            hashes[order], return_index=True, return_counts=True
        )

    def similarities(self, words: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark."""
        matrix = np.zeros((len(words), len(self.words)), np.float32)
        for word_ids, landmark_ids, values in self.entries(words):
            matrix[word_ids, landmark_ids] = values
        return matrix

    def weighted_sums(
        self, words: Sequence[str], coefficients: np.ndarray
    ) -> np.ndarray:
        """Compute ``similarities(words) @ coefficients`` without building the matrix."""
        sums = np.zeros(len(words))
        for word_ids, landmark_ids, values in self.entries(words):
            np.add.at(sums, word_ids, values * coefficients[landmark_ids])
        return sums

    def closest(self, words: Sequence[str]) -> np.ndarray:
        """Return each word's maximum kernel value over all landmarks."""
        max_similarities = np.zeros(len(words))
        for word_ids, _, values in self.entries(words):
            np.maximum.at(max_similarities, word_ids, values)
        return max_similarities

    def whitening(self) -> np.ndarray:
        """Return the Nystrom matrix that maps similarities to features whose inner products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.similarities(self.words).astype(float)
        )
        is_significant = eigenvalues > 1e-4
        return (
            eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
        ).astype(np.float32)

    def entries(
        self, words: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the non-zero kernel entries in batches, as arrays of word indices, landmark indices and values."""
        prefilter = np.zeros(2**_FILTER_BITS, bool)
        prefilter[self.hashes >> _HASH_BITS - _FILTER_BITS] = True
        offsets = lengths_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words)) + 2
        )[:-1]
        batch_starts = np.flatnonzero(
            run_starts(offsets // _LETTERS_PER_BATCH)
        ).tolist()
        for start, end in zip(batch_starts, [*batch_starts[1:], len(words)]):
            word_ids, hashes, weights = self.kernel.vectors(words[start:end])
            hits = np.flatnonzero(prefilter[hashes >> _HASH_BITS - _FILTER_BITS])
            positions = np.minimum(
                np.searchsorted(self.hashes, hashes[hits]), len(self.hashes) - 1
            )
            counts = np.where(
                self.hashes[positions] == hashes[hits], self.counts[positions], 0
            )
            query_entries = np.repeat(hits, counts)
            landmark_entries = concat_ranges(self.starts[positions], counts)
            pairs = (
                word_ids[query_entries] * len(self.words)
                + self.landmark[landmark_entries]
            )
            cosines = np.bincount(
                pairs, weights[query_entries] * self.weights[landmark_entries]
            )
            pairs = np.flatnonzero(cosines > 0)
            rows, columns = np.divmod(pairs, max(len(self.words), 1))
            yield start + rows, columns, cosines[pairs] ** self.kernel.degree
