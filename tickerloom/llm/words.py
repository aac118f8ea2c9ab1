"""Utilities for representing the words in a batch of texts as flat arrays. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 64


class EncodedWords(NamedTuple):
    """Dictionary-encoded words, where text ``i`` consists of ``distinct[codes[bounds[i] : bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return owners(self.bounds)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which has one entry per distinct word, over the words of each text."""
        return run_sums(values[self.codes], self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across batches."""
        word_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def places_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each distinct word's index in ``vocabulary``, or ``len(vocabulary)`` for out-of-vocabulary words."""
        return (
            pc.index_in(self.distinct, vocabulary).fill_null(len(vocabulary)).to_numpy()
        )


class WordCache:
    """A bounded, per-task cache of ``compute`` results for short words."""

    def __init__(self, compute: Callable[[list[str]], list]):
        self.compute, self.known = compute, {}

    def of(self, words: pa.Array) -> list:
        """Return the result for each word, computing all cache misses in a single call."""
        if len(self.known) > _MAX_CACHED_WORDS:
            self.known.clear()
        words = words.to_numpy(zero_copy_only=False).tolist()
        results = list(map(self.known.get, words))
        miss_indices = [index for index, result in enumerate(results) if result is None]
        for index, result in zip(
            miss_indices, self.compute([words[index] for index in miss_indices])
        ):
            results[index] = result
            if len(words[index]) <= _MAX_CACHED_WORD_LENGTH:
                self.known[words[index]] = result
        return results


def split_words(texts: pa.Array) -> EncodedWords:
    """Split non-null texts into words."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_nonempty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_nonempty).dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(is_nonempty)[get_list_offsets(token_lists)],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the end offset of the last run."""
    return np.cumulative_sum(np.asarray(lengths), dtype=np.int64, include_initial=True)


def get_list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the zero-based offsets of the lists in ``lists.flatten()``."""
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0]


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each position belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run of ``values``. Empty runs sum to zero."""
    totals = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    is_nonempty = np.diff(offsets) > 0
    totals[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=totals.dtype
    )
    return totals


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[run_starts(values)]


def mix_hash(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix one value into each unsigned 64-bit hash state and return the new states."""
    state = (state ^ values) * _HASH_MULTIPLIER
    return state ^ (state >> np.uint64(29))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` unsigned values."""
    n_windows = max(len(values) - width + 1, 0)
    state = np.full(n_windows, _HASH_MULTIPLIER)
    for offset in range(width):
        state = mix_hash(state, values[offset : offset + n_windows])
    return state
