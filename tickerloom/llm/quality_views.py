"""Two feature views of a document with disjoint inputs: its text content and its page metadata."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerloom.llm.words import (
    get_list_offsets,
    run_starts,
    run_sums,
    sorted_distinct,
    split_words,
)

_WORD_BINS = 128
_BYTE_BINS = 129
_SOURCE_BINS = 128
_LANGUAGE_BINS = 16
# Sizes are binned at these edges so that a linear model can fit a nonlinear size effect.
_SIZE_BIN_EDGES = 2.0 ** np.arange(4, 17, 0.5)

CONTENT_WIDTH = _WORD_BINS + _BYTE_BINS + 4
PAGE_WIDTH = _SOURCE_BINS + _LANGUAGE_BINS + len(_SIZE_BIN_EDGES) + 1


def extract_content_features(texts: pa.Array) -> np.ndarray:
    """Return square-root frequencies of hashed words, bytes, repeated words and bigrams, and unterminated lines."""
    words = split_words(pc.ascii_lower(texts))
    n_texts = len(texts)
    text_ids = words.owners()
    n_words = np.maximum(words.counts(), 1)
    hashes = words.hashes()[words.codes]
    bins = (hashes % _WORD_BINS).astype(np.int64)
    word_counts = np.bincount(
        text_ids * _WORD_BINS + bins, minlength=n_texts * _WORD_BINS
    ).reshape(n_texts, -1)

    encoded = texts.cast(pa.binary()).to_pylist()
    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in encoded]
    )
    # All non-ASCII bytes share the last bin.
    byte_counts = np.add.reduceat(byte_counts, np.arange(_BYTE_BINS), axis=1)

    def count_duplicates(values: np.ndarray) -> np.ndarray:
        distinct = sorted_distinct(text_ids << 40 | (values >> 24).astype(np.int64))
        return words.counts() - np.bincount(distinct >> 40, minlength=n_texts)

    prev_hashes = np.where(run_starts(text_ids), 0, np.roll(hashes, 1))
    repeat_counts = [
        count_duplicates(hashes),
        count_duplicates(hashes + 3 * prev_hashes),
        run_sums(hashes == prev_hashes, words.bounds),
    ]
    word_freqs = np.column_stack([word_counts, *repeat_counts]) / n_words[:, None]
    byte_freqs = byte_counts / np.maximum(byte_counts.sum(axis=1, keepdims=True), 1)

    lines = pc.split_pattern(texts, "\n")
    is_terminated = sum(
        pc.ends_with(lines.flatten(), terminator).to_numpy(zero_copy_only=False)
        for terminator in ".!?"
    )
    unterminated_ratio = 1 - run_sums(is_terminated, get_list_offsets(lines)) / np.diff(
        get_list_offsets(lines)
    )
    return np.sqrt(
        np.column_stack([word_freqs, byte_freqs, unterminated_ratio])
    ).astype("f2")


def extract_page_features(
    sources: pa.Array, langs: pa.Array, reported_chars: pa.Array
) -> np.ndarray:
    """One-hot encode the binned reported size, the hashed source and the hashed language."""
    bins = [
        (
            np.digitize(reported_chars.fill_null(0).to_numpy(), _SIZE_BIN_EDGES),
            len(_SIZE_BIN_EDGES) + 1,
        )
    ]
    for values, n_bins in ((sources, _SOURCE_BINS), (langs, _LANGUAGE_BINS)):
        bins.append(
            (
                [
                    zlib.crc32(value or b"") % n_bins
                    for value in values.cast(pa.binary()).to_pylist()
                ],
                n_bins,
            )
        )
    return np.hstack([np.eye(n_bins, dtype="f2")[bin_ids] for bin_ids, n_bins in bins])
