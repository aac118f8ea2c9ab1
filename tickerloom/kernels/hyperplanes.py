"""Find correlated or anticorrelated return windows with random-hyperplane LSH (Charikar, 2002).

Sketches with matching signature bits in a band hash to the same bucket. Three filters of increasing cost then remove
false positives: full signature similarity, a sign test on the returns around the window, and approximate correlation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tickerloom.kernels.moments import row_moments

N_PLANES = 256

# Number of standard errors by which a true pair may fall below its expected score.
_MARGIN = 3.0
# For normal returns, the mean absolute return around a window is 0.8 standard deviations; below this, jumps dominate.
_JUMP_THRESHOLD = 0.65
# Cap on the number of shared windows a pair's search is spread over, since its correlation may be short-lived.
_MAX_TRIALS = 12
_PAIRS_PER_BATCH = 1_024
# Returns are quantized to one byte as cbrt(return / largest absolute return). The last code means no trade.
_DEQUANTIZATION_TABLE = np.append(np.linspace(-1, 1, 255) ** 3, np.nan).astype(
    np.float32
)
_NO_MOVE, _NO_TRADE = 127, 255
_QUANTIZATION_FACTOR = 0.99


class Sketches(NamedTuple):
    """Per-window LSH signature (``sides``) and quantized surrounding returns (``moves``), packed into 64-bit words,
    a jump-dominated flag (``jumpy``), and the number of windows ``before`` and ``after`` it in its series.
    """

    sides: np.ndarray
    moves: np.ndarray
    jumpy: np.ndarray
    before: np.ndarray
    after: np.ndarray


def sign_agreement_probability(corr: float) -> float:
    """Return the probability that two normal variables with correlation ``corr`` have the same sign."""
    return 1 - math.acos(corr) / math.pi


def compute_sketches(
    returns: np.ndarray, context: np.ndarray, planes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute signatures, quantized returns and jump flags from window returns and their surrounding ``context``."""
    traded = ~np.isnan(returns)
    n_days = np.maximum(traded.sum(axis=1, keepdims=True), 1)
    filled = np.where(traded, returns, 0)
    centered = (filled - filled.sum(axis=1, keepdims=True) / n_days) * traded
    magnitudes = np.fmax(np.abs(context), 0)
    has_jumps = magnitudes.sum(axis=1) < _JUMP_THRESHOLD * np.linalg.norm(
        centered / np.sqrt(n_days), axis=1
    ) * np.isfinite(context).sum(1)
    scaled = (context / magnitudes.max(axis=1, keepdims=True)).astype(np.float32)
    quantized = np.fmin(np.rint(_NO_MOVE * (1 + np.cbrt(scaled))), _NO_TRADE).astype(
        np.uint8
    )
    return (
        np.packbits(centered @ planes > 0, axis=1).view(np.int64),
        quantized.view(np.int64),
        has_jumps,
    )


def iter_band_keys(signatures: np.ndarray, bands: np.ndarray) -> Iterator[np.ndarray]:
    """Yield bucket keys per band. Bits are XORed with the band's first bit, so negated series share a bucket."""
    bits_by_plane = np.unpackbits(signatures.view(np.uint8).T.copy(), axis=0)
    for first_plane, *other_planes in bands:
        keys = np.zeros(len(signatures), np.uint32)
        for plane in other_planes:
            keys += keys + (bits_by_plane[plane] ^ bits_by_plane[first_plane])
        yield keys


def find_candidate_pairs(
    sketches: Sketches, bands: np.ndarray, threshold: float, max_bucket_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate pairs as a (2, n) index array, and the indices of sketches in oversized buckets.

    A pair that shares many windows can collide in any of them, so it only needs a fraction of the bands in this one.
    A sketch in a bucket larger than ``max_bucket_size`` is skipped from then on, so its pairs are incomplete.
    """
    n_sketches = len(sketches.sides)
    signatures = sketches.sides.view(np.uint64).T.copy()
    quantized = sketches.moves.view(np.uint8)
    is_up, is_down = (quantized > _NO_MOVE) & (
        quantized != _NO_TRADE
    ), quantized < _NO_MOVE
    is_nonzero, is_up = (
        np.packbits(mask, axis=1).view(np.uint64) for mask in (is_up | is_down, is_up)
    )
    # A pair shares few windows only if one of its series has just started and one is about to end.
    start_overlap = sketches.before + sketches.after.min()
    end_overlap = sketches.after + sketches.before.min()
    expected_similarity = sign_agreement_probability(threshold) - 0.5
    overflowed = np.zeros(n_sketches, bool)
    pair_ids = np.zeros(0, np.int64)

    for band_idx, keys in enumerate(iter_band_keys(sketches.sides, bands)):
        near_start, near_end = (
            band_idx * np.minimum(overlap, _MAX_TRIALS) < len(bands)
            for overlap in (start_overlap, end_overlap)
        )
        if not near_start.any():
            break
        active = ~overflowed & (
            near_start & _shares_bucket(keys, near_end)
            | near_end & _shares_bucket(keys, near_start)
        )
        overflowed |= active & (np.bincount(keys, active)[keys] > max_bucket_size)
        id_batches = [pair_ids]
        for pairs in _iter_bucket_pairs(keys, np.flatnonzero(active & ~overflowed)):
            a, b = pairs[
                :, _sketch_similarity(signatures, *pairs) >= expected_similarity * 2 / 3
            ]
            is_jump_match = (
                sketches.jumpy[a]
                & sketches.jumpy[b]
                & (_sketch_similarity(signatures, a, b) >= expected_similarity)
            )
            id_batches.append(
                (a * n_sketches + b)[
                    is_jump_match
                    | _passes_sign_test(
                        is_nonzero[a] & is_nonzero[b], is_up[a] ^ is_up[b], threshold
                    )
                ]
            )
        pair_ids = np.sort(np.concatenate(id_batches))
        pair_ids = pair_ids[np.diff(pair_ids, prepend=-1) > 0]

    batches = np.array_split(
        np.array(np.divmod(pair_ids, n_sketches)),
        len(pair_ids) // _PAIRS_PER_BATCH + 1,
        axis=1,
    )
    return np.hstack(
        [_filter_by_correlation(quantized, pairs, threshold) for pairs in batches]
    ), np.flatnonzero(overflowed)


def _shares_bucket(keys: np.ndarray, selected: np.ndarray) -> np.ndarray:
    occupied = np.zeros(keys.max() + 1, bool)
    occupied[keys[selected]] = True
    return occupied[keys]


def _iter_bucket_pairs(keys: np.ndarray, members: np.ndarray) -> Iterator[np.ndarray]:
    """Yield pairs of members with equal keys as (2, n) arrays of at most ``len(members)`` pairs."""
    packed = np.sort(keys[members].astype(np.int64) << 32 | members)
    keys = np.append(packed >> 32, -1)
    members = packed & (2**32 - 1)
    indices = np.flatnonzero(keys[:-1] == keys[1:])
    offset = 1
    while len(indices):
        yield np.array([members[indices], members[indices + offset]])
        offset += 1
        indices = indices[keys[indices] == keys[indices + offset]]


def _sketch_similarity(
    signatures: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the absolute difference between each pair's normalized Hamming distance and 0.5."""
    return np.abs(
        sum(np.bitwise_count(word[a] ^ word[b]).astype(np.int16) for word in signatures)
        / N_PLANES
        - 0.5
    )


def _passes_sign_test(
    both_nonzero: np.ndarray, sign_differs: np.ndarray, threshold: float
) -> np.ndarray:
    """Check whether each pair's return signs agree, or disagree, about as often as the threshold implies."""
    n_days, n_discordant = (
        np.bitwise_count(mask).sum(axis=1)
        for mask in (both_nonzero, both_nonzero & sign_differs)
    )
    p_agree = sign_agreement_probability(threshold)
    return np.abs(n_discordant - n_days / 2) >= n_days * (
        p_agree - 0.5
    ) - _MARGIN * np.sqrt(n_days * p_agree * (1 - p_agree))


def _filter_by_correlation(
    quantized: np.ndarray, pairs: np.ndarray, threshold: float
) -> np.ndarray:
    """Keep pairs whose absolute correlation around the window meets the threshold within sampling error (Fisher z)."""
    n_days, _, corr = row_moments(*_DEQUANTIZATION_TABLE[quantized[pairs]])
    min_z = math.atanh(_QUANTIZATION_FACTOR * threshold) - _MARGIN / np.sqrt(
        np.maximum(n_days, 1)
    )
    return pairs[:, np.abs(corr) >= np.tanh(min_z)]
