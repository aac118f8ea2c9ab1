"""Rolling window aggregates over one symbol's values, for tasks that already hold its full history in memory.

Each window is accumulated independently, oldest value first, as in Spark, so the results match Spark's exactly.
A window that is incomplete or contains a NaN yields NaN.
"""

from __future__ import annotations

import numpy as np


def rolling_mean(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the rolling mean over the last ``window_size`` values."""
    total = np.zeros(len(values))
    for lagged in _get_lagged_views(values, window_size):
        total += lagged
    return total / window_size


def rolling_std(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the sample standard deviation over the last ``window_size`` values, using Welford's algorithm."""
    mean, m2 = np.zeros((2, len(values)))
    for count, lagged in enumerate(_get_lagged_views(values, window_size), start=1):
        delta = lagged - mean
        mean_delta = delta / count
        mean += mean_delta
        m2 += delta * (delta - mean_delta)
    return np.sqrt(m2 / (window_size - 1))


def is_window_complete(is_valid: np.ndarray, window_size: int) -> np.ndarray:
    """Return a mask of the positions where the last ``window_size`` values are all valid."""
    indices = np.arange(len(is_valid))
    return (
        indices - np.maximum.accumulate(np.where(is_valid, -1, indices)) >= window_size
    )


def _get_lagged_views(values: np.ndarray, window_size: int) -> list[np.ndarray]:
    padded = np.append(np.full(window_size - 1, np.nan), values)
    return [padded[start : start + len(values)] for start in range(window_size)]
