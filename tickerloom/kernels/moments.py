"""Moments of return series stored as a symbols-by-days matrix, with NaN for missing returns."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Below this fraction of the raw second moment, a one-pass variance suffers from catastrophic cancellation.
_CANCELLATION_TOLERANCE = 1e-4
_CELLS_PER_BATCH = 1_000_000


class Moments(NamedTuple):
    """Overlapping day count, sample covariance and correlation for pairs of series; NaN where undefined."""

    n_days: np.ndarray
    cov: np.ndarray
    corr: np.ndarray


def align_series(*columns: pa.ChunkedArray) -> tuple[np.ndarray, ...]:
    """Return the sorted union of dates in the packed series, followed by each column as a matrix aligned to it."""
    packed = [column.combine_chunks() for column in columns]
    dates = [pc.struct_field(series, "dates") for series in packed]
    days = [date_lists.flatten().cast(pa.int32()).to_numpy() for date_lists in dates]
    calendar = np.sort(pc.unique(pa.array(np.concatenate(days))).to_numpy())
    matrices = []
    for series, date_lists, series_days in zip(packed, dates, days):
        values = np.full((len(series), len(calendar)), np.nan)
        rows = np.repeat(
            np.arange(len(series)),
            pc.list_value_length(date_lists).fill_null(0).to_numpy(),
        )
        flat_values = pc.struct_field(series, "values").flatten()
        values[rows, np.searchsorted(calendar, series_days)] = flat_values.to_numpy(
            zero_copy_only=False
        )
        matrices.append(values)
    return calendar.astype("datetime64[D]"), *matrices


def center_rows(values: np.ndarray) -> np.ndarray:
    """Subtract each row's mean, assuming no missing values. A constant row becomes exactly zero."""
    shifted = values - values[:, :1]
    return shifted - shifted.mean(axis=1, keepdims=True)


def row_moments(a: np.ndarray, b: np.ndarray) -> Moments:
    """Compute moments between corresponding rows of ``a`` and ``b`` over their overlapping days."""
    overlap = ~(np.isnan(a) | np.isnan(b))
    n_days = overlap.sum(axis=1)

    def demean(values: np.ndarray) -> np.ndarray:
        shifted = np.where(
            overlap,
            values - values.min(axis=1, where=overlap, initial=np.inf, keepdims=True),
            0.0,
        )
        return np.where(overlap, shifted - (shifted.sum(axis=1) / n_days)[:, None], 0.0)

    with np.errstate(divide="ignore", invalid="ignore"):
        a, b = demean(a), demean(b)
        sum_products = (a * b).sum(axis=1)
        corr = sum_products / (np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1))
        return Moments(
            n_days,
            np.where(n_days > 1, sum_products / (n_days - 1), np.nan),
            corr.clip(-1, 1),
        )


def cross_correlations(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute overlapping day counts and correlations for all row pairs of ``a`` and ``b`` using matrix products.

    Overlap sums are computed once per distinct day mask. With no missing days, only one full product is needed.
    """
    (masks_a, mask_idx_a), (masks_b, mask_idx_b) = _get_distinct_day_masks(
        a
    ), _get_distinct_day_masks(b)
    x, y = np.nan_to_num(a), np.nan_to_num(b).T
    n_days = (masks_a @ masks_b.T)[np.ix_(mask_idx_a, mask_idx_b)]
    sum_x, sum_sq_x = (
        (values @ masks_b.T).take(mask_idx_b, axis=1) for values in (x, x**2)
    )
    sum_y, sum_sq_y = ((masks_a @ values)[mask_idx_a] for values in (y, y**2))
    with np.errstate(divide="ignore", invalid="ignore"):
        m2_x = sum_sq_x - sum_x**2 / n_days
        m2_y = sum_sq_y - sum_y**2 / n_days
        corr = (x @ y - sum_x * sum_y / n_days) / np.sqrt(m2_x * m2_y)
    corr[n_days < 2] = np.nan

    is_unstable = (n_days > 1) & (
        (m2_x < _CANCELLATION_TOLERANCE * sum_sq_x)
        | (m2_y < _CANCELLATION_TOLERANCE * sum_sq_y)
    )
    rows, columns = np.nonzero(is_unstable)
    batch_size = 1 + _CELLS_PER_BATCH // (1 + a.shape[1])
    for start in range(0, len(rows), batch_size):
        i = rows[start : start + batch_size]
        j = columns[start : start + batch_size]
        corr[i, j] = row_moments(a[i], b[j]).corr
    return n_days.astype(np.int64), corr.clip(-1, 1)


def _get_distinct_day_masks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 0/1 masks of non-missing days, and the index of each row's mask."""
    present = ~np.isnan(values)
    keys = np.array([row.tobytes() for row in np.packbits(present, axis=1)], object)
    _, first_idx, mask_idx = np.unique(keys, return_index=True, return_inverse=True)
    return present[first_idx].astype(float), mask_idx
