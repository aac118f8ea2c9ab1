"""Split return histories into short sliding windows and infer the trading calendars in each window."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Windows span twelve weeks (60 trading sessions) with a four-week stride.
WINDOW_DAYS, _STRIDE_DAYS = 84, 28
# Total days stored per window, including the context on both sides.
CONTEXT_DAYS = 256
_WINDOW_SLICE = slice(
    (CONTEXT_DAYS - WINDOW_DAYS) // 2, (CONTEXT_DAYS + WINDOW_DAYS) // 2
)
# A history matches a calendar if it has at most this many missing or extra sessions in a window.
_MAX_MISMATCHED_DAYS = 5
# With fewer overlapping days, too many histories look similar by chance.
_MIN_COMMON_DAYS = 20


class Windows(NamedTuple):
    """Per-window arrays: ``history`` row index, window ``number``, context returns (``around``) and ``listed`` mask.

    A history's windows run from the stride containing its first day to the one containing its last, covering every day.
    """

    history: np.ndarray
    number: np.ndarray
    around: np.ndarray
    listed: np.ndarray

    @classmethod
    def of(cls, calendar: np.ndarray, returns: np.ndarray) -> Windows:
        """Build windows from date-aligned histories, skipping any history shorter than one window."""
        days = calendar.astype(np.int64)
        traded = ~np.isnan(returns)
        first_day = days[traded.argmax(axis=1), None]
        last_day = days[::-1][traded[:, ::-1].argmax(axis=1), None]
        window_numbers = np.unique(
            days[:, None] // _STRIDE_DAYS - np.arange(WINDOW_DAYS // _STRIDE_DAYS)
        )
        start_days = window_numbers * _STRIDE_DAYS
        covered = (first_day < start_days + _STRIDE_DAYS) & (
            last_day >= start_days + WINDOW_DAYS - _STRIDE_DAYS
        )
        history_idx, window_idx = np.nonzero(
            covered & (last_day - first_day >= WINDOW_DAYS)
        )

        context_days = (
            start_days[:, None] - _WINDOW_SLICE.start + np.arange(CONTEXT_DAYS)
        )
        day_idx = np.where(
            np.isin(context_days, days), np.searchsorted(days, context_days), len(days)
        )
        context_returns = np.pad(
            returns, [(0, 0), (0, 1)], constant_values=np.nan
        ).take(day_idx, axis=1)[history_idx, window_idx]
        window_days = context_days[window_idx, _WINDOW_SLICE]
        return cls(
            history_idx,
            window_numbers[window_idx],
            context_returns,
            (first_day[history_idx] <= window_days)
            & (window_days <= last_day[history_idx]),
        )

    @property
    def returns(self) -> np.ndarray:
        """The returns within each window, excluding the surrounding context."""
        return self.around[:, _WINDOW_SLICE]

    def neighbours(self) -> np.ndarray:
        """Count the windows preceding and following each window in the same history."""
        window_idx = np.arange(len(self.history))
        history_idx = self.history
        return np.array(
            [
                window_idx - history_idx.searchsorted(history_idx),
                history_idx.searchsorted(history_idx, "right") - window_idx - 1,
            ]
        )

    def patterns(self) -> list[bytes]:
        """Encode each window's traded days and listed days as a packed bitmask."""
        return list(
            map(
                bytes,
                np.packbits(np.hstack([~np.isnan(self.returns), self.listed]), axis=1),
            )
        )


class Calendars(NamedTuple):
    """Trading-day masks ``sessions[window, calendar, day]``, aligned with ``numbers``. Unused calendars are all False."""

    numbers: np.ndarray
    sessions: np.ndarray

    @classmethod
    def of(cls, patterns: Iterable[tuple[int, bytes]]) -> Calendars:
        """Infer calendars from (window number, pattern) pairs sorted by descending frequency.

        A pattern becomes a calendar if it matches none of the window's existing calendars, has enough
        trading days, and shares enough of them with every existing calendar.
        """
        calendars_by_window: dict[int, list[np.ndarray]] = {}
        for window_number, pattern in patterns:
            traded, listed = (
                np.unpackbits(np.frombuffer(pattern, np.uint8))
                .view(bool)
                .reshape(2, WINDOW_DAYS)
            )
            calendars = calendars_by_window.setdefault(window_number, [])
            is_new = all(
                ((traded ^ other) & listed).sum() > _MAX_MISMATCHED_DAYS
                for other in calendars
            )
            if is_new and all(
                (traded & other).sum() >= _MIN_COMMON_DAYS
                for other in [traded, *calendars]
            ):
                calendars.append(traded)
        sessions = np.zeros(
            (
                len(calendars_by_window),
                max(map(len, calendars_by_window.values()), default=0) or 1,
                WINDOW_DAYS,
            ),
            bool,
        )
        for window_idx, window_number in enumerate(sorted(calendars_by_window)):
            sessions[window_idx, : len(calendars_by_window[window_number])] = (
                np.reshape(calendars_by_window[window_number], (-1, WINDOW_DAYS))
            )
        return cls(np.array(sorted(calendars_by_window)), sessions)

    def in_windows(self, windows: Windows) -> np.ndarray:
        """Look up the session masks of all calendars for each window."""
        return self.sessions[self.numbers.searchsorted(windows.number)]

    def followed(self, windows: Windows) -> np.ndarray:
        """Return the index of each window's best-matching calendar, or -1 if none is within tolerance."""
        sessions = self.in_windows(windows)
        mismatch_counts = (
            (np.isnan(windows.returns)[:, None] == sessions) & windows.listed[:, None]
        ).sum(axis=2)
        mismatch_counts[~sessions.any(axis=2)] = WINDOW_DAYS
        return np.where(
            mismatch_counts.min(axis=1) <= _MAX_MISMATCHED_DAYS,
            mismatch_counts.argmin(axis=1),
            -1,
        )
