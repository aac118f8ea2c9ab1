"""Exponential moving averages (EMA). They are recursive, so Spark window functions cannot express them."""

from __future__ import annotations

import numpy as np
import pandas as pd

# Standard MACD spans.
FAST_SPAN, SLOW_SPAN, SIGNAL_SPAN = 12, 26, 9


def ema(values: np.ndarray, span: int) -> np.ndarray:
    """Compute the EMA seeded with the first value. Across NaNs it is carried forward while its weight decays."""
    return pd.Series(values).ewm(span=span, adjust=False).mean().to_numpy()


def resume_ema(
    values: np.ndarray, span: int, processed_mask: np.ndarray, last_ema: float | None
) -> np.ndarray:
    """Resume ``ema`` from ``last_ema`` at the last non-NaN value of the processed prefix. Earlier results are NaN."""
    seeded_values = np.where(processed_mask, np.nan, values)
    seeded_values[np.flatnonzero(processed_mask & ~np.isnan(values))[-1:]] = last_ema
    return ema(seeded_values, span)


def macd(
    closes: np.ndarray,
    fast: int = FAST_SPAN,
    slow: int = SLOW_SPAN,
    signal: int = SIGNAL_SPAN,
) -> dict[str, np.ndarray]:
    """Compute the MACD line (fast EMA minus slow EMA of the closes) and its signal line."""
    macd_line = ema(closes, fast) - ema(closes, slow)
    return {"macd": macd_line, "macd_signal": ema(macd_line, signal)}
