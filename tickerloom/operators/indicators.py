"""Technical indicators over daily bars.

All indicators require one bar per symbol and day, so window and group sizes are bounded by the number of trading
days. The window functions and the subsequent exponential moving average pass share a single shuffle by symbol.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickerloom.columns import (
    BAR_COLUMNS,
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    INDICATOR_COLUMNS,
    MODEL_INPUTS,
)
from tickerloom.functions.rolling import (
    lag_diff,
    history,
    simple_return,
    rolling_aggregate,
)
from tickerloom.kernels import averages, windows
from tickerloom.operators.arrow import Columns, map_groups

SHORT_WINDOW = 20
LONG_WINDOW = 50
RSI_WINDOW = 14

# Values within this tolerance are treated as equal when detecting crossovers.
CROSSOVER_TOLERANCE = 1e-6


def with_returns(bars: DataFrame) -> DataFrame:
    """Add ``price_change`` and the simple return ``ret`` relative to the previous bar."""
    return bars.withColumns(
        {
            "price_change": lag_diff("close", history()),
            "ret": simple_return("close", history()),
        }
    )


def get_non_null_returns(bars: DataFrame) -> DataFrame:
    """Return ``symbol``, ``date`` and ``ret`` for bars with a non-null return."""
    return with_returns(bars).select(*BAR_KEY, "ret").filter(F.isnotnull("ret"))


def with_sma(bars: DataFrame, *lengths: int) -> DataFrame:
    """Add ``sma_<length>``, the simple moving average of the close, for each window length."""
    return bars.withColumns(
        {
            f"sma_{length}": rolling_aggregate(F.avg, "close", length, history())
            for length in lengths
        }
    )


def with_volatility(bars: DataFrame, length: int = SHORT_WINDOW) -> DataFrame:
    """Add ``volatility``, the rolling sample standard deviation of the close."""
    return bars.withColumn(
        "volatility", rolling_aggregate(F.stddev_samp, "close", length, history())
    )


def with_rsi(
    bars: DataFrame, length: int = RSI_WINDOW, over: WindowSpec | None = None
) -> DataFrame:
    """Add the relative strength index ``rsi`` and its simple moving averages ``avg_gain`` and ``avg_loss``."""
    over = over or history()
    delta, zero = F.col("move"), F.lit(0.0)
    return (
        bars.withColumn("move", lag_diff("close", over))
        .withColumns(
            {"avg_gain": F.greatest(zero, delta), "avg_loss": F.greatest(zero, -delta)}
        )
        .drop("move")
        .withColumns(
            {
                name: rolling_aggregate(F.avg, name, length, over)
                for name in ("avg_gain", "avg_loss")
            }
        )
        .withColumn(
            "rsi", 100 * F.try_divide("avg_gain", F.col("avg_gain") + F.col("avg_loss"))
        )
    )


def with_ema(bars: DataFrame, span: int = SHORT_WINDOW) -> DataFrame:
    """Add ``ema_<span>``, the exponential moving average of the close."""
    name = f"ema_{span}"

    def add_ema(series: pa.Table) -> Columns:
        return _columns(series) | {name: averages.ema(series["close"].to_numpy(), span)}

    return _map_series(bars, add_ema, [name])


def with_macd(
    bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Add ``macd`` and its signal line ``macd_signal``."""

    def add_macd(series: pa.Table) -> Columns:
        return _columns(series) | averages.macd(
            series["close"].to_numpy(), fast, slow, signal
        )

    return _map_series(bars, add_macd, ["macd", "macd_signal"])


def preprocess(bars: DataFrame) -> DataFrame:
    """Add the return and the three 20-bar indicators, then drop rows with missing values."""
    enriched = with_ema(_with_short_windows(bars.select(BAR_COLUMNS)))
    return enriched.select(
        *BAR_COLUMNS, "ret", "sma_20", "ema_20", "volatility"
    ).dropna()


def compute_features(bars: DataFrame) -> DataFrame:
    """Compute all eight indicators and drop rows where any is undefined.

    ``sma_50``, ``rsi`` and MACD use only the rows that ``preprocess`` keeps, while ``ema_20`` uses
    every bar. The task that loads a symbol's history for the EMAs also computes the rolling indicators of
    ``with_feature_windows`` in vectorized form, whereas Spark would evaluate each window row by row.
    """

    def add_indicators(series: pa.Table) -> Columns:
        closes = series["close"].to_numpy()
        has_close = series["close"].is_valid().to_numpy()
        is_complete = np.all(
            [series[name].is_valid().to_numpy() for name in BAR_COLUMNS], axis=0
        )
        with np.errstate(all="ignore"):
            # When the short window is complete, the last non-null close is the previous bar's close.
            ret = closes / np.append(np.nan, closes[:-1]) - 1
            valid_idx = np.flatnonzero(
                is_complete
                & np.isfinite(ret)
                & windows.is_window_complete(has_close, SHORT_WINDOW)
            )
            valid_closes = closes[valid_idx]
            delta = np.diff(valid_closes, prepend=valid_closes[:1])
            avg_gain, avg_loss = (
                windows.rolling_mean(np.maximum(x, 0.0), RSI_WINDOW)
                for x in (delta, -delta)
            )
            indicators = {
                "ret": ret[valid_idx],
                "sma_20": windows.rolling_mean(closes, SHORT_WINDOW)[valid_idx],
                "ema_20": averages.ema(closes, SHORT_WINDOW)[valid_idx],
                "volatility": windows.rolling_std(closes, SHORT_WINDOW)[valid_idx],
                "sma_50": windows.rolling_mean(valid_closes, LONG_WINDOW),
                "rsi": 100 * (avg_gain / (avg_gain + avg_loss)),
            }
            return (
                _columns(series.select(["date", *BAR_VALUE_COLUMNS]).take(valid_idx))
                | indicators
                | averages.macd(valid_closes)
            )

    return _map_series(
        bars.select(BAR_COLUMNS), add_indicators, INDICATOR_COLUMNS
    ).dropna()


def with_feature_windows(bars: DataFrame) -> DataFrame:
    """Add the rolling indicators of ``compute_features`` and a ``kept`` flag for rows that ``preprocess`` keeps.

    Existing non-null ``kept`` values are preserved, because those rows' lookback windows are no longer available.
    """
    is_complete = F.expr(
        " AND ".join(
            f"{name} IS NOT NULL"
            for name in [*BAR_COLUMNS, "ret", "sma_20", "volatility"]
        )
    )
    is_valid = (
        F.coalesce("kept", is_complete) if "kept" in bars.columns else is_complete
    )
    flagged = _with_short_windows(bars).withColumn("kept", is_valid)
    window_spec = history("kept")
    enriched = flagged.withColumn(
        "sma_50", rolling_aggregate(F.avg, "close", LONG_WINDOW, window_spec)
    )
    return with_rsi(enriched, over=window_spec).drop("avg_gain", "avg_loss")


def with_next_bar(df: DataFrame, horizon: int = 1) -> DataFrame:
    """Add ``next_close`` and ``next_return``, looking ``horizon`` rows ahead within each symbol."""
    with_next_close = df.withColumn(
        "next_close", F.lead("close", horizon).over(history())
    )
    return with_next_close.withColumn(
        "next_return", F.try_divide("next_close", "close") - 1
    )


def build_training_rows(features: DataFrame, horizon: int = 1) -> DataFrame:
    """Return the model inputs, the same-day close as ``label``, and the forward-looking labels.

    The inputs are derived from that close, so a model trained on ``label`` is descriptive, not a forecast.
    """
    label = F.col("close").alias("label")
    return with_next_bar(features, horizon).select(
        *BAR_KEY, *MODEL_INPUTS, label, "next_close", "next_return"
    )


def find_crossovers(features: DataFrame) -> DataFrame:
    """Return the rows where the short SMA crosses the long SMA, or MACD crosses its signal line."""
    spreads = features.withColumns(
        {
            "sma": F.col("sma_20") - F.col("sma_50"),
            "macd": F.col("macd") - F.col("macd_signal"),
        }
    ).unpivot([*BAR_KEY, "close"], ["sma", "macd"], "kind", "gap")
    return (
        spreads.filter(F.abs("gap") > CROSSOVER_TOLERANCE)
        .withColumn("direction", F.when(F.col("gap") > 0, "up").otherwise("down"))
        .withColumn("before", F.lag("direction").over(history("kind")))
        .filter(F.col("direction") != F.col("before"))
        .select(*BAR_KEY, "kind", "direction", "close")
    )


def _with_short_windows(bars: DataFrame) -> DataFrame:
    return with_volatility(with_sma(with_returns(bars), SHORT_WINDOW)).drop(
        "price_change"
    )


def _map_series(
    bars: DataFrame, func: Callable[[pa.Table], Columns], new_cols: Sequence[str]
) -> DataFrame:
    schema = ", ".join(
        [bars.drop("symbol").schema.toDDL(), *(f"{name} double" for name in new_cols)]
    )
    return map_groups(
        bars, ["symbol"], lambda series: func(series.sort_by("date")), schema
    )


def _columns(series: pa.Table) -> Columns:
    return dict(zip(series.column_names, series.columns))
