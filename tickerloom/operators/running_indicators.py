"""Update features incrementally from a small per-symbol state, without rereading the full history.

Each state holds the lookback bars for the trailing windows, the four current EMA values, and the symbol's
latest feature row. New bars use the same windows as ``indicators.compute_features``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.columns import BAR_COLUMNS, FEATURE_VALUE_COLUMNS
from tickerloom.kernels.averages import FAST_SPAN, SIGNAL_SPAN, SLOW_SPAN, resume_ema
from tickerloom.operators.arrow import Columns, map_cogroups, create_literal_dataframe
from tickerloom.operators.indicators import (
    LONG_WINDOW,
    SHORT_WINDOW,
    with_feature_windows,
)

_EMA_COLUMNS = ["short_ema", "fast_ema", "slow_ema", "signal_ema"]
_FEATURE_ROW_SCHEMA = ", ".join(
    f"{name}: {'bigint' if name == 'volume' else 'double'}"
    for name in FEATURE_VALUE_COLUMNS
)
_STATE_SCHEMA = ", ".join(
    [
        "symbol string, last_date date, recent array<struct<date: date, close: double, kept: boolean>>",
        *(f"{name} double" for name in _EMA_COLUMNS),
        f"n_feature_rows bigint, latest struct<date: date, {_FEATURE_ROW_SCHEMA}>",
    ]
)
_INITIAL_STATE = dict.fromkeys([*_EMA_COLUMNS, "latest"]) | {"n_feature_rows": 0}


def create_empty_states(spark: SparkSession) -> DataFrame:
    """Create an empty DataFrame with the state schema."""
    return create_literal_dataframe(spark, [], _STATE_SCHEMA)


def filter_resumable_states(states: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the states of symbols that appear in ``bars`` only with dates after the state's ``last_date``."""
    first_dates = bars.groupBy("symbol").agg(F.min("date").alias("first_date"))
    return (
        states.join(first_dates, "symbol")
        .filter(F.col("first_date") > F.col("last_date"))
        .drop("first_date")
    )


def advance(states: DataFrame, bars: DataFrame) -> DataFrame:
    """Update the states with ``bars``. Pass only newer bars for symbols with a state, and full history otherwise."""
    combined_bars = bars.select(BAR_COLUMNS).unionByName(
        states.select("symbol", F.inline("recent")), allowMissingColumns=True
    )
    return map_cogroups(
        with_feature_windows(combined_bars),
        states.drop("recent"),
        ["symbol"],
        _compute_next_state,
        _STATE_SCHEMA,
    )


def get_latest_features(states: DataFrame) -> DataFrame:
    """Return each symbol's latest feature row and ``n_feature_rows``, omitting symbols still in the warm-up period."""
    return states.filter(F.isnotnull("latest")).select(
        "symbol", "latest.*", "n_feature_rows"
    )


def _compute_next_state(series: pa.Table, states: pa.Table) -> Columns:
    series, (state,) = series.sort_by("date"), states.to_pylist() or [_INITIAL_STATE]
    closes = series["close"].to_numpy()
    is_kept = series["kept"].to_numpy()
    is_processed = series["date"].to_numpy() <= np.datetime64(
        state.get("last_date"), "D"
    )

    short_ema = resume_ema(closes, SHORT_WINDOW, is_processed, state["short_ema"])
    fast_ema = resume_ema(
        closes[is_kept], FAST_SPAN, is_processed[is_kept], state["fast_ema"]
    )
    slow_ema = resume_ema(
        closes[is_kept], SLOW_SPAN, is_processed[is_kept], state["slow_ema"]
    )
    signal_ema = resume_ema(
        fast_ema - slow_ema, SIGNAL_SPAN, is_processed[is_kept], state["signal_ema"]
    )

    rows = series.filter(is_kept)
    for name, values in {
        "ema_20": short_ema[is_kept],
        "macd": fast_ema - slow_ema,
        "macd_signal": signal_ema,
    }.items():
        rows = rows.append_column(name, pa.array(values))
    is_incomplete = np.any(
        [np.isnan(rows[name].to_numpy()) for name in FEATURE_VALUE_COLUMNS], axis=0
    )
    new_features = rows.filter(~is_incomplete & ~is_processed[is_kept]).select(
        ["date", *FEATURE_VALUE_COLUMNS]
    )
    lookback_bars = series.select(["date", "close", "kept"]).take(
        _lookback_mask(closes, is_kept)
    )
    return {
        "symbol": series["symbol"][0],
        "last_date": series["date"][-1],
        "recent": pa.ListArray.from_arrays(
            [0, len(lookback_bars)], lookback_bars.to_struct_array().combine_chunks()
        ),
        **{
            name: values[-1]
            for name, values in zip(
                _EMA_COLUMNS, [short_ema, fast_ema, slow_ema, signal_ema]
            )
            if len(values)
        },
        "n_feature_rows": state["n_feature_rows"] + len(new_features),
        "latest": (
            new_features[-1:].to_pylist()[0] if len(new_features) else state["latest"]
        ),
    }


def _lookback_mask(closes: np.ndarray, is_kept: np.ndarray) -> np.ndarray:
    """Return the indices of bars that later updates need: both windows, and all bars from the last non-NaN close on."""
    start_index = min(
        [max(len(closes) - SHORT_WINDOW, 0), *np.flatnonzero(~np.isnan(closes))[-1:]]
    )
    return np.union1d(
        np.flatnonzero(is_kept)[-LONG_WINDOW:], np.arange(start_index, len(closes))
    )
