"""Indicators computed incrementally from state must match a full recomputation."""

import numpy as np
from pyspark.sql import functions as F

from tests.helpers import (
    assert_rows_equal,
    run_reference_query,
    make_price_rows,
    weekdays,
    write_tables,
)
from tickerloom.kernels.averages import ema, resume_ema
from tickerloom.operators import bars
from tickerloom.operators.indicators import LONG_WINDOW, SHORT_WINDOW
from tickerloom.operators.running_indicators import (
    advance,
    get_latest_features,
    create_empty_states,
    filter_resumable_states,
)
from tickerloom.runtime import materialize_parquet
from tickerloom.sources.folders import read_input

N_DAYS = 220


def make_price_histories():
    """Build synthetic price rows with gaps, trading halts and zeros at batch boundaries."""
    closes = np.random.default_rng(5).uniform(5, 50, N_DAYS).tolist()

    def replace_closes(indices, value):
        return [value if i in indices else close for i, close in enumerate(closes)]

    closes_by_symbol = {
        "PLAIN": closes,
        "HOLES": replace_closes({9, 68, 99, 150}, None),
        "SILENT": replace_closes(range(75, 135), None),
        "UNKNOWN": replace_closes(range(30), None),
        "HALTED": replace_closes(range(80, 140), 7.0),
        "ZERO": replace_closes({67, 129}, 0.0),
        "DELISTED": closes[:72],
        "YOUNG": closes[:40],
    }
    rows = [
        row
        for symbol, symbol_closes in closes_by_symbol.items()
        for row in make_price_rows(symbol, symbol_closes)
    ]
    thinly_traded_rows = enumerate(make_price_rows("THIN", closes))
    return rows + [
        (*row[:6], None, *row[7:]) if i % 3 else row for i, row in thinly_traded_rows
    ]


def test_incremental_indicators_match_full_recompute_after_each_batch(spark, tmp_path):
    rows, days, states_df = (
        make_price_histories(),
        weekdays(N_DAYS),
        create_empty_states(spark),
    )
    bars_df = materialize_parquet(
        bars.daily_bars(
            read_input(spark, write_tables(tmp_path, stock_prices=rows), "stock_prices")
        )
    )
    batch_ends = [10, 68, 69, 100, 130, 156, N_DAYS]
    for start, end in zip([0, *batch_ends], batch_ends):
        states_df = materialize_parquet(
            advance(
                states_df,
                bars_df.filter(F.col("date").between(days[start], days[end - 1])),
            )
        )
        reference_dir = write_tables(
            tmp_path / str(end),
            stock_prices=[row for row in rows if row[1] <= str(days[end - 1])],
        )
        assert_rows_equal(
            get_latest_features(states_df),
            run_reference_query(reference_dir, "stream_indicators"),
        )
    assert get_latest_features(states_df).count() == 8
    assert (
        states_df.agg(F.max(F.size("recent"))).first()[0] <= SHORT_WINDOW + LONG_WINDOW
    )

    incoming_df = spark.createDataFrame(
        [(symbol, days[71]) for symbol in ("DELISTED", "YOUNG", "NEW")],
        ["symbol", "date"],
    )
    assert [
        row.symbol for row in filter_resumable_states(states_df, incoming_df).collect()
    ] == ["YOUNG"]


def test_ema_resumes_from_any_index_including_gaps():
    values = np.array([np.nan, 3, 5, np.nan, np.nan, 4, 9, np.nan, 1])
    expected = ema(values, 4)
    for n_processed in range(len(values)):
        resumed = resume_ema(
            values,
            4,
            np.arange(len(values)) < n_processed,
            expected[n_processed - 1] if n_processed else None,
        )
        np.testing.assert_array_equal(resumed[n_processed:], expected[n_processed:])
