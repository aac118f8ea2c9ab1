"""Batch boundaries, arrival order and restarts must not change a stream's final output."""

import re

import numpy as np
import pytest

from tests.helpers import (
    assert_rows_equal,
    run_reference_query,
    make_price_rows,
    read_table,
    stopping_at,
    weekdays,
    write_tables,
)
from tickerloom.cli import JOBS
from tickerloom.sources.tables import Table
from tickerloom.streaming.prices import stream_indicators

# Per job: streaming inputs, static inputs, the last table written, and expected row counts of side tables.
STREAMING_CASES = {
    "stream_collect_prices": (
        ["feed_responses"],
        [],
        "load_log",
        {"stock_prices": 13, "quarantined_responses": 8},
    ),
    "stream_bar_upserts": (
        ["stock_prices"],
        [],
        "live_bars",
        {"live_undated_prices": 16},
    ),
    "stream_indicators": (["stock_prices"], [], "live_indicators", {}),
    "stream_headline_sentiment": (
        ["headlines"],
        ["lexicon"],
        "weekly_sentiment_headlines",
        {"late_headlines": 1},
    ),
    "stream_decisions": (
        ["sentiment_replies"],
        ["holdings"],
        "standing_verdicts",
        {"unusable_replies": 14},
    ),
    "stream_reply_matching": (
        ["headlines", "sentiment_replies"],
        [],
        "reply_matches",
        {},
    ),
}


def test_late_bar_can_remove_symbol_from_snapshot(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        stock_prices=make_price_rows("A", [float(bar) for bar in range(1, 70)], rank=1),
    )
    assert stream_indicators(spark, input_dir, tmp_path / "out").count() == 1
    write_tables(input_dir, stock_prices=make_price_rows("A", [None]))
    assert stream_indicators(spark, input_dir, tmp_path / "out").isEmpty()


@pytest.mark.parametrize(
    "stopped_table", ["live_indicator_states", "live_indicator_bars"]
)
def test_recovers_from_interrupted_batch_with_new_and_late_bars(
    spark, tmp_path, stopped_table
):
    closes = np.random.default_rng(0).uniform(5, 50, 90).tolist()
    on_time_rows = make_price_rows("A", closes)
    late_rows = make_price_rows("B", closes, rank=1)
    input_dir = write_tables(
        tmp_path / "in",
        stock_prices=on_time_rows[:80] + late_rows[:5] + late_rows[6:80],
    )
    stream_indicators(spark, input_dir, tmp_path / "out")
    correction = make_price_rows("B", [7.0], weekdays(70)[-1:])
    write_tables(
        input_dir,
        stock_prices=on_time_rows
        + late_rows
        + correction
        + make_price_rows("C", closes),
    )
    with stopping_at(stopped_table):
        stream_indicators(spark, input_dir, tmp_path / "out")
    assert_rows_equal(
        stream_indicators(spark, input_dir, tmp_path / "out"),
        run_reference_query(input_dir, "stream_indicators"),
    )
