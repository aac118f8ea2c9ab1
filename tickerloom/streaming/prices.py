"""Structured Streaming jobs for feed responses and price rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerloom.columns import BAR_KEY
from tickerloom.operators import bars, running_indicators
from tickerloom.operators.pruning import prune_to_batch
from tickerloom.plans.loading import LOAD_LOG, append_load
from tickerloom.runtime import run_concurrently, materialize
from tickerloom.sources.folders import Output, stream_input
from tickerloom.sources.tables import Table
from tickerloom.streaming.batches import AVAILABLE_NOW, Pace, run_stream


def stream_collect_prices(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stream feed responses into the ``collect_prices`` tables and return the load log."""
    output = Output(spark, output_dir)
    stream = stream_input(spark, input_dir, "feed_responses", pace.files_per_batch)
    return run_stream(
        stream,
        lambda batch_df, batch_label: append_load(batch_df, output, batch_label),
        output,
        output.table(LOAD_LOG),
        pace,
    )


def stream_bar_upserts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert streaming prices into ``live_bars``, handling overlapping, duplicate and late-arriving rows.

    Rows with invalid dates are appended to ``live_undated_prices``.
    """
    output = Output(spark, output_dir)
    table = output.table("live_bars", BAR_KEY, order="date")

    def process_batch(prices: DataFrame, batch_label: str) -> None:
        run_concurrently(
            spark,
            lambda: table.upsert(_find_changed_bars(prices, table), batch_label),
            lambda: output.table("live_undated_prices").append(
                bars.get_invalid_date_rows(prices), batch_label
            ),
        )

    return run_stream(
        stream_input(spark, input_dir, "stock_prices", pace.files_per_batch),
        process_batch,
        output,
        table,
        pace,
    )


def stream_indicators(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each symbol's latest indicators into ``live_indicators`` as price rows arrive.

    Bars that extend a symbol's history are processed incrementally from its state in ``live_indicator_states``.
    A late or corrected bar affects every subsequent exponential moving average, so only that symbol is recomputed
    from ``live_indicator_bars``. Rows that neither add nor replace a bar, as in a reload, trigger no update.
    """
    output = Output(spark, output_dir)
    history_table = output.table("live_indicator_bars", BAR_KEY, order="symbol")
    state_table = output.table("live_indicator_states", ["symbol"])
    snapshot_table = output.table("live_indicators", ["symbol"])

    def process_batch(prices: DataFrame, batch_label: str) -> None:
        changed_bars = materialize(_find_changed_bars(prices, history_table))
        affected_symbols = changed_bars.select("symbol").distinct()
        bars_to_process = changed_bars
        resumable_states = running_indicators.create_empty_states(spark)
        if state_table.exists():
            resumable_states = materialize(
                running_indicators.filter_resumable_states(
                    state_table.read(), changed_bars
                )
            )
        if history_table.exists():
            bars_to_replay = bars.filter_symbols(
                history_table.read(),
                affected_symbols.join(resumable_states, "symbol", "left_anti"),
            )
            bars_to_process = bars_to_replay.join(
                changed_bars, BAR_KEY, "left_anti"
            ).unionByName(changed_bars)
        updated_states = materialize(
            running_indicators.advance(resumable_states, bars_to_process)
        )
        run_concurrently(
            spark,
            lambda: snapshot_table.upsert(
                running_indicators.get_latest_features(updated_states),
                batch_label,
                clearing=updated_states,
            ),
            lambda: state_table.upsert(updated_states, batch_label),
        )
        history_table.upsert(changed_bars, batch_label)

    return run_stream(
        stream_input(spark, input_dir, "stock_prices", pace.files_per_batch),
        process_batch,
        output,
        snapshot_table,
        pace,
    )


def _find_changed_bars(prices: DataFrame, table: Table) -> DataFrame:
    """Parse and deduplicate raw price rows, returning the bars that are new or supersede a stored bar."""
    incoming_bars = bars.deduplicate_by_precedence(bars.parse_price_rows(prices))
    if not table.exists():
        return incoming_bars
    incoming_bars = materialize(incoming_bars)
    stored_bars = (
        bars.filter_symbols(table.read(), incoming_bars)
        if table.order == "symbol"
        else table.read()
    )
    return bars.get_bars_to_upsert(
        incoming_bars, prune_to_batch(stored_bars, incoming_bars, BAR_KEY)
    )
