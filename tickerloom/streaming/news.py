"""Streaming jobs for headlines and sentiment replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.columns import BAR_KEY, POSITION_KEY
from tickerloom.operators import headlines, replies
from tickerloom.operators.pruning import prune_to_batch
from tickerloom.operators.skew import skew_join
from tickerloom.plans.inputs import read_positions
from tickerloom.runtime import run_concurrently, materialize
from tickerloom.sources.folders import Output, read_input, stream_input
from tickerloom.sources.tables import Table
from tickerloom.streaming.batches import AVAILABLE_NOW, Pace, run_stream

_WINDOW_DAYS = 7
_LATE_AFTER_DAYS = 2
_WINDOW_KEY = ["symbol", "window_start"]


def stream_headline_sentiment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each symbol's lexicon sentiment over seven-day sliding windows in ``weekly_sentiment``.

    Headlines are deduplicated. Those received more than two days after their date go to ``late_headlines``.
    """
    output = Output(spark, output_dir)
    lexicon = read_input(spark, input_dir, "lexicon")
    sentiment_table = output.table(
        "weekly_sentiment", _WINDOW_KEY, order="window_start"
    )
    seen_table = output.table("weekly_sentiment_headlines", order="date")
    is_late = F.datediff(F.col("received_at").cast("date"), "date") > _LATE_AFTER_DAYS

    def upsert_window_totals(on_time_headlines: DataFrame, label: str) -> None:
        totals = headlines.sum_sliding_windows(
            headlines.lexicon_scores(on_time_headlines, lexicon), _WINDOW_DAYS
        )
        if sentiment_table.exists():
            totals = materialize(totals)
            join_key = F.struct(*_WINDOW_KEY)
            existing_df = prune_to_batch(
                sentiment_table.read(), totals, _WINDOW_KEY, "window_start"
            )
            previous_totals = existing_df.join(
                totals.select(join_key.alias("touched")),
                join_key == F.col("touched"),
                "left_semi",
            )
            totals = headlines.merge_window_totals(totals.unionByName(previous_totals))
        sentiment_table.upsert(totals, label)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        new_headlines = _filter_new_headlines(
            headlines.clean_headlines(batch_df), seen_table
        )
        run_concurrently(
            spark,
            lambda: upsert_window_totals(new_headlines.filter(~is_late), label),
            lambda: output.table("late_headlines").append(
                new_headlines.filter(is_late), label
            ),
        )
        seen_table.append(new_headlines.select("headline_id", "date"), label)

    return run_stream(
        stream_input(spark, input_dir, "headlines", pace.files_per_batch),
        process_batch,
        output,
        sentiment_table,
        pace,
    )


def stream_decisions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each position's increase/decrease signal in ``position_signals``.

    Unusable replies are appended to ``unusable_replies``.
    """
    output = Output(spark, output_dir)
    positions = read_positions(spark, input_dir)
    signals_table = output.table("position_signals", POSITION_KEY)
    verdicts_table = output.table("standing_verdicts", ["symbol"])

    def update_signals(batch_df: DataFrame, label: str) -> None:
        new_verdicts = replies.get_latest_verdicts(replies.extract_verdicts(batch_df))
        if verdicts_table.exists():
            joined_df = new_verdicts.join(
                verdicts_table.read().select(
                    "symbol", replies.recency_struct().alias("held")
                ),
                "symbol",
                "left",
            )
            new_verdicts = joined_df.filter(
                F.isnull("held") | (replies.recency_struct() > F.col("held"))
            ).drop("held")
        new_verdicts = materialize(new_verdicts)
        signal_updates = skew_join(
            positions,
            new_verdicts,
            ["symbol"],
            "inner" if signals_table.exists() else "left",
        ).select(
            *POSITION_KEY,
            "weight",
            "reply_id",
            F.col("date").alias("sentiment_date"),
            "increase_weights",
        )
        signals_table.upsert(signal_updates.fillna(False, "increase_weights"), label)
        verdicts_table.upsert(new_verdicts, label)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        unusable_df = (
            replies.parse_replies(batch_df)
            .filter(~F.col("usable"))
            .select(batch_df.columns)
        )
        run_concurrently(
            spark,
            lambda: update_signals(batch_df, label),
            lambda: output.table("unusable_replies").append(unusable_df, label),
        )

    return run_stream(
        stream_input(spark, input_dir, "sentiment_replies", pace.files_per_batch),
        process_batch,
        output,
        signals_table,
        pace,
    )


def stream_reply_matching(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Match each headline to the first usable reply within one day and upsert into ``reply_matches``.

    A stream-stream join would delay unmatched headlines and drop rows older than the watermark. Instead,
    both streams are persisted on arrival and each batch recomputes matches for the affected symbols and dates.
    """
    output = Output(spark, output_dir)
    matches_table = output.table("reply_matches", ["headline_id"])
    headlines_table = output.table("reply_matches_headlines", order="date")
    verdicts_table = output.table("reply_matches_verdicts", order="date")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        batch_headlines = (
            batch_df.select("headline_id", *BAR_KEY, "received_at").dropna().distinct()
        )
        run_concurrently(
            spark,
            lambda: headlines_table.append(
                _filter_new_headlines(batch_headlines, headlines_table), label
            ),
            lambda: verdicts_table.append(
                replies.extract_verdicts(batch_df.filter(F.isnotnull("reply_id"))),
                label,
            ),
        )
        join_inputs = [headlines_table.read(), verdicts_table.read()]
        if matches_table.exists():
            batch_keys = materialize(batch_df.select(BAR_KEY).distinct())
            join_inputs = [
                materialize(
                    skew_join(
                        prune_to_batch(df, batch_keys, BAR_KEY),
                        batch_keys,
                        BAR_KEY,
                        "left_semi",
                    )
                )
                for df in join_inputs
            ]
        matches_table.upsert(replies.join_first_verdicts(*join_inputs), label)

    headline_stream = stream_input(
        spark, input_dir, "headlines", pace.files_per_batch
    ).drop("text")
    reply_stream = stream_input(
        spark, input_dir, "sentiment_replies", pace.files_per_batch
    )
    return run_stream(
        headline_stream.unionByName(reply_stream, allowMissingColumns=True),
        process_batch,
        output,
        matches_table,
        pace,
    )


def _filter_new_headlines(df: DataFrame, seen_table: Table) -> DataFrame:
    """Deduplicate headlines against previous batches by ``headline_id``."""
    df = materialize(df)
    if not seen_table.exists():
        return df
    return materialize(
        df.join(
            prune_to_batch(seen_table.read(), df, ["headline_id"]),
            "headline_id",
            "left_anti",
        )
    )
