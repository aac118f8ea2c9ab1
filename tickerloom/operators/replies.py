"""Parse a chat model's sentiment replies and join them to bars and headlines."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.columns import BAR_KEY
from tickerloom.functions.rolling import history
from tickerloom.functions.text import (
    is_positive_summary,
    extract_reply_summary,
    parse_json_with_checksum,
)
from tickerloom.operators.skew import skew_join


def parse_replies(replies: DataFrame) -> DataFrame:
    """Parse each reply and add its ``summary`` and the ``usable`` and ``increase_weights`` flags."""
    summary = F.col("summary")
    return (
        replies.withColumn("sealed", parse_json_with_checksum("body"))
        # The explode blocks predicate pushdown, which would duplicate the parsing in downstream filters.
        .select(
            *replies.columns,
            F.explode(F.array(extract_reply_summary("body", "sealed"))).alias(
                "summary"
            ),
        ).withColumns(
            {
                "usable": summary.isNotNull(),
                "increase_weights": is_positive_summary(summary),
            }
        )
    )


def extract_verdicts(replies: DataFrame) -> DataFrame:
    """Return the usable replies without their text columns."""
    return (
        parse_replies(replies)
        .filter("usable")
        .select(*BAR_KEY, "replied_at", "reply_id", "increase_weights")
    )


def recency_struct() -> Column:
    """Build a verdict struct that sorts by the date it refers to, then by reply timestamp and ID."""
    return F.struct("date", "replied_at", "reply_id", "increase_weights")


def get_latest_verdicts(
    verdicts: DataFrame, group_cols: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Return the latest verdict per symbol, or per symbol and date, depending on ``group_cols``."""
    return (
        verdicts.groupBy(*group_cols)
        .agg(F.max(recency_struct()).alias("latest"))
        .select("symbol", "latest.*")
    )


def join_verdicts_as_of(bars: DataFrame, verdicts: DataFrame) -> DataFrame:
    """As-of join each bar to the latest verdict available by the end of its day.

    Verdicts are deduplicated to one per symbol and availability date, then unioned with the bars and
    forward-filled with a running maximum. The number of calendar days bounds each symbol's window partition.
    """
    available_date = F.greatest("date", F.col("replied_at").cast("date"))
    daily_verdicts = verdicts.groupBy("symbol", available_date.alias("date")).agg(
        F.max(recency_struct()).alias("verdict")
    )
    timeline = bars.select(BAR_KEY).unionByName(
        daily_verdicts, allowMissingColumns=True
    )
    return (
        timeline.withColumn("known", F.max("verdict").over(history()))
        .filter(F.isnull("verdict"))
        .select(
            *BAR_KEY,
            "known.reply_id",
            F.datediff("date", "known.date").alias("age_days"),
            F.coalesce("known.increase_weights", F.lit(False)).alias(
                "increase_weights"
            ),
        )
    )


def find_unanswered_days(headlines: DataFrame, replies: DataFrame) -> DataFrame:
    """Return the symbols and dates where a headline has no usable reply at or after its arrival, with the reason."""
    reply_stats = (
        parse_replies(replies)
        .groupBy(BAR_KEY)
        .agg(
            F.count("*").alias("n_replies"),
            F.max(F.when(F.col("usable"), F.col("replied_at"))).alias("answered_at"),
        )
    )
    is_unanswered = F.isnull("answered_at") | (
        F.col("received_at") > F.col("answered_at")
    )
    reason = (
        F.when(F.col("n_replies") == 0, "unasked")
        .when(F.isnull("answered_at"), "failed")
        .otherwise("outdated")
    )
    return (
        skew_join(headlines.filter(F.isnotnull("symbol")), reply_stats, BAR_KEY, "left")
        .fillna(0, "n_replies")
        .groupBy(*BAR_KEY, "n_replies", "answered_at")
        .agg(
            F.count("*").alias("n_headlines"),
            F.count_if(is_unanswered).alias("n_unseen"),
        )
        .filter(F.col("n_unseen") > 0)
        .select(
            *BAR_KEY, "n_headlines", "n_replies", "n_unseen", reason.alias("reason")
        )
    )


def compute_monthly_agreement(scores: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Compute monthly agreement between the daily lexicon ``scores`` and the chat model on increasing weights."""
    lexicon_positive = is_positive_summary(F.col("summary"))
    model_positive = F.col("increase_weights")
    return (
        scores.join(get_latest_verdicts(verdicts, BAR_KEY), BAR_KEY)
        .groupBy(F.trunc("date", "month").alias("month_start"))
        .agg(
            F.count_if(lexicon_positive & model_positive).alias("n_both"),
            F.count_if(lexicon_positive & ~model_positive).alias("n_only_lexicon"),
            F.count_if(~lexicon_positive & model_positive).alias("n_only_model"),
            F.count_if(~lexicon_positive & ~model_positive).alias("n_neither"),
            (F.count_if(lexicon_positive == model_positive) / F.count("*")).alias(
                "agreement"
            ),
        )
    )


def join_first_verdicts(
    headlines: DataFrame,
    verdicts: DataFrame,
    tolerance: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Join each headline to the next verdict for its symbol and date, at most ``tolerance`` later.

    A range join would pair every headline on a busy day with every reply. Instead, distinct timestamps are
    bucketed by minute: the next reply is either later in the same bucket or the first in a later bucket.
    """
    reply = F.struct("replied_at", "reply_id")
    events = headlines.select(*BAR_KEY, F.col("received_at").alias("at")).unionByName(
        verdicts.select(
            *BAR_KEY, F.col("replied_at").alias("at"), reply.alias("reply")
        ),
        allowMissingColumns=True,
    )
    minute = (F.col("at") - F.col("date").cast("timestamp_ntz")).cast("interval minute")
    event_times = (
        events.groupBy(*BAR_KEY, "at")
        .agg(F.min("reply").alias("reply"))
        .withColumn("minute", minute)
    )

    later_minutes_window = (
        Window.partitionBy(BAR_KEY)
        .orderBy(F.desc("minute"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    minute_buckets = event_times.groupBy(*BAR_KEY, "minute").agg(
        F.min(F.min("reply")).over(later_minutes_window).alias("later")
    )
    next_in_minute = F.min("reply").over(
        Window.partitionBy(*BAR_KEY, "minute").orderBy(F.desc("at"))
    )
    next_replies = event_times.join(minute_buckets, [*BAR_KEY, "minute"]).select(
        *BAR_KEY,
        F.col("at").alias("received_at"),
        F.coalesce(next_in_minute, "later").alias("next"),
    )

    latency = F.col("next.replied_at") - F.col("received_at")
    joined = skew_join(
        headlines,
        next_replies.filter(latency <= F.lit(tolerance)),
        [*BAR_KEY, "received_at"],
        "left",
    )
    return joined.select(
        "headline_id",
        *BAR_KEY,
        "next.reply_id",
        latency.cast("bigint").alias("wait_seconds"),
    )
