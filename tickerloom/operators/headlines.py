"""Sentiment analysis requests and offline lexicon scoring for news headlines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.columns import BAR_KEY
from tickerloom.functions.text import sentiment_label, words
from tickerloom.operators.arrow import repartition_by_keys
from tickerloom.operators.ordering import with_range_slices
from tickerloom.operators.skew import MAX_BROADCAST_ROWS, broadcast_or_skew_join
from tickerloom.runtime import materialize

# Prompt prefix for every sentiment summary request.
REQUEST_PREFIX = (
    "Analyze the following news headlines and provide a market sentiment summary:"
)

# A (symbol, date) key with more text than this is sorted across multiple tasks.
_SORTED_BYTES_PER_TASK = 16 * 2**20


def clean_headlines(headlines: DataFrame) -> DataFrame:
    """Drop headlines with a null date or blank text, and deduplicate the rest."""
    return headlines.filter(F.isnotnull("date") & (F.trim("text") != "")).distinct()


def build_digests(
    headlines: DataFrame, key: Sequence[str] = tuple(BAR_KEY)
) -> DataFrame:
    """Build one ``request`` per key from its headlines, ordered by ID. Each group must fit in a single task."""
    return headlines.groupBy(*key).agg(
        F.count("*").alias("n_headlines"), _build_request("headline_id")
    )


def build_daily_digests(
    headlines: DataFrame, bytes_per_task: int = _SORTED_BYTES_PER_TASK
) -> DataFrame:
    """Clean raw headlines and build one digest per symbol and day, handling skewed keys.

    Skewed keys go through ``build_ordered_chunks``. A request is a single string, so one task still concatenates
    the chunks, and Spark limits the result to 2 GB. ``chat.summarize_days`` sends such days in parts instead.
    """
    # A struct join key is null-safe, so market-wide news (null symbol) still matches.
    keyed = headlines.withColumn("day", F.struct(*BAR_KEY))
    key_sizes = keyed.groupBy("day").agg(F.sum(F.octet_length("text")).alias("n_bytes"))
    skewed_keys = materialize(key_sizes.filter(F.col("n_bytes") > bytes_per_task))
    if skewed_keys.isEmpty():
        return build_digests(clean_headlines(headlines.repartition(*BAR_KEY)))

    skewed = broadcast_or_skew_join(
        keyed, skewed_keys, ["day"], "left_semi", MAX_BROADCAST_ROWS
    ).drop("day")
    non_skewed = broadcast_or_skew_join(
        keyed, skewed_keys, ["day"], "left_anti", MAX_BROADCAST_ROWS
    ).drop("day")
    chunks = build_ordered_chunks(materialize(clean_headlines(skewed)))
    skewed_digests = chunks.groupBy(BAR_KEY).agg(
        F.sum("n_headlines").alias("n_headlines"), _build_request("slice")
    )
    return build_digests(clean_headlines(non_skewed.repartition(*BAR_KEY))).union(
        skewed_digests
    )


def build_ordered_chunks(headlines: DataFrame) -> DataFrame:
    """Range-partition materialized headlines evenly and concatenate ``text`` per symbol, day and ``slice``."""
    key = [*BAR_KEY, "slice"]
    sliced = with_range_slices(
        headlines.select(*BAR_KEY, "headline_id", "text"), [*BAR_KEY, "headline_id"]
    )
    text = F.concat_ws("\n", _collect_sorted_texts("headline_id"))
    return (
        repartition_by_keys(sliced, key)
        .groupBy(key)
        .agg(F.count("*").alias("n_headlines"), text.alias("text"))
    )


def lexicon_scores(
    headlines: DataFrame,
    lexicon: DataFrame,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Sum the lexicon scores of headline words per symbol and day, and add a sentiment label as ``summary``."""
    tokens = headlines.select(
        *BAR_KEY,
        "headline_id",
        F.posexplode_outer(words("text")).alias("place", "word"),
    )
    scored = broadcast_or_skew_join(
        tokens, lexicon, ["word"], "left", max_broadcast_rows
    )
    totals = scored.groupBy(BAR_KEY).agg(
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("n_headlines"),
        F.count("score").alias("n_matches"),
        F.coalesce(F.sum("score"), F.lit(0)).alias("score"),
    )
    return totals.withColumn("summary", sentiment_label(F.col("score")))


def sum_sliding_windows(daily_scores: DataFrame, window_days: int) -> DataFrame:
    """Sum daily counts and scores over every non-empty sliding window of ``window_days`` calendar days."""
    window_starts = F.explode(F.sequence(F.date_sub("date", window_days - 1), "date"))
    return merge_window_totals(daily_scores.withColumn("window_start", window_starts))


def merge_window_totals(partial_totals: DataFrame) -> DataFrame:
    """Sum partial counts and scores per symbol and window."""
    sums = (F.sum(name).alias(name) for name in ("n_headlines", "score"))
    totals = partial_totals.groupBy("symbol", "window_start").agg(*sums)
    return totals.withColumn("summary", sentiment_label(F.col("score")))


def _collect_sorted_texts(order_by: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(order_by, "text")))["text"]


def _build_request(order_by: str) -> Column:
    return F.concat_ws(
        "\n", F.lit(REQUEST_PREFIX), _collect_sorted_texts(order_by)
    ).alias("request")
