"""Data quality checks for the raw price table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.columns import BAR_KEY, BAR_VALUE_COLUMNS, PRICE_COLUMNS
from tickerloom.functions.rolling import history
from tickerloom.functions.values import any_of, parse_iso_date
from tickerloom.operators.bars import (
    get_bar_keys,
    parse_price_rows,
    deduplicate_by_precedence,
)
from tickerloom.operators.ordering import with_previous_row
from tickerloom.runtime import materialize

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def count_quality_issues(prices: DataFrame) -> DataFrame:
    """Count duplicates, invalid dates, incomplete rows and invalid bars per symbol and feed."""
    has_nulls = any_of(F.isnull(name) for name in BAR_VALUE_COLUMNS)
    is_invalid = (
        (F.least(*PRICE_COLUMNS) <= 0)
        | (F.col("volume") < 0)
        | (F.col("high") < F.col("low"))
    )
    return (
        parse_price_rows(prices)
        .groupBy("symbol", "source_rank")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("ingest_seq").alias("n_loads"),
            F.count_if(F.isnull("date")).alias("n_bad_dates"),
            F.count_distinct("date").alias("n_dates"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            (F.count("date") - F.count_distinct("date")).alias("n_repeats"),
            F.count_if(has_nulls).alias("n_incomplete"),
            F.count_if(is_invalid).alias("n_impossible"),
        )
    )


def compare_feeds(prices: DataFrame) -> DataFrame:
    """Compare date coverage and closing prices between the two feeds for each symbol."""
    is_feed_a = F.col("source_rank") == 0
    is_feed_b = F.col("source_rank") == 1
    close_a, close_b = (
        F.max(F.when(is_feed, F.col("close"))) for is_feed in (is_feed_a, is_feed_b)
    )
    daily_comparison = (
        deduplicate_by_precedence(
            parse_price_rows(prices.filter(is_feed_a | is_feed_b)),
            [*BAR_KEY, "source_rank"],
        )
        .groupBy(BAR_KEY)
        .agg(
            F.bool_or(is_feed_a).alias("in_a"),
            F.bool_or(is_feed_b).alias("in_b"),
            F.abs(close_a - close_b).alias("gap"),
        )
    )
    return daily_comparison.groupBy("symbol").agg(
        F.count_if(F.col("in_a") & F.col("in_b")).alias("n_both"),
        F.count_if(~F.col("in_b")).alias("n_only_a"),
        F.count_if(~F.col("in_a")).alias("n_only_b"),
        F.count("gap").alias("n_compared"),
        F.count_if(F.col("gap") > 0).alias("n_differ"),
        F.avg("gap").alias("mean_abs_diff"),
        F.max("gap").alias("max_abs_diff"),
    )


def find_restatements(prices: DataFrame) -> DataFrame:
    """Return the closing prices that a feed changed between consecutive loads."""
    feed_bar_key = ["symbol", "source_rank", "date"]
    closes = parse_price_rows(prices).dropna(subset=["date", "close"])
    versions = closes.groupBy(*feed_bar_key, "ingest_seq").agg(
        F.min("close").alias("close")
    )
    n_loads = prices.agg(F.approx_count_distinct("ingest_seq")).first()[0]
    return (
        with_previous_row(versions, feed_bar_key, "ingest_seq", largest_group=n_loads)
        .filter(F.col("close") != F.col("previous.close"))
        .withColumns(
            {
                "previous_seq": F.col("previous.ingest_seq"),
                "previous_close": F.col("previous.close"),
            }
        )
        .drop("previous")
    )


def find_session_gaps(prices: DataFrame) -> DataFrame:
    """Return the ranges of trading sessions missing between consecutive bars of each symbol."""
    bar_keys = materialize(get_bar_keys(prices))
    # There is at most one session per calendar day, which bounds the size of the collected set and the broadcast.
    calendar = bar_keys.agg(F.array_sort(F.collect_set("date")).alias("dates"))
    sessions = calendar.select(
        "dates", F.posexplode("dates").alias("session", "date")
    ).select(
        "date",
        "session",
        F.get("dates", F.col("session") - 1).alias("day_before"),
        F.get("dates", F.col("session") + 1).alias("day_after"),
    )
    gaps = bar_keys.join(F.broadcast(sessions), "date").select(
        "symbol",
        F.lag("day_after").over(history()).alias("first_missing"),
        F.col("day_before").alias("last_missing"),
        (F.col("session") - F.lag("session").over(history()) - 1)
        .cast("bigint")
        .alias("n_sessions"),
    )
    return gaps.filter(F.col("n_sessions") > 0)


def compute_load_coverage(prices: DataFrame) -> DataFrame:
    """Count rows and estimate distinct symbols and bars per feed and load month, per feed, and overall.

    The table is scanned once; the totals merge the monthly HyperLogLog sketches.
    """
    bar_hash = F.when(parse_iso_date("date").isNotNull(), F.xxhash64("symbol", "date"))
    load_month = F.trunc(F.col("loaded_at").cast("date"), "month").alias("load_month")
    monthly_sketches = materialize(
        prices.groupBy("source_rank", load_month).agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64("symbol"), _SKETCH_BITS).alias("symbols"),
            F.hll_sketch_agg(bar_hash, _SKETCH_BITS).alias("bars"),
        )
    )
    agg_exprs = [
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("symbols")).alias("approx_symbols"),
        F.hll_sketch_estimate(F.hll_union_agg("bars")).alias("approx_bars"),
    ]
    by_feed = monthly_sketches.groupingSets(
        [["source_rank", "load_month"], ["source_rank"]], "source_rank", "load_month"
    )
    return by_feed.agg(*agg_exprs).unionByName(
        monthly_sketches.agg(*agg_exprs), allowMissingColumns=True
    )
