"""Jobs that extract, clean and audit the price table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerloom.columns import BAR_KEY
from tickerloom.operators import bars, quality
from tickerloom.runtime import run_concurrently
from tickerloom.sources.folders import Output, read_input
from tickerloom.sources.schemas import SCHEMAS
from tickerloom.sources.tables import Table


def scan_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the raw price rows for symbols on any watchlist."""
    return bars.filter_symbols(
        read_input(spark, input_dir, "stock_prices"),
        read_input(spark, input_dir, "watchlists"),
    )


def dedup_bars(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate to one bar per symbol and day. Writes ``bars``, and rows with invalid dates to ``undated_prices``."""
    prices = read_input(spark, input_dir, "stock_prices")
    output = Output(spark, output_dir)
    deduplicated_bars, _ = run_concurrently(
        spark,
        lambda: output.publish("bars", bars.daily_bars(prices)),
        lambda: output.publish("undated_prices", bars.get_invalid_date_rows(prices)),
    )
    return deduplicated_bars


def compact_prices(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the price table, keeping each distinct row once with its occurrence count.

    If the input and output folders are the same, the result atomically replaces all appended data files.
    No cleaning is applied, so the daily bars are unchanged and later loads can append as usual.
    """
    source = Table(spark, input_dir, "stock_prices")
    target = Output(spark, output_dir).table("stock_prices", BAR_KEY, order="symbol")
    compacted = bars.collapse_duplicates(
        source.read(SCHEMAS["stock_prices"], optional="n_copies bigint")
    )
    return (
        target.compact(compacted)
        if target.path == source.path
        else target.replace(compacted)
    )


def price_quality_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count duplicates, invalid dates, missing values and invalid bars per symbol and feed."""
    return quality.count_quality_issues(read_input(spark, input_dir, "stock_prices"))


def feed_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare date coverage and closing prices across feeds for each symbol."""
    return quality.compare_feeds(read_input(spark, input_dir, "stock_prices"))


def price_restatements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find closing prices that a feed restated in a later load, which keep-first deduplication would hide."""
    return quality.find_restatements(read_input(spark, input_dir, "stock_prices"))


def missing_sessions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find gaps in each symbol's history, which make row-based indicator windows span more days."""
    return quality.find_session_gaps(read_input(spark, input_dir, "stock_prices"))


def approx_load_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct symbol and bar counts per feed and month to show how much of the table is duplicated."""
    return quality.compute_load_coverage(read_input(spark, input_dir, "stock_prices"))
