"""Readers for the cleaned views of the input tables that most jobs use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import indicators, replies
from tickerloom.operators.bars import daily_bars
from tickerloom.operators.forests import DEFAULT_GRID, Grid, grid_of
from tickerloom.operators.headlines import clean_headlines
from tickerloom.operators.portfolios import aggregate_positions
from tickerloom.operators.series import pack_series
from tickerloom.runtime import materialize
from tickerloom.sources.folders import Symbols, read_input
from tickerloom.sources.tables import Table


def read_bars(
    spark: SparkSession, input_dir: str, symbols: Symbols = None
) -> DataFrame:
    """Read prices, deduplicated to one bar per symbol and day."""
    return daily_bars(read_input(spark, input_dir, "stock_prices", symbols))


def read_returns(
    spark: SparkSession, input_dir: str, symbols: Symbols = None
) -> DataFrame:
    """Read the non-null daily returns."""
    return indicators.get_non_null_returns(read_bars(spark, input_dir, symbols))


def read_histories(
    spark: SparkSession, input_dir: str, symbols: Symbols = None
) -> DataFrame:
    """Read daily returns packed into one row per symbol, materialized for reuse."""
    return materialize(pack_series(read_returns(spark, input_dir, symbols)))


def read_features(
    spark: SparkSession, input_dir: str, symbols: Symbols = None
) -> DataFrame:
    """Read bars with their indicators, keeping only rows where every indicator is defined."""
    return indicators.compute_features(read_bars(spark, input_dir, symbols))


def read_positions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read holdings aggregated to one weight per portfolio and symbol, materialized for reuse."""
    return materialize(aggregate_positions(read_input(spark, input_dir, "holdings")))


def read_headlines(
    spark: SparkSession, input_dir: str, symbols: Symbols = None
) -> DataFrame:
    """Read deduplicated headlines that have both a date and text."""
    return clean_headlines(read_input(spark, input_dir, "headlines", symbols))


def read_verdicts(
    spark: SparkSession, input_dir: str, symbols: Symbols = None
) -> DataFrame:
    """Read the verdicts parsed from usable sentiment replies."""
    return replies.extract_verdicts(
        read_input(spark, input_dir, "sentiment_replies", symbols)
    )


def read_grid(spark: SparkSession, input_dir: str) -> Grid:
    """Read the hyperparameter grid from ``forest_grid``, which may be empty."""
    return grid_of(read_input(spark, input_dir, "forest_grid"))


def read_tuning_grid(spark: SparkSession, input_dir: str) -> Grid:
    """Read ``forest_grid`` for jobs that must produce a model, using the 108 default settings if it is missing or empty."""
    return (
        Table(spark, input_dir, "forest_grid").exists()
        and read_grid(spark, input_dir)
        or DEFAULT_GRID
    )
