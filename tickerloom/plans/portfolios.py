"""Jobs that measure portfolio concentration, risk and historical performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerloom.functions.statistics import PERIODS_PER_YEAR, RISK_FREE_RATE
from tickerloom.operators import estimates, indicators, performance, portfolios
from tickerloom.plans.inputs import read_bars, read_histories, read_positions
from tickerloom.sources.folders import read_input


def portfolio_hhi(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each portfolio's Herfindahl-Hirschman concentration index (HHI)."""
    return portfolios.compute_concentration(
        portfolios.aggregate_positions(read_input(spark, input_dir, "holdings"))
    )


def holdings_validation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check that each portfolio's weights are between 0 and 1, sum to 1 and refer to symbols with price data."""
    holdings = read_input(spark, input_dir, "holdings")
    return portfolios.validate_holdings(
        holdings, read_input(spark, input_dir, "stock_prices")
    )


def equal_weights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each portfolio's equal-weight allocation and the trades needed to rebalance to it."""
    return portfolios.with_equal_weights(read_positions(spark, input_dir))


def expected_returns(
    spark: SparkSession, input_dir: str, periods_per_year: int = PERIODS_PER_YEAR
) -> DataFrame:
    """Estimate each asset's annualized expected return and risk from its price history."""
    return performance.compute_annualized_moments(
        indicators.with_returns(read_bars(spark, input_dir)), periods_per_year
    )


def return_covariance(
    spark: SparkSession, input_dir: str, periods_per_year: int = PERIODS_PER_YEAR
) -> DataFrame:
    """Compute each portfolio's annualized return covariance matrix over the dates common to all its holdings."""
    positions = read_positions(spark, input_dir)
    return performance.compute_covariance_entries(
        positions, read_histories(spark, input_dir), periods_per_year
    )


def portfolio_sharpe(
    spark: SparkSession, input_dir: str, risk_free_rate: float = RISK_FREE_RATE
) -> DataFrame:
    """Compute each portfolio's expected return, variance and Sharpe ratio from the supplied estimates."""
    return estimates.estimate_risk(
        read_positions(spark, input_dir),
        read_input(spark, input_dir, "return_estimates"),
        read_input(spark, input_dir, "covariance_estimates"),
        risk_free_rate=risk_free_rate,
    )


def risk_contributions(
    spark: SparkSession, input_dir: str, periods_per_year: int = PERIODS_PER_YEAR
) -> DataFrame:
    """Compute each position's contribution to its portfolio's variance."""
    positions = read_positions(spark, input_dir)
    return performance.compute_variance_contributions(
        positions, read_histories(spark, input_dir), periods_per_year
    )


def portfolio_performance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backtest each portfolio's current weights, reporting daily return, growth and drawdown."""
    return performance.compute_growth_and_drawdown(
        read_positions(spark, input_dir), read_histories(spark, input_dir)
    )


def concentration_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each portfolio's monthly concentration drift, assuming no rebalancing."""
    return performance.compute_buy_and_hold_concentration(
        read_positions(spark, input_dir), read_bars(spark, input_dir)
    )
