"""Jobs that build portfolio-level reports from price history and holdings."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.columns import FEATURE_VALUE_COLUMNS, POSITION_KEY
from tickerloom.functions.statistics import PERIODS_PER_YEAR, RISK_FREE_RATE
from tickerloom.operators import decisions, historical_allocation, indicators, market
from tickerloom.operators.bars import filter_symbols
from tickerloom.operators.portfolios import with_portfolio_totals
from tickerloom.operators.series import pack_series
from tickerloom.operators.skew import skew_join
from tickerloom.plans.decisions import decide_market
from tickerloom.plans.inputs import read_bars, read_positions
from tickerloom.plans.training import MarketData
from tickerloom.runtime import run_concurrently, materialize
from tickerloom.sources.folders import (
    Output,
    Symbols,
    compute_fingerprint,
    read_input,
    to_symbol_df,
)

_REVIEW_COLUMNS = [
    *(
        "symbol",
        "n_pooled",
        "predicted_return",
        "increase_weights",
        "weight",
        "recommended_weight",
    ),
    *("hhi", "sharpe", "optimal_weight", "optimal_hhi", "optimal_sharpe"),
]


def risk_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    risk_free_rate: float = RISK_FREE_RATE,
    periods_per_year: int = PERIODS_PER_YEAR,
) -> DataFrame:
    """Report each portfolio's concentration, Sharpe ratio and maximum-Sharpe weights.

    Writes ``risk_report``, ``feature_correlation``, and ``unsolved_portfolios`` with the reason for each failure.
    """
    output = Output(spark, output_dir)
    sharpe_params = (risk_free_rate, periods_per_year)
    bars = materialize(read_bars(spark, input_dir))
    positions = read_positions(spark, input_dir)

    def publish_report() -> DataFrame:
        histories = materialize(pack_series(indicators.get_non_null_returns(bars)))
        risk, optimal_weights = historical_allocation.assess_portfolios(
            positions, histories, {"": "weight"}, *sharpe_params
        )
        positions_with_risk = skew_join(
            positions, risk.select("portfolio_id", "hhi", "sharpe"), ["portfolio_id"]
        )
        report = output.publish(
            "risk_report",
            positions_with_risk.join(optimal_weights, POSITION_KEY, "left"),
        )
        output.publish(
            "unsolved_portfolios",
            historical_allocation.find_unsolved_portfolios(risk, report),
        )
        return report.drop("converged")

    def publish_correlations() -> DataFrame:
        return output.publish(
            "feature_correlation",
            market.column_correlations(indicators.compute_features(bars)),
        )

    return run_concurrently(spark, publish_report, publish_correlations)[0]


def portfolio_review(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    risk_free_rate: float = RISK_FREE_RATE,
    periods_per_year: int = PERIODS_PER_YEAR,
    symbols: Symbols = None,
) -> DataFrame:
    """Generate per-symbol forecasts and decisions, and report portfolio risk at current, recommended and optimal weights.

    If given, ``symbols`` limits tuning and decisions; other positions are still included in the risk metrics.
    Writes the output tables of ``forecast_and_decide``, plus ``feature_correlation``, ``recommended_weights``,
    ``optimal_weights``, ``portfolio_review`` and, if ``symbols`` is omitted, ``market_bars``. Completed tables are
    reused on restart.
    """
    output = Output(spark, output_dir)
    sharpe_params = (risk_free_rate, periods_per_year)
    market_data, holdings = MarketData.of(spark, input_dir, symbols), read_input(
        spark, input_dir, "holdings"
    )
    label = compute_fingerprint(
        spark,
        input_dir,
        ["forest_grid", "sentiment_replies", "holdings"],
        market_data.label,
        *sharpe_params,
    )
    run_stage = output.stages(label)
    if symbols is None:
        market_data = market_data.with_stored_bars(output)

    def build_return_histories() -> DataFrame:
        bars = (
            filter_symbols(market_data.daily_bars(), holdings)
            if symbols is None
            else read_bars(spark, input_dir, holdings)
        )
        return pack_series(indicators.get_non_null_returns(bars))

    decisions_df, histories = run_concurrently(
        spark,
        lambda: decide_market(
            market_data, input_dir, output, symbols, FEATURE_VALUE_COLUMNS
        ),
        lambda: run_stage("return_histories", build_return_histories),
    )
    weights, _ = run_concurrently(
        spark,
        lambda: run_stage(
            "recommended_weights",
            lambda: decisions.recommend(read_positions(spark, input_dir), decisions_df),
        ),
        lambda: run_stage(
            "feature_correlation",
            lambda: market.column_correlations(output.table("split_features").read()),
        ),
    )
    weight_columns = {"": "weight", "recommended_": "recommended_weight"}
    get_assessment = cache(
        lambda: historical_allocation.assess_portfolios(
            weights, histories, weight_columns, *sharpe_params
        )
    )
    risk = run_stage("portfolio_risk", lambda: get_assessment().risk)
    optimal_weights = run_stage("optimal_weights", lambda: get_assessment().optima)
    return run_stage(
        "portfolio_review",
        lambda: _build_portfolio_review(weights, decisions_df, risk, optimal_weights),
    )


def watchlist_review(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    risk_free_rate: float = RISK_FREE_RATE,
    periods_per_year: int = PERIODS_PER_YEAR,
    symbols: Symbols = None,
) -> DataFrame:
    """Review each watchlist as an equal-weight portfolio, with decisions and recommended and maximum-Sharpe weights.

    If given, ``symbols`` is reviewed instead, as a single watchlist with ID 0. Only watchlist symbols are tuned.
    Writes the output tables of ``forecast_and_decide`` (with skipped symbols in ``untrained_symbols``), plus
    ``watchlist_correlations`` (one correlation matrix per watchlist), ``market_bars`` and ``watchlist_review``.
    """
    output = Output(spark, output_dir)
    sharpe_params = (risk_free_rate, periods_per_year)
    if symbols is None:
        watchlists = read_input(spark, input_dir, "watchlists")
    else:
        watchlists = to_symbol_df(spark, symbols).select(
            F.lit(0).cast("bigint"), "symbol"
        )
    watchlists = materialize(watchlists.toDF(*POSITION_KEY).distinct())
    watchlist_symbols = materialize(watchlists.select("symbol").distinct())
    market_data = MarketData.of(spark, input_dir, watchlist_symbols).with_stored_bars(
        output
    )
    decisions_df, histories = run_concurrently(
        spark,
        lambda: decide_market(
            market_data, input_dir, output, watchlist_symbols, FEATURE_VALUE_COLUMNS
        ),
        lambda: materialize(
            pack_series(indicators.get_non_null_returns(market_data.daily_bars()))
        ),
    )
    features = output.table("split_features").read()
    decisions_with_counts = decisions_df.join(
        features.filter("is_latest").select("symbol", "n_rows"), "symbol"
    )
    members = materialize(skew_join(watchlists, decisions_with_counts, ["symbol"]))
    members = materialize(
        with_portfolio_totals(
            members, weight=1 / F.count("*"), n_pooled=F.sum("n_rows")
        )
    )

    def publish_correlations() -> DataFrame:
        matrices = market.member_correlations(features, members, ["portfolio_id"])
        return output.publish(
            "watchlist_correlations",
            matrices.withColumnRenamed("portfolio_id", "watchlist_id"),
        )

    def publish_review() -> DataFrame:
        positions = members.select(*POSITION_KEY, "weight")
        risk, optimal_weights = historical_allocation.assess_portfolios(
            positions, histories, {"": "weight"}, *sharpe_params
        )
        review = (
            skew_join(members, risk, ["portfolio_id"])
            .join(
                decisions.recommend(positions, decisions_df).drop("weight"),
                POSITION_KEY,
            )
            .join(optimal_weights, POSITION_KEY, "left")
        )
        return output.publish(
            "watchlist_review",
            review.select(
                F.col("portfolio_id").alias("watchlist_id"), *_REVIEW_COLUMNS
            ),
        )

    return run_concurrently(spark, publish_review, publish_correlations)[0]


def _build_portfolio_review(
    positions: DataFrame,
    decisions_df: DataFrame,
    risk: DataFrame,
    optimal_weights: DataFrame,
) -> DataFrame:
    counts = (
        skew_join(positions, decisions_df, ["symbol"], "left")
        .groupBy("portfolio_id")
        .agg(
            F.count("*").alias("n_positions"),
            F.count("increase_weights").alias("n_decided"),
            F.count_if("increase_weights").alias("n_increase"),
        )
    )
    optimal_sharpe = optimal_weights.select("portfolio_id", "optimal_sharpe").distinct()
    return (
        counts.join(risk, "portfolio_id")
        .join(optimal_sharpe, "portfolio_id", "left")
        .select(
            *counts.columns,
            "hhi",
            "sharpe",
            "optimal_sharpe",
            "recommended_hhi",
            "recommended_sharpe",
        )
    )
