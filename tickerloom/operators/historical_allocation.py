"""Risk and maximum-Sharpe weights with returns and covariances estimated from the price history.

A sample covariance matrix is singular unless there are more days than members. Large portfolios that fail this check
are unsolvable and never loaded into one task, so group size is bounded by the block size or the number of trading days.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.columns import POSITION_KEY
from tickerloom.functions.statistics import (
    PERIODS_PER_YEAR,
    RISK_FREE_RATE,
    sharpe_ratio,
)
from tickerloom.kernels.moments import align_series, center_rows
from tickerloom.kernels.weights import DenseCovariance, max_sharpe, is_positive_definite
from tickerloom.operators.arrow import Columns, map_groups, repartition_by_keys
from tickerloom.operators.correlation import MIN_SHARED_DAYS
from tickerloom.operators.performance import (
    compute_portfolio_variances,
    aggregate_common_days,
    compute_weighted_means,
)
from tickerloom.operators.portfolios import split_by_size
from tickerloom.operators.series import MEMBERS_PER_BLOCK, with_series
from tickerloom.operators.skew import skew_join
from tickerloom.runtime import materialize

_OPTIMUM_COLUMNS = ["optimal_weight", "optimal_hhi", "optimal_sharpe"]
_QUARTER_SCHEMA = (
    "quarter_start date, n_members bigint, n_train bigint, n_days bigint, "
    "equal_return double, hhi double, optimal_return double"
)


class PortfolioAssessment(NamedTuple):
    """Per-portfolio ``risk`` metrics, and ``optima`` with one row per position of each solvable portfolio."""

    risk: DataFrame
    optima: DataFrame


def assess_portfolios(
    positions: DataFrame,
    packed: DataFrame,
    weightings: dict[str, str],
    risk_free_rate: float = RISK_FREE_RATE,
    periods_per_year: int = PERIODS_PER_YEAR,
    block_size: int = MEMBERS_PER_BLOCK,
) -> PortfolioAssessment:
    """Compute each portfolio's optimal weights, and its ``<prefix>hhi`` and ``<prefix>sharpe`` per weighting.

    ``weightings`` maps prefixes to weight columns. Each position's series is shuffled once: to the task that
    evaluates and optimizes its portfolio or, for large unsolvable portfolios, to a block for partial aggregation.
    """

    def evaluate_portfolio(members: pa.Table) -> Columns:
        members = members.sort_by("symbol")
        _, series = align_series(members["series"])
        common_returns = series[:, ~np.isnan(series).any(axis=0)]
        result = {"symbol": members["symbol"], "n_days": common_returns.shape[1]}
        if result["n_days"] > 1:
            for prefix, name in weightings.items():
                result[f"{prefix}variance"] = periods_per_year * np.var(
                    members[name].to_numpy() @ common_returns, ddof=1
                )
        if (
            result["n_days"] > len(members)
            and (cov := _covariance(common_returns, periods_per_year)) is not None
        ):
            excess = periods_per_year * np.nanmean(series, axis=1) - risk_free_rate
            weights, result["converged"] = max_sharpe(cov, excess)
            result.update(
                zip(
                    _OPTIMUM_COLUMNS,
                    [
                        weights,
                        weights @ weights,
                        weights @ excess / np.sqrt(cov.variance(weights)),
                    ],
                )
            )
        return result

    means = materialize(
        compute_weighted_means(positions, packed, weightings, periods_per_year)
    )
    large_ids = means.filter(
        F.col("n_members") > F.greatest("fewest_returns", F.lit(block_size))
    ).select("portfolio_id")
    has_large = not large_ids.isEmpty()
    eligible_positions = (
        skew_join(positions, large_ids, ["portfolio_id"], "left_anti")
        if has_large
        else positions
    )
    members = with_series(
        eligible_positions.select(*POSITION_KEY, *weightings.values()),
        packed,
        "left",
        keys=positions,
    )

    variance_cols = [f"{prefix}variance" for prefix in weightings]
    schema = "symbol string, n_days bigint, converged boolean" + "".join(
        f", {n} double" for n in variance_cols + _OPTIMUM_COLUMNS
    )
    metrics = materialize(
        map_groups(
            repartition_by_keys(members, ["portfolio_id"]),
            ["portfolio_id"],
            evaluate_portfolio,
            schema,
        )
    )
    moments = metrics.select("portfolio_id", "n_days", *variance_cols).distinct()
    if has_large:
        large_positions = materialize(
            skew_join(positions, large_ids, ["portfolio_id"], "left_semi")
        )
        moments = moments.unionByName(
            compute_portfolio_variances(
                large_positions, packed, weightings, periods_per_year
            )
        )

    sharpe_ratios = {
        f"{prefix}sharpe": sharpe_ratio(
            F.col(f"{prefix}return"), F.col(f"{prefix}variance"), risk_free_rate
        )
        for prefix in weightings
    }
    risk = (
        means.join(moments, "portfolio_id", "left")
        .fillna(0, "n_days")
        .withColumns(sharpe_ratios)
    )
    return PortfolioAssessment(
        risk,
        metrics.dropna(subset="converged").select(
            *POSITION_KEY, *_OPTIMUM_COLUMNS, "converged"
        ),
    )


def find_unsolved_portfolios(risk: DataFrame, optima: DataFrame) -> DataFrame:
    """Return the portfolios that ``assess_portfolios`` could not optimize, each with a failure ``reason``."""
    convergence = optima.groupBy("portfolio_id").agg(
        F.bool_and("converged").alias("converged")
    )
    reason = (
        F.when(F.col("fewest_returns") == 0, "member_without_returns")
        .when(F.col("n_days") <= F.col("n_members"), "too_few_shared_days")
        .when(F.isnull("converged"), "singular_covariance")
        .when(~F.col("converged"), "not_converged")
    )
    return (
        risk.join(convergence, "portfolio_id", "left")
        .select("portfolio_id", reason.alias("reason"))
        .dropna()
    )


def quarterly_backtest(
    positions: DataFrame,
    packed: DataFrame,
    risk_free_rate: float = RISK_FREE_RATE,
    periods_per_year: int = PERIODS_PER_YEAR,
    min_days: int = MIN_SHARED_DAYS,
    block_size: int = MEMBERS_PER_BLOCK,
) -> DataFrame:
    """Run a quarterly walk-forward backtest of maximum-Sharpe weights against equal weights for each portfolio.

    Each series is shuffled once, to its portfolio's task. Portfolios with more than ``block_size`` members
    have their days counted first, and are loaded into one task only if there are enough to estimate a covariance.
    """

    def optimize_quarters(members: pa.Table) -> Columns:
        calendar, series = align_series(members.sort_by("symbol")["series"])
        is_common_day = ~np.isnan(series).any(axis=0)
        series = series[:, is_common_day]
        months = calendar[is_common_day].astype("datetime64[M]")
        quarters, starts, lengths = np.unique(
            months - months.astype(int) % 3, return_index=True, return_counts=True
        )
        hhi, optimal_returns = np.full((2, len(quarters)), np.nan)
        for i in np.flatnonzero((starts >= min_days) & (starts > len(series))):
            train, test = np.split(series, [starts[i]], axis=1)
            cov = _covariance(train, periods_per_year)
            if cov is not None:
                weights = max_sharpe(
                    cov, periods_per_year * train.mean(axis=1) - risk_free_rate
                ).weights
                hhi[i] = weights @ weights
                optimal_returns[i] = np.prod(1 + weights @ test[:, : lengths[i]]) - 1
        return {
            "quarter_start": quarters.astype("datetime64[D]"),
            "n_members": len(series),
            "n_train": starts,
            "n_days": lengths,
            "equal_return": np.multiply.reduceat(1 + series.mean(axis=0), starts) - 1,
            "hhi": hhi,
            "optimal_return": optimal_returns,
        }

    def run_backtest(eligible_positions: DataFrame) -> DataFrame:
        members = with_series(
            eligible_positions.select(POSITION_KEY), packed, "left", keys=positions
        )
        return map_groups(
            repartition_by_keys(members, ["portfolio_id"]),
            ["portfolio_id"],
            optimize_quarters,
            _QUARTER_SCHEMA,
        )

    small_positions, large_positions = split_by_size(positions, block_size)
    quarters = run_backtest(small_positions)
    if large_positions is not None:
        n_train = F.sum("n_days").over(
            Window.partitionBy("portfolio_id").orderBy("quarter_start")
        ) - F.col("n_days")
        baseline = materialize(
            aggregate_common_days(large_positions, packed, F.avg("ret").alias("ret"))
            .groupBy(
                "portfolio_id",
                "n_members",
                F.trunc("date", "quarter").alias("quarter_start"),
            )
            .agg(
                F.count("*").alias("n_days"),
                (F.product(1 + F.col("ret")) - 1).alias("equal_return"),
            )
            .withColumn("n_train", n_train)
        )
        estimable_ids = (
            baseline.filter(F.col("n_members") < F.col("n_train"))
            .select("portfolio_id")
            .distinct()
        )
        join_keys = ["portfolio_id", "quarter_start"]
        optimized = run_backtest(
            skew_join(large_positions, estimable_ids, ["portfolio_id"], "left_semi")
        )
        quarters = quarters.unionByName(
            baseline.join(
                optimized.select(*join_keys, "hhi", "optimal_return"), join_keys, "left"
            )
        )
    return quarters.filter(F.col("n_train") >= min_days).select(
        "portfolio_id",
        "quarter_start",
        "n_train",
        "n_days",
        F.isnotnull("hhi").alias("solvable"),
        F.coalesce("hhi", 1 / F.col("n_members")).alias("hhi"),
        F.coalesce("optimal_return", "equal_return").alias("optimal_return"),
        "equal_return",
    )


def _covariance(series: np.ndarray, periods_per_year: int) -> DenseCovariance | None:
    """Return the annualized sample covariance of series without gaps, or None if it is not positive definite."""
    deviations = center_rows(series)
    cov = DenseCovariance(
        deviations @ deviations.T * (periods_per_year / (series.shape[1] - 1))
    )
    return cov if is_positive_definite(cov.smallest, cov.largest) else None
