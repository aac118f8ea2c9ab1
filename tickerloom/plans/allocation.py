"""Jobs that optimize portfolio weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.columns import POSITION_KEY
from tickerloom.functions.statistics import PERIODS_PER_YEAR, RISK_FREE_RATE
from tickerloom.operators import allocation, historical_allocation
from tickerloom.operators.allocation import Objective, solution_sharpe
from tickerloom.operators.estimates import with_mu
from tickerloom.plans.inputs import read_histories, read_positions
from tickerloom.sources.folders import Output, read_input


def estimate_validation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check whether each portfolio has complete estimates and a symmetric, positive definite covariance matrix."""
    return allocation.check_solvability(
        _read_members(spark, input_dir),
        read_input(spark, input_dir, "covariance_estimates"),
    )


def max_sharpe_weights(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    risk_free_rate: float = RISK_FREE_RATE,
) -> DataFrame:
    """Compute the long-only weights that maximize each portfolio's Sharpe ratio, using the supplied estimates."""
    objective = allocation.max_sharpe_objective(risk_free_rate)
    output = Output(spark, output_dir)
    solutions = _optimize_and_write(
        _read_members(spark, input_dir), objective, input_dir, output, "max_sharpe"
    )
    is_solvable = F.isnotnull("optimal_weight").alias("solvable")
    return solutions.select(
        *POSITION_KEY,
        is_solvable,
        "optimal_weight",
        solution_sharpe(risk_free_rate).alias("sharpe"),
    )


def hhi_capped_weights(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    risk_free_rate: float = RISK_FREE_RATE,
    hhi_multiple: float = 2.0,
) -> DataFrame:
    """Compute maximum-Sharpe weights with concentration (HHI) capped at ``hhi_multiple`` times the minimum possible."""
    objective = allocation.constrained_sharpe_objective(hhi_multiple, risk_free_rate)
    output = Output(spark, output_dir)
    solutions = _optimize_and_write(
        _read_members(spark, input_dir), objective, input_dir, output, "hhi_capped"
    )
    return solutions.select(
        *POSITION_KEY,
        "optimal_weight",
        "hhi",
        solution_sharpe(risk_free_rate).alias("sharpe"),
    )


def min_variance_weights(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute long-only minimum-variance weights for each portfolio. Return estimates are not used."""
    members = read_positions(spark, input_dir).withColumn(
        "mu", F.lit(None).cast("double")
    )
    solutions = _optimize_and_write(
        members,
        allocation.min_variance_objective(),
        input_dir,
        Output(spark, output_dir),
        "min_variance",
    )
    return solutions.select(*POSITION_KEY, "optimal_weight", "variance")


def walk_forward_allocation(
    spark: SparkSession,
    input_dir: str,
    risk_free_rate: float = RISK_FREE_RATE,
    periods_per_year: int = PERIODS_PER_YEAR,
) -> DataFrame:
    """Backtest quarterly re-optimization of each portfolio on past returns against an equal-weight benchmark."""
    positions = read_positions(spark, input_dir)
    packed_series = read_histories(spark, input_dir)
    return historical_allocation.quarterly_backtest(
        positions, packed_series, risk_free_rate, periods_per_year
    )


def _read_members(spark: SparkSession, input_dir: str) -> DataFrame:
    return with_mu(
        read_positions(spark, input_dir),
        read_input(spark, input_dir, "return_estimates"),
    )


def _optimize_and_write(
    members: DataFrame, objective: Objective, input_dir: str, output: Output, name: str
) -> DataFrame:
    """Optimize, then write solutions to ``<name>_weights`` and unconverged portfolio IDs to ``<name>_unconverged``."""
    covariances = read_input(output.spark, input_dir, "covariance_estimates")
    solutions = output.publish(
        f"{name}_weights", allocation.allocate(members, covariances, objective)
    )
    output.publish(
        f"{name}_unconverged",
        solutions.filter(~F.col("converged")).select("portfolio_id").distinct(),
    )
    return solutions
