"""Compute optimal long-only weights for many portfolios in parallel from supplied estimates.

Spark reduces the data to one covariance matrix per portfolio, and each portfolio is solved in a single task.
Matrices that are too large for one task stay distributed, and ``wide_allocation`` finds the same optimum.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.columns import POSITION_KEY
from tickerloom.functions.statistics import RISK_FREE_RATE, sharpe_ratio
from tickerloom.kernels import weights
from tickerloom.kernels.weights import (
    Covariance,
    DenseCovariance,
    Solution,
    is_positive_definite,
)
from tickerloom.operators.arrow import Columns, map_groups, repartition_by_keys
from tickerloom.operators.estimates import count_estimate_gaps, get_member_covariances
from tickerloom.operators.portfolios import with_portfolio_totals
from tickerloom.operators.skew import MAX_BROADCAST_ROWS, broadcast_or_skew_join
from tickerloom.operators.wide_allocation import MAX_ITERATIONS, solve_wide
from tickerloom.runtime import materialize

# An objective maps a positive definite matrix and expected returns to weights, or to None if it has no solution.
Objective = Callable[[Covariance, np.ndarray], Solution | None]

# The covariance matrix of a portfolio this large takes 50 MB.
MEMBERS_PER_TASK = 2_500

_SOLUTION_SCHEMA = (
    "symbol string, optimal_weight double, min_eigenvalue double, max_eigenvalue double, positive_definite boolean, "
    "expected_return double, variance double, hhi double, converged boolean"
)


def max_sharpe_objective(risk_free_rate: float = RISK_FREE_RATE) -> Objective:
    """Return an objective that maximizes the Sharpe ratio."""
    return lambda cov, mu: (
        None if np.isnan(mu).any() else weights.max_sharpe(cov, mu - risk_free_rate)
    )


def constrained_sharpe_objective(
    hhi_multiple: float, risk_free_rate: float = RISK_FREE_RATE
) -> Objective:
    """Return a maximum Sharpe objective with the HHI capped at ``hhi_multiple`` times the equal-weight HHI."""
    if hhi_multiple <= 1:
        raise ValueError(
            "The concentration limit must exceed the concentration of equal weights"
        )

    def solve(cov: Covariance, mu: np.ndarray) -> Solution | None:
        max_hhi = hhi_multiple / len(mu)
        return (
            None
            if np.isnan(mu).any()
            else weights.capped_max_sharpe(cov, mu - risk_free_rate, max_hhi)
        )

    return solve


def min_variance_objective() -> Objective:
    """Return an objective that minimizes variance and ignores expected returns."""
    return lambda cov, mu: weights.min_variance(cov)


def allocate(
    members: DataFrame,
    covariances: DataFrame,
    objective: Objective,
    members_per_task: int = MEMBERS_PER_TASK,
    max_rounds: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return each member's ``optimal_weight``, with its portfolio's matrix and solution metrics on every row.

    ``members`` has ``portfolio_id``, ``symbol`` and ``mu``. The ``covariances`` matrix is symmetrized by averaging
    it with its transpose. Matrix metrics are null if an entry is missing. Solution metrics are null unless
    the matrix is positive definite and the objective has all its required inputs.

    Portfolios larger than ``members_per_task`` use a distributed iterative solver. If it does not converge within
    ``max_rounds``, it returns the feasible weights found so far, and ``converged`` is false.
    """
    members = materialize(
        with_portfolio_totals(
            members.select(*POSITION_KEY, "mu"), n_members=F.count("*")
        )
    )
    solutions = _solve_portfolios(
        members,
        get_member_covariances(members, covariances),
        objective,
        members_per_task,
        max_rounds,
    )
    return members.select(POSITION_KEY).join(solutions, POSITION_KEY, "left")


def check_solvability(
    members: DataFrame, covariances: DataFrame, members_per_task: int = MEMBERS_PER_TASK
) -> DataFrame:
    """Return each portfolio's missing estimate counts, minimum and maximum eigenvalues, and ``solvable`` flag."""
    members = materialize(
        with_portfolio_totals(
            members.select(*POSITION_KEY, "mu"), n_members=F.count("*")
        )
    )
    pairs = materialize(get_member_covariances(members, covariances))
    eigenvalues = _solve_portfolios(
        members, pairs, lambda cov, mu: None, members_per_task
    )
    eigenvalues = eigenvalues.select(
        "portfolio_id", "min_eigenvalue", "max_eigenvalue", "positive_definite"
    ).distinct()
    return (
        count_estimate_gaps(members, pairs)
        .join(eigenvalues, "portfolio_id", "left")
        .fillna(False, "positive_definite")
        .withColumn(
            "solvable", F.col("positive_definite") & (F.col("n_missing_mu") == 0)
        )
    )


def solution_sharpe(risk_free_rate: float) -> Column:
    """Return the Sharpe ratio expression for the output of ``allocate``."""
    return sharpe_ratio(
        F.col("expected_return"), F.col("variance"), risk_free_rate, floor=0.0
    )


def _solve_portfolios(
    members: DataFrame,
    pairs: DataFrame,
    objective: Objective,
    members_per_task: int,
    max_rounds: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return solution rows for the portfolios that have a complete covariance matrix."""

    def solve_in_task(entries: pa.Table) -> Columns:
        n_members = entries["n_members"][0].as_py()
        diagonal = entries.filter(
            pc.equal(entries["symbol_a"], entries["symbol_b"])
        ).sort_by("symbol_a")
        if len(entries) < _pair_count(n_members):
            return {"symbol": diagonal["symbol_a"][:0]}
        a, b = (
            pc.index_in(entries[side], diagonal["symbol_a"]).to_numpy()
            for side in ("symbol_a", "symbol_b")
        )
        matrix = np.empty((n_members, n_members))
        matrix[a, b] = matrix[b, a] = entries["cov"].to_numpy()
        return _solve_portfolio(diagonal, DenseCovariance(matrix), objective)

    cov = (F.col("upper") / 2 + F.col("lower") / 2).alias("cov")
    symmetric = pairs.select(
        "portfolio_id", "symbol_a", "symbol_b", "a.mu", "a.n_members", cov
    ).dropna(subset="cov")
    fits_in_task = F.col("n_members") <= members_per_task
    narrow = repartition_by_keys(symmetric.filter(fits_in_task), ["portfolio_id"])
    solutions = map_groups(narrow, ["portfolio_id"], solve_in_task, _SOLUTION_SCHEMA)
    if members.filter(~fits_in_task).isEmpty():
        return solutions

    wide = materialize(symmetric.filter(~fits_in_task))
    pair_counts = wide.groupBy("portfolio_id", "n_members").count()
    complete = pair_counts.filter(F.col("count") == _pair_count(F.col("n_members")))
    wide = broadcast_or_skew_join(
        wide,
        complete.select("portfolio_id"),
        ["portfolio_id"],
        "left_semi",
        MAX_BROADCAST_ROWS,
    )
    return solutions.union(
        solve_wide(wide, objective, members_per_task, max_rounds).select(
            solutions.columns
        )
    )


def _pair_count(n_members: int | Column) -> float | Column:
    return n_members * (n_members + 1) / 2


def _solve_portfolio(
    members: pa.Table, cov: DenseCovariance, objective: Objective
) -> Columns:
    mu = members["mu"].to_numpy()
    positive_definite = is_positive_definite(cov.smallest, cov.largest)
    metrics = {
        "symbol": members["symbol_a"],
        "min_eigenvalue": cov.smallest,
        "max_eigenvalue": cov.largest,
        "positive_definite": positive_definite,
    }
    solution = objective(cov, mu) if positive_definite else None
    if solution is None:
        return metrics
    return metrics | {
        "optimal_weight": solution.weights,
        "expected_return": solution.weights @ mu,
        "variance": cov.variance(solution.weights),
        "hhi": solution.weights @ solution.weights,
        "converged": solution.converged,
    }
