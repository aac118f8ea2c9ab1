"""Optimize weights for portfolios whose covariance matrix does not fit in a single task.

Each iteration uses one distributed matrix product to find the working set: members that are held or worth adding.
A task then solves that subproblem exactly. If the set is still too large, members with similar weight updates are
grouped into baskets, which are reassigned in the next iteration. Iteration stops when the optimality conditions hold.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.kernels import weights
from tickerloom.kernels.weights import NO_BASKET, Covariance, Solution
from tickerloom.operators.arrow import (
    Columns,
    map_cogroups,
    map_groups,
    repartition_by_keys,
)
from tickerloom.operators.wide_covariance import (
    MEMBER_KEY,
    PORTFOLIO_KEY,
    compute_extreme_eigenvalues,
    build_matrix_rows,
    apply_per_portfolio,
    stack_arrays,
    multiply_matrices,
    iterate_until_done,
)
from tickerloom.runtime import materialize

MAX_ITERATIONS = 500

_STATE_SCHEMA = """symbol string, mu double, diagonal double, min_eigenvalue double, max_eigenvalue double,
    positive_definite boolean, reward double, cap double, y double, price double, basket int, share double, rounds int,
    done boolean, optimal_weight double, expected_return double, variance double, hhi double, converged boolean"""


class _ProblemRecorder:
    """Covariance stub that records the problem an objective passes to ``minimize`` and returns an initial solution."""

    def __init__(self, diagonal: np.ndarray):
        self.diagonal, self.problem = diagonal, {}

    def minimize(self, reward: np.ndarray, cap: float) -> Solution:
        self.problem = {"reward": reward, "cap": cap}
        return Solution(weights.maximize_weighted_mean(reward, cap))


def solve_wide(
    pairs: DataFrame,
    objective: Callable[[Covariance, np.ndarray], Solution | None],
    members_per_task: int,
    max_iterations: int,
) -> DataFrame:
    """Optimize over the complete matrices in ``pairs``. Return one row per member, with matrix and solution metrics."""

    def init_state(members: pa.Table) -> Columns:
        is_positive_definite = weights.is_positive_definite(
            *(members[f"{bound}_eigenvalue"][0].as_py() for bound in ("min", "max"))
        )
        recorder = _ProblemRecorder(members["diagonal"].to_numpy())
        initial_solution = (
            objective(recorder, members["mu"].to_numpy())
            if is_positive_definite
            else None
        )
        base_state = {
            "positive_definite": is_positive_definite,
            "done": initial_solution is None,
            "rounds": 0,
            "price": 0.0,
        }
        return (
            base_state
            | recorder.problem
            | {"y": initial_solution and initial_solution.weights}
        )

    def evaluate_state(state: DataFrame) -> DataFrame:
        products = multiply_matrices(
            matrices,
            state.select(*MEMBER_KEY, "y"),
            lambda rows, portfolio: rows @ portfolio["y"].to_numpy()[:, None],
        )
        return apply_per_portfolio(
            state.join(products, MEMBER_KEY),
            lambda portfolio: _check_convergence(
                portfolio, members_per_task, max_iterations
            ),
            _STATE_SCHEMA,
        )

    def run_iteration(state: DataFrame) -> DataFrame:
        working_set = state.filter(F.col("basket") != NO_BASKET).select(
            *MEMBER_KEY, "basket", "share"
        )
        products = working_set.join(
            multiply_matrices(matrices, working_set, _multiply_by_baskets), MEMBER_KEY
        )
        reduced = map_groups(
            products,
            [*PORTFOLIO_KEY, "basket"],
            _compute_reduced_row,
            "cells array<double>",
        )
        cogroup_inputs = repartition_by_keys(state, PORTFOLIO_KEY), repartition_by_keys(
            reduced, PORTFOLIO_KEY
        )
        return evaluate_state(
            materialize(
                map_cogroups(
                    *cogroup_inputs,
                    PORTFOLIO_KEY,
                    _solve_reduced_problem,
                    state.schema.toDDL(),
                )
            )
        )

    matrices = build_matrix_rows(pairs)
    members = matrices.drop("cells").join(
        compute_extreme_eigenvalues(matrices), PORTFOLIO_KEY
    )
    initial_state = materialize(apply_per_portfolio(members, init_state, _STATE_SCHEMA))
    return initial_state.filter("done").unionByName(
        iterate_until_done(
            evaluate_state(initial_state.filter(~F.col("done"))), run_iteration
        )
    )


def _check_convergence(
    members: pa.Table, max_baskets: int, max_iterations: int
) -> Columns:
    """Return final weights and metrics if the portfolio is done, or basket assignments for its next iteration."""
    y, mu, reward, diagonal = (
        members[name].to_numpy() for name in ("y", "mu", "reward", "diagonal")
    )
    cap, shadow_price, n_iterations, max_eigenvalue = (
        members[name][0].as_py()
        for name in ("cap", "price", "rounds", "max_eigenvalue")
    )
    cov_y = stack_arrays(members["image"])[:, 0]
    converged = True
    # A null cap means the objective never called minimize, so its initial solution is final.
    if cap is not None:
        scale = (y @ reward) / (y @ cov_y)
        y, cov_y = scale * y, scale * cov_y
        gradient = reward - cov_y - shadow_price * (y - cap * y.sum())
        converged = weights.is_optimal(y, gradient, reward, max_eigenvalue)
        if not converged and n_iterations < max_iterations:
            basket, share = weights.assign_baskets(
                y, gradient / (diagonal + shadow_price), max_baskets
            )
            return {"basket": basket, "share": share, "rounds": n_iterations + 1}
    final_weights = y / y.sum()
    metrics = {
        "expected_return": final_weights @ mu,
        "variance": final_weights @ cov_y / y.sum(),
        "hhi": final_weights @ final_weights,
    }
    return metrics | {
        "optimal_weight": final_weights,
        "converged": converged,
        "done": True,
    }


def _multiply_by_baskets(rows: np.ndarray, chosen: pa.Table) -> np.ndarray:
    chosen = chosen.sort_by("basket")
    member_indices, basket, share = (
        chosen[name].to_numpy() for name in ("place", "basket", "share")
    )
    return np.add.reduceat(
        rows[:, member_indices] * share,
        np.flatnonzero(np.diff(basket, prepend=NO_BASKET)),
        axis=1,
    )


def _compute_reduced_row(members: pa.Table) -> Columns:
    members = members.sort_by("place")
    return {"cells": members["share"].to_numpy()[None] @ stack_arrays(members["image"])}


def _solve_reduced_problem(members: pa.Table, reduced: pa.Table) -> Columns:
    basket, share, reward = (
        members[name].to_numpy() for name in ("basket", "share", "reward")
    )
    reduced_cov = stack_arrays(reduced.sort_by("basket")["cells"])
    y, shadow_price = weights.optimize_baskets(
        reduced_cov, basket, share, reward, members["cap"][0].as_py()
    )
    return dict(zip(members.column_names, members.columns)) | {
        "y": y,
        "price": shadow_price,
    }
