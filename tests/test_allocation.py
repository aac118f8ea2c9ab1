from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_rows_equal, run_reference_query, to_pandas, read_table
from tickerloom.kernels.weights import (
    DenseCovariance,
    maximize_weighted_mean,
    optimize_baskets,
    capped_max_sharpe,
    assign_baskets,
    max_sharpe,
    min_variance,
)
from tickerloom.operators import allocation as operators
from tickerloom.operators import historical_allocation, spectrum, wide_covariance
from tickerloom.operators.arrow import create_literal_dataframe
from tickerloom.operators.series import pack_series

RISK_FREE = 0.01


def compute_sharpe(weights, cov, excess):
    return weights @ excess / np.sqrt(np.einsum("...i,ij,...j", weights, cov, weights))


def compute_normalized_sharpe(weights, cov, mu):
    """Return the Sharpe ratio for weights that need not sum to 1."""
    variance = weights @ cov @ weights
    return (
        (weights @ mu - RISK_FREE) / np.sqrt(variance) if variance > 1e-12 else np.nan
    )


def assert_optimal(weights, cov, excess, cap=1.0):
    """Check the Karush-Kuhn-Tucker conditions, which are sufficient for optimality when the Sharpe ratio is positive."""
    assert (
        weights.min() >= 0
        and weights.sum() == pytest.approx(1)
        and weights @ weights <= cap + 1e-9
    )
    if excess.max() <= 0:
        assert weights[np.argmax(excess / np.sqrt(cov.diagonal()))] == 1
        return
    gradient = excess - cov @ weights * (weights @ excess) / (weights @ cov @ weights)
    is_held = weights > 0
    if cap < 1 and weights @ weights > cap - 1e-9:
        (lagrange_multiplier,), *_ = np.linalg.lstsq(
            (weights - cap)[is_held, None], gradient[is_held]
        )
        assert lagrange_multiplier > -1e-7
        gradient = gradient - lagrange_multiplier * (weights - cap)
    assert (
        np.abs(gradient[is_held]).max() < 1e-6 * np.abs(excess).max() > gradient.max()
    )


def is_well_conditioned(cov):
    return not np.isnan(cov).any() and np.linalg.eigvalsh(cov)[0] > max(
        0, 1e-8 * np.linalg.eigvalsh(cov)[-1]
    )


def load_portfolio_problems(data_dir, covariance_query, means_query):
    """Yield each portfolio's ID, weights, covariance matrix and expected returns, in symbol order with NaN if missing."""
    covariances = (
        to_pandas(run_reference_query(data_dir, covariance_query))
        .set_index(["portfolio_id", "symbol_a", "symbol_b"])["cov"]
        .to_dict()
    )
    means = to_pandas(run_reference_query(data_dir, means_query)).set_index("symbol")[
        "mu"
    ]
    for portfolio_id, positions in (
        to_pandas(run_reference_query(data_dir, "positions"))
        .sort_values("symbol")
        .groupby("portfolio_id")
    ):
        cov = np.array(
            [
                [
                    covariances.get((portfolio_id, a, b), np.nan)
                    for b in positions["symbol"]
                ]
                for a in positions["symbol"]
            ]
        )
        yield portfolio_id, positions["weight"].to_numpy(), cov, means.reindex(
            positions["symbol"]
        ).to_numpy()


def group_by_portfolio(df):
    return dict(list(to_pandas(df).sort_values("symbol").groupby("portfolio_id")))


@pytest.mark.parametrize(
    ("mu", "cov", "weights", "sharpe"),
    [
        ([0.01, 0.02], [[0.1, 0.05], [0.05, 0.2]], [0, 1], 0.022361),
        ([0.05, 0.07], [[0.04, 0], [0, 0.09]], [0.6, 0.4], 0.282843),
        ([0, 0.005], [[0.1, 0.05], [0.05, 0.2]], [0, 1], -0.011180),
        ([0, 0], [[0.04, 0], [0, 0.04]], [1, 0], -0.05),
    ],
)
def test_max_sharpe_matches_known_solutions(mu, cov, weights, sharpe):
    excess = np.array(mu) - RISK_FREE
    actual = max_sharpe(DenseCovariance(np.array(cov)), excess).weights
    assert actual == pytest.approx(weights) and compute_sharpe(
        actual, np.array(cov), excess
    ) == pytest.approx(sharpe, abs=1e-6)


@settings(deadline=None, max_examples=150, database=None, derandomize=True)
@given(
    seed=st.integers(0, 10**6),
    size=st.integers(1, 40),
    digits=st.floats(0, 7),
    drift=st.floats(-0.05, 0.05),
)
def test_solvers_reach_optimum_with_ill_conditioned_covariance(
    seed, size, digits, drift
):
    rng = np.random.default_rng(seed)
    eigenvectors = np.linalg.qr(rng.normal(size=(size, size))).Q
    cov = eigenvectors * 10 ** (-digits * rng.random(size)) @ eigenvectors.T
    dense_cov = DenseCovariance(cov)
    excess = rng.normal(drift, 0.05, size)
    cap = 2 / size
    max_sharpe_result = max_sharpe(dense_cov, excess)
    min_variance_result = min_variance(dense_cov)
    capped_result = capped_max_sharpe(dense_cov, excess, cap)
    assert (
        max_sharpe_result.converged
        and min_variance_result.converged
        and capped_result.converged
    )
    assert_optimal(max_sharpe_result.weights, cov, excess)
    assert_optimal(min_variance_result.weights, cov, np.ones(size))
    if capped_result.weights @ excess > 1e-6:
        assert_optimal(capped_result.weights, cov, excess, cap)


@pytest.mark.parametrize("seed", range(12))
def test_capped_max_sharpe_matches_grid_search(seed):
    rng = np.random.default_rng(seed)
    steps = np.linspace(0, 1, 401)
    cov = np.cov(rng.normal(size=(3, 6)))
    excess = rng.normal(-0.01, 0.05, 3)
    grid = np.array([(a, b, 1 - a - b) for a, b in product(steps, steps) if a + b <= 1])
    feasible = grid[(grid**2).sum(axis=1) <= 2 / 3]
    expected = (
        feasible[compute_sharpe(feasible, cov, excess).argmax()]
        if (feasible @ excess).max() > 1e-6
        else np.full(3, 1 / 3)
    )
    actual = capped_max_sharpe(DenseCovariance(cov), excess, 2 / 3).weights
    assert (
        actual == pytest.approx(expected, abs=0.03)
        and compute_sharpe(actual, cov, excess)
        >= compute_sharpe(expected, cov, excess) - 1e-12
    )


def make_portfolio_inputs(spark, problems_by_id):
    """Build member and covariance DataFrames from each portfolio's covariance matrix and expected returns."""
    member_rows, covariance_rows = [], []
    for portfolio_id, (cov, mu) in problems_by_id.items():
        member_rows += [
            (portfolio_id, f"S{i}", expected_return)
            for i, expected_return in enumerate(mu)
        ]
        covariance_rows += [
            (portfolio_id, f"S{a}", f"S{b}", cov[a, b])
            for a, b in np.ndindex(cov.shape)
        ]
    return (
        create_literal_dataframe(
            spark, member_rows, "portfolio_id long, symbol string, mu double"
        ),
        create_literal_dataframe(
            spark,
            covariance_rows,
            "portfolio_id long, symbol_a string, symbol_b string, cov double",
        ),
    )


@pytest.mark.parametrize(
    "objective",
    [operators.constrained_sharpe_objective(2.0), operators.min_variance_objective()],
)
def test_distributed_allocation_matches_single_task_allocation(
    spark, monkeypatch, objective
):
    monkeypatch.setattr(wide_covariance, "_CELLS_PER_STRIP", 200)
    monkeypatch.setattr(spectrum, "_NUMBERS_PER_PASS", 400)
    rng = np.random.default_rng(2)
    cov = 0.04 * np.eye(24) + 0.002 * np.cov(rng.normal(size=(24, 40)))
    mu = rng.normal(0.02, 0.1, 24)
    indefinite = (cov - 0.05 * np.eye(24), mu)
    incomplete = (cov[:23], mu)
    narrow = (cov[:3, :3], mu[:3])
    cases = [
        (cov, mu),
        (np.cov(rng.normal(size=(24, 30))), mu),
        (cov, -abs(mu)),
        indefinite,
        incomplete,
        narrow,
    ]
    members_df, covariances_df = make_portfolio_inputs(spark, dict(enumerate(cases)))
    distributed_df = operators.allocate(
        members_df, covariances_df, objective, members_per_task=23
    )
    assert_rows_equal(
        distributed_df,
        operators.allocate(members_df, covariances_df, objective),
        tolerance=1e-7,
    )


def test_wide_portfolio_at_iteration_limit_reports_non_convergence_with_valid_weights(
    spark,
):
    rng = np.random.default_rng(5)
    members_df, covariances_df = make_portfolio_inputs(
        spark, {0: (np.cov(rng.normal(size=(24, 30))), rng.normal(0.08, 0.05, 24))}
    )
    actual = to_pandas(
        operators.allocate(
            members_df,
            covariances_df,
            operators.max_sharpe_objective(),
            members_per_task=23,
            max_rounds=0,
        )
    )
    assert actual["converged"].tolist() == [False] * 24
    assert (
        actual["optimal_weight"].sum() == pytest.approx(1)
        and actual["optimal_weight"].min() >= 0
    )


@pytest.mark.parametrize("cap", [1.0, 2 / 80])
def test_basket_solver_reaches_optimum_with_more_holdings_than_baskets(cap):
    rng = np.random.default_rng(3)
    cov = np.cov(rng.normal(size=(80, 240)))
    excess = rng.normal(0.01, 0.05, 80)
    y = maximize_weighted_mean(excess, cap)
    lagrange_multiplier = 0.0
    for _ in range(100):
        scaled_gradient = (
            excess - cov @ y - lagrange_multiplier * (y - cap * y.sum())
        ) / (cov.diagonal() + lagrange_multiplier)
        basket_ids, shares = assign_baskets(y, scaled_gradient, most=24)
        share_matrix = (
            basket_ids[:, None] == np.arange(basket_ids.max() + 1)
        ) * shares[:, None]
        y, lagrange_multiplier = optimize_baskets(
            share_matrix.T @ cov @ share_matrix, basket_ids, shares, excess, cap
        )
    assert basket_ids.max() < 24 < np.count_nonzero(y)
    assert_optimal(y / y.sum(), cov, excess, cap)


def test_blockwise_risk_matches_single_block_for_unsolvable_portfolios(spark):
    returns = np.random.default_rng(0).normal(0.01, 0.02, (7, 5))
    rows = [
        (f"S{member}", date(2024, 1, 1 + day), ret)
        for (member, day), ret in np.ndenumerate(returns)
    ]
    packed_df = pack_series(
        create_literal_dataframe(spark, rows, "symbol string, date date, ret double")
    )
    position_rows = [
        (size, f"S{member}", 1 / size, None)
        for size in (2, 7, 8)
        for member in range(size)
    ] + [(1, "X", 1.0, 1.0)]
    positions_df = create_literal_dataframe(
        spark,
        position_rows,
        "portfolio_id bigint, symbol string, weight double, advised double",
    )
    weight_cols = {"": "weight", "advised_": "advised"}
    single_block, blockwise = (
        historical_allocation.assess_portfolios(
            positions_df, packed_df, weight_cols, block_size=n
        )
        for n in (8, 1)
    )
    assert_rows_equal(single_block.risk, blockwise.risk)
    assert_rows_equal(single_block.optima, blockwise.optima)
    expected_sharpe = compute_normalized_sharpe(
        np.full(7, 1 / 7), 252 * np.cov(returns), 252 * returns.mean(axis=1)
    )
    assert blockwise.risk.where("portfolio_id = 7").first().sharpe == pytest.approx(
        expected_sharpe
    )
    expected_reasons = {
        1: "member_without_returns",
        7: "too_few_shared_days",
        8: "member_without_returns",
    }
    assert (
        dict(historical_allocation.find_unsolved_portfolios(*blockwise).collect())
        == expected_reasons
    )
