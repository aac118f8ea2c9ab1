"""Long-only portfolio weights.

All objectives reduce to one convex problem: minimize y'Sy/2 - e'y over a cone, then normalize y to sum
to 1. If the linear term e is the excess returns, this maximizes the Sharpe ratio; if all ones, it minimizes variance.

An asset may represent a basket of assets, held in fixed shares whose squares sum to 1. ``share_sums`` then gives
the sum of each basket's shares, which is 1 for an individual asset.
"""

from __future__ import annotations

from typing import NamedTuple, Protocol

import numpy as np

NO_BASKET = -1

_SINGULARITY_TOLERANCE = 1e-8
_GRADIENT_TOLERANCE = 1e-10
_EXCESS_RETURN_TOLERANCE = 1e-6
_ROUNDING_TOLERANCE = 1e-14


class Solution(NamedTuple):
    """A solver's final iterate and whether it converged."""

    weights: np.ndarray
    converged: bool = True


class Covariance(Protocol):
    """Interface for a positive definite covariance matrix, independent of how it is stored."""

    diagonal: np.ndarray

    def minimize(self, linear_term: np.ndarray, cap: float) -> Solution:
        """Minimize y'Sy/2 - linear_term'y over y >= 0, with squared normalized weights summing to at most ``cap``."""


def is_positive_definite(min_eigenvalue: float, max_eigenvalue: float) -> bool:
    """Return whether a matrix with these extreme eigenvalues is positive definite and safely invertible."""
    return bool(min_eigenvalue > max(0.0, _SINGULARITY_TOLERANCE * max_eigenvalue))


def min_variance(cov: Covariance) -> Solution:
    """Return the minimum-variance weights."""
    return _normalize_weights(cov.minimize(np.ones(len(cov.diagonal)), cap=1.0))


def max_sharpe(cov: Covariance, excess_returns: np.ndarray) -> Solution:
    """Maximize the Sharpe ratio. If no excess return is positive, hold only the first asset with the best ratio."""
    if excess_returns.max() > 0:
        return _normalize_weights(cov.minimize(excess_returns, cap=1.0))
    return Solution(
        (
            np.arange(len(excess_returns))
            == np.argmax(excess_returns / np.sqrt(cov.diagonal))
        ).astype(float)
    )


def capped_max_sharpe(
    cov: Covariance, excess_returns: np.ndarray, cap: float
) -> Solution:
    """Maximize the Sharpe ratio with squared weights summing to at most ``cap``.

    Falls back to equal weights if no feasible portfolio has a positive excess return.
    """
    if (
        maximize_weighted_mean(excess_returns, cap) @ excess_returns
        <= _EXCESS_RETURN_TOLERANCE
    ):
        return Solution(np.full(len(excess_returns), 1 / len(excess_returns)))
    return _normalize_weights(cov.minimize(excess_returns, cap))


def maximize_weighted_mean(
    values: np.ndarray, cap: float, share_sums: np.ndarray | None = None
) -> np.ndarray:
    """Return the weights that maximize the weighted mean of ``values``, with squares summing to at most ``cap``.

    The weights are proportional to the excess of the values over a threshold, which has a closed form once the
    number of values above it is known. A basket counts as a number of equal assets: the square of its share sum.
    """
    share_sums = np.ones(len(values)) if share_sums is None else share_sums
    values = values / share_sums - (values / share_sums).max()
    weights = share_sums * (values == 0)
    if weights @ share_sums * cap < 1:
        order = np.argsort(-values)
        sorted_values = values[order]
        counts = share_sums[order] ** 2
        cum_counts = np.cumsum(counts)
        means = np.cumsum(counts * sorted_values) / cum_counts
        with np.errstate(divide="ignore", invalid="ignore"):
            thresholds = means - np.sqrt(
                (np.cumsum(counts * sorted_values**2) / cum_counts - means**2)
                / (cum_counts * cap - 1)
            )
        is_consistent = (cum_counts * cap > 1) & (
            thresholds >= np.append(sorted_values[1:], -np.inf)
        )
        weights = share_sums * np.maximum(
            values - thresholds[np.argmax(is_consistent)], 0
        )
    return weights / (weights @ share_sums)


def is_optimal(
    y: np.ndarray,
    neg_gradient: np.ndarray,
    linear_term: np.ndarray,
    max_eigenvalue: float,
) -> bool:
    """Check the KKT conditions: up to rounding, neither adjusting a held asset nor adding another one improves y."""
    tolerance = max(
        _GRADIENT_TOLERANCE * np.abs(linear_term).max(),
        10 * _ROUNDING_TOLERANCE * max_eigenvalue * np.linalg.norm(y),
    )
    return bool(np.where(y > 0, np.abs(neg_gradient), neg_gradient).max() <= tolerance)


def assign_baskets(
    y: np.ndarray, steps: np.ndarray, most: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group assets into at most ``most`` baskets and return each asset's basket id and share.

    ``steps`` holds each asset's coordinate-wise step. Among assets that are held or have a positive step, those with
    the largest absolute steps get their own baskets. The other held assets are grouped by relative step and keep
    their proportions, so the baskets can still represent ``y``.
    """
    candidates = np.flatnonzero((y > 0) | (steps > 0))
    singletons = (
        candidates
        if len(candidates) <= most
        else candidates[np.argsort(-np.abs(steps[candidates]))[: most // 2]]
    )
    grouped = np.setdiff1d(np.flatnonzero(y > 0), singletons)
    basket_ids = np.full(len(y), NO_BASKET)
    basket_ids[singletons] = np.arange(len(singletons))
    group_ids = (
        np.arange(len(grouped))
        * min(len(grouped), most - len(singletons))
        // max(len(grouped), 1)
    )
    basket_ids[grouped[np.argsort(steps[grouped] / y[grouped])]] = (
        len(singletons) + group_ids
    )
    amounts = np.where(y > 0, y, basket_ids != NO_BASKET)
    norms = np.sqrt(np.bincount(basket_ids - NO_BASKET, amounts**2))[
        basket_ids - NO_BASKET
    ]
    return basket_ids, np.divide(amounts, norms, out=np.zeros(len(y)), where=norms > 0)


def optimize_baskets(
    cells: np.ndarray,
    basket_ids: np.ndarray,
    shares: np.ndarray,
    linear_term: np.ndarray,
    cap: float,
) -> tuple[np.ndarray, float]:
    """Return the optimal y with shares fixed within each basket, and the cap's Lagrange multiplier.

    ``cells`` is the covariance matrix of the baskets.
    """
    share_sums, basket_returns = (
        np.bincount(basket_ids - NO_BASKET, values)[1:]
        for values in (shares, shares * linear_term)
    )
    risk_scale = np.linalg.norm(cells)
    return_scale = basket_returns.max()
    solution, dual_offset = _minimize(
        cells / risk_scale, basket_returns / return_scale, cap, share_sums
    )
    multiplier = risk_scale * dual_offset / (cap * solution.weights @ share_sums)
    return shares * solution.weights[basket_ids] * return_scale / risk_scale, multiplier


class DenseCovariance:
    """A covariance matrix that fits in a single task's memory."""

    def __init__(self, cells: np.ndarray):
        self.cells = cells
        self.diagonal = cells.diagonal()
        self.smallest, self.largest = np.linalg.eigvalsh(cells)[[0, -1]]

    def variance(self, weights: np.ndarray) -> float:
        """Return the portfolio variance w'Sw."""
        return weights @ self.cells @ weights

    def minimize(self, linear_term: np.ndarray, cap: float) -> Solution:
        """Solve exactly, after scaling the largest eigenvalue and the largest linear coefficient to 1."""
        return _minimize(
            self.cells / self.largest,
            linear_term / linear_term.max(),
            cap,
            np.ones(len(linear_term)),
        )[0]


def _minimize(
    cells: np.ndarray, linear_term: np.ndarray, cap: float, share_sums: np.ndarray
) -> tuple[Solution, float]:
    """Solve without the cap first, which is cheaper and often sufficient, and re-solve if the cap is violated."""
    uncapped = _solve_active_set(cells, linear_term, 1.0, share_sums)
    return (
        uncapped
        if _within(uncapped[0].weights, cap, share_sums)
        else _solve_active_set(cells, linear_term, cap, share_sums)
    )


def _within(y: np.ndarray, cap: float, share_sums: np.ndarray) -> bool:
    return np.linalg.norm(y) <= (1 + _ROUNDING_TOLERANCE) * np.sqrt(cap) * (
        y @ share_sums
    )


def _project_to_feasible_set(
    point: np.ndarray, cap: float, share_sums: np.ndarray
) -> np.ndarray:
    """Return the nearest non-negative vector whose squared normalized weights sum to at most ``cap``."""
    clipped = np.maximum(point, 0)
    if _within(clipped, cap, share_sums):
        return clipped
    direction = maximize_weighted_mean(point, cap, share_sums)
    return direction * max(direction @ point, 0) / (direction @ direction)


def _normalize_weights(solution: Solution) -> Solution:
    return Solution(solution.weights / solution.weights.sum(), solution.converged)


def _solve_active_set(
    cells: np.ndarray, linear_term: np.ndarray, cap: float, share_sums: np.ndarray
) -> tuple[Solution, float]:
    """Repeatedly solve over the held assets, dropping those that go short or adding those that lower the objective.

    As in Lawson and Hanson's active-set method (1974), the objective never increases, so the search ends at the
    optimum. Also returns the last dual offset from ``_solve_with_short_sales``.
    """

    def objective(point: np.ndarray) -> float:
        return point @ (cells @ point / 2 - linear_term)

    y = maximize_weighted_mean(linear_term, cap, share_sums)
    is_held = np.ones(len(linear_term), bool)
    y *= (y @ linear_term) / (y @ cells @ y)
    for _ in range(100 + 20 * len(linear_term)):
        target = np.zeros_like(y)
        target[is_held], dual_offset = _solve_with_short_sales(
            cells[is_held][:, is_held], linear_term[is_held], cap, share_sums[is_held]
        )
        short_indices = np.flatnonzero(target < 0)
        if short_indices.size:
            max_steps = y[short_indices] / (y[short_indices] - target[short_indices])
            blocking_indices = short_indices[max_steps == max_steps.min()]
            y = np.maximum(y + max_steps.min() * (target - y), 0)
            projected = _project_to_feasible_set(target, cap, share_sums)
            y[blocking_indices], is_held[blocking_indices] = 0, False
            if objective(projected) < objective(y):
                y, is_held = projected, projected > 0
        else:
            y = target
            should_add = ~is_held & (
                linear_term + dual_offset * share_sums - cells @ target
                > _ROUNDING_TOLERANCE * (target.sum() + dual_offset)
            )
            if not should_add.any():
                return Solution(y), dual_offset
            is_held |= should_add
    return Solution(y, converged=False), dual_offset


def _solve_with_short_sales(
    cells: np.ndarray, linear_term: np.ndarray, cap: float, share_sums: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the optimum when weights may be negative, and the dual offset.

    The dual offset is added to a new asset's linear coefficient, because holding that asset eases the cap constraint.
    """
    y = np.linalg.solve(cells, linear_term)
    if cap >= 1 or _within(y, cap, share_sums):
        return y, 0.0
    # In this basis the variance is the squared norm, and the cap is an elliptic cone around the last axis.
    whitening = np.linalg.inv(np.linalg.cholesky(cells))
    eigenvalues, eigenvectors = np.linalg.eigh(
        whitening
        @ (cap * np.outer(share_sums, share_sums) - np.eye(len(y)))
        @ whitening.T
    )
    basis = whitening.T @ eigenvectors
    basis[:, -1] *= np.sign(basis[:, -1] @ share_sums)
    uncapped = linear_term @ basis

    # The cap's Lagrange multiplier is the root of a decreasing function; bracket it on successively finer grids.
    low, high = -60.0, 60.0
    for _ in range(10):
        grid = np.linspace(low, high, 65)
        multipliers = np.exp(grid)
        transverse = uncapped[:-1] / (1 - multipliers[:, None] * eigenvalues[:-1])
        axial = np.sqrt(transverse**2 @ -eigenvalues[:-1] / eigenvalues[-1])
        root_index = np.clip(
            np.count_nonzero(
                axial * (1 - multipliers * eigenvalues[-1]) > uncapped[-1]
            ),
            1,
            len(grid) - 1,
        )
        low, high = grid[root_index - 1], grid[root_index]
    y = basis @ np.append(transverse[root_index], axial[root_index])
    return y, multipliers[root_index] * cap * (y @ share_sums)
