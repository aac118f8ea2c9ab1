"""Aggregates that return null when undefined, instead of returning NaN or raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RISK_FREE_RATE = 0.01
PERIODS_PER_YEAR = 252
VARIANCE_EPSILON = 1e-12
_ERROR_EPSILON = 1e-18


def is_non_constant(column: Column | str) -> Column:
    """Check whether the group has multiple distinct values. Rounding error makes variance unreliable for this."""
    return F.min(column) < F.max(column)


def correlation_from_moments(
    covariance: Column, variance_a: Column, variance_b: Column
) -> Column:
    """Compute the Pearson correlation from the covariance and variances, clamped to [-1, 1]."""
    correlation = F.try_divide(covariance, F.sqrt(variance_a) * F.sqrt(variance_b))
    return F.when(F.abs(correlation) > 1, F.signum(correlation)).otherwise(correlation)


def pearson(a: Column | str, b: Column | str) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant."""
    return F.when(
        is_non_constant(a) & is_non_constant(b),
        correlation_from_moments(F.covar_pop(a, b), F.var_pop(a), F.var_pop(b)),
    )


def sum_or_null(column: Column) -> Column:
    """Return the sum, or null if any value is null."""
    return F.when(F.count(column) == F.count("*"), F.sum(column))


def herfindahl(weight_column: str) -> Column:
    """Compute the Herfindahl-Hirschman index (sum of squared weights) without normalizing the weights."""
    return F.sum(F.col(weight_column) * F.col(weight_column))


def sharpe_ratio(
    mean: Column,
    variance: Column,
    risk_free_rate: float,
    floor: float = VARIANCE_EPSILON,
) -> Column:
    """Compute excess return per unit of volatility. The result is null unless the variance exceeds ``floor``."""
    return F.when(
        variance > floor, F.try_divide(mean - risk_free_rate, F.sqrt(variance))
    )


def regression_metrics(label_column: str, prediction_column: str) -> list[Column]:
    """Return ``mse``, ``mae`` and ``r2`` aggregates. For a constant label, ``r2`` is 1 for a perfect fit, else 0."""
    error = F.col(prediction_column) - F.col(label_column)
    mse = F.avg(error * error)
    r2 = F.when(
        is_non_constant(label_column), 1 - F.try_divide(mse, F.var_pop(label_column))
    ).when(F.count("*") > 1, (mse < _ERROR_EPSILON).cast("double"))
    return [mse.alias("mse"), F.avg(F.abs(error)).alias("mae"), r2.alias("r2")]
