"""Portfolio metrics from supplied estimates: an expected return per symbol and a covariance matrix per portfolio."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.columns import POSITION_KEY
from tickerloom.functions.statistics import RISK_FREE_RATE, sum_or_null, sharpe_ratio
from tickerloom.functions.values import finite_or_null
from tickerloom.operators.skew import skew_join

_SYMMETRY_TOLERANCE = 1e-9


def with_mu(positions: DataFrame, return_estimates: DataFrame) -> DataFrame:
    """Add each position's expected return ``mu``, or null if the estimate is missing or non-finite."""
    return skew_join(
        positions,
        return_estimates.select("symbol", finite_or_null("mu").alias("mu")),
        ["symbol"],
        "left",
    )


def get_member_covariances(members: DataFrame, covariances: DataFrame) -> DataFrame:
    """Return the finite covariances between members, as one row per pair with ``symbol_a <= symbol_b``.

    ``upper`` and ``lower`` are the pair's upper- and lower-triangle entries; either may be null. The structs ``a``
    and ``b`` hold the two members' rows.
    """
    a = F.col("symbol_a")
    b = F.col("symbol_b")
    cov = F.col("cov")
    pairs = (
        covariances.filter(finite_or_null(cov).isNotNull())
        .groupBy(
            "portfolio_id",
            F.least(a, b).alias("symbol_a"),
            F.greatest(a, b).alias("symbol_b"),
        )
        .agg(
            F.max(F.when(a <= b, cov)).alias("upper"),
            F.max(F.when(a >= b, cov)).alias("lower"),
        )
    )
    for side in "ab":
        side_members = members.select(*POSITION_KEY, F.struct("*")).toDF(
            "portfolio_id", f"symbol_{side}", side
        )
        pairs = pairs.join(side_members, ["portfolio_id", f"symbol_{side}"])
    return pairs


def count_estimate_gaps(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count each portfolio's members, missing expected returns, missing covariance entries and asymmetric pairs."""
    is_asymmetric = F.abs(F.col("upper") - F.col("lower")) > _SYMMETRY_TOLERANCE
    covariance_counts = pairs.groupBy("portfolio_id").agg(
        _cell_count(), F.count_if(is_asymmetric).alias("n_asymmetric")
    )
    member_counts = members.groupBy("portfolio_id").agg(
        F.count("*").alias("n_members"),
        F.count_if(F.isnull("mu")).alias("n_missing_mu"),
    )
    n_missing_cells = F.col("n_members") * F.col("n_members") - F.col("n_cells")
    return (
        member_counts.join(covariance_counts, "portfolio_id", "left")
        .fillna(0)
        .select(
            *member_counts.columns,
            n_missing_cells.alias("n_missing_cells"),
            "n_asymmetric",
        )
    )


def estimate_risk(
    positions: DataFrame,
    return_estimates: DataFrame,
    covariances: DataFrame,
    weight_columns: dict[str, str] | None = None,
    risk_free_rate: float = RISK_FREE_RATE,
) -> DataFrame:
    """Compute ``<prefix>expected_return``, ``<prefix>variance`` and ``<prefix>sharpe`` per portfolio and weighting.

    ``weight_columns`` maps output prefixes to weight columns. A metric is null if a required estimate is missing.
    """
    weight_columns = weight_columns or {"": "weight"}
    lower_off_diagonal = F.when(F.col("symbol_a") == F.col("symbol_b"), 0.0).otherwise(
        F.col("lower")
    )
    return_aggs = [F.count("*").alias("n_members")]
    variance_aggs = [_cell_count()]
    metrics = []
    for prefix, weight_col in weight_columns.items():
        return_col = f"{prefix}expected_return"
        variance_col = f"{prefix}variance"
        return_aggs.append(
            sum_or_null(F.col(weight_col) * F.col("mu")).alias(return_col)
        )
        variance_aggs.append(
            F.sum(
                F.col("a")[weight_col]
                * F.col("b")[weight_col]
                * (F.col("upper") + lower_off_diagonal)
            ).alias(variance_col)
        )
        variance_if_complete = F.when(
            F.col("n_cells") == F.col("n_members") * F.col("n_members"),
            F.col(variance_col),
        )
        sharpe = sharpe_ratio(F.col(return_col), variance_if_complete, risk_free_rate)
        metrics += [
            return_col,
            variance_if_complete.alias(variance_col),
            sharpe.alias(f"{prefix}sharpe"),
        ]

    returns = (
        with_mu(positions, return_estimates).groupBy("portfolio_id").agg(*return_aggs)
    )
    variances = (
        get_member_covariances(positions, covariances)
        .groupBy("portfolio_id")
        .agg(*variance_aggs)
    )
    return returns.join(variances, "portfolio_id", "left").select(
        "portfolio_id", *metrics
    )


def _cell_count() -> Column:
    off_diagonal = F.when(F.col("symbol_a") != F.col("symbol_b"), F.col("lower"))
    return (F.count("upper") + F.count(off_diagonal)).alias("n_cells")
