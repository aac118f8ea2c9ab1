"""Statistics across all symbols."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.columns import BAR_KEY, FEATURE_VALUE_COLUMNS, MODEL_INPUTS
from tickerloom.functions.statistics import (
    correlation_from_moments,
    pearson,
    is_non_constant,
)
from tickerloom.operators import arrow
from tickerloom.operators.arrow import Columns
from tickerloom.operators.bars import get_latest_rows
from tickerloom.operators.indicators import CROSSOVER_TOLERANCE
from tickerloom.operators.ordering import compute_medians, with_ranks
from tickerloom.operators.skew import skew_join
from tickerloom.runtime import materialize

_QUANTILE_ACCURACY = 10_000
_RETURN_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# Round to eight decimals before ranking so that floating-point error does not break ties.
_RANK_ROUNDING_SCALE = 1e8


def compute_freshness(features: DataFrame) -> DataFrame:
    """Return each symbol's latest model inputs and how many days they lag the latest date overall."""
    latest = materialize(
        get_latest_rows(features.select(*BAR_KEY, "close", *MODEL_INPUTS))
    )
    return latest.withColumn(
        "days_behind", F.datediff(latest.agg(F.max("date")).scalar(), "date")
    )


def compute_breadth(features: DataFrame) -> DataFrame:
    """Compute daily market breadth: advances, declines, trend, momentum and the median return."""
    above_trend = F.col("close") - F.col("sma_50") > CROSSOVER_TOLERANCE
    above_signal = F.col("macd") - F.col("macd_signal") > CROSSOVER_TOLERANCE
    signals = materialize(
        features.select(
            "date",
            "ret",
            "rsi",
            above_trend.alias("trend"),
            above_signal.alias("signal"),
        )
    )
    counts = signals.groupBy("date").agg(
        F.count("*").alias("n_symbols"),
        F.count_if(F.col("ret") > 0).alias("n_up"),
        F.count_if(F.col("ret") < 0).alias("n_down"),
        F.count_if("trend").alias("n_above_sma_50"),
        F.count_if("signal").alias("n_macd_above"),
        F.avg("rsi").alias("mean_rsi"),
    )
    daily_stats = counts.join(
        compute_medians(signals, ["date"], "ret", "median_ret"), "date"
    )
    return daily_stats.select(
        *counts.drop("mean_rsi").columns, "median_ret", "mean_rsi"
    )


def rank_correlations(training: DataFrame) -> DataFrame:
    """Compute the daily cross-sectional Spearman correlation of each model input with the next return."""
    rank_cols = [*MODEL_INPUTS, "next_return"]
    rounded = training.filter(F.isnotnull("next_return")).select(
        "date",
        *(F.rint(F.col(name) * _RANK_ROUNDING_SCALE).alias(name) for name in rank_cols),
    )
    corr_exprs = [
        pearson(f"{name}_rank", "next_return_rank").alias(name) for name in MODEL_INPUTS
    ]
    return (
        with_ranks(materialize(rounded), ["date"], rank_cols)
        .groupBy("date")
        .agg(F.count("*").alias("n_symbols"), *corr_exprs)
        .unpivot(["date", "n_symbols"], MODEL_INPUTS, "feature", "rank_corr")
        .select("date", "feature", "n_symbols", "rank_corr")
    )


def column_correlations(
    features: DataFrame,
    by: Sequence[str] = (),
    columns: Sequence[str] = FEATURE_VALUE_COLUMNS,
) -> DataFrame:
    """Compute the Pearson matrix of non-null numeric columns in one pass, with one row per cell and ``by`` group.

    A single aggregate over all cells would generate too much code for the JVM to compile. Instead, each column
    forms its own group and is paired with itself and the next half of the columns, wrapping around.
    """
    step_cols = _step_column_names(columns)
    rotations = [
        F.struct(
            F.lit(a).alias("a"),
            *(
                F.col(name).cast("double").alias(step)
                for name, step in zip(rotated, step_cols)
            ),
        )
        for a, rotated in (
            (a, [*columns[a:], *columns[:a]]) for a in range(len(columns))
        )
    ]
    covariances = F.when(
        is_non_constant(step_cols[0]),
        F.array(*(F.covar_pop(step_cols[0], step) for step in step_cols)),
    )
    grouped = features.select(*by, F.inline(F.array(*rotations))).groupBy(*by, "a")
    return _correlation_cells(
        grouped.agg(F.count("*").alias("n_rows"), covariances.alias("row")), by, columns
    )


def member_correlations(
    features: DataFrame,
    members: DataFrame,
    by: Sequence[str],
    columns: Sequence[str] = FEATURE_VALUE_COLUMNS,
) -> DataFrame:
    """Compute ``column_correlations`` over the pooled rows of each ``by`` group in the materialized ``members``.

    Each symbol is pre-aggregated once, regardless of how many groups contain it. A group's covariance is then the
    sum of its within-symbol and between-symbol covariances.
    """
    step_cols = _step_column_names(columns)
    key = [*by, "a"]
    col_idx = np.arange(len(columns))

    def compute_moments(rows: pa.Table) -> Columns:
        values = arrow.to_matrix(rows.sort_by("date"), columns).astype(float)
        means = values.mean(axis=0)
        paired_idx = (col_idx[:, None] + np.arange(len(step_cols))) % len(columns)
        products = ((values - means).T @ (values - means))[col_idx[:, None], paired_idx]
        bounds = {"low": values.min(axis=0), "high": values.max(axis=0)}
        return bounds | {
            "a": col_idx,
            "n": len(values),
            "means": means[paired_idx],
            "products": products,
        }

    schema = "a int, n bigint, low double, high double, means array<double>, products array<double>"
    moments = materialize(
        arrow.map_groups(
            features.select(*BAR_KEY, *columns), ["symbol"], compute_moments, schema
        )
    )
    member_moments = materialize(
        skew_join(members.select(*by, "symbol"), moments, ["symbol"])
    )
    n = F.col("n")
    means = F.col("means")
    products = F.col("products")
    group_means = member_moments.groupBy(key).agg(
        *(
            (F.sum(n * means[i]) / F.sum(n)).alias(step)
            for i, step in enumerate(step_cols)
        )
    )
    deltas = [means[i] - F.col(step) for i, step in enumerate(step_cols)]
    covariances = F.array(
        *(
            F.sum(products[i] + n * deltas[0] * delta) / F.sum(n)
            for i, delta in enumerate(deltas)
        )
    )
    cov_row = F.when(F.min("low") < F.max("high"), covariances)
    cov_rows = (
        skew_join(member_moments, group_means, key)
        .groupBy(key)
        .agg(F.sum(n).alias("n_rows"), cov_row.alias("row"))
    )
    return _correlation_cells(cov_rows, by, columns)


def _step_column_names(columns: Sequence[str]) -> list[str]:
    return [f"step_{step}" for step in range(len(columns) // 2 + 1)]


def _correlation_cells(
    cov_rows: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Build all correlation cells from each column ``a``'s ``row`` of covariances, indexed by cyclic offset."""
    n_cols, names = len(columns), F.lit(list(columns))
    row_map = F.map_from_entries(F.collect_list(F.struct("a", "row")))
    matrix = cov_rows.groupBy(*by).agg(
        F.max("n_rows").alias("n_rows"), row_map.alias("rows")
    )

    def get_cov(row: Column, column: Column) -> Column:
        return F.get(F.try_element_at("rows", row), F.pmod(column - row, n_cols))

    low = F.least("a", "b")
    high = F.greatest("a", "b")
    corr = correlation_from_moments(
        F.coalesce(get_cov(low, high), get_cov(high, low)),
        get_cov(low, low),
        get_cov(high, high),
    )
    return (
        matrix.select("*", F.posexplode(names).alias("a", "col_a"))
        .select("*", F.posexplode(names).alias("b", "col_b"))
        .select(
            *by,
            "col_a",
            "col_b",
            F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
            corr.alias("corr"),
        )
    )


def compute_betas(returns: DataFrame) -> DataFrame:
    """Regress each symbol's returns on the median market return using ordinary least squares."""
    returns = materialize(returns)
    # Safe to broadcast: there is only one row per trading day.
    market = F.broadcast(compute_medians(returns, ["date"], "ret", "market"))
    slope = F.when(
        is_non_constant("ret"),
        F.try_divide(F.covar_pop("ret", "market"), F.var_pop("market")),
    ).otherwise(0.0)
    beta = F.when(is_non_constant("market"), slope)
    return (
        returns.join(market, "date")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_days"),
            beta.alias("beta"),
            (F.avg("ret") - beta * F.avg("market")).alias("alpha"),
            pearson("ret", "market").alias("corr"),
        )
    )


def return_quantiles(returns: DataFrame) -> DataFrame:
    """Compute the approximate median and tail quantiles of daily returns for each month."""
    quantiles = F.percentile_approx(
        "ret", list(_RETURN_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return returns.groupBy(F.trunc("date", "month").alias("month_start")).agg(
        F.count("*").alias("n_returns"),
        *(quantiles[i].alias(name) for i, name in enumerate(_RETURN_QUANTILES)),
    )


def input_deciles(features: DataFrame) -> DataFrame:
    """Compute approximate decile boundaries for each model input."""
    deciles = [decile / 10 for decile in range(1, 10)]
    decile_exprs = (
        F.percentile_approx(name, deciles, _QUANTILE_ACCURACY).alias(name)
        for name in MODEL_INPUTS
    )
    return (
        features.agg(F.count("*").alias("n_rows"), *decile_exprs)
        .unpivot("n_rows", MODEL_INPUTS, "feature", "boundaries")
        .select(
            "feature", "n_rows", F.posexplode("boundaries").alias("place", "boundary")
        )
        .select("feature", (F.col("place") + 1).alias("decile"), "n_rows", "boundary")
    )
