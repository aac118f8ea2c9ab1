"""Sample a corpus so that its token distribution matches target weights for several attributes at once.

Iterative proportional fitting, or raking (Deming and Stephan, 1940), fits one factor per source, language, topic
or other value. A document's sampling probability is the product of its factors, capped at 1. The fit uses only
per-cell token totals: small grids are fitted in memory, and larger ones run the same algorithm in Spark.
Documents are shuffled only when joined to a factor table that is too large to broadcast.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.columns import temp_column_name
from tickerloom.llm import frames
from tickerloom.operators.skew import skew_join
from tickerloom.runtime import materialize, materialize_parquet

# These thresholds select the execution plan and do not affect results.
_MAX_GRID_CELLS = 1_000_000
_MAX_INLINE_FACTORS = 256
_BROADCAST_FACTORS = 500_000

MAX_SWEEPS = 1_000
# Maximum deviation from a target, as a fraction of the budget, before a warning is issued.
MAX_MARGIN_ERROR = 0.01

_TOLERANCE = 1e-9
# Cap the factors so that they stay bounded when targets conflict.
_MAX_FACTOR = 1e30


class TargetsNotMetError(UserWarning):
    """Warning issued when the fitted mixture does not satisfy all margins."""


@dataclass(frozen=True)
class Margin:
    """Target token distribution over the values of one column.

    If ``weights`` is set, the listed values are mixed in that proportion. Otherwise, each value is weighted by
    its token count raised to ``exponent``: 1 preserves the distribution and 0 makes it uniform. Set ``n_values``
    to reweight only the top values by token count. Nulls and excluded values form one "others" group that keeps
    its current share.
    """

    column: str
    weights: Mapping[str, float] | None = None
    exponent: float = 1.0
    n_values: int | None = None

    def value(self) -> Column:
        """Return the column cast to string."""
        return F.col(self.column).cast("string")


class MarginFactors(NamedTuple):
    """Fitted factors for one margin. At high cardinality, ``named`` is a DataFrame of (value, factor) rows."""

    named: Mapping[str, float] | DataFrame
    others: float

    def of(self, value: Column) -> Column:
        """Return the factor for ``value``. If ``named`` is a DataFrame, it must already be joined to the rows."""
        if isinstance(self.named, DataFrame):
            return F.coalesce(self.named.columns[1], F.lit(self.others))
        return frames.lookup_literal(value, self.named, self.others)


@dataclass(frozen=True)
class Mixture:
    """The fitted factors of each margin.

    ``error`` is the maximum absolute difference between an expected total and its target, as a fraction of the
    budget. It is positive if no sample can satisfy all margins.
    """

    margins: Sequence[Margin]
    factors: Sequence[MarginFactors]
    error: float

    def with_draws(self, documents: DataFrame, seed: int = 0) -> DataFrame:
        """Add or replace each document's sampling ``probability`` and ``sampled`` flag."""
        temp_columns = []
        for margin, (factor_table, _) in zip(self.margins, self.factors):
            if isinstance(factor_table, DataFrame):
                keyed_df = documents.withColumn(factor_table.columns[0], margin.value())
                documents = _join_lookup(
                    keyed_df, factor_table, factor_table.count(), spread_by=["doc_id"]
                )
                temp_columns += factor_table.columns
        return documents.withColumns(
            {"probability": self.probability(), "sampled": self.is_sampled(seed)}
        ).drop(*temp_columns)

    def probability(self) -> Column:
        """Return a document's sampling probability. DataFrame-backed factors require the joins in ``with_draws``."""
        factor_columns = [
            factors.of(margin.value())
            for margin, factors in zip(self.margins, self.factors)
        ]
        return F.least(math.prod(factor_columns), F.lit(1.0))

    def is_sampled(self, seed: int = 0) -> Column:
        """Return whether a document is sampled. Hashing ``doc_id`` keeps retries and duplicate rows consistent."""
        draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / 2.0**53
        return draw < self.probability()


def fit_mixture(
    documents: DataFrame,
    margins: Sequence[Margin],
    budget: float,
    grid_cells: int = _MAX_GRID_CELLS,
    sweeps: int = MAX_SWEEPS,
) -> Mixture:
    """Fit sampling factors that match the margins, for a sample of the fraction ``budget`` of total ``n_tokens``.

    Sampling is without replacement, so a value with too few tokens is taken in full and the shortfall is
    redistributed to the other values. Null and negative counts are treated as zero, rows are not deduplicated,
    and ties among the top values are broken by ascending name. If there are no tokens, every probability is 1.
    Margins that span at most ``grid_cells`` cells are fitted in memory. If targets are still unmet after
    convergence or ``sweeps`` iterations, as happens when they conflict, a ``TargetsNotMetError`` warning reports
    the deviation.
    """
    if not 0 < budget <= 1:
        raise ValueError("The budget is a share of the tokens, above 0 and at most 1.")
    axes = [f"axis_{i}" for i in range(len(margins))]
    cells = documents.groupBy(
        [margin.value().alias(axis) for margin, axis in zip(margins, axes)]
    )
    cells = materialize(
        cells.agg(F.sum(F.greatest("n_tokens", F.lit(0))).alias("tokens"))
    )
    group_keys = [
        _group_key(cells, axis, margin).alias(axis)
        for axis, margin in zip(axes, margins)
    ]
    cells = materialize(cells.groupBy(group_keys).agg(F.sum("tokens").alias("tokens")))
    shape = [n_named + 1 for n_named in cells.agg(*map(F.count_distinct, axes)).first()]
    if math.prod(shape) <= grid_cells:
        mixture = _fit_grid(cells, margins, budget, sweeps)
    else:
        mixture = _fit_table(cells, margins, budget, shape, sweeps)
    if mixture.error > MAX_MARGIN_ERROR:
        warnings.warn(
            f"The mixture misses a target by {mixture.error:.1%} of its tokens.",
            TargetsNotMetError,
            stacklevel=2,
        )
    return mixture


def rake(
    tokens: np.ndarray, targets: Sequence[np.ndarray], sweeps: int = MAX_SWEEPS
) -> tuple[list[np.ndarray], float]:
    """Return per-axis factors that make the sampled ``tokens`` sum to the targets, and the residual error."""
    factors = [np.ones(len(target)) for target in targets]

    def compute_expected_tokens() -> np.ndarray:
        return tokens * np.minimum(math.prod(np.ix_(*factors)), 1)

    token_budget, current_tokens = max(targets[0].sum(), 1), tokens
    for _ in range(sweeps):
        for axis, target in enumerate(targets):
            totals = _marginal_totals(compute_expected_tokens(), axis)
            correction = np.divide(
                target, totals, out=np.ones(len(totals)), where=totals > 0
            )
            factors[axis] = np.minimum(factors[axis] * correction, _MAX_FACTOR)
        previous_tokens, current_tokens = current_tokens, compute_expected_tokens()
        if np.abs(current_tokens - previous_tokens).sum() <= _TOLERANCE * token_budget:
            break
    return (
        factors,
        max(
            np.abs(_marginal_totals(current_tokens, axis) - target).max()
            for axis, target in enumerate(targets)
        )
        / token_budget,
    )


def _marginal_totals(tokens: np.ndarray, axis: int) -> np.ndarray:
    return tokens.sum(axis=tuple(dim for dim in range(tokens.ndim) if dim != axis))


def _group_key(cells: DataFrame, axis: str, margin: Margin) -> Column:
    """Return the cell's value if it has its own target, or null for the "others" group."""
    if margin.weights is not None:
        named_values = list(margin.weights)
    elif margin.n_values is not None:
        totals_df = (
            cells.dropna(subset=axis).groupBy(axis).agg(F.sum("tokens").alias("tokens"))
        )
        named_values = [
            row[axis]
            for row in totals_df.orderBy(F.desc("tokens"), axis)
            .limit(margin.n_values)
            .collect()
        ]
    else:
        return F.col(axis)
    return F.when(F.col(axis).isin(named_values), F.col(axis))


def _join_lookup(
    rows: DataFrame, table: DataFrame, size: int, **skew_options: object
) -> DataFrame:
    """Left join a lookup ``table`` of ``size`` rows on its first column, broadcasting it if it is small enough."""
    join_keys = table.columns[:1]
    if size <= _BROADCAST_FACTORS:
        return rows.join(F.broadcast(table), join_keys, "left")
    return skew_join(rows, table, join_keys, "left", **skew_options)


def _fit_grid(
    cells: DataFrame, margins: Sequence[Margin], budget: float, sweeps: int
) -> Mixture:
    *axes, totals = cells.toArrow().columns
    axis_values = [pc.unique(axis).drop_null().sort() for axis in axes]
    indices = [
        pc.index_in(axis, values).fill_null(len(values)).to_numpy()
        for axis, values in zip(axes, axis_values)
    ]
    tokens = np.zeros([len(values) + 1 for values in axis_values])
    tokens[tuple(indices)] = totals.to_numpy()
    targets = [
        _compute_targets(
            _marginal_totals(tokens, i), margins[i], values.to_pylist(), budget
        )
        for i, values in enumerate(axis_values)
    ]
    factors, error = rake(tokens, targets, sweeps)

    def build_margin_factors(
        values: pa.Array, axis_factors: np.ndarray
    ) -> MarginFactors:
        if len(values) <= _MAX_INLINE_FACTORS:
            return MarginFactors(
                dict(zip(values.to_pylist(), axis_factors.tolist())),
                axis_factors[-1].item(),
            )
        factor_table = pa.table(
            {temp_column_name(): values, temp_column_name(): axis_factors[:-1]}
        )
        return MarginFactors(
            cells.sparkSession.createDataFrame(factor_table), axis_factors[-1].item()
        )

    return Mixture(
        margins, list(map(build_margin_factors, axis_values, factors)), float(error)
    )


def _fit_table(
    cells: DataFrame,
    margins: Sequence[Margin],
    budget: float,
    shape: list[int],
    sweeps: int,
) -> Mixture:
    """Run the ``rake`` algorithm in Spark, with one table per margin of targets and current and previous factors."""
    axes = cells.columns[:-1]
    # Null join keys never match, so prefix the values and use the empty string for the "others" group.
    cells = cells.withColumns(
        {axis: F.coalesce(F.concat(F.lit("="), axis), F.lit("")) for axis in axes}
    )
    factor_tables = {}
    for axis, margin in zip(axes, margins):
        initial_factors = {f"{axis}_factor": F.lit(1.0), f"{axis}_before": F.lit(1.0)}
        factor_tables[axis] = materialize_parquet(
            _build_target_table(cells, axis, margin, budget).withColumns(
                initial_factors
            )
        )
    current_tokens, previous_tokens = (
        F.col("tokens")
        * F.least(math.prod(F.col(f"{axis}_{suffix}") for axis in axes), F.lit(1.0))
        for suffix in ("factor", "before")
    )

    def join_factors() -> DataFrame:
        joined_df = cells
        for factor_table, size in zip(factor_tables.values(), shape):
            joined_df = _join_lookup(joined_df, factor_table, size, keys=cells)
        return joined_df

    def compute_totals(axis: str) -> DataFrame:
        grouped = join_factors().groupBy(axis, f"{axis}_target", f"{axis}_factor")
        return grouped.agg(F.sum(current_tokens)).toDF(axis, "target", "factor", "now")

    target = F.col("target")
    factor = F.col("factor")
    current_total = F.col("now")
    updated_factor = F.least(
        factor * F.when(current_total > 0, target / current_total).otherwise(1.0),
        F.lit(_MAX_FACTOR),
    )
    token_budget = max(compute_totals(axes[0]).agg(F.sum(target)).first()[0] or 0, 1)
    for _ in range(sweeps):
        for axis in axes:
            factor_tables[axis] = materialize_parquet(
                compute_totals(axis)
                .select(axis, target, updated_factor, factor)
                .toDF(*factor_tables[axis].columns)
            )
        if (
            join_factors()
            .agg(F.sum(F.abs(current_tokens - previous_tokens)))
            .first()[0]
            or 0
        ) <= _TOLERANCE * token_budget:
            break
    error = (
        max(
            compute_totals(axis).agg(F.max(F.abs(current_total - target))).first()[0]
            or 0
            for axis in axes
        )
        / token_budget
    )

    def build_margin_factors(axis: str) -> MarginFactors:
        factor_table = factor_tables[axis]
        is_named = F.col(axis) != ""
        named_df = factor_table.filter(is_named).select(
            F.substr(axis, F.lit(2)), f"{axis}_factor"
        )
        others_row = factor_table.filter(~is_named).select(f"{axis}_factor").first()
        return MarginFactors(
            named_df.toDF(temp_column_name(), temp_column_name()),
            others_row[0] if others_row else 1.0,
        )

    return Mixture(margins, list(map(build_margin_factors, axes)), error)


def _build_target_table(
    cells: DataFrame, axis: str, margin: Margin, budget: float
) -> DataFrame:
    """Compute the token target for each key of an axis; the Spark equivalent of ``_compute_targets``.

    Uses water-filling: a shared tokens-per-weight ratio is increased until the budget is met.
    """
    tokens = F.col("tokens")
    is_named = F.col(axis) != ""
    totals_df = materialize(
        cells.groupBy(axis).agg(F.sum(tokens).cast("double").alias("tokens"))
    )
    if margin.weights is None:
        weight = tokens ** float(margin.exponent)
    else:
        weight = frames.lookup_literal(
            F.col(axis),
            {f"={name}": float(w) for name, w in margin.weights.items()},
            0.0,
        )
    is_eligible = is_named & (weight > 0) & (tokens > 0)
    token_budget = budget * (
        totals_df.filter(is_named).agg(F.sum(tokens)).first()[0] or 0
    )
    tokens_per_weight = 0.0
    prev_n_exhausted = -1
    while True:
        is_exhausted = tokens_per_weight * weight > tokens
        aggregates = (
            F.count_if(is_exhausted),
            F.sum(F.when(is_exhausted, tokens)),
            F.sum(F.when(~is_exhausted, weight)),
        )
        n_exhausted, exhausted_tokens, active_weight = (
            totals_df.filter(is_eligible).agg(*aggregates).first()
        )
        if n_exhausted <= prev_n_exhausted or not active_weight:
            break
        tokens_per_weight = (token_budget - (exhausted_tokens or 0)) / active_weight
        prev_n_exhausted = n_exhausted
    target = (
        F.when(is_eligible, F.least(tokens_per_weight * weight, tokens))
        .when(is_named, 0.0)
        .otherwise(budget * tokens)
    )
    return totals_df.select(axis, target.alias(f"{axis}_target"))


def _compute_targets(
    available_tokens: np.ndarray, margin: Margin, values: Sequence[str], budget: float
) -> np.ndarray:
    """Return token targets for each named value followed by the "others" group, capped at the available tokens."""
    named_tokens = available_tokens[:-1]
    weights = (
        named_tokens**margin.exponent
        if margin.weights is None
        else np.array([margin.weights[v] for v in values], float)
    )
    targets = np.zeros(len(named_tokens))
    is_active = (weights > 0) & (named_tokens > 0)
    while is_active.any():
        remaining_budget = budget * named_tokens.sum() - targets[~is_active].sum()
        targets[is_active] = (
            remaining_budget * weights[is_active] / weights[is_active].sum()
        )
        is_exhausted = targets > named_tokens
        if not is_exhausted.any():
            break
        targets[is_exhausted], is_active[is_exhausted] = (
            named_tokens[is_exhausted],
            False,
        )
    return np.append(targets, budget * available_tokens[-1])
