"""Historical portfolio return and risk metrics.

A portfolio's common days are the dates on which all of its symbols have a return. ``packed`` is always
the materialized output of ``series.pack_series``, so histories are shuffled as one row per symbol, not per day.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.columns import POSITION_KEY
from tickerloom.functions.statistics import (
    VARIANCE_EPSILON,
    PERIODS_PER_YEAR,
    herfindahl,
)
from tickerloom.kernels.moments import align_series, center_rows, row_moments
from tickerloom.operators.arrow import (
    Columns,
    map_groups,
    map_slices,
    repartition_by_keys,
)
from tickerloom.operators.portfolios import (
    ZERO_WEIGHT_TOLERANCE,
    split_by_size,
    count_members,
    with_portfolio_totals,
)
from tickerloom.operators.series import (
    MEMBERS_PER_BLOCK,
    pack_series,
    explode_series,
    with_series,
)
from tickerloom.operators.skew import (
    HISTORIES_PER_TASK,
    assign_blocks,
    replicate_to_tiles,
    skew_join,
)
from tickerloom.runtime import materialize

_PORTFOLIO_DATE_KEY = ["portfolio_id", "date"]


def compute_annualized_moments(
    returns: DataFrame, periods_per_year: int = PERIODS_PER_YEAR
) -> DataFrame:
    """Compute each symbol's annualized mean return ``mu`` and standard deviation ``sigma``."""
    return returns.groupBy("symbol").agg(
        F.count("ret").alias("n_returns"),
        (periods_per_year * F.avg("ret")).alias("mu"),
        F.sqrt(periods_per_year * F.var_samp("ret")).alias("sigma"),
    )


def aggregate_common_days(
    positions: DataFrame, packed: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return one row per portfolio and common day, with ``n_members`` and the given aggregates of its positions' ``ret``.

    Positions are partitioned into blocks before their histories are exploded. Most of the aggregation
    then happens map-side, and a very large portfolio is still spread over many tasks.
    """
    blocks = assign_blocks(positions, ["portfolio_id"], "symbol", MEMBERS_PER_BLOCK)
    daily = (
        explode_series(
            repartition_by_keys(with_series(blocks, packed), ["portfolio_id", "block"])
        )
        .groupBy(_PORTFOLIO_DATE_KEY)
        .agg(F.count("*").alias("n_present"), *aggregates)
    )
    common_days = daily.join(count_members(positions), "portfolio_id").filter(
        F.col("n_present") == F.col("n_members")
    )
    return common_days.drop("n_present")


def weighted_return(weight_col: str = "weight") -> Column:
    """Build the aggregate expression for a portfolio's daily return."""
    return F.sum(F.col(weight_col) * F.col("ret"))


def compute_growth_and_drawdown(positions: DataFrame, packed: DataFrame) -> DataFrame:
    """Compute each portfolio's daily return at constant weights, compounded growth and drawdown."""
    cumulative_window = (
        Window.partitionBy("portfolio_id")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        aggregate_common_days(
            positions, packed, weighted_return().alias("portfolio_return")
        )
        .drop("n_members")
        .withColumn(
            "growth", F.product(1 + F.col("portfolio_return")).over(cumulative_window)
        )
        .withColumn(
            "drawdown",
            F.col("growth")
            / F.greatest(F.max("growth").over(cumulative_window), F.lit(1.0))
            - 1,
        )
    )


def compute_buy_and_hold_concentration(
    positions: DataFrame, bars: DataFrame
) -> DataFrame:
    """Compute month-end concentration for each portfolio, bought on its first common day and never rebalanced."""
    long_positions = positions.filter(F.col("weight") > ZERO_WEIGHT_TOLERANCE)
    closes = materialize(pack_series(bars.filter(F.col("close") > 0), value="close"))
    calendars = (
        aggregate_common_days(long_positions, closes)
        .groupBy("portfolio_id", F.trunc("date", "month"))
        .agg(F.min("date").alias("first"), F.max("date").alias("last"))
        .groupBy("portfolio_id")
        .agg(
            F.min("first").alias("bought_on"),
            F.collect_list("last").alias("month_ends"),
        )
    )

    def lookup_close(date_col: str) -> Column:
        return F.element_at(
            "series.values",
            F.array_position("series.dates", F.col(date_col)).cast("int"),
        )

    total_value = F.sum("worth")
    return (
        skew_join(
            with_series(long_positions, closes),
            calendars,
            ["portfolio_id"],
            "inner",
            HISTORIES_PER_TASK,
            long_positions,
        )
        .withColumn("date", F.explode("month_ends"))
        .withColumn(
            "worth", F.col("weight") * lookup_close("date") / lookup_close("bought_on")
        )
        .groupBy(_PORTFOLIO_DATE_KEY)
        .agg(
            (herfindahl("worth") / (total_value * total_value)).alias("hhi"),
            (F.max("worth") / total_value).alias("max_share"),
        )
    )


def compute_covariance_entries(
    positions: DataFrame,
    packed: DataFrame,
    periods_per_year: int = PERIODS_PER_YEAR,
    block_size: int = MEMBERS_PER_BLOCK,
) -> DataFrame:
    """Compute every entry of each portfolio's annualized covariance matrix over its common days.

    A small portfolio fits in one tile, which derives the common days locally. Each tile of a large
    portfolio holds only some members, so its common days are precomputed and joined in.
    """

    def compute_tile_covariance(members: pa.Table) -> Columns:
        date_filters = [members["shared"][:1]] if members["is_large"][0].as_py() else []
        _, series, *aligned_filters = align_series(members["series"], *date_filters)
        series = series[:, ~np.isnan(np.vstack([series, *aligned_filters])).any(axis=0)]
        on_left = members["on_left"].to_numpy()
        on_right = members["on_right"].to_numpy()
        a, b = np.nonzero(np.outer(on_left, on_right) | np.outer(on_right, on_left))
        n_days, cov = series.shape[1], None
        if n_days > 1:
            deviations = center_rows(series)
            cov = (deviations @ deviations.T)[a, b] * (periods_per_year / (n_days - 1))
        symbols = members["symbol"]
        return {
            "symbol_a": symbols.take(a),
            "symbol_b": symbols.take(b),
            "n_days": n_days,
            "cov": cov,
        }

    blocks = assign_blocks(
        positions.select(POSITION_KEY), ["portfolio_id"], "symbol", block_size
    )
    blocks = blocks.withColumn("is_large", F.col("n_blocks") > 1)
    members = with_series(blocks, packed, "left")
    large_portfolios = blocks.filter("is_large").select(POSITION_KEY)
    if not large_portfolios.isEmpty():
        common_days = pack_series(
            aggregate_common_days(large_portfolios, packed, F.avg("ret").alias("ret")),
            "portfolio_id",
        )
        members = skew_join(
            members,
            common_days.toDF("portfolio_id", "shared"),
            ["portfolio_id"],
            "left",
            HISTORIES_PER_TASK,
        )
    key = ["portfolio_id", "tile"]
    schema = "symbol_a string, symbol_b string, n_days bigint, cov double"
    return map_groups(
        repartition_by_keys(replicate_to_tiles(members), key),
        key,
        compute_tile_covariance,
        schema,
    ).drop("tile")


def compute_variance_contributions(
    positions: DataFrame,
    packed: DataFrame,
    periods_per_year: int = PERIODS_PER_YEAR,
    block_size: int = MEMBERS_PER_BLOCK,
) -> DataFrame:
    """Compute each position's ``contribution`` to portfolio variance and its share of that variance.

    A row of the covariance matrix times the weights equals that asset's covariance with the portfolio
    return, so one covariance per position is enough and no matrix is built. Each history is shuffled once, to its
    portfolio's task; only portfolios with more than ``block_size`` members have their returns pre-aggregated.
    """

    def compute_contributions(
        batch: pa.Table, asset_returns: np.ndarray, portfolio_returns: np.ndarray
    ) -> Columns:
        passthrough = {name: batch[name] for name in [*POSITION_KEY, "weight"]}
        return passthrough | {
            "contribution": batch["weight"].to_numpy()
            * row_moments(asset_returns, portfolio_returns).cov
            * periods_per_year
        }

    def process_portfolio(members: pa.Table) -> Columns:
        members = members.sort_by("symbol")
        _, asset_returns = align_series(members["series"])
        portfolio_returns = (members["weight"].to_numpy()[:, None] * asset_returns).sum(
            axis=0
        )
        return compute_contributions(
            members,
            asset_returns,
            np.broadcast_to(portfolio_returns, asset_returns.shape),
        )

    def process_batch(batch: pa.Table) -> Columns:
        return compute_contributions(
            batch, *align_series(batch["series"], batch["whole"])[1:]
        )

    key = ["portfolio_id"]
    schema = "symbol string, weight double, contribution double"
    small, large = split_by_size(positions, block_size)
    contributions = map_groups(
        repartition_by_keys(with_series(small, packed, "left"), key),
        key,
        process_portfolio,
        schema,
    )
    if large is not None:
        portfolio_series = pack_series(
            aggregate_common_days(large, packed, weighted_return().alias("ret")), *key
        ).toDF(*key, "whole")
        joined = skew_join(
            with_series(large, packed, "left"),
            portfolio_series,
            key,
            "left",
            HISTORIES_PER_TASK,
            large,
        )
        contributions = contributions.unionByName(
            map_slices(joined, process_batch, f"portfolio_id bigint, {schema}")
        )
    contributions = with_portfolio_totals(
        materialize(contributions), variance=F.sum("contribution")
    )
    risk_share = F.when(
        F.col("variance") > VARIANCE_EPSILON, F.try_divide("contribution", "variance")
    )
    return contributions.withColumn("risk_share", risk_share).drop("variance")


def compute_weighted_means(
    positions: DataFrame,
    packed: DataFrame,
    weightings: dict[str, str],
    periods_per_year: int,
) -> DataFrame:
    """Compute each portfolio's ``n_members``, plus ``<prefix>hhi`` and annualized ``<prefix>return`` per weighting.

    ``weightings`` maps prefixes to weight columns. Mean returns use each symbol's full history, and
    ``fewest_returns`` is the length of the shortest history.
    """
    return (
        skew_join(
            positions,
            compute_annualized_moments(explode_series(packed), periods_per_year),
            ["symbol"],
            "left",
        )
        .groupBy("portfolio_id")
        .agg(
            F.count("*").alias("n_members"),
            F.min(F.coalesce("n_returns", F.lit(0))).alias("fewest_returns"),
            *(
                herfindahl(name).alias(f"{prefix}hhi")
                for prefix, name in weightings.items()
            ),
            *(
                F.sum(F.col(name) * F.col("mu")).alias(f"{prefix}return")
                for prefix, name in weightings.items()
            ),
        )
    )


def compute_portfolio_variances(
    positions: DataFrame,
    packed: DataFrame,
    weightings: dict[str, str],
    periods_per_year: int,
) -> DataFrame:
    """Compute ``n_days`` and each annualized ``<prefix>variance`` for portfolios of any size that have common days.

    The variance is computed directly from the portfolio's daily returns, so no covariance matrix is needed.
    """
    daily = aggregate_common_days(
        positions,
        packed,
        *(weighted_return(name).alias(name) for name in weightings.values()),
    )
    return daily.groupBy("portfolio_id").agg(
        F.count("*").alias("n_days"),
        *(
            (periods_per_year * F.var_samp(name)).alias(f"{prefix}variance")
            for prefix, name in weightings.items()
        ),
    )
