"""Position aggregation, concentration metrics and holdings validation.

Portfolio totals are aggregated and joined back, rather than computed with a window function, so that
a very large portfolio does not end up in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.columns import POSITION_KEY
from tickerloom.functions.statistics import herfindahl
from tickerloom.functions.values import finite_or_null
from tickerloom.operators.skew import skew_join
from tickerloom.runtime import materialize

ZERO_WEIGHT_TOLERANCE = 1e-9
_SUM_TOLERANCE = 1e-6


def aggregate_positions(holdings: DataFrame) -> DataFrame:
    """Sum lots into one ``weight`` per portfolio and symbol, treating missing weights as 0."""
    return holdings.groupBy(POSITION_KEY).agg(_summed_weight())


def count_members(positions: DataFrame) -> DataFrame:
    """Count the positions in each portfolio as ``n_members``."""
    return positions.groupBy("portfolio_id").agg(F.count("*").alias("n_members"))


def split_by_size(
    positions: DataFrame, max_members: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split materialized positions into portfolios that fit in one task and larger ones (``None`` if there are none)."""
    large_ids = (
        count_members(positions)
        .filter(F.col("n_members") > max_members)
        .select("portfolio_id")
    )
    if large_ids.isEmpty():
        return positions, None
    small, large = (
        materialize(skew_join(positions, large_ids, ["portfolio_id"], how))
        for how in ("left_anti", "left_semi")
    )
    return small, large


def with_portfolio_totals(df: DataFrame, **totals: Column) -> DataFrame:
    """Add the named portfolio-level aggregates to each row."""
    portfolio_totals = df.groupBy("portfolio_id").agg(
        *(total.alias(name) for name, total in totals.items())
    )
    return skew_join(df, portfolio_totals, ["portfolio_id"])


def compute_concentration(positions: DataFrame) -> DataFrame:
    """Compute each portfolio's position count, total weight and Herfindahl-Hirschman index."""
    return positions.groupBy("portfolio_id").agg(
        F.count("*").alias("n_positions"),
        F.sum("weight").alias("total_weight"),
        herfindahl("weight").alias("hhi"),
    )


def with_equal_weights(positions: DataFrame) -> DataFrame:
    """Add each position's equal-weight target and the trade needed to rebalance to it."""
    targets = with_portfolio_totals(positions, equal_weight=1 / F.count("*"))
    return targets.withColumn("trade", F.col("equal_weight") - F.col("weight"))


def validate_holdings(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Check that each portfolio's weights are present, lie in [0, 1] and sum to 1, and that its symbols have prices."""
    positions = holdings.groupBy(POSITION_KEY).agg(
        _summed_weight(),
        F.count("*").alias("n_rows"),
        F.count_if(finite_or_null("weight").isNull()).alias("n_missing"),
    )
    priced_symbols = prices.select("symbol", F.lit(True).alias("priced")).distinct()
    checks = (
        skew_join(materialize(positions), priced_symbols, ["symbol"], "left")
        .groupBy("portfolio_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            (F.sum("n_rows") - F.count("*")).alias("n_repeats"),
            F.sum("n_missing").alias("n_missing_weights"),
            F.count_if(
                ~F.col("weight").between(
                    -ZERO_WEIGHT_TOLERANCE, 1 + ZERO_WEIGHT_TOLERANCE
                )
            ).alias("n_out_of_bounds"),
            F.count_if(F.isnull("priced")).alias("n_unpriced"),
            (F.abs(F.sum("weight") - 1) <= _SUM_TOLERANCE).alias("sums_to_one"),
        )
    )
    n_violations = (
        F.col("n_missing_weights") + F.col("n_out_of_bounds") + F.col("n_unpriced")
    )
    return checks.withColumn("is_valid", F.col("sums_to_one") & (n_violations == 0))


def _summed_weight() -> Column:
    return F.sum(F.coalesce(finite_or_null("weight"), F.lit(0.0))).alias("weight")
