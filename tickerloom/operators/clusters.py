"""Cluster assets into connected components of the graph of strong positive correlations."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.statistics import herfindahl
from tickerloom.operators.arrow import Columns
from tickerloom.operators.components import (
    as_stars,
    connected_components,
    build_star_edges,
)
from tickerloom.operators.correlation import MIN_SHARED_DAYS, STRONG_CORRELATION
from tickerloom.operators.market_tiles import Histories, Tile
from tickerloom.operators.series import pack_series
from tickerloom.operators.skew import skew_join
from tickerloom.runtime import materialize

_EDGE_SCHEMA = "larger string, smaller string"


def find_linked_symbols(
    returns: DataFrame,
    threshold: float = STRONG_CORRELATION,
    min_days: int = MIN_SHARED_DAYS,
) -> DataFrame:
    """Return ``symbol`` and ``cluster_symbol`` for every symbol except the smallest in each cluster.

    Each tile emits at most one edge per symbol, to the smallest symbol reachable within the tile. This
    preserves connectivity without materializing every pair in a large cluster.
    """

    def build_spanning_edges(tile: Tile) -> Columns:
        rows, columns = np.nonzero((tile.n_days >= min_days) & (tile.corr >= threshold))
        return build_star_edges(tile.symbols, tile.left[rows], tile.right[columns])

    histories = Histories.of(pack_series(returns), min_days).with_families(threshold)
    edges = histories.scan(build_spanning_edges, _EDGE_SCHEMA, condense=as_stars)
    return connected_components(edges).toDF("symbol", "cluster_symbol")


def with_cluster(rows: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add each row's ``cluster_symbol``, defaulting to its own symbol if it has no cluster assignment."""
    return skew_join(rows, assignments, ["symbol"], "left").withColumn(
        "cluster_symbol", F.coalesce("cluster_symbol", "symbol")
    )


def cluster_members(symbols: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each symbol with its cluster and the cluster's size."""
    sizes = assignments.groupBy("cluster_symbol").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    members = skew_join(
        with_cluster(materialize(symbols), assignments),
        sizes,
        ["cluster_symbol"],
        "left",
    )
    return members.select("symbol", "cluster_symbol", "cluster_size").fillna(
        1, "cluster_size"
    )


def concentration_by_cluster(positions: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute each portfolio's concentration (HHI) at the position level and the cluster level."""
    cluster_exposures = (
        with_cluster(positions, assignments)
        .groupBy("portfolio_id", "cluster_symbol")
        .agg(
            F.count("*").alias("n_positions"),
            herfindahl("weight").alias("hhi"),
            F.sum("weight").alias("stake"),
        )
    )
    return cluster_exposures.groupBy("portfolio_id").agg(
        F.sum("n_positions").alias("n_positions"),
        F.count("*").alias("n_clusters"),
        F.sum("hhi").alias("hhi"),
        herfindahl("stake").alias("cluster_hhi"),
        F.max("stake").alias("max_cluster_weight"),
    )
