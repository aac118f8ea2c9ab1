"""Connected components of a graph whose nodes are of any orderable type."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.arrow import Columns, map_slices
from tickerloom.operators.skew import ROWS_PER_TASK, skew_join
from tickerloom.runtime import materialize, materialize_parquet


def connected_components(
    edges: DataFrame, edges_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Rewire edges from ``larger`` to ``smaller`` nodes until each points to the minimum node of its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which shorten paths geometrically. Finishes in one task once the edges fit ``edges_per_task``.
    """
    edges = materialize(edges.select("larger", "smaller").distinct())
    while edges.count() > edges_per_task:
        if _is_star_forest(edges):
            return edges
        edges = materialize_parquet(_small_star(materialize(_large_star(edges))))
    return materialize(
        map_slices(edges.coalesce(1), as_stars, edges.schema.toDDL(), edges_per_task)
    )


def as_stars(edges: pa.Table) -> Columns:
    """Convert edges from ``larger`` to ``smaller`` nodes into a star forest with the same connected components."""
    nodes = (
        pa.chunked_array(edges["larger"].chunks + edges["smaller"].chunks)
        .unique()
        .sort()
    )
    return build_star_edges(
        nodes,
        *(
            pc.index_in(edges[endpoint], nodes).to_numpy()
            for endpoint in ("larger", "smaller")
        ),
    )


def build_star_edges(nodes: pa.Array, src: np.ndarray, dst: np.ndarray) -> Columns:
    """Link each non-root node to its component's minimum. Edges ``src``-``dst`` index into the sorted ``nodes``."""
    parent = np.arange(len(nodes))
    while (parent[src] != parent[dst]).any():
        np.minimum.at(
            parent,
            np.maximum(parent[src], parent[dst]),
            np.minimum(parent[src], parent[dst]),
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    non_roots = np.flatnonzero(parent != np.arange(len(nodes)))
    return {"larger": nodes.take(non_roots), "smaller": nodes.take(parent[non_roots])}


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.unpivot([], ["larger", "smaller"], "end", "node")
    nodes = endpoints.groupBy("node").agg(
        F.bool_or(F.col("end") == "larger").alias("points"),
        F.count("*").alias("degree"),
    )
    return nodes.filter(F.col("points") & (F.col("degree") > 1)).isEmpty()


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("larger").agg(F.min("smaller").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    joined = skew_join(
        edges,
        _smallest_neighbours(edges).toDF("smaller", "smallest"),
        ["smaller"],
        "left",
    )
    return joined.select(
        "larger", F.coalesce("smallest", "smaller").alias("smaller")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    node = F.when(F.col("smaller") == F.col("smallest"), F.col("larger")).otherwise(
        F.col("smaller")
    )
    joined = skew_join(edges, _smallest_neighbours(edges), ["larger"])
    return joined.select(
        node.alias("larger"), F.col("smallest").alias("smaller")
    ).distinct()
