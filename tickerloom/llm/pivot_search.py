"""Exact top-k inner product search that prunes candidates using precomputed pivot distances.

For every pivot p, |d(q, p) - d(x, p)| is a lower bound on the distance d(q, x). The largest of these gives an
upper bound on the inner product, which is (|q|^2 + |x|^2 - d(q, x)^2) / 2. Candidates are scored by descending
upper bound until no bound reaches the k-th best score, as in Mico, Oncina and Vidal's LAESA (1994).
Applying the same bound to a pivot's whole region lets a query skip that region entirely.
Pruning depends on the data: clustered vectors benefit most, and uniformly distributed vectors do not benefit.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.llm import frames
from tickerloom.llm.words import lengths_to_offsets, get_list_offsets
from tickerloom.operators.arrow import Columns, map_cogroups, repartition_by_keys
from tickerloom.runtime import materialize

_TILE_KEYS = ["pivot", "block", "query_block"]
# Upper bounds are relaxed by this fraction of the squared norms, which far exceeds any rounding error.
_ROUNDING_TOLERANCE = 1e-9
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class SearchConfig:
    """Search partitioning settings. Pivots come from a sample of ``pivot_sample`` rows; no field affects results."""

    n_pivots: int = 32
    pivot_sample: int = 2_048
    rows_per_block: int = 8_192
    queries_per_block: int = 2_048


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each component x of ``embedding`` to the integer floor(scale * x).

    Drops null vectors and those with a component that is null, non-finite or too large for 64 bits.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    is_valid = F.forall(
        scaled, lambda x: F.coalesce(F.abs(x) < float(_HIGHEST), F.lit(False))
    )
    return embeddings.filter(is_valid).select(
        "vec_id", F.transform(scaled, lambda x: F.floor(x)).alias("vector")
    )


def find_top_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches by inner product.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. A query never matches its
    own id, ties are broken by ascending id, and all candidates are returned if there are fewer than ``k``. Rows
    with a null id, vector or component are dropped, and shorter vectors are zero-padded.
    Duplicate candidates are ranked separately, while distinct vectors with the same query id share one ranking.
    If either input is empty, so is the result.
    Scores are clamped to the signed 64-bit range.
    """
    queries, candidates = (_filter_valid_vectors(df) for df in (queries, candidates))
    pivots = _select_pivots(candidates, config)
    indexed_candidates_df = materialize(_with_distances(candidates, pivots))
    indexed_queries_df = materialize(_with_distances(queries.distinct(), pivots))

    # Split each pivot's region into blocks; larger regions get more blocks.
    regions = PivotRegions.of(indexed_candidates_df, len(pivots))
    pivot = F.col("pivot")
    block_counts = {
        pivot_id: max(1, math.ceil(size / config.rows_per_block))
        for pivot_id, size in enumerate(regions.sizes)
    }
    n_blocks = frames.lookup_literal(pivot, block_counts, 1)
    block_id = F.pmod(F.xxhash64("row"), n_blocks)

    def search_blocks(probes_df: DataFrame) -> DataFrame:
        """Return each query's top k in its assigned blocks, replicating a block once per batch of queries."""
        probe_counts = probes_df.groupBy("pivot").count().collect()
        replica_counts = {
            pivot_id: math.ceil(
                count / (block_counts[pivot_id] * config.queries_per_block)
            )
            for pivot_id, count in probe_counts
        }
        n_replicas = frames.lookup_literal(pivot, replica_counts, 1)
        salted_probes_df = probes_df.withColumn(
            "query_block", F.pmod(F.xxhash64("row", "vec_id"), n_replicas)
        )
        blocks_df = indexed_candidates_df.filter(
            pivot.isin(list(replica_counts))
        ).withColumn("block", block_id)
        cogroup_inputs = repartition_by_keys(
            salted_probes_df, _TILE_KEYS
        ), repartition_by_keys(
            blocks_df.withColumn("query_block", _explode_range(n_replicas)), _TILE_KEYS
        )
        schema = "query_id bigint, vec_id bigint, score bigint"
        matches_df = map_cogroups(
            *cogroup_inputs,
            _TILE_KEYS,
            lambda left, right: _search_tile(left, right, k),
            schema,
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return matches_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)

    def select_regions(distances: pa.ListArray, min_scores: pa.Array) -> Columns:
        region_mask = regions.in_reach(
            _to_padded_matrix(distances), min_scores.fill_null(_LOWEST).to_numpy()
        )
        return {
            "pivot": pa.ListArray.from_arrays(
                lengths_to_offsets(region_mask.sum(axis=1)), np.nonzero(region_mask)[1]
            )
        }

    # Search a nearby block first: its k-th best score is a lower bound that prunes most work in distant blocks.
    initial_matches_df = search_blocks(
        indexed_queries_df.withColumns({"block": block_id, "floor": F.lit(_LOWEST)})
    )
    min_scores_df = initial_matches_df.filter(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), F.col("score").alias("floor")
    )
    bounded_queries_df = indexed_queries_df.join(min_scores_df, "vec_id", "left")
    routed_queries_df = materialize(
        frames.with_arrow_columns(
            bounded_queries_df,
            select_regions,
            [F.col("distances"), F.col("floor")],
            "pivot array<int>",
        )
    )
    return search_blocks(
        routed_queries_df.withColumn("pivot", F.explode(pivot)).withColumn(
            "block", _explode_range(n_blocks)
        )
    )


class PivotRegions(NamedTuple):
    """Statistics of candidates grouped by nearest pivot: their count and min and max distance to every pivot."""

    sizes: np.ndarray
    least: np.ndarray
    greatest: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, n_pivots: int) -> PivotRegions:
        """Compute region statistics from a DataFrame with ``distances`` and nearest ``pivot`` columns."""
        grouped = df.select(
            "pivot", F.posexplode("distances").alias("other", "distance")
        ).groupBy("pivot", "other")
        stats = np.zeros((3, n_pivots, n_pivots))
        for pivot, other_pivot, *pair_stats in grouped.agg(
            F.count("*"), F.min("distance"), F.max("distance")
        ).collect():
            stats[:, pivot, other_pivot] = pair_stats
        return cls(stats[0, :, 0], stats[1], stats[2])

    def in_reach(self, distances: np.ndarray, min_scores: np.ndarray) -> np.ndarray:
        """Return a query-by-region mask of where a candidate could reach ``min_scores``. Pivot 0 is the origin."""
        upper_bounds = []
        for min_distances, max_distances in zip(self.least, self.greatest):
            distance_bounds = np.maximum(
                min_distances - distances, distances - max_distances
            ).max(axis=1, initial=0)
            upper_bounds.append(
                _score_upper_bounds(
                    distances[:, 0] ** 2,
                    max_distances[0] ** 2,
                    distance_bounds,
                    2 * max_distances.max() ** 2,
                )
            )
        return (np.column_stack(upper_bounds) >= min_scores[:, None]) & (self.sizes > 0)


class PivotTable:
    """In-memory index of a block of candidates and their distances to the pivots."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.distances = np.ascontiguousarray(distances.T)
        self.squares = np.square(vectors, dtype=float).sum(axis=1)
        self.scale = self.squares.max(initial=0) + distances.max(initial=0) ** 2
        self.n_scored = 0

    def search(
        self,
        query_id: int,
        query: np.ndarray,
        distances: np.ndarray,
        k: int,
        min_score: int,
    ) -> np.ndarray:
        """Return the top ``k`` candidates scoring at least ``min_score``, as a row of ids and a row of scores."""
        query_sq_norm = np.square(query, dtype=float).sum()
        distance_bounds = np.abs(self.distances - distances[:, None]).max(
            axis=0, initial=0
        )
        upper_bounds = _score_upper_bounds(
            query_sq_norm, self.squares, distance_bounds, self.scale
        )
        pending = np.flatnonzero((upper_bounds >= min_score) & (self.ids != query_id))
        pending = pending[np.argsort(-upper_bounds[pending])]

        top_k = np.zeros((2, 0), np.int64)
        batch_size = 2 * k
        while len(pending) and upper_bounds[pending[0]] >= min_score:
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            batch = batch[upper_bounds[batch] >= min_score]
            scores = self._scores(batch, query, query_sq_norm)
            top_k = np.hstack(
                [top_k, np.array([self.ids[batch], scores])[:, scores >= min_score]]
            )
            top_k = top_k[:, np.lexsort([top_k[0], ~top_k[1]])[:k]]
            min_score = top_k[1, -1] if top_k.shape[1] == k else min_score
        return top_k

    def _scores(
        self, indices: np.ndarray, query: np.ndarray, query_sq_norm: float
    ) -> np.ndarray:
        self.n_scored += len(indices)
        if query_sq_norm * self.scale < 2.0**124:
            return self.vectors[indices] @ query
        exact_scores = self.vectors[indices].astype(object) @ query.astype(object)
        return np.clip(exact_scores, _LOWEST, _HIGHEST).astype(np.int64)


def compute_pivot_distances(pivots: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix, with one row per vector and one column per pivot."""
    width = max(pivots.shape[1], vectors.shape[1])
    pivots, vectors = (
        _pad_to_width(matrix, width).astype(float) for matrix in (pivots, vectors)
    )
    return np.column_stack(
        [np.linalg.norm(vectors - pivot, axis=1) for pivot in pivots]
    )


def _score_upper_bounds(
    query_sq_norms: np.ndarray,
    candidate_sq_norms: np.ndarray,
    distance_bounds: np.ndarray,
    scale: float,
) -> np.ndarray:
    """Return upper bounds on inner products, given squared norms and lower bounds on the distances."""
    return np.maximum(
        (query_sq_norms + candidate_sq_norms - distance_bounds**2) / 2
        + _ROUNDING_TOLERANCE * (query_sq_norms + scale),
        _LOWEST,
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_valid = F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    return df.filter(is_valid).select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), count - 1))


def _select_pivots(candidates: DataFrame, config: SearchConfig) -> np.ndarray:
    """Select pivots from a sample of candidates by farthest-first traversal, with the origin as the first pivot."""
    sample = (
        candidates.orderBy(F.xxhash64("vec_id")).limit(config.pivot_sample).toArrow()
    )
    points = _to_padded_matrix(sample["vector"].combine_chunks())
    pivots = np.zeros((1, points.shape[1]), np.int64)
    min_distances = compute_pivot_distances(pivots, points)[:, 0]
    while len(pivots) < config.n_pivots and min_distances.any():
        pivots = np.vstack([pivots, points[min_distances.argmax()]])
        min_distances = np.minimum(
            min_distances, compute_pivot_distances(pivots[-1:], points)[:, 0]
        )
    return pivots


def _with_distances(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add the ``distances`` to all pivots, the nearest ``pivot``, and a ``row`` id that is stable once materialized."""

    def compute_distance_columns(vectors: pa.ListArray) -> Columns:
        distances = compute_pivot_distances(pivots, _to_padded_matrix(vectors))
        return {
            "distances": distances,
            "pivot": distances[:, 1:].argmin(axis=1) if len(pivots) > 1 else 0,
        }

    distances_df = frames.with_arrow_columns(
        df,
        compute_distance_columns,
        [F.col("vector")],
        "distances array<double>, pivot int",
    )
    return distances_df.withColumn("row", F.monotonically_increasing_id())


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> Columns:
    matches = [np.zeros((3, 0), np.int64)]
    if len(queries) and len(candidates):
        query_vectors, candidate_vectors = (
            _to_padded_matrix(table["vector"].combine_chunks())
            for table in (queries, candidates)
        )
        query_distances, candidate_distances = (
            _to_padded_matrix(table["distances"].combine_chunks())
            for table in (queries, candidates)
        )
        width = max(query_vectors.shape[1], candidate_vectors.shape[1])
        index = PivotTable(
            candidates["vec_id"].to_numpy(),
            _pad_to_width(candidate_vectors, width),
            candidate_distances,
        )
        query_ids = queries["vec_id"].to_pylist()
        min_scores = queries["floor"].fill_null(_LOWEST).to_pylist()
        for query_id, query, distances, min_score in zip(
            query_ids, _pad_to_width(query_vectors, width), query_distances, min_scores
        ):
            top_k = index.search(query_id, query, distances, k, min_score)
            matches.append(np.vstack([np.full(top_k.shape[1], query_id), top_k]))
    return dict(zip(["query_id", "vec_id", "score"], np.hstack(matches)))


def _to_padded_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert a list array to a matrix, zero-padding each row to the length of the longest list."""
    lengths = np.diff(get_list_offsets(lists))
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _pad_to_width(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix, [(0, 0), (0, width - matrix.shape[1])])
