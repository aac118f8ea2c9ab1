"""Tiled all-pairs correlation of return series, pruning tiles that cannot contain a result.

A tile pairs two bounded blocks of series, which a task multiplies as matrices, one strip (sub-block) of each at a time.
A series is not replicated to blocks with too little date overlap, or whose clusters provably cannot meet the correlation
threshold. Neither rule drops a qualifying pair. The cost remains quadratic for unclustered series of the same period.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.kernels.families import find_clusters
from tickerloom.kernels.moments import align_series, cross_correlations
from tickerloom.operators.arrow import (
    Columns,
    reduce_batches,
    layout_of,
    flat_map_groups,
    map_slices,
    repartition_by_keys,
)
from tickerloom.operators.skew import replicate_to_tiles
from tickerloom.runtime import materialize, task_count

SYMBOLS_PER_BLOCK = 1_500
# Correlating two strips allocates about 15 matrices, each with one cell per pair.
SYMBOLS_PER_STRIP = 512

_RETURNS_PER_BLOCK = 4_000_000
# Each series is replicated once per block, so past this block count, grow the blocks up to the per-task limit instead.
_ENOUGH_BLOCKS = 12
_MOST_RETURNS_PER_BLOCK = 16_000_000
# Clusters are bits in a 64-bit mask. The lowest bit marks unclustered series, which are candidates for any series.
_MOST_FAMILIES, _LOOSE, _ALL_FAMILIES = 62, 1, -1


class Tile(NamedTuple):
    """Correlations for one tile. ``left`` and ``right`` map its rows and columns to indices in sorted ``symbols``."""

    symbols: pa.ChunkedArray
    left: np.ndarray
    right: np.ndarray
    n_days: np.ndarray
    corr: np.ndarray

    @classmethod
    def of(cls, members: pa.Table) -> Tile:
        """Correlate the two sides of a tile."""
        members = members.sort_by("symbol")
        left, right = (
            np.flatnonzero(members[side].to_numpy()) for side in ("on_left", "on_right")
        )
        _, returns = align_series(members["series"])
        return cls(
            members["symbol"],
            left,
            right,
            *cross_correlations(returns[left], returns[right]),
        )

    @property
    def is_diagonal(self) -> bool:
        """Whether the tile pairs a block with itself, so that every pair appears twice."""
        return np.array_equal(self.left, self.right)

    def cells(
        self, rows: np.ndarray, columns: np.ndarray, a: np.ndarray, b: np.ndarray
    ) -> Columns:
        """Return the given cells, labeled with the symbols at indices ``a`` and ``b``."""
        symbol_cols = {
            "symbol_a": self.symbols.take(a),
            "symbol_b": self.symbols.take(b),
        }
        return symbol_cols | {
            "n_days": self.n_days[rows, columns],
            "corr": self.corr[rows, columns],
        }

    def pairs(self, mask: np.ndarray) -> Columns:
        """Return the distinct pairs selected by ``mask``, with the smaller symbol first."""
        rows, columns = np.nonzero(np.triu(mask, 1) if self.is_diagonal else mask)
        a, b = self.left[rows], self.right[columns]
        return self.cells(rows, columns, np.minimum(a, b), np.maximum(a, b))


def iter_strip_tiles(
    members: pa.Table, min_days: int, strip_size: int = SYMBOLS_PER_STRIP
) -> Iterator[Tile]:
    """Split a tile from ``Histories.tiles`` into two-strip sub-tiles, so matrix size is independent of block size."""
    symbol_order = pc.sort_indices(members["symbol"]).to_numpy().astype(np.int64)
    symbols = members["symbol"].take(symbol_order)
    names = ["focus", "family", "first", "last", "reach", "on_left", "on_right"]
    focus, cluster_bits, first, last, candidate_bits, on_left, on_right = (
        members[name].to_numpy()[symbol_order] for name in names
    )
    strip_order = np.lexsort((last, first, cluster_bits, focus))
    chunks = members["series"].chunks
    chunk_offsets = np.cumsum([0, *map(len, chunks)])

    def iter_strips(side_mask: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        side_idx = strip_order[side_mask[strip_order]]
        for start in range(0, len(side_idx), strip_size):
            symbol_idx = np.sort(side_idx[start : start + strip_size])
            row_idx, inverse = np.unique(symbol_order[symbol_idx], return_inverse=True)
            # Calling take() on the whole column would first copy all of it into one chunk.
            selections = zip(
                chunks,
                np.split(row_idx, np.searchsorted(row_idx, chunk_offsets[1:-1])),
                chunk_offsets,
            )
            days, returns = align_series(
                pa.chunked_array(
                    [chunk.take(idx - offset) for chunk, idx, offset in selections]
                )
            )
            yield symbol_idx, days, returns[inverse]

    def is_candidate_pair(a: np.ndarray, b: np.ndarray) -> bool:
        cluster_matches = (
            (candidate_bits[src] & np.bitwise_or.reduce(cluster_bits[dst])).any()
            for src, dst in ((a, b), (b, a))
        )
        return (focus[a].any() or focus[b].any()) and all(cluster_matches)

    right_strips = list(iter_strips(on_right))
    is_diagonal = np.array_equal(on_left, on_right)
    for i, (left, left_days, a) in enumerate(
        right_strips if is_diagonal else iter_strips(on_left)
    ):
        for right, right_days, b in right_strips[i if is_diagonal else 0 :]:
            common_days, a_idx, b_idx = np.intersect1d(
                left_days, right_days, assume_unique=True, return_indices=True
            )
            if len(common_days) >= min_days and is_candidate_pair(left, right):
                yield Tile(
                    symbols,
                    left,
                    right,
                    *cross_correlations(a.take(a_idx, axis=1), b.take(b_idx, axis=1)),
                )


class Histories(NamedTuple):
    """Materialized return series with at least ``min_days`` observations.

    Each row has a date range, a cluster bit (``family``) and a bitmask of candidate clusters (``reach``).
    """

    rows: DataFrame
    min_days: int
    n_symbols: int
    block_size: int
    longest: int
    n_families: int = 0

    @classmethod
    def of(
        cls, packed: DataFrame, min_days: int, block_size: int = SYMBOLS_PER_BLOCK
    ) -> Histories:
        """Materialize packed series. ``block_size`` applies to small markets; ``n_blocks`` may use larger blocks."""
        dates = F.col("series.dates")
        date_range = {
            "first": F.unix_date(F.array_min(dates)),
            "last": F.unix_date(F.array_max(dates)),
        }
        rows = materialize(
            packed.filter(F.size(dates) >= min_days).withColumns(date_range)
        )
        n_symbols, max_length = rows.agg(F.count("*"), F.max(F.size(dates))).first()
        unclustered = rows.withColumns(
            {"family": F.lit(_LOOSE), "reach": F.lit(_ALL_FAMILIES)}
        )
        max_length = max_length or 1
        return cls(
            unclustered,
            min_days,
            n_symbols,
            min(block_size, math.ceil(_RETURNS_PER_BLOCK / max_length)),
            max_length,
        )

    def with_families(self, threshold: float) -> Histories:
        """Assign clusters so that tiles can prune pairs whose absolute correlation is below ``threshold``.

        Clusters are fitted on a block-sized sample. A poor sample prunes less but does not affect the results.
        """
        if self.n_symbols <= self.block_size:
            return self
        is_sampled = F.pmod(F.xxhash64("symbol"), self.n_symbols) < self.block_size
        sample = self.rows.filter(is_sampled).select("series").toArrow()["series"]
        clusters = (
            find_clusters(*align_series(sample), threshold, _MOST_FAMILIES)
            if len(sample)
            else []
        )
        if not clusters:
            return self
        bits = _LOOSE << np.arange(1, len(clusters) + 1)

        def assign_clusters(rows: pa.Table) -> Columns:
            aligned = align_series(rows["series"])
            is_member = np.array([cluster.holds(*aligned) for cluster in clusters])
            is_candidate = np.array(
                [
                    cluster.highest_correlation(*aligned) >= threshold
                    for cluster in clusters
                ]
            )
            cluster_bits = np.where(
                is_member.any(axis=0), bits[is_member.argmax(axis=0)], _LOOSE
            )
            return dict(zip(rows.column_names, rows.columns)) | {
                "family": cluster_bits,
                "reach": _LOOSE | bits @ is_candidate,
            }

        rows = self.rows.drop("family", "reach")
        clustered = map_slices(
            rows,
            assign_clusters,
            f"{rows.schema.toNullable().toDDL()}, family bigint, reach bigint",
        )
        return self._replace(rows=materialize(clustered), n_families=len(clusters))

    def in_families(self) -> Histories:
        """Return only the series that belong to a cluster."""
        rows = self.rows.filter(F.col("family") != _LOOSE)
        return self._replace(rows=rows, n_symbols=rows.count())

    @property
    def n_blocks(self) -> int:
        """Number of blocks needed for the tiles to use all cores, increased only if two would not fit in a task."""
        spark = self.rows.sparkSession
        target_blocks = max(
            math.ceil(self.n_symbols / self.block_size),
            math.isqrt(2 * task_count(spark)),
        )
        soft_limit = max(
            _ENOUGH_BLOCKS, math.isqrt(4 * spark.sparkContext.defaultParallelism)
        )
        return max(
            min(target_blocks, soft_limit),
            math.ceil(self.n_symbols * self.longest / _MOST_RETURNS_PER_BLOCK),
        )

    def scan(
        self,
        selector: Callable[[Tile], Columns],
        schema: str,
        focus: DataFrame | None = None,
        condense: Callable[[pa.Table], Columns] | None = None,
    ) -> DataFrame:
        """Apply ``selector`` to every sub-tile, optionally reducing each tile's output with ``condense``."""
        min_days = self.min_days
        layout = layout_of(schema)

        def scan_tile(members: pa.Table) -> Iterator[Columns]:
            batches = map(selector, iter_strip_tiles(members, min_days))
            return reduce_batches(batches, condense, layout) if condense else batches

        return flat_map_groups(
            repartition_by_keys(self.tiles(focus), ["tile"]),
            ["tile"],
            scan_tile,
            schema,
        )

    def tiles(self, focus: DataFrame | None = None) -> DataFrame:
        """Replicate series to tiles so that each candidate pair with a ``symbol`` in ``focus`` is covered once."""
        rows = self.rows.withColumn("focus", F.lit(True))
        if focus is not None:
            focus_symbols = focus.select(
                "symbol", F.lit(True).alias("focus")
            ).distinct()
            rows = self.rows.join(focus_symbols, "symbol", "left").fillna(
                False, "focus"
            )
        n_blocks = self.n_blocks

        # Range partition boundaries are sampled, so materialize to disk to keep block assignments stable.
        partitioned = rows.repartitionByRange(
            n_blocks, "focus", "family", "first", "last", "symbol"
        )
        blocks = materialize(
            partitioned.withColumns(
                {"block": F.spark_partition_id(), "n_blocks": F.lit(n_blocks)}
            )
        )
        agg_exprs = (
            F.min("first"),
            F.max("last"),
            F.bool_or("focus"),
            F.bit_or("family"),
            F.bit_or("reach"),
        )
        stats_by_block = {
            block: stats
            for block, *stats in blocks.groupBy("block").agg(*agg_exprs).collect()
        }
        block_stats = (
            stats_by_block.get(block, (0, 0, False, 0, 0)) for block in range(n_blocks)
        )
        min_dates, max_dates, has_focus, cluster_bits, candidate_bits = (
            F.lit(list(values)) for values in zip(*block_stats)
        )

        def is_candidate_block(block_id: Column) -> Column:
            overlap = (
                F.least("last", max_dates[block_id])
                - F.greatest("first", min_dates[block_id])
                + 1
            )
            block_matches = F.col("reach").bitwiseAND(cluster_bits[block_id]) != 0
            row_matches = F.col("family").bitwiseAND(candidate_bits[block_id]) != 0
            return (
                (overlap >= self.min_days)
                & (F.col("focus") | has_focus[block_id])
                & block_matches
                & row_matches
            )

        return replicate_to_tiles(blocks, is_candidate_block)
