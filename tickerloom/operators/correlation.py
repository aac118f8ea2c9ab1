"""Pairwise correlations of daily asset returns, using only the days on which both assets have data.

Pairs are computed in tiles: each task receives the histories of two bounded blocks of symbols, multiplies
them as matrices, and returns only the qualifying pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.columns import PAIR_KEY
from tickerloom.kernels.moments import align_series, row_moments
from tickerloom.operators.arrow import (
    Columns,
    map_groups,
    map_slices,
    repartition_by_keys,
)
from tickerloom.operators.market_tiles import SYMBOLS_PER_BLOCK, Histories, Tile
from tickerloom.operators.series import (
    MEMBERS_PER_BLOCK,
    pack_series,
    with_pair_series,
    with_series,
)
from tickerloom.operators.skew import (
    assign_blocks,
    replicate_to_tiles,
    find_matching_pairs,
)
from tickerloom.runtime import materialize

STRONG_CORRELATION = 0.8
MIN_SHARED_DAYS = 60
PAIR_SCHEMA = "symbol_a string, symbol_b string, n_days bigint, corr double"

_PEER_DECIMALS = 9
# A symbol with enough peers at or above this correlation in nearby families can skip the other families.
_CLOSE_PEER_THRESHOLD = 0.75


def watchlist_correlations(
    watchlists: DataFrame, returns: DataFrame, block_size: int = MEMBERS_PER_BLOCK
) -> DataFrame:
    """Compute the correlation of every pair of symbols on each watchlist."""

    def correlate_all_pairs(members: pa.Table) -> Columns:
        tile = Tile.of(members)
        return tile.pairs(np.ones_like(tile.corr, bool))

    blocks = assign_blocks(
        watchlists.distinct(), ["watchlist_id"], "symbol", block_size
    )
    tiles = replicate_to_tiles(with_series(blocks, pack_series(returns), "left"))
    keys = ["watchlist_id", "tile"]
    return map_groups(
        repartition_by_keys(tiles, keys), keys, correlate_all_pairs, PAIR_SCHEMA
    ).drop("tile")


def monthly_correlations(
    watchlists: DataFrame,
    returns: DataFrame,
    window: int = MIN_SHARED_DAYS,
    block_size: int = MEMBERS_PER_BLOCK,
) -> DataFrame:
    """Compute each watchlist pair's month-end correlation over the trailing ``window`` shared days."""

    def correlate_at_month_ends(pairs: pa.Table) -> Columns:
        calendar, a, b = align_series(pairs["series_a"], pairs["series_b"])
        pair_idx, day_idx = np.nonzero(~(np.isnan(a) | np.isnan(b)))
        month = calendar.astype("datetime64[M]")[day_idx]
        is_month_end = np.ones(len(pair_idx), bool)
        is_month_end[:-1] = (pair_idx[:-1] != pair_idx[1:]) | (month[:-1] != month[1:])
        window_ends = np.flatnonzero(is_month_end)
        window_ends = window_ends[
            window_ends - np.searchsorted(pair_idx, pair_idx[window_ends]) >= window - 1
        ]
        rows = pair_idx[window_ends]
        window_days = day_idx[window_ends[:, None] + np.arange(1 - window, 1)]
        return {
            "symbol_a": pairs["symbol_a"].take(rows),
            "symbol_b": pairs["symbol_b"].take(rows),
            "date": calendar[window_days[:, -1]],
            "window_start": calendar[window_days[:, 0]],
            "corr": row_moments(
                a[rows[:, None], window_days], b[rows[:, None], window_days]
            ).corr,
        }

    blocks = assign_blocks(
        watchlists.distinct(), ["watchlist_id"], "symbol", block_size
    )
    watchlist_pairs = materialize(
        repartition_by_keys(
            find_matching_pairs(blocks, ["watchlist_id"]), ["symbol_a", "symbol_b"]
        )
    )
    schema = (
        "symbol_a string, symbol_b string, date date, window_start date, corr double"
    )
    return map_slices(
        with_pair_series(watchlist_pairs, materialize(pack_series(returns))),
        correlate_at_month_ends,
        schema,
    )


def find_strong_pairs(
    returns: DataFrame,
    threshold: float = STRONG_CORRELATION,
    min_days: int = MIN_SHARED_DAYS,
    block_size: int = SYMBOLS_PER_BLOCK,
) -> DataFrame:
    """Return all pairs in the market whose absolute correlation is at least ``threshold``."""
    histories = Histories.of(pack_series(returns), min_days, block_size).with_families(
        threshold
    )
    return histories.scan(make_strong_pair_selector(threshold, min_days), PAIR_SCHEMA)


def make_strong_pair_selector(
    threshold: float, min_days: int
) -> Callable[[Tile], Columns]:
    """Return a function that selects the ``find_strong_pairs`` rows from a tile."""
    return lambda tile: tile.pairs(
        (tile.n_days >= min_days) & (np.abs(tile.corr) >= threshold)
    )


def find_closest_peers(
    returns: DataFrame,
    n_peers: int = 5,
    min_days: int = MIN_SHARED_DAYS,
    block_size: int = SYMBOLS_PER_BLOCK,
) -> DataFrame:
    """Return each symbol's ``n_peers`` most correlated peers by ranking the top candidates from every tile.

    If the market has families, these are searched for close peers first. Two symbols that both have enough
    close peers cannot improve each other's results, so they are not compared again.
    """

    def get_top_k_indices(score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # argmax returns the first maximum, so ties are broken in symbol order.
        remaining = np.ascontiguousarray(np.where(np.isnan(score), -np.inf, score))
        row_idx = np.arange(len(score))
        top_k = np.empty((len(score), n_peers), int)
        for rank in range(n_peers):
            columns = remaining.argmax(axis=1)
            top_k[:, rank] = np.where(
                remaining[row_idx, columns] > -np.inf, columns, -1
            )
            remaining[row_idx, columns] = -np.inf
        rows, ranks = np.nonzero(top_k >= 0)
        return rows, top_k[rows, ranks]

    def prune_candidates(candidates: pa.Table) -> Columns:
        symbol_ids = candidates["symbol_a"].combine_chunks().dictionary_encode().indices
        sort_keys = [
            ("owner", "ascending"),
            ("score", "descending"),
            ("symbol_b", "ascending"),
        ]
        ranked = (
            candidates.append_column("owner", symbol_ids)
            .combine_chunks()
            .sort_by(sort_keys)
        )
        sorted_ids = ranked["owner"].to_numpy()
        top_k = ranked.filter(
            np.arange(len(sorted_ids)) - np.searchsorted(sorted_ids, sorted_ids)
            < n_peers
        )
        return dict(zip(top_k.column_names, top_k.columns))

    def select_candidates(tile: Tile) -> Columns:
        eligible = (tile.n_days >= min_days) & (tile.left[:, None] != tile.right)
        score = np.where(eligible, tile.corr.round(_PEER_DECIMALS), np.nan)
        rows, columns = get_top_k_indices(score)
        a, b = tile.left[rows], tile.right[columns]
        if not tile.is_diagonal:
            reverse_columns, reverse_rows = get_top_k_indices(score.T)
            a = np.append(a, tile.right[reverse_columns])
            b = np.append(b, tile.left[reverse_rows])
            rows = np.append(rows, reverse_rows)
            columns = np.append(columns, reverse_columns)
        return tile.cells(rows, columns, a, b) | {"score": score[rows, columns]}

    histories = Histories.of(pack_series(returns), min_days, block_size)
    schema = f"{PAIR_SCHEMA}, score double"
    family_histories = histories.with_families(_CLOSE_PEER_THRESHOLD)
    if family_histories.n_families:
        family_candidates = family_histories.in_families().scan(
            select_candidates, schema, condense=prune_candidates
        )
        close_peers = materialize(
            family_candidates.filter(F.col("score") >= _CLOSE_PEER_THRESHOLD)
        )
        resolved_symbols = (
            close_peers.groupBy(F.col("symbol_a").alias("symbol"))
            .count()
            .filter(F.col("count") >= n_peers)
        )
        fallback_candidates = histories.scan(
            select_candidates,
            schema,
            histories.rows.join(resolved_symbols, "symbol", "left_anti"),
            prune_candidates,
        )
        candidates = close_peers.union(fallback_candidates).dropDuplicates(PAIR_KEY)
    else:
        candidates = histories.scan(
            select_candidates, schema, condense=prune_candidates
        )
    rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("score"), "peer")
    )
    return (
        candidates.withColumnsRenamed({"symbol_a": "symbol", "symbol_b": "peer"})
        .select("symbol", rank.alias("peer_rank"), "peer", "n_days", "corr")
        .filter(F.col("peer_rank") <= n_peers)
    )
