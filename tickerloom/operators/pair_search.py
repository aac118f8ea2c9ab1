"""Find strongly correlated pairs with locality-sensitive hashing (LSH) instead of an all-pairs comparison.

Histories only partially overlap, so each is hashed in short windows: a pair correlated over its common days is also
correlated in some window. Hashes are comparable only if both symbols trade on the hashed days. Each window's trading
calendars are therefore inferred first, and a history is hashed once per calendar, on the intersection with its own.

Sketches for each window and calendar pair are searched in cells of bounded size, and the few resulting candidate
pairs are verified exactly. Symbols that match no calendar, or that fall in an oversized bucket of near-identical
histories, fall back to an exact tiled comparison with all other symbols.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.columns import PAIR_KEY
from tickerloom.kernels import hyperplanes
from tickerloom.kernels.calendars import WINDOW_DAYS, Calendars, Windows
from tickerloom.kernels.hyperplanes import N_PLANES, Sketches
from tickerloom.kernels.moments import align_series, row_moments
from tickerloom.operators.arrow import (
    Columns,
    flat_map_batches,
    map_groups,
    map_slices,
    repartition_by_keys,
)
from tickerloom.operators.correlation import (
    MIN_SHARED_DAYS,
    PAIR_SCHEMA,
    STRONG_CORRELATION,
    make_strong_pair_selector,
)
from tickerloom.operators.market_tiles import Histories
from tickerloom.operators.series import pack_series, with_pair_series
from tickerloom.operators.skew import assign_blocks, replicate_to_tiles
from tickerloom.runtime import materialize

# Worst-case ratio of a hashed pair's best window correlation to its overall correlation.
_DILUTION = 0.9
_MIN_BAND_BITS = 6
# Target recall of the bands within one cell, used when a pair can collide in several cells.
_RECALL_PER_CELL = 0.6
_HISTORIES_PER_BATCH = 64
_SIGNATURE_SCHEMA = (
    "symbol string, calendar int, other_calendar int, cells array<bigint>, "
    "sides array<bigint>, moves array<bigint>, jumpy boolean, before int, after int"
)


@dataclass(frozen=True)
class LshConfig:
    """LSH settings. ``recall`` is the minimum collision probability: that of the weakest pair with 60 common days.

    Each window has up to ``most_calendars`` calendars: its most frequent trading-day pattern, plus any shared by at least
    ``symbols_per_calendar`` symbols. ``sketches_per_cell`` and ``sketches_per_bucket`` bound the work per task.
    """

    recall: float = 0.95
    seed: int = 42
    most_calendars: int = 16
    symbols_per_calendar: int = 20
    sketches_per_cell: int = 2**17
    sketches_per_bucket: int = 2**10


def find_approx_strong_pairs(
    returns: DataFrame,
    threshold: float = STRONG_CORRELATION,
    min_days: int = MIN_SHARED_DAYS,
    search: LshConfig = LshConfig(),
) -> DataFrame:
    """Approximate ``find_strong_pairs`` with high recall and no false positives."""

    def compute_pair_moments(pairs: pa.Table) -> Columns:
        moments = row_moments(*align_series(pairs["series_a"], pairs["series_b"])[1:])
        return {name: pairs[name] for name in PAIR_KEY} | moments._asdict()

    histories = Histories.of(pack_series(returns), min_days)
    candidates, fallback_symbols = candidate_pairs(histories, threshold, search)
    pair_stats = map_slices(
        with_pair_series(candidates, histories.rows), compute_pair_moments, PAIR_SCHEMA
    )
    lsh_pairs = pair_stats.filter(
        (F.col("n_days") >= min_days) & (F.abs("corr") >= threshold)
    )
    if fallback_symbols.isEmpty():
        return lsh_pairs
    exact_pairs = histories.scan(
        make_strong_pair_selector(threshold, min_days),
        PAIR_SCHEMA,
        focus=fallback_symbols,
    )
    return lsh_pairs.union(exact_pairs).dropDuplicates(PAIR_KEY)


def infer_trading_calendars(
    histories: Histories, search: LshConfig = LshConfig()
) -> Calendars:
    """Infer each window's calendars from the most frequent trading-day patterns across all histories."""

    def count_patterns(batch: pa.Table) -> Columns:
        windows = Windows.of(*align_series(batch["series"]))
        patterns = pa.table(
            {
                "number": windows.number,
                "pattern": pa.array(windows.patterns(), pa.binary()),
            }
        )
        batch_counts = patterns.group_by(
            patterns.column_names, use_threads=False
        ).aggregate([([], "count_all")])
        return {
            "number": batch_counts["number"],
            "pattern": batch_counts["pattern"],
            "n": batch_counts["count_all"],
        }

    schema = "number int, pattern binary, n bigint"
    counts = map_slices(
        histories.rows.select("series"), count_patterns, schema, _HISTORIES_PER_BATCH
    )
    rank = F.row_number().over(
        Window.partitionBy("number").orderBy(F.desc("n"), F.desc("pattern"))
    )
    ranked = (
        counts.groupBy("number", "pattern")
        .agg(F.sum("n").alias("n"))
        .withColumn("place", rank)
    )
    is_frequent = (F.col("place") == 1) | (F.col("n") >= search.symbols_per_calendar)
    top_patterns = ranked.filter(
        (F.col("place") <= search.most_calendars) & is_frequent
    ).select("place", "number", "pattern")
    return Calendars.of(row[1:] for row in sorted(top_patterns.collect()))


def candidate_pairs(
    histories: Histories, threshold: float, search: LshConfig = LshConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return the LSH candidate pairs and the symbols that need an exact tiled scan, both materialized."""
    rng = np.random.default_rng(search.seed)
    planes = rng.normal(size=(WINDOW_DAYS, N_PLANES))
    cell_bands, bands = _build_lsh_bands(
        histories.n_symbols,
        hyperplanes.sign_agreement_probability(_DILUTION * threshold),
        search,
        rng,
    )

    def search_cell(cell: pa.Table) -> Columns:
        bitsets = (
            cell[name].combine_chunks().flatten().to_numpy().reshape(len(cell), -1)
            for name in ("sides", "moves")
        )
        sketches = Sketches(
            *bitsets, *(cell[name].to_numpy() for name in ("jumpy", "before", "after"))
        )
        # Permute the planes per cell; with identical bands, every cell would miss the same pairs.
        permuted_bands = np.random.default_rng(
            cell["cell"][0].as_py() % 2**63
        ).permutation(N_PLANES)[bands]
        (a, b), overflow = hyperplanes.find_candidate_pairs(
            sketches, permuted_bands, threshold, search.sketches_per_bucket
        )
        calendars_match = (
            cell["calendar"].to_numpy()[a] == cell["other_calendar"].to_numpy()[b]
        )
        return {
            name: cell["symbol"].take(np.append(indices[calendars_match], overflow))
            for name, indices in (("a", a), ("b", b))
        }

    sketches = _compute_signatures(
        histories, infer_trading_calendars(histories, search), planes, cell_bands
    )
    cells = assign_blocks(
        sketches.withColumn("cell", F.explode("cells")),
        ["cell"],
        "symbol",
        2 * search.sketches_per_cell,
    )
    tiles = replicate_to_tiles(cells).drop("cells", "on_left", "on_right")
    key = ["cell", "tile"]
    matches = map_groups(
        repartition_by_keys(tiles, key), key, search_cell, "a string, b string"
    )
    pairs = matches.select(F.least("a", "b"), F.greatest("a", "b")).toDF(*PAIR_KEY)
    pairs = materialize(repartition_by_keys(pairs, PAIR_KEY).distinct())
    # Symbols in oversized buckets are emitted as self-pairs.
    overflow_symbols = pairs.filter(F.col("symbol_a") == F.col("symbol_b")).select(
        "symbol_a"
    )
    fallback_symbols = (
        sketches.filter(F.isnull("cells")).select("symbol").union(overflow_symbols)
    )
    return pairs.filter(F.col("symbol_a") != F.col("symbol_b")), materialize(
        fallback_symbols
    )


def _build_lsh_bands(
    n_symbols: int, agreement_prob: float, search: LshConfig, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Build the LSH bands that assign sketches to cells and to buckets within a cell. Bands widen with ``n_symbols``.

    ``agreement_prob`` is the probability that the weakest qualifying pair falls on the same side of a hyperplane.
    """

    def sample_bands(n_planes: int, hit_rate: float, recall: float) -> np.ndarray:
        n_bands = math.ceil(
            math.log(1 - recall) / math.log(1 - hit_rate * agreement_prob**n_planes)
        )
        return np.array(
            [rng.choice(N_PLANES, n_planes, replace=False) for _ in range(n_bands)]
        )

    n_planes = max(
        min(n_symbols, search.sketches_per_cell).bit_length(), _MIN_BAND_BITS
    )
    if n_symbols <= search.sketches_per_cell:
        return np.zeros((1, 1), int), sample_bands(n_planes, 1, search.recall)
    n_splits = math.ceil(math.log2(n_symbols / search.sketches_per_cell))
    return sample_bands(n_splits + 1, _RECALL_PER_CELL, search.recall), sample_bands(
        n_planes, 1, _RECALL_PER_CELL
    )


def _compute_signatures(
    histories: Histories,
    calendars: Calendars,
    planes: np.ndarray,
    cell_bands: np.ndarray,
) -> DataFrame:
    """Compute a sketch and ``cells`` per symbol, window and other calendar. Unmatched symbols get one row with null ``cells``."""

    def sketch_batch(batch: pa.Table) -> list[Columns]:
        windows = Windows.of(*align_series(batch["series"]))
        sessions = calendars.in_windows(windows)
        calendar_ids = calendars.followed(windows)
        matched_histories = np.setdiff1d(
            windows.history, windows.history[calendar_ids < 0]
        )
        should_hash = np.isin(windows.history, matched_histories) & (
            np.abs(windows.returns) > 0
        ).any(axis=1)
        window, other_calendar = np.nonzero(sessions.any(axis=2) & should_hash[:, None])
        calendar = calendar_ids[window]
        n_calendars = sessions.shape[1]

        common_returns = np.where(
            sessions[window, calendar] & sessions[window, other_calendar],
            windows.returns[window],
            np.nan,
        )
        sketches = Sketches(
            *hyperplanes.compute_sketches(
                common_returns, windows.around[window], planes
            ),
            *windows.neighbours()[:, window],
        )
        group_ids = (
            windows.number[window] * n_calendars + np.minimum(calendar, other_calendar)
        ) * n_calendars + np.maximum(calendar, other_calendar)
        band_ids = group_ids[:, None] * len(cell_bands) + np.arange(len(cell_bands))
        cells = (band_ids << cell_bands.shape[1]) + np.column_stack(
            [*hyperplanes.iter_band_keys(sketches.sides, cell_bands)]
        )
        signatures = {
            "calendar": calendar,
            "other_calendar": other_calendar,
            "cells": cells,
        } | sketches._asdict()
        unmatched = {
            "symbol": batch["symbol"].take(
                np.setdiff1d(np.arange(len(batch)), matched_histories)
            )
        }
        return [
            {"symbol": batch["symbol"].take(windows.history[window])} | signatures,
            unmatched,
        ]

    return materialize(
        flat_map_batches(
            histories.rows.select("symbol", "series"),
            sketch_batch,
            _SIGNATURE_SCHEMA,
            _HISTORIES_PER_BATCH,
        )
    )
