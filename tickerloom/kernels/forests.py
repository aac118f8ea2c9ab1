"""Per-symbol random forest training and prediction using bootstrap aggregation."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np

from tickerloom.kernels.trees import (
    BootstrapSamples,
    GrowthLimits,
    Trees,
    grow_trees,
    grow_batch,
    get_decision_paths,
)

SEED = 42

# Batch size in trees times rows: large enough to amortize Python overhead, small enough to fit in the CPU cache.
_SAMPLES_PER_BATCH = 80_000
# Size limit for multi-symbol batches. Must not exceed _SAMPLES_PER_BATCH, or a symbol might need a second batch.
_SHARED_SAMPLES = 50_000
_WORKING_BYTES = 16 * 2**20
# Bootstrap counts are cached for forests with the same row count. An entry uses a byte per sample of at most one batch.
_DRAW_CACHE_SIZE = 128


class Setting(NamedTuple):
    """Random forest hyperparameters. ``max_depth`` is None for unlimited depth."""

    n_estimators: int = 100
    max_depth: int | None = None
    min_samples_split: int = 2
    min_samples_leaf: int = 1

    @property
    def depth(self) -> float:
        """Maximum depth, or infinity if unlimited."""
        return np.inf if self.max_depth is None else self.max_depth

    @property
    def limits(self) -> GrowthLimits:
        """Stopping criteria for each tree."""
        return GrowthLimits(self.depth, self.min_samples_split, self.min_samples_leaf)


class Trials(NamedTuple):
    """One symbol's features and labels, with per-fold train (``seen``) and test (``asked``) row masks."""

    x: np.ndarray
    y: np.ndarray
    seen: np.ndarray
    asked: np.ndarray


def fit(x: np.ndarray, y: np.ndarray, setting: Setting) -> Iterator[Trees]:
    """Fit a forest on all rows, yielding its trees in batches."""
    batches = _iter_bootstrap_batches(np.ones((1, len(y)), bool), setting.n_estimators)
    return (
        grow_trees(x, y, bootstrap_counts, *setting.limits)
        for _, _, bootstrap_counts in batches
    )


def predict_unseen(
    x: np.ndarray,
    y: np.ndarray,
    train_masks: np.ndarray,
    test_masks: np.ndarray,
    settings: Sequence[Setting],
) -> np.ndarray:
    """For each setting and fold, fit on the rows in ``train_masks[fold]`` and predict those in ``test_masks[fold]``.

    Returns one prediction per setting and row; a row may appear in at most one test fold. Settings with
    the same leaf size share their trees: a smaller forest is a prefix of a larger one, and a limit on
    depth or split size only truncates a tree. Different leaf sizes share nodes until their splits diverge.
    """
    return _predict_batch([Trials(x, y, train_masks, test_masks)], settings)[0]


def predict_per_symbol(
    symbols: Iterable[Trials], settings: Sequence[Setting]
) -> Iterator[tuple[Trials, np.ndarray]]:
    """Yield each symbol with its ``predict_unseen`` result, batching symbols with small workloads together."""
    n_trees = max((setting.n_estimators for setting in settings), default=1)
    pending = []
    batch_size = 0
    for symbol in symbols:
        n_samples = len(symbol.y) * max(len(symbol.seen) * n_trees, len(settings))
        if pending and batch_size + n_samples >= _SHARED_SAMPLES:
            yield from zip(pending, _predict_batch(pending, settings))
            pending, batch_size = [], 0
        pending.append(symbol)
        batch_size += n_samples
    if pending:
        yield from zip(pending, _predict_batch(pending, settings))


def _predict_batch(
    symbols: list[Trials], settings: Sequence[Setting]
) -> list[np.ndarray]:
    """Compute out-of-fold predictions for one symbol, or for several whose trees fit into a single batch."""
    by_leaf_size: dict[int, list[int]] = {}
    for idx, setting in sorted(
        enumerate(settings), key=lambda entry: entry[1].min_samples_leaf
    ):
        by_leaf_size.setdefault(setting.min_samples_leaf, []).append(idx)
    groups = [[settings[idx] for idx in indices] for indices in by_leaf_size.values()]
    x = np.ascontiguousarray(np.concatenate([symbol.x for symbol in symbols]))
    predictions = np.zeros((len(settings), len(x)))
    row_offsets = np.cumsum([0, *(len(symbol.y) for symbol in symbols[:-1])])
    predictions_by_symbol = np.split(predictions, row_offsets[1:], axis=1)
    if not groups:
        return predictions_by_symbol

    covering_settings = [_get_covering_setting(group) for group in groups]
    for tree, row, estimator_idx, variants in _grow_trial_forests(
        symbols, row_offsets, covering_settings
    ):
        for indices, group, setting, trees in zip(
            by_leaf_size.values(), groups, covering_settings, variants
        ):
            in_forest = (estimator_idx < setting.n_estimators).take(tree)
            predictions[indices] += _sum_tree_predictions(
                trees, x, tree[in_forest], row[in_forest], estimator_idx, group
            )
    predictions /= [[setting.n_estimators] for setting in settings]

    # Clip to each fold's training label range, since rounding error can push a mean outside it.
    for (_, y, train_masks, test_masks), symbol_predictions in zip(
        symbols, predictions_by_symbol
    ):
        y_min, y_max = np.zeros((2, len(y)))
        for train_mask, test_mask in zip(train_masks, test_masks):
            y_min[test_mask], y_max[test_mask] = (
                y[train_mask].min(),
                y[train_mask].max(),
            )
        symbol_predictions.clip(y_min, y_max, out=symbol_predictions)
    return predictions_by_symbol


def _get_covering_setting(settings: list[Setting]) -> Setting:
    """Return a setting whose forest contains the forests of all ``settings``, which must share a leaf size."""
    tree_counts, _, min_splits, (min_leaf, *_) = zip(*settings)
    return Setting(
        max(tree_counts),
        max(settings, key=lambda setting: setting.depth).max_depth,
        min(min_splits),
        min_leaf,
    )


def _sum_tree_predictions(
    trees: Trees,
    x: np.ndarray,
    tree: np.ndarray,
    row: np.ndarray,
    estimator_idx: np.ndarray,
    settings: list[Setting],
) -> list[np.ndarray]:
    """Sum predictions per setting and row, using the decision path of ``row[i]`` through the covering ``tree[i]``."""
    paths, path_idx = get_decision_paths(trees, x, tree, row), np.arange(len(row))
    # Node sizes decrease along a path, so its stopping depth is the number of nodes large enough to split.
    # The trees were grown with the smallest split size, so that one needs no truncation.
    stop_depths, stricter_splits = (
        {},
        sorted({setting.min_samples_split for setting in settings})[1:],
    )
    if stricter_splits:
        paths = np.array(paths)
        sizes = trees.size.take(paths[:-1])
        stop_depths = {
            min_split: (sizes >= min_split).sum(axis=0) for min_split in stricter_splits
        }

    def get_terminal_nodes(depth: int, min_split: int) -> np.ndarray:
        return (
            paths.take(np.minimum(stop_depths[min_split], depth) * len(row) + path_idx)
            if min_split in stop_depths
            else paths[depth]
        )

    values = {
        (depth, min_split): trees.value.take(
            get_terminal_nodes(min(depth, len(paths) - 1), min_split)
        )
        for depth, min_split in {
            (setting.depth, setting.min_samples_split) for setting in settings
        }
    }
    in_forest = {
        n_trees: (estimator_idx < n_trees).take(tree)
        for n_trees in {setting.n_estimators for setting in settings}
    }
    return [
        np.bincount(
            row,
            values[setting.depth, setting.min_samples_split]
            * in_forest[setting.n_estimators],
            len(x),
        )
        for setting in settings
    ]


@cache
def _retain_working_memory() -> None:
    """Make the allocator reuse memory between batches instead of requesting it from the OS page by page.

    The C allocator retains up to twice the largest block freed so far, so freeing one untouched block is enough.
    """
    np.empty(_WORKING_BYTES, np.uint8)


def _grow_trial_forests(
    symbols: list[Trials], row_offsets: np.ndarray, settings: Sequence[Setting]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[Trees]]]:
    """Grow one forest per symbol, fold and setting, in batches. ``row_offsets`` gives each symbol's first row index.

    Yields the tree and row indices of each requested prediction, each tree's index within its forest, and the trees.
    """
    limits = [setting.limits for setting in settings]
    tree_counts = np.array([[setting.n_estimators] for setting in settings])
    test_rows = [
        [offset + mask.nonzero()[0] for mask in symbol.asked]
        for symbol, offset in zip(symbols, row_offsets)
    ]
    # Consecutive days are similar and reach few branches. Rows scattered across the history reach nearly all.
    is_contiguous = all(
        (np.diff(symbol.asked, axis=1).sum(axis=1) <= 2).all() for symbol in symbols
    )
    for batch in zip(
        *(
            _iter_bootstrap_batches(symbol.seen, int(tree_counts.max()))
            for symbol in symbols
        ),
        strict=True,
    ):
        folds, estimator_indices, bootstrap_counts = zip(*batch)
        rows = [
            by_fold[fold]
            for by_fold, symbol_folds in zip(test_rows, folds)
            for fold in symbol_folds.tolist()
        ]
        queries = np.arange(len(rows)).repeat(
            [len(tree_rows) for tree_rows in rows]
        ), np.concatenate(rows)
        samples = [
            BootstrapSamples(symbol.x, symbol.y, counts)
            for symbol, counts in zip(symbols, bootstrap_counts)
        ]
        estimator_idx = np.concatenate(estimator_indices)
        yield *queries, estimator_idx, grow_batch(
            samples,
            limits,
            estimator_idx < tree_counts,
            queries if is_contiguous else None,
        )


def _iter_bootstrap_batches(
    train_masks: np.ndarray, n_trees: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (fold index, index within the forest, bootstrap counts) for ``n_trees`` trees per fold."""
    _retain_working_memory()
    n_rows = train_masks.shape[1]
    train_rows = [mask.nonzero()[0] for mask in train_masks]
    n_batches = min(
        len(train_rows) * n_trees,
        1 + len(train_rows) * n_trees * n_rows // _SAMPLES_PER_BATCH,
    )
    for batch in np.array_split(np.arange(len(train_rows) * n_trees), n_batches):
        counts, (first, last) = (
            np.zeros((len(batch), n_rows), np.int32),
            batch[[0, -1]].tolist(),
        )
        for fold in range(first // n_trees, last // n_trees + 1):
            start = max(first, fold * n_trees)
            end = min(last + 1, (fold + 1) * n_trees)
            rows = train_rows[fold]
            counts[start - first : end - first, rows] = _get_bootstrap_counts(
                len(rows), start % n_trees, end - start
            )
        yield *np.divmod(batch, n_trees), counts


@lru_cache(_DRAW_CACHE_SIZE)
def _get_bootstrap_counts(n_rows: int, first: int, n_trees: int) -> np.ndarray:
    """Count how often each tree, from index ``first``, samples each row. A tree's counts depend only on ``n_rows``."""
    rng = np.random.Generator(np.random.PCG64(SEED).advance(first * n_rows))
    sampled = (rng.random((n_trees, n_rows)) * n_rows).astype(int) + n_rows * np.arange(
        n_trees
    )[:, None]
    counts = np.bincount(sampled.ravel(), None, sampled.size).reshape(sampled.shape)
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))
