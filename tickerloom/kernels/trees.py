"""Per-symbol regression trees (Breiman, "Random Forests", 2001).

Trees are grown in batches, one level at a time, so training takes a few vectorized operations per
level rather than Python code per node.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np

LEAF = -1
# Layout order of the nodes in a level. When variants split a node differently, children of the extra splits are forked.
# Finished nodes only need their value computed.
_LEFT, _RIGHT, _FORKED, _FINISHED = range(4)
_FIXED_POINT_SCALE = 2.0**30
_ROUNDING_TOLERANCE = 1e-11
# Price averages lie on a grid, so an exact midpoint often equals a data value and rounding would decide its branch.
_NEARLY_HALF = 0.5 + 2**-16
# Batch size in features times samples, chosen to fit in the CPU cache.
_CELLS_PER_BATCH = 40_000
_PAIR_OFFSETS = np.array([[0], [1]])


class Trees(NamedTuple):
    """The nodes of several trees as parallel arrays. Both children of a leaf point to the leaf itself."""

    tree: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    gain: np.ndarray | None = None
    size: np.ndarray | None = None


class GrowthLimits(NamedTuple):
    """Stopping criteria for a tree. ``min_split`` and ``min_leaf`` count distinct rows."""

    max_depth: float
    min_split: int
    min_leaf: int


class BootstrapSamples(NamedTuple):
    """One symbol's features and labels, with bootstrap counts (``draws``) per tree and row."""

    x: np.ndarray
    y: np.ndarray
    draws: np.ndarray


def descend(
    trees: Trees, x: np.ndarray, nodes: np.ndarray, rows: np.ndarray
) -> Iterator[np.ndarray]:
    """Traverse from ``nodes[i]`` with row ``rows[i]`` of ``x``, yielding the nodes reached at each depth."""
    flat_x, offsets = x.ravel(), rows * x.shape[1]
    children = np.column_stack([trees.right, trees.left]).ravel()
    while True:
        yield nodes
        feature = trees.feature.take(nodes)
        if (feature == LEAF).all():
            return
        nodes = children.take(
            2 * nodes + (flat_x.take(offsets + feature) <= trees.threshold.take(nodes))
        )


def get_decision_paths(
    trees: Trees, x: np.ndarray, nodes: np.ndarray, rows: np.ndarray
) -> list[np.ndarray]:
    """Compute the paths of ``descend`` faster. Requires the training layout, where ``right == left + 1`` at splits."""
    offsets, paths = rows * x.shape[1], [nodes]
    while (feature := _fast_take(trees.feature, nodes)).max(initial=LEAF) != LEAF:
        feature += offsets
        goes_left = _fast_take(x, feature) <= _fast_take(trees.threshold, nodes)
        nodes = _fast_take(trees.right, nodes)
        nodes -= goes_left
        paths.append(nodes)
    return paths


def find_leaves(
    trees: Trees, x: np.ndarray, nodes: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return the leaf reached by each ``descend`` traversal."""
    return deque(descend(trees, x, nodes, rows), maxlen=1).pop()


def predict_with_limits(
    levels: Iterable[tuple[Trees, np.ndarray]], limits: Sequence[tuple[float, int]]
) -> np.ndarray:
    """Return each decision path's prediction when truncated by each ``(max_depth, min_split)`` limit.

    ``levels`` provides the trees and the nodes reached in them at each depth.
    """
    max_depths, min_splits = np.transpose(limits)
    values, active = np.nan, True
    for depth, (trees, nodes) in enumerate(levels):
        values = np.where(active, trees.value[nodes, None], values)
        active = active & (depth < max_depths) & (trees.size[nodes, None] >= min_splits)
    return np.broadcast_to(values, active.shape)


def grow_trees(
    x: np.ndarray,
    y: np.ndarray,
    bootstrap_counts: np.ndarray,
    max_depth: float,
    min_split: int,
    min_leaf: int,
    test_masks: np.ndarray | None = None,
) -> Trees:
    """Grow one least-squares tree per row of ``bootstrap_counts``, which gives how often each row of ``x`` was sampled.

    Node ``t`` is the root of tree ``t``, and children come after their parent. Every feature is evaluated
    at every split. ``min_split`` and ``min_leaf`` count distinct rows. If given, ``test_masks`` (shaped like
    ``bootstrap_counts``) marks the only rows each tree will predict; nodes that none of them reach are left unsplit.
    """
    limits = [GrowthLimits(max_depth, min_split, min_leaf)]
    return grow_variants(
        x,
        y,
        bootstrap_counts,
        limits,
        np.ones((1, len(bootstrap_counts)), bool),
        test_masks,
    )[0]


def grow_variants(
    x: np.ndarray,
    y: np.ndarray,
    bootstrap_counts: np.ndarray,
    limits: Sequence[GrowthLimits],
    grow_mask: np.ndarray,
    test_masks: np.ndarray | None = None,
) -> list[Trees]:
    """Grow trees as in ``grow_trees`` for each set of limits. ``grow_mask[variant, tree]`` selects which to grow.

    A minimum leaf size only excludes splits near the ends of a node, so variants mostly agree. Nodes are shared and
    scored once until the variants diverge. Each result contains all nodes, but its roots only reach its own.
    """
    return grow_batch(
        [BootstrapSamples(x, y, bootstrap_counts)],
        limits,
        grow_mask,
        None if test_masks is None else np.nonzero(test_masks),
    )


def grow_batch(
    symbols: Sequence[BootstrapSamples],
    limits: Sequence[GrowthLimits],
    grow_mask: np.ndarray,
    queries: tuple[np.ndarray, ...] | None = None,
) -> list[Trees]:
    """Grow tree variants for several symbols in one pass. Trees and rows are indexed consecutively across symbols.

    If given, ``queries`` holds the tree and row indices of the only predictions that will be requested.
    """
    x = np.ascontiguousarray(np.concatenate([symbol.x for symbol in symbols]))
    y, (n_rows, n_features) = np.concatenate([symbol.y for symbol in symbols]), x.shape
    max_depths, min_splits, min_leaves = (np.array(field) for field in zip(*limits))
    min_sizes = np.maximum(min_splits, 2 * min_leaves)

    # A sample is a (tree, row) pair. Samples are reindexed at each level so that each node's are contiguous in memory.
    # For each feature, `order` lists them grouped by node in ascending order of value. It is sorted only once.
    sizes, row, weight, order, duplicates = _init_roots(symbols)
    tied_features = duplicates.any(axis=1).nonzero()[0]
    duplicates = np.packbits(duplicates, axis=0, bitorder="little")
    # A non-root node covers `sizes` entries of its parent's `order`, starting at `order_offsets`.
    tree = np.arange(len(sizes))
    order_offsets = sizes.cumsum() - sizes
    node_type = np.full(len(sizes), _LEFT, np.int8)
    # Rotate the tie-breaking priority between trees so that no feature is favored by its position.
    feature_ids = np.arange(n_features)[:, None]
    priorities = (
        (1 + (feature_ids + sizes) % n_features) * n_features + feature_ids
    ).astype(_smallest_int_dtype((n_features + 1) * n_features))

    levels = []
    splits = []
    choices = []
    level_offset = 0
    spans = None
    for depth in count():
        grow_mask = grow_mask & (
            sizes >= np.where(depth < max_depths, min_sizes, n_rows + 1)[:, None]
        )
        if queries:
            grow_mask &= np.bincount(queries[0], minlength=len(sizes)) > 0
        node_type = np.maximum(node_type, np.int8(_FINISHED) * ~grow_mask.any(axis=0))
        nodes = node_type.argsort(kind="stable")
        lengths = _fast_take(sizes, nodes)
        type_offsets = _fast_take(node_type, nodes).searchsorted(
            np.int8([_RIGHT, _FORKED, _FINISHED])
        )
        bounds = np.concatenate([[0], lengths.cumsum()])
        sample_node = np.arange(len(nodes)).repeat(lengths)
        samples = _fast_take(
            _fast_take(order_offsets, nodes) - bounds[:-1], sample_node
        )
        samples += np.arange(len(sample_node))
        if depth:
            samples[:] = _fast_take(order, samples)
        row = _fast_take(row, samples)
        weight = _fast_take(weight, samples)
        value = np.empty(len(nodes))
        value[nodes], node_weight, residual = _compute_node_stats(
            _fast_take(y, row), weight, bounds[:-1], sample_node
        )
        levels.append((tree, value, sizes))
        (_, n_unforked, n_active), (n_left, n_unforked_samples, n_samples) = (
            type_offsets.tolist(),
            bounds.take(type_offsets).tolist(),
        )
        if not n_active:
            break

        if depth or n_active < len(nodes):
            prev_order = order
            order = np.empty((n_features, n_samples), _smallest_int_dtype(n_samples))
            _partition_samples(
                prev_order,
                samples[:n_unforked_samples],
                n_left,
                order[:, :n_unforked_samples],
            )
            if n_unforked < n_active:
                forked = slice(n_unforked, n_active)
                parent_spans = spans.take(nodes[forked] >> 1, axis=1)
                _partition_shared_samples(
                    prev_order,
                    parent_spans,
                    samples[n_unforked_samples:n_samples],
                    lengths[forked],
                    order[:, n_unforked_samples:],
                )
                order[:, n_unforked_samples:] += n_unforked_samples
        starts = bounds[:n_active]
        sample_node = sample_node[:n_samples]
        l1_norm, packed_stats = _pack_residuals_and_weights(
            residual[:n_samples], weight[:n_samples], starts, sample_node
        )
        score = _score_splits(order, packed_stats, starts, sample_node, node_weight)
        if tied_features.size:
            _mask_tied_splits(score, order, row, x, tied_features, duplicates)
        node_idx, variant = _nonzero_by_column(
            grow_mask.take(nodes[:n_active], axis=1) & (l1_norm > 0)
        )
        min_leaf = _fast_take(min_leaves, variant)
        split_pos, best_score = _best_cuts(
            score,
            _fast_take(bounds, node_idx) + min_leaf,
            _fast_take(bounds[1:], node_idx) - min_leaf + 1,
        )
        (valid_idx,) = (best_score > 0).nonzero()
        if not valid_idx.size:
            break

        if len(valid_idx) < len(best_score):
            node_idx, variant, split_pos, best_score = (
                _fast_take(field, valid_idx)
                for field in (node_idx, variant, split_pos, best_score)
            )
        is_new = np.concatenate([[True], split_pos[1:] != split_pos[:-1]])
        split, (unique_idx,), parents = (
            is_new.cumsum() - 1,
            is_new.nonzero(),
            _fast_take(nodes, node_idx),
        )
        choices.append(
            (variant, level_offset + parents, level_offset + len(nodes) + 2 * split)
        )
        level_offset += len(nodes)

        node_idx, parents, split_pos, best_score = (
            _fast_take(field, unique_idx)
            for field in (node_idx, parents, split_pos, best_score)
        )
        tree = _fast_take(tree, parents)
        candidates = (
            score.take(split_pos, axis=1, mode="wrap") == best_score
        ) * priorities.take(tree, axis=1, mode="wrap")
        feature = (candidates.max(axis=0) % n_features).astype(np.intp)
        feature_offset = feature * n_samples
        lower, upper = _get_split_bounds(
            feature_offset + split_pos, feature, order, row, x
        )
        threshold = lower + _NEARLY_HALF * (upper - lower)
        splits.append(
            (
                feature,
                threshold,
                best_score,
                _fast_take(node_weight, node_idx),
                _fast_take(l1_norm, node_idx),
            )
        )
        if queries:
            queries = _route_to_children(
                x, *queries, parents, feature, threshold, len(nodes)
            )

        low, high = spans = _fast_take(bounds, node_idx + _PAIR_OFFSETS)
        order_offsets = _interleave(feature_offset + low, feature_offset + split_pos)
        sizes = _interleave(split_pos - low, high - split_pos)
        node_type = np.int8(_FORKED) * np.concatenate(
            [[False], node_idx[1:] == node_idx[:-1]]
        )
        node_type = _interleave(node_type, np.maximum(node_type, _RIGHT))
        grow_mask = np.zeros((len(limits), 2 * len(unique_idx)), bool)
        grow_mask.ravel()[
            variant * grow_mask.shape[1] + 2 * split + _PAIR_OFFSETS
        ] = True
        tree = _interleave(tree, tree)
    return _assemble_trees(levels, splits, choices, len(limits))


def _assemble_trees(
    levels: list[tuple], splits: list[tuple], choices: list[tuple], n_variants: int
) -> list[Trees]:
    """Build each variant's trees. ``choices`` holds (variant, node, left child); children are stored in split order."""
    tree, value, size = map(np.concatenate, zip(*levels))
    feature, threshold, score, weight, l1_norm = map(
        np.concatenate, zip(([LEAF], *[[np.nan]] * 4), *splits)
    )
    gain = score * weight / _FIXED_POINT_SCALE**2 * l1_norm**2
    variant, node, child = map(np.concatenate, zip(np.empty((3, 0), np.intp), *choices))
    lefts = np.tile(np.arange(len(tree)), (n_variants, 1))
    split_indices = np.zeros((n_variants, len(tree)), np.intp)
    node += variant * len(tree)
    lefts.ravel()[node], split_indices.ravel()[node] = child, 1 + (
        (child - len(levels[0][0])) >> 1
    )
    return [
        Trees(
            tree,
            _fast_take(feature, idx),
            _fast_take(threshold, idx),
            left,
            left + (idx > 0),
            value,
            _fast_take(gain, idx),
            size,
        )
        for idx, left in zip(split_indices, lefts)
    ]


def _fast_take(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values by flat index using ``take`` in its fastest mode."""
    return values.take(indices, mode="wrap")


def _smallest_int_dtype(max_value: int) -> np.dtype:
    """Return the smallest signed integer dtype that can hold ``max_value``."""
    return np.min_scalar_type(-1 - max_value)


def _interleave(lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
    result = np.empty(2 * len(lefts), lefts.dtype)
    result[::2], result[1::2] = lefts, rights
    return result


def _nonzero_by_column(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the column and row indices of nonzero entries in column-major order."""
    (flat_idx,) = mask.T.ravel().nonzero()
    columns = flat_idx // len(mask)
    return columns, flat_idx - columns * len(mask)


def _reverse_cumsum_inplace(values: np.ndarray) -> np.ndarray:
    """Compute integer suffix sums along the last axis, in place. NumPy's loop can be much faster in this direction."""
    np.add.accumulate(values[..., ::-1], axis=-1, out=values[..., ::-1])
    return values


def _route_to_children(
    x: np.ndarray,
    nodes: np.ndarray,
    rows: np.ndarray,
    parents: np.ndarray,
    feature: np.ndarray,
    threshold: np.ndarray,
    n_nodes: int,
) -> tuple[np.ndarray, ...]:
    """Route rows through each split of their node, returning (child nodes, rows). A node's splits must be adjacent."""
    last_split = np.zeros(n_nodes, np.intp)
    np.maximum.at(last_split, parents, np.arange(len(parents)))
    n_splits = _fast_take(np.bincount(parents, minlength=n_nodes), nodes)
    routed = []
    for offset in range(n_splits.max()):
        (active_idx,) = (n_splits > offset).nonzero()
        split = _fast_take(last_split - offset, _fast_take(nodes, active_idx))
        row = _fast_take(rows, active_idx)
        goes_left = _fast_take(
            x, row * x.shape[1] + _fast_take(feature, split)
        ) <= _fast_take(threshold, split)
        routed.append((2 * split + ~goes_left, row))
    return tuple(map(np.concatenate, zip(*routed)))


def _is_strictly_increasing(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Check elementwise whether ``upper`` exceeds ``lower`` by more than the rounding tolerance."""
    return upper - lower > _ROUNDING_TOLERANCE * np.abs(upper)


def _get_feature_slices(order: np.ndarray) -> list[slice]:
    """Return slices that divide the features into cache-sized batches."""
    batch_size = max(_CELLS_PER_BATCH // order.shape[1], 1)
    return [
        slice(start, start + batch_size) for start in range(0, len(order), batch_size)
    ]


def _build_index_map(samples: np.ndarray, n_indices: int, kind: np.dtype) -> np.ndarray:
    """Map each old sample index to its position in ``samples``, or -1 if absent."""
    index_map = np.full(n_indices, -1, kind)
    index_map[samples] = np.arange(len(samples), dtype=kind)
    return index_map


def _init_roots(symbols: Sequence[BootstrapSamples]) -> list[np.ndarray]:
    """Return the root sizes, sample rows, sample weights, per-feature sort order and duplicate-value mask."""
    per_symbol, n_rows, n_samples = [], 0, 0
    for x, _, bootstrap_counts in symbols:
        sorted_rows = np.argsort(x.T, kind="stable")
        in_bag = np.flatnonzero(bootstrap_counts > 0)
        order = np.empty(
            (len(sorted_rows), len(in_bag)),
            _smallest_int_dtype(n_samples + len(in_bag)),
        )
        index_map = _build_index_map(
            in_bag, bootstrap_counts.size, order.dtype
        ).reshape(bootstrap_counts.shape)
        for rows, feature_order in zip(sorted_rows, order):
            sorted_samples = index_map.take(rows, axis=1, mode="wrap").ravel()
            np.add(
                _fast_take(sorted_samples, (sorted_samples >= 0).nonzero()[0]),
                n_samples,
                out=feature_order,
            )
        bounds = len(x) * np.arange(len(bootstrap_counts) + 1)
        sizes = np.diff(in_bag.searchsorted(bounds))
        row = in_bag + (n_rows - bounds[:-1]).repeat(sizes)
        per_symbol.append(
            (
                sizes,
                row,
                _fast_take(bootstrap_counts, in_bag),
                order,
                _mark_duplicate_values(x, sorted_rows),
            )
        )
        n_rows = n_rows + len(x)
        n_samples = n_samples + len(in_bag)
    return [np.concatenate(parts, axis=-1) for parts in zip(*per_symbol)]


def _partition_samples(
    order: np.ndarray, samples: np.ndarray, n_left: int, out: np.ndarray
) -> None:
    """Filter ``order`` to ``samples``, reindex by position, and partition at ``n_left``. Each node stays sorted."""
    index_map = _build_index_map(samples, order.shape[1], out.dtype)
    for batch in _get_feature_slices(order):
        reindexed = _fast_take(index_map, order[batch]).ravel()
        left = out[batch, :n_left]
        right = out[batch, n_left:]
        # Viewed as unsigned, -1 becomes the maximum value, which excludes dropped samples.
        left[:] = _fast_take(
            reindexed, (reindexed.view(f"u{out.itemsize}") < n_left).nonzero()[0]
        ).reshape(left.shape)
        if right.size:
            right[:] = _fast_take(
                reindexed, (reindexed >= n_left).nonzero()[0]
            ).reshape(right.shape)


def _partition_shared_samples(
    order: np.ndarray,
    spans: np.ndarray,
    samples: np.ndarray,
    sizes: np.ndarray,
    out: np.ndarray,
) -> None:
    """Apply ``_partition_samples`` to nodes that share samples, giving each its own copy of its parent's span."""
    widths = spans[1] - spans[0]
    node_shift = widths.cumsum() - spans[1]
    sample_shift = node_shift.repeat(widths)
    copies = (
        order.take(np.arange(len(sample_shift)) - sample_shift, axis=1, mode="wrap")
        + sample_shift
    )
    _partition_samples(copies, samples + node_shift.repeat(sizes), len(samples), out)


def _mark_duplicate_values(x: np.ndarray, sorted_rows: np.ndarray) -> np.ndarray:
    """For each feature, flag rows that duplicate the previous value in sort order."""
    feature_ids = np.arange(len(sorted_rows))[:, None]
    values = _fast_take(x, sorted_rows * len(sorted_rows) + feature_ids)
    duplicates = np.zeros(sorted_rows.shape, bool)
    duplicates.put(
        (sorted_rows[:, 1:] + feature_ids * len(x))[
            ~_is_strictly_increasing(values[:, :-1], values[:, 1:])
        ],
        True,
    )
    return duplicates


def _get_split_bounds(
    split_pos: np.ndarray,
    feature: np.ndarray,
    order: np.ndarray,
    row: np.ndarray,
    x: np.ndarray,
) -> np.ndarray:
    """Return the ``feature`` values just below and above each split. ``split_pos`` indexes the flattened ``order``."""
    return _fast_take(
        x,
        _fast_take(row, _fast_take(order, split_pos + (_PAIR_OFFSETS - 1))) * x.shape[1]
        + feature,
    )


def _mask_tied_splits(
    score: np.ndarray,
    order: np.ndarray,
    row: np.ndarray,
    x: np.ndarray,
    tied_features: np.ndarray,
    duplicates: np.ndarray,
) -> None:
    """Zero the score of splits between equal values of ``tied_features``. ``duplicates`` has a bit per feature and row."""
    bits = duplicates.take(row, axis=1, mode="wrap")
    candidates = [
        ((_fast_take(bits[idx // 8], order[idx]) & (1 << idx % 8)) > 0).nonzero()[0]
        for idx in tied_features.tolist()
    ]
    feature = tied_features.repeat([len(positions) for positions in candidates])
    split_pos = np.concatenate(candidates) + feature * order.shape[1]
    score.put(
        split_pos.compress(
            ~_is_strictly_increasing(
                *_get_split_bounds(split_pos, feature, order, row, x)
            )
        ),
        0,
    )


def _compute_node_stats(
    label: np.ndarray, weight: np.ndarray, starts: np.ndarray, sample_node: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute each node's weighted mean and total weight, and each sample's weighted residual."""
    shift = _fast_take(label, starts)
    node_weight = np.add.reduceat(weight, starts).astype(float)
    residual = (label - _fast_take(shift, sample_node)).astype(float, copy=False)
    weight = weight.astype(float)
    mean = np.add.reduceat(weight * residual, starts) / node_weight
    residual -= _fast_take(mean, sample_node)
    residual *= weight
    return shift + mean, node_weight, residual


def _pack_residuals_and_weights(
    residual: np.ndarray,
    weight: np.ndarray,
    starts: np.ndarray,
    sample_node: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the L1 norm of each node's residuals and a packed int64 per sample. Overwrites ``residual``.

    The high 32 bits hold the weighted residual as a fixed-point fraction of the node's L1 norm, and the
    low 32 bits hold the weight. A single exact cumulative sum then covers all nodes, and each tree is
    independent of the other trees in its batch.
    """
    l1_norm = np.add.reduceat(np.abs(residual), starts)
    residual /= _fast_take(np.where(l1_norm > 0, l1_norm, 1.0), sample_node)
    residual *= _FIXED_POINT_SCALE
    packed_stats = np.rint(residual, out=residual).astype(np.int64)
    packed_stats <<= 32
    packed_stats += weight
    return l1_norm, packed_stats


def _score_splits(
    order: np.ndarray,
    packed_stats: np.ndarray,
    starts: np.ndarray,
    sample_node: np.ndarray,
    node_weight: np.ndarray,
) -> np.ndarray:
    """Score the candidate split before each position, for every feature.

    With residuals summing to r on the left, and weights a and b on the two sides, the squared error drops by
    (a + b) * r**2 / (a * b). The score omits the first factor, which is constant within a node.
    """
    start_sums = _fast_take(
        _fast_take(_reverse_cumsum_inplace(packed_stats.copy()), starts), sample_node
    )
    total_weight = _fast_take(node_weight.astype(np.float32), sample_node)
    # The left side is empty at a node's first sample. A weight of one avoids dividing by zero and gives a zero score.
    start_sums[starts] += 1
    score = np.empty(order.shape, np.float32)
    for batch in _get_feature_slices(order):
        running_sums = _reverse_cumsum_inplace(_fast_take(packed_stats, order[batch]))
        batch_score = score[batch]
        np.subtract(start_sums, running_sums, out=running_sums)
        weight_product = running_sums.astype(np.int32).astype(np.float32)
        weight_product *= np.subtract(total_weight, weight_product, out=batch_score)
        running_sums >>= 32
        batch_score[:] = running_sums.astype(np.int32)
        batch_score *= batch_score
        batch_score /= weight_product
    return score


def _best_cuts(
    score: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split position and score across all features for each range. Ties go to the first position."""
    # Non-negative floats sort like their bit patterns, so a single max finds both the score and the position.
    packed = np.zeros(score.shape[1] + 1, np.int64)
    packed[:-1] = score.max(axis=0).view(np.int32)
    packed <<= 32
    packed |= np.arange(len(packed), 0, -1)
    maxima = np.maximum.reduceat(packed, _interleave(lows, highs))[::2]
    return len(packed) - (maxima & 2**32 - 1), (maxima >> 32).astype(np.int32).view(
        np.float32
    )
