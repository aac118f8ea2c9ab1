from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tickerloom.kernels.forests import Setting, fit, predict_unseen
from tickerloom.kernels.trees import LEAF, grow_trees, find_leaves


def squared_error(y, weight):
    return weight @ (y - np.average(y, weights=weight)) ** 2


def brute_force_best_gain(x, y, weight, min_leaf):
    """Return the largest reduction in squared error, searching all valid splits exhaustively."""
    splits = (column <= value for column in x.T for value in np.unique(column))
    valid_splits = (
        left for left in splits if min(left.sum(), (~left).sum()) >= min_leaf
    )
    errors = [
        squared_error(y[left], weight[left]) + squared_error(y[~left], weight[~left])
        for left in valid_splits
    ]
    return squared_error(y, weight) - min(errors) if errors else 0.0


@settings(deadline=None, max_examples=60, database=None, derandomize=True)
@given(
    seed=st.integers(0, 10**6),
    n_rows=st.integers(1, 40),
    decimals=st.integers(0, 3),
    max_depth=st.sampled_from([1, 3, np.inf]),
    min_split=st.integers(2, 6),
    min_leaf=st.integers(1, 4),
)
def test_every_node_uses_the_best_split(
    seed, n_rows, decimals, max_depth, min_split, min_leaf
):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n_rows, 3)).round(decimals)
    y = rng.normal(size=n_rows).round(decimals)
    bootstrap_counts = rng.multinomial(n_rows, np.full(n_rows, 1 / n_rows), size=3)
    trees = grow_trees(x, y, bootstrap_counts, max_depth, min_split, min_leaf)

    def check_subtree(node, rows, depth):
        weight = bootstrap_counts[trees.tree[node], rows]
        assert trees.value[node] == pytest.approx(
            np.average(y[rows], weights=weight), abs=1e-12
        )
        can_split = depth < max_depth and len(rows) >= min_split
        gain = (
            brute_force_best_gain(x[rows], y[rows], weight, min_leaf)
            if can_split
            else 0.0
        )
        if trees.feature[node] == LEAF:
            assert gain < 1e-9
            return
        left = x[rows, trees.feature[node]] <= trees.threshold[node]
        assert can_split and min(left.sum(), (~left).sum()) >= min_leaf
        split_error = sum(
            squared_error(y[rows[mask]], weight[mask]) for mask in (left, ~left)
        )
        assert [
            squared_error(y[rows], weight) - split_error,
            trees.gain[node],
        ] == pytest.approx([gain] * 2, 1e-5, 1e-9)
        check_subtree(trees.left[node], rows[left], depth + 1)
        check_subtree(trees.right[node], rows[~left], depth + 1)

    for root, sample_counts in enumerate(bootstrap_counts):
        check_subtree(root, np.flatnonzero(sample_counts), 0)


def test_outlier_label_does_not_cause_precision_loss():
    x = np.arange(50.0)[:, None]
    y = np.append(np.linspace(1, 2, 49), 1e15)
    trees = grow_trees(x, y, np.ones((1, 50), int), np.inf, 2, 1)
    assert (
        trees.value[find_leaves(trees, x, np.zeros(50, int), np.arange(50))] == y
    ).all()


def test_shared_tree_predictions_match_independent_fits():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(120, 4))
    y = x[:, 0] * x[:, 1] + rng.normal(size=120)
    test_masks = np.arange(120) % 3 == np.arange(3)[:, None]
    grid = [Setting(*params) for params in product((2, 7), (None, 3), (2, 9), (1, 3))]
    grid_predictions = predict_unseen(x, y, ~test_masks, test_masks, grid)
    for predictions, setting in zip(grid_predictions, grid):
        for test_mask in test_masks:
            (trees,) = fit(x[~test_mask], y[~test_mask], setting)
            leaves = find_leaves(
                trees,
                x,
                np.arange(setting.n_estimators)[:, None],
                np.flatnonzero(test_mask),
            )
            assert predictions[test_mask] == pytest.approx(
                trees.value[leaves].mean(axis=0)
            )
