"""Sharing common nodes between trees with different minimum leaf sizes must not change the trees."""

from unittest.mock import patch

import numpy as np
import pytest

from tickerloom.kernels import trees
from tickerloom.kernels.forests import Setting, predict_unseen
from tickerloom.kernels.trees import LEAF, GrowthLimits, grow_trees, grow_variants


def history(n_rows, decimals):
    rng = np.random.default_rng(3)
    y = rng.normal(size=n_rows).cumsum()
    return (y[:, None] + rng.normal(size=(n_rows, 4))).round(decimals), y.round(
        decimals
    )


def to_nested_tuples(forest, node):
    if forest.feature[node] == LEAF:
        return forest.value[node], forest.size[node]
    children = [
        to_nested_tuples(forest, child_ids[node])
        for child_ids in (forest.left, forest.right)
    ]
    return forest.feature[node], forest.threshold[node], forest.gain[node], children


@pytest.mark.parametrize(("n_rows", "decimals"), [(1, 2), (6, 2), (90, 0), (200, 2)])
def test_variants_match_independently_grown_trees(n_rows, decimals):
    x, y = history(n_rows, decimals)
    bootstrap_counts = np.random.default_rng(0).multinomial(
        n_rows, np.full(n_rows, 1 / n_rows), size=6
    )
    limits = [
        GrowthLimits(np.inf, 5, 2),
        GrowthLimits(4, 2, 1),
        GrowthLimits(10, 10, 7),
        GrowthLimits(np.inf, 2, 1),
        GrowthLimits(6, 2, 3),
    ]
    tree_masks = np.arange(6) < np.array([[6], [3], [6], [5], [2]])
    for variant_limits, tree_mask, actual in zip(
        limits, tree_masks, grow_variants(x, y, bootstrap_counts, limits, tree_masks)
    ):
        expected = grow_trees(x, y, bootstrap_counts, *variant_limits)
        for root in np.flatnonzero(tree_mask):
            assert to_nested_tuples(actual, root) == to_nested_tuples(expected, root)


@pytest.mark.parametrize("folds", [np.arange(300) % 5, np.arange(300) // 60])
def test_node_sharing_evaluates_fewer_splits_with_identical_predictions(folds):
    (x, y), test_masks = history(300, 2), folds == np.arange(5)[:, None]

    def predict_and_count_splits(settings):
        with patch.object(trees, "_best_cuts", wraps=trees._best_cuts) as best_cuts_spy:
            predictions = predict_unseen(x, y, ~test_masks, test_masks, settings)
        return predictions, sum(
            call.args[0].size for call in best_cuts_spy.call_args_list
        )

    grid = [Setting(8, None, 2, min_leaf) for min_leaf in (4, 1, 2)]
    grid_predictions, n_splits = predict_and_count_splits(grid)
    individual_predictions, split_counts = zip(
        *(predict_and_count_splits([setting]) for setting in grid)
    )
    assert np.array_equal(
        grid_predictions, np.concatenate(individual_predictions)
    ) and n_splits < 0.6 * sum(split_counts)


def test_small_grid_shares_one_pass_per_level_across_settings():
    (x, y), test_masks = history(300, 2), np.arange(300) % 5 == np.arange(5)[:, None]
    with patch.object(trees, "_best_cuts", wraps=trees._best_cuts) as best_cuts_spy:
        predict_unseen(
            x,
            y,
            ~test_masks,
            test_masks,
            [Setting(4, 3, 2, 1), Setting(7, 5, 4, 2), Setting(5, 4, 8, 3)],
        )
    assert best_cuts_spy.call_count == 5
