"""Test partial trees, which grow only the branches needed to predict the query rows."""

import numpy as np
import pytest

from tickerloom.kernels.forests import Setting, fit, predict_unseen
from tickerloom.kernels.trees import grow_trees, find_leaves


@pytest.fixture
def history():
    rng = np.random.default_rng(2)
    y = rng.normal(0.2, 1, 240).cumsum()
    return (y[:, None] + rng.normal(size=(240, 4))).round(1), y


def test_skips_branches_not_reached_by_query_rows(history):
    (x, y), query_mask = history, np.tile(np.arange(240) >= 220, (5, 1))
    bootstrap_counts = (
        np.random.default_rng(0).poisson(1, query_mask.shape) * ~query_mask
    )
    full_trees = grow_trees(x, y, bootstrap_counts, np.inf, 2, 1)
    partial_trees = grow_trees(x, y, bootstrap_counts, np.inf, 2, 1, query_mask)
    assert len(partial_trees.tree) < len(full_trees.tree) / 2
    assert np.array_equal(
        *(
            trees.value[find_leaves(trees, x, *np.nonzero(query_mask))]
            for trees in (full_trees, partial_trees)
        )
    )


@pytest.mark.parametrize("setting", [Setting(7), Setting(7, 4, 9, 3)])
def test_out_of_sample_predictions_match_full_trees(history, setting):
    (x, y), periods, folds = history, np.arange(240) // 60, np.arange(1, 4)[:, None]
    predictions, _ = predict_unseen(
        x, y, periods < folds, periods == folds, [setting, Setting(9, None, 2, 3)]
    )
    for (fold,) in folds:
        (trees,) = fit(x[periods < fold], y[periods < fold], setting)
        leaves = find_leaves(
            trees, x, np.arange(7)[:, None], np.flatnonzero(periods == fold)
        )
        assert predictions[periods == fold] == pytest.approx(
            trees.value[leaves].mean(axis=0), rel=1e-12
        )
