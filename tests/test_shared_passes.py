"""Training small forests for several symbols in shared passes must not change their trees."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickerloom.columns import MODEL_INPUTS
from tickerloom.kernels import forests, trees
from tickerloom.kernels.forests import Setting
from tickerloom.operators import arrow

PARAM_GRID = [
    Setting(4, 3, 2, 1),
    Setting(7, 5, 4, 2),
    Setting(3, 4, 9, 2),
    Setting(5, 4, 8, 3),
]


def history(n_rows, decimals=1, contiguous_folds=False):
    rng = np.random.default_rng(n_rows)
    days = np.arange(n_rows)
    y = rng.normal(size=n_rows).cumsum()
    test_masks = (days * 5 // n_rows if contiguous_folds else days % 5) == np.arange(5)[
        :, None
    ]
    return (
        (y[:, None] + rng.normal(size=(n_rows, len(MODEL_INPUTS)))).round(decimals),
        y,
        ~test_masks,
        test_masks,
    )


@pytest.mark.parametrize("periods", [False, True])
def test_predictions_are_independent_of_other_symbols_in_batch(periods):
    history_specs = [
        (300, 1),
        (5, 2),
        (90, 0),
        (2_500, 2),
        (6, 0),
        (1_000, 9),
        (1_200, 1),
        (40, 1),
    ]
    symbol_trials = [
        forests.Trials(*history(n_rows, decimals, periods))
        for n_rows, decimals in history_specs
    ]
    for input_trials, (trials, predictions) in zip(
        symbol_trials,
        forests.predict_per_symbol(symbol_trials, PARAM_GRID),
        strict=True,
    ):
        assert trials is input_trials and np.array_equal(
            predictions, forests.predict_unseen(*input_trials, PARAM_GRID)
        )


def test_small_forests_share_one_pass_per_level_and_prefetch_only_one_batch():
    symbol_trials = iter(
        [forests.Trials(*history(300 + extra_rows)) for extra_rows in range(30)]
    )
    with patch.object(trees, "_best_cuts", wraps=trees._best_cuts) as best_cuts_spy:
        results = forests.predict_per_symbol(symbol_trials, PARAM_GRID)
        assert [len(next(results)[0].y) for _ in range(4)] == list(range(300, 304))
    assert best_cuts_spy.call_count == 5 and len(list(symbol_trials)) == 25


def test_forest_batches_continue_the_same_random_stream():
    (x, y, _, _), n_trees = history(1_000), 170
    bootstrap_indices = (
        np.random.default_rng(forests.SEED).random((n_trees, len(y))) * len(y)
    ).astype(int)
    root_values = [
        batch.value[: batch.tree.max() + 1]
        for batch in forests.fit(x, y, Setting(n_trees, 1))
    ]
    assert len(root_values) > 1 and np.concatenate(root_values) == pytest.approx(
        y[bootstrap_indices].mean(axis=1), rel=1e-12
    )


@pytest.mark.parametrize("n_rows", [0, 1, 90_000])
def test_groups_are_reassembled_across_arrow_batches(spark, n_rows):
    key = F.when(F.col("id") % 3 == 0, "long").when(
        F.col("id") % 50 > 0, (F.col("id") % 97).cast("string")
    )
    df = spark.range(n_rows).withColumn("key", key)

    def sum_ids(groups):
        return ({"total": group["id"].to_numpy().sum()} for group in groups)

    actual_df = arrow.map_group_stream(df, "key", sum_ids, "total bigint").sort("key")
    assert actual_df.collect() == df.groupBy("key").sum("id").sort("key").collect()
