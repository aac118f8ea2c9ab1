import numpy as np
import pandas as pd
import pytest

from tests.helpers import (
    assert_rows_equal,
    run_reference_query,
    to_pandas,
    make_price_rows,
    read_table,
    write_tables,
)
from tickerloom.columns import BAR_KEY
from tickerloom.kernels.forests import predict_unseen
from tickerloom.plans import training
from tickerloom.plans.inputs import read_tuning_grid
from tickerloom.sources.folders import Output


def test_uses_default_grid_when_grid_table_is_missing(spark, tmp_path):
    closes = (100 + np.random.default_rng(0).normal(size=75).cumsum()).tolist()
    input_dir = write_tables(
        tmp_path,
        stock_prices=make_price_rows("SEVEN", closes)
        + make_price_rows("SIX", closes[:74]),
    )
    (row,) = training.train_and_evaluate(spark, input_dir).collect()
    assert len(read_tuning_grid(spark, input_dir)) == 108
    assert (row.symbol, row.n_train, row.n_test) == ("SEVEN", 5, 2)


def test_untuned_forests_beat_baseline_and_are_saved_in_model_store_format(
    spark, sample_dir, tmp_path
):
    scored_df = training.forest_fit_per_symbol(spark, sample_dir, tmp_path)
    scored_pdf = to_pandas(scored_df)
    error_ratios = []
    for _, symbol_pdf in scored_pdf.groupby("symbol"):
        train_closes, test_pdf = (
            symbol_pdf.loc[~symbol_pdf["is_test"], "close"],
            symbol_pdf[symbol_pdf["is_test"]],
        )
        assert (
            symbol_pdf["prediction"]
            .between(train_closes.min(), train_closes.max())
            .all()
        )
        model_sse, baseline_sse = (
            ((y_pred - test_pdf["close"]) ** 2).sum()
            for y_pred in (test_pdf["prediction"], train_closes.mean())
        )
        error_ratios.append(model_sse / baseline_sse)
    assert np.median(error_ratios) < 0.5

    trees = Output(spark, tmp_path).table("untuned_trees").read().toArrow()
    assert len(trees) == 100 * len(error_ratios)
    input_dir = write_tables(
        tmp_path / "in",
        saved_trees=trees,
        stock_prices=read_table(sample_dir, "stock_prices"),
    )
    columns = [*BAR_KEY, "prediction"]
    assert_rows_equal(
        scored_df.select(columns),
        run_reference_query(input_dir, "score_saved_models").select(columns),
    )
