"""Jobs that use and maintain the model store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.columns import BAR_KEY, MODEL_INPUTS
from tickerloom.operators import model_store, splits
from tickerloom.operators.arrow import repartition_by_keys
from tickerloom.operators.bars import filter_symbols
from tickerloom.plans.inputs import read_features, read_tuning_grid
from tickerloom.plans.training import tune_forests
from tickerloom.runtime import materialize
from tickerloom.sources.folders import Output, compute_fingerprint, read_input


def score_saved_models(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every feature row with its symbol's saved forest. Writes ``predictions``."""
    predictions = model_store.predict(
        read_features(spark, input_dir), read_input(spark, input_dir, "saved_trees")
    )
    return Output(spark, output_dir).publish("predictions", predictions)


def regression_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute out-of-sample MSE, MAE and R2 for each symbol's saved forest."""
    trees = read_input(spark, input_dir, "saved_trees")
    return model_store.compute_out_of_sample_errors(
        read_features(spark, input_dir), trees
    )


def feature_importances(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the importances of the seven input features for each symbol's saved forest."""
    return model_store.importances(read_input(spark, input_dir, "saved_trees"))


def model_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure the saved forests' error by model age, using the 20-bar moving average as a baseline."""
    return model_store.compute_errors_by_age(
        read_features(spark, input_dir), read_input(spark, input_dir, "saved_trees")
    )


def retrain_stale_models(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train forests for symbols whose model is missing or stale, and upsert their trees into the model store.

    The store is ``saved_trees`` in the output folder, initialized from the input table of the same name. All new
    forests are written in one commit, so no symbol ever has both old and new trees. The action taken for
    each symbol is written to ``retraining_report``.
    """
    output = Output(spark, output_dir)
    grid = read_tuning_grid(spark, input_dir)
    store = output.table("saved_trees", ["symbol"])
    if not store.exists():
        store.replace(read_input(spark, input_dir, "saved_trees"))
    features = materialize(
        read_features(spark, input_dir).select(*BAR_KEY, "close", *MODEL_INPUTS)
    )
    actions = materialize(model_store.plan_model_maintenance(features, store.read()))

    symbols_to_train = actions.filter(F.col("action").isin("created", "replaced"))
    label = compute_fingerprint(
        spark, input_dir, ["stock_prices"], grid, store.live_paths()
    )
    retraining_features = repartition_by_keys(
        filter_symbols(features, symbols_to_train), ["symbol"]
    )
    split_df = splits.with_latest_flag(splits.with_shuffled_split(retraining_features))
    tuning_result = tune_forests(
        split_df, grid, output.stages(label, prefix="retraining_")
    )
    if not symbols_to_train.isEmpty():
        store.upsert(tuning_result.trees, label)
    report = (
        actions.join(
            tuning_result.metrics.select("symbol", "param_id", "mse"), "symbol", "left"
        )
        .join(model_store.summarize_forests(store.read()), "symbol", "left")
        .fillna(0, "n_trees")
    )
    return output.publish("retraining_report", report)
