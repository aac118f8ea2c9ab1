"""Jobs that tune, fit and evaluate random forests."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.columns import BAR_KEY, MODEL_INPUTS
from tickerloom.kernels.forests import Setting
from tickerloom.operators import (
    bars,
    forests,
    indicators,
    model_store,
    pooled_search,
    splits,
)
from tickerloom.operators.arrow import create_literal_dataframe, repartition_by_keys
from tickerloom.operators.forests import DEFAULT_GRID, Grid
from tickerloom.operators.pooled_forest import PooledForest, prepared
from tickerloom.operators.skew import split_into_batches
from tickerloom.plans.inputs import read_features, read_grid, read_tuning_grid
from tickerloom.runtime import run_concurrently, materialize
from tickerloom.sources.folders import (
    Output,
    Stage,
    Symbols,
    compute_fingerprint,
    read_input,
    to_symbol_df,
)

TRAINING_COLUMNS = ("close", *MODEL_INPUTS)

# The full grid search commits scores in batches of about this many symbols per task to limit work lost on interruption.
_SYMBOLS_PER_TASK_PER_BATCH = 100
_SCORED_COLUMNS = [*BAR_KEY, "close", "is_test"]


class TuningResult(NamedTuple):
    """Persisted tuning results per symbol: trees, selected hyperparameters with test metrics, and the forecast."""

    trees: DataFrame
    metrics: DataFrame
    forecasts: DataFrame


class MarketData(NamedTuple):
    """Training inputs: raw prices, the requested symbols, and a ``label`` that fingerprints both.

    ``stored_bars`` holds the daily bars for those prices if a job has persisted them to share with other steps.
    """

    prices: DataFrame
    symbols: DataFrame
    label: str
    stored_bars: DataFrame | None = None

    @classmethod
    def of(
        cls, spark: SparkSession, input_dir: str, symbols: Symbols = None
    ) -> MarketData:
        """Load market data from the price table in ``input_dir``, optionally filtered to ``symbols``."""
        prices = read_input(spark, input_dir, "stock_prices", symbols)
        symbols_df = prices if symbols is None else to_symbol_df(spark, symbols)
        return cls(
            prices,
            symbols_df.select("symbol"),
            compute_fingerprint(spark, input_dir, ["stock_prices"], symbols),
        )

    def daily_bars(self) -> DataFrame:
        """Return one bar per symbol and day, using ``stored_bars`` if available."""
        return (
            bars.daily_bars(self.prices)
            if self.stored_bars is None
            else self.stored_bars
        )

    def with_stored_bars(self, output: Output) -> MarketData:
        """Return a copy with bars cleaned once and persisted to ``market_bars``, which is reused on restart."""
        return self._replace(
            stored_bars=output.table("market_bars").ensure(self.label, self.daily_bars)
        )


def training_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the seven model features with the same-day close as the label, plus the next close and return."""
    return indicators.build_training_rows(read_features(spark, input_dir))


def split_and_folds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each symbol's feature rows to a deterministic shuffled 80/20 train/test split, with five training folds."""
    return splits.with_shuffled_split(read_features(spark, input_dir).select(BAR_KEY))


def train_and_evaluate(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    symbols: Symbols = None,
) -> DataFrame:
    """Select each symbol's hyperparameters by cross-validation, refit its forest, and evaluate it on the test set.

    Writes the output tables of ``train_market``.
    """
    market_data = MarketData.of(spark, input_dir, symbols)
    grid = read_tuning_grid(spark, input_dir)
    tuning_result = train_market(market_data, grid, Output(spark, output_dir))
    return tuning_result.metrics.select(
        "symbol", "n_train", "n_test", "param_id", "cv_mse", "mse", "mae", "r2"
    )


def train_market(
    market_data: MarketData,
    grid: Grid,
    output: Output,
    columns: Sequence[str] = TRAINING_COLUMNS,
) -> TuningResult:
    """Tune a forest for every symbol in ``market_data``.

    Writes ``split_features`` with the given ``columns``, ``untrained_symbols``, ``forest_importances`` and the
    output tables of ``tune_forests``. Completed tables are reused if the prices, grid and symbols are unchanged.
    """
    run_stage = output.stages(
        compute_fingerprint(
            output.spark, output.path, [], market_data.label, grid, columns
        )
    )

    def build_split_features() -> DataFrame:
        features = indicators.compute_features(market_data.daily_bars()).select(
            *BAR_KEY, *columns
        )
        return splits.with_latest_flag(splits.with_shuffled_split(features))

    def tune_and_write_importances() -> TuningResult:
        tuning_result = tune_forests(split_df, grid, run_stage)
        run_stage(
            "forest_importances", lambda: model_store.importances(tuning_result.trees)
        )
        return tuning_result

    split_df = run_stage("split_features", build_split_features)
    write_untrained_symbols = partial(
        run_stage,
        "untrained_symbols",
        lambda: splits.too_short(market_data.symbols, split_df),
    )
    return run_concurrently(
        output.spark, tune_and_write_importances, write_untrained_symbols
    )[0]


def tune_forests(split_df: DataFrame, grid: Grid, run_stage: Stage) -> TuningResult:
    """Tune and refit each symbol's forest, and score its test rows and latest row in a single pass.

    That pass runs in the ``tuned_trees`` stage. The ``forest_settings``, ``forest_predictions`` and
    ``forest_metrics`` stages read only the small columns of its output.
    """
    tuned_df = run_stage("tuned_trees", lambda: forests.tuned_forests(split_df, grid))
    settings = forests.tuned_settings(tuned_df, grid)
    predictions = forests.tuned_predictions(tuned_df)
    test_errors = forests.held_out_errors(predictions.filter("is_test"))
    _, stored_predictions, metrics = run_concurrently(
        split_df.sparkSession,
        partial(run_stage, "forest_settings", lambda: settings),
        partial(run_stage, "forest_predictions", lambda: predictions),
        partial(
            run_stage, "forest_metrics", lambda: settings.join(test_errors, "symbol")
        ),
    )
    return TuningResult(
        forests.tuned_trees(tuned_df), metrics, stored_predictions.filter("is_latest")
    )


def forest_fit_per_symbol(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit an untuned forest of 100 fully grown trees for each symbol, and score all its rows with the saved trees.

    Writes ``untuned_trees``, ``untuned_predictions`` and ``unfitted_symbols``.
    """
    output = Output(spark, output_dir)
    split_df = materialize(_build_train_test_split(spark, input_dir))
    output.publish(
        "unfitted_symbols",
        splits.too_short(read_input(spark, input_dir, "stock_prices"), split_df),
    )
    trees = output.publish("untuned_trees", forests.fit_forests(split_df, Setting()))
    predictions = model_store.predict(split_df, trees, keep=["is_test"])
    return output.publish(
        "untuned_predictions", predictions.select(*_SCORED_COLUMNS, "prediction")
    )


def grid_search_cv(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the validation error per symbol, setting and fold for the user's grid, flagging the best setting."""
    ranked = forests.ranked_settings(
        forests.cross_validate(
            _build_train_test_split(spark, input_dir), read_grid(spark, input_dir)
        )
    )
    return ranked.select(
        "symbol",
        "param_id",
        F.inline("folds"),
        (F.col("setting_rank") == 1).alias("is_best"),
    )


def best_forest_settings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the hyperparameter values selected by cross-validation for each symbol, without refitting."""
    grid = read_grid(spark, input_dir)
    return forests.best_settings(
        forests.cross_validate(_build_train_test_split(spark, input_dir), grid), grid
    )


def holdout_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how much a shuffled holdout understates each forest's error versus holding out the latest 20% of days."""
    return forests.errors_by_split(
        read_features(spark, input_dir), read_grid(spark, input_dir)
    )


def full_grid_search(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate and rank all 108 default hyperparameter settings for every symbol.

    Writes ``grid_scores`` in batches. A restart on the same prices skips symbols that are already scored.
    """
    scores_table = Output(spark, output_dir).table("grid_scores")
    label = compute_fingerprint(spark, input_dir, ["stock_prices"])
    has_committed_batch = any(
        commit_label.startswith(label) for commit_label in scores_table.labels()[-1:]
    )
    pending_df = splits.trainable(_build_train_test_split(spark, input_dir))
    if has_committed_batch:
        pending_df = pending_df.join(
            scores_table.read().select("symbol").distinct(), "symbol", "left_anti"
        )

    for batch in split_into_batches(
        materialize(pending_df), ["symbol"], _SYMBOLS_PER_TASK_PER_BATCH
    ):
        if has_committed_batch:
            scores_table.append(
                _score_default_grid(batch), f"{label}-{len(scores_table.labels())}"
            )
        else:
            scores_table.replace(_score_default_grid(batch), label)
        has_committed_batch = True
    return scores_table.read()


def forest_fit_pooled(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit one forest (100 trees, max depth 10) on the pooled training rows of all symbols, and score every row.

    Writes the model ``pooled_forest`` and the tables ``pooled_importances`` and ``pooled_predictions``.
    """
    output = Output(spark, output_dir)
    split_df = materialize(_build_train_test_split(spark, input_dir))
    train_df = split_df.filter(~F.col("is_test"))
    if train_df.isEmpty():
        predictions = split_df.withColumn("prediction", F.lit(None).cast("double"))
    else:
        with output.new_version("pooled_forest") as model_dir:
            forest = PooledForest.fit(
                *prepared(train_df), Setting(max_depth=10), model_dir
            )
        output.publish("pooled_importances", forest.importances())
        predictions = forest.predict(split_df)
    return output.publish(
        "pooled_predictions", predictions.select(*_SCORED_COLUMNS, "prediction")
    )


def pooled_grid_search(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune one market-wide forest by cross-validation, refit it with the best setting, and evaluate it on the test set.

    Writes ``pooled_scores`` and the model ``tuned_pooled_forest``. Unlimited depth maps to 30, and split sizes are ignored.
    """
    output = Output(spark, output_dir)
    grid = read_grid(spark, input_dir)
    split_df = materialize(_build_train_test_split(spark, input_dir))
    (train_df, bins), test_df = prepared(
        split_df.filter(~F.col("is_test"))
    ), split_df.filter("is_test")
    n_train = train_df.count()
    n_test = test_df.count()

    cv_mse = pooled_search.cross_validate(train_df, grid)
    test_mse = {}
    best_id = min(
        cv_mse,
        key=lambda param_id: (cv_mse[param_id], param_id),
        default=min(grid, default=None),
    )
    if grid and n_train:
        with output.new_version("tuned_pooled_forest") as model_dir:
            forest = PooledForest.fit(train_df, bins, grid[best_id], model_dir)
        test_mse[best_id] = (
            forest.predict(test_df).agg(pooled_search.mean_squared_error()).first()[0]
        )
    scores = [
        (
            param_id,
            n_train,
            n_test,
            cv_mse.get(param_id),
            param_id == best_id,
            test_mse.get(param_id),
        )
        for param_id in grid
    ]
    schema = "param_id bigint, n_train bigint, n_test bigint, cv_mse double, is_best boolean, test_mse double"
    return output.publish(
        "pooled_scores", create_literal_dataframe(spark, scores, schema)
    )


def next_day_return_forecast(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each symbol's next-day return over the most recent 20% of its history.

    Writes ``return_forecasts``, and per-symbol error metrics to ``return_forecast_metrics``.
    """
    output = Output(spark, output_dir)
    forecasts = output.publish(
        "return_forecasts",
        forests.next_return_forecasts(
            _build_balanced_training_matrix(spark, input_dir)
        ),
    )
    output.publish(
        "return_forecast_metrics",
        forests.held_out_errors(forecasts, "next_return", "predicted_return"),
    )
    return forecasts


def walk_forward_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the grid's settings to a no-change baseline using walk-forward validation with quarterly retraining."""
    return forests.quarterly_forecast_errors(
        _build_balanced_training_matrix(spark, input_dir), read_grid(spark, input_dir)
    )


def _build_balanced_training_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the ``training_matrix``, partitioned to balance work across tasks.

    Repartitioning must precede the label window. Otherwise Spark keeps the window's shuffle and sizes its tasks by bytes.
    """
    return indicators.build_training_rows(
        repartition_by_keys(read_features(spark, input_dir), ["symbol"])
    )


def _build_train_test_split(spark: SparkSession, input_dir: str) -> DataFrame:
    features = read_features(spark, input_dir).select(*BAR_KEY, *TRAINING_COLUMNS)
    return splits.with_shuffled_split(repartition_by_keys(features, ["symbol"]))


def _score_default_grid(split_df: DataFrame) -> DataFrame:
    ranked = forests.with_setting(
        forests.ranked_settings(forests.cross_validate(split_df, DEFAULT_GRID)),
        DEFAULT_GRID,
    )
    return ranked.select(
        "symbol", *Setting._fields, "n_train", "cv_mse", "setting_rank"
    ).fillna(0, "max_depth")
