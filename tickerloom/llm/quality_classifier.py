"""Semi-supervised document quality classifier based on co-training (Blum and Mitchell, 1998).

One logistic regression uses text content features, and the other uses only page metadata. In each round, both
score every unlabelled document on the cluster, and each model's high-confidence predictions become pseudo-labels
for the other. Finally, the models are calibrated and combined using only ground-truth labels.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm import frames
from tickerloom.llm.linear import LinearModel, fit_linear, logistic_loss, sigmoid
from tickerloom.llm.quality_views import (
    CONTENT_WIDTH,
    PAGE_WIDTH,
    extract_content_features,
    extract_page_features,
)
from tickerloom.operators.arrow import Columns, create_literal_dataframe
from tickerloom.runtime import materialize, materialize_parquet

_VIEW_WIDTHS = {"content": CONTENT_WIDTH, "page": PAGE_WIDTH}
_VIEW_PENALTIES = {"content": 0.01, "page": 1.0}
_STUDENT_VIEWS = {"content": "page", "page": "content"}
_CALIBRATION_PENALTY = 1.0
_N_FOLDS = 3


@dataclass(frozen=True)
class CoTrainingConfig:
    """Limits and thresholds for co-training.

    Training starts from at most ``max_labelled`` labelled documents; the rest are treated as unlabelled. In each
    of the ``rounds``, a view pseudo-labels up to ``labels_per_round`` documents whose predicted class probability
    is at least ``confidence``, stratified to match the ground-truth class distribution.
    """

    max_labelled: int = 20_000
    rounds: int = 3
    labels_per_round: int = 1_000
    confidence: float = 0.95


class QualityModel(NamedTuple):
    """Calibrated per-view and combined log-odds models, and the (id, pseudo-label) pairs each view was trained on."""

    views: dict[str, LinearModel]
    combined: LinearModel
    pseudo_labels: dict[str, list[tuple[int | None, int]]]


class _Examples(NamedTuple):
    features: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> QualityModel:
    """Co-train a model on ``documents``, given ``labels`` (``doc_id``, ``label``) for a subset; 1 means good quality.

    Documents have ``doc_id``, ``text``, ``source``, ``lang`` and ``n_chars``, all nullable. Null labels,
    conflicting labels and labels for unknown documents are ignored, and labelled documents are deduplicated by
    id. Without labels, every text scores 0.5.
    """

    def extract_packed_features(*columns: pa.Array) -> Columns:
        return {
            view: pa.array([row.tobytes() for row in features])
            for view, features in _extract_features(*columns).items()
        }

    sampled_labels_df = frames.sample_by_id(
        frames.get_consistent_labels(documents, labels), config.max_labelled
    )
    features_df = frames.with_arrow_columns(
        documents,
        extract_packed_features,
        _input_columns(),
        "content binary, page binary",
    )
    features_df = features_df.select("doc_id", *_VIEW_WIDTHS).join(
        F.broadcast(sampled_labels_df), "doc_id", "left"
    )
    features_df = materialize_parquet(
        features_df.withColumn("row", F.xxhash64("doc_id", *_VIEW_WIDTHS))
    )
    labelled = (
        features_df.dropna(subset="label")
        .groupBy("doc_id")
        .agg(F.min(F.struct("label", *_VIEW_WIDTHS)).alias("one"))
    )
    labelled = labelled.select("doc_id", "one.*").toArrow().sort_by("doc_id")
    labelled_examples = {view: _to_examples(labelled, view) for view in _VIEW_WIDTHS}

    pseudo_examples = {view: _to_examples(labelled[:0], view) for view in _VIEW_WIDTHS}
    pseudo_labels = {view: [] for view in _VIEW_WIDTHS}
    unlabelled_df = features_df.filter(F.col("label").isNull()).drop("label")
    positive_rate = labelled_examples["page"].labels.sum() / max(len(labelled), 1)
    for _ in range(config.rounds if 0 < positive_rate < 1 else 0):
        teacher_models = {
            view: _fit_view(view, labelled_examples[view], pseudo_examples[view])
            for view in _VIEW_WIDTHS
        }
        pseudo_labelled = _select_pseudo_labels(
            unlabelled_df, teacher_models, positive_rate, config
        )
        for teacher, student in _STUDENT_VIEWS.items():
            new_rows = pseudo_labelled.filter(pc.field("teacher") == teacher)
            pseudo_examples[student] = _Examples(
                *map(
                    np.concatenate,
                    zip(pseudo_examples[student], _to_examples(new_rows, student)),
                )
            )
            pseudo_labels[student] += zip(
                new_rows["doc_id"].to_pylist(), new_rows["label"].to_pylist()
            )
        selected_ids_df = create_literal_dataframe(
            documents.sparkSession,
            zip(pseudo_labelled["row"].to_pylist()),
            "row bigint",
        )
        unlabelled_df = unlabelled_df.join(
            F.broadcast(selected_ids_df), "row", "left_anti"
        )
    return QualityModel(
        *_calibrate_views(labelled_examples, pseudo_examples), pseudo_labels
    )


def with_quality_scores(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add or replace ``content_score``, ``page_score``, the combined ``score``, and the ``kept`` flag.

    Scores are probabilities of good quality, computed from the full text. ``kept`` is true if ``score`` is at
    least ``threshold``. Null or blank text gets a ``score`` of 0; other nulls are treated as a distinct value.
    Rows are scored independently in a map-only job.
    """

    def score_batch(texts: pa.Array, *metadata: pa.Array) -> Columns:
        log_odds = {
            view: model.views[view].margins(features)
            for view, features in _extract_features(texts, *metadata).items()
        }
        has_text = pc.binary_length(pc.ascii_trim_whitespace(texts)).to_numpy() > 0
        scores = (
            sigmoid(model.combined.margins(np.column_stack(list(log_odds.values()))))
            * has_text
        )
        return {f"{view}_score": sigmoid(log_odds[view]) for view in log_odds} | {
            "score": scores,
            "kept": scores >= threshold,
        }

    schema = "content_score double, page_score double, score double, kept boolean"
    return frames.with_arrow_columns(documents, score_batch, _input_columns(), schema)


def _input_columns() -> list[Column]:
    source, lang = (F.col(name).cast("string") for name in ("source", "lang"))
    return [frames.sanitized_text(), source, lang, F.col("n_chars").cast("bigint")]


def _extract_features(texts: pa.Array, *metadata: pa.Array) -> dict[str, np.ndarray]:
    return {
        "content": extract_content_features(texts),
        "page": extract_page_features(*metadata),
    }


def _unpack_features(
    packed_features: pa.Array | pa.ChunkedArray, view: str
) -> np.ndarray:
    return np.frombuffer(b"".join(packed_features.to_pylist()), np.float16).reshape(
        -1, _VIEW_WIDTHS[view]
    )


def _to_examples(table: pa.Table, view: str) -> _Examples:
    return _Examples(_unpack_features(table[view], view), table["label"].to_numpy())


def _fit_view(view: str, *examples: _Examples) -> LinearModel:
    return fit_linear(
        *map(np.concatenate, zip(*examples)), logistic_loss, _VIEW_PENALTIES[view]
    )


def _select_pseudo_labels(
    unlabelled_df: DataFrame,
    teacher_models: dict[str, LinearModel],
    positive_rate: float,
    config: CoTrainingConfig,
) -> pa.Table:
    """Sample high-confidence rows for each ``teacher`` view, returning their features and predicted ``label``."""

    def score_batch(row_ids: pa.Array, *feature_columns: pa.Array) -> Columns:
        scores = (
            sigmoid(teacher_models[view].margins(_unpack_features(column, view)))
            for view, column in zip(_VIEW_WIDTHS, feature_columns)
        )
        return {"row": row_ids} | dict(zip(_VIEW_WIDTHS, scores))

    scores_df = materialize(
        frames.map_arrow_batches(
            unlabelled_df.select("row", *_VIEW_WIDTHS),
            score_batch,
            "row long, content double, page double",
        )
    )
    # Row ids are hashes, so ordering by them samples confident rows uniformly instead of taking only the easiest.
    sample_dfs = [
        scores_df.filter(F.abs(F.col(teacher) - label) <= 1 - config.confidence)
        .select("row", F.lit(teacher).alias("teacher"), F.lit(label).alias("label"))
        .orderBy("row")
        .limit(round(config.labels_per_round * class_fraction))
        for teacher in teacher_models
        for label, class_fraction in enumerate([1 - positive_rate, positive_rate])
    ]
    pseudo_labelled_df = unlabelled_df.join(
        F.broadcast(reduce(DataFrame.union, sample_dfs).distinct()), "row"
    )
    return pseudo_labelled_df.distinct().toArrow().sort_by("row")


def _calibrate_views(
    labelled_examples: dict[str, _Examples], pseudo_examples: dict[str, _Examples]
) -> tuple[dict[str, LinearModel], LinearModel]:
    """Calibrate each view to log-odds and fit the combined model, using out-of-fold margins of labelled examples."""
    labels = labelled_examples["page"].labels
    folds = np.arange(len(labels)) % _N_FOLDS
    calibrated_models, log_odds = {}, []
    for view, (features, _) in labelled_examples.items():
        margins = np.zeros((len(labels), 1))
        for is_held_out in (folds == fold for fold in range(_N_FOLDS)):
            train_examples = _Examples(features[~is_held_out], labels[~is_held_out])
            margins[is_held_out, 0] = _fit_view(
                view, train_examples, pseudo_examples[view]
            ).margins(features[is_held_out])
        calibrator = fit_linear(margins, labels, logistic_loss, _CALIBRATION_PENALTY)
        base_model = _fit_view(view, labelled_examples[view], pseudo_examples[view])
        calibrated_models[view] = LinearModel(
            base_model.weights * calibrator.weights[0],
            base_model.bias * calibrator.weights[0] + calibrator.bias,
        )
        log_odds.append(calibrator.margins(margins))
    return calibrated_models, fit_linear(
        np.column_stack(log_odds), labels, logistic_loss, _CALIBRATION_PENALTY
    )
