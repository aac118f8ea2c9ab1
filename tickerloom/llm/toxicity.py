"""Toxicity detection using a support vector machine (SVM) with a subsequence string kernel.

The SVM classifies sentences. The kernel between two sentences sums the word kernel from ``string_kernel``
over their distinct words, approximated with a few hundred landmark words (Williams and Seeger, "Using the
Nystrom Method to Speed Up Kernel Machines", 2001). Inserted letters only reduce the kernel value; inserted digits,
punctuation and spaces between all letters are stripped beforehand. To handle altered word boundaries, the kernel also
covers the parts of joined words, and every span of letters across spaces or punctuation that resembles a toxic keyword.

A text's evidence is the mean of its two highest sentence margins, so one clear insult or two borderline ones suffice.
Spurious matches accumulate in long texts, so the evidence threshold grows with the logarithm of the text length.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm import frames
from tickerloom.llm.landmarks import (
    count_document_frequencies,
    find_similar_clean_words,
    find_clean_fragments,
    select_toxic_keywords,
)
from tickerloom.llm.linear import LinearModel, fit_linear, sigmoid, squared_hinge_loss
from tickerloom.llm.sentences import SpanFinder, split_sentences
from tickerloom.llm.shingles import build_shingle_sets
from tickerloom.llm.string_kernel import LandmarkIndex, SubsequenceKernel
from tickerloom.llm.words import WordCache, get_list_offsets, mix_hash, owners
from tickerloom.operators.arrow import Columns
from tickerloom.runtime import materialize

# The minimum score for a text to be classified as toxic, and the slope of the score's log-odds against the evidence.
TOXICITY_THRESHOLD = 0.3
_SCORE_STEEPNESS = 3.0
_SAMPLE_PARTITIONS = 12
_DEDUP_SHINGLE_WIDTH = 5
# Sentences that resemble no landmark are redundant for training, so they are downsampled to this relative rate.
_BASE_SAMPLING_RATE = 0.02
# Augment a word with misspellings if it is in at least this many toxic texts, with at most this clean-to-toxic ratio.
_SURE_TOXIC_TEXTS, _SURE_CLEAN_SHARE = 10, 0.02
_WILDCARD_LETTER = "\0"


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Sample size limits and hyperparameters for training.

    Training reads at most ``rows_per_label`` texts per class, reweighted to a toxic class prior of ``toxic_share``,
    and fits the SVM on at most ``n_sentences`` of their sentences. A quarter of the clean texts is held out
    to calibrate the length allowance to a false positive rate of ``false_alarm_rate``.
    """

    rows_per_label: int = 4_000
    n_sentences: int = 24_000
    n_suspects: int = 256
    n_look_alikes: int = 128
    toxic_share: float = 0.1
    penalty: float = 2.0
    false_alarm_rate: float = 0.002
    kernel: SubsequenceKernel = SubsequenceKernel()


class ToxicityModel(NamedTuple):
    """The landmarks, span finder, SVM mapping a sentence's kernel values to its margin, and length allowance.

    A text is toxic if its evidence is at least ``allowance * log2(1 + sentence count)``.
    """

    landmarks: LandmarkIndex
    finder: SpanFinder
    machine: LinearModel
    allowance: float


class _Examples(NamedTuple):
    kernels: np.ndarray
    toxic: np.ndarray
    weights: np.ndarray


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train on ``documents`` and their ``labels`` (``doc_id``, ``label``), where 1 is toxic. Text is the only feature.

    A labelled text may have one sentence or many. In the first fit, every sentence inherits its text's label. The
    second fit excludes toxic-labelled sentences predicted clean, and adds misspellings of high-confidence keywords.

    Null labels, conflicting labels and labels of unknown documents are ignored. Duplicates and most near-duplicates
    are removed within each label. Without toxic examples, the model classifies every text as clean.
    """
    texts = _sample_labelled_texts(documents, labels, config.rows_per_label)
    is_holdout = (F.col("label") == 0) & (F.col("example") % 4 == 0)
    train_df = texts.filter(~is_holdout)
    label_counts = {0: 1, 1: 1} | dict(train_df.groupBy("label").count().collect())
    clean_weight = (1 / config.toxic_share - 1) * label_counts[1] / label_counts[0]
    doc_frequencies = count_document_frequencies(train_df)
    keyword_stats = select_toxic_keywords(
        train_df, doc_frequencies, clean_weight, config.n_suspects
    )
    keywords = keyword_stats["word"].to_pylist()
    landmarks = LandmarkIndex(keywords, config.kernel)
    if not keywords:
        return ToxicityModel(
            landmarks, SpanFinder([]), LinearModel(np.zeros(0), -1.0), 0.0
        )
    landmarks = LandmarkIndex(
        keywords
        + find_similar_clean_words(doc_frequencies, landmarks, config.n_look_alikes),
        config.kernel,
    )
    whitening = landmarks.whitening()

    def fit_svm(*examples: _Examples) -> LinearModel:
        kernels, is_toxic, weights = map(np.concatenate, zip(*examples))
        fitted = fit_linear(
            kernels @ whitening, is_toxic, squared_hinge_loss, config.penalty, weights
        )
        return LinearModel(whitening @ fitted.weights, fitted.bias)

    sampled = _sample_sentences(train_df, landmarks, clean_weight, config.n_sentences)
    # Always include the empty sentence as a clean example, regardless of the labels.
    empty_example = _Examples(
        np.zeros((1, len(landmarks.words)), np.float16), [False], [clean_weight]
    )
    is_label_noise = sampled.toxic & (
        fit_svm(sampled, empty_example).margins(sampled.kernels) <= 0
    )
    svm = fit_svm(
        sampled._replace(weights=sampled.weights * ~is_label_noise),
        empty_example,
        _generate_misspellings(keyword_stats, landmarks),
    )

    # Only search across word boundaries for keywords that are classified as toxic on their own.
    strong_keywords = list(
        compress(keywords, svm.margins(landmarks.similarities(keywords)) > 0)
    )
    finder = SpanFinder(
        strong_keywords,
        find_clean_fragments(doc_frequencies, SpanFinder(strong_keywords)),
    )
    model = ToxicityModel(landmarks, finder, svm, allowance=0.0)
    compute_evidence = _make_evidence_scorer(model)
    ratios = frames.map_arrow_batches(
        texts.filter(is_holdout).select("text"),
        lambda batch: {"r": np.divide(*compute_evidence(batch))},
        "r double",
    )
    allowance = ratios.agg(F.percentile("r", 1 - config.false_alarm_rate)).first()[0]
    return model._replace(allowance=max(0.0, allowance or 0.0))


def with_toxicity_score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, rising from 0 to 1 with the evidence and equal to ``TOXICITY_THRESHOLD`` at the cutoff.

    Every sentence is scored regardless of text length, and null or empty text is treated as one empty sentence.
    Rows are scored independently in a map-only job, so identical texts get identical scores.
    """
    compute_evidence = _make_evidence_scorer(model)
    threshold_logit = math.log(TOXICITY_THRESHOLD / (1 - TOXICITY_THRESHOLD))

    def score_batch(texts: pa.Array) -> Columns:
        evidence, log_lengths = compute_evidence(texts)
        return {
            "score": sigmoid(
                threshold_logit
                + _SCORE_STEEPNESS * (evidence - model.allowance * log_lengths)
            )
        }

    return frames.with_arrow_columns(
        documents, score_batch, [frames.sanitized_text()], "score double"
    )


def _make_evidence_scorer(
    model: ToxicityModel,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build a function that returns each text's evidence and log length. Sentence margins are clipped below at -1."""
    landmarks, finder, svm, _ = model
    # The margin is a sum over words, so each word's contribution is computed once and cached.
    contribution_cache = WordCache(
        lambda words: landmarks.weighted_sums(words, svm.weights).tolist()
    )

    def compute_evidence(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, offsets = split_sentences(texts, finder)
        margins = np.maximum(
            words.sum_by_text(np.array(contribution_cache.of(words.distinct)))
            + svm.bias,
            -1,
        )
        sorted_margins = margins[np.lexsort([margins, owners(offsets)])]
        highest = sorted_margins[offsets[1:] - 1]
        second_highest = sorted_margins[np.maximum(offsets[1:] - 2, offsets[:-1])]
        return (highest + second_highest) / 2, np.log2(1 + np.diff(offsets))

    return compute_evidence


def _sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, rows_per_label: int
) -> DataFrame:
    """Return a deduplicated sample with columns ``example``, ``label`` and ``text``.

    Every rare word in a heavily duplicated toxic text would otherwise look toxic. The deduplication key, ``example``,
    hashes the label and the text's minimum shingle, which most of its near-duplicates share.
    """

    def compute_min_shingles(texts: pa.Array) -> Columns:
        return {
            "example": pa.array(
                [
                    shingles[:1].tobytes()
                    for shingles in build_shingle_sets(texts, _DEDUP_SHINGLE_WIDTH)
                ]
            )
        }

    labels = materialize(frames.get_consistent_labels(documents, labels))
    clean, toxic = (
        frames.sample_by_id(labels.filter(F.col("label") == label), rows_per_label)
        for label in (0, 1)
    )
    texts = documents.select("doc_id", "text").join(
        F.broadcast(clean.union(toxic)), "doc_id"
    )
    texts = texts.groupBy("doc_id", "label").agg(
        F.min(frames.sanitized_text()).alias("text")
    )
    examples = frames.with_arrow_columns(
        texts, compute_min_shingles, [F.col("text")], "example binary"
    )
    examples = examples.withColumn(
        "example", F.xxhash64("example", "label")
    ).repartition(_SAMPLE_PARTITIONS, "example")
    return materialize(
        examples.groupBy("example", "label").agg(F.min("text").alias("text"))
    )


def _sample_sentences(
    train_df: DataFrame,
    landmarks: LandmarkIndex,
    clean_weight: float,
    max_sentences: int,
) -> _Examples:
    """Draw a priority sample (Duffield, Lund and Thorup, 2007) that oversamples sentences similar to the landmarks.

    Inverse-probability weights keep the sample loss an unbiased estimate of the loss over all sentences.
    """

    def rank_sentences(
        example_ids: pa.Array, labels: pa.Array, texts: pa.Array
    ) -> Columns:
        words, offsets = split_sentences(texts)
        rates = (
            words.sum_by_text(landmarks.closest(words.distinct.to_pylist()) ** 2)
            + _BASE_SAMPLING_RATE
        )
        text_indices = owners(offsets)
        positions = (np.arange(len(text_indices)) - offsets[text_indices]).astype(
            np.uint64
        )
        uniform_draws = (
            mix_hash(
                mix_hash(
                    example_ids.to_numpy().view(np.uint64)[text_indices], positions
                ),
                positions,
            )
            / 2.0**64
        )
        word_lists = pa.ListArray.from_arrays(
            words.bounds, words.distinct.take(words.codes)
        )
        return {
            "rank": uniform_draws / rates,
            "rate": rates,
            "label": labels.take(text_indices),
            "words": word_lists,
        }

    def compute_kernels(sentences: pa.ListArray) -> Columns:
        return {
            "kernels": pa.array(
                [row.tobytes() for row in _kernel_sums(sentences, landmarks)]
            )
        }

    candidates = frames.map_arrow_batches(
        train_df,
        rank_sentences,
        "rank double, rate double, label int, words array<string>",
    )
    selected = (
        candidates.orderBy("rank")
        .limit(max_sentences + 1)
        .repartition(_SAMPLE_PARTITIONS)
    )
    sample = (
        frames.with_arrow_columns(
            selected, compute_kernels, [F.col("words")], "kernels binary"
        )
        .drop("words")
        .toArrow()
    )
    sample = sample.sort_by("rank")
    rank_cutoff = (
        sample["rank"][max_sentences].as_py()
        if len(sample) > max_sentences
        else math.inf
    )
    sample = sample[:max_sentences]
    kernels = np.frombuffer(
        b"".join(sample["kernels"].to_pylist()), np.float16
    ).reshape(len(sample), -1)
    is_toxic = sample["label"].to_numpy() == 1
    inclusion_probs = np.minimum(sample["rate"].to_numpy() * rank_cutoff, 1)
    return _Examples(
        kernels, is_toxic, np.where(is_toxic, 1, clean_weight) / inclusion_probs
    )


def _kernel_sums(sentences: pa.ListArray, landmarks: LandmarkIndex) -> np.ndarray:
    sums = np.zeros((len(sentences), len(landmarks.words)), np.float32)
    sentence_indices = owners(get_list_offsets(sentences))
    for word_indices, landmark_indices, values in landmarks.entries(
        sentences.flatten().to_pylist()
    ):
        np.add.at(
            sums.ravel(),
            sentence_indices[word_indices] * sums.shape[1] + landmark_indices,
            values.astype(np.float32),
        )
    return sums.astype(np.float16)


def _generate_misspellings(
    keyword_stats: pa.Table, landmarks: LandmarkIndex
) -> _Examples:
    """Generate toxic examples by inserting a wildcard at each interior position of each high-confidence keyword.

    The weights of a keyword's variants sum to its number of toxic texts.
    """
    toxic_count = pc.field("toxic")
    high_confidence = keyword_stats.filter(
        (toxic_count >= _SURE_TOXIC_TEXTS)
        & (pc.field("clean") <= toxic_count * _SURE_CLEAN_SHARE)
    )
    weights = {
        word[:position] + _WILDCARD_LETTER + word[position:]: n_texts / (len(word) - 1)
        for word, n_texts in zip(
            high_confidence["word"].to_pylist(), high_confidence["toxic"].to_pylist()
        )
        for position in range(1, len(word))
    }
    kernels = landmarks.similarities(list(weights)).astype(np.float16)
    return _Examples(
        kernels, np.ones(len(weights), bool), np.array(list(weights.values()))
    )
