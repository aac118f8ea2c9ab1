"""Unsupervised topic assignment using MLlib k-means over feature-hashed word vectors (profiles).

Clustering raw profiles would only separate languages. Each profile's projection onto its language's mean profile is
therefore removed first, leaving a residual that reflects the words the document uses more often than others do.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.columns import temp_column_name
from tickerloom.llm import frames
from tickerloom.llm.words import run_starts, split_words
from tickerloom.operators.arrow import Columns
from tickerloom.operators.skew import skew_join
from tickerloom.runtime import materialize, materialize_parquet

_PROFILE_WIDTH = 128
# Profiles are quantized to int8, which also makes their sums exact regardless of aggregation order.
_INT8_MAX = 127
_MAX_BROADCAST_LANGUAGES = 10_000
_ROWS_PER_PARTITION = 25_000
# With k equal to the topic count, k-means often puts two topics in one cluster, so over-cluster and merge afterwards.
_CLUSTERS_PER_TOPIC = 3


class TopicModel(NamedTuple):
    """Materialized per-language profile sums (two columns named to avoid input collisions) and topic centroids."""

    languages: DataFrame
    centres: np.ndarray


def with_profiles(documents: DataFrame) -> DataFrame:
    """Add or replace ``n_tokens`` (the full text's word count) and ``profile``. Null text is treated as empty.

    Each distinct word, ignoring case and outer punctuation, adds sqrt(count) to a hashed bucket with a hashed sign.
    """

    def featurize_batch(texts: pa.Array) -> Columns:
        n_tokens, profiles = _compute_profiles(texts)
        return {"n_tokens": n_tokens, "profile": pa.array(list(map(bytes, profiles)))}

    return frames.with_arrow_columns(
        documents,
        featurize_batch,
        [frames.sanitized_text()],
        "n_tokens bigint, profile binary",
    )


def fit_topics(
    profiles_df: DataFrame, n_topics: int = 8, max_iter: int = 10, seed: int = 0
) -> TopicModel:
    """Cluster all materialized rows of ``doc_id``, ``lang`` and ``profile`` into at most ``n_topics`` topics.

    A null language forms its own group, and duplicate rows count once per occurrence. The result is independent
    of the input partitioning. Empty input produces a single topic.
    """

    def sum_by_language(langs: pa.Array, profiles: pa.Array) -> Columns:
        encoded = langs.dictionary_encode()
        totals = np.zeros((len(encoded.dictionary), _PROFILE_WIDTH), np.int64)
        np.add.at(
            totals,
            encoded.indices.to_numpy(),
            _unpack_profiles(profiles).astype(np.int64),
        )
        return {"lang": encoded.dictionary, "totals": totals}

    def compute_features(profiles: pa.Array, totals: pa.Array) -> Columns:
        return {
            "features": _compute_residuals(_unpack_profiles(profiles), totals).astype(
                np.float32
            )
        }

    partial_sums = frames.map_arrow_batches(
        profiles_df.select(_language_key(), "profile"),
        sum_by_language,
        "lang string, totals array<bigint>",
    )
    bucket_sums = (
        partial_sums.select("lang", F.posexplode("totals"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
    )
    totals = bucket_sums.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("pos", "total")))["total"]
    )
    language_totals = materialize_parquet(
        totals.toDF(temp_column_name(), temp_column_name())
    )
    n_rows = profiles_df.count()
    if n_topics < 2 or not n_rows:
        return TopicModel(language_totals, np.zeros((1, _PROFILE_WIDTH)))

    # MLlib samples initial centroids per partition, so partition and sort deterministically by row content.
    df = profiles_df.select("doc_id", "lang", "profile")
    df = df.repartition(
        math.ceil(n_rows / _ROWS_PER_PARTITION), *df.columns
    ).sortWithinPartitions(df.columns)
    features = _map_with_language_totals(
        df, language_totals, compute_features, F.col("profile"), "features array<float>"
    )
    vectors = materialize(features.select("features")).select(
        array_to_vector(F.col("features")).alias("features")
    )
    model = KMeans(k=_CLUSTERS_PER_TOPIC * n_topics, maxIter=max_iter, seed=seed).fit(
        vectors
    )
    return TopicModel(
        language_totals,
        _merge_clusters(model.clusterCenters(), model.summary.clusterSizes, n_topics),
    )


def with_topics(profiles_df: DataFrame, model: TopicModel) -> DataFrame:
    """Add or replace ``topic``, the index of the nearest centroid (lowest on ties). Empty texts also get a topic."""
    language_totals, centroids = model

    def assign_topics(profiles: pa.Array, totals: pa.Array) -> Columns:
        return {
            "topic": _find_nearest_centroids(
                centroids, _compute_residuals(_unpack_profiles(profiles), totals)
            )
        }

    return _map_with_language_totals(
        profiles_df, language_totals, assign_topics, F.col("profile"), "topic int"
    )


def with_text_topics(documents: DataFrame, model: TopicModel) -> DataFrame:
    """Add or replace ``n_tokens`` and ``topic`` directly from text, using one Python worker per task instead of two."""
    language_totals, centroids = model

    def assign_topics(texts: pa.Array, totals: pa.Array) -> Columns:
        n_tokens, profiles = _compute_profiles(texts)
        return {
            "n_tokens": n_tokens,
            "topic": _find_nearest_centroids(
                centroids, _compute_residuals(profiles, totals)
            ),
        }

    return _map_with_language_totals(
        documents,
        language_totals,
        assign_topics,
        frames.sanitized_text(),
        "n_tokens bigint, topic int",
    )


def _compute_profiles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    normalized = words._replace(
        distinct=pc.ascii_trim(pc.utf8_lower(words.distinct), string.punctuation)
    )
    text_word_keys = np.sort(
        words.owners() << 40 | (normalized.hashes() >> 24).astype(np.int64)[words.codes]
    )
    run_offsets = np.flatnonzero(run_starts(text_word_keys))
    unique_keys = text_word_keys[run_offsets]
    sqrt_counts = np.sqrt(np.diff(run_offsets, append=len(text_word_keys)))
    buckets = (unique_keys >> 40) * _PROFILE_WIDTH + unique_keys % _PROFILE_WIDTH
    weights = np.where(unique_keys & _PROFILE_WIDTH, sqrt_counts, -sqrt_counts)
    sums = np.bincount(buckets, weights, len(texts) * _PROFILE_WIDTH).reshape(
        len(texts), _PROFILE_WIDTH
    )
    return words.counts(), np.rint(_INT8_MAX * _normalize_rows(sums)).astype(np.int8)


def _compute_residuals(profiles: np.ndarray, totals: pa.Array) -> np.ndarray:
    """Subtract each profile's projection onto its language's totals and L2-normalize the residual."""
    mean_directions = _normalize_rows(
        totals.flatten().to_numpy().reshape(-1, _PROFILE_WIDTH)
    )
    return _normalize_rows(
        profiles
        - (profiles * mean_directions).sum(axis=1, keepdims=True) * mean_directions
    )


def _find_nearest_centroids(centroids: np.ndarray, points: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) / 2 - points @ centroids.T).argmin(axis=1)


def _merge_clusters(
    centroids: list[np.ndarray], sizes: list[int], n_topics: int
) -> np.ndarray:
    """Return at most ``n_topics`` centroids by repeatedly merging the pair that adds the least squared error."""
    clusters = [(size, centroid) for size, centroid in zip(sizes, centroids) if size]

    def compute_merge_cost(pair: tuple[int, int]) -> float:
        (m, centroid_a), (n, centroid_b) = (clusters[index] for index in pair)
        return m * n / (m + n) * ((centroid_a - centroid_b) ** 2).sum()

    while len(clusters) > n_topics:
        i, j = min(combinations(range(len(clusters)), 2), key=compute_merge_cost)
        (m, centroid_a), (n, centroid_b) = clusters[i], clusters.pop(j)
        clusters[i] = m + n, (m * centroid_a + n * centroid_b) / (m + n)
    return np.array([centroid for _, centroid in clusters])


def _map_with_language_totals(
    df: DataFrame,
    language_totals: DataFrame,
    batch_fn: Callable[..., Columns],
    input_col: Column,
    schema: str,
) -> DataFrame:
    """Add the columns ``batch_fn`` computes from ``input_col`` and each row's language totals (zeros if unseen)."""
    join_key, totals_col = language_totals.columns
    keyed = df.withColumn(join_key, _language_key())
    if language_totals.count() <= _MAX_BROADCAST_LANGUAGES:
        joined = keyed.join(F.broadcast(language_totals), join_key, "left")
    else:
        joined = skew_join(
            keyed, language_totals, [join_key], "left", spread_by=["doc_id"]
        )
    totals = F.coalesce(totals_col, F.array_repeat(F.lit(0), _PROFILE_WIDTH))
    return frames.with_arrow_columns(
        joined, batch_fn, [input_col, totals], schema
    ).drop(join_key, totals_col)


def _language_key() -> Column:
    return F.coalesce(F.col("lang").cast("string"), F.lit(""))


def _unpack_profiles(profiles: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(profiles.to_pylist()), np.int8).reshape(
        -1, _PROFILE_WIDTH
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Rows with a norm below 1 are effectively empty and are left unchanged."""
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
