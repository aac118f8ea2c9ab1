"""From raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes a SparkSession, the previous stage's output, and the input table directory, which supplies the
labelled documents used to train the two filters. Every stage except the last preserves the input schema, including
extra columns of any name. Empty input produces empty output, and texts are never truncated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.llm import (
    bpe,
    jaccard,
    mixing,
    quality_classifier,
    queries,
    topics,
    toxicity,
)
from tickerloom.runtime import materialize_parquet
from tickerloom.sources.folders import Output, compute_fingerprint

CO_TRAINING = quality_classifier.CoTrainingConfig()
TOXICITY_TRAINING = toxicity.ToxicityTrainingConfig()
NEAR_DUPLICATE_CONFIG = jaccard.Similarity(width=5, threshold=0.8)
N_TOPICS = 8

_DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with the co-trained quality classifier. Drops null and blank texts; duplicate rows get the same result."""
    corpus = queries.read_table(spark, sf_dir, "documents")
    labels = queries.read_labels(spark, sf_dir, "quality")
    model = quality_classifier.fit_quality_model(corpus, labels, CO_TRAINING)
    return _apply_filter(
        docs,
        lambda df: quality_classifier.with_quality_scores(df, model).filter("kept"),
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. Keeps null and empty texts; duplicate rows get the same result."""
    corpus = queries.read_table(spark, sf_dir, "documents")
    labels = queries.read_labels(spark, sf_dir, "toxic")
    model = toxicity.fit_toxicity_model(corpus, labels, TOXICITY_TRAINING)
    is_non_toxic = F.col("score") < toxicity.TOXICITY_THRESHOLD
    return _apply_filter(
        docs, lambda df: toxicity.with_toxicity_score(df, model).filter(is_non_toxic)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest ID per cluster (5-word shingle Jaccard >= 0.8). Keeps all texts without words."""
    return jaccard.deduplicate_documents(docs, NEAR_DUPLICATE_CONFIG)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to the target weights. Null sources and languages keep their share; draws are deterministic per ID."""
    profiles_df = materialize_parquet(
        topics.with_profiles(docs.select(_DOCUMENT_COLUMNS)).drop("text")
    )
    model = topics.fit_topics(profiles_df, N_TOPICS)
    mixture = mixing.fit_mixture(
        topics.with_topics(profiles_df, model),
        queries.MIXTURE_MARGINS,
        queries.MIXTURE_BUDGET,
    )
    return _apply_filter(
        docs,
        lambda df: mixture.with_draws(topics.with_text_topics(df, model)).filter(
            "sampled"
        ),
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ID, language, source, token count, token ``ids`` (no tokens for null text) and decoded text."""
    tokenizer_path = queries.get_tokenizer_path(queries.TRAINING_TOKENIZER)
    encoded_df = bpe.with_round_trip(docs.select(_DOCUMENT_COLUMNS), tokenizer_path)
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        "decoded",
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes a Parquet table named after it to ``output_dir`` (by default, a new subdirectory of the
    cluster's shared directory), which the next stage reads. A restart reuses a completed stage as long as the
    input, the stage's settings and all upstream settings are unchanged.
    """
    output = Output(spark, output_dir)
    fingerprint = compute_fingerprint(spark, sf_dir, ["documents", "labels"])
    docs = queries.read_table(spark, sf_dir, "documents")
    settings = _get_stage_settings()
    for name, stage in STAGES:
        fingerprint = compute_fingerprint(
            spark, sf_dir, [], fingerprint, settings[name]
        )
        docs = output.table(name).ensure(
            fingerprint, partial(stage, spark, docs, sf_dir)
        )
    return docs


def _get_stage_settings() -> dict[str, object]:
    """Return everything that determines each stage's output, apart from its input."""
    tokenizer_path = Path(queries.get_tokenizer_path(queries.TRAINING_TOKENIZER))
    return {
        "quality_classifier": CO_TRAINING,
        "toxicity": (TOXICITY_TRAINING, toxicity.TOXICITY_THRESHOLD),
        "near_duplicates": NEAR_DUPLICATE_CONFIG,
        "source_mixing": (N_TOPICS, queries.MIXTURE_MARGINS, queries.MIXTURE_BUDGET),
        "bpe_encoding": hashlib.sha256(tokenizer_path.read_bytes()).hexdigest(),
    }


def _apply_filter(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the original rows that pass ``filter_fn``. Columns it adds cannot collide with extra input columns."""
    return filter_fn(
        docs.select(*_DOCUMENT_COLUMNS, F.struct("*").alias("original"))
    ).select("original.*")
