"""Corpus jobs. Each runs one operator with its production parameters over full tables in an input directory."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.llm import (
    bpe,
    filter_audit,
    frames,
    jaccard,
    language_model,
    minhash,
    mixing,
    pivot_search,
    quality_rules,
    topics,
    toxicity,
)
from tickerloom.llm.conversations import Repair
from tickerloom.llm.filter_audit import Filter
from tickerloom.llm.quality_classifier import fit_quality_model, with_quality_scores
from tickerloom.llm.token_counts import count_tokens
from tickerloom.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from tickerloom.runtime import materialize_parquet

TRAINING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4_096
# Sample half of all tokens, with equal source weights, fixed language weights, and rare topics slightly upweighted.
MIXTURE_BUDGET = 0.5
MIXTURE_MARGINS = (
    mixing.Margin("topic", exponent=0.9),
    mixing.Margin("lang", {"en": 0.55, "de": 0.17, "fr": 0.17, "es": 0.11}),
    mixing.Margin("source", exponent=0.0),
)
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``input_dir``."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def read_labels(spark: SparkSession, input_dir: str, label_column: str) -> DataFrame:
    """Read ``doc_id`` and ``label_column``, aliased as ``label``, from the labels table."""
    return read_table(spark, input_dir, "labels").select(
        "doc_id", F.col(label_column).cast("int").alias("label")
    )


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def jaccard_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's cluster and match count, matching at 90% Jaccard similarity of 3-word shingles."""
    documents = read_table(spark, input_dir, "documents")
    return jaccard.similarity_classes(
        documents, jaccard.Similarity(width=3, threshold=0.9)
    )


def source_mixture(
    spark: SparkSession, input_dir: str, topic_column: str | None = None
) -> DataFrame:
    """Return each document's calibrated sampling probability and whether it is sampled for the target mixture.

    Topics are learned unless ``topic_column`` is set. ``target_error`` is the largest fractional error on any target.
    """
    topic_cols = [F.col(topic_column).alias("topic")] if topic_column else []
    documents = read_table(spark, input_dir, "documents").select(
        "doc_id", "source", "lang", "text", *topic_cols
    )
    profiles = materialize_parquet(topics.with_profiles(documents).drop("text"))
    if not topic_cols:
        profiles = topics.with_topics(profiles, topics.fit_topics(profiles))
    profiles = materialize_parquet(
        profiles.select("doc_id", "source", "lang", "topic", "n_tokens")
    )
    mixture = mixing.fit_mixture(profiles, MIXTURE_MARGINS, MIXTURE_BUDGET)
    return mixture.with_draws(profiles).withColumn("target_error", F.lit(mixture.error))


def bpe_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""

    @F.arrow_udf("string")
    def sha256_of_ids(ids: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(row.values.to_numpy().astype("<u4")).hexdigest()
                for row in ids
            ]
        )

    tokenizer_path = get_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir)
    encoded = bpe.with_token_ids(
        read_table(spark, input_dir, "documents").select("doc_id", "text"),
        tokenizer_path,
    )
    return bpe.with_decoded_text(
        encoded.withColumn("ids_sha256", sha256_of_ids("ids")), tokenizer_path
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's log10 probability under a recurrent model and a word-count baseline; 10% is held out."""
    documents = read_table(spark, input_dir, "documents")
    held_out = _is_held_out(fold=0, n_folds=10)
    model = language_model.fit_language_model(documents.filter(~held_out))
    train_tokens = F.lit(model.vocabulary.n_tokens).cast("bigint").alias("train_tokens")
    scores = language_model.score_documents(documents, model)
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def nearest_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for every 100th embedding, quantized in steps of 1/1024."""
    vectors = pivot_search.quantize_embeddings(
        read_table(spark, input_dir, "embeddings"), scale=1024
    )
    return pivot_search.find_top_matches(
        vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10
    )


def token_counts(
    spark: SparkSession,
    input_dir: str,
    tokenizer_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens and flag context overflow. ``cache_dir`` caches counts across runs."""
    documents = read_table(spark, input_dir, "documents")
    counts = count_tokens(
        documents, get_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir), cache_dir
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's probability of good quality from two co-trained views, and whether it is kept."""
    documents = read_table(spark, input_dir, "documents")
    scored = with_quality_scores(
        documents,
        fit_quality_model(documents, read_labels(spark, input_dir, "quality")),
    )
    return scored.select("doc_id", "content_score", "page_score", "score", "kept")


def url_verdicts(
    spark: SparkSession, input_dir: str, seed_table: str | None = None
) -> DataFrame:
    """Classify each page's URL as allowed or blocked using the rules, falling back to the host link graph.

    ``seed_table`` names a table in ``input_dir`` with additional trusted and blocked hosts.
    """
    seeds = read_table(spark, input_dir, seed_table) if seed_table else None
    return classify_urls(read_table(spark, input_dir, "pages"), URL_RULES, seeds=seeds)


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's toxicity score (0 to 1) and predicted label; 25% of the labels are held out."""
    documents = read_table(spark, input_dir, "documents")
    held_out = _is_held_out(fold=2, n_folds=4)
    model = toxicity.fit_toxicity_model(
        documents, read_labels(spark, input_dir, "toxic").filter(~held_out)
    )
    predicted = (
        (F.col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    return toxicity.with_toxicity_score(documents, model).select(
        "doc_id", held_out, "score", predicted
    )


def quality_rule_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's word, symbol and repeat counts, language reference distances, and ``kept`` flag."""
    documents = read_table(spark, input_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    return quality_rules.with_rule_verdicts(
        documents, quality_rules.fit_references(documents)
    ).drop("text", "lang")


def minhash_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster near duplicates at 85% similarity of 3-word shingles and flag the document kept from each cluster."""
    documents = read_table(spark, input_dir, "documents")
    return minhash.find_duplicate_clusters(
        documents, minhash.MinHash(width=3, threshold=0.85)
    )


def filter_interactions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report removals per source and step for each ordering of five filters. Failing ids go to ``output_dir``."""
    text = frames.sanitized_text()
    words = F.regexp_extract_all(text, F.lit(frames.WORD_PATTERN), 0)
    filters = [
        Filter("A", F.size(words) < 200),
        Filter("B", F.size(F.array_distinct(words)) < F.size(words) / 2),
        Filter(
            "C",
            F.regexp_count(text, F.lit("[A-Z]")).cast("bigint") * 50 > F.length(text),
        ),
        Filter("D", text.rlike("[#$%&*|]")),
        filter_audit.make_duplicate_filter("E", text),
    ]
    documents = read_table(spark, input_dir, "documents")
    labels = read_table(spark, input_dir, "labels")
    failures = filter_audit.write_failures(
        documents, filters, F.col("source"), output_dir
    )
    labelled = {
        "good": labels.filter("quality = 1"),
        "toxic": labels.filter("toxic = 1"),
    }
    return filter_audit.audit_orders(failures, labelled)


def repaired_conversations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all conversation turns after the minimum-cost edits that make user and assistant roles alternate."""
    return Repair(read_table(spark, input_dir, "conversations")).turns()


def conversation_faults(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each conversation's gaps and invalid turns, with the cost, edits and digest of its repair."""
    return Repair(read_table(spark, input_dir, "conversations")).report()


JOBS = {
    job.__name__: job
    for job in (
        *(
            quality_scores,
            quality_rule_verdicts,
            toxicity_scores,
            url_verdicts,
            jaccard_classes,
        ),
        *(
            source_mixture,
            token_counts,
            bpe_round_trip,
            language_model_scores,
            nearest_embeddings,
        ),
        *(
            minhash_classes,
            filter_interactions,
            repaired_conversations,
            conversation_faults,
        ),
    )
}


def _is_held_out(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` assigns the document to ``fold``. Null ids are always held out."""
    assigned_fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    return F.coalesce(assigned_fold == fold, F.lit(True)).alias("held_out")
