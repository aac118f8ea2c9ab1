"""Tests for the classifier and rule-based quality filters. The low-quality texts are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import to_pandas, read_table
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    documents,
    generate_text,
    table,
    split_words,
)
from tickerloom.llm import queries
from tickerloom.llm.linear import fit_linear, logistic_loss, sigmoid, squared_hinge_loss
from tickerloom.llm.quality_classifier import (
    CoTrainingConfig,
    fit_quality_model,
    with_quality_scores,
)
from tickerloom.llm.quality_rules import (
    QualityThresholds,
    fit_references,
    jensen_shannon_distance,
    with_rule_verdicts,
)
from tickerloom.llm.quality_views import extract_content_features, extract_page_features

N_LABELLED = 60


@pytest.mark.parametrize("loss", [logistic_loss, squared_hinge_loss])
def test_linear_fit_converges_to_stationary_point(loss):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(300, 5))
    counts = rng.integers(0, 4, 300)
    signs = np.sign(features[:, 0] + rng.normal(size=300))
    model = fit_linear(features, signs > 0, loss, 3.0, counts)
    gradients = counts * signs * loss(signs * model.margins(features))[1]
    assert gradients @ features + 3.0 * model.weights == pytest.approx(0, abs=0.5)


def test_co_training_is_accurate_and_calibrated_on_held_out_labels(spark, larger_dir):
    df = queries.read_table(spark, larger_dir, "documents")
    labels = queries.read_labels(spark, larger_dir, "quality")
    model = fit_quality_model(
        df,
        labels.where("doc_id % 2 = 0"),
        CoTrainingConfig(max_labelled=120, labels_per_round=60),
    )
    held_out = to_pandas(
        with_quality_scores(df, model).join(labels.where("doc_id % 2 = 1"), "doc_id")
    )
    assert 60 < len(model.pseudo_labels["page"]) <= 180
    assert (
        held_out.query("label == 1")["kept"].mean() > 0.98
        and held_out.query("label == 0")["kept"].mean() < 0.15
    )
    errors = {
        name: ((held_out[name] - held_out["label"]) ** 2).mean()
        for name in ("score", "page_score")
    }
    # Metadata does not predict quality here, so a calibrated page view's Brier score should match the label variance.
    assert errors["score"] < 0.02 and errors["page_score"] == pytest.approx(
        held_out["label"].var(), rel=0.1
    )


@pytest.fixture(scope="module")
def planted(spark):
    """Build synthetic documents and labels where odd IDs are high quality.

    Each class has its own sources and dialects, but only some dialects appear in the labelled set.
    """
    rng, rows = random.Random(0), []
    for doc_id in range(1_200):
        dialect = 2 * rng.randrange(2 if doc_id < N_LABELLED else 6) + doc_id % 2
        letters = "abcdefghijklmnopqrstuvwxyz"[2 * dialect : 2 * dialect + 2]
        text = " ".join("".join(rng.choices(letters, k=3)) for _ in range(40))
        rows.append(
            (doc_id, text, "en", f"site{2 * rng.randrange(2) + doc_id % 2}", len(text))
        )
    return table(rows, DOCUMENT_SCHEMA), spark.range(N_LABELLED).selectExpr(
        "id AS doc_id", "int(id % 2) AS label"
    )


def test_co_training_transfers_metadata_signal_to_content_view(spark, planted):
    df = spark.createDataFrame(planted[0])
    accuracy = {}
    for rounds in (0, 3):
        model = fit_quality_model(
            df,
            planted[1],
            CoTrainingConfig(rounds=rounds, labels_per_round=40, confidence=0.8),
        )
        scored = to_pandas(
            with_quality_scores(df.withColumn("source", F.lit("unheard of")), model)
        )
        accuracy[rounds] = (scored["kept"] == scored["doc_id"] % 2).mean()
    assert accuracy[0] < 0.9 and accuracy[3] == 1


def test_pseudo_labels_match_reference_implementation(spark, planted):
    texts, langs, sources, sizes = (
        column.combine_chunks() for column in planted[0].columns[1:]
    )
    views = {
        "content": extract_content_features(texts),
        "page": extract_page_features(sources, langs, sizes),
    }
    packed = pa.table(
        {"id": planted[0]["doc_id"]}
        | {view: list(map(bytes, rows)) for view, rows in views.items()}
    )
    unlabelled = [
        row.id
        for row in spark.createDataFrame(packed[N_LABELLED:])
        .orderBy(F.xxhash64("id", *views))
        .collect()
    ]
    labelled = {
        view: [(doc_id, doc_id % 2) for doc_id in range(N_LABELLED)] for view in views
    }
    for _ in range(3):
        new_labels = {}
        for teacher, student, penalty in (
            ("content", "page", 0.01),
            ("page", "content", 1.0),
        ):
            ids, labels = np.array(labelled[teacher]).T
            scores = sigmoid(
                fit_linear(views[teacher][ids], labels, logistic_loss, penalty).margins(
                    views[teacher]
                )
            )
            confident = [
                [(doc, label) for doc in unlabelled if abs(scores[doc] - label) <= 0.2][
                    :20
                ]
                for label in (0, 1)
            ]
            new_labels[student] = confident[0] + confident[1]
        labelled = {view: labelled[view] + new_labels[view] for view in views}
        unlabelled = [
            doc
            for doc in unlabelled
            if not any(doc in dict(pairs) for pairs in new_labels.values())
        ]
    model = fit_quality_model(
        spark.createDataFrame(planted[0]),
        planted[1],
        CoTrainingConfig(labels_per_round=40, confidence=0.8),
    )
    for view, pseudo_labels in model.pseudo_labels.items():
        assert len(pseudo_labels) == 120 and sorted(pseudo_labels) == sorted(
            labelled[view][N_LABELLED:]
        )


def test_base_counts_match_reference_implementation(spark, odd_corpus):
    actual = {
        row.doc_id: row
        for row in queries.quality_rule_verdicts(spark, odd_corpus).collect()
    }
    for row in read_table(odd_corpus, "documents").to_pylist():
        text, words = row["text"] or "", split_words(row["text"])
        lines = [line for line in text.split("\n") if split_words(line)]
        ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        ngram_counts = Counter(ngrams)
        repeated = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
        counts = (
            len(words),
            len("".join(words)),
            sum(map(text.count, "#*$%&|<>")),
            len(lines) - len(set(lines)),
        )
        assert actual[row["doc_id"]][1:7] == (
            *counts,
            len(repeated),
            len(words) < 10 or 5 * len(repeated) > len(words),
        )


def test_keeps_all_non_blank_texts_without_usable_labels(spark):
    df = documents(spark, [None, " ", "text"])
    model = fit_quality_model(
        df, spark.createDataFrame([(2, 0), (2, 1), (77, 0)], "doc_id bigint, label int")
    )
    assert with_quality_scores(df, model).select("score", "kept").collect() == [
        (0, False),
        (0, False),
        (0.5, True),
    ]


def test_jensen_shannon_distances():
    distances = jensen_shannon_distance(
        np.array([[7, 0], [0, 3], [1, 1]]), np.array([1.0, 0])
    )
    assert distances == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


def test_fits_references_on_all_passing_texts_and_rejects_divergent_texts(spark):
    texts = [generate_text(seed, 300) for seed in range(30)]
    references = fit_references(
        documents(spark, [*texts, "spam " * 5_000]).repartition(3)
    )
    counts = Counter(word.strip(".") for text in texts for word in split_words(text))
    common = sorted(counts, key=lambda word: (-counts[word], word))[
        : QualityThresholds().n_common_words
    ]
    assert references["en"].common_words == common
    assert references["en"].word_shares[:-1] == pytest.approx(
        [counts[word] / counts.total() for word in common]
    )

    clean_text = generate_text(50, 300)
    cases = {
        (clean_text, "en"): True,
        (generate_text(51, 60), "en"): True,
        (clean_text.upper(), "en"): False,
        (clean_text.replace(" ", "### "), "en"): False,
        (clean_text.replace("a", "o").replace("e", "u"), "en"): False,
        (generate_text(52, 20).upper(), "en"): True,
        (clean_text.upper(), "unknown"): False,
        (clean_text.upper(), None): False,
        (clean_text.replace(" ", "### "), None): False,
        (clean_text, None): True,
        (
            clean_text.translate({ord("a") + n: ord("\u05d0") + n for n in range(26)}),
            "caseless",
        ): True,
        (generate_text(53, 9), "en"): False,
        (" ".join(f"w{i % 45}" for i in range(50)), None): True,
        (" ".join(f"w{i % 44}" for i in range(49)), None): False,
    }
    result = with_rule_verdicts(
        spark.createDataFrame(list(cases), "text string, lang string"), references
    )
    assert [row.kept for row in result.collect()] == list(cases.values())


def test_uses_per_language_word_references_at_high_cardinality(spark):
    clean_text = generate_text(0, 2_000)
    langs = [f"l{i:04}" for i in range(1_010)]
    corpus = spark.createDataFrame(
        [(clean_text, lang) for lang in langs], "text string, lang string"
    )
    foreign_text = generate_text(1, 300).replace("a", "o").replace("e", "u")
    df = spark.createDataFrame(
        [(clean_text, langs[-1]), *((foreign_text, lang) for lang in langs)],
        corpus.schema,
    )
    result = with_rule_verdicts(df, fit_references(corpus)).select("kept").collect()
    assert [row.kept for row in result] == [True] + [False] * len(langs)


def test_divergence_filter_agrees_with_unseen_labels(spark, larger_dir):
    result = to_pandas(queries.quality_rule_verdicts(spark, larger_dir)).merge(
        to_pandas(read_table(larger_dir, "labels"))
    )
    pass_rates = result.query("not base_failed").groupby("quality")["kept"].mean()
    assert (
        pass_rates[1] > 0.98
        and pass_rates[0] < 0.15
        and not result.query("base_failed")["kept"].any()
    )
