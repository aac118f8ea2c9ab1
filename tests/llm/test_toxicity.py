"""Tests for the toxicity classifier. The insults and their obfuscated spellings are synthetic."""

import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_rows_equal, to_pandas, read_table
from tests.llm.corpora import documents, generate_text, write_corpus
from tickerloom.llm import queries
from tickerloom.llm.sentences import split_sentences
from tickerloom.llm.string_kernel import LandmarkIndex, SubsequenceKernel
from tickerloom.llm.toxicity import (
    TOXICITY_THRESHOLD,
    fit_toxicity_model,
    with_toxicity_score,
)

INSULTS = ["idiot", "moron", "stupid", "pathetic", "worthless"]


def make_label_df(spark, labels):
    return spark.createDataFrame(list(enumerate(labels)), "doc_id bigint, label int")


def predict_toxic_flags(spark, model, texts):
    return [
        row.score >= TOXICITY_THRESHOLD
        for row in with_toxicity_score(documents(spark, texts), model).collect()
    ]


@pytest.fixture(scope="module")
def sentence_model(spark):
    rng = random.Random(0)
    sentences = [
        generate_text(seed, 8).replace(".", "").replace("\n", " ")
        for seed in range(2_000)
    ]
    sentences[:600] = [
        f"{sentence} {rng.choice(INSULTS)}" for sentence in sentences[:600]
    ]
    sentences[600:700] = [
        f"{prefix} {rng.choice(['idiom', 'morning', 'worthy'])}"
        for prefix in sentences[600:700]
    ]
    return fit_toxicity_model(
        documents(spark, sentences), make_label_df(spark, [1] * 600 + [0] * 1_400)
    )


@settings(deadline=None)
@given(
    st.lists(st.text("abé", max_size=9), min_size=1, max_size=4),
    st.integers(2, 4),
    st.integers(0, 3),
)
def test_kernel_matches_brute_force_subsequence_enumeration(words, length, max_gaps):
    def to_unit_vector(word):
        weights = Counter()
        for positions in itertools.combinations(range(len(word) + 2), length):
            if (gaps := positions[-1] - positions[0] + 1 - length) <= max_gaps:
                weights["".join(f" {word} "[pos] for pos in positions)] += 0.6**gaps
        return Counter(
            {
                subseq: weight / math.hypot(*weights.values())
                for subseq, weight in weights.items()
            }
        )

    vectors = [to_unit_vector(word) for word in words]
    expected = np.array(
        [
            [sum(a[subseq] * b[subseq] for subseq in a) ** 2 for a in vectors]
            for b in vectors
        ]
    )
    landmarks = LandmarkIndex(
        words, SubsequenceKernel(length, max_gaps, decay=0.6, degree=2)
    )
    assert landmarks.similarities(words) == pytest.approx(expected, abs=1e-6)
    features = landmarks.similarities(words) @ landmarks.whitening()
    assert features @ features.T == pytest.approx(expected, abs=1e-3)


def test_splits_sentences_at_punctuation_newlines_and_document_boundaries():
    words, offsets = split_sentences(pa.array(["Go, GOOO on! N-o\nw8ay a b", "c", ""]))
    actual = [
        set(words.distinct.take(codes).to_pylist()) - {""}
        for codes in np.split(words.codes, words.bounds[1:-1])
    ]
    assert actual == [
        {"go", "on"},
        {"no"},
        {"way", "a", "b"},
        {"c"},
        set(),
    ] and offsets.tolist() == [0, 3, 4, 5]


def test_detects_obfuscated_insults(spark, sentence_model):
    obfuscated = ["IDIOT!!", "i.d.i.o.t", "m o r o n", "stu_p1id"]
    obfuscated += ["idiiot", "idixot", "stuuupid", "patxhetic", "wortth-less"]
    assert predict_toxic_flags(
        spark, sentence_model, [f"bade {word} fa" for word in obfuscated]
    ) == [True] * len(obfuscated)
    benign_texts = [
        None,
        "",
        "ba idiom",
        "good morning",
        "worthy",
        generate_text(-1, 3_000),
    ]
    assert predict_toxic_flags(spark, sentence_model, benign_texts) == [False] * len(
        benign_texts
    )


def test_detects_insults_across_and_within_words(spark, sentence_model):
    templates = [
        "Listen here,{},nobody cares.",
        "You-are-such-a-{}-go-away.",
        "bade/fa_{}(ka)",
    ]
    texts = [template.format(word) for template in templates for word in INSULTS]
    for word, separator in [
        *itertools.product(INSULTS, [" ", " - "]),
        *itertools.product(INSULTS[2:], ["x "]),
    ]:
        texts += [
            f"You are a {word[:split]}{separator}{word[split:]}."
            for split in range(1, len(word))
        ]
    texts += [
        "mo ro n",
        "pa th et ic",
        *("ba " * n_before + "id iot" for n_before in range(28, 36)),
    ]
    assert [
        text
        for text, is_toxic in zip(
            texts, predict_toxic_flags(spark, sentence_model, texts)
        )
        if not is_toxic
    ] == []
    benign_texts = [
        "Mo. Ro. N.",
        "mo",
        "ro n",
        "more on that",
        "good,morning,all",
        "id iom",
    ]
    assert not any(predict_toxic_flags(spark, sentence_model, benign_texts))


@pytest.mark.parametrize("padding", ["-", "1", "ka"])
def test_detects_insults_at_every_offset_of_long_token(spark, sentence_model, padding):
    token = (300 * padding)[:300]
    texts = [
        token[:offset] + word + token[offset:]
        for word in INSULTS
        for offset in range(300)
    ]
    assert all(predict_toxic_flags(spark, sentence_model, texts))


def test_score_matches_per_sentence_reference_implementation(spark, sentence_model):
    texts = [
        generate_text(1, 200),
        f"{generate_text(2, 60)} moron. stupid idiom",
        "worthy idiot idiot",
    ]
    landmarks, _, classifier, length_penalty = sentence_model
    for row in with_toxicity_score(documents(spark, texts), sentence_model).collect():
        sentences = [
            list(set(sentence.split()))
            for sentence in row.text.split(".")
            if sentence.strip()
        ]
        margins = sorted(
            max(classifier.margins(landmarks.similarities(words).sum(axis=0)), -1)
            for words in sentences
        )
        adjusted_margin = np.mean(margins[-2:]) - length_penalty * math.log2(
            1 + len(sentences)
        )
        assert row.score == pytest.approx(
            1 / (1 + (1 / TOXICITY_THRESHOLD - 1) * math.exp(-3 * adjusted_margin)),
            abs=1e-5,
        )


def test_detects_single_insult_at_end_of_long_text(spark, sentence_model):
    text = generate_text(-2, 100_000)
    texts = [
        text,
        f"{text} moron",
        text.replace(".", "").replace("\n", " ") + " moron",
        "ba" * 2**20 + "moron",
    ]
    assert predict_toxic_flags(spark, sentence_model, texts) == [
        False,
        True,
        True,
        True,
    ]


def test_predicts_non_toxic_without_positive_labels(spark):
    model = fit_toxicity_model(
        documents(spark, ["idiot", "fine"]), make_label_df(spark, [None, 0])
    )
    assert predict_toxic_flags(spark, model, ["idiot", None]) == [False, False]


def test_held_out_accuracy_and_no_label_leakage(spark, larger_dir, tmp_path):
    labels = to_pandas(read_table(larger_dir, "labels"))
    scores = queries.toxicity_scores(spark, larger_dir).toArrow()
    held_out = to_pandas(scores).merge(labels).query("held_out")
    toxic, clean = (
        held_out.query(f"toxic == {label}")["score"].to_numpy() for label in (1, 0)
    )
    assert (toxic[:, None] > clean).mean() > 0.9 and (
        held_out["predicted"] == held_out["toxic"]
    ).mean() > 0.93

    labels["toxic"] ^= np.array(
        [zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels["doc_id"]]
    )
    flipped_corpus = write_corpus(
        tmp_path, read_table(larger_dir, "documents"), pa.Table.from_pandas(labels)
    )
    assert_rows_equal(
        queries.toxicity_scores(spark, flipped_corpus), scores, tolerance=1e-6
    )
