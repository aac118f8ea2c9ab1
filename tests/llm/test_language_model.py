import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.helpers import assert_rows_equal, to_pandas, read_table
from tests.llm.corpora import documents, generate_text, split_words
from tickerloom.llm import queries
from tickerloom.llm.gru import END_SYMBOL, Network
from tickerloom.llm.language_model import (
    Settings,
    fit_language_model,
    get_round_starts,
    score_documents,
)
from tickerloom.llm.words import lengths_to_offsets


@pytest.fixture
def network():
    priors = 1 / np.arange(1, 13) ** 2
    return Network(priors / priors.sum(), units=3, n_classes=4)


def reference_log_likelihood(network, params, sequence):
    """Compute the log-likelihood one symbol at a time, using the full distribution over the vocabulary."""
    weights, state, total = network.parts(params), np.zeros(network.units), 0.0
    for previous, symbol in zip([END_SYMBOL, *sequence], sequence):
        input_proj = np.split(
            weights.from_input @ weights.embedding[previous] + weights.gate_bias[:, 0],
            3,
        )
        hidden_proj = np.split(weights.from_state @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-2 * (input_proj[gate] + hidden_proj[gate])))
            for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_scores, member_scores = (
            np.exp(matrix @ np.append(state, 1))
            for matrix in (weights.classes, weights.members)
        )
        probs = (
            member_scores
            * (
                class_scores
                / class_scores.sum()
                / np.bincount(network.class_of, member_scores)
            )[network.class_of]
        )
        assert probs.sum() == pytest.approx(1)
        total += np.log(probs[symbol])
    return total


def test_packed_scores_match_reference_across_windows(network):
    rng = np.random.default_rng(0)
    params = rng.normal(size=network.size)
    sequences = [
        [*rng.integers(1, 12, length), END_SYMBOL]
        for length in (0, 9_000, 1, 30, 0, 700, 5)
    ]
    actual = network.log_likelihoods(
        params, np.concatenate(sequences), lengths_to_offsets(list(map(len, sequences)))
    )
    assert actual == pytest.approx(
        [reference_log_likelihood(network, params, sequence) for sequence in sequences],
        rel=1e-10,
    )


@pytest.mark.parametrize("offset", [-300, -55, 55, 300])
def test_loss_and_gradient_are_invariant_to_logit_offset_in_float32(network, offset):
    window = np.random.default_rng(2).integers(0, 12, (9, 4_000))
    state = np.zeros((3, 4_000), np.float32)
    params = np.random.default_rng(3).normal(0, 0.7, network.size)
    expected_loss, expected_gradient, _ = network.gradient(
        params, window, state.astype(float)
    )
    for matrix in network.parts(params)[-2:]:
        matrix[:, -1] += offset
    loss, gradient, _ = network.gradient(params.astype(np.float32), window, state)
    assert loss == pytest.approx(expected_loss, rel=1e-4)
    assert gradient == pytest.approx(
        expected_gradient, abs=1e-4 * np.abs(expected_gradient).max()
    )


def test_batch_gradient_equals_sum_of_sub_batch_gradients(network):
    rng = np.random.default_rng(4)
    params = rng.normal(size=network.size)
    window = rng.integers(0, 12, (9, 8_000))
    state = np.zeros((3, 8_000))
    gradients = [
        network.gradient(params, sub_batch, state[:, :100])[1]
        for sub_batch in np.hsplit(window, 80)
    ]
    assert network.gradient(params, window, state)[1] == pytest.approx(sum(gradients))


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    params = rng.normal(0, 0.7, network.size)
    window = rng.integers(0, 12, (9, 4))
    state = rng.normal(size=(3, 4))
    steps = 1e-6 * np.eye(network.size)
    loss_plus, loss_minus = (
        [network.gradient(params + sign * step, window, state)[0] for step in steps]
        for sign in (1, -1)
    )
    assert network.gradient(params, window, state)[1] == pytest.approx(
        np.subtract(loss_plus, loss_minus) / 2e-6, abs=1e-6
    )


def test_untrained_network_matches_unigram_baseline_for_any_lookup_size(spark):
    train_df, test_df = (
        documents(spark, [generate_text(seed, 200) for seed in seeds])
        for seeds in (range(20), range(15, 30))
    )
    configs = [
        Settings(learning_rate=0, shipped_words=max_words)
        for max_words in (0, 30, 10_000)
    ]
    results = [
        score_documents(test_df, fit_language_model(train_df, config)).toArrow()
        for config in configs
    ]
    for result in results:
        assert_rows_equal(result, results[0], tolerance=1e-6)
        assert result["score"].to_numpy() == pytest.approx(
            result["base_score"].to_numpy()
        )


def test_hidden_state_captures_long_range_dependency(spark):
    rng = random.Random(0)
    texts = [
        " ".join(f"open{k} so and so close{k}" for k in rng.choices("ab", k=100))
        for _ in range(800)
    ]
    model = fit_language_model(documents(spark, texts).coalesce(1), Settings())
    test_df = documents(
        spark,
        [f"opena so and so close{a} openb so and so close{b}" for a, b in ("ab", "ba")],
    )
    matched, mismatched = sorted(score_documents(test_df, model).collect())
    assert (
        matched.base_score == pytest.approx(mismatched.base_score)
        and matched.score > mismatched.score + 2
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, larger_dir):
    held_out = to_pandas(queries.language_model_scores(spark, larger_dir)).query(
        "held_out"
    )
    assert (held_out["score"] - held_out["base_score"]).sum() / held_out[
        "n_tokens"
    ].sum() > 0.1
    assert (held_out["score"] > held_out["base_score"]).mean() > 0.85 and (
        held_out["score"] < 0
    ).all()


def test_scores_are_independent_of_partitioning_and_row_order(spark):
    docs = documents(spark, [generate_text(seed, 300) for seed in range(100)])
    config = Settings(lanes=32, steps_per_round=6)
    results = [
        score_documents(docs, fit_language_model(docs.repartition(n), config)).toArrow()
        for n in (1, 4, 32)
    ]
    assert_rows_equal(results[0], results[1], tolerance=1e-6)
    assert_rows_equal(results[0], results[2], tolerance=1e-6)


def test_round_count_grows_with_shard_count():
    assert [len(get_round_starts(n_shards)) for n_shards in (0, 1, 2, 60, 10**7)] == [
        0,
        1,
        2,
        6,
        311,
    ]
    assert get_round_starts(60) == [0, 1, 3, 8, 18, 35]


def test_learns_rare_word_order_with_shared_distribution(spark):
    rare_words = "a bé one two three four five six seven eight nine ten".split()
    model = fit_language_model(
        documents(spark, [" ".join(["so", "so", *rare_words])] * 3_000),
        Settings(shortlist=1),
    )
    test_df = documents(
        spark,
        [" ".join(["so", "so", *words]) for words in (rare_words, rare_words[::-1])],
    )
    forwards, backwards = sorted(score_documents(test_df, model).collect())
    assert (
        forwards.base_score == pytest.approx(backwards.base_score)
        and forwards.score > backwards.score + 10
    )
    assert -1 < forwards.score <= 0


def test_counts_and_base_scores_match_unigram_reference(spark, odd_corpus):
    rows = read_table(odd_corpus, "documents").to_pylist()
    tokens_by_doc = {
        row["doc_id"]: [*split_words(row["text"], lower=True), None] for row in rows
    }
    is_held_out = {
        doc_id: zlib.crc32(b"%d" % doc_id) % 10 == 0 for doc_id in tokens_by_doc
    }
    train_counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if not is_held_out[doc_id]
        for token in tokens
    )
    n_train_tokens = train_counts.total()
    actual = queries.language_model_scores(spark, odd_corpus).collect()
    assert len(actual) == len(rows)
    for row in actual:
        token_counts = [train_counts[token] for token in tokens_by_doc[row.doc_id]]
        base_score = sum(
            math.log10((count + 0.1) / (n_train_tokens + 0.1 * (len(train_counts) + 1)))
            for count in token_counts
        )
        assert row[1:6] == (
            is_held_out[row.doc_id],
            len(token_counts),
            sum(map(bool, token_counts)),
            n_train_tokens,
            pytest.approx(base_score),
        )
