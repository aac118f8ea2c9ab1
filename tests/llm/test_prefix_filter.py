import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tickerloom.llm.prefix_filter import assign_families, compute_prefix
from tickerloom.llm.shingles import JaccardRule
from tickerloom.operators.arrow import create_literal_dataframe

PREFIX_SCHEMA = "set_id bigint, tokens array<bigint>, n_needed int"


def make_random_set(seed, size):
    return np.unique(np.random.default_rng(seed).integers(0, 2**64, size, np.uint64))


def passes_prefix_filter(set_a, set_b, rule):
    prefix_a = compute_prefix(np.sort(set_a), rule)
    prefix_b = compute_prefix(np.sort(set_b), rule)
    return len(np.intersect1d(prefix_a.tokens, prefix_b.tokens)) >= max(
        prefix_a.n_needed, prefix_b.n_needed
    )


@settings(max_examples=600, deadline=None)
@given(
    st.integers(1, 900),
    st.sampled_from([0.1, 0.5, 0.7, 0.8, 0.85, 0.9, 0.99]),
    st.integers(2, 10),
    st.data(),
)
def test_sets_at_threshold_pass_filter_with_differences_in_largest_buckets(
    n_shared, threshold, level, data
):
    rule = JaccardRule(threshold)
    common = make_random_set(n_shared, n_shared)
    shift = np.uint64(64 - level)
    n_different = n_shared * rule.union // rule.shared - n_shared
    largest_buckets = np.argsort(
        -np.bincount((common >> shift).astype(int), minlength=2**level), kind="stable"
    )
    extra = (
        (np.resize(largest_buckets, n_different).astype(np.uint64) << shift)
        + np.arange(n_different, dtype=np.uint64)
        + 1
    )
    split = data.draw(st.integers(0, n_different))
    assert not n_different or passes_prefix_filter(
        np.append(common, extra[:split]), np.append(common, extra[split:]), rule
    )


@pytest.mark.parametrize("threshold", [0.8, 0.9])
@pytest.mark.parametrize("size", [100, 1_000, 50_000])
def test_shared_passage_does_not_create_candidate_pairs(threshold, size):
    rule = JaccardRule(threshold)
    passage = make_random_set(0, size // 10)
    query_set, *other_sets = (
        np.append(passage, make_random_set(seed, size)) for seed in range(1, 12)
    )
    assert not any(passes_prefix_filter(query_set, other, rule) for other in other_sets)
    assert len(compute_prefix(np.sort(query_set), rule).tokens) < 3 * (
        1 - threshold
    ) * len(query_set)


@pytest.mark.parametrize(("threshold", "size"), [(0.8, 0), (0.9, 8), (1, 500)])
def test_prefix_is_empty_when_only_exact_duplicates_can_match(threshold, size):
    assert (
        compute_prefix(make_random_set(0, size), JaccardRule(threshold)).tokens.size
        == 0
    )


def test_families_group_by_rare_tokens_and_ignore_duplicates_and_common_token(spark):
    chain = {1: [10], 2: [10, 11], 3: [11]}
    pair = {4: [20], 5: [20]}
    singletons = {6: [30], 7: []}
    rows = [
        (set_id, [*tokens, 99], 2)
        for set_id, tokens in (chain | pair | singletons).items()
    ]
    families_df = assign_families(
        create_literal_dataframe(spark, rows * 3, PREFIX_SCHEMA)
    )
    assert sorted(map(tuple, families_df.collect())) == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (5, 4),
    ]


def test_empty_input_returns_no_families(spark):
    assert assign_families(create_literal_dataframe(spark, [], PREFIX_SCHEMA)).isEmpty()
