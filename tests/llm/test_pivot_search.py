import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tickerloom.llm.pivot_search import (
    SearchConfig,
    PivotTable,
    PivotRegions,
    compute_pivot_distances,
    find_top_matches,
)

SMALL_BLOCK_LAYOUT = SearchConfig(
    n_pivots=4, pivot_sample=20, rows_per_block=25, queries_per_block=15
)


def make_clustered_vectors(n_rows, spread):
    rng = np.random.default_rng(0)
    centroids = rng.integers(-1_000, 1_000, (12, 16))
    return centroids[np.arange(n_rows) % 12] + rng.integers(
        -spread, spread + 1, (n_rows, 16)
    )


def make_vector_df(spark, vectors):
    return spark.createDataFrame(
        list(enumerate(vectors)), "vec_id bigint, vector array<bigint>"
    )


@pytest.mark.parametrize("layout", [SearchConfig(), SMALL_BLOCK_LAYOUT])
def test_results_match_brute_force_with_ties_and_unequal_norms(spark, layout):
    vectors = make_clustered_vectors(300, 40) * np.random.default_rng(1).integers(
        0, 4, (300, 1)
    )
    vectors[::3] = vectors[1]
    df = make_vector_df(spark, vectors.tolist())
    expected = []
    for query_id in range(0, 300, 7):
        scores = vectors @ vectors[query_id]
        top_ids = sorted(
            set(range(300)) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:5]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    assert (
        sorted(
            map(
                tuple,
                find_top_matches(df.filter("vec_id % 7 = 0"), df, 5, layout).collect(),
            )
        )
        == expected
    )


def test_bounds_prune_most_clustered_candidates():
    vectors = make_clustered_vectors(3_000, 30)
    distances = compute_pivot_distances(vectors[:12], vectors)
    table = PivotTable(np.arange(3_000), vectors, distances)
    for query_id in range(20, 40):
        matches = table.search(
            query_id, vectors[query_id], distances[query_id], 10, -(2**63)
        )
        assert (
            matches[1].tolist()
            == sorted(np.delete(vectors, query_id, axis=0) @ vectors[query_id])[:-11:-1]
        )
    assert table.n_scored < 0.15 * 20 * 3_000


def test_search_prunes_most_regions_of_clustered_vectors_with_full_recall(spark):
    vectors = make_clustered_vectors(600, 30)
    distances = compute_pivot_distances(
        np.vstack([0 * vectors[0], vectors[:12]]), vectors
    )
    nearest = distances.argmin(axis=1)
    scores = vectors[:40] @ vectors.T
    pivot_df = spark.createDataFrame(
        zip(nearest.tolist(), distances.tolist()), "pivot int, distances array<double>"
    )
    min_scores = np.sort(scores)[:, -10]
    visited = PivotRegions.of(pivot_df, 13).in_reach(distances[:40], min_scores)
    assert (
        visited[:, nearest][scores >= min_scores[:, None]].all()
        and visited.mean() < 0.2
    )

    df = make_vector_df(spark, vectors.tolist())
    matches = sorted(
        find_top_matches(
            df.filter("vec_id < 40"), df, 60, SearchConfig(rows_per_block=70)
        ).collect()
    )
    expected = [
        score
        for i, query_scores in enumerate(scores)
        for score in sorted(np.delete(query_scores, i))[:-61:-1]
    ]
    assert [row.score for row in matches] == expected


@given(
    st.lists(
        st.lists(st.integers(-(2**30), 2**30), min_size=2, max_size=2),
        min_size=3,
        max_size=8,
    )
)
def test_region_is_not_pruned_when_threshold_equals_its_max_score(points):
    query, pivot, members = np.split(np.array(points), [1, 2])
    pivots = np.vstack([0 * pivot, pivot])
    distances = compute_pivot_distances(pivots, members)
    region = PivotRegions(
        np.array([len(members)]),
        distances.min(axis=0)[None],
        distances.max(axis=0)[None],
    )
    assert region.in_reach(
        compute_pivot_distances(pivots, query), (query @ members.T).max(axis=1)
    ).all()


def test_large_scores_are_exact_and_saturate_on_int64_overflow(spark):
    df = make_vector_df(
        spark, [[2**31, 1], [2**31, 1], [2**31, 2], [2**40, 0], [-(2**40), 0]]
    )
    matches = sorted(find_top_matches(df.filter("vec_id = 0"), df).collect())
    assert [(row.vec_id, row.score) for row in matches] == [
        (3, 2**63 - 1),
        (2, 2**62 + 2),
        (1, 2**62 + 1),
        (4, -(2**63)),
    ]
