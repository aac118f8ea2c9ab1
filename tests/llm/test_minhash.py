import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    make_document_table,
    documents,
    generate_text,
    with_clashes,
)
from tests.llm.test_jaccard import brute_force_similar_pairs, make_near_duplicate_chains
from tickerloom.llm import minhash
from tickerloom.llm.bottom_k import SketchRule, count_common_in_union, count_overlaps
from tickerloom.llm.minhash import MinHash, deduplicate, find_duplicate_clusters

SETS_STRATEGY = st.lists(
    st.sets(st.integers(-40, 40), min_size=1), min_size=2, max_size=6
)


def brute_force_classes(texts, width, threshold):
    shingle_sets, edges = brute_force_similar_pairs(texts, width, threshold)
    component = list(range(len(texts)))
    for a, b in edges:
        low, high = sorted([component[a], component[b]])
        component = (
            component
            if low == high
            else [low if label == high else label for label in component]
        )
    return [
        (doc, len(shingles), component[doc], component[doc] == doc)
        for doc, shingles in enumerate(shingle_sets)
    ]


def classes(spark, texts, settings):
    return sorted(
        map(tuple, find_duplicate_clusters(documents(spark, texts), settings).collect())
    )


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the number of tile rows in each verification round."""
    counts = []
    original_verify = minhash._verified_edges

    def verify_spy(rows, sets, tiles, settings):
        counts.append(tiles.count())
        return original_verify(rows, sets, tiles, settings)

    monkeypatch.setattr(minhash, "_verified_edges", verify_spy)
    return counts


@pytest.mark.parametrize(
    "settings",
    [
        MinHash(),
        MinHash(3, 0.85, sets_per_block=2, shingles_per_block=300),
        MinHash(1, 0.6, 32, sets_per_block=4),
    ],
)
def test_clusters_match_brute_force(spark, settings):
    texts = make_near_duplicate_chains()
    assert classes(spark, texts, settings) == brute_force_classes(
        texts, settings.width, settings.threshold
    )


def test_similarity_threshold_is_inclusive(spark):
    sizes = (17, 20, 84, 99, 1_700, 2_000, 1_699, 2_000)
    texts = [
        " ".join(f"{prefix}{n}" for n in range(size))
        for prefix, size in zip("aabbccdd", sizes)
    ]
    assert [row[2] for row in classes(spark, texts, MinHash(1, 0.85))] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
    ]


def test_large_cluster_takes_linear_work_without_missing_outlier_pairs(
    spark, tile_rows
):
    base = [f"w{i}" for i in range(100)]
    near_duplicates = [" ".join([*base, f"own{i}"]) for i in range(400)]
    outliers = [
        " ".join([*base[:85], *(f"x{pair}_{n}" for n in range(15))])
        for pair in range(3)
    ]
    texts = [*near_duplicates, *outliers, *(f"{text} more" for text in outliers)]
    assert classes(
        spark, texts, MinHash(3, 0.85, sets_per_block=8)
    ) == brute_force_classes(texts, 3, 0.85)
    assert len(tile_rows) == 2 and sum(tile_rows) < 10 * len(texts)


def test_shared_passage_does_not_create_candidate_pairs(spark, tile_rows):
    rng = random.Random(0)
    passage = generate_text(0, 60)
    texts = [
        " ".join([passage, *(f"w{rng.random()}" for _ in range(200))])
        for _ in range(200)
    ]
    assert all(
        row[-1] for row in classes(spark, texts, MinHash(3, 0.85))
    ) and tile_rows == [0]


def test_deduplicate_keeps_one_row_per_cluster_and_preserves_schema(spark):
    base = " ".join(f"w{i}" for i in range(60))
    rows = [(7, base), (3, f"{base} more"), (3, f"{base} more"), (None, base)]
    rows += [(None, "unnamed"), (3, "other"), (8, None), (9, " ")]
    input_df = spark.createDataFrame(
        with_clashes(make_document_table(*reversed(list(zip(*rows)))))
    )
    deduped_df = deduplicate(input_df)
    assert deduped_df.dtypes == input_df.dtypes
    assert sorted(
        ((row.doc_id, row.text) for row in deduped_df.collect()), key=rows.index
    ) == [rows[1], *rows[4:]]
    null_id_df = find_duplicate_clusters(input_df).filter("doc_id IS NULL")
    assert sorted(map(tuple, null_id_df.collect()), key=str) == [
        (None, 1, None, True),
        (None, 56, 3, False),
    ]


@given(SETS_STRATEGY, st.integers(1, 20))
def test_overlaps_and_union_sketches_match_set_operations(sets, sketch_size):
    arrays = [np.array(sorted(values)) for values in sets]
    pairs = np.array(np.triu_indices(len(sets), 1))
    assert count_overlaps(arrays)[*pairs].tolist() == [
        len(sets[a] & sets[b]) for a, b in pairs.T
    ]
    expected = [
        len(set(sorted(sets[a] | sets[b])[:sketch_size]) & sets[a] & sets[b])
        for a, b in pairs.T
    ]
    assert (
        count_common_in_union(
            [array[:sketch_size] for array in arrays], pairs, sketch_size
        ).tolist()
        == expected
    )


@pytest.mark.parametrize(
    ("n_shared", "miss_rate", "passing"),
    [(850, 1e-9, (1, 1)), (850, 0.1, (0.9, 0.99)), (250, 1e-9, (0, 0))],
)
def test_sketch_filter_respects_miss_rate_and_prunes_dissimilar_pairs(
    n_shared, miss_rate, passing
):
    rule = SketchRule(0.85, 64, miss_rate)
    size = (1_000 + n_shared) // 2
    pair = np.array([[0], [1]])
    unions = np.random.default_rng(0).integers(-(2**63), 2**63, (500, 1_000))
    candidates = [
        rule.candidates(
            [np.sort(union[:size]), np.sort(union[-size:])], np.full(2, size), pair
        )
        for union in unions
    ]
    assert passing[0] <= np.mean([pairs.shape[1] for pairs in candidates]) <= passing[1]


@pytest.mark.parametrize("settings", [(0, 64, 1e-9), (0.3, 8, 1e-9)])
def test_rejects_invalid_sketch_settings(settings):
    with pytest.raises(ValueError, match="threshold"):
        SketchRule(*settings)
