import itertools
import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_document_table,
    documents,
    with_clashes,
    split_words,
)
from tickerloom.llm import jaccard
from tickerloom.llm.jaccard import (
    Similarity,
    similar_pairs,
    similarity_classes,
    deduplicate_documents,
)
from tickerloom.llm.shingles import (
    JaccardRule,
    SignatureBatch,
    fold_signatures,
    compute_signature,
)

SMALL_TASK_LIMITS = dict(
    sets_per_block=12,
    signature_bytes_per_block=200,
    sets_per_strip=5,
    shingles_per_strip=900,
)


def make_near_duplicate_chains():
    """Generate groups of texts by successive edits, so that similar pairs form chains that span size bands."""
    rng = random.Random(1)
    texts = list(EDGE_CASE_TEXTS)
    for size in (4, 8, 11, 12, 20, 45, 60, 60, 150, 700):
        words = [f"w{rng.randrange(5_000)}" for _ in range(size)]
        for _ in range(30 if size == 60 else 9):
            texts.append(" ".join(words))
            index = rng.choice([rng.randrange(len(words)), len(words)])
            new_words = [
                f"n{rng.random()}" for _ in range(rng.randrange(2 + size // 25))
            ]
            words[index : index + rng.randrange(2)] = new_words
    rng.shuffle(texts)
    return texts


def brute_force_similar_pairs(texts, width, threshold):
    word_lists = [split_words(text, lower=True) for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in word_lists
    ]
    pairs = (
        (a, b)
        for a, b in itertools.combinations(range(len(shingle_sets)), 2)
        if shingle_sets[a] & shingle_sets[b]
    )
    similarities = {
        (a, b): Fraction(
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in pairs
    }
    return shingle_sets, {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= Fraction(str(threshold))
    }


@pytest.mark.parametrize(
    ("width", "threshold", "tasks"),
    [(3, 0.9, SMALL_TASK_LIMITS), (5, 0.8, {}), (1, 0.5, SMALL_TASK_LIMITS)],
)
def test_classes_and_pairs_match_brute_force(spark, width, threshold, tasks):
    texts = make_near_duplicate_chains()
    config = Similarity(width, threshold, **tasks)
    shingle_sets, edges = brute_force_similar_pairs(texts, width, threshold)
    component_ids = list(range(len(texts)))
    for a, b in edges:
        low, high = sorted([component_ids[a], component_ids[b]])
        component_ids = [low if label == high else label for label in component_ids]
    expected_classes = [
        (
            doc_id,
            len(shingles),
            component_ids[doc_id],
            sum(doc_id in pair for pair in edges),
            shingle_sets.index(shingles) if shingles else doc_id,
        )
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    assert (
        sorted(
            map(tuple, similarity_classes(documents(spark, texts), config).collect())
        )
        == expected_classes
    )

    canonical_ids = {row[-1] for row in expected_classes}
    expected_pairs = [
        (*pair, float(similarity))
        for pair, similarity in edges.items()
        if canonical_ids.issuperset(pair)
    ]
    assert (
        sorted(map(tuple, similar_pairs(documents(spark, texts), config).collect()))
        == expected_pairs
        != []
    )


def test_tile_replication_scales_linearly_and_skips_unmatched_sets(spark):
    config = Similarity(3, 0.9, sets_per_block=16)
    boilerplate = "all rights are reserved by us"
    rows_per_set = []
    for n_texts in (200, 800, 3_200):
        texts = [
            " ".join([*(f"w{doc_id}.{index}" for index in range(80)), boilerplate])
            for doc_id in range(n_texts)
        ]
        near_duplicates = [f"{text} more" for text in texts[: n_texts // 4]]
        sets_df = jaccard._sketch_documents(
            documents(spark, texts + near_duplicates), config
        )[1]
        digests = jaccard._replicate_to_tiles(sets_df, config).toArrow()["digest"]
        assert len(digests.unique()) == 2 * len(near_duplicates)
        rows_per_set.append(len(digests) / len(digests.unique()))
    assert max(rows_per_set) < 1.3 * min(rows_per_set) and max(rows_per_set) < 3


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{prefix}{n}" for n in range(size))
        for prefix, size in zip("aabb", (9, 10, 89, 99))
    ]
    actual = sorted(
        similarity_classes(documents(spark, texts), Similarity(1, 0.9)).collect()
    )
    assert [row.component_id for row in actual] == [0, 0, 2, 3]


def test_deduplication_keeps_one_row_per_class_and_preserves_schema(spark):
    base_text = " ".join(f"w{i}" for i in range(60))
    rows = [
        (7, base_text),
        (3, f"{base_text} more"),
        (3, f"{base_text} more"),
        (None, base_text),
    ]
    rows += [(None, "unnamed"), (3, "other"), (8, None), (9, " ")]
    input_df = spark.createDataFrame(
        with_clashes(make_document_table(*reversed(list(zip(*rows)))))
    )
    deduplicated_df = deduplicate_documents(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert sorted(
        ((row.doc_id, row.text) for row in deduplicated_df.collect()), key=rows.index
    ) == [rows[1], *rows[4:]]


@given(
    st.sets(st.integers(0, 2**64 - 1), min_size=2, max_size=300),
    st.floats(0.05, 1),
    st.data(),
)
def test_band_and_signature_filters_have_no_false_negatives(elements, threshold, data):
    rule, elements = JaccardRule(threshold), np.array(list(elements), np.uint64)
    trim_counts = [
        data.draw(st.integers(0, (len(elements) - 1) // 2)) for _ in range(2)
    ]
    shingle_sets = (
        elements[trim_counts[0] :],
        elements[: len(elements) - trim_counts[1]],
    )
    if (len(elements) - sum(trim_counts)) * rule.union >= len(elements) * rule.shared:
        bands = [rule.band(len(shingles)) for shingles in shingle_sets]
        signatures = [
            compute_signature(shingles, rule.signature_bits(band))
            for shingles, band in zip(shingle_sets, bands)
        ]
        n_bits = rule.signature_bits(min(bands))
        batches = [
            SignatureBatch(
                np.array([len(shingles)]), fold_signatures([signature], n_bits)
            )
            for shingles, signature in zip(shingle_sets, signatures)
        ]
        assert abs(bands[0] - bands[1]) <= 1 and len(rule.candidates(*batches)[0]) == 1


@pytest.mark.parametrize("size", [12, 300, 5_000])
def test_signatures_prune_unrelated_sets(size):
    rule = JaccardRule(0.8)
    shingle_sets = np.random.default_rng(0).integers(0, 2**64, (100, size), np.uint64)
    n_bits = rule.signature_bits(rule.band(size))
    batch = SignatureBatch(
        np.full(100, size),
        fold_signatures(
            [compute_signature(shingles, n_bits) for shingles in shingle_sets], n_bits
        ),
    )
    assert np.array_equal(*rule.candidates(batch, batch))
