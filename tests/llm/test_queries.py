"""Tests shared by all corpus jobs: parity with reference SQL, empty tables and dirty rows."""

from collections import Counter

import pytest

from tests.helpers import assert_rows_equal, run_reference_query, read_table
from tickerloom.llm import queries
from tickerloom.llm.__main__ import main
from tickerloom.llm.token_counts import CACHE_TABLE
from tickerloom.sources.tables import Table

PER_DOCUMENT_QUERIES = [
    queries.jaccard_classes,
    queries.minhash_classes,
    queries.source_mixture,
    queries.bpe_round_trip,
    queries.language_model_scores,
    queries.token_counts,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.quality_rule_verdicts,
]
NULLABLE_COLUMNS = {
    "doc_id",
    "component_id",
    "representative_id",
    "source",
    "lang",
    "char_distance",
    "word_distance",
}


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.jaccard_classes, "jaccard_classes"),
        (queries.minhash_classes, "minhash_classes"),
        (queries.filter_interactions, "filter_interactions"),
        (queries.language_model_scores, "word_count_scores"),
        (queries.nearest_embeddings, "nearest_embeddings"),
        (queries.quality_rule_verdicts, "base_quality_counts"),
    ],
)
def test_leading_columns_match_reference_sql(spark, corpus, job, statement):
    expected = run_reference_query(corpus, statement)
    actual = job(spark, corpus).toArrow()
    assert_rows_equal(actual.select(range(expected.num_columns)), expected)


@pytest.mark.parametrize("job", queries.JOBS.values())
def test_empty_tables_return_no_rows(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("job", PER_DOCUMENT_QUERIES)
def test_returns_one_result_per_dirty_row_and_same_result_for_duplicates(
    spark, unruly_corpus, job
):
    rows = job(spark, unruly_corpus).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        read_table(unruly_corpus, "documents")["doc_id"].to_pylist()
    )
    values = [
        value
        for row in rows
        for name, value in row.asDict().items()
        if name not in NULLABLE_COLUMNS
    ]
    assert all(value is not None and value == value for value in values)
    same_id_rows = [tuple(row) for row in rows if row.doc_id == 900]
    assert any(
        left == pytest.approx(right)
        for left, right in zip(same_id_rows, [*same_id_rows[1:], same_id_rows[0]])
    )


def test_nearest_embeddings_handles_dirty_vectors(spark, unruly_corpus):
    actual = sorted(
        map(tuple, queries.nearest_embeddings(spark, unruly_corpus).collect())
    )
    assert actual == [(0, 1, 2, 3 * 2**20), (0, 2, 2, 3 * 2**20), (0, 3, 1, 0)]


def test_url_verdicts_handles_dirty_pages(spark, unruly_corpus):
    rows = queries.url_verdicts(spark, unruly_corpus).collect()
    actual = Counter((row.page_id, row.rule, row.trust > 0) for row in rows)
    assert actual == {(1, "org/", True): 2, (2, None, True): 1, (None, None, False): 1}


def test_cli_writes_result_and_reuses_cache(spark, odd_corpus, tmp_path):
    original_timezone = spark.conf.get("spark.sql.session.timeZone")
    for _ in range(2):
        main(["token_counts", "--input", odd_corpus, "--output", str(tmp_path)])
    spark.conf.set("spark.sql.session.timeZone", original_timezone)
    assert Table(spark, tmp_path, "token_counts").read().count() == len(
        read_table(odd_corpus, "documents")
    )
    assert len(Table(spark, tmp_path, CACHE_TABLE).labels()) == 1
