"""Test topic assignment on generated texts with known topics in two synthetic languages."""

import random

import pandas as pd
import pytest

from tests.helpers import assert_rows_equal, to_pandas
from tests.llm.corpora import DOCUMENT_SCHEMA, documents, generate_text, table
from tickerloom.llm.topics import (
    fit_topics,
    with_profiles,
    with_text_topics,
    with_topics,
)
from tickerloom.runtime import materialize_parquet


@pytest.fixture(scope="module")
def planted(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(480):
        lang, n_words = "en" if doc_id % 3 else None, rng.choice([100, 300, 900])
        filler = (
            generate_text(doc_id, n_words)
            if lang
            else generate_text(doc_id, n_words).replace("a", "o").replace("e", "u")
        )
        topic_words = [
            f"topic{doc_id % 4}word{rng.randrange(15)}" for _ in range(n_words // 4)
        ]
        rows.append((doc_id, " ".join([filler, *topic_words]), lang, "web", 0))
    return materialize_parquet(
        with_profiles(spark.createDataFrame(table(rows, DOCUMENT_SCHEMA)))
    )


def test_recovers_known_topics_across_languages_regardless_of_partitioning(planted):
    result = with_topics(planted, fit_topics(planted, n_topics=4)).toArrow()
    counts = pd.crosstab(to_pandas(result)["doc_id"] % 4, to_pandas(result)["topic"])
    assert sorted(counts.idxmax(axis=1)) == [0, 1, 2, 3] and counts.max(
        axis=1
    ).sum() >= 0.98 * len(result)
    assert_rows_equal(
        with_text_topics(planted, fit_topics(planted.repartition(7), n_topics=4)),
        result,
    )


def test_profiles_use_full_text_and_edge_cases_are_assigned_a_topic(spark):
    df = with_profiles(
        documents(
            spark,
            [None, "", "Law, LAW.", "law law", "word " * 50_000 + "law " * 50_000],
        )
    )
    result = with_topics(df, fit_topics(df.limit(0))).collect()
    assert [(row.n_tokens, row.topic) for row in result] == [
        (0, 0),
        (0, 0),
        (2, 0),
        (2, 0),
        (100_000, 0),
    ]
    assert result[2].profile == result[3].profile and [
        sum(map(bool, row.profile)) for row in result
    ] == [0, 0, 1, 1, 2]
