import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tests.helpers import read_table
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    documents,
    table,
    split_words,
    write_corpus,
)
from tickerloom.llm.filter_audit import (
    Filter,
    audit_orders,
    make_duplicate_filter,
    write_failures,
    get_passing_documents,
)
from tickerloom.llm.queries import filter_interactions
from tickerloom.operators import skew
from tickerloom.sources.tables import Table


def get_failed_filters(doc, docs):
    text = doc["text"] or ""
    words = split_words(text)
    has_id = doc["doc_id"] is not None
    earlier_docs = [
        other
        for other in docs
        if has_id and other["doc_id"] is not None and other["doc_id"] < doc["doc_id"]
    ]
    failure_flags = [
        len(words) < 200,
        100 * len(set(words)) < 50 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        bool(set(text) & set("#$%&*|")),
        any((other["text"] or "") == text for other in earlier_docs),
    ]
    return {name for name, fails in zip("ABCDE", failure_flags) if fails}


def brute_force_audit(corpus_dir):
    docs, labels = (
        read_table(corpus_dir, name).to_pylist() for name in ("documents", "labels")
    )
    high_quality_ids, toxic_ids = (
        {row["doc_id"] for row in labels if row[label_col] == 1} - {None}
        for label_col in ("quality", "toxic")
    )
    evaluated_docs = [
        (row["source"] or "", row["doc_id"], get_failed_filters(row, docs))
        for row in docs
    ]
    result = []
    for source in {row[0] for row in evaluated_docs}:
        source_docs, steps, shapley = (
            [row[1:] for row in evaluated_docs if row[0] == source],
            [],
            Counter(),
        )
        for order in permutations("ABCDE"):
            remaining = source_docs
            for step, name in enumerate(order, 1):
                removed_ids = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if name not in failed
                ]
                n_redundant = sum(name in failed for _, failed in source_docs) - len(
                    removed_ids
                )
                n_unique = sum(failed == {name} for _, failed in source_docs)
                removed_by_label = [
                    sum(doc_id in ids for doc_id in removed_ids)
                    for ids in (high_quality_ids, toxic_ids)
                ]
                steps.append(
                    (
                        name,
                        (
                            source,
                            "".join(order),
                            step,
                            len(remaining),
                            len(removed_ids),
                            n_redundant,
                            n_unique,
                            *removed_by_label,
                        ),
                    )
                )
                shapley[name] += len(removed_ids)
        result += [(*row, shapley[name]) for name, row in steps]
    return sorted(result)


@pytest.fixture(scope="module")
def borderline_corpus(tmp_path_factory):
    """Write two copies of texts on both sides of each filter's threshold, individually and in combination."""
    word_counts = [(199, 199), (200, 100), (200, 99), (9, 1)]
    texts = [
        " ".join(f"w{n % n_distinct}" for n in range(n_words))
        for n_words, n_distinct in word_counts
    ]
    texts = [
        text.ljust(2_000).replace("w", "W", n_uppercase)
        for text in texts
        for n_uppercase in (0, 40, 41)
    ]
    texts = [
        text + suffix
        for text in [*texts, "é😀" * 24 + "A"]
        for suffix in ("", " ", "|")
    ]
    rows = [
        (doc_id, text, "en", ["", None, "web"][doc_id % 7 % 3], 0)
        for doc_id, text in enumerate(2 * texts)
    ]
    labels = [(doc_id, doc_id % 2, int(doc_id % 5 == 0)) for doc_id in range(5, 200)]
    return write_corpus(
        tmp_path_factory.mktemp("borderline"),
        docs=table(rows, DOCUMENT_SCHEMA),
        labels=labels,
    )


@pytest.mark.parametrize("name", ["borderline_corpus", "unruly_corpus"])
def test_audit_matches_brute_force_for_every_filter_order(
    spark, request, monkeypatch, name
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1)
    corpus_dir = request.getfixturevalue(name)
    assert sorted(
        map(tuple, filter_interactions(spark, corpus_dir).collect())
    ) == brute_force_audit(corpus_dir)


def test_custom_filters_write_failed_ids_and_audit_avoids_id_shuffle(
    spark, tmp_path, capsys
):
    docs = documents(spark, ["a", "long", "long", None, "a"])
    filters = [
        Filter("short", F.length("text") < 2),
        make_duplicate_filter("copy", F.col("text")),
    ]
    relations = write_failures(docs, filters, F.lit("all"), tmp_path)
    dfs_by_name = {
        doc_filter.name: Table(spark, tmp_path, f"failing_{doc_filter.name}").read()
        for doc_filter in filters
    }
    dfs_by_name["neither"] = get_passing_documents(relations, ["short", "copy"])
    ids = {
        name: sorted(row.doc_id for row in df.collect())
        for name, df in dfs_by_name.items()
    }
    assert ids == {"short": [0, 4], "copy": [2, 4], "neither": [1, 3]}

    report = audit_orders(relations, {}, ">")
    assert sorted(
        map(
            tuple,
            report.filter("filter_order = 'short>copy'")
            .drop("part", "filter_order")
            .collect(),
        )
    ) == [
        (1, 3, 2, 0, 1, 3),
        (2, 2, 1, 1, 1, 3),
    ]
    report.explain()
    plan = capsys.readouterr().out
    assert "LeftAnti" in plan and "LeftSemi" in plan
    assert not re.search(r"hashpartitioning\(id#.*ENSURE_REQUIREMENTS", plan)


@pytest.mark.parametrize("names", ["", "AA", "ABCDEFGH"])
def test_rejects_invalid_filter_lists(spark, names):
    with pytest.raises(ValueError, match="different names"):
        write_failures(
            documents(spark, ["a"]),
            [Filter(name, F.lit(True)) for name in names],
            F.col("source"),
        )
