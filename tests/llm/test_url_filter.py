"""URL filter tests. All hosts and pages are synthetic."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_rows_equal,
    run_reference_query,
    read_table,
    write_tables,
)
from tickerloom.llm import queries, url_filter
from tickerloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    PropagationConfig,
    Rule,
    compute_host_scores,
    classify_urls,
)


def make_pages_df(spark, links):
    rows = [
        (page_id, url, "".join(f'<a rel="x" href="{href}">' for href in outlinks))
        for page_id, (url, outlinks) in enumerate(links)
    ]
    return spark.createDataFrame(rows, "page_id bigint, url string, html string")


def test_hosts_paths_and_rules_match_reference_sql(spark, corpus):
    actual_df = queries.url_verdicts(spark, corpus)
    rule_verdict = F.when(F.col("rule").isNotNull(), F.col("verdict")).alias("verdict")
    assert_rows_equal(
        actual_df.select("page_id", "host", "path", "rule", rule_verdict),
        run_reference_query(corpus, "url_rule_verdicts"),
    )
    assert {row.verdict for row in actual_df.collect()} == {ALLOW, BLOCK}


def test_host_scores_match_forward_and_reverse_pagerank(spark):
    hosts = [
        "a.org",
        "b.org",
        "casino.net",
        "banned.com",
        *(f"h{i}.net" for i in range(16)),
    ]
    adjacency = (np.random.default_rng(3).random((20, 20)) < 0.2) & ~np.eye(
        20, dtype=bool
    )
    urls = np.array([f"http://{host}/x" for host in hosts], object)
    links = [(url, 2 * urls[row].tolist()) for url, row in zip(urls, adjacency)]
    rules = [Rule(ALLOW, "org"), Rule(BLOCK, "banned.com")]
    config = PropagationConfig(damping=0.4, tolerance=1e-4)
    scores = {
        row.site: row
        for row in compute_host_scores(
            make_pages_df(spark, links), rules, config
        ).collect()
    }
    transitions = adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
    for score_col, propagation_matrix, seeds in (
        ("trust", transitions.T, [0, 1]),
        ("distrust", transitions, [2, 3]),
    ):
        expected = np.linalg.solve(
            np.eye(20) - 0.4 * propagation_matrix, 0.6 * np.isin(range(20), seeds)
        )
        assert (expected > 1e-3).sum() > 5
        assert [
            scores[host][score_col] if host in scores else 0 for host in hosts
        ] == pytest.approx(expected, abs=2e-4)


def test_blocks_hosts_for_outbound_but_not_inbound_spam_links(spark):
    expected_verdicts = {
        ("http://guest@Casino-Win.net:8080/", ("http://victim.net/",)): BLOCK,
        ("http://farm.net/", ("HTTPS://CASINO-WIN.NET./play", "/relative")): BLOCK,
        ("http://feeder.net/", ("//farm.net",)): BLOCK,
        ("http://feeder.net/pardoned/", ()): ALLOW,
        ("http://victim.net/", ()): ALLOW,
        ("http://uni.org/", ("http://news.net/",)): ALLOW,
        ("http://news.net/", ("http://casino-win.net/",)): ALLOW,
        ("http://roads.net/", ()): ALLOW,
    }
    rules = [
        Rule(ALLOW, "org"),
        Rule(ALLOW, "feeder.net", "/pardoned/"),
        Rule(BLOCK, "feeder.net", "/pardoned/"),
    ]
    classified = sorted(
        classify_urls(make_pages_df(spark, expected_verdicts), rules).collect()
    )
    assert [row.verdict for row in classified] == list(expected_verdicts.values())


def test_unrelated_seeds_do_not_affect_scores_or_verdicts(spark):
    chain = ["http://casino.net/", *(f"http://hop{i}.net/" for i in range(1, 19))]
    links = [(url, chain[:i][-1:]) for i, url in enumerate(chain)]
    unrelated = [
        (f"http://h{i}.{domain}/", ())
        for i in range(2_000)
        for domain in ("org", "ads.net")
    ]
    classified = sorted(
        classify_urls(
            make_pages_df(spark, links + unrelated), queries.URL_RULES
        ).collect()
    )[: len(chain)]
    assert [row.distrust for row in classified] == pytest.approx(
        [0.15 * 0.85**hops for hops in range(len(chain))]
    )
    assert [row.verdict for row in classified] == [BLOCK] * 17 + [ALLOW] * 2


def test_hosts_paths_and_rules_match_python_reference(spark, odd_corpus):
    actual = {
        row.page_id: row for row in queries.url_verdicts(spark, odd_corpus).collect()
    }
    for page in read_table(odd_corpus, "pages").to_pylist():
        host, slash, path = re.split("[?#]", (page["url"] or "").partition("://")[2])[
            0
        ].partition("/")
        host, path = host.encode().lower().decode(), slash + path
        matching_rules = [
            rule
            for rule in queries.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        best_rule = max(
            matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
        )
        expected = (
            (best_rule.host + best_rule.path, best_rule.verdict)
            if best_rule
            else (None, ALLOW)
        )
        assert actual[page["page_id"]][1:5] == (host, path, *expected)


def test_blocks_link_farms_around_listed_seeds_regardless_of_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(url_filter, "ROWS_PER_TASK", 700)
    link_farms = [
        (f"http://f{n}.of{size}.net/", [f"//bad{size}.net"])
        for size in (13, 10_000)
        for n in range(size)
    ]
    seeds = {"host": ["BAD13.net", "bad10000.net", "bad10000.net", "poker.net", None]}
    seeds["verdict"] = [BLOCK, BLOCK, ALLOW, ALLOW, BLOCK]
    pages = make_pages_df(
        spark, [*link_farms, ("http://poker.net/", ["//bad13.net"])]
    ).toArrow()
    verdicts_df = queries.url_verdicts(
        spark, write_tables(tmp_path, pages=pages, seeds=pa.table(seeds)), "seeds"
    )
    assert [
        row.host for row in verdicts_df.filter(F.col("verdict") == ALLOW).collect()
    ] == ["poker.net"]


def test_trust_overrides_blocked_keyword_in_hostname(spark):
    keyword_pages = [
        (f"http://{host}/", [])
        for host in ("ads.college.edu", "ads.nobody.net", "onlinecasino.net")
    ]
    trusted_pages = [(f"http://site{i}.org/", ["//ads.college.edu"]) for i in range(3)]
    classified = sorted(
        classify_urls(
            make_pages_df(spark, keyword_pages + trusted_pages), queries.URL_RULES
        ).collect()
    )
    assert [row.verdict for row in classified[:3]] == [ALLOW, BLOCK, BLOCK]


def test_link_cycle_converges_in_bounded_number_of_jobs(spark):
    cycle_df = make_pages_df(
        spark, [("http://a.org/", ["//b.net"]), ("http://b.net/", ["//a.org"])]
    )
    sc = spark.sparkContext
    sc.setJobGroup("cycle", "two pages that link to each other")
    trust = [
        row.trust
        for row in sorted(classify_urls(cycle_df, queries.URL_RULES).collect())
    ]
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert trust == pytest.approx(
        [1 / 1.85, 0.85 / 1.85], abs=PropagationConfig().tolerance
    )
    assert len(sc.statusTracker().getJobIdsForGroup("cycle")) < 200
