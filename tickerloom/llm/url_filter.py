"""Allowing or blocking URLs: by explicit rules first, and otherwise by trust that spreads over links between hosts.

Trust is a personalised PageRank from trusted hosts along their links (Gyongyi et al., "Combating Web Spam
with TrustRank", 2004). Distrust spreads from blocked hosts against the links. A host's distrust is the share of its own
personalised PageRank that ends at them (Andersen et al., "Local Computation of PageRank Contributions", 2007), so
it depends on where that host's links lead, and not on how many others link to the same place.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.arrow import repartition_by_keys
from tickerloom.operators.skew import (
    ROWS_PER_TASK,
    broadcast_or_skew_join,
    skew_join_with_counts,
)
from tickerloom.runtime import materialize, materialize_parquet

ALLOW, BLOCK = "allow", "block"
# Words that hint at a host name as one of gambling, pornography, drug or link spam, or tracking.
BLOCKED_WORDS = (
    *("ads", "adserver", "adult", "bets", "betting", "casino", "escort"),
    *("malware", "phishing", "pills", "poker", "porn", "spam", "viagra", "xxx"),
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)
_MAX_BROADCAST_HOSTS = 200_000
_MAX_HOSTNAME_LENGTH = 253
# A shorter word must stand alone in a name, or "roads" would be suspected of "ads".
_MIN_SUBSTRING_MATCH_LENGTH = 6
# Looking for senders takes a job of its own, and a round without any changes nothing.
_ROUNDS_PER_CHECK = 4
_NODE_KEYS = ["signal", "site"]


class Rule(NamedTuple):
    """The ``verdict`` for a host and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class PropagationConfig:
    """How seeds are chosen, how far their scores spread, and when a host is blocked.

    Each seed starts with a score of 1, and a host with one of ``blocked_words`` in its name with ``name_prior`` of
    distrust. A host passes on ``damping`` of what it receives, as soon as more than ``tolerance`` has gathered. So no
    distrust falls short by more than that, and unrelated hosts change no score. A host that is no seed is blocked if
    its distrust reaches ``min_distrust`` and exceeds its trust.
    """

    blocked_words: Sequence[str] = BLOCKED_WORDS
    name_prior: float = 1.0
    damping: float = 0.85
    tolerance: float = 5e-4
    min_distrust: float = 0.01


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    propagation: PropagationConfig = PropagationConfig(),
    seeds: DataFrame | None = None,
) -> DataFrame:
    """For each page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, and its host's ``trust`` and ``distrust``.

    The longest rule that fits decides, and of equal rules the first. Without one, ``rule`` is null and
    ``host_scores`` decides. A null ``url`` or one without ``://`` has an empty host and path and is allowed.
    Null ``html`` has no links, and long pages are searched whole. Null ids and repeated rows each give a
    row, a link between two hosts counts once, other columns are ignored, and no pages give no rows.
    """
    host = _extract_host()
    path = F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PATTERN, 2)
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "site", _normalize_host(F.col("host"))
    )
    scored = broadcast_or_skew_join(
        urls,
        compute_host_scores(pages, rules, propagation, seeds),
        ["site"],
        "left",
        _MAX_BROADCAST_HOSTS,
    )
    ruled = scored.withColumn(
        "fit", _match_longest_rule(rules, F.col("host"), F.col("path"))
    )
    verdict = F.coalesce("fit.verdict", F.when(F.col("blocked"), BLOCK), F.lit(ALLOW))
    judged = ruled.select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        verdict.alias("verdict"),
        "trust",
        "distrust",
    )
    return judged.fillna(0.0, ["trust", "distrust"])


def compute_host_scores(
    pages: DataFrame,
    rules: Sequence[Rule],
    propagation: PropagationConfig = PropagationConfig(),
    seeds: DataFrame | None = None,
) -> DataFrame:
    """``site``, ``trust``, ``distrust`` and ``blocked`` for every host that a seed or a suspect name reaches.

    A site is a host without user, port and final dot. Seeds keep their verdict. They are the sites in the table
    ``seeds`` (``host``, ``verdict``), where a block beats an allow, and others with a rule for the whole host.
    """
    linked = F.regexp_extract_all(
        F.coalesce("html", F.lit("")), F.lit(_LINKED_HOST_PATTERN)
    )
    # Every page also names its own host, so that hosts without links are part of the graph.
    named = pages.select(
        _extract_host().alias("source"),
        F.explode(F.array_union(linked, F.array(_extract_host()))).alias("target"),
    )
    pairs = named.select(
        _normalize_host(F.col("source")).alias("source"),
        _normalize_host(_ascii_lower(F.col("target"))).alias("target"),
    )
    mentions = materialize(pairs.dropna().distinct())

    site = F.col("site")
    sites = mentions.select(F.col("target").alias("site")).distinct()
    seed = _match_longest_rule(rules, site, F.lit("/"))["verdict"]
    if seeds is not None:
        listed = seeds.filter(F.col("verdict").isin(ALLOW, BLOCK)).groupBy(
            _normalize_host(_ascii_lower(F.col("host"))).alias("site")
        )
        sites = sites.join(listed.agg(F.max("verdict").alias("listed")), "site", "left")
        seed = F.coalesce("listed", seed)
    signal = F.coalesce(
        "seed",
        F.when(site.rlike(_build_hostname_pattern(propagation.blocked_words)), BLOCK),
    )
    starts = materialize(
        sites.select("site", seed.alias("seed"))
        .withColumn("signal", signal)
        .dropna(subset="signal")
    )
    scored = starts.select(
        *_NODE_KEYS,
        F.when(F.isnull("seed"), propagation.name_prior).otherwise(1.0).alias("score"),
    )
    ranks = personalised_pagerank(
        scored,
        _build_edges(mentions.filter(F.col("source") != F.col("target"))),
        propagation,
    )

    trust, distrust = (
        F.sum(F.when(F.col("signal") == kind, F.col("score")).otherwise(0.0))
        for kind in (ALLOW, BLOCK)
    )
    tainted = (F.col("distrust") >= propagation.min_distrust) & (
        F.col("distrust") > F.col("trust")
    )
    scores = (
        ranks.groupBy("site")
        .agg(trust.alias("trust"), distrust.alias("distrust"))
        .join(starts, "site", "left")
    )
    blocked = F.coalesce(F.col("seed") == BLOCK, tainted)
    return materialize(
        scores.select("site", "trust", "distrust", blocked.alias("blocked"))
    )


def personalised_pagerank(
    seeds: DataFrame, edges: DataFrame, propagation: PropagationConfig
) -> DataFrame:
    """The PageRank ``score`` per ``signal`` and ``site``, restarting at the ``score`` of that signal's seeds.

    The stored ``edges`` carry a ``share`` of a ``site``'s score to ``onward``. They are partitioned once, those of a
    hub in several chunks, and in each round only the scores that are still moving are sent to them.
    """
    damping = propagation.damping
    moving = F.col("waiting") > propagation.tolerance
    degrees = materialize_parquet(
        edges.groupBy(_NODE_KEYS).agg(F.count("*").alias("degree"))
    )
    n_chunks = F.ceil(F.col("degree") / ROWS_PER_TASK)
    key = [*_NODE_KEYS, "chunk"]
    chunks = skew_join_with_counts(edges, degrees, _NODE_KEYS, "degree").withColumn(
        "chunk", F.pmod(F.xxhash64("onward"), n_chunks)
    )
    chunks = (
        repartition_by_keys(chunks.drop("degree"), key)
        .sortWithinPartitions(key)
        .persist()
    )

    parts = seeds.withColumn("waiting", F.col("score")).unionByName(
        degrees, allowMissingColumns=True
    )
    totals = (
        F.sum("score").alias("score"),
        F.sum("waiting").alias("waiting"),
        F.max("degree").alias("degree"),
    )
    sent = damping * F.col("waiting") * F.col("share")
    for number in count():
        state = materialize_parquet(parts.groupBy(_NODE_KEYS).agg(*totals))
        senders = state.filter(moving).withColumn(
            "chunk", F.explode(F.sequence(F.lit(0), n_chunks - 1))
        )
        if number % _ROUNDS_PER_CHECK == 0 and senders.isEmpty():
            break
        arrived = chunks.join(senders.hint("merge"), key).select(
            "signal", "onward", sent, sent, F.lit(None)
        )
        parts = state.withColumn("waiting", F.when(~moving, F.col("waiting"))).union(
            arrived
        )
    chunks.unpersist()
    return state.filter(F.col("score") > 0).select(
        *_NODE_KEYS, ((1 - damping) * F.col("score")).alias("score")
    )


def _build_edges(links: DataFrame) -> DataFrame:
    """Each link as an edge for trust and a reversed one for distrust. Both carry its share of its source's links."""

    def edge(signal: str, site: str, onward: str) -> Column:
        return F.struct(
            F.lit(signal).alias("signal"),
            F.col(site).alias("site"),
            F.col(onward).alias("onward"),
        )

    counted = skew_join_with_counts(
        links, materialize_parquet(links.groupBy("source").count()), ["source"], "count"
    )
    both_ways = F.inline(
        F.array(edge(ALLOW, "source", "target"), edge(BLOCK, "target", "source"))
    )
    return materialize_parquet(
        counted.select(both_ways, (1 / F.col("count")).alias("share"))
    )


def _build_hostname_pattern(words: Sequence[str]) -> str:
    forms = (
        (
            word
            if len(word) >= _MIN_SUBSTRING_MATCH_LENGTH
            else f"(?<![a-z]){word}(?![a-z])"
        )
        for word in map(re.escape, words)
    )
    return "|".join(forms) or "(?!)"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_host() -> Column:
    return _ascii_lower(F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PATTERN, 1))


def _normalize_host(host: Column) -> Column:
    """The node of a host in the link graph; null for a name that no host can have."""
    name = F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")
    return F.when(F.length(name).between(1, _MAX_HOSTNAME_LENGTH), name)


def _match_longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """The ``rule`` and ``verdict`` of the longest rule that fits, or null."""
    fits = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule: string, verdict: string>"))
