"""Lossless prefix filter that drops sets with no possible match and groups the rest into candidate families.

Single shingles make poor blocking keys, since most texts share some phrase. Instead, the hash range is split into
more partitions than two matching sets can have differences, and a set's shingles in each partition are combined
into one token (Arasu, Ganti and Kaushik, 2006). Each difference changes only one token, so matching sets share
several tokens in their prefixes, which consist of their largest partitions (Wang, Li and Feng, 2012). Unrelated
texts rarely match on a whole partition.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.shingles import JaccardRule
from tickerloom.operators.components import connected_components
from tickerloom.operators.skew import skew_join_with_counts
from tickerloom.runtime import materialize_parquet

# Below this Jaccard threshold, partitions would be nearly empty, so shingles are used directly as tokens.
_MIN_PARTITION_THRESHOLD = 0.7
# An odd multiplier that gives every partition a distinct token, even if it is empty.
_PARTITION_HASH_STEP = np.uint64(0x9E3779B97F4A7C15)


class Prefix(NamedTuple):
    """A set's prefix tokens. Any non-identical matching set has at least ``n_needed`` of them in its own prefix."""

    tokens: np.ndarray
    n_needed: int


def compute_prefix(shingles: np.ndarray, rule: JaccardRule) -> Prefix:
    """Compute the prefix of a sorted shingle set. The prefix is empty if only an identical set can match."""
    size = len(shingles)
    min_match_size = -(-size * rule.shared // rule.union)
    max_differences = rule.most_differences(size)
    if not max_differences:
        return Prefix(np.zeros(0, np.int64), 1)
    if rule.shared < _MIN_PARTITION_THRESHOLD * rule.union:
        return Prefix(shingles[: size - min_match_size + 1].view(np.int64), 1)

    # The smaller set of a pair determines the partition count, so a set just above a level boundary uses both levels.
    levels = range(
        _min_level(rule.most_differences(min_match_size)),
        _min_level(max_differences) + 1,
    )
    tokens = [
        _tokens(shingles, level)[
            : min(max_differences, _level_capacity(level)) + _required_overlap(level)
        ]
        for level in levels
    ]
    return Prefix(np.concatenate(tokens).view(np.int64), _required_overlap(levels[0]))


def assign_families(prefixes: DataFrame) -> DataFrame:
    """Assign a ``family`` to each ``set_id`` that may have a match. Matching sets always share a family.

    ``prefixes`` must be materialized and have ``set_id``, ``tokens`` and ``n_needed``. Duplicate sets are allowed.
    """
    tokens_df = prefixes.select(
        "set_id", "n_needed", F.explode("tokens").alias("token")
    )
    aggregates = (
        F.min("set_id").alias("leader"),
        F.max("set_id").alias("last"),
        F.count("*").alias("n_rows"),
    )
    shared_tokens_df = materialize_parquet(
        tokens_df.groupBy("token")
        .agg(*aggregates)
        .filter(F.col("leader") != F.col("last"))
        .drop("last")
    )

    # Skip each set's n_needed - 1 most frequent tokens: the rarest token a matching pair shares is never among them.
    leaders_by_frequency = F.sort_array(
        F.collect_set(F.struct("n_rows", "token", "leader"))
    )["leader"].alias("leaders")
    n_rare_tokens = F.size("leaders") - F.col("n_needed") + 1
    matched_df = skew_join_with_counts(
        tokens_df, shared_tokens_df.hint("shuffle_hash"), ["token"], "n_rows"
    )
    candidates_df = (
        matched_df.groupBy("set_id", "n_needed")
        .agg(leaders_by_frequency)
        .filter(n_rare_tokens > 0)
    )
    candidates_df = materialize_parquet(
        candidates_df.select(
            "set_id",
            F.array_distinct(F.slice("leaders", 1, n_rare_tokens)).alias("leaders"),
        )
    )

    edges_df = candidates_df.select(
        F.col("set_id").alias("larger"), F.explode("leaders").alias("smaller")
    )
    components_df = connected_components(
        edges_df.filter(F.col("larger") != F.col("smaller"))
    ).toDF("set_id", "root")
    members_df = (
        candidates_df.select("set_id").distinct().join(components_df, "set_id", "left")
    )
    return members_df.select("set_id", F.coalesce("root", "set_id").alias("family"))


def _level_capacity(level: int) -> int:
    """Return the maximum number of differences that 2 ** level partitions support.

    The limit leaves headroom so that the smallest partitions are excluded from the prefix.
    """
    return 3 * 2**level // 4 - 1


def _min_level(n_differences: int) -> int:
    """Return the lowest level whose capacity is at least ``n_differences``."""
    return max((4 * n_differences // 3 + 1).bit_length(), 2)


def _required_overlap(level: int) -> int:
    return 2 + 2**level // 32


def _tokens(shingles: np.ndarray, level: int) -> np.ndarray:
    """Return a token for each of the 2 ** level partitions, ordered by descending partition size.

    Partitions that are identical in two sets have the same relative order in both.
    """
    partition_ids = (shingles >> np.uint64(64 - level)).view(np.int64)
    tokens = (
        np.arange(2**level, 2 ** (level + 1), dtype=np.uint64) * _PARTITION_HASH_STEP
    )
    np.add.at(tokens, partition_ids, shingles)
    return tokens[
        np.argsort(-np.bincount(partition_ids, minlength=2**level), kind="stable")
    ]
