"""Near-duplicate detection with bottom-k MinHash sketches of word shingles.

1. Hash the shingles with a single hash function and keep each set's k smallest values. Deduplicate identical sets.
2. Build an inverted index with prefix filtering. Similar sketches share most of their values, and therefore one of
   their rarest, so each set is indexed only under those. This keeps boilerplate from pairing unrelated documents.
3. Merge posting lists with the same leader into a candidate group, and split each group into tiles of bounded size.
   Within a tile, the posting lists give the sketch overlaps, and pairs are filtered on the sketch of their union.
4. Rebuild the full shingle sets of the remaining candidates and verify them exactly.

A large group is first compared in tiles of adjacent blocks, which clusters many near-duplicates in linear time. Only
members outside its largest cluster are then compared with all others. No step emits the pairs of a group.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm import frames
from tickerloom.llm.bottom_k import SketchRule
from tickerloom.llm.shingles import build_shingle_sets
from tickerloom.llm.words import lengths_to_offsets, get_list_offsets
from tickerloom.operators.arrow import Columns, repartition_by_keys
from tickerloom.operators.components import connected_components, build_star_edges
from tickerloom.operators.skew import skew_join_with_counts, skew_join
from tickerloom.runtime import materialize_parquet

_TILE_KEYS = ["leader", "low_block", "high_block"]


@dataclass(frozen=True)
class MinHash:
    """Documents match if their sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Exact verification rules out false positives. A true match is missed with probability at most ``miss_rate``; a larger
    ``sketch_size`` prunes more candidates at that rate. The last two fields limit task size and do not affect results.
    """

    width: int = 5
    threshold: float = 0.8
    sketch_size: int = 64
    miss_rate: float = 1e-9
    sets_per_block: int = 256
    shingles_per_block: int = 2**19

    @cached_property
    def rule(self) -> SketchRule:
        """The match criteria for sketches and full shingle sets."""
        return SketchRule(self.threshold, self.sketch_size, self.miss_rate)


def find_duplicate_clusters(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the cluster) and ``kept`` for each row.

    Clusters are connected components of matches, and a row is kept if its id equals its ``component_id``. A null text
    or one without words has an empty set and matches nothing. Duplicate rows get the same result. A row with a null
    id takes part in matching, but is kept only if every id in its cluster is null. Texts are never truncated, other
    columns are ignored, and empty input returns no rows. Shingles are compared as 64-bit hashes.
    """
    rows, sets = _compute_sketches(documents, minhash)
    clusters = _cluster_sets(documents, sets, minhash).filter(
        F.col("linked") | (F.col("n_rows") > 1)
    )
    cluster_ids = materialize_parquet(
        clusters.groupBy("root").agg(
            F.min("key.doc_id").alias("first_id"), F.count("*").alias("n_sets")
        )
    )
    ids_by_digest = skew_join_with_counts(
        clusters, cluster_ids, ["root"], "n_sets"
    ).select("digest", "first_id")
    component_id = F.coalesce("first_id", "doc_id")
    is_representative = component_id.eqNullSafe(F.col("doc_id"))
    joined = skew_join(
        rows.select("key.doc_id", "n_shingles", "digest"),
        ids_by_digest,
        ["digest"],
        "left",
    )
    return joined.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_representative.alias("kept"),
    )


def deduplicate(documents: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the full row with the smallest ``doc_id`` in each cluster, as defined by ``find_duplicate_clusters``.

    Rows with the same id and text are reduced to one. Rows without words are all kept.
    """
    clusters = _cluster_sets(
        documents, _compute_sketches(documents, minhash)[1], minhash
    )
    representatives = (
        clusters.groupBy("root")
        .agg(F.min(F.struct("key", "repeated")).alias("first"))
        .select("first.*")
    )
    return frames.fetch_representative_rows(documents, representatives).union(
        documents.filter(~frames.sanitized_text().rlike(frames.WORD_PATTERN))
    )


def _hash_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's shingle hashes, shifted into the signed range to preserve their sort order in Spark."""
    return [
        (shingles ^ np.uint64(2**63)).view(np.int64)
        for shingles in build_shingle_sets(texts, width)
    ]


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(array) for array in arrays]), np.concatenate(arrays)
    )


def _compute_sketches(
    documents: DataFrame, minhash: MinHash
) -> tuple[DataFrame, DataFrame]:
    """Return each row's shingle count, digest and sketch, and the distinct non-empty sets keyed by ``set_id``."""

    def sketch_batch(texts: pa.Array) -> Columns:
        sets = _hash_shingle_sets(texts, minhash.width)
        return {
            "n_shingles": np.array([len(values) for values in sets]),
            "digest": pa.array([xxhash.xxh3_128_digest(values) for values in sets]),
            "sketch": _to_list_array(
                [values[: minhash.sketch_size] for values in sets]
            ),
        }

    schema = "n_shingles bigint, digest binary, sketch array<bigint>"
    keyed = documents.select(frames.document_key().alias("key"), "text")
    rows = materialize_parquet(
        frames.with_arrow_columns(
            keyed, sketch_batch, [frames.sanitized_text()], schema
        ).drop("text")
    )
    sets = frames.select_representatives(
        rows.filter(F.col("n_shingles") > 0), "digest", "n_shingles"
    )
    sketches = rows.groupBy("digest").agg(F.first("sketch").alias("sketch"))
    sketched = sets.join(sketches.hint("merge"), "digest")
    return rows, materialize_parquet(
        sketched.withColumn("set_id", F.monotonically_increasing_id())
    )


def _cluster_sets(documents: DataFrame, sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Label each distinct set with its cluster's ``root`` set and whether it is ``linked`` to another set."""
    members = _build_candidate_groups(
        _build_inverted_index(sets, minhash.rule), minhash
    )
    edges = connected_components(
        _verified_edges(documents, sets, _build_adjacent_tiles(members), minhash)
    )
    large_groups = members.filter(F.col("n_blocks") > 2)
    if not large_groups.isEmpty():
        tiles = _build_remaining_tiles(
            materialize_parquet(
                _with_roots(large_groups.select("leader", "set_id", "load"), edges)
            )
        )
        edges = connected_components(
            edges.union(_verified_edges(documents, sets, tiles, minhash))
        )
    return materialize_parquet(_with_roots(sets.drop("sketch"), edges))


def _with_roots(sets: DataFrame, edges: DataFrame) -> DataFrame:
    roots = edges.union(edges.select("smaller", "smaller").distinct()).toDF(
        "set_id", "root"
    )
    joined = sets.join(roots, "set_id", "left")
    return joined.withColumns(
        {"linked": F.isnotnull("root"), "root": F.coalesce("root", "set_id")}
    )


def _build_inverted_index(sets: DataFrame, rule: SketchRule) -> DataFrame:
    """Return one row for each ``value`` under which a set must be indexed to find all its candidates.

    Uses prefix filtering: if two sketches share ``min_overlap`` values, the rarest of those is not among the
    ``min_overlap - 1`` most frequent values of either sketch.
    """
    postings = sets.select("set_id", F.explode("sketch").alias("value"))
    frequencies = materialize_parquet(
        postings.groupBy("value")
        .agg(F.count("*").alias("length"))
        .filter(F.col("length") > 1)
    )
    by_rarity = F.sort_array(F.collect_list(F.struct("length", "value")))["value"]
    shared = skew_join_with_counts(
        postings, frequencies.hint("shuffle_hash"), ["value"], "length"
    )
    shared = (
        repartition_by_keys(shared, ["set_id"])
        .groupBy("set_id")
        .agg(by_rarity.alias("shared"))
    )

    size = F.col("n_shingles")
    n_shared = F.size("shared")
    slack = F.least(
        F.lit(rule.slack), F.floor(size * (rule.union - rule.shared) / rule.shared)
    )
    min_overlap = F.least(
        F.ceil(size * rule.shared / rule.union), rule.size - slack
    ).cast("int")
    candidates = shared.join(
        sets.select("set_id", "n_shingles").hint("merge"), "set_id"
    ).filter(n_shared >= min_overlap)
    n_unshared = (F.least(size, F.lit(rule.size)) - n_shared).alias("n_own")
    value = F.explode(F.slice("shared", 1, n_shared - min_overlap + 1)).alias("value")
    return materialize_parquet(
        candidates.select("set_id", "n_shingles", n_unshared, value)
    )


def _build_candidate_groups(postings: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the members of each ``leader``'s group, with their ``load`` (fraction of a block) and the group's ``n_blocks``.

    A posting list's leader is the member with the fewest unshared sketch values, so the many posting lists of one
    near-duplicate cluster collapse into a single group.
    """
    leader = F.min(F.struct("n_own", "set_id"))["set_id"].alias("leader")
    leaders = materialize_parquet(
        postings.groupBy("value")
        .agg(leader, F.count("*").alias("length"))
        .filter(F.col("length") > 1)
    )
    load = F.greatest(
        F.col("n_shingles") / minhash.shingles_per_block,
        F.lit(1 / minhash.sets_per_block),
    )
    members = skew_join_with_counts(postings, leaders, ["value"], "length")
    members = materialize_parquet(
        members.select(
            "leader", "set_id", F.least(load, F.lit(1)).alias("load")
        ).distinct()
    )
    group_sizes = materialize_parquet(
        members.groupBy("leader").agg(
            F.ceil(F.sum("load")).alias("n_blocks"), F.count("*").alias("n_sets")
        )
    )
    return materialize_parquet(
        skew_join_with_counts(members, group_sizes, ["leader"], "n_sets")
    )


def _block_id(n_blocks: str) -> Column:
    return F.pmod(F.xxhash64("set_id"), F.col(n_blocks))


def _build_adjacent_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each block with the next. This covers all pairs in a group of one or two blocks."""
    block = _block_id("n_blocks")
    max_low_block = F.greatest(F.col("n_blocks") - 2, F.lit(0))
    low_block = F.explode(
        F.sequence(F.greatest(block - 1, F.lit(0)), F.least(block, max_low_block))
    ).alias("low_block")
    tiles = members.select("leader", low_block, "set_id", F.col("set_id").alias("root"))
    return tiles.withColumn("high_block", F.col("low_block") + 1)


def _build_remaining_tiles(members: DataFrame) -> DataFrame:
    """Assign members outside a group's largest cluster to its first blocks, and build tiles pairing those with all blocks."""
    clusters = members.groupBy("leader", "root").agg(
        F.sum("load").alias("load"), F.count("*").alias("n_sets")
    )
    groups = clusters.groupBy("leader").agg(
        F.max(F.struct("load", "root", "n_sets")).alias("largest"),
        F.sum("load").alias("load"),
        F.sum("n_sets").alias("n_sets"),
    )
    multi_cluster_groups = groups.filter(
        F.col("n_sets") > F.col("largest.n_sets")
    ).select(
        "leader",
        "n_sets",
        F.col("largest.root").alias("main_root"),
        F.ceil(F.col("load") - F.col("largest.load")).alias("n_outer"),
        F.ceil("largest.load").alias("n_main"),
    )
    is_main = F.col("root") == F.col("main_root")
    n_outer = F.col("n_outer")
    block = F.when(is_main, n_outer + _block_id("n_main")).otherwise(
        _block_id("n_outer")
    )
    n_paired_blocks = F.when(is_main, n_outer).otherwise(n_outer + F.col("n_main"))
    replicated = skew_join_with_counts(
        members, materialize_parquet(multi_cluster_groups), ["leader"], "n_sets"
    )
    replicated = repartition_by_keys(replicated, ["set_id"]).withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1))
    )
    low_block = F.least(block, F.col("other"))
    high_block = F.greatest(block, F.col("other"))
    return replicated.select(
        "leader",
        low_block.alias("low_block"),
        high_block.alias("high_block"),
        "set_id",
        "root",
    )


def _verified_edges(
    documents: DataFrame, sets: DataFrame, tiles: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return edges with the same connectivity as all verified matches in the tiles, skipping pairs that share a ``root``."""
    rule = minhash.rule

    def select_candidates(
        values: list[np.ndarray], sizes: np.ndarray, pairs: np.ndarray
    ) -> np.ndarray:
        return np.tile(np.unique(pairs), (2, 1))

    def build_spanning_edges(
        values: list[np.ndarray], sizes: np.ndarray, pairs: np.ndarray
    ) -> np.ndarray:
        edges = build_star_edges(
            np.arange(len(sizes)), *rule.links(values, sizes, pairs)
        )
        return np.array([edges["larger"], edges["smaller"]])

    def rebuild_shingle_sets(texts: pa.Array) -> Columns:
        return {"values": _to_list_array(_hash_shingle_sets(texts, minhash.width))}

    sketches = sets.select("set_id", "n_shingles", F.col("sketch").alias("values"))
    tile_candidates = materialize_parquet(
        _scan_tiles(tiles.join(sketches, "set_id"), rule, select_candidates).drop(
            "partner"
        )
    )
    candidate_sets = sets.join(tile_candidates, "set_id", "left_semi")
    texts = frames.fetch_representative_rows(
        documents.select("doc_id", "text"), candidate_sets, "set_id", "n_shingles"
    )
    full_sets = frames.with_arrow_columns(
        texts, rebuild_shingle_sets, [frames.sanitized_text()], "values array<bigint>"
    ).drop("text")
    edges = _scan_tiles(
        full_sets.join(tile_candidates.hint("shuffle_hash"), "set_id"),
        rule,
        build_spanning_edges,
    )
    return edges.select(
        F.greatest("set_id", "partner").alias("larger"),
        F.least("set_id", "partner").alias("smaller"),
    )


def _scan_tiles(
    members: DataFrame, rule: SketchRule, select_pairs: Callable[..., np.ndarray]
) -> DataFrame:
    """Apply ``select_pairs`` to each tile's values, sizes and candidate pairs; return each selected member and ``partner``."""

    def scan_batch(tiles: pa.Array, member_lists: pa.Array) -> Columns:
        flat_members = member_lists.flatten()
        offsets = get_list_offsets(member_lists)
        ids, roots, sizes = (
            flat_members.field(name).to_numpy()
            for name in ("set_id", "root", "n_shingles")
        )
        values = np.split(
            flat_members.field("values").flatten().to_numpy(),
            get_list_offsets(flat_members.field("values"))[1:-1],
        )
        selected = [np.zeros((2, 0), np.int64)]
        for start, end in pairwise(offsets):
            tile_slice = slice(start, end)
            pairs = rule.candidates(
                values[tile_slice],
                sizes[tile_slice],
                np.argwhere(roots[tile_slice, None] < roots[tile_slice]).T,
            )
            if pairs.size:
                selected.append(
                    start + select_pairs(values[tile_slice], sizes[tile_slice], pairs)
                )
        member, partner = np.hstack(selected)
        tile = tiles.take(offsets.searchsorted(member, side="right") - 1)
        return {
            "tile": tile,
            "set_id": ids[member],
            "root": roots[member],
            "partner": ids[partner],
        }

    member_list = F.collect_list(
        F.struct("set_id", "root", "n_shingles", "values")
    ).alias("roster")
    tiles = (
        repartition_by_keys(members, _TILE_KEYS)
        .groupBy(_TILE_KEYS)
        .agg(member_list)
        .select(F.struct(*_TILE_KEYS).alias("tile"), "roster")
    )
    schema = "tile struct<leader: long, low_block: long, high_block: long>, set_id long, root long, partner long"
    return frames.map_arrow_batches(tiles, scan_batch, schema).select(
        "tile.*", "set_id", "root", "partner"
    )
