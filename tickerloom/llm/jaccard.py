"""An exact Jaccard self-join on word shingles: filter by size and bitmap signature, then verify by intersection.

1. One pass computes the size, digest, signature and prefix of each shingle set. Identical sets are deduplicated.
2. Prefix filtering prunes sets with no possible match and groups the rest into families, which are hashed into pools.
3. A pool's sets are hash-partitioned into blocks within size bands. A tile pairs two blocks from the same or adjacent
   bands and holds only signatures. Scanning it finds which sets have a candidate match in each of its cells.
4. Only those sets are rebuilt and intersected, cell by cell.

The full list of candidate pairs is never materialized, and block and cell sizes are bounded regardless of how many
duplicates a text has. The bit counting in step 3 is quadratic in the distinct sets per family and band; everything
else scales with the input size or the number of links.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from statistics import fmean
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.llm import frames
from tickerloom.llm.prefix_filter import assign_families, compute_prefix
from tickerloom.llm.shingles import (
    JaccardRule,
    SignatureBatch,
    fold_signatures,
    count_overlaps,
    build_shingle_sets,
    compute_signature,
)
from tickerloom.llm.words import lengths_to_offsets, run_starts, sorted_distinct
from tickerloom.operators.arrow import Columns, map_groups, repartition_by_keys
from tickerloom.operators.components import connected_components, build_star_edges
from tickerloom.operators.skew import skew_join_with_counts, skew_join
from tickerloom.runtime import materialize, materialize_parquet

_LEFT, _RIGHT, _BOTH = 1, 2, 3
_TILE_KEY = ["pool", "left_block", "right_block"]
_CELL_KEY = [*_TILE_KEY, "cell"]


@dataclass(frozen=True)
class Similarity:
    """Documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    The other fields limit the work per task and do not affect results.
    """

    width: int = 5
    threshold: float = 0.8
    sets_per_pool_and_band: int = 1_024
    sets_per_block: int = 65_536
    signature_bytes_per_block: int = 2**23
    sets_per_strip: int = 256
    shingles_per_strip: int = 2**21


class _Links(NamedTuple):
    """The row indices of the linked pairs in a cell, and the number of shingles each pair shares."""

    left: np.ndarray
    right: np.ndarray
    shared: np.ndarray


def similarity_classes(
    documents: DataFrame, config: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``n_links`` and ``representative_id`` for each row.

    ``component_id`` is the minimum id in the connected component, ``n_links`` counts the other directly linked
    rows, and ``representative_id`` is the minimum id with the same shingle set. A text that is null or has no
    words has an empty set and no links. Every row is counted separately, so duplicate rows link to each other.
    Rows with a null id are matched, but null is ignored when choosing a component's id. Texts are never truncated,
    and other columns are ignored. Empty input returns no rows. Shingles are compared as 64-bit hashes.
    """
    sketches, sets = _sketch_documents(documents, config)
    linked = _assign_classes(documents, sets, config).filter(F.col("n_links") > 0)
    component_ids = materialize(
        linked.groupBy("root").agg(F.min("key.doc_id").alias("component_id"))
    )
    set_classes = skew_join(linked, component_ids, ["root"])
    set_classes = set_classes.select(
        "digest",
        "component_id",
        "n_links",
        F.col("key.doc_id").alias("representative_id"),
    )
    return skew_join(
        sketches.select("key.doc_id", "n_shingles", "digest"),
        set_classes,
        ["digest"],
        "left",
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("representative_id", "doc_id").alias("representative_id"),
    )


def similar_pairs(documents: DataFrame, config: Similarity = Similarity()) -> DataFrame:
    """Return each linked pair of distinct sets as representatives ``doc_a`` and ``doc_b``, with their ``jaccard``.

    Edge cases are handled as in ``similarity_classes``, which also maps each document to its representative.
    """

    def build_pairs(members: pa.Table, links: _Links) -> Columns:
        ids = members["doc_id"]
        sizes = members["n_shingles"].to_numpy()
        jaccard = links.shared / (sizes[links.left] + sizes[links.right] - links.shared)
        return {
            "one": ids.take(links.left),
            "other": ids.take(links.right),
            "jaccard": jaccard,
        }

    sets = _sketch_documents(documents, config)[1]
    pairs = _scan_cells(
        documents, sets, config, build_pairs, "one bigint, other bigint, jaccard double"
    )
    return pairs.select(
        F.least("one", "other").alias("doc_a"),
        F.greatest("one", "other").alias("doc_b"),
        "jaccard",
    )


def deduplicate_documents(
    documents: DataFrame, config: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the minimum ``doc_id``, with all its columns, from each component of linked documents.

    Rows with the same id and text are deduplicated to one. Rows without words have no links and are all kept.
    """
    classes = _assign_classes(
        documents, _sketch_documents(documents, config)[1], config
    )
    representatives = (
        classes.groupBy("root")
        .agg(F.min(F.struct("key", "repeated")).alias("first"))
        .select("first.*")
    )
    blank_documents = documents.filter(
        ~frames.sanitized_text().rlike(r"[^\x20\x09-\x0D]")
    )
    return frames.fetch_representative_rows(documents, representatives).union(
        blank_documents
    )


def _sketch_documents(
    documents: DataFrame, config: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return the size and digest of every row's shingle set, and the distinct non-empty sets.

    Each distinct set has a representative, a signature and a ``family``, which is null if no match is possible.
    """
    rule = JaccardRule(config.threshold)

    def compute_sketches(texts: pa.Array) -> Columns:
        sets = build_shingle_sets(texts, config.width)
        sizes = np.array([len(shingles) for shingles in sets])
        bands = rule.band(np.maximum(sizes, 1))
        prefixes, n_needed = zip(*(compute_prefix(shingles, rule) for shingles in sets))
        return {
            "n_shingles": sizes,
            "band": bands,
            "digest": pa.array([xxhash.xxh3_128_digest(shingles) for shingles in sets]),
            "signature": pa.array(
                [
                    compute_signature(shingles, rule.signature_bits(band))
                    for shingles, band in zip(sets, bands)
                ]
            ),
            "tokens": pa.ListArray.from_arrays(
                lengths_to_offsets([len(prefix) for prefix in prefixes]),
                np.concatenate(prefixes),
            ),
            "n_needed": np.array(n_needed),
        }

    schema = "n_shingles bigint, band int, digest binary, signature binary, tokens array<bigint>, n_needed int"
    keyed = documents.select(frames.document_key().alias("key"), "text")
    sketches = materialize_parquet(
        frames.with_arrow_columns(
            keyed, compute_sketches, [frames.sanitized_text()], schema
        ).drop("text")
    )
    sets = frames.select_representatives(
        sketches.filter(F.col("n_shingles") > 0),
        "digest",
        "n_shingles",
        "band",
        "signature",
    )
    set_id = F.xxhash64("digest").alias("set_id")
    families = assign_families(sketches.select(set_id, "tokens", "n_needed"))
    return sketches, materialize_parquet(
        sets.select("*", set_id).join(families, "set_id", "left").drop("set_id")
    )


def _assign_classes(
    documents: DataFrame, sets: DataFrame, config: Similarity
) -> DataFrame:
    """Return each distinct set with the ``root`` digest of its connected component and its per-row ``n_links``."""

    def aggregate_links(members: pa.Table, links: _Links) -> Columns:
        n_rows = members["n_rows"].to_numpy()
        link_counts = np.zeros(len(members), np.int64)
        np.add.at(link_counts, links.left, n_rows[links.right])
        np.add.at(link_counts, links.right, n_rows[links.left])
        # One edge per set to the smallest reachable digest gives the same components as the full edge list.
        edges = build_star_edges(np.arange(len(members)), links.left, links.right)
        local_roots = np.arange(len(members))
        local_roots[edges["larger"]] = edges["smaller"]
        digests = members["digest"]
        linked = np.flatnonzero(link_counts)
        return {
            "digest": digests.take(linked),
            "smaller": digests.take(local_roots[linked]),
            "partners": link_counts[linked],
        }

    cell_links = materialize(
        _scan_cells(
            documents,
            sets,
            config,
            aggregate_links,
            "digest binary, smaller binary, partners long",
        )
    )
    edges = cell_links.select(F.col("digest").alias("larger"), "smaller").filter(
        F.col("larger") != F.col("smaller")
    )
    roots = connected_components(edges).toDF("digest", "root")
    link_counts = cell_links.groupBy("digest").agg(F.sum("partners").alias("partners"))
    joined = sets.join(link_counts, "digest", "left").join(roots, "digest", "left")
    n_links = F.col("n_rows") - 1 + F.coalesce("partners", F.lit(0))
    root = F.coalesce("root", "digest")
    return materialize(
        joined.select(
            "digest", "key", "repeated", root.alias("root"), n_links.alias("n_links")
        )
    )


def _scan_cells(
    documents: DataFrame,
    sets: DataFrame,
    config: Similarity,
    build_output: Callable[[pa.Table, _Links], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``build_output`` to each cell's members, sorted by digest, and their exact links."""
    rule = JaccardRule(config.threshold)

    def rebuild_shingles(texts: pa.Array) -> Columns:
        return {
            "shingles": pa.array(
                [
                    shingles.tobytes()
                    for shingles in build_shingle_sets(texts, config.width)
                ]
            )
        }

    def verify_cell(members: pa.Table) -> Columns:
        members = members.sort_by("digest")
        return build_output(members, _compute_exact_links(members, rule))

    assignments = materialize(_get_candidate_assignments(sets, config))
    candidate_sets = sets.join(assignments.select("digest").distinct(), "digest")
    texts = frames.fetch_representative_rows(
        documents.select("doc_id", "text"),
        candidate_sets,
        "digest",
        "n_shingles",
        "n_rows",
    )
    shingled = frames.with_arrow_columns(
        texts, rebuild_shingles, [frames.sanitized_text()], "shingles binary"
    ).drop("text")
    return map_groups(
        repartition_by_keys(
            shingled.join(assignments.hint("shuffle_hash"), "digest"), _CELL_KEY
        ),
        _CELL_KEY,
        verify_cell,
        schema,
    )


def _get_candidate_assignments(sets: DataFrame, config: Similarity) -> DataFrame:
    """Return one row per set and cell where the signature filter finds a candidate match for that set."""
    rule = JaccardRule(config.threshold)

    def scan_tile(tile: pa.Table) -> Columns:
        assignments = [np.zeros((3, 0), np.int64)]
        for cell, (left_indices, right_indices, is_diagonal) in enumerate(
            _iter_candidate_cells(tile, rule, config)
        ):
            for side, members in (
                [(_BOTH, np.append(left_indices, right_indices))]
                if is_diagonal
                else [(_LEFT, left_indices), (_RIGHT, right_indices)]
            ):
                assignments.append(
                    np.broadcast_arrays(cell, side, sorted_distinct(members))
                )
        cells, sides, members = np.hstack(assignments)
        return {"cell": cells, "side": sides, "digest": tile["digest"].take(members)}

    return map_groups(
        repartition_by_keys(_replicate_to_tiles(sets, config), _TILE_KEY),
        _TILE_KEY,
        scan_tile,
        "cell int, side int, digest binary",
    )


def _assign_pools(sets: DataFrame, config: Similarity) -> tuple[DataFrame, Column]:
    """Return the sets that have a family, each with its ``pool``, and a column of the block capacity for a row's band.

    The number of pools scales with the input, so that small families fill less than one block per pool and band.
    """
    rule = JaccardRule(config.threshold)
    candidate_sets = sets.filter(F.isnotnull("family"))
    # Bands grow geometrically, so there are a few hundred at most. A skewed band is split even if it is small.
    band_counts = dict(candidate_sets.groupBy("band").count().collect())
    capacities = {}
    n_pools = 1
    for band, n_sets in band_counts.items():
        memory_limit = math.ceil(
            8 * config.signature_bytes_per_block / rule.signature_bits(band)
        )
        skew_limit = max(
            math.ceil(2 * fmean(band_counts.values())), config.sets_per_strip
        )
        capacities[band] = min(config.sets_per_block, memory_limit, skew_limit)
        n_pools = max(
            n_pools,
            math.ceil(
                n_sets / min(capacities[band] / 2, config.sets_per_pool_and_band)
            ),
        )
    pool = F.pmod(F.xxhash64("family"), F.lit(n_pools)).alias("pool")
    return candidate_sets.select(
        pool, "digest", "n_shingles", "band", "signature"
    ), frames.lookup_literal(F.col("band"), capacities, 1)


def _replicate_to_tiles(sets: DataFrame, config: Similarity) -> DataFrame:
    """Replicate each set to the tiles that pair its block with its pool's blocks in the same and adjacent bands."""
    sets, block_capacity = _assign_pools(sets, config)
    band_window = Window.partitionBy("pool").orderBy("band")
    adjacent_window = band_window.rangeBetween(-1, 1)
    bands = (
        sets.groupBy("pool", "band")
        .agg(F.count("*").alias("n_sets"))
        .withColumn("n_blocks", F.ceil(F.col("n_sets") / block_capacity))
        .withColumn("last", F.sum("n_blocks").over(band_window) - 1)
        .withColumn("first", F.col("last") - F.col("n_blocks") + 1)
        .withColumns(
            {
                "lowest": F.min("first").over(adjacent_window),
                "highest": F.max("last").over(adjacent_window),
            }
        )
    )
    block = F.col("first") + F.pmod(F.hash("digest"), F.col("n_blocks"))
    replicated = skew_join_with_counts(
        sets, materialize_parquet(bands), ["pool", "band"], "n_sets"
    ).select(
        *sets.columns,
        block.alias("block"),
        F.explode(F.sequence("lowest", "highest")).alias("other"),
    )
    return replicated.select(
        *sets.columns,
        F.least("block", "other").alias("left_block"),
        F.greatest("block", "other").alias("right_block"),
        (F.col("block") <= F.col("other")).alias("on_left"),
        (F.col("block") >= F.col("other")).alias("on_right"),
    )


def _iter_candidate_cells(
    tile: pa.Table, rule: JaccardRule, config: Similarity
) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Split both sides of a tile into strips sorted by set size; a cell is a pair of strips that passes the size filter.

    For each cell with candidate pairs, yield their row indices and whether it is diagonal (a strip paired with itself).
    """
    sizes = tile["n_shingles"].to_numpy()
    n_bits = rule.signature_bits(tile["band"].to_numpy().min())
    strip_size = min(
        config.sets_per_strip, math.ceil(config.shingles_per_strip / sizes.max())
    )

    def build_strips(side: str) -> list[tuple[np.ndarray, SignatureBatch]]:
        members = np.flatnonzero(tile[side].to_numpy())
        members = members[np.argsort(sizes[members], kind="stable")]
        strips = [
            members[start : start + strip_size]
            for start in range(0, len(members), strip_size)
        ]
        return [
            (
                strip,
                SignatureBatch(
                    sizes[strip], fold_signatures(signatures[strip], n_bits)
                ),
            )
            for strip in strips
        ]

    signatures = tile["signature"].to_numpy()
    right_strips = build_strips("on_right")
    for left_indices, left in build_strips("on_left"):
        for right_indices, right in right_strips:
            size_gap = max(
                left.sizes[0] - right.sizes[-1], right.sizes[0] - left.sizes[-1]
            )
            if size_gap > rule.allowed_difference(left.sizes[-1] + right.sizes[-1]):
                continue
            is_diagonal = left_indices[0] == right_indices[0]
            rows, columns = rule.candidates(left, right)
            is_distinct = left_indices[rows] != right_indices[columns]
            if is_distinct.any():
                yield left_indices[rows[is_distinct]], right_indices[
                    columns[is_distinct]
                ], is_diagonal
            if is_diagonal:
                # A block paired with itself is symmetric, so only one triangle of its cells is needed.
                break


def _compute_exact_links(members: pa.Table, rule: JaccardRule) -> _Links:
    """Intersect the pairs in a cell that pass the signature filter, and return those that meet the threshold."""
    sets = [
        np.frombuffer(shingles, np.uint64)
        for shingles in members["shingles"].to_numpy()
    ]
    sizes = members["n_shingles"].to_numpy()
    sides = members["side"].to_numpy()
    n_bits = rule.signature_bits(rule.band(sizes.max()))
    signatures = fold_signatures(
        [compute_signature(shingles, n_bits) for shingles in sets], n_bits
    )
    left_indices = np.flatnonzero(sides & _LEFT)
    right_indices = np.flatnonzero(sides & _RIGHT)
    rows, columns = rule.candidates(
        SignatureBatch(sizes[left_indices], signatures[left_indices]),
        SignatureBatch(sizes[right_indices], signatures[right_indices]),
    )
    is_unique_pair = (sides[left_indices[rows]] != _BOTH) | (rows < columns)
    left = left_indices[rows[is_unique_pair]]
    right = right_indices[columns[is_unique_pair]]

    overlaps = np.zeros(len(left), np.int64)
    starts = np.flatnonzero(run_starts(left))
    for start, end in zip(starts, [*starts[1:], len(left)]):
        overlaps[start:end] = count_overlaps(
            sets[left[start]], [sets[index] for index in right[start:end].tolist()]
        )
    total_sizes = sizes[left] + sizes[right]
    is_linked = total_sizes - 2 * overlaps <= rule.allowed_difference(total_sizes)
    return _Links(left[is_linked], right[is_linked], overlaps[is_linked])
