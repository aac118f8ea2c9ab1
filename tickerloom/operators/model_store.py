"""Store, score and evaluate random forests as a table with one row per tree."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.columns import BAR_KEY, MODEL_INPUTS
from tickerloom.functions.statistics import regression_metrics
from tickerloom.functions.values import finite_or_null
from tickerloom.kernels.trees import LEAF, Trees, find_leaves
from tickerloom.operators.arrow import (
    Columns,
    to_matrix,
    flat_map_batches,
    map_cogroups,
    repartition_by_keys,
)
from tickerloom.operators.ordering import compute_medians
from tickerloom.operators.skew import (
    HISTORIES_PER_TASK,
    has_group_larger_than,
    assign_blocks,
    skew_join,
)
from tickerloom.operators.splits import MIN_ROWS
from tickerloom.runtime import materialize

TREES_PER_TASK = 512
VOTES_SCHEMA = "n_trees bigint, total double, lowest double, highest double"
_AGE_BAND_DAYS = 30
_STALE_AFTER_ROWS = 20
_TRAVERSAL_FIELDS = ["feature", "threshold", "left_child", "right_child", "value"]
_TREES_PER_PACK = 1_000
# Packed node layout: feature index, threshold or leaf value, offset to the left child, offset from left to right child.
_PACKED_NODE_DTYPES = [np.dtype(dtype) for dtype in ("i1", "<f8", "<i4", "<i4")]
_INVALID_STEP = -1
_ZSTD_LEVEL = 3


def serialize_nodes(trees: Trees) -> pa.ListArray:
    """Serialize a batch of trees into the model store's ``nodes`` column."""
    order = np.argsort(trees.tree, kind="stable")
    offsets = np.append(0, np.cumsum(np.bincount(trees.tree)))
    position = np.empty(len(order), np.int32)
    position[order] = np.arange(len(order)) - offsets[trees.tree[order]]
    is_leaf = trees.feature[order] == LEAF
    fields = {
        "feature": pa.array(MODEL_INPUTS).take(
            pa.array(trees.feature[order], mask=is_leaf)
        ),
        "threshold": pa.array(trees.threshold[order], mask=is_leaf),
        "left_child": pa.array(position[trees.left[order]], mask=is_leaf),
        "right_child": pa.array(position[trees.right[order]], mask=is_leaf),
        "value": pa.array(trees.value[order], mask=~is_leaf),
        "gain": pa.array(trees.gain[order], mask=is_leaf),
    }
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


def node_fields() -> list[Column]:
    """Return one array column for each field of ``nodes`` needed for tree traversal."""
    return [F.col("nodes")[field].alias(field) for field in _TRAVERSAL_FIELDS]


def extract_node_fields(nodes: pa.ListArray) -> pa.Table:
    """Extract the ``node_fields`` from an Arrow array, for use within the training task."""
    fields = {field: nodes.values.field(field) for field in _TRAVERSAL_FIELDS}
    return pa.table(
        {
            field: pa.ListArray.from_arrays(nodes.offsets, values)
            for field, values in fields.items()
        }
    )


def prepare_traversal(batch: pa.Table) -> tuple[Trees, np.ndarray]:
    """Build node arrays and root indices from ``node_fields``. Invalid nodes resolve to a NaN leaf."""
    lengths = pc.list_value_length(batch["value"]).fill_null(0).to_numpy()
    feature_name, threshold, left, right, value = (
        pc.list_flatten(batch[field]) for field in _TRAVERSAL_FIELDS
    )
    ends, sentinel = np.cumsum(lengths), lengths.sum()
    node = np.arange(sentinel)
    tree = np.repeat(np.arange(len(lengths)), lengths)

    feature = (
        pc.index_in(feature_name, pa.array(MODEL_INPUTS)).fill_null(LEAF).to_numpy()
    )
    threshold = threshold.to_numpy()
    value = value.to_numpy()
    is_split = (feature != LEAF) & np.isfinite(threshold)

    def resolve_children(positions: pa.ChunkedArray) -> np.ndarray:
        child = (ends - lengths)[tree] + positions.fill_null(0).to_numpy()
        next_node = np.where((child > node) & (child < ends[tree]), child, sentinel)
        return np.append(np.where(is_split, next_node, node), sentinel)

    forest = Trees(
        tree=tree,
        feature=np.append(np.where(is_split, feature, LEAF), LEAF),
        threshold=np.append(threshold, np.nan),
        left=resolve_children(left),
        right=resolve_children(right),
        value=np.append(
            np.where(
                feature_name.is_null().to_numpy() & np.isfinite(value), value, np.nan
            ),
            np.nan,
        ),
    )
    return forest, np.where(lengths > 0, ends - lengths, sentinel)


def compute_votes(trees: pa.Table, inputs: pa.Table) -> Columns:
    """Compute the ``VOTES_SCHEMA`` columns for each row of ``inputs`` from the trees' ``node_fields``."""
    return _aggregate_votes(*prepare_traversal(trees), inputs)


def pack_trees(trees: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compress the traversal fields of consecutive trees with the same ``key`` into a single row.

    Trees in a forest share thresholds and leaf values. Shuffling one row per tree cannot exploit that redundancy.
    """

    def pack_batch(batch: pa.Table) -> Iterator[Columns]:
        forest, _ = prepare_traversal(batch)
        sentinel = len(forest.tree)
        sizes = np.bincount(forest.tree, minlength=len(batch))
        node = np.arange(sentinel + 1)
        left, right = (
            np.where(child == sentinel, _INVALID_STEP, child - node)
            for child in (forest.left, forest.right)
        )
        fields = (
            forest.feature,
            np.where(forest.feature == LEAF, forest.value, forest.threshold),
            left,
            right - left,
        )
        fields = [
            values.astype(dtype, copy=False)
            for values, dtype in zip(fields, _PACKED_NODE_DTYPES)
        ]

        same_key = [
            pc.equal(batch[name][1:], batch[name][:-1]).fill_null(False).to_numpy()
            for name in key
        ]
        run_offsets = np.flatnonzero(np.r_[True, ~np.all(same_key, axis=0), True])
        spans = pairwise(np.append(0, np.cumsum(sizes))[run_offsets])
        payloads = (
            b"".join(values[start:end].tobytes() for values in fields)
            for start, end in spans
        )
        yield {name: batch[name].take(run_offsets[:-1]) for name in key} | {
            "tree_ids": pa.ListArray.from_arrays(
                run_offsets, batch["tree_id"].combine_chunks()
            ),
            "sizes": pa.ListArray.from_arrays(run_offsets, sizes),
            "nodes": pa.array(
                [
                    pa.Codec("zstd", _ZSTD_LEVEL).compress(payload, asbytes=True)
                    for payload in payloads
                ]
            ),
        }

    schema = f"{trees.select(*key).schema.toNullable().toDDL()}, tree_ids array<bigint>, sizes array<int>, nodes binary"
    return flat_map_batches(
        trees.select(*key, "tree_id", *node_fields()),
        pack_batch,
        schema,
        _TREES_PER_PACK,
    )


def _unpack_trees(packed: pa.Table) -> tuple[Trees, np.ndarray]:
    """Decompress ``pack_trees`` rows into node arrays and root indices, with roots ordered by ``tree_id``."""
    chunks = []
    offsets = np.cumsum([0, *(dtype.itemsize for dtype in _PACKED_NODE_DTYPES)])
    for n_nodes, nodes in zip(map(sum, packed["sizes"].to_pylist()), packed["nodes"]):
        payload = pa.decompress(
            nodes.as_buffer(), n_nodes * offsets[-1], "zstd", asbytes=True
        )
        chunks.append(
            [
                np.frombuffer(payload, dtype, n_nodes, n_nodes * offset)
                for dtype, offset in zip(_PACKED_NODE_DTYPES, offsets)
            ]
        )
    feature, threshold_or_value, left, right_delta = map(
        np.concatenate, zip(*chunks, ([LEAF], [np.nan], [0], [0]))
    )
    node = np.arange(len(feature))
    sizes = pc.list_flatten(packed["sizes"]).to_numpy()
    left, right = (
        np.where(step == _INVALID_STEP, node[-1], node + step)
        for step in (left, left + right_delta)
    )
    forest = Trees(
        np.repeat(np.arange(len(sizes)), sizes),
        feature,
        threshold_or_value,
        left,
        right,
        threshold_or_value,
    )
    roots = np.where(sizes > 0, np.cumsum(sizes) - sizes, node[-1])
    return (
        forest,
        roots[pc.sort_indices(pc.list_flatten(packed["tree_ids"])).to_numpy()],
    )


def _aggregate_votes(forest: Trees, roots: np.ndarray, inputs: pa.Table) -> Columns:
    leaves = find_leaves(
        forest, to_matrix(inputs, MODEL_INPUTS), roots[:, None], np.arange(len(inputs))
    )
    values = np.broadcast_to(forest.value[leaves], (len(roots), len(inputs)))
    return {
        "n_trees": np.isfinite(values).sum(axis=0),
        "total": np.nansum(values, axis=0),
        "lowest": np.fmin.reduce(values),
        "highest": np.fmax.reduce(values),
    }


def average_votes(votes: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Derive ``prediction`` and ``predicted_return`` from final vote totals, keeping ``passthrough_cols`` and ``n_trees``."""
    # Clamp the mean so that rounding error cannot push it outside the range of leaf values.
    mean = F.least(F.greatest(F.try_divide("total", "n_trees"), "lowest"), "highest")
    scored = votes.select(*passthrough_cols, "n_trees", mean.alias("prediction"))
    return scored.withColumn(
        "predicted_return", F.try_divide("prediction", "close") - 1
    )


def predict(
    features: DataFrame,
    trees: DataFrame,
    keep: Sequence[str] = (),
    trees_per_task: int = TREES_PER_TASK,
) -> DataFrame:
    """Score feature rows with the mean prediction of their symbol's trees, skipping traversals that hit an invalid node.

    Returns symbol, date, close, the ``keep`` columns, ``n_trees``, ``prediction`` and ``predicted_return``,
    for symbols that have trees. Forests too large for one task are scored in blocks and the results merged.
    """

    def score_block(inputs: pa.Table, block: pa.Table) -> Columns:
        if not len(block):
            return {"symbol": inputs["symbol"][:0]}
        inputs = inputs.sort_by("date")
        return {name: inputs[name] for name in passthrough_cols} | _aggregate_votes(
            *_unpack_trees(block), inputs
        )

    def score_groups(
        inputs: DataFrame, forests: DataFrame, key: list[str]
    ) -> DataFrame:
        schema = f"{features.select(passthrough_cols).schema.toDDL()}, {VOTES_SCHEMA}"
        return map_cogroups(
            repartition_by_keys(inputs, key),
            repartition_by_keys(pack_trees(forests, key), key),
            key,
            score_block,
            schema,
        )

    passthrough_cols = [*BAR_KEY, "close", *keep]
    scoring_inputs = features.select(*dict.fromkeys([*passthrough_cols, *MODEL_INPUTS]))
    if not has_group_larger_than(trees, ["symbol"], trees_per_task):
        votes = score_groups(scoring_inputs, trees, ["symbol"])
    else:
        blocks = assign_blocks(trees, ["symbol"], "tree_id", trees_per_task)
        key = ["symbol", "block"]
        replicated = skew_join(
            blocks.select(key).distinct(),
            scoring_inputs,
            ["symbol"],
            rows_per_task=HISTORIES_PER_TASK,
        )
        merge_fns = {
            "n_trees": F.sum,
            "total": F.sum,
            "lowest": F.min,
            "highest": F.max,
        }
        votes = (
            score_groups(replicated, blocks, key)
            .groupBy(passthrough_cols)
            .agg(*(fn(name).alias(name) for name, fn in merge_fns.items()))
        )
    return average_votes(votes, passthrough_cols)


def summarize_forests(trees: DataFrame) -> DataFrame:
    """Return ``n_trees`` and the latest ``trained_through`` date for each symbol."""
    return trees.groupBy("symbol").agg(
        F.count("*").alias("n_trees"), F.max("trained_through").alias("trained_through")
    )


def with_model_age(df: DataFrame, trees: DataFrame) -> DataFrame:
    """Add ``age``, the number of days since the symbol's training cutoff. Symbols without trees are dropped."""
    cutoffs = summarize_forests(trees).select("symbol", "trained_through")
    return (
        df.join(cutoffs, "symbol")
        .withColumn("age", F.datediff("date", "trained_through"))
        .drop("trained_through")
    )


def plan_model_maintenance(
    features: DataFrame, trees: DataFrame, stale_after: int = _STALE_AFTER_ROWS
) -> DataFrame:
    """Count each symbol's rows since training (``n_new``) and decide whether to create, replace, keep or skip its forest."""
    is_new = F.isnotnull("date") & (
        F.isnull("trained_through") | (F.col("date") > F.col("trained_through"))
    )
    n_new = F.count_if(is_new)
    has_trees = F.isnotnull("trained_through")
    action = F.when(
        has_trees, F.when(n_new >= stale_after, "replaced").otherwise("kept")
    ).otherwise(F.when(n_new >= MIN_ROWS, "created").otherwise("skipped"))
    joined = features.select(BAR_KEY).join(summarize_forests(trees), "symbol", "full")
    actions = joined.groupBy("symbol", "trained_through").agg(
        n_new.alias("n_new"), action.alias("action")
    )
    return actions.drop("trained_through")


def compute_out_of_sample_errors(features: DataFrame, trees: DataFrame) -> DataFrame:
    """Compute MSE, MAE and R2 for each symbol's forest on rows after its training cutoff."""
    scored = predict(
        with_model_age(features, trees).filter(F.col("age") > 0), trees
    ).filter(F.isnotnull("prediction"))
    return scored.groupBy("symbol").agg(
        F.count("*").alias("n_rows"), *regression_metrics("close", "prediction")
    )


def compute_errors_by_age(features: DataFrame, trees: DataFrame) -> DataFrame:
    """Compute the median relative error of the forests and the 20-bar SMA baseline per 30-day model age band."""
    age_band = F.greatest(F.ceil(F.col("age") / _AGE_BAND_DAYS), F.lit(0)).cast("int")
    inputs = with_model_age(features.filter(F.col("close") > 0), trees).withColumn(
        "age_band", age_band
    )
    errors = materialize(
        predict(inputs, trees, keep=["age_band", "sma_20"])
        .filter(F.isnotnull("prediction"))
        .select(
            "age_band",
            "symbol",
            F.abs("predicted_return").alias("forest"),
            F.abs(F.try_divide("sma_20", "close") - 1).alias("baseline"),
        )
    )
    return (
        errors.groupBy("age_band")
        .agg(
            F.count("*").alias("n_rows"), F.count_distinct("symbol").alias("n_symbols")
        )
        .join(
            compute_medians(errors, ["age_band"], "forest", "median_error"), "age_band"
        )
        .join(
            compute_medians(errors, ["age_band"], "baseline", "baseline_error"),
            "age_band",
        )
    )


def importances(trees: DataFrame) -> DataFrame:
    """Compute each feature's share of the squared-error reduction per symbol, averaged over trees that have splits."""
    is_valid_split = F.col("feature").isin(MODEL_INPUTS) & (finite_or_null("gain") > 0)
    splits = trees.select(
        "symbol", "tree_id", F.inline_outer(F.arrays_zip("nodes.feature", "nodes.gain"))
    )
    per_tree = (
        splits.withColumn("gain", F.when(is_valid_split, F.col("gain")))
        .groupBy("symbol", "tree_id")
        .agg(
            F.sum("gain").alias("total"),
            *(
                F.sum(F.when(F.col("feature") == name, F.col("gain"))).alias(name)
                for name in MODEL_INPUTS
            ),
        )
    )
    shares = (
        F.try_divide(F.sum(F.col(name) / F.col("total")), F.count("total")).alias(name)
        for name in MODEL_INPUTS
    )
    return (
        per_tree.groupBy("symbol")
        .agg(F.count("total").alias("n_trees"), *shares)
        .unpivot(["symbol", "n_trees"], MODEL_INPUTS, "feature", "importance")
        .select("symbol", "feature", "n_trees", "importance")
        .fillna(0.0, "importance")
    )
