"""Sum large per-partition vectors by tree aggregation, so that neither the driver nor any task receives them all."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CHUNK_SIZE = 2**14
_CHUNKS_PER_GROUP = 128
_CHUNK_SCHEMA = "source int, start bigint, numbers array<double>"


def tree_sum_vectors(
    df: DataFrame,
    sum_partition: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
    fan_in: int = _CHUNKS_PER_GROUP,
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``sum_partition`` computes from each partition's batches.

    The vectors are split into chunks and reduced level by level, with at most ``fan_in`` chunks per group.
    Pass a materialized DataFrame, since its partitions are counted first.
    """

    def emit_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum_partition(batches).astype(np.float64).ravel()
        if partial_sum.any():
            offsets = np.arange(0, size, _CHUNK_SIZE)
            yield pa.record_batch(
                {
                    "start": offsets,
                    "numbers": pa.ListArray.from_arrays([*offsets, size], partial_sum),
                }
            )

    def sum_chunks(chunks: pa.Table) -> pa.Table:
        values = (
            chunks.sort_by("source")["numbers"].combine_chunks().flatten().to_numpy()
        )
        parent_id = pa.array([chunks["source"][0].as_py() // fan_in], pa.int32())
        return pa.table(
            [
                parent_id,
                chunks["start"][:1],
                [values.reshape(len(chunks), -1).sum(axis=0)],
            ],
            column_names,
        )

    column_names = ["source", "start", "numbers"]
    chunks = df.mapInArrow(
        emit_chunks, "start bigint, numbers array<double>"
    ).withColumn("source", F.spark_partition_id())
    n_sources = df.rdd.getNumPartitions()
    while n_sources > 1:
        grouped = chunks.withColumn("group", F.floor(F.col("source") / fan_in)).groupBy(
            "group", "start"
        )
        chunks, n_sources = grouped.applyInArrow(sum_chunks, _CHUNK_SCHEMA), -(
            -n_sources // fan_in
        )

    total = np.zeros(size)
    collected = chunks.toArrow()
    for offset, chunk in zip(collected["start"].to_pylist(), collected["numbers"]):
        total[offset : offset + len(chunk)] = chunk.values.to_numpy()
    return total
