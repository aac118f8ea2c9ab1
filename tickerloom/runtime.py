"""Spark runtime helpers for session setup, checkpointing and parallelism."""

from __future__ import annotations

import math
import tempfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
# Row groups are the unit of read parallelism, and rows containing entire trees or text bodies are large.
ROW_GROUP_BYTES = 32 * 2**20
ROWS_PER_SORT = 500_000


def build_session(name: str, settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. The default settings do not affect results."""
    return (
        SparkSession.builder.appName(name)
        .config(map=SESSION_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, shared by all executors.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tickerloom-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_parquet(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Like ``materialize``, but use Parquet for column pruning and accurate size statistics.

    Use this for iterative self-joins. A checkpoint retains its plan's size estimate, which each join
    multiplies until computing the estimate alone takes minutes.
    """
    spark = rows.sparkSession
    path = f"{get_shared_folder(spark)}/rows-{uuid4().hex}"
    rows.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
        path, partitionBy=partition_cols or None
    )
    return spark.read.schema(rows.schema).parquet(path)


def task_count(spark: SparkSession) -> int:
    """Return the partition count for a CPU-bound stage, whose cost Spark cannot infer from input size.

    A cluster may scale up to ``spark.sql.shuffle.partitions``, while local mode is limited by its core count.
    """
    cores = spark.sparkContext.defaultParallelism
    num_partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), cores)
    return min(num_partitions, 2 * cores) if is_local(spark) else num_partitions


def estimate_sort_partitions(rows: DataFrame) -> int:
    """Estimate sort partitions from the row count, since compressed size is a poor proxy for memory use."""
    return max(math.ceil(rows.count() / ROWS_PER_SORT), 1)


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run independent Spark actions concurrently, all at once by default, and return their results in order."""
    with ThreadPoolExecutor(at_once or len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
