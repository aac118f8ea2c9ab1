"""Micro-batch processing with idempotent table writes.

These jobs accept arbitrarily late data, so there is no watermark for Spark to evict state by. State
is kept in persisted tables instead. Every write is labeled with its batch, so a batch replayed after
a restart skips the tables it has already committed to. Any state table that a batch compares against
is written last, so the replay computes the same rows.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from tickerloom.sources.folders import Output
from tickerloom.sources.tables import Table


class Pace(NamedTuple):
    """Trigger settings: available-now by default, or processing-time if ``every`` is set, e.g. to '1 minute'."""

    files_per_batch: int = 10_000
    every: str | None = None


AVAILABLE_NOW = Pace()


def run_stream(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, str], None],
    output: Output,
    result_table: Table,
    config: Pace,
) -> DataFrame:
    """Call ``batch_handler(df, label)`` per micro-batch, resuming from the checkpoint, then read ``result_table``."""
    trigger = (
        {"processingTime": config.every} if config.every else {"availableNow": True}
    )

    def process_batch(batch_df: DataFrame, batch_id: int | str) -> None:
        batch_handler(batch_df, f"{result_table.name}-{batch_id}")

    query = (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{output.path}/{result_table.name}_progress")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not result_table.exists():
        process_batch(output.spark.createDataFrame([], stream.schema), "empty")
    return result_table.read()
