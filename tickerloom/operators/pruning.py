"""Prune scans of a large stored table before comparing it with a small batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.skew import MAX_BROADCAST_ROWS


def prune_to_batch(
    stored: DataFrame, batch: DataFrame, key: Sequence[str], date_col: str = "date"
) -> DataFrame:
    """Return a superset of the stored rows whose ``key`` is in the materialized ``batch``.

    Equal keys must have equal dates, because the batch's date range is pushed down as a scan filter. A small
    batch's keys are also applied as a broadcast semi-join, so the later comparison does not shuffle the stored table.
    """
    n_rows, min_day, max_day = batch.agg(
        F.count("*"), F.unix_date(F.min(date_col)), F.unix_date(F.max(date_col))
    ).first()
    in_range = stored.filter(
        F.col(date_col).between(
            *(F.date_from_unix_date(F.lit(day)) for day in (min_day, max_day))
        )
    )
    if n_rows > MAX_BROADCAST_ROWS:
        return in_range
    batch_keys = F.broadcast(batch.select(F.struct(*key).alias("wanted")))
    return in_range.join(batch_keys, F.struct(*key) == F.col("wanted"), "left_semi")
