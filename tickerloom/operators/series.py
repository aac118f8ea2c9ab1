"""Pack return histories into one row per symbol for pairwise and grouped computations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.skew import HISTORIES_PER_TASK, skew_join

MEMBERS_PER_BLOCK = 256


def pack_series(
    returns: DataFrame, key: str = "symbol", value: str = "ret"
) -> DataFrame:
    """Collect dates and values into one ``series`` struct per ``key``. The number of calendar days bounds row size."""
    observations = F.col("days")
    return (
        returns.groupBy(key)
        .agg(F.collect_list(F.struct("date", value)).alias("days"))
        .select(
            key,
            F.struct(
                observations["date"].alias("dates"), observations[value].alias("values")
            ).alias("series"),
        )
    )


def explode_series(df: DataFrame) -> DataFrame:
    """Explode each ``series`` into rows of ``date`` and ``ret``."""
    exploded = df.select("*", F.posexplode("series.dates").alias("place", "date"))
    return exploded.withColumn("ret", F.get("series.values", "place")).drop(
        "series", "place"
    )


def with_series(
    df: DataFrame,
    packed_series: DataFrame,
    how: str = "inner",
    suffix: str = "",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Join the packed history of ``symbol<suffix>`` as ``series<suffix>``. See ``skew_join`` for ``keys``."""
    renamed_series = packed_series.select(
        F.col("symbol").alias(f"symbol{suffix}"),
        F.col("series").alias(f"series{suffix}"),
    )
    return skew_join(
        df, renamed_series, [f"symbol{suffix}"], how, HISTORIES_PER_TASK, keys
    )


def with_pair_series(pairs: DataFrame, packed_series: DataFrame) -> DataFrame:
    """Add ``series_a`` and ``series_b`` to materialized symbol pairs, dropping pairs that lack either."""
    return with_series(
        with_series(pairs, packed_series, suffix="_a"),
        packed_series,
        suffix="_b",
        keys=pairs,
    )
