"""Deduplicate the append-only price table into one bar per symbol and day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.columns import (
    BAR_COLUMNS,
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    LINEAGE_COLUMNS,
    PRICE_COLUMNS,
)
from tickerloom.functions.values import parse_iso_date, finite_or_null
from tickerloom.operators.skew import MAX_BROADCAST_ROWS, broadcast_or_skew_join
from tickerloom.runtime import estimate_sort_partitions

_MAX_PUSHDOWN_SYMBOLS = 1_000


def filter_symbols(
    prices: DataFrame,
    requested: DataFrame,
    max_pushdown_symbols: int = _MAX_PUSHDOWN_SYMBOLS,
) -> DataFrame:
    """Filter to the ``requested`` symbols, using predicate pushdown for a short list and a semi join otherwise."""
    symbols = requested.select("symbol").distinct()
    symbol_list = [row.symbol for row in symbols.take(max_pushdown_symbols + 1)]
    if len(symbol_list) <= max_pushdown_symbols:
        return prices.filter(F.col("symbol").isin(symbol_list))
    return broadcast_or_skew_join(
        prices, symbols, ["symbol"], "left_semi", MAX_BROADCAST_ROWS
    )


def parse_price_rows(prices: DataFrame) -> DataFrame:
    """Parse the dates of raw price rows, replacing invalid dates and non-finite prices with null."""
    return prices.withColumns(
        {
            "date": parse_iso_date("date"),
            **{name: finite_or_null(name) for name in PRICE_COLUMNS},
        }
    )


def get_invalid_date_rows(prices: DataFrame) -> DataFrame:
    """Return the raw price rows that cannot become bars because their date is invalid."""
    return prices.filter(parse_iso_date("date").isNull())


def deduplicate_by_precedence(
    df: DataFrame, keys: Sequence[str] = tuple(BAR_KEY)
) -> DataFrame:
    """Keep one parsed row per key, preferring the best-ranked feed, then the earliest load, then the lowest values.

    Spark also applies the window group limit before the shuffle, so a repeatedly reloaded symbol shuffles
    only one row per day and input partition.
    """
    precedence = Window.partitionBy(*keys).orderBy(
        *LINEAGE_COLUMNS, *(F.asc_nulls_last(name) for name in BAR_VALUE_COLUMNS)
    )
    valid_rows = df.filter(F.isnotnull("date")).select(*BAR_COLUMNS, *LINEAGE_COLUMNS)
    return (
        valid_rows.withColumn("place", F.row_number().over(precedence))
        .filter(F.col("place") == 1)
        .drop("place")
    )


def daily_bars(prices: DataFrame) -> DataFrame:
    """Return one bar per symbol and valid date in the raw price table."""
    return deduplicate_by_precedence(parse_price_rows(prices)).select(BAR_COLUMNS)


def collapse_duplicates(prices: DataFrame) -> DataFrame:
    """Deduplicate identical rows per feed, keeping the first load and summing ``n_copies`` (null counts as 1).

    The aggregation sorts rows, so the stored ``prices`` first go into bounded partitions that colocate duplicates.
    """
    repartitioned = prices.repartition(
        estimate_sort_partitions(prices), *BAR_KEY, "source_rank", "volume"
    )
    first_load = F.min(F.struct("ingest_seq", "loaded_at")).alias("first")
    deduplicated = repartitioned.groupBy(*BAR_COLUMNS, "source_rank").agg(
        first_load, F.sum(F.coalesce("n_copies", F.lit(1))).alias("n_copies")
    )
    return deduplicated.select(*BAR_COLUMNS, "source_rank", "first.*", "n_copies")


def get_bar_keys(prices: DataFrame) -> DataFrame:
    """Return the symbol and date of each daily bar, without having to rank duplicates."""
    return (
        prices.select("symbol", parse_iso_date("date").alias("date"))
        .filter(F.isnotnull("date"))
        .distinct()
    )


def get_merge_changes(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Return the bars to merge with their ``action``: inserts for new days, updates from a better-ranked feed."""
    incoming = deduplicate_by_precedence(
        fetched.withColumns({name: finite_or_null(name) for name in PRICE_COLUMNS})
    )
    existing = stored.select(*BAR_KEY, F.col("source_rank").alias("held_rank"))
    action = F.when(F.isnull("held_rank"), "inserted").when(
        F.col("source_rank") < F.col("held_rank"), "updated"
    )
    compared = incoming.join(existing, BAR_KEY, "left").select(
        *BAR_COLUMNS, "source_rank", action.alias("action")
    )
    return compared.filter(F.isnotnull("action"))


def get_bars_to_upsert(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return incoming bars that are new or outrank the stored bar, as ordered by ``deduplicate_by_precedence``."""
    existing = stored.select(*BAR_KEY, _precedence().alias("held"))
    return (
        incoming.join(existing, BAR_KEY, "left")
        .filter(F.isnull("held") | (_precedence() < F.col("held")))
        .drop("held")
    )


def get_latest_rows(df: DataFrame) -> DataFrame:
    """Return the most recent row for each symbol."""
    row_number = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("date"))
    )
    return df.withColumn("place", row_number).filter(F.col("place") == 1).drop("place")


def _precedence() -> Column:
    nulls_last = (
        field
        for name in BAR_VALUE_COLUMNS
        for field in (F.isnull(name).alias(f"no_{name}"), F.col(name))
    )
    return F.struct(*LINEAGE_COLUMNS, *nulls_last)
