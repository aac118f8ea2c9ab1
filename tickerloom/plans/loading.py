"""Exactly-once ingestion of feed responses across multiple output tables."""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.columns import BAR_COLUMNS, LINEAGE_COLUMNS
from tickerloom.functions.values import parse_iso_date
from tickerloom.runtime import run_concurrently, materialize
from tickerloom.sources import feeds
from tickerloom.sources.folders import Output
from tickerloom.sources.tables import Table

PRICE_TABLE = "stock_prices"
LOAD_LOG = "load_log"


def iter_pending_loads(
    responses: DataFrame, output: Output, final_table: Table
) -> Iterator[tuple[str, DataFrame]]:
    """Yield the commit label and responses of each pending load. The caller must finish one before requesting the next.

    A load first records which responses it covers, and is complete once its label is committed to ``final_table``.
    An interrupted load is retried with the same label and responses, so tables that already committed it skip it.
    """
    claims_table = output.table(f"{final_table.name}_claims")

    def get_claimed_load(label: str) -> tuple[str, DataFrame]:
        return label, responses.join(
            claims_table.read().filter(F.col("load") == label),
            feeds.RESPONSE_KEY,
            "left_semi",
        )

    unclaimed_keys = responses.select(feeds.RESPONSE_KEY)
    previous_labels = claims_table.labels()
    if previous_labels:
        if previous_labels[-1] not in final_table.labels():
            yield get_claimed_load(previous_labels[-1])
        unclaimed_keys = unclaimed_keys.join(
            claims_table.read(), feeds.RESPONSE_KEY, "left_anti"
        )
        if unclaimed_keys.isEmpty():
            return
    label = f"load-{uuid4().hex}"
    claims_table.append(unclaimed_keys.withColumn("load", F.lit(label)), label)
    yield get_claimed_load(label) if previous_labels else (label, responses)


def quarantine(
    responses: DataFrame, lines: DataFrame, output: Output, label: str
) -> None:
    """Append a load's unusable responses and invalid lines to the quarantine tables, with rejection reasons."""
    run_concurrently(
        output.spark,
        lambda: output.table("quarantined_responses").append(
            feeds.skipped_responses(responses), label
        ),
        lambda: output.table("quarantined_lines").append(feeds.bad_lines(lines), label),
    )


def append_load(responses: DataFrame, output: Output, label: str) -> None:
    """Append a load's valid rows to the price table, quarantine the rest, then log its responses."""
    lines = materialize(feeds.parse_lines(responses))
    valid_df = feeds.good_rows(lines).withColumns(
        {"date": F.col("date").cast("string"), "loaded_at": F.localtimestamp()}
    )
    run_concurrently(
        output.spark,
        lambda: output.table(PRICE_TABLE).append(
            valid_df.sortWithinPartitions("symbol"), label
        ),
        lambda: quarantine(responses, lines, output, label),
    )
    output.table(LOAD_LOG).append(feeds.load_log(responses, lines), label)


def collect(responses: DataFrame, output: Output) -> DataFrame:
    """Incrementally load new responses into the price table, and return the table with parsed dates."""
    for label, pending_responses in iter_pending_loads(
        responses, output, output.table(LOAD_LOG)
    ):
        append_load(pending_responses, output, label)
    return (
        output.table(PRICE_TABLE)
        .read()
        .withColumn("date", parse_iso_date("date"))
        .select(*BAR_COLUMNS, *LINEAGE_COLUMNS)
    )
