"""Audit document filters: count the documents, and labelled documents, each filter removes in every filter order.

The texts are scanned once, and each filter writes a table of the ids that fail it. The documents that pass a prefix
of an order depend only on its set of filters, so five filters need 32 prefixes rather than 600 steps. All id tables
are co-partitioned, so the prefixes go through the same anti and semi joins without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from itertools import permutations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.operators.arrow import create_literal_dataframe, repartition_by_keys
from tickerloom.operators.skew import skew_join_with_counts, skew_join
from tickerloom.runtime import run_concurrently, materialize_parquet
from tickerloom.sources.folders import Output

# The report has n! * n rows per part, and the only broadcast table also has n! * n rows.
MAX_FILTERS = 7

_STEP_KEY = ["part", "prefix", "filter_no"]


class Filter(NamedTuple):
    """A filter that evaluates ``measure`` for each document. By default, a document fails if the result is true.

    Filters that compare documents override ``failing``, which selects the failures from the stored rows of ``id``,
    ``doc_id`` and ``measure``.
    """

    name: str
    measure: Column
    failing: Callable[[DataFrame], DataFrame] = lambda df: df.filter("measure")


class AuditTables(NamedTuple):
    """Every document's ``id``, ``doc_id`` and ``part``, and the failing ids keyed by filter name."""

    documents: DataFrame
    failures: Mapping[str, DataFrame]


def make_duplicate_filter(name: str, text: Column) -> Filter:
    """Build a filter that fails a document if another with a smaller ``doc_id`` has the same text.

    This applies even if a different filter removes that other document.
    """

    def find_duplicates(df: DataFrame) -> DataFrame:
        hash_counts = df.groupBy("measure").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("n_copies")
        )
        duplicates = skew_join_with_counts(
            df,
            materialize_parquet(hash_counts.filter(F.col("n_copies") > 1)),
            ["measure"],
            "n_copies",
        )
        return duplicates.filter(F.col("doc_id") > F.col("first_id"))

    return Filter(name, F.unhex(F.sha2(text, 256)), find_duplicates)


def write_failures(
    documents: DataFrame,
    filters: Sequence[Filter],
    part: Column,
    folder: str | None = None,
) -> AuditTables:
    """Write ``audited_documents`` and one ``failing_<name>`` table per filter, by default to the shared folder.

    Every row gets a surrogate ``id``, so duplicate rows and null ids are all counted. Neither is flagged as a duplicate
    of itself, since that requires a smaller ``doc_id``. A null measure passes, and a null ``part`` becomes the empty
    string. Columns that no filter references are ignored.
    """
    names = [doc_filter.name for doc_filter in filters]
    output = Output(documents.sparkSession, folder)
    if not 0 < len(set(names)) == len(names) <= MAX_FILTERS:
        raise ValueError(
            f"An audit takes 1 to {MAX_FILTERS} filters with different names."
        )
    measures = [
        doc_filter.measure.alias(f"measure_{filter_no}")
        for filter_no, doc_filter in enumerate(filters)
    ]
    key_columns = F.monotonically_increasing_id().alias("id"), F.coalesce(
        part.cast("string"), F.lit("")
    ).alias("part")
    audited = output.publish(
        "audited_documents", documents.select("doc_id", *key_columns, *measures)
    )

    def write_failure_table(filter_no: int) -> DataFrame:
        df = audited.select(
            "id", "doc_id", F.col(f"measure_{filter_no}").alias("measure")
        )
        return output.publish(
            f"failing_{names[filter_no]}",
            filters[filter_no].failing(df).select("id", "doc_id"),
        )

    failures = run_concurrently(
        output.spark,
        *(partial(write_failure_table, filter_no) for filter_no in range(len(filters))),
    )
    return AuditTables(
        audited.select("id", "doc_id", "part"), dict(zip(names, failures))
    )


def get_passing_documents(
    tables: AuditTables, filter_names: Sequence[str]
) -> DataFrame:
    """Return the documents that pass all the named filters."""
    failures = (tables.failures[name] for name in filter_names)
    return reduce(
        lambda df, failed_ids: df.join(failed_ids, "id", "left_anti"),
        failures,
        tables.documents,
    )


def audit_orders(
    tables: AuditTables, labelled: Mapping[str, DataFrame], separator: str = ""
) -> DataFrame:
    """Return these document counts per ``part``, ``filter_order`` and ``step``, including zeros:

    - ``kept``: remaining after the step, and ``removed``: dropped by it;
    - ``redundant``: failing the step's filter but removed earlier, and ``unique_fails``: failing only that filter;
    - ``<label>_lost``: removed by the step, with a ``doc_id`` that appears at least once in ``labelled[label]``;
    - ``shapley``: removed by the step's filter, summed over all orders.

    ``filter_order`` is the filter names joined by ``separator``. Empty input returns no rows.
    """
    spark = tables.documents.sparkSession
    names = list(tables.failures)
    n_filters = len(names)
    loss_columns = [f"{label}_lost" for label in labelled]
    steps = [
        (
            separator.join(names[filter_no] for filter_no in order),
            step + 1,
            sum(1 << n for n in order[:step]),
            order[step],
        )
        for order in permutations(range(n_filters))
        for step in range(n_filters)
    ]
    steps = create_literal_dataframe(
        spark, steps, "filter_order string, step int, prefix int, filter_no int"
    )

    prefix_size = F.bit_count("prefix")
    filter_window = Window.partitionBy("part", "filter_no")
    n_orders = F.lit(
        [
            math.factorial(n) * math.factorial(n_filters - 1 - n)
            for n in range(n_filters)
        ]
    )[prefix_size]
    counts = _count_by_prefix(
        tables, dict(zip(loss_columns, labelled.values()))
    ).withColumns(
        {
            "unique_fails": F.sum(
                F.when(prefix_size == n_filters - 1, F.col("removed"))
            ).over(filter_window),
            "shapley": F.sum(n_orders * F.col("removed")).over(filter_window),
        }
    )
    return counts.join(F.broadcast(steps), ["prefix", "filter_no"]).select(
        "part",
        "filter_order",
        "step",
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        *loss_columns,
        "shapley",
    )


def _count_by_prefix(
    tables: AuditTables, labelled: Mapping[str, DataFrame]
) -> DataFrame:
    """Count documents per ``part``, ``prefix`` (a bitmask of applied filters) and possible next ``filter_no``."""
    filter_numbers = range(len(tables.failures))
    documents = tables.documents
    failures = [
        _repartition_by_id(table).withColumn("failed_no", F.lit(n))
        for n, table in enumerate(tables.failures.values())
    ]
    all_failures = repartition_by_keys(reduce(DataFrame.union, failures), ["other_id"])
    all_ids = repartition_by_keys(documents.select("id", "part"), ["id"])
    all_prefixes = F.explode(F.sequence(F.lit(0), F.lit(2 ** len(filter_numbers) - 1)))

    # Each filter doubles the number of prefixes; its failures are dropped from the prefixes that include it.
    passing = all_ids.withColumn("prefix", F.lit(0))
    for filter_no, failing in enumerate(failures):
        exploded = passing.withColumn(
            "prefix", F.explode(F.array("prefix", F.col("prefix") + (1 << filter_no)))
        )
        passing = _join_on_id(
            exploded, failing, "left_anti", _in_prefix(F.col("failed_no"))
        )

    def with_next_filter(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "filter_no", F.explode(F.lit(list(filter_numbers)))
        ).filter(~_in_prefix(F.col("filter_no")))

    # Use a range predicate: an equality would become part of the join key and force a repartition.
    fails_next = F.col("filter_no").between(F.col("failed_no"), F.col("failed_no"))
    step_input = with_next_filter(passing)
    removed = _join_on_id(step_input, all_failures, "left_semi", fails_next)
    unfiltered = with_next_filter(all_ids.withColumn("prefix", all_prefixes))
    failing = _join_on_id(unfiltered, all_failures, "left_semi", fails_next)
    rows_by_metric = {
        "kept": _join_on_id(step_input, all_failures, "left_anti", fails_next),
        "removed": removed,
        "redundant": _join_on_id(
            failing, all_failures, "left_semi", _in_prefix(F.col("failed_no"))
        ),
    }
    for metric, table in labelled.items():
        labelled_documents = skew_join(
            documents, table.select("doc_id").distinct(), ["doc_id"], "left_semi"
        )
        rows_by_metric[metric] = _join_on_id(
            removed, _repartition_by_id(labelled_documents), "left_semi", F.lit(True)
        )

    all_steps = with_next_filter(
        documents.select("part").distinct().withColumn("prefix", all_prefixes)
    )
    counts = [
        df.groupBy(_STEP_KEY).agg(F.count("*").alias(metric))
        for metric, df in rows_by_metric.items()
    ]
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), counts, all_steps
    )
    return unioned.groupBy(_STEP_KEY).agg(
        *(
            F.coalesce(F.sum(metric), F.lit(0)).alias(metric)
            for metric in rows_by_metric
        )
    )


def _repartition_by_id(df: DataFrame) -> DataFrame:
    return repartition_by_keys(df.select(F.col("id").alias("other_id")), ["other_id"])


def _join_on_id(
    df: DataFrame, ids: DataFrame, how: str, condition: Column
) -> DataFrame:
    return df.join(
        ids.hint("shuffle_hash"), (F.col("id") == F.col("other_id")) & condition, how
    )


def _in_prefix(filter_no: Column) -> Column:
    return F.getbit("prefix", filter_no) == 1
