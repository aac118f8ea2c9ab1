"""Run NumPy functions inside Spark tasks, using Arrow for data transfer."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise, tee
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.runtime import task_count

# A function's output keyed by column name: equal-length arrays, or scalars that are repeated for every row.
# NaN values and missing columns become null, and a matrix becomes an array column.
Columns = dict[str, Any]

_COMPACTION_THRESHOLD_ROWS = 200_000


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` across the whole cluster, regardless of data size."""
    return df.repartition(task_count(df.sparkSession), *keys)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group, which must be bounded in size. Output columns are ``keys``, then ``schema``."""
    output_schema = StructType(
        [*df.select(*keys).schema, *StructType.fromDDL(schema)]
    ).toNullable()
    arrow_schema = to_arrow_schema(output_schema)

    def process_group(group: pa.Table) -> pa.Table:
        return to_arrow_table(
            {key: group[key][0] for key in keys} | func(group), arrow_schema
        )

    return df.groupBy(*keys).applyInArrow(process_group, output_schema)


def map_group_stream(
    df: DataFrame,
    key: str,
    func: Callable[[Iterator[pa.Table]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like ``map_groups`` after ``repartition_by_keys``, for a ``func`` that benefits from batching groups.

    ``func`` receives an iterator over a partition's groups and must yield one result per group, in order.
    """
    output_schema = StructType(
        [*df.select(key).schema, *StructType.fromDDL(schema)]
    ).toNullable()
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups, input_groups = tee(_iter_groups(batches, key))
        for group, result in zip(groups, func(input_groups), strict=True):
            yield from to_arrow_table(
                {key: group[key][0]} | result, arrow_schema
            ).to_batches()

    return (
        repartition_by_keys(df, [key])
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, output_schema)
    )


def flat_map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func``, which yields output chunks, to each bounded group. ``keys`` are not added to the output."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in func(pa.Table.from_batches(batches)):
            yield from to_arrow_table(chunk, arrow_schema).to_batches()

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup both sides by ``keys`` and apply ``func``. Each side's group must be bounded in size."""
    output_schema = StructType.fromDDL(schema).toNullable()
    arrow_schema = to_arrow_schema(output_schema)
    # toDF assigns new expression IDs, which avoids ambiguous columns when both sides share lineage.
    cogrouped = (
        left.toDF(*left.columns)
        .groupBy(*keys)
        .cogroup(right.toDF(*right.columns).groupBy(*keys))
    )
    return cogrouped.applyInArrow(
        lambda lhs, rhs: to_arrow_table(func(lhs, rhs), arrow_schema), output_schema
    )


def map_slices(
    df: DataFrame,
    func: Callable[[pa.Table], Columns],
    schema: str,
    batch_size: int = 256,
) -> DataFrame:
    """Apply ``func`` to batches of up to ``batch_size`` rows, with no grouping guarantees."""
    return flat_map_batches(df, lambda table: [func(table)], schema, batch_size)


def flat_map_batches(
    df: DataFrame,
    func: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
    batch_size: int,
) -> DataFrame:
    """Apply ``func``, which yields output chunks, to batches of up to ``batch_size`` rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in iter_slices(batches, batch_size):
            for chunk in func(table):
                yield from to_arrow_table(chunk, arrow_schema).to_batches()

    return df.mapInArrow(process_partition, schema)


def reduce_batches(
    chunks: Iterable[Columns],
    reducer: Callable[[pa.Table], Columns],
    arrow_schema: pa.Schema,
) -> Iterator[Columns]:
    """Reduce ``chunks`` to one by repeatedly applying ``reducer`` to its last result plus newly buffered chunks."""
    buffer = []
    n_rows = 0
    threshold = _COMPACTION_THRESHOLD_ROWS
    for chunk in chunks:
        buffer.append(to_arrow_table(chunk, arrow_schema))
        n_rows += len(buffer[-1])
        if n_rows > threshold:
            buffer = [to_arrow_table(reducer(pa.concat_tables(buffer)), arrow_schema)]
            n_rows = len(buffer[0])
            threshold = _COMPACTION_THRESHOLD_ROWS + 2 * len(buffer[0])
    if n_rows:
        yield reducer(pa.concat_tables(buffer))


def layout_of(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def iter_slices(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.Table]:
    """Rebatch a partition into tables of ``batch_size`` rows. The last table may have fewer."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        while len(table) >= batch_size:
            yield table.slice(0, batch_size)
            table = table.slice(batch_size)
        pending = table.to_batches() if len(table) else []
    if pending:
        yield pa.Table.from_batches(pending)


def to_arrow_table(columns: Columns, arrow_schema: pa.Schema) -> pa.Table:
    """Convert ``columns`` to an Arrow table with exactly the given schema."""
    array_types = (np.ndarray, pa.Array, pa.ChunkedArray)
    n_rows = next(
        (len(values) for values in columns.values() if isinstance(values, array_types)),
        1,
    )

    def to_arrow_array(values: Any, dtype: pa.DataType) -> pa.Array | pa.ChunkedArray:
        if isinstance(values, np.ndarray) and values.ndim == 2:
            values = pa.ListArray.from_arrays(
                np.arange(len(values) + 1) * values.shape[1], values.ravel()
            )
        elif isinstance(values, np.ndarray):
            values = pa.array(values, from_pandas=True)
        elif isinstance(values, pa.Scalar):
            values = pa.repeat(values, n_rows)
        elif not isinstance(values, array_types):
            values = pa.repeat(pa.scalar(values, dtype, from_pandas=True), n_rows)
        return values if values.type == dtype else values.cast(dtype)

    return pa.Table.from_arrays(
        [to_arrow_array(columns.get(field.name), field.type) for field in arrow_schema],
        schema=arrow_schema,
    )


def to_dataframe(
    spark: SparkSession, columns: Columns, schema: StructType
) -> DataFrame:
    """Convert ``columns`` to a DataFrame with the given schema."""
    return spark.createDataFrame(
        to_arrow_table(columns, to_arrow_schema(schema)), schema
    )


def create_literal_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few literal rows. Using Arrow embeds them in the plan and avoids Python tasks."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def to_matrix(table: pa.Table, column_names: Sequence[str]) -> np.ndarray:
    """Stack the named columns into a NumPy matrix with one row per table row."""
    return np.column_stack([table[name].to_numpy() for name in column_names])


def _iter_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Yield one table per key value from a partition that is already sorted by ``key``."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch]).combine_chunks()
        group_starts = [
            0,
            *pc.run_end_encode(table[key].combine_chunks()).run_ends.to_pylist()[:-1],
        ]
        yield from (table[start:end] for start, end in pairwise(group_starts))
        pending = table[group_starts[-1] :].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)
