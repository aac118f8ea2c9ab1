"""Exact medians, ranks and lags within groups that may be too large for one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.operators.skew import skew_join
from tickerloom.runtime import materialize, task_count

# Maximum group size to sort in a single task.
SORTED_ROWS_PER_TASK = 1_000_000

_SKETCH_ACCURACY = 10_000
_MEDIAN_BAND = [0.5 - 3 / _SKETCH_ACCURACY, 0.5 + 3 / _SKETCH_ACCURACY]


def compute_medians(
    df: DataFrame, period_cols: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Compute the exact median of a finite ``column`` per period as ``output_col``. Scans ``df`` twice.

    ``period_cols`` must be calendar units, such as days or months, because one row per period is
    broadcast. A quantile sketch first finds a narrow band around each median. Values outside the band
    are only counted, so about one value in a thousand reaches a period's final task.
    """
    period_cols = list(period_cols)
    value = F.col(column)
    infinity = float("inf")
    non_null = df.select(*period_cols, column).filter(value.isNotNull())
    bands = non_null.groupBy(period_cols).agg(
        F.percentile_approx(value, _MEDIAN_BAND, _SKETCH_ACCURACY).alias("band")
    )
    banded = (
        F.when(value < F.col("band")[0], -infinity)
        .when(value > F.col("band")[1], infinity)
        .otherwise(value)
    )
    counts = (
        non_null.join(F.broadcast(bands), period_cols)
        .groupBy(*period_cols, banded.alias(column))
        .count()
    )

    window = Window.partitionBy(period_cols)
    cumulative_counts = counts.withColumns(
        {
            "through": F.sum("count").over(window.orderBy(column)),
            "half": F.sum("count").over(window) / 2,
        }
    )
    median_rows = cumulative_counts.filter(
        F.col("half").between(F.col("through") - F.col("count"), F.col("through"))
    )
    finite_value = F.when(F.abs(value) < infinity, value).otherwise(
        F.raise_error(f"No finite median of {column}")
    )
    return median_rows.groupBy(period_cols).agg(F.avg(finite_value).alias(output_col))


def with_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    rows_per_task: int = SORTED_ROWS_PER_TASK,
) -> DataFrame:
    """Add ``<column>_rank`` within the group for each non-null column; ties get their average rank.

    Group sizes are computed eagerly, so ``df`` should be materialized. If any group is too large to sort
    in one task, ranks are computed across range partitions.
    """
    group_cols = list(group_cols)
    n_groups, n_rows, largest_group = (
        df.groupBy(group_cols)
        .count()
        .agg(F.count("*"), F.sum("count"), F.max("count"))
        .first()
    )
    if (largest_group or 0) <= rows_per_task:
        # A task buffers its rows once per sort column, which Spark cannot infer from the input size.
        n_tasks = min(math.ceil((n_rows or 0) * len(columns) / rows_per_task), n_groups)
        if n_tasks > 1:
            df = df.repartitionByRange(
                max(n_tasks, task_count(df.sparkSession)), *group_cols
            )
        windows = {
            column: Window.partitionBy(group_cols).orderBy(column) for column in columns
        }
        return df.withColumns(
            {
                f"{column}_rank": (F.rank().over(window) + F.count("*").over(window))
                / 2
                for column, window in windows.items()
            }
        )
    for column in columns:
        df = materialize(
            skew_join(
                df, _rank_distinct_values(df, group_cols, column), [*group_cols, column]
            )
        )
    return df


def with_previous_row(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    largest_group: int,
    rows_per_task: int = SORTED_ROWS_PER_TASK,
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's non-group columns. ``order_col`` must be unique per group.

    ``largest_group`` is the caller's upper bound on group size. If it exceeds ``rows_per_task``, groups are
    range-partitioned into slices, and each slice's first row takes its lag from the previous slice's last row.
    """
    group_cols = list(group_cols)
    row_struct = F.struct(
        order_col,
        *(name for name in df.columns if name not in [*group_cols, order_col]),
    )
    if largest_group <= rows_per_task:
        return df.withColumn(
            "previous",
            F.lag(row_struct).over(Window.partitionBy(group_cols).orderBy(order_col)),
        )

    sliced = with_range_slices(df, [*group_cols, order_col])
    boundary_rows = (
        sliced.groupBy(*group_cols, "slice")
        .agg(F.max(row_struct).alias("last"))
        .select(
            *group_cols,
            "slice",
            F.lag("last")
            .over(Window.partitionBy(group_cols).orderBy("slice"))
            .alias("handed_on"),
        )
    )
    lag_in_slice = F.lag(row_struct).over(
        Window.partitionBy(*group_cols, "slice").orderBy(order_col)
    )
    return sliced.join(boundary_rows, [*group_cols, "slice"]).select(
        *df.columns, F.coalesce(lag_in_slice, "handed_on").alias("previous")
    )


def with_range_slices(df: DataFrame, order_cols: list[str]) -> DataFrame:
    """Add the range partition ID as ``slice``. Range bounds are sampled, so materialize the result to keep them stable."""
    partitioned = df.repartitionByRange(task_count(df.sparkSession), *order_cols)
    return materialize(partitioned.withColumn("slice", F.spark_partition_id()))


def _rank_distinct_values(
    df: DataFrame, group_cols: list[str], column: str
) -> DataFrame:
    sliced = with_range_slices(
        df.groupBy(*group_cols, column).agg(F.count("*").alias("ties")),
        [*group_cols, column],
    )
    slice_offset = F.sum("size").over(
        Window.partitionBy(group_cols).orderBy("slice")
    ) - F.col("size")
    offsets = (
        sliced.groupBy(*group_cols, "slice")
        .agg(F.sum("ties").alias("size"))
        .withColumn("earlier", slice_offset)
    )
    max_rank = F.col("earlier") + F.sum("ties").over(
        Window.partitionBy(*group_cols, "slice").orderBy(column)
    )
    avg_rank = max_rank - (F.col("ties") - 1) / 2
    return sliced.join(offsets, [*group_cols, "slice"]).select(
        *group_cols, column, avg_rank.alias(f"{column}_rank")
    )
