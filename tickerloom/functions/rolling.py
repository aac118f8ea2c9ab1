"""Rolling window functions over a symbol's bars. Window sizes are measured in bars, not days."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from tickerloom.functions.values import finite_or_null


def history(*extra_partition_columns: str) -> WindowSpec:
    """Return a per-symbol window ordered by date. With one row per day, the date range bounds partition size."""
    return Window.partitionBy("symbol", *extra_partition_columns).orderBy("date")


def rolling_aggregate(
    agg_func: Callable[[str], Column], column: str, n_bars: int, window: WindowSpec
) -> Column:
    """Apply ``agg_func`` to the last ``n_bars`` values, returning null if any are missing."""
    frame = window.rowsBetween(1 - n_bars, Window.currentRow)
    return F.when(F.count(column).over(frame) == n_bars, agg_func(column).over(frame))


def lag_diff(column: str, window: WindowSpec) -> Column:
    """Return the difference from the previous bar."""
    return F.col(column) - F.lag(column).over(window)


def simple_return(column: str, window: WindowSpec) -> Column:
    """Compute the return since the previous non-null price. Missing prices are forward-filled."""
    previous_price = F.last(column, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return finite_or_null(
        F.try_divide(F.coalesce(column, previous_price), previous_price) - 1
    )
