"""Epoch-aligned tumbling windows on event time or arrival time, and aggregations over them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    row_number,
    sort_array,
    struct,
)

from tidegate.arguments import require_positive
from tidegate.functions.time import window_end, window_start

BOUNDS = ("window_start", "window_end")


def with_window(df: DataFrame, time_col: str, size_ms: int) -> DataFrame:
    """Add the half-open bounds ``[window_start, window_end)`` of the window for ``time_col``."""
    return df.withColumns(
        {
            "window_start": window_start(time_col, size_ms),
            "window_end": window_end(time_col, size_ms),
        }
    )


def window_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    size_ms: int,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate by key and window bounds. Rows with a null timestamp are excluded."""
    windowed = with_window(df.filter(f"`{time_col}` IS NOT NULL"), time_col, size_ms)
    return windowed.groupBy(*keys, *BOUNDS).agg(*aggregates)


def window_counts(
    df: DataFrame, keys: Sequence[str], time_col: str, size_ms: int
) -> DataFrame:
    """Count the rows per key and window as ``event_count``."""
    return window_aggregate(
        df, keys, time_col, size_ms, [expr("count(*) AS event_count")]
    )


@dataclass(frozen=True)
class WindowView:
    """The input to a user function for one window: its key struct, bounds and sorted rows."""

    key: Column
    start: Column
    end: Column
    rows: Column


def process_windows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    size_ms: int,
    order_by: Sequence[str],
    process_fn: Callable[[WindowView], Sequence[Column]],
) -> DataFrame:
    """Apply ``process_fn`` to each key's full window, sorted by ``order_by``; select its output.

    Each window is held in memory as one array, so select only the required columns first. If the
    result is smaller than the window, prefer :func:`window_aggregate` or ``folds.reduce_in_order``.
    """
    row = struct(
        *order_by, *[name for name in df.columns if name not in (*keys, *order_by)]
    )
    sorted_rows = sort_array(collect_list(row)).alias("_rows")
    windows = window_aggregate(df, keys, time_col, size_ms, [sorted_rows])
    view = WindowView(
        struct(*keys), col("window_start"), col("window_end"), col("_rows")
    )
    return windows.select(*keys, *BOUNDS, *process_fn(view))


def top_n_per_window(
    df: DataFrame, item_col: str, time_col: str, size_ms: int, places: int
) -> DataFrame:
    """Return the ``places`` most frequent values of ``item_col`` per window.

    Ties go to the smaller value. The output has the rank as ``place``, the item's ``event_count``
    and the ``window_count`` over all items. Spark applies the limit before the shuffle, so no task
    receives all the items of a large window.
    """
    require_positive(places=places)
    counts = window_counts(df, [item_col], time_col, size_ms)
    ranking = Window.partitionBy("window_start").orderBy(desc("event_count"), item_col)
    top_n = counts.withColumn("place", row_number().over(ranking)).filter(
        f"place <= {places}"
    )
    totals = counts.groupBy("window_start").agg(
        expr("sum(event_count) AS window_count")
    )
    return top_n.join(totals, "window_start")


def compare_event_and_arrival_counts(
    df: DataFrame, event_time_col: str, arrival_time_col: str, size_ms: int
) -> DataFrame:
    """Count the rows assigned to each window by event time, by arrival time and by both."""
    starts = df.select(
        window_start(event_time_col, size_ms).alias("happened"),
        window_start(arrival_time_col, size_ms).alias("arrived"),
    )
    exploded = starts.withColumn(
        "window_start", expr("explode(array_distinct(array(happened, arrived)))")
    )
    return exploded.groupBy("window_start").agg(
        expr("count_if(happened = window_start) AS by_event_time"),
        expr("count_if(arrived = window_start) AS by_arrival_time"),
        expr("count_if(happened = arrived) AS by_both"),
    )
