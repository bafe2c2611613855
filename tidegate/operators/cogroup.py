"""Cogroup two inputs by key and window, including groups present on only one side."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import any_value, col, expr, inline, struct

from tidegate.functions.lists import collect_ordered_list
from tidegate.functions.time import window_start
from tidegate.operators.routing import ORIGIN, connect, all_not_null
from tidegate.operators.scans import running_sum, scan

SIDES = ("left", "right")


def cogroup_windows(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    size_ms: int,
    order: Sequence[str],
    value_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key and ``window_start``, with ``left_rows`` and ``right_rows`` arrays.

    Each array holds one side's entire group, sorted by ``order``, and may be empty. Pass only the
    required ``value_cols`` to keep the arrays small; the default is all non-key columns.
    """
    unioned = _union_sides(left, right, keys, time_col, size_ms, order, value_cols)
    aggregates = [
        collect_ordered_list(f"{side}_row", order, expr(f"{ORIGIN} = '{side}'")).alias(
            f"{side}_rows"
        )
        for side in SIDES
    ]
    return unioned.groupBy(*keys, "window_start").agg(*aggregates)


def apply_to_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    size_ms: int,
    order: Sequence[str],
    func: Callable[[Column, Column], Column],
) -> DataFrame:
    """Apply ``func(left_rows, right_rows)`` per cogroup and explode the resulting struct array.

    Both groups must fit in a single task. For rank-wise logic, :func:`apply_by_rank` scales better.
    """
    cogrouped = cogroup_windows(left, right, keys, time_col, size_ms, order)
    output_rows = func(col("left_rows"), col("right_rows"))
    return cogrouped.select(*keys, "window_start", inline(output_rows))


def apply_by_rank(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    size_ms: int,
    order: Sequence[str],
    func: Callable[[Column, Column, Column], Sequence[Column]],
) -> DataFrame:
    """Pair the rows of each cogroup by rank and emit ``func(rank, left_row, right_row)``.

    A side with no row at a given rank is null. Groups are never collected into arrays.
    """
    group_cols = [*keys, "window_start"]
    running_counts = {
        f"_{side}s": running_sum(expr(f"int({ORIGIN} = '{side}')")) for side in SIDES
    }
    ranked_pairs = (
        scan(
            _union_sides(left, right, keys, time_col, size_ms, order),
            group_cols,
            order,
            running_counts,
        )
        .groupBy(*group_cols, expr(f"if({ORIGIN} = 'left', _lefts, _rights) AS _rank"))
        .agg(*[any_value(f"{side}_row", True).alias(f"{side}_row") for side in SIDES])
    )
    return ranked_pairs.select(
        *group_cols, *func(col("_rank"), col("left_row"), col("right_row"))
    )


def _union_sides(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    size_ms: int,
    order: Sequence[str],
    value_cols: Sequence[str] = (),
) -> DataFrame:
    def pack_rows(df: DataFrame, side: str) -> DataFrame:
        row_struct = struct(
            *(value_cols or [name for name in df.columns if name not in keys])
        )
        start_col = window_start(time_col, size_ms).alias("window_start")
        return df.filter(all_not_null(*keys, time_col)).select(
            *keys, start_col, *order, row_struct.alias(f"{side}_row")
        )

    return connect(
        {"left": pack_rows(left, "left"), "right": pack_rows(right, "right")}
    )
