"""Stream-stream joins and cogroups using Spark's built-in stateful operators.

State is evicted by the slower stream's watermark, so either stream may run ahead. Hot keys are
partitioned across tasks by time, and ``grids`` splits their dense bursts further. To handle future
bursts on keys without a grid, ``num_salts`` salts every key's left rows into that many buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tidegate.arguments import require_positive
from tidegate.operators.joins import (
    Interval,
    prepare_interval_join_inputs,
    prepare_window_join_inputs,
    filter_within_interval,
)
from tidegate.operators.routing import connect
from tidegate.plans.grids import SLOT, Grids
from tidegate.streaming.clock import CLOCK, with_event_time_watermark
from tidegate.streaming.windows import window_aggregate

NO_GRIDS = Grids([], [], 1)


def compute_skew_grids(
    left: DataFrame, right: DataFrame, keys: Sequence[str], time_col: str, cell_ms: int
) -> Grids:
    """Compute salting grids for keys with dense ``cell_ms`` time buckets in historical data."""
    join_inputs = prepare_window_join_inputs(left, right, keys, time_col, cell_ms)
    return Grids.measure(*join_inputs, [*keys, "window_start"], by=keys)


def window_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    size_ms: int,
    delay_ms: int = 0,
    num_salts: int = 1,
    grids: Grids = NO_GRIDS,
) -> DataFrame:
    """Join two streams by key and tumbling window, matching the batch operator's output.

    Rows remain in state until both streams have advanced past their window.
    """
    require_positive(salts=num_salts)
    join_inputs = grids.spread(
        *prepare_window_join_inputs(left, right, keys, time_col, size_ms), num_salts
    )
    aligned_delay_ms = -(-delay_ms // size_ms) * size_ms
    left_df, right_df = [
        with_event_time_watermark(df, "window_start", aligned_delay_ms)
        for df in join_inputs
    ]
    return left_df.join(right_df, [*keys, "window_start", SLOT, CLOCK]).drop(
        SLOT, CLOCK
    )


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    interval: Interval,
    delay_ms: int = 0,
    num_salts: int = 1,
    grids: Grids = NO_GRIDS,
) -> DataFrame:
    """Join two streams by key within ``interval``, matching the batch operator's output.

    Rows remain in state only while a matching row can still arrive.
    """
    require_positive(salts=num_salts)
    left_df, right_df = grids.spread(
        *prepare_interval_join_inputs(left, right, keys, time_col, interval), num_salts
    )
    right_aliases = {name: f"_right_{name}" for name in (*keys, "_cell", SLOT)}
    left_df = with_event_time_watermark(
        left_df, f"left_{time_col}", delay_ms, name="_left_clock"
    )
    right_df = with_event_time_watermark(
        right_df, f"right_{time_col}", delay_ms, name="_right_clock"
    )
    # Timestamps clamped to the same bound are equal, so the range condition must include 0.
    conditions = [
        *[f"`{name}` = `{alias}`" for name, alias in right_aliases.items()],
        f"_right_clock >= _left_clock + INTERVAL {min(interval.first, 0)} MILLISECONDS",
        f"_right_clock <= _left_clock + INTERVAL {max(interval.last, 0)} MILLISECONDS",
    ]
    joined_df = left_df.join(
        right_df.withColumnsRenamed(right_aliases), expr(" AND ".join(conditions))
    )
    joined_df = joined_df.drop(
        "_left_clock", "_right_clock", SLOT, *right_aliases.values()
    )
    return filter_within_interval(joined_df, time_col, interval)


def window_cogroup(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    size_ms: int,
    aggregates: Sequence[Column],
    delay_ms: int = 0,
) -> DataFrame:
    """Emit one row per key and non-empty window once both streams have advanced past it.

    ``aggregates`` are evaluated over rows from both sides, with ``origin`` set to ``left`` or
    ``right``.
    """
    keys_not_null = " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
    inputs = {"left": left, "right": right}
    combined_df = connect(
        {
            name: with_event_time_watermark(df, time_col, delay_ms, keys_not_null)
            for name, df in inputs.items()
        }
    )
    return window_aggregate(combined_df, keys, time_col, size_ms, aggregates)
