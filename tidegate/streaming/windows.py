"""Window aggregations that Spark emits once and then evicts from state.

Inputs come from ``clock.with_event_time_watermark``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, hll_sketch_agg, hll_sketch_estimate, hll_union

from tidegate.arguments import require_non_negative
from tidegate.functions.time import window_start
from tidegate.streaming.clock import AHEAD_MS, CLOCK, tumbling_window

# Merging sessions within each input partition avoids shuffling a hot key row by row. Use it only
# for ordered input: whether a late row is kept can then depend on the other rows in its partition.
SESSION_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def window_aggregate(
    watermarked_df: DataFrame,
    keys: Sequence[str],
    time: str,
    size_ms: int,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate to one row per key and tumbling window, including its ``window_start``."""
    start_col = window_start(time, size_ms).alias("window_start")
    grouped = watermarked_df.groupBy(*keys, start_col, tumbling_window(CLOCK, size_ms))
    return grouped.agg(*aggregates).drop("window")


def roll_up_counts(
    watermarked_df: DataFrame, key: str, time: str, size_ms: int, period_ms: int
) -> DataFrame:
    """Count rows per key in short windows, then sum those counts across all keys per period.

    Returns ``period_start``, the number of ``key_windows``, their ``event_count``, and the
    ``peak_count`` with its ``peak_key`` (the smallest key on ties).
    """
    short_window = tumbling_window(CLOCK, size_ms)
    period_window = tumbling_window("window", period_ms)
    if period_ms % size_ms:
        raise ValueError(
            f"period_ms {period_ms} is not a multiple of size_ms {size_ms}"
        )
    return (
        watermarked_df.groupBy(
            key, window_start(time, size_ms).alias("window_start"), short_window
        )
        .agg(expr("count(*) AS events"))
        .groupBy(
            window_start("window_start", period_ms).alias("period_start"), period_window
        )
        .agg(
            expr("count(*) AS key_windows"),
            expr("sum(events) AS event_count"),
            expr("max(events) AS peak_count"),
            expr(f"min(struct(-events, `{key}`)).`{key}` AS peak_key"),
        )
        .drop("window")
    )


def sessions(
    df: DataFrame, keys: Sequence[str], gap_ms: int, aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate each key's rows into sessions with gaps of at most ``gap_ms``.

    Gaps are measured on the ``CLOCK`` column, so event times must be within its supported range.
    See also ``SESSION_SETTINGS``.
    """
    require_non_negative(gap_ms=gap_ms)
    session_window = F.session_window(CLOCK, f"{gap_ms * 1000 + 1} microseconds")
    return df.groupBy(*keys, session_window).agg(*aggregates).drop("session_window")


def sessionize_table(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    gap_ms: int,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Apply :func:`sessions` to a static table with arbitrary event times.

    Sessions are split where ``CLOCK`` wraps around, which happens every 4000 years.
    """
    cycle_ms = 2 * AHEAD_MS
    shifted_sql = f"(cast(`{time}` AS decimal(20)) + {AHEAD_MS})"
    wrapped_sql = f"pmod({shifted_sql}, {cycle_ms})"
    clock_exprs = {
        "_turn": f"{shifted_sql} - {wrapped_sql}",
        CLOCK: f"timestamp_millis(bigint({wrapped_sql}))",
    }
    timestamped_df = df.withColumns(
        {name: expr(sql) for name, sql in clock_exprs.items()}
    )
    return sessions(timestamped_df, [*keys, "_turn"], gap_ms, aggregates).drop("_turn")


def estimate_distinct_count(column: str, precision_bits: int = 14) -> Column:
    """Estimate the distinct count with a HyperLogLog sketch of ``2**precision_bits`` bytes.

    The standard error is 0.8% at the default precision. Unioning the sketch with itself makes the
    estimate depend only on the set of values, not on their order.
    """
    sketch = hll_sketch_agg(column, precision_bits)
    return hll_sketch_estimate(hll_union(sketch, sketch))
