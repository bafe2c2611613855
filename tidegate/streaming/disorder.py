"""Sort and join out-of-order streams using a per-row watermark.

A row is late if its event time is at or below the watermark when it arrives. These operators take
micro-batches from :func:`~tidegate.streaming.ordered.run_ordered`, configured with the event-time
column, and return their results and the late rows. Neither output depends on batch boundaries.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    when,
)

from tidegate.arguments import require_non_negative
from tidegate.functions.time import shift_time
from tidegate.operators.cogroup import SIDES
from tidegate.operators.joins import Interval, interval_join
from tidegate.operators.routing import ORIGIN
from tidegate.operators.scans import latest, running_max, scan
from tidegate.operators.watermarks import with_max_event_time
from tidegate.streaming.count_windows import add_row_number_by_key
from tidegate.streaming.ordered import MicroBatch


def _is_late(time_col: str, delay_ms: int, max_time: Column | int | None) -> Column:
    """Check if ``time_col`` lags ``max_time`` by more than ``delay_ms``; false if either is null."""
    return coalesce(shift_time(time_col, delay_ms) < lit(max_time), lit(False))


def _with_watermark_updates(
    df: DataFrame, time_col: str, seq_col: str, delay_ms: int
) -> DataFrame:
    """Add an update record for each row that advances the watermark, in one pass over ``df``.

    An update has ``_is_row`` set to 0, the source row's ``seq_col``, and the new watermark in
    ``time_col``. All other columns are null.
    """
    is_data_row = col("_is_row") == 1
    advances_watermark = expr(f"(`{time_col}` <= newest_ms) IS NOT TRUE")
    exploded_df = df.withColumn("_is_row", explode(lit([0, 1]))).filter(
        is_data_row | advances_watermark
    )
    record_time = when(is_data_row, col(time_col)).otherwise(
        shift_time(time_col, -delay_ms - 1)
    )
    payload_cols = {
        name: when(is_data_row, col(name))
        for name in df.drop(time_col, seq_col).columns
    }
    return exploded_df.withColumns({time_col: record_time, **payload_cols}).drop(
        "newest_ms"
    )


def reorder_by_event_time(
    batch: MicroBatch, keys: Sequence[str], time_col: str, seq_col: str, delay_ms: int
) -> tuple[DataFrame, DataFrame]:
    """Buffer rows until the watermark reaches them; return this batch's emitted and late rows.

    Emitted rows get a per-key ``event_no`` in event-time order and the ``watermark_ms`` that
    triggered their emission, which is null for rows flushed at the end of the input.
    """
    require_non_negative(delay_ms=delay_ms)
    columns = batch.rows.columns
    is_late = _is_late(time_col, delay_ms, col("newest_ms"))
    events_df = with_max_event_time(
        batch.rows, time_col, [seq_col], start=batch.newest_before, rows=batch.size
    )
    events_df = batch.keep(events_df)
    buffered_df = batch.with_recalled(
        "waiting", events_df.filter(~is_late).select(*columns)
    )
    is_ready = _is_late(time_col, delay_ms, batch.newest) | batch.final
    batch.carry("waiting", buffered_df.filter(~is_ready))

    # In reverse event-time order, the last update before a row is the first watermark to reach it.
    timeline_df = _with_watermark_updates(
        events_df.filter(~is_late), time_col, seq_col, delay_ms
    )
    if batch.number:
        timeline_df = timeline_df.unionByName(
            batch.recall("waiting").withColumn("_is_row", lit(1))
        )
    timeline_df = timeline_df.filter(is_ready | (col("_is_row") == 0))
    timeline_df = timeline_df.withColumn("_backwards", bitwise_not(time_col))
    row_count = timeline_df.count()
    watermark_scan = {
        "watermark_ms": latest(expr(f"if(_is_row = 0, `{time_col}`, NULL)"))
    }
    ready_df = scan(
        timeline_df, [], ["_backwards", "_is_row", seq_col], watermark_scan, row_count
    ).filter("_is_row = 1")
    ready_df = batch.keep(ready_df.select(*columns, "watermark_ms"))
    numbered_df = add_row_number_by_key(
        replace(batch, size=row_count), ready_df, keys, [time_col, seq_col], "event_no"
    )
    return (
        numbered_df.select(*columns, "event_no", "watermark_ms"),
        events_df.filter(is_late)[columns],
    )


def interval_join_out_of_order(
    batch: MicroBatch,
    keys: Sequence[str],
    time_col: str,
    seq_col: str,
    interval: Interval,
    delay_ms: int,
) -> tuple[DataFrame, DataFrame]:
    """Return this batch's new interval join matches, and its late rows with their ``origin``.

    The batch combines the ``left`` and ``right`` inputs, with ``seq_col`` ordering rows across
    both. The watermark follows the slower input and is undefined until both have produced a row.
    """
    require_non_negative(delay_ms=delay_ms)
    columns = batch.rows.columns
    side_filters = {side: col(ORIGIN) == side for side in SIDES}
    max_time_scans = {
        f"_{s}": running_max(when(side_filters[s], col(time_col)), before=True)
        for s in SIDES
    }
    left_max, right_max = (
        greatest(name, lit(prev_max))
        for name, prev_max in zip(max_time_scans, batch.each_newest_before)
    )
    is_late = _is_late(time_col, delay_ms, left_max) & _is_late(
        time_col, delay_ms, right_max
    )
    events_df = scan(batch.rows, [], [seq_col], max_time_scans, batch.size)
    classified_df = batch.keep(events_df.select(*columns, (~is_late).alias("new")))

    buffered_df = batch.with_recalled("waiting", classified_df.filter("new"))
    is_expired = when(
        side_filters["left"], _is_late(time_col, delay_ms + interval.last, batch.newest)
    )
    is_expired = is_expired.otherwise(
        _is_late(time_col, delay_ms - interval.first, batch.newest)
    )
    batch.carry(
        "waiting", buffered_df.filter(~is_expired).withColumn("new", lit(False))
    )

    join_inputs = [
        buffered_df.filter(side_filters[side]).drop(ORIGIN) for side in SIDES
    ]
    joined_df = interval_join(*join_inputs, keys, time_col, interval).filter(
        "left_new OR right_new"
    )
    return (
        joined_df.drop("left_new", "right_new"),
        classified_df.filter("NOT new")[columns],
    )
