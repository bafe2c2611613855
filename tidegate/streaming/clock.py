"""Native watermarks on epoch-millisecond columns, for Spark's built-in stateful operators."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct, window

from tidegate.arguments import require_non_negative, require_positive
from tidegate.operators.routing import connect
from tidegate.sources.replay import END_OF_INPUT
from tidegate.streaming.job import REPLAY, StreamJob

CLOCK = "_clock"

# Spark's watermark starts at the Unix epoch and drops rows at or before it. The clock column is
# therefore event time plus exactly 2000 years, which keeps dates readable in progress reports.
AHEAD_MS = 730_485 * 86_400_000
_END_MS = 2 * AHEAD_MS


def in_clock_range_sql(time_col: str) -> str:
    """Return a SQL predicate for the supported event-time range: within 2000 years of 1970."""
    return f"(`{time_col}` > -{AHEAD_MS}L AND `{time_col}` < {AHEAD_MS}L)"


def with_event_time_watermark(
    stream: DataFrame,
    time_col: str,
    delay_ms: int = 0,
    predicate: str = "true",
    name: str = CLOCK,
) -> DataFrame:
    """Filter by ``predicate`` and add a watermarked timestamp column derived from ``time_col``.

    Rows may be up to ``delay_ms`` out of order. The timestamp is clamped to the supported range,
    so group and join by ``time_col`` as well. A replay's end-of-input marker advances the watermark
    past all event times to flush downstream operators, and is then dropped. Pass filters through
    ``predicate``, since Spark would push a later filter below the watermark and lose the marker.
    """
    require_non_negative(delay_ms=delay_ms)
    is_marker = END_OF_INPUT if END_OF_INPUT in stream.columns else "false"
    clamped_sql = f"least(greatest(`{time_col}`, {1 - AHEAD_MS}L), {AHEAD_MS - 1}L)"
    timestamp_sql = (
        f"timestamp_millis(if({is_marker}, {_END_MS}L, {clamped_sql}) + {AHEAD_MS}L)"
    )
    return (
        stream.filter(f"{is_marker} OR (`{time_col}` IS NOT NULL AND ({predicate}))")
        .withColumn(name, expr(timestamp_sql))
        # The extra millisecond keeps rows that tie with an earlier batch's maximum event time.
        .withWatermark(name, f"{delay_ms + 1} milliseconds")
        .filter(f"{name} < timestamp_millis({_END_MS + AHEAD_MS}L)")
        .drop(END_OF_INPUT)
    )


def tumbling_window(clock_col: str, size_ms: int) -> Column:
    """Return an epoch-aligned tumbling window over a clock column or a smaller window on it."""
    require_positive(size_ms=size_ms)
    offset = f"{AHEAD_MS % size_ms} milliseconds"
    return window(clock_col, f"{size_ms} milliseconds", startTime=offset)


def append_with_late_rows(
    job: StreamJob,
    name: str,
    inputs: Mapping[str, DataFrame],
    operator: Callable[..., DataFrame],
    time_col: str,
    expiry: Column,
    settings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Apply ``operator`` to the inputs, append its output to table ``name``, and capture late rows.

    Spark silently drops a row once the watermark reaches its ``expiry``, such as the end of its
    window. Live jobs write these rows to the ``late`` table with their ``origin``. Rows whose
    ``time_col`` is outside the supported range are also routed there, before they can corrupt the
    watermark. Replays are ordered and have no late rows.
    """
    if job.options.mode == REPLAY:
        return job.append(operator(*inputs.values()), name, settings)
    result_stream = operator(
        *(stream.filter(in_clock_range_sql(time_col)) for stream in inputs.values())
    )
    streams = {"result": result_stream, "input": connect(inputs)}
    combined_stream = connect(
        {tag: df.select(struct("*").alias(tag)) for tag, df in streams.items()}
    )
    result_table = job.append_table(name)
    late_table = job.append_table("late")

    def route_batch(batch_df: DataFrame, batch_id: int) -> dict:
        result_df, input_df = (
            batch_df.filter(f"{tag} IS NOT NULL").select(f"{tag}.*") for tag in streams
        )
        is_late = expiry <= job.late_watermark_ms(batch_id) - AHEAD_MS
        return {
            result_table: result_df,
            late_table: input_df.filter(is_late | ~expr(in_clock_range_sql(time_col))),
        }

    job.run_outputs(combined_stream, route_batch, settings)
    return result_table.read()
