"""Streaming jobs that sort, join and aggregate out-of-order behaviour events."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tidegate.operators.cogroup import SIDES
from tidegate.operators.deadlines import classify_by_deadlines
from tidegate.operators.folds import MergeableAggregate
from tidegate.operators.joins import Interval
from tidegate.operators.routing import ORIGIN, connect, all_not_null
from tidegate.operators.watermarks import TOO_LATE, LatenessPolicy
from tidegate.sources.tables import ACTIONS
from tidegate.streaming.aggregates import aggregated_panes
from tidegate.streaming.disorder import (
    interval_join_out_of_order,
    reorder_by_event_time,
)
from tidegate.streaming.job import StreamJob, StreamOptions
from tidegate.streaming.ordered import MicroBatch, run_ordered


def reorder_events(
    spark: SparkSession,
    actions: str,
    output: str,
    key: str = "user_id",
    time: str = "event_ms",
    delay_ms: int = 3000,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Append events to ``released`` in event-time order as the watermark passes them.

    Events are numbered per key. Those that arrive behind the watermark go to ``late``.
    """
    job = StreamJob(spark, output, options, key=key, time=time, delay_ms=delay_ms)
    tables = job.append_table("released"), job.append_table("late")

    def process_batch(batch: MicroBatch) -> None:
        for table, df in zip(
            tables, reorder_by_event_time(batch, [key], time, "seq", delay_ms)
        ):
            batch.emit(table, df)

    run_ordered(
        job,
        job.read_ordered(actions, ACTIONS, ["seq"], all_not_null(key, time)),
        process_batch,
        time,
    )
    return tables[0].read()


def join_late_streams(
    spark: SparkSession,
    left: str,
    right: str,
    output: str,
    left_where: str = "true",
    right_where: str = "true",
    keys: Sequence[str] = ("user_id", "item_id"),
    lower_ms: int = 0,
    upper_ms: int = 20_000,
    delay_ms: int = 3000,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Interval-join two out-of-order streams on event time and append the matches to ``pairs``.

    The interval is relative to each left event. Each input is a table filtered by a SQL predicate,
    and ``seq`` must define a single ordering across both. The watermark follows the slower input.
    Late events go to ``left_late`` and ``right_late``.
    """
    interval = Interval(lower_ms, upper_ms)
    predicates = {"left": left_where, "right": right_where}
    job = StreamJob(
        spark, output, options, keys=keys, interval=interval, delay_ms=delay_ms
    )
    job.define(where=predicates)
    pairs_table = job.append_table("pairs")
    late_tables = {side: job.append_table(f"{side}_late") for side in SIDES}

    def process_batch(batch: MicroBatch) -> None:
        matches_df, late_df = interval_join_out_of_order(
            batch, keys, "event_ms", "seq", interval, delay_ms
        )
        batch.emit(pairs_table, matches_df)
        for side in SIDES:
            batch.emit(
                late_tables[side], late_df.filter(col(ORIGIN) == side).drop(ORIGIN)
            )

    input_filters = {
        side: expr(predicates[side]) & all_not_null(*keys, "event_ms") for side in SIDES
    }
    inputs = job.read_together(
        {"left": left, "right": right}, ACTIONS, ["seq"], where=input_filters
    )
    run_ordered(job, connect(inputs), process_batch, "event_ms", SIDES)
    return pairs_table.read()


def aggregate_with_late_data(
    spark: SparkSession,
    actions: str,
    output: str,
    aggregate: MergeableAggregate,
    value: str,
    distinct_counts: Mapping[str, str] | None = None,
    key: str = "user_id",
    window_ms: int = 4000,
    delay_ms: int = 3000,
    lateness_ms: int = 5000,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Aggregate ``value`` per window, appending to ``panes`` on close and for each late event.

    ``value`` is the SQL expression passed to ``aggregate``. ``distinct_counts`` maps additional
    output columns to the input columns whose distinct values they count. Events beyond the allowed
    lateness go to ``too_late``.
    """
    policy = LatenessPolicy(window_ms, delay_ms, lateness_ms)
    distinct_columns = dict(distinct_counts or {})
    job = StreamJob(
        spark, output, options, key=key, policy=policy, distinct_counts=distinct_columns
    )
    job.define(accumulator=list(aggregate.create()), value=value)
    panes_table = job.append_table("panes")
    too_late_table = job.append_table("too_late")
    aggregate_args = aggregate, expr(value), distinct_columns

    def process_batch(batch: MicroBatch) -> None:
        classified_df = classify_by_deadlines(
            batch.rows, "event_ms", "seq", policy, batch.newest_before
        )
        batch.emit(
            panes_table,
            aggregated_panes(
                batch, classified_df, [key], "seq", policy, *aggregate_args
            ),
        )
        batch.emit(
            too_late_table,
            classified_df.filter(col("lateness") == TOO_LATE)[batch.rows.columns],
        )

    stream_df = job.read_ordered(
        actions, ACTIONS, ["seq"], all_not_null(key, "event_ms")
    )
    run_ordered(job, stream_df, process_batch, "event_ms")
    return panes_table.read()
