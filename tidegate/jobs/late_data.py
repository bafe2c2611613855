"""Jobs that count events per user in event-time windows and handle late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tidegate.jobs.common import HAS_USER_AND_EVENT_TIME, USER_KEY_COLUMNS
from tidegate.operators.deadlines import classify_by_deadlines
from tidegate.operators.messages import (
    EVENT_COLUMNS,
    LOG_ORDER,
    decode_messages,
    quarantined,
    filter_valid_messages,
)
from tidegate.operators.panes import closing_watermarks, window_panes
from tidegate.operators.watermarks import (
    LATE_ALLOWED,
    ON_TIME,
    TOO_LATE,
    LatenessPolicy,
    classify_lateness,
    lateness_counts,
)
from tidegate.operators.windows import BOUNDS
from tidegate.sinks.append import AppendTable
from tidegate.sinks.tables import write_batch, write_table
from tidegate.sinks.upsert import UpsertTable
from tidegate.sources.kafka import EARLIEST, Offsets
from tidegate.sources.tables import ACTIONS, read_table
from tidegate.storage import Folder, cached
from tidegate.streaming.job import StreamJob, StreamOptions
from tidegate.streaming.late_data import (
    classify,
    classify_lateness_by_partition,
    emit_panes,
    emit_panes_by_partition,
    newest_panes,
)
from tidegate.streaming.log import subscribe
from tidegate.streaming.ordered import MicroBatch, run_ordered

_USER_EVENTS_SCHEMA = "seq bigint, user_id bigint, event_ms bigint"
_VALID_EVENT_TIME_SQL = "if(reason IS NULL, event_ms, NULL)"


def _read_decoded_messages(
    job: StreamJob, log: str, topic: str, start: Offsets
) -> DataFrame:
    stream_df = subscribe(job, log, topic, start, ordered=True)
    return decode_messages(stream_df, require=["user_id", "event_ms"])


def _select_too_late_events(classified_df: DataFrame) -> DataFrame:
    return classified_df.filter(f"lateness = '{TOO_LATE}'").select(
        "partition_id", "msg_offset", *EVENT_COLUMNS, "watermark_ms"
    )


def count_with_late_data(
    spark: SparkSession,
    log: str,
    output: str,
    topic: str,
    window_ms: int = 4000,
    delay_ms: int = 3000,
    lateness_ms: int = 5000,
    idle_ms: int | None = None,
    start: Offsets = EARLIEST,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Count events per user and window, re-emitting for late events within the allowed lateness.

    Appends every emission to ``panes``, which is returned, events beyond the allowed lateness to
    ``too_late``, and invalid messages to ``quarantine``. The watermark tracks the maximum event time.
    If ``idle_ms`` is set, it tracks the slowest partition, ignoring those idle for longer than that.
    """
    policy = LatenessPolicy(window_ms, delay_ms, lateness_ms)
    job = StreamJob(spark, output, options, topic=topic, policy=policy, idle_ms=idle_ms)
    panes_table, too_late_table, quarantine_table = map(
        job.append_table, ("panes", "too_late", "quarantine")
    )

    def process_batch(batch: MicroBatch) -> None:
        if idle_ms is None:
            events_df = batch.keep(
                classify(
                    batch,
                    filter_valid_messages(batch.rows),
                    "event_ms",
                    LOG_ORDER,
                    policy,
                )
            )
            batch.emit(
                panes_table,
                emit_panes(
                    batch, events_df, USER_KEY_COLUMNS, "event_ms", LOG_ORDER, policy
                ),
            )
        else:
            events_df = batch.keep(
                classify_lateness_by_partition(
                    batch, filter_valid_messages(batch.rows), policy, idle_ms
                )
            )
            batch.emit(
                panes_table,
                emit_panes_by_partition(batch, events_df, USER_KEY_COLUMNS, policy),
            )
        batch.emit(too_late_table, _select_too_late_events(events_df))
        batch.emit(quarantine_table, quarantined(batch.rows))

    run_ordered(
        job,
        _read_decoded_messages(job, log, topic, start),
        process_batch,
        _VALID_EVENT_TIME_SQL,
    )
    return panes_table.read()


def divert_too_late(
    spark: SparkSession,
    log: str,
    output: str,
    topic: str,
    window_ms: int = 4000,
    delay_ms: int = 3000,
    lateness_ms: int = 5000,
    start: Offsets = EARLIEST,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Append events that arrive after their window's allowed lateness to ``too_late``."""
    policy = LatenessPolicy(window_ms, delay_ms, lateness_ms)
    job = StreamJob(spark, output, options, topic=topic, policy=policy)
    too_late_table = job.append_table("too_late")

    def process_batch(batch: MicroBatch) -> None:
        events_df = classify(
            batch, filter_valid_messages(batch.rows), "event_ms", LOG_ORDER, policy
        )
        batch.emit(too_late_table, _select_too_late_events(events_df))

    run_ordered(
        job,
        _read_decoded_messages(job, log, topic, start),
        process_batch,
        _VALID_EVENT_TIME_SQL,
    )
    return too_late_table.read()


def count_by_slowest_partition(
    spark: SparkSession,
    log: str,
    output: str,
    topic: str,
    window_ms: int = 4000,
    delay_ms: int = 3000,
    lateness_ms: int = 5000,
    idle_ms: int = 20_000,
    start: Offsets = EARLIEST,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Count on-time, late and too-late events using the watermark of the slowest active partition.

    Faster partitions cannot make a lagging partition's events late, and a partition idle for more
    than ``idle_ms`` does not stall the job. Writes ``counts``, ``too_late`` and ``quarantine``.
    """
    policy = LatenessPolicy(window_ms, delay_ms, lateness_ms)
    job = StreamJob(spark, output, options, topic=topic, policy=policy, idle_ms=idle_ms)
    window_keys = [*USER_KEY_COLUMNS, *BOUNDS]
    merge_rules = dict.fromkeys((ON_TIME, LATE_ALLOWED, TOO_LATE), "sum")
    counts_table = job.upsert_table("counts", window_keys, combine=merge_rules)
    too_late_table, quarantine_table = map(job.append_table, ("too_late", "quarantine"))

    def process_batch(batch: MicroBatch) -> None:
        events_df = batch.keep(
            classify_lateness_by_partition(
                batch, filter_valid_messages(batch.rows), policy, idle_ms
            )
        )
        batch.emit(
            counts_table, events_df.groupBy(*window_keys).agg(*lateness_counts())
        )
        batch.emit(too_late_table, _select_too_late_events(events_df))
        batch.emit(quarantine_table, quarantined(batch.rows))

    run_ordered(job, _read_decoded_messages(job, log, topic, start), process_batch)
    return counts_table.read()


def upsert_window_counts(
    spark: SparkSession,
    actions: str,
    output: str,
    window_ms: int = 4000,
    delay_ms: int = 3000,
    lateness_ms: int = 5000,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Upsert the latest pane per user and window into ``counts``; append too-late rows to ``late``."""
    policy = LatenessPolicy(window_ms, delay_ms, lateness_ms)
    job = StreamJob(spark, output, options, policy=policy)
    counts_table = job.upsert_table(
        "counts", [*USER_KEY_COLUMNS, *BOUNDS], version="pane"
    )
    late_table = job.append_table("late")

    def process_batch(batch: MicroBatch) -> None:
        batch.emit(
            counts_table,
            newest_panes(
                batch,
                batch.rows,
                USER_KEY_COLUMNS,
                "event_ms",
                "seq",
                policy,
                late_table,
            ),
        )

    run_ordered(
        job,
        job.read_ordered(
            actions, _USER_EVENTS_SCHEMA, ["seq"], HAS_USER_AND_EVENT_TIME
        ),
        process_batch,
        "event_ms",
    )
    return counts_table.read()


def append_closed_windows(
    spark: SparkSession,
    actions: str,
    output: str,
    window_ms: int = 4000,
    delay_ms: int = 3000,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Append each user's count to ``counts`` once, when the watermark closes its window.

    Later rows for that window go to ``late``. Windows that are still open are never flushed.
    """
    policy = LatenessPolicy(window_ms, delay_ms)
    job = StreamJob(spark, output, options, policy=policy)
    counts_table = job.append_table("counts")
    late_table = job.append_table("late")

    def process_batch(batch: MicroBatch) -> None:
        panes_df = newest_panes(
            batch, batch.rows, USER_KEY_COLUMNS, "event_ms", "seq", policy, late_table
        )
        batch.emit(counts_table, panes_df.drop("pane"))

    stream_df = job.read_ordered(
        actions, _USER_EVENTS_SCHEMA, ["seq"], HAS_USER_AND_EVENT_TIME, mark_end=False
    )
    run_ordered(job, stream_df, process_batch, "event_ms")
    return counts_table.read()


def backfill_panes(
    spark: SparkSession,
    actions: str,
    output: str,
    window_ms: int = 4000,
    delay_ms: int = 3000,
    lateness_ms: int = 5000,
) -> DataFrame:
    """Backfill every pane a streaming job would have emitted, in one batch over stored events."""
    policy = LatenessPolicy(window_ms, delay_ms, lateness_ms)
    events_df = read_table(spark, actions, _USER_EVENTS_SCHEMA).filter(
        HAS_USER_AND_EVENT_TIME
    )
    with cached(
        classify_lateness(events_df, "event_ms", ["seq"], policy)
    ) as classified_df:
        watermarks = closing_watermarks(classified_df, "event_ms", policy)
        return write_table(
            window_panes(classified_df, USER_KEY_COLUMNS, ["seq"], policy, watermarks),
            output,
        )


def repair_window_counts(
    spark: SparkSession,
    actions: str,
    output: str,
    window_ms: int = 4000,
    delay_ms: int = 3000,
    lateness_ms: int = 5000,
) -> DataFrame:
    """Reproduce a streaming job's ``counts`` and ``too_late``, then merge too-late rows into the counts.

    ``recovered_count`` is the number of rows merged in, and ``outcome`` indicates whether a count was
    ``kept``, ``updated`` or ``inserted``. The job is idempotent.
    """
    policy = LatenessPolicy(window_ms, delay_ms, lateness_ms)
    folder = Folder(spark, output)
    window_keys = [*USER_KEY_COLUMNS, "window_start"]
    folder.claim(actions=actions, policy=policy)
    merge_rules = {"event_count": "sum", "recovered_count": "sum"}
    counts_table = UpsertTable(folder / "counts", window_keys, combine=merge_rules)
    too_late_table = AppendTable(folder / "too_late")

    def count_events(df: DataFrame, recovered_count_sql: str) -> DataFrame:
        return df.groupBy(*window_keys).agg(
            expr("count(*) AS event_count"),
            expr(f"{recovered_count_sql} AS recovered_count"),
        )

    events_df = read_table(spark, actions, ACTIONS).filter(HAS_USER_AND_EVENT_TIME)
    classified_df = classify_by_deadlines(events_df, "event_ms", "seq", policy)
    is_too_late = col("lateness") == TOO_LATE
    outputs = {
        counts_table: count_events(classified_df.filter(~is_too_late), "0L"),
        too_late_table: classified_df.filter(is_too_late),
    }
    write_batch(spark, outputs, 0)
    counts_table.write(count_events(too_late_table.read(), "count(*)"), 1)
    outcome_sql = (
        "CASE recovered_count WHEN 0 THEN 'kept' WHEN event_count THEN 'inserted' END"
    )
    return counts_table.read().withColumn(
        "outcome", expr(f"coalesce({outcome_sql}, 'updated')")
    )
