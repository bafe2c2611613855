"""Jobs that write, decode, replay and consume a partitioned message log.

A ``log`` is a Parquet table with the ``tables.LOG`` schema, or a ``kafka://`` URI.
"""

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, timestamp_millis

from tidegate.operators.log_offsets import (
    LOWEST_OFFSET,
    PARTITION,
    assign_offsets,
    end_offsets,
    filter_offsets,
    replay_ranges,
)
from tidegate.operators.messages import (
    EVENT_COLUMNS,
    decode_messages,
    encode_event_payload,
    quarantined,
    filter_valid_messages,
)
from tidegate.operators.windows import BOUNDS, window_counts
from tidegate.sinks.append import AppendTable, NothingWritten
from tidegate.sinks.tables import write_partitioned, write_table
from tidegate.sinks.upsert import UpsertTable
from tidegate.sources import kafka
from tidegate.sources.kafka import EARLIEST, LATEST, Offsets
from tidegate.sources.tables import ACTIONS, LOG, REPLAY_RANGES, read_table
from tidegate.storage import Folder, ScratchSpace, materialize
from tidegate.streaming.job import CATCH_UP, FOLLOW, StreamJob, StreamOptions
from tidegate.streaming.log import subscribe, subscribe_to_ranges
from tidegate.streaming.wall_clock import PROCESSED, stamp

POSITION_COLUMNS = (*PARTITION, "msg_offset", "logged_ms")
_PUBLISHED_FILE = "_published.json"


def read_log(spark: SparkSession, log: str) -> DataFrame:
    """Read all messages currently in a log as a batch DataFrame."""
    if kafka.is_kafka(log):
        return kafka.read_topic(spark, log, None, EARLIEST, LATEST)
    return read_table(spark, log, LOG)


def publish_events(
    spark: SparkSession, actions: str, log: str, topic: str, partitions: int = 16
) -> DataFrame:
    """Publish behaviour events to a topic as keyless JSON messages, and return them with ``seq``.

    In a Parquet log, messages are distributed across ``partitions`` with offsets in ``seq`` order.
    """
    messages_df = read_table(spark, actions, ACTIONS).select(
        "seq",
        timestamp_millis("arrival_ms").alias("logged_at"),
        expr("cast(NULL AS binary) AS msg_key"),
        encode_event_payload().alias("payload"),
    )
    if kafka.is_kafka(log):
        kafka.publish_messages(messages_df, log, topic)
        return messages_df
    existing_df = read_log(spark, log) if Folder(spark, log).exists() else None
    with_offsets_df = materialize(
        assign_offsets(messages_df, topic, partitions, ["seq"], existing_df), "messages"
    )
    records_df = with_offsets_df.select(
        *PARTITION, "msg_offset", "logged_at", "msg_key", "payload"
    )
    records_df.write.mode("append").parquet(log)
    return with_offsets_df


def decode_log(spark: SparkSession, log: str, output: str) -> DataFrame:
    """Decode a log into typed events, quarantining invalid messages with their bytes and error reason.

    Writes the tables ``output=events``, which is returned, and ``output=quarantine``.
    """
    output_label = expr("if(reason IS NULL, 'events', 'quarantine')")
    decoded_df = decode_messages(read_log(spark, log)).drop("logged_at", "logged_us")
    written_df = write_partitioned(decoded_df, output_label, output)
    return written_df.filter("output = 'events'").select(
        *POSITION_COLUMNS, *EVENT_COLUMNS
    )


def quarantine_log(spark: SparkSession, log: str, output: str) -> DataFrame:
    """Write messages that are invalid for event-time jobs, with their raw bytes and error reason."""
    decoded_df = decode_messages(read_log(spark, log), require=["user_id", "event_ms"])
    return write_table(quarantined(decoded_df), output)


def serve_replay_requests(
    spark: SparkSession, log: str, requests: str, output: str
) -> DataFrame:
    """Write the messages in each requested range, and return one summary row per request."""

    def add_user_id(raw_df: DataFrame) -> DataFrame:
        return decode_messages(raw_df, keep_raw=True).select(*raw_df.columns, "user_id")

    ranges_df = read_table(spark, requests, REPLAY_RANGES)
    aggregates = [
        expr("max(msg_offset) AS last_offset"),
        expr("count(*) AS message_count"),
        expr("count(DISTINCT user_id) AS user_count"),
    ]
    with ScratchSpace(spark, "replay-requests") as scratch:
        range_starts_df, messages_df = replay_ranges(
            read_log(spark, log), ranges_df, scratch, add_user_id
        )
        summaries_df = (
            write_table(messages_df, output).groupBy("range_id").agg(*aggregates)
        )
        result_df = materialize(
            range_starts_df.join(summaries_df, "range_id", "left"), "replay-summaries"
        )
    return result_df.fillna(0, ["message_count", "user_count"])


def consume_log(
    spark: SparkSession,
    log: str,
    output: str,
    topic: str | None = None,
    start: Offsets = LATEST,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Consume a log from ``start`` and append every decoded message to ``messages``."""
    job = StreamJob(spark, output, options, topic=topic)
    decoded_df = decode_messages(subscribe(job, log, topic, start))
    return job.append(
        decoded_df.select(*POSITION_COLUMNS, *EVENT_COLUMNS, "reason"), "messages"
    )


def relay_events(
    spark: SparkSession,
    actions: str,
    log: str,
    output: str,
    topic: str,
    start: Offsets = EARLIEST,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Subscribe to a topic at ``start``, publish behaviour events to it, and consume it.

    The events are published in the first run only, unless that run fails while publishing.
    """
    if not kafka.is_kafka(log) and not Folder(spark, log).exists():
        spark.createDataFrame([], LOG).limit(0).write.parquet(log)
    folder = Folder(spark, output)
    catch_up_options = replace(options, mode=CATCH_UP)
    if not folder.has(_PUBLISHED_FILE):
        with suppress(NothingWritten):
            consume_log(
                spark,
                log,
                output,
                topic,
                start,
                replace(catch_up_options, stop_after=None),
            )
        publish_events(spark, actions, log, topic)
        folder.write_json(_PUBLISHED_FILE, actions)
    elif folder.read_json(_PUBLISHED_FILE) != actions:
        raise ValueError(
            f"{output} belongs to a job that relays {folder.read_json(_PUBLISHED_FILE)}"
        )
    consumer_options = options if options.mode == FOLLOW else catch_up_options
    return consume_log(spark, log, output, topic, start, consumer_options)


def count_log_windows(
    spark: SparkSession,
    log: str,
    output: str,
    topic: str | None = None,
    start_offset: Offsets = EARLIEST,
    stop_offset: Offsets | None = None,
    window_ms: int = 50,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Count messages per user and log-timestamp window, and upsert the results into ``counts``.

    Reads only offsets in ``[start_offset, stop_offset)``, set globally or per partition. An
    out-of-range start resets to the earliest offset, and the job ends once all stop offsets are
    reached. Messages are never treated as late. Invalid messages go to ``quarantine``.
    """
    job = StreamJob(spark, output, options, topic=topic, window_ms=window_ms)
    return _count_by_window(
        job, subscribe(job, log, topic, start_offset, stop_offset), window_ms
    )


def count_log_ranges(
    spark: SparkSession,
    log: str,
    ranges: str,
    output: str,
    window_ms: int = 50,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Like :func:`count_log_windows`, but read each partition's start and stop offsets from a table.

    Multiple ``ranges`` for a partition are merged into one, from the first start to the last stop.
    """
    job = StreamJob(spark, output, options, ranges=ranges, window_ms=window_ms)
    stream_df = subscribe_to_ranges(job, log, read_table(spark, ranges, REPLAY_RANGES))
    return _count_by_window(job, stream_df, window_ms)


def _count_by_window(job: StreamJob, stream_df: DataFrame, window_ms: int) -> DataFrame:
    key_columns = ["topic", "user_id"]
    counts_table = job.upsert_table(
        "counts", [*key_columns, *BOUNDS], combine={"event_count": "sum"}
    )

    def count_valid_messages(messages_df: DataFrame) -> DataFrame:
        return window_counts(
            filter_valid_messages(messages_df), key_columns, "logged_ms", window_ms
        )

    outputs = {
        counts_table: count_valid_messages,
        job.append_table("quarantine"): quarantined,
    }
    job.fan_out(decode_messages(stream_df, require=["user_id"]), outputs)
    return counts_table.read()


def count_by_wall_clock(
    spark: SparkSession,
    log: str,
    output: str,
    topic: str | None = None,
    window_ms: int = 50,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Count messages per user in processing-time windows."""
    job = StreamJob(spark, output, options, topic=topic, window_ms=window_ms)
    counts_table = job.upsert_table(
        "counts", ["user_id", *BOUNDS], combine={"event_count": "sum"}
    )
    stamped_table = job.append_table("_stamped")

    def process_batch(users_df: DataFrame, batch_id: int) -> None:
        stamped_df = stamp(users_df, batch_id, stamped_table)
        counts_table.write(
            window_counts(stamped_df, ["user_id"], PROCESSED, window_ms), batch_id
        )
        stamped_table.discard_before(batch_id)

    decoded_df = decode_messages(subscribe(job, log, topic), require=["user_id"])
    job.run(filter_valid_messages(decoded_df).select("user_id"), process_batch)
    return counts_table.read()


def merge_new_offsets(
    spark: SparkSession,
    log: str,
    output: str,
    run: int | None = None,
    share: float = 1.0,
) -> DataFrame:
    """Resume from the last run's stop offsets and merge the new events into per-user ``totals``.

    ``share`` is the fraction of each partition's unread offsets to consume. Runs are numbered from 0,
    and ``run`` defaults to the next one. Its offset ranges are saved to ``offsets`` before aggregating,
    so a retried or repeated run covers the same messages and counts them exactly once.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, got {share}")
    folder = Folder(spark, output)
    messages_df = read_log(spark, log)
    offsets_table = AppendTable(folder / "offsets")
    merge_rules = {
        "event_count": "sum",
        "first_event_ms": "min",
        "last_event_ms": "max",
    }
    totals_table = UpsertTable(folder / "totals", ["user_id"], combine=merge_rules)
    next_run = 0 if totals_table.last_batch is None else totals_table.last_batch + 1
    if run is not None and run > next_run:
        raise ValueError(f"run {run} cannot start before run {next_run} has finished")
    if run is not None and run < next_run:
        return totals_table.read()

    previous_ranges_df = offsets_table.read([next_run - 1]) if next_run else None
    offsets_table.write(
        _get_next_offset_ranges(messages_df, previous_ranges_df, share), next_run
    )
    new_messages_df = filter_offsets(messages_df, offsets_table.read([next_run]))
    user_totals_df = (
        filter_valid_messages(decode_messages(new_messages_df, require=["user_id"]))
        .groupBy("user_id")
        .agg(
            expr("count(*) AS event_count"),
            expr("min(event_ms) AS first_event_ms"),
            expr("max(event_ms) AS last_event_ms"),
        )
    )
    totals_table.write(user_totals_df, next_run)
    return totals_table.read()


def _get_next_offset_ranges(
    messages_df: DataFrame, previous_ranges_df: DataFrame | None, share: float
) -> DataFrame:
    if previous_ranges_df is None:
        end_offsets_df = end_offsets(messages_df)
        start_offset_sql = "earliest_offset"
    else:
        consumed_ranges_df = previous_ranges_df.withColumn(
            "start_offset", lit(LOWEST_OFFSET)
        )
        end_offsets_df = end_offsets(
            filter_offsets(messages_df, consumed_ranges_df, inside=False)
        )
        end_offsets_df = end_offsets_df.join(
            previous_ranges_df.drop("start_offset"), list(PARTITION), "full"
        )
        start_offset_sql = "coalesce(stop_offset, earliest_offset)"
    lag_sql = f"greatest(end_offset - {start_offset_sql}, 0)"
    return end_offsets_df.selectExpr(
        *PARTITION,
        f"{start_offset_sql} AS start_offset",
        f"{start_offset_sql} + bigint(ceil({lag_sql} * {share:.9f})) AS stop_offset",
    )
