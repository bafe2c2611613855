"""Queries that publish, decode, audit and replay the message log."""

from pyspark.sql import DataFrame, SparkSession

from tidegate.jobs import logs as jobs
from tidegate.operators.log_offsets import PARTITION, audit_offsets
from tidegate.queries.sql_parts import MESSAGES_CTE, floor_to
from tidegate.sources.tables import load, table_path
from tidegate.storage import scratch_path
from tidegate.streaming.job import CATCH_UP, StreamOptions

STEADY_TOPIC = "behavior_steady"
PUBLISHED_TOPIC = "behavior_published"

_WINDOW_BOUNDS = f"""{floor_to("logged_ms", 50)} AS window_start,
       {floor_to("logged_ms", 50)} + 50 AS window_end"""


def _log_path(data_dir: str) -> str:
    return table_path(data_dir, "behavior_log")


def offset_replay_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per user and 50 ms log-time window in offsets [0, 500) of the steady topic."""
    output_path = scratch_path(spark, "offset-replay-counts")
    counts = jobs.count_log_windows(
        spark, _log_path(data_dir), output_path, STEADY_TOPIC, 0, 500
    )
    return counts.select("user_id", "event_count", "window_start", "window_end")


OFFSET_REPLAY_COUNTS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT user_id, count(*) AS event_count, {_WINDOW_BOUNDS}
FROM messages
WHERE topic = '{STEADY_TOPIC}' AND msg_offset >= 0 AND msg_offset < 500 AND user_id IS NOT NULL
GROUP BY ALL"""


def partition_bounds_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per topic, user and 50 ms window in each partition's overall replay range."""
    ranges_path = table_path(data_dir, "replay_ranges")
    output_path = scratch_path(spark, "bounded-counts")
    return jobs.count_log_ranges(spark, _log_path(data_dir), ranges_path, output_path)


BOUNDED_LOG_COUNTS_SQL = f"""
WITH {MESSAGES_CTE},
extents AS (
    SELECT topic, partition_id, min(msg_offset) AS lowest, max(msg_offset) AS highest
    FROM messages GROUP BY ALL),
bounds AS (
    SELECT topic, partition_id, max(coalesce(stop_offset, highest + 1)) AS stop,
           min(if(start_offset BETWEEN lowest AND highest + 1, start_offset, lowest)) AS start
    FROM replay_ranges JOIN extents USING (topic, partition_id) GROUP BY ALL)
SELECT topic, user_id, {_WINDOW_BOUNDS}, count(*) AS event_count
FROM messages JOIN bounds USING (topic, partition_id)
WHERE msg_offset >= start AND msg_offset < stop AND user_id IS NOT NULL GROUP BY ALL"""


def restart_resume_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per topic, user and 50 ms window, stopping and resuming the job midway."""
    log_path = _log_path(data_dir)
    output_path = scratch_path(spark, "resumed-counts")
    jobs.count_log_windows(
        spark, log_path, output_path, options=StreamOptions(batches=2, stop_after=1)
    )
    return jobs.count_log_windows(
        spark, log_path, output_path, options=StreamOptions(batches=2)
    )


LOG_WINDOW_COUNTS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT topic, user_id, {_WINDOW_BOUNDS}, count(*) AS event_count
FROM messages WHERE user_id IS NOT NULL GROUP BY ALL"""


def wall_clock_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per user and 50 ms processing-time window; windows vary between runs."""
    return jobs.count_by_wall_clock(
        spark, _log_path(data_dir), scratch_path(spark, "wall-clock-counts")
    )


def offset_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge per-user totals in three incremental runs, each reading a third of every partition."""
    output_path = scratch_path(spark, "user-totals")
    for fraction in (1 / 3, 1 / 2):
        jobs.merge_new_offsets(spark, _log_path(data_dir), output_path, share=fraction)
    return jobs.merge_new_offsets(spark, _log_path(data_dir), output_path)


USER_LOG_TOTALS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT user_id, count(*) AS event_count, min(event_ms) AS first_event_ms,
       max(event_ms) AS last_event_ms
FROM messages WHERE user_id IS NOT NULL GROUP BY ALL"""


def publish_events_to_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all behaviour events to a new log and return the written messages."""
    actions_path = table_path(data_dir, "user_actions")
    log_path = scratch_path(spark, "published-log")
    return jobs.publish_events(
        spark, actions_path, log_path, PUBLISHED_TOPIC
    ).selectExpr("seq", "partition_id", "msg_offset", "string(payload) AS payload")


def live_broker_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all events to a topic, then consume them from the earliest offsets.

    The ``spark.tidegate.relayLog`` setting specifies the log location, for example
    ``kafka://host:9092``. If it is unset, a new Parquet log is used.
    """
    actions_path = table_path(data_dir, "user_actions")
    output_path = scratch_path(spark, "relay")
    log_location = spark.conf.get("spark.tidegate.relayLog", None) or scratch_path(
        spark, "relay-log"
    )
    options = StreamOptions(mode=CATCH_UP)
    return jobs.relay_events(
        spark, actions_path, log_location, output_path, PUBLISHED_TOPIC, options=options
    )


def decode_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the log's well-formed messages into typed events."""
    return jobs.decode_log(
        spark, _log_path(data_dir), scratch_path(spark, "decoded-log")
    )


DECODED_EVENTS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT topic, partition_id, msg_offset, logged_ms, user_id, item_id, category, client_ip,
       action_name, event_ms
FROM messages WHERE well_formed"""


def log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages invalid for event-time jobs and return their offset, reason and size."""
    rejected = jobs.quarantine_log(
        spark, _log_path(data_dir), scratch_path(spark, "quarantine")
    )
    size_expr = "bigint(coalesce(octet_length(payload), 0)) AS payload_bytes"
    return rejected.selectExpr(*PARTITION, "msg_offset", "reason", size_expr)


LOG_QUARANTINE_SQL = f"""
WITH {MESSAGES_CTE}
SELECT topic, partition_id, msg_offset,
       CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
            WHEN NOT well_formed THEN 'malformed'
            WHEN user_id IS NULL THEN 'no_user' ELSE 'no_time' END AS reason,
       coalesce(octet_length(payload), 0)::BIGINT AS payload_bytes
FROM messages WHERE user_id IS NULL OR event_ms IS NULL"""


def offset_ranges_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset range read and the message and user counts for each replay request."""
    ranges_path = table_path(data_dir, "replay_ranges")
    output_path = scratch_path(spark, "replayed-ranges")
    return jobs.serve_replay_requests(
        spark, _log_path(data_dir), ranges_path, output_path
    )


REPLAYED_RANGES_SQL = f"""
WITH {MESSAGES_CTE},
extents AS (
    SELECT topic, partition_id, min(msg_offset) AS lowest, max(msg_offset) AS highest
    FROM messages GROUP BY ALL),
requests AS (
    SELECT *, if(start_offset BETWEEN lowest AND highest + 1, start_offset, lowest) AS read_from
    FROM replay_ranges LEFT JOIN extents USING (topic, partition_id))
SELECT range_id, read_from, max(msg_offset) AS last_offset, count(msg_offset) AS message_count,
       count(DISTINCT user_id) AS user_count
FROM requests r LEFT JOIN messages m
     ON m.topic = r.topic AND m.partition_id = r.partition_id AND msg_offset >= read_from
    AND msg_offset < coalesce(stop_offset, highest + 1)
GROUP BY ALL"""


def partition_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the offset range, gaps, time range and volume of each log partition."""
    return audit_offsets(load(spark, data_dir, "behavior_log"))


PARTITION_OFFSET_AUDIT_SQL = f"""
SELECT topic, partition_id, min(msg_offset) AS earliest_offset, max(msg_offset) + 1 AS end_offset,
       count(*) AS message_count, coalesce(sum(step - 1), 0)::BIGINT AS missing_offsets,
       count(*) FILTER (step > 1) AS gap_count,
       min(logged_ms) AS first_logged_ms, max(logged_ms) AS last_logged_ms,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
FROM (SELECT *, {floor_to("epoch_us(logged_at)", 1000)} // 1000 AS logged_ms,
             msg_offset - lag(msg_offset) OVER (
                 PARTITION BY topic, partition_id ORDER BY msg_offset) AS step
      FROM behavior_log)
GROUP BY ALL"""
