"""Watermark and late-data queries with 4 s windows, a 3 s delay and 5 s of allowed lateness."""

from pyspark.sql import DataFrame, SparkSession

from tidegate.jobs import late_data as jobs
from tidegate.jobs.common import HAS_USER_AND_EVENT_TIME
from tidegate.operators import deadlines, partition_progress, watermarks
from tidegate.operators.messages import decode_messages, filter_valid_messages
from tidegate.operators.routing import all_not_null
from tidegate.queries.sql_parts import MESSAGES_CTE, floor_to
from tidegate.sources.tables import load, table_path
from tidegate.storage import scratch_path

LAGGED_TOPIC = "behavior_lagged"
POLICY = watermarks.LatenessPolicy(window_ms=4000, delay_ms=3000, lateness_ms=5000)
IDLE_MS = 20_000

_WINDOW_BOUNDS = f"""{floor_to("event_ms", 4000)} AS window_start,
           {floor_to("event_ms", 4000)} + 4000 AS window_end"""
_LATENESS_CASE = """CASE WHEN watermark_ms >= window_end + 4999 THEN 'too_late'
                   WHEN watermark_ms >= window_end - 1 THEN 'late_allowed'
                   ELSE 'on_time' END AS lateness"""
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_LAGGED_ARRIVALS_CTE = f"""{MESSAGES_CTE},
arrivals AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY logged_us, partition_id, msg_offset) AS seq
    FROM messages WHERE topic = '{LAGGED_TOPIC}' AND {HAS_USER_AND_EVENT_TIME})"""
_ACTION_ARRIVALS_CTE = (
    f"arrivals AS (SELECT * FROM user_actions WHERE {HAS_USER_AND_EVENT_TIME})"
)
_LATENESS_CTE = f"""
met AS (
    SELECT *, {_WINDOW_BOUNDS},
           max(event_ms) OVER (ORDER BY seq {_PRECEDING_ROWS_FRAME}) - 3001 AS watermark_ms,
           max(event_ms) OVER (ORDER BY seq) - 3001 AS watermark_after
    FROM arrivals),
classes AS MATERIALIZED (SELECT *, {_LATENESS_CASE} FROM met)"""


def _load_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_messages(
        decode_messages(load(spark, data_dir, "behavior_log"), ["user_id", "event_ms"])
    )


def late_data_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lagged topic's events per user and window, emitting on-time and late panes."""
    log_path = table_path(data_dir, "behavior_log")
    output_path = scratch_path(spark, "late-data-counts")
    return jobs.count_with_late_data(spark, log_path, output_path, LAGGED_TOPIC)


_PANES_SQL = """
on_time AS (
    SELECT user_id, window_start, window_end, count(*) AS event_count
    FROM classes WHERE lateness = 'on_time' GROUP BY ALL),
counted AS (
    SELECT *, count(*) OVER by_window AS event_count,
           count(*) FILTER (lateness = 'late_allowed') OVER by_window AS pane
    FROM classes WHERE lateness <> 'too_late'
    WINDOW by_window AS (PARTITION BY user_id, window_start ORDER BY seq))
SELECT user_id, window_start, window_end, 0::BIGINT AS pane, event_count,
       watermark_after AS watermark_ms
FROM on_time ASOF LEFT JOIN (SELECT DISTINCT watermark_after FROM classes)
     ON window_end - 1 <= watermark_after
UNION ALL
SELECT user_id, window_start, window_end, pane, event_count, watermark_ms
FROM counted WHERE lateness = 'late_allowed'"""
LATE_DATA_COUNTS_SQL = f"WITH {_LAGGED_ARRIVALS_CTE}, {_LATENESS_CTE}, {_PANES_SQL}"


def stored_event_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every pane of the per-user window counts from stored events in batch mode."""
    actions_path = table_path(data_dir, "user_actions")
    return jobs.backfill_panes(
        spark, actions_path, scratch_path(spark, "stored-event-panes")
    )


STORED_EVENT_PANES_SQL = f"WITH {_ACTION_ARRIVALS_CTE}, {_LATENESS_CTE}, {_PANES_SQL}"


def too_late_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lagged topic's events that exceeded their window's allowed lateness."""
    log_path = table_path(data_dir, "behavior_log")
    output_path = scratch_path(spark, "too-late")
    return jobs.divert_too_late(spark, log_path, output_path, LAGGED_TOPIC)


TOO_LATE_EVENTS_SQL = f"""
WITH {_LAGGED_ARRIVALS_CTE}, {_LATENESS_CTE}
SELECT partition_id, msg_offset, user_id, item_id, category, client_ip, action_name, event_ms,
       watermark_ms
FROM classes WHERE lateness = 'too_late'"""


def stream_idle_aware_late_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by user, window and lateness, using the slowest active partition's watermark."""
    log_path = table_path(data_dir, "behavior_log")
    output_path = scratch_path(spark, "idle-aware-counts")
    return jobs.count_by_slowest_partition(
        spark, log_path, output_path, LAGGED_TOPIC, idle_ms=IDLE_MS
    )


_IDLE_AWARE_LATENESS_CTE = f"""{_LAGGED_ARRIVALS_CTE},
progress AS (
    SELECT seq, logged_us, max(event_ms) OVER in_turn AS own_ms,
           lead(seq, 1, 9223372036854775807) OVER in_turn AS next_seq
    FROM arrivals WINDOW in_turn AS (PARTITION BY partition_id ORDER BY seq)),
slowest AS (
    SELECT a.seq, min(p.own_ms) AS slowest_ms
    FROM arrivals a JOIN progress p ON p.seq <= a.seq AND a.seq < p.next_seq
    WHERE a.logged_us - p.logged_us <= 20000000 GROUP BY a.seq),
met AS (
    SELECT seq, user_id, {_WINDOW_BOUNDS},
           max(slowest_ms) OVER (ORDER BY seq {_PRECEDING_ROWS_FRAME}) - 3001 AS watermark_ms,
           max(slowest_ms) OVER (ORDER BY seq) - 3001 AS watermark_after
    FROM arrivals JOIN slowest USING (seq)),
classes AS MATERIALIZED (SELECT *, {_LATENESS_CASE} FROM met)"""
IDLE_AWARE_LATE_COUNTS_SQL = f"""
WITH {_IDLE_AWARE_LATENESS_CTE}
SELECT user_id, window_start, window_end,
       count(*) FILTER (lateness = 'on_time') AS on_time,
       count(*) FILTER (lateness = 'late_allowed') AS late_allowed,
       count(*) FILTER (lateness = 'too_late') AS too_late
FROM classes GROUP BY ALL"""


def stream_idle_aware_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit every pane of the window counts, using the slowest active partition's watermark."""
    log_path = table_path(data_dir, "behavior_log")
    output_path = scratch_path(spark, "idle-aware-panes")
    return jobs.count_with_late_data(
        spark, log_path, output_path, LAGGED_TOPIC, idle_ms=IDLE_MS
    )


IDLE_AWARE_PANES_SQL = f"WITH {_IDLE_AWARE_LATENESS_CTE}, {_PANES_SQL}"


def late_pane_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every pane of the per-user window counts and return the resulting table."""
    actions_path = table_path(data_dir, "user_actions")
    return jobs.upsert_window_counts(
        spark, actions_path, scratch_path(spark, "newest-panes")
    )


NEWEST_PANES_SQL = f"""
WITH {_ACTION_ARRIVALS_CTE}, {_LATENESS_CTE}
SELECT user_id, window_start, window_end, count(*) AS event_count,
       count(*) FILTER (lateness = 'late_allowed') AS pane
FROM classes WHERE lateness <> 'too_late' GROUP BY ALL"""


def stream_closed_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per user in windows closed by the watermark, with no allowed lateness."""
    actions_path = table_path(data_dir, "user_actions")
    return jobs.append_closed_windows(
        spark, actions_path, scratch_path(spark, "closed-windows")
    )


CLOSED_WINDOW_COUNTS_SQL = f"""
WITH {_ACTION_ARRIVALS_CTE}, {_LATENESS_CTE}
SELECT user_id, window_start, window_end, count(*) AS event_count
FROM classes
WHERE lateness = 'on_time' AND window_end + 3000 <= (SELECT max(event_ms) FROM arrivals)
GROUP BY ALL"""


def late_rows_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge too-late events from the side output back into the window counts."""
    actions_path = table_path(data_dir, "user_actions")
    return jobs.repair_window_counts(
        spark, actions_path, scratch_path(spark, "repaired-counts")
    )


REPAIRED_COUNTS_SQL = f"""
WITH {_ACTION_ARRIVALS_CTE}, {_LATENESS_CTE}
SELECT user_id, window_start, count(*) AS event_count,
       count(*) FILTER (lateness = 'too_late') AS recovered_count,
       CASE WHEN bool_and(lateness = 'too_late') THEN 'inserted'
            WHEN bool_or(lateness = 'too_late') THEN 'updated' ELSE 'kept' END AS outcome
FROM classes GROUP BY user_id, window_start"""


def row_watermark_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each stored event with the watermark at arrival and its lateness class."""
    events = load(spark, data_dir, "user_actions").filter(HAS_USER_AND_EVENT_TIME)
    return watermarks.classify_lateness(events, "event_ms", ["seq"], POLICY).select(
        "seq", "user_id", "event_ms", "window_end", "watermark_ms", "lateness"
    )


ROW_WATERMARK_CLASSES_SQL = f"""
WITH {_ACTION_ARRIVALS_CTE}, {_LATENESS_CTE}
SELECT seq, user_id, event_ms, window_end, watermark_ms, lateness FROM classes"""


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per lateness class for ten combinations of delay and allowed lateness."""
    events = load(spark, data_dir, "user_actions").filter(HAS_USER_AND_EVENT_TIME)
    delays_ms = (0, 1000, 2000, 3000, 15_000)
    lateness_limits_ms = (0, 5000)
    return deadlines.sweep_policies(
        events, "event_ms", "seq", 4000, delays_ms, lateness_limits_ms
    )


WATERMARK_DELAY_SWEEP_SQL = f"""
WITH {_ACTION_ARRIVALS_CTE}, {_LATENESS_CTE},
overdue AS (
    SELECT coalesce(watermark_ms + 3000 - (window_end - 1), -1) AS ms FROM met
    UNION ALL SELECT NULL),
delayed AS (SELECT ms, unnest([0, 1000, 2000, 3000, 15000])::BIGINT AS delay_ms FROM overdue),
settings AS (
    SELECT delay_ms, unnest([0, 5000])::BIGINT AS lateness_ms, ms - delay_ms AS past_end
    FROM delayed)
SELECT delay_ms, lateness_ms, count(*) FILTER (past_end < 0) AS on_time,
       count(*) FILTER (past_end >= 0 AND past_end < lateness_ms) AS late_allowed,
       count(*) FILTER (past_end >= lateness_ms) AS too_late
FROM settings GROUP BY ALL"""


def monotonic_time_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-order ticks and flag those whose 5 ms window had already closed."""
    ticks = load(spark, data_dir, "key_ticks").filter(
        all_not_null("feed_key", "event_ms")
    )
    return watermarks.find_out_of_order_rows(ticks, "event_ms", ["seq"], window_ms=5)


TIME_ORDER_VIOLATIONS_SQL = f"""
SELECT *, newest_ms - event_ms AS behind_ms, newest_ms >= {floor_to("event_ms", 5)} + 5 AS dropped
FROM (SELECT seq, feed_key, event_ms, max(event_ms) OVER (ORDER BY seq {_PRECEDING_ROWS_FRAME}) AS newest_ms
      FROM key_ticks WHERE feed_key IS NOT NULL AND event_ms IS NOT NULL)
WHERE event_ms < newest_ms"""


def idle_partition_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a log partition was idle for over 20 s, with its event-time progress."""
    messages = decode_messages(load(spark, data_dir, "behavior_log"))
    return partition_progress.find_idle_gaps(messages, IDLE_MS)


IDLE_PARTITION_GAPS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT topic, partition_id, msg_offset, logged_ms AS silent_from_ms,
       coalesce(lead(logged_ms) OVER in_turn, max(logged_ms) OVER (PARTITION BY topic))
           - logged_ms AS silent_ms,
       lead(logged_ms) OVER in_turn IS NOT NULL AS resumed,
       max(event_ms) OVER in_turn AS progress_ms
FROM messages
WINDOW in_turn AS (PARTITION BY topic, partition_id ORDER BY logged_us, msg_offset)
QUALIFY silent_ms > 20000"""


def partition_watermark_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lagged topic's watermark every 100 ms as the minimum over active partitions."""
    events = _load_log_events(spark, data_dir).filter(f"topic = '{LAGGED_TOPIC}'")
    return partition_progress.watermark_progress(
        events, POLICY.delay_ms, IDLE_MS, slot_ms=100
    )


PARTITION_WATERMARK_PROGRESS_SQL = f"""
WITH {_LAGGED_ARRIVALS_CTE},
progress AS (
    SELECT partition_id, logged_ms,
           max(event_ms) OVER (PARTITION BY partition_id ORDER BY seq) - 3001 AS own_ms
    FROM arrivals),
active AS (
    SELECT slot_end, partition_id, max(own_ms) AS own_ms
    FROM (SELECT DISTINCT {floor_to("logged_ms", 100)} + 100 AS slot_end FROM arrivals)
    JOIN progress ON logged_ms >= slot_end - 20000 AND logged_ms < slot_end
    GROUP BY ALL)
SELECT slot_end, count(*) AS active_partitions,
       first(partition_id ORDER BY own_ms, partition_id) AS slowest_partition,
       min(own_ms) AS lowest_ms, max(min(own_ms)) OVER (ORDER BY slot_end) AS watermark_ms
FROM active GROUP BY slot_end"""


def partition_skew_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each partition's too-late events under topic-level and per-partition watermarks."""
    return partition_progress.count_skew_dropped_events(
        _load_log_events(spark, data_dir), POLICY
    )


PARTITION_SKEW_LATENESS_SQL = f"""
WITH {MESSAGES_CTE},
met AS (
    SELECT topic, partition_id, {floor_to("event_ms", 4000)} + 12000 AS deadline,
           max(event_ms) OVER (
               PARTITION BY topic ORDER BY logged_us, partition_id, msg_offset {_PRECEDING_ROWS_FRAME}
           ) AS shared,
           max(event_ms) OVER (
               PARTITION BY topic, partition_id ORDER BY logged_us, msg_offset {_PRECEDING_ROWS_FRAME}) AS own
    FROM messages WHERE {HAS_USER_AND_EVENT_TIME})
SELECT topic, partition_id, count(*) AS event_count,
       count(*) FILTER (shared >= deadline) AS too_late_shared,
       count(*) FILTER (own >= deadline) AS too_late_own
FROM met GROUP BY ALL"""


def event_lag_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate p50, p95 and p99 event lag per partition."""
    events = filter_valid_messages(
        decode_messages(load(spark, data_dir, "behavior_log"), ["event_ms"])
    )
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    return partition_progress.lag_quantiles(events, quantiles)
