"""Queries that route, enrich and report on user behaviour events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tidegate.functions.time import MINUTE_MS, shift_time
from tidegate.jobs import activity as jobs
from tidegate.jobs.common import HAS_USER_AND_EVENT_TIME
from tidegate.operators.lag_risk import LagRiskModel
from tidegate.operators.linking import linked_groups
from tidegate.queries.sql_parts import MESSAGES_CTE, floor_to
from tidegate.sources.tables import load, table_path
from tidegate.storage import scratch_path


def _actions_path(data_dir: str) -> str:
    return table_path(data_dir, "user_actions")


def labelled_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out the event stream to four labelled sinks and return their contents."""
    outputs = jobs.fan_out_actions(
        spark, _actions_path(data_dir), scratch_path(spark, "labelled-sinks")
    )
    return outputs.select("sink_label", "seq", "user_id", "event_ms")


LABELLED_SINKS_SQL = f"""
SELECT unnest(CASE WHEN NOT ({HAS_USER_AND_EVENT_TIME}) THEN ['rejected']
                   WHEN action_name = 'purchase' THEN ['archive', 'purchases']
                   WHEN action_name IN ('sign_in', 'sign_out') THEN ['archive', 'access']
                   ELSE ['archive'] END) AS sink_label,
       seq, user_id, event_ms
FROM user_actions"""


def stream_dimension_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the event stream with the shelf and price from the item dimension."""
    items_path = table_path(data_dir, "item_dimension")
    output = scratch_path(spark, "enriched-actions")
    return jobs.enrich_actions(spark, _actions_path(data_dir), items_path, output)


ENRICHED_ACTIONS_SQL = """
SELECT seq, user_id, item_id, action_name, shelf, price_cents
FROM user_actions JOIN item_dimension USING (item_id)"""


def stream_log_to_shelf_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per shelf and minute from the purchases in the raw log stream."""
    log_path = table_path(data_dir, "behavior_log")
    items_path = table_path(data_dir, "item_dimension")
    return jobs.keep_shelf_revenue(
        spark, log_path, items_path, scratch_path(spark, "shelf-revenue")
    )


SHELF_REVENUE_SQL = f"""
WITH {MESSAGES_CTE}
SELECT shelf, {floor_to("event_ms", MINUTE_MS)} AS window_start, count(*) AS match_count,
       sum(price_cents)::BIGINT AS revenue_cents
FROM messages JOIN item_dimension USING (item_id)
WHERE action_name = 'purchase' AND event_ms IS NOT NULL
  AND shelf IS NOT NULL AND price_cents IS NOT NULL
GROUP BY ALL"""


def stream_window_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up per-user 4 s window counts into per-minute totals and peaks."""
    rollup = jobs.roll_up_activity(
        spark, _actions_path(data_dir), scratch_path(spark, "rollup")
    )
    return rollup.withColumnRenamed("period_start", "minute_start")


ACTIVITY_ROLLUP_SQL = f"""
SELECT {floor_to("window_start", MINUTE_MS)} AS minute_start, count(*) AS user_windows,
       sum(n)::BIGINT AS event_count, max(n) AS peak_count,
       first(user_id ORDER BY n DESC, user_id) AS peak_user_id
FROM (SELECT user_id, {floor_to("arrival_ms", 4000)} AS window_start, count(*) AS n
      FROM user_actions WHERE user_id IS NOT NULL GROUP BY ALL)
GROUP BY ALL"""


def stream_distinct_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count and approximate distinct user count per minute."""
    output = scratch_path(spark, "active-users")
    return jobs.estimate_active_users(spark, _actions_path(data_dir), output)


def stream_inactivity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events with a one-minute inactivity gap."""
    return jobs.close_visits(
        spark, _actions_path(data_dir), scratch_path(spark, "visits")
    )


VISITS_SQL = """
WITH steps AS (
    SELECT *, arrival_ms - lag(arrival_ms) OVER (
                  PARTITION BY user_id ORDER BY arrival_ms, seq) AS gap
    FROM user_actions WHERE user_id IS NOT NULL),
visits AS (
    SELECT *, count(*) FILTER (gap > 60000) OVER (
                  PARTITION BY user_id ORDER BY arrival_ms, seq) AS visit
    FROM steps)
SELECT user_id, min(arrival_ms) AS first_ms, max(arrival_ms) AS last_ms, count(*) AS event_count,
       count(*) FILTER (action_name = 'purchase') AS purchase_count
FROM visits GROUP BY user_id, visit"""


def stream_drop_resent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event stream, dropping events resent within one minute."""
    return jobs.drop_resent_events(
        spark, _actions_path(data_dir), scratch_path(spark, "first-sends")
    )


FIRST_SENDS_SQL = """
SELECT * FROM user_actions
QUALIFY coalesce(arrival_ms - lag(arrival_ms) OVER (
    PARTITION BY user_id, item_id, category, client_ip, action_name, event_ms
    ORDER BY arrival_ms, seq) > 60000, true)"""


def late_event_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the first half of the time range and score the rest for risk of a lag over 3 s."""
    events = load(spark, data_dir, "user_actions").filter(HAS_USER_AND_EVENT_TIME)
    events = events.withColumn(
        "was_slow", col("event_ms") < shift_time("arrival_ms", -3000)
    )
    first_ms, last_ms = events.select(F.min("arrival_ms"), F.max("arrival_ms")).first()
    is_train = col("arrival_ms") <= ((first_ms or 0) + (last_ms or 0)) // 2
    model = LagRiskModel.fit(events.filter(is_train), "user_id", "was_slow")
    return model.score(events.filter(~is_train).select("seq", "user_id", "was_slow"))


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into connected components linked by shared client IP addresses."""
    events = load(spark, data_dir, "user_actions")
    addresses = events.selectExpr("user_id", "nullif(client_ip, '') AS address")
    return linked_groups(addresses, "user_id", "address")


LINKED_USER_GROUPS_SQL = """
WITH RECURSIVE
uses AS (SELECT DISTINCT user_id, client_ip FROM user_actions WHERE user_id IS NOT NULL),
stars AS (
    SELECT user_id, min(user_id) OVER (PARTITION BY client_ip) AS hub
    FROM uses WHERE client_ip <> ''),
links AS (SELECT user_id AS a, hub AS b FROM stars UNION SELECT hub, user_id FROM stars),
reach (user_id, origin) AS (
    SELECT user_id, user_id FROM uses
    UNION
    SELECT b, origin FROM reach JOIN links ON a = user_id WHERE origin < b)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach GROUP BY user_id"""
