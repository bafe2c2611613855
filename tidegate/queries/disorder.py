"""Queries over out-of-order behaviour events: reordering, joins and aggregation with late panes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, try_sum

from tidegate.jobs import disorder as jobs
from tidegate.jobs.common import USER_KEY_COLUMNS
from tidegate.operators.folds import MergeableAggregate
from tidegate.operators.windows import BOUNDS
from tidegate.queries.sql_parts import floor_to
from tidegate.sources.tables import table_path
from tidegate.storage import scratch_path
from tidegate.streaming.job import StreamOptions

_PRECEDING_ROWS_WINDOW = (
    "(ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)
_WATERMARKED_CTE = f"""
met AS MATERIALIZED (
    SELECT *, {floor_to("event_ms", 4000)} AS window_start,
           max(event_ms) OVER {_PRECEDING_ROWS_WINDOW} - 3001 AS met_ms
    FROM user_actions WHERE user_id IS NOT NULL AND event_ms IS NOT NULL)"""

# The total is null on 64-bit overflow, so that corrupt timestamps cannot fail the job.
LAG_STATISTICS = MergeableAggregate(
    create=lambda: {"rows": lit(0), "total": lit(0), "longest": lit(None)},
    add=lambda acc, lag: {
        "rows": acc["rows"] + 1,
        "total": acc["total"] + lag,
        "longest": greatest(acc["longest"], lag),
    },
    merge=lambda partials: {
        "rows": F.sum(partials["rows"]),
        "total": try_sum(partials["total"]),
        "longest": F.max(partials["longest"]),
    },
    result=lambda acc: {
        "event_count": acc["rows"],
        "lag_total_ms": acc["total"],
        "lag_max_ms": acc["longest"],
    },
)


def lag_panes(
    spark: SparkSession,
    actions: str,
    output: str,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Return the event count, distinct item count and lag statistics for each pane."""
    lag_expr = "try_subtract(arrival_ms, event_ms)"
    distinct_counts = {"item_count": "item_id"}
    panes = jobs.aggregate_with_late_data(
        spark,
        actions,
        output,
        LAG_STATISTICS,
        lag_expr,
        distinct_counts,
        options=options,
    )
    metric_columns = ["event_count", "item_count", "lag_total_ms", "lag_max_ms"]
    return panes.select(*USER_KEY_COLUMNS, *BOUNDS, "pane", *metric_columns)


def late_pane_aggregates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events, items and lag per user and 4 s window, re-emitting on each late event."""
    return lag_panes(
        spark, table_path(data_dir, "user_actions"), scratch_path(spark, "lag-panes")
    )


LAG_PANES_SQL = f"""
WITH {_WATERMARKED_CTE},
counted AS MATERIALIZED (
    SELECT *, count(*) FILTER (met_ms >= window_start + 3999) OVER (
                  PARTITION BY user_id, window_start ORDER BY seq) AS since
    FROM met WHERE met_ms IS NULL OR met_ms < window_start + 8999)
SELECT user_id, window_start, window_start + 4000 AS window_end, pane, count(*) AS event_count,
       count(DISTINCT item_id) AS item_count, sum(arrival_ms - event_ms)::BIGINT AS lag_total_ms,
       max(arrival_ms - event_ms) AS lag_max_ms
FROM (SELECT DISTINCT user_id, window_start, since AS pane FROM counted)
JOIN counted USING (user_id, window_start)
WHERE since <= pane GROUP BY user_id, window_start, pane"""


def views_before_purchases(
    spark: SparkSession,
    actions: str,
    output: str,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Join views to purchases in the next 20 s on user and item, dropping late events."""
    filters = "action_name = 'view'", "action_name = 'purchase'"
    pairs = jobs.join_late_streams(
        spark, actions, actions, output, *filters, options=options
    )
    select_exprs = [
        "left_seq AS view_seq",
        "right_seq AS purchase_seq",
        "gap_ms AS wait_ms",
    ]
    return pairs.selectExpr("user_id", "item_id", *select_exprs)


def late_data_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join views to purchases on event time, using the minimum of the two streams' watermarks."""
    actions = table_path(data_dir, "user_actions")
    return views_before_purchases(
        spark, actions, scratch_path(spark, "viewed-purchases")
    )


VIEWS_BEFORE_PURCHASES_SQL = f"""
WITH usable AS (
    SELECT *, max(event_ms) FILTER (action_name = 'view') OVER {_PRECEDING_ROWS_WINDOW} AS viewed,
           max(event_ms) FILTER (action_name = 'purchase') OVER {_PRECEDING_ROWS_WINDOW} AS bought
    FROM user_actions WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND event_ms IS NOT NULL),
in_time AS (FROM usable WHERE (event_ms <= viewed - 3001 AND event_ms <= bought - 3001) IS NOT TRUE)
SELECT user_id, item_id, v.seq AS view_seq, p.seq AS purchase_seq,
       p.event_ms - v.event_ms AS wait_ms
FROM in_time v JOIN in_time p USING (user_id, item_id)
WHERE v.action_name = 'view' AND p.action_name = 'purchase' AND wait_ms BETWEEN 0 AND 20000"""


def event_time_reorder_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each user's events in event-time order as the watermark (3 s delay) passes them."""
    actions = table_path(data_dir, "user_actions")
    output = scratch_path(spark, "reordered-events")
    return jobs.reorder_events(spark, actions, output).drop("arrival_ms")


REORDERED_EVENTS_SQL = f"""
WITH {_WATERMARKED_CTE},
watermarks AS (SELECT DISTINCT greatest(met_ms, event_ms - 3001) AS watermark_ms FROM met)
SELECT seq, user_id, item_id, category, client_ip, action_name, event_ms,
       row_number() OVER (PARTITION BY user_id ORDER BY event_ms, seq) AS event_no, watermark_ms
FROM (FROM met WHERE met_ms IS NULL OR event_ms > met_ms)
ASOF LEFT JOIN watermarks ON event_ms <= watermark_ms"""
