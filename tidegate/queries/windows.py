"""Tumbling-window aggregations over stored events and feeds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    try_subtract,
    zip_with,
)

from tidegate.functions.lists import array_to_string
from tidegate.functions.time import MINUTE_MS, window_start
from tidegate.jobs.common import (
    HAS_KEY_AND_AMOUNT,
    FEED_KEY_COLUMNS,
    HAS_USER_AND_EVENT_TIME,
    USER_KEY_COLUMNS,
)
from tidegate.operators import windows
from tidegate.operators.folds import (
    MergeableAggregate,
    aggregate_mergeable,
    reduce_in_order,
)
from tidegate.operators.routing import all_not_null
from tidegate.queries.sql_parts import floor_to
from tidegate.sources.tables import load

_KEY_MINUTE = [*FEED_KEY_COLUMNS, "window_start"]
_RIGHT_MINUTES = f"""(
    SELECT *, {floor_to("arrival_ms", MINUTE_MS)} AS window_start
    FROM right_feed WHERE {HAS_KEY_AND_AMOUNT})"""


def _load_right_feed_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = load(spark, data_dir, "right_feed").filter(HAS_KEY_AND_AMOUNT)
    return feed.withColumn("window_start", window_start("arrival_ms", MINUTE_MS))


def event_time_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per user and 4-second event-time window, including late events."""
    events = load(spark, data_dir, "user_actions").filter(HAS_USER_AND_EVENT_TIME)
    counts = windows.window_counts(events, USER_KEY_COLUMNS, "event_ms", 4000)
    return counts.select(*USER_KEY_COLUMNS, "event_count", *windows.BOUNDS)


EVENT_TIME_WINDOW_COUNTS_SQL = f"""
SELECT user_id, count(*) AS event_count, {floor_to("event_ms", 4000)} AS window_start,
       {floor_to("event_ms", 4000)} + 4000 AS window_end
FROM user_actions WHERE {HAS_USER_AND_EVENT_TIME} GROUP BY ALL"""


def _describe_actions(window: windows.WindowView) -> list[Column]:
    event_times = window.rows["event_ms"]
    seqs = window.rows["seq"]
    gaps = zip_with(
        F.slice(event_times, 2, size(event_times)), event_times, try_subtract
    )
    return [
        size(event_times).cast("bigint").alias("event_count"),
        array_to_string(window.rows["action_name"], separator=">", null_text="?").alias(
            "actions"
        ),
        array_max(gaps).alias("longest_gap_ms"),
        (seqs != sort_array(seqs)).alias("reordered"),
    ]


def window_sorted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort each user's actions by event time per 4-second window and flag out-of-order arrival."""
    events = load(spark, data_dir, "user_actions").filter(HAS_USER_AND_EVENT_TIME)
    events = events.select(*USER_KEY_COLUMNS, "event_ms", "seq", "action_name")
    order = ["event_ms", "seq"]
    summaries = windows.process_windows(
        events, USER_KEY_COLUMNS, "event_ms", 4000, order, _describe_actions
    )
    return summaries.drop("window_end")


WINDOW_SORTED_EVENTS_SQL = f"""
SELECT user_id, window_start, count(*) AS event_count,
       string_agg(coalesce(action_name, '?'), '>' ORDER BY event_ms, seq) AS actions,
       max(gap) AS longest_gap_ms, coalesce(bool_or(overtaken), false) AS reordered
FROM (SELECT *, event_ms - lag(event_ms) OVER sorted AS gap, seq < lag(seq) OVER sorted AS overtaken
      FROM (SELECT *, {floor_to("event_ms", 4000)} AS window_start FROM user_actions WHERE {HAS_USER_AND_EVENT_TIME})
      WINDOW sorted AS (PARTITION BY user_id, window_start ORDER BY event_ms, seq))
GROUP BY ALL"""

AMOUNT_STATISTICS = MergeableAggregate(
    create=lambda: {
        "rows": lit(0),
        "total": lit(0),
        "low": lit(None),
        "high": lit(None),
    },
    add=lambda acc, amount: {
        "rows": acc["rows"] + 1,
        "total": acc["total"] + amount,
        "low": least(acc["low"], amount),
        "high": greatest(acc["high"], amount),
    },
    merge=lambda partials: {
        "rows": F.sum(partials["rows"]),
        "total": F.sum(partials["total"]),
        "low": F.min(partials["low"]),
        "high": F.max(partials["high"]),
    },
    result=lambda acc: {
        "row_count": acc["rows"],
        "total": acc["total"],
        "smallest": acc["low"],
        "largest": acc["high"],
        "mean": acc["total"] / acc["rows"],
    },
)


def window_mergeable_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, sum, min, max and mean of amounts per key and minute via a custom aggregate."""
    feed = _load_right_feed_by_minute(spark, data_dir)
    return aggregate_mergeable(feed, _KEY_MINUTE, col("amount"), AMOUNT_STATISTICS)


AMOUNT_STATISTICS_SQL = f"""
SELECT feed_key, window_start, count(*) AS row_count, sum(amount)::BIGINT AS total,
       min(amount) AS smallest, max(amount) AS largest, sum(amount)::DOUBLE / count(*) AS mean
FROM {_RIGHT_MINUTES} GROUP BY ALL"""


def _balance_accumulator(
    rows: Column, balance: Column, change: Column, floor: Column
) -> Column:
    """Build the accumulator for a sequence of transactions on a balance floored at 0.

    ``balance`` is the closing balance if no transactions precede the sequence. Given a prior
    balance ``b``, the closing balance is ``max(b + change, floor)``.
    """
    schema = "struct<rows: bigint, balance: bigint, change: bigint, floor: bigint>"
    return struct(rows, balance, change, floor).cast(schema)


def _apply_transaction(run: Column, booking: Column) -> Column:
    amount = booking["change"]
    return _balance_accumulator(
        rows=run["rows"] + 1,
        balance=greatest(run["balance"] + amount, lit(0)),
        change=run["change"] + amount,
        floor=greatest(run["floor"] + amount, lit(0)),
    )


def _merge_balance_accumulators(earlier: Column, later: Column) -> Column:
    return _balance_accumulator(
        rows=earlier["rows"] + later["rows"],
        balance=greatest(earlier["balance"] + later["change"], later["floor"]),
        change=earlier["change"] + later["change"],
        floor=greatest(earlier["floor"] + later["change"], later["floor"]),
    )


def window_ordered_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the balance per key and minute by adding amounts in order, flooring each sum at 0.

    The update rule ``max(balance + amount, 0)`` is paired with a merge function for partial
    accumulators, so a hot key's window can be reduced across multiple tasks.
    """
    amount = col("amount")
    transaction = _balance_accumulator(
        rows=lit(1), balance=amount, change=amount, floor=lit(0)
    )
    feed = _load_right_feed_by_minute(spark, data_dir)
    return reduce_in_order(
        feed,
        _KEY_MINUTE,
        ["seq"],
        transaction,
        _apply_transaction,
        _merge_balance_accumulators,
    ).selectExpr(
        *_KEY_MINUTE, "reduced.rows AS row_count", "reduced.balance AS balance"
    )


FLOORED_BALANCES_SQL = f"""
SELECT feed_key, window_start, count(*) AS row_count,
       list_reduce(list(amount::BIGINT ORDER BY seq), lambda a, b: greatest(a + b, 0)) AS balance
FROM {_RIGHT_MINUTES} GROUP BY feed_key, window_start"""


def window_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most viewed items per one-minute event-time window."""
    views = load(spark, data_dir, "user_actions").filter("action_name = 'view'")
    views = views.filter(all_not_null("item_id"))
    top_items = windows.top_n_per_window(
        views, "item_id", "event_ms", MINUTE_MS, places=3
    )
    count_exprs = ["event_count AS view_count", "window_count AS window_views"]
    return top_items.selectExpr("window_start", "place", "item_id", *count_exprs)


WINDOW_TOP_ITEMS_SQL = f"""
SELECT window_start,
       (row_number() OVER (
           PARTITION BY window_start ORDER BY view_count DESC, item_id))::INT AS place,
       item_id, view_count,
       (sum(view_count) OVER (PARTITION BY window_start))::BIGINT AS window_views
FROM (SELECT {floor_to("event_ms", MINUTE_MS)} AS window_start, item_id, count(*) AS view_count
      FROM user_actions WHERE action_name = 'view' AND item_id IS NOT NULL AND event_ms IS NOT NULL
      GROUP BY ALL)
QUALIFY place <= 3"""


def event_vs_arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare event-time and arrival-time counts per 4-second window to show the effect of delays."""
    events = load(spark, data_dir, "user_actions").filter(all_not_null("event_ms"))
    return windows.compare_event_and_arrival_counts(
        events, "event_ms", "arrival_ms", 4000
    )


EVENT_VS_ARRIVAL_WINDOWS_SQL = f"""
WITH starts AS (
    SELECT {floor_to("event_ms", 4000)} AS happened, {floor_to("arrival_ms", 4000)} AS arrived
    FROM user_actions WHERE event_ms IS NOT NULL),
by_event AS (
    SELECT happened AS window_start, count(*) AS n, count(*) FILTER (happened = arrived) AS same
    FROM starts GROUP BY ALL),
by_arrival AS (SELECT arrived AS window_start, count(*) AS n FROM starts GROUP BY ALL)
SELECT window_start, coalesce(by_event.n, 0) AS by_event_time,
       coalesce(by_arrival.n, 0) AS by_arrival_time, coalesce(same, 0) AS by_both
FROM by_event FULL JOIN by_arrival USING (window_start)"""
