"""Window queries with count triggers and continuous event-time triggers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tidegate.functions.lists import array_to_string
from tidegate.jobs import triggers as jobs
from tidegate.jobs.common import HAS_KEY_AND_AMOUNT, FEED_KEY_COLUMNS
from tidegate.jobs.feeds import fire_count_trigger
from tidegate.operators.continuous_trigger import continuous_firings
from tidegate.operators.count_windows import (
    RetentionPolicy,
    TriggerSums,
    count_trigger_sums,
    count_windows,
)
from tidegate.operators.routing import all_not_null
from tidegate.operators.scans import running_sum, scan
from tidegate.operators.windows import BOUNDS
from tidegate.queries.sql_parts import floor_to, numbered_feed
from tidegate.queries.windows import AMOUNT_STATISTICS
from tidegate.sources.tables import load, table_path
from tidegate.storage import scratch_path

_TICKS_CTE = f"""
ticks AS (
    SELECT *, {floor_to("event_ms", 5)} AS window_start,
           {floor_to("event_ms", 5)} + 5 AS window_end,
           max(event_ms) OVER (
               ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_ms
    FROM key_ticks WHERE feed_key IS NOT NULL AND event_ms IS NOT NULL)"""
_ON_TIME_CONDITION = "newest_ms IS NULL OR newest_ms < window_end"


def _firings_cte(predicate: str) -> str:
    return f"""{_TICKS_CTE},
windows AS (
    SELECT feed_key, window_start, window_end, list(event_ms ORDER BY seq) AS times
    FROM ticks WHERE {predicate} GROUP BY ALL),
firings AS (
    SELECT * FROM (SELECT *, unnest(range(window_start, window_end)) AS firing_ms FROM windows)
    WHERE firing_ms = window_end - 1 OR (firing_ms % 2 = 0 AND firing_ms > times[1]))"""


def _load_left_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "left_feed").filter(HAS_KEY_AND_AMOUNT)


def _sum_every_two_rows(df: DataFrame, retention: RetentionPolicy) -> DataFrame:
    return count_trigger_sums(
        df, FEED_KEY_COLUMNS, "seq", TriggerSums("amount", 2, {"total": retention})
    )


def _sum_every_two_rows_sql(preceding_rows: str, extra: str = "") -> str:
    return f"""
SELECT feed_key, n // 2 AS firing, seq AS fired_seq, {extra}
       (sum(amount) OVER kept)::BIGINT AS total
FROM {numbered_feed("left_feed")}
WINDOW kept AS (PARTITION BY feed_key ORDER BY seq ROWS {preceding_rows} PRECEDING)
QUALIFY n % 2 = 0"""


def keyed_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-key running total for each row of the left feed."""
    df = _load_left_rows(spark, data_dir).drop("arrival_ms")
    return scan(df, FEED_KEY_COLUMNS, ["seq"], {"running_total": running_sum("amount")})


KEYED_RUNNING_SUM_SQL = f"""
SELECT seq, feed_key, amount, running AS running_total FROM {numbered_feed("left_feed")}"""


def stream_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the right feed and emit the per-key row count and running total after each row."""
    feed_path = table_path(data_dir, "right_feed")
    totals = jobs.emit_running_totals(
        spark, feed_path, scratch_path(spark, "running-totals")
    )
    return totals.selectExpr(
        "fired_seq AS seq", *FEED_KEY_COLUMNS, "firing AS row_count", "running_total"
    )


STREAMED_RUNNING_SUM_SQL = f"""
SELECT seq, feed_key, n AS row_count, running AS running_total FROM {numbered_feed("right_feed")}"""


def count_trigger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fire a purging trigger every two rows per key, evicting all but the latest row."""
    feed_path = table_path(data_dir, "left_feed")
    output_path = scratch_path(spark, "count-trigger")
    return fire_count_trigger(
        spark, feed_path, output_path, every=2, purge=True, keep_last=1
    )


EVICTED_SUMS_SQL = _sum_every_two_rows_sql("0")


def count_trigger_accumulating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the cumulative sum every two rows per key."""
    return _sum_every_two_rows(
        _load_left_rows(spark, data_dir), RetentionPolicy(purge=False)
    )


ACCUMULATED_SUMS_SQL = _sum_every_two_rows_sql("UNBOUNDED")


def count_trigger_purging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the sum every two rows per key, purging the window after each firing."""
    return _sum_every_two_rows(
        _load_left_rows(spark, data_dir), RetentionPolicy(purge=True)
    )


PURGED_SUMS_SQL = _sum_every_two_rows_sql("1")


def count_evictor_sliding_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each key's latest five rows in a count window that slides by two rows."""
    aggregates = [
        expr("max(seq) AS fired_seq"),
        expr("count(*) AS kept_count"),
        expr("sum(amount) AS total"),
    ]
    windows = count_windows(
        _load_left_rows(spark, data_dir),
        FEED_KEY_COLUMNS,
        ["seq"],
        5,
        aggregates,
        every=2,
    )
    return windows.withColumnRenamed("window_no", "firing")


SLIDING_SUMS_SQL = _sum_every_two_rows_sql(
    "4", extra="count(*) OVER kept AS kept_count,"
)


def user_count_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distinct item count and event-time span per user and five-event window."""
    events = load(spark, data_dir, "user_actions").filter(all_not_null("user_id"))
    aggregates = [
        expr("min(seq) AS first_seq"),
        expr("max(seq) AS last_seq"),
        expr("bigint(size(collect_set(item_id))) AS item_count"),
        expr("try_subtract(max(event_ms), min(event_ms)) AS span_ms"),
    ]
    return count_windows(events, ["user_id"], ["seq"], 5, aggregates)


USER_COUNT_WINDOWS_SQL = """
SELECT user_id, (n + 4) // 5 AS window_no, min(seq) AS first_seq, max(seq) AS last_seq,
       count(DISTINCT item_id) AS item_count, max(event_ms) - min(event_ms) AS span_ms
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS n
      FROM user_actions WHERE user_id IS NOT NULL)
GROUP BY ALL HAVING count(*) = 5"""


def stream_count_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the right feed and emit accumulating, purging and evicting sums every two rows."""
    feed_path = table_path(data_dir, "right_feed")
    return jobs.emit_trigger_sums(
        spark, feed_path, scratch_path(spark, "count-triggers")
    )


COUNT_TRIGGER_VARIANTS_SQL = f"""
SELECT feed_key, (n + 1) // 2 AS firing, max(seq) AS fired_seq, arg_max(running, n) AS accumulated,
       sum(amount)::BIGINT AS purged, arg_max(amount, n)::BIGINT AS evicted
FROM {numbered_feed("right_feed")}
GROUP BY ALL HAVING count(*) = 2"""


def stream_global_count_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the number stream in non-keyed tumbling count windows of two rows."""
    feed_path = table_path(data_dir, "number_feed")
    output_path = scratch_path(spark, "number-pairs")
    sums = jobs.sum_number_stream(spark, feed_path, output_path)
    return sums.withColumnRenamed("last_seq", "second_seq")


NUMBER_PAIR_SUMS_SQL = """
SELECT (n + 1) // 2 AS window_no, min(seq) AS first_seq, max(seq) AS second_seq,
       sum(num)::BIGINT AS total
FROM (SELECT *, row_number() OVER (ORDER BY seq) AS n FROM number_feed WHERE num IS NOT NULL)
GROUP BY ALL HAVING count(*) = 2"""


def continuous_trigger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fire the tick stream's 5 ms windows every 2 ms, emitting the full timestamp list each time."""
    ticks_path = table_path(data_dir, "key_ticks")
    return jobs.fire_continuously(
        spark, ticks_path, scratch_path(spark, "continuous-firings")
    )


CONTINUOUS_FIRINGS_SQL = f"""
WITH {_firings_cte(_ON_TIME_CONDITION)}
SELECT feed_key, window_start, window_end, firing_ms, array_to_string(times, ',') AS times
FROM firings"""


def continuous_trigger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every firing of the 5 ms tick windows and return the resulting table."""
    ticks_path = table_path(data_dir, "key_ticks")
    return jobs.upsert_continuous_firings(
        spark, ticks_path, scratch_path(spark, "newest-firings")
    )


NEWEST_FIRINGS_SQL = f"""
WITH {_firings_cte(_ON_TIME_CONDITION)}
SELECT feed_key, window_start, window_end, count(*) AS firing_count,
       array_to_string(any_value(times), ',') AS times
FROM firings GROUP BY feed_key, window_start, window_end"""


def continuous_trigger_early_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute window firings over stored ticks, including only ticks up to each firing time."""
    ticks = load(spark, data_dir, "key_ticks").filter(all_not_null(*FEED_KEY_COLUMNS))
    firings = continuous_firings(
        ticks, FEED_KEY_COLUMNS, "event_ms", ["seq"], 5, 2, known_from="event_ms"
    )
    return firings.select(
        *FEED_KEY_COLUMNS,
        *BOUNDS,
        "firing_ms",
        expr("bigint(size(times)) AS tick_count"),
        array_to_string(col("times")).alias("times"),
    )


EARLY_FIRINGS_SQL = f"""
WITH {_firings_cte("true")}
SELECT feed_key, window_start, window_end, firing_ms, count(*) AS tick_count,
       string_agg(event_ms, ',' ORDER BY seq) AS times
FROM firings JOIN ticks USING (feed_key, window_start, window_end)
WHERE event_ms <= firing_ms GROUP BY ALL"""


def stream_early_firings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the ticks a window has received so far whenever the watermark reaches a firing time."""
    ticks_path = table_path(data_dir, "key_ticks")
    return jobs.fire_continuously(
        spark, ticks_path, scratch_path(spark, "early-firings"), early=True
    )


STREAMED_EARLY_FIRINGS_SQL = f"""
WITH {_firings_cte(_ON_TIME_CONDITION)},
kept AS (
    SELECT *, row_number() OVER (PARTITION BY feed_key, window_start ORDER BY seq) AS n
    FROM ticks WHERE {_ON_TIME_CONDITION})
SELECT feed_key, window_start, window_end, firing_ms,
       string_agg(event_ms, ',' ORDER BY seq) AS times
FROM firings JOIN kept USING (feed_key, window_start, window_end)
WHERE n = 1 OR newest_ms <= firing_ms GROUP BY ALL"""


def table_backfill_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the ticks table in ``seq`` order and return the consumed rows."""
    ticks_path = table_path(data_dir, "key_ticks")
    return jobs.replay_table(
        spark, ticks_path, scratch_path(spark, "backfill"), order=["seq"]
    )


def _max_by_amount(so_far: dict, row: dict) -> dict:
    return row if row["amount"] >= so_far["amount"] else so_far


def stream_count_trigger_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the row with the largest amount so far after every two streamed rows per key."""
    feed_path = table_path(data_dir, "left_feed")
    output_path = scratch_path(spark, "peak-rows")
    firings = jobs.reduce_on_count_trigger(
        spark, feed_path, output_path, _max_by_amount, merge=_max_by_amount
    )
    peak_exprs = [
        f"reduced.{name} AS peak_{name}" for name in ("seq", "amount", "arrival_ms")
    ]
    return firings.selectExpr(
        *FEED_KEY_COLUMNS, "firing", "fired.seq AS fired_seq", *peak_exprs
    )


PEAK_ROWS_SQL = f"""
SELECT feed_key, n // 2 AS firing, seq AS fired_seq, peak.seq AS peak_seq,
       peak.amount AS peak_amount, peak.arrival_ms AS peak_arrival_ms
FROM (SELECT *, max(struct_pack(amount, seq, arrival_ms)) OVER (
                    PARTITION BY feed_key ORDER BY seq) AS peak
      FROM {numbered_feed("left_feed")})
WHERE n % 2 = 0"""


def stream_continuous_trigger_aggregate(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Emit running statistics of the streamed amounts every 2 ms per key and 5 ms window."""
    feed_path = table_path(data_dir, "right_feed")
    output_path = scratch_path(spark, "fired-statistics")
    firings = jobs.aggregate_continuously(
        spark, feed_path, output_path, AMOUNT_STATISTICS, "amount"
    )
    return firings.drop("smallest")


FIRED_STATISTICS_SQL = f"""
WITH windowed AS (
    SELECT *, {floor_to("arrival_ms", 5)} AS window_start FROM right_feed WHERE {HAS_KEY_AND_AMOUNT}),
moments AS (
    SELECT feed_key, window_start, min(arrival_ms) AS opened,
           unnest(range(window_start, window_start + 5)) AS firing_ms
    FROM windowed GROUP BY feed_key, window_start)
SELECT feed_key, window_start, window_start + 5 AS window_end, firing_ms, count(*) AS row_count,
       sum(amount)::BIGINT AS total, max(amount) AS largest, sum(amount)::DOUBLE / count(*) AS mean
FROM moments JOIN windowed USING (feed_key, window_start)
WHERE (firing_ms % 2 = 0 AND firing_ms > opened OR firing_ms = window_start + 4)
  AND arrival_ms <= firing_ms
GROUP BY feed_key, window_start, firing_ms"""
