"""Window, interval and dimension joins and co-groups, in batch and streaming modes."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, when

from tidegate.functions.time import MINUTE_MS, shift_time, window_start
from tidegate.jobs import feed_streams, feeds
from tidegate.jobs.common import HAS_KEY_AND_AMOUNT, FEED_KEY_COLUMNS, PAIR_COLUMNS
from tidegate.operators import joins
from tidegate.operators.cogroup import apply_by_rank
from tidegate.operators.routing import connect, all_not_null
from tidegate.operators.windows import window_aggregate
from tidegate.queries.sql_parts import BOTH_FEEDS_CTE, floor_to
from tidegate.sources.tables import feed_paths, load, load_feeds, table_path
from tidegate.storage import scratch_path

_PAIR_SELECT_LIST = "l.seq AS left_seq, r.seq AS right_seq, l.amount AS left_amount, r.amount AS right_amount"
_WINDOW_JOIN_CLAUSE = f"""left_feed l JOIN right_feed r
  ON l.feed_key = r.feed_key AND {floor_to("l.arrival_ms", 20)} = {floor_to("r.arrival_ms", 20)}"""
_WINDOWED_FEEDS_CTE = f"""{BOTH_FEEDS_CTE},
windowed AS (
    SELECT *, {floor_to("arrival_ms", 20)} AS window_start
    FROM both_feeds WHERE feed_key IS NOT NULL)"""


def _interval_pairs_sql(lower_ms: int, upper_ms: int) -> str:
    return f"""
SELECT l.feed_key, {_PAIR_SELECT_LIST}, r.arrival_ms - l.arrival_ms AS gap_ms
FROM left_feed l JOIN right_feed r
  ON l.feed_key = r.feed_key AND r.arrival_ms - l.arrival_ms BETWEEN {lower_ms} AND {upper_ms}"""


def window_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the left and right feeds by key within 20 ms tumbling windows."""
    return feeds.join_in_windows(
        spark, *feed_paths(data_dir), scratch_path(spark, "window-pairs")
    )


def stream_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream-stream equivalent of :func:`window_join_job`."""
    output_path = scratch_path(spark, "streamed-window-pairs")
    return feed_streams.join_streams_in_windows(
        spark, *feed_paths(data_dir), output_path
    )


WINDOW_PAIRS_SQL = f"""
SELECT l.feed_key, {floor_to("l.arrival_ms", 20)} AS window_start, {_PAIR_SELECT_LIST} FROM {_WINDOW_JOIN_CLAUSE}"""


def interval_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the feeds by key where right minus left arrival time is in (-20, 2) ms, exclusive."""
    output_path = scratch_path(spark, "interval-pairs")
    return feeds.join_in_interval(spark, *feed_paths(data_dir), output_path)


OPEN_INTERVAL_PAIRS_SQL = _interval_pairs_sql(-19, 1)


def stream_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the streams by key where right minus left arrival time is in [-20, 2] ms, inclusive."""
    output_path = scratch_path(spark, "streamed-interval-pairs")
    return feed_streams.join_streams_in_interval(
        spark, *feed_paths(data_dir), output_path
    )


CLOSED_INTERVAL_PAIRS_SQL = _interval_pairs_sql(-20, 2)


def _timestamped_pairs(
    spark: SparkSession, data_dir: str, window_ms: int | None
) -> DataFrame:
    output_path = scratch_path(spark, "wall-clock-matches")
    pairs = feed_streams.join_by_wall_clock(
        spark, *feed_paths(data_dir), output_path, window_ms
    )
    return pairs.select(
        *FEED_KEY_COLUMNS, *PAIR_COLUMNS, "left_processed_ms", "right_processed_ms"
    )


def wall_clock_stream_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join by key where the right row is processed from 20 ms before to 2 ms after the left row.

    The output includes the processing timestamps. Matches vary between runs.
    """
    return _timestamped_pairs(spark, data_dir, window_ms=None)


def wall_clock_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the streams by key within 20 ms processing-time windows."""
    pairs = _timestamped_pairs(spark, data_dir, window_ms=20)
    return pairs.withColumn("window_start", window_start("left_processed_ms", 20))


def interval_join_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches within 2 ms for each combination of inclusive and exclusive bounds."""
    intervals = [
        joins.Interval(-2, 2, *inclusive)
        for inclusive in product((True, False), repeat=2)
    ]
    pairs = joins.interval_join(
        *load_feeds(spark, data_dir), FEED_KEY_COLUMNS, "arrival_ms", intervals[0]
    )
    matching_bounds = array(
        *[when(interval.holds("gap_ms"), interval.brackets) for interval in intervals]
    )
    labelled = pairs.withColumn("bounds", explode(matching_bounds)).filter(
        all_not_null("bounds")
    )
    return labelled.select(
        "bounds", *FEED_KEY_COLUMNS, "left_seq", "right_seq", "gap_ms"
    )


INTERVAL_BOUND_VARIANTS_SQL = f"""
SELECT bounds, feed_key, left_seq, right_seq, gap_ms
FROM (SELECT *, unnest(['[]', '[)', '(]', '()']) AS bounds FROM ({_interval_pairs_sql(-2, 2)}))
WHERE (gap_ms > -2 OR bounds[1] = '[') AND (gap_ms < 2 OR bounds[2] = ']')"""


def interval_join_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of both feeds with no match in :func:`interval_join_job`, and the reason."""
    interval = joins.Interval(-20, 2, include_lower=False, include_upper=False)
    unmatched = joins.find_interval_unmatched(
        *load_feeds(spark, data_dir), FEED_KEY_COLUMNS, "arrival_ms", interval
    )
    return unmatched.select(
        "side", "seq", *FEED_KEY_COLUMNS, "amount", "arrival_ms", "reason"
    )


UNMATCHED_ROWS_SQL = f"""
WITH {BOTH_FEEDS_CTE},
pairs AS ({OPEN_INTERVAL_PAIRS_SQL}),
matched AS (
    SELECT 'left' AS side, left_seq AS seq FROM pairs UNION SELECT 'right', right_seq FROM pairs),
sides AS (SELECT feed_key, count(DISTINCT side) AS sides FROM both_feeds GROUP BY ALL)
SELECT side, seq, feed_key, amount, arrival_ms,
       CASE sides WHEN 1 THEN 'unknown_key' WHEN 2 THEN 'out_of_range' ELSE 'null_key' END AS reason
FROM both_feeds ANTI JOIN matched USING (side, seq) LEFT JOIN sides USING (feed_key)"""


def view_purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the user's views of that item within a 20 s lookback window."""
    keys = ["user_id", "item_id"]
    events = load(spark, data_dir, "user_actions").filter(
        all_not_null(*keys, "event_ms")
    )
    purchases, views = [
        events.filter(col("action_name") == action).select(*keys, "event_ms", "seq")
        for action in ("purchase", "view")
    ]
    lower_bound = shift_time("event_ms", -20_000)
    upper_bound = col("event_ms")
    attributed = joins.summarize_interval_matches(
        purchases, views, keys, "event_ms", "seq", lower_bound, upper_bound
    )
    return attributed.selectExpr(
        "seq AS purchase_seq",
        *keys,
        "partner_count AS view_count",
        "partner.seq AS last_view_seq",
        "event_ms - partner.event_ms AS wait_ms",
    )


VIEW_PURCHASE_ATTRIBUTION_SQL = """
WITH timed AS (
    SELECT * FROM user_actions
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND event_ms IS NOT NULL)
SELECT p.seq AS purchase_seq, p.user_id, p.item_id, count(v.seq) AS view_count,
       last(v.seq ORDER BY v.event_ms, v.seq) AS last_view_seq,
       min(p.event_ms - v.event_ms) AS wait_ms
FROM (FROM timed WHERE action_name = 'purchase') p
LEFT JOIN (FROM timed WHERE action_name = 'view') v
  ON v.user_id = p.user_id AND v.item_id = p.item_id
 AND v.event_ms <= p.event_ms AND v.event_ms >= p.event_ms - 20000
GROUP BY ALL"""


def dimension_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the left feed with every matching value from the dimension table."""
    feed_path = table_path(data_dir, "left_feed")
    dimension_path = table_path(data_dir, "key_dimension")
    return feeds.enrich_feed(
        spark, feed_path, dimension_path, scratch_path(spark, "enriched-feed")
    )


ENRICHED_FEED_SQL = """
SELECT seq, feed_key, amount, dim_value FROM left_feed JOIN key_dimension USING (feed_key)"""


def join_enrich_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the 20 ms window join by key and compute totals per dimension value and minute.

    Each side is pre-aggregated to counts and sums, then multiplied to avoid materializing the pairs.
    """
    left, right = load_feeds(spark, data_dir)
    left_count = "count_if(origin = 'left')"
    right_count = "count_if(origin = 'right')"
    metric_exprs = {
        "match_count": f"{left_count} * {right_count}",
        "left_total": f"sum(if(origin = 'left', amount, 0)) * {right_count}",
        "right_total": f"sum(if(origin = 'right', amount, 0)) * {left_count}",
    }
    combined = connect({"left": left, "right": right}).filter(HAS_KEY_AND_AMOUNT)
    aggregates = [F.expr(f"{expr} AS {name}") for name, expr in metric_exprs.items()]
    minute_totals = (
        window_aggregate(combined, FEED_KEY_COLUMNS, "arrival_ms", 20, aggregates)
        .filter("match_count > 0")
        .groupBy(
            *FEED_KEY_COLUMNS,
            window_start("window_start", MINUTE_MS).alias("minute_start"),
        )
        .agg(*[F.expr(f"sum({name}) AS {name}") for name in metric_exprs])
    )
    dimension = load(spark, data_dir, "key_dimension").filter(all_not_null("dim_value"))
    dimension_counts = dimension.groupBy(*FEED_KEY_COLUMNS, "dim_value").agg(
        F.expr("count(*) AS copies")
    )
    return (
        minute_totals.join(dimension_counts, FEED_KEY_COLUMNS)
        .groupBy("dim_value", "minute_start")
        .agg(*[F.expr(f"sum({name} * copies) AS {name}") for name in metric_exprs])
    )


ENRICHED_WINDOW_TOTALS_SQL = f"""
SELECT dim_value, {floor_to("l.arrival_ms", MINUTE_MS)} AS minute_start, count(*) AS match_count,
       sum(l.amount)::BIGINT AS left_total, sum(r.amount)::BIGINT AS right_total
FROM {_WINDOW_JOIN_CLAUSE} JOIN key_dimension d ON d.feed_key = l.feed_key
WHERE l.amount IS NOT NULL AND r.amount IS NOT NULL AND dim_value IS NOT NULL
GROUP BY ALL"""


def window_cogroup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-group both feeds' amounts by key and 20 ms window, including one-sided groups."""
    return feeds.cogroup_in_windows(
        spark, *feed_paths(data_dir), scratch_path(spark, "cogroups")
    )


WINDOW_COGROUPS_SQL = f"""
WITH {_WINDOWED_FEEDS_CTE}
SELECT feed_key, window_start,
       coalesce(string_agg(shown, ',' ORDER BY seq) FILTER (side = 'left'), '') AS left_amounts,
       coalesce(string_agg(shown, ',' ORDER BY seq) FILTER (side = 'right'), '') AS right_amounts,
       count(*) FILTER (side = 'left') * count(*) FILTER (side = 'right') AS pair_count
FROM (SELECT *, coalesce(amount::VARCHAR, 'null') AS shown FROM windowed) GROUP BY ALL"""


def stream_window_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stream's count and total per key and 20 ms window, including one-sided groups."""
    output_path = scratch_path(spark, "streamed-cogroups")
    return feed_streams.cogroup_streams(spark, *feed_paths(data_dir), output_path)


COGROUP_TOTALS_SQL = f"""
WITH {_WINDOWED_FEEDS_CTE}
SELECT feed_key, window_start,
       count(*) FILTER (side = 'left') AS left_count,
       count(*) FILTER (side = 'right') AS right_count,
       coalesce(sum(amount) FILTER (side = 'left'), 0)::BIGINT AS left_total,
       coalesce(sum(amount) FILTER (side = 'right'), 0)::BIGINT AS right_total
FROM windowed GROUP BY ALL"""


def pair_by_rank(rank: Column, left_row: Column, right_row: Column) -> list[Column]:
    """Build the co-group columns that pair rows by rank, keeping unmatched rows from either side."""
    sides = {"left": left_row, "right": right_row}
    fields = product(sides, ("seq", "amount"))
    return [
        rank.alias("pair_no"),
        *(sides[side][f].alias(f"{side}_{f}") for side, f in fields),
    ]


def cogroup_rank_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair left and right rows by ``seq`` rank within each key and 20 ms window."""
    left, right = load_feeds(spark, data_dir)
    return apply_by_rank(
        left, right, FEED_KEY_COLUMNS, "arrival_ms", 20, ["seq"], pair_by_rank
    )


RANK_PAIRS_SQL = f"""
WITH {_WINDOWED_FEEDS_CTE},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY feed_key, window_start, side ORDER BY seq) AS pair_no
    FROM windowed)
SELECT feed_key, window_start, pair_no, l.seq AS left_seq, l.amount AS left_amount,
       r.seq AS right_seq, r.amount AS right_amount
FROM (FROM ranked WHERE side = 'left') l
FULL JOIN (FROM ranked WHERE side = 'right') r USING (feed_key, window_start, pair_no)"""
