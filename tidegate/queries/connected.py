"""Queries for feed unions, connected inputs tagged by origin, and shared keyed state."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from tidegate.functions.time import MINUTE_MS, shift_time
from tidegate.jobs import feed_streams, feeds
from tidegate.jobs.common import HAS_KEY_AND_AMOUNT, FEED_KEY_COLUMNS
from tidegate.operators.count_windows import count_windows
from tidegate.operators.routing import connect, all_not_null
from tidegate.operators.shared_state import Handler, SharedState
from tidegate.operators.windows import window_aggregate
from tidegate.queries.sql_parts import BOTH_FEEDS_CTE, floor_to, numbered_feed
from tidegate.sources.tables import feed_paths, load, load_feeds
from tidegate.storage import scratch_path
from tidegate.streaming.job import StreamOptions

_COMPLETE_FEEDS_CTE = f"{BOTH_FEEDS_CTE}, complete AS (SELECT * FROM both_feeds WHERE {HAS_KEY_AND_AMOUNT})"
_KEY_ARRIVAL_WINDOW = "PARTITION BY feed_key ORDER BY arrival_ms, side DESC, seq"


def _reads_sql(table_name: str) -> str:
    """Build CTEs for a left-to-right as-of join; ``waited_ms`` is the match's age at first read."""
    return f"""
spells AS (SELECT *, count(*) FILTER (side = 'right') OVER ({_KEY_ARRIVAL_WINDOW}) AS spell FROM {table_name}),
reads AS (
    SELECT l.seq AS left_seq, feed_key, l.amount::INT AS left_amount, r.seq AS stored_seq,
           r.amount AS stored_amount, l.arrival_ms - r.arrival_ms AS age_ms,
           min(l.arrival_ms - r.arrival_ms) OVER (PARTITION BY feed_key, spell) AS waited_ms
    FROM (FROM spells WHERE side = 'left') l
    LEFT JOIN (FROM spells WHERE side = 'right') r USING (feed_key, spell))"""


def union_keyed_sum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both feeds and sum the amounts per key."""
    return feeds.sum_united_feeds(
        spark, list(feed_paths(data_dir)), scratch_path(spark, "totals")
    )


UNITED_SUMS_SQL = f"""
WITH {_COMPLETE_FEEDS_CTE} SELECT feed_key, sum(amount)::BIGINT AS total FROM complete GROUP BY ALL"""


def stream_union_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the row count, total and latest arrival time per key across both feed streams."""
    output = scratch_path(spark, "streamed-totals")
    return feed_streams.keep_united_totals(spark, list(feed_paths(data_dir)), output)


UNITED_TOTALS_SQL = f"""
WITH {_COMPLETE_FEEDS_CTE}
SELECT feed_key, count(*) AS row_count, sum(amount)::BIGINT AS total,
       max(arrival_ms) AS last_arrival_ms
FROM complete GROUP BY ALL"""


def connect_tagged_sums_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum count windows of one row (left feed) and two rows (right feed), tagged by origin."""
    output = scratch_path(spark, "tagged-sums")
    return feeds.sum_connected_feeds(spark, *feed_paths(data_dir), output)


TAGGED_SUMS_SQL = f"""
SELECT feed_key, amount::BIGINT AS total, 'input' AS origin, n AS window_no
FROM {numbered_feed("left_feed")}
UNION ALL
SELECT feed_key, sum(amount)::BIGINT, 'input2', (n + 1) // 2 AS window_no
FROM {numbered_feed("right_feed")}
GROUP BY feed_key, window_no HAVING count(*) = 2"""


def connect_mixed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the right feed in two-row windows and ticks in 5 ms windows, tagged by origin."""
    amounts = load(spark, data_dir, "right_feed").filter(HAS_KEY_AND_AMOUNT)
    ticks = load(spark, data_dir, "key_ticks").filter(all_not_null(*FEED_KEY_COLUMNS))
    common_aggs = [expr("max(seq) AS last_seq"), expr("count(*) AS row_count")]
    total = expr("sum(amount) AS total")
    inputs = {
        "amounts": count_windows(
            amounts, FEED_KEY_COLUMNS, ["seq"], 2, [*common_aggs, total]
        ),
        "ticks": window_aggregate(ticks, FEED_KEY_COLUMNS, "event_ms", 5, common_aggs),
    }
    return connect(inputs).select(
        "origin", *FEED_KEY_COLUMNS, "last_seq", "row_count", "total", "window_start"
    )


MIXED_WINDOWS_SQL = f"""
SELECT 'amounts' AS origin, feed_key, max(seq) AS last_seq, count(*) AS row_count,
       sum(amount)::BIGINT AS total, NULL::BIGINT AS window_start
FROM {numbered_feed("right_feed")}
GROUP BY feed_key, (n + 1) // 2 HAVING count(*) = 2
UNION ALL
SELECT 'ticks', feed_key, max(seq), count(*), NULL, {floor_to("event_ms", 5)} AS window_start
FROM key_ticks WHERE feed_key IS NOT NULL AND event_ms IS NOT NULL
GROUP BY feed_key, window_start"""


def _read_latest(
    spark: SparkSession, data_dir: str, deadline: Column | None
) -> DataFrame:
    left, right = load_feeds(spark, data_dir)
    output_columns = [
        expr("seq AS left_seq"),
        *FEED_KEY_COLUMNS,
        expr("amount AS left_amount"),
        expr("stored.seq AS stored_seq"),
        expr("stored.amount AS stored_amount"),
        expr("try_subtract(arrival_ms, stored.arrival_ms) AS age_ms"),
    ]
    handlers = {
        "right": Handler(
            store=struct("seq", "amount", "arrival_ms"), set_timer=deadline
        ),
        "left": Handler(emit=output_columns, cancel_timer=True),
    }
    state = SharedState(
        FEED_KEY_COLUMNS, "arrival_ms", "seq", handlers, on_timer=Handler(clear=True)
    )
    return state.apply(
        connect({"left": left, "right": right}).filter(HAS_KEY_AND_AMOUNT)
    )["left"]


def connect_latest_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each left row with the latest right row for its key and that row's age."""
    return _read_latest(spark, data_dir, deadline=None)


LATEST_VALUE_READS_SQL = f"""
WITH {_COMPLETE_FEEDS_CTE}, {_reads_sql("complete")} SELECT * EXCLUDE (waited_ms) FROM reads"""


def connect_value_timeout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich left rows with their key's latest right row, which expires if unread for a minute."""
    return _read_latest(spark, data_dir, shift_time("arrival_ms", MINUTE_MS)).drop(
        "age_ms"
    )


EXPIRING_VALUE_READS_SQL = f"""
WITH {_COMPLETE_FEEDS_CTE}, {_reads_sql("complete")}
SELECT left_seq, feed_key, left_amount, if(waited_ms <= 60000, stored_seq, NULL) AS stored_seq,
       if(waited_ms <= 60000, stored_amount, NULL) AS stored_amount
FROM reads"""


def stream_connect_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the left stream with the right stream's latest two-row sum, unless it has expired."""
    output = scratch_path(spark, "stored-sums")
    return feed_streams.read_stored_sums(spark, *feed_paths(data_dir), output)


STORED_SUM_READS_SQL = f"""
WITH {_COMPLETE_FEEDS_CTE},
summed AS (
    SELECT side, seq, feed_key, amount, arrival_ms FROM complete WHERE side = 'left'
    UNION ALL
    SELECT side, seq, feed_key, amount::BIGINT + lag(amount) OVER ({_KEY_ARRIVAL_WINDOW}), arrival_ms
    FROM complete WHERE side = 'right' QUALIFY row_number() OVER ({_KEY_ARRIVAL_WINDOW}) % 2 = 0),
{_reads_sql("summed")}
SELECT left_seq, feed_key, left_amount, if(waited_ms <= 60000, stored_seq, NULL) AS stored_seq,
       if(waited_ms <= 60000, stored_amount, NULL) AS stored_total
FROM reads"""


def stream_timer_expirations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the right-stream rows followed by over a minute of inactivity for their key."""
    output = scratch_path(spark, "expired-timers")
    return feed_streams.alert_unanswered(spark, *feed_paths(data_dir), output)


EXPIRED_TIMERS_SQL = f"""
WITH {_COMPLETE_FEEDS_CTE}
SELECT seq AS right_seq, feed_key, amount AS right_amount, arrival_ms + 60000 AS deadline_ms
FROM complete
QUALIFY side = 'right' AND coalesce(lead(arrival_ms) OVER ({_KEY_ARRIVAL_WINDOW}) > deadline_ms, true)"""


def _credit(balance: int, row: dict) -> tuple[int, list[tuple]]:
    balance += row["amount"]
    return balance, [("input2", row["seq"], row["amount"], True, balance)]


def _debit(balance: int, row: dict) -> tuple[int, list[tuple]]:
    accepted = row["amount"] <= balance
    balance -= row["amount"] if accepted else 0
    return balance, [("input", row["seq"], row["amount"], accepted, balance)]


def book_against_balances(
    spark: SparkSession,
    left: str,
    right: str,
    output: str,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Apply right rows as credits and left rows as debits, rejecting debits above the balance."""
    schema = "origin string, seq bigint, amount int, accepted boolean, balance bigint"
    handlers = {"right": _credit, "left": _debit}
    transactions = feed_streams.process_streams(
        spark, left, right, output, handlers, schema, 0, options
    )
    return transactions.select(
        "origin", "seq", *FEED_KEY_COLUMNS, "amount", "accepted", "balance"
    )


def stream_state_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streamed credit and debit with its accepted flag and its key's new balance."""
    return book_against_balances(
        spark, *feed_paths(data_dir), scratch_path(spark, "balances")
    )


BOOKED_BALANCES_SQL = f"""
WITH RECURSIVE {_COMPLETE_FEEDS_CTE},
turns AS MATERIALIZED (SELECT *, row_number() OVER ({_KEY_ARRIVAL_WINDOW}) AS turn FROM complete),
booked AS (
    SELECT DISTINCT feed_key, 0::BIGINT AS turn, true AS accepted, 0::BIGINT AS balance FROM turns
    UNION ALL
    SELECT t.feed_key, t.turn, side = 'right' OR amount <= balance,
           balance + CASE WHEN side = 'right' THEN amount
                          WHEN amount <= balance THEN -amount::BIGINT ELSE 0 END
    FROM booked b JOIN turns t ON t.feed_key = b.feed_key AND t.turn = b.turn + 1)
SELECT if(side = 'left', 'input', 'input2') AS origin, seq, feed_key, amount, accepted, balance
FROM turns JOIN booked USING (feed_key, turn)"""
