"""Streaming jobs for user behaviour events: routing, enrichment and activity reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from tidegate.functions.time import MINUTE_MS, shift_time, window_end
from tidegate.jobs.common import (
    ARRIVAL_ORDER,
    HAS_USER_AND_EVENT_TIME,
    USER_KEY_COLUMNS,
)
from tidegate.operators.messages import (
    EVENT_COLUMNS,
    decode_messages,
    quarantined,
    filter_valid_messages,
)
from tidegate.operators.routing import connect, all_not_null
from tidegate.operators.windows import window_counts
from tidegate.plans.joins import fits_broadcast, salted_join
from tidegate.sources.tables import ACTIONS, ITEM_DIMENSION, read_table
from tidegate.streaming.clock import (
    append_with_late_rows,
    in_clock_range_sql,
    with_event_time_watermark,
)
from tidegate.streaming.job import REPLAY, StreamJob, StreamOptions
from tidegate.streaming.keyed_state import split_duplicates
from tidegate.streaming.log import subscribe
from tidegate.streaming.ordered import MicroBatch, run_ordered
from tidegate.streaming.windows import (
    SESSION_SETTINGS,
    estimate_distinct_count,
    roll_up_counts,
    sessions,
    sessionize_table,
    window_aggregate,
)

_USER_ARRIVALS_SCHEMA = (
    "seq bigint, user_id bigint, action_name string, arrival_ms bigint"
)


def _read_user_arrivals(job: StreamJob, actions: str) -> dict[str, DataFrame]:
    return {
        "actions": job.read_ordered(
            actions,
            _USER_ARRIVALS_SCHEMA,
            ARRIVAL_ORDER,
            all_not_null(*USER_KEY_COLUMNS),
        )
    }


def fan_out_actions(
    spark: SparkSession,
    actions: str,
    output: str,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Fan out one stream to the ``archive``, ``purchases``, ``access`` and ``rejected`` tables.

    Each table has its own schema. Returns the union of all four, tagged with ``sink_label``.
    """
    common_columns = ("seq", "user_id", "event_ms")

    def filter_by_action(df: DataFrame, *action_names: str) -> DataFrame:
        return df.filter(HAS_USER_AND_EVENT_TIME).filter(
            col("action_name").isin(*action_names)
        )

    transforms = {
        "archive": lambda df: df.filter(HAS_USER_AND_EVENT_TIME),
        "purchases": lambda df: filter_by_action(df, "purchase").select(
            *common_columns, "item_id", "category"
        ),
        "access": lambda df: filter_by_action(df, "sign_in", "sign_out").drop(
            "item_id", "category"
        ),
        "rejected": lambda df: df.filter(f"NOT ({HAS_USER_AND_EVENT_TIME})"),
    }
    job = StreamJob(spark, output, options)
    tables = {label: job.append_table(label) for label in transforms}
    job.fan_out(
        job.read(actions, ACTIONS),
        {tables[label]: transforms[label] for label in transforms},
    )
    return connect(
        {label: table.read() for label, table in tables.items()}, tag="sink_label"
    )


def enrich_actions(
    spark: SparkSession,
    actions: str,
    dimension: str,
    output: str,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Join each event to all matching item dimension rows and append the result to ``enriched``."""
    job = StreamJob(spark, output, options)
    items_df = read_table(spark, dimension, ITEM_DIMENSION)
    columns = ["seq", "user_id", "item_id", "action_name"]
    events_df = job.read(actions, ACTIONS, all_not_null("item_id")).select(*columns)
    if fits_broadcast(items_df):
        enriched_df = job.append(
            events_df.join(broadcast(items_df), "item_id"), "enriched"
        )
    else:
        table = job.append_table("enriched")
        job.fan_out(
            events_df, {table: lambda df: salted_join(df, items_df, ["item_id"])}
        )
        enriched_df = table.read()
    return enriched_df.select(*columns, "shelf", "price_cents")


def keep_shelf_revenue(
    spark: SparkSession,
    log: str,
    dimension: str,
    output: str,
    window_ms: int = MINUTE_MS,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Upsert revenue per shelf and event-time window from a raw log into ``revenue``.

    Purchases are never dropped as late. Payloads that cannot be decoded go to ``quarantine``.
    """
    job = StreamJob(spark, output, options, window_ms=window_ms)
    merge_aggregates = {"match_count": "sum", "revenue_cents": "sum"}
    revenue_table = job.upsert_table(
        "revenue", ["shelf", "window_start"], combine=merge_aggregates
    )
    prices_df = (
        read_table(spark, dimension, ITEM_DIMENSION)
        .filter(all_not_null("item_id", "shelf", "price_cents"))
        .groupBy("item_id", "shelf")
        .agg(expr("count(*) AS listings"), expr("sum(price_cents) AS cents"))
    )

    def compute_batch_revenue(messages_df: DataFrame) -> DataFrame:
        purchases_df = filter_valid_messages(messages_df).filter(
            "action_name = 'purchase' AND item_id IS NOT NULL"
        )
        purchase_counts_df = window_counts(
            purchases_df, ["item_id"], "event_ms", window_ms
        )
        return (
            purchase_counts_df.join(prices_df, "item_id")
            .groupBy("shelf", "window_start")
            .agg(
                expr("sum(event_count * listings) AS match_count"),
                expr("sum(event_count * cents) AS revenue_cents"),
            )
        )

    transforms = {
        revenue_table: compute_batch_revenue,
        job.append_table("quarantine"): quarantined,
    }
    job.fan_out(decode_messages(subscribe(job, log)), transforms)
    return revenue_table.read()


def roll_up_activity(
    spark: SparkSession,
    actions: str,
    output: str,
    window_ms: int = 4000,
    period_ms: int = MINUTE_MS,
    delay_ms: int = 0,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Roll up per-user window counts and append each period's totals and peak to ``periods``."""
    job = StreamJob(
        spark, output, options, sizes_ms=[window_ms, period_ms], delay_ms=delay_ms
    )
    column_renames = {"key_windows": "user_windows", "peak_key": "peak_user_id"}

    def aggregate_periods(events_df: DataFrame) -> DataFrame:
        watermarked_df = with_event_time_watermark(events_df, "arrival_ms", delay_ms)
        counts_df = roll_up_counts(
            watermarked_df, "user_id", "arrival_ms", window_ms, period_ms
        )
        return counts_df.withColumnsRenamed(column_renames)

    expiry = window_end("arrival_ms", window_ms)
    return append_with_late_rows(
        job,
        "periods",
        _read_user_arrivals(job, actions),
        aggregate_periods,
        "arrival_ms",
        expiry,
    )


def estimate_active_users(
    spark: SparkSession,
    actions: str,
    output: str,
    window_ms: int = MINUTE_MS,
    delay_ms: int = 0,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Append each window's event count and approximate distinct user count to ``windows``."""
    job = StreamJob(spark, output, options, window_ms=window_ms, delay_ms=delay_ms)
    user_estimate = estimate_distinct_count("user_id").alias("user_estimate")
    aggregates = [expr("count(*) AS event_count"), user_estimate]

    def aggregate_windows(events_df: DataFrame) -> DataFrame:
        watermarked_df = with_event_time_watermark(events_df, "arrival_ms", delay_ms)
        return window_aggregate(watermarked_df, [], "arrival_ms", window_ms, aggregates)

    expiry = window_end("arrival_ms", window_ms)
    return append_with_late_rows(
        job,
        "windows",
        _read_user_arrivals(job, actions),
        aggregate_windows,
        "arrival_ms",
        expiry,
    )


def close_visits(
    spark: SparkSession,
    actions: str,
    output: str,
    silence_ms: int = MINUTE_MS,
    delay_ms: int = 0,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Append a session summary to ``visits`` when a user is inactive for over ``silence_ms``.

    In replay mode, sessions more than 2000 years from the Unix epoch are written to
    ``far_visits``, and the union of both tables is returned.
    """
    job = StreamJob(spark, output, options, silence_ms=silence_ms, delay_ms=delay_ms)
    aggregates = [
        expr("min(arrival_ms) AS first_ms"),
        expr("max(arrival_ms) AS last_ms"),
        expr("count(*) AS event_count"),
        expr("count_if(action_name = 'purchase') AS purchase_count"),
    ]
    in_range_sql = in_clock_range_sql("arrival_ms")

    def sessionize(events_df: DataFrame) -> DataFrame:
        return sessions(
            with_event_time_watermark(events_df, "arrival_ms", delay_ms, in_range_sql),
            USER_KEY_COLUMNS,
            silence_ms,
            aggregates,
        )

    inputs = _read_user_arrivals(job, actions)
    expiry = shift_time("arrival_ms", silence_ms + 1)
    if options.mode != REPLAY:
        return append_with_late_rows(
            job, "visits", inputs, sessionize, "arrival_ms", expiry
        )
    closed_sessions_df = job.append(
        sessionize(*inputs.values()), "visits", SESSION_SETTINGS
    )
    out_of_range_df = (
        read_table(spark, actions, _USER_ARRIVALS_SCHEMA)
        .filter(all_not_null(*USER_KEY_COLUMNS))
        .filter(f"NOT {in_range_sql}")
    )
    out_of_range_table = job.append_table("far_visits")
    out_of_range_table.write(
        sessionize_table(
            out_of_range_df, USER_KEY_COLUMNS, "arrival_ms", silence_ms, aggregates
        ),
        0,
    )
    return closed_sessions_df.unionByName(out_of_range_table.read())


def drop_resent_events(
    spark: SparkSession,
    actions: str,
    output: str,
    timeout_ms: int = MINUTE_MS,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Deduplicate into ``events``, routing duplicates seen within ``timeout_ms`` to ``repeats``."""
    job = StreamJob(spark, output, options, timeout_ms=timeout_ms)
    events_table = job.append_table("events")
    duplicates_table = job.append_table("repeats")

    def process_batch(batch: MicroBatch) -> None:
        deduplicated_df, duplicates_df = split_duplicates(
            batch, EVENT_COLUMNS, "arrival_ms", "seq", timeout_ms
        )
        batch.emit(events_table, deduplicated_df)
        batch.emit(duplicates_table, duplicates_df)

    run_ordered(
        job,
        job.read_ordered(actions, ACTIONS, ARRIVAL_ORDER),
        process_batch,
        "arrival_ms",
    )
    return events_table.read()
