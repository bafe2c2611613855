"""Streaming jobs with count-based or event-time interval triggers, and table replay."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tidegate.functions.lists import array_to_string
from tidegate.jobs.common import (
    ARRIVAL_ORDER,
    HAS_KEY_AND_AMOUNT,
    FEED_KEY_COLUMNS,
    count_window_aggregates,
)
from tidegate.operators.count_windows import RetentionPolicy, TriggerSums
from tidegate.operators.folds import MergeableAggregate
from tidegate.operators.keyed_process import RowReducer, count_trigger
from tidegate.operators.routing import all_not_null
from tidegate.operators.windows import BOUNDS
from tidegate.sources.tables import FEED, NUMBERS, TICKS
from tidegate.streaming.aggregates import aggregated_firings
from tidegate.streaming.count_windows import (
    count_trigger_sums,
    global_count_windows,
    add_global_row_number,
)
from tidegate.streaming.job import StreamJob, StreamOptions
from tidegate.streaming.keyed_state import run_keyed_process
from tidegate.streaming.late_data import emit_trigger_firings
from tidegate.streaming.ordered import MicroBatch, run_ordered


def _run_with_trigger(
    job: StreamJob,
    ticks: str,
    trigger_options: dict,
    write_firings: Callable[[MicroBatch, DataFrame], None],
) -> None:
    late_table = job.append_table("late")

    def process_batch(batch: MicroBatch) -> None:
        firings_df = emit_trigger_firings(
            batch,
            batch.rows,
            FEED_KEY_COLUMNS,
            "event_ms",
            "seq",
            late_table,
            **trigger_options,
        )
        write_firings(
            batch, firings_df.withColumn("times", array_to_string(col("times")))
        )

    stream = job.read_ordered(
        ticks, TICKS, ["seq"], all_not_null(*FEED_KEY_COLUMNS, "event_ms")
    )
    run_ordered(job, stream, process_batch, "event_ms")


def fire_continuously(
    spark: SparkSession,
    ticks: str,
    output: str,
    window_ms: int = 5,
    interval_ms: int = 2,
    early: bool = False,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Collect event times per key and window, and append them to ``firings`` at each interval.

    With ``early``, the trigger fires without waiting for the window to complete. Rows that arrive
    after their window has closed are written to ``late``.
    """
    trigger_options = {
        "window_ms": window_ms,
        "interval_ms": interval_ms,
        "early": early,
    }
    job = StreamJob(spark, output, options, **trigger_options)
    firings_table = job.append_table("firings")

    def append_firings(batch: MicroBatch, firings_df: DataFrame) -> None:
        batch.emit(firings_table, firings_df.drop("firing_no"))

    _run_with_trigger(job, ticks, trigger_options, append_firings)
    return firings_table.read()


def upsert_continuous_firings(
    spark: SparkSession,
    ticks: str,
    output: str,
    window_ms: int = 5,
    interval_ms: int = 2,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Upsert the latest firing for each key and window into the ``windows`` table."""
    trigger_options = {"window_ms": window_ms, "interval_ms": interval_ms}
    job = StreamJob(spark, output, options, **trigger_options)
    windows_table = job.upsert_table(
        "windows", [*FEED_KEY_COLUMNS, *BOUNDS], version="firing_count"
    )

    def upsert_firings(batch: MicroBatch, firings_df: DataFrame) -> None:
        batch.emit(
            windows_table,
            firings_df.drop("firing_ms").withColumnRenamed("firing_no", "firing_count"),
        )

    _run_with_trigger(job, ticks, trigger_options, upsert_firings)
    return windows_table.read()


def aggregate_continuously(
    spark: SparkSession,
    feed: str,
    output: str,
    aggregate: MergeableAggregate,
    value: str,
    window_ms: int = 5,
    interval_ms: int = 2,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Aggregate ``value`` per key and window, appending to ``firings`` at each interval.

    ``value`` is a SQL expression. Each firing covers the rows up to its timestamp and is emitted
    once stream time passes it. Rows older than those of a previous micro-batch go to ``late``.
    """
    job = StreamJob(
        spark, output, options, window_ms=window_ms, interval_ms=interval_ms
    )
    job.define(accumulator=list(aggregate.create()), value=value)
    firings_table = job.append_table("firings")
    late_table = job.append_table("late")
    trigger_args = (
        FEED_KEY_COLUMNS,
        "arrival_ms",
        window_ms,
        interval_ms,
        aggregate,
        expr(value),
    )

    def process_batch(batch: MicroBatch) -> None:
        is_late = (col("arrival_ms") < lit(batch.newest_before)).eqNullSafe(True)
        batch.emit(
            firings_table,
            aggregated_firings(batch, batch.rows.filter(~is_late), *trigger_args),
        )
        batch.emit(late_table, batch.rows.filter(is_late))

    run_ordered(
        job,
        job.read_ordered(feed, FEED, ARRIVAL_ORDER, HAS_KEY_AND_AMOUNT),
        process_batch,
        "arrival_ms",
    )
    return firings_table.read()


def reduce_on_count_trigger(
    spark: SparkSession,
    feed: str,
    output: str,
    rule: RowReducer,
    merge: RowReducer | None = None,
    every: int = 2,
    purge: bool = False,
    keep_last: int | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Reduce each key's rows, appending the result to ``firings`` once per ``every`` rows.

    ``rule`` reduces two rows, passed as dicts, to one. See :func:`count_trigger` for ``merge``.
    """
    retention = RetentionPolicy(purge, keep_last)
    keyed_process = count_trigger(rule, every, retention, FEED, merge)
    job = StreamJob(spark, output, options, every=every, retention=retention)
    firings_table = job.append_table("firings")

    def process_batch(batch: MicroBatch) -> None:
        batch.emit(
            firings_table,
            run_keyed_process(batch, FEED_KEY_COLUMNS, ["seq"], keyed_process),
        )

    run_ordered(
        job, job.read_ordered(feed, FEED, ["seq"], HAS_KEY_AND_AMOUNT), process_batch
    )
    return firings_table.read()


def _append_firings(job: StreamJob, feed: str, sums: TriggerSums) -> DataFrame:
    firings_table = job.append_table("firings")

    def process_batch(batch: MicroBatch) -> None:
        batch.emit(
            firings_table,
            count_trigger_sums(batch, batch.rows, FEED_KEY_COLUMNS, "seq", sums),
        )

    run_ordered(
        job, job.read_ordered(feed, FEED, ["seq"], HAS_KEY_AND_AMOUNT), process_batch
    )
    return firings_table.read()


def emit_running_totals(
    spark: SparkSession,
    feed: str,
    output: str,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Append the per-key ``running_total`` to ``firings`` after each row."""
    sums = TriggerSums("amount", 1, {"running_total": RetentionPolicy(purge=False)})
    return _append_firings(StreamJob(spark, output, options, sums=sums), feed, sums)


def emit_trigger_sums(
    spark: SparkSession,
    feed: str,
    output: str,
    every: int = 2,
    keep_last: int = 1,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Append three sums of each key's amounts to ``firings`` once per ``every`` rows.

    ``accumulated`` covers all rows so far, ``purged`` the rows since the previous firing, and
    ``evicted`` the latest ``keep_last`` rows since the previous firing.
    """
    retention_policies = {
        "accumulated": RetentionPolicy(purge=False),
        "purged": RetentionPolicy(purge=True),
        "evicted": RetentionPolicy(purge=True, keep_last=keep_last),
    }
    sums = TriggerSums("amount", every, retention_policies)
    return _append_firings(StreamJob(spark, output, options, sums=sums), feed, sums)


def sum_number_stream(
    spark: SparkSession,
    numbers: str,
    output: str,
    window_size: int = 2,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Sum a non-keyed stream over tumbling count windows and append the sums to ``windows``."""
    job = StreamJob(spark, output, options, window_size=window_size)
    windows_table = job.append_table("windows")
    aggregates = count_window_aggregates()

    def process_batch(batch: MicroBatch) -> None:
        batch.emit(
            windows_table,
            global_count_windows(batch, batch.rows, ["seq"], window_size, aggregates),
        )

    run_ordered(
        job,
        job.read_ordered(numbers, NUMBERS, ["seq"], all_not_null("num")),
        process_batch,
    )
    return windows_table.read()


def replay_table(
    spark: SparkSession,
    table: str,
    output: str,
    order: list[str],
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Replay a Parquet table into ``delivered`` as an ordered, bounded stream.

    Adds each row's stream position as ``delivery_no`` and its micro-batch number as ``batch_no``.
    """
    job = StreamJob(spark, output, options, order=order)
    delivered_table = job.append_table("delivered")

    def process_batch(batch: MicroBatch) -> None:
        numbered_df = add_global_row_number(batch, batch.rows, order, "delivery_no")
        batch.emit(
            delivered_table,
            numbered_df.withColumn("batch_no", expr(f"{batch.number}L")),
        )

    schema = spark.read.parquet(table).schema.toDDL()
    run_ordered(
        job, job.read_ordered(table, schema, order, mark_end=False), process_batch
    )
    return delivered_table.read()
