"""Streaming jobs that combine feeds: joins, co-groups, running totals and shared keyed state."""

import time
from collections.abc import Callable, Mapping
from dataclasses import asdict, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, expr, lit, struct

from tidegate.functions.time import MINUTE_MS, shift_time, window_end, window_start
from tidegate.jobs.common import (
    ARRIVAL_ORDER,
    HAS_KEY_AND_AMOUNT,
    FEED_KEY_COLUMNS,
    PAIR_COLUMNS,
    ROW_COUNTER,
    read_feeds,
)
from tidegate.operators.cogroup import SIDES
from tidegate.operators.count_windows import POSITION
from tidegate.operators.counters import counters_to_df
from tidegate.operators.joins import Interval
from tidegate.operators.keyed_process import (
    KeyedProcess,
    StepFunction,
    dispatch_by_origin,
)
from tidegate.operators.routing import (
    ORIGIN,
    connect,
    all_not_null,
    require_same_schema,
    union_all,
)
from tidegate.operators.shared_state import TIMER, Handler, SharedState
from tidegate.plans.grids import Grids
from tidegate.sinks.tables import run_concurrently
from tidegate.sources.tables import FEED
from tidegate.streaming.clock import append_with_late_rows
from tidegate.streaming.count_windows import count_windows
from tidegate.streaming.job import REPLAY, StreamJob, StreamOptions
from tidegate.streaming.joins import (
    interval_join,
    compute_skew_grids,
    window_cogroup,
    window_join,
)
from tidegate.streaming.keyed_state import (
    merge_by_event_time,
    run_keyed_process,
    run_shared_state_handlers,
)
from tidegate.streaming.ordered import MicroBatch, run_ordered
from tidegate.streaming.wall_clock import (
    join_on_stamps,
    estimate_replay_batch_count,
    paced,
    stamp,
)

# Inner joins don't need no-data micro-batches: they emit nothing, and any batch evicts old state.
_JOIN_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
_GRIDS_FILE = "_grids.json"

# Delay concurrent work by this fraction of the batch duration so rate-limited tasks get cores first.
_HEAD_START = 1 / 8


def _read_feed_streams(
    job: StreamJob, left: str, right: str, mark_end: bool
) -> dict[str, DataFrame]:
    return job.read_together(
        {"left": left, "right": right}, FEED, ARRIVAL_ORDER, mark_end
    )


def _grids(job: StreamJob, left: str, right: str, cell_ms: int) -> Grids:
    """Return the skew grids, computed once and saved because the join state layout depends on them."""
    if not job.folder.has(_GRIDS_FILE):
        skew_grids = compute_skew_grids(
            *read_feeds(job.spark, left, right), FEED_KEY_COLUMNS, "arrival_ms", cell_ms
        )
        job.folder.write_json(_GRIDS_FILE, asdict(skew_grids))
    return Grids(**job.folder.read_json(_GRIDS_FILE))


def join_streams_in_windows(
    spark: SparkSession,
    left: str,
    right: str,
    output: str,
    window_ms: int = 20,
    delay_ms: int = 0,
    salts: int = 1,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Join two streams on key and tumbling window, and append the results to ``pairs``."""
    job = StreamJob(
        spark, output, options, window_ms=window_ms, delay_ms=delay_ms, salts=salts
    )
    feeds = _read_feed_streams(job, left, right, mark_end=False)
    grids = _grids(job, left, right, window_ms)

    def join_feeds(*feed_dfs: DataFrame) -> DataFrame:
        joined_df = window_join(
            *feed_dfs, FEED_KEY_COLUMNS, "arrival_ms", window_ms, delay_ms, salts, grids
        )
        return joined_df.select(*FEED_KEY_COLUMNS, "window_start", *PAIR_COLUMNS)

    expiry = window_start("arrival_ms", window_ms)
    return append_with_late_rows(
        job, "pairs", feeds, join_feeds, "arrival_ms", expiry, _JOIN_SETTINGS
    )


def join_streams_in_interval(
    spark: SparkSession,
    left: str,
    right: str,
    output: str,
    lower_ms: int = -20,
    upper_ms: int = 2,
    include_lower: bool = True,
    include_upper: bool = True,
    delay_ms: int = 0,
    salts: int = 1,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Join two streams on key within an interval around each left row, and append to ``pairs``."""
    interval = Interval(lower_ms, upper_ms, include_lower, include_upper)
    job = StreamJob(
        spark, output, options, interval=interval, delay_ms=delay_ms, salts=salts
    )
    feeds = _read_feed_streams(job, left, right, mark_end=False)
    grids = _grids(job, left, right, interval.cell_ms)

    def join_feeds(*feed_dfs: DataFrame) -> DataFrame:
        joined_df = interval_join(
            *feed_dfs, FEED_KEY_COLUMNS, "arrival_ms", interval, delay_ms, salts, grids
        )
        return joined_df.select(*FEED_KEY_COLUMNS, *PAIR_COLUMNS, "gap_ms")

    expiry = col("arrival_ms")
    return append_with_late_rows(
        job, "pairs", feeds, join_feeds, "arrival_ms", expiry, _JOIN_SETTINGS
    )


def cogroup_streams(
    spark: SparkSession,
    left: str,
    right: str,
    output: str,
    window_ms: int = 20,
    delay_ms: int = 0,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Append each side's count and total per key and window to ``groups``, even if one side is empty."""
    job = StreamJob(spark, output, options, window_ms=window_ms, delay_ms=delay_ms)
    count_exprs = [f"count_if({ORIGIN} = '{side}') AS {side}_count" for side in SIDES]
    total_exprs = [
        f"sum(if({ORIGIN} = '{side}', nvl(amount, 0), 0)) AS {side}_total"
        for side in SIDES
    ]
    aggregates = [expr(sql) for sql in (*count_exprs, *total_exprs)]

    def cogroup_feeds(*feed_dfs: DataFrame) -> DataFrame:
        return window_cogroup(
            *feed_dfs, FEED_KEY_COLUMNS, "arrival_ms", window_ms, aggregates, delay_ms
        )

    feeds = _read_feed_streams(job, left, right, mark_end=True)
    expiry = window_end("arrival_ms", window_ms)
    return append_with_late_rows(
        job, "groups", feeds, cogroup_feeds, "arrival_ms", expiry
    )


def join_by_wall_clock(
    spark: SparkSession,
    left: str,
    right: str,
    output: str,
    window_ms: int | None = None,
    lower_ms: int = -20,
    upper_ms: int = 2,
    rows_per_second: int = 100_000,
    clock_skew_ms: int = 100,
    keep_stamps: bool = False,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Join two streams on key and processing time, and append the results to ``matches``.

    Rows match in tumbling processing-time windows if ``window_ms`` is set, otherwise in the closed
    interval. Matches per row grow with throughput, so a backlog is rate-limited to ``rows_per_second``.
    A replay that runs to completion joins each micro-batch while timestamping the next one.
    With ``keep_stamps``, all rows are retained in the ``stamped`` table for auditing.
    """
    match = Interval(lower_ms, upper_ms) if window_ms is None else window_ms
    overlap_batches = options.mode == REPLAY and options.stop_after is None
    if overlap_batches and options.batches is None:
        row_count = union_all(*read_feeds(spark, left, right)).count()
        options = replace(options, batches=estimate_replay_batch_count(row_count))
    job = StreamJob(spark, output, options, match=match, clock_skew_ms=clock_skew_ms)
    matches_table = job.append_table("matches")
    stamped_table = job.append_table("stamped")
    feeds_df, sort_remaining = job.read_connected(
        {"left": left, "right": right}, FEED, ARRIVAL_ORDER
    )

    def join_batch(batch: MicroBatch) -> None:
        stamped_df = stamped_table.read([batch.number])
        batch.emit(
            matches_table,
            join_on_stamps(batch, stamped_df, FEED_KEY_COLUMNS, match, clock_skew_ms),
        )

    def run_after_delay(batch: MicroBatch, task: Callable[[], None]) -> None:
        time.sleep(_HEAD_START * batch.size / rows_per_second)
        task()

    def process_batch(batch: MicroBatch) -> None:
        keyed_df = batch.rows.filter(all_not_null(*FEED_KEY_COLUMNS))
        throttled_df = paced(
            keyed_df, ARRIVAL_ORDER, rows_per_second, presorted=options.mode == REPLAY
        )
        tasks = [partial(stamp, throttled_df, batch.number, stamped_table)]
        # If the stamped rows were already discarded, an earlier attempt at this batch joined them.
        if batch.marks.pop("unjoined", None) in stamped_table.batches:
            tasks.append(
                partial(
                    run_after_delay, batch, partial(batch.complete_previous, join_batch)
                )
            )
        if sort_remaining and batch.number == 0:
            tasks.append(partial(run_after_delay, batch, sort_remaining))
        run_concurrently(spark, tasks)
        if overlap_batches and not batch.final:
            batch.marks["unjoined"] = batch.number
        else:
            join_batch(batch)
        if not keep_stamps:
            stamped_table.discard_before(batch.number)

    run_ordered(job, feeds_df, process_batch, cache=False)
    return matches_table.read()


def keep_united_totals(
    spark: SparkSession,
    inputs: list[str],
    output: str,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Union the streams and upsert per-key aggregates into ``totals`` and a row count into ``counters``."""
    require_same_schema(*[spark.read.parquet(path) for path in inputs])
    job = StreamJob(spark, output, options)
    merge_rules = {"row_count": "sum", "total": "sum", "last_arrival_ms": "max"}
    totals_table = job.upsert_table("totals", FEED_KEY_COLUMNS, combine=merge_rules)
    counters_table = job.upsert_table(
        "counters", ["counter_name"], combine={"counter_value": "sum"}
    )
    aggregates = [
        expr("count(*) AS row_count"),
        expr("sum(amount) AS total"),
        expr("max(arrival_ms) AS last_arrival_ms"),
    ]

    def process_batch(batch: MicroBatch) -> None:
        batch.emit(
            totals_table,
            batch.rows.filter(HAS_KEY_AND_AMOUNT)
            .groupBy(*FEED_KEY_COLUMNS)
            .agg(*aggregates),
        )
        batch.emit(counters_table, counters_to_df(spark, {ROW_COUNTER: batch.size}))

    run_ordered(
        job, union_all(*[job.read(path, FEED) for path in inputs]), process_batch
    )
    return totals_table.read()


def connect_streams(
    spark: SparkSession,
    left: str,
    right: str,
    output: str,
    handlers: Mapping[str, Handler],
    on_timer: Handler = Handler(),
    window_sizes: Mapping[str, int] | None = None,
    options: StreamOptions = StreamOptions(),
    **parameters,
) -> dict[str, DataFrame]:
    """Run user handlers for ``left`` rows, ``right`` rows and timers against shared keyed state.

    A side listed in ``window_sizes`` is first summed in count windows of that size, and its handler
    receives each window's ``total`` at the window's last row. Handler output is appended to the
    ``left``, ``right`` and ``timer`` tables, which are returned keyed by name. Pass the values used
    to build the handlers as ``parameters``, so the job can only resume with the same values.
    """
    shared_state = SharedState(
        FEED_KEY_COLUMNS, "arrival_ms", "seq", handlers, on_timer
    )
    job = StreamJob(
        spark, output, options, window_sizes=dict(window_sizes or {}), **parameters
    )
    output_names = [
        name for name, handler in {**handlers, TIMER: on_timer}.items() if handler.emit
    ]
    tables = {name: job.append_table(name) for name in output_names}
    aggregates = [
        expr("max(arrival_ms) AS arrival_ms"),
        expr(f"max_by(seq, {POSITION}) AS seq"),
        expr("sum(amount) AS total"),
    ]

    def sum_count_windows(batch: MicroBatch) -> DataFrame:
        dfs_by_side = {
            side: batch.rows.filter(col(ORIGIN) == side).drop(ORIGIN) for side in SIDES
        }
        for side, size in window_sizes.items():
            sums_df = count_windows(
                batch,
                dfs_by_side[side],
                FEED_KEY_COLUMNS,
                ARRIVAL_ORDER,
                size,
                aggregates,
                name=side,
            )
            dfs_by_side[side] = batch.keep(sums_df)
        return connect(dfs_by_side)

    def process_batch(batch: MicroBatch) -> None:
        batch = merge_by_event_time(
            batch, batch.rows.filter(HAS_KEY_AND_AMOUNT), "arrival_ms"
        )
        connected_df = sum_count_windows(batch) if window_sizes else batch.rows
        for name, output_df in run_shared_state_handlers(
            batch, connected_df, shared_state
        ).items():
            batch.emit(tables[name], output_df)

    run_ordered(
        job,
        connect(_read_feed_streams(job, left, right, mark_end=True)),
        process_batch,
        "arrival_ms",
        SIDES,
    )
    return {name: table.read() for name, table in tables.items()}


def process_streams(
    spark: SparkSession,
    left: str,
    right: str,
    output: str,
    handlers: Mapping[str, StepFunction],
    schema: str,
    initial: Any = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Process ``left`` and ``right`` rows with Python handlers that read and replace keyed state.

    Rows are ordered by arrival time, then by the order of ``handlers``, then by ``seq``. Handlers
    emit rows matching ``schema``, which are appended to ``results`` with their key. Each result
    depends on the previous row, so a key's rows in a micro-batch are processed in a single task.
    """
    if sorted(handlers) != sorted(SIDES):
        raise ValueError(f"give one handler for each of {SIDES}")
    process = KeyedProcess(dispatch_by_origin(handlers), schema, initial)
    job = StreamJob(spark, output, options, turns=list(handlers), schema=schema)
    results_table = job.append_table("results")
    handler_order = array_position(lit([*handlers]), col(ORIGIN))

    def process_batch(batch: MicroBatch) -> None:
        valid_df = batch.rows.filter(HAS_KEY_AND_AMOUNT).withColumn(
            "turn", handler_order
        )
        batch = merge_by_event_time(batch, valid_df, "arrival_ms")
        batch.emit(
            results_table,
            run_keyed_process(
                batch, FEED_KEY_COLUMNS, ["arrival_ms", "turn", "seq"], process
            ),
        )

    run_ordered(
        job,
        connect(_read_feed_streams(job, left, right, mark_end=True)),
        process_batch,
        "arrival_ms",
        SIDES,
    )
    return results_table.read()


def read_stored_sums(
    spark: SparkSession,
    left: str,
    right: str,
    output: str,
    window_size: int = 2,
    timeout_ms: int = MINUTE_MS,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Enrich each left row with the latest count-window sum of the right rows for its key.

    Results are appended to ``left``. A sum expires if no left row reads it within ``timeout_ms``.
    """
    left_columns = [
        expr("seq AS left_seq"),
        *FEED_KEY_COLUMNS,
        expr("amount AS left_amount"),
    ]
    state_columns = [
        expr("stored.seq AS stored_seq"),
        expr("stored.total AS stored_total"),
    ]
    deadline = shift_time("arrival_ms", timeout_ms)
    handlers = {
        "right": Handler(store=struct("seq", "total"), set_timer=deadline),
        "left": Handler(emit=[*left_columns, *state_columns], cancel_timer=True),
    }
    on_timer = Handler(clear=True)
    window_sizes = {"right": window_size}
    tables = connect_streams(
        spark,
        left,
        right,
        output,
        handlers,
        on_timer,
        window_sizes,
        options,
        timeout_ms=timeout_ms,
    )
    return tables["left"]


def alert_unanswered(
    spark: SparkSession,
    left: str,
    right: str,
    output: str,
    timeout_ms: int = MINUTE_MS,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Append a right row to ``timer`` if no further row arrives for its key within ``timeout_ms``."""
    deadline = shift_time("arrival_ms", timeout_ms)
    handlers = {
        "right": Handler(store=struct("seq", "amount"), set_timer=deadline),
        "left": Handler(clear=True, cancel_timer=True),
    }
    alert_columns = [
        expr("stored.seq AS right_seq"),
        *FEED_KEY_COLUMNS,
        expr("stored.amount AS right_amount"),
    ]
    on_timer = Handler(emit=[*alert_columns, "deadline_ms"], clear=True)
    tables = connect_streams(
        spark,
        left,
        right,
        output,
        handlers,
        on_timer,
        options=options,
        timeout_ms=timeout_ms,
    )
    return tables[TIMER]
