"""Per-row watermarks, late panes and continuous triggers on a stream.

These functions take micro-batches from :func:`~tidegate.streaming.ordered.run_ordered`, run on
event time. Their results do not depend on batch boundaries.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from tidegate.functions.time import EARLIEST_MS
from tidegate.operators.continuous_trigger import continuous_firings
from tidegate.operators.deadlines import classify_by_deadlines
from tidegate.operators.messages import LOG_ORDER
from tidegate.operators.panes import (
    closing_watermarks,
    searched_closing_watermarks,
    window_panes,
    window_totals,
)
from tidegate.operators.partition_watermark import (
    partition_progress,
    with_min_partition_progress,
)
from tidegate.operators.scans import running_max, scan_slices
from tidegate.operators.watermarks import (
    ON_TIME,
    TOO_LATE,
    LatenessPolicy,
    with_lateness,
)
from tidegate.plans.skew import task_count
from tidegate.plans.slices import SLICE, Slices
from tidegate.sinks.append import AppendTable
from tidegate.sources.replay import RANGE
from tidegate.streaming.ordered import MicroBatch


def classify(
    batch: MicroBatch,
    events: DataFrame,
    time: str,
    order: Sequence[str],
    policy: LatenessPolicy,
) -> DataFrame:
    """Classify each event's lateness against the watermark of all prior events, across batches."""
    if RANGE in events.columns:
        slices = Slices(
            (), tuple(order), (), task_count(events, batch.size), numbered_by=RANGE
        )
    else:
        slices = Slices.of(events, [], order, batch.size)
    scanned_df = scan_slices(
        slices.label(events), slices, {"newest_ms": running_max(time, before=True)}
    )
    scanned_df = scanned_df.withColumn(
        "newest_ms", greatest("newest_ms", lit(batch.newest_before))
    )
    return with_lateness(scanned_df.drop(SLICE, RANGE), time, policy)


def classify_lateness_by_partition(
    batch: MicroBatch, events: DataFrame, policy: LatenessPolicy, idle_timeout_ms: int
) -> DataFrame:
    """Classify decoded messages against a watermark that tracks the slowest active partition.

    Partitions idle for more than ``idle_timeout_ms`` are excluded. The watermark never decreases.
    """
    batch.marks["slowest_before_ms"] = batch.marks.setdefault("slowest_ms", None)
    previous_state_df = batch.recall("partitions")
    previous_progress = lit(batch.marks["slowest_ms"])
    slices = Slices.of(events, [], LOG_ORDER, batch.size)
    progress_df = batch.keep(
        with_min_partition_progress(events, slices, idle_timeout_ms, previous_state_df)
    )
    if not batch.final:
        batch.carry("partitions", partition_progress(events, previous_state_df))
        max_progress_df = progress_df.select(
            greatest(F.max("slowest_ms"), previous_progress)
        )
        batch.marks["slowest_ms"] = max_progress_df.first()[0]
    monotonic_progress = {"newest_ms": running_max("slowest_ms", before=True)}
    scanned_df = scan_slices(progress_df, slices, monotonic_progress, dealt=True)
    scanned_df = scanned_df.withColumn(
        "newest_ms", greatest("newest_ms", previous_progress)
    )
    return with_lateness(scanned_df.drop(SLICE), "event_ms", policy)


def emit_panes(
    batch: MicroBatch,
    classified_df: DataFrame,
    keys: Sequence[str],
    time: str,
    order: Sequence[str],
    policy: LatenessPolicy,
) -> DataFrame:
    """Return the panes triggered by this batch's events from :func:`classify`."""
    closing_watermarks_df = closing_watermarks(classified_df, time, policy)
    return _compute_panes(
        batch, classified_df, keys, order, policy, closing_watermarks_df
    )


def emit_panes_by_partition(
    batch: MicroBatch,
    classified_df: DataFrame,
    keys: Sequence[str],
    policy: LatenessPolicy,
) -> DataFrame:
    """Return this batch's panes for events from :func:`classify_lateness_by_partition`."""
    previous_state_df = batch.recall("windows")
    closing_watermarks_df = searched_closing_watermarks(
        classified_df, "slowest_ms", policy, previous_state_df
    )
    previous_ms = batch.marks["slowest_before_ms"]
    current_ms = batch.marks["slowest_ms"]
    aligned_batch = replace(batch, newest_before=previous_ms, newest=current_ms)
    return _compute_panes(
        aligned_batch, classified_df, keys, LOG_ORDER, policy, closing_watermarks_df
    )


def _compute_panes(
    batch: MicroBatch,
    classified_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    policy: LatenessPolicy,
    closing_watermarks_df: DataFrame,
) -> DataFrame:
    """Compute the batch's panes, keeping only two counts per window in state until it expires."""
    previous_state_df = batch.recall("windows")
    is_due = ~policy.closed(batch.newest_before)
    if not batch.final:
        is_due &= policy.closed(batch.newest)
        totals_df = window_totals(classified_df, keys, previous_state_df)
        batch.carry("windows", totals_df.filter(~policy.expired(batch.newest)))
    return window_panes(
        classified_df,
        keys,
        order,
        policy,
        closing_watermarks_df,
        previous_state_df,
        is_due,
        batch.size,
    )


def newest_panes(
    batch: MicroBatch,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    seq: str,
    policy: LatenessPolicy,
    late_table: AppendTable,
) -> DataFrame:
    """Return the latest pane of each closed window that this batch could still update.

    This is sufficient for an upsert and shuffles only partial counts. Without allowed lateness,
    each window is emitted exactly once. Events that are too late are written to ``late_table``.
    """
    classified_df = classify_by_deadlines(
        events, time, seq, policy, batch.newest_before
    )
    batch.emit(
        late_table, classified_df.filter(f"lateness = '{TOO_LATE}'")[events.columns]
    )
    totals_df = window_totals(classified_df, keys, batch.recall("windows"))
    if batch.final:
        return totals_df
    totals_df = batch.keep(totals_df)
    batch.carry("windows", totals_df.filter(~policy.expired(batch.newest)))
    return totals_df.filter(policy.closed(batch.newest))


def emit_trigger_firings(
    batch: MicroBatch,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    seq: str,
    late_table: AppendTable,
    window_ms: int,
    interval_ms: int,
    early: bool = False,
) -> DataFrame:
    """Return this batch's firings of continuously triggered windows.

    The watermark has no delay, and rows for a closed window are written to ``late_table``. By
    default each firing contains its window's complete list, so all are emitted when the window
    closes. With ``early``, each is emitted when the watermark reaches it and contains the rows
    received so far.
    """
    policy = LatenessPolicy(window_ms)
    order = [seq]
    required_cols = [*keys, time, seq, "window_end"]
    if early:
        classified_df = batch.keep(classify(batch, events, time, order, policy))
        required_cols.append("newest_ms")
    else:
        classified_df = classify_by_deadlines(
            events, time, seq, policy, batch.newest_before
        )
    batch.emit(
        late_table, classified_df.filter(f"lateness <> '{ON_TIME}'")[events.columns]
    )
    on_time_df = classified_df.filter(f"lateness = '{ON_TIME}'")[required_cols]
    buffered_df = batch.with_recalled(
        "open_windows", on_time_df.withColumn("_unfired", lit(EARLIEST_MS))
    )
    is_due = expr("firing_ms >= _unfired")
    if not batch.final:
        buffered_df = batch.keep(buffered_df)
        is_closed = policy.closed(batch.newest)
        open_windows_df = buffered_df.filter(~is_closed)
        watermark = lit(batch.newest).cast("bigint")
        if early:
            open_windows_df = open_windows_df.withColumn("_unfired", watermark)
            is_due &= col("firing_ms") < watermark
        else:
            buffered_df = buffered_df.filter(is_closed)
        batch.carry("open_windows", open_windows_df)
    watermark_col = "newest_ms" if early else None
    extra_aggs = [expr("max(_unfired) AS _unfired")]
    firings_df = continuous_firings(
        buffered_df,
        keys,
        time,
        order,
        window_ms,
        interval_ms,
        watermark_col,
        extra_aggs,
    )
    return firings_df.filter(is_due).drop("_unfired")
