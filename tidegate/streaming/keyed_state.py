"""Keyed streaming state with timers: shared state for connected inputs, and deduplication."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tidegate.arguments import require_non_negative
from tidegate.functions.time import EARLIEST_MS, shift_time
from tidegate.operators.keyed_process import KeyedProcess, emitted, get_final_states
from tidegate.operators.scans import running_max, scan_slices
from tidegate.operators.shared_state import SharedState
from tidegate.plans.slices import Slices
from tidegate.streaming.ordered import MicroBatch


def _time_or_earliest(time_ms: int | None) -> int:
    return EARLIEST_MS if time_ms is None else time_ms


def merge_by_event_time(batch: MicroBatch, df: DataFrame, time: str) -> MicroBatch:
    """Merge connected streams, returning a batch of the rows that every stream has advanced past.

    Rows from a stream that is ahead of the others are buffered for a later batch.
    """
    ready_df = batch.with_recalled("ahead", df)
    if not batch.final:
        is_ready = expr(f"`{time}` < {_time_or_earliest(batch.newest)}L")
        batch.carry("ahead", ready_df.filter(~is_ready))
        ready_df = ready_df.filter(is_ready)
    return replace(batch, rows=ready_df, size=ready_df.count())


def run_shared_state_handlers(
    batch: MicroBatch, df: DataFrame, shared_state: SharedState
) -> dict[str, DataFrame]:
    """Run the handlers over a batch from :func:`merge_by_event_time` and return their outputs.

    State is read and written only for keys with an input row or a due timer, so idle keys expire
    as time advances. A key with neither a value nor a timer is evicted.
    """
    live_condition = "stored IS NOT NULL OR deadline_ms IS NOT NULL"
    state_table = batch.keyed_state("shared", shared_state.keys, live_condition)
    until_ms = None if batch.final else _time_or_earliest(batch.newest)
    is_due = lit(True) if batch.final else col("deadline_ms") < until_ms
    previous_state_df = None
    timers_df = batch.recall("timers")
    if batch.number:
        active_keys_df = df.select(*shared_state.keys).union(
            timers_df.filter(is_due).select(*shared_state.keys)
        )
        all_keys_due = batch.final and shared_state.values_end_with_timers
        previous_state_df = state_table.read(
            before=batch.number, only=None if all_keys_due else active_keys_df
        )
    trace_df = batch.keep(
        shared_state.condensed(
            shared_state.trace(df, previous_state_df, until_ms, batch.size)
        )
    )
    if not batch.final:
        updated_state_df = shared_state.remaining(trace_df)
        # Write state first to populate the cache. Concurrent writes would each compute the trace.
        state_table.write(updated_state_df, batch.number)
        # A cancelled or rescheduled timer stays here until due, then triggers a no-op for its key.
        pending_df = (
            batch.with_recalled("timers", updated_state_df.drop("stored"))
            .filter(~is_due)
            .distinct()
        )
        batch.carry("timers", pending_df.sortWithinPartitions("deadline_ms"))
    return shared_state.outputs(trace_df)


def run_keyed_process(
    batch: MicroBatch, keys: Sequence[str], order: Sequence[str], process: KeyedProcess
) -> DataFrame:
    """Return the output of ``process``, reading and writing state only for the batch's keys."""
    state_table = batch.keyed_state("process", keys)
    previous_state_df = (
        state_table.read(before=batch.number, only=batch.rows) if batch.number else None
    )
    trace_df = process.trace(batch.rows, keys, order, previous_state_df, batch.size)
    if not batch.final:
        trace_df = batch.keep(trace_df)
        batch.emit(state_table, get_final_states(trace_df, keys))
    return emitted(trace_df, keys)


def split_duplicates(
    batch: MicroBatch, dedup_keys: Sequence[str], time: str, seq: str, timeout_ms: int
) -> tuple[DataFrame, DataFrame]:
    """Split the batch into unique rows and duplicates of a row at most ``timeout_ms`` older.

    Rows are compared on ``dedup_keys`` with null-safe equality. Every row resets its key's
    timeout, and state is retained only for the last ``timeout_ms`` of events.
    """
    require_non_negative(timeout_ms=timeout_ms)
    seen_df = batch.rows
    previous_state_df = batch.recall("recent")
    if previous_state_df is not None:
        seen_df = seen_df.unionByName(previous_state_df, allowMissingColumns=True)
    recent_df = seen_df.filter(
        shift_time(time, timeout_ms) >= _time_or_earliest(batch.newest)
    )
    batch.carry("recent", recent_df.groupBy(*dedup_keys).agg(F.max(time).alias(time)))

    slices = Slices.of(batch.rows, dedup_keys, [time, seq], batch.size)
    scanned_df = scan_slices(
        slices.label(seen_df), slices, {"_previous": running_max(time, before=True)}
    )
    is_duplicate = (col(time) <= shift_time("_previous", timeout_ms)).eqNullSafe(True)
    incoming_df = scanned_df.filter(f"`{seq}` IS NOT NULL")
    flagged_df = batch.keep(
        incoming_df.select(*batch.rows.columns, is_duplicate.alias("_repeat"))
    )
    return flagged_df.filter("NOT _repeat").drop("_repeat"), flagged_df.filter(
        "_repeat"
    ).drop("_repeat")
