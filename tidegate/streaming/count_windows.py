"""Streaming count windows and count triggers, with partial windows buffered across batches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    row_number,
    sort_array,
    struct,
)

from tidegate.arguments import require_positive
from tidegate.operators.count_windows import (
    POSITION,
    RUNNING_TOTAL,
    TriggerSums,
    aggregate_count_windows,
)
from tidegate.operators.scans import running_count, running_sum, scan, scan_slices
from tidegate.plans.slices import SLICE, Slices
from tidegate.streaming.ordered import MicroBatch

_IS_NEW = "_fresh"


def add_global_row_number(
    batch: MicroBatch, df: DataFrame, order_by: Sequence[str], name: str
) -> DataFrame:
    """Add column ``name`` with consecutive 1-based row numbers across the entire stream."""
    offset = batch.marks.get(name, 0)
    row_count = df.count()
    batch.marks[name] = offset + row_count
    numbered_df = scan(df, [], order_by, {name: running_count()}, row_count)
    return numbered_df.withColumn(name, col(name) + offset)


def add_row_number_by_key(
    batch: MicroBatch,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str,
) -> DataFrame:
    """Add column ``name`` with consecutive 1-based row numbers per key, across batches."""
    numbered_df = _add_running_totals_by_key(batch, df, keys, order_by, 1, {}, name)
    return numbered_df.filter(_IS_NEW).drop(_IS_NEW).withColumnRenamed(POSITION, name)


def global_count_windows(
    batch: MicroBatch,
    df: DataFrame,
    order_by: Sequence[str],
    size: int,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate the non-keyed windows of ``size`` consecutive rows completed by this batch."""
    require_positive(size=size)
    numbered_df = batch.with_recalled(
        "waiting", add_global_row_number(batch, df, order_by, POSITION)
    )
    if not batch.final:
        numbered_df = batch.keep(numbered_df)
        total_rows = batch.marks[POSITION]
        batch.carry(
            "waiting",
            numbered_df.filter(f"{POSITION} > {total_rows - total_rows % size}L"),
        )
    return aggregate_count_windows(numbered_df, [], size, aggregates)


def count_windows(
    batch: MicroBatch,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    size: int,
    aggregates: Sequence[Column],
    every: int | None = None,
    name: str = "input",
) -> DataFrame:
    """Aggregate the keyed count windows that fire in this batch.

    See the batch operator of the same name. Each use within a job needs a unique ``name``.
    """
    numbered_df = _add_running_totals_by_key(
        batch, df, keys, order_by, size, {}, f"{name}_windows"
    )
    return aggregate_count_windows(
        numbered_df, keys, size, aggregates, every, may_fire=_IS_NEW
    )


def count_trigger_sums(
    batch: MicroBatch,
    df: DataFrame,
    keys: Sequence[str],
    seq_col: str,
    sums: TriggerSums,
) -> DataFrame:
    """Return this batch's count trigger firings; see the batch operator of the same name."""
    sum_inputs = {RUNNING_TOTAL: col(sums.value)}
    numbered_df = _add_running_totals_by_key(
        batch, df, keys, [seq_col], sums.size, sum_inputs, "trigger_sums"
    )
    fired_df = aggregate_count_windows(
        numbered_df, keys, sums.size, sums.aggregates(seq_col), sums.every, _IS_NEW
    )
    return fired_df.withColumnRenamed("window_no", "firing")


def _add_running_totals_by_key(
    batch: MicroBatch,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    size: int,
    sum_inputs: dict[str, Column],
    state_name: str,
) -> DataFrame:
    """Add per-key row numbers and running totals, and include those keys' buffered rows.

    State holds each key's latest rows in descending order. It retains as many as the next window
    may need, and at least one, from which row numbers and totals resume.
    """
    state = batch.keyed_state(state_name, keys)
    increments = {POSITION: lit(1), **sum_inputs}
    new_df = df.withColumns({**increments, _IS_NEW: lit(True)})
    slices = Slices.of(new_df, keys, order_by, batch.size)
    running_sums = {name: running_sum(name) for name in increments}
    if batch.number == 0:
        numbered_df = scan_slices(slices.label(new_df), slices, running_sums).drop(
            SLICE
        )
    else:
        state_df = state.read(before=batch.number, only=df)
        # Offset rows have null ordering columns, so they sort before the key's new rows.
        offsets_df = state_df.selectExpr(
            *keys, *[f"newest[0].{name} AS {name}" for name in increments]
        )
        if slices.is_split:
            # Hot-key summaries also read the offsets; cache them to avoid a second state lookup.
            offsets_df = batch.keep(offsets_df)
        labelled_df = slices.label(
            new_df.unionByName(offsets_df, allowMissingColumns=True)
        )
        numbered_df = (
            scan_slices(labelled_df, slices, running_sums).drop(SLICE).filter(_IS_NEW)
        )
        if size > 1:
            buffered_df = state_df.selectExpr(
                *keys, "inline(newest)", f"false AS {_IS_NEW}"
            )
            numbered_df = numbered_df.unionByName(buffered_df)
    if not batch.final:
        numbered_df = batch.keep(numbered_df)
        # Write state first to populate the cache. Concurrent writes would each compute the data.
        state.write(
            _collect_latest_rows(numbered_df.drop(_IS_NEW), keys, max(size - 1, 1)),
            batch.number,
        )
    return numbered_df


def _collect_latest_rows(
    numbered_df: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame:
    window_spec = Window.partitionBy(*keys).orderBy(desc(POSITION))
    row_struct = struct(
        POSITION,
        *[name for name in numbered_df.columns if name not in (*keys, POSITION)],
    )
    return (
        numbered_df.withColumn("_recency", row_number().over(window_spec))
        .filter(f"_recency <= {max_rows}")
        .groupBy(*keys)
        .agg(sort_array(collect_list(row_struct), asc=False).alias("newest"))
    )
