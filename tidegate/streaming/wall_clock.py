"""Processing time: rate limiting, wall-clock timestamps, and joins on those timestamps."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from tidegate.arguments import require_positive
from tidegate.functions.time import shift_time, wall_clock_ms, window_end
from tidegate.operators.joins import Interval, interval_join, window_join
from tidegate.operators.routing import ORIGIN
from tidegate.sinks.append import AppendTable
from tidegate.streaming.ordered import MicroBatch

PROCESSED = "processed_ms"
_ROW = "_paced_row"
_TICK = "_tick_ns"

# Each task's values of ``monotonically_increasing_id`` start at a multiple of this.
_IDS_PER_TASK = 2**33

# A micro-batch's startup overhead is roughly the time it takes to join this many rows.
_BATCH_START_ROWS = 400_000

# Maximum lag a task catches up on. A higher limit would emit too many rows at the same instant.
_CATCH_UP_NS = 20_000_000


def paced(
    rows: DataFrame, order: Sequence[str], rows_per_second: int, presorted: bool = False
) -> DataFrame:
    """Range-partition ``rows`` by ``order`` and throttle them to a total of ``rows_per_second``.

    Without throttling, hours of backlog are compressed into a few milliseconds of processing time,
    where nearly all rows with the same key match each other.

    Each task emits a small burst at every tick of a monotonic clock and catches up on a few missed
    ticks, so processing cost does not lower the rate. Half the cores stay free for other jobs.

    ``presorted`` rows are already range-partitioned and sorted, and are not shuffled. Each task's
    rate is then proportional to its row count, so that all tasks finish together.
    """
    require_positive(rows_per_second=rows_per_second)
    num_tasks = max(rows.sparkSession.sparkContext.defaultParallelism // 2, 1)
    burst_size = math.ceil(rows_per_second / (1000 * num_tasks))
    burst_ns = 10**9 * burst_size / rows_per_second
    tick_ns = f"{math.ceil(burst_ns * num_tasks)}L"
    if presorted:
        sorted_df = rows.coalesce(num_tasks)
        partition_sizes = dict(
            sorted_df.groupBy(spark_partition_id()).count().collect()
        )
        total_ns = burst_ns * sum(partition_sizes.values())
        tick_entries = ", ".join(
            f"{partition}, {math.ceil(total_ns / size)}L"
            for partition, size in partition_sizes.items()
        )
        if tick_entries:
            tick_ns = f"coalesce(try_element_at(map({tick_entries}), spark_partition_id()), {tick_ns})"
    else:
        sorted_df = rows.repartitionByRange(num_tasks, *order).sortWithinPartitions(
            *order
        )
    indexed_df = sorted_df.withColumns(
        {_ROW: monotonically_increasing_id(), _TICK: expr(tick_ns)}
    )
    return indexed_df.filter(_build_throttle_predicate(burst_size)).drop(_ROW, _TICK)


def _build_throttle_predicate(burst_size: int) -> str:
    """Build an always-true SQL predicate that blocks the first row of each burst until its tick.

    Bursts are assigned round-robin to the ticks of a short cycle, so a task can derive its lag from
    the clock alone. A late burst does not wait, and whole cycles of lag are never recovered. A
    task's first burst cannot be late, so it always waits for its slot.
    """
    ticks_per_cycle = f"greatest({_CATCH_UP_NS} div {_TICK}, 1)"
    slot_ns = f"({_ROW} div {burst_size}) % {ticks_per_cycle} * {_TICK}"
    now_ns = "bigint(reflect('java.lang.System', 'nanoTime'))"
    wait_ns = f"{_TICK} - pmod({now_ns} - {slot_ns}, {ticks_per_cycle} * {_TICK})"
    is_first_burst = f"{_ROW} % {_IDS_PER_TASK} < {burst_size}"
    wait_ns = (
        f"if({is_first_burst}, pmod({wait_ns}, {ticks_per_cycle} * {_TICK}), {wait_ns})"
    )
    sleep_sql = f"reflect('java.util.concurrent.locks.LockSupport', 'parkNanos', {wait_ns}) IS NOT NULL"
    return f"{_ROW} % {burst_size} > 0 OR {sleep_sql}"


def estimate_replay_batch_count(rows: int) -> int:
    """Estimate the batch count for a replay that joins each micro-batch while emitting the next.

    Every batch has startup overhead, and the last batch's join cannot overlap with other work. The
    square root minimizes the sum of these two costs.
    """
    return max(math.isqrt(rows // _BATCH_START_ROWS), 2)


def stamp(rows: DataFrame, number: int, stamped: AppendTable) -> DataFrame:
    """Add ``processed_ms`` to a micro-batch and store it so retries see the same timestamps."""
    stamped.write(rows.withColumn(PROCESSED, wall_clock_ms()), number)
    return stamped.read([number])


def join_on_stamps(
    batch: MicroBatch,
    connected: DataFrame,
    keys: Sequence[str],
    match: Interval | int,
    clock_skew_ms: int,
) -> DataFrame:
    """Join two connected inputs on processing time, within an interval or a window of ``match`` ms.

    A left row is joined once processing time, minus ``clock_skew_ms`` to allow for skew between
    machines, has passed the end of its join range.
    """
    if isinstance(match, Interval):
        upper_bound = shift_time(PROCESSED, match.last)
        join_fn = interval_join
        retention_ms = max(match.cell_ms, -match.first)
    else:
        upper_bound = window_end(PROCESSED, match) - 1
        join_fn = window_join
        retention_ms = match

    buffered_df = batch.with_recalled("unsettled", connected)
    is_left = col(ORIGIN) == "left"
    left_df = buffered_df.filter(is_left).drop(ORIGIN)
    right_df = buffered_df.filter(~is_left).drop(ORIGIN)
    if not batch.final:
        cutoff_ms = (
            buffered_df.select(F.max(PROCESSED)).first()[0] or 0
        ) - clock_skew_ms
        should_retain = when(is_left, upper_bound >= cutoff_ms).otherwise(
            col(PROCESSED) >= cutoff_ms - retention_ms
        )
        batch.carry("unsettled", buffered_df.filter(should_retain))
        left_df = left_df.filter(upper_bound < cutoff_ms)
    return join_fn(left_df, right_df, keys, PROCESSED, match)
