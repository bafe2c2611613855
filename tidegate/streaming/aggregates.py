"""User-defined aggregates over windows with late or periodic firings.

State holds only accumulators between micro-batches, never the input rows.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    expr,
    isnull,
    lead,
    least,
    lit,
    min_by,
    when,
)

from tidegate.arguments import require_positive
from tidegate.functions.time import EARLIEST_MS, shift_time, window_end
from tidegate.operators.folds import (
    MergeableAggregate,
    to_aliased_columns,
    running_merge,
)
from tidegate.operators.watermarks import LATE_ALLOWED, TOO_LATE, LatenessPolicy
from tidegate.operators.windows import BOUNDS, with_window
from tidegate.plans.slices import Slices
from tidegate.streaming.ordered import MicroBatch


def aggregated_panes(
    batch: MicroBatch,
    classified_df: DataFrame,
    keys: Sequence[str],
    seq_col: str,
    policy: LatenessPolicy,
    aggregate: MergeableAggregate,
    value: Column,
    distinct_counts: Mapping[str, str],
) -> DataFrame:
    """Aggregate rows classified by lateness and return the panes that fire in this batch.

    ``distinct_counts`` maps additional output names to the columns whose distinct non-null values
    they count. These values cannot fit in a bounded accumulator, so they are stored as state rows.
    """
    window_keys = [*keys, *BOUNDS]
    count_cols = ["pane", *distinct_counts]
    acc_fields = aggregate.stored()
    merge_exprs = {
        **aggregate.merge(acc_fields),
        **{name: F.sum(name) for name in count_cols},
    }
    empty_acc = {**aggregate.create(), **{name: lit(0) for name in count_cols}}

    # On-time rows share a null _place, which sorts first. Each late row gets its own position.
    is_late = col("lateness") == LATE_ALLOWED
    accepted_df = classified_df.filter(col("lateness") != TOO_LATE)
    accepted_df = accepted_df.withColumn("_place", when(is_late, col(seq_col)))
    row_acc = {
        **empty_acc,
        **aggregate.add(aggregate.create(), value),
        "pane": is_late.cast("int"),
    }
    partials = [
        accepted_df.select(*window_keys, "_place", *to_aliased_columns(row_acc))
    ]
    for name, column in distinct_counts.items():
        first_seen_df = _first_occurrences(
            batch, accepted_df, window_keys, column, seq_col, policy, name
        )
        partials.append(
            first_seen_df.select(
                *window_keys, "_place", *to_aliased_columns({**empty_acc, name: lit(1)})
            )
        )
    if batch.number:
        partials.append(batch.recall("accumulators").withColumn("_place", lit(None)))

    merged_df = (
        reduce(DataFrame.unionByName, partials)
        .groupBy(*window_keys, "_place")
        .agg(*to_aliased_columns(merge_exprs))
    )
    merged_df = batch.keep(merged_df)
    unexpired_df = merged_df.filter(~policy.expired(batch.newest))
    batch.carry(
        "accumulators",
        unexpired_df.groupBy(*window_keys).agg(*to_aliased_columns(merge_exprs)),
    )

    closes_in_batch = ~policy.closed(batch.newest_before) & (
        policy.closed(batch.newest) | batch.final
    )
    panes_df = running_merge(
        merged_df,
        Slices.of(merged_df, window_keys, ["_place"], batch.size),
        merge_exprs,
    )
    fired_df = panes_df.filter(col("_place").isNotNull() | closes_in_batch)
    return fired_df.select(
        *window_keys, *count_cols, *to_aliased_columns(aggregate.result(acc_fields))
    )


def _first_occurrences(
    batch: MicroBatch,
    df: DataFrame,
    window_keys: Sequence[str],
    value_col: str,
    seq_col: str,
    policy: LatenessPolicy,
    count_name: str,
) -> DataFrame:
    """Return each non-null value new to its window, with the ``_place`` of its first occurrence."""
    values_df = df.filter(col(value_col).isNotNull()).select(
        *window_keys, value_col, seq_col, "_place"
    )
    if batch.number:
        values_df = values_df.unionByName(
            batch.recall(f"seen_{count_name}"), allowMissingColumns=True
        )
    seen_df = values_df.groupBy(*window_keys, value_col).agg(
        min_by("_place", seq_col).alias("_place"),
        bool_or(isnull(seq_col)).alias("_known"),
    )
    unexpired_df = seen_df.filter(~policy.expired(batch.newest))
    batch.carry(f"seen_{count_name}", unexpired_df.select(*window_keys, value_col))
    return seen_df.filter("NOT _known")


def aggregated_firings(
    batch: MicroBatch,
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    window_ms: int,
    interval_ms: int,
    aggregate: MergeableAggregate,
    value: Column,
) -> DataFrame:
    """Return this batch's event-time firings, each aggregating the rows up to its ``firing_ms``.

    A window fires at each multiple of ``interval_ms`` after its first row and before its last
    millisecond, then at that last millisecond. Event times must not decrease across batches.
    """
    require_positive(interval_ms=interval_ms)
    window_keys = [*keys, *BOUNDS]
    acc_fields = aggregate.stored()
    merge_exprs = {**aggregate.merge(acc_fields), "_opened": F.min("_opened")}
    row_acc = {**aggregate.add(aggregate.create(), value), "_opened": col(time_col)}
    window_last_ms = expr("window_end - 1")
    max_time_ms = batch.newest if batch.newest is not None else EARLIEST_MS

    def with_next_firing(windowed_df: DataFrame, event_time: Column) -> DataFrame:
        """Add ``_due``, the window's earliest possible firing at or after ``event_time``."""
        shifted_df = windowed_df.withColumn(
            "_due", event_time.cast("bigint")
        ).withColumn("_due", shift_time("_due", -1))
        return shifted_df.withColumn(
            "_due", least(window_end("_due", interval_ms), window_last_ms)
        )

    partials_df = with_next_firing(with_window(df, time_col, window_ms), col(time_col))
    partials_df = batch.with_recalled(
        "accumulators",
        partials_df.select(*window_keys, "_due", *to_aliased_columns(row_acc)),
    )
    merged_df = batch.keep(
        partials_df.groupBy(*window_keys, "_due").agg(*to_aliased_columns(merge_exprs))
    )
    open_windows_df = (
        merged_df.filter(window_last_ms >= max_time_ms)
        .groupBy(*window_keys)
        .agg(*to_aliased_columns(merge_exprs))
    )
    batch.carry("accumulators", with_next_firing(open_windows_df, lit(max_time_ms)))

    # Each window has at most one row per firing, so its partition does not need slicing.
    window_spec = Window.partitionBy(*window_keys).orderBy("_due")
    running_exprs = {
        name: column.over(window_spec) for name, column in merge_exprs.items()
    }
    running_df = merged_df.withColumns(
        {**running_exprs, "_next": lead("_due").over(window_spec)}
    )
    periodic_sql = f"sequence(_due, nvl(_next, window_end - 1) - 1, {interval_ms}L)"
    schedule_sql = f"""concat(if(_due < window_end - 1, {periodic_sql}, array()),
                          if(_next IS NULL, array(window_end - 1), array()))"""
    firings_df = running_df.withColumn("firing_ms", explode(expr(schedule_sql)))
    firings_df = firings_df.filter("firing_ms > _opened OR firing_ms = window_end - 1")
    fired_df = firings_df.filter((col("firing_ms") < max_time_ms) | batch.final)
    return fired_df.select(
        *window_keys, "firing_ms", *to_aliased_columns(aggregate.result(acc_fields))
    )
