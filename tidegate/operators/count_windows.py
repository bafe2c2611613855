"""Count-based windows with accumulating, purging and evicting triggers."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from tidegate.arguments import require_positive
from tidegate.operators.scans import (
    Scan,
    rows_before_slice,
    running_count,
    running_sum,
    scan_slices,
)
from tidegate.plans.slices import SLICE, Slices

POSITION = "_position"
RUNNING_TOTAL = "_running_total"
_AGE = "_age"

# For hot keys: the position just before a row's slice, and the last position in that slice.
_BEFORE = "_before_slice"
_THROUGH = "_through_slice"


@dataclass(frozen=True)
class RetentionPolicy:
    """Controls which rows are included in each firing.

    With ``purge`` the window is cleared after each firing; otherwise it accumulates. ``keep_last``
    acts as an evictor, further limiting the window to that many of the most recent rows.
    """

    purge: bool = True
    keep_last: int | None = None

    def __post_init__(self):
        require_positive(keep_last=self.keep_last)

    def reach(self, every: int) -> int | None:
        """Return the maximum number of rows in a firing, or ``None`` if unbounded."""
        if not self.purge:
            return self.keep_last
        return min(every, self.keep_last or every)


def count_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    size: int,
    aggregates: Sequence[Column],
    every: int | None = None,
) -> DataFrame:
    """Aggregate each key's most recent ``size`` rows, firing once per ``every`` rows.

    ``every`` defaults to ``size``, which gives tumbling windows. ``window_no`` starts at 1 for each
    key, and trailing rows never fire. With no keys, the whole input is treated as one sequence.
    """
    return aggregate_count_windows(
        with_positions(df, keys, order), keys, size, aggregates, every
    )


def with_positions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    rows: int | None = None,
    **scans: Scan,
) -> DataFrame:
    """Add a per-key ``POSITION`` and any extra ``scans``, for :func:`aggregate_count_windows`."""
    slices = Slices.of(df, keys, order, rows)
    scans = {POSITION: running_count(), **scans}
    if slices.is_split:
        scans |= {
            _BEFORE: rows_before_slice(),
            _THROUGH: rows_before_slice(and_within=True),
        }
    return scan_slices(slices.label(df), slices, scans)


def shift_positions(numbered_df: DataFrame, offset: Column) -> DataFrame:
    """Add ``offset`` to the positions assigned by :func:`with_positions`."""
    position_cols = {POSITION: col(POSITION)}
    if _THROUGH in numbered_df.columns:
        position_cols |= {_BEFORE: zeroifnull(_BEFORE), _THROUGH: col(_THROUGH)}
    return numbered_df.withColumns(
        {name: column + offset for name, column in position_cols.items()}
    )


def aggregate_count_windows(
    numbered_df: DataFrame,
    keys: Sequence[str],
    size: int,
    aggregates: Sequence[Column],
    every: int | None = None,
    may_fire: str = "true",
) -> DataFrame:
    """Compute :func:`count_windows` over rows that already have a ``POSITION`` column.

    Rows that fail the SQL predicate ``may_fire`` can belong to a window but never trigger one.
    Output of :func:`with_positions` is aggregated within its existing partitions, and only the few
    windows that cross a slice boundary are shuffled again.
    """
    every = size if every is None else every
    require_positive(size=size, every=every)
    first_window_sql = f"({POSITION} + {every - 1}) div {every}"
    last_window_sql = f"({POSITION} + {size - 1}) div {every}"
    window_no_sql = (
        first_window_sql
        if size <= every
        else f"explode(sequence({first_window_sql}, {last_window_sql}))"
    )
    windowed = (
        numbered_df.withColumn("window_no", F.expr(window_no_sql))
        .withColumn(_AGE, F.expr(f"window_no * {every} - {POSITION}"))
        .filter(f"{_AGE} < {size}")
    )

    def aggregate_fired_windows(df: DataFrame, *extra_keys: str) -> DataFrame:
        has_fired = F.expr(f"bool_or({_AGE} = 0 AND ({may_fire})) AS _fired")
        windows = df.groupBy(*keys, *extra_keys, "window_no").agg(
            *aggregates, has_fired
        )
        return windows.filter("_fired").drop("_fired", *extra_keys)

    if _THROUGH not in numbered_df.columns:
        return aggregate_fired_windows(windowed)
    if size == 1:
        return aggregate_fired_windows(windowed, SLICE)
    start_sql = f"greatest(window_no * {every} - {size}, 0)"
    end_sql = f"window_no * {every}"
    crosses_slice = F.expr(
        f"({start_sql} < {_BEFORE} OR {end_sql} > {_THROUGH}) IS TRUE"
    )
    return aggregate_fired_windows(windowed.filter(~crosses_slice), SLICE).union(
        aggregate_fired_windows(windowed.filter(crosses_slice))
    )


@dataclass(frozen=True)
class TriggerSums:
    """Sums of ``value`` emitted once per ``every`` rows, with one column per retention policy."""

    value: str
    every: int
    retentions: Mapping[str, RetentionPolicy]

    def __post_init__(self):
        require_positive(every=self.every)

    @property
    def size(self) -> int:
        """The number of rows needed per firing. Unbounded sums use the running total instead."""
        return max(
            retention.reach(self.every) or 1 for retention in self.retentions.values()
        )

    def aggregates(self, seq_col: str) -> list[Column]:
        """Return the triggering row's ``seq_col`` as ``fired_seq``, followed by the sums."""
        agg_exprs = [f"max(if({_AGE} = 0, `{seq_col}`, NULL)) AS fired_seq"]
        for name, retention in self.retentions.items():
            max_rows = retention.reach(self.every)
            sum_col = RUNNING_TOTAL if max_rows is None else self.value
            agg_exprs.append(
                f"sum(if({_AGE} < {max_rows or 1}, `{sum_col}`, NULL)) AS `{name}`"
            )
        return [F.expr(expr) for expr in agg_exprs]


def count_trigger_sums(
    df: DataFrame, keys: Sequence[str], seq_col: str, sums: TriggerSums
) -> DataFrame:
    """Return one row of sums per key and ``firing``, ordering each key's rows by ``seq_col``."""
    numbered_df = with_positions(
        df, keys, [seq_col], **{RUNNING_TOTAL: running_sum(sums.value)}
    )
    firings_df = aggregate_count_windows(
        numbered_df, keys, sums.size, sums.aggregates(seq_col), sums.every
    )
    return firings_df.withColumnRenamed("window_no", "firing")
