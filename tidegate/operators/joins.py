"""Keyed tumbling-window joins and interval joins.

Time is always part of the equi-join key, which spreads a hot key across tasks and avoids a full
per-key cross product. Bursts that would still produce too many pairs for a task are split further.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    inline,
    lit,
    struct,
    try_subtract,
)

from tidegate.functions.time import shift_time, window_start
from tidegate.operators.routing import connect, all_not_null
from tidegate.operators.scans import latest, running_sum, scan
from tidegate.plans.grids import grid_join
from tidegate.plans.joins import lookup_join, salted_join
from tidegate.storage import materialize


@dataclass(frozen=True)
class Interval:
    """Bounds on the right row's time minus the left row's, in whole milliseconds."""

    lower_ms: int
    upper_ms: int
    include_lower: bool = True
    include_upper: bool = True

    def __post_init__(self):
        if self.lower_ms > self.upper_ms:
            raise ValueError(
                f"lower_ms {self.lower_ms} is above upper_ms {self.upper_ms}"
            )

    @property
    def first(self) -> int:
        """The inclusive lower bound."""
        return self.lower_ms if self.include_lower else self.lower_ms + 1

    @property
    def last(self) -> int:
        """The inclusive upper bound; less than ``first`` if the interval is empty."""
        return self.upper_ms if self.include_upper else self.upper_ms - 1

    @property
    def cell_ms(self) -> int:
        """The time bucket width that keeps any row's matches within at most two buckets."""
        return max(self.last - self.first + 1, 1)

    @property
    def brackets(self) -> str:
        """The brackets in standard interval notation, such as ``[)``."""
        return ("[" if self.include_lower else "(") + (
            "]" if self.include_upper else ")"
        )

    def holds(self, gap_col: str) -> Column:
        """Return a predicate that checks whether ``gap_col`` is within the interval."""
        return expr(f"`{gap_col}` >= {self.first} AND `{gap_col}` <= {self.last}")


def prefix_join_columns(df: DataFrame, keys: Sequence[str], side: str) -> DataFrame:
    """Drop rows with null join keys and rename non-key columns to ``<side>_<column>``."""
    names = [name if name in keys else f"{side}_{name}" for name in df.columns]
    return df.filter(all_not_null(*keys)).toDF(*names)


def prepare_window_join_inputs(
    left: DataFrame, right: DataFrame, keys: Sequence[str], time: str, size_ms: int
) -> list[DataFrame]:
    """Return both sides of a window join with prefixed columns and ``window_start``."""
    return [
        prefix_join_columns(df, keys, side).withColumn(
            "window_start", window_start(f"{side}_{time}", size_ms)
        )
        for side, df in (("left", left), ("right", right))
    ]


def window_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], time: str, size_ms: int
) -> DataFrame:
    """Inner join on the keys and the tumbling window of ``time``.

    Returns the keys, ``window_start`` and the other columns prefixed with ``left_`` or ``right_``.
    """
    return grid_join(
        *prepare_window_join_inputs(left, right, keys, time, size_ms),
        [*keys, "window_start"],
    )


def prepare_interval_join_inputs(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time: str,
    interval: Interval,
) -> list[DataFrame]:
    """Return both sides of an interval join, prefixed and with the ``_cell`` bucket to join on.

    A right row gets its own time bucket; a left row is exploded into the one or two it can match.
    """
    left_time = f"left_{time}"
    bounds = {
        "_from": shift_time(left_time, interval.first),
        "_to": shift_time(left_time, interval.last),
    }
    left_buckets = array_distinct(
        array(*[window_start(bound, interval.cell_ms) for bound in bounds])
    )
    exploded_left = (
        prefix_join_columns(left, keys, "left")
        .withColumns(bounds)
        .withColumn("_cell", explode(left_buckets))
    )
    right_bucket = window_start(f"right_{time}", interval.cell_ms)
    return [
        exploded_left.drop(*bounds),
        prefix_join_columns(right, keys, "right").withColumn("_cell", right_bucket),
    ]


def filter_within_interval(
    candidates: DataFrame, time: str, interval: Interval
) -> DataFrame:
    """Keep joined :func:`prepare_interval_join_inputs` rows whose ``gap_ms`` is in the interval."""
    gap = try_subtract(f"right_{time}", f"left_{time}")
    return (
        candidates.withColumn("gap_ms", gap)
        .filter(interval.holds("gap_ms"))
        .drop("_cell")
    )


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time: str,
    interval: Interval,
) -> DataFrame:
    """Inner join on the keys where ``gap_ms`` (right time minus left) is within ``interval``."""
    candidates = grid_join(
        *prepare_interval_join_inputs(left, right, keys, time, interval),
        [*keys, "_cell"],
    )
    return filter_within_interval(candidates, time, interval)


def find_interval_unmatched(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time: str,
    interval: Interval,
) -> DataFrame:
    """Return the rows unmatched by :func:`interval_join`, with their ``side`` and ``reason``.

    The reason is ``null_key``, ``unknown_key`` if the key is absent from the other side, or
    otherwise ``out_of_range``. Row pairs are never generated.
    """
    reverse_interval = Interval(
        -interval.upper_ms,
        -interval.lower_ms,
        interval.include_upper,
        interval.include_lower,
    )
    unmatched_by_side = {
        "left": _interval_anti_join(left, right, keys, time, interval),
        "right": _interval_anti_join(right, left, keys, time, reverse_interval),
    }
    return connect(unmatched_by_side, tag="side")


def _interval_anti_join(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    time: str,
    interval: Interval,
) -> DataFrame:
    """Return rows with no match in ``other_df``. A range covers one bucket's tail and the next's
    head, so it matches exactly when it contains the first's maximum time or the next's minimum.
    """
    has_keys = all_not_null(*keys)
    bucket_ms = interval.cell_ms
    bucket_bounds = (
        other_df.filter(has_keys)
        .withColumn("_own", window_start(time, bucket_ms))
        .withColumn("_cell", explode(array("_own", shift_time("_own", -bucket_ms))))
        .groupBy(*keys, "_cell")
        .agg(
            expr(f"max(if(_cell = _own, `{time}`, NULL)) AS _tail"),
            expr(f"min(if(_cell < _own, `{time}`, NULL)) AS _head"),
        )
    )
    bounds = {
        "_from": shift_time(time, interval.first),
        "_to": shift_time(time, interval.last),
    }
    probes = (
        df.filter(has_keys)
        .withColumns(bounds)
        .withColumn("_cell", window_start("_from", bucket_ms))
    )
    known_keys = materialize(
        other_df.filter(has_keys).select(*keys).distinct(), "known-keys"
    )
    known_keys = known_keys.withColumn("_known", lit(True))
    has_match = "_tail BETWEEN _from AND _to OR _head BETWEEN _from AND _to"
    unmatched = salted_join(probes, bucket_bounds, [*keys, "_cell"], "left").filter(
        f"({has_match}) IS NOT TRUE"
    )
    with_reason = lookup_join(
        unmatched.select(*df.columns), known_keys, keys, "left"
    ).select(*df.columns, expr("if(_known, 'out_of_range', 'unknown_key') AS reason"))
    return with_reason.unionByName(
        df.filter(~has_keys).withColumn("reason", lit("null_key"))
    )


def summarize_interval_matches(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time: str,
    seq: str,
    lower_bound: Column,
    upper_bound: Column,
) -> DataFrame:
    """Add ``partner_count`` and the latest match, ``partner``, to each left row without pairing.

    Matches are right rows with the same key and ``time`` from ``lower_bound`` to ``upper_bound``,
    both expressions on the left row. ``seq`` is unique within each side and breaks ties. A probe at
    each bound reads the running count of right rows; the difference is the match count.
    """
    lower_probe = struct(lower_bound.alias("_at"), lit(-1).alias("_end"))
    upper_probe = struct(upper_bound.alias("_at"), lit(1).alias("_end"))
    probes = left.select("*", inline(array(lower_probe, upper_probe)))
    candidates = right.filter(all_not_null(*keys, time)).select(
        *keys,
        seq,
        col(time).alias("_at"),
        lit(0).alias("_end"),
        struct(*[name for name in right.columns if name not in keys]).alias("_row"),
    )
    timeline = probes.unionByName(candidates, allowMissingColumns=True)
    scans = {
        "_seen": running_sum(expr("if(_end = 0, 1, 0)")),
        "_newest": latest("_row"),
    }
    return (
        scan(timeline, keys, ["_at", "_end", seq], scans)
        .filter("_end <> 0")
        .groupBy(*left.columns)
        .agg(
            expr("greatest(sum(_end * _seen), 0) AS partner_count"),
            expr("max_by(_newest, _end) AS partner"),
        )
        .withColumn("partner", expr("if(partner_count > 0, partner, NULL)"))
    )
