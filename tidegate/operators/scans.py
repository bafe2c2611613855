"""Parallel prefix scans (running aggregates) for keys of any size and for unkeyed inputs.

A plain window function sends all of a key's rows to one task. Here a hot key is split into slices:
one pass computes a partial aggregate per slice, these few partials are accumulated, and each slice
is completed independently from its carry-in value. The rows themselves are shuffled once.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tidegate.plans.joins import fits_broadcast, has_fixed_size
from tidegate.plans.skew import key_hash
from tidegate.plans.slices import SLICE, Slices


@dataclass(frozen=True)
class Scan:
    """A window function that can be computed slice by slice.

    ``over`` applies it to the ordered rows of a slice. ``summarize`` computes a slice's partial
    aggregate from the value and sort key. ``across`` derives each slice's carry-in value from the
    ordered partials, and ``combine`` merges a row's slice-local result with that carry-in.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _cumulative_frame(window: WindowSpec, before: bool) -> WindowSpec:
    return window.rowsBetween(
        Window.unboundedPreceding, -1 if before else Window.currentRow
    )


def running_sum(value: Column | str) -> Scan:
    """Build a scan for the sum of ``value`` up to and including the current row."""
    return Scan(
        _to_column(value),
        over=lambda column, window: F.sum(column).over(
            _cumulative_frame(window, before=False)
        ),
        summarize=lambda column, sort_key: F.sum(column),
        across=lambda column, window: F.sum(column).over(
            _cumulative_frame(window, before=True)
        ),
        combine=lambda local, carry: coalesce(local + carry, local, carry),
    )


def running_count() -> Scan:
    """Build a scan for the 1-based row number, as a 64-bit integer."""
    return running_sum(lit(1))


def rows_before_slice(and_within: bool = False) -> Scan:
    """Build a scan that counts a key's rows in preceding slices.

    ``and_within`` includes the current slice. The result is null for keys that are not split.
    """
    return Scan(
        lit(1),
        over=lambda column, window: lit(None),
        summarize=lambda column, sort_key: count(column),
        across=lambda column, window: F.sum(column).over(
            _cumulative_frame(window, before=not and_within)
        ),
        combine=lambda local, carry: carry,
    )


def running_max(value: Column | str, before: bool = False) -> Scan:
    """Build a scan for the running maximum of ``value``. ``before`` excludes the current row."""
    return Scan(
        _to_column(value),
        over=lambda column, window: F.max(column).over(
            _cumulative_frame(window, before)
        ),
        summarize=lambda column, sort_key: F.max(column),
        across=lambda column, window: F.max(column).over(
            _cumulative_frame(window, before=True)
        ),
        combine=greatest,
    )


def latest(value: Column | str, before: bool = False) -> Scan:
    """Build a scan for the last non-null ``value`` so far. ``before`` excludes the current row."""
    return Scan(
        _to_column(value),
        over=lambda column, window: last(column, True).over(
            _cumulative_frame(window, before)
        ),
        summarize=lambda column, sort_key: max_by(
            column, when(column.isNotNull(), sort_key)
        ),
        across=lambda column, window: last(column, True).over(
            _cumulative_frame(window, before=True)
        ),
        combine=coalesce,
    )


def next_value(value: Column | str) -> Scan:
    """Build a scan for the next row's ``value``. The input may be null only in a key's first row."""
    return Scan(
        _to_column(value),
        over=lambda column, window: lead(column).over(window),
        summarize=min_by,
        across=lambda column, window: lead(column).over(window),
        combine=coalesce,
    )


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scans: dict[str, Scan],
    rows: int | None = None,
) -> DataFrame:
    """Add one column per entry of ``scans``, partitioned by ``keys`` and sorted by ``order_by``.

    ``order_by`` must be unique within a key. Null keys form a group like any other. ``rows`` is the
    row count of ``df`` or an upper bound, if known.
    """
    slices = Slices.of(df, keys, order_by, rows)
    return scan_slices(slices.label(df), slices, scans).drop(SLICE)


def scan_slices(
    labelled: DataFrame, slices: Slices, scans: dict[str, Scan], dealt: bool = False
) -> DataFrame:
    """Like :func:`scan`, but for rows already labelled by ``slices``.

    Set ``dealt`` to skip the shuffle if a previous pass partitioned the rows by the same slices.
    """
    window = Window.partitionBy(*slices.keys, SLICE).orderBy(*slices.order)
    scanned = (labelled if dealt else slices.deal(labelled)).withColumns(
        {name: spec.over(spec.value, window) for name, spec in scans.items()}
    )
    if not slices.is_split:
        return scanned

    # There is one row per slice and the slice count is capped, so fixed-size types are safe to
    # broadcast. Variable-size types need a size check.
    carries = _compute_slice_carries(labelled, slices, scans)
    schema = carries.schema["_carried"].dataType
    if all(has_fixed_size(schema[name].dataType) for name in scans) or fits_broadcast(
        carries
    ):
        carries = broadcast(carries)
    join_expr = " AND ".join(
        f"`{name}` <=> _carried.`{name}`" for name in (SLICE, *slices.keys)
    )
    combined = {
        name: spec.combine(col(name), col(f"_carried.`{name}`"))
        for name, spec in scans.items()
    }
    return (
        scanned.join(carries, expr(join_expr), "left")
        .withColumns(combined)
        .drop("_carried")
    )


def _compute_slice_carries(
    labelled: DataFrame, slices: Slices, scans: dict[str, Scan]
) -> DataFrame:
    """Compute each scan's carry-in value for every slice of a hot key.

    A key's few partial aggregates are accumulated in one task; unkeyed input uses a single task
    overall. Partitioning the window by the key hash avoids Spark's single-partition warning in
    every micro-batch.
    """
    sort_key = struct(*slices.order)
    aggregates = [
        spec.summarize(spec.value, sort_key).alias(name) for name, spec in scans.items()
    ]
    partials = (
        labelled.filter(slices.is_cut)
        .groupBy(*slices.keys, SLICE)
        .agg(F.min(key_hash(slices.keys)).alias("_hash"), *aggregates)
    )
    window = Window.partitionBy("_hash", *slices.keys).orderBy(SLICE)
    carries = [
        spec.across(col(name), window).alias(name) for name, spec in scans.items()
    ]
    return partials.select(struct(*slices.keys, SLICE, *carries).alias("_carried"))
