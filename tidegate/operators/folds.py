"""User-defined aggregates and reductions, written as column expressions.

See :mod:`tidegate.operators.callbacks` for equivalents that take plain Python functions.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, lit, rank, reduce

from tidegate.arguments import require_positive
from tidegate.functions.lists import collect_ordered_list
from tidegate.plans.slices import SLICE, Slices

Fields = Mapping[str, Column]
ReduceFunction = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class MergeableAggregate:
    """An incremental aggregate whose accumulator is a set of named columns.

    ``create`` returns an empty accumulator and ``add`` adds one value to it. ``merge`` returns a
    single aggregate function per field to combine accumulators. ``result`` computes the output.
    """

    create: Callable[[], Fields]
    add: Callable[[Fields, Column], Fields]
    merge: Callable[[Fields], Fields]
    result: Callable[[Fields], Fields]

    def stored(self) -> Fields:
        """Return column references to an accumulator stored as one column per field."""
        return {name: col(name) for name in self.create()}


def to_aliased_columns(fields: Fields) -> list[Column]:
    """Return the fields as a list of columns aliased to their names."""
    return [column.alias(name) for name, column in fields.items()]


def aggregate_mergeable(
    df: DataFrame, keys: Sequence[str], value: Column, aggregate: MergeableAggregate
) -> DataFrame:
    """Run ``aggregate`` per key. Each task merges its accumulators before the shuffle."""
    merged = aggregate.merge(aggregate.add(aggregate.create(), value))
    return df.groupBy(*keys).agg(*to_aliased_columns(aggregate.result(merged)))


def running_merge(df: DataFrame, slices: Slices, merge: Fields) -> DataFrame:
    """Replace each row's accumulator with the cumulative ``merge``, per key and in order.

    Each later slice of a hot key is seeded with an extra row that merges the preceding slices.
    """

    def cumulative_columns(window: WindowSpec, frame_end: int) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return {name: column.over(frame) for name, column in merge.items()}

    sliced = slices.label(df).withColumn("_given", lit(True))
    if slices.is_split:
        key_window = Window.partitionBy(*slices.keys).orderBy(SLICE)
        partials = (
            sliced.filter(slices.is_cut)
            .groupBy(*slices.keys, SLICE)
            .agg(*to_aliased_columns(merge))
        )
        seeds = partials.withColumns(
            {**cumulative_columns(key_window, -1), "_turn": rank().over(key_window)}
        )
        sliced = sliced.unionByName(
            seeds.filter("_turn > 1").drop("_turn"), allowMissingColumns=True
        )
    slice_window = Window.partitionBy(*slices.keys, SLICE).orderBy(
        "_given", *slices.order
    )
    return (
        slices.deal(sliced)
        .withColumns(cumulative_columns(slice_window, 0))
        .filter("_given")
        .drop(SLICE, "_given")
    )


def reduce_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    reducer: ReduceFunction,
    merge: ReduceFunction | None = None,
    chunk_rows: int = 65_536,
) -> DataFrame:
    """Reduce each key's values, sorted by ``order``, into ``reduced`` with ``reducer(acc, value)``.

    The accumulator starts as the first value, and one task holds all values of a key. To split keys
    of any size into chunks of at most ``chunk_rows`` rows, pass ``merge(left, right)`` to combine
    the results of consecutive chunks. An associative reducer can serve as its own ``merge``.
    """
    require_positive(chunk_rows=chunk_rows)
    values = df.withColumn("reduced", value)
    if merge is None:
        return _fold_groups(values, keys, order, reducer)
    row_number = F.row_number().over(Window.partitionBy(*keys, SLICE).orderBy(*order))
    sliced = Slices.of(df, keys, order).label(values)
    chunked = sliced.withColumn("_chunk", ceil(row_number / chunk_rows))
    partials = _fold_groups(chunked, [*keys, SLICE, "_chunk"], order, reducer)
    return _fold_groups(partials, keys, [SLICE, "_chunk"], merge)


def _fold_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], reducer: ReduceFunction
) -> DataFrame:
    collected = df.groupBy(*keys).agg(
        collect_ordered_list("reduced", order).alias("items")
    )
    tail = expr("slice(items, 2, size(items))")
    reduced = reduce(tail, expr("get(items, 0)"), lambda acc, item: reducer(acc, item))
    return collected.select(*keys, reduced.alias("reduced"))
