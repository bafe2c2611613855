"""Operators that run user-defined Python functions when column expressions are not enough.

Rows are passed to Python in Arrow batches. These operators are slower than their built-in
counterparts in :mod:`~tidegate.operators.windows`, :mod:`~tidegate.operators.cogroup` and
:mod:`~tidegate.operators.folds`, so prefer those where possible.
"""

import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructField, StructType

from tidegate.operators.routing import all_not_null
from tidegate.operators.windows import BOUNDS, with_window
from tidegate.storage import materialize

_ROWS_PER_BATCH = 10_000
_BATCHES_PER_PARTIAL = 50


def process_rows(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping[str, pa.RecordBatch]],
    schemas: Mapping[str, str],
) -> dict[str, DataFrame]:
    """Apply ``func`` to each batch and route its rows to named outputs, each with its own schema.

    Results are materialized to scratch space, so reading multiple outputs does not rerun ``func``.
    """
    schema = StructType(
        [StructField(name, DataType.fromDDL(ddl)) for name, ddl in schemas.items()]
    )
    arrow_schema = to_arrow_schema(schema)

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, rows in (
            output for batch in batches for output in func(batch).items()
        ):
            columns = {
                field.name: pa.nulls(len(rows), field.type) for field in arrow_schema
            }
            columns[name] = rows.to_struct_array().cast(arrow_schema.field(name).type)
            yield pa.record_batch(columns, schema=arrow_schema)

    routed = materialize(df.mapInArrow(route_batches, schema), "routed-rows")
    return {
        name: routed.where(all_not_null(name)).select(f"`{name}`.*") for name in schemas
    }


def apply_to_windows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    size_ms: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to all rows of each key and window. The rows include the window bounds."""
    windowed = with_window(df.where(all_not_null(time_col)), time_col, size_ms)
    return windowed.groupBy(*keys, *BOUNDS).applyInArrow(func, schema)


def apply_to_window_pairs(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    size_ms: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup both inputs by key and window and apply ``func``. Either group may be empty."""
    left_groups, right_groups = [
        with_window(df.where(all_not_null(*keys, time_col)), time_col, size_ms).groupBy(
            *keys, *BOUNDS
        )
        for df in (left, right)
    ]
    return left_groups.cogroup(right_groups).applyInArrow(func, schema)


def fold_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    func: Callable[[Any, Any], Any],
    result_type: str,
) -> DataFrame:
    """Fold each key's values, sorted by ``order``, into ``result`` using ``func(acc, value)``.

    Values are streamed in constant memory, but a non-associative function cannot be parallelized,
    so each key runs in a single task. Add a window to the keys to limit group size.
    """
    sorted_df = (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .select(*keys, value_col)
    )
    return _reduce_runs(sorted_df, lambda values: reduce(func, values), result_type)


@dataclass(frozen=True)
class Aggregator:
    """An incremental aggregate whose accumulator can be any picklable Python value.

    ``add`` receives a batch of one key's values as an Arrow array.
    """

    create: Callable[[], Any]
    add: Callable[[Any, pa.Array], Any]
    merge: Callable[[Any, Any], Any]
    result: Callable[[Any], Any]


def aggregate(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    aggregator: Aggregator,
    result_type: str,
) -> DataFrame:
    """Compute ``result`` per key using ``aggregator``. Only partial accumulators are shuffled."""
    values_df = df.select(*keys, value_col)
    partial_schema = _build_result_schema(values_df, "binary")

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_PARTIAL)):
            table = pa.Table.from_batches(chunk)
            groups = table.group_by(list(keys), use_threads=False).aggregate(
                [(value_col, "list")]
            )
            value_lists = groups[f"{value_col}_list"]
            partials = (
                aggregator.add(aggregator.create(), value_list.values)
                for value_list in value_lists
            )
            pickled = pa.array(map(pickle.dumps, partials), pa.binary())
            yield from groups.select(keys).append_column("result", pickled).to_batches()

    def merge_partials(partials: Iterator[bytes]) -> Any:
        return aggregator.result(reduce(aggregator.merge, map(pickle.loads, partials)))

    partials_df = (
        values_df.mapInArrow(compute_partials, partial_schema)
        .repartition(*keys)
        .sortWithinPartitions(*keys)
    )
    return _reduce_runs(partials_df, merge_partials, result_type)


def _reduce_runs(
    df: DataFrame, reducer: Callable[[Iterator], Any], result_type: str
) -> DataFrame:
    """Reduce the last column over consecutive rows with the same key (all other columns)."""
    schema = _build_result_schema(df, result_type)

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(_iter_key_value_pairs(batches), key=lambda pair: pair[0])
        yield from _to_record_batches(
            ((*key, reducer(v for _, v in group)) for key, group in groups), schema
        )

    return df.mapInArrow(reduce_partition, schema)


def _build_result_schema(df: DataFrame, result_type: str) -> StructType:
    result_field = StructField("result", DataType.fromDDL(result_type))
    return StructType([*df.schema.fields[:-1], result_field])


def _iter_key_value_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, Any]]:
    for batch in batches:
        *keys, values = [column.to_pylist() for column in batch.columns]
        yield from zip(zip(*keys), values)


def _to_record_batches(
    rows: Iterator[tuple], schema: StructType
) -> Iterator[pa.RecordBatch]:
    arrow_schema = to_arrow_schema(schema)
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(
            [list(column) for column in zip(*chunk)], schema=arrow_schema
        )
