"""Stateful, row-at-a-time processing per key in Python.

Rows are streamed in Arrow batches, and only the current key's state is kept in memory. Processing
is sequential, so each key runs in a single task unless a state merge function is provided.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from tidegate.arguments import require_positive
from tidegate.operators.count_windows import RetentionPolicy
from tidegate.operators.routing import ORIGIN
from tidegate.plans.slices import SLICE, Slices

STATE = "_state"
_ROWS_PER_BATCH = 10_000

# Takes a key's state and a row dict; returns the next state and the tuples to emit.
StepFunction = Callable[[Any, dict], tuple[Any, Iterable[tuple]]]
RowReducer = Callable[[dict, dict], dict]


@dataclass(frozen=True)
class KeyedProcess:
    """A ``step`` that emits rows of ``schema``. State starts as ``initial`` and must be picklable.

    ``merge(left, right)`` combines the independently computed states of two consecutive slices
    into the state after both. Providing it allows hot keys to be split across tasks.
    """

    step: StepFunction
    schema: str
    initial: Any = None
    merge: Callable[[Any, Any], Any] | None = None

    def trace(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        previous_states: DataFrame | None = None,
        row_count: int | None = None,
    ) -> DataFrame:
        """Process each key's rows sorted by ``order``, resuming from ``previous_states``.

        Read the result with :func:`emitted` and :func:`get_final_states`.
        """
        slices = (
            Slices.of(df, keys, order, row_count)
            if self.merge
            else Slices.whole(keys, order)
        )
        inputs = df.withColumn(STATE, lit(None).cast("binary"))
        if previous_states is not None:
            # State rows have null ordering columns, so they sort before the rows they seed.
            inputs = inputs.unionByName(previous_states, allowMissingColumns=True)
        inputs = slices.label(inputs)
        if slices.is_split:
            partials = self._run(inputs.where(slices.is_cut), slices).where(
                f"{STATE} IS NOT NULL"
            )
            partials = partials.select(*keys, SLICE, STATE)
            seeds = partials.groupBy(*keys).applyInArrow(
                lambda t: self._starts(t), partials.schema
            )
            inputs = inputs.unionByName(seeds, allowMissingColumns=True)
        return self._run(inputs, slices)

    def _starts(self, partials: pa.Table) -> pa.Table:
        """Compute the initial state for each of a key's slices except the first."""
        partials = partials.sort_by(SLICE)
        first_state, *remaining_states = partials[STATE].to_pylist()
        seeds = [first_state]
        for state in remaining_states:
            seeds.append(
                pickle.dumps(self.merge(pickle.loads(seeds[-1]), pickle.loads(state)))
            )
        return (
            partials[1:]
            .drop_columns(STATE)
            .append_column(STATE, pa.array(seeds[:-1], pa.binary()))
        )

    def _run(self, df: DataFrame, slices: Slices) -> DataFrame:
        group_cols = [*slices.keys, SLICE]
        schema = StructType(list(df.select(*group_cols).schema))
        schema = schema.add("emitted", DataType.fromDDL(self.schema)).add(
            STATE, "binary"
        )
        arrow_schema = to_arrow_schema(schema)
        pickled_initial = pickle.dumps(self.initial)

        def process_rows(rows: Iterator[dict]) -> Iterator[tuple]:
            for key, group_rows in groupby(rows, itemgetter(*group_cols)):
                state = pickle.loads(pickled_initial)
                for row in group_rows:
                    if pickled_state := row.pop(STATE):
                        state = pickle.loads(pickled_state)
                    else:
                        del row[SLICE]
                        state, outputs = self.step(state, row)
                        yield from ((*key, output, None) for output in outputs)
                yield *key, None, pickle.dumps(state)

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            results = process_rows(
                row for batch in batches for row in batch.to_pylist()
            )
            while chunk := list(islice(results, _ROWS_PER_BATCH)):
                yield pa.record_batch(
                    [list(column) for column in zip(*chunk)], schema=arrow_schema
                )

        partitioned = (
            slices.deal(df) if slices.is_split else df.repartition(*slices.keys)
        )
        return partitioned.sortWithinPartitions(*group_cols, *slices.order).mapInArrow(
            process_batches, schema
        )


def emitted(trace: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the emitted rows, with the key columns first."""
    return trace.where(f"{STATE} IS NULL").select(*keys, "emitted.*")


def get_final_states(trace: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's final state, to pass as ``previous_states`` with the next batch."""
    states = trace.where(f"{STATE} IS NOT NULL")
    return states.groupBy(*keys).agg(max_by(STATE, SLICE).alias(STATE))


def dispatch_by_origin(handlers: Mapping[str, StepFunction]) -> StepFunction:
    """Build a step for connected inputs that routes each row to the handler for its ``origin``."""
    return lambda state, row: handlers[row[ORIGIN]](state, row)


def count_trigger(
    reducer: RowReducer,
    every: int,
    retention: RetentionPolicy,
    row_schema: str,
    merge: RowReducer | None = None,
) -> KeyedProcess:
    """Build a process that applies ``reducer`` to a key's retained rows once per ``every`` rows.

    It emits the ``firing`` number, the row that ``fired`` it, and the ``reduced`` row. The state is
    a count plus the retained rows or, with unbounded retention, only their reduced value. In that
    case, splitting a key requires ``merge`` to combine two partial results. An associative reducer
    can serve as its own ``merge``.
    """
    require_positive(every=every)
    max_retained = retention.reach(every)

    def merge_states(
        left: tuple, right: tuple, combine: RowReducer
    ) -> tuple[int, list[dict]]:
        retained = left[1] + right[1]
        return left[0] + right[0], (
            retained[-max_retained:] if max_retained else [reduce(combine, retained)]
        )

    def step(state: tuple, row: dict) -> tuple[tuple, list[tuple]]:
        count, retained = state = merge_states(state, (1, [row]), reducer)
        return state, (
            [] if count % every else [(count // every, row, reduce(reducer, retained))]
        )

    return KeyedProcess(
        step,
        schema=f"firing bigint, fired struct<{row_schema}>, reduced struct<{row_schema}>",
        initial=(0, []),
        merge=(
            (lambda left, right: merge_states(left, right, merge))
            if max_retained or merge
            else None
        ),
    )
