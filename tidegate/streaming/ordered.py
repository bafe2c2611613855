"""Order-dependent stream processing, using batch operators with state kept across micro-batches.

Spark's stateful operators process one key at a time, in one task, with a watermark that advances
only between batches. Logic that needs ordering across keys, or that must split a hot key, runs on
each micro-batch as a static DataFrame instead, with state in Parquet tables versioned by batch ID.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame

from tidegate.operators.routing import ORIGIN
from tidegate.sinks.append import AppendTable
from tidegate.sinks.tables import write_batch
from tidegate.sinks.upsert import UpsertTable
from tidegate.sources.replay import END_OF_INPUT
from tidegate.storage import Folder, cached
from tidegate.streaming.job import StreamJob


@dataclass(frozen=True)
class _Progress:
    """Job progress after a batch: each input's latest time and end flag, plus scalar state."""

    newest: list[int | None]
    ended: list[bool]
    marks: dict[str, int | None]

    def advanced(self, max_times: list[int | None], end_flags: list[bool]) -> _Progress:
        return _Progress(
            newest=[_max_time(pair) for pair in zip(self.newest, max_times)],
            ended=[any(pair) for pair in zip(self.ended, end_flags)],
            marks=dict(self.marks),
        )

    @property
    def slowest(self) -> int | None:
        """The time of the slowest active input, or ``None`` if any active input has no time yet."""
        active_times = [
            time for time, ended in zip(self.newest, self.ended) if not ended
        ]
        if not active_times:
            return _max_time(self.newest)
        return None if None in active_times else min(active_times)


def _max_time(times: Sequence[int | None]) -> int | None:
    return max((time for time in times if time is not None), default=None)


class _StateStore:
    """A job's state tables, plus a small commit record for each completed batch."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._records = folder / "finished"
        self._carried: dict[str, AppendTable] = {}
        self._keyed: dict[str, UpsertTable] = {}

    def carried(self, name: str) -> AppendTable:
        if name not in self._carried:
            self._carried[name] = AppendTable(self._folder / name)
        return self._carried[name]

    def keyed(self, name: str, keys: Sequence[str], live_condition: str) -> UpsertTable:
        if name not in self._keyed:
            self._keyed[name] = UpsertTable(
                self._folder / name, keys, live=live_condition, bucketed=True
            )
        return self._keyed[name]

    def progress(self, batch_id: int) -> _Progress | None:
        record = self._records.read_json(f"{batch_id}.json")
        return None if record is None else _Progress(**record)

    def finish(self, batch_id: int, progress: _Progress) -> None:
        """Commit the batch and delete state from this run that is no longer needed for retries."""
        self._records.write_json(f"{batch_id}.json", asdict(progress))
        self._records.discard(f"{batch_id - 2}.json")
        for table in self._carried.values():
            table.discard_before(batch_id - 1)


@dataclass
class MicroBatch:
    """The data and state of one micro-batch, as passed to a processing step.

    ``size`` is the number of ``rows``, and ``final`` is true if the input ends with this batch.
    ``newest`` is the time all inputs have reached including this batch, and ``newest_before``
    excluding it; ``each_newest_before`` holds the latter per input.
    ``marks`` holds scalar state that a step may update and read back in the next batch.
    """

    number: int
    rows: DataFrame
    size: int
    final: bool
    newest_before: int | None
    newest: int | None
    each_newest_before: list[int | None]
    marks: dict[str, int | None]
    _state: _StateStore
    _caches: ExitStack
    outputs: dict[AppendTable | UpsertTable, DataFrame] = field(default_factory=dict)

    def keep(self, df: DataFrame) -> DataFrame:
        """Cache ``df`` until the batch is done."""
        return self._caches.enter_context(cached(df))

    def emit(self, table: AppendTable | UpsertTable, df: DataFrame) -> None:
        """Write ``df`` to ``table`` when the step returns."""
        if table in self.outputs:
            raise ValueError("a table takes one DataFrame per batch")
        self.outputs[table] = df

    def carry(self, name: str, df: DataFrame) -> None:
        """Save ``df`` as state for the next batch. Intended for small, time-bounded state."""
        if not self.final:
            self.emit(self._state.carried(name), df)

    def recall(self, name: str) -> DataFrame | None:
        """Return the rows saved by the previous batch, or ``None`` in the first batch."""
        return (
            self._state.carried(name).read([self.number - 1]) if self.number else None
        )

    def with_recalled(self, name: str, df: DataFrame) -> DataFrame:
        """Union ``df`` with the rows saved by the previous batch."""
        previous_state_df = self.recall(name)
        return df if previous_state_df is None else df.unionByName(previous_state_df)

    def complete_previous(self, deferred_step: Callable[[MicroBatch], None]) -> None:
        """Run work deferred by the previous batch and write its outputs immediately.

        ``deferred_step`` reads and writes under that batch's ID, so retries are idempotent.
        It must read its input from a table: ``rows``, ``size`` and times still describe this batch.
        """
        previous_batch = replace(self, number=self.number - 1, final=False, outputs={})
        deferred_step(previous_batch)
        write_batch(
            self.rows.sparkSession, previous_batch.outputs, previous_batch.number
        )

    def keyed_state(
        self, name: str, keys: Sequence[str], live_condition: str = "true"
    ) -> UpsertTable:
        """Return a table for long-lived state. Each batch reads and upserts only its own keys."""
        return self._state.keyed(name, keys, live_condition)


def run_ordered(
    job: StreamJob,
    stream_df: DataFrame,
    step: Callable[[MicroBatch], None],
    time_sql: str = "NULL",
    input_names: Sequence[str] = (),
    cache: bool = True,
) -> None:
    """Run ``step`` on every micro-batch, with exactly-once semantics for its outputs and state.

    ``time_sql`` gives the time to which a row advances its input, or null if it does not. If the
    stream connects several inputs, ``input_names`` lists their origins. Without ``cache``, each use
    of a batch rereads it, which is cheaper for a step that makes few passes over plain files.
    """
    state_store = _StateStore(job.folder / "_state")
    is_end_marker = END_OF_INPUT if END_OF_INPUT in stream_df.columns else "false"
    input_predicates = [f"{ORIGIN} = '{name}'" for name in input_names] or ["true"]
    max_times_sql = ", ".join(
        f"max(if({predicate}, bigint({time_sql}), NULL))"
        for predicate in input_predicates
    )
    end_flags_sql = ", ".join(
        f"count_if({predicate} AND {is_end_marker}) > 0"
        for predicate in input_predicates
    )
    stats_exprs = [
        f"count_if(NOT {is_end_marker})",
        f"array({max_times_sql})",
        f"array({end_flags_sql})",
    ]
    initial_progress = _Progress(
        [None] * len(input_predicates), [False] * len(input_predicates), {}
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if state_store.progress(batch_id) is not None:
            return
        previous_progress = (
            state_store.progress(batch_id - 1) if batch_id else initial_progress
        )
        if previous_progress is None:
            raise RuntimeError(
                f"the state under {job.folder.path} does not fit its checkpoint"
            )
        with ExitStack() as caches:
            batch_df = caches.enter_context(cached(batch_df)) if cache else batch_df
            row_count, max_times, end_flags = batch_df.selectExpr(*stats_exprs).first()
            progress = previous_progress.advanced(max_times, end_flags)
            batch = MicroBatch(
                number=batch_id,
                rows=batch_df.filter(f"NOT {is_end_marker}").drop(END_OF_INPUT),
                size=row_count,
                final=all(progress.ended),
                newest_before=previous_progress.slowest,
                newest=progress.slowest,
                each_newest_before=previous_progress.newest,
                marks=progress.marks,
                _state=state_store,
                _caches=caches,
            )
            step(batch)
            write_batch(job.spark, batch.outputs, batch_id)
        state_store.finish(batch_id, progress)

    job.run(stream_df, process_batch)
