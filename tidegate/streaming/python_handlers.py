"""Connected streams with keyed state and timers, driven by plain Python handlers.

This runs on Spark's ``transformWithState``. Use it where the next state depends on the current
one. Such logic is sequential, so one task processes all of a key's rows in a micro-batch. Handlers
without this dependency scale better as a :class:`~tidegate.operators.shared_state.SharedState`.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import DataType

from tidegate.operators.routing import ORIGIN, connect
from tidegate.streaming.clock import AHEAD_MS, with_event_time_watermark

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}


@dataclass
class KeyState:
    """Per-key state that handlers read and update: any picklable ``value``, and one timer.

    Set ``deadline_ms`` to start or reschedule the timer, and to ``None`` to cancel it.
    """

    key: tuple
    value: Any = None
    deadline_ms: int | None = None


RowHandler = Callable[[Row, KeyState], Iterable[tuple] | None]
TimerHandler = Callable[[int, KeyState], Iterable[tuple] | None]


def process_connected(
    inputs: Mapping[str, DataFrame],
    keys: Sequence[str],
    time: str,
    seq: str,
    handlers: Mapping[str, RowHandler],
    on_timer: TimerHandler,
    output_schema: str,
    delay_ms: int = 0,
) -> DataFrame:
    """Return the rows yielded by the handlers, as a stream to be run with ``STATE_SETTINGS``.

    A row is buffered until all inputs have advanced past it. Each key's rows are then processed by
    ``time``, with ties broken by the order of ``handlers``, then by ``seq``. ``on_timer`` is called
    with the deadline once event time is strictly past it. The end of a replay fires all timers, so
    they must not be rescheduled indefinitely.
    """
    keys_not_null = " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
    connected_df = connect(
        {
            name: with_event_time_watermark(df, time, delay_ms, keys_not_null)
            for name, df in inputs.items()
        }
    )
    processor = _EventTimeProcessor(
        time, seq, handlers, on_timer, DataType.fromDDL(output_schema).names
    )
    return connected_df.groupBy(*keys).transformWithState(
        processor, output_schema, "Append", "EventTime"
    )


class _EventTimeProcessor(StatefulProcessor):
    def __init__(
        self,
        time: str,
        seq: str,
        handlers: Mapping,
        on_timer: TimerHandler,
        output_cols: Sequence[str],
    ):
        self._columns = output_cols
        self._time = time
        self._seq = seq
        self._handlers = handlers
        self._on_timer = on_timer
        self._ranks = {origin: rank for rank, origin in enumerate(handlers)}

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._saved = handle.getValueState("key", "pickled binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        return self._advance(
            key, rows, timerValues.getCurrentWatermarkInMs() - AHEAD_MS
        )

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        return self._advance(key, (), timerValues.getCurrentWatermarkInMs() - AHEAD_MS)

    def _advance(
        self, key: tuple, input_rows: Iterable[Row], watermark_ms: int
    ) -> Iterator[Row]:
        """Process rows and timers at or before ``watermark_ms``, and set a timer for the rest."""
        saved_state = self._saved.get()
        value, deadline_ms, buffered_rows = (
            pickle.loads(saved_state[0]) if saved_state else (None, None, [])
        )
        state, outputs = KeyState(tuple(key), value, deadline_ms), []
        rows = sorted([*buffered_rows, *input_rows], key=self._place)
        buffered_rows = [row for row in rows if row[self._time] > watermark_ms]
        for row in rows[: len(rows) - len(buffered_rows)]:
            outputs += self._expire(state, row[self._time] - 1)
            outputs += self._handlers[row[ORIGIN]](row, state) or ()
        outputs += self._expire(state, watermark_ms)

        pending_times = [row[self._time] for row in buffered_rows[:1]]
        if state.deadline_ms is not None:
            pending_times.append(state.deadline_ms)
        if pending_times:
            self._handle.registerTimer(min(pending_times) + AHEAD_MS)
        if pending_times or state.value is not None:
            self._saved.update(
                (pickle.dumps((state.value, state.deadline_ms, buffered_rows)),)
            )
        else:
            self._saved.clear()
        return (Row(*self._columns)(*values) for values in outputs)

    def _place(self, row: Row) -> tuple:
        return row[self._time], self._ranks[row[ORIGIN]], row[self._seq]

    def _expire(self, state: KeyState, up_to_ms: int) -> Iterator[tuple]:
        while state.deadline_ms is not None and state.deadline_ms <= up_to_ms:
            deadline_ms, state.deadline_ms = state.deadline_ms, None
            yield from self._on_timer(deadline_ms, state) or ()
