"""Keyed state (one value and one timer), shared by connected inputs and updated by user handlers.

Handlers declare their effects as column expressions. State writes do not depend on state reads, so
the state at every row can be computed with prefix scans, and a hot key can run on many tasks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, struct, when

from tidegate.operators.routing import ORIGIN
from tidegate.operators.scans import next_value, latest, scan_slices
from tidegate.plans.slices import Slices

TIMER = "timer"


@dataclass(frozen=True)
class Handler:
    """The output and state updates for a row of one input, or for an expired timer.

    ``emit`` lists the output columns. They may reference the row's columns and ``stored``, the
    key's value before this handler updates it. A timer handler may reference the keys, ``stored``
    and ``deadline_ms``. ``store`` overwrites the value and ``set_timer`` overwrites the key's
    single deadline; each is a no-op if null for the row. ``clear`` removes the value and
    ``cancel_timer`` removes the deadline.
    """

    emit: Sequence[Column | str] = ()
    store: Column | None = None
    clear: bool = False
    set_timer: Column | None = None
    cancel_timer: bool = False

    def __post_init__(self):
        if self.clear and self.store is not None:
            raise ValueError("a handler either stores or clears the value")
        if self.cancel_timer and self.set_timer is not None:
            raise ValueError("a handler either sets or cancels the timer")


def _build_state_update(new_value: Column | None, clear: bool) -> Column:
    """Encode an update as a struct. A null ``value`` is a tombstone; a null struct is a no-op."""
    if new_value is not None:
        return when(new_value.isNotNull(), struct(new_value.alias("value")))
    return expr("struct(NULL AS value)" if clear else "NULL")


def _value_write(handler: Handler) -> Column:
    return _build_state_update(handler.store, handler.clear)


def _timer_write(handler: Handler) -> Column:
    return _build_state_update(handler.set_timer, handler.cancel_timer)


@dataclass(frozen=True)
class SharedState:
    """A stateful operator with one handler per ``origin`` of a connected input and one for timers.

    A key's rows are ordered by ``time``, then by the order of ``handlers``, then by ``seq``. A
    timer expires once time advances strictly past its deadline, or at the end of the input.
    """

    keys: Sequence[str]
    time: str
    seq: str
    handlers: Mapping[str, Handler]
    on_timer: Handler = Handler()

    def __post_init__(self):
        if all(handler.store is None for handler in self.handlers.values()):
            raise ValueError("at least one input must store a value")
        if self.on_timer.set_timer is not None:
            raise ValueError("a timer cannot set another timer")
        if TIMER in self.handlers:
            raise ValueError(
                f"{TIMER!r} names the timers' output and cannot name an input"
            )

    @property
    def values_end_with_timers(self) -> bool:
        """Whether values are stored only with a timer and cleared on its expiry or cancellation."""
        handlers = self.handlers.values()
        sets_timer_on_store = all(
            h.set_timer is not None for h in handlers if h.store is not None
        )
        clears_on_cancel = all(h.clear for h in handlers if h.cancel_timer)
        return sets_timer_on_store and clears_on_cancel and self.on_timer.clear

    def apply(self, connected: DataFrame) -> dict[str, DataFrame]:
        """Run the handlers over a complete batch input. See :meth:`outputs`."""
        return self.outputs(self.trace(connected))

    def trace(
        self,
        connected: DataFrame,
        prior_state: DataFrame | None = None,
        until_ms: int | None = None,
        row_count: int | None = None,
    ) -> DataFrame:
        """Annotate each row with the state before it and whether a timer expires right after it.

        To resume from a previous batch, pass its :meth:`remaining` state as ``prior_state``. If
        more input will follow, ``until_ms`` is an inclusive lower bound on its timestamps.
        """
        ranks = " ".join(
            f"WHEN '{name}' THEN {rank}" for rank, name in enumerate(self.handlers)
        )
        events = connected.withColumns(
            {
                "_rank": expr(f"CASE {ORIGIN} {ranks} END"),
                "_value_write": self._by_origin(_value_write),
                "_timer_write": self._by_origin(_timer_write).cast(
                    "struct<value: bigint>"
                ),
            }
        )
        slices = Slices.of(events, self.keys, [self.time, "_rank", self.seq], row_count)
        if prior_state is not None:
            # Restored state has a null timestamp, so it sorts before the key's other rows.
            restored = prior_state.select(
                *self.keys,
                expr("struct(stored AS value) AS _value_write"),
                expr("struct(deadline_ms AS value) AS _timer_write"),
            )
            events = events.unionByName(restored, allowMissingColumns=True)

        has_timers = any(
            handler.set_timer is not None for handler in self.handlers.values()
        )
        needs_lookahead = has_timers or until_ms is not None
        labelled = slices.label(events)
        if needs_lookahead:
            labelled = self._with_expiries(labelled, slices, until_ms)
        else:
            labelled = labelled.selectExpr(
                "*", "bigint(NULL) AS deadline_ms", "false AS _expires"
            )
        expiry_write = when(col("_expires"), _value_write(self.on_timer))
        with_writes = labelled.withColumn(
            "_last_write", coalesce(expiry_write, "_value_write")
        )
        scans = {"_met": latest("_last_write", before=True)}
        return scan_slices(with_writes, slices, scans, dealt=needs_lookahead)

    def outputs(self, trace: DataFrame) -> dict[str, DataFrame]:
        """Return the output of each handler with ``emit``, keyed by input name or ``TIMER``."""
        with_state = trace.withColumn("stored", col("_met.value"))
        outputs = {
            name: with_state.filter(col(ORIGIN) == name).select(*handler.emit)
            for name, handler in self.handlers.items()
            if handler.emit
        }
        if self.on_timer.emit:
            stored = expr("coalesce(_value_write, _met).value AS stored")
            expired = trace.filter("_expires").select(*self.keys, stored, "deadline_ms")
            outputs[TIMER] = expired.select(*self.on_timer.emit)
        return outputs

    def remaining(self, trace: DataFrame) -> DataFrame:
        """Return each key's ``stored`` and pending ``deadline_ms`` at the trace's ``until_ms``."""
        return trace.filter("_next_ms IS NULL").select(
            *self.keys,
            expr("coalesce(_last_write, _met).value AS stored"),
            expr("if(_expires, NULL, deadline_ms) AS deadline_ms"),
        )

    def condensed(self, trace: DataFrame) -> DataFrame:
        """Prune a trace to the rows and columns needed by :meth:`outputs` and :meth:`remaining`.

        If only timers emit, this keeps the state at each expiry and after each key's last row.
        """
        if (
            any(h.emit for h in self.handlers.values())
            or "_next_ms" not in trace.columns
        ):
            return trace
        columns = [
            "_met",
            "_value_write",
            "_last_write",
            "deadline_ms",
            "_expires",
            "_next_ms",
        ]
        return trace.filter("_expires OR _next_ms IS NULL").select(*self.keys, *columns)

    def _by_origin(self, write_fn: Callable[[Handler], Column]) -> Column:
        origin = col(ORIGIN)
        return coalesce(
            *[
                when(origin == name, write_fn(handler))
                for name, handler in self.handlers.items()
            ]
        )

    def _with_expiries(
        self, events: DataFrame, slices: Slices, until_ms: int | None
    ) -> DataFrame:
        """Add the active ``deadline_ms`` after each row and ``_expires``, true if it fires then."""
        scans = {"_timer": latest("_timer_write"), "_next_ms": next_value(self.time)}
        pending = f"_timer_write IS NOT NULL OR _timer.value >= `{self.time}`"
        due_at_end = "true" if until_ms is None else f"deadline_ms < {until_ms}L"
        expires = f"deadline_ms IS NOT NULL AND coalesce(deadline_ms < _next_ms, {due_at_end})"
        return (
            scan_slices(events, slices, scans)
            .withColumn("deadline_ms", expr(f"if({pending}, _timer.value, NULL)"))
            .withColumn("_expires", expr(expires))
        )
