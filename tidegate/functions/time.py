"""Arithmetic on epoch-millisecond timestamps.

Timestamps stay ``bigint`` because client clocks report values, such as negative ones, that Spark's
timestamp windows reject or drop. Results saturate at the 64-bit limits, so overflow never fails
a job.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tidegate.arguments import require_positive

EARLIEST_MS = -(2**63)
LATEST_MS = 2**63 - 1
MINUTE_MS = 60_000


def window_start(time_col: str, size_ms: int) -> Column:
    """Return the tumbling window start: the largest multiple of ``size_ms`` <= ``time_col``."""
    require_positive(size_ms=size_ms)
    first_start = EARLIEST_MS + -EARLIEST_MS % size_ms
    return expr(
        f"if(`{time_col}` < {first_start}L, {EARLIEST_MS}L, `{time_col}` - pmod(`{time_col}`, {size_ms}L))"
    )


def window_end(time_col: str, size_ms: int) -> Column:
    """Return the tumbling window end: the smallest multiple of ``size_ms`` > ``time_col``."""
    require_positive(size_ms=size_ms)
    last_start = LATEST_MS - LATEST_MS % size_ms
    remaining_ms_sql = f"{size_ms}L - pmod(`{time_col}`, {size_ms}L)"
    return expr(
        f"if(`{time_col}` >= {last_start}L, {LATEST_MS}L, `{time_col}` + ({remaining_ms_sql}))"
    )


def shift_time(time_col: str, delta_ms: int) -> Column:
    """Shift ``time_col`` by ``delta_ms``, preserving nulls."""
    limit, comparison_op = (LATEST_MS, ">") if delta_ms >= 0 else (EARLIEST_MS, "<")
    return expr(
        f"if(`{time_col}` {comparison_op} {limit - delta_ms}L, {limit}L, `{time_col}` + {delta_ms}L)"
    )


def wall_clock_ms() -> Column:
    """Return each row's processing time, read from the executor's clock.

    Spark's ``current_timestamp`` is constant within a query or micro-batch. This expression is
    re-evaluated on task retry, so write the rows out before grouping or joining on the timestamp.
    """
    return expr("cast(reflect('java.lang.System', 'currentTimeMillis') AS bigint)")
