"""Per-row watermarks and classification of rows as on time, late or too late.

Spark's built-in watermark advances only between micro-batches, so the rows it drops depend on batch
boundaries. This one advances with every row and is a regular column, so results are deterministic.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, try_subtract, when

from tidegate.arguments import require_non_negative, require_positive
from tidegate.functions.time import EARLIEST_MS, shift_time, window_end
from tidegate.operators.scans import running_max, scan
from tidegate.operators.windows import with_window

ON_TIME = "on_time"
LATE_ALLOWED = "late_allowed"
TOO_LATE = "too_late"


@dataclass(frozen=True)
class LatenessPolicy:
    """Tumbling windows with a watermark that trails the maximum event time by ``delay_ms`` + 1.

    A window closes when the watermark reaches its last millisecond. It accepts late rows for
    another ``lateness_ms``; after that, rows are too late.
    """

    window_ms: int
    delay_ms: int = 0
    lateness_ms: int = 0

    def __post_init__(self):
        require_positive(window_ms=self.window_ms)
        require_non_negative(delay_ms=self.delay_ms, lateness_ms=self.lateness_ms)

    def watermark(self, max_time_col: str) -> Column:
        """Return the watermark for the maximum event time in ``max_time_col``."""
        return shift_time(max_time_col, -self.delay_ms - 1)

    def closed(self, max_time: str | int | None) -> Column:
        """Test whether a row's window has closed by ``max_time``, a column name or a timestamp."""
        return window_ended_by(max_time, self.delay_ms)

    def expired(self, max_time: str | int | None) -> Column:
        """Test whether a row's window is past its allowed lateness at ``max_time``."""
        return window_ended_by(max_time, self.delay_ms + self.lateness_ms)


def lateness_class(closed: Column, expired: Column) -> Column:
    """Classify a row by whether its window had closed or expired when the row arrived."""
    return when(expired, TOO_LATE).when(closed, LATE_ALLOWED).otherwise(ON_TIME)


def window_ended_by(max_time: str | int | None, margin_ms: int) -> Column:
    """Test whether ``window_end`` is at least ``margin_ms`` before ``max_time``; never null."""
    if max_time is None:
        return lit(False)
    if isinstance(max_time, int):
        return expr(f"window_end <= {max(max_time - margin_ms, EARLIEST_MS)}L")
    return coalesce(col("window_end") <= shift_time(max_time, -margin_ms), lit(False))


def with_max_event_time(
    df: DataFrame,
    time_col: str,
    order_by: Sequence[str],
    keys: Sequence[str] = (),
    start: int | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Add ``newest_ms``, the maximum ``time_col`` over preceding rows, across all keys by default.

    ``start`` is the maximum event time seen before this input, if any.
    """
    scanned = scan(
        df, keys, order_by, {"newest_ms": running_max(time_col, before=True)}, rows
    )
    if start is None:
        return scanned
    return scanned.withColumn("newest_ms", expr(f"greatest(newest_ms, {start}L)"))


def with_lateness(df: DataFrame, time_col: str, policy: LatenessPolicy) -> DataFrame:
    """Add the window bounds, ``watermark_ms`` and ``lateness`` to rows with ``newest_ms``."""
    lateness = lateness_class(policy.closed("newest_ms"), policy.expired("newest_ms"))
    return with_window(df, time_col, policy.window_ms).withColumns(
        {"watermark_ms": policy.watermark("newest_ms"), "lateness": lateness}
    )


def classify_lateness(
    df: DataFrame, time_col: str, order_by: Sequence[str], policy: LatenessPolicy
) -> DataFrame:
    """Classify batch rows using ``order_by`` as the arrival order. Event times must not be null."""
    return with_lateness(with_max_event_time(df, time_col, order_by), time_col, policy)


def lateness_counts() -> list[Column]:
    """Return one count aggregate per lateness class, aliased to the class name."""
    return [
        expr(f"count_if(lateness = '{kind}') AS {kind}")
        for kind in (ON_TIME, LATE_ALLOWED, TOO_LATE)
    ]


def find_out_of_order_rows(
    df: DataFrame, time_col: str, order_by: Sequence[str], window_ms: int
) -> DataFrame:
    """Return the rows whose event time is earlier than that of a preceding row.

    ``behind_ms`` is the lag, and ``dropped`` flags rows that a zero-delay watermark would drop.
    """
    return (
        with_max_event_time(df, time_col, order_by)
        .filter(f"`{time_col}` < newest_ms")
        .withColumn("window_end", window_end(time_col, window_ms))
        .withColumn("behind_ms", try_subtract("newest_ms", time_col))
        .withColumn("dropped", LatenessPolicy(window_ms).closed("newest_ms"))
        .drop("window_end")
    )
