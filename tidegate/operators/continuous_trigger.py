"""Event-time windows that fire at a fixed interval and once more at the end of the window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tidegate.arguments import require_positive
from tidegate.functions.lists import collect_ordered_list
from tidegate.functions.time import window_end
from tidegate.operators.windows import window_aggregate


def continuous_firings(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order: Sequence[str],
    window_ms: int,
    interval_ms: int,
    known_from: str | None = None,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per key and firing, with ``firing_no``, ``firing_ms`` and a ``times`` array.

    A window fires at each multiple of ``interval_ms`` strictly between the event time of its first
    row (by ``order``) and its last millisecond, then once more at that last millisecond. ``times``
    holds all event times in the window, sorted by ``order``. For early results, set ``known_from``
    to a time column: every row except the first is then excluded from firings before that time.
    ``aggregates`` are always computed over the entire window.
    """
    require_positive(interval_ms=interval_ms)
    known_from_sql = "bigint(NULL)" if known_from is None else f"`{known_from}`"
    ordered_rows = collect_ordered_list(
        expr(f"struct(`{time_col}` AS at, {known_from_sql} AS known)"), order
    ).alias("_rows")
    periodic_firings_sql = f"if(_due < window_end - 1, sequence(_due, window_end - 2, {interval_ms}L), array())"
    schedule_sql = f"posexplode(array_append({periodic_firings_sql}, window_end - 1)) AS (firing_no, firing_ms)"
    visible_rows_sql = (
        "filter(_rows, (row, i) -> i = 0 OR (row.known > firing_ms) IS NOT TRUE)"
    )
    event_times = expr(f"{'_rows' if known_from is None else visible_rows_sql}.at")
    return (
        window_aggregate(df, keys, time_col, window_ms, [ordered_rows, *aggregates])
        .withColumn("_opened", expr("_rows[0].at"))
        .withColumn("_due", window_end("_opened", interval_ms))
        .selectExpr("*", schedule_sql)
        .withColumns({"firing_no": expr("firing_no + 1L"), "times": event_times})
        .drop("_rows", "_opened", "_due")
    )
