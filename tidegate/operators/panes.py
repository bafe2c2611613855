"""Window counts with allowed lateness: one pane when a window closes, one more per late row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, least

from tidegate.functions.time import shift_time, window_end, window_start
from tidegate.operators.scans import latest, running_sum, scan, scan_slices
from tidegate.operators.watermarks import (
    LATE_ALLOWED,
    ON_TIME,
    TOO_LATE,
    LatenessPolicy,
)
from tidegate.operators.windows import BOUNDS
from tidegate.plans.slices import Slices


def window_totals(
    classified: DataFrame, keys: Sequence[str], earlier: DataFrame | None = None
) -> DataFrame:
    """Count accepted rows (``event_count``) and allowed late rows (``pane``) per key and window.

    The result is each window's latest pane. ``earlier`` holds totals from previous input to add.
    """
    increments = classified.filter(f"lateness <> '{TOO_LATE}'").select(
        *keys,
        *BOUNDS,
        expr("1L AS event_count"),
        expr(f"if(lateness = '{LATE_ALLOWED}', 1L, 0L) AS pane"),
    )
    if earlier is not None:
        increments = increments.unionByName(earlier)
    return increments.groupBy(*keys, *BOUNDS).agg(
        expr("sum(event_count) AS event_count"), expr("sum(pane) AS pane")
    )


def window_panes(
    classified: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    policy: LatenessPolicy,
    watermarks: DataFrame,
    earlier: DataFrame | None = None,
    is_due: Column | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Return every pane the rows trigger, with ``pane``, ``event_count`` and ``watermark_ms``.

    Pane 0 counts a window's on-time rows and takes its closing watermark from ``watermarks``, or
    null if the input ended first. Each late row adds a cumulative pane with its arrival watermark.

    To resume from previous input, pass its :func:`window_totals` as ``earlier``, and a predicate
    for the windows whose pane 0 should fire now as ``is_due``. ``classified`` is read repeatedly.
    """
    window_keys = [*keys, *BOUNDS]
    panes = window_totals(classified.filter(f"lateness = '{ON_TIME}'"), keys, earlier)
    panes = panes.withColumn("met_ms", expr("cast(NULL AS bigint)"))
    if policy.lateness_ms:
        late_rows = classified.filter(f"lateness = '{LATE_ALLOWED}'").select(
            *window_keys,
            *order,
            expr("1L AS event_count"),
            expr("1L AS pane"),
            expr("watermark_ms AS met_ms"),
        )
        # A window's totals have null ordering columns, so they sort before its late rows.
        slices = Slices.of(late_rows, window_keys, order, row_count)
        increments = slices.label(
            panes.unionByName(late_rows, allowMissingColumns=True)
        )
        running_sums = {
            "event_count": running_sum("event_count"),
            "pane": running_sum("pane"),
        }
        panes = scan_slices(increments, slices, running_sums)
    if is_due is not None:
        panes = panes.filter(expr("met_ms IS NOT NULL") | is_due)
    return panes.join(watermarks, "window_end", "left").select(
        *window_keys,
        "pane",
        "event_count",
        expr("coalesce(met_ms, closed_ms) AS watermark_ms"),
    )


def closing_watermarks(
    classified: DataFrame, time: str, policy: LatenessPolicy
) -> DataFrame:
    """Return each ``window_end`` with its closing watermark, ``closed_ms``, derived from ``time``.

    A row that advances event time can only close windows that had already started and were still
    open. There are at most ``delay_ms / window_ms + 2`` of those, however far event time advances.
    """
    advances = classified.filter(f"`{time}` > newest_ms").select(
        shift_time("newest_ms", -policy.delay_ms).alias("closed_before"),
        least(
            shift_time(time, -policy.delay_ms),
            window_end("newest_ms", policy.window_ms),
        ).alias("last_end"),
        policy.watermark(time).alias("closed_ms"),
    )
    window_ends = f"explode(sequence(first_end, last_end, {policy.window_ms}L))"
    return (
        advances.withColumn("first_end", window_end("closed_before", policy.window_ms))
        .filter("first_end <= last_end")
        .withColumn("window_end", expr(window_ends))
        .groupBy("window_end")
        .agg(expr("min(closed_ms) AS closed_ms"))
    )


def searched_closing_watermarks(
    classified: DataFrame,
    reached: str,
    policy: LatenessPolicy,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`closing_watermarks`, for a watermark derived from the column ``reached``.

    One watermark advance may close any number of windows, so each window looks up the first advance
    at or past its end. ``earlier`` holds the windows left open by previous input.
    """
    advances = (
        classified.filter(f"(`{reached}` <= newest_ms) IS NOT TRUE")
        .withColumn("passed", shift_time(reached, -policy.delay_ms))
        .select(window_start("passed", policy.window_ms), policy.watermark(reached))
        .toDF("window_end", "closed_ms")
    )
    for windows in (classified, earlier):
        if windows is not None:
            advances = advances.unionByName(
                windows.select("window_end"), allowMissingColumns=True
            )
    min_watermarks = advances.groupBy("window_end").agg(
        expr("min(closed_ms) AS closed_ms")
    )
    with_reverse_key = min_watermarks.selectExpr("*", "~window_end AS backwards")
    return scan(
        with_reverse_key, [], ["backwards"], {"closed_ms": latest("closed_ms")}
    ).drop("backwards")
