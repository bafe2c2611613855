"""Shuffle-free lateness classification, for when the watermark value is not needed.

A window closes at the first row whose event time is far enough past the window end. That row's
sequence number, the window's deadline, is derived from the minimum sequence number per event-time
bucket, which is pre-aggregated map-side. Each row is then compared with its window's deadline.
"""

import math
from collections.abc import Collection, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from tidegate.functions.time import EARLIEST_MS, LATEST_MS, window_end, window_start
from tidegate.operators.watermarks import (
    LATE_ALLOWED,
    ON_TIME,
    TOO_LATE,
    LatenessPolicy,
    window_ended_by,
    lateness_class,
    with_max_event_time,
)
from tidegate.operators.windows import with_window
from tidegate.plans.joins import max_broadcast_rows


def classify_by_deadlines(
    df: DataFrame,
    time: str,
    seq: str,
    policy: LatenessPolicy,
    previous_max_ms: int | None = None,
) -> DataFrame:
    """Add the window bounds and the same ``lateness`` as ``watermarks.classify_lateness``.

    ``previous_max_ms`` is the maximum event time before this input, if any. Times must not be null.
    """
    close_margin = policy.delay_ms
    expiry_margin = policy.delay_ms + policy.lateness_ms
    flagged = _with_overdue_flags(
        df, time, seq, policy.window_ms, {close_margin, expiry_margin}
    )
    closed = col(_overdue_column_name(close_margin)) | policy.closed(previous_max_ms)
    expired = col(_overdue_column_name(expiry_margin)) | policy.expired(previous_max_ms)
    classified = flagged.withColumn("lateness", lateness_class(closed, expired))
    return classified.drop(
        _overdue_column_name(close_margin), _overdue_column_name(expiry_margin)
    )


def sweep_policies(
    df: DataFrame,
    time: str,
    seq: str,
    window_ms: int,
    delays_ms: Sequence[int],
    latenesses_ms: Sequence[int],
) -> DataFrame:
    """Count rows per lateness class for every delay and lateness combination in one aggregation."""
    margins, count_exprs = set(), []
    for policy in (
        LatenessPolicy(window_ms, delay, lateness)
        for delay in delays_ms
        for lateness in latenesses_ms
    ):
        policy_margins = (policy.delay_ms, policy.delay_ms + policy.lateness_ms)
        closed, expired = (
            f"count_if({_overdue_column_name(margin)})" for margin in policy_margins
        )
        margins.update(policy_margins)
        count_exprs.append(
            f"""struct({policy.delay_ms}L AS delay_ms, {policy.lateness_ms}L AS lateness_ms,
                       count(*) - {closed} AS {ON_TIME},
                       {closed} - {expired} AS {LATE_ALLOWED}, {expired} AS {TOO_LATE})"""
        )
    return (
        _with_overdue_flags(df, time, seq, window_ms, margins)
        .selectExpr(f"array({', '.join(count_exprs)}) AS outcomes")
        .selectExpr("inline(outcomes)")
    )


def _overdue_column_name(margin_ms: int) -> str:
    return f"_overdue_{margin_ms}"


def _with_overdue_flags(
    df: DataFrame, time: str, seq: str, window_ms: int, margins: Collection[int]
) -> DataFrame:
    """Add a flag per margin: whether an earlier row's time reached ``window_end`` plus the margin.

    The deadline table grows with the event-time range, not the row count. If it is too large to
    broadcast, fall back to sorting the rows.
    """
    broadcast_limit = max_broadcast_rows(df.sparkSession, fields=len(margins) + 1)
    time_bucket = window_start(time, math.gcd(window_ms, *margins)).alias("stretch")
    min_seq_df = df.groupBy(time_bucket, window_end(time, window_ms)).agg(
        F.min(seq).cast("bigint")
    )
    buckets = min_seq_df.limit(broadcast_limit + 1).toArrow()
    if len(buckets) > broadcast_limit:
        scanned = with_window(with_max_event_time(df, time, [seq]), time, window_ms)
        flags = {
            _overdue_column_name(margin): window_ended_by("newest_ms", margin)
            for margin in margins
        }
        return scanned.withColumns(flags).drop("newest_ms")

    windowed = with_window(df, time, window_ms)
    deadlines = df.sparkSession.createDataFrame(
        _compute_deadlines(buckets.sort_by("stretch"), margins)
    )
    flags = [
        expr(
            f"`{seq}` > {_overdue_column_name(margin)} AS {_overdue_column_name(margin)}"
        )
        for margin in margins
    ]
    return windowed.join(broadcast(deadlines), "window_end").select(
        *windowed.columns, *flags
    )


def _compute_deadlines(buckets: pa.Table, margins: Collection[int]) -> pa.Table:
    """Return the first sequence number whose time reaches each window end plus each margin."""
    bucket_starts, window_ends, min_seqs = (
        column.to_numpy() for column in buckets.columns
    )
    suffix_min = np.append(np.minimum.accumulate(min_seqs[::-1])[::-1], LATEST_MS)
    deadlines = {"window_end": np.unique(window_ends)}
    for margin in margins:
        cutoffs = np.maximum(bucket_starts, EARLIEST_MS + margin) - margin
        deadlines[_overdue_column_name(margin)] = suffix_min[
            np.searchsorted(cutoffs, deadlines["window_end"])
        ]
    return pa.table(deadlines)
