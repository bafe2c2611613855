"""Event-time progress per log partition: idle gaps, lag, and the minimum watermark.

All functions take decoded messages (see :func:`tidegate.operators.messages.decode_messages`).
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count_if,
    expr,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from tidegate.arguments import require_positive
from tidegate.functions.time import LATEST_MS, shift_time, window_end, window_start
from tidegate.operators.log_offsets import PARTITION
from tidegate.operators.messages import LOG_ORDER
from tidegate.operators.scans import next_value, running_max, scan
from tidegate.operators.watermarks import LatenessPolicy, with_max_event_time
from tidegate.storage import materialize


def find_idle_gaps(messages: DataFrame, idle_ms: int) -> DataFrame:
    """Return the messages after which their partition was idle for more than ``idle_ms``.

    A partition's final gap ends at its topic's latest arrival time and has ``resumed`` false.
    ``progress_ms`` is the partition's maximum event time so far. A qualifying gap cannot fit inside
    a period of ``idle_ms``, so each period is pre-aggregated to one row before sorting.
    """
    periods = messages.groupBy(
        *PARTITION, window_start("logged_ms", idle_ms).alias("period")
    ).agg(
        expr("min(logged_ms) AS first_ms"),
        expr("max(logged_ms) AS silent_from_ms"),
        expr("max(struct(logged_us, msg_offset)).msg_offset AS msg_offset"),
        expr("max(event_ms) AS newest_ms"),
    )
    periods = materialize(periods, "partition-periods")
    scans = {"next_ms": next_value("first_ms"), "progress_ms": running_max("newest_ms")}
    topic_ends = periods.groupBy("topic").agg(
        expr("max(silent_from_ms) AS topic_end_ms")
    )
    return (
        scan(periods, PARTITION, ["period"], scans)
        .filter(f"next_ms IS NULL OR next_ms - silent_from_ms > {idle_ms}")
        .join(topic_ends, "topic")
        .selectExpr(
            *PARTITION,
            "msg_offset",
            "silent_from_ms",
            "coalesce(next_ms, topic_end_ms) - silent_from_ms AS silent_ms",
            "next_ms IS NOT NULL AS resumed",
            "progress_ms",
        )
        .filter(f"silent_ms > {idle_ms}")
    )


def watermark_progress(
    events: DataFrame, delay_ms: int, idle_ms: int, slot_ms: int
) -> DataFrame:
    """Compute one topic's watermark from its slowest partition at the end of each non-empty slot.

    A partition is active if it had a message in the last ``idle_ms``. ``lowest_ms`` is the minimum
    watermark of the active partitions, and ``watermark_ms`` is its running maximum. Messages are
    pre-aggregated per partition and slot, so later steps scale with time span rather than volume.
    """
    require_positive(slot_ms=slot_ms)
    if idle_ms < slot_ms:
        raise ValueError(f"idle_ms {idle_ms} is shorter than slot_ms {slot_ms}")
    arrival_slot = window_end("logged_ms", slot_ms).alias("own_slot")
    progress = events.groupBy("partition_id", arrival_slot).agg(
        expr("max(event_ms) AS newest_ms"), expr("max(logged_ms) AS last_ms")
    )
    scans = {"newest_ms": running_max("newest_ms"), "next_slot": next_value("own_slot")}
    active_until = f"least(next_slot - {slot_ms}, last_ms + {idle_ms})"
    slots = (
        scan(
            materialize(progress, "partition-slots"),
            ["partition_id"],
            ["own_slot"],
            scans,
        )
        .withColumn(
            "slot_end", expr(f"explode(sequence(own_slot, {active_until}, {slot_ms}L))")
        )
        .groupBy("slot_end")
        .agg(
            expr("bool_or(slot_end = own_slot) AS has_traffic"),
            expr("count(*) AS active_partitions"),
            expr(
                "min(struct(newest_ms, partition_id)).partition_id AS slowest_partition"
            ),
            expr("min(newest_ms) AS lowest_ms"),
        )
        .filter("has_traffic")
        .drop("has_traffic")
        .withColumn("lowest_ms", shift_time("lowest_ms", -delay_ms - 1))
    )
    monotonic_watermark = {"watermark_ms": running_max("lowest_ms")}
    return scan(
        materialize(slots, "watermark-slots"), [], ["slot_end"], monotonic_watermark
    )


def count_skew_dropped_events(events: DataFrame, policy: LatenessPolicy) -> DataFrame:
    """Count each partition's too-late events under topic-level and partition-level watermarks."""
    event_times = materialize(
        events.select("topic", *LOG_ORDER, "event_ms"), "event-times"
    )
    row_count = event_times.count()

    def count_dropped(keys: list[str], output_col: str) -> DataFrame:
        return (
            with_max_event_time(
                event_times, "event_ms", LOG_ORDER, keys, rows=row_count
            )
            .withColumn("window_end", window_end("event_ms", policy.window_ms))
            .groupBy(*PARTITION)
            .agg(
                expr("count(*) AS event_count"),
                count_if(policy.expired("newest_ms")).alias(output_col),
            )
        )

    partition_drops = count_dropped(list(PARTITION), "too_late_own").drop("event_count")
    return count_dropped(["topic"], "too_late_shared").join(
        partition_drops, list(PARTITION)
    )


def lag_quantiles(
    events: DataFrame, quantiles: Mapping[str, float], sketch_size: int = 4096
) -> DataFrame:
    """Estimate the named quantiles of event-time lag behind log time for each partition.

    The KLL sketches are bounded in size and merged before the shuffle. Each estimate is a lag
    observed in the partition. At the default size, rank error is within 0.07% at 99% confidence.
    """
    lag = expr(f"coalesce(try_subtract(logged_ms, event_ms), {LATEST_MS}L)")
    sketch = kll_sketch_agg_bigint(lag, sketch_size)
    estimates = [
        kll_sketch_get_quantile_bigint(sketch, lit(rank)).alias(name)
        for name, rank in quantiles.items()
    ]
    return events.groupBy(*PARTITION).agg(expr("count(*) AS event_count"), *estimates)
