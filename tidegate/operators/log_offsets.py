"""Log offset operations: auditing offsets, reading offset ranges and assigning new offsets."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from tidegate.arguments import require_positive
from tidegate.functions.time import shift_time
from tidegate.operators.scans import running_count, scan
from tidegate.plans.joins import lookup_join
from tidegate.storage import ScratchSpace, materialize

PARTITION = ("topic", "partition_id")
LOWEST_OFFSET = -(2**63)
HIGHEST_OFFSET = 2**63 - 1

# Replay requests are narrowed down through non-empty blocks of 2**28, 2**18 and 2**8 offsets.
_OFFSET_BLOCK_BITS = (28, 18, 8)
_MAX_PUSHED_PARTITIONS = 128


def end_offsets(log: DataFrame) -> DataFrame:
    """Return each partition's ``earliest_offset`` and exclusive ``end_offset``."""
    return log.groupBy(*PARTITION).agg(
        expr("min(msg_offset) AS earliest_offset"),
        expr("max(msg_offset) + 1 AS end_offset"),
    )


def merge_offset_ranges(requests: DataFrame, partition_bounds: DataFrame) -> DataFrame:
    """Return one range spanning all ``requests`` for each partition from :func:`end_offsets`.

    A null or out-of-range ``start_offset`` is first reset to the earliest offset, and a null
    ``stop_offset`` means unbounded. Partitions without requests are omitted.
    """
    in_range = "start_offset BETWEEN earliest_offset AND end_offset"
    by_partition = requests.join(partition_bounds, list(PARTITION)).groupBy(*PARTITION)
    return by_partition.agg(
        expr(f"min(if({in_range}, start_offset, earliest_offset)) AS start_offset"),
        expr(f"max(coalesce(stop_offset, {HIGHEST_OFFSET}L)) AS stop_offset"),
    )


def audit_offsets(log: DataFrame) -> DataFrame:
    """Report each partition's offset range, missing offsets, gaps, time range and volume.

    Offsets are aggregated into 64-bit masks before the shuffle, so no partition is ever sorted.
    Consecutive offsets map to adjacent bits of a mask, or to the boundary bits of adjacent masks.
    """
    # Also emit a block's last offset to the next block, to detect continuity across the boundary.
    block_shifts = "explode(if(msg_offset & 63 = 63, array(0, 1), array(0))) AS ahead"
    blocks = (
        log.selectExpr("*", block_shifts)
        .groupBy(*PARTITION, expr("shiftright(msg_offset, 6) + ahead AS block"))
        .agg(
            expr(
                "bit_or(if(ahead = 0, shiftleft(1L, int(msg_offset & 63)), 0L)) AS mask"
            ),
            expr("max(ahead) AS continued"),
            expr("min(msg_offset) AS lowest"),
            expr("max(msg_offset) AS highest"),
            expr("min(logged_at) AS first_logged"),
            expr("max(logged_at) AS last_logged"),
            expr("sum(if(ahead = 0, coalesce(octet_length(payload), 0), 0)) AS bytes"),
        )
    )
    return blocks.groupBy(*PARTITION).agg(
        expr("min(lowest) AS earliest_offset"),
        expr("max(highest) + 1 AS end_offset"),
        expr("sum(bit_count(mask)) AS message_count"),
        expr(
            "max(highest) + 1 - min(lowest) - sum(bit_count(mask)) AS missing_offsets"
        ),
        expr(
            "sum(bit_count(mask & ~(shiftleft(mask, 1) | continued))) - 1 AS gap_count"
        ),
        expr("unix_millis(min(first_logged)) AS first_logged_ms"),
        expr("unix_millis(max(last_logged)) AS last_logged_ms"),
        expr("sum(bytes) AS payload_bytes"),
    )


def filter_offsets(log: DataFrame, bounds: DataFrame, inside: bool = True) -> DataFrame:
    """Keep the messages inside (or outside) their partition's ``[start_offset, stop_offset)``.

    ``bounds`` has at most one row per partition. With few partitions it becomes a pushed-down
    predicate that lets Parquet skip row groups; with many it is joined instead.
    """
    ranges = bounds.filter("start_offset < stop_offset")
    ranges = ranges.select(*PARTITION, "start_offset", "stop_offset")
    collected_ranges = ranges.head(_MAX_PUSHED_PARTITIONS + 1)
    if len(collected_ranges) > _MAX_PUSHED_PARTITIONS:
        candidates = lookup_join(log, ranges, PARTITION, "left")
        in_range = expr(
            "(msg_offset >= start_offset AND msg_offset < stop_offset) IS TRUE"
        )
    else:
        candidates, in_range = log, lit(False)
        for topic, partition, start, stop in collected_ranges:
            predicate = f"partition_id = {partition} AND msg_offset >= {start} AND msg_offset < {stop}"
            in_range |= (col("topic") == topic) & expr(predicate)
    return candidates.filter(in_range if inside else ~in_range).select(*log.columns)


def replay_ranges(
    log: DataFrame,
    requests: DataFrame,
    scratch: ScratchSpace,
    prepare: Callable[[DataFrame], DataFrame] = lambda messages: messages,
) -> tuple[DataFrame, DataFrame]:
    """Replay the requested ``[start_offset, stop_offset)`` partition ranges, which may overlap.

    Returns the requests with ``read_from`` (the start, reset to the earliest offset if null or out
    of range) and the messages read, each with its ``range_id``. A request is compared only with
    the non-empty offset blocks it overlaps, regardless of the size of the partition or its gaps.
    ``prepare`` adds columns to the selected messages once, before they are replicated per request.
    """
    leaf_bits = _OFFSET_BLOCK_BITS[-1]
    log_with_blocks = log.withColumn(
        "stretch", expr(f"shiftright(msg_offset, {leaf_bits})")
    )
    block_bounds = scratch.table(
        log_with_blocks.groupBy(*PARTITION, "stretch").agg(
            expr("min(msg_offset) AS lowest"), expr("max(msg_offset) AS highest")
        )
    )
    partition_bounds = block_bounds.groupBy(*PARTITION).agg(
        expr("min(lowest) AS lowest"), expr("max(highest) AS highest")
    )
    inclusive_ranges = requests.withColumn("last_wanted", shift_time("stop_offset", -1))
    resolved = inclusive_ranges.join(
        partition_bounds, list(PARTITION), "left"
    ).selectExpr(
        "range_id",
        *PARTITION,
        "if(start_offset BETWEEN lowest AND highest + 1, start_offset, lowest) AS read_from",
        "least(last_wanted, highest) AS read_to",
    )

    request_blocks = resolved.filter("read_from <= read_to").withColumn(
        "stretch", lit(0)
    )
    parent_expr = "0"
    for bits in _OFFSET_BLOCK_BITS:
        child_blocks = block_bounds.selectExpr(
            *PARTITION,
            f"{parent_expr} AS stretch",
            f"shiftright(lowest, {bits}) AS child",
        ).distinct()
        request_blocks = (
            request_blocks.join(child_blocks, [*PARTITION, "stretch"])
            .filter(
                f"child BETWEEN shiftright(read_from, {bits}) AND shiftright(read_to, {bits})"
            )
            .drop("stretch")
            .withColumnRenamed("child", "stretch")
        )
        parent_expr = f"shiftright(lowest, {bits})"

    request_blocks = scratch.table(request_blocks)
    join_keys = [*PARTITION, "stretch"]
    # Use a fixed partition count, as the output of overlapping requests can far exceed the input.
    num_partitions = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    messages = (
        log_with_blocks.join(
            request_blocks.select(*join_keys).distinct(), join_keys, "left_semi"
        )
        .repartition(num_partitions, *join_keys)
        .transform(prepare)
        .join(request_blocks, join_keys)
        .filter("msg_offset BETWEEN read_from AND read_to")
        .drop("stretch", "read_from", "read_to")
    )
    return resolved.select("range_id", "read_from"), messages


def assign_offsets(
    messages: DataFrame,
    topic: str,
    partitions: int,
    order: Sequence[str],
    existing_log: DataFrame | None = None,
) -> DataFrame:
    """Hash keyless messages evenly across a topic's partitions and assign offsets by ``order``.

    Offsets start at 0, or continue from the end of ``existing_log``.
    """
    require_positive(partitions=partitions)
    partition_id = pmod(xxhash64(*order), lit(partitions))
    assigned = messages.withColumns({"topic": lit(topic), "partition_id": partition_id})
    if existing_log is None:
        assigned = assigned.withColumn("end_offset", lit(0))
    else:
        next_offsets = end_offsets(existing_log.filter(col("topic") == topic)).drop(
            "earliest_offset"
        )
        assigned = lookup_join(
            assigned, materialize(next_offsets, "end-offsets"), PARTITION, "left"
        )
    return (
        scan(assigned, ["partition_id"], order, {"msg_offset": running_count()})
        .withColumn("msg_offset", expr("coalesce(end_offset, 0) + msg_offset - 1"))
        .drop("end_offset")
    )
