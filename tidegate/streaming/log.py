"""Subscriptions to a message log backed by a Parquet directory or a Kafka cluster."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count_distinct,
    expr,
    lit,
    when,
)

from tidegate.operators.log_offsets import (
    PARTITION,
    end_offsets,
    filter_offsets,
    merge_offset_ranges,
)
from tidegate.plans.skew import max_task_rows
from tidegate.sources import kafka
from tidegate.sources.kafka import EARLIEST, LATEST, Offsets
from tidegate.sources.tables import LOG, read_table
from tidegate.streaming.job import REPLAY, StreamJob

_ARRIVAL_ORDER = ("logged_at", "partition_id", "msg_offset")


def subscribe(
    job: StreamJob,
    location: str,
    topic: str | None = None,
    start: Offsets = EARLIEST,
    stop: Offsets | None = None,
    ordered: bool = False,
) -> DataFrame:
    """Stream messages from one or all topics, from ``start`` (inclusive) to ``stop`` (exclusive).

    ``start`` is resolved when the job first subscribes; a restarted job resumes from its consumed
    offsets. An out-of-range start falls back to the partition's earliest offset. A job that tails
    the log ends once every partition has reached its stop offset. With ``ordered``, a replay
    delivers messages in write order and marks the end of input.
    """
    if (
        isinstance(start, str)
        and start not in (EARLIEST, LATEST)
        or isinstance(stop, str)
    ):
        raise ValueError(
            f"start must be {EARLIEST}, {LATEST} or offsets, and stop must be offsets"
        )
    job.define(start=start, stop=stop)
    source = (_KafkaLogSource if kafka.is_kafka(location) else _ParquetLogSource)(
        job, location, topic
    )
    if stop is not None:
        job.end_when(lambda: source.has_reached(stop))
    if job.options.mode == REPLAY and (ordered or kafka.is_kafka(location)):
        return job.replay(
            location, source.table(start, stop), _ARRIVAL_ORDER, ordered, ordered
        )
    return source.stream(start, stop, ordered)


def subscribe_to_ranges(job: StreamJob, path: str, ranges_df: DataFrame) -> DataFrame:
    """Read a Parquet log as one stream, bounded by :func:`merge_offset_ranges` of ``ranges_df``.

    The bounds are resolved when the job first subscribes.
    """
    read_log = _ParquetLogSource(job, path, None).stored
    bounds_table = job.append_table("_bounds")
    bounds_table.write(merge_offset_ranges(ranges_df, end_offsets(read_log())), 0)
    bounds_df = bounds_table.read()

    def has_reached_stop_offsets() -> bool:
        offsets_df = bounds_df.join(end_offsets(read_log()), list(PARTITION))
        return offsets_df.filter("end_offset < stop_offset").isEmpty()

    job.end_when(has_reached_stop_offsets)
    return filter_offsets(job.read(path, LOG, cut_by=_ARRIVAL_ORDER), bounds_df)


class _ParquetLogSource:
    """A Parquet-backed log. Offset filters are pushed down so that row groups can be skipped."""

    def __init__(self, job: StreamJob, path: str, topic: str | None):
        self._job, self._path = job, path
        self._in_topic = lit(True) if topic is None else col("topic") == topic

    def stored(self) -> DataFrame:
        return read_table(self._job.spark, self._path, LOG).filter(self._in_topic)

    def table(self, start: Offsets, stop: Offsets | None) -> DataFrame:
        return self._from(start, self.stored().filter(_is_before_stop(stop)))

    def stream(self, start: Offsets, stop: Offsets | None, ordered: bool) -> DataFrame:
        predicate = self._in_topic & _is_before_stop(stop)
        if ordered:
            return self._from(
                start, self._job.read_live(self._path, LOG).filter(predicate)
            )
        return self._from(
            start, self._job.read(self._path, LOG, predicate, _ARRIVAL_ORDER)
        )

    def has_reached(self, stop: Offsets) -> bool:
        reached_stop = coalesce(
            col("end_offset") >= _lookup_partition_offset(stop), lit(False)
        )
        expected_partitions = (
            [] if isinstance(stop, int) else [p for p in stop if stop[p] > 0]
        )
        present_count = count_distinct(
            when(col("partition_id").isin(expected_partitions), col("partition_id"))
        )
        is_complete = bool_and(reached_stop) & (
            present_count == len(expected_partitions)
        )
        return bool(end_offsets(self.stored()).select(is_complete).first()[0])

    def _from(self, start: Offsets, messages_df: DataFrame) -> DataFrame:
        if start == EARLIEST:
            return messages_df
        if start == 0:
            # Offsets are zero-based, so this start cannot exceed any partition's end offset.
            return messages_df.filter("msg_offset >= 0")
        requested_offset = (
            col("end_offset") if start == LATEST else _lookup_partition_offset(start)
        )
        valid_offset = when(
            requested_offset.between(col("earliest_offset"), col("end_offset")),
            requested_offset,
        )
        skipped_ranges_df = end_offsets(self.stored()).withColumns(
            {"start_offset": col("earliest_offset"), "stop_offset": valid_offset}
        )
        backlog_table = self._job.append_table("_backlog")
        backlog_table.write(skipped_ranges_df, 0)
        return filter_offsets(messages_df, backlog_table.read(), inside=False)


class _KafkaLogSource:
    """A Kafka-backed log. Offsets are passed as options to the connector, which seeks to them."""

    def __init__(self, job: StreamJob, location: str, topic: str | None):
        self._where = (job.spark, location, topic)
        self._lenient = job.options.skip_lost_offsets
        self._batch_messages = (
            max_task_rows(job.spark) * job.spark.sparkContext.defaultParallelism
        )

    def table(self, start: Offsets, stop: Offsets | None) -> DataFrame:
        end = LATEST if stop is None else stop
        return kafka.read_topic(*self._where, start, end, self._lenient)

    def stream(self, start: Offsets, stop: Offsets | None, ordered: bool) -> DataFrame:
        messages_df = kafka.stream_topic(
            *self._where, start, self._batch_messages, self._lenient
        )
        return messages_df.filter(_is_before_stop(stop))

    def has_reached(self, stop: Offsets) -> bool:
        last_offsets = {
            partition: max(offset - 1, 0)
            for partition, offset in kafka.require_partition_offsets(stop).items()
        }
        tail_df = kafka.read_topic(*self._where, last_offsets, LATEST, skip_lost=True)
        return tail_df.select("partition_id").distinct().count() == len(last_offsets)


def _lookup_partition_offset(offsets: int | Mapping[int, int]) -> Column:
    """Return the offset specified for a row's partition, or null if there is none."""
    if isinstance(offsets, int):
        return lit(offsets)
    entries = ", ".join(
        f"{int(partition)}L, {int(offset)}L" for partition, offset in offsets.items()
    )
    return expr(f"cast(map({entries}) AS map<bigint, bigint>)[partition_id]")


def _is_before_stop(stop: int | Mapping[int, int] | None) -> Column:
    if isinstance(stop, int):
        return col("msg_offset") < stop
    conditions = [
        f"(partition_id <> {int(p)} OR msg_offset < {int(stop[p])})" for p in stop or ()
    ]
    return expr(" AND ".join(["true", *conditions]))
