"""Streaming job management: sources, output tables, checkpointing and query lifecycle."""

import json
import logging
import threading
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidegate.arguments import require_positive
from tidegate.operators.routing import ORIGIN, connect
from tidegate.sinks.append import AppendTable
from tidegate.sinks.tables import write_noop, write_batch
from tidegate.sinks.upsert import UpsertTable
from tidegate.sources.replay import release, replay, replay_head_first, stream_files
from tidegate.sources.tables import read_table, require_columns
from tidegate.storage import Folder, cached, is_local

REPLAY = "replay"
CATCH_UP = "catch_up"
FOLLOW = "follow"

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_REPLAY_BATCHES = 2
_END_CHECK_SECONDS = 5
_MAX_TRIGGER_INTERVAL = "100000 days"
_CHECKPOINT_DIR = "_checkpoint"

_log = logging.getLogger(__name__)
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Options that control how a streaming job consumes its input.

    In ``replay`` mode, a bounded table is sorted if the job requires it, and state is flushed at
    the end. ``catch_up`` processes the data available in a growing directory or topic and keeps
    open windows for the next run. ``follow`` keeps processing new data indefinitely.

    ``batches`` requests a minimum number of micro-batches for a replay. ``files_per_batch`` limits
    the files read per micro-batch. The default is one per core, but jobs that require ordering read
    all available files, since their time ranges may overlap. ``stop_after`` stops the job after
    that many micro-batches; rerunning resumes it. Offsets no longer retained by the broker fail
    the job unless ``skip_lost_offsets`` is set.
    """

    mode: str = REPLAY
    batches: int | None = None
    files_per_batch: int | None = None
    stop_after: int | None = None
    skip_lost_offsets: bool = False

    def __post_init__(self):
        if self.mode not in (REPLAY, CATCH_UP, FOLLOW):
            raise ValueError(
                f"mode must be {REPLAY}, {CATCH_UP} or {FOLLOW}, got {self.mode!r}"
            )
        require_positive(
            batches=self.batches,
            files_per_batch=self.files_per_batch,
            stop_after=self.stop_after,
        )


class StreamJob:
    """A resumable streaming job that stores its tables, state and checkpoint under ``output``.

    ``parameters`` are the values that affect its results. They must match when the job resumes.
    """

    def __init__(
        self, spark: SparkSession, output: str, options: StreamOptions, **parameters
    ):
        self.spark = spark
        self.folder = Folder(spark, output)
        self.options = options
        self._parameters = parameters
        self._max_files = (
            options.files_per_batch or spark.sparkContext.defaultParallelism
        )
        self._inputs: list[str] = []
        self._replays: list[Folder] = []
        self._replay_grows = False
        self._has_ended: Callable[[], bool] | None = None

    def define(self, **parameters) -> None:
        """Register additional parameters that affect the job's results."""
        self._parameters |= parameters

    def end_when(self, stop_condition: Callable[[], bool]) -> None:
        """Set the condition on which a ``follow`` job drains its available input and stops."""
        self._has_ended = stop_condition

    def read_live(self, path: str, schema: str) -> DataFrame:
        """Stream a growing Parquet table. By default, each batch reads all available files."""
        require_columns(self.spark, path, schema)
        self._inputs.append(path)
        return stream_files(self.spark, path, schema, self.options.files_per_batch)

    def read(
        self,
        path: str,
        schema: str,
        where: Column | str = "true",
        cut_by: Sequence[str] = (),
    ) -> DataFrame:
        """Stream a Parquet table directly from its files, for jobs that do not require ordering.

        A staging copy is made only when a replayed table has fewer files than the requested
        ``batches``. It is then split by ``cut_by``, or by its first column by default.
        """
        max_files = self._max_files
        if self.options.mode == REPLAY and self.options.batches:
            df = read_table(self.spark, path, schema)
            max_files = min(max_files, len(df.inputFiles()) // self.options.batches)
            if not max_files:
                return self.replay(path, df.filter(where), cut_by or df.columns[:1])
        require_columns(self.spark, path, schema)
        self._inputs.append(path)
        return stream_files(self.spark, path, schema, max_files).filter(where)

    def read_ordered(
        self,
        path: str,
        schema: str,
        order_by: Sequence[str],
        where: Column | str = "true",
        mark_end: bool = True,
    ) -> DataFrame:
        """Stream a Parquet table ordered by ``order_by``. Live input is read in arrival order."""
        if self.options.mode != REPLAY:
            return self.read_live(path, schema).filter(where)
        return self.replay(
            path, read_table(self.spark, path, schema).filter(where), order_by, mark_end
        )

    def read_together(
        self,
        paths: Mapping[str, str],
        schema: str,
        order_by: Sequence[str],
        mark_end: bool = True,
        where: Mapping[str, Column] | None = None,
    ) -> dict[str, DataFrame]:
        """Return an ordered stream for each named table, filtered by its entry in ``where``.

        Replayed tables share batch boundaries. If split independently, the sparser table would
        advance faster, and a job that combines them would have to buffer ever more of its rows.
        """
        read_fn = (
            partial(read_table, self.spark)
            if self.options.mode == REPLAY
            else self.read_live
        )
        filters = dict.fromkeys(paths, "true") | dict(where or {})
        tables = {
            name: read_fn(path, schema).filter(filters[name])
            for name, path in paths.items()
        }
        if self.options.mode != REPLAY:
            return tables
        combined_df = self.replay(
            " and ".join(paths.values()), connect(tables), order_by, mark_end
        )
        is_marker = isnull(ORIGIN)
        origin = col(ORIGIN)
        return {
            name: combined_df.filter(is_marker | (origin == name)).drop(ORIGIN)
            for name in paths
        }

    def read_connected(
        self, paths: Mapping[str, str], schema: str, order_by: Sequence[str]
    ) -> tuple[DataFrame, Callable[[], None] | None]:
        """Union tables into one ordered stream, with each row's source name in ``ORIGIN``.

        In a replay, each file holds a sorted range across all tables, and a single end-of-input
        marker terminates the stream. Large replays also return a callback that sorts the remaining
        data, which must be called during the first batch.
        """
        read_fn = (
            partial(read_table, self.spark)
            if self.options.mode == REPLAY
            else self.read_live
        )
        combined_df = connect(
            {name: read_fn(path, schema) for name, path in paths.items()}
        )
        if self.options.mode != REPLAY:
            return combined_df, None
        staging_dir = self._staging(" and ".join(paths.values()))
        num_batches = self.options.batches or _REPLAY_BATCHES
        stream, sort_remaining = replay_head_first(
            combined_df, order_by, staging_dir, num_batches, self._max_files
        )
        self._replay_grows |= sort_remaining is not None
        return stream, sort_remaining

    def replay(
        self,
        path: str,
        df: DataFrame,
        order_by: Sequence[str],
        mark_end: bool = False,
        mark_ranges: bool = False,
    ) -> DataFrame:
        """Replay ``df``, read from ``path``, as a bounded stream ordered by ``order_by``."""
        staging_dir = self._staging(path)
        num_batches = self.options.batches or _REPLAY_BATCHES
        return replay(
            df,
            order_by,
            staging_dir,
            num_batches,
            self._max_files,
            mark_end,
            mark_ranges,
        )

    def _staging(self, path: str) -> Folder:
        staging_dir = self.folder / "_replay" / f"input-{len(self._inputs)}"
        self._inputs.append(f"a replay of {path}")
        self._replays.append(staging_dir)
        return staging_dir

    def append_table(self, name: str) -> AppendTable:
        """Return the job's append-only output table ``name``."""
        return AppendTable(self.folder / name)

    def upsert_table(
        self, name: str, keys: Sequence[str], **merge_options
    ) -> UpsertTable:
        """Return the job's upsert table ``name``; see :class:`UpsertTable` for ``merge_options``."""
        return UpsertTable(self.folder / name, keys, **merge_options)

    def append(
        self, stream: DataFrame, name: str, settings: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Append ``stream`` to table ``name`` and return the table's contents."""
        table = self.append_table(name)

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not table.write(batch_df, batch_id):
                # Spark's stateful operators commit a batch only if its rows are consumed.
                write_noop(batch_df)

        self.run(stream, append_batch, settings=settings)
        return table.read()

    def fan_out(
        self,
        stream: DataFrame,
        outputs: Mapping[AppendTable | UpsertTable, Callable[[DataFrame], DataFrame]],
    ) -> None:
        """Compute each micro-batch once, then apply each table's transform and write the result."""
        self.run_outputs(
            stream,
            lambda df, _: {
                table: transform(df) for table, transform in outputs.items()
            },
        )

    def run_outputs(
        self,
        stream: DataFrame,
        route_batch: Callable[
            [DataFrame, int], Mapping[AppendTable | UpsertTable, DataFrame]
        ],
        settings: Mapping[str, str] | None = None,
    ) -> None:
        """Cache each micro-batch and write the outputs of ``route_batch(batch_df, batch_id)``."""

        def write_outputs(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                if not write_batch(
                    self.spark, route_batch(batch_df, batch_id), batch_id
                ):
                    write_noop(batch_df)

        self.run(stream, write_outputs, settings)

    def late_watermark_ms(self, batch_id: int) -> int:
        """Return the previous batch's watermark, which Spark uses to drop this batch's late rows."""
        if batch_id == 0:
            return 0
        offset_log = (self.folder / _CHECKPOINT_DIR).read_text(
            f"offsets/{batch_id - 1}"
        )
        return json.loads(offset_log.splitlines()[1])["batchWatermarkMs"]

    def run(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        settings: Mapping[str, str] | None = None,
    ) -> None:
        """Call ``process_batch(batch_df, batch_id)`` per micro-batch, resuming from the checkpoint.

        A batch interrupted by a stop or failure is reprocessed, so ``process_batch`` must be
        idempotent. ``settings`` overrides the Spark configuration for this query only.
        """
        self._require_same_definition()
        checkpoint, num_processed, last_batch_id = self.folder / _CHECKPOINT_DIR, 0, -1

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal num_processed, last_batch_id
            start_time = time.monotonic()
            process_batch(batch_df, batch_id)
            num_processed, last_batch_id = num_processed + 1, batch_id
            _log.info(
                "%s: batch %d took %.1f s",
                self.folder.path,
                last_batch_id,
                time.monotonic() - start_time,
            )

        writer = stream.writeStream.foreachBatch(on_batch)
        writer = writer.option("checkpointLocation", checkpoint.path)
        is_follow_mode = self.options.mode == FOLLOW
        if self.options.stop_after is None:
            writer = (
                writer
                if is_follow_mode or self._replay_grows
                else writer.trigger(availableNow=True)
            )
            with self._running(writer, settings) as query:
                if is_follow_mode and self._has_ended:
                    while not (
                        self._has_ended() or query.awaitTermination(_END_CHECK_SECONDS)
                    ):
                        continue
                    query.processAllAvailable()
                elif self._replay_grows:
                    query.processAllAvailable()
                else:
                    query.awaitTermination()
        while num_processed < (self.options.stop_after or 0):
            # A very long trigger interval lets the query commit one batch and be stopped while idle.
            with self._running(
                writer.trigger(processingTime=_MAX_TRIGGER_INTERVAL), settings
            ) as query:
                while not (query.awaitTermination(0.05) or _is_idle(query)):
                    continue
                if not query.isActive or not (
                    is_follow_mode or query.status["isDataAvailable"]
                ):
                    break
        for staging_dir in self._replays:
            release(
                staging_dir,
                delivered=(
                    last_batch_id + 1
                    if checkpoint.has(f"commits/{last_batch_id}")
                    else last_batch_id
                ),
            )

    @contextmanager
    def _running(
        self, writer: DataStreamWriter, settings: Mapping[str, str] | None
    ) -> Iterator[StreamingQuery]:
        query = self._start(writer, dict(settings or {}))
        try:
            yield query
        finally:
            query.stop()

    def _require_same_definition(self) -> None:
        has_checkpoint = self.folder.has(_CHECKPOINT_DIR)
        if self.folder.claim(inputs=self._inputs, **self._parameters):
            self.folder.make(_CHECKPOINT_DIR)
        elif not has_checkpoint:
            # Batch IDs would restart at 0, and the tables would skip them as already written.
            raise ValueError(
                f"{self.folder.path} has lost its checkpoint; use a new output path"
            )

    def _start(
        self, writer: DataStreamWriter, settings: dict[str, str]
    ) -> StreamingQuery:
        """Start the query with temporary ``settings``; it copies the session config at startup."""
        conf = self.spark.conf
        with _query_start_lock:
            if is_local(self.spark) and conf.get(_SHUFFLE_PARTITIONS, None) is None:
                # Stateful queries cannot coalesce partitions, and 200 is too many for local mode.
                settings[_SHUFFLE_PARTITIONS] = str(
                    self.spark.sparkContext.defaultParallelism
                )
            previous_settings = {name: conf.get(name, None) for name in settings}
            try:
                for name, value in settings.items():
                    conf.set(name, value)
                return writer.start()
            finally:
                for name, value in previous_settings.items():
                    if value is None:
                        conf.unset(name)
                    else:
                        conf.set(name, value)


def _is_idle(query: StreamingQuery) -> bool:
    status = query.status
    return not status["isTriggerActive"] and status["message"].startswith("Waiting")
