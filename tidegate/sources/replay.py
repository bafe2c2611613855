"""Replay stored tables as bounded streams to backfill streaming jobs."""

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    percentile_approx,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from tidegate.arguments import require_positive
from tidegate.plans.skew import max_task_rows
from tidegate.storage import Folder

END_OF_INPUT = "_end_of_input"
RANGE = "_range"
_MIN_FILE_ROWS = 8000
_ONE_FILE_PER_TASK = ("maxRecordsPerFile", 0)
_PLAN_FILE = "plan.json"
_HEAD_PLAN_FILE = "head.json"
_MANIFEST = "_spark_metadata"

# The head (first micro-batch) must be large enough to keep the stream busy while the remaining
# rows are sorted. The sample only determines its upper bound.
_MIN_HEAD_SHARE = 1 / 6
_HEAD_SAMPLE_ROWS = 10_000


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None,
    **options,
) -> DataFrame:
    """Stream a Parquet file or directory, oldest files first, including files added later."""
    require_positive(files_per_batch=files_per_batch)
    if Folder(spark, path).is_file():
        # Spark only streams directories and globs, so convert the file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(schema).options(**rate_limit, **options).parquet(path)
    )


def replay(
    df: DataFrame,
    order: Sequence[str],
    folder: Folder,
    batches: int,
    max_files: int,
    mark_end: bool = False,
    mark_ranges: bool = False,
) -> DataFrame:
    """Replay ``df`` as a stream whose micro-batches are consecutive ranges sorted by ``order``.

    The data is staged once as range-partitioned files under ``folder`` and reused on restart.
    It is split into ``batches`` micro-batches, or more if one would exceed ``max_files`` full files.
    ``mark_end`` adds an ``END_OF_INPUT`` column that is true in a final, otherwise null sentinel
    row, which tells stateful operators to flush. ``mark_ranges`` adds a ``RANGE`` column with each
    file's partition ID, so order-dependent operators need not split the rows into ranges again.
    """
    require_positive(batches=batches, max_files=max_files)
    spark = df.sparkSession
    rows, order = (
        (_with_end_marker(df), [END_OF_INPUT, *order]) if mark_end else (df, order)
    )
    plan = folder.read_json(_PLAN_FILE) or _stage_batches(
        rows, df.count(), order, folder, batches, max_files
    )
    schema = (rows.withColumn(RANGE, lit(0)) if mark_ranges else rows).schema
    return stream_files(
        spark, (folder / plan["files"]).path, schema, plan["files_per_batch"]
    )


def replay_head_first(
    df: DataFrame, order: Sequence[str], folder: Folder, batches: int, max_files: int
) -> tuple[DataFrame, Callable[[], None] | None]:
    """Like :func:`replay` with ``mark_end``, but return once the first micro-batch is staged.

    Also returns a callback that stages the remaining rows, to be called during that batch. It is
    ``None`` if the replay is short or already staged. ``order`` must begin with an integer column.
    """
    head_plan, row_count = folder.read_json(_HEAD_PLAN_FILE), df.count()
    if not head_plan and batches > 2 and row_count and not folder.has(_PLAN_FILE):
        head_plan = _stage_head(df, row_count, order, folder, batches, max_files)
    if not head_plan:
        return replay(df, order, folder, batches, max_files, mark_end=True), None
    spark = df.sparkSession
    staging_dir = folder / head_plan["files"]
    files_per_batch = head_plan["files_per_batch"]

    def stage_remaining() -> None:
        manifest = staging_dir / _MANIFEST
        if not manifest.has("1"):
            remaining_df = _with_end_marker(
                df.filter(~_at_or_before(order[0], head_plan["bound"]))
            )
            num_ranges = max(
                (batches - 1) * files_per_batch,
                math.ceil(row_count / max_task_rows(spark)),
            )
            remaining_dir = staging_dir / staging_dir.new_name("rest-")
            _write_ranges(
                remaining_df, num_ranges, [END_OF_INPUT, *order], remaining_dir
            )
            _write_manifest(remaining_dir, manifest, entry=1, listed=files_per_batch)
        file_count = files_per_batch + len(manifest.read_text("1").splitlines()[1:])
        folder.write_json(_PLAN_FILE, head_plan | {"file_count": file_count})

    schema = _with_end_marker(df).schema
    stream = stream_files(
        spark, staging_dir.path, schema, files_per_batch, recursiveFileLookup=True
    )
    return stream, None if folder.has(_PLAN_FILE) else stage_remaining


def release(folder: Folder, delivered: int) -> None:
    """Delete the staged files if this run wrote them and ``delivered`` batches cover them all."""
    plan = folder.read_json(_PLAN_FILE)
    if delivered * plan["files_per_batch"] >= plan["file_count"]:
        folder.clear(plan["files"])


def _with_end_marker(df: DataFrame) -> DataFrame:
    marker = df.sparkSession.range(1, numPartitions=1).select(
        lit(True).alias(END_OF_INPUT)
    )
    rows = df.withColumn(END_OF_INPUT, lit(False))
    return rows.unionByName(marker, allowMissingColumns=True)


def _at_or_before(column: str, bound: int) -> Column:
    """Build a predicate for ``column <= bound`` that also matches nulls, which sort first."""
    return isnull(column) | (col(column) <= bound)


def _width(size: int, batches: int, max_files: int) -> int:
    return min(max(size // (batches * _MIN_FILE_ROWS), 1), max_files)


def _write_ranges(
    rows: DataFrame, ranges: int, order: Sequence[str], files: Folder
) -> None:
    rows = rows.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
    rows = rows.withColumn(RANGE, spark_partition_id())
    rows.write.option(*_ONE_FILE_PER_TASK).parquet(files.path)


def _stage_head(
    df: DataFrame,
    size: int,
    order: Sequence[str],
    folder: Folder,
    batches: int,
    max_files: int,
) -> dict | None:
    """Stage only the first micro-batch, unless ties in ``order[0]`` leave no split point."""
    sample = df.select(order[0]).sample(min(_HEAD_SAMPLE_ROWS / size, 1.0), seed=0)
    quantiles = [max(1 / batches, _MIN_HEAD_SHARE), 0.5]
    bound, median = sample.select(percentile_approx(order[0], quantiles)).first()[
        0
    ] or (None, None)
    if bound == median:
        return None
    dir_name = folder.new_name("files-")
    staging_dir = folder / dir_name
    head_df = df.filter(_at_or_before(order[0], bound)).withColumn(
        END_OF_INPUT, lit(False)
    )
    _write_ranges(head_df, _width(size, batches, max_files), order, staging_dir)
    file_count = _write_manifest(staging_dir, staging_dir / _MANIFEST)
    head_plan = {"files": dir_name, "bound": bound, "files_per_batch": file_count}
    folder.write_json(_HEAD_PLAN_FILE, head_plan)
    return head_plan


def _stage_batches(
    rows: DataFrame,
    size: int,
    order: Sequence[str],
    folder: Folder,
    batches: int,
    max_files: int,
) -> dict:
    spark = rows.sparkSession
    target_files_per_batch = _width(size, batches, max_files)
    num_ranges = max(
        batches * target_files_per_batch, math.ceil(size / max_task_rows(spark))
    )
    dir_name = folder.new_name("files-")
    staging_dir = folder / dir_name
    _write_ranges(rows, num_ranges, order, staging_dir)
    file_count = _write_manifest(staging_dir, staging_dir / _MANIFEST)
    files_per_batch = min(target_files_per_batch, max(file_count // batches, 1))
    plan = {
        "files": dir_name,
        "file_count": file_count,
        "files_per_batch": files_per_batch,
    }
    folder.write_json(_PLAN_FILE, plan)
    return plan


def _write_manifest(
    files: Folder, manifest: Folder, entry: int = 0, listed: int = 0
) -> int:
    """Write a manifest in Spark's file sink log format and return the number of files.

    The file source orders files by the modification times in the manifest. Using sequence numbers
    as those times sets the order on any file system without modifying the files. For a later
    ``entry``, numbering continues after the files already ``listed``.
    """
    sizes = files.sizes("part-*")
    sorted_paths = sorted(
        sizes, key=lambda path: int(path.rpartition("/")[2].split("-")[1])
    )
    common_fields = {
        "isDir": False,
        "blockReplication": 1,
        "blockSize": 2**27,
        "action": "add",
    }
    entries = [
        json.dumps(
            {
                "path": path,
                "size": sizes[path],
                "modificationTime": index,
                **common_fields,
            }
        )
        for index, path in enumerate(sorted_paths, listed + 1)
    ]
    manifest.write_text(str(entry), "\n".join(["v1", *entries]))
    return len(entries)
