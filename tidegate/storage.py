"""Storage utilities for Hadoop-compatible file systems and intermediate tables."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

_JOB_FILE = "_job.json"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Folder:
    """A directory on storage shared by all executors, with basic file operations."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._made_here: set[str] = set()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def _to_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _files(self):
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return self._to_path(self.path).getFileSystem(hadoop_conf)

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._to_path(self.path))

    def has(self, name: str) -> bool:
        """Return whether this directory contains a file or subdirectory called ``name``."""
        return self._files.exists(self._child(name))

    def is_file(self) -> bool:
        """Return whether this path is a file, such as a small single-file table."""
        return self._files.isFile(self._to_path(self.path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching ``pattern``, relative to this directory."""
        depth = pattern.count("/") + 1
        statuses = self._files.globStatus(self._child(pattern)) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def size(self, name: str) -> int:
        """Return the total size of a file or subdirectory in bytes."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def sizes(self, pattern: str) -> dict[str, int]:
        """Map each matching file's URI to its size in bytes, using a single listing."""
        statuses = self._files.globStatus(self._child(pattern)) or []
        return {
            status.getPath().toUri().toString(): status.getLen() for status in statuses
        }

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_json(self, name: str) -> Any:
        """Parse a small JSON file, or return ``None`` if it does not exist."""
        return json.loads(self.read_text(name)) if self.has(name) else None

    def write_json(self, name: str, content: Any) -> None:
        """Atomically create a small JSON file."""
        self.write_text(name, json.dumps(content))

    def claim(self, **parameters) -> bool:
        """Record or validate the job's parameters and return whether this is its first run.

        Stored results and state are only valid for the original parameters, so a mismatch raises
        ``ValueError``.
        """
        current = json.loads(json.dumps(parameters, default=asdict))
        stored = self.read_json(_JOB_FILE)
        if stored is None:
            self.write_json(_JOB_FILE, current)
        elif stored != current:
            raise ValueError(
                f"{self.path} belongs to a job with {stored}, not {current}"
            )
        return stored is None

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, so readers never see a partial write."""
        temp_path = self._child(f".{name}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another run")
        self._made_here.add(name)

    def make(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._files.mkdirs(self._child(name))

    def new_name(self, prefix: str) -> str:
        """Generate a unique subdirectory name and register it as owned by this instance."""
        name = f"{prefix}{uuid.uuid4().hex[:12]}"
        self._made_here.add(name)
        return name

    def discard(self, name: str) -> bool:
        """Delete an entry only if this instance owns it, and return whether it was deleted."""
        if name not in self._made_here:
            return False
        self._made_here.remove(name)
        return self._files.delete(self._child(name), True)

    def clear(self, name: str) -> None:
        """Like :meth:`discard`, but recreate the subdirectory empty after deleting it."""
        if self.discard(name):
            self.make(name)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path inside the shared folder named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidegate-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/tidegate-{sc.applicationId}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared scratch space as Parquet and read it back.

    This truncates lineage in a way that survives executor loss, while preserving column pruning
    and predicate pushdown for downstream reads.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class ScratchSpace:
    """Context manager that holds a computation's intermediate tables and deletes them on exit.

    Writes enable shuffle file cleanup, since a materialized table no longer needs its upstream
    shuffle files.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._folder = Folder(spark, scratch_path(spark, label))
        self._tables: dict[str, DataFrame] = {}

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info) -> None:
        self.release(*self._tables.values())

    def table(self, df: DataFrame, options: dict[str, str] | None = None) -> DataFrame:
        """Like :func:`materialize`, with ``options`` for the Parquet writer."""
        name = self._folder.new_name("table-")
        path = (self._folder / name).path
        with _temporary_setting(df.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
            df.write.options(**(options or {})).parquet(path)
        self._tables[name] = df.sparkSession.read.schema(df.schema).parquet(path)
        return self._tables[name]

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`table`. They must not be read afterwards."""
        for name, table in list(self._tables.items()):
            if any(table is df for df in tables):
                self._folder.discard(name)
                del self._tables[name]


@contextmanager
def _temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value != value:
            spark.conf.set(name, previous_value)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse within a ``with`` block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
