"""Writers for result tables. Existing paths raise an error and are never overwritten."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from tidegate.sinks.append import AppendTable
from tidegate.sinks.upsert import UpsertTable

T = TypeVar("T")


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as a new Parquet table and return that table."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_outputs(
    outputs: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write each output to ``output_dir/label`` and return the tables by label."""
    writes = [
        partial(write_table, df, f"{output_dir}/{label}")
        for label, df in outputs.items()
    ]
    spark = next(iter(outputs.values())).sparkSession
    return dict(zip(outputs, run_concurrently(spark, writes)))


def write_partitioned(df: DataFrame, label: Column, output_dir: str) -> DataFrame:
    """Write each row to the partition ``output_dir/output=LABEL`` in one pass, without caching.

    Use this when the data is too expensive to recompute and too large to cache. Returns the rows
    of all partitions, with their label in the ``output`` column.
    """
    return write_table(
        df.withColumn("output", label), output_dir, partition_by=["output"]
    )


def write_batch(
    spark: SparkSession,
    outputs: Mapping[AppendTable | UpsertTable, DataFrame],
    batch_id: int,
) -> bool:
    """Write a batch to each table that has not committed it. Return whether any write occurred."""
    writes = [partial(table.write, df, batch_id) for table, df in outputs.items()]
    return any(run_concurrently(spark, writes))


def write_noop(df: DataFrame) -> None:
    """Force full evaluation of ``df`` and discard the output."""
    df.write.format("noop").mode("append").save()


def run_concurrently(spark: SparkSession, writes: Sequence[Callable[[], T]]) -> list[T]:
    """Run independent writes as concurrent Spark jobs that are cancelled with the caller's jobs."""
    if len(writes) <= 1:
        return [write() for write in writes]
    with ThreadPoolExecutor(len(writes)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
        return [future.result() for future in futures]
