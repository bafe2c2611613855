"""Custom partitioning: rule-based routing, replication, and load balancing by key frequency."""

from __future__ import annotations

import heapq
import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, from_json, get, lit, pmod

from tidegate.arguments import require_positive
from tidegate.plans.skew import key_hash, max_task_rows, value_by_hash

PARTITION_NO = "partition_no"
REPLICA = "replica"

# The balancer assigns keys above this fraction of the rows (at most 2000 keys) individually. The
# remaining keys are assigned by hash bucket, each holding well under 1% of the rows.
_HOT_KEY_SHARE = 0.0005
_BUCKETS = 4096

_MIN_TASKS_PER_PARTITION = 2


def route_to_partitions(
    df: DataFrame, rule: Column, partitions: int, lanes: int | None = None
) -> DataFrame:
    """Shuffle each row to the exact partition given by ``rule`` and add ``partition_no``.

    A partition is a group of ``lanes`` consecutive tasks that write one directory. The default is
    always more than one task, so equal keys share a partition but not necessarily a task.
    ``partition_no`` is derived from the task that received the row. The job fails if ``rule``
    is null or out of range.
    """
    require_positive(partitions=partitions, lanes=lanes)
    if lanes is None:
        lanes = tasks_per_partition(df, df.count())
    error_message = f"the routing rule must give a partition from 0 to {partitions - 1}"
    is_valid = f"{PARTITION_NO} >= 0 AND {PARTITION_NO} < {partitions}"
    target = expr(f"if({is_valid}, {PARTITION_NO}, raise_error('{error_message}'))")
    task = target * lanes + pmod(F.hash(*df.columns), lit(lanes))
    routed = df.withColumn(PARTITION_NO, rule).repartitionById(
        partitions * lanes, task.cast("int")
    )
    return routed.withColumn(
        PARTITION_NO, expr(f"int(spark_partition_id() div {lanes})")
    )


def tasks_per_partition(df: DataFrame, partition_rows: int) -> int:
    """Return the number of tasks to use for a partition with ``partition_rows`` rows."""
    return max(
        _MIN_TASKS_PER_PARTITION,
        math.ceil(partition_rows / max_task_rows(df.sparkSession)),
    )


def replicate(df: DataFrame, replicas: int) -> DataFrame:
    """Return ``replicas`` full copies of ``df``, numbered from 0 in the ``replica`` column.

    Rows are replicated locally, without a shuffle. To give each replica its own tasks,
    follow with :func:`route_to_partitions` on the replica column.
    """
    require_positive(replicas=replicas)
    return df.withColumn(REPLICA, expr(f"explode(sequence(0, {replicas - 1}))"))


def find_hot_keys(df: DataFrame, key: str, share: float) -> DataFrame:
    """Return non-null keys in at least ``share`` of rows, with ``row_count`` and ``total_rows``.

    A frequent-items sketch yields at most ``2 / share`` candidates with no false negatives. A
    second pass counts only the candidates, which avoids shuffling all distinct keys.
    """
    if not 0.0002 <= share <= 1:
        raise ValueError(f"share must be from 0.0002 to 1, got {share}")
    keyed = df.select(key).filter(f"`{key}` IS NOT NULL")
    candidates = (
        keyed.freqItems([key], share / 2)
        .toDF("keys")
        .selectExpr("explode(keys) AS _key")
    )
    return (
        keyed.join(broadcast(candidates), expr(f"`{key}` = _key"), "left")
        .groupBy("_key")
        .agg(expr("count(*) AS row_count"))
        .selectExpr(
            "collect_list(struct(_key, row_count)) AS keys",
            "sum(row_count) AS total_rows",
        )
        .selectExpr("inline(keys)", "total_rows")
        .filter(f"_key IS NOT NULL AND row_count >= {share:f} * total_rows")
        .withColumnRenamed("_key", key)
    )


@dataclass(frozen=True)
class BalancedPartitioner:
    """A partitioner that maps each key to one partition and keeps partition sizes nearly equal.

    Its size is bounded regardless of key cardinality, and it also handles unseen keys.
    """

    keys: tuple[str, ...]
    heavy: dict[int, int]
    buckets: list[int]
    loads: list[int]

    @classmethod
    def fit(
        cls, df: DataFrame, keys: Sequence[str], partitions: int
    ) -> BalancedPartitioner:
        """Assign hot keys and hash buckets, largest first, to the least-loaded partition."""
        require_positive(partitions=partitions)
        hot_key_threshold = int(df.count() * _HOT_KEY_SHARE)
        groups = (
            df.groupBy(key_hash(keys).alias("hash"))
            .agg(expr("count(*) AS size"))
            .withColumn("alone", expr(f"size > {hot_key_threshold}"))
            .groupBy("alone", expr(f"if(alone, hash, pmod(hash, {_BUCKETS})) AS unit"))
            .agg(expr("sum(size) AS size"))
            .collect()
        )
        hot_keys = {}
        buckets = [bucket % partitions for bucket in range(_BUCKETS)]
        load_heap = [(0, partition) for partition in range(partitions)]
        for is_hot, group, size in sorted(
            groups, key=lambda row: (-row.size, row.alone, row.unit)
        ):
            load, partition = load_heap[0]
            heapq.heapreplace(load_heap, (load + size, partition))
            (hot_keys if is_hot else buckets)[group] = partition
        loads = [load for load, _ in sorted(load_heap, key=lambda entry: entry[1])]
        return cls(tuple(keys), hot_keys, buckets, loads)

    @property
    def rule(self) -> Column:
        """The expression that maps a row's key to its partition number."""
        buckets = from_json(lit(json.dumps(self.buckets)), "array<int>")
        bucket_partition = get(
            buckets, pmod(key_hash(self.keys), lit(_BUCKETS)).cast("int")
        )
        return value_by_hash(self.keys, self.heavy, bucket_partition)
