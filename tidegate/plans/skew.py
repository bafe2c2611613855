"""Skew detection: find keys that are too large for one task, using a bounded sample.

The sample only affects partitioning. Results never depend on it.
"""

import json
import math
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, lit, map_from_entries, when, xxhash64

MIN_TASK_ROWS_SETTING = "spark.tidegate.minTaskRows"
MAX_TASK_ROWS_SETTING = "spark.tidegate.maxTaskRows"
UNSAMPLED_ROWS_SETTING = "spark.tidegate.unsampledRows"

# A hot key is split into slices of a quarter of the target task size, so that uneven slice sizes
# average out. Each slice is represented by SAMPLES_PER_SLICE sampled rows.
SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 12
MAX_SLICES = 32_768

# A small input, such as a micro-batch on a large cluster, gets more than a few tasks only if each
# task has enough rows to justify its overhead.
_FEW_TASKS = 8
_WORTHWHILE_ROWS = 100_000


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns. Without keys, all rows get the same hash."""
    return xxhash64(*keys) if keys else expr("0L")


def hash_is_in(keys: Sequence[str], hashes: Collection[int]) -> Column:
    """Return a predicate matching rows whose key hash is in ``hashes``."""
    if not keys:
        return lit(bool(hashes))
    columns = ", ".join(f"`{key}`" for key in keys)
    return expr(
        f"xxhash64({columns}) IN ({', '.join(f'{value}L' for value in hashes)})"
    )


def value_by_hash(
    keys: Sequence[str], values: Mapping[int, int], default: Column
) -> Column:
    """Look up a row's key hash in ``values``, or use ``default``. List frequent keys first."""
    if not values:
        return default
    entries = json.dumps([{"hash": h, "value": value} for h, value in values.items()])
    lookup = map_from_entries(
        from_json(lit(entries), "array<struct<hash:bigint,value:int>>")
    )
    return when(hash_is_in(keys, values), lookup[key_hash(keys)]).otherwise(default)


def max_task_rows(spark: SparkSession) -> int:
    """Return the per-task row limit for a single key or routed partition."""
    return int(spark.conf.get(MAX_TASK_ROWS_SETTING, "4000000"))


def _unsampled_rows(spark: SparkSession) -> int:
    """Return the input size up to which processing any key in one task is faster than sampling."""
    return min(
        int(spark.conf.get(UNSAMPLED_ROWS_SETTING, "100000")), max_task_rows(spark)
    )


def target_rows_per_task(df: DataFrame, row_count: int) -> float:
    """Return the target maximum number of rows per task when shuffling ``row_count`` rows."""
    conf = df.sparkSession.conf
    rows_per_partition = row_count / int(conf.get("spark.sql.shuffle.partitions"))
    target_rows = max(rows_per_partition, min(row_count / _FEW_TASKS, _WORTHWHILE_ROWS))
    min_rows = int(conf.get(MIN_TASK_ROWS_SETTING, "1000"))
    return max(min(target_rows, max_task_rows(df.sparkSession)), min_rows)


def task_count(df: DataFrame, row_count: int) -> int:
    """Return the number of tasks to use for ``row_count`` rows."""
    return max(1, math.ceil(row_count / target_rows_per_task(df, row_count)))


def find_hot_key_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], row_count: int
) -> dict[int, list[tuple]]:
    """Map the hash of each key above the target task size to its slice boundaries in ``order``.

    ``row_count`` is the size of ``df`` or an upper bound on it. At most about ``MAX_SLICES`` times
    ``SAMPLES_PER_SLICE`` narrow rows are collected to the driver, however large ``df`` is.
    """
    target_rows = max(
        target_rows_per_task(df, row_count), row_count * SLICES_PER_TASK / MAX_SLICES
    )
    if (
        row_count <= target_rows
        or keys
        and row_count <= _unsampled_rows(df.sparkSession)
    ):
        return {}
    rows_per_slice = target_rows / SLICES_PER_TASK
    fraction = min(1.0, SAMPLES_PER_SLICE / rows_per_slice)
    stride = max(1, int(rows_per_slice * fraction))

    samples_by_hash = defaultdict(list)
    for h, *sort_key in (
        df.select(key_hash(keys), *order).sample(fraction, seed=0).collect()
    ):
        if None not in sort_key:
            samples_by_hash[h].append(tuple(sort_key))
    return {
        h: sorted(samples)[stride::stride]
        for h, samples in samples_by_hash.items()
        if len(samples) > max(target_rows * fraction, stride)
    }
