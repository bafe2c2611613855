"""Equi-joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructField,
    StructType,
)

from tidegate.plans.skew import (
    find_hot_key_boundaries,
    key_hash,
    task_count,
    value_by_hash,
)

BROADCAST_BYTES_SETTING = "spark.tidegate.broadcastBytes"
_SALT = "_salt"
_FIELD_BYTES = 16


def _broadcast_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(64 * 2**20)))


def max_broadcast_rows(spark: SparkSession, fields: int) -> int:
    """Return the maximum number of rows to broadcast, given ``fields`` numeric fields per row."""
    return min(_broadcast_bytes(spark) // (_FIELD_BYTES * fields), 2**30)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the uncompressed size of ``df`` is within ``spark.tidegate.broadcastBytes``."""
    limit = _broadcast_bytes(df.sparkSession)
    row_bytes = " + ".join(_field_bytes(field) for field in df.schema)
    return df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0] <= limit


def has_fixed_size(data_type: DataType) -> bool:
    """Return whether the type is fixed-width, so that a row count bounds the size in bytes."""
    if isinstance(data_type, StructType):
        return all(has_fixed_size(field.dataType) for field in data_type)
    return isinstance(data_type, AtomicType) and not isinstance(
        data_type, (StringType, BinaryType)
    )


def _field_bytes(field: StructField) -> str:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"{_FIELD_BYTES}L + coalesce(octet_length(`{field.name}`), 0)"
    if isinstance(field.dataType, AtomicType):
        return f"{_FIELD_BYTES}L"
    # Estimate nested values from their JSON length: eight bytes take at least two characters.
    return f"{_FIELD_BYTES}L + 4L * coalesce(octet_length(to_json(`{field.name}`)), 0)"


def require_same_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> None:
    """Raise if the join key types differ, since equal keys could then hash differently."""
    if left.select(*keys).dtypes != right.select(*keys).dtypes:
        raise ValueError(
            f"the keys {list(keys)} must have the same types on both sides"
        )


def salted_join(
    facts: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_count: int | None = None,
) -> DataFrame:
    """Run an inner or left shuffle join, salting the hot keys of ``facts`` across multiple tasks.

    Only the rows of ``other`` with a hot key are replicated, once per salt. ``row_count`` is the
    size of ``facts`` or an upper bound, if known.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is 'inner' or 'left', not {how!r}")
    require_same_key_types(facts, other, keys)
    row_count = facts.count() if row_count is None else row_count
    boundaries = find_hot_key_boundaries(facts, keys, (), row_count)
    if not boundaries:
        return facts.join(other, list(keys), how)

    num_tasks = task_count(facts, row_count)
    hashes_by_frequency = sorted(boundaries, key=lambda h: -len(boundaries[h]))
    salt_counts = {
        h: min(len(boundaries[h]) + 1, num_tasks) for h in hashes_by_frequency
    }
    num_salts = value_by_hash(keys, salt_counts, lit(1))

    def repartition_by_salt(df: DataFrame, salt: Column) -> DataFrame:
        # Assign a key's salts to consecutive partitions; hashing them would cause collisions.
        task_id = pmod(
            pmod(key_hash(keys), lit(num_tasks)) + col(_SALT), lit(num_tasks)
        )
        salted = df.withColumn(_SALT, salt).withColumn(_SALT, task_id.cast("int"))
        return salted.repartitionById(num_tasks, col(_SALT))

    salted_facts = repartition_by_salt(facts, pmod(F.hash(*facts.columns), num_salts))
    replicated = repartition_by_salt(other, explode(sequence(lit(0), num_salts - 1)))
    # Spark's size estimate ignores the replication, so force a sort-merge join over a broadcast.
    return salted_facts.join(replicated.hint("merge"), [*keys, _SALT], how).drop(_SALT)


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if the measured size of ``lookup`` allows it, otherwise a salted join.

    A stream cannot be sampled for hot keys; to salt one, join each of its micro-batches.
    """
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), list(keys), how)
    if facts.isStreaming:
        return facts.join(lookup, list(keys), how)
    return salted_join(facts, lookup, keys, how)
