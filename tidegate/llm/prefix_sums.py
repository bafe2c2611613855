"""Global prefix sums in any sort order, without a single-partition window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, spark_partition_id

from tidegate.storage import ScratchSpace

_RANGE_COLUMN = "_range"
_CARRY_COLUMN = "_carried"


def with_exclusive_prefix_sum(
    df: DataFrame,
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
    scratch: ScratchSpace,
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over all preceding rows when sorted by ``order_by``.

    Rows are range-partitioned and then materialized, because Spark picks the range boundaries by
    sampling. Each partition adds the total of all preceding partitions to its local running sum.
    Only those totals, one per shuffle partition, are processed in a single task and broadcast.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = scratch.table(
        df.repartitionByRange(*order_by).withColumn(_RANGE_COLUMN, spark_partition_id())
    )

    def sum_preceding(column: Column, window) -> Column:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(column).over(preceding_rows), lit(0))

    totals = partitioned.groupBy(_RANGE_COLUMN).agg(F.sum(value).alias("total"))
    global_window = Window.partitionBy(col(_RANGE_COLUMN) >= 0).orderBy(_RANGE_COLUMN)
    offsets = totals.select(
        _RANGE_COLUMN, sum_preceding(col("total"), global_window).alias(_CARRY_COLUMN)
    )
    local_sum = sum_preceding(
        value, Window.partitionBy(_RANGE_COLUMN).orderBy(*order_by)
    )
    return (
        partitioned.repartitionById(n_partitions, _RANGE_COLUMN)
        .join(broadcast(offsets), _RANGE_COLUMN)
        .withColumn(output_col, local_sum + col(_CARRY_COLUMN))
        .drop(_RANGE_COLUMN, _CARRY_COLUMN)
    )
