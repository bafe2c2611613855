"""Jobs that explicitly partition or replicate rows and collect row-count metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull

from tidegate.jobs.common import (
    FEED_KEY_COLUMNS,
    ROW_COUNTER,
    count_window_aggregates,
    read_feeds,
)
from tidegate.operators.count_windows import (
    aggregate_count_windows,
    shift_positions,
    with_positions,
)
from tidegate.operators.counters import Counters, counters_to_df
from tidegate.operators.partitioning import (
    PARTITION_NO,
    REPLICA,
    BalancedPartitioner,
    tasks_per_partition,
    replicate,
    route_to_partitions,
)
from tidegate.operators.routing import all_not_null, union_all
from tidegate.sinks.tables import write_noop, write_table
from tidegate.sources.tables import FEED, NUMBERS, read_table


def sum_replicated_numbers(
    spark: SparkSession,
    numbers: str,
    output: str,
    replicas: int = 4,
    window_size: int = 2,
) -> DataFrame:
    """Replicate the numbers and sum them in count windows, ordered by replica and then ``seq``."""
    numbers_df = read_table(spark, numbers, NUMBERS).filter(all_not_null("num"))
    row_count = numbers_df.count()
    # All replicas have the same order, so sort once before replicating.
    replicated_df = replicate(
        with_positions(numbers_df, [], ["seq"], row_count), replicas
    )
    replicated_df = shift_positions(replicated_df, expr(f"{REPLICA} * {row_count}L"))
    return write_table(
        aggregate_count_windows(
            replicated_df, [], window_size, count_window_aggregates()
        ),
        output,
    )


def replicate_table(
    spark: SparkSession, table: str, output: str, replicas: int = 4
) -> DataFrame:
    """Write a full copy of a table to each of ``replicas`` partition directories."""
    source_df = spark.read.parquet(table)
    num_tasks = tasks_per_partition(source_df, source_df.count())
    routed_df = route_to_partitions(
        replicate(source_df, replicas), col(REPLICA), replicas, num_tasks
    )
    return write_table(routed_df.drop(REPLICA), output, [PARTITION_NO])


def route_rows(
    spark: SparkSession,
    table: str,
    output: str,
    key: str = "num",
    rule: str = "pmod({key}, {partitions})",
    partitions: int = 2,
) -> DataFrame:
    """Write each row with a non-null key to the partition directory selected by ``rule``.

    ``rule`` is a SQL expression template with ``{key}`` and ``{partitions}`` placeholders.
    """
    source_df = spark.read.parquet(table).filter(all_not_null(key))
    partition_expr = expr(rule.format(key=f"`{key}`", partitions=partitions))
    return write_table(
        route_to_partitions(source_df, partition_expr, partitions),
        output,
        [PARTITION_NO],
    )


def balance_feed(
    spark: SparkSession, feed: str, output: str, partitions: int = 16
) -> DataFrame:
    """Write a feed to partition directories of similar size, keeping each key in one partition."""
    feed_df = read_table(spark, feed, FEED).filter(all_not_null(*FEED_KEY_COLUMNS))
    partitioner = BalancedPartitioner.fit(feed_df, FEED_KEY_COLUMNS, partitions)
    num_tasks = tasks_per_partition(feed_df, max(partitioner.loads))
    routed_df = route_to_partitions(feed_df, partitioner.rule, partitions, num_tasks)
    return write_table(routed_df, output, [PARTITION_NO])


def count_replicated_rows(
    spark: SparkSession, numbers: str, replicas: int = 4
) -> DataFrame:
    """Replicate every row to a no-op sink and return the resulting row counter."""
    counters = Counters()
    write_noop(
        counters.count(
            replicate(read_table(spark, numbers, NUMBERS), replicas), ROW_COUNTER
        )
    )
    return counters_to_df(spark, counters.values())


def clean_feeds(spark: SparkSession, inputs: list[str], output: str) -> DataFrame:
    """Write rows with a non-null key and amount, and return read, dropped and written counts."""
    counters = Counters()
    feeds_df = union_all(
        *[
            counters.count(feed_df, ROW_COUNTER)
            for feed_df in read_feeds(spark, *inputs)
        ]
    )
    feeds_df = counters.drop(feeds_df, isnull("feed_key"), "null-keys", "dropped")
    feeds_df = counters.drop(feeds_df, isnull("amount"), "null-amounts", "dropped")
    write_table(counters.count(feeds_df, "written"), output)
    return counters_to_df(spark, counters.values())
