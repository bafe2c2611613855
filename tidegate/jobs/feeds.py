"""Batch jobs that combine feeds of keyed amounts: joins, co-groups, unions and count triggers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tidegate.functions.lists import array_to_string
from tidegate.jobs.common import (
    HAS_KEY_AND_AMOUNT,
    FEED_KEY_COLUMNS,
    PAIR_COLUMNS,
    read_feeds,
)
from tidegate.operators.cogroup import cogroup_windows
from tidegate.operators.count_windows import (
    RetentionPolicy,
    TriggerSums,
    count_trigger_sums,
    count_windows,
)
from tidegate.operators.joins import Interval, interval_join, window_join
from tidegate.operators.routing import connect, require_same_schema, union_all
from tidegate.plans.joins import lookup_join
from tidegate.sinks.tables import run_concurrently, write_table
from tidegate.sources.tables import FEED, KEY_DIMENSION, read_table
from tidegate.storage import materialize


def join_in_windows(
    spark: SparkSession, left: str, right: str, output: str, window_ms: int = 20
) -> DataFrame:
    """Join two feeds on key and tumbling arrival-time window."""
    joined_df = window_join(
        *read_feeds(spark, left, right), FEED_KEY_COLUMNS, "arrival_ms", window_ms
    )
    return write_table(
        joined_df.select(*FEED_KEY_COLUMNS, "window_start", *PAIR_COLUMNS), output
    )


def join_in_interval(
    spark: SparkSession,
    left: str,
    right: str,
    output: str,
    lower_ms: int = -20,
    upper_ms: int = 2,
    include_lower: bool = False,
    include_upper: bool = False,
) -> DataFrame:
    """Join two feeds on key within an arrival-time interval around each left row."""
    interval = Interval(lower_ms, upper_ms, include_lower, include_upper)
    joined_df = interval_join(
        *read_feeds(spark, left, right), FEED_KEY_COLUMNS, "arrival_ms", interval
    )
    return write_table(
        joined_df.select(*FEED_KEY_COLUMNS, *PAIR_COLUMNS, "gap_ms"), output
    )


def cogroup_in_windows(
    spark: SparkSession, left: str, right: str, output: str, window_ms: int = 20
) -> DataFrame:
    """Collect both feeds' amounts per key and window, including groups where one side is empty.

    Writes the lists to ``groups``, which is returned, and their Cartesian products to ``pairs``.
    """
    feeds = read_feeds(spark, left, right)
    groups_df = cogroup_windows(
        *feeds, FEED_KEY_COLUMNS, "arrival_ms", window_ms, ["seq"], ["amount"]
    ).select(
        *FEED_KEY_COLUMNS,
        "window_start",
        array_to_string(col("left_rows.amount")).alias("left_amounts"),
        array_to_string(col("right_rows.amount")).alias("right_amounts"),
        expr("bigint(size(left_rows)) * size(right_rows) AS pair_count"),
    )

    def write_pairs() -> DataFrame:
        # Unlike exploding the arrays, a join spreads a large group's Cartesian product across tasks.
        joined_df = window_join(*feeds, FEED_KEY_COLUMNS, "arrival_ms", window_ms)
        return write_table(
            joined_df.select(*FEED_KEY_COLUMNS, "left_amount", "right_amount"),
            f"{output}/pairs",
        )

    return run_concurrently(
        spark, [lambda: write_table(groups_df, f"{output}/groups"), write_pairs]
    )[0]


def enrich_feed(
    spark: SparkSession, feed: str, dimension: str | DataFrame, output: str
) -> DataFrame:
    """Join a feed to all matching rows of a dimension, which may contain duplicate keys.

    ``dimension`` is a table path or a DataFrame from any source, such as JDBC or a loader.
    """
    if isinstance(dimension, str):
        dimension = read_table(spark, dimension, KEY_DIMENSION)
    else:
        # Materialize so that collecting statistics and joining don't each query the external store.
        dimension = materialize(
            dimension.select(*FEED_KEY_COLUMNS, "dim_value"), "dimension"
        )
    feed_df = (
        read_table(spark, feed, FEED).filter("feed_key IS NOT NULL").drop("arrival_ms")
    )
    enriched_df = lookup_join(feed_df, dimension, FEED_KEY_COLUMNS)
    return write_table(
        enriched_df.select("seq", *FEED_KEY_COLUMNS, "amount", "dim_value"), output
    )


def sum_united_feeds(spark: SparkSession, inputs: list[str], output: str) -> DataFrame:
    """Total the amounts per key over several feeds, refusing feeds whose schemas differ."""
    require_same_schema(*[spark.read.parquet(path) for path in inputs])
    valid_df = union_all(*read_feeds(spark, *inputs)).filter(HAS_KEY_AND_AMOUNT)
    return write_table(
        valid_df.groupBy(*FEED_KEY_COLUMNS).agg(expr("sum(amount) AS total")), output
    )


def sum_connected_feeds(
    spark: SparkSession,
    left: str,
    right: str,
    output: str,
    left_size: int = 1,
    right_size: int = 2,
) -> DataFrame:
    """Sum two feeds using separate count-window sizes and write one table tagged by origin."""

    def sum_count_windows(path: str, window_size: int) -> DataFrame:
        valid_df = read_table(spark, path, FEED).filter(HAS_KEY_AND_AMOUNT)
        return count_windows(
            valid_df,
            FEED_KEY_COLUMNS,
            ["seq"],
            window_size,
            [expr("sum(amount) AS total")],
        )

    tagged_df = connect(
        {
            "input": sum_count_windows(left, left_size),
            "input2": sum_count_windows(right, right_size),
        }
    )
    return write_table(
        tagged_df.select(*FEED_KEY_COLUMNS, "total", "origin", "window_no"), output
    )


def fire_count_trigger(
    spark: SparkSession,
    feed: str,
    output: str,
    every: int = 2,
    purge: bool = True,
    keep_last: int | None = None,
) -> DataFrame:
    """Emit the sum of a key's amounts each time it receives another ``every`` rows.

    With ``purge``, each firing clears the window. ``keep_last`` evicts all but the latest rows.
    """
    trigger_sums = TriggerSums(
        "amount", every, {"total": RetentionPolicy(purge, keep_last)}
    )
    valid_df = read_table(spark, feed, FEED).filter(HAS_KEY_AND_AMOUNT)
    return write_table(
        count_trigger_sums(valid_df, FEED_KEY_COLUMNS, "seq", trigger_sums), output
    )
