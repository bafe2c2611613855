"""Queries for replication, explicit partitioning, hot keys and job-wide counters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tidegate.jobs import distribution as jobs
from tidegate.operators.partitioning import find_hot_keys
from tidegate.operators.routing import union_all
from tidegate.queries.sql_parts import BOTH_FEEDS_CTE
from tidegate.sources.tables import feed_paths, load_feeds, table_path
from tidegate.storage import scratch_path


def broadcast_pair_sums_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate four replicas of the number feed and sum them in two-row count windows."""
    feed_path = table_path(data_dir, "number_feed")
    output = scratch_path(spark, "replicated-sums")
    sums = jobs.sum_replicated_numbers(
        spark, feed_path, output, replicas=4, window_size=2
    )
    return sums.withColumnRenamed("last_seq", "second_seq")


REPLICATED_PAIR_SUMS_SQL = """
SELECT (n + 1) // 2 AS window_no, arg_min(seq, n) AS first_seq, arg_max(seq, n) AS second_seq,
       sum(num)::BIGINT AS total
FROM (SELECT *, row_number() OVER (ORDER BY copy_no, seq) AS n
      FROM (SELECT *, unnest(range(4)) AS copy_no FROM number_feed WHERE num IS NOT NULL))
GROUP BY ALL"""


def replica_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the number feed to four partitions and return the row count and total of each."""
    feed_path = table_path(data_dir, "number_feed")
    output = scratch_path(spark, "replicas")
    replicas = jobs.replicate_table(spark, feed_path, output, replicas=4).groupBy(
        "partition_no"
    )
    return replicas.agg(expr("count(*) AS row_count"), expr("sum(num) AS total"))


REPLICA_CONTENTS_SQL = """
SELECT unnest([0, 1, 2, 3]) AS partition_no, count(*) AS row_count, sum(num)::BIGINT AS total
FROM number_feed HAVING count(*) > 0"""


def parity_partition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each number with its assigned partition: 0 if even, 1 if odd."""
    feed_path = table_path(data_dir, "number_feed")
    return jobs.route_rows(
        spark, feed_path, scratch_path(spark, "parities"), key="num", partitions=2
    )


PARITY_PARTITIONS_SQL = """
SELECT seq, num, abs(num % 2)::INT AS partition_no FROM number_feed WHERE num IS NOT NULL"""


def row_counter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows across four replicas of the number feed using a job-wide counter."""
    return jobs.count_replicated_rows(
        spark, table_path(data_dir, "number_feed"), replicas=4
    )


REPLICATED_ROW_COUNT_SQL = """
SELECT 'num-lines' AS counter_name, 4 * count(*) AS counter_value FROM number_feed"""


def named_counters_across_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both feeds, drop incomplete rows, write the rest and return the job's counters."""
    return jobs.clean_feeds(
        spark, list(feed_paths(data_dir)), scratch_path(spark, "clean-feeds")
    )


CLEANING_COUNTERS_SQL = f"""
WITH {BOTH_FEEDS_CTE},
counters AS (
    SELECT count(*) AS "num-lines", count(*) FILTER (feed_key IS NULL) AS "null-keys",
           count(*) FILTER (feed_key IS NOT NULL AND amount IS NULL) AS "null-amounts",
           count(*) FILTER (feed_key IS NULL OR amount IS NULL) AS dropped,
           count(*) FILTER (feed_key IS NOT NULL AND amount IS NOT NULL) AS written
    FROM both_feeds)
SELECT * FROM counters UNPIVOT (counter_value FOR counter_name IN (COLUMNS(*)))"""


def hot_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that account for at least 1% of the rows across both feeds."""
    combined_feeds = union_all(*load_feeds(spark, data_dir))
    return find_hot_keys(combined_feeds, "feed_key", share=0.01).withColumnRenamed(
        "row_count", "row_estimate"
    )


HOT_KEYS_SQL = f"""
WITH {BOTH_FEEDS_CTE}
SELECT feed_key, count(*) AS row_estimate, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM both_feeds WHERE feed_key IS NOT NULL GROUP BY feed_key
QUALIFY 100 * row_estimate >= total_rows"""


def balanced_key_partitioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the right feed across 16 partitions and return row counts per key and partition."""
    feed_path = table_path(data_dir, "right_feed")
    partitioned = jobs.balance_feed(
        spark, feed_path, scratch_path(spark, "balanced-feed"), partitions=16
    )
    row_counts = partitioned.groupBy("feed_key", "partition_no").agg(
        expr("count(*) AS row_count")
    )
    return row_counts.select("feed_key", "row_count", "partition_no")
