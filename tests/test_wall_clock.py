"""Tests for rate limiting and pipelined micro-batch execution in processing-time joins."""

from itertools import product
from statistics import median

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from tests.support import to_multiset, get_physical_plan, write_rows
from tests.test_open_results import join_by_timestamp
from tidegate.functions.time import wall_clock_ms
from tidegate.jobs import feed_streams
from tidegate.sources import replay
from tidegate.sources.tables import FEED, feed_paths
from tidegate.streaming.job import CATCH_UP, StreamOptions
from tidegate.streaming.wall_clock import join_on_stamps, paced, stamp

# A window covering every timestamp, and its expected pairs when 60 rows with the same join key
# alternate between two feeds.
UNBOUNDED_WINDOW_MS = 10**15
ALL_PAIRS = to_multiset(product(range(0, 60, 2), range(1, 60, 2)))


def test_rows_are_emitted_at_configured_rate(spark):
    rate = 1900 * spark.sparkContext.defaultParallelism
    throttled_df = paced(spark.range(2 * rate), ["id"], rate)
    rows = throttled_df.select("id", spark_partition_id(), wall_clock_ms()).collect()
    ids, partition_ids, timestamps = zip(*rows)
    assert list(ids) == list(range(2 * rate))
    median_ms = median(b - a for a, b in zip(timestamps, timestamps[200:]))
    assert (
        0.85 * rate <= len(set(partition_ids)) * 200 * 1000 / median_ms <= 1.03 * rate
    )


def collect_timestamps_with_delays(spark, every, delay_ms):
    """Collect timestamps from tasks throttled to one row per millisecond, with periodic delays."""
    rate = 1000 * max(spark.sparkContext.defaultParallelism // 2, 1)
    sleep_sql = f"reflect('java.lang.Thread', 'sleep', {delay_ms}L) IS NOT NULL"
    delayed_df = paced(spark.range(2 * rate), ["id"], rate).filter(
        f"id % {every} > 0 OR {sleep_sql}"
    )
    return [ms for (ms,) in delayed_df.select(wall_clock_ms()).collect()]


def test_short_delays_do_not_reduce_throughput(spark):
    timestamps = collect_timestamps_with_delays(spark, every=10, delay_ms=6)
    assert 195 <= median(b - a for a, b in zip(timestamps, timestamps[200:])) <= 235


def test_long_delay_does_not_cause_burst(spark):
    timestamps = collect_timestamps_with_delays(spark, every=500, delay_ms=300)[:1500]
    assert min(b - a for a, b in zip(timestamps, timestamps[100:])) >= 75


def test_tasks_respect_rate_limit_at_startup(spark):
    rate = 1000 * max(spark.sparkContext.defaultParallelism // 2, 1)
    throttled_df = paced(spark.range(rate // 10), ["id"], rate)
    timestamps_df = throttled_df.select(
        spark_partition_id().alias("task"), wall_clock_ms().alias("ms")
    )
    per_row_ms = expr("(max(ms) - min(ms)) / (count(*) - 1)")
    intervals_ms = [
        ms
        for _ in range(5)
        for _, ms in timestamps_df.groupBy("task").agg(per_row_ms).collect()
    ]
    assert median(intervals_ms) >= 0.95


def test_presorted_partitions_split_rate_in_proportion_to_size(spark):
    skewed_df = spark.range(0, 1000, 1, 1).union(spark.range(1000, 4000, 1, 2))
    throttled_df = paced(skewed_df, ["id"], 2000, presorted=True)
    rows = throttled_df.select("id", spark_partition_id(), wall_clock_ms()).collect()
    assert [row.id for row in rows] == list(range(4000))
    for partition_id in {row[1] for row in rows}:
        timestamps = [
            ms for _, row_partition_id, ms in rows if row_partition_id == partition_id
        ]
        median_ms = median(b - a for a, b in zip(timestamps, timestamps[200:]))
        assert 0.97 * 2000 <= len(timestamps) * median_ms / 200 <= 1.15 * 2000


def write_interleaved_feeds(folder, key, arrival_times=range(60)):
    """Write two feeds with alternating rows, each stored in reverse arrival order."""
    rows = [(seq, key, 1, ms) for seq, ms in enumerate(arrival_times)]
    return [
        write_rows(folder / f"{side}.parquet", FEED, rows[side::2][::-1])
        for side in (0, 1)
    ]


def test_replay_emits_in_order_without_extra_shuffle_or_sort(
    spark, new_folder, monkeypatch
):
    plans, arrival_times = [], []

    def stamp_spy(throttled_df, *args):
        plans.append(get_physical_plan(throttled_df))
        timestamped_df = stamp(throttled_df, *args)
        arrival_times.extend(row.arrival_ms for row in timestamped_df.collect())
        return timestamped_df

    monkeypatch.setattr(feed_streams, "stamp", stamp_spy)
    feeds = write_interleaved_feeds(new_folder(), "a")
    feed_streams.join_by_wall_clock(spark, *feeds, str(new_folder()), 20)
    assert not any("Exchange" in plan or "Sort" in plan for plan in plans)
    assert arrival_times == list(range(60))


def test_replay_starts_before_remaining_batches_are_sorted(
    spark, new_folder, monkeypatch
):
    output = new_folder()
    feeds = write_interleaved_feeds(new_folder(), "a")
    sorted_row_counts = []

    def paced_spy(*args, **kwargs):
        files = map(str, output.glob("_replay/**/part-*"))
        sorted_row_counts.append(
            spark.read.parquet(*files).filter("seq IS NOT NULL").count()
        )
        return paced(*args, **kwargs)

    monkeypatch.setattr(feed_streams, "paced", paced_spy)
    options = StreamOptions(batches=3)
    matches_df = feed_streams.join_by_wall_clock(
        spark, *feeds, str(output), UNBOUNDED_WINDOW_MS, options=options
    )
    assert sorted_row_counts == [20, 60, 60]
    assert to_multiset(matches_df.select("left_seq", "right_seq")) == ALL_PAIRS
    assert not list(output.glob("_replay/**/part-*"))


@pytest.mark.parametrize("listed", [False, True])
def test_replay_recovers_from_deferred_sort_failure_without_data_loss(
    spark, new_folder, monkeypatch, listed
):
    job_args = (
        spark,
        *write_interleaved_feeds(new_folder(), "a"),
        str(new_folder()),
        UNBOUNDED_WINDOW_MS,
    )
    write_manifest = replay._write_manifest

    def failing_write_manifest(*args, **kwargs):
        count = write_manifest(*args, **kwargs) if listed or not kwargs else 0
        if kwargs:
            raise OSError("a failure made up for the test")
        return count

    monkeypatch.setattr(replay, "_write_manifest", failing_write_manifest)
    with pytest.raises(StreamingQueryException, match="made up for the test"):
        feed_streams.join_by_wall_clock(*job_args, options=StreamOptions(batches=3))
    monkeypatch.undo()
    feed_streams.join_by_wall_clock(*job_args, options=StreamOptions(stop_after=1))
    matches_df = feed_streams.join_by_wall_clock(*job_args)
    assert to_multiset(matches_df.select("left_seq", "right_seq")) == ALL_PAIRS


@pytest.mark.parametrize("times", [[5] * 60, [None] * 60, [None, None, *range(58)]])
def test_duplicate_and_null_arrival_times_preserve_all_pairs(spark, new_folder, times):
    feeds = write_interleaved_feeds(new_folder(), "a", times)
    output = str(new_folder())
    options = StreamOptions(batches=3)
    matches_df = feed_streams.join_by_wall_clock(
        spark, *feeds, output, UNBOUNDED_WINDOW_MS, options=options
    )
    assert to_multiset(matches_df.select("left_seq", "right_seq")) == ALL_PAIRS


def test_replay_with_null_join_keys_returns_no_pairs(spark, new_folder):
    feeds = write_interleaved_feeds(new_folder(), None)
    assert feed_streams.join_by_wall_clock(
        spark, *feeds, str(new_folder()), 20
    ).isEmpty()


def test_live_feeds_are_sorted_by_arrival_time(spark, new_folder):
    output = new_folder()
    feeds = write_interleaved_feeds(new_folder(), "a")
    feed_streams.join_by_wall_clock(
        spark, *feeds, str(output), options=StreamOptions(CATCH_UP)
    )
    files = sorted(output.glob("stamped/batch=*/part-*"))
    rows = [row for file in files for row in spark.read.parquet(str(file)).collect()]
    assert [row.arrival_ms for row in rows] == list(range(60))


@pytest.mark.parametrize("window_ms", [None, 20])
def test_replay_emits_next_batch_before_join_completes(
    spark, awkward_dir, new_folder, window_ms
):
    output = new_folder()
    feeds = feed_paths(awkward_dir)
    feed_streams.join_by_wall_clock(
        spark, *feeds, str(output), window_ms, rows_per_second=100, keep_stamps=True
    )
    join_completed_ms = (
        min(output.glob("matches/batch=*/_SUCCESS")).stat().st_mtime * 1000
    )
    second_batch_df = spark.read.parquet(str(max(output.glob("stamped/batch=*"))))
    assert second_batch_df.select(F.min("processed_ms")).first()[0] < join_completed_ms


@pytest.mark.parametrize(("window_ms", "failing"), [(None, 1), (7000, 2)])
def test_failed_join_recovers_with_exactly_once_output(
    spark, awkward_dir, new_folder, monkeypatch, window_ms, failing
):
    job_args = spark, *feed_paths(awkward_dir), str(new_folder()), window_ms, -9000
    rows_by_side = {"left": set(), "right": set()}

    def stamp_spy(*args):
        timestamped_df = stamp(*args)
        for row in timestamped_df.collect():
            rows_by_side[row.origin].add((row.feed_key, row.seq, row.processed_ms))
        return timestamped_df

    def failing_join(batch, *args):
        if batch.number == failing:
            raise OSError("a failure made up for the test")
        return join_on_stamps(batch, *args)

    monkeypatch.setattr(feed_streams, "stamp", stamp_spy)
    monkeypatch.setattr(feed_streams, "join_on_stamps", failing_join)
    with pytest.raises(StreamingQueryException, match="made up for the test"):
        feed_streams.join_by_wall_clock(*job_args, options=StreamOptions(batches=3))
    monkeypatch.setattr(feed_streams, "join_on_stamps", join_on_stamps)
    matches_df = feed_streams.join_by_wall_clock(
        *job_args, options=StreamOptions(batches=3)
    )
    keyed_df = spark.read.parquet(*feed_paths(awkward_dir)).filter(
        "feed_key IS NOT NULL"
    )
    assert sum(map(len, rows_by_side.values())) == keyed_df.count()
    expected = join_by_timestamp(*rows_by_side.values(), window_ms, -9000)
    assert to_multiset(matches_df.select("left_seq", "right_seq")) == expected
