"""Tests for the invariants and error bounds of approximate or nondeterministic queries."""

import json
import random
import time
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from tests.support import to_multiset, run_sql, write_rows
from tidegate.jobs.feed_streams import join_by_wall_clock
from tidegate.operators.lag_risk import LagRiskModel
from tidegate.operators.messages import EVENT_COLUMNS
from tidegate.operators.partition_progress import lag_quantiles
from tidegate.operators.partitioning import BalancedPartitioner, find_hot_keys
from tidegate.queries import activity, distribution, joins, late_data, logs
from tidegate.queries.sql_parts import MESSAGES_CTE, floor_to
from tidegate.sources.tables import ACTIONS, feed_paths, load, table_path
from tidegate.streaming.windows import estimate_distinct_count

pytestmark = pytest.mark.concurrent


def test_published_messages_are_compact_json_with_contiguous_offsets(
    spark, awkward_dir
):
    actions_by_seq = {
        row.seq: row for row in load(spark, awkward_dir, "user_actions").collect()
    }
    published = sorted(logs.publish_events_to_log(spark, awkward_dir).collect())
    assert [row.seq for row in published] == sorted(actions_by_seq)
    next_offset = Counter()
    for seq, partition, offset, payload in published:
        source = actions_by_seq[seq]
        event = {
            "action": source.action_name,
            "category": source.category,
            "clientIp": source.client_ip,
            "itemId": source.item_id,
            "ts": source.event_ms,
            "userId": source.user_id,
        }
        non_null_fields = {
            name: value for name, value in event.items() if value is not None
        }
        assert payload == json.dumps(
            non_null_fields, separators=(",", ":"), ensure_ascii=False
        )
        assert offset == next_offset[partition]
        next_offset[partition] += 1


def test_relay_output_matches_published_events(spark, awkward_dir):
    received_df = logs.live_broker_relay(spark, awkward_dir).select(*EVENT_COLUMNS)
    assert to_multiset(received_df) == to_multiset(
        load(spark, awkward_dir, "user_actions").select(*EVENT_COLUMNS)
    )


def test_processing_time_windows_overlap_run_and_count_all_messages(spark, awkward_dir):
    run_start_ms = time.time() * 1000
    window_counts = logs.wall_clock_window_counts(spark, awkward_dir).collect()
    counts_by_user = Counter()
    for user, start, end, event_count in window_counts:
        assert (
            start % 50 == 0
            and end == start + 50
            and run_start_ms < end < time.time() * 1000 + 50
        )
        counts_by_user[user] += event_count
    sql = f"WITH {MESSAGES_CTE} SELECT user_id, count(*) FROM messages WHERE user_id NOTNULL GROUP BY 1"
    assert counts_by_user == dict(run_sql(awkward_dir, sql)[1])


def join_by_timestamp(left_rows, right_rows, window_ms, lower_ms):
    """Join (key, seq, timestamp) rows and return a multiset of (left seq, right seq) pairs."""

    def timestamps_match(left_ms, right_ms):
        if window_ms:
            return left_ms // window_ms == right_ms // window_ms
        return lower_ms <= right_ms - left_ms <= 2

    candidates = product(left_rows, right_rows)
    return to_multiset(
        (a[1], b[1])
        for a, b in candidates
        if a[0] == b[0] and timestamps_match(a[2], b[2])
    )


@pytest.mark.parametrize(
    ("query", "window_ms"),
    [(joins.wall_clock_stream_join, None), (joins.wall_clock_window_join, 20)],
)
def test_processing_time_joins_emit_all_pairs_for_output_timestamps(
    spark, awkward_dir, query, window_ms
):
    pairs = query(spark, awkward_dir).collect()
    left_rows = {(row.feed_key, row.left_seq, row.left_processed_ms) for row in pairs}
    right_rows = {
        (row.feed_key, row.right_seq, row.right_processed_ms) for row in pairs
    }
    actual = to_multiset((row.left_seq, row.right_seq) for row in pairs)
    assert actual == join_by_timestamp(left_rows, right_rows, window_ms, -20) and len(
        actual
    ) > len(left_rows)


@pytest.mark.parametrize("window_ms", [None, 7000])
def test_processing_time_join_matches_reference_on_all_timestamped_rows(
    spark, awkward_dir, new_folder, window_ms
):
    output_dir = str(new_folder())
    input_paths = feed_paths(awkward_dir)
    joined_df = join_by_wall_clock(
        spark, *input_paths, output_dir, window_ms, -9000, 2, keep_stamps=True
    )
    timestamped_df = spark.read.parquet(f"{output_dir}/stamped")
    sides = [
        timestamped_df.filter(col("origin") == side)
        .select("feed_key", "seq", "processed_ms")
        .collect()
        for side in ("left", "right")
    ]
    assert (
        sum(map(len, sides))
        == spark.read.parquet(*input_paths).filter("feed_key IS NOT NULL").count()
    )
    assert to_multiset(joined_df.select("left_seq", "right_seq")) == join_by_timestamp(
        *sides, window_ms, -9000
    )


def test_backlog_is_rate_limited_and_old_timestamped_batches_are_deleted(
    spark, awkward_dir, new_folder
):
    output_dir = new_folder()
    join_by_wall_clock(
        spark, *feed_paths(awkward_dir), str(output_dir), rows_per_second=200
    )
    (batch_dir,) = output_dir.glob("stamped/batch=*")
    agg_exprs = "count(*)", "max(processed_ms) - min(processed_ms)"
    row_count, span_ms = (
        spark.read.parquet(str(batch_dir)).selectExpr(*agg_exprs).first()
    )
    assert span_ms >= 0.8 * 1000 * row_count / 200


def test_lag_quantiles_are_observed_values_within_rank_error(spark, awkward_dir):
    sql = f"""WITH {MESSAGES_CTE} SELECT topic, partition_id, list_sort(list(logged_ms - event_ms))
              FROM messages WHERE event_ms IS NOT NULL GROUP BY topic, partition_id"""
    lags_by_partition = {
        (topic, partition): lags
        for topic, partition, lags in run_sql(awkward_dir, sql)[1]
    }
    estimates = late_data.event_lag_quantiles_approx(spark, awkward_dir).collect()
    assert {row[:2] for row in estimates} == set(lags_by_partition)
    for topic, partition, n, *quantiles in estimates:
        lags = lags_by_partition[topic, partition]
        assert n == len(lags)
        for q, estimate in zip((0.5, 0.95, 0.99), quantiles):
            acceptable_lags = [
                lag
                for rank, lag in enumerate(lags, 1)
                if abs(rank - q * n) <= 0.002 * n + 1
            ]
            assert estimate in acceptable_lags


def test_lag_quantiles_stay_accurate_for_many_large_values(spark):
    n, base_lag_ms = 300_000, 2**60 + 1
    columns = [
        "'t' AS topic",
        "0L AS partition_id",
        "2 * id AS logged_ms",
        f"-{base_lag_ms}L AS event_ms",
    ]
    events_df = spark.range(n, numPartitions=16).selectExpr(*columns)
    quantiles = lag_quantiles(events_df, {"median": 0.5, "tail": 0.99}).first()
    for q, estimate in ((0.5, quantiles.median), (0.99, quantiles.tail)):
        rank, remainder = divmod(estimate - base_lag_ms, 2)
        assert not remainder and abs(rank - q * n) <= 0.002 * n


def test_active_users_are_estimated_for_every_minute(spark, awkward_dir):
    sql = f"""SELECT {floor_to("arrival_ms", 60_000)}, count(*), count(DISTINCT user_id)
              FROM user_actions WHERE user_id IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    estimates = sorted(
        activity.stream_distinct_users_approx(spark, awkward_dir).collect()
    )
    _, exact_counts = run_sql(awkward_dir, sql)
    for estimate, (start, event_count, user_count) in zip(
        estimates, exact_counts, strict=True
    ):
        assert estimate[:2] == (start, event_count)
        assert abs(estimate.user_estimate - user_count) <= max(0.05 * user_count, 2)


@pytest.mark.parametrize("users", [1, 900, 200_000])
def test_distinct_count_estimate_ignores_order_and_duplicates(spark, users):
    unique_df = spark.range(users, numPartitions=1)
    duplicated_df = spark.range(3 * users).select(
        (users - 1 - col("id") % users).alias("id")
    )
    estimates = {
        df.select(estimate_distinct_count("id")).first()[0]
        for df in (unique_df, duplicated_df)
    }
    assert len(estimates) == 1 and abs(estimates.pop() - users) <= 0.03 * users


def assert_balanced(key_assignments, num_partitions):
    key_sizes = defaultdict(list)
    for size, partition in key_assignments:
        key_sizes[partition].append(size)
    assert set(key_sizes) <= set(range(num_partitions))
    loads = [sum(key_sizes[partition]) for partition in range(num_partitions)]
    for partition, partition_load in enumerate(loads):
        assert partition_load - min(loads) <= max(
            min(key_sizes[partition], default=0), 0.01 * sum(loads)
        )


def test_balanced_partitioning_assigns_each_key_to_one_partition(spark, awkward_dir):
    assignments = distribution.balanced_key_partitioning(spark, awkward_dir).collect()
    sql = "SELECT feed_key, count(*) FROM right_feed WHERE feed_key IS NOT NULL GROUP BY ALL"
    assert to_multiset(row[:2] for row in assignments) == to_multiset(
        run_sql(awkward_dir, sql)[1]
    )
    assert_balanced([row[1:] for row in assignments], 16)


def create_skewed_keys_df(spark):
    """Create 60,000 rows with three hot keys (about 33%, 3% and 0.4%) and a nearly unique tail."""
    key_expr = """CASE WHEN id % 3 = 0 THEN -1 WHEN id % 100 IN (1, 2, 3, 4, 5) THEN -2
                  WHEN id % 500 IN (7, 8, 9) THEN -3 ELSE id div 4 END AS key"""
    return spark.range(60_000).selectExpr(key_expr)


def test_partitioner_balances_long_tail_keys(spark):
    skewed_df = create_skewed_keys_df(spark)
    partitioner = BalancedPartitioner.fit(skewed_df, ["key"], 16)
    assert len(partitioner.heavy) == 3
    assert_balanced(
        skewed_df.groupBy("key").count().select("count", partitioner.rule).collect(), 16
    )


def test_finds_hot_keys_in_skewed_data(spark):
    skewed_df = create_skewed_keys_df(spark)
    expected_df = (
        skewed_df.groupBy("key")
        .count()
        .filter("count >= 600")
        .withColumn("total", lit(60_000))
    )
    assert (
        to_multiset(find_hot_keys(skewed_df, "key", 0.01)) == to_multiset(expected_df)
        and expected_df.count() == 2
    )


@pytest.mark.parametrize("events", [300, 30_000])
def test_risk_model_matches_or_beats_baselines_on_holdout(spark, new_folder, events):
    rng = random.Random(1)
    data_dir = str(new_folder())
    slow_probabilities = [rng.betavariate(0.5, 1.5) for _ in range(events // 30)]
    users = [rng.randrange(len(slow_probabilities)) for _ in range(events - 1)]
    lags = [3001 if rng.random() < slow_probabilities[user] else 3000 for user in users]
    user_lags = [*zip(users, lags), (-5, 0)]
    rows = [
        (seq, user, *[None] * 4, seq - lag, seq)
        for seq, (user, lag) in enumerate(user_lags)
    ]
    write_rows(
        table_path(data_dir, "user_actions"), ACTIONS, [*rows, (-1, *[None] * 6, 10**9)]
    )

    predictions = activity.late_event_risk_model(spark, data_dir).collect()
    train_size = events // 2
    holdout = [
        (seq, user, lag > 3000)
        for seq, (user, lag) in enumerate(user_lags)
        if seq >= train_size
    ]
    assert to_multiset(row[:3] for row in predictions) == to_multiset(holdout)
    assert all(0 <= row.risk <= 1 for row in predictions)

    event_counts = Counter(user for user, _ in user_lags[:train_size])
    slow_counts = Counter(user for user, lag in user_lags[:train_size] if lag > 3000)
    base_rate = slow_counts.total() / train_size

    def brier_score(predict):
        return sum((predict(row) - row.was_slow) ** 2 for row in predictions) / len(
            predictions
        )

    smoothed_score = brier_score(
        lambda row: (slow_counts[row.user_id] + 5 * base_rate)
        / (event_counts[row.user_id] + 5)
    )
    assert (
        brier_score(lambda row: row.risk)
        <= smoothed_score + 1e-9
        < brier_score(lambda row: base_rate)
    )


@pytest.mark.parametrize("events", [200, 20_000])
def test_prior_weight_is_tuned_only_when_set_to_none(spark, events):
    train_df = spark.range(events).selectExpr("id % 10 AS key", "id % 2 = 0 AS slow")
    assert LagRiskModel.fit(train_df, "key", "slow").prior_weight == 5
    assert (
        LagRiskModel.fit(train_df, "key", "slow", prior_weight=None).prior_weight == 1
    )
