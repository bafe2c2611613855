"""Tests for the edge cases and physical plans of individual operators."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, spark_partition_id

from tests.support import (
    to_multiset,
    create_df,
    get_physical_plan,
    create_session_with_conf,
)
from tidegate.functions.time import (
    EARLIEST_MS,
    LATEST_MS,
    shift_time,
    window_end,
    window_start,
)
from tidegate.operators.count_windows import RetentionPolicy, TriggerSums
from tidegate.operators.counters import Counters
from tidegate.operators.deadlines import classify_by_deadlines, sweep_policies
from tidegate.operators.joins import Interval, find_interval_unmatched
from tidegate.operators.linking import linked_groups
from tidegate.operators.panes import (
    closing_watermarks,
    searched_closing_watermarks,
    window_panes,
)
from tidegate.operators.partition_watermark import covering_minimum
from tidegate.operators.partitioning import replicate, route_to_partitions
from tidegate.operators.routing import split_outputs
from tidegate.operators.scans import running_count, scan
from tidegate.operators.watermarks import LatenessPolicy, classify_lateness
from tidegate.plans.joins import BROADCAST_BYTES_SETTING
from tidegate.queries import late_data, windows
from tidegate.sinks.tables import write_noop
from tidegate.sources.tables import FEED
from tidegate.storage import materialize
from tidegate.streaming.job import StreamOptions

EVENTS_SCHEMA = "seq bigint, user_id bigint, event_ms bigint"
POLICIES = [
    LatenessPolicy(*ms) for ms in [(10, 0, 0), (10, 35, 7), (1, 3, 50), (1000, 0, 5000)]
]


@pytest.mark.concurrent
def test_time_arithmetic_floors_and_saturates(spark):
    def clamp(value):
        return min(max(value, EARLIEST_MS), LATEST_MS)

    timestamps = [
        EARLIEST_MS,
        EARLIEST_MS + 4000,
        -4001,
        -4000,
        -1,
        0,
        3999,
        4000,
        LATEST_MS,
    ]
    df = create_df(spark, "t bigint", [(t,) for t in (*timestamps, None)])
    columns = [
        window_start("t", 4000),
        window_end("t", 4000),
        shift_time("t", 9),
        shift_time("t", -9),
    ]
    unclamped = [
        (t // 4000 * 4000, t // 4000 * 4000 + 4000, t + 9, t - 9) for t in timestamps
    ]
    assert to_multiset(df.select(*columns)) == to_multiset(
        [*[map(clamp, row) for row in unclamped], [None] * 4]
    )


def compute_expected_panes(events, policy):
    panes, counts, pane_indexes, watermark = [], {}, {}, None
    for _, user, event_ms in events:
        start = event_ms // policy.window_ms * policy.window_ms
        window = (user, start, start + policy.window_ms)
        overdue_ms = -1 if watermark is None else watermark - (window[2] - 1)
        if overdue_ms < policy.lateness_ms:
            counts[window] = counts.get(window, 0) + 1
        if 0 <= overdue_ms < policy.lateness_ms:
            pane_indexes[window] = pane_indexes.get(window, 0) + 1
            panes.append((*window, pane_indexes[window], counts[window], watermark))
        watermark = max(
            x for x in (watermark, event_ms - policy.delay_ms - 1) if x is not None
        )
        for closed_window in [
            w for w in counts if w not in pane_indexes and w[2] - 1 <= watermark
        ]:
            pane_indexes[closed_window] = 0
            panes.append((*closed_window, 0, counts[closed_window], watermark))
    return panes + [(*w, 0, counts[w], None) for w in counts if w not in pane_indexes]


def generate_out_of_order_events():
    rng = random.Random(0)
    events = []
    arrival_ms = -1200
    for seq in range(300):
        arrival_ms += rng.choice([0, 1, 1, 2, 5] * 8 + [200])
        events.append(
            (
                seq,
                rng.choice([1, 1, 2]),
                arrival_ms - rng.choice([0, 0, 3, 20, 45, 60, 900]),
            )
        )
    return events


@pytest.mark.concurrent
@pytest.mark.parametrize("policy", POLICIES)
@pytest.mark.parametrize("broadcast_bytes", [100, 10**6])
def test_deadline_classification_matches_watermark_classification(
    spark, policy, broadcast_bytes
):
    session = create_session_with_conf(
        spark, {BROADCAST_BYTES_SETTING: str(broadcast_bytes)}
    )
    events_df = create_df(
        session, EVENTS_SCHEMA, [(-1, 1, EARLIEST_MS), *generate_out_of_order_events()]
    )
    classified_df = classify_by_deadlines(events_df, "event_ms", "seq", policy)
    assert ("Window" in get_physical_plan(classified_df)) == (broadcast_bytes == 100)
    expected_df = classify_lateness(events_df, "event_ms", ["seq"], policy)
    assert to_multiset(classified_df) == to_multiset(
        expected_df.select(*classified_df.columns)
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("policy", POLICIES)
@pytest.mark.parametrize("closings", [closing_watermarks, searched_closing_watermarks])
def test_panes_match_row_by_row_reference(spark, policy, closings):
    events = generate_out_of_order_events()
    classified_df = classify_lateness(
        create_df(spark, EVENTS_SCHEMA, events), "event_ms", ["seq"], policy
    )
    materialized_df = materialize(classified_df, "classified")
    panes_df = window_panes(
        materialized_df,
        ["user_id"],
        ["seq"],
        policy,
        closings(materialized_df, "event_ms", policy),
    )
    assert to_multiset(panes_df) == to_multiset(compute_expected_panes(events, policy))


@pytest.mark.concurrent
def test_extreme_event_times_are_classified_without_overflow(spark):
    events_df = create_df(
        spark,
        EVENTS_SCHEMA,
        [(0, 1, EARLIEST_MS), (1, 1, LATEST_MS), (2, 1, EARLIEST_MS)],
    )
    classified_df = classify_lateness(
        events_df, "event_ms", ["seq"], LatenessPolicy(4000, 3000, 5000)
    )
    lateness_classes = [row.lateness for row in sorted(classified_df.collect())]
    assert lateness_classes == ["on_time", "on_time", "too_late"]


@pytest.mark.concurrent
def test_sweep_returns_every_policy_for_empty_input(spark):
    sweep_df = sweep_policies(
        create_df(spark, EVENTS_SCHEMA, []), "event_ms", "seq", 4000, [0, 5], [7]
    )
    assert to_multiset(sweep_df) == to_multiset([(0, 7, 0, 0, 0), (5, 7, 0, 0, 0)])


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "bounds", [(0, 0), (3, 9), (-7, -2, False, True), (4, 4, False, False)]
)
def test_finds_unmatched_rows_on_both_sides_of_interval_join(spark, bounds):
    rng = random.Random(0)
    interval = Interval(*bounds)
    left, right = [
        [(seq, "k", 0, rng.randint(-90, 90)) for seq in range(30)] for _ in range(2)
    ]
    pairs = [
        (a, b)
        for a in left
        for b in right
        if interval.first <= b[3] - a[3] <= interval.last
    ]
    expected = [
        (side, row[0])
        for side_index, (side, rows) in enumerate((("left", left), ("right", right)))
        for row in rows
        if all(row != pair[side_index] for pair in pairs)
    ]
    feed_dfs = create_df(spark, FEED, left), create_df(spark, FEED, right)
    unmatched_df = find_interval_unmatched(
        *feed_dfs, ["feed_key"], "arrival_ms", interval
    )
    assert to_multiset(unmatched_df.select("side", "seq")) == to_multiset(expected)


@pytest.mark.concurrent
def test_connected_components_merge_long_chains_across_partitions(spark):
    rng = random.Random(0)
    chain = rng.sample(range(-500, 500), 120)
    edges = [
        (user, f"link {i + step}") for i, user in enumerate(chain) for step in (0, 1)
    ]
    edges += [(user, "gateway") for user in range(1000, 1100)] * 2
    edges += [(2000, None), (2001, None), (None, "gateway"), (None, "link 0")]
    session = create_session_with_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    components_df = linked_groups(
        create_df(session, "user bigint, address string", edges), "user", "address"
    )
    expected = [(user, min(chain), 120) for user in chain]
    expected += [(user, 1000, 100) for user in range(1000, 1100)]
    assert to_multiset(components_df) == to_multiset(
        [*expected, (2000, 2000, 1), (2001, 2001, 1)]
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("lanes", [1, 3])
def test_each_replica_is_routed_to_dedicated_partitions(spark, lanes):
    routed_df = route_to_partitions(
        replicate(spark.range(90), 4), col("replica"), 4, lanes
    )
    rows = routed_df.withColumn("task", spark_partition_id()).collect()
    expected = [
        (row_id, replica, replica) for row_id in range(90) for replica in range(4)
    ]
    assert to_multiset(row[:3] for row in rows) == to_multiset(expected)
    assert {(row.task, row.replica) for row in rows} == {
        (t, t // lanes) for t in range(4 * lanes)
    }


@pytest.mark.concurrent
def test_routing_to_out_of_range_partition_raises(spark):
    with pytest.raises(SparkRuntimeException, match="routing rule"):
        route_to_partitions(spark.range(3), col("id"), 2).collect()


@pytest.mark.concurrent
def test_each_row_is_routed_to_exactly_one_output(spark):
    input_df = create_df(spark, "n int", [(1,), (5,), (9,), (None,)])
    outputs = split_outputs(
        input_df, {"low": col("n") < 3, "middle": col("n") < 7}, "rest"
    )
    expected = {
        "low": to_multiset([(1,)]),
        "middle": to_multiset([(5,)]),
        "rest": to_multiset([(9,), (None,)]),
    }
    assert {name: to_multiset(df) for name, df in outputs.items()} == expected


@pytest.mark.concurrent
@pytest.mark.parametrize("rows", [0, 10])
def test_counters_merge_by_name_and_report_zero(spark, rows):
    counters = Counters()
    counted_df = counters.count(spark.range(rows), "seen")
    write_noop(
        counters.count(counters.drop(counted_df, col("id") >= 7, "dropped"), "seen")
    )
    assert counters.values() == {
        "seen": rows + min(rows, 7),
        "dropped": max(rows - 7, 0),
    }


def inject_first_attempt_failure(df):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    return df.mapInArrow(fail_first_attempt, df.schema)


@pytest.mark.concurrent
def test_task_retries_do_not_affect_counters_or_running_aggregates(spark):
    counters = Counters()
    write_noop(
        inject_first_attempt_failure(
            counters.count(spark.range(100, numPartitions=2), "seen")
        )
    )
    assert counters.values() == {"seen": 100}
    df = inject_first_attempt_failure(spark.range(100, numPartitions=2))
    numbered_df = scan(df, [], ["id"], {"place": running_count()}, rows=100)
    assert to_multiset(numbered_df) == to_multiset(
        (row_id, row_id + 1) for row_id in range(100)
    )


@pytest.mark.concurrent
def test_window_counts_use_column_pruning_pushdown_and_partial_aggregation(
    spark, awkward_dir
):
    plan = get_physical_plan(windows.event_time_window_counts(spark, awkward_dir))
    assert "ReadSchema: struct<user_id:bigint,event_ms:bigint>" in plan
    assert "IsNotNull(user_id)" in plan and "partial_count" in plan
    assert plan.count("Exchange") == 1


@pytest.mark.concurrent
def test_global_ordering_avoids_single_partition_and_python_udfs(spark, awkward_dir):
    classified_df = late_data.row_watermark_classes(spark, awkward_dir)
    assert "Python" not in get_physical_plan(
        classified_df
    ) and "Arrow" not in get_physical_plan(classified_df)
    partition_sizes = Counter(
        row[-1] for row in classified_df.select("*", spark_partition_id()).collect()
    )
    assert (
        len(partition_sizes) == 8
        and max(partition_sizes.values()) < partition_sizes.total() / 5
    )


@pytest.mark.concurrent
def test_custom_aggregates_and_rankings_reduce_rows_before_shuffle(spark, awkward_dir):
    assert "partial_min" in get_physical_plan(
        windows.window_mergeable_stats(spark, awkward_dir)
    )
    assert "row_number(), 3, Partial" in get_physical_plan(
        windows.window_top_items(spark, awkward_dir)
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 40), st.integers(EARLIEST_MS, LATEST_MS)), min_size=1
    )
)
def test_covering_minimum(intervals):
    size = len(intervals)
    lengths = [min(length, size - start) for start, (length, _) in enumerate(intervals)]
    values = [value for _, value in intervals]
    covering_values = [
        [values[i] for i in range(pos + 1) if i + lengths[i] > pos]
        for pos in range(size)
    ]
    assert list(covering_minimum(np.array(lengths), np.array(values))) == list(
        map(min, covering_values)
    )


@pytest.mark.parametrize(
    "build",
    [
        lambda: LatenessPolicy(0),
        lambda: LatenessPolicy(5, delay_ms=-1),
        lambda: Interval(2, 1),
        lambda: RetentionPolicy(keep_last=0),
        lambda: TriggerSums("amount", 0, {}),
        lambda: StreamOptions(mode="sometimes"),
        lambda: StreamOptions(stop_after=0),
    ],
)
def test_rejects_invalid_parameters(build):
    with pytest.raises(ValueError):
        build()
