"""Test that jobs using Spark's built-in watermark account for every row under any arrival pattern."""

import os
import random
import time
from dataclasses import replace

import pytest

from tests.support import to_multiset, write_rows
from tidegate.jobs import activity, feed_streams, late_data
from tidegate.sources.tables import ACTIONS, FEED
from tidegate.streaming.job import CATCH_UP, StreamOptions

pytestmark = pytest.mark.concurrent

CATCH_UP_OPTIONS = StreamOptions(mode=CATCH_UP)
ONE_FILE_PER_BATCH_OPTIONS = replace(CATCH_UP_OPTIONS, files_per_batch=1)

# A present-day timestamp in microseconds instead of milliseconds, as a faulty producer might send.
FAR_FUTURE_TIMESTAMP = 1_741_993_200_000_000


def actions(timestamps) -> list[tuple]:
    return [(ts, 1, None, None, None, "view", ts, ts) for ts in timestamps]


def write_files_in_order(folder, schema, rows_by_file) -> str:
    for i, rows in enumerate(rows_by_file):
        path = write_rows(folder / f"{i}.parquet", schema, rows)
        os.utime(path, (time.time() - 100 + i,) * 2)
    return str(folder)


@pytest.mark.parametrize(
    "job", [activity.roll_up_activity, late_data.append_closed_windows]
)
@pytest.mark.parametrize("files", [4, 32])
def test_counts_entire_backlog_regardless_of_file_count(spark, new_folder, job, files):
    folder = new_folder()
    rows = actions([*range(0, 320_000, 1000), 10**7])
    random.Random(0).shuffle(rows)
    input_dir = write_files_in_order(
        folder / "in", ACTIONS, [rows[i::files] for i in range(files)]
    )
    counts_df = job(spark, input_dir, f"{folder}/out", options=CATCH_UP_OPTIONS)
    assert counts_df.selectExpr("sum(event_count)").first()[0] == 320


@pytest.mark.parametrize(
    "job",
    [activity.roll_up_activity, activity.estimate_active_users, activity.close_visits],
)
def test_input_count_equals_aggregated_plus_pending_plus_late_rows(
    spark, new_folder, job
):
    folder, pending_ts = new_folder(), 10**7
    boundary_timestamps = [119_999, 120_000, 179_999, 180_000, 180_001]
    rows_by_file = [
        actions([5, 180_001, FAR_FUTURE_TIMESTAMP]),
        actions([6]),
        actions([7, *boundary_timestamps, pending_ts]),
    ]
    input_dir = write_files_in_order(folder / "in", ACTIONS, rows_by_file)
    aggregates = job(
        spark, input_dir, f"{folder}/out", options=ONE_FILE_PER_BATCH_OPTIONS
    ).collect()
    late_timestamps = [
        row.arrival_ms for row in spark.read.parquet(f"{folder}/out/late").collect()
    ]
    assert {7, FAR_FUTURE_TIMESTAMP} < set(late_timestamps)
    assert sum(row.event_count for row in aggregates) + 1 + len(late_timestamps) == sum(
        map(len, rows_by_file)
    )


@pytest.mark.parametrize(
    "join",
    [feed_streams.join_streams_in_windows, feed_streams.join_streams_in_interval],
)
def test_stream_join_rows_are_matched_or_routed_to_late_output(spark, new_folder, join):
    folder = new_folder()
    timestamps_by_file = [[1, 101], [2], [3, 99, 100, 102, 119, 120]]
    rows_by_file = [
        [(ts, f"key {ts}", 0, ts) for ts in timestamps]
        for timestamps in timestamps_by_file
    ]
    input_dir = write_files_in_order(folder / "in", FEED, rows_by_file)
    matched_df = join(
        spark, input_dir, input_dir, f"{folder}/out", options=ONE_FILE_PER_BATCH_OPTIONS
    ).select("left_seq")
    late_df = (
        spark.read.parquet(f"{folder}/out/late").filter("origin = 'left'").select("seq")
    )
    assert to_multiset(matched_df) + to_multiset(late_df) == to_multiset(
        (ts,) for timestamps in timestamps_by_file for ts in timestamps
    )
    assert (3,) in to_multiset(late_df)


def test_rows_for_closed_window_are_routed_to_late_output(spark, new_folder):
    folder = new_folder()
    input_dir = write_files_in_order(
        folder / "in", ACTIONS, [actions([5, 9000]), actions([6])]
    )
    late_data.append_closed_windows(
        spark, input_dir, f"{folder}/out", options=ONE_FILE_PER_BATCH_OPTIONS
    )
    assert to_multiset(
        spark.read.parquet(f"{folder}/out/late").select("seq")
    ) == to_multiset([(6,)])


@pytest.mark.parametrize(
    ("job", "columns", "expected"),
    [
        (
            activity.roll_up_activity,
            ["period_start"],
            [
                (-FAR_FUTURE_TIMESTAMP, 1),
                (0, 1),
                (FAR_FUTURE_TIMESTAMP, 2),
                (2 * FAR_FUTURE_TIMESTAMP, 1),
            ],
        ),
        (
            activity.close_visits,
            ["first_ms"],
            [
                (-FAR_FUTURE_TIMESTAMP, 1),
                (5, 1),
                (FAR_FUTURE_TIMESTAMP, 2),
                (2 * FAR_FUTURE_TIMESTAMP, 1),
            ],
        ),
    ],
)
def test_replay_aggregation_handles_extreme_timestamps(
    spark, new_folder, job, columns, expected
):
    folder = new_folder()
    input_path = write_rows(
        folder / "in.parquet",
        ACTIONS,
        actions(
            [
                -FAR_FUTURE_TIMESTAMP,
                5,
                FAR_FUTURE_TIMESTAMP,
                FAR_FUTURE_TIMESTAMP + 9,
                2 * FAR_FUTURE_TIMESTAMP,
            ]
        ),
    )
    assert to_multiset(
        job(spark, input_path, f"{folder}/out").select(*columns, "event_count")
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "join",
    [feed_streams.join_streams_in_windows, feed_streams.join_streams_in_interval],
)
def test_replay_join_handles_extreme_timestamps(spark, new_folder, join):
    folder = new_folder()
    timestamps = [
        -FAR_FUTURE_TIMESTAMP,
        0,
        FAR_FUTURE_TIMESTAMP,
        2 * FAR_FUTURE_TIMESTAMP,
    ]
    left_path = write_rows(
        folder / "left.parquet", FEED, [(ts, "k", 0, ts + 7) for ts in timestamps]
    )
    right_path = write_rows(
        folder / "right.parquet", FEED, [(ts, "k", 0, ts) for ts in timestamps]
    )
    joined_df = join(spark, left_path, right_path, f"{folder}/out")
    assert to_multiset(joined_df.select("left_seq", "right_seq")) == to_multiset(
        zip(timestamps, timestamps)
    )


@pytest.mark.parametrize(
    ("job", "schemas", "change"),
    [
        (feed_streams.alert_unanswered, [FEED, FEED], {"timeout_ms": 5}),
        (feed_streams.join_streams_in_windows, [FEED, FEED], {"delay_ms": 5}),
        (activity.estimate_active_users, [ACTIONS], {"delay_ms": 5}),
        (late_data.repair_window_counts, [ACTIONS], {"window_ms": 5}),
    ],
)
def test_rejects_resume_with_different_parameters(
    spark, new_folder, job, schemas, change
):
    folder = new_folder()
    paths = [
        write_rows(folder / f"{i}.parquet", schema, [])
        for i, schema in enumerate(schemas)
    ]
    job(spark, *paths, f"{folder}/out")
    with pytest.raises(ValueError, match="belongs to a job"):
        job(spark, *paths, f"{folder}/out", **change)
