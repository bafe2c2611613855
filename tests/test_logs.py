"""Tests for consuming, publishing to and incrementally reading a message log."""

import json
import threading
import time
from datetime import UTC, datetime

import pytest

from tests.support import to_multiset, create_df, get_physical_plan, write_rows
from tidegate.jobs import logs
from tidegate.operators.log_offsets import filter_offsets
from tidegate.sinks.upsert import UpsertTable
from tidegate.sources import kafka
from tidegate.sources.tables import ACTIONS, LOG, load
from tidegate.streaming.job import CATCH_UP, FOLLOW, StreamOptions

OFFSET_RANGES_SCHEMA = (
    "topic string, partition_id bigint, start_offset bigint, stop_offset bigint"
)
CATCH_UP_OPTIONS = StreamOptions(mode=CATCH_UP)
LOGGED_AT = datetime(2025, 1, 1, tzinfo=UTC)


def append_log_messages(log_dir, *positions):
    rows = [
        ("t", *pos, LOGGED_AT, None, b'{"ts":%d,"userId":1}' % pos[1])
        for pos in positions
    ]
    write_rows(log_dir / f"{len(list(log_dir.glob('*')))}.parquet", LOG, rows)


def consume_offsets(spark, base_dir, start):
    messages_df = logs.consume_log(
        spark, f"{base_dir}/log", f"{base_dir}/out", "t", start, CATCH_UP_OPTIONS
    )
    return to_multiset(messages_df.select("partition_id", "msg_offset"))


@pytest.mark.concurrent
def test_latest_offsets_are_resolved_once_and_reused_on_restart(spark, new_folder):
    base_dir = new_folder()
    append_log_messages(base_dir / "log", (0, 0), (0, 1), (1, 7))
    assert not consume_offsets(spark, base_dir, "latest")
    append_log_messages(base_dir / "log", (0, 2), (2, 0))
    assert consume_offsets(spark, base_dir, "latest") == to_multiset([(0, 2), (2, 0)])
    append_log_messages(base_dir / "log", (1, 9))
    assert consume_offsets(spark, base_dir, "latest") == to_multiset(
        [(0, 2), (2, 0), (1, 9)]
    )


@pytest.mark.concurrent
def test_out_of_range_start_offset_resets_to_earliest(spark, new_folder):
    base_dir = new_folder()
    append_log_messages(
        base_dir / "log",
        *[(partition, offset) for partition in range(4) for offset in (5, 6)],
    )
    expected = [(0, 6), (2, 5), (2, 6), (3, 5), (3, 6)]
    assert consume_offsets(spark, base_dir, {0: 6, 1: 7, 2: 8}) == to_multiset(expected)


def counted(spark, base_dir, start, stop, options=StreamOptions()):
    paths = f"{base_dir}/log", f"{base_dir}/out"
    counts_df = logs.count_log_windows(spark, *paths, "t", start, stop, options=options)
    return counts_df.selectExpr("sum(event_count)").first()[0]


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("start", "stop", "messages"),
    [({0: 7, 1: 99}, {0: 9, 2: 6}, 2 + 5 + 1), (99, 7, 3 * 2)],
)
def test_offset_bounds_apply_per_partition_and_invalid_starts_reset(
    spark, new_folder, start, stop, messages
):
    base_dir = new_folder()
    append_log_messages(
        base_dir / "log",
        *[(partition, offset) for partition in range(3) for offset in range(5, 10)],
    )
    assert counted(spark, base_dir, start, stop) == messages
    with pytest.raises(ValueError, match="belongs to a job"):
        counted(spark, base_dir, start, 8)


@pytest.mark.concurrent
def test_follow_mode_terminates_when_all_partitions_reach_stop_offset(
    spark, new_folder
):
    base_dir = new_folder()
    append_log_messages(base_dir / "log", (0, 0), (0, 1), (0, 2), (1, 0))
    append_log_messages(base_dir / "later", (1, 1), (1, 5))

    def append_after_first_commit():
        while not (base_dir / "out/_checkpoint/commits/0").exists():
            time.sleep(0.05)
        (base_dir / "log/1.parquet").hardlink_to(base_dir / "later/0.parquet")

    threading.Thread(target=append_after_first_commit, daemon=True).start()
    assert counted(spark, base_dir, 0, {0: 2, 1: 3}, StreamOptions(mode=FOLLOW)) == 4


@pytest.mark.concurrent
def test_relay_from_latest_offsets_delivers_events_exactly_once(spark, new_folder):
    base_dir = new_folder()
    append_log_messages(base_dir / "log", (0, 0))
    rows = [(seq, 100 + seq, *[None] * 5, seq) for seq in range(20)]
    paths = (
        write_rows(base_dir / "actions.parquet", ACTIONS, rows),
        f"{base_dir}/log",
        f"{base_dir}/out",
    )
    for _ in range(2):
        received_df = logs.relay_events(spark, *paths, "t", "latest")
        assert to_multiset(received_df.select("user_id")) == to_multiset(
            row[1:2] for row in rows
        )


def test_topic_replay_passes_offset_bounds_to_kafka_reader(
    spark, tmp_path, monkeypatch
):
    captured_options = []

    def fake_read_topic(session, *args):
        captured_options.append(kafka.reader_options(*args))
        return create_df(session, LOG, [("t", 0, 3, LOGGED_AT, None, b'{"userId":1}')])

    monkeypatch.setattr(kafka, "read_topic", fake_read_topic)
    counts_df = logs.count_log_windows(
        spark, "kafka://a:9092", str(tmp_path), "t", {0: 3}, {0: 4}
    )
    assert counts_df.first().event_count == 1
    bounds = [
        (options["startingOffsets"], options["endingOffsets"])
        for options in captured_options
    ]
    assert bounds == [('{"t": {"0": 3}}', '{"t": {"0": 4}}')]


@pytest.mark.concurrent
def test_repeated_publish_keeps_partition_offsets_contiguous(spark, new_folder):
    base_dir = new_folder()
    rows = [(seq, *[None] * 6, seq) for seq in range(20)]
    actions_path = write_rows(base_dir / "actions.parquet", ACTIONS, rows)
    for topic in ("t", "other", "t"):
        logs.publish_events(spark, actions_path, f"{base_dir}/log", topic, partitions=3)
    log_df = spark.read.parquet(f"{base_dir}/log")
    assert log_df.dtypes == [tuple(field.split()) for field in LOG.split(", ")]
    assert to_multiset(log_df.select("msg_key", "payload")) == to_multiset(
        [(None, b"{}")] * 60
    )
    partition_offsets = (
        log_df.groupBy("topic", "partition_id")
        .agg({"msg_offset": "collect_list"})
        .collect()
    )
    assert all(
        sorted(offsets) == list(range(len(offsets)))
        for _, _, offsets in partition_offsets
    )


@pytest.mark.concurrent
def test_decode_quarantines_invalid_messages_with_raw_payload(spark, new_folder):
    base_dir = new_folder()
    # The second payload is synthetic and intentionally malformed.
    payloads = [b'{"userId":1}', b"\xff{", None]
    rows = [
        ("t", 0, offset, LOGGED_AT, None, payload)
        for offset, payload in enumerate(payloads)
    ]
    events_df = logs.decode_log(
        spark, write_rows(base_dir / "log.parquet", LOG, rows), f"{base_dir}/out"
    )
    assert to_multiset(events_df.select("msg_offset", "user_id")) == to_multiset(
        [(0, 1)]
    )
    quarantine_df = spark.read.parquet(f"{base_dir}/out/output=quarantine")
    expected = [(1, b"\xff{", "malformed"), (2, None, "empty")]
    assert to_multiset(
        quarantine_df.select("msg_offset", "payload", "reason")
    ) == to_multiset(expected)


@pytest.mark.concurrent
@pytest.mark.parametrize("partitions", [0, 3, 128, 200])
def test_offset_filters_are_exact_for_few_and_many_partitions(spark, partitions):
    positions = [
        ("t", partition, offset) for partition in range(210) for offset in range(4)
    ]
    log_df = create_df(
        spark, "topic string, partition_id bigint, msg_offset bigint", positions
    )
    bounds_df = create_df(
        spark, OFFSET_RANGES_SCHEMA, [("t", p, p % 5, 3) for p in range(partitions)]
    )
    in_range = to_multiset(
        row for row in positions if row[1] < partitions and row[1] % 5 <= row[2] < 3
    )
    assert to_multiset(filter_offsets(log_df, bounds_df)) == in_range
    assert (
        to_multiset(filter_offsets(log_df, bounds_df, inside=False))
        == to_multiset(positions) - in_range
    )


@pytest.mark.concurrent
def test_offset_bounds_are_pushed_down_to_parquet_scan(spark, awkward_dir):
    log_df = load(spark, awkward_dir, "behavior_log")
    plan = get_physical_plan(
        filter_offsets(log_df, create_df(spark, OFFSET_RANGES_SCHEMA, [("t", 0, 5, 9)]))
    )
    assert (
        "Join" not in plan
        and "msg_offset" in plan.split("PushedFilters")[1].split("]")[0]
    )


def test_failed_merge_is_retried_with_same_offset_ranges(spark, tmp_path, monkeypatch):
    def run_merge(**kwargs):
        return to_multiset(
            logs.merge_new_offsets(
                spark, f"{tmp_path}/log", f"{tmp_path}/out", **kwargs
            )
        )

    def fail_write(*_):
        raise OSError("made-up outage")

    append_log_messages(tmp_path / "log", (0, 0), (0, 1))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up outage"):
        patch.setattr(UpsertTable, "write", fail_write)
        run_merge()
    append_log_messages(tmp_path / "log", (0, 2), (1, 50))
    assert run_merge() == run_merge(run=0) == to_multiset([(1, 2, 0, 1)])
    assert run_merge() == to_multiset([(1, 4, 0, 50)])
    with pytest.raises(ValueError, match="cannot start"):
        run_merge(run=3)


def test_kafka_options_for_bounded_read():
    options = kafka.reader_options(
        "kafka://a:9092,b:9092", "t", {0: 0, 1: 7}, {0: 500, 1: 500}
    )
    assert options["kafka.bootstrap.servers"] == "a:9092,b:9092"
    assert options["subscribe"] == "t" and options["failOnDataLoss"] == "true"
    assert json.loads(options["startingOffsets"]) == {"t": {"0": 0, "1": 7}}
    assert json.loads(options["endingOffsets"]) == {"t": {"0": 500, "1": 500}}


def test_kafka_options_for_all_topics():
    options = kafka.reader_options("kafka://a:9092", None, kafka.LATEST, skip_lost=True)
    assert options["failOnDataLoss"] == "false"
    assert options["startingOffsets"] == "latest" and "endingOffsets" not in options
    assert "subscribePattern" in options
    with pytest.raises(ValueError, match="need a topic"):
        kafka.reader_options("kafka://a:9092", None, {0: 1})


def test_kafka_records_are_converted_to_log_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint"
    records_df = create_df(spark, f"{schema}, timestamp timestamp", [])
    assert kafka.to_log_schema(records_df).dtypes == create_df(spark, LOG, []).dtypes
