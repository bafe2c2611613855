"""Test queries on small inputs against hand-computed results, independent of the reference SQL."""

from datetime import UTC, datetime, timedelta

import pytest

from tests.support import to_multiset, write_rows
from tidegate.queries import (
    activity,
    connected,
    disorder,
    joins,
    late_data,
    logs,
    triggers,
)
from tidegate.sources.tables import SCHEMAS, table_path

pytestmark = pytest.mark.concurrent


def create_data_dir(new_folder, **tables) -> str:
    data_dir = str(new_folder())
    for name, rows in tables.items():
        write_rows(table_path(data_dir, name), SCHEMAS[name], rows)
    return data_dir


def action(seq, event_ms, name="view", user=1, item=1, arrival_ms=0) -> tuple:
    return seq, user, item, None, None, name, event_ms, arrival_ms


def message(partition, offset, logged_ms, event_ms=0, user=1) -> tuple:
    logged_at = datetime(1970, 1, 1, tzinfo=UTC) + timedelta(milliseconds=logged_ms)
    payload = b'{"ts":%d,"userId":%d}' % (event_ms, user)
    return late_data.LAGGED_TOPIC, partition, offset, logged_at, None, payload


def test_attributes_purchase_to_views_in_preceding_twenty_seconds(spark, new_folder):
    views = [action(1, 9_999), action(2, 10_000), action(3, 25_000), action(4, 30_001)]
    unrelated_actions = [
        action(5, 29_000, item=2),
        action(6, 29_000, user=2),
        action(7, 29_000, "View"),
    ]
    purchases = [action(8, 30_000, "purchase"), action(9, 90_000, "purchase")]
    data_dir = create_data_dir(
        new_folder, user_actions=views + unrelated_actions + purchases
    )
    expected = [(8, 1, 1, 2, 3, 5000), (9, 1, 1, 0, None, None)]
    assert to_multiset(joins.view_purchase_attribution(spark, data_dir)) == to_multiset(
        expected
    )


def test_idle_partition_does_not_block_watermark(spark, new_folder):
    messages = [
        message(0, 0, 0, 10_000),
        message(1, 0, 50, 4000),
        message(0, 1, 19_999, 20_000),
    ]
    messages += [message(0, 2, 20_000, 21_000), message(1, 1, 20_100, 5000)]
    progress_df = late_data.partition_watermark_progress(
        spark, create_data_dir(new_folder, behavior_log=messages)
    )
    expected = [
        (100, 2, 1, 999, 999),
        (20_000, 2, 1, 999, 999),
        (20_100, 1, 0, 17_999, 17_999),
    ]
    assert to_multiset(progress_df) == to_multiset(
        [*expected, (20_200, 2, 1, 1999, 17_999)]
    )


def test_reports_idle_gaps_longer_than_twenty_seconds(spark, new_folder):
    messages = [message(0, 0, 0, 9), message(0, 1, 20_000, 7), message(0, 2, 40_001)]
    messages.append(message(1, 5, 1, 3))
    gaps_df = late_data.idle_partition_gaps(
        spark, create_data_dir(new_folder, behavior_log=messages)
    )
    expected = [(0, 1, 20_000, 20_001, True, 9), (1, 5, 1, 40_000, False, 3)]
    assert to_multiset(gaps_df.drop("topic")) == to_multiset(expected)


def test_replay_resets_invalid_start_offsets_and_excludes_end_offset(spark, new_folder):
    messages = [message(0, offset, 0, user=offset % 2) for offset in (10, 11, 13, 14)]
    offset_ranges = [(11, 14), (3, 12), (15, None), (16, None), (None, 10), (14, 11)]
    requests = [
        (i, late_data.LAGGED_TOPIC, 0, *bounds)
        for i, bounds in enumerate(offset_ranges)
    ]
    data_dir = create_data_dir(
        new_folder, behavior_log=messages, replay_ranges=requests
    )
    expected = [
        (0, 11, 13, 2, 1),
        (1, 10, 11, 2, 2),
        (2, 15, None, 0, 0),
        (3, 10, 14, 4, 2),
    ]
    expected += [(4, 10, None, 0, 0), (5, 14, None, 0, 0)]
    assert to_multiset(logs.offset_ranges_replay(spark, data_dir)) == to_multiset(
        expected
    )


def test_minute_rollup_includes_peak(spark, new_folder):
    events = [
        (5, 0),
        (5, 3999),
        (5, 4000),
        (3, 8000),
        (3, 8001),
        (None, 9),
        (5, 60_000),
    ]
    rows = [
        action(seq, None, user=user, arrival_ms=ts)
        for seq, (user, ts) in enumerate(events)
    ]
    rollup_df = activity.stream_window_rollup(
        spark, create_data_dir(new_folder, user_actions=rows)
    )
    assert to_multiset(rollup_df) == to_multiset(
        [(0, 3, 5, 2, 3), (60_000, 1, 1, 1, 5)]
    )


def test_rejects_debits_exceeding_balance(spark, new_folder):
    debits = [(seq, "k", amount, 0) for seq, amount in enumerate([7, 5, 1])]
    data_dir = create_data_dir(
        new_folder, left_feed=debits, right_feed=[(9, "k", 5, 0)]
    )
    ledger_df = connected.stream_state_feedback(spark, data_dir).select(
        "seq", "accepted", "balance"
    )
    assert to_multiset(ledger_df) == to_multiset(
        [(9, True, 5), (0, False, 5), (1, True, 0), (2, False, 0)]
    )


def test_late_events_emit_updated_sum_and_max(spark, new_folder):
    events = [(100, 1), (7000, 1), (200, 1), (50, 2), (12_000, None), (300, 3)]
    rows = [
        action(seq, ts, item=item, arrival_ms=1000)
        for seq, (ts, item) in enumerate(events)
    ]
    panes_df = disorder.late_pane_aggregates_job(
        spark, create_data_dir(new_folder, user_actions=rows)
    )
    expected = [(0, 1, 1, 900, 900), (1, 2, 1, 1700, 900), (2, 3, 2, 2650, 950)]
    assert to_multiset(
        row[3:] for row in panes_df.filter("window_start = 0").collect()
    ) == to_multiset(expected)


def test_emits_events_when_watermark_first_reaches_event_time(spark, new_folder):
    rows = [
        action(seq, ts) for seq, ts in enumerate([2000, 1000, 4001, 1000, 1001, 9000])
    ]
    emitted_df = disorder.event_time_reorder_job(
        spark, create_data_dir(new_folder, user_actions=rows)
    )
    expected = [(1, 1, 1000), (4, 2, 5999), (0, 3, 5999), (2, 4, 5999), (5, 5, None)]
    assert to_multiset(
        emitted_df.select("seq", "event_no", "watermark_ms")
    ) == to_multiset(expected)


def test_trigger_aggregates_only_rows_up_to_firing_time(spark, new_folder):
    rows = [(0, "k", 4, 5), (1, "k", 8, 7), (2, "k", -3, 9), (3, "k", 1, 12)]
    data_dir = create_data_dir(new_folder, right_feed=rows)
    firings = triggers.stream_continuous_trigger_aggregate(spark, data_dir).collect()
    expected = [(6, 1, 4, 4, 4), (8, 2, 12, 8, 6), (9, 3, 9, 8, 3), (14, 1, 1, 1, 1)]
    assert to_multiset(row[3:] for row in firings) == to_multiset(expected)
