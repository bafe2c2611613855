"""Test that ordered streaming jobs avoid redundant micro-batch scans and handle edge-case rows."""

from itertools import product

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tests.support import to_multiset, create_df, sum_plan_metric, write_rows
from tidegate.functions.time import EARLIEST_MS, LATEST_MS
from tidegate.jobs import disorder, feed_streams
from tidegate.operators.joins import Interval, interval_join
from tidegate.operators.shared_state import TIMER, Handler
from tidegate.sinks.append import AppendTable
from tidegate.sources.replay import END_OF_INPUT
from tidegate.sources.tables import ACTIONS, FEED
from tidegate.storage import Folder
from tidegate.streaming.job import StreamOptions
from tidegate.streaming.ordered import MicroBatch


@pytest.fixture
def reads_of(monkeypatch):
    """Return a function that counts scans of tables or caches containing a given column.

    Only plans that the job caches or writes are counted.
    """
    scan_columns = []
    original_keep = MicroBatch.keep
    original_write = AppendTable.write

    def record_scans(df: DataFrame) -> DataFrame:
        leaves = df.select("*")._jdf.queryExecution().optimizedPlan().collectLeaves()
        scan_columns.extend(
            [list(leaves.apply(i).schema().fieldNames()) for i in range(leaves.size())]
        )
        return df

    monkeypatch.setattr(
        MicroBatch, "keep", lambda batch, df: original_keep(batch, record_scans(df))
    )
    monkeypatch.setattr(
        AppendTable,
        "write",
        lambda table, df, batch_id: original_write(table, record_scans(df), batch_id),
    )
    return lambda column: sum(column in columns for columns in scan_columns)


def action(seq, event_ms, name="view", user=1, item=1) -> tuple:
    return seq, user, item, None, None, name, event_ms, 0


def stored(spark, folder, table_name) -> DataFrame:
    return AppendTable(Folder(spark, f"{folder}/out/{table_name}")).read()


def reordered(spark, folder, rows, batches) -> DataFrame:
    actions_path = write_rows(folder / "actions.parquet", ACTIONS, rows)
    options = StreamOptions(batches=batches)
    return disorder.reorder_events(
        spark, actions_path, f"{folder}/out", options=options
    )


def test_reordering_hot_key_avoids_redundant_scans_and_lookups(
    spark, new_folder, reads_of
):
    rows = [action(seq, seq * 1000) for seq in range(90)]
    emitted_df = reordered(spark, new_folder(), rows, batches=3)
    expected = [
        (seq, seq + 1, seq * 1000 + 999 if seq < 86 else None) for seq in range(90)
    ]
    assert to_multiset(
        emitted_df.select("seq", "event_no", "watermark_ms")
    ) == to_multiset(expected)
    # Three scans per batch (timeline, timeline summaries and late rows), plus one for
    # buffered rows in every batch except the last.
    assert reads_of("newest_ms") == 3 * 3 + 2
    # One lookup of the stored counts in each batch after the first.
    assert reads_of("newest") == 2


@pytest.mark.parametrize("batches", [1, 3])
def test_reordering_handles_nulls_duplicates_and_extreme_timestamps(
    spark, new_folder, batches
):
    invalid_rows = [action(2, None), action(3, 10**6, user=None)]
    duplicate_rows = [
        action(4, 1000, None, item=None),
        action(5, 5000, ""),
        action(6, 1999),
    ] * 2
    unique_rows = [
        action(1, EARLIEST_MS),
        action(7, 2000, user=2),
        action(8, LATEST_MS),
    ]
    rows = invalid_rows + duplicate_rows + unique_rows
    folder = new_folder()
    final_watermark_ms = LATEST_MS - 3001
    expected = [
        (*action(1, EARLIEST_MS), 1, EARLIEST_MS),
        *[(*action(4, 1000, None, item=None), event_no, 1999) for event_no in (2, 3)],
        *[(*action(5, 5000, ""), event_no, final_watermark_ms) for event_no in (4, 5)],
        (*action(7, 2000, user=2), 1, final_watermark_ms),
        (*action(8, LATEST_MS), 6, None),
    ]
    assert to_multiset(reordered(spark, folder, rows, batches)) == to_multiset(expected)
    assert to_multiset(stored(spark, folder, "late")) == to_multiset(
        [action(6, 1999)] * 2
    )


def test_reordering_handles_empty_input(spark, new_folder):
    assert reordered(spark, new_folder(), [], batches=2).isEmpty()


def prepare_feed_job_paths(folder, left, right) -> list[str]:
    feeds = {"left": left, "right": right}
    paths = [
        write_rows(folder / f"{side}.parquet", FEED, rows)
        for side, rows in feeds.items()
    ]
    return [*paths, f"{folder}/out"]


def test_timers_scan_each_batch_once_and_cache_only_results(
    spark, new_folder, reads_of, monkeypatch
):
    cached_row_counts = []
    original_keep = MicroBatch.keep

    def count_and_cache(batch: MicroBatch, df: DataFrame) -> DataFrame:
        cached_row_counts.append(df.count())
        return original_keep(batch, df)

    monkeypatch.setattr(MicroBatch, "keep", count_and_cache)
    left, right = [
        [(seq, f"k{seq % 40}", 1, seq + lag) for seq in range(200)] for lag in (0, 1)
    ]
    alerts_df = feed_streams.alert_unanswered(
        spark, *prepare_feed_job_paths(new_folder(), left, right)
    )
    assert to_multiset(alerts_df) == to_multiset(
        (seq, f"k{seq % 40}", 1, seq + 60_001) for seq in range(160, 200)
    )
    # One scan for each of the two batches, plus one for the first batch's rows that are
    # ahead of the other feed.
    assert reads_of(END_OF_INPUT) == 3
    assert cached_row_counts == [40, 40]


@pytest.mark.parametrize("batches", [1, 2, 4])
def test_timers_handle_nulls_duplicates_and_extreme_timestamps(
    spark, new_folder, batches
):
    left = [
        (1, "a", 1, 60_000),
        (2, "b", None, 5),
        (3, None, 1, 6),
        (4, "", 1, 60_004),
    ] * 2
    right = [
        (1, "old", 1, EARLIEST_MS),
        (2, "a", 2, 0),
        (3, "A", 3, 1),
        *[(4, "b", 4, 2)] * 2,
    ]
    right += [
        (5, "", 5, 3),
        (6, None, 6, 4),
        (7, "A", None, 5),
        (8, "new", 8, LATEST_MS),
    ]
    paths = prepare_feed_job_paths(new_folder(), left, right)
    options = StreamOptions(batches=batches)
    expected = [(3, "A", 3, 60_001), (4, "b", 4, 60_002), (5, "", 5, 60_003)]
    expected += [(1, "old", 1, EARLIEST_MS + 60_000), (8, "new", 8, LATEST_MS)]
    assert to_multiset(
        feed_streams.alert_unanswered(spark, *paths, options=options)
    ) == to_multiset(expected)


def test_state_without_timer_persists_through_last_batch(spark, new_folder):
    deadline = expr("if(amount > 0, arrival_ms + 10, NULL)")
    handlers = {
        "right": Handler(store=col("amount"), set_timer=deadline),
        "left": Handler(emit=["seq", "stored"]),
    }
    on_timer = Handler(emit=["feed_key", "stored"], clear=True)
    left = [
        (1, "a", 0, 1),
        (2, "a", 0, 2),
        (3, "b", 0, 3),
        (4, "b", 0, 50),
        (5, "a", 0, 100),
    ]
    right = [(1, "a", -1, 0), (2, "b", 2, 0), (3, "c", 3, 40), (4, "d", 4, 99)]
    paths = prepare_feed_job_paths(new_folder(), left, right)
    options = StreamOptions(batches=3)
    tables = feed_streams.connect_streams(
        spark, *paths, handlers, on_timer, options=options
    )
    assert to_multiset(tables["left"]) == to_multiset(
        [(1, -1), (2, -1), (3, 2), (4, None), (5, -1)]
    )
    assert to_multiset(tables[TIMER]) == to_multiset([("b", 2), ("c", 3), ("d", 4)])


def test_timers_handle_empty_input(spark, new_folder):
    assert feed_streams.alert_unanswered(
        spark, *prepare_feed_job_paths(new_folder(), [], [])
    ).isEmpty()
