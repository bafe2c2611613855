"""Test that streaming results are independent of batch boundaries, restarts and failures."""

import os
import shutil
import threading
import time
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tests.support import (
    assert_matches_sql,
    to_multiset,
    run_sql,
    create_session_with_conf,
    write_rows,
)
from tidegate.jobs import (
    activity,
    disorder,
    feed_streams,
    late_data,
    logs,
    triggers,
    words,
)
from tidegate.plans.joins import BROADCAST_BYTES_SETTING
from tidegate.queries import activity as activity_sql
from tidegate.queries import connected as connected_sql
from tidegate.queries import disorder as disorder_sql
from tidegate.queries import joins as joins_sql
from tidegate.queries import late_data as late_sql
from tidegate.queries import logs as logs_sql
from tidegate.queries import triggers as triggers_sql
from tidegate.queries import words as words_sql
from tidegate.queries.sql_parts import numbered_feed
from tidegate.queries.windows import AMOUNT_STATISTICS
from tidegate.sinks.append import AppendTable
from tidegate.sinks.upsert import UpsertTable
from tidegate.sources.tables import (
    ACTIONS,
    FEED,
    NUMBERS,
    TICKS,
    feed_paths,
    table_path,
)
from tidegate.storage import Folder
from tidegate.streaming.job import CATCH_UP, FOLLOW, StreamOptions

FEEDS = ["left_feed", "right_feed"]
LOG = ["behavior_log"]
USER_ACTIONS = ["user_actions"]
LAGGED = {"topic": "behavior_lagged"}
SALTED = {"salts": 3}

# Maps each job to (input tables, extra keyword arguments, SQL for the expected result).
JOBS = {
    feed_streams.read_stored_sums: (FEEDS, {}, connected_sql.STORED_SUM_READS_SQL),
    feed_streams.alert_unanswered: (FEEDS, {}, connected_sql.EXPIRED_TIMERS_SQL),
    feed_streams.join_streams_in_windows: (FEEDS, SALTED, joins_sql.WINDOW_PAIRS_SQL),
    feed_streams.join_streams_in_interval: (
        FEEDS,
        SALTED,
        joins_sql.CLOSED_INTERVAL_PAIRS_SQL,
    ),
    feed_streams.cogroup_streams: (FEEDS, {}, joins_sql.COGROUP_TOTALS_SQL),
    late_data.count_with_late_data: (LOG, LAGGED, late_sql.LATE_DATA_COUNTS_SQL),
    late_data.divert_too_late: (LOG, LAGGED, late_sql.TOO_LATE_EVENTS_SQL),
    late_data.count_by_slowest_partition: (
        LOG,
        LAGGED,
        late_sql.IDLE_AWARE_LATE_COUNTS_SQL,
    ),
    late_data.upsert_window_counts: (USER_ACTIONS, {}, late_sql.NEWEST_PANES_SQL),
    late_data.append_closed_windows: (
        USER_ACTIONS,
        {},
        late_sql.CLOSED_WINDOW_COUNTS_SQL,
    ),
    triggers.fire_continuously: (
        ["key_ticks"],
        {},
        triggers_sql.CONTINUOUS_FIRINGS_SQL,
    ),
    triggers.upsert_continuous_firings: (
        ["key_ticks"],
        {},
        triggers_sql.NEWEST_FIRINGS_SQL,
    ),
    triggers.emit_trigger_sums: (
        ["right_feed"],
        {},
        triggers_sql.COUNT_TRIGGER_VARIANTS_SQL,
    ),
    triggers.sum_number_stream: (
        ["number_feed"],
        {},
        triggers_sql.NUMBER_PAIR_SUMS_SQL,
    ),
    activity.roll_up_activity: (USER_ACTIONS, {}, activity_sql.ACTIVITY_ROLLUP_SQL),
    activity.close_visits: (USER_ACTIONS, {}, activity_sql.VISITS_SQL),
    activity.drop_resent_events: (USER_ACTIONS, {}, activity_sql.FIRST_SENDS_SQL),
    activity.keep_shelf_revenue: (
        [*LOG, "item_dimension"],
        {},
        activity_sql.SHELF_REVENUE_SQL,
    ),
    activity.enrich_actions: (
        [*USER_ACTIONS, "item_dimension"],
        {},
        activity_sql.ENRICHED_ACTIONS_SQL,
    ),
    logs.count_log_windows: (LOG, {}, logs_sql.LOG_WINDOW_COUNTS_SQL),
    logs.count_log_ranges: (
        [*LOG, "replay_ranges"],
        {},
        logs_sql.BOUNDED_LOG_COUNTS_SQL,
    ),
    disorder.reorder_events: (
        USER_ACTIONS,
        {},
        disorder_sql.REORDERED_EVENTS_SQL.replace(
            "name, event_ms,", "name, event_ms, arrival_ms,"
        ),
    ),
    disorder_sql.lag_panes: (USER_ACTIONS, {}, disorder_sql.LAG_PANES_SQL),
    disorder_sql.views_before_purchases: (
        USER_ACTIONS,
        {},
        disorder_sql.VIEWS_BEFORE_PURCHASES_SQL,
    ),
    connected_sql.book_against_balances: (FEEDS, {}, connected_sql.BOOKED_BALANCES_SQL),
    triggers.aggregate_continuously: (
        ["right_feed"],
        {"aggregate": AMOUNT_STATISTICS, "value": "amount"},
        triggers_sql.FIRED_STATISTICS_SQL.replace(
            "max(amount)", "min(amount), max(amount)"
        ),
    ),
    triggers.emit_running_totals: (
        ["left_feed"],
        {},
        f"SELECT feed_key, n, seq, running FROM {numbered_feed('left_feed')}",
    ),
    words.keep_word_counts: (["documents"], {}, words_sql.DOCUMENT_WORD_COUNTS_SQL),
}
THREE_BATCH_OPTIONS = StreamOptions(batches=3)
CATCH_UP_OPTIONS = StreamOptions(mode=CATCH_UP)


def stored(spark, output_dir, table_name):
    return AppendTable(Folder(spark, f"{output_dir}/{table_name}")).read()


def wait_for_file(path):
    deadline = time.monotonic() + 300
    while not path.exists() and time.monotonic() < deadline:
        time.sleep(0.05)


@pytest.mark.concurrent
@pytest.mark.parametrize("job", JOBS)
def test_stopped_job_resumes_from_checkpoint_with_complete_result(
    spark, awkward_dir, new_folder, job
):
    tables, job_kwargs, expected_sql = JOBS[job]
    output_dir = new_folder()
    paths = [*[table_path(awkward_dir, name) for name in tables], str(output_dir)]
    job(spark, *paths, **job_kwargs, options=replace(THREE_BATCH_OPTIONS, stop_after=1))
    assert [file.name for file in output_dir.glob("_checkpoint/commits/[0-9]*")] == [
        "0"
    ]
    resumed_df = job(spark, *paths, **job_kwargs, options=THREE_BATCH_OPTIONS)
    assert to_multiset(resumed_df) == to_multiset(run_sql(awkward_dir, expected_sql)[1])


@pytest.mark.concurrent
@pytest.mark.parametrize("ahead", FEEDS)
@pytest.mark.parametrize(
    "job", [job for job, (tables, _, _) in JOBS.items() if tables == FEEDS]
)
def test_result_is_unchanged_when_either_stream_runs_ahead(
    spark, awkward_dir, new_folder, job, ahead
):
    folder = new_folder()
    for name in FEEDS:
        _, rows = run_sql(awkward_dir, f"FROM {name} ORDER BY arrival_ms, seq")
        rows.append((0, f"much later in {name}", 0, 10**9))
        split_index = len(rows) if name == ahead else len(rows) // 3
        for age_s, file_rows in ((20, rows[:split_index]), (10, rows[split_index:])):
            file = write_rows(folder / name / f"{age_s}.parquet", FEED, file_rows)
            os.utime(file, (time.time() - age_s,) * 2)
    paths = [str(folder / name) for name in (*FEEDS, "out")]
    result_df = job(spark, *paths, options=replace(CATCH_UP_OPTIONS, files_per_batch=1))
    assert_matches_sql(result_df, awkward_dir, JOBS[job][2])


@pytest.mark.concurrent
def test_panes_use_slowest_partition_watermark_across_batches(
    spark, awkward_dir, new_folder
):
    paths = table_path(awkward_dir, "behavior_log"), str(new_folder())
    job_kwargs = {**LAGGED, "idle_ms": 20_000, "options": THREE_BATCH_OPTIONS}
    panes_df = late_data.count_with_late_data(spark, *paths, **job_kwargs)
    assert_matches_sql(panes_df, awkward_dir, late_sql.IDLE_AWARE_PANES_SQL)


@pytest.mark.concurrent
def test_enrichment_is_unchanged_when_dimension_exceeds_broadcast_limit(
    spark, awkward_dir, new_folder
):
    tables, _, expected_sql = JOBS[activity.enrich_actions]
    paths = [*[table_path(awkward_dir, name) for name in tables], str(new_folder())]
    enriched_df = activity.enrich_actions(
        create_session_with_conf(spark, {BROADCAST_BYTES_SETTING: "0"}), *paths
    )
    assert_matches_sql(enriched_df, awkward_dir, expected_sql)


@pytest.mark.concurrent
def test_totals_and_row_counter_persist_across_restart(spark, awkward_dir, new_folder):
    input_paths = list(feed_paths(awkward_dir))
    output_dir = str(new_folder())
    feed_streams.keep_united_totals(
        spark, input_paths, output_dir, replace(THREE_BATCH_OPTIONS, stop_after=2)
    )
    totals_df = feed_streams.keep_united_totals(
        spark, input_paths, output_dir, THREE_BATCH_OPTIONS
    )
    assert_matches_sql(totals_df, awkward_dir, connected_sql.UNITED_TOTALS_SQL)
    input_count = spark.read.parquet(*input_paths).count()
    counters_df = UpsertTable.open(Folder(spark, f"{output_dir}/counters")).read()
    assert to_multiset(counters_df) == to_multiset([("num-lines", input_count)])


@pytest.mark.concurrent
def test_interrupted_replay_delivers_rows_exactly_once_in_order(
    spark, awkward_dir, new_folder
):
    ticks_path = table_path(awkward_dir, "key_ticks")
    output_dir = str(new_folder())
    single_batch_options = replace(THREE_BATCH_OPTIONS, stop_after=1)
    row_counts = [
        triggers.replay_table(
            spark, ticks_path, output_dir, ["seq"], single_batch_options
        ).count()
        for _ in range(2)
    ]
    assert 0 < row_counts[0] < row_counts[1] < 240
    rows = sorted(
        triggers.replay_table(
            spark, ticks_path, output_dir, ["seq"], THREE_BATCH_OPTIONS
        ).collect()
    )
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        spark.read.parquet(ticks_path)
    )
    assert [row.delivery_no for row in rows] == list(range(1, 241))
    batch_ids = [row.batch_no for row in rows]
    assert batch_ids == sorted(batch_ids) and set(batch_ids) == {0, 1, 2}


@pytest.mark.concurrent
def test_externally_stopped_replay_resumes_without_data_loss(spark, new_folder):
    session, folder = spark.newSession(), new_folder()
    numbers_path = write_rows(
        folder / "numbers.parquet", NUMBERS, [(seq, 1) for seq in range(9)]
    )

    def stop_after_first_batch():
        wait_for_file(folder / "out/_checkpoint/commits/0")
        session.streams.active[0].stop()

    threading.Thread(target=stop_after_first_batch, daemon=True).start()
    job_args = (
        session,
        numbers_path,
        str(folder / "out"),
        ["seq"],
        THREE_BATCH_OPTIONS,
    )
    assert triggers.replay_table(*job_args).count() < 9
    replayed_df = triggers.replay_table(*job_args).select("seq", "delivery_no")
    assert to_multiset(replayed_df) == to_multiset((seq, seq + 1) for seq in range(9))


@pytest.mark.concurrent
def test_two_rows_are_replayed_in_two_batches(spark, new_folder):
    folder = new_folder()
    numbers_path = write_rows(folder / "numbers.parquet", NUMBERS, [(9, 1), (3, None)])
    replayed_df = triggers.replay_table(
        spark, numbers_path, str(folder / "out"), ["seq"]
    )
    assert to_multiset(replayed_df) == to_multiset([(3, None, 1, 0), (9, 1, 2, 1)])


@pytest.mark.concurrent
def test_completed_job_is_idempotent_and_rejects_changed_definition(spark, new_folder):
    folder = new_folder()
    numbers_path = write_rows(
        folder / "numbers.parquet", NUMBERS, [(seq, seq) for seq in range(5)]
    )
    for _ in range(2):
        sums_df = triggers.sum_number_stream(spark, numbers_path, str(folder / "out"))
        assert to_multiset(sums_df) == to_multiset([(1, 0, 1, 1), (2, 2, 3, 5)])
        assert not list(folder.glob("out/_replay/**/*.parquet"))
    for overrides in ({"options": CATCH_UP_OPTIONS}, {"window_size": 3}):
        with pytest.raises(ValueError, match="belongs to a job"):
            triggers.sum_number_stream(
                spark, numbers_path, str(folder / "out"), **overrides
            )


@pytest.mark.concurrent
def test_resume_fails_when_checkpoint_is_missing(spark, new_folder):
    folder = new_folder()
    numbers_path = write_rows(folder / "numbers.parquet", NUMBERS, [(1, 1)])
    triggers.sum_number_stream(
        spark, numbers_path, f"{folder}/out", options=CATCH_UP_OPTIONS
    )
    shutil.copytree(
        folder / "out", folder / "copy", ignore=shutil.ignore_patterns("_checkpoint")
    )
    with pytest.raises(ValueError, match="lost its checkpoint"):
        triggers.sum_number_stream(
            spark, numbers_path, f"{folder}/copy", options=CATCH_UP_OPTIONS
        )


@pytest.mark.concurrent
def test_empty_input_returns_empty_result(spark, new_folder):
    folder = new_folder()
    actions_path = write_rows(folder / "actions.parquet", ACTIONS, [])
    assert late_data.upsert_window_counts(
        spark, actions_path, str(folder / "out")
    ).isEmpty()


@pytest.mark.concurrent
def test_follow_mode_processes_files_as_they_arrive(spark, new_folder):
    folder = new_folder()
    write_rows(folder / "in/a.parquet", NUMBERS, [(1, 10), (2, 20), (3, 30)])

    def add_file_after_first_batch():
        wait_for_file(folder / "out/_checkpoint/commits/0")
        write_rows(folder / "b.parquet", NUMBERS, [(4, 40), (5, 50)])
        (folder / "in/b.parquet").hardlink_to(folder / "b.parquet")

    threading.Thread(target=add_file_after_first_batch, daemon=True).start()
    options = StreamOptions(mode=FOLLOW, stop_after=2)
    sums_df = triggers.sum_number_stream(
        spark, f"{folder}/in", f"{folder}/out", options=options
    )
    assert to_multiset(sums_df) == to_multiset([(1, 1, 2, 30), (2, 3, 4, 70)])


@pytest.mark.concurrent
def test_timers_wait_for_slower_stream_before_expiring_idle_keys(spark, new_folder):
    folder = new_folder()
    paths = [str(folder / name) for name in ("left", "right", "out")]
    right_rows = [(1, "quiet", 5, 0), (2, "answered", 6, 0), (3, "busy", 7, 500_000)]
    write_rows(folder / "right/0.parquet", FEED, right_rows)
    write_rows(folder / "left/0.parquet", FEED, [(1, "other", 1, 60_000)])
    assert feed_streams.alert_unanswered(
        spark, *paths, options=CATCH_UP_OPTIONS
    ).isEmpty()

    left_rows = [(2, "answered", 1, 60_000), (3, "other", 1, 60_001)]
    write_rows(folder / "left/1.parquet", FEED, left_rows)
    alerts_df = feed_streams.alert_unanswered(spark, *paths, options=CATCH_UP_OPTIONS)
    assert to_multiset(alerts_df) == to_multiset([(1, "quiet", 5, 60_000)])
    assert (
        UpsertTable.open(Folder(spark, f"{folder}/out/_state/shared")).read().isEmpty()
    )


@pytest.mark.concurrent
def test_closed_windows_and_expired_events_are_evicted_from_state(spark, new_folder):
    folder = new_folder()
    rows = [
        (seq, 1, None, None, None, "view", seq * 50_000, seq * 50_000)
        for seq in range(4)
    ]
    actions_path = write_rows(folder / "actions.parquet", ACTIONS, rows)
    late_data.append_closed_windows(
        spark, actions_path, f"{folder}/a", options=CATCH_UP_OPTIONS
    )
    assert to_multiset(stored(spark, folder, "a/_state/windows")) == to_multiset(
        [(1, 148_000, 152_000, 1, 0)]
    )
    activity.drop_resent_events(
        spark, actions_path, f"{folder}/b", options=CATCH_UP_OPTIONS
    )
    dedup_state_df = stored(spark, folder, "b/_state/recent").select("arrival_ms")
    assert to_multiset(dedup_state_df) == to_multiset([(100_000,), (150_000,)])


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "join",
    [feed_streams.join_streams_in_windows, feed_streams.join_streams_in_interval],
)
def test_stream_joins_evict_state_behind_both_watermarks(spark, new_folder, join):
    folder = new_folder()
    for batch_id, timestamps in enumerate([(0, 1000), (1000, 1001)]):
        for side in ("left", "right"):
            rows = [
                (arrival_ms + batch_id, "k", 1, arrival_ms) for arrival_ms in timestamps
            ]
            write_rows(folder / f"{side}/{batch_id}.parquet", FEED, rows)
        paths = [str(folder / name) for name in ("left", "right", "out")]
        joined_df = join(spark, *paths, options=CATCH_UP_OPTIONS)
    assert joined_df.count() == 1 + 3 * 3
    state_reader = spark.read.format("statestore").option("joinSide", "left")
    left_state_df = (
        state_reader.load(f"{folder}/out/_checkpoint")
        .select("value.left_seq")
        .distinct()
    )
    assert to_multiset(left_state_df) == to_multiset([(1000,), (1001,), (1002,)])


@pytest.mark.concurrent
def test_early_firings_are_emitted_before_window_closes(spark, awkward_dir, new_folder):
    folder = new_folder()
    ticks_path = write_rows(
        folder / "ticks.parquet", TICKS, [(1, "a", 0), (2, "b", 25), (3, "a", 5)]
    )
    firings_df = triggers.fire_continuously(
        spark, ticks_path, f"{folder}/a", 100, 10, True, CATCH_UP_OPTIONS
    )
    assert to_multiset(firings_df) == to_multiset(
        [("a", 0, 100, 10, "0"), ("a", 0, 100, 20, "0")]
    )

    ticks_path = table_path(awkward_dir, "key_ticks")
    options = StreamOptions(batches=5)
    firings_df = triggers.fire_continuously(
        spark, ticks_path, f"{folder}/b", early=True, options=options
    )
    assert_matches_sql(firings_df, awkward_dir, triggers_sql.STREAMED_EARLY_FIRINGS_SQL)


@pytest.mark.concurrent
def test_visit_is_emitted_as_soon_as_session_gap_elapses(spark, new_folder):
    folder = new_folder()
    arrivals = [(1, 0), (1, 60_000), (2, 70_000), (3, 120_002)]
    rows = [
        (seq, user_id, None, None, None, "view", None, arrival_ms)
        for seq, (user_id, arrival_ms) in enumerate(arrivals)
    ]
    actions_path = write_rows(folder / "actions.parquet", ACTIONS, rows)
    visits_df = activity.close_visits(
        spark, actions_path, str(folder / "out"), options=CATCH_UP_OPTIONS
    )
    assert to_multiset(visits_df) == to_multiset([(1, 0, 60_000, 2, 0)])


def test_replay_order_is_independent_of_file_modification_times(spark, tmp_path):
    rows = [(seq, 0) for seq in reversed(range(48_000))]
    numbers_path = write_rows(tmp_path / "numbers.parquet", NUMBERS, rows)
    job_args = (spark, numbers_path, f"{tmp_path}/an output", ["seq"])
    triggers.replay_table(*job_args, replace(THREE_BATCH_OPTIONS, stop_after=1))
    for age_s, file in enumerate(sorted(tmp_path.glob("*/_replay/**/part-*"))):
        os.utime(file, (time.time() - age_s,) * 2)
    replayed_df = triggers.replay_table(*job_args, THREE_BATCH_OPTIONS)
    count_exprs = [
        "count(*)",
        "count_if(delivery_no = seq + 1)",
        "count(DISTINCT batch_no)",
    ]
    assert replayed_df.selectExpr(*count_exprs).first() == (48_000, 48_000, 3)


@pytest.fixture
def fail_once_writing(monkeypatch):
    """Inject a one-time write failure for a given table and batch; all other writes succeed."""

    def inject_failure(table_name: str, failing_batch_id: int) -> None:
        original_write = AppendTable.write
        pending_errors = [OSError("made-up outage")]

        def write_or_fail(table, df, batch):
            if (
                pending_errors
                and batch == failing_batch_id
                and table.path.endswith(table_name)
            ):
                raise pending_errors.pop()
            return original_write(table, df, batch)

        monkeypatch.setattr(AppendTable, "write", write_or_fail)

    return inject_failure


def test_panes_are_written_exactly_once_after_partial_batch_failure(
    spark, awkward_dir, tmp_path, fail_once_writing
):
    job_args = (
        spark,
        table_path(awkward_dir, "behavior_log"),
        str(tmp_path),
        "behavior_lagged",
    )
    fail_once_writing("too_late", 0)
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        late_data.count_with_late_data(*job_args)
    panes_df = late_data.count_with_late_data(*job_args)
    assert_matches_sql(panes_df, awkward_dir, late_sql.LATE_DATA_COUNTS_SQL)
    too_late_df = stored(spark, tmp_path, "too_late")
    assert_matches_sql(too_late_df, awkward_dir, late_sql.TOO_LATE_EVENTS_SQL)
    quarantine_sql = f"""SELECT partition_id, msg_offset, reason FROM ({logs_sql.LOG_QUARANTINE_SQL})
                   WHERE topic = 'behavior_lagged'"""
    quarantine_df = stored(spark, tmp_path, "quarantine").drop(
        "topic", "logged_at", "payload"
    )
    assert_matches_sql(quarantine_df, awkward_dir, quarantine_sql)


def test_batch_retry_writes_no_duplicates_to_labelled_sinks(
    spark, awkward_dir, tmp_path, fail_once_writing
):
    job_args = (
        spark,
        table_path(awkward_dir, "user_actions"),
        str(tmp_path),
        THREE_BATCH_OPTIONS,
    )
    fail_once_writing("purchases", 1)
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        activity.fan_out_actions(*job_args)
    result_df = activity.fan_out_actions(*job_args).select(
        "sink_label", "seq", "user_id", "event_ms"
    )
    assert_matches_sql(result_df, awkward_dir, activity_sql.LABELLED_SINKS_SQL)
    assert "item_id" in stored(spark, tmp_path, "purchases").columns
    assert "item_id" not in stored(spark, tmp_path, "access").columns
    raw_archive_df = spark.read.parquet(f"{tmp_path}/archive")
    assert (
        raw_archive_df.count()
        == result_df.filter(col("sink_label") == "archive").count()
    )
