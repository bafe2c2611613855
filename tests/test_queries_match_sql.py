"""Tests that deterministic queries match their reference SQL on sample and edge-case data."""

import pytest

from tests.support import assert_matches_sql
from tidegate.queries import (
    activity,
    connected,
    disorder,
    distribution,
    joins,
    late_data,
    logs,
    triggers,
    windows,
    words,
)

BATCH_QUERIES = {
    activity.linked_user_groups: activity.LINKED_USER_GROUPS_SQL,
    connected.union_keyed_sum_job: connected.UNITED_SUMS_SQL,
    connected.connect_tagged_sums_job: connected.TAGGED_SUMS_SQL,
    connected.connect_mixed_types: connected.MIXED_WINDOWS_SQL,
    connected.connect_latest_value: connected.LATEST_VALUE_READS_SQL,
    connected.connect_value_timeout: connected.EXPIRING_VALUE_READS_SQL,
    distribution.broadcast_pair_sums_job: distribution.REPLICATED_PAIR_SUMS_SQL,
    distribution.replica_contents: distribution.REPLICA_CONTENTS_SQL,
    distribution.parity_partition_job: distribution.PARITY_PARTITIONS_SQL,
    distribution.row_counter_job: distribution.REPLICATED_ROW_COUNT_SQL,
    distribution.named_counters_across_steps: distribution.CLEANING_COUNTERS_SQL,
    distribution.hot_keys_approx: distribution.HOT_KEYS_SQL,
    joins.window_join_job: joins.WINDOW_PAIRS_SQL,
    joins.interval_join_job: joins.OPEN_INTERVAL_PAIRS_SQL,
    joins.interval_join_bounds: joins.INTERVAL_BOUND_VARIANTS_SQL,
    joins.interval_join_unmatched: joins.UNMATCHED_ROWS_SQL,
    joins.view_purchase_attribution: joins.VIEW_PURCHASE_ATTRIBUTION_SQL,
    joins.dimension_join_job: joins.ENRICHED_FEED_SQL,
    joins.join_enrich_window_totals: joins.ENRICHED_WINDOW_TOTALS_SQL,
    joins.window_cogroup_job: joins.WINDOW_COGROUPS_SQL,
    joins.cogroup_rank_pairing: joins.RANK_PAIRS_SQL,
    late_data.late_rows_backfill_merge: late_data.REPAIRED_COUNTS_SQL,
    late_data.stored_event_panes: late_data.STORED_EVENT_PANES_SQL,
    late_data.row_watermark_classes: late_data.ROW_WATERMARK_CLASSES_SQL,
    late_data.watermark_delay_sweep: late_data.WATERMARK_DELAY_SWEEP_SQL,
    late_data.monotonic_time_violations: late_data.TIME_ORDER_VIOLATIONS_SQL,
    late_data.idle_partition_gaps: late_data.IDLE_PARTITION_GAPS_SQL,
    late_data.partition_watermark_progress: late_data.PARTITION_WATERMARK_PROGRESS_SQL,
    late_data.partition_skew_lateness: late_data.PARTITION_SKEW_LATENESS_SQL,
    logs.offset_incremental_merge: logs.USER_LOG_TOTALS_SQL,
    logs.decode_log_events: logs.DECODED_EVENTS_SQL,
    logs.log_quarantine: logs.LOG_QUARANTINE_SQL,
    logs.offset_ranges_replay: logs.REPLAYED_RANGES_SQL,
    logs.partition_offset_audit: logs.PARTITION_OFFSET_AUDIT_SQL,
    triggers.keyed_running_sum: triggers.KEYED_RUNNING_SUM_SQL,
    triggers.count_trigger_job: triggers.EVICTED_SUMS_SQL,
    triggers.count_trigger_accumulating: triggers.ACCUMULATED_SUMS_SQL,
    triggers.count_trigger_purging: triggers.PURGED_SUMS_SQL,
    triggers.count_evictor_sliding_sum: triggers.SLIDING_SUMS_SQL,
    triggers.user_count_windows: triggers.USER_COUNT_WINDOWS_SQL,
    triggers.continuous_trigger_early_results: triggers.EARLY_FIRINGS_SQL,
    windows.event_time_window_counts: windows.EVENT_TIME_WINDOW_COUNTS_SQL,
    windows.window_sorted_events: windows.WINDOW_SORTED_EVENTS_SQL,
    windows.window_mergeable_stats: windows.AMOUNT_STATISTICS_SQL,
    windows.window_ordered_fold: windows.FLOORED_BALANCES_SQL,
    windows.window_top_items: windows.WINDOW_TOP_ITEMS_SQL,
    windows.event_vs_arrival_windows: windows.EVENT_VS_ARRIVAL_WINDOWS_SQL,
    words.word_count_side_output_job: words.LINE_WORD_COUNTS_SQL,
}

STREAMING_QUERIES = {
    connected.stream_connect_state: connected.STORED_SUM_READS_SQL,
    connected.stream_timer_expirations: connected.EXPIRED_TIMERS_SQL,
    connected.stream_union_totals: connected.UNITED_TOTALS_SQL,
    activity.labelled_sinks: activity.LABELLED_SINKS_SQL,
    activity.stream_dimension_join: activity.ENRICHED_ACTIONS_SQL,
    activity.stream_log_to_shelf_revenue: activity.SHELF_REVENUE_SQL,
    activity.stream_window_rollup: activity.ACTIVITY_ROLLUP_SQL,
    activity.stream_inactivity_sessions: activity.VISITS_SQL,
    activity.stream_drop_resent_events: activity.FIRST_SENDS_SQL,
    joins.stream_window_join: joins.WINDOW_PAIRS_SQL,
    joins.stream_interval_join: joins.CLOSED_INTERVAL_PAIRS_SQL,
    joins.stream_window_cogroup: joins.COGROUP_TOTALS_SQL,
    late_data.late_data_counts_job: late_data.LATE_DATA_COUNTS_SQL,
    late_data.too_late_side_output: late_data.TOO_LATE_EVENTS_SQL,
    late_data.stream_idle_aware_late_counts: late_data.IDLE_AWARE_LATE_COUNTS_SQL,
    late_data.stream_idle_aware_panes: late_data.IDLE_AWARE_PANES_SQL,
    late_data.late_pane_upsert: late_data.NEWEST_PANES_SQL,
    late_data.stream_closed_window_counts: late_data.CLOSED_WINDOW_COUNTS_SQL,
    logs.offset_replay_counts_job: logs.OFFSET_REPLAY_COUNTS_SQL,
    logs.restart_resume_counts: logs.LOG_WINDOW_COUNTS_SQL,
    triggers.stream_running_sum: triggers.STREAMED_RUNNING_SUM_SQL,
    triggers.stream_count_triggers: triggers.COUNT_TRIGGER_VARIANTS_SQL,
    triggers.stream_global_count_window: triggers.NUMBER_PAIR_SUMS_SQL,
    triggers.continuous_trigger_job: triggers.CONTINUOUS_FIRINGS_SQL,
    triggers.stream_early_firings: triggers.STREAMED_EARLY_FIRINGS_SQL,
    triggers.continuous_trigger_upsert: triggers.NEWEST_FIRINGS_SQL,
    disorder.late_pane_aggregates_job: disorder.LAG_PANES_SQL,
    disorder.late_data_join_job: disorder.VIEWS_BEFORE_PURCHASES_SQL,
    disorder.event_time_reorder_job: disorder.REORDERED_EVENTS_SQL,
    logs.partition_bounds_counts_job: logs.BOUNDED_LOG_COUNTS_SQL,
    connected.stream_state_feedback: connected.BOOKED_BALANCES_SQL,
    triggers.stream_count_trigger_reduce: triggers.PEAK_ROWS_SQL,
    triggers.stream_continuous_trigger_aggregate: triggers.FIRED_STATISTICS_SQL,
    words.stream_word_count_routes: words.DOCUMENT_WORD_COUNTS_SQL,
}

ALL_QUERIES = STREAMING_QUERIES | BATCH_QUERIES

pytestmark = pytest.mark.concurrent


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_matches_sql_on_sample_data(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), sample_dir, ALL_QUERIES[query])


# Streaming jobs run against the edge-case data in the stop-and-resume tests.
@pytest.mark.parametrize("query", BATCH_QUERIES)
def test_matches_sql_on_edge_case_data(spark, awkward_dir, query):
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, BATCH_QUERIES[query])
