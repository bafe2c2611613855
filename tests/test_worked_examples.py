"""Tests for each core job on small inputs whose results can be verified by hand."""

import json
from datetime import UTC, datetime

import pytest

from tests.support import to_multiset, create_df, write_rows
from tidegate.jobs import distribution, feeds, late_data, logs, triggers, words
from tidegate.sources.tables import FEED, KEY_DIMENSION, LOG, NUMBERS, TICKS
from tidegate.streaming.job import StreamOptions

pytestmark = pytest.mark.concurrent

LEFT_ROWS = [(0, "foo", 1, 7), (1, "bar", 2, 10), (2, "foo", 3, 10)]
RIGHT_ROWS = [
    (0, "bar", 12, 8),
    (1, "foo", 13, 9),
    (2, "foo", 14, 10),
    (3, "bar", 15, 11),
]
ALL_PAIRS = [(1, 13), (1, 14), (3, 13), (3, 14), (2, 12), (2, 15)]
ELEVEN_KEYS = "foo bar bar bar foo bar foo foo bar foo foo".split()
NINE_NUMBERS = list(enumerate([1, 3, 3, 4, 5, 6, 7, 8, 9]))


def prepare_job_paths(new_folder, schema, *tables):
    """Write the input tables and return their paths, followed by an output path."""
    folder = new_folder()
    input_paths = [
        write_rows(folder / f"{i}.parquet", schema, rows)
        for i, rows in enumerate(tables)
    ]
    return *input_paths, str(folder / "out")


def message(partition, offset, timestamp_s, **payload):
    logged_at = datetime.fromtimestamp(timestamp_s, UTC)
    return "events", partition, offset, logged_at, None, json.dumps(payload).encode()


def test_window_join(spark, new_folder):
    pairs_df = feeds.join_in_windows(
        spark, *prepare_job_paths(new_folder, FEED, LEFT_ROWS, RIGHT_ROWS)
    )
    assert to_multiset(pairs_df.select("left_amount", "right_amount")) == to_multiset(
        ALL_PAIRS
    )


def test_cogroup_collects_both_sides_and_writes_cartesian_product(spark, new_folder):
    *inputs, output = prepare_job_paths(
        new_folder, FEED, [*LEFT_ROWS, (3, "foo", None, 20)], RIGHT_ROWS
    )
    expected_groups = [("foo", 0, "1,3", "13,14", 4), ("bar", 0, "2", "12,15", 2)]
    expected_groups.append(("foo", 20, "null", "", 0))
    assert to_multiset(feeds.cogroup_in_windows(spark, *inputs, output)) == to_multiset(
        expected_groups
    )
    assert to_multiset(
        spark.read.parquet(f"{output}/pairs").drop("feed_key")
    ) == to_multiset(ALL_PAIRS)


@pytest.mark.parametrize(
    ("bounds", "expected"),
    [
        ((-20, 2, False, False), [(3, 13), (3, 14), (2, 12), (2, 15)]),
        ((-2, 2, False, False), [(3, 13), (3, 14), (2, 15)]),
        ((-2, 2, True, False), [(3, 13), (3, 14), (2, 12), (2, 15)]),
        ((-2, 2, False, True), [(1, 13), (3, 13), (3, 14), (2, 15)]),
        ((-2, 2, True, True), [(1, 13), (3, 13), (3, 14), (2, 12), (2, 15)]),
        ((1, 3, True, True), [(1, 13), (1, 14), (2, 15)]),
        ((0, 0, False, True), []),
    ],
)
def test_interval_join(spark, new_folder, bounds, expected):
    pairs_df = feeds.join_in_interval(
        spark, *prepare_job_paths(new_folder, FEED, LEFT_ROWS, RIGHT_ROWS), *bounds
    )
    assert to_multiset(pairs_df.select("left_amount", "right_amount")) == to_multiset(
        expected
    )


def test_duplicate_dimension_keys_multiply_rows(spark, new_folder):
    feed_path, output = prepare_job_paths(new_folder, FEED, LEFT_ROWS)
    dimension_df = create_df(
        spark, KEY_DIMENSION, [("foo", 11), ("bar", 12), ("foo", 13)]
    )
    enriched_df = feeds.enrich_feed(spark, feed_path, dimension_df, output).select(
        "amount", "dim_value"
    )
    assert to_multiset(enriched_df) == to_multiset(
        [(1, 11), (1, 13), (3, 11), (3, 13), (2, 12)]
    )


def test_connected_feeds_are_windowed_independently(spark, new_folder):
    sums_df = feeds.sum_connected_feeds(
        spark, *prepare_job_paths(new_folder, FEED, LEFT_ROWS, RIGHT_ROWS)
    ).drop("window_no")
    expected_left = [("foo", 1, "input"), ("foo", 3, "input"), ("bar", 2, "input")]
    assert to_multiset(sums_df) == to_multiset(
        [*expected_left, ("foo", 27, "input2"), ("bar", 27, "input2")]
    )


def test_union_preserves_duplicates(spark, new_folder):
    rows = [(0, key, 1, 0) for key in ELEVEN_KEYS]
    *inputs, output = prepare_job_paths(new_folder, FEED, rows[:5], rows[5:])
    assert to_multiset(feeds.sum_united_feeds(spark, inputs, output)) == to_multiset(
        [("foo", 6), ("bar", 5)]
    )


def test_union_rejects_mismatched_schemas(spark, new_folder):
    int_feed_path, output = prepare_job_paths(new_folder, FEED, LEFT_ROWS)
    bigint_feed_path, _ = prepare_job_paths(
        new_folder, FEED.replace("amount int", "amount bigint"), RIGHT_ROWS
    )
    with pytest.raises(ValueError, match="schemas differ"):
        feeds.sum_united_feeds(spark, [int_feed_path, bigint_feed_path], output)


@pytest.mark.parametrize(
    ("every", "purge", "keep_last", "foo", "bar"),
    [
        (2, False, None, [4, 17, 36], [3, 11]),
        (2, True, None, [4, 13, 19], [3, 8]),
        (2, True, 1, [4, 7, 10], [2, 5]),
        (2, True, 9, [4, 13, 19], [3, 8]),
        (2, False, 3, [4, 17, 26], [3, 10]),
        (6, True, None, [36], []),
    ],
)
def test_count_trigger(spark, new_folder, every, purge, keep_last, foo, bar):
    rows = [(seq, key, seq, 0) for seq, key in enumerate(ELEVEN_KEYS)]
    firings_df = feeds.fire_count_trigger(
        spark, *prepare_job_paths(new_folder, FEED, rows), every, purge, keep_last
    )
    totals = [(row.feed_key, row.total) for row in sorted(firings_df.collect())]
    assert totals == [
        *[("bar", total) for total in bar],
        *[("foo", total) for total in foo],
    ]


def test_continuous_trigger_emits_full_window_on_each_firing(spark, new_folder):
    ticks = [(seq, key, 98 + seq) for seq, key in enumerate(ELEVEN_KEYS)]
    firings_df = triggers.fire_continuously(
        spark, *prepare_job_paths(new_folder, TICKS, ticks)
    )
    firing_times = {
        ("foo", "98"): [99],
        ("bar", "99"): [99],
        ("foo", "102,104"): [104],
        ("bar", "100,101,103"): [102, 104],
        ("foo", "105,107,108"): [106, 108, 109],
        ("bar", "106"): [108, 109],
    }
    expected = [
        (*window, firing_ms)
        for window, times in firing_times.items()
        for firing_ms in times
    ]
    assert to_multiset(
        firings_df.select("feed_key", "times", "firing_ms")
    ) == to_multiset(expected)


@pytest.mark.parametrize("batches", [1, 4])
def test_late_data_at_watermark_and_allowed_lateness_boundaries(
    spark, new_folder, batches
):
    user_ids = [0, 1, 0, 1, 0, 1, 2, 1, 0]
    event_times = [1000, 6999, 2000, 7000, 3000, 11_999, 500, 12_000, 3999]
    rows = [
        message(0, i, i, userId=user_id, ts=ts)
        for i, (user_id, ts) in enumerate(zip(user_ids, event_times))
    ]
    log_path, output = prepare_job_paths(new_folder, LOG, rows)
    options = StreamOptions(batches=batches)
    panes_df = late_data.count_with_late_data(
        spark, log_path, output, "events", options=options
    )
    assert to_multiset(panes_df) == to_multiset(
        [
            (0, 0, 4000, 0, 2, 3999),
            (0, 0, 4000, 1, 3, 3999),
            (1, 4000, 8000, 0, 2, 8998),
            (2, 0, 4000, 1, 1, 8998),
            (1, 8000, 12_000, 0, 1, None),
            (1, 12_000, 16_000, 0, 1, None),
        ]
    )
    too_late_df = spark.read.parquet(f"{output}/too_late")
    assert to_multiset(
        too_late_df.select("user_id", "event_ms", "watermark_ms")
    ) == to_multiset([(0, 3999, 8999)])


def test_replay_reads_exact_offset_range(spark, new_folder):
    rows = [message(i % 3, i // 3, i / 100, userId=i % 2) for i in range(3000)]
    counts_df = logs.count_log_windows(
        spark, *prepare_job_paths(new_folder, LOG, rows), "events", 0, 500
    )
    assert counts_df.groupBy().sum("event_count").first()[0] == 1500
    assert counts_df.groupBy().max("window_end").first()[0] == 15_000


def test_long_words_are_routed_to_side_output(spark, new_folder):
    input_dir = new_folder()
    output = str(new_folder() / "out")
    (input_dir / "notes.txt").write_text("...Fives sixsix a\n\nA_1 SIXSIX a")
    words.count_words(spark, str(input_dir), output, text_files=True)
    main_df, rejected_df = [
        spark.read.parquet(f"{output}/route={name}") for name in ("main", "rejected")
    ]
    assert to_multiset(main_df) == to_multiset([("fives", 1), ("a", 2), ("a_1", 1)])
    assert to_multiset(rejected_df) == to_multiset([("rejected: sixsix", 2)])


def test_replicas_are_counted_and_summed_in_pairs(spark, new_folder):
    numbers_path, output = prepare_job_paths(new_folder, NUMBERS, NINE_NUMBERS)
    assert to_multiset(
        distribution.count_replicated_rows(spark, numbers_path)
    ) == to_multiset([("num-lines", 36)])
    sums = sorted(
        distribution.sum_replicated_numbers(spark, numbers_path, output).collect()
    )
    assert len(sums) == 18 and sum(row.total for row in sums) == 184
    assert sums[4] == (5, 8, 0, 10)


def test_rows_are_partitioned_by_custom_rule(spark, new_folder):
    numbers_path, output = prepare_job_paths(new_folder, NUMBERS, NINE_NUMBERS)
    routed_df = distribution.route_rows(
        spark, numbers_path, output, rule="{key} div 4", partitions=3
    )
    assert to_multiset(routed_df) == to_multiset(
        (seq, num, num // 4) for seq, num in NINE_NUMBERS
    )
