"""Test that scans and joins stay correct and balanced across partitions under key skew."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from tests.support import (
    to_multiset,
    create_df,
    sum_plan_metric,
    get_physical_plan,
    create_session_with_conf,
)
from tidegate.operators import scans
from tidegate.operators.count_windows import count_windows
from tidegate.operators.joins import Interval, interval_join, window_join
from tidegate.plans.joins import (
    BROADCAST_BYTES_SETTING,
    fits_broadcast,
    lookup_join,
    salted_join,
)
from tidegate.plans.skew import (
    MAX_TASK_ROWS_SETTING,
    UNSAMPLED_ROWS_SETTING,
    task_count,
)
from tidegate.plans.slices import SLICE, Slices
from tidegate.streaming.joins import compute_skew_grids

pytestmark = pytest.mark.concurrent

ROWS = "key string, time bigint, seq bigint, value bigint"


def generate_skewed_rows(num_rows, seed=0):
    rng = random.Random(seed)
    keys = ["hot"] * 4 + [None] * 3 + ["", "a", "b", "c", "d"]
    timestamps = [-(2**63), 0, 0, 0, 5, 2**63 - 1]
    values = [None] * 6 + [-7, 1, 2**40]
    return [
        (rng.choice(keys), rng.choice(timestamps), seq, rng.choice(values))
        for seq in range(num_rows)
    ]


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("count", [0, 1, 400])
def test_scans_match_sequential_reference(spark, keys, count):
    rows = generate_skewed_rows(count)
    groups = defaultdict(list)
    expected = []
    for row in sorted(rows, key=lambda row: row[1:3]):
        groups[row[: len(keys)]].append(row)
    for group in groups.values():
        seen = []
        for row_number, row in enumerate(group, 1):
            preceding_stats = (max(seen, default=None), seen[-1] if seen else None)
            seen += [] if row[3] is None else [row[3]]
            next_seq = group[row_number][2] if row_number < len(group) else None
            expected.append(
                (
                    *row,
                    row_number,
                    sum(seen) if seen else None,
                    *preceding_stats,
                    next_seq,
                )
            )

    scan_specs = {
        "place": scans.running_count(),
        "total": scans.running_sum("value"),
        "largest": scans.running_max("value", before=True),
        "previous": scans.latest("value", before=True),
        "next_seq": scans.next_value("seq"),
    }
    assert to_multiset(
        scans.scan(create_df(spark, ROWS, rows), keys, ["time", "seq"], scan_specs)
    ) == to_multiset(expected)


def test_only_hot_key_is_sliced_despite_ties_in_first_sort_column(spark):
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, -1, id % 500) AS key", "0L AS time", "id"
    )
    labelled_df = Slices.of(df, ["key"], ["time", "id"]).label(df)
    slice_sizes = labelled_df.groupBy("key", SLICE).count().collect()
    assert max(size for _, _, size in slice_sizes) < 90_000 / 8
    slices_per_key = Counter(key for key, _, _ in slice_sizes)
    assert {key for key, num_slices in slices_per_key.items() if num_slices > 1} == {-1}


def test_scan_preserves_order_across_thousands_of_slices(spark):
    df = create_session_with_conf(spark, {MAX_TASK_ROWS_SETTING: "40"}).range(50_000)
    assert len(Slices.of(df, [], ["id"]).cuts) > 4000
    numbered_df = scans.scan(df, [], ["id"], {"place": scans.running_count()})
    assert numbered_df.selectExpr("count_if(place = id + 1)").first()[0] == 50_000


@pytest.mark.parametrize(
    ("rows", "tasks"),
    [(0, 1), (50_000, 8), (10**7, 100), (10**9, 5000), (10**12, 250_000)],
)
def test_task_count_scales_with_input_size(spark, rows, tasks):
    session = create_session_with_conf(spark, {"spark.sql.shuffle.partitions": "5000"})
    assert task_count(session.range(1), rows) == tasks


def test_scan_without_hot_keys_uses_single_shuffle(spark):
    df = spark.range(20_000).selectExpr("id % 1000 AS key", "id")
    plan = get_physical_plan(
        scans.scan(df, ["key"], ["id"], {"place": scans.running_count()})
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    fact_df = create_df(spark, ROWS, generate_skewed_rows(300))
    lookup_df = create_df(
        spark, "key string, code int", [("hot", 1), ("hot", 1), ("", 2), (None, 3)]
    )
    salted_df = salted_join(fact_df, lookup_df, ["key"], how)
    assert "_salt" in get_physical_plan(salted_df)
    assert to_multiset(salted_df) == to_multiset(fact_df.join(lookup_df, "key", how))


def test_salted_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(ValueError, match="same types"):
        salted_join(spark.range(9), spark.range(9).selectExpr("int(id) AS id"), ["id"])


def test_lookup_join_above_broadcast_limit_shuffles_without_skew(spark):
    conf = {
        BROADCAST_BYTES_SETTING: "1000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    session = create_session_with_conf(spark, conf)
    fact_df = session.range(80_000).selectExpr(
        "if(id % 4 > 0, 0, id % 999) AS key", "id"
    )
    lookup_df = session.range(1000).selectExpr("id AS key", "-id AS code")
    assert "Broadcast" in get_physical_plan(
        lookup_join(fact_df, lookup_df.filter("key < 9"), ["key"])
    )

    joined_df = lookup_join(fact_df, lookup_df, ["key"])
    assert (
        "Broadcast" not in get_physical_plan(joined_df)
        and get_physical_plan(joined_df).count("Exchange") == 2
    )
    partition_sizes = Counter(
        dict(joined_df.groupBy(spark_partition_id()).count().collect())
    )
    assert partition_sizes.total() == 80_000 and max(partition_sizes.values()) < 12_000


def test_fits_broadcast_accounts_for_variable_length_values(spark):
    single_row_df = create_session_with_conf(
        spark, {BROADCAST_BYTES_SETTING: "1000"}
    ).range(1)
    assert fits_broadcast(
        single_row_df.selectExpr("'short' AS text", "array(1) AS items")
    )
    assert not fits_broadcast(single_row_df.selectExpr("repeat('x', 2000) AS text"))
    assert not fits_broadcast(single_row_df.selectExpr("sequence(1, 500) AS items"))


def test_small_keyed_input_skips_sampling(spark):
    session = create_session_with_conf(spark, {UNSAMPLED_ROWS_SETTING: "5000"})
    small_df, large_df = (
        session.range(size).withColumn("key", lit(1)) for size in (5000, 5001)
    )
    assert [Slices.of(df, ["key"], ["id"]).is_split for df in (small_df, large_df)] == [
        False,
        True,
    ]


def create_hot_key_burst_df(spark, burst_size):
    """Return 30,000 unique-key rows plus `burst_size` hot-key rows, all with the same timestamp."""
    return spark.range(-burst_size, 30_000).selectExpr(
        "greatest(id, -1) AS key", "0L AS at", "id"
    )


@pytest.mark.parametrize(
    ("join", "match"), [(window_join, 20), (interval_join, Interval(0, 2))]
)
@pytest.mark.parametrize(("lefts", "rights"), [(2000, 2000), (1, 60_000), (60_000, 3)])
def test_time_joins_balance_partitions_by_output_size(
    spark, join, match, lefts, rights
):
    joined_df = join(
        create_hot_key_burst_df(spark, lefts),
        create_hot_key_burst_df(spark, rights),
        ["key"],
        "at",
        match,
    )
    partition_sizes = Counter(
        dict(joined_df.groupBy(spark_partition_id()).count().collect())
    )
    assert partition_sizes.total() == lefts * rights + 30_000
    assert max(partition_sizes.values()) < 2 * partition_sizes.total() / 8


def test_stream_join_skew_grids_cover_only_hot_keys(spark):
    grids = compute_skew_grids(
        create_hot_key_burst_df(spark, 900),
        create_hot_key_burst_df(spark, 900),
        ["key"],
        "at",
        20,
    )
    ((_, grid_rows, grid_columns),) = grids.shapes
    assert grids.columns == ["key"] and min(grid_rows, grid_columns) >= 5


@pytest.mark.parametrize(("size", "every"), [(2, 2), (1, 3), (5, 2)])
def test_count_windows_with_hot_key_shuffle_rows_once(spark, size, every):
    df = spark.range(30_000).selectExpr("if(id < 10000, -1, id % 500) AS key", "id")
    windows_df = count_windows(df, ["key"], ["id"], size, [F.sum("id")], every)
    hot_key_totals = {
        window_number: total
        for key, window_number, total in windows_df.collect()
        if key == -1
    }
    window_ends = range(every, 10_001, every)
    assert hot_key_totals == {
        end // every: sum(range(max(end - size, 0), end)) for end in window_ends
    }
    assert (
        30_000
        <= sum_plan_metric(windows_df, "Exchange", "shuffleRecordsWritten")
        < 31_000
    )
