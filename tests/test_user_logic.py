"""Test operators that accept user-defined column expressions or Python functions."""

import random
import statistics
from collections import defaultdict
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    flatten,
    greatest,
    lit,
    struct,
    transform,
)

from tests.support import (
    assert_matches_sql,
    to_multiset,
    create_df,
    get_physical_plan,
    run_sql,
    write_rows,
)
from tidegate.jobs.common import HAS_KEY_AND_AMOUNT, FEED_KEY_COLUMNS
from tidegate.jobs.ingest import load_key_dimension
from tidegate.jobs.triggers import reduce_on_count_trigger
from tidegate.operators import callbacks
from tidegate.operators.cogroup import apply_by_rank, apply_to_cogroups
from tidegate.operators.folds import reduce_in_order
from tidegate.operators.routing import connect
from tidegate.operators.shared_state import TIMER, Handler, SharedState
from tidegate.operators.windows import process_windows
from tidegate.queries.connected import EXPIRED_TIMERS_SQL, EXPIRING_VALUE_READS_SQL
from tidegate.queries.joins import RANK_PAIRS_SQL, pair_by_rank
from tidegate.sources.loaders import ParquetShardLoader, load_shards
from tidegate.sources.tables import FEED, KEY_DIMENSION, feed_paths, load_feeds
from tidegate.streaming.job import StreamJob, StreamOptions
from tidegate.streaming.python_handlers import STATE_SETTINGS, process_connected

pytestmark = pytest.mark.concurrent


def generate_random_feed(seed=0, num_rows=200):
    rng = random.Random(seed)
    keys = ["hot", "hot", "", None, "é"]
    return [
        (i, rng.choice(keys), rng.randint(-9, 9), rng.randint(-30, 30))
        for i in range(num_rows)
    ]


def group_amounts_by_key(rows):
    amounts_by_key = defaultdict(list)
    for _, key, amount, _ in rows:
        amounts_by_key[key].append(amount)
    return amounts_by_key


def test_window_function_receives_key_bounds_and_sorted_rows(spark):
    feed_df = create_df(
        spark, FEED, [(1, "a", 5, -1), (2, "a", None, -20), (3, "a", 7, 0)]
    )

    def describe_window(window):
        return [
            window.key["feed_key"],
            window.end - window.start,
            window.rows["amount"],
        ]

    result_df = process_windows(
        feed_df, FEED_KEY_COLUMNS, "arrival_ms", 20, ["arrival_ms"], describe_window
    )
    assert to_multiset(result_df) == to_multiset(
        [("a", -20, 0, "a", 20, (None, 5)), ("a", 0, 20, "a", 20, (7,))]
    )


def test_reduce_in_order_preserves_order_across_chunks(spark):
    rows = generate_random_feed()
    amount_str = col("amount").cast("string")
    feed_df = create_df(spark, FEED, rows[::-1])
    reduced_df = reduce_in_order(
        feed_df,
        FEED_KEY_COLUMNS,
        ["seq"],
        amount_str,
        concat,
        merge=concat,
        chunk_rows=3,
    )
    expected = [
        (key, "".join(map(str, amounts)))
        for key, amounts in group_amounts_by_key(rows).items()
    ]
    assert to_multiset(reduced_df) == to_multiset(expected)


def test_non_associative_reducer_is_exact_on_hot_key(spark):
    def add_with_zero_floor(balance, amount):
        return greatest(balance + amount, lit(0))

    df = spark.range(200_000).withColumn("key", lit(1))
    amount_col = expr("id * id % 23 - 8")
    reduced_df = reduce_in_order(df, ["key"], ["id"], amount_col, add_with_zero_floor)
    amounts = (i * i % 23 - 8 for i in range(200_000))
    assert reduced_df.collect() == [
        (1, reduce(lambda acc, x: max(acc + x, 0), amounts))
    ]


def test_cogroup_function_receives_complete_groups_of_any_size(spark):
    def cross_join(left_rows, right_rows):
        def pair_with_right_rows(left_row):
            return transform(
                right_rows,
                lambda right_row: struct(left_row["id"] * 2 + right_row["id"]),
            )

        return flatten(transform(left_rows, pair_with_right_rows))

    input_dfs = [
        spark.range(size).selectExpr("id", "1 AS key", "0L AS at")
        for size in (70_000, 2)
    ]
    pairs_df = apply_to_cogroups(*input_dfs, ["key"], "at", 20, ["id"], cross_join)
    assert pairs_df.distinct().count() == 140_000


def test_apply_by_rank_avoids_collect_list(spark, awkward_dir):
    left_df, right_df = load_feeds(spark, awkward_dir)
    pairs_df = apply_by_rank(
        left_df, right_df, FEED_KEY_COLUMNS, "arrival_ms", 20, ["seq"], pair_by_rank
    )
    assert_matches_sql(pairs_df, awkward_dir, RANK_PAIRS_SQL)
    assert "collect_list" not in get_physical_plan(pairs_df)


def test_python_fold_supports_custom_reducer(spark):
    def halve_and_subtract(so_far, amount):
        return abs(so_far) // 2 - amount

    rows = generate_random_feed()
    feed_df = create_df(spark, FEED, rows[::-1])
    folded_df = callbacks.fold_in_order(
        feed_df, FEED_KEY_COLUMNS, ["seq"], "amount", halve_and_subtract, "bigint"
    )
    assert to_multiset(folded_df) == to_multiset(
        (key, reduce(halve_and_subtract, amounts))
        for key, amounts in group_amounts_by_key(rows).items()
    )


def _halve_and_subtract(so_far, row):
    return {**row, "amount": abs(so_far["amount"]) // 2 - row["amount"]}


def _add_amounts(so_far, row):
    return {**row, "amount": so_far["amount"] + row["amount"]}


@pytest.mark.parametrize(
    ("rule", "settings", "reach"),
    [
        (_halve_and_subtract, {}, 1000),
        (_halve_and_subtract, {"purge": True}, 3),
        (_halve_and_subtract, {"keep_last": 5}, 5),
        (_add_amounts, {"merge": _add_amounts}, 1000),
    ],
)
def test_count_trigger_applies_custom_reducer_across_restart(
    spark, new_folder, rule, settings, reach
):
    folder = new_folder()
    rows = [row for row in generate_random_feed() if row[1] is not None]
    paths = write_rows(folder / "feed.parquet", FEED, rows), f"{folder}/out"
    for stop_after in (1, None):
        options = StreamOptions(stop_after=stop_after)
        firings_df = reduce_on_count_trigger(
            spark, *paths, rule, every=3, **settings, options=options
        )
    expected = [
        (
            key,
            end // 3,
            reduce(rule, [{"amount": amount} for amount in amounts[:end][-reach:]])[
                "amount"
            ],
        )
        for key, amounts in group_amounts_by_key(rows).items()
        for end in range(3, len(amounts) + 1, 3)
    ]
    assert to_multiset(
        firings_df.select(*FEED_KEY_COLUMNS, "firing", "reduced.amount")
    ) == to_multiset(expected)


def test_python_aggregator_merges_partial_results(spark):
    median_aggregator = callbacks.Aggregator(
        create=list,
        add=lambda so_far, amounts: so_far + amounts.to_pylist(),
        merge=lambda left, right: left + right,
        result=statistics.median_low,
    )
    rows = generate_random_feed()
    feed_df = create_df(spark, FEED, rows).repartition(3)
    expected = [
        (key, statistics.median_low(amounts))
        for key, amounts in group_amounts_by_key(rows).items()
    ]
    assert to_multiset(
        callbacks.aggregate(
            feed_df, FEED_KEY_COLUMNS, "amount", median_aggregator, "int"
        )
    ) == to_multiset(expected)


def test_python_callbacks_receive_complete_windows_and_empty_sides(spark):
    left_df = create_df(spark, FEED, [(1, "a", 1, 0), (2, "a", 2, 19), (3, "b", 3, -1)])
    right_df = create_df(
        spark, FEED, [(1, "a", 4, 5), (2, "a", 5, 20), (3, None, 6, 0)]
    )

    def count_window_rows(rows):
        return pa.table({"start": rows["window_start"][:1], "size": [len(rows)]})

    def count_rows_per_side(left_rows, right_rows):
        return pa.table({"lefts": [len(left_rows)], "rights": [len(right_rows)]})

    window_args = (FEED_KEY_COLUMNS, "arrival_ms", 20)
    window_counts_df = callbacks.apply_to_windows(
        left_df, *window_args, count_window_rows, "start long, size long"
    )
    assert to_multiset(window_counts_df) == to_multiset([(0, 2), (-20, 1)])
    schema = "lefts long, rights long"
    side_counts_df = callbacks.apply_to_window_pairs(
        left_df, right_df, *window_args, count_rows_per_side, schema
    )
    assert to_multiset(side_counts_df) == to_multiset([(2, 1), (0, 1), (1, 0)])


def test_python_callback_emits_side_outputs_with_separate_schemas(spark):
    def route_rows(rows):
        debits = rows.filter(pc.less(rows["amount"], 0))
        return {
            "all": rows.select(["seq"]),
            "debits": debits.select(["feed_key", "amount"]),
        }

    feed_df = create_df(
        spark, FEED, [(1, "a", -1, 0), (2, None, -2, 0), (3, "b", None, 0)]
    )
    schemas = {
        "all": "seq bigint",
        "debits": "feed_key string, amount bigint",
        "unused": "x int",
    }
    outputs = callbacks.process_rows(feed_df, route_rows, schemas)
    assert to_multiset(outputs["all"]) == to_multiset([(1,), (2,), (3,)])
    assert to_multiset(outputs["debits"]) == to_multiset([("a", -1), (None, -2)])
    assert outputs["unused"].isEmpty()


def test_conditional_handlers_match_sequential_reference(spark):
    rows_by_side = {
        "right": generate_random_feed(1, 60),
        "left": generate_random_feed(2, 60),
    }
    events = sorted(
        (arrival_ms, side_index, seq, key, amount)
        for side_index, rows in enumerate(rows_by_side.values())
        for seq, key, amount, arrival_ms in rows
    )
    expected_reads = []
    expected_expirations = []
    state = {}
    deadlines = {}
    for arrival_ms, is_left, seq, key, amount in events:
        if deadlines.get(key, arrival_ms) < arrival_ms:
            expected_expirations.append((key, deadlines.pop(key), state.get(key)))
            state[key] = 99
        if is_left:
            expected_reads.append((seq, state.get(key)))
        if not is_left and amount > 0:
            state[key] = amount
        if is_left and amount % 2 == 0:
            deadlines[key] = arrival_ms + amount
    expected_expirations += [
        (key, deadline, state.get(key)) for key, deadline in deadlines.items()
    ]

    deadline_col = expr("if(amount % 2 = 0, arrival_ms + amount, NULL)")
    handlers = {
        "right": Handler(store=expr("if(amount > 0, amount, NULL)")),
        "left": Handler(emit=["seq", "stored"], set_timer=deadline_col),
    }
    on_timer = Handler(emit=["feed_key", "deadline_ms", "stored"], store=lit(99))
    connected = connect(
        {side: create_df(spark, FEED, rows) for side, rows in rows_by_side.items()}
    )
    outputs = SharedState(
        FEED_KEY_COLUMNS, "arrival_ms", "seq", handlers, on_timer
    ).apply(connected)
    assert to_multiset(outputs["left"]) == to_multiset(expected_reads)
    assert to_multiset(outputs[TIMER]) == to_multiset(expected_expirations)


def test_python_handlers_preserve_state_and_timers_across_restart(
    spark, awkward_dir, new_folder
):
    def on_right(row, state):
        state.value, state.deadline_ms = row.seq, row.arrival_ms + 60_000

    def on_left(row, state):
        state.deadline_ms = None
        yield "read", row.seq, state.value

    def on_timer(deadline_ms, state):
        yield "expired", deadline_ms, state.value
        state.value = None

    output_dir = str(new_folder())
    handlers = {"right": on_right, "left": on_left}
    conf = {**STATE_SETTINGS, "spark.sql.shuffle.partitions": "2"}
    for stop_after in (1, None):
        job = StreamJob(spark, output_dir, StreamOptions(stop_after=stop_after))
        left_stream, right_stream = [
            job.read_ordered(path, FEED, ["arrival_ms", "seq"], HAS_KEY_AND_AMOUNT)
            for path in feed_paths(awkward_dir)
        ]
        inputs = {"left": left_stream, "right": right_stream}
        schema = "what string, at long, stored long"
        stream = process_connected(
            inputs, FEED_KEY_COLUMNS, "arrival_ms", "seq", handlers, on_timer, schema
        )
        result_df = job.append(stream, "rows", conf)
    expected_sql = f"""SELECT 'read', left_seq, stored_seq FROM ({EXPIRING_VALUE_READS_SQL}) UNION ALL
              SELECT 'expired', deadline_ms, right_seq FROM ({EXPIRED_TIMERS_SQL})"""
    assert to_multiset(result_df) == to_multiset(run_sql(awkward_dir, expected_sql)[1])


def test_dimension_is_loaded_from_all_shards(spark, new_folder):
    folder = new_folder()
    shards = [
        [("a", 10), ("a", 9), (None, 1)],
        [],
        [("a", 10), ("a", None), ("", None)],
    ]
    shard_paths = [
        (write_rows(folder / f"{i}.parquet", KEY_DIMENSION, rows),)
        for i, rows in enumerate(shards)
    ]
    dimension_df = load_key_dimension(
        create_df(spark, "shard string", shard_paths), ParquetShardLoader()
    )
    assert to_multiset(dimension_df) == to_multiset([("a", 4, "9,10,10"), ("", 1, "")])


def test_loader_is_closed_after_read_failure(spark, new_folder):
    folder = new_folder()

    class FailingLoader:
        def open(self, shard):
            return folder / f"closed-{shard}"

        def read(self, source):
            yield pa.record_batch({"value": [1]})
            raise OSError("made-up outage")

        def close(self, source):
            source.touch()

    with pytest.raises(PythonException, match="made-up outage"):
        load_shards(spark.range(1), FailingLoader(), "value int").collect()
    assert (folder / "closed-0").exists()
