"""Test that batch writes are idempotent and that a run never deletes data it did not create."""

import random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from tests.support import to_multiset, create_df, sum_plan_metric, write_rows
from tidegate import storage
from tidegate.jobs.ingest import ingest_feed_files
from tidegate.jobs.late_data import repair_window_counts
from tidegate.sinks.append import AppendTable
from tidegate.sinks.tables import write_table
from tidegate.sinks.upsert import UpsertTable
from tidegate.sources.files import CORRUPT_RECORD_COLUMN, write_csv
from tidegate.sources.tables import FEED, table_path
from tidegate.storage import Folder

pytestmark = pytest.mark.concurrent

ROWS = "key string, pane bigint, value bigint"


def test_write_table_does_not_overwrite_existing_output(spark, new_folder):
    folder = new_folder()
    (folder / "precious.txt").write_text("keep")
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(spark.range(1), str(folder))
    assert (folder / "precious.txt").read_text() == "keep"


def test_append_skips_committed_batches_and_ignores_uncommitted_files(
    spark, new_folder
):
    path = new_folder()
    assert AppendTable(Folder(spark, path)).write(spark.range(2), 0)
    write_rows(path / "batch=0000000001_crashed/part-0.parquet", "id bigint", [(7,)])

    table = AppendTable(Folder(spark, path))
    assert not table.write(spark.range(50), 0)
    assert table.write(spark.range(2, 3), 1)
    assert to_multiset(table.read()) == to_multiset([(0,), (1,), (2,)])
    table.discard_before(2)
    assert AppendTable(Folder(spark, path)).batches == [0]


def test_upsert_ignores_stale_versions_and_replayed_batches(spark, new_folder):
    table = UpsertTable(Folder(spark, new_folder()), ["key"], version="pane")
    table.write(create_df(spark, ROWS, [("a", 0, 1), ("a", 2, 3), (None, 0, 5)]), 0)
    table.write(create_df(spark, ROWS, [("a", 1, 2), (None, 1, None), ("b", 0, 9)]), 1)
    assert not table.write(create_df(spark, ROWS, [("b", 7, 7)]), 1)
    assert to_multiset(table.read()) == to_multiset(
        [("a", 2, 3), (None, 1, None), ("b", 0, 9)]
    )
    assert to_multiset(table.read(before=1)) == to_multiset([("a", 2, 3), (None, 0, 5)])
    assert to_multiset(
        table.read(only=create_df(spark, "key string", [(None,)]))
    ) == to_multiset([(None, 1, None)])


def test_compaction_preserves_totals_and_bounds_history(spark, new_folder):
    path = new_folder()
    aggregations = {"pane": "max", "value": "sum"}
    table = UpsertTable(
        Folder(spark, path), ["key"], combine=aggregations, compact_every=2
    )
    for batch_id in range(8):
        table.write(
            create_df(
                spark,
                ROWS,
                [("all", batch_id, 1), (f"k{batch_id % 2}", batch_id, batch_id)],
            ),
            batch_id,
        )
    assert len(list(path.glob("changes/batch=*"))) <= 5

    reopened_table = UpsertTable.open(Folder(spark, path))
    assert not reopened_table.write(create_df(spark, ROWS, [("all", 0, 1)]), 0)
    assert to_multiset(reopened_table.read()) == to_multiset(
        [("all", 7, 8), ("k0", 6, 12), ("k1", 7, 16)]
    )


def test_small_upserts_do_not_rewrite_large_table(spark, new_folder):
    path = new_folder()
    table = UpsertTable(Folder(spark, path), ["id"], compact_every=1)
    for batch_id, num_keys in enumerate([20_000, 1, 1, 1]):
        table.write(
            spark.range(num_keys, numPartitions=1).selectExpr(
                "id", f"{batch_id} AS value"
            ),
            batch_id,
        )
    assert len(list(path.glob("bases/batch=*"))) == 1
    assert to_multiset(table.read().groupBy("value").count()) == to_multiset(
        [(0, 19_999), (3, 1)]
    )


def test_upsert_deletes_rows_failing_live_predicate(spark, new_folder):
    table = UpsertTable(
        Folder(spark, new_folder()), ["key"], live="value > 0", compact_every=1
    )
    for batch_id, rows in enumerate(
        [[("a", 0, 1), ("b", 0, 1)], [("a", 0, 0)], [("c", 0, 2)]]
    ):
        table.write(create_df(spark, ROWS, rows), batch_id)
    assert to_multiset(table.read()) == to_multiset([("b", 0, 1), ("c", 0, 2)])
    assert table.history().filter("key = 'a'").isEmpty()


def test_point_lookup_scans_small_fraction_of_bucketed_table(spark, new_folder):
    table = UpsertTable(
        Folder(spark, new_folder()), ["id"], compact_every=1, bucketed=True
    )
    for batch_id in range(2):
        table.write(
            spark.range(200_000, numPartitions=2).withColumn("value", lit(batch_id)),
            batch_id,
        )
    result_df = table.read(only=spark.range(77, 78))
    assert to_multiset(result_df) == to_multiset([(77, 1)])
    assert 0 < sum_plan_metric(result_df, "Scan parquet", "numOutputRows") <= 4000


def test_scratch_tables_are_deleted_on_release_or_context_exit(spark):
    with storage.ScratchSpace(spark, "numbers") as scratch:
        first_df = scratch.table(spark.range(3))
        second_df = scratch.table(spark.range(4))
        files = [Folder(spark, df.inputFiles()[0]) for df in (first_df, second_df)]
        scratch.release(first_df, spark.range(1))
        assert [file.exists() for file in files] == [False, True]
    assert not files[1].exists()


def test_repair_window_counts_is_idempotent(spark, awkward_dir, new_folder):
    job_args = (spark, table_path(awkward_dir, "user_actions"), str(new_folder()))
    assert to_multiset(repair_window_counts(*job_args)) == to_multiset(
        repair_window_counts(*job_args)
    )


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    materialized_df = storage.materialize(spark.range(3), "numbers")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_text_round_trips_through_csv_and_json(spark, new_folder):
    rng, folder = random.Random(0), new_folder()
    special_tokens = [
        " ",
        ",",
        '"',
        "\n",
        "\r",
        "\r\n",
        "\\",
        "\t",
        "#",
        "é",
        "🪁",
        "\\N",
        "\ufeff",
    ]
    keys = [
        None,
        "",
        "null",
        *special_tokens,
        *["".join(rng.choices(special_tokens, k=3)) for _ in range(600)],
    ]
    rows = [
        (seq, key, rng.choice([None, -(2**31)]), -seq) for seq, key in enumerate(keys)
    ]
    write_csv(create_df(spark, FEED, rows), f"{folder}/csv")
    create_df(spark, FEED, rows).write.json(f"{folder}/json")
    ingested_df = ingest_feed_files(
        spark, f"{folder}/csv", f"{folder}/json", f"{folder}/out"
    )
    expected = [
        (side, *row, None not in row) for row in rows for side in ("left", "right")
    ]
    assert to_multiset(ingested_df) == to_multiset(expected)


def test_malformed_records_are_rejected_with_raw_text(spark, new_folder):
    folder = new_folder()
    # Each synthetic input file contains one malformed record.
    (folder / "a.csv").write_bytes(
        b"seq,feed_key,amount,arrival_ms\r\n1,a,2,3\r\n2,a,x,3\r\n"
    )
    (folder / "b.json").write_text(
        '{"seq":1,"feed_key":"a","amount":2,"arrival_ms":3}\n{"seq":\n'
    )
    ingest_feed_files(spark, f"{folder}/a.csv", f"{folder}/b.json", f"{folder}/out")
    assert spark.read.parquet(f"{folder}/out/output=accepted").count() == 2
    rejected_rows = (
        spark.read.parquet(f"{folder}/out/output=rejected")
        .select(CORRUPT_RECORD_COLUMN)
        .collect()
    )
    assert {text.strip() for (text,) in rejected_rows} == {"2,a,x,3", '{"seq":'}
