"""Tests for the standard queries and the corpus pipeline on sample and edge-case data."""

import hashlib
import random
import zlib

import pytest

import corpus_pipeline
from tests.llm import models
from tests.llm.corpora import (
    DOCS_SCHEMA,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_matches_sql, to_multiset, run_sql, write_rows
from tidegate.llm import queries
from tidegate.llm.__main__ import main
from tidegate.storage import materialize

pytestmark = pytest.mark.concurrent

DOCUMENTS_TABLE_SCHEMA = f"{DOCS_SCHEMA}, lang string, source string, n_chars bigint"


def load_sample_texts(data_dir: str) -> tuple[list[int], list[str]]:
    return tuple(
        zip(*run_sql(data_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id")[1])
    )


def test_source_mix_targets_match_sql(spark, sample_dir):
    columns, expected = run_sql(sample_dir, queries.MIX_TARGETS_SQL)
    actual = queries.source_mix(spark, sample_dir).select(*columns).collect()
    assert sorted(actual) == [pytest.approx(row) for row in sorted(expected)]


def test_repeated_line_runs_match_sql(spark, sample_dir):
    actual_df = queries.repeated_line_runs(spark, sample_dir)
    assert_matches_sql(actual_df, sample_dir, queries.DEDUPLICATED_LINES_SQL)


def test_text_signals_match_sql(spark, sample_dir):
    actual_df = queries.quality_votes(spark, sample_dir)
    assert_matches_sql(
        actual_df.select(actual_df.columns[:7]), sample_dir, queries.TEXT_SIGNALS_SQL
    )
    assert actual_df.filter("kept AND base_failed").isEmpty()


def test_near_duplicate_groups_match_reference(spark, sample_dir):
    ids, texts = load_sample_texts(sample_dir)
    actual_df = queries.near_duplicate_groups(spark, sample_dir).select(
        "doc_id", "component_id"
    )
    assert to_multiset(actual_df) == to_multiset(
        zip(ids, (ids[root] for root in models.find_connected_components(texts)))
    )


def test_substring_deduplication_matches_reference(spark, sample_dir):
    ids, texts = load_sample_texts(sample_dir)
    texts = [text.encode() for text in texts]
    actual_df = queries.repeated_substrings(spark, sample_dir)
    assert to_multiset(
        actual_df.select("doc_id", "n_spans", "kept_sha256")
    ) == to_multiset(
        (
            doc_id,
            len(spans),
            hashlib.sha256(models.remove_spans(text, spans)).hexdigest(),
        )
        for doc_id, text, spans in zip(ids, texts, models.repeated_spans(texts, 400))
    )


def test_benchmark_contamination_cli_matches_reference(spark, sample_dir, new_folder):
    (ids, texts), output = load_sample_texts(sample_dir), str(new_folder() / "flagged")
    main(["benchmark-contamination", sample_dir, output])
    expected = models.compute_containments(
        texts, run_sql(sample_dir, "FROM benchmark")[1]
    )
    actual_df = spark.read.parquet(output).select("doc_id", "matches")
    assert to_multiset(actual_df) == to_multiset(zip(ids, expected))


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_dir
):
    ids, _ = load_sample_texts(sample_dir)
    held_out = (
        queries.language_model_scores(spark, sample_dir).filter("held_out").collect()
    )
    assert {row.doc_id for row in held_out} == {
        i for i in ids if zlib.crc32(b"%d" % i) % 7 == 2
    }
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


@pytest.mark.parametrize(
    ("query", "is_right"),
    [
        (queries.toxicity_scores, "if(held_out, predicted = toxic, NULL)"),
        (queries.quality_grades, "kept = (quality = 1)"),
        (queries.quality_votes, "kept = (quality = 1)"),
    ],
)
def test_predictions_meet_accuracy_threshold(spark, sample_dir, query, is_right):
    data_dir = sample_dir.replace("sf0.001", "sf0.01")
    labeled_df = query(spark, data_dir).join(
        queries.read(spark, data_dir, "labels"), "doc_id"
    )
    assert labeled_df.selectExpr(f"avg(int({is_right}))").first()[0] >= 0.93


def write_synthetic_tables(folder) -> list[tuple]:
    """Write the documents, labels and benchmark tables and return the document rows.

    Documents 0-59 are clean, 60-79 are low quality, 80 is an exact duplicate,
    81 is a near duplicate and 82 contains a benchmark item.
    """
    rng = random.Random(14)
    benchmark_text, texts = generate_text(rng, 30), [
        generate_text(rng, rng.randint(100, 300)) for _ in range(60)
    ]
    texts += [generate_text(rng, 150).upper().replace(" ", "!! ") for _ in range(20)]
    texts += [
        texts[0],
        apply_random_edits(rng, texts[1], 1),
        f"{generate_text(rng, 200)} {benchmark_text}",
    ]
    rows = [
        (i, text, "xx", f"source{i % 3}", len(text)) for i, text in enumerate(texts)
    ]
    labels = [(doc_id, int(doc_id < 60), 0) for doc_id in range(0, 80, 2)]
    write_rows(folder / "documents.parquet", DOCUMENTS_TABLE_SCHEMA, rows)
    write_rows(
        folder / "labels.parquet", "doc_id bigint, quality int, toxic int", labels
    )
    write_rows(
        folder / "benchmark.parquet",
        "item_id bigint, text string",
        [(1, benchmark_text)],
    )
    return rows


def run_pipeline_stages(spark, folder, rows) -> list[list]:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = documents(spark, rows, DOCUMENTS_TABLE_SCHEMA)
        rows = materialize(stage(spark, docs, str(folder)), "stage").collect()
        results.append(rows)
    return results


def test_pipeline_stages_produce_expected_output(spark, new_folder):
    folder = new_folder()
    *filter_outputs, mixed_rows, stored_rows = run_pipeline_stages(
        spark, folder, write_synthetic_tables(folder)
    )
    retained_ids = [sorted(row.doc_id for row in rows) for rows in filter_outputs]
    assert retained_ids == [[*range(60), 80, 81, 82], [*range(60), 82], [*range(60)]]
    total_words = sum(len(models.words(row.text)) for row in filter_outputs[-1])
    for source_index in range(3):
        texts = [
            row.text for row in mixed_rows if row.source == f"source{source_index}"
        ]
        assert (
            abs(
                len(models.words(" ".join(texts)))
                - total_words * (source_index + 1) / 6
            )
            <= 0.5
        )
    assert all(row.n_chars == len(row.text) for row in mixed_rows)
    assert sorted(row.doc_id for row in stored_rows) == sorted(
        row.doc_id for row in mixed_rows
    )


def test_pipeline_drops_documents_contaminated_by_short_benchmark_items(
    spark, new_folder
):
    folder = new_folder()
    items = [(1, "a b c"), (2, "d e f g h i j k l")]
    write_rows(folder / "benchmark.parquet", "item_id bigint, text string", items)
    texts = ["x x a b c x x", "x d e f g x i j k l x", "x a b x d e f g x"]
    docs = documents(
        spark,
        [(*row, None, None, None) for row in enumerate(texts)],
        DOCUMENTS_TABLE_SCHEMA,
    )
    decontaminated_df = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(folder))
    assert [row.doc_id for row in decontaminated_df.collect()] == [2]


def test_pipeline_runs_end_to_end(spark, new_folder):
    folder = new_folder()
    write_synthetic_tables(folder)
    stored_rows = corpus_pipeline.run(spark, str(folder)).orderBy("start").collect()
    assert {row.doc_id for row in stored_rows} < set(range(60))
    assert stored_rows[-1].start == sum(row.n_tokens for row in stored_rows[:-1])


def test_pipeline_stages_handle_empty_input(spark, new_folder):
    folder = new_folder()
    write_synthetic_tables(folder)
    assert run_pipeline_stages(spark, folder, []) == [[]] * 5


@pytest.mark.parametrize(
    ("number", "blank", "repeated"),
    [(0, 0, 2), (1, 3, 1), (2, 3, 2), (3, 0, 2), (4, 3, 2)],
)
def test_pipeline_stages_handle_edge_case_rows(
    spark, new_folder, number, blank, repeated
):
    folder = new_folder()
    write_synthetic_tables(folder)
    docs = documents(
        spark,
        [(*row, None, None, None) for row in make_edge_case_rows()],
        DOCUMENTS_TABLE_SCHEMA,
    )
    result_df = corpus_pipeline.STAGES[number][1](spark, docs, str(folder))
    assert number == 4 or result_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
    ids = [row.doc_id for row in result_df.collect()]
    assert (sum(map(ids.count, (-5, -4, -3))), ids.count(1001)) == (blank, repeated)
