"""Test line deduplication against a sequential reference implementation."""

import random

import pytest

from tests.llm import models
from tests.llm.corpora import DOCS_SCHEMA, documents, make_edge_case_rows, vocabulary
from tests.support import assert_matches_sql, to_multiset, get_physical_plan, write_rows
from tidegate.llm import queries
from tidegate.llm.line_dedup import remove_repeated_lines

pytestmark = pytest.mark.concurrent


@pytest.mark.parametrize("min_run", [1, 3, 5])
def test_matches_sequential_reference(spark, min_run):
    rng = random.Random(min_run)
    lines = ["alpha", " alpha\r", "beta", "gamma", "délta", "", " \t"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 30))) for _ in range(40)]
    deduplicated_df = remove_repeated_lines(
        documents(spark, list(enumerate(texts))), min_run
    )
    expected = enumerate(models.deduplicate_lines(texts, min_run))
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        expected
    )
    assert "Python" not in get_physical_plan(deduplicated_df)


def test_extends_match_in_both_directions_and_keeps_first_occurrence(spark):
    rows = [(1, "a\nb\nc\nd\ne"), (2, "x\na\nb\n\nc\nd\ne\ny\na\nb")]
    deduplicated_df = remove_repeated_lines(documents(spark, rows))
    assert to_multiset(
        deduplicated_df.select("text", "n_lines", "n_removed_lines", "removed_runs")
    ) == to_multiset([(rows[0][1], 5, 0, []), ("x\ny\na\nb", 10, 6, [(2, 7)])])


def generate_paragraphs(*word_counts: int) -> list[str]:
    rng = random.Random(3)
    return [" ".join(vocabulary(rng, n_words)) for n_words in word_counts]


def test_empties_duplicate_documents_of_one_or_two_lines(spark):
    (long_paragraph,) = generate_paragraphs(2000)
    texts = [long_paragraph, f"{long_paragraph} more\n\nend", "a", "a\nb"]
    deduplicated_df = remove_repeated_lines(
        documents(spark, list(enumerate(texts * 2)))
    )
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        enumerate([*texts, "", "", "", ""])
    )


def test_removes_short_duplicate_runs_that_meet_min_word_count(spark, new_folder):
    p50, p49, p25, other_p25, p24 = generate_paragraphs(50, 49, 25, 25, 24)
    first_text = "\n".join(["title", p50, "end", p49, "tail", p25, other_p25, p24])
    cases = [
        (first_text, first_text),
        (f"a\n{p50}\nb", "a\nb"),
        (f"c\ntitle\n\n {p50}\nd", "c\nd"),
        (f"e\ntitle\n\n{p50}\n\nend\nf", "e\nf"),
        (f"g\n{p49}\nh", f"g\n{p49}\nh"),
        (f"i\n{p49}\ntail", "i"),
        (f"{p25}\n{other_p25}\nj", "j"),
        (f"k\n{other_p25}\n{p24}", f"k\n{other_p25}\n{p24}"),
        (f"{p49} l\n{p49} l", f"{p49} l"),
        (p50, ""),
        ("title", "title"),
    ]
    (texts, expected), data_dir = zip(*cases), new_folder()
    write_rows(data_dir / "documents.parquet", DOCS_SCHEMA, enumerate(texts))
    actual_df = queries.repeated_line_runs(spark, str(data_dir))
    assert to_multiset(actual_df.select("doc_id", "text")) == to_multiset(
        enumerate(expected)
    )
    assert_matches_sql(actual_df, str(data_dir), queries.DEDUPLICATED_LINES_SQL)


@pytest.mark.parametrize("min_run", [2, 3, 5])
def test_mixed_length_paragraphs_match_sequential_reference(spark, min_run):
    rng = random.Random(min_run)
    lines = generate_paragraphs(0, 0, 0, 1, 2, 7, 12, 13, 13, 24, 25, 26, 49, 50, 120)
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(300)]
    deduplicated_df = remove_repeated_lines(
        documents(spark, list(enumerate(texts))), min_run
    )
    expected = enumerate(models.deduplicate_lines(texts, min_run))
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        expected
    )


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows()
    distinct_rows = list(dict.fromkeys(rows))
    expected = dict(
        zip(
            distinct_rows,
            models.deduplicate_lines([text for _, text in distinct_rows], 3),
        )
    )
    deduplicated_df = remove_repeated_lines(documents(spark, rows))
    assert to_multiset(
        deduplicated_df.select("doc_id", "text", "lines")
    ) == to_multiset((row[0], expected[row], "extra") for row in rows)


def test_handles_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
