"""Test the MinHash search against a brute-force comparison of documents and benchmark items."""

import random

import pytest

from tests.llm import models
from tests.llm.corpora import (
    DOCS_SCHEMA,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)
from tests.support import to_multiset, create_df, get_physical_plan
from tidegate.llm.decontamination import flag_contamination

pytestmark = pytest.mark.concurrent

ITEMS_SCHEMA = "item_id bigint, text string"


def assert_matches_model(spark, rows, items, **options) -> int:
    flagged_df = flag_contamination(
        documents(spark, rows), create_df(spark, ITEMS_SCHEMA, items), **options
    )
    expected_matches = models.compute_containments([text for _, text in rows], items)
    assert to_multiset(
        flagged_df.select("doc_id", "contaminated", "containment", "matches")
    ) == to_multiset(
        (
            row[0],
            bool(matches),
            max((containment for _, containment in matches), default=0),
            matches,
        )
        for row, matches in zip(rows, expected_matches)
    )
    return sum(map(bool, expected_matches))


@pytest.mark.parametrize("block_bytes", [4000, 2**24])
def test_exact_edited_and_split_items_match_reference(spark, block_bytes):
    rng = random.Random(9)
    items = list(
        enumerate(
            generate_text(rng, size) for size in (5, 9, 12, 14, 30, 36, 59, 140, 700)
        )
    )
    texts = []
    for _, item in items:
        split_pos = item.index(" ", len(item) // 3)
        variants = [
            item,
            item.title().replace(" ", " - "),
            item[:split_pos],
            apply_random_edits(rng, item, 2),
        ]
        variants.append(
            f"{item[split_pos:]} {generate_text(rng, 300)} {item[:split_pos]}"
        )
        texts += [
            f"{generate_text(rng, rng.randint(1, 2000))} {variant} {generate_text(rng, 50)}"
            for variant in variants
        ]
    texts.append(" ".join(item for _, item in items))
    n_flagged = assert_matches_model(
        spark, list(enumerate(texts)), items, block_bytes=block_bytes
    )
    assert 20 < n_flagged < 37


def collect_matches(
    spark, texts: list[str], items: list[str], **options
) -> list[list[tuple]]:
    docs = documents(spark, list(enumerate(texts)))
    flagged_df = flag_contamination(
        docs, create_df(spark, ITEMS_SCHEMA, enumerate(items)), **options
    )
    return [
        row.matches for row in sorted(flagged_df.select("doc_id", "matches").collect())
    ]


def test_detects_items_shorter_than_a_shingle(spark):
    texts = [
        "x x x A, x x x",
        "b c x x x x x",
        "x x x d e f g",
        "x d e x g c b",
        "x b",
        "c x",
    ]
    matches = collect_matches(spark, texts, ["a", "b c", "d e f g"])
    assert matches == [[(0, 1.0)], [(1, 1.0)], [(2, 1.0)], [], [], []]


@pytest.mark.parametrize("size", [5, 9, 15, 28, 29])
def test_detects_item_with_single_edit_at_any_position(spark, size):
    item = [f"w{pos}" for pos in range(size)]
    edits = [(["new"], 1), (["new"], 0), ([], 1)]
    variants = [
        item[:pos] + inserted + item[pos + n_deleted :]
        for pos in range(size)
        for inserted, n_deleted in edits
    ]
    texts = [
        " ".join(padding + variant + padding)
        for variant in variants
        for padding in ([], ["x"] * 9)
    ]
    *variant_matches, half_item_matches = collect_matches(
        spark, [*texts, " ".join(item[: size // 2 + 1])], [" ".join(item)]
    )
    assert all(
        len(matches) == 1 and matches[0].containment >= 0.8
        for matches in variant_matches
    )
    assert half_item_matches == []


def test_edit_reduces_containment(spark):
    texts = ["x a b c d x f g h i x"]
    items = ["a b c d e f g h i"]
    assert collect_matches(spark, texts, items) == [[(0, 8 / 9)]]
    assert collect_matches(spark, texts, items, min_containment=0.9) == [[]]


def test_short_items_with_small_vocabulary_match_reference(spark):
    rng = random.Random(4)
    items = [" ".join(rng.choices("abc", k=size)) for size in [*range(1, 13)] * 2]
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 25))) for _ in range(60)]
    assert (
        assert_matches_model(spark, list(enumerate(texts)), list(enumerate(items))) > 50
    )


def test_handles_edge_case_documents_and_items(spark):
    rows = make_edge_case_rows()
    items = [
        (1, None),
        (2, ""),
        (3, "One!"),
        (4, rows[-2][1]),
        (4, rows[-2][1]),
        (5, rows[5][1]),
    ]
    assert assert_matches_model(spark, rows, [*items, (None, "again " * 7)]) == 7


@pytest.mark.parametrize("items", [[], [(1, None)]])
def test_flags_nothing_for_empty_benchmark(spark, items):
    assert assert_matches_model(spark, make_edge_case_rows(), items) == 0


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_flags_nothing_for_empty_documents(spark, rows):
    assert assert_matches_model(spark, rows, [(1, "a b c d e f")]) == 0


def test_filter_evaluates_udf_once_without_shuffle(spark):
    docs = create_df(spark, DOCS_SCHEMA, [(1, "a")])
    items = create_df(spark, ITEMS_SCHEMA, [(1, "a")])
    plan = get_physical_plan(flag_contamination(docs, items).filter("NOT contaminated"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
