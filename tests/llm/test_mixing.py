"""Test that mixing meets each source's budget exactly, sampling in a reproducible random order."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm import models
from tests.llm.corpora import DOCS_SCHEMA, documents, make_edge_case_rows, generate_text
from tests.support import to_multiset, create_session_with_conf
from tidegate.llm.mixing import apply_mix, cycling_weights, fixed_weights, plan_mix
from tidegate.plans.joins import BROADCAST_BYTES_SETTING

pytestmark = pytest.mark.concurrent

DOCS_WITH_SOURCE_SCHEMA = f"{DOCS_SCHEMA}, source string"


def corpus(spark):
    """Create 10-word documents: 800 words from "big", 150 from "mid" and 50 with a null source."""
    rng = random.Random(5)
    sources = ["big"] * 80 + ["mid"] * 15 + [None] * 5
    rows = [
        (doc_id, generate_text(rng, 10), source)
        for doc_id, source in enumerate(sources)
    ]
    return documents(spark, rows, DOCS_WITH_SOURCE_SCHEMA)


def count_words_by_source(mixed_df) -> dict:
    counts = Counter()
    for row in mixed_df.select("source", "text").collect():
        counts[row.source] += len(models.words(row.text))
    return dict(counts)


def test_redistributes_excess_budget_from_capped_source(spark):
    docs = corpus(spark)
    plan = plan_mix(docs, cycling_weights([1, 2, 3]))
    budgets = {"big": 400, "mid": 450, None: 150}
    assert dict(plan.select("source", "target").distinct().collect()) == pytest.approx(
        budgets
    )
    assert count_words_by_source(apply_mix(docs, plan)) == budgets


def test_truncates_one_document_per_source_after_full_epochs(spark):
    docs = corpus(spark)
    plan = plan_mix(docs, fixed_weights({"big": 2, "mid": 1}))
    mixed_df = apply_mix(docs, plan)
    assert count_words_by_source(mixed_df) == {"big": 667, "mid": 333}
    allocation_counts = Counter(
        row.taken for row in plan.filter("source = 'mid'").collect()
    )
    assert allocation_counts == {30: 3, 23: 1, 20: 11}
    original_texts = dict(docs.select("doc_id", "text").collect())
    truncated_rows = mixed_df.filter("is_cut").collect()
    assert len(truncated_rows) == 2 and all(
        original_texts[row.doc_id].startswith(row.text) for row in truncated_rows
    )


def test_plan_depends_on_seed_but_not_partitioning_or_config(spark):
    def get_allocations(docs, seed):
        return to_multiset(
            plan_mix(docs, fixed_weights({}, 1), seed=seed).select("doc_id", "taken")
        )

    settings = {BROADCAST_BYTES_SETTING: "0", "spark.sql.adaptive.enabled": "false"}
    other_session_docs = corpus(create_session_with_conf(spark, settings)).repartition(
        5
    )
    assert (
        get_allocations(corpus(spark), 0)
        == get_allocations(other_session_docs, 0)
        != get_allocations(corpus(spark), 1)
    )


def test_oversized_budget_is_capped_at_max_epochs(spark):
    plan = plan_mix(corpus(spark), fixed_weights({}, 1), share=10, max_epochs=2)
    assert to_multiset(plan.select("taken")) == {(20,): 100}


def test_handles_edge_case_rows(spark):
    sources = ["empty"] * 3 + [
        "",
        "",
        "é",
        "é",
        None,
        None,
        "Z",
        "a",
        "a",
        "a",
        None,
        "é",
    ]
    rows = [
        (*row, source)
        for row, source in zip(make_edge_case_rows(), sources, strict=True)
    ]
    docs = documents(spark, rows, DOCS_WITH_SOURCE_SCHEMA)
    plan = plan_mix(docs, cycling_weights([1, 2, 3]))
    word_counts = [(doc_id, len(models.words(text))) for doc_id, text, _ in rows]
    assert to_multiset(
        plan.filter("taken <= 3 * size").select("doc_id", "size")
    ) == to_multiset(word_counts)
    budgets_df = (
        plan.filter("source_size > 0").select("source", F.round("target")).distinct()
    )
    assert count_words_by_source(apply_mix(docs, plan)) == dict(budgets_df.collect())


def test_handles_empty_input(spark):
    docs = documents(spark, [], DOCS_WITH_SOURCE_SCHEMA)
    assert apply_mix(docs, plan_mix(docs, cycling_weights([1]))).collect() == []
