"""Test the ordinal classifier on held-out texts and the label model on rules of known accuracy."""

import random

import numpy as np
import pytest

from tests.llm import models
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import to_multiset, create_df
from tidegate.llm.quality_classifier import fit_ordinal_model
from tidegate.llm.quality_rules import LabelingRule, fit_label_model, with_text_signals

pytestmark = pytest.mark.concurrent

RATINGS_SCHEMA = "doc_id bigint, grade int"


def generate_corrupted_text(rng: random.Random, corruption_rate: float) -> str:
    """Generate synthetic text, corrupting each word with probability ``corruption_rate``."""
    words = generate_text(rng, rng.randint(150, 400)).split(" ")
    return " ".join(
        f"{word.upper()}$$" if rng.random() < corruption_rate else word
        for word in words
    )


def test_predicts_true_grades_on_held_out_texts(spark):
    rng = random.Random(11)
    corruption_rates = [0.9, 0.5, 0.2, 0.0]
    docs = documents(
        spark,
        [
            (doc_id, generate_corrupted_text(rng, corruption_rates[doc_id % 4]))
            for doc_id in range(400)
        ],
    )
    ratings_df = create_df(
        spark, RATINGS_SCHEMA, [(doc_id, doc_id % 4) for doc_id in range(300)]
    )
    model = fit_ordinal_model(docs, ratings_df, grades=4, max_docs=240)
    assert (np.diff(model.thresholds) > 0).all()
    predictions = model.grade(docs.filter("doc_id >= 300"), min_grade=2).collect()
    assert (
        np.mean([round(row.expected_grade) == row.doc_id % 4 for row in predictions])
        >= 0.95
    )
    assert all(row.selected == (row.doc_id % 4 >= 2) for row in predictions)


def test_classifier_handles_edge_case_rows(spark):
    rows = make_edge_case_rows()
    docs = documents(spark, make_edge_case_rows())
    ratings = [
        (None, 1),
        (-5, 0),
        (1001, 1),
        (1001, 1),
        (1002, 1),
        (1003, None),
        (1004, 7),
    ]
    predictions = (
        fit_ordinal_model(docs, create_df(spark, RATINGS_SCHEMA, ratings), 2)
        .grade(docs, 1)
        .collect()
    )
    assert to_multiset(
        (row.doc_id, row.p_selected > 0, row.label) for row in predictions
    ) == to_multiset(
        (doc_id, bool(models.words(text)), "extra") for doc_id, text in rows
    )


def test_grade_distribution_is_uniform_without_ratings(spark):
    model = fit_ordinal_model(
        documents(spark, []), create_df(spark, RATINGS_SCHEMA, []), grades=3
    )
    assert model.grade(documents(spark, []), 1).collect() == []
    row = model.grade(documents(spark, [(1, "any text")]), 1).first()
    assert (row.expected_grade, row.p_selected) == pytest.approx((1, 2 / 3), abs=0.01)


def test_recovers_rule_accuracies_without_labels(spark):
    rng = random.Random(12)
    accuracies = {"a": 0.95, "b": 0.9, "c": 0.8, "d": 0.75, "e": 0.55}

    def generate_vote_row(is_good: bool) -> tuple:
        votes = [
            is_good == (rng.random() < accuracy) for accuracy in accuracies.values()
        ]
        return is_good, *(vote if rng.random() < 0.8 else None for vote in votes)

    schema = ", ".join(f"{name} boolean" for name in ("good", *accuracies))
    signals_df = create_df(
        spark, schema, [generate_vote_row(rng.random() < 0.7) for _ in range(20_000)]
    )
    model = fit_label_model(
        signals_df, [LabelingRule(name, f"NOT {name}", name) for name in accuracies]
    )
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.shares[0] == pytest.approx(0.7, abs=0.02)
    accuracy_exprs = "avg(int(kept = good))", "avg(int((size(objections) = 0) = good))"
    posterior_accuracy, all_must_pass_accuracy = (
        model.judge(signals_df).selectExpr(*accuracy_exprs).first()
    )
    assert posterior_accuracy > 0.93 and all_must_pass_accuracy < 0.6


def test_text_signals_match_hand_computed_values(spark):
    text = "a b c d e f\n \n \na b c d e f\nÉ #|x. Zz"
    row = with_text_signals(documents(spark, [(1, text)])).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_distinct_words) == (
        15,
        19,
        2,
        9,
    )
    assert (row.n_lines, row.n_dup_lines, row.n_repeat_words) == (3, 1, 12)
    assert (row.n_letters, row.n_capitals, row.n_sentence_ends) == (16, 1, 1)


def test_rules_keep_prose_and_reject_corrupted_and_degenerate_texts(spark):
    rng = random.Random(13)
    rows = [
        (doc_id, generate_corrupted_text(rng, doc_id >= 80)) for doc_id in range(100)
    ] + make_edge_case_rows()
    signals_df = with_text_signals(documents(spark, rows))
    predictions = (
        fit_label_model(signals_df)
        .judge(signals_df)
        .select("doc_id", "n_words", "kept")
        .collect()
    )
    assert to_multiset(row[:2] for row in predictions) == to_multiset(
        (i, len(models.words(text))) for i, text in rows
    )
    assert {row.doc_id for row in predictions if row.kept} == {
        *range(80),
        1001,
        1002,
        1004,
        None,
    }


def test_rules_handle_empty_input(spark):
    signals_df = with_text_signals(documents(spark, []))
    assert fit_label_model(signals_df).judge(signals_df).collect() == []
