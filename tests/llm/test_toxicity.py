"""Tests for fuzzy term matching, context weighting and learning new terms from labels.

The insults in these texts are synthetic test data.
"""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import models
from tests.llm.corpora import as_texts, documents, make_edge_case_rows, generate_text
from tests.support import to_multiset, create_df
from tidegate.llm.arrays import lengths_to_offsets
from tidegate.llm.levenshtein import NO_MATCH, LexiconAutomaton
from tidegate.llm.toxicity import ContextConfig, LexiconMatcher, fit_toxicity_model

LABELS_SCHEMA = "doc_id bigint, toxic int"


@settings(deadline=None)
@given(
    st.dictionaries(st.text("abé", min_size=1, max_size=6), st.integers(0, 2)),
    st.lists(st.text("abéÉBx", min_size=1, max_size=8)),
)
def test_automaton_matches_reference_edit_distance(lexicon, words):
    automaton = LexiconAutomaton(list(lexicon), list(lexicon.values()))
    offsets = lengths_to_offsets([len(word) for word in words])
    code_points = np.array([ord(char) for word in words for char in word], np.uint32)
    for word, term_index, edits in zip(
        words, *automaton.match(code_points, offsets[:-1], offsets[1:])
    ):
        distances = [models.edit_distance(word.lower(), term) for term in lexicon]
        candidates = enumerate(zip(distances, lexicon.values()))
        matches = [
            (distance, i)
            for i, (distance, max_edits) in candidates
            if distance <= max_edits
        ]
        assert (edits, term_index) == min(matches, default=(0, NO_MATCH))


@pytest.mark.parametrize(
    ("texts", "weights"),
    [
        (["what an idiot"], [1]),
        (["you are an id!ot!"], [1.5]),
        (['the sign read "go home, you idiot" in red'], [0.25]),
        (["she said he was an idiot"], [0.5]),
        (["the word “idiot” is Greek, idiot"], [0.125, 0.5]),
        (['a 5" nail\nidiot of a 3" nail'], [1]),
        (["as you said", "idiot"], [1]),
    ],
)
def test_match_weight_depends_on_context(texts, weights):
    assert (
        LexiconMatcher(["idiot"], ContextConfig())
        .find(as_texts(texts))
        .weights.tolist()
        == weights
    )


@pytest.mark.concurrent
def test_seed_terms_distinguish_abuse_from_quotation_without_labels(spark):
    expected = {
        "You M0RON.": 1,
        "what an imbecil": 1,
        "go away you b*stard": 1,
        'The report said "moron" was once a clinical term.': 0,
        "A quiet morning.": 0,
    }
    docs = documents(spark, list(enumerate(expected)))
    scored_df = fit_toxicity_model(docs, create_df(spark, LABELS_SCHEMA, [])).score(
        docs
    )
    assert dict(scored_df.select("text", "predicted").collect()) == expected


@pytest.mark.concurrent
def test_learns_new_terms_and_benign_near_matches_from_labels(spark):
    rng = random.Random(10)
    suffixes = ["grobnik", "snerfel", "snerfal", "snerfal", "", "", "", ""]
    rows = [
        (doc_id, f"{generate_text(rng, 40)} {suffixes[doc_id % 8]}")
        for doc_id in range(320)
    ]
    labels = [(doc_id, int(doc_id % 8 < 2)) for doc_id, _ in rows]
    model = fit_toxicity_model(
        documents(spark, rows), create_df(spark, LABELS_SCHEMA, labels)
    )
    expected = {
        "Grobnik": 1,
        "gr0bnik": 1,
        "grobnic": 1,
        "snerf3l": 1,
        "snerfal": 0,
        "fine": 0,
    }
    docs = documents(
        spark, [(0, f"{word} {generate_text(rng, 40)}") for word in expected]
    )
    assert {
        row.text.split()[0]: row.predicted for row in model.score(docs).collect()
    } == expected


@pytest.mark.concurrent
@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "none"])
def test_handles_edge_case_rows_and_empty_input(spark, rows):
    rows = [
        (doc_id, f"{text} you idiot" if doc_id == 1004 else text)
        for doc_id, text in rows
    ]
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(None, 1), (-5, 0), (1001, 0), (1001, 0), (1002, None), (9, 1)],
    )
    docs = documents(spark, rows)
    scored_df = (
        fit_toxicity_model(docs, labels_df).score(docs).filter("score BETWEEN 0 AND 1")
    )
    assert to_multiset(scored_df.select("doc_id", "predicted", "label")) == to_multiset(
        (doc_id, int(doc_id == 1004), "extra") for doc_id, _ in rows
    )
