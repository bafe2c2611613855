"""Test substring deduplication against brute-force window counts and the BWT against sorted suffixes."""

import os
import random
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import models
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)
from tests.support import to_multiset
from tidegate.llm import column_bwt
from tidegate.llm.substring_dedup import remove_repeated_substrings


def assert_matches_model(spark, rows, min_bytes, **options):
    texts = [(text or "").encode() for _, text in rows]
    expected = [
        (
            row[0],
            len(text),
            sum(n for _, n in spans),
            spans,
            models.remove_spans(text, spans),
        )
        for row, text, spans in zip(
            rows, texts, models.repeated_spans(texts, min_bytes)
        )
    ]
    result_df = remove_repeated_substrings(documents(spark, rows), min_bytes, **options)
    actual_df = result_df.select(
        "doc_id", "n_bytes", "n_removed", "removed_spans", "kept_bytes"
    )
    assert to_multiset(actual_df) == to_multiset(expected)
    return expected


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 1), st.integers(0, 4), st.text("ab", min_size=1, max_size=8)
        ),
        min_size=1,
    )
)
def test_scan_columns_yields_sorted_suffixes_and_lcp_lengths(entries):
    collections, starts, texts = zip(*sorted(entries, key=lambda entry: entry[0]))
    layout = column_bwt.StringLayout(
        *map(np.array, (collections, starts, list(map(len, texts))))
    )
    files = column_bwt.build(
        np.frombuffer("".join(texts).encode(), np.uint8), layout, 100
    )
    padded = [("~" * start + text).ljust(12, "~") for start, text in zip(starts, texts)]
    for column, order, lcp_lengths in column_bwt.scan_columns(*files, layout):
        suffixes = [f"{collections[i]}{padded[i][column:]}" for i in order]
        assert suffixes == sorted(suffixes)
        common_prefixes = [
            os.path.commonprefix(pair)[1:].split("~")[0] for pair in pairwise(suffixes)
        ]
        assert lcp_lengths.tolist() == list(map(len, common_prefixes))


@pytest.mark.concurrent
@pytest.mark.parametrize("max_collection", [2, 4096])
def test_deduplicates_shared_passages_near_duplicates_and_periodic_texts(
    spark, max_collection
):
    rng = random.Random(3)
    passage = generate_text(rng, 80)
    template = generate_text(rng, 400)
    texts = [
        generate_text(rng, 40) + passage[rng.randint(0, 150) :] + generate_text(rng, 30)
        for _ in range(40)
    ]
    texts += [apply_random_edits(rng, template, rng.randint(0, 12)) for _ in range(20)]
    texts += [
        generate_text(rng, 20) + "hé ho " * rng.randint(50, 70) + generate_text(rng, 9)
        for _ in range(9)
    ]
    assert_matches_model(
        spark, list(enumerate(texts)), 400, max_collection=max_collection
    )


@pytest.mark.concurrent
@pytest.mark.parametrize(("min_bytes", "max_collection"), [(1, 2), (12, 5), (13, 4096)])
def test_short_windows_over_binary_alphabet(spark, min_bytes, max_collection):
    rng = random.Random(min_bytes)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(40)]
    assert_matches_model(
        spark, list(enumerate(texts)), min_bytes, max_collection=max_collection
    )


@pytest.mark.concurrent
def test_matches_respect_min_bytes_and_document_boundaries(spark):
    rng = random.Random(4)
    at_threshold, below_threshold, split_text = (
        "".join(rng.choices("abcdefg", k=size)) for size in (400, 399, 600)
    )
    texts = [
        f"1{at_threshold}2",
        at_threshold,
        f"3{below_threshold}4",
        below_threshold,
        split_text,
        split_text[:300],
        split_text[300:],
        "z" * 401,
    ]
    expected = assert_matches_model(spark, list(enumerate(texts)), 400)
    assert [row[2] for row in expected] == [400, 400, 0, 0, 0, 0, 0, 401]


@pytest.mark.concurrent
@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "none"])
def test_handles_edge_case_rows_and_empty_input(spark, rows):
    assert_matches_model(spark, rows, 400)
