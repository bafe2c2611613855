"""Test that the Jaccard join produces exactly the same groups as an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm import models
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    vocabulary,
)
from tests.support import to_multiset
from tidegate.llm.jaccard_join import (
    keep_first_of_groups,
    similar_groups,
    similar_pairs,
)
from tidegate.llm.shingle_sets import choose_prefix_levels

pytestmark = pytest.mark.concurrent


def assert_matches_model(spark, rows, threshold=0.8, shingle_words=5, **options):
    groups_df = similar_groups(
        documents(spark, rows), threshold, shingle_words, **options
    )
    roots = models.find_connected_components(
        [text for _, text in rows], threshold, shingle_words
    )
    expected = []
    for (doc_id, text), root in zip(rows, roots):
        member_ids = [
            row[0] for row, other_root in zip(rows, roots) if other_root == root
        ]
        component_id = min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        n_shingles = len(
            models.build_shingles(models.words(models.lower(text)), shingle_words)
        )
        expected.append((doc_id, n_shingles, component_id, len(member_ids)))
    actual_df = groups_df.select(
        "doc_id", "n_shingles", "component_id", "component_size"
    )
    assert to_multiset(actual_df) == to_multiset(expected)
    return groups_df, len(set(roots))


def test_groups_chained_and_clustered_near_duplicates(spark):
    rng = random.Random(1)
    texts, template, shared_passage = (
        [],
        generate_text(rng, 100),
        generate_text(rng, 60),
    )
    for _ in range(12):
        texts.append(f"{generate_text(rng, rng.randint(5, 120))} {shared_passage}")
        texts += [
            apply_random_edits(rng, texts[-1], rng.randint(0, 5)) for _ in range(8)
        ]
    texts += [apply_random_edits(rng, template, rng.randint(1, 5)) for _ in range(150)]
    rng.shuffle(texts)
    _, n_groups = assert_matches_model(
        spark, list(enumerate(texts)), chunk_bytes=20_000
    )
    assert 13 < n_groups < 150


@pytest.mark.parametrize(("threshold", "choices"), [(0.5, 190), (0.8, 135)])
def test_groups_dense_sets_of_frequent_words(spark, threshold, choices):
    rng = random.Random(2)
    words = sorted(set(vocabulary(rng, 500)))[:choices]
    texts = [" ".join(rng.sample(words, rng.randint(90, 118))) for _ in range(120)]
    _, n_groups = assert_matches_model(
        spark, list(enumerate(texts)), threshold, shingle_words=1
    )
    assert 1 < n_groups < len(texts)


def test_similarity_threshold_is_inclusive(spark):
    rows = [(1, "a b c d e f g h"), (2, "A b c d e f g h i"), (3, "p q r s t u v")]
    _, n_groups = assert_matches_model(spark, [*rows, (4, "p q r s t u v w")])
    assert n_groups == 3


def test_deduplicates_edge_case_rows_to_one_per_group(spark):
    groups_df, n_groups = assert_matches_model(spark, make_edge_case_rows())
    docs = documents(spark, make_edge_case_rows())
    deduplicated_df = keep_first_of_groups(docs, groups_df)
    assert deduplicated_df.columns == docs.columns
    id_counts = Counter(row.doc_id for row in deduplicated_df.collect())
    assert (
        id_counts.total(),
        id_counts[1001],
        id_counts[1002],
        id_counts[-2],
        id_counts[-1],
    ) == (n_groups, 1, 2, 1, 0)


def test_pairs_and_link_counts_match_brute_force(spark):
    rng = random.Random(3)
    template = generate_text(rng, 150)
    texts = [
        None,
        "",
        template,
        template,
        *(apply_random_edits(rng, template, 4) for _ in range(60)),
    ]
    pairs_df, members_df = similar_pairs(documents(spark, list(enumerate(texts))))
    set_id_by_doc = dict(members_df.select("doc_id", "set_id").collect())
    shingle_sets = [
        models.build_shingles(models.words(models.lower(text))) for text in texts
    ]
    links = {
        (left_id, right_id): len(a & b) / len(a | b)
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if a and 5 * len(a & b) >= 4 * len(a | b)
    }
    expected_pairs = {
        (*sorted(map(set_id_by_doc.get, ids)), jaccard)
        for ids, jaccard in links.items()
        if jaccard < 1
    }
    assert (
        to_multiset(pairs_df) == to_multiset(expected_pairs)
        and len(expected_pairs) > 100
    )
    link_counts = Counter(doc_id for ids in links for doc_id in ids)
    assert to_multiset(members_df.select("doc_id", "n_links")) == to_multiset(
        (i, link_counts[i]) for i in set_id_by_doc
    )


def test_handles_empty_input(spark):
    assert_matches_model(spark, [])


def test_prefix_extends_only_while_next_token_cost_is_low():
    uniform_counts = np.full(100, 30)
    skewed_counts = np.append(np.full(21, 2), np.full(79, 10_000))
    sizes = np.array([100, 100])
    min_overlaps = np.array([80, 80])
    assert choose_prefix_levels(
        np.append(uniform_counts, skewed_counts), sizes, min_overlaps, 4
    ).tolist() == [4, 1]
