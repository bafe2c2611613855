"""Test the Pitman-Yor sampler's distribution and that the model's probabilities sum to one."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm import models
from tests.llm.corpora import documents, make_edge_case_rows
from tidegate.llm.language_model import score_documents
from tidegate.llm.seating import PitmanYor


def exact_table_count_distribution(
    prior: PitmanYor, n_customers: int, n_other_tables: int, parent_prob: float
) -> np.ndarray:
    """Compute a dish's exact table count distribution by the Chinese restaurant process recurrence."""
    table_counts = np.arange(n_customers + 1)
    log_weights = np.full(n_customers + 1, -np.inf)
    log_weights[1] = 0
    log_new_table = np.log(
        (prior.strength + prior.discount * (n_other_tables + table_counts))
        * parent_prob
    )
    for n_seated in range(1, n_customers):
        log_existing_table = np.log(
            np.maximum(n_seated - prior.discount * table_counts, 1e-300)
        )
        log_weights = np.logaddexp(
            log_weights + log_existing_table, np.roll(log_weights + log_new_table, 1)
        )
    weights = np.exp(log_weights - log_weights.max())
    return weights / weights.sum()


def sample_table_counts(prior: PitmanYor, *dish) -> np.ndarray:
    return prior.reseat(
        *(np.full(20_000, value) for value in dish), np.random.default_rng(0)
    )


@pytest.mark.parametrize(
    "dish", [(1, 5, 0.1), (2, 0, 0.05), (7, 30, 0.02), (200, 900, 0.003)]
)
def test_sampled_table_counts_match_conditional_distribution(dish):
    empirical_probs = (
        np.bincount(sample_table_counts(PitmanYor(), *dish), minlength=dish[0] + 1)
        / 20_000
    )
    assert empirical_probs == pytest.approx(
        exact_table_count_distribution(PitmanYor(), *dish), abs=0.012
    )


@pytest.mark.parametrize(
    "dish", [(300, 5000, 0.002), (2000, 100_000, 0.01), (900, 20_000, 0.0005)]
)
def test_samples_match_exact_mean_and_std_for_large_counts(dish):
    exact_probs = exact_table_count_distribution(PitmanYor(), *dish)
    samples = sample_table_counts(PitmanYor(), *dish)
    mean = exact_probs @ np.arange(len(exact_probs))
    std = math.sqrt(exact_probs @ (np.arange(len(exact_probs)) - mean) ** 2)
    assert samples.mean() == pytest.approx(mean, abs=std / 4)
    assert samples.std() == pytest.approx(std, rel=0.1)


@pytest.mark.concurrent
@pytest.mark.parametrize("order", [1, 2, 3])
def test_text_probabilities_sum_to_one(spark, order):
    """Sum over all texts of up to eight words, since longer texts have little probability mass."""
    rng = random.Random(order)
    train_texts = [
        " ".join(rng.choices("ab", [3, 1], k=rng.choice([0, 1, 1, 2])))
        for _ in range(400)
    ]
    texts = frontier = [""]
    for _ in range(8):
        frontier = [
            f"{text} {word}" for text in frontier for word in ("a", "b", "unseen")
        ]
        texts = texts + frontier
    docs = documents(spark, list(enumerate(train_texts + texts)))
    options = {"burn_in": 0, "samples": 2, "chunk_bytes": 100_000}
    scores_df = score_documents(
        docs, col("doc_id") < len(train_texts), order, **options
    )
    total_prob = scores_df.filter("held_out").agg(F.sum(F.pow(10, "score"))).first()[0]
    assert 0.995 < total_prob <= 1 + 1e-9


@pytest.mark.concurrent
def test_shuffling_held_out_text_increases_perplexity(spark):
    rng = random.Random(6)

    def generate_random_walk() -> list[str]:
        steps = np.cumsum(rng.choices([1, 2, 7], k=60)) + rng.randrange(50)
        return [f"w{step % 50}" for step in steps]

    texts = [generate_random_walk() for _ in range(101)]
    texts.append(rng.sample(texts[100], 60))
    docs = documents(spark, list(enumerate(map(" ".join, texts))))
    scores_df = score_documents(docs, col("doc_id") < 100, chunk_bytes=4000)
    ordered, shuffled = scores_df.filter("held_out").orderBy("doc_id").collect()
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert 3 < ordered.perplexity < 4.5 and shuffled.perplexity > 50


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("rows", "first"),
    [(make_edge_case_rows(), -3), (make_edge_case_rows(), 2**63 - 2), ([], 0)],
    ids=["odd", "untrained", "none"],
)
def test_handles_edge_case_rows(spark, rows, first):
    scores_df = score_documents(
        documents(spark, rows), col("doc_id") > first, burn_in=0, samples=1
    )
    train_mask = [doc_id is not None and doc_id > first for doc_id, _ in rows]
    unigram_scores = models.compute_unigram_scores(
        [text for _, text in rows], train_mask
    )
    expected = [
        (row[0], not is_train, *stats)
        for row, is_train, stats in zip(rows, train_mask, unigram_scores)
    ]
    actual = sorted(scores_df.collect(), key=lambda row: str(row[:3]))
    for row, expected_row in zip(
        actual, sorted(expected, key=lambda row: str(row[:3])), strict=True
    ):
        assert row[:6] == pytest.approx(expected_row)
        assert -math.inf < row.score < 0 if any(train_mask) else row.score == 0
