"""Document quality grading by ordinal regression on hashed text features.

The cumulative-link model (McCullagh, 1980) scores each text with a single weight vector, and maps
the score to grades using ordered thresholds: ``P(grade > k) = sigmoid(score - threshold[k])``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tidegate.llm.arrays import (
    lengths_to_offsets,
    changes,
    to_list_array,
    mix64,
    owners,
)
from tidegate.llm.columns import with_text_columns
from tidegate.llm.fitting import sample_labelled_docs, minimise, sigmoid
from tidegate.llm.memory import with_memory_release
from tidegate.llm.texts import Spans, TextBatch, occurrences

_EXAMPLES_SCHEMA = "id bigint, label int, features array<int>, values array<float>"
_GRADES_SCHEMA = "expected_grade double, p_selected double, selected boolean"


@dataclass(frozen=True)
class OrdinalModel:
    """Weights indexed by feature hash, and the increasing thresholds between grades 0, 1, 2, ..."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: TextBatch) -> np.ndarray:
        """Return each text's tail probabilities ``P(grade >= k)`` for k = 1, 2, ..."""
        words = texts.words()
        text_indices, features, values = _extract_hashed_features(
            texts, words, len(self.weights)
        )
        scores = np.bincount(text_indices, self.weights[features] * values, len(texts))
        return sigmoid(scores[:, None] - self.thresholds) * (words.counts > 0)[:, None]

    def grade(
        self, docs: DataFrame, min_grade: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Add ``expected_grade``, ``p_selected`` (``P(grade >= min_grade)``) and ``selected``.

        Texts with no words, including nulls, get grade 0 with probability 1. Rows are scored
        independently, so ids and duplicates have no effect. Other columns are passed through.
        """
        if not 1 <= min_grade <= len(self.thresholds):
            raise ValueError(f"min_grade must lie between 1 and {len(self.thresholds)}")

        def predict(texts: TextBatch) -> dict[str, np.ndarray]:
            tail_probs = self.tails(texts)
            p_selected = tail_probs[:, min_grade - 1]
            return {
                "expected_grade": tail_probs.sum(axis=1),
                "p_selected": p_selected,
                "selected": p_selected >= min_probability,
            }

        return with_text_columns(docs, _GRADES_SCHEMA, lambda: predict)


def fit_ordinal_model(
    docs: DataFrame,
    ratings: DataFrame,
    grades: int,
    max_docs: int = 10_000,
    feature_bits: int = 16,
    l2_penalty: float = 0.3,
) -> OrdinalModel:
    """Fit a model on up to ``max_docs`` documents labelled in ``ratings`` (``doc_id``, ``grade``).

    Valid grades are 0 to ``grades - 1``; null and out-of-range grades are dropped. A document with
    multiple ratings is used once, with its lowest grade. Spark hashes the features into
    ``2 ** feature_bits`` buckets, and the model is fitted locally on the collected sample. One
    featureless pseudo-example is added per grade, so all grades are equally likely without ratings.
    """
    if grades < 2 or not 1 <= feature_bits <= 22:
        raise ValueError(
            "there must be at least 2 grades, and between 1 and 22 feature bits"
        )
    n_features = 2**feature_bits

    def to_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in TextBatch.of_rows(batches):
            text_indices, features, values = _extract_hashed_features(
                texts, texts.words(), n_features
            )
            order = np.argsort(text_indices, kind="stable")
            counts = np.bincount(text_indices)
            list_arrays = [
                to_list_array(counts, features[order]),
                to_list_array(counts, values[order]),
            ]
            names = ["id", "label", "features", "values"]
            yield pa.record_batch([rows["id"], rows["label"], *list_arrays], names)

    valid_ratings = ratings.filter(col("grade").between(0, grades - 1))
    sample = sample_labelled_docs(docs, valid_ratings, "grade", max_docs)
    examples = (
        sample.mapInArrow(with_memory_release(to_examples), _EXAMPLES_SCHEMA)
        .toArrow()
        .sort_by("id")
    )
    return _fit(examples, grades, n_features, l2_penalty)


def _extract_hashed_features(
    texts: TextBatch, words: Spans, n_features: int
) -> tuple[np.ndarray, ...]:
    """Return word, word shape, line and length features as sparse (text, feature, value) arrays.

    Each value is the square root of the feature's relative frequency within its family, so every
    family has unit L2 norm regardless of text length.
    """
    word_hashes = texts.lower().hashes(words)
    lines = texts.runs(texts.data != ord("\n"))
    is_repeated_line = occurrences(texts.hashes(lines), lines.counts) > 1
    families = (
        (word_hashes.view(np.int64), words.counts),
        (
            2 * _encode_word_shapes(texts, words)
            + changes(word_hashes, owners(words.counts)),
            words.counts,
        ),
        (2 * _log2_bucket(lines.ends - lines.starts) + is_repeated_line, lines.counts),
        (_log2_bucket(words.counts), np.ones(len(texts), np.int64)),
    )
    flat_indices, values = [], []
    for family_id, (tokens, counts) in enumerate(families):
        features = (mix64(tokens + (family_id << 40)) >> 40).view(
            np.int64
        ) & n_features - 1
        unique_indices, frequencies = np.unique(
            owners(counts) * n_features + features, return_counts=True
        )
        flat_indices.append(unique_indices)
        values.append(np.sqrt(frequencies / counts[unique_indices // n_features]))
    text_indices, features = np.divmod(np.concatenate(flat_indices), n_features)
    return (
        text_indices,
        features.astype(np.int32),
        np.concatenate(values, dtype=np.float32),
    )


def _encode_word_shapes(texts: TextBatch, words: Spans) -> np.ndarray:
    """Encode each word's length bucket and the character classes of its first and last two bytes."""
    char_classes = np.arange(256)
    for first, last in ("az", "AZ", "09"):
        char_classes[ord(first) : ord(last) + 1] = ord(first)
    char_classes[0x80:] = ord("a")
    shapes = _log2_bucket(words.ends - words.starts)
    for offsets in (
        words.starts,
        np.maximum(words.ends - 2, words.starts),
        words.ends - 1,
    ):
        shapes = shapes << 8 | char_classes.take(texts.data[offsets])
    return shapes


def _log2_bucket(lengths: np.ndarray) -> np.ndarray:
    return np.frexp(lengths)[1].astype(np.int64)


def _fit(
    examples: pa.Table, grades: int, n_features: int, l2_penalty: float
) -> OrdinalModel:
    """Maximise the L2-penalised log-likelihood. Gaps between thresholds are fitted in log space."""
    counts = pc.list_value_length(examples["features"]).to_numpy()
    features, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("features", "values")
    )
    features, starts = features.astype(np.intp), lengths_to_offsets(counts)[:-1]
    labels = np.append(examples["label"].to_numpy(), np.arange(grades))

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[:n_features], np.cumsum(
            [params[n_features], *np.exp(params[n_features + 1 :])]
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack_params(params)
        scores = np.append(
            np.add.reduceat(weights[features] * values, starts), np.zeros(grades)
        )
        cutpoints = np.array([-np.inf, *thresholds, np.inf])
        p_at_least = sigmoid(scores - cutpoints[labels])
        p_above = sigmoid(scores - cutpoints[labels + 1])
        likelihood = p_at_least - p_above + 1e-12
        lower_term = p_at_least * (1 - p_at_least) / likelihood
        upper_term = p_above * (1 - p_above) / likelihood
        score_grad = np.repeat((upper_term - lower_term)[:-grades], counts)
        weight_grad = (
            np.bincount(features, score_grad * values, n_features)
            + l2_penalty * weights
        )
        threshold_grad = (
            np.bincount(labels, lower_term)[1:] - np.bincount(labels, upper_term)[:-1]
        )
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1] * [
            1,
            *np.exp(params[n_features + 1 :]),
        ]
        loss = l2_penalty / 2 * (weights @ weights) - np.log(likelihood).sum()
        return loss, np.append(weight_grad, gap_grad)

    weights, thresholds = unpack_params(
        minimise(objective, np.zeros(n_features + grades - 1))
    )
    return OrdinalModel(weights.astype(np.float32), thresholds)
