"""Utilities for fitting small models on a bounded sample of labelled documents."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, min_by, xxhash64

from tidegate.arguments import require_positive
from tidegate.llm.columns import doc_key_exprs, text_bytes

_LBFGS_HISTORY_SIZE = 10


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_docs: int
) -> DataFrame:
    """Sample up to ``max_docs`` rows of ``id``, ``text`` (as bytes) and ``label`` by id hash.

    Rows with a null id or label are dropped. Rows are deduplicated by id, keeping the lowest label
    and the text with the lowest hash.
    """
    require_positive(max_docs=max_docs)
    doc_labels = labels.select(
        col("doc_id").cast("bigint").alias("id"), col(label_col).cast("int")
    )
    doc_labels = doc_labels.dropna().groupBy("id").agg(F.min(label_col).alias("label"))
    texts = docs.select(*doc_key_exprs(), text_bytes().alias("text"))
    sampled_labels = (
        doc_labels.join(texts, "id", "semi")
        .orderBy(xxhash64("id"), "id")
        .limit(max_docs)
    )
    return (
        texts.join(broadcast(sampled_labels), "id")
        .groupBy("id", "label")
        .agg(min_by("text", "digest").alias("text"))
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int = 100,
) -> np.ndarray:
    """Minimise a smooth function with L-BFGS. ``objective`` returns its value and gradient."""
    x = x0.astype(float)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    value, gradient = objective(x)
    for _ in range(max_iter):
        direction = -_apply_inverse_hessian(gradient, history)
        for step_size in 0.5 ** np.arange(30):
            new_value, new_gradient = objective(x + step_size * direction)
            if new_value <= value + 1e-4 * step_size * (gradient @ direction):
                break
        else:
            break
        step = step_size * direction
        grad_delta = new_gradient - gradient
        improvement = value - new_value
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
        x = x + step
        value = new_value
        gradient = new_gradient
        if improvement <= 1e-6 * abs(value):
            break
    return x


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    result, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append((step @ result) / (step @ grad_delta))
        result -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    result *= (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        result += (alpha - (grad_delta @ result) / (step @ grad_delta)) * step
    return result
