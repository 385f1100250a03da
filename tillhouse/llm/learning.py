"""Shared utilities for the text classifiers: bounded sampling of training data and gradient descent."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64

from tillhouse.scratch import materialize

Parameters = dict[str, np.ndarray]


def sample_training_data(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return distinct ``text`` and ``label`` rows for up to ``max_rows`` labelled ids, with their hash as ``example``.

    ``labels`` has ``doc_id`` and ``label``; rows with a null id or a label other than 0 or 1 are dropped. Ids are
    sampled in hash order, so the result is independent of partitioning. The bounded set of ids is broadcast to avoid
    shuffling the corpus. Texts are deduplicated per label, and null text is treated as an empty string.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    ordered = valid_labels.select("doc_id", col("label").cast("int")).orderBy(
        xxhash64("doc_id"), "doc_id", "label"
    )
    texts = documents.select("doc_id", coalesce("text", lit("")).alias("text"))
    sample = (
        texts.join(broadcast(ordered.limit(max_rows)), "doc_id")
        .drop("doc_id")
        .distinct()
    )
    return materialize(
        sample.withColumn("example", xxhash64("text", "label")), "training"
    )


def limit_to_budget(sample: DataFrame, size: Column, budget: int) -> DataFrame:
    """Keep whole training examples, in hash order, while their cumulative ``size`` is within ``budget``."""
    sample = sample.filter(size <= budget)
    example_hashes, sizes = (
        sample.select("example", size).toArrow().sort_by("example").columns
    )
    selected_hashes = example_hashes.to_numpy()[np.cumsum(sizes) <= budget]
    return (
        sample.filter(col("example") <= int(selected_hashes[-1]))
        if len(selected_hashes)
        else sample
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimize_with_adam(
    initial_params: Parameters,
    grad_fn: Callable[[Parameters], Parameters],
    steps: int,
    learning_rate: float,
) -> Parameters:
    """Run Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero to aid convergence."""
    params = {name: value.copy() for name, value in initial_params.items()}
    avg_grad, avg_sq_grad = (
        {name: np.zeros_like(value) for name, value in initial_params.items()}
        for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, grad in grad_fn(params).items():
            avg_grad[name] += 0.1 * (grad - avg_grad[name])
            avg_sq_grad[name] += 0.001 * (grad * grad - avg_sq_grad[name])
            params[name] -= (
                step_size * avg_grad[name] / (np.sqrt(avg_sq_grad[name]) + 1e-8)
            )
    return params
