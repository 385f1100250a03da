"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

Based on Wang and Manning, "Baselines and Bigrams" (ACL 2012). Benign n-grams lower the score, and enough of them
would outweigh any toxic content, so long texts are scored both as a whole and per passage.
"""

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, desc, length

from tillhouse.llm.blocks import lengths_to_offsets, iter_text_blocks, strings
from tillhouse.llm.learning import (
    Parameters,
    minimize_with_adam,
    sigmoid,
    sample_training_data,
    limit_to_budget,
)
from tillhouse.operators.frames import ensure_min_parallelism
from tillhouse.scratch import materialize, release

NGRAM_SIZES = range(4, 9)
BUCKET_BITS = 22
NUM_BUCKETS = 1 << BUCKET_BITS
# Per-task counts are split into this many bucket ranges, which are aggregated in parallel.
NUM_BUCKET_RANGES = 16
# An n-gram is a feature only if a G-test shows with 99.9% confidence that its frequency depends on the label.
MIN_G_STATISTIC = 10.83
MAX_FEATURES = 8192
MAX_TRAINING_ROWS = 20_000
MAX_TRAINING_VALUES = 5_000_000
# Fraction of feature values kept in each training step, so that no example is fitted by a single rare n-gram.
DROPOUT_KEEP_PROB = 0.25
THRESHOLD = 0.7
# Passages overlap by about a sentence, so that a sentence on a boundary is still scored in full.
PASSAGE_CHARS = 1000
PASSAGE_OVERLAP = 200

_NGRAM_LOOKAHEAD = max(NGRAM_SIZES) - 1
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _ngram_buckets(text: str) -> np.ndarray:
    """Return the hash bucket for each n-gram size (rows) at each position where the longest size fits (columns)."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    n_positions = len(code_points) - _NGRAM_LOOKAHEAD
    hashes = np.ones(n_positions, np.uint32)
    buckets = np.empty((len(NGRAM_SIZES), n_positions), np.uint32)
    for size in range(1, _NGRAM_LOOKAHEAD + 2):
        hashes ^= code_points[size - 1 : size - 1 + n_positions]
        hashes *= _HASH_MULTIPLIER
        if size in NGRAM_SIZES:
            np.right_shift(
                hashes, 32 - BUCKET_BITS, out=buckets[NGRAM_SIZES.index(size)]
            )
    return buckets


def ngram_counts(
    texts: Iterable[str], bucket_mask: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram buckets of each lowercased text and their counts, optionally filtered by ``bucket_mask``."""
    current_row, row_counts = 0, None
    for rows, _, chunks in iter_text_blocks(
        (f" {text.lower()}{' ' * _NGRAM_LOOKAHEAD}" for text in texts), _NGRAM_LOOKAHEAD
    ):
        buckets = _ngram_buckets("".join(chunks))
        bounds = lengths_to_offsets(map(len, chunks))
        is_selected = None if bucket_mask is None else bucket_mask.take(buckets)
        for row, start, end in zip(rows, bounds, bounds[1:] - _NGRAM_LOOKAHEAD):
            chunk_buckets = (
                buckets[:, start:end]
                if is_selected is None
                else buckets[:, start:end][is_selected[:, start:end]]
            )
            unique_buckets, counts = np.unique(chunk_buckets, return_counts=True)
            if row != current_row:
                yield row_counts
            elif row_counts:
                unique_buckets, inverse = np.unique(
                    np.concatenate([row_counts[0], unique_buckets]), return_inverse=True
                )
                counts = np.bincount(inverse, np.concatenate([row_counts[1], counts]))
            current_row = row
            row_counts = (unique_buckets, counts)
    if row_counts:
        yield row_counts


@dataclass(frozen=True)
class ScaledNgrams:
    """The ``buckets`` selected as features, in ascending order, and their log-count ``ratios``."""

    buckets: np.ndarray
    ratios: np.ndarray

    def vectors(self, texts: Iterable[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a sparse vector (feature indexes, values) per text, where each value is ratio * (1 + log(count))."""
        bucket_mask = np.zeros(NUM_BUCKETS, bool)
        bucket_mask[self.buckets] = True
        for buckets, counts in ngram_counts(texts, bucket_mask):
            features = self.buckets.searchsorted(buckets)
            yield features, self.ratios[features] * (1 + np.log(counts))


def _passage_starts(text: str) -> range:
    """Return the start offsets of the passages covering a text, or an empty range if it fits in one passage."""
    return range(
        0,
        len(text) - PASSAGE_OVERLAP if len(text) > PASSAGE_CHARS else 0,
        PASSAGE_CHARS - PASSAGE_OVERLAP,
    )


def _iter_texts_and_passages(texts: Iterable[str]) -> Iterator[str]:
    for text in texts:
        yield text
        yield from (
            text[start : start + PASSAGE_CHARS] for start in _passage_starts(text)
        )


@dataclass(frozen=True)
class ToxicityModel:
    ngrams: ScaledNgrams
    weights: np.ndarray
    intercept: float

    def log_odds(self, texts: Iterable[str]) -> Iterator[float]:
        """Yield, for each text, the greater of its overall log-odds and the log of its passages' mean odds.

        The mean models one toxic passage at an unknown position. Unlike a maximum, it is not biased by text length.
        """
        texts, texts_copy = itertools.tee(texts)
        vectors = self.ngrams.vectors(_iter_texts_and_passages(texts_copy))
        logits = (
            values @ self.weights[features] + self.intercept
            for features, values in vectors
        )
        for text in texts:
            text_logit, *passage_logits = itertools.islice(
                logits, 1 + len(_passage_starts(text))
            )
            yield (
                max(
                    text_logit,
                    np.logaddexp.reduce(passage_logits) - np.log(len(passage_logits)),
                )
                if passage_logits
                else text_logit
            )

    def score(self, text: Column | str) -> Column:
        """Return the probability, from 0 to 1, that the text is toxic. Null text is scored as an empty string."""

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(sigmoid(np.fromiter(self.log_odds(strings(texts)), float)))

        return toxicity(text)


def _count_buckets_in_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each bucket's document frequency in clean and toxic texts, emitting one row per bucket range."""
    counts = np.zeros((2, NUM_BUCKETS), np.int32)
    for batch in batches:
        for label, (buckets, _) in zip(
            batch["label"].to_pylist(), ngram_counts(strings(batch["text"]))
        ):
            counts[label][buckets] += 1
    seen_buckets = np.flatnonzero(counts.any(axis=0)).astype(np.int32)
    bounds = seen_buckets.searchsorted(
        np.linspace(0, NUM_BUCKETS, NUM_BUCKET_RANGES + 1, dtype=np.int32)
    )
    list_columns = [
        pa.ListArray.from_arrays(bounds, values)
        for values in (seen_buckets, *counts[:, seen_buckets])
    ]
    yield pa.record_batch(
        [np.arange(NUM_BUCKET_RANGES), *list_columns],
        names=["range", "bucket", "clean", "toxic"],
    )


def log_count_ratios(
    clean_counts: np.ndarray, toxic_counts: np.ndarray, toxic_prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's log(toxic rate / clean rate) and the G statistic of the difference.

    Counts are smoothed in proportion to the class priors, so rare n-grams do not get extreme ratios.
    """
    classes = [(toxic_counts, toxic_prior), (clean_counts, 1 - toxic_prior)]
    toxic_rate, clean_rate = (count / prior + 2 for count, prior in classes)
    g_statistic = 2 * sum(
        count * np.log(np.maximum(count, 1) / (prior * (clean_counts + toxic_counts)))
        for count, prior in classes
    )
    return np.log(toxic_rate / clean_rate), g_statistic


def _select_ngram_features(sample: DataFrame, max_features: int) -> ScaledNgrams:
    chars_by_label = dict(sample.groupBy("label").agg(F.sum(length("text"))).collect())
    toxic_prior = (chars_by_label.get(1, 0) + 1) / (sum(chars_by_label.values()) + 2)

    def select_significant_buckets(partial_counts: pa.Table) -> pa.Table:
        buckets, *counts = (
            partial_counts[name].combine_chunks().flatten().to_numpy()
            for name in ("bucket", "clean", "toxic")
        )
        clean_counts, toxic_counts = (np.bincount(buckets, count) for count in counts)
        seen_buckets = np.flatnonzero(clean_counts + toxic_counts)
        ratios, g_statistic = log_count_ratios(
            clean_counts[seen_buckets], toxic_counts[seen_buckets], toxic_prior
        )
        return pa.table(
            {"bucket": seen_buckets, "ratio": ratios, "evidence": g_statistic}
        ).filter(g_statistic >= MIN_G_STATISTIC)

    top_features = (
        ensure_min_parallelism(sample)
        .mapInArrow(
            _count_buckets_in_partition,
            "range bigint, bucket array<int>, clean array<int>, toxic array<int>",
        )
        .groupBy("range")
        .applyInArrow(
            select_significant_buckets, "bucket bigint, ratio double, evidence double"
        )
        .orderBy(desc("evidence"), "bucket")
        .limit(max_features)
        .toArrow()
        .sort_by("bucket")
    )
    return ScaledNgrams(
        top_features["bucket"].to_numpy().astype(np.uint32),
        top_features["ratio"].to_numpy(),
    )


def _fit_logistic_regression(examples: pa.Table, n_features: int) -> Parameters:
    """Fit a logistic regression with dropout and an L2 penalty."""
    labels = examples["label"].to_numpy()
    features = examples["features"].combine_chunks()
    rows = features.value_parent_indices().to_numpy()
    columns = features.flatten().to_numpy()
    values = (
        examples["values"].combine_chunks().flatten().to_numpy() / DROPOUT_KEEP_PROB
    )
    rng = np.random.default_rng(0)

    def compute_gradient(params: Parameters) -> Parameters:
        weights = params["weights"]
        intercept = params["intercept"]
        keep_indexes = np.flatnonzero(
            np.frombuffer(rng.bytes(len(values)), np.uint8)
            < int(256 * DROPOUT_KEEP_PROB)
        )
        row = rows[keep_indexes]
        column = columns[keep_indexes]
        value = values[keep_indexes]
        errors = (
            sigmoid(np.bincount(row, value * weights[column], len(labels)) + intercept)
            - labels
        )
        return {
            "weights": np.bincount(column, value * errors[row], n_features) + weights,
            "intercept": errors.sum() + 0.01 * intercept,
        }

    return minimize_with_adam(
        {"weights": np.zeros(n_features), "intercept": np.zeros(1)},
        compute_gradient,
        200,
        0.1,
    )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_features: int = MAX_FEATURES,
    max_values: int = MAX_TRAINING_VALUES,
) -> ToxicityModel:
    """Train on the ``text`` of the ``documents`` labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    Spark counts n-grams in a sample of at most ``max_rows`` whole documents (see ``sample_training_data``) and converts
    the documents to sparse vectors. The weights are fitted on a subset limited to ``max_values`` values in total.
    Training is deterministic. With no labelled rows, every score is 0.5.
    """
    sample = sample_training_data(documents, labels, max_rows)
    ngrams = _select_ngram_features(sample, max_features)
    vector_type = pa.struct(
        {"features": pa.list_(pa.int32()), "values": pa.list_(pa.float64())}
    )

    @arrow_udf("features array<int>, values array<double>")
    def vectorize(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                (features.astype(np.int32), values)
                for features, values in ngrams.vectors(strings(texts))
            ],
            vector_type,
        )

    vectors = (
        ensure_min_parallelism(sample)
        .withColumn("vector", vectorize("text"))
        .select("example", "label", "vector.*")
    )
    vectors = materialize(vectors, "vectors")
    examples = (
        limit_to_budget(vectors, F.size("features"), max_values)
        .toArrow()
        .sort_by("example")
    )
    release(sample, vectors)
    params = _fit_logistic_regression(examples, len(ngrams.buckets))
    return ToxicityModel(ngrams, params["weights"], float(params["intercept"][0]))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose ``text`` scores below ``threshold``, unchanged. Each row is scored independently."""
    return documents.filter(model.score("text") < threshold)
