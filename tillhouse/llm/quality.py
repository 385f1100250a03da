"""Quality classifier using attention-based multiple-instance learning (Ilse, Tomczak and Welling, ICML 2018).

A document is a bag of passages, and only the bag has a label. Each passage is encoded, the encodings are pooled with
gated attention, and the result is scored. The model can thus learn that one bad passage disqualifies a long document.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, ceil, greatest, lit, octet_length

from tillhouse.llm.blocks import (
    lengths_to_offsets,
    iter_text_blocks,
    ranges,
    mix64,
    iter_utf8_bytes,
)
from tillhouse.llm.learning import (
    Parameters,
    minimize_with_adam,
    sigmoid,
    sample_training_data,
    limit_to_budget,
)
from tillhouse.operators.frames import ensure_min_parallelism
from tillhouse.scratch import release

PASSAGE_BYTES = 256
WORD_BUCKETS = 120
# Byte frequencies, hashed word frequencies, and six measures of length and repetition.
NUM_FEATURES = 256 + WORD_BUCKETS + 6
ENCODING_SIZE = 32
ATTENTION_SIZE = 16
MAX_TRAINING_ROWS = 10_000
MAX_TRAINING_PASSAGES = 150_000
BAGS_PER_BATCH = 48
THRESHOLD = 0.3

_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64))


def _count_duplicate_keys(
    keys: np.ndarray, passage_ids: np.ndarray, n_passages: int
) -> np.ndarray:
    """Count the duplicate ``keys`` in each passage, excluding first occurrences."""
    packed_keys = np.sort(
        passage_ids.astype(np.uint64) << np.uint64(40) | keys >> np.uint64(24)
    )
    return np.bincount(
        (packed_keys[1:][packed_keys[1:] == packed_keys[:-1]] >> np.uint64(40)).astype(
            np.intp
        ),
        minlength=n_passages,
    )


def _compute_passage_features(content: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute features for consecutive passages of the given lengths, as square roots of ratios quantised to uint8."""
    n_passages = len(lengths)
    byte_passage_ids = np.repeat(np.arange(len(lengths)), lengths)
    byte_counts = np.bincount(
        byte_passage_ids * 256 + content, minlength=n_passages * 256
    ).reshape(n_passages, 256)

    in_word = content > ord(" ")
    prev_in_word = np.concatenate([[False], in_word])
    prev_in_word[lengths_to_offsets(lengths)] = False
    word_starts = np.flatnonzero(in_word & ~prev_in_word[:-1])
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(_BYTE_HASHES.take(content) * in_word)]
    )
    word_hashes = mix64(np.diff(prefix_sums[np.append(word_starts, len(content))]))
    passage_ids = byte_passage_ids[word_starts]
    buckets = passage_ids * WORD_BUCKETS + (
        word_hashes % np.uint64(WORD_BUCKETS)
    ).astype(np.intp)
    word_counts = np.bincount(buckets, minlength=n_passages * WORD_BUCKETS).reshape(
        n_passages, WORD_BUCKETS
    )

    bigram_hashes = mix64(word_hashes[:-1]) + word_hashes[1:]
    repetition_counts = [
        np.bincount(
            passage_ids[1:][
                (word_hashes[1:] == word_hashes[:-1])
                & (passage_ids[1:] == passage_ids[:-1])
            ],
            minlength=n_passages,
        ),
        _count_duplicate_keys(word_hashes, passage_ids, n_passages),
        _count_duplicate_keys(
            bigram_hashes[same_passage := passage_ids[1:] == passage_ids[:-1]],
            passage_ids[1:][same_passage],
            n_passages,
        ),
    ]
    n_bytes = np.maximum(lengths, 1)
    n_words = np.maximum(word_counts.sum(axis=1), 1)
    ratios = [
        byte_counts / n_bytes[:, None],
        np.column_stack([word_counts, *repetition_counts]) / n_words[:, None],
        word_counts.sum(axis=1) / n_bytes,
        np.count_nonzero(byte_counts, axis=1) / 256,
        lengths / PASSAGE_BYTES,
    ]
    return np.rint(255 * np.sqrt(np.column_stack(ratios), dtype=np.float32)).astype(
        np.uint8
    )


def iter_passage_features(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the rows, byte offsets and features of evenly sized passages per block. An empty text has one passage."""
    for rows, offsets, chunks in iter_text_blocks(iter_utf8_bytes(texts), 0):
        sizes = np.fromiter(map(len, chunks), np.int64)
        counts = np.maximum(-(-sizes // PASSAGE_BYTES), 1)
        chunk_ids, positions = np.repeat(np.arange(len(chunks)), counts), ranges(
            0, counts
        )
        starts, ends = (
            index * sizes[chunk_ids] // counts[chunk_ids]
            for index in (positions, positions + 1)
        )
        yield rows[chunk_ids], offsets[chunk_ids] + starts, _compute_passage_features(
            np.frombuffer(b"".join(chunks), np.uint8), ends - starts
        )


def _encode(weights: Parameters, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each passage's encoding, tanh and sigmoid attention activations, and attention logit."""
    encodings = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
    signal = np.tanh(encodings @ weights["signal"] + weights["signal_bias"])
    gate = sigmoid(encodings @ weights["gate"] + weights["gate_bias"])
    return encodings, signal, gate, (signal * gate) @ weights["attention"]


def _softmax_per_bag(logits: np.ndarray, bag_sizes: np.ndarray) -> np.ndarray:
    starts = lengths_to_offsets(bag_sizes)[:-1]
    exp_logits = np.exp(
        logits - np.repeat(np.maximum.reduceat(logits, starts), bag_sizes)
    )
    return exp_logits / np.repeat(np.add.reduceat(exp_logits, starts), bag_sizes)


def loss_and_gradient(
    weights: Parameters, inputs: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
) -> tuple[float, Parameters]:
    """Return the mean log loss and its gradient for bags of ``bag_sizes`` consecutive passages."""
    encodings, signal, gate, logits = _encode(weights, inputs)
    attention = _softmax_per_bag(logits, bag_sizes)
    pooled = np.add.reduceat(
        attention[:, None] * encodings, lengths_to_offsets(bag_sizes)[:-1]
    )
    margins = pooled @ weights["output"] + weights["output_bias"]

    grad_margin = (sigmoid(margins) - labels) / len(labels)
    weighted_grad = attention * np.repeat(grad_margin, bag_sizes)
    grad_logit = weighted_grad * (
        (encodings - np.repeat(pooled, bag_sizes, axis=0)) @ weights["output"]
    )
    grad_product = np.outer(grad_logit, weights["attention"])
    grad_signal = grad_product * gate * (1 - signal**2)
    grad_gate = grad_product * signal * gate * (1 - gate)
    grad_encoding = (
        np.outer(weighted_grad, weights["output"])
        + grad_signal @ weights["signal"].T
        + grad_gate @ weights["gate"].T
    )
    grad_encoding *= 1 - encodings**2
    return float(np.mean(np.logaddexp(0, margins) - labels * margins)), {
        "encoder": inputs.T @ grad_encoding,
        "encoder_bias": grad_encoding.sum(axis=0),
        "signal": encodings.T @ grad_signal,
        "signal_bias": grad_signal.sum(axis=0),
        "gate": encodings.T @ grad_gate,
        "gate_bias": grad_gate.sum(axis=0),
        "attention": (signal * gate).T @ grad_logit,
        "output": pooled.T @ grad_margin,
        "output_bias": grad_margin.sum(keepdims=True),
    }


def init_weights(rng: np.random.Generator) -> Parameters:
    shapes = {
        "encoder": (NUM_FEATURES, ENCODING_SIZE),
        "signal": (ENCODING_SIZE, ATTENTION_SIZE),
        "gate": (ENCODING_SIZE, ATTENTION_SIZE),
    }
    weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {f"{name}_bias": np.zeros(shape[1]) for name, shape in shapes.items()}
    weights |= {
        "attention": np.zeros(ATTENTION_SIZE),
        "output": np.zeros(ENCODING_SIZE),
        "output_bias": np.zeros(1),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


@dataclass(frozen=True)
class QualityModel:
    """Holds the network's ``weights`` and the feature means used to centre its inputs."""

    weights: Parameters
    centre: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray, steps: int
    ) -> "QualityModel":
        """Train on bags of ``bag_sizes`` consecutive rows of ``features``. With no bags, every score is 0.5."""
        rng = np.random.default_rng(0)
        feature_means = (features.sum(axis=0) / max(len(features), 1)).astype(
            np.float32
        )
        model = cls(init_weights(rng), feature_means)
        starts = lengths_to_offsets(bag_sizes)

        def compute_gradient(weights: Parameters) -> Parameters:
            bag_ids = rng.integers(len(labels), size=BAGS_PER_BATCH)
            inputs = model._inputs(
                features[ranges(starts[bag_ids], bag_sizes[bag_ids])]
            )
            _, grads = loss_and_gradient(
                weights, inputs, bag_sizes[bag_ids], labels[bag_ids].astype(np.float32)
            )
            return {name: grad + 1e-4 * weights[name] for name, grad in grads.items()}

        return cls(
            minimize_with_adam(
                model.weights, compute_gradient, steps if len(labels) else 0, 0.01
            ),
            feature_means,
        )

    def _inputs(self, features: np.ndarray) -> np.ndarray:
        return (features - self.centre) / np.float32(255)

    def assess(self, texts: pa.Array) -> pa.StructArray:
        """Score texts. The output layer is linear, so each passage's encoding is reduced to a logit and a margin."""
        blocks = [np.empty((4, 0))]
        for rows, offsets, features in iter_passage_features(texts):
            encodings, _, _, logits = _encode(
                self.weights, self._inputs(features).astype(float)
            )
            blocks.append([rows, offsets, logits, encodings @ self.weights["output"]])
        rows, offsets, logits, margins = np.hstack(blocks)
        bag_sizes = np.bincount(rows.astype(np.intp))
        attention = _softmax_per_bag(logits, bag_sizes)
        starts = lengths_to_offsets(bag_sizes)[:-1]
        scores = sigmoid(
            np.add.reduceat(attention * margins, starts) + self.weights["output_bias"]
        )
        top_passages = np.lexsort([-attention.round(9), rows])[starts]
        fields = [
            scores.round(9),
            offsets[top_passages].astype(np.int64),
            attention[top_passages].round(9),
        ]
        return pa.StructArray.from_arrays(
            fields, ["score", "focus_offset", "focus_weight"]
        )

    def assessment(self, text: Column | str) -> Column:
        """Return a struct of the text's ``score`` (0 to 1) and its highest-attention passage's byte offset and weight.

        Null text is treated as empty. If passages tie on attention weight, the first is reported.
        """

        @arrow_udf("score double, focus_offset bigint, focus_weight double")
        def score_quality(texts: pa.Array) -> pa.Array:
            return self.assess(texts)

        return score_quality(text)


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, offsets, features in iter_passage_features(batch["text"]):
            columns = [
                batch["example"].take(rows),
                offsets,
                batch["label"].take(rows),
                list(map(bytes, features)),
            ]
            yield pa.record_batch(
                columns, names=["example", "offset", "label", "features"]
            )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_passages: int = MAX_TRAINING_PASSAGES,
    steps: int = 800,
) -> QualityModel:
    """Train on the ``text`` of the ``documents`` labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    Uses a sample of at most ``max_rows`` whole documents (see ``sample_training_data``) and at most
    ``max_passages`` passages in total. Features are computed in Spark. Training is deterministic.
    """
    materialized_df = sample_training_data(documents, labels, max_rows)
    sample_df = limit_to_budget(
        materialized_df,
        greatest(ceil(octet_length("text") / PASSAGE_BYTES), lit(1)),
        max_passages,
    )
    features_df = ensure_min_parallelism(sample_df).mapInArrow(
        _featurize_batches, "example bigint, offset bigint, label int, features binary"
    )
    table = features_df.toArrow().sort_by(
        [("example", "ascending"), ("offset", "ascending")]
    )
    release(materialized_df)
    _, bag_starts, bag_sizes = np.unique(
        table["example"], return_index=True, return_counts=True
    )
    features = np.frombuffer(b"".join(table["features"].to_numpy()), np.uint8).reshape(
        -1, NUM_FEATURES
    )
    return QualityModel.fit(
        features, bag_sizes, table["label"].to_numpy()[bag_starts], steps
    )
