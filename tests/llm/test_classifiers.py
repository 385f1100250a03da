"""Tests for the toxicity and quality classifiers. The insults and junk text are synthetic."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tests.llm.support import documents, generate_text
from tests.support import collect_sorted_rows
from tillhouse.llm import blocks, learning, quality, queries, toxicity
from tillhouse.session import create_literal_df
from tillhouse.sources.tables import read_with_inferred_schema

INSULT = "you grumpish dolt"
JUNK = " $$$ ### !!! " * 40


def labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, label int")


def create_labeled_corpus(spark, marker: str, marker_label: int):
    """Return document and label DataFrames with ``marker`` in every third document, plus edge-case rows."""
    rows = [
        (
            n,
            f"{generate_text(n, n % 90)} {marker if n % 3 == 0 else ''} {generate_text(1000 + n, 150)}",
        )
        for n in range(240)
    ]
    label_rows = [
        (n, marker_label if n % 3 == 0 else 1 - marker_label) for n in range(242)
    ]
    rows += [(240 + 1, None), (None, "no id"), (500, "no label"), rows[0]]
    return documents(spark, rows), labels(
        spark, [*label_rows, label_rows[1], (None, 1), (500, None), (501, 7)]
    )


def holdout_confusion_matrix(spark, data_dir, scored_df, label_column) -> Counter:
    joined_df = scored_df.filter("held_out").join(
        read_with_inferred_schema(spark, data_dir, "labels"), "doc_id"
    )
    return Counter(collect_sorted_rows(joined_df, label_column, "predicted"))


def test_ngram_counts_are_independent_of_block_size(monkeypatch):
    texts = ["", "ab", generate_text(1, 300), "a" * 500, "", generate_text(2, 3)]
    baseline = [list(map(list, counts)) for counts in toxicity.ngram_counts(texts)]
    monkeypatch.setattr(blocks, "BLOCK_SIZE", 37)
    assert [
        list(map(list, counts)) for counts in toxicity.ngram_counts(texts)
    ] == baseline
    padded = f" {texts[-1]}{' ' * 7}"
    expected_counts = Counter(
        padded[start : start + size]
        for size in range(4, 9)
        for start in range(len(texts[-1]) + 1)
    )
    assert sorted(baseline[-1][1]) == sorted(expected_counts.values())


def test_log_count_ratios_compare_rates():
    ratios, evidence = toxicity.log_count_ratios(
        np.array([900.0, 0, 900]), np.array([100.0, 100, 0]), 0.1
    )
    assert ratios == pytest.approx([0, np.log(1002 / 2), -np.log(1002 / 2)])
    assert evidence == pytest.approx([0, 200 * np.log(10), -1800 * np.log(0.9)])


def test_detects_toxicity_at_end_of_long_text(spark):
    corpus_df, labels_df = create_labeled_corpus(spark, INSULT, 1)
    model = toxicity.fit_toxicity_model(corpus_df, labels_df)
    long_text = generate_text(7, 100_000)
    clean_rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (None, generate_text(8, 20)),
        (None, generate_text(8, 20)),
    ]
    filtered_df = toxicity.drop_toxic(
        documents(
            spark, [*clean_rows, (4, f"{long_text} {INSULT.upper()}"), (5, INSULT)]
        ),
        model,
    )
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        documents(spark, clean_rows)
    )
    assert np.array_equal(
        toxicity.fit_toxicity_model(
            corpus_df.repartition(5), labels_df.repartition(3)
        ).weights,
        model.weights,
    )


@pytest.mark.parametrize("place", [0, toxicity.PASSAGE_CHARS - 8, 30_000, 60_000])
def test_detects_toxicity_anywhere_in_long_benign_text(place):
    benign_text = generate_text(3, 10_000)[:60_000]
    (benign_buckets, _), (toxic_buckets, _) = toxicity.ngram_counts(
        [benign_text, INSULT]
    )
    buckets = np.union1d(benign_buckets, toxic_buckets)
    ngrams = toxicity.ScaledNgrams(
        buckets, np.where(np.isin(buckets, benign_buckets), -0.001, 0.3)
    )
    model = toxicity.ToxicityModel(ngrams, np.ones(len(buckets)), -3.0)
    texts = [
        "",
        benign_text,
        f"{benign_text[:place]} {INSULT} {benign_text[place:]}",
        "kind words",
        INSULT,
    ]
    scores = learning.sigmoid(np.fromiter(model.log_odds(texts), float))
    assert list(scores >= toxicity.THRESHOLD) == [False, False, True, False, True]


def test_attention_locates_low_quality_passage(spark):
    model = quality.fit_quality_model(*create_labeled_corpus(spark, JUNK, 0))
    prefix = generate_text(7, 1500)
    docs_df = documents(
        spark,
        [
            (1, prefix + JUNK + generate_text(8, 1500)),
            (2, generate_text(9, 100_000)),
            (3, None),
            (4, ""),
        ],
    )
    junk_result, clean_result, null_result, empty_result = (
        row[1]
        for row in collect_sorted_rows(
            docs_df.select("doc_id", model.assessment("text"))
        )
    )
    assert (
        junk_result.score < quality.THRESHOLD < clean_result.score
        and null_result == empty_result
        and 0 <= null_result.score <= 1
    )
    assert (
        -quality.PASSAGE_BYTES
        < junk_result.focus_offset - len(prefix.encode())
        < len(JUNK)
    )


def test_attention_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.3, value.shape)
        for name, value in quality.init_weights(rng).items()
    }
    bags = (
        rng.normal(0, 0.1, (9, quality.NUM_FEATURES)),
        np.array([1, 5, 3]),
        np.array([1.0, 0, 1]),
    )
    loss, gradient = quality.loss_and_gradient(weights, *bags)
    for name, value in weights.items():
        perturbation = rng.normal(0, 1e-7, value.shape)
        perturbed_loss, _ = quality.loss_and_gradient(
            weights | {name: value + perturbation}, *bags
        )
        assert perturbed_loss - loss == pytest.approx(
            (gradient[name] * perturbation).sum(), rel=1e-3
        )


def test_passage_features_are_independent_of_batching():
    texts = ["word", "", generate_text(1, 200), " ", "word word"]
    batched = np.vstack(
        [features for _, _, features in quality.iter_passage_features(pa.array(texts))]
    )
    unbatched = np.vstack(
        [
            features
            for text in texts
            for _, _, features in quality.iter_passage_features(pa.array([text]))
        ]
    )
    assert np.array_equal(batched, unbatched)


@pytest.mark.parametrize(
    "known",
    [[], [(1, 1)], [(1, 0), (1, 1)]],
    ids=["none", "one class", "contradicting"],
)
def test_scores_are_valid_with_insufficient_labels(spark, known):
    corpus_df = documents(spark, [(1, "some text"), (2, None)])
    score_columns = [
        toxicity.fit_toxicity_model(corpus_df, labels(spark, known)).score("text"),
        quality.fit_quality_model(corpus_df, labels(spark, known), steps=20).assessment(
            "text"
        )["score"],
    ]
    scores = np.array(collect_sorted_rows(corpus_df.select(*score_columns)))
    assert ((0 <= scores) & (scores <= 1)).all() and (known or (scores == 0.5).all())
    assert documents(spark, []).select(*score_columns).collect() == []


def test_training_sample_respects_row_and_size_limits(spark):
    sample_df = learning.sample_training_data(
        *create_labeled_corpus(spark, INSULT, 1), max_rows=50
    )
    assert 45 <= sample_df.count() <= 50
    assert (
        4000
        < learning.limit_to_budget(sample_df, length("text"), 6000)
        .agg(F.sum(length("text")))
        .first()[0]
        <= 6000
    )


def test_toxicity_holdout_error_rates(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    confusion = holdout_confusion_matrix(
        spark, data_dir, queries.toxicity_scores(spark, data_dir), "toxic"
    )
    assert (
        confusion[1, 1] >= 0.8 * (confusion[1, 1] + confusion[1, 0])
        and confusion[0, 1] <= 0.01 * confusion[0, 0]
    )


def test_quality_holdout_error_rates(spark, data_dir):
    confusion = holdout_confusion_matrix(
        spark, data_dir, queries.quality_scores(spark, data_dir), "quality"
    )
    assert (
        confusion[0, 0] >= 0.9 * (confusion[0, 0] + confusion[0, 1])
        and confusion[1, 0] <= 0.02 * confusion[1, 1]
    )


@pytest.mark.parametrize(
    ("label", "folds", "held_out"), [("toxic", 3, 1), ("quality", 5, 0)]
)
def test_training_labels_exclude_holdout_fold(spark, data_dir, label, folds, held_out):
    label_rows = collect_sorted_rows(
        read_with_inferred_schema(spark, data_dir, "labels"), "doc_id", label
    )
    expected = [
        row
        for row in label_rows
        if zlib.crc32(str(row[0]).encode()) % folds != held_out
    ]
    assert (
        collect_sorted_rows(queries.training_labels(spark, data_dir, label)) == expected
    )
