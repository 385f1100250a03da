import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, generate_text
from tests.support import assert_rows, collect_sorted_rows
from tillhouse.llm import pieces, queries
from tillhouse.session import create_literal_df


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Vocabulary.load()


@pytest.fixture(scope="module")
def model():
    return sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL)
    )


def enumerate_segmentations(model, text):
    if not text:
        yield ()
    for length in range(1, len(text) + 1):
        if not model.is_unknown(piece_id := model.piece_to_id(text[:length])):
            yield from (
                (piece_id, *rest)
                for rest in enumerate_segmentations(model, text[length:])
            )


@pytest.mark.parametrize(
    ("text", "alpha"), [("there", 0.0), ("there", 0.2), ("été  à", 0.2), ("in it", 1.0)]
)
def test_samples_match_exact_distribution(vocabulary, model, text, alpha):
    paths = list(
        enumerate_segmentations(
            model, f" {text}".replace(" ", pieces.WORD_BOUNDARY_MARKER)
        )
    )
    weights = np.exp(
        [alpha * vocabulary.log_probabilities[list(path)].sum() for path in paths]
    )
    num_samples = 40_000
    sampled = pieces.SegmentationSampler(vocabulary, alpha).sample(
        [text.encode()] * num_samples, np.arange(num_samples)
    )
    observed = Counter(tuple(ids.tolist()) for ids in sampled)
    assert set(observed) <= set(paths)
    for path, expected in zip(paths, num_samples * weights / weights.sum()):
        assert abs(observed[path] - expected) <= 4.5 * expected**0.5 + 2


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text() | st.text(" ▁\n\r\0<s>/aé🙂𐍈"), max_size=4),
    st.integers(0, 2**62),
)
def test_any_text_round_trips_through_both_decoders(vocabulary, model, texts, seed):
    sampled = pieces.SegmentationSampler(vocabulary).sample(
        [text.encode() for text in texts], np.full(len(texts), seed)
    )
    assert [vocabulary.spell(ids).decode() for ids in sampled] == texts
    assert [model.decode(ids.tolist()) for ids in sampled] == texts


def test_sampling_is_independent_of_block_size_and_batching(vocabulary, monkeypatch):
    texts = [generate_text(1, 400).encode(), b"a" * 300, "🙂é".encode() * 50]
    sampler = pieces.SegmentationSampler(vocabulary)
    batched = sampler.sample(texts, np.arange(3))
    monkeypatch.setattr(pieces, "BLOCK_BYTES", 16)
    for seed, text in enumerate(texts):
        assert np.array_equal(
            sampler.sample([text], np.array([seed]))[0], batched[seed]
        )


def test_encode_handles_edge_cases_and_is_deterministic_per_key_and_seed(
    spark, vocabulary
):
    text = generate_text(1, 100)
    sampler = pieces.SegmentationSampler(vocabulary)
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (3, ""),
        (4, None),
        (5, generate_text(2, 200_000)),
        (None, "<s>"),
    ]
    encoded_df = documents(spark, rows).select(
        "doc_id", sampler.encode("text", "doc_id").alias("ids")
    )
    assert_rows(encoded_df.select("doc_id", pieces.decode("ids", vocabulary)), rows)
    first_ids, same_key_ids, other_key_ids, empty_ids, null_ids, *_ = (
        ids for _, ids in collect_sorted_rows(encoded_df)
    )
    assert (
        first_ids == same_key_ids != other_key_ids
        and empty_ids == []
        and null_ids is None
    )
    ids_by_seed = (
        documents(spark, rows[:1])
        .select(*[sampler.encode("text", "doc_id", seed) for seed in (0, 1)])
        .first()
    )
    assert ids_by_seed[0] == first_ids != ids_by_seed[1]
    assert documents(spark, []).select(sampler.encode("text", "doc_id")).collect() == []


def test_decode_handles_special_tokens_and_invalid_input(spark, vocabulary, model):
    rows = [
        (1, [1, *model.encode("Hello world"), None, 2]),
        (2, [model.piece_to_id("<0xC3>")]),
    ]
    decoded_df = create_literal_df(spark, rows, "n int, ids array<int>").select(
        "n", pieces.decode("ids", vocabulary)
    )
    assert_rows(decoded_df, [(1, "Hello world"), (2, "\ufffd")])
    with pytest.raises(ValueError, match="outside the vocabulary"):
        vocabulary.spell(np.array([-1]))


def test_sample_documents_encode_losslessly(spark, data_dir):
    counts = collect_sorted_rows(
        queries.sampled_pieces(spark, data_dir).groupBy("lossless").count()
    )
    assert counts == [
        (True, spark.read.parquet(f"{data_dir}/documents.parquet").count())
    ]
