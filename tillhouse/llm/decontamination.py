"""Detection of benchmark questions and answers in training text using an Aho-Corasick automaton.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. The automaton contains every
word n-gram of every benchmark text, so each document is normalized and scanned once, without a shuffle.
"""

import itertools
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, explode, lit
from pyspark.sql.pandas.types import from_arrow_type

from tillhouse.llm.blocks import merge_spans, iter_utf8_bytes
from tillhouse.scratch import materialize, release, unique_name

WINDOW_WORDS = 10
# An automaton uses about 50 bytes per pattern byte, so this caps each broadcast at roughly 200 MB.
MAX_PATTERN_BYTES = 4 << 20

_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()
_SPAN_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "start_word": pa.int64(),
        "end_word": pa.int64(),
    }
)
_CONTAMINATION_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


def _iter_ngram_patterns(text: str, ngram_size: int) -> Iterator[str]:
    """Yield a benchmark text's n-grams, space-padded so that only whole words match. Each character is one byte."""
    words = text.encode().translate(_NORMALIZATION_TABLE).split()
    for start in range(max(len(words) - ngram_size + 1, bool(words))):
        yield b" ".join([b"", *words[start : start + ngram_size], b""]).decode(
            "latin-1"
        )


def _build_automaton(
    item_ids_by_pattern: dict[str, set[str | None]],
) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for pattern, item_ids in item_ids_by_pattern.items():
        automaton.add_word(pattern, (len(pattern), tuple(item_ids - {None})))
    automaton.make_automaton()
    return automaton


def _build_automata(
    items: Iterable[Sequence], window_words: int, max_bytes: int
) -> Iterator[ahocorasick.Automaton]:
    """Yield one or more automata covering all items, each limited to ``max_bytes`` of patterns."""
    item_ids_by_pattern = defaultdict(set)
    pattern_bytes = 0
    for item_id, text in items:
        for pattern in _iter_ngram_patterns(text or "", window_words):
            if item_ids_by_pattern and pattern_bytes + len(pattern) > max_bytes:
                yield _build_automaton(item_ids_by_pattern)
                item_ids_by_pattern = defaultdict(set)
                pattern_bytes = 0
            item_ids_by_pattern[pattern].add(item_id)
            pattern_bytes += len(pattern)
    yield _build_automaton(item_ids_by_pattern)


def _scan(
    text: bytes, automaton: ahocorasick.Automaton, prev_result: dict | None
) -> dict:
    """Scan one text with the automaton and merge the matches with the result from previous automata."""
    padded = np.frombuffer(b" %b " % text.translate(_NORMALIZATION_TABLE), np.uint8)
    word_mask = padded != ord(" ")
    is_word_start = word_mask[1:] > word_mask[:-1]
    keep_mask = np.concatenate([[True], word_mask[1:] | word_mask[:-1]])
    normalized = padded[keep_mask]

    matched_ids, match_spans = set(), []
    for last, (length, item_ids) in (
        automaton.iter(normalized.tobytes().decode("latin-1")) if len(automaton) else ()
    ):
        matched_ids.update(item_ids)
        first = last + 1 - length
        while match_spans and first <= match_spans[-1][1]:
            first = min(first, match_spans.pop()[0])
        match_spans.append((first, last))

    # Matches start and end on a space, and the nth space precedes the nth word.
    word_spans = (
        np.searchsorted(np.flatnonzero(normalized == ord(" ")), match_spans).tolist()
        if match_spans
        else []
    )
    if prev_result:
        matched_ids.update(prev_result["item_ids"])
        word_spans = merge_spans(
            word_spans
            + [[span["start_word"], span["end_word"]] for span in prev_result["spans"]]
        )
    return {
        "n_words": np.count_nonzero(is_word_start),
        "n_hit": sum(end - start for start, end in word_spans),
        "item_ids": sorted(matched_ids),
        "spans": (
            _map_to_original_spans(text, word_mask, word_spans) if word_spans else []
        ),
    }


def _map_to_original_spans(
    text: bytes, word_mask: np.ndarray, word_spans: Sequence[Sequence[int]]
) -> list[tuple]:
    """Map sorted word spans to code point offsets in the original text."""
    word_bounds = np.flatnonzero(word_mask[1:] != word_mask[:-1])
    byte_offsets = [
        0,
        *(
            offset
            for start, end in word_spans
            for offset in (word_bounds[2 * start], word_bounds[2 * end - 1])
        ),
    ]
    char_offsets = list(
        itertools.accumulate(
            len(text[a:b].decode(errors="replace"))
            for a, b in itertools.pairwise(byte_offsets)
        )
    )
    return [
        (start, end, *span)
        for start, end, span in zip(char_offsets[::2], char_offsets[1::2], word_spans)
    ]


def _scan_for_contamination(
    automaton: Broadcast, text: Column, prev_result: Column
) -> Column:
    @arrow_udf(from_arrow_type(_CONTAMINATION_TYPE))
    def scan(texts: pa.Array, prev_results: pa.Array) -> pa.Array:
        rows = zip(iter_utf8_bytes(texts), prev_results.to_pylist())
        return pa.array(
            [_scan(content, automaton.value, prev) for content, prev in rows],
            _CONTAMINATION_TYPE,
        )

    return scan(text, prev_result)


def with_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    output: str = "contamination",
    *,
    item_texts: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    max_pattern_bytes: int = MAX_PATTERN_BYTES,
) -> DataFrame:
    """Add or replace the struct column ``output`` with the overlap between each document's ``text`` and the benchmark.

    ``benchmark`` has ``item_id`` and the ``item_texts`` columns, for example a question and an answer. Each text is
    split into n-grams of ``window_words`` words; a shorter text forms a single n-gram. The struct contains
    ``n_words``, ``n_hit`` (number of words covered by a matching n-gram), ``item_ids`` (sorted as strings) and
    ``spans`` (merged half-open ranges of matched words, as code point offsets in the original text and word indices).

    Rows are processed independently. A null text has no words, an item without words matches nothing, duplicate items
    count once, and items with a null ID still match but are omitted from ``item_ids``. If the n-grams exceed
    ``max_pattern_bytes``, the benchmark is streamed into multiple automata, each requiring a pass over the documents.
    """
    texts_df = benchmark.select(
        col("item_id").cast("string"), explode(array(*item_texts))
    )
    result_df = materialized_df = documents.withColumn(
        output, lit(None).cast(from_arrow_type(_CONTAMINATION_TYPE))
    )
    for pass_idx, automaton in enumerate(
        _build_automata(texts_df.toLocalIterator(), window_words, max_pattern_bytes)
    ):
        if pass_idx:
            result_df = materialize(result_df, "contamination")
            release(materialized_df)
            materialized_df = result_df
        automaton_bc = documents.sparkSession.sparkContext.broadcast(automaton)
        result_df = result_df.withColumn(
            output, _scan_for_contamination(automaton_bc, col("text"), col(output))
        )
    return result_df


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop documents that contain a benchmark n-gram. All other rows, including those with null text, are unchanged."""
    temp_col = unique_name("contamination")
    return (
        with_contamination(documents, benchmark, temp_col, **options)
        .where(f"{temp_col}.n_hit = 0")
        .drop(temp_col)
    )
