import re
from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest

from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import assert_plan_is_distributed, assert_rows, collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.decontamination import drop_contaminated, with_contamination
from tillhouse.session import create_literal_df
from tillhouse.sources.tables import read_with_inferred_schema


def tokenize_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def brute_force_contamination(rows, items, ngram_size):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            item_ids_by_ngram[words[start : start + ngram_size]].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = tokenize_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[words[start : start + length]]
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        )


def benchmark(spark, items):
    return with_conflicting_columns(
        create_literal_df(spark, items, "item_id bigint, text string")
    )


@pytest.mark.parametrize(
    "max_pattern_bytes", [10_000, 60], ids=["one automaton", "several"]
)
def test_contamination_matches_brute_force(spark, max_pattern_bytes):
    rng = Random(3)

    def generate_random_text(n_words):
        return "".join(
            rng.choice("a A b ab É é 7".split()) + rng.choice(" ,_\n")
            for _ in range(n_words)
        )

    items = [
        (item_id, generate_random_text(rng.randint(2, 7))) for item_id in range(8, 14)
    ]
    items += [
        items[0],
        (1, items[1][1]),
        (2, None),
        (3, "?!"),
        (None, "7 7"),
        (4, "lonely"),
    ]
    rows = [(doc_id, generate_random_text(rng.randrange(60))) for doc_id in range(80)]
    rows += [
        rows[5],
        (None, None),
        (90, ""),
        (91, "...LONELY"),
        (92, "lonelyish"),
        (93, generate_random_text(100_000)),
    ]
    options = {"window_words": 3, "max_pattern_bytes": max_pattern_bytes}
    result_df = with_contamination(
        documents(spark, rows), benchmark(spark, items), **options
    )
    assert_rows(
        result_df.select("doc_id", "contamination.*").drop("spans"),
        brute_force_contamination(rows, items, 3),
    )


def test_question_and_answer_spans_use_original_text_offsets(spark):
    schema = "item_id string, question string, answer string"
    benchmark_df = create_literal_df(
        spark, [("q1", "Où est la gare?", "tout droit")], schema
    )
    text = "🙂 Il dit: « Où  EST...la\ngare » et va Tout-Droit"
    result_row = with_contamination(
        documents(spark, [(1, text)]), benchmark_df, item_texts=["question", "answer"]
    ).first()
    assert [text[span.start : span.end] for span in result_row.contamination.spans] == [
        "Où  EST...la\ngare",
        "Tout-Droit",
    ]


def test_drop_contaminated_preserves_clean_rows_and_all_columns(spark):
    item_text = generate_text(1, 30)
    clean_rows = [(1, None), (2, " ".join(item_text.split()[:9])), (2, ""), (2, "")]
    docs_df = documents(
        spark,
        [
            *clean_rows,
            (3, f"{generate_text(2, 50)} {' '.join(item_text.split()[7:17])}"),
        ],
    )
    assert_rows(
        drop_contaminated(docs_df, benchmark(spark, [(1, item_text)])),
        collect_sorted_rows(documents(spark, clean_rows)),
    )
    assert drop_contaminated(docs_df, benchmark(spark, [])).count() == 5
    assert (
        drop_contaminated(
            documents(spark, []), benchmark(spark, [(1, item_text)])
        ).count()
        == 0
    )


def test_overlap_report_matches_brute_force(spark, data_dir):
    rows = collect_sorted_rows(
        read_with_inferred_schema(spark, data_dir, "documents"), "doc_id", "text"
    )
    overlaps = brute_force_contamination(
        rows,
        collect_sorted_rows(read_with_inferred_schema(spark, data_dir, "benchmark")),
        10,
    )
    expected = [
        (
            doc_id,
            n_words,
            n_matched,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            n_matched > 0,
        )
        for doc_id, n_words, n_matched, item_ids in overlaps
    ]
    report_df = queries.benchmark_overlap(spark, data_dir)
    assert_plan_is_distributed(report_df)
    assert_rows(report_df.drop("spans"), expected)
    assert any(row[-1] for row in expected)
