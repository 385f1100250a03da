import itertools
import os
import re
from collections import Counter
from hashlib import sha256
from random import Random

import pytest

from tests.llm.support import documents, generate_text
from tests.support import assert_plan_is_distributed, assert_rows, collect_sorted_rows
from tillhouse.llm import blocks, bwt, queries, substrings


def brute_force_dedup(rows, min_length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + min_length]
        for text in texts
        for start in range(len(text) - min_length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if counts[text[start : start + min_length]] > 1:
                removal_mask[start : start + min_length] = b"x" * min_length
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def assert_dedup_matches_brute_force(spark, rows, min_length, **options):
    actual = substrings.remove_repeated_substrings(
        documents(spark, rows), min_length, **options
    ).collect()
    actual = [
        (row.row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in actual
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_dedup(rows, min_length), key=repr
    )


@pytest.mark.parametrize(
    ("width", "chunk_records"), list(itertools.product([1, 2, 8], [5, 1000]))
)
def test_suffix_array_matches_naive_suffix_sort(
    tmp_path, monkeypatch, width, chunk_records
):
    monkeypatch.setattr(bwt, "CHUNK_RECORDS", chunk_records)
    rng = Random(width)
    for _ in range(25):
        symbols = [
            bytes(rng.choices(b"\0aaab\xff", k=width)) for _ in range(rng.randint(1, 5))
        ]
        strings = [
            b"".join(rng.choices(symbols, k=rng.randrange(12)))
            for _ in range(rng.randint(1, 9))
        ]
        suffixes = sorted(
            (s[offset:], n, offset)
            for n, s in enumerate(strings)
            for offset in range(0, len(s) + 1, width)
        )
        suffix_array = bwt.build_suffix_array(strings, width, str(tmp_path))
        assert list(zip(suffix_array.strings, suffix_array.offsets)) == [
            suffix[1:] for suffix in suffixes
        ]
        assert list(suffix_array.preceding) == [
            int.from_bytes(strings[n][:offset][-width:], "big")
            for _, n, offset in suffixes
        ]
        lcp_lengths = [
            len(os.path.commonprefix([a[0], b[0]]))
            for a, b in itertools.pairwise(suffixes)
        ]
        assert list(suffix_array.common) == [0, *lcp_lengths]
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "collection_bytes", [1 << 20, 150], ids=["roomy", "crowded anchors"]
)
def test_dedup_matches_brute_force_on_random_fragments(
    spark, monkeypatch, no_broadcast, collection_bytes
):
    monkeypatch.setattr(blocks, "BLOCK_SIZE", 256)
    rng = Random(2)
    source = generate_text(1, 900)

    def random_fragment():
        start = rng.randrange(len(source))
        periodic = "".join(rng.choices("ab\0é", k=rng.randint(1, 9))) * rng.randint(
            1, 12
        )
        return rng.choice(
            [
                source[start:][: rng.randint(20, 90)],
                source[: rng.randint(35, 50)],
                periodic,
            ]
        )

    rows = [
        (n, "".join(random_fragment() for _ in range(rng.randrange(9))))
        for n in range(120)
    ]
    assert_dedup_matches_brute_force(spark, rows, 50, collection_bytes=collection_bytes)


def test_dedup_handles_boundaries_and_edge_cases(spark):
    def random_letters(seed, count):
        return "".join(Random(seed).choices("abcdefghij", k=count))

    at_threshold = random_letters(1, 400)
    too_short = random_letters(2, 399)
    split_text = random_letters(3, 500)
    repeated = random_letters(4, 450)
    texts = [
        at_threshold,
        f"<{at_threshold}>",
        f"({too_short})",
        f"[{too_short}]",
        split_text,
        split_text[:250],
        split_text[250:],
        f"{repeated}-{repeated}",
    ]
    texts += [
        "y" * 400,
        "z" * 401,
        None,
        "",
        random_letters(5, 65_400) + at_threshold + random_letters(6, 150_000),
    ]
    rows = [
        *enumerate(texts),
        (20, random_letters(7, 600)),
        (20, random_letters(7, 600)),
        (20, random_letters(8, 600)),
        (None, at_threshold),
    ]
    assert_dedup_matches_brute_force(spark, rows, 400)
    assert substrings.remove_repeated_substrings(documents(spark, [])).count() == 0


def test_dedup_scales_to_long_periodic_text(spark):
    rows = [(1, f"<{'-' * 3_000_000}>"), (2, f"({'-' * 400})"), (3, f"[{'ab' * 200}]")]
    result_df = substrings.remove_repeated_substrings(
        documents(spark, rows)
    ).selectExpr("row.doc_id", "string(kept)")
    assert_rows(result_df, [(1, "<>"), (2, "()"), rows[2]])


def test_drop_repeated_passages_preserves_valid_utf8_and_unaffected_rows(spark):
    passage = generate_text(1, 90)
    unchanged_rows = [(4, None), (5, ""), (None, generate_text(2, 90))]
    rows = [
        (1, f"one é{passage}è end"),
        (2, f"two ©{passage}ê stop"),
        (3, f" {passage}\n"),
        *unchanged_rows,
    ]
    result_df = substrings.drop_repeated_passages(documents(spark, rows))
    assert_rows(
        result_df,
        collect_sorted_rows(
            documents(spark, [(1, "one  end"), (2, "two  stop"), *unchanged_rows])
        ),
    )


def test_repeated_bytes_matches_brute_force_on_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = collect_sorted_rows(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )
    result_df = queries.repeated_bytes(spark, data_dir)
    assert_plan_is_distributed(result_df)
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
            kept_bytes.decode(errors="replace"),
        )
        for doc_id, size, spans, kept_bytes in brute_force_dedup(rows, 400)
    ]
    assert_rows(result_df.drop("spans"), expected)


def test_repeated_bytes_returns_deduplicated_text(spark, tmp_path):
    # Synthetic test data. In the second pair, the repeated span ends inside a multi-byte character.
    passage = generate_text(1, 90)
    prefix = generate_text(2, 90)
    too_short = "".join(Random(3).choices("abcde ", k=399))
    unchanged_rows = [
        (5, f"({too_short})"),
        (6, f"[{too_short}]"),
        (7, generate_text(4, 90)),
        (8, ""),
    ]
    rows = [
        (1, f"one<{passage}>end"),
        (2, passage),
        (3, f"{prefix}è on"),
        (4, f"{prefix}ê off"),
        (9, None),
        *unchanged_rows,
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.repeated_bytes(spark, str(tmp_path)).toArrow()
    result.validate(full=True)
    assert result.column_names == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
        "spans",
        "text",
    ]
    expected = [
        (1, "one<>end"),
        (2, ""),
        (3, "\ufffd on"),
        (4, "\ufffd off"),
        *unchanged_rows,
        (9, ""),
    ]
    assert (
        sorted(zip(result["doc_id"].to_pylist(), result["text"].to_pylist()))
        == expected
    )
