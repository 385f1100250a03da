"""Tests for license detection. The copyright holders and the custom license are fictional."""

import textwrap

from tests.llm.support import documents, generate_text
from tests.support import assert_plan_is_distributed, assert_rows, collect_sorted_rows
from tillhouse.llm import licenses, queries
from tillhouse.llm.license_texts import FULL_TEXTS, MIT
from tillhouse.session import create_literal_df


def test_full_text_match_accepts_variants_and_rejects_modified_terms(spark):
    mit_comment = (
        "/*\r\n"
        + "".join(
            f" * {line}\r\n" for line in ["© 2019 Nobody", *textwrap.wrap(MIT, 33)]
        )
        + " */"
    )
    bsd_variant = (
        FULL_TEXTS["BSD-3-Clause"]
        .replace("1. ", "* ")
        .replace("2. ", "(b) ")
        .replace("HOLDER OR", "\nOWNER OR")
    )
    cases = [
        (f"MIT License\n\nCopyright (c) 2024 Jo Example\n\n{MIT}", ["MIT"]),
        (
            MIT.upper()
            .replace('"', "”")
            .replace("SUBLICENSE", "SUB-LICENCE")
            .replace(" AND ", " & "),
            ["MIT"],
        ),
        (mit_comment, ["MIT"]),
        (
            f"Copyright 1999 Example Ltd.\nAll rights reserved.\n\n{bsd_variant}",
            ["BSD-3-Clause"],
        ),
        (FULL_TEXTS["Apache-2.0"].replace("http:", "https:"), ["Apache-2.0"]),
        (MIT.replace("without restriction", "with restriction"), []),
        (f"{MIT}\nThe Software shall not be sold.", []),
        *[(text, [license_id]) for license_id, text in FULL_TEXTS.items()],
    ]
    result_df = licenses.scan_licenses(
        documents(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    )
    assert_rows(
        result_df.drop("first_line"),
        [(n, ids, bool(ids)) for n, (_, ids) in enumerate(cases)],
    )


def test_detects_inline_notices_and_handles_edge_case_rows(spark):
    rows = [
        (
            1,
            f"{generate_text(1, 200_000)}\n\n# SPDX-License-Identifier: GPL-2.0-only\nLICENCED under CC-BY-SA 4.0",
        ),
        (2, "This is not released under the MIT License."),
        (5, "Some prose. Released under the MIT License. More prose."),
        (3, None),
        (4, ""),
        (None, "All rights reserved"),
        (None, "All rights reserved"),
    ]
    expected = [
        (1, ["CC-BY-SA-4.0", "GPL-2.0-only"], False, 3),
        (5, ["MIT"], False, 1),
        *[(n, [], False, None) for n in (2, 3, 4)],
        (None, ["LicenseRef-All-Rights-Reserved"], True, 1),
    ]
    assert_rows(licenses.scan_licenses(documents(spark, rows)), expected)
    assert licenses.scan_licenses(documents(spark, [])).count() == 0


def test_matches_custom_licenses_without_broadcast(spark, monkeypatch, no_broadcast):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_DIGESTS", 0)
    custom_licenses = [
        ("A", "Use it, don't sell it."),
        ("B", "use it dont sell it"),
        ("C", None),
        ("D", "..."),
        (None, "x"),
    ]
    licenses_df = create_literal_df(
        spark, custom_licenses, "license_id string, text string"
    )
    result_df = licenses.scan_licenses(
        documents(spark, [(1, "Use it;\ndon’t sell it!"), (2, ""), (3, "x")]),
        licenses_df,
    )
    assert_rows(
        result_df,
        [(1, ["A", "B"], True, None), (2, [], False, None), (3, [], False, None)],
    )


def test_built_in_license_digests_are_unique(spark):
    digests_df = licenses.license_digests(licenses.known_licenses(spark))
    assert digests_df.groupBy("digest").count().filter("count > 1").isEmpty()


def test_detects_license_notices_in_sample_documents(spark, data_dir):
    result_df = queries.document_licenses(spark, data_dir)
    assert_plan_is_distributed(result_df)
    notice_pattern = r"(?m)(^|\. )(Licensed under|Released under|This work is licensed|All rights reserved)"
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected = collect_sorted_rows(
        docs_df.filter(docs_df.text.rlike(notice_pattern)), "doc_id"
    )
    assert (
        expected
        and collect_sorted_rows(result_df.filter("size(licenses) > 0"), "doc_id")
        == expected
    )
