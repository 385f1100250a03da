"""Tests for listing, reading and archiving staged files. All file contents are synthetic."""

import csv
import hashlib
import io
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from tests.support import assert_rows, at, read_file_tree, put_file, collect_sorted_rows
from tillhouse.functions.text import replace_prefix
from tillhouse.sources import stage
from tillhouse.sources.csv_records import (
    find_records,
    iter_line_batches,
    read_csv_records,
    read_lines,
    scan_csv_files,
)
from tillhouse.sources.stage import describe_stage, list_files, move_files

FIELDS = ["a", "b", "c"]
EDGE_CASE_FILE_NAMES = [
    "in/_hidden.csv",
    "in/.dot/x.csv",
    "in/week 1 +5%20.csv",
    "in/[a]*{b}:é.csv",
    "in/in/again.csv.gz",
]


def archived_name():
    return replace_prefix("file_name", "in/", lit("out/"))


def parse_csv_text(text: str) -> list[list[str]]:
    return [
        record
        for record in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
        if record
    ]


def expected_records(text: str) -> list[tuple]:
    padded = (
        [field or None for field in [*record, "", ""][:3]]
        for record in parse_csv_text(text)[1:]
    )
    return [(*fields, row_number) for row_number, fields in enumerate(padded, 1)]


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(['"', '"', ",", "\n", "\r\n", "a", "é"]), max_size=14).map(
        "".join
    )
)
def test_record_boundaries_match_csv_parser(text):
    data = text.encode()
    starts, ends, *_ = find_records(data, ",")
    assert [
        parse_csv_text(data[start:end].decode()) for start, end in zip(starts, ends)
    ] == [[r] for r in parse_csv_text(text)]


def test_dialects_and_ragged_records(spark, tmp_path):
    text = '\ufeff\r\n"h\n1",h2\r\n1,"x,""y""\r\nz",\\\n\n  \n""\n#4,5" nail,"",extra\r\n,,last'
    put_file(tmp_path, "in/a.csv", text, "2024-03-10 02:30:00.000007")
    put_file(tmp_path, "in/empty.csv", "")
    put_file(tmp_path, "in/header.csv", "a,b,c")
    assert_rows(
        scan_csv_files(list_files(spark, tmp_path, "in/"), tmp_path, FIELDS),
        [
            (*record, md5(text), "in/a.csv", at("2024-03-10 02:30:00.000007"))
            for record in expected_records(text)
        ],
    )


def test_reads_files_with_edge_case_names(spark, tmp_path):
    for name in [*EDGE_CASE_FILE_NAMES, "inside/not.csv"]:
        put_file(tmp_path / "a stage%20", name, "h\n1\n")
    records_df = read_csv_records(
        list_files(spark, tmp_path / "a stage%20", "in/"),
        tmp_path / "a stage%20",
        FIELDS,
    )
    assert collect_sorted_rows(records_df, "file_name") == sorted(
        (name,) for name in EDGE_CASE_FILE_NAMES
    )


@pytest.mark.parametrize("block_bytes", [7, 200])
def test_file_split_into_blocks_yields_same_records(spark, tmp_path, block_bytes):
    rng = Random(block_bytes)
    fields = [
        "",
        "é",
        '5" nail',
        '"a,b"',
        '"\n"',
        '"x,\n\n""y"",\r\n"',
        '"' + "long\n" * 60 + '"',
        "w" * 30,
    ]
    lines = [
        ",".join(rng.choices(fields, k=rng.randint(1, 4))) + rng.choice(["\n", "\r\n"])
        for _ in range(60)
    ]
    text = "\ufeff" + "".join(lines) + "end"
    for name, content in {"one": text, "same": text, "other": text + "!"}.items():
        put_file(tmp_path, name, content)
    records_df = scan_csv_files(
        list_files(spark, tmp_path), tmp_path, FIELDS, block_bytes=block_bytes
    )
    assert_rows(
        records_df.filter("file_name = 'one'").select(*FIELDS, "file_row_number"),
        expected_records(text),
    )
    keys = dict(
        collect_sorted_rows(
            records_df.select("file_name", "file_content_key").distinct()
        )
    )
    assert keys["one"] == keys["same"] != keys["other"]


def test_split_file_content_key_is_md5_of_whole_file(spark, tmp_path):
    text = "h\n" + "1;2\n" * 50
    put_file(tmp_path, "a", text)
    options = {"separator": ";", "block_bytes": 64}
    records_df = scan_csv_files(
        list_files(spark, tmp_path), tmp_path, FIELDS, **options
    )
    assert (
        collect_sorted_rows(records_df, "b", "file_content_key")
        == [("2", md5(text))] * 50
    )


@pytest.mark.parametrize("block_bytes", [16, 1000])
def test_flags_unclosed_quote_extending_to_eof_or_later_field(
    spark, tmp_path, block_bytes
):
    prefix = 'h\n1,"open\n' + "2,plain\n" * 9
    files = {
        "to_the_end": prefix,
        "to_a_later_field": prefix + '3,"a, b"\n4,x\n',
        "sound": prefix + '3",5" nail\n',
    }
    for name, text in files.items():
        put_file(tmp_path, name, text)
    records_df = read_csv_records(
        list_files(spark, tmp_path), tmp_path, FIELDS, block_bytes=block_bytes
    )
    assert collect_sorted_rows(
        records_df.filter("file_row_number IS NULL"), "file_name"
    ) == [("to_a_later_field",), ("to_the_end",)]


def test_lines_are_preserved_across_block_boundaries(spark, tmp_path):
    lines = [f"{'é' * number}|" for number in range(30)]
    put_file(tmp_path, "_a", "\ufeff" + "\n\n".join(lines))
    assert_rows(
        read_lines(list_files(spark, tmp_path), tmp_path, 11),
        [("_a", line) for line in lines],
    )


def test_block_is_read_in_bounded_batches_without_splitting_lines():
    lines = [b"%099d" % number for number in range(60_000)] + [
        b"x" * (2 << 20),
        b"last",
    ]
    data, block_bytes = b"\n".join(lines), 4 << 20
    starts = range(0, len(data), block_bytes)
    batches = [
        batch
        for start in starts
        for batch in iter_line_batches(
            pa.BufferReader(data), start, block_bytes, len(data)
        )
    ]
    assert [line for batch in batches for line in batch] == lines
    assert max(map(len, batches)) < 10_000


def test_large_directory_tree_is_listed_in_multiple_jobs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stage, "FOLDERS_PER_WALK", 2)
    monkeypatch.setattr(stage, "ENTRIES_PER_BATCH", 3)
    names = [
        "top",
        *(f"{a}/{b}/{c}/_f" for a in range(3) for b in range(3) for c in range(2)),
    ]
    for name in names:
        put_file(tmp_path, name, "")
    assert collect_sorted_rows(
        list_files(spark, tmp_path), "file_name", "size_bytes"
    ) == [(name, 0) for name in sorted(names)]


def test_duplicates_reference_oldest_selected_file(spark, tmp_path):
    files = {
        "z.csv": "2025-01-01",
        "y.csv": "2025-01-01",
        "a.csv": "2025-02-01",
        "old.CSV": "2024-01-01",
    }
    for name, modified in files.items():
        put_file(tmp_path, f"in/{name}", "é", modified)
    put_file(tmp_path, "in/_done", "")
    assert_rows(
        describe_stage(spark, tmp_path, "in/", r".*\.csv").drop("modified_ts"),
        [
            ("in/y.csv", 2, md5("é"), True, None),
            ("in/z.csv", 2, md5("é"), True, "in/y.csv"),
            ("in/a.csv", 2, md5("é"), True, "in/y.csv"),
            ("in/old.CSV", 2, md5("é"), False, None),
            ("in/_done", 0, md5(""), False, None),
        ],
    )


def test_move_preserves_subpaths_and_is_idempotent(spark, tmp_path):
    for name in [*EDGE_CASE_FILE_NAMES, "inside/stays"]:
        put_file(tmp_path, name, name)
    files_df = list_files(spark, tmp_path)
    # Object stores rename by copying, so an interrupted move can leave a file at both paths.
    put_file(tmp_path, "out/_hidden.csv", "in/_hidden.csv")
    move_files(files_df.filter("file_name LIKE '%week%'"), tmp_path, archived_name())
    assert move_files(files_df, tmp_path, archived_name()) == len(EDGE_CASE_FILE_NAMES)
    archived = {"out" + name[2:]: name.encode() for name in EDGE_CASE_FILE_NAMES}
    assert read_file_tree(tmp_path) == archived | {"inside/stays": b"inside/stays"}


def test_move_does_not_overwrite_different_content(spark, tmp_path):
    put_file(tmp_path, "in/a", "new")
    put_file(tmp_path, "out/a", "old")
    with pytest.raises(PythonException, match="already archived"):
        move_files(list_files(spark, tmp_path, "in/"), tmp_path, archived_name())
    assert read_file_tree(tmp_path) == {"in/a": b"new", "out/a": b"old"}


def test_file_modified_after_listing_is_kept_for_reprocessing(spark, tmp_path):
    put_file(tmp_path, "in/growing", "1")
    put_file(tmp_path, "in/resent", "old")
    files_df = list_files(spark, tmp_path)
    move_files(files_df.filter("file_name = 'in/resent'"), tmp_path, archived_name())
    put_file(tmp_path, "in/growing", "12")
    put_file(tmp_path, "in/resent", "new", "2025-02-01")
    move_files(files_df, tmp_path, archived_name())
    assert read_file_tree(tmp_path / "in") == {"growing": b"12", "resent": b"new"}
    assert read_file_tree(tmp_path / "out") == {"growing": b"12", "resent": b"old"}
