"""Telling a file's format and column names from its content, whatever it is called."""

import csv
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    isnull,
    map_keys,
    size,
    sort_array,
    try_parse_json,
    try_variant_get,
    when,
)

from tillhouse.functions.items import allow_duplicate_keys
from tillhouse.scratch import materialize
from tillhouse.sources.csv_records import read_lines
from tillhouse.sources.files import resolve_filesystem

PARQUET_MAGIC = b"PAR1"
SEPARATORS = ",\t;|"
FIRST_READ_BYTES = 64 << 10
_OBJECT_LINE = re.compile(rb'\s*\{\s*"')
_COLUMN_NAME = re.compile(r"[^\W\d][\w .()/#%-]*")


def _read_first_line(file: pa.NativeFile) -> bytes:
    """The whole first non-empty line of a text file; a binary file shows itself by a zero byte."""
    length = FIRST_READ_BYTES
    while True:
        head = file.read_at(length, 0)
        line, line_end, _ = (
            head.removeprefix(b"\xef\xbb\xbf").lstrip(b"\r\n").partition(b"\n")
        )
        if line_end or len(head) < length or b"\0" in line:
            return line
        length *= 4


def _parse_header(line: str) -> tuple[str, list[str]] | None:
    """The separator and names, if the line reads as two or more different column names."""
    separator = max(SEPARATORS, key=line.count)
    try:
        names = [
            name.strip().lower()
            for name in next(csv.reader([line], delimiter=separator))
        ]
    except csv.Error:
        return None
    plausible = len(set(names)) == len(names) > 1 and all(
        map(_COLUMN_NAME.fullmatch, names)
    )
    return (separator, names) if plausible else None


def detect_format(
    file: pa.NativeFile,
) -> tuple[str | None, str | None, list[str] | None]:
    """(format, field separator, column names) of a Parquet or headed CSV file.

    Any other text may be JSON lines, which only all of its lines can tell. The rest gives all None.
    """
    try:
        if file.read_at(len(PARQUET_MAGIC), 0) == PARQUET_MAGIC:
            return "parquet", None, pq.read_schema(file).names
        line = _read_first_line(file)
        if b"\0" not in line:
            header = _parse_header(line.decode(errors="replace"))
            objects_follow = _OBJECT_LINE.match(
                file.read_at(FIRST_READ_BYTES, len(line))
            )
            return (
                ("csv", *header)
                if header and not objects_follow
                else ("json", None, None)
            )
    except pa.ArrowInvalid:
        pass
    return None, None, None


def _with_formats(listing: DataFrame) -> DataFrame:
    """Add ``format``, ``separator`` and ``columns`` to a ``list_many`` listing; tasks open the files."""

    def inspect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        added = {
            "format": pa.string(),
            "separator": pa.string(),
            "columns": pa.list_(pa.string()),
        }
        for batch in batches:
            findings = []
            for entry in batch.select(["root", "file_name"]).to_pylist():
                storage, root = resolve_filesystem(entry["root"])
                with storage.open_input_file(f"{root}/{entry['file_name']}") as file:
                    findings.append(detect_format(file))
            for index, (name, data_type) in enumerate(added.items()):
                batch = batch.append_column(
                    name, pa.array([found[index] for found in findings], data_type)
                )
            yield batch

    spread = listing.repartition(
        listing.sparkSession.sparkContext.defaultParallelism, "file_name"
    )
    schema = f"{listing.schema.toNullable().toDDL()}, format string, separator string, columns array<string>"
    return spread.mapInArrow(inspect, schema)


def read_json_objects(files: DataFrame, root: str) -> DataFrame:
    """For each line of the JSON files its ``file_name`` and its ``members``, which are null unless it is an object."""
    allow_duplicate_keys(files.sparkSession)
    members = try_variant_get(try_parse_json("line"), "$", "map<string,variant>")
    lines = read_lines(files.filter(col("format") == "json"), root)
    # Behind a generator the text is parsed once; a plain projection would be copied into every use.
    return lines.select("file_name", explode(array(members)).alias("members"))


def identify_files(listing: DataFrame, root: str) -> DataFrame:
    """Add each file's ``format``, ``separator``, ``columns`` and ``damaged_lines``, or a ``reason`` why it has none.

    A file is JSON if at least half of its lines are objects, and its columns are those of all lines.
    """
    sniffed = materialize(_with_formats(listing), "sniffed")
    lines = (
        read_json_objects(sniffed, root)
        .groupBy("file_name", map_keys("members").alias("keys"))
        .count()
    )
    census = lines.groupBy("file_name").agg(
        F.sum(when(isnull("keys"), col("count")).otherwise(0)).alias("damaged_lines"),
        F.sum("count").alias("lines"),
        sort_array(array_distinct(flatten(collect_list("keys")))).alias("keys"),
    )
    is_json = (2 * col("damaged_lines") <= col("lines")) & (size("keys") > 0)
    known = when((col("format") != "json") | is_json, col("format"))
    findings = {
        "format": known,
        "columns": coalesce("columns", "keys"),
        "reason": when(
            known.isNull(), "neither Parquet, JSON lines nor CSV with a header"
        ),
    }
    return materialize(
        sniffed.join(census, "file_name", "left")
        .withColumns(findings)
        .drop("lines", "keys"),
        "files",
    )
