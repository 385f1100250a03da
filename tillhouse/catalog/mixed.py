"""Table inference for dataset folders that contain CSV, JSON, or Parquet mixed with other files."""

import re
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    desc,
    format_string,
    regexp_extract,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tillhouse.catalog.datasets import (
    MAX_LAYOUTS,
    Dataset,
    FileIssue,
    distinct_layouts,
    build_parquet_dataset,
)
from tillhouse.catalog.inference import infer_column_types
from tillhouse.catalog.registry import FileFormat
from tillhouse.catalog.sniffing import identify_files
from tillhouse.functions.text import quoted
from tillhouse.operators.frames import collect_bounded
from tillhouse.sources.files import without_wildcards

_FORMAT_COLUMNS = ["format", "separator", "header"]
_READ_OPTIONS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "multiLine": "true",
    },
    "json": {"mode": "DROPMALFORMED"},
    "parquet": {},
}


def _is_compatible_format(group: Row, primary: Row) -> bool:
    """Check that format and separator match. CSV is read by position, so one header must be a prefix of the other."""
    header_prefix_matches = all(
        actual == expected
        for actual, expected in zip(group.header or [], primary.header or [])
    )
    return (group.format, group.separator) == (
        primary.format,
        primary.separator,
    ) and header_prefix_matches


def _build_glob_filter(included: Sequence[Row], excluded: Sequence[Row]) -> str | None:
    """Return a file extension glob that matches all included files and no excluded ones, or None if there is none."""
    included_exts, excluded_exts = (
        {ext for group in groups for ext in group.endings}
        for groups in (included, excluded)
    )
    can_filter = included_exts.isdisjoint(excluded_exts) and all(
        re.fullmatch(r"\.\w+", ext) for ext in included_exts
    )
    return f"*{{{','.join(sorted(included_exts))}}}" if can_filter else None


def _infer_text_dataset(
    dataset: Dataset, files: DataFrame, header: Sequence[str]
) -> Dataset:
    """Infer a CSV or JSON dataset's schema. To avoid data loss, a type is assigned only if every value matches it."""
    is_csv = dataset.file_format.name == "csv"
    options = dict(dataset.file_format.options)
    reader = files.sparkSession.read.format(dataset.file_format.name).options(**options)
    if is_csv:
        reader = reader.schema(
            StructType([StructField(name, StringType()) for name in header])
        )
    df = reader.load(without_wildcards(dataset.location))
    string_columns = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and name not in dataset.partition_columns
    ]
    column_types = {field.name: field.dataType for field in df.schema}
    if string_columns:
        cells = df.unpivot([], list(map(quoted, string_columns)), "column_name", "text")
        for name, dtype, _ in infer_column_types(
            cells, ["column_name"], exact=True
        ).collect():
            if is_csv or dtype in ("date", "timestamp_ntz"):
                column_types[name] = DataType.fromDDL(dtype)
    has_line_break = concat_ws("", *map(quoted, string_columns)).rlike("[\r\n]")
    row_count, multiline_count = df.agg(count("*"), count_if(has_line_break)).first()
    if not multiline_count:
        # Without quoted line breaks, Spark can split large files across tasks.
        options.pop("multiLine", None)
    schema = StructType(
        [StructField(name, dtype) for name, dtype in column_types.items()]
    )
    return replace(
        dataset,
        schema=schema,
        row_count=row_count,
        file_format=FileFormat(dataset.file_format.name, options),
    )


def build_mixed_dataset(listing: DataFrame, name: str, location: str) -> Dataset:
    """Build a dataset from the format with the largest total size, reporting skipped files and malformed lines.

    The dataset has no schema if the skipped files cannot be filtered out by extension, or if its own files are
    partitioned inconsistently.
    """
    files = identify_files(listing, location).withColumn(
        "header", when(col("format") == "csv", col("columns"))
    )
    groups = files.groupBy(*_FORMAT_COLUMNS, "partition_columns").agg(
        F.sum("size_bytes").alias("size"),
        collect_set(regexp_extract("file_name", r"\.[^./]*\z", 0)).alias("endings"),
        xxhash64(*_FORMAT_COLUMNS).alias("kind"),
    )
    groups = collect_bounded(
        groups.orderBy(desc("size"), "kind"), MAX_LAYOUTS, "kinds of files"
    )
    primary = next((group for group in groups if group.format), None)
    included = [
        group for group in groups if primary and _is_compatible_format(group, primary)
    ]
    excluded = [group for group in groups if group not in included]
    is_included = xxhash64(*_FORMAT_COLUMNS).isin([group.kind for group in included])

    skip_reason = coalesce(
        "reason", format_string("a %s file unlike the others of its table", "format")
    )
    reason = when(
        is_included,
        format_string("%d of its lines are no JSON objects", "damaged_lines"),
    ).otherwise(skip_reason)
    issues_df = files.filter(~is_included | (col("damaged_lines") > 0))
    issues_df = issues_df.select(
        when(is_included, "lines_skipped").otherwise("file_skipped"),
        "file_name",
        reason,
    )
    issues = tuple(
        FileIssue(*row)
        for row in sorted(collect_bounded(issues_df, MAX_LAYOUTS, "flawed files"))
    )

    glob_filter = _build_glob_filter(included, excluded)
    partition_schemes = {tuple(group.partition_columns) for group in included}
    if len(partition_schemes) != 1 or (excluded and not glob_filter):
        return Dataset(name, location, None, (), None, problems=issues)
    options = _READ_OPTIONS[primary.format] | {
        "sep": primary.separator,
        "pathGlobFilter": glob_filter if excluded else None,
    }
    file_format = FileFormat(
        primary.format, {key: value for key, value in options.items() if value}
    )
    if primary.format == "parquet":
        layouts = distinct_layouts(files.filter(is_included), "partition_columns")
        dataset = build_parquet_dataset(files.sparkSession, name, location, layouts)
        return replace(dataset, file_format=file_format, problems=issues)
    dataset = Dataset(
        name, location, None, partition_schemes.pop(), None, file_format, issues
    )
    return _infer_text_dataset(
        dataset, files, max((group.header or [] for group in included), key=len)
    )
