r"""Export query results as CSV files that round-trip losslessly.

Nulls are written as empty fields and empty strings as ``""``. Each export has its own ``query_id=<id>`` folder.
In a single-column export a null would be a blank line, which readers skip, so it is written as ``\N`` instead.
Strings that consist of backslashes followed by an N are then escaped with an extra backslash.
"""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract, regexp_replace
from pyspark.sql.types import StringType, StructType

from tillhouse.functions.text import quoted
from tillhouse.scratch import scratch_path
from tillhouse.sources.tables import read_with_inferred_schema

# Limit file size: multiline CSV is not splittable, so each file is read by a single task.
ROWS_PER_FILE = 1_000_000
SINGLE_COLUMN_NULL_MARKER = r"\N"
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _replace_single_column_text(
    df: DataFrame, pattern: str, replacement: str
) -> DataFrame:
    field = df.schema[-1]
    if not isinstance(field.dataType, StringType):
        return df
    return df.withColumn(
        field.name, regexp_replace(quoted(field.name), pattern, replacement)
    )


def unload(
    df: DataFrame, location: str, query_id: str | None = None, compression: str = "none"
) -> str:
    """Write ``df`` as CSV under ``query_id`` (generated by default) and return the ID. Fails if it already exists."""
    query_id = query_id or str(uuid.uuid4())
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", query_id):
        raise ValueError(f"A query id must be usable as a folder name: {query_id!r}")
    null_marker = SINGLE_COLUMN_NULL_MARKER if len(df.columns) == 1 else ""
    if null_marker:
        df = _replace_single_column_text(df, r"\A\\+N\z", r"\\$0")
    writer = df.write.options(
        **CSV_OPTIONS,
        nullValue=null_marker,
        maxRecordsPerFile=ROWS_PER_FILE,
        compression=compression,
    )
    writer.mode("errorifexists").csv(f"{location}/query_id={query_id}")
    return query_id


def read_exports(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read all exports under ``location``, adding the ``query_id`` extracted from each file's path."""
    # Spark reads both quoted and unquoted empty fields as null unless the null marker is a string that never occurs.
    null_marker = SINGLE_COLUMN_NULL_MARKER if len(schema) == 1 else uuid.uuid4().hex
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, multiLine=True, nullValue=null_marker
    )
    query_id = regexp_extract("_metadata.file_path", "/query_id=([^/]+)/[^/]+$", 1)
    df = reader.csv(location, recursiveFileLookup=True).select(
        query_id.alias("query_id"), "*"
    )
    return (
        _replace_single_column_text(df, r"\A\\(\\+N)\z", "$1")
        if len(schema) == 1
        else df
    )


def unload_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ``customer`` table twice to the same location and read both exports back."""
    customers_df = read_with_inferred_schema(spark, data_dir, "customer")
    location = scratch_path(spark, "export")
    for query_id in ("q1", "q2"):
        unload(customers_df, location, query_id)
    return read_exports(spark, location, customers_df.schema)
