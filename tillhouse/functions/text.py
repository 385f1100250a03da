"""String normalization helpers."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    substr,
    trim,
    url_decode,
    when,
)


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote an identifier with backticks so that Spark treats special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def sanitize_name(text: str) -> str:
    """Lowercase ``text`` and replace characters that some catalogs reject in table names with underscores."""
    return re.sub("[^a-z0-9_]", "_", text.lower())


def sql_text(value: str) -> str:
    """Escape ``value`` as a SQL string literal, for statements that cannot be parameterized."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def blank_to_null(text: Column | str) -> Column:
    return nullif(as_column(text), lit(""))


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces (U+0020 only), returning null if the result is empty."""
    return blank_to_null(trim(text))


def cleaned(text: Column | str) -> Column:
    """Normalize a label or email address for comparison by trimming and lowercasing it."""
    return lower(trim_to_null(text))


def digits_only(text: Column | str) -> Column:
    """Keep only ASCII digits, so that phone numbers match regardless of formatting."""
    return blank_to_null(regexp_replace(text, "[^0-9]+", ""))


def matches_fully(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``. Unlike ``$``, this does not allow a trailing newline."""
    return as_column(text).rlike(rf"(?s)\A(?:{pattern})\z")


def replace_prefix(path: Column | str, old: str, new: Column) -> Column:
    """Replace the prefix ``old`` with ``new``. Later occurrences and paths without the prefix are unchanged."""
    path = as_column(path)
    return when(
        path.startswith(old), concat(new, substr(path, lit(len(old) + 1)))
    ).otherwise(path)


def cell_text(value: Column | str) -> Column:
    """Cast a value to a string for a report cell, replacing null with an empty string."""
    return coalesce(as_column(value).cast("string"), lit(""))


def source_file() -> Column:
    """Return the decoded path of each row's source file, which Spark reports URL-encoded."""
    return url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
