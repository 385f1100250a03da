"""License detection by hashing normalized text, using only built-in Spark functions.

Normalization lowercases the text, strips copyright lines, list markers, punctuation and whitespace, and standardizes
equivalent spellings, broadly following the SPDX matching guidelines. Matching is exact, so a license with one changed
word is not mistaken for the original. Each line and sentence is matched in addition to the whole document, which
detects short notices embedded in prose.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    when,
)

from tillhouse.llm.license_texts import iter_license_texts
from tillhouse.operators.frames import ensure_min_parallelism
from tillhouse.scratch import materialize_counted
from tillhouse.session import create_literal_df

# Maps variant spellings to their canonical form, both with spaces removed.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authorisation": "authorization",
    "authorised": "authorized",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "licence": "license",
    "organisation": "organization",
    "programme": "program",
    "whilst": "while",
    "wilful": "willful",
}
# After any comment markers, match a full copyright line (identified by a symbol or year) or a list item marker.
_LINE_PREFIX_PATTERN = r"[^\p{L}\p{N}\n(©]*+"
_COPYRIGHT_PATTERN = (
    r"(?:copyright:? *+(?:©|\(c\)|[\[<]|\d{4})|©|\(c\) *+(?:\d{4}|copyright))[^\n]*+"
)
_IGNORED_PATTERN = rf"\n{_LINE_PREFIX_PATTERN}(?:{_COPYRIGHT_PATTERN}|\(?(?:\d\d?|[a-z])\)(?=[ \t])|\d\d?\.(?=[ \t]))"
# Each digest and identifier pair takes about 100 bytes, so this many rows are safe to broadcast.
MAX_BROADCAST_DIGESTS = 200_000


def _normalize_lines(text: Column | str) -> Column:
    """Reduce text to letters, digits and "&", with a line feed before each line and a form feed between sentences."""
    lines = replace(replace(text, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))
    cleaned = regexp_replace(concat(lit("\n"), lower(lines)), _IGNORED_PATTERN, "\n")
    # Spaces are by far the most common character to remove, and a literal replace is much cheaper than a regex.
    without_spaces = replace(replace(cleaned, lit(". "), lit("\f")), lit(" "))
    return regexp_replace(without_spaces, r"[^a-z\n\f&\p{L}\p{N}]++", "")


def _join_normalized_lines(lines: Column) -> Column:
    """Concatenate normalized lines, stripping an "all rights reserved" prefix as part of the copyright line."""
    return regexp_replace(
        replace(replace(lines, lit("\n")), lit("\f")), "^allrightsreserved(?=.)", ""
    )


def _digest(column: str) -> Column:
    canonical = reduce(
        lambda acc, pair: replace(acc, *map(lit, pair)),
        EQUIVALENT_SPELLINGS.items(),
        col(column),
    )
    return sha2(canonical, 256).alias("digest")


def license_digests(texts: DataFrame) -> DataFrame:
    """Hash each normalized ``text`` and return the distinct ``digest`` and ``license_id`` pairs, skipping empty texts."""
    normalized = texts.select(
        "license_id", _join_normalized_lines(_normalize_lines("text")).alias("unit")
    )
    return (
        normalized.filter("unit <> '' AND license_id IS NOT NULL")
        .select(_digest("unit"), "license_id")
        .distinct()
    )


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in ``license_id`` and ``text`` rows, which callers can extend with their own."""
    return create_literal_df(
        spark, iter_license_texts(), "license_id string, text string"
    )


def scan_licenses(
    documents: DataFrame, reference_licenses: DataFrame | None = None
) -> DataFrame:
    """Return, per ``doc_id``, the sorted ``licenses``, a ``whole_text`` match flag and the ``first_line`` with a match.

    ``reference_licenses`` has ``license_id`` and ``text`` columns; a text listed under two identifiers matches both.
    Line numbers are 1-based. If the whole text matches a license, line and sentence matches add no further licenses.
    Null or empty text has no licenses. Rows with the same id, including null, are aggregated into one result.
    Other columns are ignored.
    """
    reference_licenses = (
        known_licenses(documents.sparkSession)
        if reference_licenses is None
        else reference_licenses
    )
    digests, n_digests = materialize_counted(
        license_digests(reference_licenses), "licenses"
    )
    lines = col("lines")
    sentences = col("sentences")
    line_and_sentences = array_union(
        array(replace(sentences, lit("\f"))), split(sentences, "\f")
    )
    segment_digests = (
        ensure_min_parallelism(documents)
        .select("doc_id", _normalize_lines(coalesce("text", lit(""))).alias("lines"))
        .select(
            "doc_id",
            posexplode(split(concat(_join_normalized_lines(lines), lines), "\n")).alias(
                "line", "sentences"
            ),
        )
        .select("doc_id", "line", explode(line_and_sentences).alias("unit"))
        .filter("line = 0 OR unit <> ''")
        .select("doc_id", "line", _digest("unit"))
    )
    lookup = (
        broadcast(digests)
        if n_digests <= MAX_BROADCAST_DIGESTS
        else digests.hint("shuffle_hash")
    )
    is_whole_text = col("line") == 0
    matches = (
        segment_digests.join(lookup, "digest", "left")
        .groupBy("doc_id")
        .agg(
            collect_set(when(is_whole_text, col("license_id"))).alias("entire"),
            collect_set("license_id").alias("named"),
            F.min(
                when(~is_whole_text & col("license_id").isNotNull(), col("line"))
            ).alias("first_line"),
        )
        .withColumn("whole_text", size("entire") > 0)
    )
    licenses = expr("array_sort(if(whole_text, entire, named))")
    return matches.select(
        "doc_id", licenses.alias("licenses"), "whole_text", "first_line"
    )
