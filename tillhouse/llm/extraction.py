"""Main text extraction from web pages, using per-host consensus on the content container.

Scoring a page in isolation is unreliable when its article is short and other content is long. Hosts render pages from
a few templates, so each page votes for its top-scoring container path, and text is extracted from the winning paths.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    arrow_udf,
    col,
    collect_list,
    count,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
)

from tillhouse.llm.blocks import strings
from tillhouse.llm.markup import Candidate, ParsedPage
from tillhouse.operators.frames import ensure_min_parallelism
from tillhouse.operators.skew import lookup_join
from tillhouse.scratch import materialize, release

# Minimum vote count and share of the host's votes for a consensus path. The share limits each host to five such paths.
MIN_VOTES = 2
MIN_VOTE_SHARE = 0.2


def _top_scoring_path(candidates: dict[str, Candidate]) -> str | None:
    return max(candidates, key=lambda path: candidates[path].score, default=None)


def find_best_path(markup: str) -> str | None:
    """Return the normalized path of the top-scoring containers, or None if the page has no text."""
    return _top_scoring_path(ParsedPage(markup).candidates())


def extract_page_text(
    markup: str, consensus_paths: Sequence[str] = ()
) -> tuple[str, str | None, bool]:
    """Extract the text at the first matching consensus path, falling back to the page's top-scoring path.

    Returns the text, the path used, and whether that path is in ``consensus_paths``.
    """
    page = ParsedPage(markup)
    candidates = page.candidates()
    path = next(
        (p for p in consensus_paths if p in candidates), None
    ) or _top_scoring_path(candidates)
    return (
        page.text(candidates[path].containers if path else []),
        path,
        path in consensus_paths,
    )


def parse_host(url: Column | str) -> Column:
    """Return the lowercase host without user info or port, or null if the URL has no host."""
    host = regexp_extract(
        url,
        r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]+)",
        1,
    )
    return nullif(lower(host), lit(""))


def rank_paths_by_host(pages: DataFrame) -> DataFrame:
    """Return the consensus paths per ``host`` as ``winners``, most votes first. Partial aggregation avoids host skew."""

    @arrow_udf("string")
    def best_path_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [find_best_path(markup) for markup in strings(html_batch)], pa.string()
        )

    paths = ensure_min_parallelism(pages).select(
        parse_host("url").alias("host"), best_path_udf("html").alias("path")
    )
    vote_counts = materialize(
        paths.groupBy("host", "path").agg(count("*").alias("votes")), "votes"
    )
    valid_votes = vote_counts.dropna()
    host_totals = valid_votes.groupBy("host").agg(F.sum("votes").alias("total"))
    ranking = array_sort(collect_list(struct(-col("votes"), "path")))
    consensus_paths = (
        lookup_join(
            valid_votes.filter(col("votes") >= MIN_VOTES),
            host_totals,
            "host",
            spread_by="path",
        )
        .filter(col("votes") >= MIN_VOTE_SHARE * col("total"))
        .groupBy("host")
        .agg(ranking["path"].alias("winners"))
    )
    consensus_paths = materialize(consensus_paths, "winners")
    release(vote_counts)
    return consensus_paths


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return the main ``text``, ``n_chars`` and extraction metadata for each row of ``page_id``, ``url`` and ``html``.

    Blocks are joined with a single space. ``path`` identifies the container, and ``by_consensus`` is true if it is one
    of the host's consensus paths. Pages with no host or no matching consensus path use their own top-scoring path.
    HTML that is null or has no text yields an empty string. Score ties are broken by document order, and vote ties
    alphabetically by path. Duplicate rows each cast a vote and each appear in the output. Other columns are ignored.
    """
    result_type = pa.struct(
        {"text": pa.string(), "path": pa.string(), "by_consensus": pa.bool_()}
    )

    @arrow_udf("text string, path string, by_consensus boolean")
    def extract_text_udf(html_batch: pa.Array, consensus_paths: pa.Array) -> pa.Array:
        rows = zip(strings(html_batch), consensus_paths.to_pylist())
        return pa.array(
            [extract_page_text(markup, paths or ()) for markup, paths in rows],
            result_type,
        )

    pages_with_host = ensure_min_parallelism(pages).select(
        "page_id", "url", "html", parse_host("url").alias("host")
    )
    joined = lookup_join(
        pages_with_host,
        rank_paths_by_host(pages),
        "host",
        "left",
        spread_by=["page_id", "url"],
    )
    return joined.withColumn("found", extract_text_udf("html", "winners")).selectExpr(
        "page_id",
        "url",
        "found.text",
        "bigint(length(found.text)) AS n_chars",
        "found.path",
        "found.by_consensus",
    )
