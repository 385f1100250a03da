"""Column expressions for rendering rows as HTML."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, replace

# The ampersand must come first to avoid double-escaping the other two entities.
ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def escape_html(text: Column) -> Column:
    for character, entity in ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def element(tag: str, *content: Column) -> Column:
    return concat(lit(f"<{tag}>"), *content, lit(f"</{tag}>"))


def header_row(titles: Iterable[str]) -> Column:
    return element("tr", *(element("th", escape_html(lit(title))) for title in titles))


def data_row(cells: Iterable[Column]) -> Column:
    """Render non-null string columns as an HTML table row."""
    return element("tr", *(element("td", escape_html(cell)) for cell in cells))
