"""Paginated HTML reports. Executors render the rows and write the files, one bounded-size page at a time."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    collect_list,
    concat,
    count,
    format_string,
    lit,
    min_by,
    sort_array,
    struct,
)

from tillhouse.functions.html import data_row, element, escape_html, header_row
from tillhouse.functions.text import cell_text, quoted
from tillhouse.operators.running import number_rows
from tillhouse.scratch import scratch_path
from tillhouse.sources.files import write_file
from tillhouse.sources.storage import qualify_path
from tillhouse.sources.tables import read_table

PAGE_ROWS = 1000
STYLE = "body{font:14px sans-serif}td,th{padding:.3em .8em;border-bottom:thin solid silver;text-align:start}"


def build_html_document(title: Column, table: Column) -> Column:
    heading = escape_html(title)
    head = element(
        "head",
        lit('<meta charset="utf-8">'),
        element("title", heading),
        element("style", lit(STYLE)),
    )
    return concat(
        lit("<!DOCTYPE html>"),
        element("html", head, element("body", element("h1", heading), table)),
    )


def write_documents(documents_df: DataFrame, folder: str) -> None:
    """Write each row's ``text`` to the UTF-8 file ``name``. A retried task rewrites the same file."""
    folder = qualify_path(documents_df.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text in zip(batch["name"].to_pylist(), batch["text"]):
                write_file(f"{folder}/{name}", [text.as_buffer()])
            yield batch.select(["name"])

    documents_df.select("name", "text").mapInArrow(write, "name string").write.format(
        "noop"
    ).mode("append").save()


def paginate(
    df: DataFrame, order_by: Sequence[str], page_rows: int = PAGE_ROWS
) -> DataFrame:
    """Split ``df`` into HTML tables, returning page_no, row_count, ``first_<sort column>`` and html for each page."""
    row_html = data_row(cell_text(quoted(name)) for name in df.columns)
    page_no = call_function("div", col("position") - 1, lit(page_rows)) + 1
    body = array_join(
        sort_array(collect_list(struct("position", "row_html")))["row_html"], ""
    )
    return (
        number_rows(df, order_by, "_position")
        .select(
            struct(*order_by).alias("key"),
            col("_position").alias("position"),
            row_html.alias("row_html"),
        )
        .groupBy(page_no.alias("page_no"))
        .agg(
            count("*").cast("int").alias("row_count"),
            *(
                min_by(col("key")[name], "position").alias(f"first_{name}")
                for name in order_by
            ),
            element("table", header_row(df.columns), body).alias("html"),
        )
    )


def write_pages(
    df: DataFrame,
    order_by: Sequence[str],
    title: str,
    folder: str,
    page_rows: int = PAGE_ROWS,
) -> DataFrame:
    """Write ``df`` as numbered HTML files, starting at ``page-000001.html``, and return the pages."""
    pages_df = paginate(df, order_by, page_rows)
    html = build_html_document(concat(lit(f"{title}, page "), "page_no"), col("html"))
    write_documents(
        pages_df.withColumns(
            {"name": format_string("page-%06d.html", "page_no"), "text": html}
        ),
        folder,
    )
    return pages_df


def html_report_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all customers as HTML pages of 1,000 rows, since the table is too large for a single document."""
    customers_df = read_table(spark, data_dir, "shop_customers")
    return write_pages(
        customers_df, ["customer_id"], "Customers", scratch_path(spark, "pages")
    )
