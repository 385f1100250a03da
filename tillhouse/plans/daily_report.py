"""Daily report job that queries bronze, stores the result and renders it as HTML for email."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    struct,
)

from tillhouse.catalog.registry import register_as_bronze, table_name
from tillhouse.functions.html import data_row, element, header_row
from tillhouse.plans.steps import Job, ProgressCallback
from tillhouse.reporting.pages import build_html_document, write_documents
from tillhouse.reporting.results import ROW_ORDER, ResultStore
from tillhouse.scratch import scratch_path

# The report's heading and the number of customers that it previews.
REPORT_TITLE = "Sales Supplier Summary"
REPORT_ROWS = 10


@dataclass(frozen=True)
class Report:
    """A rendered report. ``rows`` holds the HTML table rows indexed by ``position``; the header is row 0."""

    execution_id: str
    path: str
    rows: DataFrame


def run_daily_report(
    spark: SparkSession,
    bronze_db: str,
    location: str,
    progress: ProgressCallback | None = None,
) -> Report:
    """Write an HTML preview of the first bronze customers under ``location``, unless the query fails."""
    job = Job("daily report", progress)
    result_store = ResultStore(spark, f"{location}/results")
    with job.step("query"):
        sql = f"SELECT * FROM {table_name(bronze_db, 'shop_customers')} ORDER BY customer_id LIMIT {REPORT_ROWS}"
        execution_id = result_store.execute(sql, bronze_db)
    with job.step("render"):
        headers = result_store.titles(execution_id)
        filename = f"report-{execution_id}.html"
        row_html = data_row(col("cells")[index] for index in range(len(headers))).alias(
            "row_html"
        )
        body_rows = sort_array(collect_list(struct(ROW_ORDER, row_html)))["row_html"]
        table_df = result_store.fetch_rows(execution_id).agg(
            array_prepend(body_rows, header_row(headers)).alias("rows")
        )
        html = build_html_document(
            lit(REPORT_TITLE), element("table", array_join("rows", ""))
        )
        write_documents(
            table_df.select(lit(filename).alias("name"), html.alias("text")), location
        )
    return Report(
        execution_id,
        f"{location}/{filename}",
        table_df.select(posexplode("rows").alias("position", "row_html")),
    )


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily report from the raw customer data, and return its HTML table rows."""
    bronze_db = register_as_bronze(spark, data_dir, ["shop_customers"])
    return run_daily_report(spark, bronze_db, scratch_path(spark, "report")).rows
