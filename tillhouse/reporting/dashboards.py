"""Run ad hoc and dashboard SQL queries against the published silver and gold tables.

Each query is a ``.sql`` file. Unqualified names resolve to gold tables, and the ``${silver}`` and ``${gold}``
placeholders are replaced with the database names, so the same file works in every environment.
"""

from collections.abc import Mapping
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, posexplode, shiftright

from tillhouse.functions.text import quoted
from tillhouse.marts.queries import publish_lake
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.running import AssociativeAggregate, running
from tillhouse.reporting.results import ROW_ORDER, ResultStore
from tillhouse.scratch import scratch_path
from tillhouse.session import run_concurrently


def read_queries(folder: str | None = None) -> dict[str, str]:
    """Return the SQL of each ``.sql`` file in ``folder``, keyed by name. Defaults to the bundled queries."""
    query_dir = Path(folder) if folder else resources.files(__package__) / "questions"
    sql_files = (file for file in query_dir.iterdir() if file.name.endswith(".sql"))
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8") for file in sql_files
    }


def run_queries(
    spark: SparkSession,
    queries: Mapping[str, str],
    silver_db: str,
    gold_db: str,
    location: str,
) -> DataFrame:
    """Run the queries concurrently, store each result under ``location`` and return one row per result cell.

    All results share one long-format schema: question, row_no (in query order), column_no, column_name, value.
    """
    result_store = ResultStore(spark, location)

    def run_query(name: str) -> DataFrame:
        sql = (
            queries[name]
            .replace("${silver}", quoted(silver_db))
            .replace("${gold}", quoted(gold_db))
        )
        execution_id = result_store.execute(sql, gold_db)
        metadata_cols = {
            "question": lit(name),
            "titles": lit(result_store.titles(execution_id)),
        }
        return result_store.fetch_rows(execution_id).withColumns(metadata_cols)

    df = union_by_name(run_concurrently(spark, run_query, sorted(queries)))
    numbered_df = running(
        df,
        ["question"],
        shiftright(ROW_ORDER, 16),
        [ROW_ORDER],
        row_no=AssociativeAggregate(F.sum, lit(1)),
    )
    return numbered_df.select("*", posexplode("cells").alias("index", "value")).select(
        "question",
        "row_no",
        (col("index") + 1).alias("column_no"),
        get("titles", "index").alias("column_name"),
        "value",
    )


def adhoc_bi_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver and gold from the raw tables, and run the bundled dashboard queries against them."""
    silver, gold = publish_lake(spark, data_dir)
    return run_queries(
        spark,
        read_queries(),
        silver.database,
        gold.database,
        scratch_path(spark, "answers"),
    )
