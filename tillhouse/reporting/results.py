"""Run SQL queries against the catalog and store each result under an execution ID."""

import threading
import uuid
from contextlib import suppress

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, monotonically_increasing_id

from tillhouse.catalog.registry import Layer, register_as_bronze, table_name
from tillhouse.functions.text import cell_text
from tillhouse.scratch import scratch_path
from tillhouse.sources.storage import Folder, replace_dataset

ROW_ORDER = "_row_order"

# The current database is session-wide state, so only one statement at a time may override it.
_resolve_lock = threading.Lock()


def _require_query(spark: SparkSession, sql: str) -> None:
    """Raise unless ``sql`` is a query. Spark executes commands eagerly, so check with its parser first."""
    parser = spark._jsparkSession.sessionState().sqlParser()
    statement = parser.parsePlan(sql)
    with suppress(ParseException):
        if parser.parseQuery(sql.rstrip("; \t\r\n")).nodeName() == statement.nodeName():
            return
    raise ValueError(f"Only queries are accepted, not {statement.nodeName()}")


def resolve_query(spark: SparkSession, sql: str, default_database: str) -> DataFrame:
    """Return the query with unqualified names resolved in ``default_database``. Rejects non-query statements."""
    _require_query(spark, sql)
    with _resolve_lock:
        previous_database = spark.catalog.currentDatabase()
        spark.catalog.setCurrentDatabase(default_database)
        try:
            return spark.sql(sql)
        finally:
            spark.catalog.setCurrentDatabase(previous_database)


class ResultStore:
    """Append-only store of query results under one location, keyed by execution ID."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location

    def _folder(self, execution_id: str) -> Folder:
        return Folder(self._spark, f"{self._location}/{uuid.UUID(execution_id)}")

    def _result(self, execution_id: str) -> DataFrame:
        folder = self._folder(execution_id)
        if not folder.exists():
            raise FileNotFoundError(f"There is no result {execution_id}")
        return self._spark.read.parquet(folder.path)

    def execute(self, sql: str, default_database: str) -> str:
        """Run ``sql``, store the full result and return its execution ID. A failure raises and stores no result."""
        df = resolve_query(self._spark, sql, default_database)
        execution_id = str(uuid.uuid4())
        # SQL allows column names that Parquet doesn't, such as duplicates, so store the originals as column metadata.
        stored_names = [f"column_{index}" for index in range(len(df.columns))]
        columns = [
            col(name).alias(name, metadata={"title": title})
            for name, title in zip(stored_names, df.columns)
        ]
        indexed_df = df.toDF(*stored_names).select(
            *columns, monotonically_increasing_id().alias(ROW_ORDER)
        )
        replace_dataset(indexed_df, self._folder(execution_id).path)
        return execution_id

    def titles(self, execution_id: str) -> list[str]:
        return [
            field.metadata["title"]
            for field in self._result(execution_id).drop(ROW_ORDER).schema
        ]

    def fetch(self, execution_id: str) -> DataFrame:
        """Return the result with all values as strings and nulls as empty strings. Row order is not guaranteed."""
        df = self._result(execution_id).drop(ROW_ORDER)
        return df.select(*map(cell_text, df.columns)).toDF(*self.titles(execution_id))

    def fetch_rows(self, execution_id: str) -> DataFrame:
        """Return each row as a ``cells`` string array, with a ``ROW_ORDER`` sort key that restores query order."""
        df = self._result(execution_id)
        return df.select(
            ROW_ORDER, array(*map(cell_text, df.drop(ROW_ORDER).columns)).alias("cells")
        )


def query_to_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a cross-database query for order count and spend per customer, store the result and fetch it as strings."""
    bronze = register_as_bronze(spark, data_dir, ["shop_customers", "shop_orders"])
    sql = f"""
        SELECT customer_id, full_name, signup_date, coalesce(order_count, 0) AS order_count, total_spend
        FROM {table_name(bronze, "shop_customers")}
        LEFT JOIN (
            SELECT customer_id, count(*) AS order_count, sum(total_amount) AS total_spend
            FROM {table_name(bronze, "shop_orders")}
            GROUP BY customer_id
        ) USING (customer_id)"""
    result_store = ResultStore(spark, scratch_path(spark, "results"))
    return result_store.fetch(
        result_store.execute(sql, Layer.scratch(spark, "reports").database)
    )
