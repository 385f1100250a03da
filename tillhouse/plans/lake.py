"""End-to-end lake pipeline, from source ingestion to the gold catalog, with change detection between runs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.catalog.registry import Layer
from tillhouse.functions.money import MONEY
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.snapshots import snapshot_changes
from tillhouse.plans.customer_marts import run_customer_marts, run_gold_crawl
from tillhouse.plans.ingestion import run_bronze_ingest
from tillhouse.plans.steps import Job, ProgressCallback
from tillhouse.scratch import materialize
from tillhouse.session import create_literal_df
from tillhouse.sources.relational import ParquetSource, TableSource
from tillhouse.sources.tables import read_with_inferred_schema

# Maps each mart to its row key SQL expression and the metric compared to detect changes.
HEADLINE_METRICS = {
    "purchase_behavior": ("customer_id", "total_spend"),
    "churn_prediction": ("customer_id", "days_since_last"),
    "omni_channel_engagement": ("customer_id", "order_touches"),
    "fraud_detection": ("order_id", "total_amount"),
    "pricing_trends": ("concat(month, '|', coalesce(category, ''))", "revenue"),
}
# Key columns of the tables that have a second snapshot, ``<table>_later``, in the data directory.
DUPLICATED_TABLE_KEYS = {"shop_customers": "customer_id", "shop_orders": "order_id"}


def _snapshot_metrics(spark: SparkSession, gold: Layer, value_col: str) -> DataFrame:
    """Materialize the headline metric of every row in the existing marts as ``value_col``."""
    metric_dfs = [
        spark.table(gold.name(mart)).selectExpr(
            f"'{mart}' AS table_name",
            f"string({key}) AS row_key",
            f"CAST({metric} AS {MONEY}) AS {value_col}",
        )
        for mart, (key, metric) in HEADLINE_METRICS.items()
        if spark.catalog.tableExists(gold.name(mart))
    ]
    empty_df = create_literal_df(
        spark, [], f"table_name string, row_key string, {value_col} {MONEY}"
    )
    return materialize(union_by_name([empty_df, *metric_dfs]), value_col)


def run_lake(
    spark: SparkSession,
    env: str,
    relational_source: str | TableSource,
    keyvalue_source: str,
    layers: tuple[Layer, Layer, Layer],
    connection: Mapping[str, str] | None = None,
    progress: ProgressCallback | None = None,
) -> DataFrame:
    """Fully refresh the bronze, silver and gold ``layers`` so that source updates and deletes propagate to all three.

    Returns the gold rows whose headline metric was changed, added or removed. A failed step stops the pipeline.
    """
    job, (bronze, silver, gold) = Job("lake", progress), (
        layer.for_environment(env) for layer in layers
    )
    before_df = _snapshot_metrics(spark, gold, "old_value")
    with job.step("ingest"):
        run_bronze_ingest(
            spark, env, relational_source, keyvalue_source, bronze, connection
        )
    with job.step("marts"):
        run_customer_marts(spark, bronze.database, silver, gold)
    with job.step("crawl"):
        run_gold_crawl(spark, gold)
    joined_df = before_df.join(
        _snapshot_metrics(spark, gold, "new_value"),
        ["table_name", "row_key"],
        "full_outer",
    )
    return joined_df.filter("old_value IS DISTINCT FROM new_value")


def lake_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on the initial snapshots, rerun it on the later ones and return the changed gold metrics."""
    layers = tuple(
        Layer.scratch(spark, layer_name) for layer_name in ("bronze", "silver", "gold")
    )
    run_lake(spark, "dev", data_dir, data_dir, layers)
    later_source = ParquetSource(
        data_dir, {table: f"{table}_later" for table in DUPLICATED_TABLE_KEYS}
    )
    return run_lake(spark, "dev", later_source, data_dir, layers)


def bronze_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every value inserted, updated or deleted between the two snapshots of the customer and order tables."""

    def diff_table(table: str, key: str) -> DataFrame:
        snapshots = (
            read_with_inferred_schema(spark, data_dir, name)
            for name in (table, f"{table}_later")
        )
        changes_df = snapshot_changes(*snapshots, [key]).withColumnRenamed(
            key, "row_key"
        )
        return changes_df.select(lit(table).alias("table_name"), "*")

    return union_by_name(
        diff_table(table, key) for table, key in DUPLICATED_TABLE_KEYS.items()
    )
