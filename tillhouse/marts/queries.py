"""Build silver tables and gold marts from a directory of raw tables, using session-scoped layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from tillhouse.catalog.registry import Layer, register_as_bronze
from tillhouse.marts.gold import GOLD, combined_profile
from tillhouse.marts.silver import SILVER
from tillhouse.operators.frames import union_by_name
from tillhouse.plans.customer_marts import (
    run_customer_marts,
    run_gold_mart,
    run_pre_processing,
)
from tillhouse.session import run_concurrently

PROFILE_MARTS = [
    "purchase_behavior",
    "churn_prediction",
    "omni_channel_engagement",
    "fraud_detection",
]


def _resolve_dependencies(*tables: str) -> set[str]:
    """Return the given tables and all their upstream silver and bronze dependencies."""
    return set(tables).union(
        *(SILVER[table].with_inputs() for table in tables if table in SILVER)
    )


def _publish_silver(spark: SparkSession, data_dir: str, *tables: str) -> Layer:
    required_tables = _resolve_dependencies(*tables)
    silver = Layer.scratch(spark, "silver")
    bronze_db = register_as_bronze(spark, data_dir, required_tables.difference(SILVER))
    run_pre_processing(spark, bronze_db, silver.database, silver.path, required_tables)
    return silver


def _build_silver_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.table(_publish_silver(spark, data_dir, table).name(table))


def _build_gold_mart(spark: SparkSession, data_dir: str, mart: str) -> DataFrame:
    silver = _publish_silver(spark, data_dir, *GOLD[mart].inputs)
    gold = Layer.scratch(spark, "gold")
    return run_gold_mart(spark, mart, silver.database, gold.database, gold.path)


def publish_lake(spark: SparkSession, data_dir: str) -> tuple[Layer, Layer]:
    """Run the full customer workflow on the raw tables and return the silver and gold layers."""
    bronze_db = register_as_bronze(
        spark, data_dir, _resolve_dependencies(*SILVER).difference(SILVER)
    )
    silver = Layer.scratch(spark, "silver")
    gold = Layer.scratch(spark, "gold")
    run_customer_marts(spark, bronze_db, silver, gold)
    return silver, gold


def pre_processing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all five silver tables and return the order lines joined to orders, customers and products."""
    return spark.table(_publish_silver(spark, data_dir, *SILVER).name("silver_lines"))


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardized customer records."""
    return _build_silver_table(spark, data_dir, "silver_customers")


def silver_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each support ticket, with typed columns."""
    return _build_silver_table(spark, data_dir, "silver_tickets")


def silver_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated, flattened campaign touches."""
    return _build_silver_table(spark, data_dir, "silver_touches")


def purchase_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's orders, spend, first and last purchase, and top category."""
    return _build_gold_mart(spark, data_dir, "purchase_behavior")


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's churn risk, based on the time since their last order."""
    return _build_gold_mart(spark, data_dir, "churn_prediction")


def omni_channel_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's interactions across orders, support and campaigns."""
    return _build_gold_mart(spark, data_dir, "omni_channel_engagement")


def fraud_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suspicious orders: those far above the customer's usual amount or placed in rapid succession."""
    return _build_gold_mart(spark, data_dir, "fraud_detection")


def pricing_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price paid per category and month, with its change and moving average."""
    return _build_gold_mart(spark, data_dir, "pricing_trends")


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one wide gold row per customer for dashboards: spend, churn risk, engagement and fraud flags."""
    silver = _publish_silver(spark, data_dir, *SILVER)
    gold = Layer.scratch(spark, "gold")
    marts = run_concurrently(
        spark,
        lambda mart: run_gold_mart(
            spark, mart, silver.database, gold.database, gold.path
        ),
        PROFILE_MARTS,
    )
    return gold.publish(
        "customer_profile",
        combined_profile(spark.table(silver.name("silver_customers")), *marts),
    )


def customer_marts_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full customer workflow and return row and distinct customer counts for each published table."""
    silver, gold = publish_lake(spark, data_dir)

    def get_counts(layer_name: str, layer: Layer, table: str) -> DataFrame:
        df = spark.table(layer.name(table))
        customer_count = (
            count_distinct("customer_id") if "customer_id" in df.columns else lit(None)
        )
        return df.agg(
            lit(layer_name).alias("layer"),
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
            customer_count.cast("long").alias("customer_count"),
        )

    return union_by_name(
        [
            *(get_counts("silver", silver, name) for name in SILVER),
            *(get_counts("gold", gold, name) for name in GOLD),
        ]
    )
