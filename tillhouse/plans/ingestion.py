"""Ingest the relational and key-value sources into the bronze layer as is, and register them in the catalog."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from tillhouse.catalog.crawler import LOG_FOLDER, Policy, crawl
from tillhouse.catalog.registry import Layer
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.profile import column_counts
from tillhouse.plans.steps import Job, ProgressCallback
from tillhouse.scratch import materialize, release, scratch_path, unique_name
from tillhouse.session import run_concurrently
from tillhouse.sources.keyvalue import (
    TICKET_KEYS,
    read_support_items,
    unwrap_support_items,
)
from tillhouse.sources.relational import TableSource, open_source
from tillhouse.sources.storage import replace_dataset
from tillhouse.sources.tables import read_with_inferred_schema

# The bronze folder of each source, and the service that owns each of its tables.
RELATIONAL_FOLDER = "mysql-data"
RELATIONAL_SERVICES = {
    "shop_customers": "UserService",
    "logins": "UserService",
    "shop_orders": "OrderService",
    "order_lines": "OrderService",
    "products": "ProductService",
    "price_changes": "ProductService",
}
KEYVALUE_FOLDER = "dynamodb-data"
KEYVALUE_SERVICES = {
    "support_items": "CustomerSupport",
    "campaign_touches": "EnterpriseCampaigns",
}
SERVICES = RELATIONAL_SERVICES | KEYVALUE_SERVICES
UNREADABLE_FOLDER = "unreadable"
MAX_CONNECTIONS = 24


def service_folder(bronze_root: str, table: str) -> str:
    return f"{bronze_root}/{RELATIONAL_FOLDER if table in RELATIONAL_SERVICES else KEYVALUE_FOLDER}/{SERVICES[table]}"


def bronze_folder(bronze_root: str, table: str) -> str:
    return f"{service_folder(bronze_root, table)}/{table}"


def for_environment(setting: str, env: str) -> str:
    """Substitute the ``{env}`` placeholder in a setting, so that one configuration serves dev, stage and prod."""
    return setting.replace("{env}", env)


def run_relational_ingest(
    spark: SparkSession,
    env: str,
    source: str | TableSource,
    bronze_root: str,
    connection_properties: Mapping[str, str] | None = None,
) -> None:
    """Run a full load of each relational table into its service's folder, replacing the previous snapshot.

    ``source`` is a ``jdbc:`` URL, used with ``connection_properties``, or a folder of Parquet tables. The tables
    are copied concurrently and share ``MAX_CONNECTIONS``.
    """
    if isinstance(source, str):
        source = open_source(
            for_environment(source, env),
            connection_properties,
            MAX_CONNECTIONS // len(RELATIONAL_SERVICES),
        )

    def copy_table(table: str) -> None:
        folder = bronze_folder(for_environment(bronze_root, env), table)
        replace_dataset(source.read(spark, RELATIONAL_SERVICES[table], table), folder)

    run_concurrently(spark, copy_table, RELATIONAL_SERVICES)


def run_keyvalue_ingest(spark: SparkSession, source: str, bronze_root: str) -> None:
    """Load the raw campaign touches and the parsed support items, replacing the previous snapshots.

    Items that are not complete JSON objects are quarantined under ``unreadable`` with their keys and raw text.
    """

    def copy_touches() -> None:
        touches_df = read_with_inferred_schema(spark, source, "campaign_touches")
        replace_dataset(touches_df, bronze_folder(bronze_root, "campaign_touches"))

    def copy_items() -> None:
        items_df = materialize(
            unwrap_support_items(read_support_items(spark, source)), "items"
        )
        malformed_df = items_df.filter("NOT readable").select(*TICKET_KEYS, "item")
        outputs = [
            (
                items_df.filter("readable").drop("readable"),
                bronze_folder(bronze_root, "support_items"),
            ),
            (malformed_df, f"{bronze_root}/{UNREADABLE_FOLDER}/support_items"),
        ]
        run_concurrently(spark, lambda output: replace_dataset(*output), outputs)
        release(items_df)

    run_concurrently(spark, lambda task: task(), [copy_items, copy_touches])


def run_bronze_crawl(spark: SparkSession, bronze: Layer) -> DataFrame:
    """Register the datasets under the service folders, apply schema changes, and return the differences found."""
    service_folders = sorted({service_folder(bronze.path, table) for table in SERVICES})
    return crawl(
        spark,
        service_folders,
        bronze.database,
        Policy.UPDATE,
        f"{bronze.path}/{LOG_FOLDER}",
    )


def run_bronze_ingest(
    spark: SparkSession,
    env: str,
    relational_source: str | TableSource,
    keyvalue_source: str,
    bronze: Layer,
    connection_properties: Mapping[str, str] | None = None,
    progress: ProgressCallback | None = None,
) -> None:
    """Ingest the relational source, then the key-value source, then crawl the bronze layer."""
    job = Job("bronze ingest", progress)
    bronze = bronze.for_environment(env)
    with job.step("relational"):
        run_relational_ingest(
            spark, env, relational_source, bronze.path, connection_properties
        )
    with job.step("keyvalue"):
        run_keyvalue_ingest(spark, for_environment(keyvalue_source, env), bronze.path)
    with job.step("crawl"):
        run_bronze_crawl(spark, bronze)


def _create_scratch_bronze_layer(spark: SparkSession) -> Layer:
    return Layer(unique_name("bronze"), f"{scratch_path(spark, 'lake')}/bronze")


def relational_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the six relational tables to bronze, and return the row and null counts of each stored column."""
    bronze_root = _create_scratch_bronze_layer(spark).path
    run_relational_ingest(spark, "dev", data_dir, bronze_root)
    counts_df = union_by_name(
        column_counts(
            spark.read.parquet(bronze_folder(bronze_root, table)),
            service=service,
            table_name=table,
        )
        for table, service in RELATIONAL_SERVICES.items()
    )
    return counts_df.withColumn(
        "null_count", col("row_count") - col("non_null_count")
    ).drop("non_null_count")


def keyvalue_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the two key-value tables to bronze, and return the stored support items with their known attributes."""
    bronze_root = _create_scratch_bronze_layer(spark).path
    run_keyvalue_ingest(spark, data_dir, bronze_root)
    return spark.read.parquet(bronze_folder(bronze_root, "support_items")).drop("item")


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ingestion, and return each table's row and distinct key counts, read through the catalog."""
    bronze = _create_scratch_bronze_layer(spark)
    run_bronze_ingest(spark, "dev", data_dir, data_dir, bronze)

    def count_rows_and_keys(table: str) -> DataFrame:
        df = spark.table(bronze.name(table))
        return df.agg(
            lit(SERVICES[table]).alias("service"),
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(df.columns[0]).alias("key_count"),
        )

    return union_by_name(map(count_rows_and_keys, SERVICES))
