"""Customer pipeline that builds silver from bronze, then the gold marts, and publishes both to the catalog."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.catalog.crawler import LOG_FOLDER, Policy, crawl
from tillhouse.catalog.registry import Layer, ensure_database, table_name
from tillhouse.marts.gold import GOLD
from tillhouse.marts.pending import LOADED, with_line_state, with_order_state
from tillhouse.marts.silver import SILVER
from tillhouse.plans.bookmarks import TableBookmark
from tillhouse.plans.steps import Job, ProgressCallback
from tillhouse.session import run_concurrently

# Chains can be built concurrently; within a chain, each table depends on the previous one.
_SILVER_DEPENDENCY_CHAINS = [
    ("silver_orders", "silver_lines"),
    ("silver_touches",),
    ("silver_tickets",),
    ("silver_customers",),
]


def pending_layer(silver: Layer) -> Layer:
    """Return the layer for silver's ``waiting_orders``, ``waiting_lines``, ``rejected_orders`` and ``settled_lines``."""
    return Layer(f"{silver.database}_pending", f"{silver.path}/_pending")


def silver_bookmark(
    spark: SparkSession, bronze_db: str, silver: Layer, tables: Collection[str]
) -> TableBookmark:
    sources = {source for table in tables for source in SILVER[table].sources()}
    return TableBookmark(spark, silver.checkpoint("pre_processing"), bronze_db, sources)


def gold_bookmark(
    spark: SparkSession, mart: str, silver: Layer, gold: Layer
) -> TableBookmark:
    return TableBookmark(
        spark, gold.checkpoint(mart), silver.database, GOLD[mart].inputs
    )


def run_pre_processing(
    spark: SparkSession,
    input_db: str,
    output_db: str,
    target_path: str,
    tables: Collection[str] = tuple(SILVER),
) -> None:
    """Build the silver ``tables`` from the bronze database ``input_db``, and publish them in ``output_db``."""
    silver = Layer(output_db, target_path)
    ensure_database(spark, output_db, target_path)

    def read_table(table: str) -> DataFrame:
        return spark.table(
            table_name(output_db if table in SILVER else input_db, table)
        )

    def publish_chain(chain: tuple[str, ...]) -> None:
        for table in chain:
            if table in tables:
                silver.publish(table, SILVER[table].build(read_table))

    run_concurrently(spark, publish_chain, _SILVER_DEPENDENCY_CHAINS)


def rebuild_silver(spark: SparkSession, bronze_db: str, silver: Layer) -> None:
    """Rebuild all silver tables, and save the bookmark and pending rows that incremental runs resume from."""
    bookmark = silver_bookmark(spark, bronze_db, silver, SILVER)
    pending = pending_layer(silver)
    orders_df, lines_df, products_df = (
        spark.table(table_name(bronze_db, table))
        for table in ("shop_orders", "order_lines", "products")
    )
    run_pre_processing(spark, bronze_db, silver.database, silver.path)
    customers_df, silver_orders_df = (
        spark.table(silver.name(table))
        for table in ("silver_customers", "silver_orders")
    )
    lines_df = lines_df.withColumn("arrived_run", lit(bookmark.run))
    classified_dfs = {
        "waiting_orders": with_order_state(orders_df, customers_df),
        "waiting_lines": with_line_state(
            lines_df, silver_orders_df, silver_orders_df.limit(0), products_df
        ),
    }
    pending_dfs = {
        table: df.filter(col("state") != LOADED).drop("state")
        for table, df in classified_dfs.items()
    }
    ensure_database(spark, pending.database, pending.path)
    for table in ("rejected_orders", "settled_lines"):
        if spark.catalog.tableExists(pending.name(table)):
            pending_dfs[table] = spark.table(pending.name(table)).limit(0)
    run_concurrently(
        spark, lambda table: pending.publish(table, pending_dfs[table]), pending_dfs
    )
    bookmark.advance()


def run_gold_mart(
    spark: SparkSession, mart: str, input_db: str, output_db: str, target_path: str
) -> DataFrame:
    """Build one ``GOLD`` mart from the silver database ``input_db``, publish it in ``output_db`` and return it."""
    mart_df = GOLD[mart].build(lambda table: spark.table(table_name(input_db, table)))
    return Layer(output_db, target_path).publish(mart, mart_df)


def run_customer_marts(
    spark: SparkSession,
    bronze_db: str,
    silver: Layer,
    gold: Layer,
    progress: ProgressCallback | None = None,
) -> None:
    """Publish all silver tables, then each gold mart. A failed step is reported by name and aborts the run."""
    job = Job("customer marts", progress)
    with job.step("pre_processing"):
        rebuild_silver(spark, bronze_db, silver)
    for mart in GOLD:
        with job.step(mart):
            bookmark = gold_bookmark(spark, mart, silver, gold)
            run_gold_mart(spark, mart, silver.database, gold.database, gold.path)
            bookmark.advance()


def run_gold_crawl(spark: SparkSession, gold: Layer) -> DataFrame:
    """Crawl the entire gold folder and register new datasets. Changed or deleted datasets are only logged."""
    return crawl(
        spark, [gold.path], gold.database, Policy.LOG, f"{gold.path}/{LOG_FOLDER}"
    )
