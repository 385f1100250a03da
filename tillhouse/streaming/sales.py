"""Streaming sales ingestion. Source files are read once and left in place."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.catalog.registry import Layer
from tillhouse.functions.times import time_literal, utc_now
from tillhouse.sales.feed import SUPPLY_SALES, Feed
from tillhouse.sales.warehouse import SalesBatch, SalesWarehouse
from tillhouse.sources.stage import list_files
from tillhouse.streaming.runner import CATCH_UP_OPTIONS, StreamOptions, run_stream


def stream_sales_load(
    spark: SparkSession,
    stage_path: str,
    target: Layer,
    clock: Callable[[], datetime] = utc_now,
    options: StreamOptions = CATCH_UP_OPTIONS,
    source: Feed = SUPPLY_SALES,
) -> SalesWarehouse:
    """Quarantine, deduplicate and upsert each new batch of CSV files using the same rules as the batch load.

    Spark's file source lists files on the driver and skips names like ``_a.csv``. Instead, each trigger runs one
    distributed listing and processes the files not yet in ``sales_files``. ``clock`` supplies the run timestamp,
    which is stored with the batch's files and reused on replay. ``target`` must not be shared with another load.
    """
    warehouse = SalesWarehouse(spark, target)

    def list_new_files() -> DataFrame:
        listing_df = list_files(spark, stage_path, source.prefix).filter(
            source.is_loaded()
        )
        claim_cols = {
            "selected": lit(True),
            "archive_name": col("file_name"),
            "run_ts": time_literal(clock()),
        }
        return listing_df.join(
            warehouse.files.read(), "file_name", "left_anti"
        ).withColumns(claim_cols)

    def load_batch(_: DataFrame, run_id: str) -> bool:
        if warehouse.processed.has(run_id):
            return False
        new_files_df = list_new_files()
        if warehouse.files.has(run_id) or not new_files_df.isEmpty():
            claimed_files_df = warehouse.claim_files(new_files_df, run_id)
            sales_batch = SalesBatch(claimed_files_df, stage_path)
            run_ts = claimed_files_df.first().run_ts
            warehouse.quarantine(sales_batch, run_id, run_ts)
            warehouse.merge(sales_batch, run_id, run_ts)
        return True

    trigger_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    run_stream(trigger_df, target.checkpoint("sales_processed"), load_batch, options)
    return warehouse
