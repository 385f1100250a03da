"""Queries across all runs of the sales load, derived from the landing tables.

``landing_files`` lists each landed object and the run that discovered it; ``landing_rows`` holds their
records as raw strings.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, shiftright, when

from tillhouse.catalog.registry import Layer
from tillhouse.operators.dedup import keep_latest
from tillhouse.sales import feed
from tillhouse.sales.warehouse import error_table
from tillhouse.scratch import materialize
from tillhouse.sources.tables import read_table

# Process files in blocks of 2**16 lines so that a large backlog file is distributed across many tasks.
BLOCK_BITS = 16
_BLOCK_KEY = ["file_name", "block"]


def run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files").select("run_ts").distinct()


def loaded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``landing_rows``, filtered to the files selected for loading."""
    return read_table(spark, data_dir, "landing_rows").filter(feed.is_loaded())


def with_lineage(
    raw_df: DataFrame, files_df: DataFrame, fingerprint: bool
) -> DataFrame:
    """Number each file's records from 1 and add the file's ``stg_modified_ts``, ``run_ts`` and content key.

    Content keys match only for files with the same records in the same order. Computing the key requires
    a second pass over the records, so it is null unless ``fingerprint`` is set.
    """
    raw_df = raw_df.withColumn("block", shiftright("line_no", BLOCK_BITS))
    block_offset = F.sum("count").over(
        Window.partitionBy("file_name").orderBy("block")
    ) - col("count")
    blocks_df = (
        raw_df.groupBy(_BLOCK_KEY)
        .count()
        .join(files_df, "file_name")
        .select(
            *_BLOCK_KEY,
            block_offset.alias("before"),
            col("modified_ts").alias("stg_modified_ts"),
            "run_ts"
        )
    )
    blocks_df = materialize(blocks_df, "blocks")
    numbered_df = (
        raw_df.withColumn(
            "in_block",
            row_number().over(Window.partitionBy(_BLOCK_KEY).orderBy("line_no")),
        )
        .join(blocks_df, _BLOCK_KEY)
        .withColumn("file_row_number", col("before") + col("in_block"))
    )
    if fingerprint:
        content_keys_df = numbered_df.groupBy("file_name").agg(
            feed.content_key(feed.record_hash())
        )
        numbered_df = numbered_df.join(
            blocks_df.select(_BLOCK_KEY).join(content_keys_df, "file_name"), _BLOCK_KEY
        )
    else:
        numbered_df = numbered_df.withColumn(
            "file_content_key", lit(None).cast("string")
        )
    return numbered_df.select(*feed.BRONZE_COLUMNS, "run_ts", "line_no")


def raw_records(
    spark: SparkSession, data_dir: str, fingerprint: bool = False
) -> DataFrame:
    return with_lineage(
        loaded_rows(spark, data_dir),
        read_table(spark, data_dir, "landing_files"),
        fingerprint,
    )


def bronze_records(
    spark: SparkSession, data_dir: str, fingerprint: bool = False
) -> DataFrame:
    """Return the typed records of all loaded files, including invalid records, with lineage and ``run_ts``."""
    return feed.parse_records(raw_records(spark, data_dir, fingerprint).drop("line_no"))


def latest_per_run(
    spark: SparkSession, data_dir: str, fingerprint: bool = False
) -> DataFrame:
    """Return each run's merge source. There is at most one row per key and run, so per-key windows stay small."""
    return feed.latest_valid_records(
        bronze_records(spark, data_dir, fingerprint), "run_ts"
    )


def current_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten source fields of each line in the processed table as of the last run."""
    valid_df = feed.valid_records(bronze_records(spark, data_dir))
    lines_df = valid_df.withColumn(
        "unmatched_run", when(~feed.has_complete_merge_key(), col("run_ts"))
    )
    return keep_latest(
        lines_df, [*feed.MERGE_KEY, "unmatched_run"], ["run_ts", *feed.RECENCY_COLUMNS]
    ).select(feed.FIELDS)


def sales_bronze_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return ``sales_bronze``: all landed records, typed, with lineage. Invalid values never raise."""
    feed.define_views(bronze_records(spark, data_dir, fingerprint=True))
    return spark.table(feed.BRONZE_VIEW).select(feed.BRONZE_COLUMNS)


def sales_dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return ``sales_latest``: the latest valid ``sales_bronze`` record per line and run."""
    sales_bronze_view(spark, data_dir)
    return spark.table(feed.LATEST_VIEW)


def sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each run's invalid records, with their first failed rule, to an error table and return its contents."""
    quarantine_table = error_table(spark, Layer.scratch(spark, "sales"))
    quarantine_table.write(
        feed.rejects(bronze_records(spark, data_dir, fingerprint=True), col("run_ts")),
        "landed",
    )
    return quarantine_table.read()
