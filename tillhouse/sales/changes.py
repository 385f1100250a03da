"""Change tracking for sales lines across runs, and reports on side effects of the merge rules."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lag,
    lead,
    max_by,
    row_number,
    struct,
    when,
)

from tillhouse.catalog.registry import Layer
from tillhouse.sales import feed
from tillhouse.sales.feed import MERGE_KEY
from tillhouse.sales.landed import latest_per_run, loaded_rows
from tillhouse.sources.tables import read_table

VERSIONED_COLUMNS = ["quantity", "unitprice", "tax", "status"]


def line_history_window() -> WindowSpec:
    return Window.partitionBy(MERGE_KEY).orderBy("run_ts")


def _excess_quantity(total_quantity: Column, retained_quantity: Column) -> Column:
    return (total_quantity - retained_quantity).cast("decimal(38,0)")


def merge_changes(latest_df: DataFrame) -> DataFrame:
    """Return the merge action (insert or update) per run and sales line, with the old and new values."""
    new_values = struct(*feed.VALUES)
    old_values = col("old")
    return latest_df.withColumn(
        "old",
        when(
            feed.has_complete_merge_key(), lag(new_values).over(line_history_window())
        ),
    ).select(
        "run_ts",
        *MERGE_KEY,
        when(old_values.isNull(), "insert").otherwise("update").alias("action"),
        (~new_values.eqNullSafe(old_values)).alias("changed"),
        "file_name",
        "quantity",
        "unitprice",
        "status",
        *(
            old_values[name].alias(f"old_{name}")
            for name in ("quantity", "unitprice", "status")
        ),
    )


def line_history(latest_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each sales line by run timestamp. Unchanged redeliveries add no version."""
    tracked_values = struct(*VERSIONED_COLUMNS)
    return (
        latest_df.filter(feed.has_complete_merge_key())
        .withColumn(
            "repeats",
            tracked_values.eqNullSafe(lag(tracked_values).over(line_history_window())),
        )
        .filter(~col("repeats"))
        .select(
            *MERGE_KEY,
            row_number().over(line_history_window()).alias("version_no"),
            *VERSIONED_COLUMNS,
            col("run_ts").alias("valid_from"),
            lead("run_ts").over(line_history_window()).alias("valid_to"),
        )
    )


def stale_overwrites(latest_df: DataFrame) -> DataFrame:
    """Find sales lines whose current values come from a file older than one loaded by an earlier run."""
    version = struct(
        col("file_name").alias("file"),
        col("stg_modified_ts").alias("ts"),
        "quantity",
        "status",
    )
    return (
        latest_df.filter(feed.has_complete_merge_key())
        .groupBy(MERGE_KEY)
        .agg(
            max_by(version, "run_ts").alias("applied"),
            max_by(version, struct("stg_modified_ts", "run_ts")).alias("newest"),
        )
        .filter(col("newest.ts") > col("applied.ts"))
        .select(
            *MERGE_KEY,
            *(
                col(struct_col)[field].alias(f"{struct_col}_{field}")
                for struct_col in ("applied", "newest")
                for field in ("file", "ts", "quantity", "status")
            ),
        )
    )


def null_key_duplicates(latest_df: DataFrame) -> DataFrame:
    """Find sales lines with a null email or item that multiple runs inserted, with the overcounted quantity."""
    latest_quantity = max_by("quantity", "run_ts")
    return (
        latest_df.filter(~feed.has_complete_merge_key())
        .groupBy(MERGE_KEY)
        .agg(
            count("*").alias("copies"),
            F.min("run_ts").alias("first_created_ts"),
            F.max("run_ts").alias("last_created_ts"),
            latest_quantity.alias("latest_quantity"),
            _excess_quantity(F.sum("quantity"), latest_quantity).alias(
                "excess_quantity"
            ),
        )
        .filter(col("copies") > 1)
    )


def collapsed_lines(records_df: DataFrame) -> DataFrame:
    """Find orders that repeat an item within a file. The merge key has no line number, so only one line is kept."""
    group_keys = ["file_name", *MERGE_KEY]
    numbered_df = feed.valid_records(records_df).filter(
        isnotnull("sales_order_linenumber")
    )
    retained_quantity = max_by("quantity", "line_no")
    return (
        numbered_df.groupBy(*group_keys, "sales_order_linenumber")
        .agg(retained_quantity.alias("quantity"), F.max("line_no").alias("line_no"))
        .groupBy(group_keys)
        .agg(
            count("*").alias("line_count"),
            retained_quantity.alias("kept_quantity"),
            _excess_quantity(F.sum("quantity"), retained_quantity).alias(
                "lost_quantity"
            ),
        )
        .filter(col("line_count") > 1)
    )


def sales_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed of the sales upsert."""
    return merge_changes(latest_per_run(spark, data_dir))


def sales_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the version history that the upsert overwrites, so that sales can be queried as of any run."""
    return Layer.scratch(spark, "sales").publish(
        "sales_history", line_history(latest_per_run(spark, data_dir))
    )


def sales_stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return processed lines whose newer values were overwritten by an older, late-arriving file."""
    return stale_overwrites(latest_per_run(spark, data_dir))


def sales_null_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return processed lines that are duplicated because part of their merge key is null."""
    return null_key_duplicates(latest_per_run(spark, data_dir))


def sales_collapsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the quantity lost to deduplication when an order repeats an item."""
    collapsed_df = collapsed_lines(feed.parse_records(loaded_rows(spark, data_dir)))
    return collapsed_df.join(
        read_table(spark, data_dir, "landing_files"), "file_name", "left_semi"
    )
