"""Reconciliation and data quality audits for the sales load."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    length,
    row_number,
    when,
)

from tillhouse.functions.text import blank_to_null, cell_text
from tillhouse.functions.times import day_of
from tillhouse.operators.quality import first_failure_reason, filter_invalid_rows
from tillhouse.operators.skew import lookup_join
from tillhouse.sales import feed
from tillhouse.sales.changes import line_history_window
from tillhouse.sales.landed import latest_per_run, loaded_rows, with_lineage
from tillhouse.scratch import materialize
from tillhouse.sources.tables import read_table


def sales_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each landed file that were rejected, superseded, inserted or applied as updates.

    The four counts sum to the file's record count. Files that the load skips report zero for all four.
    """
    files_df = read_table(spark, data_dir, "landing_files").filter(
        ~col("file_name").endswith("/")
    )
    source_counts_df = (
        feed.parse_records(read_table(spark, data_dir, "landing_rows"))
        .groupBy("file_name")
        .agg(
            count("*").alias("records"),
            count(first_failure_reason(feed.VALIDATION_RULES)).alias("invalid"),
        )
    )
    merge_counts_df = (
        latest_per_run(spark, data_dir)
        .withColumn(
            "matched",
            feed.has_complete_merge_key()
            & (row_number().over(line_history_window()) > 1),
        )
        .groupBy("file_name")
        .agg(
            count_if(~col("matched")).alias("inserted"),
            count_if("matched").alias("updated"),
        )
    )
    superseded_count = (
        col("records") - col("invalid") - col("inserted") - col("updated")
    )
    return (
        files_df.join(source_counts_df, "file_name", "left")
        .join(merge_counts_df, "file_name", "left")
        .fillna(0)
        .select(
            "file_name",
            "run_ts",
            feed.is_loaded().alias("loaded"),
            "records",
            when(feed.is_loaded(), col("invalid")).otherwise(0).alias("rejected"),
            when(feed.is_loaded(), superseded_count).otherwise(0).alias("superseded"),
            "inserted",
            "updated",
        )
    )


def sales_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw feed per run and field, counting empty, space-padded and unparseable values.

    Identical values are pre-aggregated, so each distinct value is parsed and measured only once.
    """
    runs_df = read_table(spark, data_dir, "landing_files").select("file_name", "run_ts")
    text = col("text")
    value_counts_df = (
        lookup_join(
            loaded_rows(spark, data_dir), runs_df, "file_name", spread_by="line_no"
        )
        .unpivot("run_ts", feed.FIELDS, "field_name", "text")
        .groupBy("run_ts", "field_name", blank_to_null(text).alias("text"))
        .count()
    )
    parse_failed = coalesce(
        *(
            when(col("field_name") == name, isnull(parse(text)))
            for name, parse in feed.PARSERS.items()
        )
    )

    def count_records_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return value_counts_df.groupBy("run_ts", "field_name").agg(
        F.sum("count").alias("records"),
        count_records_where(text.isNull()).alias("empty_count"),
        count_records_where(text.isNotNull() & parse_failed).alias("unparsed_count"),
        count_records_where(text.startswith(" ") | text.endswith(" ")).alias(
            "padded_count"
        ),
        count(text).alias("distinct_count"),
        F.max(length(text)).alias("max_length"),
    )


def sales_open_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined records that no newer file has corrected, for follow-up with the source.

    A correction is a valid record with the same order number, email and item. The order date is not
    compared, since it may be what caused the rejection.
    """
    files_df = read_table(spark, data_dir, "landing_files")
    raw_df = loaded_rows(spark, data_dir)
    bronze_df = feed.parse_records(with_lineage(raw_df, files_df, fingerprint=False))
    # Parsed strings are never empty, so replacing a null email or item with "" makes the equi-join null-safe.
    null_safe_keys = {"buyer": cell_text("email"), "product": cell_text("item")}
    join_keys = ["sales_order_number", *null_safe_keys]
    output_cols = [
        "file_name",
        "file_row_number",
        "sales_order_number",
        "email",
        "item",
        "error_reason",
    ]
    rejected_df = filter_invalid_rows(bronze_df, feed.VALIDATION_RULES).select(
        *output_cols, "stg_modified_ts", "run_ts"
    )
    rejected_df = materialize(rejected_df, "rejects").withColumns(null_safe_keys)
    last_valid_df = (
        lookup_join(
            feed.valid_records(feed.parse_records(raw_df)),
            files_df,
            "file_name",
            spread_by="line_no",
            profile=raw_df,
        )
        .withColumns(null_safe_keys)
        .groupBy(join_keys)
        .agg(F.max("modified_ts").alias("last_valid_ts"))
    )
    last_run_ts = files_df.agg(F.max("run_ts")).scalar()
    return (
        lookup_join(
            rejected_df,
            last_valid_df,
            join_keys,
            "left",
            spread_by=["file_name", "file_row_number"],
        )
        .filter(
            isnull("last_valid_ts") | (col("last_valid_ts") <= col("stg_modified_ts"))
        )
        .select(
            *output_cols,
            isnotnull("last_valid_ts").alias("has_counterpart"),
            datediff(day_of(last_run_ts), day_of("run_ts")).alias("age_days"),
        )
    )
