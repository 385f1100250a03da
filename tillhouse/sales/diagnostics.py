"""Intermediate results of each sales load step, for tracing a file or record through the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lit,
    shiftright,
    struct,
    when,
)

from tillhouse.functions.text import blank_to_null
from tillhouse.functions.times import epoch_micros, time_literal
from tillhouse.operators.merge import inserted_rows, updated_rows, upsert
from tillhouse.operators.quality import first_failure_reason, filter_invalid_rows
from tillhouse.operators.running import AssociativeAggregate, running
from tillhouse.operators.skew import lookup_join
from tillhouse.sales import feed
from tillhouse.sales.landed import (
    BLOCK_BITS,
    bronze_records,
    latest_per_run,
    loaded_rows,
    raw_records,
    run_times,
)
from tillhouse.scratch import materialize
from tillhouse.sources.tables import read_table


def stage_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each landed object as ``loaded``, ``archived_only``, ``left_alone`` or ``folder``."""
    file_name = col("file_name")
    load_status = (
        when(file_name.endswith("/"), "folder")
        .when(~file_name.startswith(feed.SUPPLY_SALES.prefix), "left_alone")
        .when(feed.SUPPLY_SALES.is_loaded(), "loaded")
        .otherwise("archived_only")
    )
    return read_table(spark, data_dir, "landing_files").withColumn("fate", load_status)


def archive_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the destination path of each landed file that the load archives."""
    archived_df = stage_objects(spark, data_dir).filter(
        col("fate").isin("loaded", "archived_only")
    )
    return archived_df.select(
        "file_name", feed.SUPPLY_SALES.archive_name().alias("archive_name")
    )


def record_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each record's row number to its starting line in the file. Quoted line breaks make the two differ."""
    return raw_records(spark, data_dir).select(
        "file_name", "stg_modified_ts", "file_row_number", "line_no"
    )


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loaded files that duplicate an earlier file by content key, with the name of the first such file."""
    file_keys = ["run_ts", "stg_modified_ts", "file_name"]
    files_df = raw_records(spark, data_dir, fingerprint=True).groupBy(
        *file_keys, "file_content_key"
    )
    files_df = materialize(files_df.agg(count("*").alias("records")), "fingerprints")
    originals_df = files_df.groupBy("file_content_key").agg(
        F.min(struct(*file_keys))["file_name"].alias("duplicate_of")
    )
    return (
        lookup_join(files_df, originals_df, "file_content_key", spread_by="file_name")
        .filter(col("file_name") != col("duplicate_of"))
        .select("file_name", "run_ts", "records", "duplicate_of")
    )


def _count_raw_values(
    spark: SparkSession, data_dir: str, fields: list[str]
) -> DataFrame:
    parsed_value = coalesce(
        *(
            when(col("field_name") == name, feed.PARSERS[name]("text"))
            for name in fields
        )
    )
    return (
        loaded_rows(spark, data_dir)
        .unpivot([], fields, "field_name", "text")
        .filter(isnotnull(blank_to_null("text")))
        .groupBy("field_name", "text")
        .agg(count("*").alias("records"))
        .withColumn("value", parsed_value)
    )


def number_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw string in the feed's numeric fields, with its record count and parsed value."""
    return _count_raw_values(
        spark,
        data_dir,
        [
            name
            for name, dtype in feed.FIELD_TYPES.items()
            if dtype.startswith("decimal")
        ],
    )


def date_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw order date string in the feed, with its record count and parsed date."""
    return _count_raw_values(spark, data_dir, ["order_date"])


def rejects_as_sent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid records with their raw string values, which the typed error table does not retain."""
    parsed_df = feed.parse_records(
        raw_records(spark, data_dir).withColumn("sent", struct(*feed.FIELDS))
    )
    return filter_invalid_rows(parsed_df, feed.VALIDATION_RULES).select(
        "file_name", "file_row_number", "error_reason", "sent.*"
    )


def accepted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed records that pass validation, before deduplication."""
    return feed.valid_records(bronze_records(spark, data_dir)).drop("file_content_key")


def verdicts_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per run and rejection reason. Valid records are counted under a null reason."""
    error_reason = first_failure_reason(feed.VALIDATION_RULES).alias("error_reason")
    runs_df = read_table(spark, data_dir, "landing_files").select("file_name", "run_ts")
    counts_df = (
        feed.parse_records(loaded_rows(spark, data_dir))
        .groupBy("file_name", error_reason)
        .count()
    )
    return (
        counts_df.join(runs_df, "file_name")
        .groupBy("run_ts", "error_reason")
        .agg(F.sum("count").alias("records"))
    )


def ranked_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank valid records by recency within each run and merge key, as ``rn``. The load keeps rank 1."""
    recency_bucket = struct(
        -epoch_micros("stg_modified_ts"), -shiftright("file_row_number", BLOCK_BITS)
    )
    versions_df = accepted_records(spark, data_dir).select(
        "run_ts", *feed.MERGE_KEY, *feed.RECENCY_COLUMNS
    )
    order_by = [desc(name) for name in feed.RECENCY_COLUMNS]
    return running(
        materialize(versions_df, "versions"),
        ["run_ts", *feed.MERGE_KEY],
        recency_bucket,
        order_by,
        rn=AssociativeAggregate(F.sum, lit(1)),
    )


def _get_last_run_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, Column]:
    """Return the processed table before the last run, that run's incoming rows and its timestamp."""
    last_run_ts = run_times(spark, data_dir).agg(F.max("run_ts")).first()[0]
    run_ts = (
        time_literal(last_run_ts) if last_run_ts else lit(None).cast("timestamp_ntz")
    )
    latest_df = materialize(latest_per_run(spark, data_dir, fingerprint=True), "latest")
    target_df = feed.replay_runs(latest_df.filter(col("run_ts") < run_ts))
    return (
        target_df,
        feed.to_processed_rows(latest_df.filter(col("run_ts") == run_ts), run_ts),
        run_ts,
    )


def last_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the last run's upsert against the prior table state and label each row with its merge ``outcome``."""
    target_df, source_df, run_ts = _get_last_run_inputs(spark, data_dir)
    outcome = when(col("created_ts") == run_ts, "inserted").when(
        col("modified_ts") == run_ts, "updated"
    )
    return upsert(target_df, source_df, feed.MERGE_KEY, feed.UPDATE_COLUMNS).withColumn(
        "outcome", outcome.otherwise("kept")
    )


def last_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing sales lines that the last run matched and updated."""
    target_df, source_df, _ = _get_last_run_inputs(spark, data_dir)
    return updated_rows(target_df, source_df, feed.MERGE_KEY, feed.UPDATE_COLUMNS)


def last_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmatched sales lines that the last run inserted."""
    target_df, source_df, _ = _get_last_run_inputs(spark, data_dir)
    return inserted_rows(target_df, source_df, feed.MERGE_KEY)
