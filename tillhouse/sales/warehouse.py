"""Sales tables and the load steps shared by the batch and streaming jobs."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, broadcast, col, isnull, lit, when

from tillhouse.catalog.batches import BatchTable, Slicing
from tillhouse.catalog.registry import Layer
from tillhouse.functions.times import time_literal
from tillhouse.operators.frames import estimated_bytes, union_by_name
from tillhouse.operators.merge import merge_condition, upsert
from tillhouse.operators.skew import lookup_join
from tillhouse.sales import feed
from tillhouse.scratch import materialize, materialize_counted
from tillhouse.sources.csv_records import read_csv_records
from tillhouse.sources.stage import LISTING_SCHEMA

log = logging.getLogger(__name__)

FILES_SCHEMA = f"{LISTING_SCHEMA}, selected boolean, archive_name string, run string, run_ts timestamp_ntz"
UNCLOSED_QUOTE = "Unclosed Quote"
# Broadcast file lists up to this size; otherwise every evaluation of the join would shuffle all the records.
MAX_FILE_LIST_BYTES = 10 << 20


def _ddl(column_types: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


def error_table(spark: SparkSession, layer: Layer) -> BatchTable:
    return BatchTable(
        spark,
        layer,
        "sales_errors",
        _ddl(feed.ERROR_TYPES),
        Slicing.by_days("created_ts"),
    )


class SalesBatch:
    """A batch of files, read once, exposing ``typed`` records with lineage and ``malformed`` file names.

    An unclosed quote makes record boundaries ambiguous, so no records are loaded from such a file.
    ``predicate`` optionally filters on the typed fields; excluded records still contribute to the file's content key.
    """

    def __init__(
        self, listing_df: DataFrame, stage: str, predicate: Column | None = None
    ):
        records_df = read_csv_records(listing_df, stage, feed.FIELDS).withColumn(
            "hashes", feed.record_hash()
        )
        records_df = feed.parse_records(records_df).withColumn(
            "wanted", lit(True) if predicate is None else predicate
        )
        masked_fields = {name: when(col("wanted"), col(name)) for name in feed.FIELDS}
        self.stored = materialize(records_df.withColumns(masked_fields), "records")
        is_malformed = bool_or(isnull("file_row_number")).alias("malformed")
        files_df = self.stored.groupBy("file_name").agg(
            feed.content_key(col("hashes")), is_malformed
        )
        files_df, malformed_count = materialize_counted(
            files_df, "files", col("malformed")
        )
        if malformed_count:
            log.warning(
                "%d files have an unclosed quote; the error table names them",
                malformed_count,
            )
        self.malformed = files_df.filter("malformed").select("file_name")
        valid_files_df = files_df.filter("NOT malformed").drop("malformed")
        if estimated_bytes(files_df) <= MAX_FILE_LIST_BYTES:
            joined_df = self.stored.filter("wanted").join(
                broadcast(valid_files_df), "file_name"
            )
        else:
            joined_df = lookup_join(
                self.stored.filter("wanted"),
                valid_files_df,
                "file_name",
                spread_by="file_row_number",
            )
        self.typed = joined_df.select(feed.BRONZE_COLUMNS)


class SalesWarehouse:
    """The ``sales_files``, ``sales_errors`` and ``sales_processed`` tables of a layer.

    Writes are idempotent: each is keyed by its run ID, so a restarted run skips those it has already completed.
    """

    def __init__(self, spark: SparkSession, layer: Layer):
        self.spark = spark
        by_order_date = Slicing("order_date", col("order_date"))
        self.files = BatchTable(
            spark, layer, "sales_files", FILES_SCHEMA, Slicing.by_days("run_ts")
        )
        self.errors = error_table(spark, layer)
        self.processed = BatchTable(
            spark, layer, "sales_processed", _ddl(feed.PROCESSED_TYPES), by_order_date
        )

    def claim_files(self, listing_df: DataFrame, run_id: str) -> DataFrame:
        """Record and return the files assigned to a run. A restarted run reuses the files from its first attempt."""
        self.files.write(listing_df.withColumn("run", lit(run_id)), run_id)
        return self.files.read(self.files.slices_since(run_id)).filter(
            col("run") == run_id
        )

    def quarantine(self, batch: SalesBatch, run_id: str, run_ts: datetime) -> None:
        """Append the invalid records and one row per malformed file to the error table."""
        created_ts = time_literal(run_ts)
        malformed_df = batch.malformed.withColumns(
            {"error_reason": lit(UNCLOSED_QUOTE), "created_ts": created_ts}
        )
        self.errors.write(
            union_by_name([feed.rejects(batch.typed, created_ts), malformed_df]), run_id
        )

    def merge(self, batch: SalesBatch, run_id: str, run_ts: datetime) -> None:
        """Upsert a run's latest valid lines. Only order date partitions with a matching key are rewritten."""
        source_df = feed.to_processed_rows(
            feed.latest_by_order_date(batch.typed), time_literal(run_ts)
        )
        upsert_fn = partial(upsert, keys=feed.MERGE_KEY, overwrite=feed.UPDATE_COLUMNS)
        self.processed.merge(
            source_df,
            run_id,
            feed.MERGE_KEY,
            merge_condition(feed.MERGE_KEY),
            upsert_fn,
            gathered=True,
        )
