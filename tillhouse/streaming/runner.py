"""Run streaming queries that write each micro-batch exactly once."""

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.catalog.batches import Slicing
from tillhouse.scratch import temporary_results
from tillhouse.session import setting

# By default, Spark's file source ignores files more than a week older than the newest file.
UNLIMITED_FILE_AGE = "1000000d"

_start_lock = threading.Lock()

# Writes a batch idempotently under a label. Returns False if a previous attempt already wrote it.
BatchWriter = Callable[[DataFrame, str], bool]


@dataclass(frozen=True)
class StreamOptions:
    """Configuration for a streaming query.

    interval: processing-time trigger interval, such as "1 minute". By default, the query processes all available
        data and stops.
    state_partitions: number of state store partitions, fixed on the first run. Defaults to the number of shuffle
        partitions.
    after_batch: callback invoked with the batch ID after each batch is written. Raising an exception stops the query.
    slice_days, key_buckets: partition granularity of the output tables by time and by key, both fixed on the first
        run. A batch reads and rewrites only the affected partitions, but writes a file to each of them.
    """

    interval: str | None = None
    state_partitions: int | None = None
    after_batch: Callable[[int], None] | None = None
    slice_days: int = 1
    key_buckets: int = 16

    def by_time(self, time_col: Column | str) -> Slicing:
        return Slicing.by_days(time_col, self.slice_days)

    def by_key(self, key_col: str) -> Slicing:
        """Return hash partitioning with ``key_buckets**2`` buckets, for tables without a time column."""
        return Slicing.by_hash(key_col, self.key_buckets**2)

    def by_time_and_key(self, time_col: Column | str, key_col: str) -> Slicing:
        return self.by_time(time_col).then(Slicing.by_hash(key_col, self.key_buckets))


CATCH_UP_OPTIONS = StreamOptions()


def file_stream(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``path``, regardless of file age."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE
    )
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(path)


def run_stream(
    df: DataFrame,
    checkpoint_path: str,
    write_batch: BatchWriter,
    options: StreamOptions,
    output_mode: str = "append",
) -> None:
    """Call ``write_batch`` on each micro-batch.

    Blocks until all available data is processed or, if a trigger interval is set, until the query is stopped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_results():
            if (
                not write_batch(batch_df, f"batch_{batch_id}")
                and output_mode == "update"
            ):
                # The batch was already written, but it must still be evaluated to update the state store.
                batch_df.write.format("noop").mode("append").save()
        if options.after_batch:
            options.after_batch(batch_id)

    spark = df.sparkSession
    partitions_conf = "spark.sql.shuffle.partitions"
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
    )
    # A query copies the session config at startup, so this override applies only to this query.
    with _start_lock, setting(
        spark,
        partitions_conf,
        str(options.state_partitions or spark.conf.get(partitions_conf)),
    ):
        query = writer.foreachBatch(process_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
