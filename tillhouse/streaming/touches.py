"""Streaming jobs for campaign touches, which may be duplicated or arrive arbitrarily late.

No watermark is used because it would drop late touches. Batches are deduplicated against the target table instead.
Duplicates have identical timestamps, so only the date partitions present in a batch are read.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from tillhouse.catalog.batches import BatchTable
from tillhouse.catalog.registry import Layer
from tillhouse.functions.times import from_epoch_micros, time_bucket
from tillhouse.streaming.runner import CATCH_UP_OPTIONS, StreamOptions, run_stream

LATENESS_THRESHOLD = timedelta(hours=24)
TOUCH_COLUMNS = [
    "touch_id",
    "customer_id",
    "campaign",
    "channel",
    "touch_type",
    "touch_ts",
    "received_ts",
]
COUNTED_TYPES = ["sent", "opened", "clicked"]
HOURLY_SCHEMA = "hour_start timestamp_ntz, channel string, touches bigint, sent bigint, opened bigint, clicked bigint"


def _arrival_delay() -> Column:
    return col("received_ts") - col("touch_ts")


def store_touches(
    touches: DataFrame, target: Layer, options: StreamOptions = CATCH_UP_OPTIONS
) -> DataFrame:
    """Append each touch to the ``touches`` table exactly once, classified as ``on_time``, ``late`` or ``undated``."""
    timeliness = (
        when(isnull("touch_ts"), "undated")
        .when(_arrival_delay() > LATENESS_THRESHOLD, "late")
        .otherwise("on_time")
    )
    classified_df = touches.select(*TOUCH_COLUMNS, timeliness.alias("timeliness"))
    table = BatchTable(
        touches.sparkSession,
        target,
        "touches",
        classified_df.schema,
        options.by_time("received_ts"),
    )

    def write_batch(batch_df: DataFrame, label: str) -> bool:
        return table.append_unseen(batch_df, label, "touch_id")

    run_stream(classified_df, target.checkpoint("touches"), write_batch, options)
    return table.read()


def count_hourly_engagement(
    touches: DataFrame, target: Layer, options: StreamOptions = CATCH_UP_OPTIONS
) -> DataFrame:
    """Upsert touch counts per hour and channel into ``hourly_engagement`` and return them.

    Touches with a null timestamp, or whose event and arrival times differ by more than a day, are quarantined in
    ``touches_set_aside``. The rest go to ``touches_counted``, from which each batch recomputes the affected hours.
    """
    spark = touches.sparkSession
    touches = touches.select(TOUCH_COLUMNS)
    quarantine_table = BatchTable(
        spark,
        target,
        "touches_set_aside",
        touches.schema,
        options.by_time("received_ts"),
    )
    counted_table = BatchTable(
        spark, target, "touches_counted", touches.schema, options.by_time("touch_ts")
    )
    hourly_table = BatchTable(
        spark, target, "hourly_engagement", HOURLY_SCHEMA, options.by_time("hour_start")
    )
    is_on_time = coalesce(F.abs(_arrival_delay()) <= LATENESS_THRESHOLD, lit(False))
    hour_start = from_epoch_micros(time_bucket("touch_ts", timedelta(hours=1))).alias(
        "hour_start"
    )
    type_counts = [
        count_if(col("touch_type") == touch_type).alias(touch_type)
        for touch_type in COUNTED_TYPES
    ]

    def write_batch(batch_df: DataFrame, label: str) -> bool:
        on_time_df = batch_df.filter(is_on_time)
        quarantine_table.append_unseen(batch_df.filter(~is_on_time), label, "touch_id")
        counted_table.append_unseen(on_time_df, label, "touch_id")
        hourly_counts_df = (
            counted_table.read(counted_table.slices_of(on_time_df))
            .groupBy(hour_start, "channel")
            .agg(count("*").alias("touches"), *type_counts)
            .join(on_time_df.select(hour_start).distinct(), "hour_start", "left_semi")
        )
        return hourly_table.upsert(hourly_counts_df, label, ["hour_start", "channel"])

    run_stream(touches, target.checkpoint("hourly_engagement"), write_batch, options)
    return hourly_table.read()
