"""Ingestion latency metrics, which indicate how long a month's figures remain provisional."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit

from tillhouse.functions.times import month_of, seconds_between
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.quantiles import nearest_rank, order_statistics
from tillhouse.sources.tables import read_table

# Source table -> (event time column, arrival time column).
TIMESTAMP_COLUMNS = {
    "shop_orders": ("order_ts", "recorded_ts"),
    "campaign_touches": ("touch_ts", "received_ts"),
    "landing_files": ("modified_ts", "run_ts"),
}


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles and counts of undated and early rows per source and arrival month."""
    delays = union_by_name(
        read_table(spark, data_dir, source).select(
            lit(source).alias("source"),
            month_of(arrival_ts_col).alias("month"),
            seconds_between(event_ts_col, arrival_ts_col).alias("seconds"),
            (col(event_ts_col) > col(arrival_ts_col)).alias("is_early"),
        )
        for source, (event_ts_col, arrival_ts_col) in TIMESTAMP_COLUMNS.items()
    )
    keys = ["source", "month"]
    counts = delays.groupBy(keys).agg(
        count("*").alias("row_count"),
        count_if(isnull("seconds")).alias("undated"),
        count_if("is_early").alias("early"),
    )
    ranks = {
        "p50_seconds": nearest_rank(50),
        "p99_seconds": nearest_rank(99),
        "max_seconds": nearest_rank(100),
    }
    return counts.join(
        order_statistics(delays, keys, "seconds", **ranks), keys, "left"
    ).drop("group_size")
