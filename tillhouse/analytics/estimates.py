"""Sketch-based approximate aggregations that scan the data once, with a shuffle size independent of row count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    percentile_approx,
)

from tillhouse.catalog.registry import Layer
from tillhouse.functions.text import blank_to_null, cleaned
from tillhouse.functions.times import month_of
from tillhouse.sources.tables import read_table

# 2**14 registers: at most 16 KB per sketch, with a standard error below 1%.
REACH_PRECISION = 14
# The relative rank error of a percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000
PERCENTILES = (50, 90, 99)
# Values in at least 1% of rows must be reported, and those below 0.8% excluded. The threshold lies between the
# two, and with this many counters the sketch error (under 0.04%) is too small to violate either bound.
HEAVY_HITTER_MIN_SHARE = 0.009
HEAVY_HITTER_COUNTERS = 10_000


def reach_sketches(touches: DataFrame) -> DataFrame:
    """Return a HyperLogLog sketch of customer IDs and the latest touch timestamp per campaign and month."""
    return (
        touches.dropna(subset=["customer_id", "campaign", "touch_ts"])
        .groupBy("campaign", month_of("touch_ts").alias("month"))
        .agg(
            hll_sketch_agg("customer_id", REACH_PRECISION).alias("sketch"),
            F.max("touch_ts").alias("last_touch_ts"),
        )
    )


def reach_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate reach per campaign and month, per campaign, per month and overall; null marks a rolled-up dimension."""
    return sketches.cube("campaign", "month").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("reach"),
        F.max("last_touch_ts").alias("last_touch_ts"),
    )


def order_value_percentiles(orders: DataFrame) -> DataFrame:
    """Compute the order count and approximate p50, p90 and p99 order values per month and sales channel."""
    # The sketch uses doubles, which represent integer cents exactly.
    cents = (col("total_amount") * 100).cast("long")
    percentile_cents = percentile_approx(
        cents, [percent / 100 for percent in PERCENTILES], QUANTILE_ACCURACY
    )
    amounts = [
        (col("cents")[index].cast("decimal(12,0)") / 100).cast("decimal(12,2)")
        for index in range(len(PERCENTILES))
    ]
    return (
        orders.dropna(subset=["order_ts", "total_amount"])
        .groupBy(
            month_of("order_ts").alias("month"), cleaned("channel").alias("channel")
        )
        .agg(count("*").alias("order_count"), percentile_cents.alias("cents"))
        .withColumns(
            {f"p{percent}": amount for percent, amount in zip(PERCENTILES, amounts)}
        )
        .drop("cents")
    )


def find_heavy_hitters(df: DataFrame, columns: list[str]) -> DataFrame:
    """Return values that occur in about 1% or more of a column's non-empty rows, with estimated row counts."""
    top_k = expr(
        f"approx_top_k(value, {int(2 / HEAVY_HITTER_MIN_SHARE)}, {HEAVY_HITTER_COUNTERS})"
    )
    return (
        df.unpivot([], columns, "field_name", "value")
        .filter(isnotnull(blank_to_null("value")))
        .groupBy("field_name")
        .agg(top_k.alias("top"), count("*").alias("total_rows"))
        .select(
            "field_name",
            inline("top").alias("field_value", "estimated_rows"),
            "total_rows",
        )
        .filter(col("estimated_rows") >= HEAVY_HITTER_MIN_SHARE * col("total_rows"))
    )


def approx_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers reached from persisted sketches, which roll up without rescanning the touches."""
    sketches = reach_sketches(read_table(spark, data_dir, "campaign_touches"))
    return reach_from_sketches(
        Layer.scratch(spark, "gold").publish("reach_sketches", sketches)
    )


def approx_order_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value percentiles for dashboards and fraud thresholds."""
    return order_value_percentiles(read_table(spark, data_dir, "shop_orders"))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent buyers and items in the raw sales feed."""
    return find_heavy_hitters(
        read_table(spark, data_dir, "landing_rows"), ["email", "item"]
    )
