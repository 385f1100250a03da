"""Campaign analytics: conversion funnels and last-click attribution."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillhouse.functions.times import seconds_between
from tillhouse.marts.silver import load
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.skew import lookup_join
from tillhouse.operators.timeline import asof_join

ATTRIBUTION_WINDOW = timedelta(hours=168)
_RECIPIENT = ["campaign", "channel", "customer_id"]


def _join_next_funnel_stage(
    touches: DataFrame, previous_stage: DataFrame, touch_type: str
) -> DataFrame:
    """Return the time of each recipient's first touch of this type at or after reaching the previous stage."""
    stage_touches = touches.filter(col("touch_type") == touch_type).select(
        *_RECIPIENT, "touch_ts"
    )
    return (
        lookup_join(stage_touches, previous_stage, _RECIPIENT, spread_by="touch_ts")
        .filter(col("touch_ts") >= col("reached_ts"))
        .groupBy(_RECIPIENT)
        .agg(F.min("touch_ts").alias("reached_ts"))
    )


def build_funnel(touches: DataFrame, orders: DataFrame) -> DataFrame:
    """Count customers at each funnel stage (sent, opened, clicked, ordered) per campaign and channel.

    An order counts only if placed within seven days after the customer reaches the clicked stage.
    """
    touches = touches.dropna(subset=[*_RECIPIENT, "touch_ts"])
    sent = (
        touches.filter(col("touch_type") == "sent")
        .groupBy(_RECIPIENT)
        .agg(F.min("touch_ts").alias("reached_ts"))
    )
    opened = _join_next_funnel_stage(touches, sent, "opened")
    clicked = _join_next_funnel_stage(touches, opened, "clicked")
    clicked = asof_join(
        clicked,
        orders.select("customer_id", "order_ts", "order_id"),
        ["customer_id"],
        row_time="reached_ts",
        event_time="order_ts",
        event_id="order_id",
        direction="forward",
        within=ATTRIBUTION_WINDOW,
        name="ordered",
    )
    stages = {"sent": sent, "opened": opened, "clicked": clicked}
    return (
        union_by_name(
            stage_df.withColumn(stage, lit(True)) for stage, stage_df in stages.items()
        )
        .groupBy("campaign", "channel")
        .agg(*(count(stage).alias(stage) for stage in [*stages, "ordered"]))
        .withColumn("conversion", col("ordered") / col("sent"))
    )


def last_click_attribution(orders: DataFrame, touches: DataFrame) -> DataFrame:
    """Join each order to the customer's latest click in the seven-day lookback window, with nulls if there is none."""
    clicks = touches.filter(col("touch_type") == "clicked")
    attributed_orders = asof_join(
        orders.select("order_id", "customer_id", "total_amount", "order_ts"),
        clicks.select(
            "customer_id", "touch_ts", "touch_id", "campaign", "channel"
        ).distinct(),
        ["customer_id"],
        row_time="order_ts",
        event_time="touch_ts",
        event_id="touch_id",
        within=ATTRIBUTION_WINDOW,
        name="click",
    )
    lag_seconds = seconds_between("click.touch_ts", "order_ts").alias("lag_seconds")
    return attributed_orders.select(
        "order_id",
        "customer_id",
        "total_amount",
        "click.touch_id",
        "click.campaign",
        "click.channel",
        lag_seconds,
    )


def campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sent, opened, clicked and ordered funnel for each campaign and channel."""
    return build_funnel(
        load(spark, data_dir, "campaign_touches"), load(spark, data_dir, "shop_orders")
    )


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each silver order to the customer's last campaign click in the preceding seven days."""
    return last_click_attribution(
        load(spark, data_dir, "silver_orders"),
        load(spark, data_dir, "campaign_touches"),
    )
