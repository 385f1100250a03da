"""Markov chain attribution: credit each channel by its removal effect, the drop in conversions without it."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct

from tillhouse.analytics.customers import RESPONSE_TOUCH_TYPES
from tillhouse.operators.frames import collect_bounded, union_by_name
from tillhouse.operators.running import AssociativeAggregate
from tillhouse.operators.timeline import running_aggregates_by_time
from tillhouse.session import create_literal_df
from tillhouse.sources.tables import read_table

MAX_CHANNELS = 2000
_EFFECT_SCHEMA = (
    "channel string, touches bigint, removal_effect double, credit_share double"
)


def count_channel_transitions(touches: DataFrame, orders: DataFrame) -> DataFrame:
    """Count transitions between consecutive customer journey steps, returning ``source``, ``target`` and ``count``.

    A null source marks the start of a journey and a null target marks an order. Drop-offs need no explicit row:
    they are the difference between a channel's incoming and outgoing transitions.
    """
    responses = (
        touches.filter(
            col("touch_type").isin(RESPONSE_TOUCH_TYPES) & isnotnull("channel")
        )
        .selectExpr(
            "customer_id",
            "touch_ts AS ts",
            "false AS is_order",
            "touch_id AS id",
            "channel",
        )
        .distinct()
    )
    purchases = orders.selectExpr(
        "customer_id", "order_ts AS ts", "true AS is_order", "order_id AS id"
    )
    events = union_by_name([responses, purchases]).dropna(subset=["customer_id", "ts"])
    previous_event = AssociativeAggregate(
        F.max, struct("ts", "is_order", "id", "channel"), include_current=False
    )
    return (
        running_aggregates_by_time(
            events, ["customer_id"], "ts", ["is_order", "id"], previous=previous_event
        )
        .select(col("previous.channel").alias("source"), col("channel").alias("target"))
        .dropna(how="all")
        .groupBy("source", "target")
        .count()
    )


def compute_removal_effects(transitions: DataFrame) -> DataFrame:
    """Solve the Markov chain from ``count_channel_transitions``, whose size depends only on the number of channels.

    Given the fundamental matrix V of expected visits, a journey reaches channel c with probability
    (start @ V)[c] / V[c, c]. Multiplying by the conversion probability from c gives the conversions lost by
    removing c, so a single matrix inversion covers all channels.
    """
    counts = collect_bounded(
        transitions, (MAX_CHANNELS + 1) ** 2, "channel transitions"
    )
    channels = sorted({row.target for row in counts} - {None})
    if len(channels) > MAX_CHANNELS:
        raise ValueError(f"Expected at most {MAX_CHANNELS} channels")
    state_index = {
        channel: position for position, channel in enumerate([*channels, None])
    }
    count_matrix = np.zeros((len(state_index), len(state_index)))
    for source, target, count in counts:
        count_matrix[state_index[source], state_index[target]] = count
    touches = count_matrix[:, :-1].sum(axis=0)
    starts = count_matrix[-1, :-1]
    orders = count_matrix[:-1, -1]
    effects = shares = [None] * len(channels)
    if orders.any():
        expected_visits = np.linalg.inv(
            np.eye(len(channels)) - count_matrix[:-1, :-1] / touches[:, None]
        )
        conversion_probs = expected_visits @ (orders / touches)
        losses = (
            (starts @ expected_visits) / expected_visits.diagonal() * conversion_probs
        )
        effects = (losses / (starts @ conversion_probs)).tolist()
        shares = (losses / losses.sum()).tolist()
    return create_literal_df(
        transitions.sparkSession,
        zip(channels, map(int, touches), effects, shares),
        _EFFECT_SCHEMA,
    )


def channel_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute orders to campaign channels by removal effect."""
    touches = read_table(spark, data_dir, "campaign_touches")
    orders = read_table(spark, data_dir, "shop_orders")
    return compute_removal_effects(count_channel_transitions(touches, orders))
