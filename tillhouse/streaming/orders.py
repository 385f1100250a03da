"""Jobs on the order stream. Orders may arrive weeks late, and late data is never dropped."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    lit,
    sequence,
    struct,
)

from tillhouse.catalog.batches import BatchTable
from tillhouse.catalog.registry import Layer
from tillhouse.functions.money import money_or_zero, money_sum
from tillhouse.functions.text import cleaned
from tillhouse.functions.times import from_epoch_micros, micros, time_bucket
from tillhouse.scratch import materialize
from tillhouse.streaming.runner import CATCH_UP_OPTIONS, StreamOptions, run_stream

TOTALS_SCHEMA = (
    "customer_id bigint, segment string, order_count bigint, total_spend decimal(38,2), "
    "first_order_ts timestamp_ntz, last_order_ts timestamp_ntz, last_order_id bigint"
)
SLOT_SCHEMA = "card_token string, slot bigint, orders bigint, amount decimal(38,2)"
ALERT_SCHEMA = "card_token string, window_start timestamp_ntz, order_count bigint, total_amount decimal(38,2)"

# Alert when a card has at least this many orders in a 24-hour window that slides every six hours.
ALERT_ORDER_THRESHOLD = 3
WINDOW_STEP = timedelta(hours=6)
STEPS_PER_WINDOW = 4


def keep_customer_totals(
    orders: DataFrame,
    customers: DataFrame,
    target: Layer,
    options: StreamOptions = CATCH_UP_OPTIONS,
) -> DataFrame:
    """Maintain each known customer's order count, total spend, and first and latest order in ``customer_totals``.

    The state store holds one small row per customer. Segments are joined to the updated totals rather than to
    individual orders, so high-volume customers do not skew the join.
    """
    totals = (
        orders.dropna(subset=["customer_id", "order_ts", "total_amount"])
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            money_sum("total_amount").alias("total_spend"),
            F.min("order_ts").alias("first_order_ts"),
            F.max(struct("order_ts", "order_id")).alias("last"),
        )
        .withColumns(
            {
                "last_order_ts": col("last.order_ts"),
                "last_order_id": col("last.order_id"),
            }
        )
    )
    segments = customers.select(
        "customer_id", cleaned("segment").alias("segment"), lit(True).alias("known")
    )
    # Use a left join: an inner join may short-circuit, and state is only committed if the whole batch is computed.
    updated_totals = totals.join(segments, "customer_id", "left")
    table = BatchTable(
        orders.sparkSession,
        target,
        "customer_totals",
        TOTALS_SCHEMA,
        options.by_key("customer_id"),
    )

    def write_batch(batch: DataFrame, label: str) -> bool:
        return table.upsert(batch.filter("known"), label, ["customer_id"])

    run_stream(
        updated_totals,
        target.checkpoint("customer_totals"),
        write_batch,
        options,
        "update",
    )
    return table.read()


def _explode_into_windows(buckets: DataFrame) -> DataFrame:
    step_micros = micros(WINDOW_STEP)
    window_starts = array(
        *(col("slot") - offset * step_micros for offset in range(STEPS_PER_WINDOW))
    )
    return buckets.withColumn("window", explode(window_starts))


def alert_on_card_velocity(
    orders: DataFrame, target: Layer, options: StreamOptions = CATCH_UP_OPTIONS
) -> DataFrame:
    """Maintain and return ``card_alerts``: cards used for three or more orders in a 24-hour sliding window.

    Windows never close, so counts are persisted to ``card_slots`` to avoid unbounded streaming state. Each
    micro-batch recomputes only the affected windows, reading just the partitions for their cards and dates.
    """
    spark = orders.sparkSession
    step_micros = micros(WINDOW_STEP)
    partitioning = options.by_time_and_key(from_epoch_micros(col("slot")), "card_token")
    history = BatchTable(spark, target, "card_slots", SLOT_SCHEMA, partitioning)
    alerts = BatchTable(
        spark, target, "card_alerts", ALERT_SCHEMA, options.by_time("window_start")
    )

    def write_batch(batch: DataFrame, label: str) -> bool:
        buckets = batch.groupBy(
            "card_token", time_bucket("order_ts", WINDOW_STEP).alias("slot")
        ).agg(count("*").alias("orders"), money_sum("total_amount").alias("amount"))
        buckets = materialize(buckets, "slots")
        history.write(buckets, label)
        affected_windows = _explode_into_windows(buckets).select("card_token", "window")
        bucket_starts = sequence(
            "window",
            col("window") + (STEPS_PER_WINDOW - 1) * step_micros,
            lit(step_micros),
        )
        lookup_keys = affected_windows.select(
            "card_token", explode(bucket_starts).alias("slot")
        )
        updated_alerts = (
            _explode_into_windows(
                history.read(history.slices_of(lookup_keys)).join(
                    buckets, "card_token", "left_semi"
                )
            )
            .join(affected_windows, ["card_token", "window"], "left_semi")
            .groupBy("card_token", "window")
            .agg(
                F.sum("orders").alias("order_count"),
                money_or_zero(F.sum("amount")).alias("total_amount"),
            )
            .filter(col("order_count") >= ALERT_ORDER_THRESHOLD)
            .withColumn("window_start", from_epoch_micros(col("window")))
        )
        return alerts.upsert(updated_alerts, label, ["card_token", "window_start"])

    card_orders = orders.filter(isnotnull("order_ts") & (col("card_token") != ""))
    card_payments = card_orders.select("card_token", "order_ts", "total_amount")
    run_stream(card_payments, target.checkpoint("card_alerts"), write_batch, options)
    return alerts.read()
