"""Click attribution: match campaign clicks in the touch stream to orders placed within the following hour."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, isnotnull, when

from tillhouse.catalog.batches import BatchTable
from tillhouse.catalog.registry import Layer
from tillhouse.functions.times import from_epoch_micros, micros, time_bucket
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.timeline import asof_join
from tillhouse.scratch import materialize
from tillhouse.streaming.runner import CATCH_UP_OPTIONS, StreamOptions, run_stream

ATTRIBUTION_WINDOW = timedelta(minutes=60)
MATCH_SCHEMA = (
    "touch_id bigint, customer_id bigint, campaign string, touch_ts timestamp_ntz, "
    "order_id bigint, order_ts timestamp_ntz"
)
_CLICK_COLUMNS = ["touch_id", "customer_id", "campaign", "touch_ts"]
_ORDER_COLUMNS = ["order_id", "customer_id", "order_ts"]


def _union_clicks_and_orders(touches: DataFrame, orders: DataFrame) -> DataFrame:
    clicks = touches.filter(col("touch_type") == "clicked")
    return union_by_name(
        [
            clicks.select(
                *_CLICK_COLUMNS,
                time_bucket("touch_ts", ATTRIBUTION_WINDOW).alias("slot")
            ),
            orders.select(
                *_ORDER_COLUMNS,
                time_bucket("order_ts", ATTRIBUTION_WINDOW).alias("slot")
            ),
        ]
    ).dropna(subset=["customer_id", "slot"])


def _recompute_matches(batch: DataFrame, history: BatchTable) -> DataFrame:
    """Recompute matches for new clicks and for existing clicks that a new order could match."""
    bucket = col("slot")
    window_micros = micros(ATTRIBUTION_WINDOW)
    click_buckets = array_compact(
        array(bucket, when(isnotnull("order_id"), bucket - window_micros))
    )
    click_keys = materialize(
        batch.select("customer_id", explode(click_buckets).alias("slot")).distinct(),
        "touched",
    )
    order_keys = click_keys.withColumn(
        "slot", explode(array(bucket, bucket + window_micros))
    )
    events = history.read(history.slices_of(order_keys))
    clicks = events.filter(isnotnull("touch_id")).join(
        click_keys, ["customer_id", "slot"], "left_semi"
    )
    orders = events.filter(isnotnull("order_id")).join(
        order_keys, ["customer_id", "slot"], "left_semi"
    )
    matched = asof_join(
        clicks.select(_CLICK_COLUMNS).distinct(),
        orders.select(_ORDER_COLUMNS),
        ["customer_id"],
        row_time="touch_ts",
        event_time="order_ts",
        event_id="order_id",
        direction="forward",
        within=ATTRIBUTION_WINDOW,
    )
    return matched.select(*_CLICK_COLUMNS, "match.order_id", "match.order_ts")


def match_clicks_to_orders(
    touches: DataFrame,
    orders: DataFrame,
    target: Layer,
    options: StreamOptions = CATCH_UP_OPTIONS,
) -> DataFrame:
    """Maintain ``click_matches``: one row per click, with the customer's earliest order in the following hour.

    Events on either side may arrive out of order and arbitrarily late. A stream-stream join would need unbounded
    state and would pair each click with every matching order, so events are persisted to ``click_events`` instead.
    """
    spark = touches.sparkSession
    events = _union_clicks_and_orders(touches, orders)
    event_partitioning = options.by_time_and_key(
        from_epoch_micros(col("slot")), "customer_id"
    )
    history = BatchTable(
        spark, target, "click_events", events.schema, event_partitioning
    )
    match_partitioning = options.by_time_and_key("touch_ts", "customer_id")
    matches = BatchTable(
        spark, target, "click_matches", MATCH_SCHEMA, match_partitioning
    )

    def write_batch(batch: DataFrame, label: str) -> bool:
        history.write(batch.distinct(), label)
        return matches.upsert(_recompute_matches(batch, history), label, ["touch_id"])

    run_stream(events, target.checkpoint("click_matches"), write_batch, options)
    return matches.read()
