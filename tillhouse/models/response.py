"""Predict click probability for campaign messages to support audience and channel selection."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, log1p, unix_date

from tillhouse.functions.text import cell_text
from tillhouse.functions.times import day_of, time_literal
from tillhouse.marts.silver import load
from tillhouse.models.training import CUTOFF, train_classifier, with_probability
from tillhouse.operators.skew import lookup_join
from tillhouse.operators.timeline import asof_join
from tillhouse.scratch import materialize, scratch_path

CLICK_WINDOW = timedelta(hours=168)
HISTORY_TYPES = ["sent", "opened", "clicked"]
_DAILY_KEYS = ["customer_id", "channel", "day"]


def _touch_history_features(touches: DataFrame) -> DataFrame:
    """Compute log counts of earlier days' touches by type, overall and in-channel, per customer, channel and day.

    Touches are pre-aggregated by day to keep window partitions small, even for the most active customers.
    """
    daily_counts = touches.groupBy(_DAILY_KEYS).agg(
        *(count_if(col("touch_type") == kind).alias(kind) for kind in HISTORY_TYPES)
    )
    prior_days = Window.orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    windows = {
        "all": prior_days.partitionBy("customer_id"),
        "channel": prior_days.partitionBy("customer_id", "channel"),
    }
    return daily_counts.select(
        *_DAILY_KEYS,
        *(
            log1p(F.sum(kind).over(windows[name])).alias(f"{name}_{kind}")
            for name in windows
            for kind in HISTORY_TYPES
        ),
    )


def predict_clicks(
    touches: DataFrame, customers: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Train and save the response model, then load it to score messages sent at or after ``cutoff``.

    A message is labelled as clicked if the customer clicks the same campaign within a week,
    so the training data ends one week before the cutoff.
    """
    valid_touches = touches.filter(col("touch_type").isin(HISTORY_TYPES)).dropna(
        subset=["customer_id", "touch_ts"]
    )
    key_exprs = {"channel": cell_text("channel"), "day": unix_date(day_of("touch_ts"))}
    touches = valid_touches.withColumns(key_exprs).select(
        "touch_id", *_DAILY_KEYS, "campaign", "touch_type", "touch_ts"
    )
    touches = materialize(touches.distinct(), "touches")
    messages = touches.filter(
        (col("touch_type") == "sent") & isnotnull("campaign")
    ).drop("touch_type")
    with_clicks = asof_join(
        lookup_join(
            messages,
            customers.select("customer_id", "segment"),
            "customer_id",
            "left",
            spread_by="touch_id",
        ),
        touches.filter(col("touch_type") == "clicked").select(
            "customer_id", "campaign", "touch_ts", "touch_id"
        ),
        ["customer_id", "campaign"],
        row_time="touch_ts",
        event_time="touch_ts",
        event_id="touch_id",
        direction="forward",
        within=CLICK_WINDOW,
    )
    history = _touch_history_features(touches)
    labelled = with_clicks.select(
        "touch_id",
        "touch_ts",
        *_DAILY_KEYS,
        "segment",
        isnotnull("match").alias("clicked"),
    )
    examples = materialize(labelled.join(history, _DAILY_KEYS), "response_features")
    train_df = examples.filter(col("touch_ts") < time_literal(cutoff - CLICK_WINDOW))
    train_classifier(
        train_df,
        ["channel", "segment", *history.drop(*_DAILY_KEYS).columns],
        "clicked",
        model_path,
    )
    scored = with_probability(
        examples.filter(col("touch_ts") >= time_literal(cutoff)),
        model_path,
        "click_probability",
    )
    return scored.select("touch_id", "click_probability", "clicked")


def campaign_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the click probability and actual outcome for each message sent at or after the cutoff."""
    touches = load(spark, data_dir, "campaign_touches")
    customers = load(spark, data_dir, "silver_customers")
    return predict_clicks(
        touches, customers, CUTOFF, scratch_path(spark, "response_model")
    )
