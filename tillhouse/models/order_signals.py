"""Point-in-time order features. No feature is derived from later events or from chargebacks."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, hour, isnotnull, lit, log1p, xxhash64

from tillhouse.functions.text import cleaned
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.running import AssociativeAggregate
from tillhouse.operators.skew import lookup_join
from tillhouse.operators.timeline import range_window_sums, running_aggregates_by_time
from tillhouse.scratch import materialize

LOGIN_LOOKBACK = timedelta(hours=2)
TOKEN_COLUMNS = {"device": "device_id", "card": "card_token"}
TOKEN_FLAGS = ["new_device", "new_card", "shared_device", "shared_card"]


def _with_order_history_features(orders: DataFrame) -> DataFrame:
    """Add the ``earlier_orders`` count and ``amount_surprise``, the log amount minus the log mean of prior amounts."""
    abs_amount = F.abs("total_amount")
    history = running_aggregates_by_time(
        orders,
        ["customer_id"],
        "order_ts",
        ["order_id"],
        earlier_orders=AssociativeAggregate(F.sum, lit(1), include_current=False),
        earlier_spend=AssociativeAggregate(F.sum, abs_amount, include_current=False),
    )
    log_ratio = log1p(abs_amount) - log1p(col("earlier_spend") / col("earlier_orders"))
    features_df = history.withColumn("amount_surprise", log_ratio).drop("earlier_spend")
    return features_df.fillna(0, ["earlier_orders", "amount_surprise"])


def _with_recent_logins(
    orders: DataFrame, logins: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add the customer's ``failed_logins`` and ``foreign_logins`` counts for the two hours up to the order."""
    home_countries = customers.select("customer_id", col("country").alias("home"))
    login_attempts = lookup_join(
        logins, home_countries, "customer_id", spread_by="login_id"
    ).select(
        "customer_id",
        col("login_ts").alias("order_ts"),
        "succeeded",
        (cleaned("country") != col("home")).alias("foreign"),
    )
    with_login_counts = range_window_sums(
        union_by_name([orders, login_attempts]),
        ["customer_id"],
        "order_ts",
        before=LOGIN_LOOKBACK,
        failed_logins=(~col("succeeded")).cast("int"),
        foreign_logins=col("foreign").cast("int"),
    )
    return with_login_counts.filter(isnotnull("order_id")).drop("succeeded", "foreign")


def _flag_new_and_shared_tokens(orders: DataFrame) -> DataFrame:
    """Return flags for orders whose device or card is ``new`` to the customer or ``shared`` (first used by another)."""
    token_usage = (
        orders.unpivot(
            ["order_id", "customer_id", "order_ts"],
            list(TOKEN_COLUMNS.values()),
            "source",
            "text",
        )
        .filter(isnotnull("text"))
        .withColumn("token", xxhash64("source", "text"))
    )
    customer_first_use = token_usage.groupBy("token", "customer_id").agg(
        F.min("order_ts").alias("own_first")
    )
    global_first_use = customer_first_use.groupBy("token").agg(
        F.min("own_first").alias("any_first")
    )
    first_use = lookup_join(
        customer_first_use,
        global_first_use,
        "token",
        spread_by="customer_id",
        profile=token_usage,
    )
    conditions = {
        "new": col("order_ts") == col("own_first"),
        "shared": col("any_first") < col("own_first"),
    }
    flags = [
        count_if((col("source") == source_col) & condition).alias(
            f"{prefix}_{token_type}"
        )
        for prefix, condition in conditions.items()
        for token_type, source_col in TOKEN_COLUMNS.items()
    ]
    enriched_usage = lookup_join(
        token_usage, first_use, ["token", "customer_id"], spread_by="order_id"
    )
    return (
        enriched_usage.filter(conditions["new"] | conditions["shared"])
        .groupBy("order_id")
        .agg(*flags)
    )


def order_signals(
    orders: DataFrame, logins: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return one row per order with amount, hour, destination, device, card and recent login features.

    Orders with a null customer ID or timestamp have no history, so their history-based features default to 0.
    """
    base_df = orders.select(
        "order_id",
        "customer_id",
        "order_ts",
        "total_amount",
        "channel",
        "segment",
        "chargeback",
        *TOKEN_COLUMNS.values(),
        (col("ship_country") != col("country")).alias("ships_abroad"),
    )
    base_df = materialize(base_df, "orders")
    has_history = isnotnull("customer_id") & isnotnull("order_ts")
    without_tokens = base_df.drop(*TOKEN_COLUMNS.values())
    enriched = _with_recent_logins(
        _with_order_history_features(without_tokens.filter(has_history)),
        logins,
        customers,
    )
    return (
        union_by_name(
            [
                enriched.join(
                    _flag_new_and_shared_tokens(base_df.filter(has_history)),
                    "order_id",
                    "left",
                ),
                without_tokens.filter(~has_history),
            ]
        )
        .fillna(
            0,
            [
                *TOKEN_FLAGS,
                "earlier_orders",
                "amount_surprise",
                "failed_logins",
                "foreign_logins",
            ],
        )
        .withColumns(
            {"log_amount": log1p(F.abs("total_amount")), "hour": hour("order_ts")}
        )
    )
