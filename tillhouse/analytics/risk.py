"""Fraud detection based on login activity and shared devices and payment cards."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull

from tillhouse.functions.money import MONEY
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.graph import (
    find_connected_components,
    find_nearest_sources,
    build_token_memberships,
)
from tillhouse.operators.skew import lookup_join
from tillhouse.operators.timeline import range_window_sums
from tillhouse.scratch import materialize
from tillhouse.sources.tables import read_table

# A suspected takeover is a successful login after at least MIN_FAILURES failures within FAILED_LOGIN_WINDOW.
# Orders placed within POST_LOGIN_ORDER_WINDOW are attributed to it.
MIN_FAILURES = 3
FAILED_LOGIN_WINDOW = timedelta(minutes=30)
POST_LOGIN_ORDER_WINDOW = timedelta(minutes=60)
PAYMENT_TOKENS = ["device_id", "card_token"]


def find_suspected_takeovers(logins: DataFrame, orders: DataFrame) -> DataFrame:
    """Find successful logins from a device new to the customer after repeated failures, with post-login order totals."""
    login_cols = ["login_id", "customer_id", "login_ts", "device_id"]
    attempts = logins.select(*login_cols, "succeeded").dropna(
        subset=["customer_id", "login_ts", "succeeded"]
    )
    first_device_logins = (
        attempts.filter("succeeded")
        .groupBy("customer_id", "device_id")
        .agg(F.min("login_ts").alias("login_ts"))
    )
    failure_flag = (~col("succeeded")).cast("int")
    takeovers = (
        range_window_sums(
            attempts,
            ["customer_id"],
            "login_ts",
            before=FAILED_LOGIN_WINDOW,
            failures=failure_flag,
        )
        .filter(col("succeeded") & (col("failures") >= MIN_FAILURES))
        .join(
            first_device_logins, ["customer_id", "device_id", "login_ts"], "left_semi"
        )
    )
    purchases = orders.filter(isnotnull("customer_id")).selectExpr(
        "customer_id", "order_ts AS login_ts", "total_amount"
    )
    events_with_totals = range_window_sums(
        union_by_name([takeovers, purchases]),
        ["customer_id"],
        "login_ts",
        after=POST_LOGIN_ORDER_WINDOW,
        order_count=isnull("login_id").cast("int"),
        order_amount=col("total_amount"),
    )
    return events_with_totals.filter(isnotnull("login_id")).select(
        *login_cols, "failures", "order_count", col("order_amount").cast(MONEY)
    )


def rings(orders: DataFrame) -> DataFrame:
    """Return customers connected by shared devices or cards, with their ring's total order and chargeback counts."""
    orders = orders.filter(isnotnull("customer_id"))
    components = find_connected_components(
        build_token_memberships(orders, "customer_id", PAYMENT_TOKENS)
    )
    activity = orders.groupBy("customer_id").agg(
        count("*").alias("orders"), count_if("chargeback").alias("chargebacks")
    )
    members = materialize(
        components.toDF("customer_id", "ring_id", "ring_size").join(
            activity, "customer_id"
        ),
        "rings",
    )
    ring_totals = members.groupBy("ring_id").agg(
        F.sum("orders").alias("ring_orders"),
        F.sum("chargebacks").alias("ring_chargebacks"),
    )
    return lookup_join(members, ring_totals, "ring_id", spread_by="customer_id").select(
        "customer_id", "ring_id", "ring_size", "ring_orders", "ring_chargebacks"
    )


def compute_chargeback_distance(orders: DataFrame) -> DataFrame:
    """Count hops via shared devices or cards from each reachable customer to the nearest one with a chargeback."""
    orders = orders.filter(isnotnull("customer_id"))
    sources = orders.filter("chargeback").select(col("customer_id").alias("member"))
    distances = find_nearest_sources(
        build_token_memberships(orders, "customer_id", PAYMENT_TOKENS), sources
    )
    return distances.toDF("customer_id", "hops", "source_id")


def account_takeover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report suspected brute-force logins, with totals for orders placed in the following hour."""
    return find_suspected_takeovers(
        read_table(spark, data_dir, "logins"),
        read_table(spark, data_dir, "shop_orders"),
    )


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of customers connected by shared devices or payment cards."""
    return rings(read_table(spark, data_dir, "shop_orders"))


def fraud_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customers' graph distance to the nearest chargeback, to prioritize fraud review."""
    return compute_chargeback_distance(read_table(spark, data_dir, "shop_orders"))
