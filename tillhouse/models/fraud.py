"""Score orders for fraud review using supervised chargeback prediction or unsupervised anomaly detection."""

import math
from collections import defaultdict
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    floor,
    greatest,
    isnotnull,
    lit,
    log1p,
    struct,
    when,
)

from tillhouse.functions.times import time_literal
from tillhouse.marts.silver import load, standardize_orders
from tillhouse.models.order_signals import TOKEN_FLAGS, order_signals
from tillhouse.models.training import CUTOFF, train_classifier, with_probability
from tillhouse.scratch import materialize, scratch_path

# Any rare value of these features is anomalous; for the other features, only high values are.
CATEGORICAL_ANOMALY_FEATURES = {"hour"}


def predict_chargebacks(
    signals: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Train on labelled orders before ``cutoff``, save the model, and score all orders at or after ``cutoff``."""
    derived_cols = {
        f"log_{name}": log1p(name)
        for name in ("earlier_orders", "failed_logins", "foreign_logins")
    } | {
        "time_of_day": floor(col("hour") / 3).cast("string"),
        "first_order": col("earlier_orders") == 0,
    }
    feature_cols = [
        "log_amount",
        "amount_surprise",
        "channel",
        "segment",
        "ships_abroad",
        *TOKEN_FLAGS,
        *derived_cols,
    ]
    orders = materialize(signals.withColumns(derived_cols), "fraud_features")
    before_cutoff = col("order_ts") < time_literal(cutoff)
    train_classifier(
        orders.filter(before_cutoff & isnotnull("chargeback")),
        feature_cols,
        "chargeback",
        model_path,
    )
    scored = with_probability(
        orders.filter(~before_cutoff), model_path, "fraud_probability"
    )
    return scored.select("order_id", "fraud_probability", "chargeback")


def _bin_anomaly_features() -> dict[str, Column]:
    """Discretize each feature into integer bins. Amounts and counts are log-scaled to limit the number of bins."""

    def score_novelty(token_type: str) -> Column:
        return col(f"new_{token_type}") * (
            (col("earlier_orders") > 0).cast("int") + col(f"shared_{token_type}")
        )

    bins = {
        "amount": 2 * col("log_amount"),
        "amount_for_customer": 2 * col("amount_surprise"),
        "basket_size": 2 * log1p("units"),
        "hour": col("hour"),
        "destination": col("ships_abroad").cast("int"),
        "new_device": score_novelty("device"),
        "new_card": score_novelty("card"),
        "login_failures": 2 * log1p("failed_logins"),
        "login_country": 2 * log1p("foreign_logins"),
    }
    return {
        name: coalesce(floor(value).cast("int"), lit(0)) for name, value in bins.items()
    }


def _negative_log_frequency(feature: str, histogram: dict[int, int]) -> Column:
    """Map each bin to its negative log upper-tail probability (frequency relative to the mode if categorical)."""
    entries = []
    for bin_id, count in histogram.items():
        if feature in CATEGORICAL_ANOMALY_FEATURES:
            frequency = count / max(histogram.values())
        else:
            frequency = sum(
                n for other_bin, n in histogram.items() if other_bin >= bin_id
            ) / sum(histogram.values())
        entries += [lit(bin_id), lit(math.log(1 / frequency))]
    return create_map(*entries)[col(feature)] if entries else lit(0.0)


def anomaly_scores(signals: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute each order's unsupervised ``anomaly_score`` and its top contributing feature.

    The score sums the negative log fraction of orders that are at least as extreme on each feature (Li et al.,
    "ECOD", TKDE 2022). It is 0 when no feature is unusual and high when several are.
    """
    baskets = (
        lines.distinct()
        .groupBy("order_id")
        .agg(F.sum(F.abs(col("quantity").cast("long"))).alias("units"))
    )
    bins = _bin_anomaly_features()
    binned = signals.join(baskets, "order_id", "left").select(
        "order_id", "customer_id", *(bins[name].alias(name) for name in bins)
    )
    binned = materialize(binned, "order_aspects")
    histograms = defaultdict(dict)
    bin_counts = (
        binned.unpivot([], list(bins), "aspect", "bin").groupBy("aspect", "bin").count()
    )
    for feature, bin_id, count in bin_counts.collect():
        histograms[feature][bin_id] = count
    scored = binned.withColumns(
        {name: _negative_log_frequency(name, histograms[name]) for name in bins}
    )
    top_feature = greatest(
        *(
            struct(col(name).alias("surprise"), lit(name).alias("aspect"))
            for name in bins
        )
    )
    return scored.select(
        "order_id",
        "customer_id",
        sum(map(col, bins)).alias("anomaly_score"),
        when(top_feature["surprise"] > 0, top_feature["aspect"]).alias("main_reason"),
    )


def fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chargeback probability and actual outcome for each order at or after the cutoff."""
    signals = order_signals(
        *(
            load(spark, data_dir, name)
            for name in ("silver_orders", "logins", "silver_customers")
        )
    )
    return predict_chargebacks(signals, CUTOFF, scratch_path(spark, "fraud_model"))


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all orders, including guest orders, for anomalies in amount, time, basket, device and destination."""
    orders = standardize_orders(
        load(spark, data_dir, "shop_orders"), load(spark, data_dir, "shop_customers")
    )
    signals = order_signals(
        orders,
        load(spark, data_dir, "logins"),
        load(spark, data_dir, "silver_customers"),
    )
    return anomaly_scores(signals, load(spark, data_dir, "order_lines"))
