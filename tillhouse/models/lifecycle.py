"""Predict each buyer's churn and spend over the next 180 days.

Both models train on historical buyer snapshots whose labels are known by the cutoff,
then score the snapshot taken at the cutoff.
"""

from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    datediff,
    exp,
    explode,
    expm1,
    expr,
    greatest,
    lit,
    log,
    log1p,
    try_divide,
    when,
)

from tillhouse.functions.items import scalar_text
from tillhouse.functions.money import money_or_zero
from tillhouse.functions.times import day_of
from tillhouse.marts.silver import load
from tillhouse.models.training import (
    CUTOFF,
    train_classifier,
    add_prior_examples,
    with_probability,
)
from tillhouse.operators.frames import union_by_name
from tillhouse.scratch import materialize, scratch_path
from tillhouse.sources.keyvalue import filter_readable_items

HORIZON_DAYS = 180
TRAINING_SNAPSHOT_AGES = (180, 270, 360)
RECENT_WINDOW_DAYS = (60, 180)
POOR_RATINGS = ["1", "2"]
CONTACT_TYPES = ["sent", "opened", "clicked", "unsubscribed", "ticket", "poor_rating"]
ORDER_FEATURES = [
    "recency",
    "tenure",
    "orders",
    "overdue",
    "order_value",
    *(f"orders_{days}d" for days in RECENT_WINDOW_DAYS),
]
_SNAPSHOT_KEYS = ["customer_id", "snapshot"]


def _expand_to_snapshots(events: DataFrame, date_col: str, cutoff: date) -> DataFrame:
    """Replicate each event per snapshot date and add its ``age`` in days, positive if it precedes the snapshot."""
    dates = [cutoff - timedelta(days=age) for age in (0, *TRAINING_SNAPSHOT_AGES)]
    return events.withColumn("snapshot", explode(lit(dates))).withColumn(
        "age", datediff("snapshot", date_col)
    )


def build_buyer_snapshots(orders: DataFrame, cutoff: date) -> DataFrame:
    """Compute ``ORDER_FEATURES`` and the ``churned`` and ``actual_spend`` labels per buyer and snapshot."""
    age = col("age")
    is_past = age > 0
    in_horizon = age.between(1 - HORIZON_DAYS, 0)
    order_count = count_if(is_past)
    recency = F.min(when(is_past, age))
    tenure = F.max(age)
    mean_amount = avg(when(is_past, col("total_amount")))
    return (
        _expand_to_snapshots(orders, "order_date", cutoff)
        .groupBy(_SNAPSHOT_KEYS)
        .agg(
            log1p(recency).alias("recency"),
            log1p(tenure).alias("tenure"),
            log1p(order_count).alias("orders"),
            log1p(try_divide(recency * order_count, tenure + 30)).alias("overdue"),
            log1p(greatest(mean_amount, lit(0))).alias("order_value"),
            *(
                log1p(count_if(age.between(1, days))).alias(f"orders_{days}d")
                for days in RECENT_WINDOW_DAYS
            ),
            (count_if(in_horizon) == 0).alias("churned"),
            money_or_zero(F.sum(when(in_horizon, col("total_amount")))).alias(
                "actual_spend"
            ),
        )
        .filter(col("orders") > 0)
    )


def build_contact_snapshots(
    support_items: DataFrame, touches: DataFrame, cutoff: date
) -> DataFrame:
    """Compute each customer's log support and campaign contact counts by type in the 180 days before each snapshot."""
    is_poor_rating = scalar_text("attributes", "rating").isin(POOR_RATINGS)
    tickets = (
        filter_readable_items(support_items)
        .groupBy(
            "customer_id",
            "ticket_id",
            when(is_poor_rating, "poor_rating").otherwise("ticket").alias("kind"),
        )
        .agg(F.min("export_date").alias("day"))
    )
    messages = touches.select(
        "touch_id",
        "customer_id",
        col("touch_type").alias("kind"),
        day_of("touch_ts").alias("day"),
    )
    return (
        _expand_to_snapshots(
            union_by_name([tickets, messages.distinct()]), "day", cutoff
        )
        .filter(col("age").between(1, HORIZON_DAYS))
        .groupBy(_SNAPSHOT_KEYS)
        .agg(
            *(
                log1p(count_if(col("kind") == kind)).alias(kind)
                for kind in CONTACT_TYPES
            )
        )
    )


def _is_current_snapshot(cutoff: date) -> Column:
    return col("snapshot") == lit(cutoff)


def predict_churn(
    orders: DataFrame,
    support_items: DataFrame,
    touches: DataFrame,
    cutoff: date,
    model_path: str,
) -> DataFrame:
    """Train and save the churn model, then load it to predict each buyer's churn probability at ``cutoff``."""
    snapshots = build_buyer_snapshots(orders, cutoff).join(
        build_contact_snapshots(support_items, touches, cutoff), _SNAPSHOT_KEYS, "left"
    )
    snapshots = materialize(snapshots, "churn_features")
    train_classifier(
        snapshots.filter(~_is_current_snapshot(cutoff)),
        ORDER_FEATURES + CONTACT_TYPES,
        "churned",
        model_path,
    )
    scored = with_probability(
        snapshots.filter(_is_current_snapshot(cutoff)), model_path, "churn_probability"
    )
    return scored.select("customer_id", "churn_probability", "churned")


def _spend_rate_features() -> dict[str, Column]:
    """Build features that explain deviation from a buyer's recent spend rate. They decay as order count grows."""
    sparsity = exp(-col("orders") / 2)
    log_order_rate = log1p(expm1("orders") * HORIZON_DAYS / (exp("tenure") + 30))
    return {
        "few_orders": sparsity,
        "few_recent_orders": exp(-col("orders_180d") / 2),
        "unproven_order_value": sparsity * col("order_value"),
        "below_usual_pace": log_order_rate - col("orders_180d"),
    }


def _train_spend_regressor(train_df: DataFrame, model_path: str) -> None:
    """Fit and save a regression of ``log(actual_spend / pace)``, calibrated so estimates sum to the actual total."""
    feature_cols = list(_spend_rate_features())
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    examples = add_prior_examples(
        train_df.withColumn("gain", log(col("actual_spend") / col("pace"))),
        feature_cols,
        "gain",
    )
    model = LinearRegression(solver="normal", weightCol="weight", regParam=0.001).fit(
        assembler.transform(examples)
    )
    spend_expr = "pace * exp(prediction)"
    scale = (
        model.transform(assembler.transform(train_df))
        .agg(F.sum("actual_spend") / F.sum(expr(spend_expr)))
        .first()[0]
    )
    calibrator = SQLTransformer(
        statement=f"SELECT *, {scale or 0.0:e} * {spend_expr} AS spend_if_any FROM __THIS__"
    )
    PipelineModel([assembler, model, calibrator]).save(model_path)


def predict_spend(orders: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Train and save the spend model, then load it to predict each buyer's future spend as of ``cutoff``.

    Spend is zero-inflated and long-tailed, so this is a hurdle model: a classifier predicts whether a buyer spends
    and a regressor predicts how much. The regressor is relative to the buyer's recent spend rate, so it also
    generalizes to wholesale accounts.
    """
    spend_rate = exp(col("order_value") + col("orders_180d"))
    snapshots = materialize(
        build_buyer_snapshots(orders, cutoff).withColumns(
            {"pace": spend_rate, **_spend_rate_features()}
        ),
        "spend_features",
    )
    train_df = snapshots.filter(~_is_current_snapshot(cutoff)).withColumn(
        "spends", col("actual_spend") > 0
    )
    train_classifier(train_df, ORDER_FEATURES, "spends", f"{model_path}/whether")
    _train_spend_regressor(train_df.filter("spends"), f"{model_path}/how_much")
    scored = with_probability(
        snapshots.filter(_is_current_snapshot(cutoff)),
        f"{model_path}/whether",
        "chance",
    )
    scored = PipelineModel.load(f"{model_path}/how_much").transform(scored)
    return scored.select(
        "customer_id",
        (col("chance") * col("spend_if_any")).alias("predicted_spend"),
        "actual_spend",
    )


def churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's probability of churn (no orders in the 180 days from the cutoff) and actual outcome."""
    tables = (
        load(spark, data_dir, name)
        for name in ("silver_orders", "support_items", "campaign_touches")
    )
    return predict_churn(*tables, CUTOFF.date(), scratch_path(spark, "churn_model"))


def customer_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's predicted and actual spend for the 180 days from the cutoff."""
    return predict_spend(
        load(spark, data_dir, "silver_orders"),
        CUTOFF.date(),
        scratch_path(spark, "spend_model"),
    )
