"""Customer analytics: RFM scores, cohort retention, rolling active customers and sessionization."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    first,
    lead,
    least,
    lit,
    months_between,
    sequence,
    unix_date,
    when,
)

from tillhouse.functions.money import MONEY, money_or_zero, money_sum
from tillhouse.functions.times import month_of
from tillhouse.marts.silver import load
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.quantiles import nearest_rank, order_statistics
from tillhouse.operators.timeline import sessionize
from tillhouse.scratch import materialize

ACTIVITY_WINDOW_DAYS = (1, 7, 30)
SESSION_GAP = timedelta(minutes=30)
RESPONSE_TOUCH_TYPES = ["opened", "clicked"]


def compute_rfm(orders: DataFrame) -> DataFrame:
    """Compute recency, frequency (order count) and monetary value (total spend) per buyer.

    Recency is the number of days between the buyer's last order and the latest order in the dataset.
    """
    buyers = orders.groupBy("customer_id").agg(
        F.max("order_date").alias("last"),
        count("*").alias("frequency"),
        money_sum("total_amount").alias("monetary"),
    )
    buyers = materialize(buyers, "buyers")
    recency = datediff(buyers.agg(F.max("last")).scalar(), "last")
    return buyers.select(
        "customer_id", recency.alias("recency_days"), "frequency", "monetary"
    )


def score_quintiles(buyers: DataFrame) -> DataFrame:
    """Add a 1-5 score per RFM metric, based on the fraction of buyers with a strictly worse value. Ties share a score.

    A value exceeds at least 20% of all values if and only if it is above the exact 20th percentile, and likewise
    for the other cutoffs. Twelve order statistics therefore determine all scores, which avoids a global ranking.
    """
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    metrics_df = buyers.select(
        *(metric.cast(MONEY).alias(name) for name, metric in metrics.items())
    )
    percentiles = {f"p{percent}": nearest_rank(percent) for percent in (20, 40, 60, 80)}
    cutoffs = order_statistics(
        metrics_df.unpivot([], None, "score", "merit"),
        ["score"],
        "merit",
        **percentiles,
    )
    cutoffs = {
        row.score: [row[name] for name in percentiles] for row in cutoffs.collect()
    }
    return buyers.withColumns(
        {
            name: sum(
                ((metric > cutoff).cast("int") for cutoff in cutoffs.get(name, [])),
                lit(1),
            )
            for name, metric in metrics.items()
        }
    )


def build_cohorts(orders: DataFrame) -> DataFrame:
    """Compute active customers, retention and revenue by first-purchase month and month offset."""
    cohort_window = Window.partitionBy("cohort_month").orderBy("month_offset")
    return (
        orders.groupBy("customer_id", month_of("order_date").alias("month"))
        .agg(F.sum("total_amount").alias("spend"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("month_offset"),
        )
        .agg(count("*").alias("active_customers"), money_sum("spend").alias("revenue"))
        .withColumn("cohort_size", first("active_customers").over(cohort_window))
        .select(
            "cohort_month",
            "month_offset",
            "cohort_size",
            "active_customers",
            (col("active_customers") / col("cohort_size")).alias("retention"),
            "revenue",
            F.sum("revenue").over(cohort_window).alias("cumulative_revenue"),
        )
    )


def count_active_buyers(orders: DataFrame) -> DataFrame:
    """Return exact distinct buyer counts over the trailing 1, 7 and 30 days for each calendar day.

    Each order date starts an interval that ends at the buyer's next order date, capped at the longest window.
    Pre-aggregating intervals by start date and length leaves only a few rows per calendar day to explode.
    """
    max_window_days = max(ACTIVITY_WINDOW_DAYS)
    next_order_date = lead("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    interval_counts = (
        orders.select("customer_id", "order_date")
        .distinct()
        .withColumn(
            "days", least(datediff(next_order_date, "order_date"), lit(max_window_days))
        )
        .groupBy("order_date", "days")
        .count()
    )
    interval_counts = materialize(interval_counts, "order_days")
    active_counts = (
        interval_counts.withColumn("age", explode(sequence(lit(0), col("days") - 1)))
        .groupBy(date_add("order_date", "age").alias("day"))
        .agg(
            *(
                F.sum(when(col("age") < window_days, col("count"))).alias(
                    f"active_{window_days}d"
                )
                for window_days in ACTIVITY_WINDOW_DAYS
            )
        )
    )
    epoch_days = sequence(
        unix_date(F.min("order_date")), unix_date(F.max("order_date"))
    )
    date_spine = interval_counts.agg(explode(epoch_days).alias("number")).select(
        date_from_unix_date("number").alias("day")
    )
    return date_spine.join(active_counts, "day", "left").fillna(0)


def sessionize_customer_activity(
    logins: DataFrame, touches: DataFrame, orders: DataFrame
) -> DataFrame:
    """Sessionize each customer's successful logins, campaign responses and orders, splitting on gaps over 30 minutes."""
    responses = touches.filter(col("touch_type").isin(RESPONSE_TOUCH_TYPES)).select(
        "touch_id", "customer_id", "touch_ts"
    )
    events = union_by_name(
        [
            logins.filter("succeeded").selectExpr(
                "customer_id", "login_ts AS ts", "'login' AS kind"
            ),
            responses.distinct().selectExpr(
                "customer_id", "touch_ts AS ts", "'touch' AS kind"
            ),
            orders.selectExpr(
                "customer_id", "order_ts AS ts", "'order' AS kind", "total_amount"
            ),
        ]
    ).dropna(subset=["customer_id", "ts"])
    count_exprs = {
        f"{kind}_count": (col("kind") == kind).cast("int")
        for kind in ("login", "touch", "order")
    }
    sessions = sessionize(
        events,
        ["customer_id"],
        "ts",
        SESSION_GAP,
        **count_exprs,
        revenue=col("total_amount"),
    )
    return sessions.withColumn("revenue", money_or_zero("revenue"))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value relative to all other buyers."""
    return score_quintiles(compute_rfm(load(spark, data_dir, "silver_orders")))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and revenue over time for each monthly cohort of first-time buyers."""
    return build_cohorts(load(spark, data_dir, "silver_orders"))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and monthly active buyers for every day from the first order to the last."""
    return count_active_buyers(load(spark, data_dir, "silver_orders"))


def engagement_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's cross-channel sessions with event counts and revenue."""
    return sessionize_customer_activity(
        *(
            load(spark, data_dir, name)
            for name in ("logins", "campaign_touches", "shop_orders")
        )
    )
