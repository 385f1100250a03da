"""Gold marts, each derived only from silver tables."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    datediff,
    isnotnull,
    lag,
    lit,
    struct,
    try_multiply,
    when,
)

from tillhouse.functions.money import money_or_zero, money_sum, ratio
from tillhouse.functions.times import month_of
from tillhouse.marts.silver import TableSpec
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.running import AssociativeAggregate
from tillhouse.operators.timeline import range_window_sums, running_aggregates_by_time

# A customer is at risk of churn after more than this many days without an order.
HIGH_RISK_DAYS = 365
MEDIUM_RISK_DAYS = 180

# Flag orders over this many standard deviations above the prior mean (given enough history), or in a burst.
OUTLIER_DEVIATIONS = 3
MIN_EARLIER_ORDERS = 5
BURST_ORDERS = 3
BURST_WINDOW = timedelta(hours=24)


def purchases_per_customer(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each buyer's order count, spend, first and last order dates, and top category by spend."""
    totals = orders.groupBy("customer_id").agg(
        F.count("*").alias("order_count"),
        money_sum("total_amount").alias("total_spend"),
        ratio(F.sum("total_amount"), F.count("*")).alias("avg_spend"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    top_categories = (
        lines.filter(isnotnull("category"))
        .groupBy("customer_id", "category")
        .agg((-F.sum("amount")).alias("negated_spend"))
        .groupBy("customer_id")
        .agg(
            F.min(struct("negated_spend", "category"))["category"].alias("top_category")
        )
    )
    return totals.join(top_categories, "customer_id", "left")


def churn_risk(orders: DataFrame) -> DataFrame:
    """Classify each buyer's churn risk by days since their last order, as of the latest order date in the data."""
    days_inactive = datediff("as_of", "last")
    risk = (
        when(days_inactive > HIGH_RISK_DAYS, "high")
        .when(days_inactive > MEDIUM_RISK_DAYS, "medium")
        .otherwise("low")
    )
    return (
        orders.groupBy("customer_id")
        .agg(
            F.count("*").alias("order_count"),
            F.min("order_date").alias("first"),
            F.max("order_date").alias("last"),
        )
        .withColumn("as_of", orders.agg(F.max("order_date")).scalar())
        .select(
            "customer_id",
            "as_of",
            "order_count",
            days_inactive.alias("days_since_last"),
            ratio(datediff("last", "first"), col("order_count") - 1).alias(
                "mean_gap_days"
            ),
            risk.alias("risk"),
        )
    )


def channel_engagement(
    customers: DataFrame, orders: DataFrame, tickets: DataFrame, touches: DataFrame
) -> DataFrame:
    """Count each customer's order, support and campaign contacts in a single aggregation, without joins."""
    channels = {
        "order_touches": orders.select("customer_id", "order_ts"),
        "support_touches": tickets.select("customer_id", "opened_ts"),
        "campaign_touches": touches.select("customer_id", "touch_ts"),
    }
    contacts = [
        df.toDF("customer_id", "touch_ts").withColumn(name, lit(1))
        for name, df in channels.items()
    ]
    return (
        union_by_name(
            [customers.select("customer_id", lit(True).alias("known")), *contacts]
        )
        .groupBy("customer_id")
        .agg(
            *(F.count(name).alias(name) for name in channels),
            sum((F.count(name) > 0).cast("int") for name in channels).alias(
                "channels_used"
            ),
            F.max("touch_ts").alias("last_touch_ts"),
            bool_or("known").alias("known"),
        )
        .filter("known")
        .drop("known")
    )


def _is_high_outlier(
    value: Column, count: Column, total: Column, sum_squares: Column
) -> Column:
    """Check whether the integer ``value`` is over k sample standard deviations above the mean of ``count`` others.

    With n = count, d = n * value - total and A the sum of squared differences from ``value``, the test is d > 0 and
    d^2 * ((k^2 + 1) * n - 1) > k^2 * n^2 * A. This avoids square roots and division, so boundary cases are exact. On
    overflow of 38 digits it falls back to doubles, which stay accurate because there is no catastrophic cancellation.
    """
    k_squared = OUTLIER_DEVIATIONS**2
    excess = count * value - total
    sum_squared_diffs = sum_squares - value * (total - excess)

    def exceeds_threshold(numeric_type: str) -> Column:
        d, n, a = (
            term.cast(numeric_type) for term in (excess, count, sum_squared_diffs)
        )
        return try_multiply(try_multiply(d, d), (k_squared + 1) * n - 1) > try_multiply(
            k_squared * n * n, a
        )

    return (excess > 0) & coalesce(
        exceeds_threshold("decimal(38,0)"), exceeds_threshold("double")
    )


def suspicious_orders(orders: DataFrame) -> DataFrame:
    """Return orders that are high outliers against the customer's prior amounts, or at least their third in 24 hours."""
    cents = col("cents")
    prior_count = col("earlier_orders")
    order_amounts = orders.select("order_id", "customer_id", "order_ts", "total_amount")
    with_history = running_aggregates_by_time(
        order_amounts.withColumn(
            "cents", (col("total_amount") * 100).cast("decimal(12,0)")
        ),
        ["customer_id"],
        "order_ts",
        ["order_id"],
        earlier_orders=AssociativeAggregate(F.sum, lit(1), include_current=False),
        total=AssociativeAggregate(F.sum, cents, include_current=False),
        squares=AssociativeAggregate(F.sum, cents * cents, include_current=False),
    ).fillna(0, ["earlier_orders"])
    is_outlier = (prior_count >= MIN_EARLIER_ORDERS) & _is_high_outlier(
        cents, prior_count, col("total"), col("squares")
    )
    with_amount_flag = with_history.select(
        *order_amounts.columns, prior_count, is_outlier.alias("amount_flag")
    )
    return (
        range_window_sums(
            with_amount_flag,
            ["customer_id"],
            "order_ts",
            before=BURST_WINDOW,
            orders_24h=lit(1),
        )
        .withColumn("burst_flag", col("orders_24h") >= BURST_ORDERS)
        .filter("amount_flag OR burst_flag")
        .select(
            *order_amounts.columns,
            prior_count,
            "orders_24h",
            "amount_flag",
            "burst_flag",
        )
    )


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Sum units and revenue by category and month, excluding refunds. Results for disjoint inputs can be unioned."""
    return (
        lines.filter(col("quantity") > 0)
        .groupBy("category", month_of("order_date").alias("month"))
        .agg(F.sum("quantity").alias("units"), money_sum("amount").alias("revenue"))
    )


def price_trends_from_monthly_sales(sales: DataFrame) -> DataFrame:
    """Compute ``price_trends`` from the union of one or more ``monthly_sales`` results."""
    price = col("avg_price")
    category_window = Window.partitionBy("category").orderBy("month")
    return (
        sales.groupBy("category", "month")
        .agg(F.sum("units").alias("units"), money_sum("revenue").alias("revenue"))
        .withColumn("avg_price", ratio("revenue", "units"))
        .withColumn("price_change", price - lag(price).over(category_window))
        .withColumn(
            "avg_price_3m",
            avg(price).over(category_window.rowsBetween(-2, Window.currentRow)),
        )
    )


def price_trends(lines: DataFrame) -> DataFrame:
    """Return each category's monthly average price, its change, and its rolling mean over three months with sales."""
    return price_trends_from_monthly_sales(monthly_sales(lines))


def combined_profile(
    customers: DataFrame,
    purchases: DataFrame,
    churn: DataFrame,
    engagement: DataFrame,
    flagged_orders: DataFrame,
) -> DataFrame:
    """Join the other marts into one wide row per customer. Every join is one-to-one, so there is no fan-out."""
    flagged_counts = flagged_orders.groupBy("customer_id").agg(
        F.count("*").alias("flagged_orders")
    )
    return (
        customers.join(purchases, "customer_id", "left")
        .join(
            churn.select("customer_id", col("risk").alias("churn_risk")),
            "customer_id",
            "left",
        )
        .join(engagement, "customer_id", "left")
        .join(flagged_counts, "customer_id", "left")
        .fillna(0, ["order_count", "flagged_orders"])
        .select(
            "customer_id",
            "segment",
            "country",
            "order_count",
            money_or_zero("total_spend").alias("total_spend"),
            "top_category",
            "churn_risk",
            "support_touches",
            "campaign_touches",
            "last_touch_ts",
            "flagged_orders",
        )
    )


# Marts of the customer workflow, in build order.
GOLD = {
    "purchase_behavior": TableSpec(
        purchases_per_customer, ("silver_orders", "silver_lines")
    ),
    "churn_prediction": TableSpec(churn_risk, ("silver_orders",)),
    "omni_channel_engagement": TableSpec(
        channel_engagement,
        ("silver_customers", "silver_orders", "silver_tickets", "silver_touches"),
    ),
    "fraud_detection": TableSpec(suspicious_orders, ("silver_orders",)),
    "pricing_trends": TableSpec(price_trends, ("silver_lines",)),
}
