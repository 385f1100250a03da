"""Pricing analytics: discounts, price indices, outliers and elasticity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    covar_pop,
    isnotnull,
    lag,
    lit,
    log,
    product,
    struct,
    unix_date,
    var_pop,
    when,
)

from tillhouse.functions.money import MONEY, ratio
from tillhouse.functions.times import month_of
from tillhouse.marts.silver import load
from tillhouse.operators.quantiles import nearest_rank, order_statistics, upper_middle
from tillhouse.operators.skew import lookup_join
from tillhouse.operators.timeline import asof_join
from tillhouse.scratch import materialize

# A price is an outlier if it differs from its product's median by more than OUTLIER_FACTOR times.
# Only products with at least MIN_PRODUCT_LINES lines are checked.
OUTLIER_FACTOR = 3
MIN_PRODUCT_LINES = 5


def compute_discounts(
    lines: DataFrame, orders: DataFrame, price_changes: DataFrame
) -> DataFrame:
    """Compute each sold line's discount from the list price as of order time; null if price history starts later."""
    sold_lines = lines.filter(col("quantity") > 0).dropna(
        subset=["product_id", "unit_price"]
    )
    order_times = orders.select("order_id", "order_ts").dropna()
    priced_lines = asof_join(
        lookup_join(
            sold_lines.distinct(),
            order_times,
            "order_id",
            spread_by="line_id",
            profile=sold_lines,
        ),
        price_changes.dropna(subset="list_price"),
        ["product_id"],
        row_time="order_ts",
        event_time="valid_from",
        event_id="change_id",
    )
    unit_discount = col("match.list_price") - col("unit_price")
    return priced_lines.select(
        "line_id",
        "product_id",
        "order_ts",
        "unit_price",
        "match.list_price",
        (col("quantity") * unit_discount).cast(MONEY).alias("discount_amount"),
        ratio(unit_discount, "match.list_price").alias("discount_rate"),
    )


def _filter_paid_lines(lines: DataFrame) -> DataFrame:
    return lines.filter((col("quantity") > 0) & (col("unit_price") > 0))


def compute_chained_price_index(lines: DataFrame) -> DataFrame:
    """Compute a monthly chained Laspeyres index (base 100) per category by repricing the previous month's basket."""
    product_window = Window.partitionBy("product_id").orderBy("month")
    category_window = Window.partitionBy("category").orderBy("month")
    previous_sales = lag(struct("month", "units", "revenue")).over(product_window)
    # Aggregate products by their previous month of sale, then use the group matching the category's previous month.
    links_by_last_sale = (
        _filter_paid_lines(lines)
        .groupBy("category", "product_id", month_of("order_date").alias("month"))
        .agg(F.sum("quantity").alias("units"), F.sum("amount").alias("revenue"))
        .withColumn("before", previous_sales)
        .groupBy("category", "month", col("before.month").alias("last_sold"))
        .agg(
            F.count("*").alias("products"),
            ratio(
                F.sum(col("before.units") * ratio("revenue", "units")),
                F.sum("before.revenue"),
            ).alias("link"),
        )
    )
    lookback = (
        Window.partitionBy("category")
        .orderBy(unix_date("month"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        links_by_last_sale.withColumn(
            "matched", col("last_sold") == F.max("month").over(lookback)
        )
        .groupBy("category", "month")
        .agg(
            F.sum(when(col("matched"), col("products")).otherwise(0)).alias(
                "matched_products"
            ),
            coalesce(F.max(when(col("matched"), col("link"))), lit(1.0)).alias("link"),
        )
        .withColumn("price_index", 100 * product("link").over(category_window))
    )


def find_price_outliers(lines: DataFrame) -> DataFrame:
    """Return lines priced above three times, or below a third of, their product's exact median."""
    prices = materialize(
        lines.select("line_id", "product_id", "unit_price").dropna().distinct(),
        "prices",
    )
    median_bounds = order_statistics(
        prices, ["product_id"], "unit_price", low=nearest_rank(50), high=upper_middle
    )
    medians = median_bounds.select(
        "product_id", "group_size", ((col("low") + col("high")) / 2).alias("median")
    )
    is_eligible = (col("group_size") >= MIN_PRODUCT_LINES) & (col("median") > 0)
    price = col("unit_price")
    median = col("median")
    direction = when(price > OUTLIER_FACTOR * median, "high").when(
        OUTLIER_FACTOR * price < median, "low"
    )
    return (
        lookup_join(
            prices,
            materialize(medians.filter(is_eligible), "medians"),
            "product_id",
            spread_by="line_id",
        )
        .select(
            *prices.columns,
            median.cast("double").alias("median_price"),
            col("group_size").alias("product_lines"),
            direction.alias("direction"),
        )
        .filter(isnotnull("direction"))
    )


def estimate_elasticities(lines: DataFrame) -> DataFrame:
    """Estimate the least-squares slope of log quantity on log price per category, with product fixed effects.

    The slope is the pooled within-product covariance divided by the pooled variance, so two aggregations suffice.
    """
    log_price = log("unit_price")
    count = F.count("*")
    has_price_variation = F.min("unit_price") < F.max("unit_price")
    return (
        _filter_paid_lines(lines)
        .groupBy("category", "product_id")
        .agg(
            count.alias("lines"),
            when(
                has_price_variation, count * covar_pop(log_price, log("quantity"))
            ).alias("covariation"),
            when(has_price_variation, count * var_pop(log_price)).alias("variation"),
        )
        .groupBy("category")
        .agg(
            F.sum("lines").alias("line_count"),
            count.alias("product_count"),
            ratio(F.sum("covariation"), F.sum("variation")).alias("elasticity"),
        )
    )


def discount_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order line's discount from the list price in effect at order time."""
    return compute_discounts(
        *(
            load(spark, data_dir, name)
            for name in ("order_lines", "shop_orders", "price_changes")
        )
    )


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index per category that separates price changes from changes in the product mix."""
    return compute_chained_price_index(load(spark, data_dir, "silver_lines"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines priced far from their product's median, such as decimal point errors and giveaways."""
    return find_price_outliers(load(spark, data_dir, "order_lines"))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand per category."""
    return estimate_elasticities(load(spark, data_dir, "silver_lines"))
