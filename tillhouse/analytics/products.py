"""Product analytics: sales cube, best sellers and market basket analysis."""

import math
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
)

from tillhouse.catalog.registry import Layer
from tillhouse.functions.money import money_sum, ratio
from tillhouse.functions.times import month_of
from tillhouse.marts.silver import load
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.itemsets import frequent_pairs, frequent_sets, item_counts
from tillhouse.operators.skew import find_hot_keys
from tillhouse.scratch import materialize

# The bit set in the ``rolled_up`` bitmask when a cube row aggregates over each dimension.
CUBE_BITS = {"month": 8, "category": 4, "channel": 2, "country": 1}
# Each line expands to as many as ten groups, which its task holds in memory.
CUBE_LINES_PER_TASK = 150_000
TOP_PRODUCTS = 10
MIN_PAIR_BASKETS = 3
# A bundle candidate needs both this basket count and a support of at least 1 / MIN_SUPPORT_DENOMINATOR.
MIN_ITEMSET_BASKETS = 5
MIN_SUPPORT_DENOMINATOR = 5000


def _expand_grouping_sets(df: DataFrame, *dimensions: str) -> DataFrame:
    """Replicate each row per subset of ``dimensions``, nulling those columns and setting their ``rolled_up`` bits."""
    subsets = [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    bitmask = explode(
        lit([sum(CUBE_BITS[name] for name in subset) for subset in subsets])
    )
    masked_cols = {
        name: when(col("mark").bitwiseAND(CUBE_BITS[name]) == 0, col(name))
        for name in dimensions
    }
    return df.withColumn("mark", bitmask).withColumns(
        masked_cols | {"rolled_up": col("rolled_up") + col("mark")}
    )


def build_sales_cube(lines: DataFrame) -> DataFrame:
    """Aggregate units, revenue and exact distinct order and customer counts for all 16 grouping sets.

    A standard cube with two distinct counts replicates every line 48 times. Since an order has one month, channel
    and customer, and a customer has one country, the distinct counts can be computed as staged sums: lines are
    expanded 2x, orders 4x and only the aggregated cells another 2x.

    The input is partitioned by customer so those aggregations run locally, with enough partitions to keep each task
    small. Only hot keys (customers with too many lines for one task) are shuffled between aggregations.
    """
    keys = ["rolled_up", *CUBE_BITS]
    sums = [F.sum("units").alias("units"), money_sum("revenue").alias("revenue")]
    order_count, customer_count = (
        F.sum(name).alias(name) for name in ("order_count", "customer_count")
    )

    def agg_by_country(facts: DataFrame) -> DataFrame:
        orders = _expand_grouping_sets(
            facts.withColumn("rolled_up", lit(0)), "category"
        )
        orders = orders.groupBy(*keys, "customer_id", "order_id").agg(*sums)
        customers = _expand_grouping_sets(orders, "month", "channel").groupBy(
            *keys, "customer_id"
        )
        customers = customers.agg(*sums, count("*").alias("order_count"))
        return customers.groupBy(keys).agg(
            *sums, order_count, count("*").alias("customer_count")
        )

    facts = lines.withColumns(
        {
            "month": month_of("order_date"),
            "units": col("quantity"),
            "revenue": col("amount"),
        }
    )
    facts = materialize(
        facts.select(*CUBE_BITS, "customer_id", "order_id", "units", "revenue"), "facts"
    )
    num_partitions = max(
        lines.sparkSession.sparkContext.defaultParallelism,
        math.ceil(facts.count() / CUBE_LINES_PER_TASK),
    )
    is_hot = find_hot_keys(facts, ["customer_id"], partitions=num_partitions).marks(
        ["customer_id"]
    )
    countries = union_by_name(
        map(
            agg_by_country,
            [
                facts.filter(~is_hot).repartition(num_partitions, "customer_id"),
                facts.filter(is_hot),
            ],
        )
    )
    return (
        _expand_grouping_sets(countries, "country")
        .groupBy(keys)
        .agg(*sums, order_count, customer_count)
    )


def best_sellers(lines: DataFrame, top_n: int = TOP_PRODUCTS) -> DataFrame:
    """Return the ``top_n`` products by revenue per category and month, with their share of the group's revenue."""
    # Wrap the key in a struct so the join below is null-safe for null categories.
    group_key = struct("category", month_of("order_date").alias("month")).alias("shelf")
    sales = lines.groupBy(group_key, "product_id").agg(
        F.sum("quantity").alias("units"), money_sum("amount").alias("revenue")
    )
    sales = materialize(sales, "product_sales")
    revenue_rank = row_number().over(
        Window.partitionBy("shelf").orderBy(desc("revenue"), "product_id")
    )
    return (
        sales.withColumn("position", revenue_rank)
        .filter(col("position") <= top_n)
        .join(sales.groupBy("shelf").agg(F.sum("revenue").alias("total")), "shelf")
        .select(
            "shelf.*",
            "position",
            "product_id",
            "units",
            "revenue",
            ratio("revenue", "total").alias("revenue_share"),
        )
    )


def get_basket_contents(lines: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct products purchased in each order and the number of non-empty baskets."""
    purchases = lines.filter((col("quantity") > 0) & isnotnull("product_id"))
    basket_items = materialize(
        purchases.selectExpr("order_id AS basket", "product_id AS item").distinct(),
        "baskets",
    )
    return basket_items, basket_items.select("basket").distinct().count()


def compute_pair_affinities(lines: DataFrame) -> DataFrame:
    """Return frequent product pairs with the confidence and lift of the association rule a => b."""
    basket_items, basket_count = get_basket_contents(lines)
    pairs = frequent_pairs(basket_items, MIN_PAIR_BASKETS).toDF(
        "product_a", "product_b", "pair_baskets"
    )
    pairs = materialize(pairs, "pairs")
    for side in ("a", "b"):
        pairs = pairs.join(
            item_counts(basket_items).toDF(f"product_{side}", f"baskets_{side}"),
            f"product_{side}",
        )
    confidence = col("pair_baskets") / col("baskets_a")
    return pairs.select(
        "product_a", "product_b", "pair_baskets", "baskets_a", "baskets_b"
    ).withColumns(
        {"confidence": confidence, "lift": confidence * basket_count / col("baskets_b")}
    )


def find_bundle_candidates(lines: DataFrame) -> DataFrame:
    """Return all itemsets of two or more products that meet the minimum support."""
    basket_items, basket_count = get_basket_contents(lines)
    return frequent_sets(
        basket_items,
        max(MIN_ITEMSET_BASKETS, -(-basket_count // MIN_SUPPORT_DENOMINATOR)),
    ).select(
        array_join(col("items").cast("array<string>"), ",").alias("itemset"),
        F.size("items").alias("item_count"),
        "baskets",
        ratio("baskets", lit(basket_count)).alias("support"),
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard cube over month, category, channel and country as a gold table."""
    return Layer.scratch(spark, "gold").publish(
        "revenue_cube", build_sales_cube(load(spark, data_dir, "silver_lines"))
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue per category and month."""
    return best_sellers(load(spark, data_dir, "silver_lines"))


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs frequently bought together, for cross-selling."""
    return compute_pair_affinities(load(spark, data_dir, "order_lines"))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets as candidates for product bundles."""
    return find_bundle_candidates(load(spark, data_dir, "order_lines"))
