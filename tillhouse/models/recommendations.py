"""Recommend products that a customer has not yet purchased.

A purchase is modelled as two choices: a category by customer preference, then a product by its popularity
within that category. Preferences are shrunk towards the global average using empirical Bayes.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    row_number,
    sequence,
    shiftright,
    try_divide,
)

from tillhouse.catalog.registry import Layer
from tillhouse.functions.text import cell_text
from tillhouse.marts.silver import load
from tillhouse.models.training import CUTOFF
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.running import AssociativeAggregate, number_rows, running
from tillhouse.operators.skew import lookup_join
from tillhouse.scratch import materialize

NUM_RECOMMENDATIONS = 10
# Minimum and maximum weight of the global prior, as a pseudo-count of customer purchases.
PRIOR_STRENGTH_BOUNDS = (0.5, 100.0)


def _rank_products(purchases: DataFrame) -> DataFrame:
    """Compute each product's ``share`` of purchases and its ``overall_rank`` and ``category_rank`` by buyer count."""
    buyer_counts = purchases.groupBy("product_id", "category").count()
    ranked = number_rows(buyer_counts, [desc("count"), "product_id"], "overall_rank")
    ranked = running(
        ranked,
        ["category"],
        shiftright("overall_rank", 16),
        ["overall_rank"],
        category_rank=AssociativeAggregate(F.sum, lit(1)),
    )
    return materialize(
        ranked.withColumn("share", col("count") / purchases.agg(count("*")).scalar()),
        "popularity",
    )


def _estimate_prior_strength(category_counts: DataFrame, products: DataFrame) -> float:
    """Estimate the Dirichlet concentration from how often purchase pairs share a category, per customer vs. overall."""
    total = F.sum("in_category")
    match_rate = try_divide(
        F.sum(col("in_category") * (col("in_category") - 1)), total * (total - 1)
    )
    baseline_df = (
        products.groupBy("category")
        .agg(F.sum("share").alias("share"))
        .agg(F.sum(F.pow("share", 2)))
    )
    customer_rates = category_counts.groupBy("customer_id").agg(
        match_rate.alias("same")
    )
    observed_rate, baseline_rate = customer_rates.agg(
        avg("same"), baseline_df.scalar()
    ).first()
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    if observed_rate is None or observed_rate <= baseline_rate:
        return max_strength
    return min(
        max((1 - observed_rate) / (observed_rate - baseline_rate), min_strength),
        max_strength,
    )


def recommend(
    lines: DataFrame, cutoff: date, top_k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return each buyer's ``top_k`` products among those bought only by others, using purchases before ``cutoff``.

    Candidate generation avoids a cross join with the catalog. A product can only qualify if it ranks near the top
    overall or in a category the customer buys from, so only those ranks are joined.
    """
    history = lines.filter((col("quantity") > 0) & (col("order_date") < lit(cutoff)))
    purchases = history.select(
        "customer_id", "product_id", cell_text("category").alias("category")
    )
    purchases = materialize(purchases.distinct(), "purchases")
    products = _rank_products(purchases)
    category_counts = purchases.groupBy("customer_id", "category").agg(
        count("*").alias("in_category")
    )
    totals = purchases.groupBy("customer_id").agg(count("*").alias("bought"))
    prior_strength = _estimate_prior_strength(category_counts, products)

    def generate_candidates(
        df: DataFrame, purchase_count_col: str, rank_col: str, *group_cols: str
    ) -> DataFrame:
        ranks = df.withColumn(
            rank_col,
            explode(sequence(lit(1).cast("long"), col(purchase_count_col) + top_k)),
        )
        return lookup_join(
            ranks, products, [*group_cols, rank_col], spread_by="customer_id"
        )

    category_shares = products.groupBy("category").agg(
        F.sum("share").alias("category_share")
    )
    affinities = lookup_join(
        category_counts.join(totals, "customer_id"),
        category_shares,
        "category",
        spread_by="customer_id",
    )
    affinities = affinities.withColumn(
        "liking", col("in_category") / col("category_share")
    )
    candidates = union_by_name(
        [
            generate_candidates(affinities, "in_category", "category_rank", "category"),
            generate_candidates(totals, "bought", "overall_rank").withColumn(
                "liking", lit(0.0)
            ),
        ]
    )
    score = (
        col("share")
        * (prior_strength + col("liking"))
        / (prior_strength + col("bought"))
    )
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "product_id")
    return (
        union_by_name(
            [
                candidates.select("customer_id", "product_id", score.alias("score")),
                purchases.drop("category"),
            ]
        )
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"), bool_or(isnull("score")).alias("owned"))
        .filter("NOT owned")
        .select(
            "customer_id",
            row_number().over(rank_window).alias("position"),
            "product_id",
            "score",
        )
        .filter(col("position") <= top_k)
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each buyer's top ten unpurchased products, based on purchases before the cutoff."""
    recommendations = recommend(load(spark, data_dir, "silver_lines"), CUTOFF.date())
    return Layer.scratch(spark, "gold").publish(
        "product_recommendations", recommendations
    )
