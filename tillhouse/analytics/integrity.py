"""Referential integrity and reconciliation checks across separately ingested service tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillhouse.functions.money import MONEY, money_sum
from tillhouse.operators.frames import union_by_name
from tillhouse.sources.tables import read_table

# (child table, column, parent table); the column has the same name in both.
FOREIGN_KEYS = [
    ("logins", "customer_id", "shop_customers"),
    ("shop_orders", "customer_id", "shop_customers"),
    ("support_items", "customer_id", "shop_customers"),
    ("campaign_touches", "customer_id", "shop_customers"),
    ("order_lines", "order_id", "shop_orders"),
    ("order_lines", "product_id", "products"),
    ("price_changes", "product_id", "products"),
]


def audit_foreign_key(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return one row with the child table's counts of total rows, null-key rows, orphan rows and orphan keys.

    The child table is pre-aggregated by key, so a hot key contributes only one row to the join.
    """
    key_counts = (
        child.groupBy(key)
        .count()
        .join(parent.select(key, lit(True).alias("known")), key, "left")
    )
    is_orphan = isnotnull(key) & isnull("known")

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    return key_counts.agg(
        count_rows_where(lit(True)).alias("row_count"),
        count_rows_where(isnull(key)).alias("null_rows"),
        count_rows_where(is_orphan).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
    )


def bronze_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned values for each cross-service foreign key, as a check before building silver."""
    return union_by_name(
        audit_foreign_key(
            read_table(spark, data_dir, child), read_table(spark, data_dir, parent), key
        ).select(
            lit(child).alias("child_table"),
            lit(key).alias("child_column"),
            lit(parent).alias("parent_table"),
            "*",
        )
        for child, key, parent in FOREIGN_KEYS
    )


def reconcile_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per order ID whose header and lines do not reconcile, with the first applicable ``finding``."""
    amount = col("quantity") * col("unit_price")
    line_totals = (
        lines.select("line_id", "order_id", "quantity", "unit_price")
        .distinct()
        .groupBy("order_id")
        .agg(
            count("*").alias("line_count"),
            money_sum(amount).alias("line_total"),
            count(amount).alias("priced"),
        )
    )
    difference = (col("total_amount") - col("line_total")).cast(MONEY)
    finding = (
        when(isnull("has_header"), "no_order")
        .when(isnull("line_count"), "no_lines")
        .when(
            isnull("total_amount") | (col("priced") < col("line_count")), "incomplete"
        )
        .when(difference != 0, "mismatch")
    )
    return (
        orders.select("order_id", "total_amount", lit(True).alias("has_header"))
        .join(line_totals, "order_id", "full_outer")
        .select(
            "order_id",
            finding.alias("finding"),
            coalesce("line_count", lit(0)).alias("line_count"),
            "total_amount",
            "line_total",
            difference.alias("difference"),
        )
        .filter(isnotnull("finding"))
    )


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders whose total does not match their lines, orders without lines and orphaned lines."""
    return reconcile_orders(
        read_table(spark, data_dir, "shop_orders"),
        read_table(spark, data_dir, "order_lines"),
    )
