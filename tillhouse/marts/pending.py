"""Identify bronze rows that cannot be loaded into silver yet because they reference late-arriving records."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, when

from tillhouse.marts.silver import REQUIRED_LINE_COLUMNS, REQUIRED_ORDER_COLUMNS
from tillhouse.operators.skew import lookup_join

LOADED = "loaded"
WAITING = "waiting"
REJECTED = "rejected"


def _any_null(columns: Collection[str]) -> Column:
    return expr(" OR ".join(f"{column} IS NULL" for column in columns))


def _join_lookup_flag(
    df: DataFrame, keys: DataFrame, spread_by: str, profile: DataFrame | None = None
) -> DataFrame:
    """Left join ``keys`` on its first column to add its second column as a flag, which is null for unmatched rows."""
    return lookup_join(
        df, keys, keys.columns[0], "left", spread_by=spread_by, profile=profile
    )


def with_order_state(
    orders: DataFrame,
    customers: DataFrame,
    complete_tables: Collection[str] = (),
    profile: DataFrame | None = None,
) -> DataFrame:
    """Add each order's load ``state``. An unmatched order waits unless the customer table is in ``complete_tables``.

    If given, ``profile`` is used instead of ``orders`` for hot key detection, as in ``lookup_join``.
    """
    flagged = _join_lookup_flag(
        orders,
        customers.selectExpr("customer_id", "true AS has_customer"),
        "order_id",
        profile,
    )
    unmatched_state = REJECTED if "shop_customers" in complete_tables else WAITING
    state = when(_any_null(REQUIRED_ORDER_COLUMNS), REJECTED).when(
        col("has_customer"), LOADED
    )
    return flagged.select(
        *orders.columns, state.otherwise(unmatched_state).alias("state")
    )


def with_line_state(
    lines: DataFrame,
    loaded_orders: DataFrame,
    rejected_orders: DataFrame,
    products: DataFrame,
    complete_tables: Collection[str] = (),
    profile: DataFrame | None = None,
) -> DataFrame:
    """Add each line's load ``state``. A line is only validated once its order has been loaded or rejected."""
    orders = loaded_orders.selectExpr("order_id", "true AS order_loaded").union(
        rejected_orders.selectExpr("order_id", "false")
    )
    profile = lines if profile is None else profile
    flagged = _join_lookup_flag(lines, orders, "line_id", profile)
    flagged = _join_lookup_flag(
        flagged,
        products.selectExpr("product_id", "true AS has_product"),
        "line_id",
        profile,
    )
    state = (
        when(isnull("order_loaded"), WAITING)
        .when(~col("order_loaded") | _any_null(REQUIRED_LINE_COLUMNS), REJECTED)
        .when(col("has_product"), LOADED)
        .otherwise(REJECTED if "products" in complete_tables else WAITING)
    )
    return flagged.select(*lines.columns, state.alias("state"))
