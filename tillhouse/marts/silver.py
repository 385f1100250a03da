"""Bronze to silver: cleaned, typed and deduplicated customers, orders, lines, tickets and touches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    isnotnull,
    sort_array,
    transform,
    when,
)

from tillhouse.functions.casts import try_utc_time
from tillhouse.functions.items import attribute, scalar_text
from tillhouse.functions.money import MONEY
from tillhouse.functions.text import blank_to_null, cleaned, digits_only, trim_to_null
from tillhouse.functions.times import day_of
from tillhouse.operators.dedup import keep_latest
from tillhouse.operators.skew import repartition_unless_skewed, lookup_join
from tillhouse.sources.keyvalue import TICKET_KEYS, filter_readable_items
from tillhouse.sources.tables import read_table

REQUIRED_ORDER_COLUMNS = ["customer_id", "order_ts", "total_amount"]
REQUIRED_LINE_COLUMNS = ["product_id", "quantity", "unit_price"]
RATINGS = ["1", "2", "3", "4", "5"]


def clean_customers(customers: DataFrame) -> DataFrame:
    """Standardize each customer record. This transformation is idempotent."""
    return customers.select(
        "customer_id",
        trim_to_null("full_name").alias("full_name"),
        cleaned("email").alias("email"),
        digits_only("phone").alias("phone"),
        trim_to_null("postal_code").alias("postal_code"),
        cleaned("country").alias("country"),
        cleaned("segment").alias("segment"),
        "signup_date",
    )


def standardize_orders(
    orders: DataFrame, customers: DataFrame, how: str = "left"
) -> DataFrame:
    """Normalize order attributes and add the customer's segment and country, using join type ``how``."""
    customer_lookup = clean_customers(customers).select(
        "customer_id", "segment", "country"
    )
    return lookup_join(
        orders, customer_lookup, "customer_id", how, spread_by="order_id"
    ).select(
        "order_id",
        "customer_id",
        "order_ts",
        day_of("order_ts").alias("order_date"),
        "recorded_ts",
        *(
            cleaned(col_name).alias(col_name)
            for col_name in ("channel", "status", "ship_country")
        ),
        "total_amount",
        *(
            blank_to_null(col_name).alias(col_name)
            for col_name in ("device_id", "card_token")
        ),
        "chargeback",
        "segment",
        "country",
    )


def clean_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return standardized orders with a timestamp, amount and known customer, including refunds and all statuses."""
    return standardize_orders(
        orders.dropna(subset=REQUIRED_ORDER_COLUMNS), customers, "inner"
    )


def clean_lines(
    lines: DataFrame, silver_orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Return complete, deduplicated lines matching a silver order and a product, with reporting dimensions."""
    valid_lines = lines.dropna(subset=REQUIRED_LINE_COLUMNS)
    dimension_cols = ["order_date", "channel", "status", "segment", "country"]
    order_headers = silver_orders.select("order_id", "customer_id", *dimension_cols)
    categories = products.select("product_id", cleaned("category").alias("category"))
    deduped_lines = repartition_unless_skewed(valid_lines, "order_id").distinct()
    matched_lines = lookup_join(
        deduped_lines,
        categories,
        "product_id",
        spread_by="line_id",
        profile=valid_lines,
    )
    return lookup_join(
        matched_lines,
        order_headers,
        "order_id",
        spread_by="line_id",
        profile=valid_lines,
    ).select(
        "line_id",
        "order_id",
        "customer_id",
        "product_id",
        *dimension_cols,
        "category",
        "quantity",
        "unit_price",
        (col("quantity") * col("unit_price")).cast(MONEY).alias("amount"),
    )


def current_tickets(items: DataFrame) -> DataFrame:
    """Return each ticket's latest readable export as a typed row. Nulls are not filled from older versions."""
    raw_tickets = filter_readable_items(items).select(
        *TICKET_KEYS,
        *(
            attribute("attributes", name).alias(name)
            for name in ("status", "issue_type", "opened_at", "resolved_at")
        ),
        scalar_text("attributes", "rating").alias("rating"),
    )
    ticket_versions = raw_tickets.select(
        *TICKET_KEYS,
        "status",
        "issue_type",
        try_utc_time("opened_at").alias("opened_ts"),
        try_utc_time("resolved_at").alias("resolved_ts"),
        when(col("rating").isin(RATINGS), col("rating").try_cast("int")).alias(
            "rating"
        ),
    )
    return keep_latest(ticket_versions, ["ticket_id"], ["export_date"])


def flat_touches(touches: DataFrame) -> DataFrame:
    """Return distinct timestamped touches with ``context`` flattened and tags cleaned, deduplicated and sorted."""
    tags = sort_array(
        array_distinct(array_compact(transform("tags", lambda tag: cleaned(tag))))
    )
    return (
        touches.filter(isnotnull("touch_ts"))
        .select(
            "touch_id",
            "customer_id",
            "campaign",
            "channel",
            "touch_type",
            "touch_ts",
            "context.*",
            "tags",
        )
        .distinct()
        .withColumn("tags", coalesce(tags, array().cast("array<string>")))
    )


@dataclass(frozen=True)
class TableSpec:
    """A table's transformation function and its input tables, listed in argument order."""

    function: Callable[..., DataFrame]
    inputs: tuple[str, ...]

    def build(self, reader: Callable[[str], DataFrame]) -> DataFrame:
        return self.function(*map(reader, self.inputs))

    def with_inputs(self) -> set[str]:
        """Return all direct and transitive silver and bronze dependencies."""
        return set(self.inputs).union(
            *(SILVER[table].with_inputs() for table in self.inputs if table in SILVER)
        )

    def sources(self) -> set[str]:
        """Return the upstream bronze tables."""
        return self.with_inputs().difference(SILVER)


SILVER = {
    "silver_customers": TableSpec(clean_customers, ("shop_customers",)),
    "silver_orders": TableSpec(clean_orders, ("shop_orders", "shop_customers")),
    "silver_lines": TableSpec(
        clean_lines, ("order_lines", "silver_orders", "products")
    ),
    "silver_tickets": TableSpec(current_tickets, ("support_items",)),
    "silver_touches": TableSpec(flat_touches, ("campaign_touches",)),
}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table from ``data_dir``, or lazily build a silver table from its sources without persisting it."""
    if table not in SILVER:
        return read_table(spark, data_dir, table)
    return SILVER[table].build(lambda source: load(spark, data_dir, source))
