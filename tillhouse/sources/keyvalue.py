"""Readers for key-value table exports. Each item is a JSON object with type-tagged attributes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    to_json,
    trim,
    try_parse_json,
    try_variant_get,
)

from tillhouse.functions.items import (
    allow_duplicate_keys,
    attribute,
    is_valid_item,
    parse_item,
    scalar_text,
)
from tillhouse.operators.frames import ensure_min_parallelism
from tillhouse.sources.storage import Folder
from tillhouse.sources.tables import read_with_inferred_schema

TICKET_KEYS = {"ticket_id": "bigint", "customer_id": "bigint", "export_date": "date"}
TICKET_TEXT_ATTRIBUTES = [
    "opened_at",
    "resolved_at",
    "status",
    "issue_type",
    "description",
    "rating",
]


def read_item_export(
    spark: SparkSession, path: str, keys: Mapping[str, str]
) -> DataFrame:
    """Read export files of ``{"Item": {...}}`` lines into typed key columns and an ``item`` JSON string.

    ``keys`` maps attribute names to data types. Malformed lines keep their raw text and have null keys.
    """
    item_json = to_json(try_variant_get(try_parse_json("value"), "$.Item", "variant"))
    lines = spark.read.text(path).filter(trim("value") != "")
    items = parse_items(lines.select(coalesce(item_json, "value").alias("item")))
    key_columns = {
        name: scalar_text("attributes", name).try_cast(data_type)
        for name, data_type in keys.items()
    }
    return items.withColumns(key_columns).drop("attributes")


def read_support_items(spark: SparkSession, source: str) -> DataFrame:
    """Read the export directory ``<source>/support_items`` if it exists, otherwise the Parquet table."""
    export_dir = Folder(spark, f"{source}/support_items")
    if export_dir.exists():
        return read_item_export(spark, export_dir.path, TICKET_KEYS).select(
            *TICKET_KEYS, "item"
        )
    return read_with_inferred_schema(spark, source, "support_items")


def parse_items(items: DataFrame) -> DataFrame:
    """Parse ``item`` into the variant column ``attributes``, keeping the last value of any duplicate JSON key."""
    allow_duplicate_keys(items.sparkSession)
    # Use a generator to parse each item once; predicate pushdown would copy a projection into every filter.
    return ensure_min_parallelism(items).withColumn(
        "attributes", explode(array(parse_item("item")))
    )


def filter_readable_items(items: DataFrame) -> DataFrame:
    """Return the rows whose ``item`` is a valid JSON object, parsed into the variant column ``attributes``."""
    return parse_items(items).filter(is_valid_item("attributes"))


def unwrap_support_items(items: DataFrame) -> DataFrame:
    """Flatten the known support item attributes into raw, uncleaned columns and add a ``readable`` flag.

    ``item`` is retained because it holds the remaining attributes and the type tags that the silver layer needs.
    """
    return parse_items(items).select(
        *TICKET_KEYS,
        *(
            scalar_text("attributes", name).alias(name)
            for name in TICKET_TEXT_ATTRIBUTES
        ),
        attribute("attributes", "escalated", "BOOL", "boolean").alias("escalated"),
        attribute("attributes", "tags", "SS", "array<string>").alias("tags"),
        attribute("attributes", "contact.channel").alias("contact_channel"),
        "item",
        is_valid_item("attributes").alias("readable"),
    )
