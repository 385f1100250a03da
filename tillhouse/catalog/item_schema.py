"""Schema discovery and schema drift detection for schemaless key-value items."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    concat_ws,
    count,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    sort_array,
    when,
)

from tillhouse.functions.items import tagged_attributes
from tillhouse.functions.times import month_of
from tillhouse.operators.frames import union_by_name
from tillhouse.scratch import materialize, materialize_counted
from tillhouse.session import create_literal_df
from tillhouse.sources.keyvalue import filter_readable_items
from tillhouse.sources.tables import read_table

ITEM_KEY = ["ticket_id", "export_date"]


def _explode_attribute_level(parents: DataFrame, nested: bool) -> DataFrame:
    """Explode one level of ``attributes``, keeping the contents of nested maps in that column for the next pass."""
    parent_path = col("attribute_path") if nested else lit(None).cast("string")
    return parents.select(
        *ITEM_KEY,
        parent_path.alias("parent"),
        inline(tagged_attributes("attributes", nested)),
    ).select(
        *ITEM_KEY,
        concat_ws(".", "parent", "name").alias("attribute_path"),
        col("tag").alias("type_tag"),
        when(col("tag") == "M", col("value")).alias("attributes"),
    )


def compute_attribute_usage(items: DataFrame) -> DataFrame:
    """Return the item version count and the first and last export dates for each attribute path and type tag.

    Nested maps are flattened one level per pass, and each pass reads only the maps found by the previous one.
    """
    parents, levels = filter_readable_items(items), []
    while True:
        exploded = _explode_attribute_level(parents, nested=bool(levels))
        level, map_count = materialize_counted(
            exploded, "attributes", isnotnull("attributes")
        )
        levels.append(level.drop("attributes"))
        if not map_count:
            break
        parents = level.filter(col("type_tag") == "M")
    return (
        union_by_name(levels)
        .distinct()
        .groupBy("attribute_path", "type_tag")
        .agg(
            count("*").alias("item_count"),
            F.min("export_date").alias("first_export"),
            F.max("export_date").alias("last_export"),
        )
    )


def detect_monthly_drift(items: DataFrame) -> DataFrame:
    """Return the top-level attributes that were added, removed or retyped since the previous month with items."""
    attributes = filter_readable_items(items).select(
        month_of("export_date").alias("month"),
        inline_outer(tagged_attributes("attributes")),
    )
    # Keep items without a usable attribute under a null name, so that their month is still compared.
    schemas = attributes.groupBy(
        "month", when(col("tag") != "NULL", col("name")).alias("attribute")
    ).agg(array_join(sort_array(collect_set("tag")), ",").alias("tags"))
    schemas = materialize(schemas, "monthly_schemas")
    months = sorted(schemas.agg(collect_set("month")).first()[0])
    month_pairs = create_literal_df(
        items.sparkSession, pairwise(months), "before date, month date"
    )
    valid_attributes = schemas.filter(isnotnull("attribute"))
    previous = valid_attributes.toDF("before", "attribute", "old_tags").join(
        month_pairs, "before"
    )
    current = valid_attributes.toDF("month", "attribute", "new_tags").join(
        month_pairs, "month", "left_semi"
    )
    change_type = (
        when(isnull("old_tags"), "added")
        .when(isnull("new_tags"), "removed")
        .otherwise("retyped")
    )
    return (
        previous.join(current, ["month", "attribute"], "full_outer")
        .filter(~col("old_tags").eqNullSafe(col("new_tags")))
        .select(
            "month", "attribute", change_type.alias("change"), "old_tags", "new_tags"
        )
    )


def schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all support item attributes, including nested ones, with their types and first and last export dates."""
    return compute_attribute_usage(read_table(spark, data_dir, "support_items"))


def item_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month schema changes in the support export."""
    return detect_monthly_drift(read_table(spark, data_dir, "support_items"))
