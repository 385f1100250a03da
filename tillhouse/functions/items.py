"""Parsing of key-value items: JSON objects with type-tagged attributes, like ``{"rating":{"N":"4"}}``."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat,
    isnotnull,
    lit,
    map_entries,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
)

_END_SENTINEL = "tillhouse_end_of_item"
_MEMBERS_TYPE = "map<string,variant>"
_ITEM_PATH = "$[0]"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate object keys, as JSON does. Spark reads this setting at execution time, so it is left enabled."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_item(text: Column | str) -> Column:
    """Parse JSON into a variant for the functions below. Validate the result with ``is_valid_item`` before use.

    Spark's parser ignores anything after the first JSON value. To detect trailing content, the text is wrapped in
    an array and followed by a sentinel, which is the second element only if the text was exactly one value.
    """
    return try_parse_json(concat(lit("["), text, lit(f',{{"{_END_SENTINEL}":true}}]')))


def is_valid_item(item: Column | str) -> Column:
    """Check whether the input to ``parse_item`` was exactly one complete JSON object."""
    has_sentinel = isnotnull(try_variant_get(item, f"$[1].{_END_SENTINEL}", "boolean"))
    return has_sentinel & isnotnull(try_variant_get(item, _ITEM_PATH, "struct<>"))


def attribute(
    item: Column | str, path: str, tag: str = "S", data_type: str = "string"
) -> Column:
    """The value of an attribute if it carries ``tag``. ``contact.channel`` looks inside an M value."""
    return try_variant_get(
        item, f"{_ITEM_PATH}.{path.replace('.', '.M.')}.{tag}", data_type
    )


def scalar_text(item: Column | str, path: str) -> Column:
    """Extract a string (S) or number (N) attribute as a string."""
    return coalesce(attribute(item, path, "S"), attribute(item, path, "N"))


def tagged_attributes(variant: Column | str, nested: bool = False) -> Column:
    """Return the attributes of an item, or of a ``nested`` map (M), as an array of (name, tag, value) structs.

    Attributes that do not have exactly one type tag are dropped.
    """
    attributes = transform(
        map_entries(
            try_variant_get(variant, "$" if nested else _ITEM_PATH, _MEMBERS_TYPE)
        ),
        lambda entry: struct(
            entry["key"].alias("name"),
            map_entries(try_variant_get(entry["value"], "$", _MEMBERS_TYPE)).alias(
                "tags"
            ),
        ),
    )
    return transform(
        F.filter(attributes, lambda attr: array_size(attr["tags"]) == 1),
        lambda attr: struct(
            attr["name"].alias("name"),
            attr["tags"][0]["key"].alias("tag"),
            attr["tags"][0]["value"].alias("value"),
        ),
    )
