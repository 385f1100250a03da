"""Change detection between two full snapshots of a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    inline,
    isnull,
    lit,
    rpad,
    split_part,
    struct,
    when,
)

from tillhouse.functions.text import quoted


def _cast_to_string(value: Column, data_type: str) -> Column:
    """Cast to string, padding timestamps to six fractional digits because a plain cast drops trailing zeros."""
    text = value.cast("string")
    if not data_type.startswith("timestamp"):
        return text
    date_time, fraction = (split_part(text, lit("."), lit(part)) for part in (1, 2))
    return concat(date_time, lit("."), rpad(fraction, 6, "0"))


def snapshot_changes(
    old_snapshot: DataFrame, new_snapshot: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a column-level diff: ``keys``, ``column_name``, ``change``, and ``old_value``/``new_value`` as strings.

    An ``insert`` or ``delete`` lists every column of its row, and an ``update`` only the changed ones. Comparison is
    exact and null-safe, and a column missing from a snapshot is treated as null. Keys must be unique per snapshot.
    """
    old_df = old_snapshot.unionByName(new_snapshot.limit(0), allowMissingColumns=True)
    new_df = old_df.limit(0).unionByName(new_snapshot, allowMissingColumns=True)
    join_key = struct(*map(quoted, keys)).alias("key")
    joined = old_df.select(join_key, struct("*").alias("old")).join(
        new_df.select(join_key, struct("*").alias("new")), "key", "full"
    )
    change_type = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )

    def diff_column(name: str, data_type: str) -> Column:
        before = col("old")[name]
        after = col("new")[name]
        value_cols = _cast_to_string(before, data_type).alias(
            "old_value"
        ), _cast_to_string(after, data_type).alias("new_value")
        is_changed = (change_type != "update") | ~before.eqNullSafe(after)
        return when(
            is_changed,
            struct(
                lit(name).alias("column_name"), change_type.alias("change"), *value_cols
            ),
        )

    column_diffs = array_compact(
        array(*[diff_column(name, data_type) for name, data_type in old_df.dtypes])
    )
    return joined.filter("NOT old <=> new").select("key.*", inline(column_diffs))
