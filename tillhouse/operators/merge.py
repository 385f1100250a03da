"""Upserting one DataFrame into another."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, max_by, min_by, struct, when

from tillhouse.functions.text import quoted


def merge_condition(keys: Sequence[str]) -> Column:
    """Build the join condition between the ``old`` and ``new`` aliases. As in SQL, null keys never match."""
    return expr(" AND ".join(f"old.{key} = new.{key}" for key in map(quoted, keys)))


def _joined(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    overwrite: Sequence[str],
    how: str,
) -> DataFrame:
    old_df = target.selectExpr("*", "true AS _present").alias("old")
    new_df = source.selectExpr("*", "true AS _present").alias("new")

    def build_merge_expr(column: str) -> str:
        preferred, fallback = ("new", "old") if column in overwrite else ("old", "new")
        quoted_name = quoted(column)
        return f"if({preferred}._present, {preferred}.{quoted_name}, {fallback}.{quoted_name}) AS {quoted_name}"

    return old_df.join(new_df, merge_condition(keys), how).selectExpr(
        *map(build_merge_expr, target.columns)
    )


def upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], overwrite: Sequence[str]
) -> DataFrame:
    """Return the result of a SQL-style merge of ``source`` into ``target``, using a single join.

    Matched source rows update only the ``overwrite`` columns, even when the new value is null.
    Unmatched source rows are inserted, and no target rows are deleted.
    ``source`` must have the target's columns and at most one row per non-null key.
    """
    return _joined(target, source, keys, overwrite, "full_outer")


def updated_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str], overwrite: Sequence[str]
) -> DataFrame:
    """Return only the rows that ``upsert`` would update, with their updated values."""
    return _joined(target, source, keys, overwrite, "inner")


def inserted_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return only the rows that ``upsert`` would insert."""
    return source.join(target, list(keys), "left_anti").select(target.columns)


def replay_upserts(
    changes: DataFrame, keys: Sequence[str], overwrite: Sequence[str], batch_col: str
) -> DataFrame:
    """Return the result of upserting each batch in ascending ``batch_col`` order, using a single aggregation.

    Each key takes its ``overwrite`` columns from the last batch it appears in and all other columns from the first.
    """
    insert_only_cols = [
        name for name in changes.columns if name not in {*keys, *overwrite}
    ]
    null_key_batch = when(
        expr(" OR ".join(f"{quoted(key)} IS NULL" for key in keys)), col(batch_col)
    )
    return (
        changes.groupBy(*keys, null_key_batch.alias("_unmatched"))
        .agg(
            min_by(struct(*insert_only_cols), batch_col).alias("_first"),
            max_by(struct(*overwrite), batch_col).alias("_last"),
        )
        .select(*keys, "_first.*", "_last.*")
        .select(changes.columns)
    )
