"""Exact order statistics per group, without shuffling a whole group to a single partition."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    call_function,
    col,
    count,
    floor,
    lit,
    log1p,
    shiftright,
    signum,
    when,
)

from tillhouse.operators.frames import union_by_name

# Log-scale bucket resolution. Values that differ by less than about one part in this many may share a sort task.
BUCKETS_PER_MAGNITUDE = 512


def value_positions(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct non-null numeric value, with its position range in the sorted group.

    ``first_position`` and ``last_position`` are 1-based and count duplicates; ``group_size`` is the number of
    values. Duplicates are aggregated before the shuffle, and the distinct values are sorted within narrow buckets.
    Each bucket gets one extra offset row holding the number of values in all preceding buckets.
    """
    numeric_value = col(value_col).cast("double")
    bucket = floor(
        signum(numeric_value) * log1p(F.abs(numeric_value)) * BUCKETS_PER_MAGNITUDE
    )
    value_counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_count"))
        .withColumn("_band", bucket)
    )
    group_window = Window.partitionBy(*keys)
    bucket_offsets = (
        value_counts.groupBy(*keys, "_band")
        .agg(F.sum("_count").alias("_count"))
        .select(
            *keys,
            "_band",
            (F.sum("_count").over(group_window.orderBy("_band")) - col("_count")).alias(
                "_count"
            ),
            F.sum("_count").over(group_window).alias("group_size"),
        )
    )
    bucket_window = Window.partitionBy(*keys, "_band").orderBy(
        asc_nulls_first(value_col)
    )
    last_position = F.sum("_count").over(bucket_window)
    return (
        union_by_name([value_counts, bucket_offsets])
        .select(
            *keys,
            value_col,
            (last_position - col("_count") + 1).alias("first_position"),
            last_position.alias("last_position"),
            F.max("group_size").over(bucket_window).alias("group_size"),
        )
        .filter(col(value_col).isNotNull())
    )


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    **position_fns: Callable[[Column], Column]
) -> DataFrame:
    """Return each group's ``group_size`` and its values at the named positions, given as functions of that size."""

    def value_at(position_fn: Callable[[Column], Column]) -> Column:
        in_range = position_fn(col("group_size")).between(
            col("first_position"), col("last_position")
        )
        return F.max(when(in_range, col(value_col)))

    stat_cols = [
        value_at(position_fn).alias(name) for name, position_fn in position_fns.items()
    ]
    return (
        value_positions(df, keys, value_col)
        .groupBy(*keys)
        .agg(F.max("group_size").alias("group_size"), *stat_cols)
    )


def nearest_rank(percentile: int) -> Callable[[Column], Column]:
    """Return the nearest-rank position function, ``ceil(size * percentile / 100)`` in integer arithmetic."""
    return lambda size: call_function("div", size * percentile + 99, lit(100))


def upper_middle(size: Column) -> Column:
    """Return the upper median position. The median is the mean of the values here and at ``nearest_rank(50)``."""
    return shiftright(size, 1) + 1
