"""Skew-resistant running aggregates per key.

A plain window sends all rows of a key to a single task. Here the rows of a hot key are split into consecutive
buckets. Each bucket is partially aggregated, and the cumulative aggregate of all preceding buckets is prepended
to it as one extra row. Each window partition then spans only one bucket.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
)

from tillhouse.operators.frames import union_by_name
from tillhouse.operators.skew import hot_keys_of
from tillhouse.scratch import materialize
from tillhouse.session import create_literal_df

# monotonically_increasing_id() stores the row's position within its partition in this many low bits.
_POSITION_BITS = 33


@dataclass(frozen=True)
class AssociativeAggregate:
    """An aggregate whose partial results are merged with the same function: ``F.sum``, ``F.min`` or ``F.max``."""

    combine: Callable[[Column], Column]
    value: Column
    include_current: bool = True


def running(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
    **aggs: AssociativeAggregate
) -> DataFrame:
    """Add one column per aggregate with its running value for the key, or null where the window frame is empty.

    ``bucket`` must be non-decreasing when rows are sorted by ``order_by``. Non-hot keys use a plain window.
    """

    def build_running_cols(window: WindowSpec) -> dict[str, Column]:
        frames = {
            inclusive: window.rowsBetween(
                Window.unboundedPreceding, 0 if inclusive else -1
            )
            for inclusive in (True, False)
        }
        return {
            name: agg.combine(col(name)).over(frames[agg.include_current])
            for name, agg in aggs.items()
        }

    hot_keys = hot_keys_of(df, keys)
    values_df = df.withColumns({name: agg.value for name, agg in aggs.items()})
    if not hot_keys.hashes:
        return values_df.withColumns(
            build_running_cols(Window.partitionBy(*keys).orderBy(*order_by))
        )

    bucketed_df = values_df.withColumn("_bucket", when(hot_keys.marks(keys), bucket))
    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = (
        bucketed_df.filter(hot_keys.marks(keys))
        .groupBy(*keys, "_bucket")
        .agg(*(agg.combine(col(name)).alias(name) for name, agg in aggs.items()))
        .withColumns(
            {
                name: agg.combine(col(name)).over(preceding_buckets)
                for name, agg in aggs.items()
            }
        )
        .dropna(how="all", subset=list(aggs))
    )
    return (
        union_by_name(
            [
                bucketed_df.withColumn("_is_row", lit(True)),
                prefix_aggs.withColumn("_is_row", lit(False)),
            ]
        )
        .withColumns(
            build_running_cols(
                Window.partitionBy(*keys, "_bucket").orderBy("_is_row", *order_by)
            )
        )
        .filter("_is_row")
        .drop("_bucket", "_is_row")
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Add a global 1-based row number by ``order_by``, using a distributed sort instead of a single-partition window.

    Only the row count of each range partition is collected to the driver.
    """
    row_id = monotonically_increasing_id()
    sorted_df = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_place", row_id)
    )
    # The range bounds are sampled, so both uses below must read the same materialized copy.
    sorted_df = materialize(sorted_df, "sorted").withColumn(
        "_range", shiftright("_place", _POSITION_BITS)
    )
    partition_sizes = dict(sorted(sorted_df.groupBy("_range").count().collect()))
    offsets = zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
    offsets_df = create_literal_df(
        df.sparkSession, offsets, "_range bigint, _before bigint"
    )
    row_number = col("_before") + col("_place") % (1 << _POSITION_BITS) + 1
    return (
        sorted_df.join(offsets_df, "_range")
        .withColumn(output_col, row_number)
        .drop("_range", "_place", "_before")
    )
