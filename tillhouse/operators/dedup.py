"""Deduplication that keeps the latest version of each record."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    floor,
    pmod,
    row_number,
    xxhash64,
)

from tillhouse.operators.frames import collect_bounded
from tillhouse.operators.skew import find_hot_keys
from tillhouse.session import create_literal_df

ROWS_PER_PART = 200_000
# Groups up to this fraction of ROWS_PER_PART are never split, so each is written as a single file.
SMALL_GROUP_SHARE = 0.125
MAX_GROUPS = 1_000_000


def keep_latest(
    df: DataFrame, keys: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``recency_cols``. Null keys are grouped together.

    Spark also applies the rank limit before the shuffle, so each task shuffles at most one row per key.
    """
    newest_first = Window.partitionBy(*keys).orderBy(*map(desc, recency_cols))
    return (
        df.withColumn("_rank", row_number().over(newest_first))
        .filter("_rank = 1")
        .drop("_rank")
    )


def repartition_for_dedup(
    df: DataFrame,
    keys: Sequence[str],
    recency_cols: Sequence[str],
    group_col: str,
    part: str,
) -> DataFrame:
    """Repartition ``df`` by ``group_col``, a low-cardinality column in ``keys`` such as a date.

    ``keep_latest`` over the keys and the added partition id column ``part`` then needs no shuffle and keeps groups
    co-located. Groups are assigned contiguous ranges, which are split by key hash into evenly sized partitions, one
    per task; hash partitioning by group could put several large groups in the same partition. Hot keys with too
    many versions for one partition are deduplicated first.
    """
    spark = df.sparkSession
    group_hash = xxhash64(group_col)
    group_sizes = dict(
        sorted(
            collect_bounded(
                df.groupBy(group_hash).count(), MAX_GROUPS, f"values of {group_col}"
            )
        )
    )
    total_rows = sum(group_sizes.values())
    max_group_size = max(group_sizes.values(), default=0)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_rows / ROWS_PER_PART)
    )
    if (
        max_group_size > ROWS_PER_PART
        and (hot_keys := find_hot_keys(df, keys, ROWS_PER_PART, num_partitions)).hashes
    ):
        df = df.filter(~hot_keys.marks(keys)).union(
            keep_latest(df.filter(hot_keys.marks(keys)), keys, recency_cols)
        )
    range_widths = [
        size if size > SMALL_GROUP_SHARE * ROWS_PER_PART else 1
        for size in group_sizes.values()
    ]
    group_ranges = zip(
        group_sizes, accumulate(group_sizes.values(), initial=0), range_widths
    )
    ranges_df = broadcast(
        create_literal_df(
            spark, group_ranges, "_group bigint, _start bigint, _width bigint"
        )
    )
    position = col("_start") + pmod(xxhash64(*keys), col("_width"))
    partition_id = floor(position / (total_rows // num_partitions + 1)).cast("int")
    assigned_df = (
        df.join(ranges_df, group_hash == col("_group"), "left")
        .withColumn(part, partition_id)
        .drop(*ranges_df.columns)
    )
    return assigned_df.repartitionById(num_partitions, part)
