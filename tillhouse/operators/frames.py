"""Helpers for sizing, repartitioning, combining and collecting DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Row

# Minimum input size that justifies the overhead of a separate task.
MIN_TASK_BYTES = 128 << 10


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for file sources is their size on disk."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def source_bytes(df: DataFrame) -> int:
    """Sum the estimated sizes of the sources of ``df``. A join's own estimate is the product of its input sizes."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition input that is too small to give each core a split. Use before expensive per-row work.

    Large and streaming inputs are returned unchanged to avoid a costly shuffle.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    size_bytes = estimated_bytes(df)
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // MIN_TASK_BYTES)
    has_enough_splits = (
        size_bytes
        >= num_cores
        * spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return (
        df
        if num_partitions < 2 or has_enough_splits
        else df.repartition(num_partitions)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small result to the driver. Raise ``ValueError`` rather than truncate if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"Expected at most {max_rows} {description}")
    return rows
