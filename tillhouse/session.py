"""SparkSession setup for the CLI, and general-purpose session helpers."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")
R = TypeVar("R")

MAX_CONCURRENT_JOBS = 8

# These settings only tune execution; they do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "tillhouse") -> SparkSession:
    """Get or create a session and apply the recommended settings that the cluster has not configured."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    cluster_conf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_SETTINGS.items():
        if not cluster_conf.contains(key):
            spark.conf.set(key, value)
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring the previous value on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def limit_split_size(spark: SparkSession, max_bytes: int) -> AbstractContextManager:
    """Temporarily cap the size of each file scan partition at ``max_bytes``."""
    is_lower = (
        max_bytes < spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return (
        setting(spark, "spark.sql.files.maxPartitionBytes", str(max_bytes))
        if is_lower
        else nullcontext()
    )


def ensure_min_shuffle_partitions(
    spark: SparkSession, min_partitions: int
) -> AbstractContextManager:
    """Temporarily raise the shuffle partition count to at least ``min_partitions``."""
    key = "spark.sql.shuffle.partitions"
    return (
        setting(spark, key, str(min_partitions))
        if min_partitions > int(spark.conf.get(key))
        else nullcontext()
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run an independent Spark action per item concurrently, so small jobs don't leave executors idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a small set of metadata rows, with exact size statistics for the optimizer."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
