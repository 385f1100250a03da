"""Helpers shared by the tests."""

import math
import os
import re
import tempfile
from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.functions.times import EPOCH, micros
from tillhouse.scratch import unique_name
from tillhouse.session import create_literal_df
from tillhouse.sources.schemas import SCHEMAS

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
}
# The tests run thousands of tiny jobs, which are too short to benefit from the JVM's optimizing compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def start_spark() -> SparkSession:
    """Start a local session, deliberately in a DST time zone: results must not depend on the session time zone."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="warehouse-"))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def _sort_key(row: Sequence) -> tuple:
    return [repr(cell) for cell in row if not isinstance(cell, float)], [
        c for c in row if isinstance(c, float)
    ]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates. Doubles are compared with a small tolerance."""
    actual = collect_sorted_rows(df)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows in place of {len(expected)}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    conn = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        conn.execute(f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'")
    return conn


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match DuckDB's result for ``sql`` on the tables in ``data_dir``."""
    with connect_duckdb(data_dir) as conn:
        expected = conn.sql(sql)
        actual_schema = [
            (name, DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
        ]
        expected_schema = list(zip(expected.columns, map(str, expected.types)))
        assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
        assert_rows(df, expected.fetchall())


def assert_plan_is_distributed(df: DataFrame) -> None:
    """Assert that the physical plan has no cross join, row-at-a-time Python UDF or unpartitioned window."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan), plan
    assert not re.search(
        r"Window [^\n]*\n[^\n]*Sort [^\n]*\n[^\n]*SinglePartition", plan
    ), plan


def table(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    """Create a DataFrame with a raw table's declared schema. Columns missing from a row are null."""
    schema = StructType.fromDDL(SCHEMAS[name])
    return create_literal_df(
        spark, [[row.get(column) for column in schema.names] for row in rows], schema
    )


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every raw table to ``data_dir`` as Parquet and return the path. Unspecified tables are empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(list(tables.get(name, [])), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def put_file(
    root: Path, name: str, content: str | bytes, modified_at: str = "2025-01-01"
) -> None:
    path = root / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    mtime_ns = 1000 * micros(at(modified_at) - EPOCH)
    os.utime(path, ns=(mtime_ns, mtime_ns))


def read_file_tree(root: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def fail_at(step: object) -> Callable[[object], None]:
    """Return a progress callback that raises an error at the given step or batch."""

    def on_progress(current_step: object) -> None:
        if current_step == step:
            raise RuntimeError("stopped by the test")

    return on_progress


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return the metrics for each of its Spark stages."""
    sc = spark.sparkContext
    tag = unique_name("measured")
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    status_store = jvm_sc.statusStore()
    metrics_by_stage = {}
    for job_id in jvm_sc.statusTracker().getJobIdsForTag(tag):
        num_completed = 0
        for stage_id in tracker.getJobInfo(job_id).stageIds:
            # In long sessions Spark evicts skipped stages first. Every executed stage must still be in the store.
            with suppress(Py4JJavaError):
                metrics_by_stage[stage_id] = status_store.lastStageAttempt(stage_id)
                num_completed += (
                    metrics_by_stage[stage_id].status().name() == "COMPLETE"
                )
        assert num_completed >= status_store.job(job_id).numCompletedStages()
    return list(metrics_by_stage.values())


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )
