"""Working space under ``spark.checkpoint.dir``, the shared folder that outlives any executor."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, lit

from tillhouse.session import setting
from tillhouse.sources.storage import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_materialized: WeakKeyDictionary[DataFrame, tuple[TemporaryFolder, str]] = (
    WeakKeyDictionary()
)
_materialization_scope: ContextVar[list[DataFrame]] = ContextVar("temporary_results")
_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def _application_folder(spark: SparkSession) -> TemporaryFolder:
    """Get or create this application's scratch directory, which is deleted on exit."""
    with _lock:
        parent_dir = shared_folder(spark)
        key = (spark.sparkContext.applicationId, parent_dir)
        if key not in _application_folders:
            _application_folders[key] = TemporaryFolder(spark, parent_dir, "tillhouse")
        return _application_folders[key]


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's scratch directory."""
    return f"{_application_folder(spark).path}/{unique_name(prefix)}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to scratch storage as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss. Later reads benefit from column
    pruning, and the optimizer uses the actual size to decide whether a broadcast is safe.
    """
    folder = _application_folder(df.sparkSession)
    name = unique_name(prefix)
    df.write.parquet(f"{folder.path}/{name}")
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(
        f"{folder.path}/{name}"
    )
    _materialized[materialized_df] = folder, name
    _materialization_scope.get([]).append(materialized_df)
    return materialized_df


def materialize_counted(
    df: DataFrame, prefix: str, predicate: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows in the same pass. If ``predicate`` is given, count only matching rows."""
    observation = Observation()
    observed_df = df.observe(
        observation,
        count_if(lit(True) if predicate is None else predicate).alias("rows"),
    )
    return materialize(observed_df, prefix), observation.get["rows"]


def release(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if df in _materialized:
            folder, name = _materialized.pop(df)
            folder.discard(name)


@contextmanager
def temporary_results() -> Iterator[None]:
    """On exit, release the DataFrames this thread materialized in the block. Required for long-running streams."""
    token = _materialization_scope.set([])
    try:
        yield
    finally:
        release(*_materialization_scope.get())
        _materialization_scope.reset(token)


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each job, for chains of jobs that each materialize their result."""
    with setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        yield
