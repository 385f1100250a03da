"""Distributed listing, checksumming and archiving of the files in a stage (a landing directory).

Spark's file sources skip empty files and names starting with ``_`` or ``.``. A stage must account for those,
so this module implements its own listing. File names are relative to the stage and never URL-encoded.
"""

import hashlib
import itertools
import math
import os
import posixpath
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, nullif, struct

from tillhouse.functions.text import matches_fully
from tillhouse.functions.times import epoch_micros
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.skew import lookup_join
from tillhouse.scratch import materialize, materialize_counted
from tillhouse.session import create_literal_df
from tillhouse.sources.files import resolve_filesystem
from tillhouse.sources.storage import qualify_path

LISTING_SCHEMA = "file_name string, size_bytes bigint, modified_ts timestamp_ntz"
# Maximum directories a task lists per starting directory. Unvisited ones are deferred to the next job.
FOLDERS_PER_WALK = 64
ENTRIES_PER_BATCH = 10_000
BYTES_PER_TASK = 64 << 20
# Opening a file takes about as long as reading this many bytes.
OPEN_COST_BYTES = 256 << 10
READ_BUFFER_BYTES = 8 << 20


@dataclass(frozen=True)
class Workload:
    """The estimated task count and largest file size for reading a file listing."""

    tasks: int
    largest_file: int

    @classmethod
    def of(cls, listing: DataFrame) -> "Workload":
        cost = F.sum(col("size_bytes") + OPEN_COST_BYTES)
        num_files, total_cost, max_size = listing.agg(
            count("*"), cost, F.max("size_bytes")
        ).first()
        parallelism = listing.sparkSession.sparkContext.defaultParallelism
        return cls(
            max(
                1,
                min(num_files, parallelism),
                math.ceil((total_cost or 0) / BYTES_PER_TASK),
            ),
            max_size or 0,
        )


def _iter_entries(
    filesystem: fs.FileSystem, directory: str
) -> Iterator[tuple[str, int | None, int | None]]:
    """Yield (name, size, mtime in microseconds) for each immediate child. Size and mtime are None for directories.

    Local listings are streamed. On other filesystems, Arrow returns all of a directory's entries at once.
    """
    if not isinstance(filesystem, fs.LocalFileSystem):
        for info in filesystem.get_file_info(
            fs.FileSelector(directory, allow_not_found=True)
        ):
            yield (
                (info.base_name, info.size, info.mtime_ns // 1000)
                if info.is_file
                else (info.base_name, None, None)
            )
    elif os.path.isdir(directory):
        for entry in os.scandir(directory):
            if entry.is_dir():
                yield entry.name, None, None
            elif (info := filesystem.get_file_info(entry.path)).is_file:
                yield entry.name, info.size, info.mtime_ns // 1000


def _walk(root: str, start: str) -> Iterator[tuple]:
    """Yield the files under ``start`` breadth-first, along with any directories deferred to later tasks."""
    filesystem, base_path = resolve_filesystem(root)
    directories = [start]
    for directory in directories:
        for name, size, mtime_micros in _iter_entries(
            filesystem, posixpath.join(base_path, directory).rstrip("/")
        ):
            if size is None and len(directories) < FOLDERS_PER_WALK:
                directories.append(posixpath.join(directory, name))
            else:
                yield root, posixpath.join(directory, name), size, mtime_micros


def _walk_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    start_dirs = (start for batch in batches for start in batch.to_pylist())
    entry_iter = (
        entry
        for start in start_dirs
        for entry in _walk(start["root"], start["file_name"])
    )
    while entries := list(itertools.islice(entry_iter, ENTRIES_PER_BATCH)):
        roots, names, sizes, mtimes = zip(*entries)
        columns = [
            pa.array(roots),
            pa.array(names),
            pa.array(sizes, pa.int64()),
            pa.array(mtimes, pa.timestamp("us")),
        ]
        yield pa.record_batch(
            columns, names=["root", "file_name", "size_bytes", "modified_ts"]
        )


def list_files_in_roots(
    spark: SparkSession, roots: Iterable[str], prefix: str = ""
) -> DataFrame:
    """Recursively list files under ``prefix`` in each root. ``file_name`` is relative to the ``root`` column."""
    start_dirs = [(qualify_path(spark, root), prefix.strip("/")) for root in roots]
    pending_dirs = create_literal_df(spark, start_dirs, "root string, file_name string")
    listings = []
    is_dir = isnull("size_bytes")
    while True:
        entries = pending_dirs.mapInArrow(
            _walk_in_task, f"root string, {LISTING_SCHEMA}"
        )
        entries, num_pending = materialize_counted(entries, "listing", is_dir)
        listings.append(entries.filter(~is_dir))
        if not num_pending:
            return union_by_name(listings)
        num_tasks = min(num_pending, spark.sparkContext.defaultParallelism)
        pending_dirs = (
            entries.filter(is_dir).select("root", "file_name").repartition(num_tasks)
        )


def list_files(spark: SparkSession, stage: str, prefix: str = "") -> DataFrame:
    """Recursively list the files currently under the directory ``prefix``, scanning subdirectories in parallel."""
    return list_files_in_roots(spark, [stage], prefix).drop("root")


def is_data_file(file_name: str = "file_name") -> Column:
    """Return a predicate excluding paths Spark treats as metadata (a file or directory name starting with . or _)."""
    return ~col(file_name).rlike(r"(^|/)(\.|_[^/=]*(/|$))")


def file_md5(filesystem: fs.FileSystem, path: str) -> str:
    digest = hashlib.md5(usedforsecurity=False)
    with filesystem.open_input_stream(path, compression=None) as stream:
        while chunk := stream.read_buffer(READ_BUFFER_BYTES):
            digest.update(chunk)
    return digest.hexdigest()


def with_content_key(listing: DataFrame, stage: str) -> DataFrame:
    """Add ``file_content_key``, the MD5 checksum of each file. Files are streamed and need not fit in memory."""
    stage = qualify_path(listing.sparkSession, stage)

    def add_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem(stage)
        for batch in batches:
            checksums = [
                file_md5(filesystem, f"{root}/{name}")
                for name in batch["file_name"].to_pylist()
            ]
            yield batch.append_column(
                "file_content_key", pa.array(checksums, pa.string())
            )

    schema = listing.withColumn("file_content_key", lit(None).cast("string")).schema
    return listing.repartition(Workload.of(listing).tasks, "file_name").mapInArrow(
        add_checksums, schema
    )


def describe_stage(
    spark: SparkSession, stage: str, prefix: str, pattern: str
) -> DataFrame:
    """Preview a load: return each file's size and checksum, whether it is ``selected``, and whether it is a duplicate.

    Among selected files with identical content, the oldest is the original, with ties broken by lowest file name.
    Duplicates reference the original in ``duplicate_of``.
    """
    listing = with_content_key(list_files(spark, stage, prefix), stage)
    files = materialize(
        listing.withColumn("selected", matches_fully("file_name", pattern)), "stage"
    )
    originals = (
        files.filter("selected")
        .groupBy("file_content_key", "selected")
        .agg(F.min(struct("modified_ts", "file_name"))["file_name"].alias("original"))
    )
    return lookup_join(
        files,
        originals,
        ["file_content_key", "selected"],
        "left",
        spread_by="file_name",
    ).select(*files.columns, nullif("original", "file_name").alias("duplicate_of"))


def _move_file_idempotently(
    filesystem: fs.FileSystem, source: str, target: str, listed_stat: tuple[int, int]
) -> None:
    """Move a file whose (size, mtime) still matches ``listed_stat``, unless a previous attempt already moved it."""
    source_info, target_info = filesystem.get_file_info([source, target])
    try:
        filesystem.create_dir(posixpath.dirname(target))
        if (
            source_info.is_file
            and (source_info.size, source_info.mtime_ns // 1000) != listed_stat
        ):
            if not target_info.is_file:
                filesystem.copy_file(source, target)
        elif target_info.is_file and file_md5(filesystem, source) != file_md5(
            filesystem, target
        ):
            raise FileExistsError(f"{target} is already archived with other content")
        else:
            filesystem.move(source, target)
    except FileNotFoundError:
        if not filesystem.get_file_info(target).is_file:
            raise


def move_files(listing: DataFrame, stage: str, new_name: Column) -> int:
    """Move each listed file to ``new_name`` within the stage and return the file count.

    Source files are only removed by renaming, so no data is lost, and a target with different content is never
    overwritten. A file modified since it was listed is copied instead and left in place to be reprocessed.
    The operation is idempotent: retrying the call, or any of its tasks, completes the pending moves.
    """
    stage = qualify_path(listing.sparkSession, stage)

    def apply_moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem(stage)
        for batch in batches:
            for row in batch.to_pylist():
                listed_stat = (row["size_bytes"], row["micros"])
                _move_file_idempotently(
                    filesystem,
                    f"{root}/{row['file_name']}",
                    f"{root}/{row['target']}",
                    listed_stat,
                )
            yield pa.record_batch({"moved": pa.array([batch.num_rows], pa.int64())})

    moves = listing.withColumns(
        {"target": new_name, "micros": epoch_micros("modified_ts")}
    )
    num_tasks = listing.sparkSession.sparkContext.defaultParallelism
    moves = moves.filter("target <> file_name").repartition(num_tasks, "file_name")
    return (
        moves.mapInArrow(apply_moves, "moved bigint").agg(F.sum("moved")).first()[0]
        or 0
    )
