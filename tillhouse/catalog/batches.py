"""Catalog tables that are appended to or updated in batches.

Each batch writes a new Parquet folder named after the batch. Its partitions are added to the external table
``<name>_batches``, and the view ``<name>`` is then switched to the active partitions in a single statement, so SQL
readers never see a partial batch. A table supports one writer at a time, and files are never deleted.
"""

import math
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillhouse.catalog.partitions import (
    MAX_PARTITIONS,
    add_partitions,
    list_registered_partitions,
)
from tillhouse.catalog.registry import Layer, ensure_database
from tillhouse.functions.text import sanitize_name, quoted, sql_text
from tillhouse.functions.times import day_of, floor_to
from tillhouse.operators.bloom import mark_possible_matches
from tillhouse.operators.dedup import ROWS_PER_PART
from tillhouse.operators.frames import collect_bounded, union_by_name
from tillhouse.scratch import materialize, release, unique_name
from tillhouse.session import (
    create_literal_df,
    setting,
    ensure_min_shuffle_partitions,
    limit_split_size,
)
from tillhouse.sources.files import without_wildcards
from tillhouse.sources.storage import Folder

# A slice that spans this many batches is compacted by the next batch, to limit the number of files per read.
MAX_BATCHES_PER_SLICE = 64
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# A merge task keeps one output file open per slice, and only falls back to sorting when it reaches this limit.
MAX_OPEN_FILES = 16
# Cap the input split size of merge tasks, since rows are many times larger in memory than on disk.
MAX_SPLIT_BYTES = 32 << 20


@dataclass(frozen=True)
class Slicing:
    """The name and non-null value expression of the partition column that divides a table into slices."""

    name: str
    value: Column

    @classmethod
    def by_days(cls, time_col: Column | str, days: int = 1) -> "Slicing":
        first_day = date_from_unix_date(floor_to(unix_date(day_of(time_col)), days))
        return cls(f"days_{days}", coalesce(first_day.cast("string"), lit("undated")))

    @classmethod
    def by_hash(cls, key: Column | str, num_buckets: int) -> "Slicing":
        return cls(f"bucket_{num_buckets}", pmod(xxhash64(key), lit(num_buckets)))

    def then(self, secondary: "Slicing") -> "Slicing":
        return Slicing(
            f"{self.name}_{secondary.name}", concat_ws("_", self.value, secondary.value)
        )


class Partition(NamedTuple):
    """One batch's data for one slice. If ``replaces`` is "true", it supersedes the slice's earlier partitions."""

    batch: str
    replaces: str
    slice: str


class BatchTable:
    """A batch-written table in a layer. Opening it registers any completed batches missing from the catalog."""

    def __init__(
        self,
        spark: SparkSession,
        layer: Layer,
        name: str,
        schema: str | StructType,
        slicing: Slicing,
    ):
        self.spark = spark
        self.name = layer.name(name)
        self._partitioned = layer.name(f"{name}_batches")
        self._schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self._root = Folder(spark, f"{layer.path}/{name}")
        self._slicing = slicing
        self._columns = ["batch", "replaces", slicing.name]
        columns_ddl = StructType(
            [field for field in self._schema if field.name != slicing.name]
        ).toDDL()
        ensure_database(spark, layer.database, layer.path)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._partitioned} ({columns_ddl}) USING parquet "
            f"PARTITIONED BY (batch string, replaces string, {slicing.name} string) "
            f"LOCATION {sql_text(self._root.path)}"
        )
        self._current: dict[str, list[Partition]] = {}
        self._note(
            map(
                self._partition_at, list_registered_partitions(spark, self._partitioned)
            )
        )
        self._batches = [
            name.removeprefix("batch=")
            for name in self._root.names()
            if name.startswith("batch=")
        ]
        last_registered = max(
            (history[-1].batch for history in self._current.values()), default=""
        )
        self._publish(
            [
                batch
                for batch in self._batches
                if batch > last_registered and self._is_finished(batch)
            ]
        )

    def _is_finished(self, batch: str) -> bool:
        return self._root.exists(f"batch={batch}/_SUCCESS")

    def _sub_path(self, partition: Partition) -> str:
        return "/".join(
            f"{column}={value}" for column, value in zip(self._columns, partition)
        )

    def _partition_at(self, sub_path: str) -> Partition:
        columns, values = zip(*(segment.split("=") for segment in sub_path.split("/")))
        if list(columns) != self._columns:
            raise ValueError(
                f"{self.name} is sliced by {columns[-1]}, not by {self._slicing.name}"
            )
        return Partition(*values)

    def _note(self, partitions: Iterable[Partition]) -> None:
        for partition in sorted(partitions):
            history = (
                []
                if partition.replaces == "true"
                else self._current.get(partition.slice, [])
            )
            self._current[partition.slice] = [*history, partition]

    def _publish(self, batches: Sequence[str]) -> None:
        parents = [
            f"batch={batch}/replaces={replaces}"
            for batch in batches
            for replaces in ("false", "true")
        ]
        sub_paths = [
            f"{parent}/{name}"
            for parent in parents
            for name in self._root.names(parent)
        ]
        partitions = list(map(self._partition_at, sub_paths))
        add_partitions(
            self.spark,
            self._partitioned,
            {path: f"{self._root.path}/{path}" for path in sub_paths},
        )
        self._note(partitions)

        latest_batch = max(
            (history[-1].batch for history in self._current.values()), default=""
        )
        overwrites = [
            history[0]
            for history in self._current.values()
            if history[0].replaces == "true"
        ]
        min_batches = (
            ", ".join(
                f"{sql_text(part.slice)}, {sql_text(part.batch)}" for part in overwrites
            )
            or "'', ''"
        )
        columns = (
            f"CAST({quoted(field.name)} AS {field.dataType.simpleString()})"
            for field in self._schema
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} AS SELECT {', '.join(columns)} FROM {self._partitioned} "
            f"WHERE batch <= '{latest_batch}' AND batch >= coalesce(map({min_batches})[{self._slicing.name}], '')"
        )

    def has(self, label: str) -> bool:
        """Return whether a batch with this label has been fully written."""
        return any(
            self._is_finished(batch)
            for batch in self._batches
            if batch.split("-")[1] == sanitize_name(label)
        )

    def slices(self) -> list[str]:
        return sorted(self._current)

    def slices_since(self, label: str) -> list[str]:
        """Return the slices written by the batch with this label or by any later batch."""
        start_batch = next(
            batch
            for batch in self._batches
            if batch.split("-")[1] == sanitize_name(label)
        )
        return [
            name
            for name in self.slices()
            if self._current[name][-1].batch >= start_batch
        ]

    def slices_of(self, df: DataFrame) -> list[str]:
        """Return the existing slices that the rows of ``df`` map to."""
        return list(self._rows_per_slice(df))

    def _rows_per_slice(self, df: DataFrame) -> dict[str, int]:
        if not self._current:
            return {}
        counts = collect_bounded(
            df.groupBy(self._slicing.value.cast("string")).count(),
            MAX_PARTITIONS,
            "slices",
        )
        return {name: count for name, count in counts if name in self._current}

    def folders(self, slices: Iterable[str] | None = None) -> list[str]:
        active = (
            self._current.get(name, [])
            for name in (self.slices() if slices is None else slices)
        )
        return [
            f"{self._root.path}/{self._sub_path(partition)}"
            for partitions in active
            for partition in partitions
        ]

    def obsolete_folders(self) -> list[str]:
        """Return the partition folders superseded by later batches, for use by a retention job."""
        registered = {
            f"{self._root.path}/{path}"
            for path in list_registered_partitions(self.spark, self._partitioned)
        }
        return sorted(registered.difference(self.folders()))

    def read(self, slices: Iterable[str] | None = None) -> DataFrame:
        """Return a snapshot of the given slices (all by default) that is unaffected by later batches."""
        return (
            self.spark.table(self.name)
            if slices is None
            else self._scan(slices).select(self._schema.names)
        )

    def _scan(self, slices: Iterable[str]) -> DataFrame:
        """Read the given slices directly from their folders, including the partition column."""
        schema = StructType(list(self._schema))
        if self._slicing.name not in schema.names:
            schema.add(self._slicing.name, "string")
        if not (folders := self.folders(slices)):
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self._root.path)
        # Limit listing parallelism; by default Spark launches one task per folder.
        with setting(
            self.spark,
            LISTING_PARALLELISM_KEY,
            str(self.spark.sparkContext.defaultParallelism),
        ):
            return reader.parquet(*map(without_wildcards, folders))

    def write(
        self, df: DataFrame, label: str, overwrite_slices: Collection[str] = ()
    ) -> bool:
        """Append ``df`` after truncating ``overwrite_slices``. Skip and return False if the label already exists."""
        if self.has(label):
            return False
        batch = self._start_batch(label)
        # An overwritten slice with no new rows still needs a folder to record the truncation.
        for name in overwrite_slices:
            self._root.create_folder(self._sub_path(Partition(batch, "true", name)))
        self._finish_batch(batch, overwrite_slices, [df])
        return True

    def _start_batch(self, label: str) -> str:
        sequence_number = (
            int(self._batches[-1].split("-")[0]) + 1 if self._batches else 1
        )
        self._batches.append(
            f"{sequence_number:010d}-{sanitize_name(label)}-{unique_name('try')}"
        )
        return self._batches[-1]

    def _is_among(self, slices: Collection[str], column: str | None = None) -> Column:
        in_list = ", ".join(map(sql_text, slices))
        return expr(
            f"{column or self._slicing.name} IN ({in_list})" if slices else "false"
        )

    def _divided(
        self, df: DataFrame, slices: Collection[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into the rows inside and outside the given slices."""
        sliced_df = df.withColumn("_slice", self._slicing.value.cast("string"))
        in_slices = self._is_among(slices, "_slice")
        return sliced_df.filter(in_slices).drop("_slice"), sliced_df.filter(
            ~in_slices
        ).drop("_slice")

    def _finish_batch(
        self,
        batch: str,
        overwrite_slices: Collection[str],
        unclustered: Sequence[DataFrame],
        gathered: Sequence[DataFrame] = (),
    ) -> None:
        """Write and publish the batch. ``gathered`` DataFrames are already clustered by slice and skip the shuffle."""
        fragmented_slices = {
            name
            for name, history in self._current.items()
            if len(history) >= MAX_BATCHES_PER_SLICE
        }
        if slices_to_compact := fragmented_slices.difference(overwrite_slices):
            unclustered = [*unclustered, self.read(slices_to_compact)]

        def union_with_partition_columns(dfs: Sequence[DataFrame]) -> DataFrame:
            combined_df = union_by_name(df.select(self._schema.names) for df in dfs)
            combined_df = combined_df.withColumn(
                self._slicing.name, self._slicing.value.cast("string")
            )
            return combined_df.withColumn(
                "replaces", self._is_among(fragmented_slices.union(overwrite_slices))
            )

        # Rebalancing coalesces small slices and splits large ones, which keeps output files well sized.
        output_dfs = (
            [
                union_with_partition_columns(unclustered).hint(
                    "rebalance", self._slicing.name
                )
            ]
            if unclustered
            else []
        )
        output_dfs += [union_with_partition_columns(gathered)] if gathered else []
        writer = union_by_name(output_dfs).write.partitionBy(self._columns[1:])
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.mode("append").parquet(f"{self._root.path}/batch={batch}")
        self._publish([batch])

    def merge(
        self,
        df: DataFrame,
        label: str,
        keys: Sequence[str],
        condition: Column,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        gathered: bool = False,
    ) -> bool:
        """Merge ``df`` into the table, rewriting only the slices with a match and appending to the rest.

        ``condition`` refers to the target as ``old`` and the source as ``new``. Matching rows must have the same
        ``keys`` and slice. ``merge_fn`` combines target and source rows into the rows to write. It must leave
        unmatched rows unchanged, because most of them are copied without passing through it.
        Set ``gathered`` if ``df`` is already clustered by slice, to avoid reshuffling append-only rows.
        """

        def commit(
            overwrite_slices: Collection[str],
            append_df: DataFrame,
            unclustered: list[DataFrame],
            clustered: list[DataFrame],
        ) -> None:
            (clustered if gathered else unclustered).append(append_df)
            # Never reset this: a write planned concurrently by another thread has no sort and would fail without it.
            self.spark.conf.set(CONCURRENT_WRITERS_KEY, str(MAX_OPEN_FILES))
            with limit_split_size(self.spark, MAX_SPLIT_BYTES):
                self._finish_batch(
                    self._start_batch(label), overwrite_slices, unclustered, clustered
                )

        if self.has(label):
            return False
        if not self._current:
            commit((), df, [], [])
            return True
        with limit_split_size(self.spark, MAX_SPLIT_BYTES):
            source_df = materialize(df.select(self._schema.names), "changes")
        counts = self._rows_per_slice(source_df)
        overlap_df, _ = self._divided(source_df, counts)
        typed_keys = [col(quoted(key)).cast(self._schema[key].dataType) for key in keys]
        target_df = mark_possible_matches(
            self._scan(counts),
            overlap_df,
            typed_keys,
            sum(counts.values()),
            "_candidate",
        )
        matched_df = (
            target_df.filter("_candidate")
            .alias("old")
            .join(overlap_df.alias("new"), condition, "left_semi")
        )
        with ensure_min_shuffle_partitions(
            self.spark, math.ceil(sum(counts.values()) / ROWS_PER_PART)
        ):
            changed_slices = self.slices_of(matched_df)
            rewrite_df, (updates_df, append_df) = target_df.filter(
                self._is_among(changed_slices)
            ), self._divided(source_df, changed_slices)
            merged_df = merge_fn(
                rewrite_df.filter("_candidate").select(self._schema.names), updates_df
            )
            commit(
                changed_slices,
                append_df,
                [merged_df],
                [rewrite_df.filter("NOT _candidate")],
            )
        release(source_df)
        return True

    def upsert(self, df: DataFrame, label: str, keys: Sequence[str]) -> bool:
        """Upsert ``df`` with null-safe key matching. ``keys`` must be unique in ``df`` and determine the slice."""
        condition = expr(
            " AND ".join(f"old.{key} <=> new.{key}" for key in map(quoted, keys))
        )

        def apply_upsert(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
            return (
                target_df.alias("old")
                .join(source_df.alias("new"), condition, "left_anti")
                .union(source_df)
            )

        return self.merge(df, label, keys, condition, apply_upsert)

    def append_unseen(self, df: DataFrame, label: str, key: str) -> bool:
        """Deduplicate ``df`` and append rows with a new ``key``. Rows sharing a key must be identical (same slice)."""
        existing_df = self.read(self.slices_of(df))
        return self.write(df.distinct().join(existing_df, key, "left_anti"), label)
