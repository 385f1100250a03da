"""List the datasets under a folder and infer Parquet schemas. Executors read only footers; no rows are scanned."""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    regexp_extract_all,
    regexp_replace,
    substring_index,
)
from pyspark.sql.types import StringType, StructType

from tillhouse.catalog.registry import PARQUET, FileFormat
from tillhouse.catalog.schemas import SchemaConflict, widen
from tillhouse.functions.text import sanitize_name
from tillhouse.operators.frames import collect_bounded
from tillhouse.sources.files import (
    list_children,
    is_hidden,
    resolve_filesystem,
    without_wildcards,
)
from tillhouse.sources.stage import is_data_file, list_files_in_roots
from tillhouse.sources.storage import qualify_path

MAX_LAYOUTS = 100_000
_SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"


class FileIssue(NamedTuple):
    """A file that is fully or partially excluded from its table."""

    change: str
    file_name: str
    reason: str


@dataclass(frozen=True)
class Dataset:
    """A folder of data files. ``schema`` is None if they cannot be read as one table."""

    name: str
    location: str
    schema: StructType | None
    partition_columns: tuple[str, ...]
    row_count: int | None
    file_format: FileFormat = PARQUET
    problems: tuple[FileIssue, ...] = ()


def _read_footer(
    root: str, file_name: str
) -> tuple[int | None, str | None, bytes | None]:
    filesystem, folder = resolve_filesystem(root)
    try:
        footer = pq.read_metadata(f"{folder}/{file_name}", filesystem=filesystem)
    except pa.ArrowInvalid:
        return None, None, None
    layout = footer.schema.to_arrow_schema().to_string(show_schema_metadata=False)
    return footer.num_rows, layout, (footer.metadata or {}).get(_SPARK_SCHEMA_KEY)


def with_footers(listing_df: DataFrame) -> DataFrame:
    """Add each file's ``rows``, ``layout`` and, if Spark wrote it, ``schema`` to a ``list_files_in_roots`` listing.

    All three columns are null for non-Parquet files.
    """

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_counts, layouts, schemas = zip(
                *map(
                    _read_footer,
                    *batch.select(["root", "file_name"]).to_pydict().values(),
                )
            )
            batch = batch.append_column("rows", pa.array(row_counts, pa.int64()))
            batch = batch.append_column("layout", pa.array(layouts, pa.string()))
            yield batch.append_column("schema", pa.array(schemas, pa.string()))

    repartitioned_df = listing_df.repartition(
        listing_df.sparkSession.sparkContext.defaultParallelism, "root", "file_name"
    )
    return repartitioned_df.mapInArrow(
        read_footers,
        f"{listing_df.schema.toNullable().toDDL()}, rows bigint, layout string, schema string",
    )


def distinct_layouts(listing_df: DataFrame, *group_columns: str) -> list[Row]:
    """Return one row per group and distinct file schema, oldest first, with a ``sample`` file and total ``rows``."""
    layouts_df = (
        with_footers(listing_df)
        .groupBy(*group_columns, "layout", "schema")
        .agg(
            F.min("modified_ts").alias("since"),
            F.min(concat_ws("/", "root", "file_name")).alias("sample"),
            F.sum("rows").alias("rows"),
        )
    )
    return sorted(
        collect_bounded(layouts_df, MAX_LAYOUTS, "file layouts"),
        key=lambda row: (row.since, row.sample),
    )


def merge_layout_schemas(spark: SparkSession, layouts: Iterable[Row]) -> StructType:
    """Merge the layouts into one widened schema that can read all of them."""

    def get_schema(layout: Row) -> StructType:
        if layout.schema:
            return StructType.fromJson(json.loads(layout.schema)).toNullable()
        return spark.read.parquet(without_wildcards(layout.sample)).schema

    return reduce(widen, map(get_schema, layouts))


def build_parquet_dataset(
    spark: SparkSession, name: str, location: str, layouts: Sequence[Row]
) -> Dataset:
    partition_columns = tuple(layouts[0].partition_columns)
    row_count = sum(layout.rows for layout in layouts)
    try:
        if any(
            tuple(layout.partition_columns) != partition_columns for layout in layouts
        ):
            raise SchemaConflict(
                f"The folders of {name} are partitioned in different ways"
            )
        schema = merge_layout_schemas(spark, layouts)
    except SchemaConflict:
        return Dataset(name, location, None, (), row_count)
    for column in partition_columns:
        if column not in schema.names:
            schema.add(column, StringType())
    return Dataset(name, location, schema, partition_columns, row_count)


def list_dataset_folders(spark: SparkSession, roots: Sequence[str]) -> dict[str, str]:
    """Return the subfolders of ``roots``, keyed by table name."""
    locations = {}
    for root in (qualify_path(spark, root) for root in roots):
        for entry in list_children(root):
            if not entry.is_file and not is_hidden(entry.base_name):
                name = sanitize_name(entry.base_name)
                location = f"{root}/{entry.base_name}"
                if locations.setdefault(name, location) != location:
                    raise ValueError(
                        f"Both {locations[name]} and {location} would be the table {name}"
                    )
    return locations


def list_data_files(
    spark: SparkSession, locations: Iterable[str], relocated: Mapping[str, str]
) -> DataFrame:
    """List the data files of the table at each location, with their ``partition_columns``.

    ``relocated`` maps default partition folders to the custom locations registered in the catalog.
    """
    folder = regexp_replace(concat_ws("/", "root", "file_name"), "/[^/]*$", "")
    files_df = list_files_in_roots(spark, locations).withColumn(
        "base_name", substring_index("file_name", "/", -1)
    )
    in_default_location = is_data_file() & ~folder.isin(list(relocated))
    in_custom_location = is_data_file("base_name") & folder.isin(
        list(relocated.values())
    )
    files_df = files_df.filter(
        (in_default_location | in_custom_location) & (col("size_bytes") > 0)
    ).drop("base_name")
    return files_df.withColumn(
        "partition_columns", regexp_extract_all("file_name", lit("([^/=]+)=[^/]*/"))
    )
