"""Partition management for catalog tables. Partitions are identified by sub-path, such as ``year=2025/month=7``."""

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.functions import get

from tillhouse.functions.text import quoted, sql_text
from tillhouse.session import create_literal_df
from tillhouse.sources.storage import Folder

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
COMPACTED_FOLDER = "_compacted"
MAX_PARTITIONS = 1_000_000


def _parse_partition_values(sub_path: str) -> dict[str, str | None]:
    pairs = (segment.split("=", 1) for segment in sub_path.split("/"))
    return {
        unquote(column): None if value == NULL_PARTITION else unquote(value)
        for column, value in pairs
    }


def partition_clause(sub_path: str) -> str:
    values = _parse_partition_values(sub_path).items()
    pairs = (
        f"{quoted(column)} = {'null' if value is None else sql_text(value)}"
        for column, value in values
    )
    return f"PARTITION ({', '.join(pairs)})"


def list_registered_partitions(spark: SparkSession, name: str) -> list[str]:
    return [row.partition for row in spark.sql(f"SHOW PARTITIONS {name}").collect()]


def add_partitions(
    spark: SparkSession, name: str, locations: Mapping[str, str]
) -> None:
    if locations:
        clauses = (
            f"{partition_clause(path)} LOCATION {sql_text(folder)}"
            for path, folder in locations.items()
        )
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(clauses)}")


def list_partition_folders(
    spark: SparkSession, location: str, columns: Sequence[str]
) -> dict[str, str]:
    """Return the partition folders under ``location``, keyed by sub-path."""
    root, paths = Folder(spark, location), [""]
    for column in columns:
        prefix = f"{column.lower()}="
        paths = [
            f"{path}/{name}"
            for path in paths
            for name in root.names(path)
            if name.lower().startswith(prefix)
        ]
    return {path[1:]: root.path + path for path in paths}


def list_compacted_partitions(
    spark: SparkSession, name: str, location: str
) -> dict[str, str]:
    """Return the catalog locations of partitions that point to compacted files, keyed by sub-path."""
    root = Folder(spark, f"{location}/{COMPACTED_FOLDER}")
    files = spark.table(name).inputFiles() if root.exists() else []
    relative_folders = {
        unquote(file).rpartition("/")[0].partition(f"/{COMPACTED_FOLDER}/")[2]
        for file in files
    }
    return {
        folder.partition("/")[2]: f"{root.path}/{folder}"
        for folder in relative_folders
        if folder
    }


def add_unknown_partitions(
    spark: SparkSession, name: str, location: str, columns: Sequence[str]
) -> None:
    """Register partition folders that are missing from the catalog. Existing partitions keep their location."""
    folders = list_partition_folders(spark, location, columns)
    schema = spark.table(name).schema
    registered_paths = list_registered_partitions(spark, name)
    raw_values = [
        (path, list(_parse_partition_values(path).values()))
        for path in {*folders, *registered_paths}
    ]
    # Cast to the column types before comparing, so that the folder month=07 matches the partition month=7.
    normalized_columns = [
        get("texts", index).cast(schema[column].dataType).cast("string")
        for index, column in enumerate(columns)
    ]
    rows = (
        create_literal_df(spark, raw_values, "path string, texts array<string>")
        .select("path", *normalized_columns)
        .collect()
    )
    values_by_path = {row[0]: row[1:] for row in rows}
    registered_values = {values_by_path[path] for path in registered_paths}
    add_partitions(
        spark,
        name,
        {
            path: folder
            for path, folder in folders.items()
            if values_by_path[path] not in registered_values
        },
    )
