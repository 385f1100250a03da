"""Table registration in the catalog. All tables are external, so no SQL statement here deletes data files."""

import json
from collections.abc import Iterable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.catalog.partitions import (
    add_partitions,
    add_unknown_partitions,
    list_compacted_partitions,
)
from tillhouse.functions.text import quoted, sql_text
from tillhouse.scratch import scratch_path, unique_name
from tillhouse.session import setting
from tillhouse.sources.schemas import SCHEMAS
from tillhouse.sources.storage import qualify_path, replace_dataset
from tillhouse.sources.tables import table_path


def table_name(database: str, table: str) -> str:
    return f"{quoted(database)}.{quoted(table)}"


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {sql_text(location)}"
    )


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format and its reader options."""

    name: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def filters_files(self) -> bool:
        """Whether a glob filter is set. Spark applies it only if the catalog does not track the partitions."""
        return "pathGlobFilter" in self.options


PARQUET = FileFormat()


@dataclass(frozen=True)
class TableDefinition:
    """Catalog metadata for a table. Partition columns come last in ``schema``."""

    schema: StructType
    partition_columns: tuple[str, ...]
    location: str | None
    properties: Mapping[str, str]
    external: bool
    file_format: FileFormat


def describe_table(spark: SparkSession, name: str) -> TableDefinition:
    details = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0]
    )
    # Exclude storage properties added by the metastore. Unlike reader options, their names contain a dot.
    options = {
        key: value
        for key, value in details.get("storage_properties", {}).items()
        if "." not in key
    }
    return TableDefinition(
        spark.table(name).schema,
        tuple(details.get("partition_columns", ())),
        details.get("location"),
        details.get("table_properties", {}),
        details["type"] == "EXTERNAL",
        FileFormat(details.get("provider", ""), options),
    )


def _get_external_table(spark: SparkSession, name: str) -> TableDefinition | None:
    table = describe_table(spark, name) if spark.catalog.tableExists(name) else None
    if table and not table.external:
        raise ValueError(
            f"{name} is not an external table, and replacing it could delete its files"
        )
    return table


def _format_sql_properties(properties: Mapping[str, str]) -> str:
    return ", ".join(
        f"{sql_text(key)} = {sql_text(value)}" for key, value in properties.items()
    )


def set_properties(
    spark: SparkSession, name: str, properties: Mapping[str, str]
) -> None:
    if properties:
        spark.sql(
            f"ALTER TABLE {name} SET TBLPROPERTIES ({_format_sql_properties(properties)})"
        )


def refresh_partitions(spark: SparkSession, name: str) -> None:
    """Register partition folders added since the last refresh, without rewriting any files.

    Columns are resolved by name against the table schema: missing columns are null and extra columns are ignored.
    """
    table = describe_table(spark, name)
    if table.partition_columns and not table.file_format.filters_files:
        add_unknown_partitions(spark, name, table.location, table.partition_columns)


def register(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    file_format: FileFormat = PARQUET,
) -> None:
    """Register ``name`` as an external table at ``location``.

    A changed table is dropped and recreated, preserving its properties and compacted partition locations.
    """
    ordered_fields = [
        column for column in schema if column.name not in partition_by
    ] + [schema[c] for c in partition_by]
    schema, location, properties, compacted = (
        StructType(ordered_fields).toNullable(),
        qualify_path(spark, location),
        {},
        {},
    )
    if existing := _get_external_table(spark, name):
        same_layout = (existing.location, existing.partition_columns) == (
            location,
            tuple(partition_by),
        )
        same_schema_and_format = (
            existing.schema.simpleString(),
            existing.file_format,
        ) == (schema.simpleString(), file_format)
        if same_layout and same_schema_and_format and not partition_by:
            spark.catalog.refreshTable(name)
            return
        properties = existing.properties
        compacted = (
            list_compacted_partitions(spark, name, location) if same_layout else {}
        )
        if compacted and file_format.filters_files:
            raise ValueError(
                f"{name} has compacted partitions, so the stray files in it cannot be filtered out"
            )
        spark.sql(f"DROP TABLE {name}")
    clauses = (
        [f"OPTIONS ({_format_sql_properties(file_format.options)})"]
        if file_format.options
        else []
    )
    clauses += (
        [f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"]
        if partition_by
        else []
    )
    clauses += [f"LOCATION {sql_text(location)}"]
    partition_tracking_disabled = setting(
        spark, "spark.sql.hive.manageFilesourcePartitions", "false"
    )
    with (
        partition_tracking_disabled
        if partition_by and file_format.filters_files
        else nullcontext()
    ):
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING {file_format.name} {' '.join(clauses)}"
        )
    set_properties(spark, name, properties)
    if partition_by:
        add_partitions(spark, name, compacted)
        refresh_partitions(spark, name)


@dataclass(frozen=True)
class Layer:
    """A data lake layer: a catalog database and the folder that stores its tables."""

    database: str
    path: str

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> "Layer":
        """Create an empty temporary layer scoped to the application's lifetime."""
        layer = cls(unique_name(purpose), scratch_path(spark, purpose))
        ensure_database(spark, layer.database, layer.path)
        return layer

    def for_environment(self, env: str) -> "Layer":
        """Return a copy with ``{env}`` substituted in the database name and path."""
        return Layer(
            self.database.replace("{env}", env), self.path.replace("{env}", env)
        )

    def name(self, table: str) -> str:
        return table_name(self.database, table)

    def checkpoint(self, job: str) -> str:
        """Return the checkpoint location for a job that writes to this layer."""
        return f"{self.path}/_checkpoints/{job}"

    def publish(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite ``table`` with ``df`` and return the registered catalog table.

        The table is replaced only after all files are written, so a failed job leaves the previous data intact.
        """
        spark = df.sparkSession
        _get_external_table(spark, self.name(table))
        replace_dataset(df, f"{self.path}/{table}", partition_by)
        ensure_database(spark, self.database, self.path)
        register(
            spark, self.name(table), f"{self.path}/{table}", df.schema, partition_by
        )
        return spark.table(self.name(table))


def register_as_bronze(
    spark: SparkSession, data_dir: str, tables: Iterable[str]
) -> str:
    """Register raw tables in a new database without moving their files, and return the database name."""
    bronze = Layer.scratch(spark, "bronze")
    for table in tables:
        location = qualify_path(spark, table_path(data_dir, table))
        register(
            spark, bronze.name(table), location, StructType.fromDDL(SCHEMAS[table])
        )
    return bronze.database
