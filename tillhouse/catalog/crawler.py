"""Synchronize a catalog database with the files in a layer."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from enum import Enum
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_distinct, inline, lit, struct
from pyspark.sql.types import StructType

from tillhouse.catalog.datasets import (
    Dataset,
    list_data_files,
    list_dataset_folders,
    distinct_layouts,
    build_parquet_dataset,
)
from tillhouse.catalog.mixed import build_mixed_dataset
from tillhouse.catalog.partitions import list_compacted_partitions
from tillhouse.catalog.registry import (
    TableDefinition,
    describe_table,
    ensure_database,
    refresh_partitions,
    register,
    set_properties,
    table_name,
)
from tillhouse.catalog.schemas import diff_schemas
from tillhouse.functions.text import quoted
from tillhouse.functions.times import time_literal, utc_now
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.profile import column_counts
from tillhouse.session import run_concurrently, create_literal_df
from tillhouse.sources.storage import qualify_path

DEPRECATED_PROPERTY = "tillhouse.deprecated"
LOG_FOLDER = "_crawl_log"
LOG_SCHEMA = (
    "table_name string, column_name string, change string, old_type string, new_type string, row_count bigint, "
    "file_name string, reason string"
)
PROFILE_SCHEMA = (
    "table_name string, column_name string, format string, data_type string, is_partition boolean, "
    "row_count bigint, non_null_count bigint, distinct_count bigint"
)


class Policy(Enum):
    """How a crawl handles changes to registered tables. New datasets are registered under either policy.

    UPDATE (bronze): apply added columns and type changes, keep dropped columns, and deprecate missing datasets.
    LOG (gold): report the same changes without applying them, since dashboards depend on the table definitions.
    """

    UPDATE = "update"
    LOG = "log"


def get_table_definitions(
    spark: SparkSession, database: str
) -> dict[str, TableDefinition]:
    tables = (
        spark.sql(f"SHOW TABLES IN {quoted(database)}")
        .filter("NOT isTemporary")
        .collect()
    )
    return {
        row.tableName: describe_table(spark, table_name(database, row.tableName))
        for row in tables
    }


def is_deprecated(definition: TableDefinition) -> bool:
    return definition.properties.get(DEPRECATED_PROPERTY) == "true"


def _find_datasets(
    spark: SparkSession, locations: Mapping[str, str], relocated: Mapping[str, str]
) -> list[Dataset]:
    """Return a dataset for each location that contains data. Parquet-only datasets need only their footers read."""
    files_df = list_data_files(spark, locations.values(), relocated)
    layouts = defaultdict(list)
    for layout in distinct_layouts(files_df, "root", "partition_columns"):
        layouts[layout.root].append(layout)

    def build_dataset(name: str) -> Dataset:
        location = locations[name]
        if all(layout.layout is not None for layout in layouts[location]):
            return build_parquet_dataset(spark, name, location, layouts[location])
        return build_mixed_dataset(
            files_df.filter(col("root") == location), name, location
        )

    return run_concurrently(
        spark,
        build_dataset,
        sorted(name for name in locations if locations[name] in layouts),
    )


def _reconcile_table(
    spark: SparkSession,
    name: str,
    existing: TableDefinition,
    dataset: Dataset,
    policy: Policy,
) -> list[tuple]:
    """Diff a registered table against its files, apply what the policy allows, and return the schema changes."""
    # Partition values in folder names are untyped, so partition columns keep their catalog types.
    shared_partition_columns = set(existing.partition_columns) & set(
        dataset.partition_columns
    )
    file_schema = StructType(
        [
            (
                existing.schema[field.name]
                if field.name in shared_partition_columns
                else field
            )
            for field in dataset.schema
        ]
    )
    changes = list(diff_schemas(existing.schema, file_schema))
    storage_changed = (existing.location, existing.partition_columns) != (
        dataset.location,
        dataset.partition_columns,
    )
    storage_changed |= existing.file_format != dataset.file_format
    if policy is Policy.UPDATE and (
        storage_changed
        or any(change != "column_removed" for _, change, _, _ in changes)
    ):
        fields_by_name = {
            field.name.lower(): field for field in [*existing.schema, *file_schema]
        }
        schema = StructType(list(fields_by_name.values()))
        register(
            spark,
            name,
            dataset.location,
            schema,
            dataset.partition_columns,
            dataset.file_format,
        )
    elif existing.partition_columns and not storage_changed:
        refresh_partitions(spark, name)
    if policy is Policy.UPDATE and is_deprecated(existing):
        set_properties(spark, name, {DEPRECATED_PROPERTY: "false"})
    spark.catalog.refreshTable(name)
    return changes


def crawl(
    spark: SparkSession,
    roots: Sequence[str],
    database: str,
    policy: Policy,
    log_path: str | None = None,
) -> DataFrame:
    """Rescan every Parquet, CSV or JSON dataset under ``roots`` and return one row per difference from the catalog.

    A dataset with incompatible files is reported as ``table_unreadable`` and left unchanged.
    Unexpected files and malformed lines are reported as ``file_skipped`` and ``lines_skipped``, with a reason.
    If ``log_path`` is set, the rows are also appended to the table at that path with the crawl timestamp.
    """
    roots = [qualify_path(spark, root) for root in roots]
    ensure_database(spark, database, roots[0])
    registered = get_table_definitions(spark, database)
    log_rows = []
    locations = list_dataset_folders(spark, roots)
    relocated = {}
    for table, location in list(locations.items()):
        if registered.pop(f"{table}_batches", None):
            # Skip batch tables, which maintain their own catalog entries.
            del locations[table]
        elif table in registered and registered[table].partition_columns:
            compacted = list_compacted_partitions(
                spark, table_name(database, table), location
            )
            relocated |= {
                f"{location}/{sub_path}": folder
                for sub_path, folder in compacted.items()
            }
    for dataset in _find_datasets(spark, locations, relocated):
        name = table_name(database, dataset.name)
        existing = registered.pop(dataset.name, None)
        if dataset.schema is None:
            changes = [(None, "table_unreadable", None, None)]
        elif existing is None:
            register(
                spark,
                name,
                dataset.location,
                dataset.schema,
                dataset.partition_columns,
                dataset.file_format,
            )
            changes = [(None, "table_added", None, None)]
        else:
            changes = _reconcile_table(spark, name, existing, dataset, policy)
        log_rows += [
            (dataset.name, *change, dataset.row_count, None, None) for change in changes
        ]
        log_rows += [
            (dataset.name, None, change, None, None, dataset.row_count, *details)
            for change, *details in dataset.problems
        ]
    for table, definition in registered.items():
        if (definition.location or "").startswith(tuple(f"{root}/" for root in roots)):
            log_rows.append(
                (table, None, "table_removed", None, None, None, None, None)
            )
            if policy is Policy.UPDATE:
                set_properties(
                    spark, table_name(database, table), {DEPRECATED_PROPERTY: "true"}
                )
    changes_df = create_literal_df(spark, log_rows, LOG_SCHEMA)
    if log_path:
        changes_df.withColumn("crawled_ts", time_literal(utc_now())).coalesce(
            1
        ).write.mode("append").parquet(log_path)
    return changes_df


def list_catalog_columns(spark: SparkSession, database: str) -> DataFrame:
    """List every column in a database with its type and non-null count. Deprecated tables are not scanned."""
    tables = get_table_definitions(spark, database)
    columns_df = create_literal_df(
        spark,
        [
            (
                table,
                field.name,
                field.dataType.simpleString(),
                is_deprecated(definition),
            )
            for table, definition in tables.items()
            for field in definition.schema
        ],
        "table_name string, column_name string, data_type string, deprecated boolean",
    )
    count_dfs = [
        column_counts(spark.table(table_name(database, table)), table_name=table)
        for table, definition in tables.items()
        if not is_deprecated(definition)
    ]
    if not count_dfs:
        return columns_df.withColumn("non_null_count", lit(None).cast("long"))
    return columns_df.join(
        union_by_name(count_dfs), ["table_name", "column_name"], "left"
    ).select(*columns_df.columns, "non_null_count")


def profile_catalog(spark: SparkSession, database: str) -> DataFrame:
    """Profile every column in a database: file format, data type, and row, non-null and distinct counts."""

    def profile_table(table: str, definition: TableDefinition) -> DataFrame:
        column_stats = [
            struct(
                *map(
                    lit,
                    [
                        table,
                        field.name,
                        definition.file_format.name,
                        field.dataType.simpleString(),
                    ],
                ),
                lit(field.name in definition.partition_columns),
                count("*"),
                count(quoted(field.name)),
                count_distinct(quoted(field.name)),
            )
            for field in definition.schema
        ]
        return (
            spark.table(table_name(database, table))
            .agg(array(*column_stats).alias("all"))
            .select(inline("all"))
        )

    profiles = [
        profile_table(table, definition)
        for table, definition in get_table_definitions(spark, database).items()
    ]
    return reduce(
        lambda acc, df: acc.union(df),
        profiles,
        create_literal_df(spark, [], PROFILE_SCHEMA),
    )
