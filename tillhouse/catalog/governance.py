"""Column-level access control through per-role views.

The views are only projections. Access to the underlying tables must be restricted by the catalog or storage layer.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_overlap,
    col,
    collect_set,
    lit,
    lower,
    size,
    when,
)

from tillhouse.catalog.crawler import get_table_definitions
from tillhouse.catalog.registry import Layer, register_as_bronze, table_name
from tillhouse.functions.text import sanitize_name, quoted, sql_text
from tillhouse.operators.frames import collect_bounded, union_by_name
from tillhouse.operators.profile import column_counts
from tillhouse.session import create_literal_df
from tillhouse.sources.tables import read_table

GOVERNED_TABLES = ("shop_customers", "shop_orders", "products")
GOVERNED_TABLE_PROPERTY = "tillhouse.governs"
MAX_VIEWS = 100_000
_REPORT_SCHEMA = "role_name string, table_name string, column_name string, position int, non_null_count bigint"


def view_name(role: str, table: str) -> str:
    """Return ``<role>__<table>``, adding a hash if the role could collide with another once normalized."""
    prefix = sanitize_name(role)
    if prefix != role or "__" in role:
        prefix += "_" + hashlib.sha256(role.encode()).hexdigest()[:12]
    return f"{prefix}__{table}"


def resolve_permitted_columns(grants: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the ``columns`` that are allowed and not denied for each role and table, in schema order.

    ``tables`` holds each table's lower-case name and ``columns``. A grant on ``*`` applies to all columns.
    """
    grant_column = lower("column_name")
    grants_by_role = (
        grants.withColumn("table_name", lower("table_name"))
        .join(tables, "table_name")
        .filter((grant_column == "*") | array_contains("columns", grant_column))
        .groupBy("role_name", "table_name", "columns")
        .agg(
            *(
                collect_set(when(col("effect") == effect, grant_column)).alias(effect)
                for effect in ("allow", "deny")
            )
        )
    )
    permitted_columns = F.filter(
        "columns",
        lambda column: arrays_overlap("allow", array(column, lit("*")))
        & ~arrays_overlap("deny", array(column, lit("*"))),
    )
    return grants_by_role.select(
        "role_name", "table_name", permitted_columns.alias("columns")
    ).filter(size("columns") > 0)


def create_role_views(
    grants: DataFrame, source_db: str, tables: Sequence[str], view_db: str
) -> dict[tuple[str, str], str]:
    """Create one view per role and permitted table, and return their qualified names keyed by (role, table).

    Role views previously created over these tables are dropped if their grants have been revoked.
    """
    spark = grants.sparkSession
    sources = {table.lower(): table_name(source_db, table) for table in tables}
    table_columns = [
        (table, [name.lower() for name in spark.table(source).columns])
        for table, source in sources.items()
    ]
    permissions = resolve_permitted_columns(
        grants,
        create_literal_df(
            spark, table_columns, "table_name string, columns array<string>"
        ),
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(view_db)}")
    existing_views = get_table_definitions(spark, view_db)
    views = {}
    for role, table, columns in collect_bounded(permissions, MAX_VIEWS, "role views"):
        views[role, table] = table_name(view_db, view_name(role, table))
        spark.sql(
            f"CREATE OR REPLACE VIEW {views[role, table]} TBLPROPERTIES ('{GOVERNED_TABLE_PROPERTY}' = {sql_text(sources[table])}) "
            f"AS SELECT {', '.join(map(quoted, columns))} FROM {sources[table]}"
        )
    for view, definition in existing_views.items():
        if (
            definition.properties.get(GOVERNED_TABLE_PROPERTY) in sources.values()
            and table_name(view_db, view) not in views.values()
        ):
            spark.sql(f"DROP VIEW {table_name(view_db, view)}")
    return views


def governed_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the role views defined by ``access_grants`` and count the non-null values in each view column."""
    bronze_db = register_as_bronze(spark, data_dir, GOVERNED_TABLES)
    grants = read_table(spark, data_dir, "access_grants")
    views = create_role_views(
        grants, bronze_db, GOVERNED_TABLES, Layer.scratch(spark, "views").database
    )
    empty_report = create_literal_df(spark, [], _REPORT_SCHEMA)
    counts = [
        column_counts(spark.table(view), role_name=role, table_name=table)
        for (role, table), view in views.items()
    ]
    return union_by_name([empty_report, *counts]).select(empty_report.columns)
