"""Discover the tables in a folder of unknown layout, and infer their partition columns and data types."""

from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    exists,
    explode,
    format_string,
    get,
    isnotnull,
    lit,
    lower,
    max_by,
    md5,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    schema_of_variant_agg,
    sequence,
    size,
    struct,
    substring,
    substring_index,
    transform,
    try_url_decode,
    when,
)

from tillhouse.catalog.datasets import (
    MAX_LAYOUTS,
    distinct_layouts,
    merge_layout_schemas,
)
from tillhouse.catalog.inference import infer_column_types
from tillhouse.catalog.partitions import NULL_PARTITION
from tillhouse.catalog.schemas import SchemaConflict
from tillhouse.catalog.sniffing import identify_files, read_json_objects
from tillhouse.functions.text import blank_to_null
from tillhouse.operators.frames import collect_bounded, union_by_name
from tillhouse.operators.skew import lookup_join
from tillhouse.scratch import materialize
from tillhouse.session import create_literal_df
from tillhouse.sources.csv_records import read_csv_records
from tillhouse.sources.stage import list_files_in_roots
from tillhouse.sources.storage import qualify_path

# Files of the same format form one table if at least this fraction of their column names appears in every file.
MIN_COMMON_COLUMNS = 0.5
# Marker and checksum files that writers create alongside the data, and their temporary output folders.
MARKER_FILE = r"(^|/)(_SUCCESS|_metadata|_common_metadata|\.[^/]*\.crc)\z"
HIDDEN_FOLDER = r"(^|/)(\.[^/]*|_[^/=]*)/"
_FILE_SIGNATURE_COLUMNS = ["folder", "format", "columns"]
_COLUMN_KEY = ["table_name", "column_name"]
_TYPES_SCHEMA = "table_name string, column_name string, data_type string, fit double"


def _ancestors(folder: Column) -> Column:
    return transform(
        sequence(lit(0), size(folder)), lambda depth: F.slice(folder, 1, depth)
    )


def _find_homogeneous_folders(signatures_df: DataFrame) -> DataFrame:
    """Find ``ancestor`` folders whose files share a format and most columns. ``shapes`` counts their signatures."""
    folder_stats_df = signatures_df.groupBy("ancestor").agg(
        count("*").alias("shapes"), count_distinct("format").alias("formats")
    )
    column_counts_df = (
        signatures_df.select("ancestor", explode("columns").alias("name"))
        .groupBy("ancestor", "name")
        .count()
    )
    return (
        column_counts_df.join(folder_stats_df.filter("formats = 1"), "ancestor")
        .groupBy("ancestor", "shapes")
        .agg(avg((col("count") == col("shapes")).cast("int")).alias("common"))
        .filter(col("common") >= MIN_COMMON_COLUMNS)
    )


def _table_name(root: Column, is_only_table: Column) -> Column:
    """Derive a table name from the root path, appending the format and a hash if the name could collide."""
    base_name = regexp_replace(lower(array_join(root, "__")), "[^a-z0-9_]", "_")
    is_unique = is_only_table & array_join(root, "/").rlike(r"\A([a-z0-9]+[_/]?)++\z")
    signature = when(~is_only_table, concat_ws(",", "format", "columns"))
    hash_suffix = substring(md5(concat_ws("/", root, signature)), 1, 8)
    return when(is_unique, base_name).otherwise(
        concat_ws("_", blank_to_null(base_name), "format", hash_suffix)
    )


def group_into_tables(files_df: DataFrame) -> DataFrame:
    """Add ``table_name`` to sniffed files, along with ``folder`` and ``table_root`` as arrays of path segments.

    A table is the largest folder tree of homogeneous files. Its root is the deepest common ancestor that is not a
    ``column=value`` partition. In a folder of mixed files, each combination of format and columns is its own table.
    """
    files_df = files_df.withColumn(
        "folder", regexp_extract_all("file_name", lit("([^/]*)/"))
    )
    signatures_df = (
        files_df.select(_FILE_SIGNATURE_COLUMNS)
        .distinct()
        .withColumn("ancestor", explode(_ancestors(col("folder"))))
    )
    candidates_df = _find_homogeneous_folders(signatures_df).filter(
        ~exists("ancestor", lambda name: name.contains("="))
    )
    best_ancestor = max_by("ancestor", struct("shapes", size("ancestor")))
    roots_df = (
        signatures_df.join(candidates_df, "ancestor")
        .groupBy(_FILE_SIGNATURE_COLUMNS)
        .agg(best_ancestor.alias("tree"))
    )
    root = coalesce("tree", "folder")
    joined_df = lookup_join(
        files_df, roots_df, _FILE_SIGNATURE_COLUMNS, "left", spread_by="file_name"
    )
    return joined_df.withColumns(
        {"table_root": root, "table_name": _table_name(root, isnotnull("tree"))}
    ).drop("tree")


def _extract_partition_values(files_df: DataFrame) -> DataFrame:
    """Extract partition values from the folders below the table root. Non-Hive-style folders are named by depth."""
    segments = F.slice("folder", size("table_root") + 1, size("folder"))
    explicit_name = when(col("part").contains("="), substring_index("part", "=", 1))
    value = regexp_replace("part", r"\A[^=]*=", "")
    return files_df.select(
        "table_name", posexplode(segments).alias("depth", "part")
    ).select(
        "table_name",
        coalesce(explicit_name, format_string("partition_%d", "depth")).alias(
            "column_name"
        ),
        nullif(coalesce(try_url_decode(value), value), lit(NULL_PARTITION)).alias(
            "text"
        ),
    )


def _read_csv_cells(
    files_df: DataFrame, root: str, separator: str, num_columns: int
) -> DataFrame:
    """Read the CSV files that use ``separator`` as one row per cell, with column names from each file's header."""
    files_df = files_df.filter(col("separator") == separator)
    fields = [f"field_{index}" for index in range(num_columns)]
    records_df = read_csv_records(files_df, root, fields, separator=separator).select(
        "file_name", array(*fields).alias("texts")
    )
    return (
        lookup_join(
            records_df,
            files_df.select("file_name", "table_name", "columns"),
            "file_name",
            spread_by="texts",
        )
        .select(
            "table_name", "texts", posexplode("columns").alias("index", "column_name")
        )
        .select(*_COLUMN_KEY, get("texts", "index").alias("text"))
    )


def _infer_json_types(files_df: DataFrame, root: str) -> DataFrame:
    """Infer column types, keeping native JSON types. JSON has no dates or timestamps, so detect those in strings."""
    members_df = read_json_objects(files_df, root).select(
        "file_name", explode("members").alias("column_name", "member")
    )
    members_df = members_df.withColumn("text", col("member").cast("string"))
    values_df = lookup_join(
        members_df,
        files_df.select("file_name", "table_name"),
        "file_name",
        spread_by="text",
    )
    merged_type = replace(
        lower(schema_of_variant_agg("member")), lit("object<"), lit("struct<")
    )
    native_types_df = values_df.groupBy(_COLUMN_KEY).agg(
        regexp_replace(merged_type, "([:,]) ", "$1").alias("declared")
    )
    strings_df = values_df.filter(schema_of_variant("member") == "STRING")
    inferred_types_df = infer_column_types(strings_df, _COLUMN_KEY)
    is_temporal = (col("declared") == "string") & col("data_type").isin(
        "date", "timestamp_ntz"
    )
    json_type = regexp_replace("declared", "^void$", "string")
    return native_types_df.join(inferred_types_df, _COLUMN_KEY, "left").select(
        *_COLUMN_KEY,
        when(is_temporal, col("data_type")).otherwise(json_type).alias("data_type"),
        when(is_temporal, col("fit")).otherwise(1.0).alias("fit"),
    )


def _infer_parquet_types(files_df: DataFrame) -> DataFrame:
    """Infer column types by merging each table's file schemas, falling back to the latest layout on conflict."""
    spark, column_types = files_df.sparkSession, []
    parquet_df = files_df.filter(col("format") == "parquet").select(
        "table_name", "root", "file_name", "modified_ts"
    )
    sorted_layouts = sorted(
        distinct_layouts(parquet_df, "table_name"), key=lambda layout: layout.table_name
    )
    for table, group in groupby(sorted_layouts, key=lambda layout: layout.table_name):
        layouts = list(group)
        try:
            schema, fit = merge_layout_schemas(spark, layouts), 1.0
        except SchemaConflict:
            schema = merge_layout_schemas(spark, layouts[-1:])
            fit = layouts[-1].rows / max(1, sum(layout.rows for layout in layouts))
        column_types += [
            (table, field.name, field.dataType.simpleString(), fit) for field in schema
        ]
    return create_literal_df(spark, column_types, _TYPES_SCHEMA)


def discover_tables(spark: SparkSession, root: str) -> DataFrame:
    """Discover Parquet, JSON Lines and CSV (with header) tables under ``root`` and return one row per column.

    Formats are detected from file content. Text column types are inferred from all values; ``fit`` is the fraction of
    values that match the type. A fully or partially skipped file gets a row with only ``location`` and ``skipped``.
    """
    root = qualify_path(spark, root)
    listing_df = list_files_in_roots(spark, [root]).filter(
        ~col("file_name").rlike(MARKER_FILE)
    )
    is_hidden = col("file_name").rlike(HIDDEN_FOLDER)
    identified_df = identify_files(listing_df.filter(~is_hidden), root)
    malformed_reason = format_string(
        "%d of its lines are no JSON objects", "damaged_lines"
    )
    skip_reason_dfs = [
        identified_df.select(
            "file_name",
            coalesce("reason", when(col("damaged_lines") > 0, malformed_reason)),
        ),
        listing_df.filter(is_hidden).select("file_name", lit("in a hidden folder")),
    ]
    files_df = materialize(
        group_into_tables(identified_df.filter(isnotnull("format"))), "tables"
    )
    location, formats = array_join("table_root", "/").alias(
        "location"
    ), files_df.groupBy("format", "separator")
    formats = collect_bounded(
        formats.agg(F.max(size("columns")).alias("width")),
        MAX_LAYOUTS,
        "kinds of files",
    )

    type_dfs = [_infer_parquet_types(files_df)]
    if cell_dfs := [
        _read_csv_cells(files_df, root, fmt.separator, fmt.width)
        for fmt in formats
        if fmt.format == "csv"
    ]:
        type_dfs.append(infer_column_types(union_by_name(cell_dfs), _COLUMN_KEY))
    if any(fmt.format == "json" for fmt in formats):
        type_dfs.append(_infer_json_types(files_df, root))
    columns_df = union_by_name(
        [
            union_by_name(type_dfs).withColumn("is_partition", lit(False)),
            infer_column_types(
                _extract_partition_values(files_df), _COLUMN_KEY
            ).withColumn("is_partition", lit(True)),
        ]
    )
    tables_df = files_df.groupBy("table_name", location, "format").agg(
        count("*").alias("file_count"), F.sum("size_bytes").alias("size_bytes")
    )
    return union_by_name(
        [
            tables_df.join(columns_df, "table_name"),
            *(df.toDF("location", "skipped").dropna() for df in skip_reason_dfs),
        ]
    )
