"""Small-file compaction for partitioned catalog tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_set, count, pmod, struct, xxhash64

from tillhouse.catalog.partitions import (
    COMPACTED_FOLDER,
    partition_clause,
    list_partition_folders,
)
from tillhouse.catalog.registry import describe_table
from tillhouse.functions.text import quoted, sql_text
from tillhouse.operators.skew import lookup_join
from tillhouse.scratch import materialize, unique_name

TARGET_FILE_BYTES = 128 << 20


def partition_files(spark: SparkSession, name: str) -> DataFrame:
    """Return the data file count (``files``) and total size (``bytes``) of each partition of a table."""
    partition_columns = list(describe_table(spark, name).partition_columns)
    files_df = (
        spark.table(name)
        .select(*partition_columns, "_metadata.file_path", "_metadata.file_size")
        .distinct()
    )
    return files_df.groupBy(partition_columns).agg(
        count("*").alias("files"), F.sum("file_size").alias("bytes")
    )


def compact_table(
    spark: SparkSession, name: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact partitions with too many files for their size, and return the pre-compaction ``partition_files``.

    A single job writes the compacted partitions to a new folder before any partition location is updated.
    Each partition switches atomically, so an interruption cannot lose or duplicate rows. Old files are retained
    for in-flight readers. The table must not be appended to during compaction.
    """
    definition = describe_table(spark, name)
    partition_columns = list(definition.partition_columns)
    if not partition_columns:
        raise ValueError(f"{name} is not partitioned")
    stats_df = materialize(partition_files(spark, name), "partition_files")
    # Wrap the partition values in a struct so that nulls compare equal.
    partition_key = struct(*map(quoted, partition_columns)).alias("_partition")
    target_files = ceil(col("bytes") / target_bytes)
    fragmented_df = stats_df.filter(col("files") > target_files).select(
        partition_key, target_files.alias("_files")
    )
    leading_values, total_files = fragmented_df.agg(
        collect_set(col("_partition")[partition_columns[0]]), F.sum("_files")
    ).first()
    if not total_files:
        return stats_df

    table_df = spark.table(name)
    leading_col = col(quoted(partition_columns[0]))
    salt = xxhash64("_metadata.file_path", "_metadata.row_index").alias("_place")
    candidates_df = table_df.filter(
        leading_col.isin(leading_values) | leading_col.isNull()
    ).select("*", partition_key, salt)
    df = lookup_join(candidates_df, fragmented_df, "_partition", spread_by="_place")
    # Use more tasks than files, so two salt buckets of a partition rarely collide and double a file's size.
    df = df.repartition(8 * total_files, "_partition", pmod("_place", "_files")).drop(
        "_partition", "_place", "_files"
    )
    # The leading underscore hides the folder from readers that list the table root instead of using the catalog.
    output_path = f"{definition.location}/{COMPACTED_FOLDER}/{unique_name('files')}"
    df.write.partitionBy(partition_columns).parquet(output_path)
    for sub_path, location in list_partition_folders(
        spark, output_path, partition_columns
    ).items():
        spark.sql(
            f"ALTER TABLE {name} {partition_clause(sub_path)} SET LOCATION {sql_text(location)}"
        )
    return stats_df
