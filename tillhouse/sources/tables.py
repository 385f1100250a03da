"""Readers for the raw input tables stored at ``<data_dir>/<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.schemas import SCHEMAS


def table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    """Read any table with the schema inferred from its files, for pass-through jobs."""
    return spark.read.parquet(table_path(data_dir, table))


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a known table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))
