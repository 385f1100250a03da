"""Full-table readers for the services' relational databases."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.tables import read_with_inferred_schema

# Spark reads unsigned 64-bit columns as decimal(20,0).
INTEGER_TYPES = {"int", "bigint", "decimal(20,0)"}


class TableSource(Protocol):
    def read(self, spark: SparkSession, service: str, table: str) -> DataFrame: ...


@dataclass(frozen=True)
class ParquetSource:
    """Table dumps stored at ``<data_dir>/<table>.parquet``. ``dumps`` overrides the dump name per table."""

    data_dir: str
    dumps: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, service: str, table: str) -> DataFrame:
        return read_with_inferred_schema(
            spark, self.data_dir, self.dumps.get(table, table)
        )


@dataclass(frozen=True)
class JdbcSource:
    """A JDBC database with one schema per service.

    Reads are split into at most ``connections`` partitions on the first integer column, which should be indexed.
    The bounds only control partitioning: rows with out-of-range or null values are still read.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def read(self, spark: SparkSession, service: str, table: str) -> DataFrame:
        name = f"{service}.{table}"
        properties = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.properties,
        }
        unpartitioned = spark.read.jdbc(self.url, name, properties=properties)
        partition_column = next(
            (
                column
                for column, dtype in unpartitioned.dtypes
                if dtype in INTEGER_TYPES
            ),
            None,
        )
        if partition_column is None:
            return unpartitioned
        bounds_query = f"(SELECT MIN({partition_column}) AS low, MAX({partition_column}) AS high FROM {name}) bounds"
        lower, upper = spark.read.jdbc(
            self.url, bounds_query, properties=properties
        ).first()
        if lower is None:
            return unpartitioned
        return spark.read.jdbc(
            self.url,
            name,
            partition_column,
            lower,
            upper,
            self.connections,
            properties=properties,
        )


def open_source(
    location: str, properties: Mapping[str, str] | None = None, connections: int = 16
) -> TableSource:
    """Create a table source from a ``jdbc:`` URL or a directory of Parquet tables."""
    return (
        JdbcSource(location, properties or {}, connections)
        if location.startswith("jdbc:")
        else ParquetSource(location)
    )
