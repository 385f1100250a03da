"""Table profiling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, inline, lit, struct

from tillhouse.functions.text import quoted


def column_counts(df: DataFrame, **labels: str) -> DataFrame:
    """Profile every column in a single scan.

    Return one row per column with the ``labels``, its name, position, ``row_count`` and ``non_null_count``.
    """
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("position"),
            count("*").alias("row_count"),
            count(quoted(name)).alias("non_null_count"),
        )
        for position, name in enumerate(df.columns, 1)
    ]
    label_cols = [lit(value).alias(name) for name, value in labels.items()]
    return df.agg(array(*column_stats).alias("columns")).select(
        *label_cols, inline("columns")
    )
