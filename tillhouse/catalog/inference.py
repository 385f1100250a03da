"""Type inference for string columns, based on the fraction of values that match each candidate type."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    split_part,
    struct,
    try_divide,
    when,
)

from tillhouse.functions.casts import ISO_TIME, ISO_DATE, MANTISSA, try_date
from tillhouse.functions.text import matches_fully, trim_to_null

# Manually produced files always contain some invalid values, so only this fraction of non-empty values must match.
MIN_TYPE_MATCH_RATIO = 0.9
MAX_DECIMAL_PLACES = 9


def infer_column_types(
    cells: DataFrame, group_by: Sequence[str], exact: bool = False
) -> DataFrame:
    """Infer the narrowest ``data_type`` that matches enough ``text`` values in each ``group_by`` group.

    ``fit`` is the fraction of non-empty values that match that type. Integers with a leading zero are treated as
    string codes. If ``exact`` is set, every value must match the type in a format that Spark's readers accept.
    """
    text = col("text") if exact else trim_to_null("text")
    is_numeric_candidate = ~text.rlike(r"\A(0[0-9]|\+)" if exact else r"\A0[0-9]")
    decimal_pattern = (
        f"[+-]?(?:[0-9]{{1,28}}|[0-9]{{0,28}}\\.[0-9]{{1,{MAX_DECIMAL_PLACES}}})"
    )
    type_checks = {
        "boolean": (text if exact else lower(text)).isin("true", "false"),
        "bigint": is_numeric_candidate
        & matches_fully(text, "[+-]?[0-9]+")
        & isnotnull(text.try_cast("long")),
        "decimal": is_numeric_candidate & matches_fully(text, decimal_pattern),
        "double": is_numeric_candidate
        & matches_fully(text, f"{MANTISSA}(?:[eE][+-]?[0-9]+)?"),
        "date": isnotnull(try_date(text)),
        "timestamp_ntz": matches_fully(
            text, rf"{ISO_DATE}(?:[T ]{ISO_TIME}(?:\.[0-9]+)?Z?)?"
        ),
    }
    if exact:
        is_strict_timestamp = matches_fully(
            text, rf"{ISO_DATE}[T ]{ISO_TIME}(?:\.[0-9]{{1,6}})?"
        )
        type_checks["timestamp_ntz"] = is_strict_timestamp & isnotnull(
            text.try_cast("timestamp_ntz")
        )
        type_checks["double"] &= ~matches_fully(text, "-?[0-9]{16,}")
    scale = F.max(
        when(type_checks["decimal"], length(split_part(text, lit("."), lit(2))))
    )
    match_ratios = [
        try_divide(count_if(check), count(text)).alias(name)
        for name, check in type_checks.items()
    ]

    def build_candidate(data_type: Column, match_ratio: Column) -> Column:
        return when(
            match_ratio >= (1 if exact else MIN_TYPE_MATCH_RATIO),
            struct(data_type.alias("data_type"), match_ratio.alias("fit")),
        )

    ddl_types = {name: lit(name) for name in type_checks} | {
        "decimal": format_string("decimal(38,%d)", "scale")
    }
    inferred_type = coalesce(
        *(build_candidate(ddl_types[name], col(name)) for name in type_checks),
        build_candidate(lit("string"), lit(1.0)),
    )
    return (
        cells.groupBy(*group_by)
        .agg(scale.alias("scale"), *match_ratios)
        .select(*group_by, inline(array(inferred_type)))
    )
