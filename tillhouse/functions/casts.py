"""Strict parsing of strings into decimals, dates and timestamps.

Spark's casts are too permissive for feed data (``2025`` as a date, non-ASCII digits, tabs as padding),
so each parser validates the format before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

from tillhouse.functions.text import as_column, matches_fully

MANTISSA = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
ISO_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def try_number(text: Column | str, precision: int, scale: int) -> Column:
    """Parse a decimal with an optional sign, decimal point, exponent and surrounding spaces.

    Extra decimal places are rounded half away from zero. Returns null for invalid input or on overflow.
    """
    text = as_column(text)
    decimal_type = f"decimal({precision},{scale})"
    # An exponent such as e-999999999 would make the decimal cast compute a billion digits.
    is_negligible = F.abs(text.try_cast("double")) < 10.0 ** -(scale + 1)
    scientific_value = when(is_negligible, lit(0).cast(decimal_type)).otherwise(
        text.try_cast(decimal_type)
    )
    return when(
        matches_fully(text, f" *{MANTISSA} *"), text.try_cast(decimal_type)
    ).when(matches_fully(text, f" *{MANTISSA}[eE][+-]?[0-9]+ *"), scientific_value)


def try_date(text: Column | str) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is invalid."""
    return when(matches_fully(text, ISO_DATE), as_column(text).try_cast("date"))


def try_utc_time(text: Column | str) -> Column:
    """A real time written exactly like 2024-03-09T17:05:00Z."""
    is_valid_format = matches_fully(text, f"{ISO_DATE}T{ISO_TIME}Z")
    return when(is_valid_format, as_column(text).try_cast("timestamp_ntz"))
