"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, substring, translate, trunc

from tillhouse.functions.text import as_column

EPOCH = datetime(1970, 1, 1)
RUN_LABEL_FORMAT = "%Y%m%d_%H%M%S"


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)


def time_literal(timestamp: datetime) -> Column:
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def run_label(timestamp: datetime) -> str:
    """The name that a run's archive folder and table versions carry, like 20250701_020000."""
    return timestamp.strftime(RUN_LABEL_FORMAT)


def run_label_column(timestamp: Column | str) -> Column:
    """Format a timestamp column the same way as ``run_label``."""
    return translate(substring(as_column(timestamp).cast("string"), 1, 19), " -:", "_")


def micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def epoch_micros(timestamp: Column | str) -> Column:
    seconds = (as_column(timestamp) - time_literal(EPOCH)).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("long")


def from_epoch_micros(microseconds: Column) -> Column:
    return time_literal(EPOCH) + lit(timedelta(microseconds=1)) * microseconds


def floor_to(value: Column, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step`` using exact integer arithmetic."""
    return value - pmod(value, lit(step))


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the start of the fixed-width bucket containing ``timestamp``, in epoch microseconds."""
    return floor_to(epoch_micros(timestamp), micros(width))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from ``start`` to ``end``, truncating any fraction."""
    return (as_column(end) - as_column(start)).cast("long")


def day_of(timestamp: Column | str) -> Column:
    return as_column(timestamp).cast("date")


def month_of(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(day_of(timestamp), "month")
