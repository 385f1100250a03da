"""Row validation by an ordered list of rules."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tillhouse.functions.text import sql_text


@dataclass(frozen=True)
class Rule:
    """A rule that rejects a row with ``reason`` when the SQL condition ``requirement`` is false or null."""

    reason: str
    requirement: str


def first_failure_reason(rules: Sequence[Rule]) -> Column:
    """Return the reason of the first rule that the row fails, or null for a valid row."""
    when_clauses = (
        f"WHEN ({rule.requirement}) IS NOT TRUE THEN {sql_text(rule.reason)}"
        for rule in rules
    )
    return expr(f"CASE {' '.join(when_clauses)} END")


def filter_valid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    return df.filter(first_failure_reason(rules).isNull())


def filter_invalid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return exactly the rows that ``filter_valid_rows`` drops, each with its ``error_reason``."""
    return df.withColumn("error_reason", first_failure_reason(rules)).filter(
        col("error_reason").isNotNull()
    )
