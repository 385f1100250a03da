"""Exact aggregation of monetary amounts.

Shop amounts are small enough for a plain decimal sum. The sales feed allows prices that use all 38 digits
of decimal precision, so a product or partial sum can overflow even when the final result fits. ``WideAmount``
splits such amounts across two columns to avoid intermediate overflow.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    try_add,
    try_divide,
    try_multiply,
    try_sum,
    when,
)

from tillhouse.functions.text import as_column

MONEY = "decimal(38,2)"
FEED_MONEY = "decimal(38,4)"
TRILLION = Decimal(10**12)


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or null if there are none."""
    return F.sum(amount).cast(MONEY)


def money_or_zero(amount: Column | str) -> Column:
    return coalesce(as_column(amount).cast(MONEY), lit(0).cast(MONEY))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, because decimal division keeps only six places. Returns null on division by zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


@dataclass(frozen=True)
class WideAmount:
    """An amount split across two columns as ``trillions * 10**12 + rest``."""

    trillions: Column
    rest: Column

    @classmethod
    def of(cls, amount: Column | str) -> WideAmount:
        amount = as_column(amount)
        is_small = amount.between(-TRILLION, TRILLION)
        remainder = amount % TRILLION
        trillions = ((amount - remainder) / TRILLION).cast("decimal(23,0)")
        return cls(
            when(is_small, 0).otherwise(trillions),
            when(is_small, amount).otherwise(remainder),
        )

    @classmethod
    def named(cls, name: str) -> WideAmount:
        """Build an amount from the DataFrame columns created by ``columns(name)``."""
        return cls(col(f"{name}_trillions"), col(f"{name}_rest"))

    def columns(self, name: str) -> list[Column]:
        return [
            self.trillions.alias(f"{name}_trillions"),
            self.rest.alias(f"{name}_rest"),
        ]

    def map(self, linear_fn: Callable[[Column], Column]) -> WideAmount:
        """Apply an operation that distributes over addition, such as a sum or a multiplication."""
        return WideAmount(linear_fn(self.trillions), linear_fn(self.rest))

    def times(self, factor: Column | str) -> WideAmount:
        return self.map(lambda part: part * as_column(factor))

    def summed(self) -> WideAmount:
        return self.map(try_sum)

    def value(self) -> Column:
        """Combine both parts into a single decimal, returning null on overflow."""
        return try_add(try_multiply(self.trillions, lit(TRILLION)), self.rest).try_cast(
            FEED_MONEY
        )
