"""Forecast daily units per category as a recent level multiplied by weekly seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
)

from tillhouse.marts.silver import load
from tillhouse.scratch import materialize

FORECAST_START = date(2025, 6, 3)
FORECAST_DAYS = 28
# Half-lives for exponential decay. The level changes faster than the weekly seasonality.
LEVEL_HALF_LIFE_DAYS = 56
SEASONALITY_HALF_LIFE_DAYS = 365
DAYS_PER_WEEK = 7


def _weighted_units(half_life: int) -> Column:
    return F.sum(col("units") * F.pow(lit(0.5), -col("offset") / half_life))


def _weekday_weights(history_days: int, half_life: int) -> list[float]:
    """Sum the decay weights per weekday, including days without sales. Index 0 is the forecast's first weekday."""
    return [
        sum(
            0.5 ** (age / half_life)
            for age in range(DAYS_PER_WEEK - day, history_days + 1, DAYS_PER_WEEK)
        )
        for day in range(DAYS_PER_WEEK)
    ]


def _weekly_seasonality(history: DataFrame) -> list[float]:
    """Return the factor for each weekday that converts a category's weighted historical units to a forecast.

    Seasonality is pooled across categories because a single category's daily sales are too noisy to estimate it.
    """
    by_weekday = history.groupBy(pmod("offset", lit(DAYS_PER_WEEK)))
    weekday_stats = by_weekday.agg(
        _weighted_units(SEASONALITY_HALF_LIFE_DAYS), -F.min("offset")
    ).collect()
    units = {day: total for day, total, _ in weekday_stats}
    history_days = max((age for _, _, age in weekday_stats), default=0)
    if not history_days:
        return [0.0] * DAYS_PER_WEEK
    weights = _weekday_weights(history_days, SEASONALITY_HALF_LIFE_DAYS)
    overall_mean = sum(units.values()) / sum(weights)
    means = [
        units.get(day, 0.0) / weight if weight else overall_mean
        for day, weight in enumerate(weights)
    ]
    normalizer = sum(
        mean * weight
        for mean, weight in zip(
            means, _weekday_weights(history_days, LEVEL_HALF_LIFE_DAYS)
        )
    )
    return [mean / normalizer if normalizer else 0.0 for mean in means]


def forecast_units(
    lines: DataFrame, start_date: date, horizon_days: int = FORECAST_DAYS
) -> DataFrame:
    """Return daily forecast and actual units from ``start_date`` for each category with sales before that date."""
    sales = lines.filter((col("quantity") > 0) & isnotnull("category"))
    daily_sales = sales.groupBy(
        "category", datediff("order_date", lit(start_date)).alias("offset")
    )
    daily_sales = materialize(
        daily_sales.agg(F.sum("quantity").alias("units")), "daily_units"
    )
    history = daily_sales.filter(col("offset") < 0)
    return (
        history.groupBy("category")
        .agg(_weighted_units(LEVEL_HALF_LIFE_DAYS).alias("level"))
        .withColumn("offset", explode(sequence(lit(0), lit(horizon_days - 1))))
        .join(daily_sales, ["category", "offset"], "left")
        .select(
            "category",
            date_add(lit(start_date), "offset").alias("day"),
            (
                col("level")
                * lit(_weekly_seasonality(history))[col("offset") % DAYS_PER_WEEK]
            ).alias("forecast_units"),
            coalesce("units", lit(0)).alias("actual_units"),
        )
    )


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a four-week forecast of daily units per category, alongside actual sales."""
    return forecast_units(load(spark, data_dir, "silver_lines"), FORECAST_START)
