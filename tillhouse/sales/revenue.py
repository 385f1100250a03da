"""Revenue reports over the processed sales lines. Sums are exact and become null on overflow."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    grouping,
    inline,
    lag,
    lead,
    lit,
    struct,
    try_sum,
    when,
)

from tillhouse.functions.money import WideAmount
from tillhouse.functions.text import cleaned
from tillhouse.functions.times import month_of
from tillhouse.sales import feed
from tillhouse.sales.changes import line_history_window
from tillhouse.sales.landed import current_lines, latest_per_run, run_times
from tillhouse.sources.tables import read_table


def _line_revenue() -> WideAmount:
    return WideAmount.of("unitprice").times("quantity")


def revenue_rollup(lines_df: DataFrame) -> DataFrame:
    """Aggregate sales metrics by month and item, with monthly subtotals and a grand total."""
    amounts_df = lines_df.select(
        month_of("order_date").alias("month"),
        "item",
        "sales_order_number",
        "quantity",
        *_line_revenue().columns("revenue"),
        *WideAmount.of(coalesce("tax", lit(0))).columns("tax"),
    )
    level = (
        when(grouping("month") == 1, "total")
        .when(grouping("item") == 1, "month")
        .otherwise("item")
    )
    metrics = {
        "line_count": count("*"),
        "order_count": count_distinct("sales_order_number"),
        "units": F.sum(col("quantity").cast("decimal(28,0)")),
        "revenue": WideAmount.named("revenue").summed().value(),
        "tax": WideAmount.named("tax").summed().value(),
    }
    return (
        amounts_df.rollup("month", "item")
        .agg(
            level.alias("level"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select("level", "month", "item", *metrics)
    )


def restatements(latest_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return each order month's line count and revenue as of each run, with that run's revenue change.

    To avoid rebuilding snapshots, each update is recorded as a delta (new amount minus previous amount).
    The deltas are summed by month and run, then accumulated into running totals.
    """
    entry = struct("quantity", "unitprice", lit(1).alias("lines"))
    reversal = struct(
        (-col("quantity")).alias("quantity"), "unitprice", lit(-1).alias("lines")
    )
    deltas_df = (
        latest_df.withColumn(
            "reversal",
            when(
                feed.has_complete_merge_key(), lag(reversal).over(line_history_window())
            ),
        )
        .select(
            "run_ts",
            month_of("order_date").alias("month"),
            inline(array(entry, "reversal")),
        )
        .groupBy("month", "run_ts")
        .agg(F.sum("lines").alias("lines"), *_line_revenue().summed().columns("change"))
    )
    revenue_delta = WideAmount.named("change")
    month_window = Window.partitionBy("month").orderBy("run_ts")
    running_totals_df = deltas_df.select(
        "month",
        col("run_ts").alias("since"),
        lead("run_ts").over(month_window).alias("until"),
        F.sum("lines").over(month_window).alias("line_count"),
        revenue_delta.map(lambda part: try_sum(part).over(month_window))
        .value()
        .alias("revenue"),
        revenue_delta.value().alias("change"),
        runs_df.agg(collect_set("run_ts")).scalar().alias("runs"),
    )
    valid_from = col("since")
    valid_to = col("until")
    runs_in_range = F.filter(
        "runs",
        lambda run_ts: (run_ts >= valid_from)
        & (valid_to.isNull() | (run_ts < valid_to)),
    )
    return running_totals_df.withColumn("run_ts", explode(runs_in_range)).select(
        "run_ts",
        "month",
        "line_count",
        "revenue",
        when(col("run_ts") == valid_from, col("change"))
        .otherwise(0)
        .alias("revenue_change"),
    )


def match_buyers(lines_df: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate line count and revenue by buyer email and join the matching shop accounts.

    Both sides are aggregated to one row per email first, so shared addresses cannot cause join fan-out.
    """
    email = cleaned("email").alias("email")
    buyers_df = lines_df.groupBy(email).agg(
        count("*").alias("line_count"),
        _line_revenue().summed().value().alias("revenue"),
    )
    accounts_df = customers.groupBy(email).agg(
        count("*").alias("match_count"), F.min("customer_id").alias("customer_id")
    )
    return buyers_df.join(accounts_df, "email", "left").fillna(0, ["match_count"])


def sales_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the processed sales lines by month and item."""
    return revenue_rollup(current_lines(spark, data_dir))


def sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving and corrected lines changed each order month's revenue between runs."""
    return restatements(latest_per_run(spark, data_dir), run_times(spark, data_dir))


def sales_customer_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the feed's buyers to shop customers by email, including unmatched and ambiguous addresses."""
    return match_buyers(
        current_lines(spark, data_dir), read_table(spark, data_dir, "shop_customers")
    )
