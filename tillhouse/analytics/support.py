"""Customer support performance metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, isnotnull, struct, when

from tillhouse.functions.times import month_of, seconds_between
from tillhouse.marts.silver import load
from tillhouse.operators.quantiles import nearest_rank, order_statistics
from tillhouse.scratch import materialize


def compute_resolution_metrics(tickets: DataFrame) -> DataFrame:
    """Compute ticket volume, exact resolution time percentiles and mean rating per month opened and issue type.

    A ticket counts as resolved if ``resolved_ts`` is non-null and not before ``opened_ts``, regardless of status.
    """
    duration = seconds_between("opened_ts", "resolved_ts")
    ticket_facts = tickets.filter(isnotnull("opened_ts")).select(
        # Wrap the key in a struct so the join below is null-safe for null issue types.
        struct(month_of("opened_ts").alias("month"), "issue_type").alias("queue"),
        when(duration >= 0, duration).alias("seconds"),
        "rating",
    )
    ticket_facts = materialize(ticket_facts, "tickets")
    volume = ticket_facts.groupBy("queue").agg(
        count("*").alias("tickets"),
        count("seconds").alias("resolved"),
        avg("rating").alias("avg_rating"),
    )
    resolution_percentiles = order_statistics(
        ticket_facts,
        ["queue"],
        "seconds",
        median_seconds=nearest_rank(50),
        p90_seconds=nearest_rank(90),
    )
    return volume.join(resolution_percentiles, "queue", "left").select(
        "queue.*", "tickets", "resolved", "median_seconds", "p90_seconds", "avg_rating"
    )


def support_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report support volume, resolution times and ratings per month and issue type."""
    return compute_resolution_metrics(load(spark, data_dir, "silver_tickets"))
