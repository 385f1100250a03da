"""As-of joins, time window aggregates and sessionization that avoid a per-key cross join."""

from collections.abc import Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lag,
    lit,
    sequence,
    struct,
    when,
)

from tillhouse.functions.times import epoch_micros, floor_to, micros, time_bucket
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.running import AssociativeAggregate, running

# Each key's events are split into buckets of this width to limit the size of a window partition.
TIME_BUCKET = timedelta(hours=1)


def running_aggregates_by_time(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreakers: Sequence[Column | str] = (),
    **aggs: AssociativeAggregate,
) -> DataFrame:
    """Add running aggregates per key, ordered by ``time_col`` and then ``tiebreakers``."""
    return running(
        df, keys, time_bucket(time_col, TIME_BUCKET), [time_col, *tiebreakers], **aggs
    )


def asof_join(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    *,
    row_time: str,
    event_time: str,
    event_id: str,
    direction: Literal["backward", "forward"] = "backward",
    within: timedelta | None = None,
    name: str = "match",
) -> DataFrame:
    """Join each row to the nearest event with the same key, as a struct column that is null if none matches.

    ``backward`` matches the latest event at or before the row, breaking ties by the highest ``event_id``.
    ``forward`` matches the earliest event at or after it, breaking ties by the lowest. ``within`` is inclusive.
    """
    sort_cols = [event_time, event_id]
    event_struct = struct(
        *sort_cols,
        *(column for column in events_df.columns if column not in {*keys, *sort_cols}),
    )
    timeline_df = union_by_name(
        [
            df.withColumn("_time", col(row_time)),
            events_df.dropna(subset=[*keys, event_time]).select(
                *keys, col(event_time).alias("_time"), event_struct.alias(name)
            ),
        ]
    ).withColumn("_is_probe", col(name).isNull())
    bucket = time_bucket("_time", TIME_BUCKET)
    time = col("_time")
    if direction == "backward":
        matched_df = running(
            timeline_df,
            keys,
            bucket,
            [time, "_is_probe"],
            **{name: AssociativeAggregate(F.max, col(name))},
        )
    else:
        latest_first = [time.desc(), "_is_probe"]
        matched_df = running(
            timeline_df,
            keys,
            -bucket,
            latest_first,
            **{name: AssociativeAggregate(F.min, col(name))},
        )
    match = col(name)
    if within is not None:
        match = when(F.abs(col(row_time) - match[event_time]) <= lit(within), match)
    return matched_df.filter("_is_probe").select(*df.columns, match.alias(name))


def range_window_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    *,
    before: timedelta = timedelta(0),
    after: timedelta = timedelta(0),
    **values: Column,
) -> DataFrame:
    """Add a per-key sum of each value over the inclusive range ``[time_col - before, time_col + after]``.

    Time buckets are at least as wide as that range, and a row is replicated to an adjacent bucket if a window
    frame there can include it. Each sum is the difference of two cumulative sums, so the cost stays linear
    regardless of frame size. An empty sum is 0; rows with a null timestamp are dropped.
    """
    before_us = micros(before)
    after_us = micros(after)
    width_us = max(before_us + after_us, micros(TIME_BUCKET))
    ts_us = col("_at")
    buckets = sequence(
        floor_to(ts_us - after_us, width_us),
        floor_to(ts_us + before_us, width_us),
        lit(width_us).cast("long"),
    )
    exploded_df = df.withColumns({"_at": epoch_micros(time_col), **values}).withColumn(
        "_slot", explode(buckets)
    )
    bucket_window = Window.partitionBy(*keys, "_slot").orderBy(ts_us)

    def cumulative_sum(name: str, offset_us: int) -> Column:
        frame = bucket_window.rangeBetween(Window.unboundedPreceding, offset_us)
        return coalesce(F.sum(name).over(frame), lit(0))

    return (
        exploded_df.withColumns(
            {
                name: cumulative_sum(name, after_us)
                - cumulative_sum(name, -before_us - 1)
                for name in values
            }
        )
        .filter(col("_slot") == floor_to(ts_us, width_us))
        .drop("_at", "_slot")
    )


def sessionize(
    df: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta, **values: Column
) -> DataFrame:
    """Return one row per session of events at most ``gap`` apart: session_no, start_ts, end_ts and summed values.

    Events in the same ``gap``-wide bucket always share a session, so they are pre-aggregated before the shuffle.
    Each key's window partition then has at most one row per time bucket, regardless of its event count.
    """

    def build_aggs(
        start_col: str, end_col: str, sum_cols: dict[str, Column]
    ) -> list[Column]:
        bounds = [F.min(start_col).alias("start_ts"), F.max(end_col).alias("end_ts")]
        return bounds + [F.sum(value).alias(name) for name, value in sum_cols.items()]

    buckets_df = df.groupBy(*keys, time_bucket(time_col, gap).alias("_slot")).agg(
        *build_aggs(time_col, time_col, values)
    )
    key_window = Window.partitionBy(*keys).orderBy("start_ts")
    is_same_session = col("start_ts") - lag("end_ts").over(key_window) <= lit(gap)
    return (
        buckets_df.withColumn("_opens", when(is_same_session, 0).otherwise(1))
        .withColumn("session_no", F.sum("_opens").over(key_window))
        .groupBy(*keys, "session_no")
        .agg(*build_aggs("start_ts", "end_ts", {name: col(name) for name in values}))
    )
