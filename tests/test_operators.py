"""Tests comparing the window and join operators with brute-force results on skewed data."""

from datetime import timedelta
from functools import partial
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    lit,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from tests.support import assert_rows, at, collect_sorted_rows
from tillhouse.operators.dedup import keep_latest
from tillhouse.operators.frames import collect_bounded
from tillhouse.operators.merge import replay_upserts, upsert
from tillhouse.operators.quality import Rule, filter_invalid_rows, filter_valid_rows
from tillhouse.operators.quantiles import nearest_rank, order_statistics, upper_middle
from tillhouse.operators.running import AssociativeAggregate, number_rows, running
from tillhouse.operators.skew import find_hot_keys, lookup_join, salted_join
from tillhouse.operators.timeline import asof_join, range_window_sums, sessionize
from tillhouse.session import create_literal_df

EVENT_SCHEMA = "id bigint, key string, ts timestamp_ntz"
HOUR = timedelta(hours=1)


def generate_events(seed: int, count: int) -> list[tuple]:
    rng = Random(seed)
    start = at("1969-12-31 12:00")
    keys = ["hot", "hot", "hot", "a", "b", None]
    return [
        (
            index,
            rng.choice(keys),
            start
            + timedelta(
                minutes=30 * rng.randrange(60), microseconds=rng.choice([0, 0, 1])
            ),
        )
        for index in range(count)
    ]


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(params=[100, 10_000], ids=["one hot key", "none"])
def hot_keys(request, monkeypatch):
    monkeypatch.setattr(
        "tillhouse.operators.running.hot_keys_of",
        partial(find_hot_keys, min_rows=request.param),
    )


def test_running_buckets_only_hot_keys_and_profiles_table_once(
    spark, no_broadcast, monkeypatch
):
    def add_row_number(df):
        return running(
            df,
            ["key"],
            shiftright("id", 12),
            ["id"],
            number=AssociativeAggregate(F.sum, lit(1)),
        )

    uniform, skewed = (
        spark.range(600_000).selectExpr("id", f"{key} AS key")
        for key in ("id", "if(id % 3 = 0, 0, id)")
    )
    assert get_executed_plan(add_row_number(uniform)).count("Range") == 1
    partitions = (
        add_row_number(skewed)
        .groupBy(spark_partition_id())
        .agg(count_if(col("number") > 1))
        .collect()
    )
    assert (
        sum(count for _, count in partitions) == 199_999
        and max(count for _, count in partitions) < 150_000
    )
    monkeypatch.setattr("tillhouse.operators.skew.find_hot_keys", None)
    add_row_number(skewed)


def test_running_totals_carry_across_buckets(spark, hot_keys):
    rows = generate_events(1, 300)
    result = running(
        create_literal_df(spark, rows, EVENT_SCHEMA),
        ["key"],
        shiftright("id", 3),
        ["id"],
        total=AssociativeAggregate(F.sum, col("id")),
        latest=AssociativeAggregate(F.max, col("ts"), include_current=False),
    )
    preceding = {
        row: [other for other in rows[: row[0]] if other[1] == row[1]] for row in rows
    }
    assert_rows(
        result,
        [
            (
                *row,
                row[0] + sum(o[0] for o in preceding[row]),
                max((o[2] for o in preceding[row]), default=None),
            )
            for row in rows
        ],
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = number_rows(
            spark.range(5000).select(xxhash64("id").alias("key")), [desc("key")]
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [
        position for _, position in sorted(collect_sorted_rows(numbered), reverse=True)
    ] == list(range(1, 5001))


@pytest.mark.parametrize("direction", ["backward", "forward"])
def test_asof_join_matches_nearest_event_within_tolerance(spark, direction, hot_keys):
    rows = generate_events(2, 200)
    events = generate_events(3, 80)
    matched = asof_join(
        create_literal_df(spark, [*rows, (-1, "hot", None)], EVENT_SCHEMA),
        create_literal_df(spark, [*events, (-2, "hot", None)], EVENT_SCHEMA),
        ["key"],
        row_time="ts",
        event_time="ts",
        event_id="id",
        direction=direction,
        within=3 * HOUR,
    )

    def find_nearest(key, ts):
        sign, choose = (1, max) if direction == "backward" else (-1, min)
        candidates = [
            (t, i)
            for i, k, t in events
            if key and k == key and timedelta(0) <= sign * (ts - t) <= 3 * HOUR
        ]
        return choose(candidates)[1] if candidates else None

    assert_rows(
        matched.select("id", "match.id"),
        [(-1, None), *((i, find_nearest(key, ts)) for i, key, ts in rows)],
    )


@pytest.mark.parametrize(
    "before, after", [(HOUR / 2, 0 * HOUR), (0 * HOUR, HOUR), (5 * HOUR, 2 * HOUR)]
)
def test_range_window_sums_use_inclusive_bounds(spark, before, after):
    rows = generate_events(4, 300)
    df = create_literal_df(spark, rows, EVENT_SCHEMA)
    assert_rows(
        range_window_sums(
            df, ["key"], "ts", before=before, after=after, total=col("id")
        ),
        [
            (
                i,
                key,
                ts,
                sum(
                    j for j, k, t in rows if k == key and ts - before <= t <= ts + after
                ),
            )
            for i, key, ts in rows
        ],
    )


def test_sessions_have_no_max_duration_and_split_only_when_gap_is_exceeded(spark):
    start = at("2024-03-09 23:10")
    timestamps = [start + step * HOUR for step in range(100)]
    after_gap = timestamps[-1] + HOUR + timedelta(microseconds=1)
    df = create_literal_df(
        spark,
        [(1, "a", ts) for ts in [*timestamps, after_gap, after_gap]],
        EVENT_SCHEMA,
    )
    assert_rows(
        sessionize(df, ["key"], "ts", HOUR, events=col("id")),
        [("a", 1, start, timestamps[-1], 100), ("a", 2, after_gap, after_gap, 2)],
    )


def test_order_statistics_are_exact(spark):
    rng = Random(5)
    values = [
        0,
        0,
        0,
        None,
        *(
            rng.randint(-(10**15), 10**15) // 10 ** rng.randrange(15)
            for _ in range(150)
        ),
    ]
    rows = [(rng.choice(["a", "a", None]), rng.choice(values)) for _ in range(1000)] + [
        ("one", 7),
        ("none", None),
    ]
    groups = {
        key: sorted(v for k, v in rows if k == key and v is not None)
        for key in ("a", None, "one")
    }
    df = create_literal_df(spark, rows, "key string, value bigint")
    assert_rows(
        order_statistics(
            df, ["key"], "value", p90=nearest_rank(90), middle=upper_middle
        ),
        [
            (key, len(v), v[-(-len(v) * 9 // 10) - 1], v[len(v) // 2])
            for key, v in groups.items()
        ],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcast, how):
    facts = spark.range(600).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 3 = 1 THEN id END AS key"
    )
    lookup = spark.range(300).selectExpr("int(id) AS key", "-id AS value")
    skewed_keys = find_hot_keys(facts, ["key"], min_rows=10)
    assert len(skewed_keys.hashes) == 2
    assert_rows(
        salted_join(facts, lookup, ["key"], how, ["id"], skewed_keys),
        collect_sorted_rows(facts.join(lookup, "key", how)),
    )


def test_lookup_join_distributes_hot_key_across_partitions(spark, no_broadcast):
    facts = spark.range(900_000).selectExpr(
        "xxhash64(id) AS id", "if(id % 3 = 0, 1, id) AS key"
    )
    joined = lookup_join(facts, spark.range(900_000).toDF("key"), "key", spread_by="id")
    by_partition = joined.groupBy(spark_partition_id())
    partitions = by_partition.agg(
        count_if(col("key") == 1).alias("hot"), F.max("id")
    ).collect()
    assert sum(partition.hot for partition in partitions) == 300_001
    assert max(partition.hot for partition in partitions) < 200_000


def test_keep_latest_applies_partial_group_limit_before_shuffle(spark):
    rows = generate_events(6, 100)
    latest = keep_latest(
        create_literal_df(spark, rows, EVENT_SCHEMA), ["key"], ["ts", "id"]
    )
    assert "Partial" in get_executed_plan(latest)
    keys = {key for _, key, _ in rows}
    assert_rows(
        latest,
        [
            max(
                (row for row in rows if row[1] == key), key=lambda row: (row[2], row[0])
            )
            for key in keys
        ],
    )


def test_upsert_overwrites_with_nulls_and_never_matches_null_keys(spark):
    schema = "key string, value int, origin string"
    target = create_literal_df(
        spark, [("a", 1, None), ("b", 2, "old"), (None, 3, "old")], schema
    )
    source = create_literal_df(
        spark, [("a", None, "new"), ("c", 4, "new"), (None, 5, "new")], schema
    )
    assert_rows(
        upsert(target, source, ["key"], ["value"]),
        [
            ("a", None, None),
            ("b", 2, "old"),
            ("c", 4, "new"),
            (None, 3, "old"),
            (None, 5, "new"),
        ],
    )


def test_replay_matches_sequential_upserts_for_full_and_partly_compacted_logs(spark):
    rng, update_cols = Random(7), ["value", "batch"]
    rows = [
        (key, rng.choice([1, None]), n, n)
        for n in range(4)
        for key in rng.sample([*"abcd", None], 3)
    ]
    changes = create_literal_df(
        spark, rows, "key string, value int, origin int, batch int"
    )
    expected_df = changes.limit(0)
    for batch in range(4):
        expected_df = upsert(
            expected_df, changes.filter(col("batch") == batch), ["key"], update_cols
        )
    compacted_df = replay_upserts(
        changes.filter("batch > 1"), ["key"], update_cols, "batch"
    )
    for changelog in (changes, changes.filter("batch <= 1").union(compacted_df)):
        assert_rows(
            replay_upserts(changelog, ["key"], update_cols, "batch"),
            collect_sorted_rows(expected_df),
        )


def test_each_row_is_valid_or_tagged_with_first_failed_rule(spark):
    df = create_literal_df(spark, [(1,), (0,), (-1,), (None,)], "n int")
    rules = [Rule("isn't natural", "n >= 0"), Rule("not positive", "n > 0")]
    assert_rows(filter_valid_rows(df, rules), [(1,)])
    assert_rows(
        filter_invalid_rows(df, rules),
        [(0, "not positive"), (-1, "isn't natural"), (None, "isn't natural")],
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 2 rows"):
        collect_bounded(spark.range(3), 2, "rows")
