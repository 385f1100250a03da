"""Tests comparing sketch-based estimates and Markov chain attribution with exact results."""

from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from tests.support import (
    assert_rows,
    at,
    connect_duckdb,
    collect_sorted_rows,
    write_tables,
)
from tillhouse.analytics import estimates
from tillhouse.analytics.journeys import channel_removal_effect


@pytest.fixture(params=["sf0.1", "awkward_dir", "empty_dir"])
def folder(request, data_root) -> str:
    return (
        str(data_root / request.param)
        if request.param == "sf0.1"
        else request.getfixturevalue(request.param)
    )


def query_duckdb(folder: str, sql: str) -> list[tuple]:
    with connect_duckdb(folder) as conn:
        return conn.sql(sql).fetchall()


def test_approx_reach_is_within_five_percent(spark, folder):
    sql = """SELECT campaign, date_trunc('month', touch_ts)::DATE AS month, count(DISTINCT customer_id), max(touch_ts)
        FROM campaign_touches WHERE COLUMNS(['customer_id', 'campaign', 'touch_ts']) IS NOT NULL
        GROUP BY CUBE (campaign, month) HAVING count(*) > 0"""
    exact = {row[:2]: row[2:] for row in query_duckdb(folder, sql)}
    estimated = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(estimates.approx_campaign_reach(spark, folder))
    }
    assert estimated == {
        key: (pytest.approx(reach, rel=0.05, abs=2), last)
        for key, (reach, last) in exact.items()
    }


def test_approx_quantiles_are_observed_values_within_rank_error(spark, folder):
    sql = """SELECT date_trunc('month', order_ts)::DATE, nullif(lower(trim(channel, ' ')), ''),
        list(total_amount ORDER BY total_amount) FROM shop_orders
        WHERE order_ts IS NOT NULL AND total_amount IS NOT NULL GROUP BY 1, 2"""
    groups = {row[:2]: row[2] for row in query_duckdb(folder, sql)}
    for month, channel, count, *percentiles in collect_sorted_rows(
        estimates.approx_order_quantiles(spark, folder)
    ):
        amounts = groups.pop((month, channel))
        assert count == len(amounts) and percentiles == sorted(percentiles)
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            ranks = [
                rank for rank, amount in enumerate(amounts, 1) if amount == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.001 * count + 1
            )
    assert not groups


def test_finds_heavy_hitters_and_excludes_infrequent_values(spark, folder):
    rows = collect_sorted_rows(estimates.approx_heavy_keys(spark, folder))
    for field in ("email", "item"):
        counts = dict(
            query_duckdb(
                folder,
                f"SELECT {field}, count(*) FROM landing_rows WHERE {field} <> '' GROUP BY 1",
            )
        )
        total = sum(counts.values())
        heavy_hitters = {value: stats for name, value, *stats in rows if name == field}
        assert {
            value for value, count in counts.items() if count >= 0.01 * total
        } <= heavy_hitters.keys()
        for value, stats in heavy_hitters.items():
            assert counts[value] >= 0.008 * total
            assert stats == [pytest.approx(counts[value], abs=0.002 * total), total]


def conversion(transitions: dict, removed_channel: str | None = None) -> float:
    probs = defaultdict(float, {("converted",): 1.0})
    for _ in range(3000):
        for state, outgoing in transitions.items():
            if state != removed_channel:
                probs[state] = (
                    sum(count * probs[target] for target, count in outgoing.items())
                    / outgoing.total()
                )
    return probs[("start",)]


def test_removal_effects_match_iterative_markov_chain_solution(spark, folder):
    sql = """SELECT list(channel ORDER BY ts, channel IS NULL, id) FROM (
            SELECT customer_id, touch_ts AS ts, touch_id AS id, channel FROM campaign_touches
            WHERE touch_type IN ('opened', 'clicked') AND channel IS NOT NULL
            UNION SELECT customer_id, order_ts, order_id, NULL FROM shop_orders
        ) WHERE customer_id IS NOT NULL AND ts IS NOT NULL GROUP BY customer_id"""
    transitions = defaultdict(Counter)
    for (events,) in query_duckdb(folder, sql):
        for source, target in pairwise([None, *events, ("lost",)]):
            if source is not None:
                transitions[source][("converted",) if target is None else target] += 1
            elif isinstance(target, str):
                transitions[("start",)][target] += 1
    effects = {
        state: 1 - conversion(transitions, state) / conversion(transitions)
        for state in transitions
        if isinstance(state, str)
    }
    assert_rows(
        channel_removal_effect(spark, folder),
        [
            (
                channel,
                transitions[channel].total(),
                effect,
                effect / sum(effects.values()),
            )
            for channel, effect in effects.items()
        ],
    )


def test_attribution_is_null_without_conversions(spark, tmp_path):
    touch = {
        "touch_id": 1,
        "customer_id": 1,
        "channel": "sms",
        "touch_type": "opened",
        "touch_ts": at("2024-01-01"),
    }
    assert_rows(
        channel_removal_effect(spark, write_tables(tmp_path, campaign_touches=[touch])),
        [("sms", 1, None, None)],
    )
