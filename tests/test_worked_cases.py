"""Boundary tests for each rule, with hand-computed results independent of the reference SQL. All data is synthetic."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support import assert_rows, at, write_tables
from tillhouse.analytics.campaigns import campaign_funnel
from tillhouse.analytics.risk import account_takeover
from tillhouse.marts.gold import GOLD
from tillhouse.marts.silver import load
from tillhouse.sales import audits
from tillhouse.sales.feed import SUPPLY_SALES

NOW = at("2024-12-31 12:00")
TICK = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
PRODUCTS = [
    {"product_id": key, "category": name}
    for key, name in enumerate([" Toys", "toys", "books", ""], 1)
]


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in values]


def orders(*values: tuple) -> list[dict]:
    rows_with_ids = [(order_id, *row) for order_id, row in enumerate(values, 1)]
    return rows("order_id customer_id order_ts total_amount", *rows_with_ids)


def lines(*values: tuple) -> list[dict]:
    return rows("line_id order_id product_id quantity unit_price", *values)


@pytest.fixture
def mart(spark, tmp_path):
    def build_mart(name: str, num_customers: int, **tables: list[dict]):
        customers = [
            {"customer_id": customer_id} for customer_id in range(1, num_customers + 1)
        ]
        data_dir = write_tables(
            tmp_path, shop_customers=customers, products=PRODUCTS, **tables
        )
        return GOLD[name].build(lambda table_name: load(spark, data_dir, table_name))

    return build_mart


def test_purchase_behavior_includes_refunds_and_breaks_category_ties_by_name(mart):
    order_rows = orders(
        (1, NOW - DAY, 10), (1, NOW, -3), (2, NOW, 5), (3, NOW, None), (9, NOW, 1)
    )
    line_rows = lines(
        (1, 1, 1, 1, 2),
        (1, 1, 1, 1, 2),
        (2, 1, 2, 2, 1),
        (3, 2, 3, 1, 4),
        (4, 3, 4, 1, 5),
    )
    assert_rows(
        mart("purchase_behavior", 3, shop_orders=order_rows, order_lines=line_rows),
        [
            (1, 2, 7, 3.5, date(2024, 12, 30), NOW.date(), "books"),
            (2, 1, 5, 5.0, NOW.date(), NOW.date(), None),
        ],
    )


def test_churn_risk_increases_only_above_180_and_365_days(mart):
    days_ago = {1: [0, 0, 5], 2: [180], 3: [181], 4: [365], 5: [366]}
    order_rows = orders(
        *(
            (customer, NOW - days * DAY, 1)
            for customer in days_ago
            for days in days_ago[customer]
        ),
        (9, NOW + DAY, 1),
    )
    result_df = mart("churn_prediction", 6, shop_orders=order_rows).select(
        "days_since_last", "mean_gap_days", "risk"
    )
    expected = [
        (0, 2.5, "low"),
        (180, None, "low"),
        (181, None, "medium"),
        (365, None, "medium"),
        (366, None, "high"),
    ]
    assert_rows(result_df, expected)


def test_engagement_deduplicates_tickets_and_touches(mart):
    items = rows(
        "ticket_id customer_id export_date item",
        (1, 2, date(2024, 1, 1), "{}"),
        (1, 1, NOW.date(), "{}"),
    )
    touches = rows(
        "touch_id customer_id touch_ts",
        (1, 1, NOW),
        (1, 1, NOW),
        (2, 2, None),
        (3, None, NOW),
    )
    tables = {
        "shop_orders": orders((1, NOW - DAY, 1)),
        "support_items": items,
        "campaign_touches": touches,
    }
    assert_rows(
        mart("omni_channel_engagement", 2, **tables),
        [(1, 1, 1, 1, 3, NOW), (2, 0, 0, 0, 0, None)],
    )


def test_fraud_24h_window_includes_both_bounds_and_tied_timestamps(mart):
    order_times = {
        1: [NOW - DAY, NOW - HOUR, NOW],
        2: [NOW - DAY - TICK, NOW - HOUR, NOW],
        3: [NOW] * 3,
    }
    order_rows = orders(
        *((customer, ts, 1) for customer in order_times for ts in order_times[customer])
    )
    result_df = mart("fraud_detection", 3, shop_orders=order_rows).select(
        "order_id", "earlier_orders", "orders_24h"
    )
    assert_rows(result_df, [(3, 2, 3), (7, 0, 3), (8, 1, 3), (9, 2, 3)])


def test_pricing_trends_weight_by_quantity_and_skip_months_without_sales(mart):
    order_rows = orders(
        *((1, at(f"2024-{month:02d}-28"), 1) for month in (1, 2, 3, 6, 7))
    )
    line_rows = lines(
        (1, 1, 1, 1, 1),
        (2, 1, 2, 3, 5),
        (3, 2, 1, -1, 9),
        (4, 3, 1, 1, 6),
        (5, 4, 1, 1, 2),
        (6, 5, 1, 2, 1),
    )
    result_df = mart("pricing_trends", 1, shop_orders=order_rows, order_lines=line_rows)
    assert_rows(
        result_df.selectExpr(
            "month(month)", "units", "avg_price", "price_change", "avg_price_3m"
        ),
        [
            (1, 4, 4.0, None, 4.0),
            (3, 1, 6.0, 2.0, 5.0),
            (6, 1, 2.0, -4.0, 4.0),
            (7, 2, 1.0, -1.0, 3.0),
        ],
    )


def test_funnel_stage_requires_previous_stages_in_order(spark, tmp_path):
    journeys = {
        1: {"sent": NOW, "opened": NOW, "clicked": NOW},
        2: {"sent": NOW, "opened": NOW, "clicked": NOW},
        3: {"sent": NOW, "opened": NOW + HOUR, "clicked": NOW + MINUTE},
        4: {"sent": NOW, "opened": NOW - TICK, "clicked": NOW},
        5: {"opened": NOW, "clicked": NOW},
    }
    events = [
        (customer, "spring", "sms", *event)
        for customer in journeys
        for event in journeys[customer].items()
    ]
    touches = rows("customer_id campaign channel touch_type touch_ts", *events)
    order_rows = orders(
        (1, NOW + 168 * HOUR),
        (2, NOW + 168 * HOUR + TICK),
        (2, NOW - TICK),
        (3, NOW + DAY),
    )
    data_dir = write_tables(tmp_path, campaign_touches=touches, shop_orders=order_rows)
    assert_rows(campaign_funnel(spark, data_dir), [("spring", "sms", 4, 3, 2, 1, 0.25)])


def test_account_takeover_requires_three_recent_failures_and_new_device(
    spark, tmp_path
):
    first_failures = {
        1: NOW - 30 * MINUTE,
        2: NOW - 30 * MINUTE - TICK,
        3: NOW - MINUTE,
    }
    attempts = [(customer, NOW, "new", True) for customer in first_failures] + [
        (3, NOW - DAY, "new", True)
    ]
    attempts += [
        (customer, ts, "new", False)
        for customer, first in first_failures.items()
        for ts in (first, NOW, NOW)
    ]
    logins = rows(
        "login_id customer_id login_ts device_id succeeded",
        *((n, *row) for n, row in enumerate(attempts)),
    )
    order_rows = orders(
        (1, NOW, Decimal("2.50")),
        (1, NOW + HOUR, None),
        (1, NOW + HOUR + TICK, 9),
        (1, NOW - TICK, 9),
    )
    data_dir = write_tables(tmp_path, logins=logins, shop_orders=order_rows)
    assert_rows(
        account_takeover(spark, data_dir), [(0, 1, NOW, "new", 3, 2, Decimal("2.50"))]
    )


@pytest.fixture(scope="module")
def two_runs(spark, tmp_path_factory) -> str:
    old_file, new_file, skipped_file = (
        SUPPLY_SALES.prefix + name for name in ("a.csv", "b.csv", "c.CSV")
    )
    old_ts = NOW - 30 * DAY
    files = rows(
        "file_name modified_ts run_ts",
        (old_file, old_ts, old_ts),
        (new_file, NOW, NOW),
        (skipped_file, NOW, NOW),
    )
    records = rows(
        "file_name line_no sales_order_number email quantity",
        (old_file, 2, "SO1", "e", "1"),
        (old_file, 3, "SO1", "e", " 2"),
        (old_file, 4, "SO1", "e", "many"),
        (old_file, 5, "SO2", "e", "-1"),
        (old_file, 6, "SO3", None, "1"),
        (old_file, 7, None, "e", ""),
        (new_file, 2, "SO2", "e", "1"),
        (new_file, 3, "SO3", None, "1"),
        (new_file, 4, "SO4", "e", "x"),
        (new_file, 5, "SO4", "e", "1"),
        (new_file, 6, "SO1", "e", "2"),
        (skipped_file, 2, "SO5", "e", "x"),
    )
    common_fields = {"order_date": "2024-01-05", "item": "i", "unitprice": "1"}
    data_dir = tmp_path_factory.mktemp("runs")
    return write_tables(
        data_dir,
        landing_files=files,
        landing_rows=[record | common_fields for record in records],
    )


def test_load_audit_assigns_each_record_one_outcome(spark, two_runs):
    audit = audits.sales_load_audit(spark, two_runs).drop("file_name", "run_ts")
    assert_rows(
        audit, [(True, 6, 3, 1, 2, 0), (True, 5, 1, 0, 3, 1), (False, 1, 0, 0, 0, 0)]
    )


def test_field_profile_distinguishes_empty_unparsed_and_padded_values(spark, two_runs):
    profile = (
        audits.sales_field_profile(spark, two_runs)
        .filter("field_name = 'quantity'")
        .drop("run_ts", "field_name")
    )
    assert_rows(profile, [(6, 1, 1, 1, 4, 4), (5, 0, 1, 0, 3, 1)])


def test_rejected_record_is_resolved_only_by_newer_file(spark, two_runs):
    rejects = audits.sales_open_rejects(spark, two_runs).select(
        "sales_order_number", "has_counterpart", "age_days"
    )
    assert_rows(rejects, [(None, False, 30), ("SO4", True, 0)])
