"""Generate small, low-cardinality tables with frequent ties, nulls, duplicates and boundary values.

All names, addresses and malformed strings are synthetic test data.
"""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

# Covers a year boundary and the daylight saving time gap in the test time zone.
BASE_TIMESTAMPS = [
    datetime(2023, 11, 5, 1, 30),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 12, 31, 23, 30),
    datetime(2025, 6, 2),
]
TIME_OFFSETS = [
    timedelta(minutes=minutes) for minutes in (0, 0, 30, 30, 60, 24 * 60, 168 * 60)
]
MICROSECOND_OFFSETS = [timedelta(microseconds=micros) for micros in (0, 0, 0, 0, 1, -1)]
CUSTOMER_IDS = [1, 1, 1, 1, 1, 1, 2, 2, 3, -4, 2**62, 999, None, *range(5, 25)]
PRODUCT_IDS = [1, 1, 1, 2, 2, 3, 4, 10, -5, 999, None]
LABELS = ["web", " Web ", "WEB", "app", "", " ", None, "é\xa0"]
MONEY = [
    None,
    *map(
        Decimal,
        ["0.00", "0.10", "0.10", "0.10", "0.30", "0.31", "-0.50", "9.99", "9999999.99"],
    ),
]


def _random_timestamp(rng: Random) -> datetime:
    return (
        rng.choice(BASE_TIMESTAMPS)
        + rng.choice(TIME_OFFSETS)
        + rng.choice(TIME_OFFSETS)
        + rng.choice(MICROSECOND_OFFSETS)
    )


def _randomly_null(rng: Random, value: object) -> object:
    return None if rng.random() < 0.06 else value


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _random_item_json(rng: Random) -> str | None:
    choice = rng.choice
    timestamps = [
        "2024-03-10T02:30:00Z",
        "2024-03-11T00:00:00Z",
        "2024-04-01T10:00:07Z",
        "2024-02-30T00:00:00Z",
        "2024-03-10 02:30:00",
    ]
    attribute_values = {
        "status": [
            {"S": "open"},
            {"S": "resolved"},
            {"S": "resolved"},
            {"S": "Open"},
            {"S": ""},
            {"N": "1"},
            "open",
        ],
        "Status": [{"S": "shouted"}],
        "issue_type": [{"S": "billing"}, {"S": 'billïng "x"\n'}, {"NULL": True}],
        "opened_at": [{"S": ts} for ts in timestamps],
        "resolved_at": [{"S": ts} for ts in timestamps],
        "rating": [
            {"N": "4"},
            {"S": "1"},
            {"N": "4.0"},
            {"N": "6"},
            {"S": " 2"},
            {"BOOL": True},
        ],
        "escalated": [{"BOOL": True}, {"BOOL": False}, {"S": "true"}],
        "tags": [
            {"SS": ["b", "a", "b"]},
            {"SS": []},
            {"L": [{"M": {"hidden": {"N": "1"}}}]},
        ],
        "contact": [
            {
                "M": {
                    "channel": {"S": "call"},
                    "deep": {"M": {"er": {"M": {"est": {"N": "1"}}}}},
                }
            },
            {"M": {}},
            {"S": "x"},
        ],
        "contact.channel": [{"S": "dotted"}],
        "odd": [{}, {"S": "a", "N": "1"}, [1], 7, None],
    }
    text = json.dumps(
        {
            name: choice(values)
            for name, values in attribute_values.items()
            if rng.random() < 0.75
        }
    )
    return choice(
        [text] * 30
        + [
            f" {text}\n",
            text[:-1],
            f"{text}}}",
            f"{text} {text}",
            f"[{text}]",
            "{ }",
            "7",
            "",
            None,
        ]
    )


def _generate_sales_feed(rng: Random) -> dict[str, list[dict]]:
    choice = rng.choice
    prefix = "supply_sales/raw-data/"
    file_names = [
        "a.csv",
        "b.csv",
        "B.csv",
        "sub/é +5%20[1]*.csv",
        "_hidden.csv",
        ".x/c:d.csv",
        "d.csv",
        "e.csv",
        "f.csv",
        "g.CSV",
    ]
    file_names = [prefix + name for name in file_names] + ["supply_sales/hold/h.csv"]
    run_timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2025, 5, 1, 2),
        datetime(2025, 6, 1, 2),
    ]
    files = [
        {
            "file_name": name,
            "modified_ts": choice(BASE_TIMESTAMPS[:2]) + choice(MICROSECOND_OFFSETS),
            "run_ts": run_timestamps[index % len(run_timestamps)],
        }
        for index, name in enumerate(
            [*file_names, f"{prefix}folder/", f"{prefix}_SUCCESS"]
        )
    ]
    files.append(
        {
            "file_name": f"{prefix}no_records.csv",
            "modified_ts": BASE_TIMESTAMPS[0],
            "run_ts": datetime(2025, 7, 1),
        }
    )
    numeric_strings = [
        "1",
        "1",
        "1",
        "2",
        "2",
        "0",
        "2.5",
        "-0.4",
        " +3 ",
        "1e2",
        ".75",
        "1.23455",
        "-1",
        "two",
        "1,5",
        "",
        None,
    ]
    field_values = {
        "sales_order_number": ["SO1", "SO1", "SO2", "SO3", "so1", " ", "", None],
        "sales_order_linenumber": ["1", "1.0", "2", "3", "x", None],
        "order_date": ["2025-03-01"] * 4
        + ["2025-03-31", "2025-04-01", "1500-02-28", "2025-02-29", "2025-3-1", None],
        "customer_name": ["Ann", 'A "B", C\\', "two\r\nlines\n", "\ufeff#", None],
        "email": ["a@example.com", "a@example.com", " A@example.com", "", None],
        "item": ["bolt", "bolt", "nut", "", None],
        "quantity": [*numeric_strings, "9999999999", "9999999999.5"],
        "unitprice": numeric_strings,
        "tax": ["1", "1", "1", "-1", None],
        "status": ["NEW", "NEW", "NEW", "new", None],
    }
    rows = [
        {
            "file_name": name,
            "line_no": line_no,
            **{field: choice(values) for field, values in field_values.items()},
        }
        for name in [*file_names, f"{prefix}unlisted.csv"]
        for line_no in rng.sample(range(2, 300_000), 70)
    ]
    return {
        "landing_files": files,
        "landing_rows": [*rows, {"file_name": file_names[0], "line_no": 300_001}],
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    choice = rng.choice
    customers = [
        {
            "customer_id": customer_id,
            "full_name": choice(
                [
                    "Ann Lee",
                    " ann lee",
                    "Ann Le",
                    "Anna Lea",
                    "Añn Lee",
                    "A",
                    "😀b",
                    "<b>&amp;",
                    " ",
                    None,
                ]
            ),
            "email": choice(
                [
                    f"u{rng.randrange(40)}@example.com",
                    " A@Example.com",
                    "none@example.com",
                    "none@example.com",
                    "",
                ]
            ),
            "phone": choice(
                [f"+1 ({rng.randrange(40)})", f"1{rng.randrange(40)}", "n/a", "٣", None]
            ),
            "postal_code": choice(["P1", " p1", "P2", "", None]),
            "country": choice(LABELS),
            "segment": choice(LABELS),
            "signup_date": choice([date(2020, 1, 1), date(987, 6, 5), None]),
        }
        for customer_id in [-4, 2**62, *range(1, 70)]
    ]
    orders = [
        {
            "order_id": order_id,
            "customer_id": choice(CUSTOMER_IDS),
            "order_ts": _randomly_null(rng, _random_timestamp(rng)),
            "recorded_ts": _random_timestamp(rng),
            "total_amount": choice(MONEY),
            "device_id": choice([f"t{rng.randrange(300)}", "", None, None, None]),
            "card_token": (
                choice([f"t{rng.randrange(300)}", "", None, None, None, None])
                if order_id > 25
                else "hot"
            ),
            "chargeback": choice([True] + [False, None] * 40),
            **{
                column: choice(LABELS)
                for column in ("channel", "status", "ship_country")
            },
        }
        for order_id in rng.sample(range(1, 401), 400)
    ]
    order_lines = [
        {
            "line_id": line_id,
            "order_id": choice([7, rng.randrange(1, 60), rng.randrange(1, 420)]),
            "product_id": choice(PRODUCT_IDS),
            "quantity": choice([1, 1, 1, 2, 3, 0, -1, 2**31 - 1, None]),
            "unit_price": choice(MONEY[:-1]),
        }
        for line_id in range(700)
    ]
    logins = [
        {
            "login_id": login_id,
            "customer_id": choice(CUSTOMER_IDS[:13]),
            "login_ts": _randomly_null(rng, _random_timestamp(rng)),
            "device_id": choice([f"t{rng.randrange(30)}", "", None]),
            "country": choice(LABELS),
            "succeeded": choice([True, True, False, False, None]),
        }
        for login_id in range(500)
    ]
    touches = []
    for touch_id in rng.sample(range(900), 900):
        touch_ts = _random_timestamp(rng)
        touches.append(
            {
                "touch_id": touch_id,
                "customer_id": choice(CUSTOMER_IDS[:15]),
                "campaign": choice(["spring", "spring", "Spring", "", None]),
                "channel": choice(["email", "email", "sms", "start", "", None]),
                "touch_type": choice(
                    [
                        "sent",
                        "sent",
                        "opened",
                        "opened",
                        "clicked",
                        "clicked",
                        "Clicked",
                        None,
                    ]
                ),
                "touch_ts": _randomly_null(rng, touch_ts),
                "received_ts": touch_ts
                + choice([1, 1, -1]) * choice(TIME_OFFSETS)
                + choice(MICROSECOND_OFFSETS),
                "context": choice(
                    [{"device": " Phone", "variant": None, "url": ""}, None]
                ),
                "tags": choice(
                    [["b", " A", "a", None, ""], ["é", "Z"], [" "], [], None]
                ),
            }
        )
    export_dates = [
        date(2024, 1, 31),
        date(2024, 2, 1),
        date(2024, 2, 2),
        date(2024, 9, 1),
        date(2025, 3, 1),
    ]
    support_items = [
        {
            "ticket_id": ticket_id,
            "customer_id": choice(CUSTOMER_IDS),
            "export_date": export_date,
            "item": _random_item_json(rng),
        }
        for ticket_id in range(60)
        for export_date in rng.sample(export_dates, rng.randint(1, 5))
    ]
    support_items.append(
        {"ticket_id": 60, "export_date": date(2024, 5, 1), "item": "{}"}
    )
    price_changes = [
        {
            "change_id": change_id,
            "product_id": choice(PRODUCT_IDS[:-2]),
            "valid_from": _randomly_null(rng, _random_timestamp(rng)),
            "list_price": choice(MONEY[:-1]),
        }
        for change_id in range(80)
    ]
    grants = [
        {
            "role_name": choice(["analyst", "Analyst", "night `shift`"]),
            "table_name": choice(
                ["shop_customers", "SHOP_ORDERS", "products", "unknown"]
            ),
            "column_name": choice(
                ["*", "Customer_Id", "email", "brand", "status", "unknown", None]
            ),
            "effect": choice(["allow", "allow", "allow", "deny", "DENY"]),
        }
        for _ in range(60)
    ]
    tables = _generate_sales_feed(rng) | {
        "shop_customers": customers,
        "shop_orders": orders,
        "order_lines": _with_duplicates(rng, order_lines),
        "products": [
            {"product_id": product_id, "category": category}
            for product_id, category in zip([1, 2, 3, 4, 10, -5], LABELS)
        ],
        "logins": logins,
        "campaign_touches": _with_duplicates(rng, touches),
        "support_items": _with_duplicates(rng, support_items),
        "price_changes": price_changes,
        "access_grants": grants,
    }
    arrivals = [
        {
            "line_id": choice(order_lines)["line_id"] + choice([0, 0, 1]),
            "arrived_ts": _random_timestamp(rng),
        }
        for _ in order_lines
    ]
    return tables | {
        "line_arrivals": _with_duplicates(rng, arrivals),
        "shop_customers_later": _generate_next_snapshot(
            rng, customers, "customer_id", ["email", "country", "segment"]
        ),
        "shop_orders_later": _generate_next_snapshot(
            rng, orders, "order_id", ["customer_id", "order_ts", "total_amount"]
        ),
    }


def _generate_next_snapshot(
    rng: Random, rows: list[dict], key_column: str, update_columns: list[str]
) -> list[dict]:
    """Return a copy of ``rows`` with a few deletes, one insert, and updates using values sampled from ``rows``."""
    snapshot = [dict(row) for row in rows if rng.random() < 0.95] + [
        rows[0] | {key_column: 987_654}
    ]
    for row in rng.sample(snapshot, len(snapshot) // 4):
        column = rng.choice(update_columns)
        row[column] = rng.choice(rows).get(column)
    return snapshot
