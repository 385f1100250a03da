"""Expected schemas of the raw tables. Streaming reads require them, and batch reads use them to skip inference."""

SCHEMAS = {
    "landing_files": "file_name string, modified_ts timestamp_ntz, run_ts timestamp_ntz",
    "landing_rows": (
        "file_name string, line_no bigint, sales_order_number string, sales_order_linenumber string, "
        "order_date string, customer_name string, email string, item string, quantity string, "
        "unitprice string, tax string, status string"
    ),
    "upload_files": "file_name string, modified_ts timestamp_ntz, content string",
    "shop_customers": (
        "customer_id bigint, full_name string, email string, phone string, postal_code string, "
        "country string, segment string, signup_date date"
    ),
    "logins": (
        "login_id bigint, customer_id bigint, login_ts timestamp_ntz, device_id string, country string, "
        "succeeded boolean"
    ),
    "shop_orders": (
        "order_id bigint, customer_id bigint, order_ts timestamp_ntz, recorded_ts timestamp_ntz, "
        "channel string, status string, total_amount decimal(12,2), ship_country string, device_id string, "
        "card_token string, chargeback boolean"
    ),
    "order_lines": "line_id bigint, order_id bigint, product_id bigint, quantity int, unit_price decimal(12,2)",
    "products": "product_id bigint, product_name string, category string, brand string, list_price decimal(12,2)",
    "price_changes": "change_id bigint, product_id bigint, valid_from timestamp_ntz, list_price decimal(12,2)",
    "support_items": "ticket_id bigint, customer_id bigint, export_date date, item string",
    "campaign_touches": (
        "touch_id bigint, customer_id bigint, campaign string, channel string, touch_type string, "
        "touch_ts timestamp_ntz, received_ts timestamp_ntz, "
        "context struct<device: string, variant: string, url: string>, tags array<string>"
    ),
    "access_grants": "role_name string, table_name string, column_name string, effect string",
    "line_arrivals": "line_id bigint, arrived_ts timestamp_ntz",
}
SCHEMAS |= {
    f"{table}_later": SCHEMAS[table] for table in ("shop_customers", "shop_orders")
}
