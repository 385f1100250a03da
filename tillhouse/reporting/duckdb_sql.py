"""DuckDB reference queries that the tests use to verify the Spark reporting jobs."""

_COLUMNS = [
    "customer_id",
    "full_name",
    "email",
    "phone",
    "postal_code",
    "country",
    "segment",
    "signup_date",
]
_CELL = "replace(replace(replace(coalesce({}::VARCHAR, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"

CUSTOMER_HEADER = "'<tr><th>" + "</th><th>".join(_COLUMNS) + "</th></tr>'"

CUSTOMER_ROWS = f"""
SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS position,
       '<tr><td>' || concat_ws('</td><td>', {", ".join(map(_CELL.format, _COLUMNS))}) || '</td></tr>' AS row_html
FROM shop_customers"""

CUSTOMER_PAGES = f"""
SELECT (position - 1) // 1000 + 1 AS page_no, count(*)::INT AS row_count, min(customer_id) AS first_customer_id,
       '<table>' || {CUSTOMER_HEADER} || string_agg(row_html, '' ORDER BY position) || '</table>' AS html
FROM ({CUSTOMER_ROWS}) GROUP BY 1"""

CUSTOMER_SPEND_AS_TEXT = """
SELECT customer_id::VARCHAR AS customer_id, coalesce(full_name, '') AS full_name,
       coalesce(signup_date::VARCHAR, '') AS signup_date, count(order_id)::VARCHAR AS order_count,
       coalesce(sum(total_amount)::VARCHAR, '') AS total_spend
FROM shop_customers LEFT JOIN shop_orders USING (customer_id) GROUP BY 1, 2, 3"""

TWO_EXPORTS = (
    "SELECT 'q1' AS query_id, * FROM customer UNION ALL SELECT 'q2', * FROM customer"
)
