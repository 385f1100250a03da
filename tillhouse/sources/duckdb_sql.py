"""DuckDB SQL reference implementation of the source rules, used by the tests to verify the Spark jobs."""

READABLE_ITEMS = """
SELECT * FROM (
    SELECT ticket_id, customer_id, export_date, CASE WHEN json_valid(item) THEN item END AS item FROM support_items
) WHERE json_type(item) = 'OBJECT'"""
