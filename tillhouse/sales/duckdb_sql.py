"""Reference implementations of the sales queries in DuckDB SQL, used by the tests to verify the Spark jobs.

``file_content_key`` is an implementation-defined fingerprint, so it is omitted here and tested separately.
"""

_KEY = "sales_order_number, order_date, email, item"
IS_LOADED = "(starts_with(file_name, 'supply_sales/raw-data/') AND ends_with(file_name, '.csv'))"
_NUMBER_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
_PARSE_INTEGER = f"CASE WHEN regexp_full_match({{0}}, {_NUMBER_PATTERN}) THEN try_cast(trim({{0}}) AS DECIMAL(10,0)) END"
_PARSE_AMOUNT = f"CASE WHEN regexp_full_match({{0}}, {_NUMBER_PATTERN}) THEN try_cast(trim({{0}}) AS DECIMAL(38,4)) END"
_PARSE_DATE = r"CASE WHEN regexp_full_match({0}, '\d\d\d\d-\d\d-\d\d') THEN try_cast({0} AS DATE) END"

FIELDS = (
    "sales_order_number, sales_order_linenumber, order_date, customer_name, email, item, "
    "quantity, unitprice, tax, status"
)

SALES_CTES = f"""
WITH typed AS (
    SELECT nullif(sales_order_number, '') AS sales_order_number,
           {_PARSE_INTEGER.format("sales_order_linenumber")} AS sales_order_linenumber,
           {_PARSE_DATE.format("order_date")} AS order_date,
           nullif(customer_name, '') AS customer_name, nullif(email, '') AS email, nullif(item, '') AS item,
           {_PARSE_INTEGER.format("quantity")} AS quantity,
           {_PARSE_AMOUNT.format("unitprice")} AS unitprice,
           {_PARSE_AMOUNT.format("tax")} AS tax,
           nullif(status, '') AS status,
           row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS file_row_number,
           file_name, modified_ts AS stg_modified_ts, run_ts
    FROM landing_rows JOIN landing_files USING (file_name)
    WHERE {IS_LOADED}
), judged AS (
    SELECT *, CASE WHEN sales_order_number IS NULL THEN 'Missing Sales Order Number'
                   WHEN order_date IS NULL THEN 'Invalid Order Date'
                   WHEN (quantity >= 0) IS NOT TRUE THEN 'Invalid Quantity'
                   WHEN (unitprice >= 0) IS NOT TRUE THEN 'Invalid Unit Price' END AS error_reason
    FROM typed
), valid AS (
    SELECT * EXCLUDE (error_reason) FROM judged WHERE error_reason IS NULL
), latest AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY run_ts, {_KEY} ORDER BY stg_modified_ts DESC, file_row_number DESC, file_name DESC) = 1
), inserted AS (
    SELECT * FROM latest AS n
    WHERE NOT EXISTS (
        SELECT 1 FROM latest AS o
        WHERE o.sales_order_number = n.sales_order_number AND o.order_date = n.order_date
          AND o.email = n.email AND o.item = n.item AND o.run_ts < n.run_ts)
), processed AS (
    SELECT u.* EXCLUDE (file_row_number, file_name, stg_modified_ts, run_ts), i.file_row_number,
           i.file_name AS first_file, u.file_name, i.run_ts AS created_ts, u.run_ts AS modified_ts,
           i.stg_modified_ts
    FROM inserted AS i JOIN latest AS u
      ON u.sales_order_number = i.sales_order_number AND u.order_date = i.order_date
     AND u.email IS NOT DISTINCT FROM i.email AND u.item IS NOT DISTINCT FROM i.item
     AND (u.run_ts = i.run_ts OR (i.email IS NOT NULL AND i.item IS NOT NULL))
    QUALIFY row_number() OVER (PARTITION BY i.file_name, i.file_row_number ORDER BY u.run_ts DESC) = 1
)"""

TYPED_RECORDS = f"{SALES_CTES} SELECT * EXCLUDE (run_ts) FROM typed"

REJECTED_RECORDS = f"""{SALES_CTES}
SELECT {FIELDS}, file_row_number, file_name, error_reason, run_ts AS created_ts
FROM judged WHERE error_reason IS NOT NULL"""

LATEST_PER_RUN = (
    f"{SALES_CTES} SELECT run_ts, * EXCLUDE (run_ts), 1::BIGINT AS rn FROM latest"
)

MERGE_CHANGES = f"""{SALES_CTES}
SELECT n.run_ts, n.sales_order_number, n.order_date, n.email, n.item,
       CASE WHEN o.run_ts IS NULL THEN 'insert' ELSE 'update' END AS action,
       o.run_ts IS NULL OR n.sales_order_linenumber IS DISTINCT FROM o.sales_order_linenumber
           OR n.customer_name IS DISTINCT FROM o.customer_name OR n.quantity <> o.quantity
           OR n.unitprice <> o.unitprice OR n.tax IS DISTINCT FROM o.tax
           OR n.status IS DISTINCT FROM o.status AS changed,
       n.file_name, n.quantity, n.unitprice, n.status,
       o.quantity AS old_quantity, o.unitprice AS old_unitprice, o.status AS old_status
FROM latest AS n LEFT JOIN latest AS o
  ON o.sales_order_number = n.sales_order_number AND o.order_date = n.order_date
 AND o.email = n.email AND o.item = n.item AND o.run_ts < n.run_ts
QUALIFY row_number() OVER (PARTITION BY n.file_name, n.file_row_number ORDER BY o.run_ts DESC) = 1"""

LINE_HISTORY = f"""{SALES_CTES}, starts AS (
    SELECT * FROM latest WHERE email IS NOT NULL AND item IS NOT NULL
    QUALIFY (quantity, unitprice, tax, status) IS DISTINCT FROM
        lag((quantity, unitprice, tax, status)) OVER (PARTITION BY {_KEY} ORDER BY run_ts)
)
SELECT {_KEY}, (row_number() OVER runs)::INT AS version_no, quantity, unitprice, tax, status,
       run_ts AS valid_from, lead(run_ts) OVER runs AS valid_to
FROM starts WINDOW runs AS (PARTITION BY {_KEY} ORDER BY run_ts)"""

STALE_OVERWRITES = f"""{SALES_CTES}, applied AS (
    SELECT * FROM latest QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY run_ts DESC) = 1
), newest AS (
    SELECT * FROM latest
    QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY stg_modified_ts DESC, run_ts DESC) = 1
)
SELECT {_KEY}, a.file_name AS applied_file, a.stg_modified_ts AS applied_ts, a.quantity AS applied_quantity,
       a.status AS applied_status, n.file_name AS newest_file, n.stg_modified_ts AS newest_ts,
       n.quantity AS newest_quantity, n.status AS newest_status
FROM applied AS a JOIN newest AS n USING ({_KEY}) WHERE a.run_ts <> n.run_ts"""

NULL_KEY_DUPLICATES = f"""{SALES_CTES}
SELECT {_KEY}, count(*) AS copies, min(created_ts) AS first_created_ts, max(created_ts) AS last_created_ts,
       arg_max(quantity, created_ts) AS latest_quantity,
       (sum(quantity) - arg_max(quantity, created_ts))::DECIMAL(38,0) AS excess_quantity
FROM processed GROUP BY {_KEY} HAVING count(*) > 1"""

COLLAPSED_LINES = f"""{SALES_CTES}, numbered AS (
    SELECT * FROM valid WHERE sales_order_linenumber IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY file_name, {_KEY}, sales_order_linenumber ORDER BY file_row_number DESC) = 1
)
SELECT file_name, {_KEY}, count(*) AS line_count, arg_max(quantity, file_row_number) AS kept_quantity,
       (sum(quantity) - arg_max(quantity, file_row_number))::DECIMAL(38,0) AS lost_quantity
FROM numbered GROUP BY file_name, {_KEY} HAVING count(*) > 1"""

LOAD_AUDIT = f"""{SALES_CTES}
SELECT file_name, run_ts, {IS_LOADED} AS loaded,
       (SELECT count(*) FROM landing_rows WHERE file_name = f.file_name) AS records,
       (SELECT count(error_reason) FROM judged WHERE file_name = f.file_name) AS rejected,
       (SELECT count(*) FROM valid WHERE file_name = f.file_name)
           - (SELECT count(*) FROM latest WHERE file_name = f.file_name) AS superseded,
       (SELECT count(*) FROM inserted WHERE file_name = f.file_name) AS inserted,
       (SELECT count(*) FROM latest WHERE file_name = f.file_name)
           - (SELECT count(*) FROM inserted WHERE file_name = f.file_name) AS updated
FROM landing_files AS f WHERE NOT ends_with(file_name, '/')"""

FIELD_PROFILE = f"""
WITH cells AS (
    SELECT run_ts, field_name, nullif(text, '') AS text
    FROM (SELECT * FROM landing_rows JOIN landing_files USING (file_name) WHERE {IS_LOADED})
    UNPIVOT INCLUDE NULLS (text FOR field_name IN ({FIELDS}))
)
SELECT run_ts, field_name, count(*) AS records, count(*) - count(text) AS empty_count,
       count(text) FILTER (
           CASE WHEN field_name IN ('sales_order_linenumber', 'quantity') THEN {_PARSE_INTEGER.format("text")} IS NULL
                WHEN field_name IN ('unitprice', 'tax') THEN {_PARSE_AMOUNT.format("text")} IS NULL
                WHEN field_name = 'order_date' THEN {_PARSE_DATE.format("text")} IS NULL END) AS unparsed_count,
       count(*) FILTER (starts_with(text, ' ') OR ends_with(text, ' ')) AS padded_count,
       count(DISTINCT text) AS distinct_count, max(length(text))::INT AS max_length
FROM cells GROUP BY run_ts, field_name"""

OPEN_REJECTS = f"""{SALES_CTES}
SELECT r.file_name, r.file_row_number, r.sales_order_number, r.email, r.item, r.error_reason,
       count(v.file_name) > 0 AS has_counterpart,
       ((SELECT max(run_ts) FROM landing_files)::DATE - any_value(r.run_ts)::DATE)::INT AS age_days
FROM judged AS r LEFT JOIN valid AS v
  ON v.sales_order_number = r.sales_order_number
 AND v.email IS NOT DISTINCT FROM r.email AND v.item IS NOT DISTINCT FROM r.item
WHERE r.error_reason IS NOT NULL
GROUP BY r.file_name, r.file_row_number, r.sales_order_number, r.email, r.item, r.error_reason
HAVING count(*) FILTER (v.stg_modified_ts > r.stg_modified_ts) = 0"""

_ROLLUP_FIGURES = """count(*) AS line_count, count(DISTINCT sales_order_number) AS order_count,
       sum(quantity) AS units, sum(quantity * unitprice) AS revenue, coalesce(sum(tax), 0) AS tax"""

REVENUE_ROLLUP = f"""{SALES_CTES}, lines AS (
    SELECT *, date_trunc('month', order_date)::DATE AS month FROM processed
)
SELECT 'item' AS level, month, item, {_ROLLUP_FIGURES} FROM lines GROUP BY month, item
UNION ALL SELECT 'month', month, NULL, {_ROLLUP_FIGURES} FROM lines GROUP BY month
UNION ALL SELECT 'total', NULL, NULL, {_ROLLUP_FIGURES} FROM lines HAVING count(*) > 0"""

RESTATEMENTS = f"""{SALES_CTES}, snapshots AS (
    SELECT r.run_ts, date_trunc('month', order_date)::DATE AS month, quantity * unitprice AS amount
    FROM (SELECT DISTINCT run_ts FROM landing_files) AS r JOIN latest AS l ON l.run_ts <= r.run_ts
    QUALIFY email IS NULL OR item IS NULL
         OR row_number() OVER (PARTITION BY r.run_ts, {_KEY} ORDER BY l.run_ts DESC) = 1
)
SELECT run_ts, month, count(*) AS line_count, sum(amount) AS revenue,
       sum(amount) - lag(sum(amount), 1, 0) OVER (PARTITION BY month ORDER BY run_ts) AS revenue_change
FROM snapshots GROUP BY run_ts, month"""

BUYER_MATCHES = f"""{SALES_CTES}, buyers AS (
    SELECT nullif(lower(trim(email, ' ')), '') AS email, count(*) AS line_count,
           sum(quantity * unitprice) AS revenue
    FROM processed GROUP BY 1
)
SELECT b.email, line_count, revenue, count(customer_id) AS match_count, min(customer_id) AS customer_id
FROM buyers AS b LEFT JOIN shop_customers AS c ON lower(trim(c.email, ' ')) = b.email
GROUP BY b.email, line_count, revenue"""

STAGE_OBJECTS = f"""
SELECT *, CASE WHEN {IS_LOADED} THEN 'loaded' WHEN ends_with(file_name, '/') THEN 'folder'
               WHEN starts_with(file_name, 'supply_sales/raw-data/') THEN 'archived_only' ELSE 'left_alone' END AS fate
FROM landing_files"""

ARCHIVE_LOCATIONS = f"""
SELECT file_name, regexp_replace(file_name, 'raw-data/', strftime(run_ts, 'archive/%Y%m%d_%H%M%S/')) AS archive_name
FROM ({STAGE_OBJECTS}) WHERE fate IN ('loaded', 'archived_only')"""

RECORD_LINES = f"""
SELECT file_name, modified_ts AS stg_modified_ts,
       row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS file_row_number, line_no
FROM landing_rows JOIN landing_files USING (file_name) WHERE {IS_LOADED}"""

REDELIVERED_FILES = f"""
SELECT file_name, run_ts, records,
       first(file_name) OVER (PARTITION BY content ORDER BY run_ts, modified_ts, file_name) AS duplicate_of
FROM landing_files JOIN (
    SELECT file_name, count(*) AS records,
           list(list_transform([{FIELDS}], lambda field: coalesce(field, '')) ORDER BY line_no) AS content
    FROM landing_rows WHERE {IS_LOADED} GROUP BY file_name
) USING (file_name) QUALIFY duplicate_of <> file_name"""

_parsed_values_sql = f"""
SELECT '{{0}}' AS field_name, {{0}} AS text, count(*) AS records, {{1}} AS value
FROM landing_rows WHERE {IS_LOADED} AND {{0}} <> '' GROUP BY {{0}}""".format

PARSED_NUMBERS = " UNION ALL ".join(
    _parsed_values_sql(field, parser.format(field))
    for parser, fields in [
        (_PARSE_INTEGER, ["sales_order_linenumber", "quantity"]),
        (_PARSE_AMOUNT, ["unitprice", "tax"]),
    ]
    for field in fields
)

PARSED_DATES = _parsed_values_sql("order_date", _PARSE_DATE.format("order_date"))

RAW_REJECTS = f"""{SALES_CTES}
SELECT file_name, file_row_number, error_reason, sent.* EXCLUDE (file_name, line_no)
FROM judged JOIN ({RECORD_LINES}) USING (file_name, file_row_number)
JOIN landing_rows AS sent USING (file_name, line_no)
WHERE error_reason IS NOT NULL"""

ACCEPTED_RECORDS = f"{SALES_CTES} SELECT * FROM valid"

VALIDATION_COUNTS_PER_RUN = f"{SALES_CTES} SELECT run_ts, error_reason, count(*) AS records FROM judged GROUP BY 1, 2"

RANKED_VERSIONS = f"""{SALES_CTES}
SELECT run_ts, {_KEY}, stg_modified_ts, file_row_number, file_name, row_number() OVER (
    PARTITION BY run_ts, {_KEY} ORDER BY stg_modified_ts DESC, file_row_number DESC, file_name DESC) AS rn
FROM valid"""

LAST_MERGE = f"""{SALES_CTES}
SELECT * EXCLUDE (first_file),
       CASE (SELECT max(run_ts) FROM landing_files)
           WHEN created_ts THEN 'inserted' WHEN modified_ts THEN 'updated' ELSE 'kept' END AS outcome
FROM processed"""

LAST_UPDATES = (
    f"SELECT * EXCLUDE (outcome) FROM ({LAST_MERGE}) WHERE outcome = 'updated'"
)

LAST_INSERTS = (
    f"SELECT * EXCLUDE (outcome) FROM ({LAST_MERGE}) WHERE outcome = 'inserted'"
)
