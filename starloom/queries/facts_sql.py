"""DuckDB reference SQL for the queries in ``facts``."""

from starloom.queries import dimensions_sql
from starloom.queries.shared_sql import (
    CHANGE_FEED,
    CUSTOMER_ROWS,
    DATE_KEYS,
    EXTRACTED_LINES,
    IN_CALENDAR_RANGE,
    LINE_TOTAL,
    LIVE_VERSIONS,
    ORDER_ROWS,
    GEOGRAPHY_COLUMNS,
    SHIP_GEOGRAPHY_COLUMNS,
    date_key,
    latest_rows_sql,
    lines_after_cdc_sql,
    named,
    rows_after_cdc_sql,
)

_CHANGED_LINES = lines_after_cdc_sql(CHANGE_FEED)
_VALUE_COLUMNS = (
    f"ship_name, {DATE_KEYS}, unit_price, quantity::INT AS quantity, discount, freight"
)

INITIAL_FACT = f"""
SELECT order_id, product_id, product_name, customer_name, last_name AS employee_last_name,
       shipper_name, country, region, ship_city AS city,
       if(ship_city IS NULL, NULL, ship_postal_code) AS postal_code, {_VALUE_COLUMNS}, 0 AS is_deleted
FROM {named(EXTRACTED_LINES)}
"""

FACT_AFTER_CHANGES = f"""
SELECT order_id, product_id, customer_id,
       if(changed AND customer_id IS NOT NULL AND known_customer IS NULL, 'Unknown', customer_name)
           AS customer_name,
       employee_id, ship_via AS shipper_id, {_VALUE_COLUMNS}, changed
FROM {named(_CHANGED_LINES)}
"""

_MEMBER_PLACEHOLDERS = " UNION ALL ".join(
    f"""SELECT '{dimension}', {column}::VARCHAR, NULL, NULL, NULL, NULL, 'Unknown', count(*),
               (SELECT count(*) FROM ({dim_sql})) + row_number() OVER (ORDER BY {column})
        FROM changed_lines
        WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {dimension}_id FROM ({dim_sql}))
        GROUP BY {column}"""
    for dimension, column, dim_sql in (
        ("product", "product_id", dimensions_sql.PRODUCT_HISTORY),
        ("customer", "customer_id", dimensions_sql.CUSTOMER_HISTORY),
        ("employee", "employee_id", dimensions_sql.EMPLOYEE_HISTORY),
        ("shipper", "ship_via", dimensions_sql.SHIPPERS),
    )
)

PLACEHOLDERS = f"""
WITH changed_lines AS (FROM {_CHANGED_LINES} WHERE changed), places AS ({dimensions_sql.GEOGRAPHY})
SELECT 'geography' AS dimension, NULL::VARCHAR AS member_id, {GEOGRAPHY_COLUMNS}, NULL::VARCHAR AS name,
       count(*) AS fact_rows,
       (SELECT count(*) FROM places) + row_number() OVER (
           ORDER BY country NULLS FIRST, region NULLS FIRST, city NULLS FIRST,
                    postal_code NULLS FIRST) AS member_key
FROM (SELECT {SHIP_GEOGRAPHY_COLUMNS} FROM changed_lines) used({GEOGRAPHY_COLUMNS})
WHERE coalesce({GEOGRAPHY_COLUMNS}) IS NOT NULL
  AND to_json([{GEOGRAPHY_COLUMNS}]) NOT IN (SELECT to_json([{GEOGRAPHY_COLUMNS}]) FROM places)
GROUP BY {GEOGRAPHY_COLUMNS}
UNION ALL {_MEMBER_PLACEHOLDERS}
"""

DENORMALIZED_LINES = f"""
SELECT order_id, product_id, {date_key("order_date")} AS order_date_key, day AS order_date,
       year(day)::INT AS order_year, quarter(day)::INT AS order_quarter,
       monthname(day) AS order_month_name, product_name, category_name,
       known_customer AS customer_id, customer_name, known_employee AS employee_id, employee_name,
       known_shipper AS shipper_id, shipper_name, ship_name, country AS ship_country, ship_city,
       region AS ship_region, unit_price, quantity::INT AS quantity, discount, freight, line_total
FROM (SELECT *, if(order_date {IN_CALENDAR_RANGE}, order_date, NULL) AS day FROM {named(EXTRACTED_LINES)})
"""

SALES_BY_SHIPPER_AND_DAY = f"""
WITH days AS (SELECT commit_ts::DATE AS day, max(lsn) AS last_lsn FROM cdc_changes GROUP BY 1),
readings AS (
    SELECT 0 AS reading, '' AS to_lsn
    UNION ALL SELECT row_number() OVER (ORDER BY day), max(last_lsn) OVER (ORDER BY day) FROM days)
SELECT reading::INT AS reading,
       if(changed AND ship_via IS NOT NULL AND shipper_id IS NULL, 'Unknown', company_name)
           AS shipper_name,
       count(*) AS line_count, count(DISTINCT order_id) AS orders, sum({LINE_TOTAL}) AS revenue
FROM (FROM readings, LATERAL {lines_after_cdc_sql(f"{CHANGE_FEED} AND lsn <= to_lsn")})
LEFT JOIN {latest_rows_sql("src_shippers", "shipper_id")} ON shipper_id = ship_via
GROUP BY 1, 2
"""

# The appended row count is excluded because it depends on how often an append was repeated.
EXPORTED_KEYS = f"WITH made AS ({PLACEHOLDERS}) " + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, keys + n AS stored_keys, live + n AS live_rows,
               n AS inferred_rows
        FROM (SELECT count(*) AS keys, count(*) FILTER ({live_filter}) AS live FROM ({rows_sql})),
             (SELECT count(*) AS n FROM made WHERE starts_with('{table}', 'dim_' || dimension))"""
    for table, rows_sql, live_filter in (
        ("dim_geography", dimensions_sql.GEOGRAPHY, "true"),
        ("dim_suppliers", dimensions_sql.SUPPLIER_HISTORY, "is_current = 1"),
        ("dim_customer", dimensions_sql.CUSTOMER_HISTORY, "is_current = 1"),
        ("dim_products", dimensions_sql.PRODUCT_HISTORY, "is_current = 1"),
        ("dim_employees", dimensions_sql.EMPLOYEE_HISTORY, "is_current = 1"),
        ("dim_territories", dimensions_sql.TERRITORY_HISTORY, "is_current = 1"),
        ("dim_shippers", dimensions_sql.SHIPPERS, "true"),
        (
            "employee_territories",
            dimensions_sql.EMPLOYEE_TERRITORY_PAIRS,
            "is_deleted = 0",
        ),
        (
            "fact_orders",
            f"""SELECT changed
                FROM {EXTRACTED_LINES} FULL JOIN {_CHANGED_LINES} USING (order_id, product_id)""",
            "changed IS NOT NULL",
        ),
    )
)

POINT_IN_TIME_LINES = f"""
SELECT f.order_id, f.product_id, order_date,
       if(p.product_id IS NULL, 'Unknown', p.product_name) AS product_name_then,
       if(p.product_id IS NULL, 0, p.unit_price) AS list_price_then,
       if(c.customer_id IS NULL AND f.customer_id IS NOT NULL, 'Unknown', c.company_name)
           AS customer_name_then,
       if(known_product IS NULL, 'Unknown', f.product_name) AS product_name_now,
       if(known_customer IS NULL AND f.customer_id IS NOT NULL, 'Unknown', customer_name)
           AS customer_name_now,
       line_total
FROM (SELECT *, coalesce(order_date, DATE '9999-12-31') AS day FROM {named(EXTRACTED_LINES)}) f
ASOF LEFT JOIN src_products p ON f.product_id = p.product_id AND day >= p.extract_date
ASOF LEFT JOIN {CUSTOMER_ROWS} c ON f.customer_id = c.customer_id AND day >= c.extract_date
"""

_EXACT_REVENUE = (
    "sum(unit_price::DECIMAL(24, 4) * quantity * (1 - discount::DECIMAL(8, 4)))"
)
_METRICS = " UNION ALL ".join(
    f"""SELECT '{metric}' AS metric,
               round(coalesce((SELECT {source_sql}), 0), 2)::DECIMAL(38, 2) AS source_value,
               round(coalesce((SELECT {warehouse_sql}), 0), 2)::DECIMAL(38, 2) AS warehouse_value"""
    for metric, source_sql, warehouse_sql in (
        ("revenue", f"{_EXACT_REVENUE} FROM lines", f"{_EXACT_REVENUE} FROM fact"),
        ("order_lines", "count(*) FROM lines", "count(*) FROM fact"),
        ("freight", "sum(freight) FROM headers", "sum(freight) FROM fact_orders"),
        ("orders", "count(*) FROM headers", "count(*) FROM fact_orders"),
        *(
            (
                f"{name}s",
                f"count(DISTINCT {name}_id) FROM {'lines' if name == 'product' else 'headers'}",
                f"count(DISTINCT known_{name}) FROM fact",
            )
            for name in ("product", "customer", "employee")
        ),
    )
)

CONTROL_TOTALS = f"""
WITH lines AS (FROM src_order_details), headers AS {ORDER_ROWS}, fact AS {named(EXTRACTED_LINES)},
fact_orders AS (SELECT DISTINCT order_id, freight FROM fact)
SELECT *, source_value - warehouse_value AS difference,
       format('{{:,}}', round_even(warehouse_value, 0)::BIGINT) AS label
FROM ({_METRICS})
"""

REVENUE_BY_YEAR_AND_CATEGORY = f"""
SELECT if(order_date {IN_CALENDAR_RANGE}, year(order_date), NULL)::INT AS order_year, category_name,
       count(*) AS line_count, count(DISTINCT order_id) AS orders, sum(line_total) AS revenue
FROM {named(_CHANGED_LINES)} GROUP BY 1, 2
"""

CHANGE_WINDOWS = """
WITH runs AS (
    SELECT run_at, (SELECT max(lsn) FROM cdc_changes WHERE commit_ts < run_at) AS to_lsn
    FROM (SELECT DISTINCT time_bucket(INTERVAL 30 MINUTE, commit_ts) + INTERVAL 30 MINUTE AS run_at
          FROM cdc_changes)),
windows AS (
    SELECT min(run_at) AS run_at, lag(to_lsn) OVER (ORDER BY to_lsn) AS cursor_before, to_lsn
    FROM runs GROUP BY to_lsn)
SELECT run_at, cursor_before, min(lsn) AS first_lsn, to_lsn, count(*) AS change_rows,
       count(DISTINCT lsn) AS transactions, count(*) FILTER (op = 3) AS before_images,
       count(*) FILTER (op = 1) AS deletes, count(*) FILTER (op IN (2, 4, 5)) AS upserts
FROM windows JOIN cdc_changes ON lsn > coalesce(cursor_before, '') AND lsn <= to_lsn
GROUP BY run_at, cursor_before, to_lsn
"""

NET_CHANGES = """
SELECT source_table, order_id, product_id, supplier_id, if(op = 1, 'delete', 'upsert') AS action,
       lsn, seqval, shipped_date, freight, unit_price, quantity::INT AS quantity, discount,
       count(*) OVER same_row AS changes
FROM (SELECT * REPLACE (if(source_table = 'Suppliers', NULL, order_id) AS order_id,
                        if(source_table = 'OrderDetails', product_id, NULL) AS product_id,
                        if(source_table = 'Suppliers', supplier_id, NULL) AS supplier_id)
      FROM cdc_changes)
WHERE op IN (1, 2, 4, 5) AND CASE source_table
    WHEN 'Orders' THEN order_id IS NOT NULL
    WHEN 'OrderDetails' THEN order_id IS NOT NULL AND product_id IS NOT NULL
    WHEN 'Suppliers' THEN supplier_id IS NOT NULL END
WINDOW same_row AS (PARTITION BY source_table, order_id, product_id, supplier_id)
QUALIFY row_number() OVER (same_row ORDER BY lsn DESC, seqval DESC, op DESC) = 1
"""

_DELTA_VALUES = f"""f.unit_price, f.quantity::INT AS quantity, f.discount, f.freight,
    {date_key("f.shipped_date")} AS shipped_date_key"""

WINDOW_DELTA = f"""
WITH remaining AS {_CHANGED_LINES}
SELECT order_id, product_id, 0 AS is_deleted, if(line_lsn IS NULL, 'header', 'line') AS cause,
       {_DELTA_VALUES}
FROM remaining f WHERE changed
UNION ALL
SELECT order_id, product_id, 1, if(removed, 'line', 'header'), {_DELTA_VALUES}
FROM {EXTRACTED_LINES} f
JOIN {rows_after_cdc_sql("OrderDetails", "src_order_details", "order_id, product_id", CHANGE_FEED)}
    USING (order_id, product_id)
ANTI JOIN remaining USING (order_id, product_id)
"""

LIVE_ROWS = f"""
SELECT order_id, product_id, customer_id, employee_id, shipper_id, ship_name, ship_country,
       order_date_key, required_date_key, shipped_date_key, freight, unit_price,
       quantity::INT AS quantity, discount, version, write_no, inserted_at
FROM {LIVE_VERSIONS}
"""

COMPACTED_LOG = """
SELECT order_id, product_id, write_no, version, is_deleted, quantity::INT AS quantity, inserted_at,
       count(*) OVER line - 1 AS rows_dropped
FROM fact_versions WINDOW line AS (PARTITION BY order_id, product_id)
QUALIFY row_number() OVER (line ORDER BY version DESC, write_no DESC) = 1
"""
