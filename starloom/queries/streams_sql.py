"""Expected results of the ``streams`` queries, in DuckDB SQL."""

from starloom.queries.shared_sql import (
    CHANGE_FEED,
    DATE_KEYS,
    EVENTS,
    LINE_TOTAL,
    LIVE_VERSIONS,
    MESSAGE_FEED,
    MESSAGES,
    PRODUCT_ROWS,
    SUPPLIER_VERSIONS,
    date_key,
    latest_rows_sql,
    lines_after_cdc_sql,
)

_RECORD_ID_COLUMNS = "topic, partition_no, offset_no"

DECODED_MESSAGES = f"""
SELECT {_RECORD_ID_COLUMNS}, source_table, op, lsn,
       try_cast('0x' || lsn[:16] AS UBIGINT)::DECIMAL(20, 0) AS version, event_ts AS published_at,
       order_id, product_id, supplier_id, rtrim(customer_id, ' ') AS customer_id, ship_name,
       ship_address, {date_key("order_date")} AS order_date_key,
       {date_key("shipped_date")} AS shipped_date_key, freight, unit_price, quantity, discount
FROM {MESSAGES} WHERE reason IS NULL
"""

QUARANTINED_RECORDS = f"""
SELECT {_RECORD_ID_COLUMNS}, reason, payload, received_at FROM {MESSAGES} WHERE reason IS NOT NULL
"""

PUBLISHED_CHANGES = """
SELECT topic, msg_key,
       row_number() OVER (PARTITION BY topic, msg_key ORDER BY lsn, seqval, c.op) AS key_seq,
       'DI-UU'[c.op] AS op, source_table, lsn,
       if(source_table = 'OrderDetails', product_id, NULL) AS product_id,
       CASE source_table WHEN 'Orders' THEN freight WHEN 'OrderDetails' THEN unit_price END::VARCHAR
           AS amount_text,
       if(source_table = 'Orders', order_date || ' 00:00:00', NULL) AS order_date_text
FROM (SELECT *, if(source_table = 'Suppliers', supplier_id, order_id)::VARCHAR AS msg_key,
             CASE source_table WHEN 'Orders' THEN 'cdc.orders'
                 WHEN 'OrderDetails' THEN 'cdc.order_details'
                 WHEN 'Suppliers' THEN 'cdc.suppliers' END AS topic
      FROM cdc_changes) c
WHERE c.op IN (1, 2, 4, 5) AND topic IS NOT NULL AND msg_key IS NOT NULL
"""

FACT_AFTER_MESSAGES = f"""
SELECT order_id, product_id, customer_id, employee_id, ship_via AS shipper_id, ship_name,
       {DATE_KEYS}, unit_price, quantity, discount, freight
FROM {lines_after_cdc_sql(MESSAGE_FEED)}
"""

FACT_AFTER_BOTH_FEEDS = f"""
SELECT order_id, product_id, unit_price, quantity, freight, line_lsn, header_lsn
FROM {lines_after_cdc_sql(CHANGE_FEED, MESSAGE_FEED)}
"""

COUNTRIES_AFTER_CHANGES = f"""
SELECT ship_country, sum(lines)::BIGINT AS line_count, count(*) AS orders, sum(freight) AS freight,
       sum(revenue) AS revenue
FROM (SELECT order_id, if(ship_city IS NULL, NULL, ship_country) AS ship_country, freight,
             count(*) AS lines, sum({LINE_TOTAL}) AS revenue
      FROM {lines_after_cdc_sql(CHANGE_FEED)} GROUP BY 1, 2, 3)
GROUP BY ship_country
"""

SUPPLIERS_AFTER_DELETES = f"""
SELECT supplier_id, company_name, start_date, coalesce(deleted_on, end_date) AS end_date,
       (deleted_on IS NULL)::INT AS is_current
FROM {SUPPLIER_VERSIONS} s
LEFT JOIN (SELECT supplier_id, min(received_at)::DATE AS deleted_on FROM {MESSAGES}
           WHERE reason IS NULL AND source_table = 'Suppliers' AND op = 'D' GROUP BY 1)
    USING (supplier_id)
WHERE s.is_current = 1
"""

# Surrogate keys are omitted because placeholder keys depend on micro-batch boundaries.
ENRICHED_LINES_WITHOUT_KEYS = f"""
SELECT {_RECORD_ID_COLUMNS}, order_id, m.product_id,
       if(p.product_id IS NULL, 'Unknown', product_name) AS product_name, category_name,
       if(p.product_id IS NULL, 0, p.unit_price) AS list_price,
       (p.product_id IS NULL)::INT AS is_inferred
FROM {MESSAGES} m LEFT JOIN {latest_rows_sql(PRODUCT_ROWS, "product_id")} p ON m.product_id = p.product_id
WHERE reason IS NULL AND source_table = 'OrderDetails' AND op <> 'D'
"""

EVENT_LOG = f"""
SELECT {_RECORD_ID_COLUMNS}, op, source_table, order_id, product_id, lsn, event_ts,
       received_at AS processed_ts, exact_latency_ms::DOUBLE AS latency_ms,
       if(reason <> 'unknown_table', 'error', 'success') AS status,
       nullif(reason, 'unknown_table') AS error
FROM {MESSAGES} WHERE doc IS NOT NULL
"""

MIRRORED_EVENTS = f"""
SELECT {_RECORD_ID_COLUMNS}, event_ts::DATE AS event_date, event_ts, op, source_table, lsn, order_id,
       product_id, latency_ms
FROM {EVENTS}
"""

EVENTS_PER_MINUTE = f"""
SELECT minute, op, count(*) AS events FROM {EVENTS} WHERE op IS NOT NULL GROUP BY minute, op
"""

LATENCY_PER_MINUTE = f"""
SELECT minute, count(*) AS events, avg(latency_ms) AS avg_latency_ms,
       max(latency_ms) AS max_latency_ms
FROM {EVENTS} GROUP BY minute
"""

LIVE_REVENUE = f"""
SELECT product_id, count(*) AS live_lines, sum(quantity)::BIGINT AS units,
       sum({LINE_TOTAL}) AS revenue
FROM {LIVE_VERSIONS} GROUP BY product_id
"""
