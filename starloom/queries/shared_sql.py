"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

LINE_TOTAL = "unit_price::DOUBLE * quantity * (1 - discount::DOUBLE)"
OPEN_END = "DATE '2099-12-31'"
IN_CALENDAR_RANGE = "BETWEEN DATE '1990-01-01' AND DATE '2030-12-31'"

GEOGRAPHY_COLUMNS = "country, region, city, postal_code"
SHIP_GEOGRAPHY_COLUMNS = "ship_country, ship_region, ship_city, ship_postal_code"
CONTACT_COLUMNS = "company_name, contact_name, contact_title"


def date_key(date_expr: str) -> str:
    """Build SQL that converts a date to an integer yyyymmdd key."""
    return f"strftime({date_expr}, '%Y%m%d')::INT"


def latest_rows_sql(relation: str, key: str) -> str:
    """Build SQL that selects the most recently extracted row for each key."""
    return f"(FROM {relation} QUALIFY extract_date = max(extract_date) OVER (PARTITION BY {key}))"


def normalize_geography_sql(relation: str) -> str:
    """Build SQL that sets all geography columns to null when the city is null."""
    replacements = ", ".join(
        f"if(city IS NULL, NULL, {name}) AS {name}"
        for name in GEOGRAPHY_COLUMNS.split(", ")
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {relation})"


def scd2_versions_sql(relation: str, key: str, tracked_columns: str) -> str:
    """Build SQL that derives SCD Type 2 versions and their validity ranges from the extracts."""
    window = f"(PARTITION BY {key} ORDER BY extract_date)"
    change_condition = " OR ".join(
        f"{name} IS DISTINCT FROM lag({name}) OVER {window}"
        for name in tracked_columns.split(", ")
    )
    return f"""(
        SELECT *, extract_date AS start_date,
               coalesce(lead(extract_date) OVER {window}, {OPEN_END}) AS end_date,
               (lead(extract_date) OVER {window} IS NULL)::INT AS is_current
        FROM (FROM {relation} QUALIFY row_number() OVER {window} = 1 OR {change_condition}))"""


DATE_KEYS = ", ".join(
    f"{date_key(name)} AS {name}_key"
    for name in ("order_date", "required_date", "shipped_date")
)

CUSTOMER_ROWS = normalize_geography_sql(
    "(SELECT * REPLACE (rtrim(customer_id, ' ') AS customer_id) FROM src_customers)"
)
ORDER_ROWS = (
    "(SELECT * REPLACE (rtrim(customer_id, ' ') AS customer_id) FROM src_orders)"
)
PRODUCT_ROWS = """(
    SELECT p.*, category_name
    FROM src_products p LEFT JOIN src_categories USING (category_id, extract_date))"""
TERRITORY_ROWS = """(
    SELECT territory_id, extract_date, rtrim(territory_description, ' ') AS territory_description,
           ['Eastern', 'Western', 'Northern', 'Southern'][region_id] AS region_description
    FROM src_territories WHERE region_id BETWEEN 1 AND 4)"""

SUPPLIER_VERSIONS = scd2_versions_sql(
    normalize_geography_sql("src_suppliers"),
    "supplier_id",
    f"{CONTACT_COLUMNS}, address, phone, {GEOGRAPHY_COLUMNS}",
)


def named(lines_sql: str) -> str:
    """Build SQL that adds the latest extracted dimension names to lines joined to their orders."""
    return f"""(
        SELECT f.*, p.product_name, p.category_name, c.company_name AS customer_name,
               e.last_name, e.first_name || ' ' || e.last_name AS employee_name,
               s.company_name AS shipper_name,
               p.product_id AS known_product, c.customer_id AS known_customer,
               e.employee_id AS known_employee, s.shipper_id AS known_shipper,
               if(ship_city IS NULL, NULL, ship_country) AS country,
               if(ship_city IS NULL, NULL, ship_region) AS region,
               date_trunc('month', order_date)::DATE AS month
        FROM (SELECT *, {LINE_TOTAL} AS line_total FROM {lines_sql}) f
        LEFT JOIN {latest_rows_sql(PRODUCT_ROWS, "product_id")} p ON p.product_id = f.product_id
        LEFT JOIN {latest_rows_sql(CUSTOMER_ROWS, "customer_id")} c ON c.customer_id = f.customer_id
        LEFT JOIN {latest_rows_sql("src_employees", "employee_id")} e ON e.employee_id = f.employee_id
        LEFT JOIN {latest_rows_sql("src_shippers", "shipper_id")} s ON s.shipper_id = f.ship_via)"""


EXTRACTED_LINES = f"(FROM src_order_details JOIN {ORDER_ROWS} USING (order_id))"

LIVE_VERSIONS = """(
    FROM fact_versions
    QUALIFY row_number() OVER (
        PARTITION BY order_id, product_id ORDER BY version DESC, write_no DESC) = 1
        AND is_deleted = 0)"""


def _id_field_sql(name: str) -> str:
    is_integer = f"json_type(doc, '$.after.{name}') IN ('BIGINT', 'UBIGINT')"
    return f"if({is_integer}, {_field_sql(name, 'BIGINT')}, NULL)"


def _field_sql(name: str, data_type: str = "VARCHAR") -> str:
    return f"try_cast(doc ->> '$.after.{name}' AS {data_type})"


def _date_field_sql(name: str) -> str:
    return (
        rf"try_cast(regexp_extract({_field_sql(name)}, '^\d{{4}}-\d\d-\d\d') AS DATE)"
    )


MESSAGES = rf"""(
    SELECT *, CASE
        WHEN doc IS NULL THEN 'undecodable'
        WHEN source_table IS NULL THEN 'no_table'
        WHEN source_table NOT IN ('Orders', 'OrderDetails', 'Suppliers') THEN 'unknown_table'
        WHEN op IS NULL OR op NOT IN ('I', 'U', 'D') THEN 'bad_op'
        WHEN has_lsn IS NOT TRUE THEN 'bad_lsn'
        WHEN if(source_table = 'Suppliers', supplier_id, order_id) IS NULL THEN 'bad_id'
        WHEN source_table = 'OrderDetails' AND product_id IS NULL THEN 'bad_id' END AS reason,
        (epoch_us(received_at) - epoch_us(event_ts))::DECIMAL(24, 0) * 0.001 AS exact_latency_ms
    FROM (
        SELECT *, doc ->> 'op' AS op, doc ->> 'table' AS source_table, doc ->> 'lsn' AS lsn,
               json_type(doc, '$.lsn') = 'VARCHAR'
                   AND regexp_full_match(doc ->> 'lsn', '[0-9a-f]{{20}}') AS has_lsn,
               if(length(doc ->> 'ts') = 20,
                  try_strptime(doc ->> 'ts', '%Y-%m-%dT%H:%M:%SZ'), NULL) AS event_ts,
               {_id_field_sql("OrderID")} AS order_id, {_id_field_sql("ProductID")} AS product_id,
               {_id_field_sql("SupplierID")} AS supplier_id, {_id_field_sql("EmployeeID")} AS employee_id,
               {_id_field_sql("ShipVia")} AS ship_via, {_field_sql("CustomerID")} AS customer_id,
               {_date_field_sql("OrderDate")} AS order_date, {_date_field_sql("RequiredDate")} AS required_date,
               {_date_field_sql("ShippedDate")} AS shipped_date,
               {_field_sql("Freight", "DECIMAL(19, 4)")} AS freight,
               {_field_sql("ShipName")} AS ship_name, {_field_sql("ShipAddress")} AS ship_address,
               {_field_sql("UnitPrice", "DECIMAL(19, 4)")} AS unit_price,
               {_field_sql("Quantity", "INT")} AS quantity, {_field_sql("Discount", "FLOAT")} AS discount
        FROM (
            SELECT DISTINCT *,
                   if(json_valid(payload) AND regexp_matches(payload, '^\s*\{{'), payload, NULL)
                       AS doc
            FROM cdc_messages)))"""

EVENTS = f"""(
    SELECT *, round(exact_latency_ms, 2)::DOUBLE AS latency_ms,
           date_trunc('minute', event_ts) AS minute
    FROM {MESSAGES} WHERE topic IN ('cdc.orders', 'cdc.order_details') AND event_ts IS NOT NULL)"""

CHANGE_FEED = """
    SELECT * EXCLUDE (op), op AS op_no, op = 1 AS removed, 0 AS feed
    FROM cdc_changes WHERE op IN (1, 2, 4, 5)"""
MESSAGE_FEED = (
    f"SELECT *, op = 'D' AS removed, 1 AS feed FROM {MESSAGES} WHERE reason IS NULL"
)


def rows_after_cdc_sql(table: str, extract_table: str, key: str, *feeds: str) -> str:
    """Build SQL for each source row's latest state after the CDC feeds, including deleted rows."""
    order_columns = [
        "lsn",
        "feed",
        "seqval",
        "op_no",
        "offset_no",
        "partition_no",
        "topic",
    ]
    order_by = ", ".join(f"{name} DESC NULLS LAST" for name in order_columns)
    snapshot_select = f"SELECT *, false AS removed, {', '.join(f'NULL AS {name}' for name in order_columns)}"
    change_queries = [f"FROM ({feed}) WHERE source_table = '{table}'" for feed in feeds]
    return f"""(
        FROM ({" UNION ALL BY NAME ".join([f"{snapshot_select} FROM {extract_table}", *change_queries])})
        WHERE {" AND ".join(f"{name} IS NOT NULL" for name in key.split(", "))}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1)"""


def lines_after_cdc_sql(*feeds: str) -> str:
    """Build SQL for the order lines after the CDC feeds, excluding deleted lines and orders."""
    return f"""(
        SELECT l.order_id, l.product_id, l.unit_price, l.quantity::INT AS quantity, l.discount,
               rtrim(h.customer_id, ' ') AS customer_id, h.employee_id, h.ship_via, h.ship_name,
               h.order_date, h.required_date, h.shipped_date, h.freight,
               h.ship_country, h.ship_region, h.ship_city, h.ship_postal_code,
               l.lsn AS line_lsn, h.lsn AS header_lsn, coalesce(l.lsn, h.lsn) IS NOT NULL AS changed
        FROM {rows_after_cdc_sql("OrderDetails", "src_order_details", "order_id, product_id", *feeds)} l
        JOIN {rows_after_cdc_sql("Orders", "src_orders", "order_id", *feeds)} h USING (order_id)
        WHERE NOT l.removed AND NOT h.removed)"""
