"""Expected results of the ``staging`` queries, in DuckDB SQL."""

from starloom.queries.shared_sql import (
    CUSTOMER_ROWS,
    IN_CALENDAR_RANGE,
    ORDER_ROWS,
    GEOGRAPHY_COLUMNS,
    SHIP_GEOGRAPHY_COLUMNS,
)
from starloom.sources.schemas import EXTRACT_TABLES, MASTER_TABLES

SOURCE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in EXTRACT_TABLES
)

_FOREIGN_KEYS = {
    "line_order": (
        "src_order_details",
        "order_id",
        "IN (SELECT order_id FROM src_orders)",
    ),
    "line_product": (
        "src_order_details",
        "product_id",
        "IN (SELECT product_id FROM src_products)",
    ),
    "order_lines": (
        ORDER_ROWS,
        "order_id",
        "IN (SELECT order_id FROM src_order_details)",
    ),
    "order_customer": (
        ORDER_ROWS,
        "customer_id",
        f"IN (SELECT customer_id FROM {CUSTOMER_ROWS})",
    ),
    "order_employee": (
        ORDER_ROWS,
        "employee_id",
        "IN (SELECT employee_id FROM src_employees)",
    ),
    "order_shipper": (
        ORDER_ROWS,
        "ship_via",
        "IN (SELECT shipper_id FROM src_shippers)",
    ),
    "order_calendar": (ORDER_ROWS, "order_date", IN_CALENDAR_RANGE),
}

ORPHANED_KEYS = " UNION ALL ".join(
    f"""SELECT '{reference}' AS reference, count(*) AS rows_checked, count(*) - count(id) AS null_rows,
               count(id) FILTER (NOT found) AS unmatched_rows,
               count(DISTINCT id) FILTER (NOT found) AS unmatched_values
        FROM (SELECT {column} AS id, {column} {predicate} AS found FROM {relation})"""
    for reference, (relation, column, predicate) in _FOREIGN_KEYS.items()
)


def _latest_extract_sql(table: str) -> str:
    return (
        f"(FROM {table} WHERE extract_date = (SELECT max(extract_date) FROM {table}))"
    )


_STAGING_QUERIES = {
    **{name.removeprefix("src_"): _latest_extract_sql(name) for name in MASTER_TABLES},
    "territories": f"{_latest_extract_sql('src_territories')} WHERE region_id BETWEEN 1 AND 4",
    "orders": "src_orders",
    "order_details": "src_order_details",
    "employee_territories": f"""(
        SELECT DISTINCT employee_id, unnest(territory_ids) AS territory_id
        FROM {_latest_extract_sql("src_employees")}) WHERE territory_id IS NOT NULL""",
    "geography": f"""(
        SELECT {GEOGRAPHY_COLUMNS} FROM {_latest_extract_sql("src_customers")}
        UNION SELECT {GEOGRAPHY_COLUMNS} FROM {_latest_extract_sql("src_employees")}
        UNION SELECT {GEOGRAPHY_COLUMNS} FROM {_latest_extract_sql("src_suppliers")}
        UNION SELECT {SHIP_GEOGRAPHY_COLUMNS} FROM src_orders) WHERE city IS NOT NULL""",
}

STAGING_LOAD_LOG = " UNION ALL ".join(
    f"""SELECT 'stg_{name}' AS table_name, 'full_truncate_load' AS load_type,
               count(*) AS rows_loaded, 'success' AS status, NULL::VARCHAR AS message
        FROM {query}""" for name, query in _STAGING_QUERIES.items()
)
