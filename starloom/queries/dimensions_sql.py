"""DuckDB SQL reference implementations of the queries in ``dimensions``."""

from starloom.queries.shared_sql import (
    CONTACT_COLUMNS,
    CUSTOMER_ROWS,
    OPEN_END,
    ORDER_ROWS,
    GEOGRAPHY_COLUMNS,
    PRODUCT_ROWS,
    SHIP_GEOGRAPHY_COLUMNS,
    SUPPLIER_VERSIONS,
    TERRITORY_ROWS,
    normalize_geography_sql,
    scd2_versions_sql,
)
from starloom.sources.schemas import MASTER_TABLES

_VALIDITY_COLUMNS = "start_date, end_date, is_current"
_EMPLOYEE_COLUMNS = f"last_name, first_name, title, title_of_courtesy, birth_date, hire_date, {GEOGRAPHY_COLUMNS}"
_PRODUCT_COLUMNS = (
    "product_name, supplier_id, supplier_start_date, category_id, category_name, "
    "quantity_per_unit, unit_price, discontinued"
)
_TERRITORY_COLUMNS = "region_description, territory_description"

_EMPLOYEE_VERSIONS = scd2_versions_sql(
    normalize_geography_sql("src_employees"), "employee_id", _EMPLOYEE_COLUMNS
)
_TERRITORY_VERSIONS = scd2_versions_sql(
    TERRITORY_ROWS, "territory_id", _TERRITORY_COLUMNS
)


def _key_columns_sql(dimension: str) -> str:
    return f"row_number() OVER (ORDER BY start_date, {dimension}_id) AS {dimension}_key, {dimension}_id"


GEOGRAPHY = f"""
WITH addresses AS (
    SELECT {GEOGRAPHY_COLUMNS}, extract_date FROM src_customers
    UNION ALL SELECT {GEOGRAPHY_COLUMNS}, extract_date FROM src_employees
    UNION ALL SELECT {GEOGRAPHY_COLUMNS}, extract_date FROM src_suppliers)
SELECT row_number() OVER (
           ORDER BY min(extract_date), country NULLS FIRST, region NULLS FIRST, city,
                    postal_code NULLS FIRST) AS geography_key,
       {GEOGRAPHY_COLUMNS}, min(extract_date) AS start_date, {OPEN_END} AS end_date,
       1 AS is_current, 0 AS is_inferred
FROM (FROM addresses
      UNION ALL SELECT {SHIP_GEOGRAPHY_COLUMNS}, (SELECT max(extract_date) FROM addresses) FROM src_orders)
WHERE city IS NOT NULL GROUP BY {GEOGRAPHY_COLUMNS}
"""

SUPPLIER_HISTORY = f"""
SELECT {_key_columns_sql("supplier")}, {CONTACT_COLUMNS}, address, phone, {GEOGRAPHY_COLUMNS}, {_VALIDITY_COLUMNS}
FROM {SUPPLIER_VERSIONS}
"""

CUSTOMER_HISTORY = f"""
SELECT {_key_columns_sql("customer")}, {CONTACT_COLUMNS}, phone, {GEOGRAPHY_COLUMNS}, {_VALIDITY_COLUMNS}
FROM {scd2_versions_sql(CUSTOMER_ROWS, "customer_id", f"{CONTACT_COLUMNS}, phone, {GEOGRAPHY_COLUMNS}")}
"""

PRODUCT_HISTORY = f"""
WITH supplied AS (
    SELECT p.* REPLACE (s.supplier_id AS supplier_id, discontinued::INT AS discontinued),
           s.start_date AS supplier_start_date
    FROM {PRODUCT_ROWS} p ASOF LEFT JOIN {SUPPLIER_VERSIONS} s
        ON p.supplier_id = s.supplier_id AND p.extract_date >= s.start_date)
SELECT {_key_columns_sql("product")}, {_PRODUCT_COLUMNS}, {_VALIDITY_COLUMNS}
FROM {scd2_versions_sql("supplied", "product_id", _PRODUCT_COLUMNS)}
"""

EMPLOYEE_HISTORY = f"""
WITH history AS {_EMPLOYEE_VERSIONS},
links AS (
    SELECT e.employee_id, 1 AS is_current,
           m.employee_id AS manager_id, m.start_date AS manager_start_date
    FROM src_employees e JOIN history m ON m.employee_id = e.reports_to AND m.is_current = 1
    WHERE e.extract_date = (SELECT max(extract_date) FROM src_employees))
SELECT {_key_columns_sql("employee")}, {_EMPLOYEE_COLUMNS}, manager_id, manager_start_date,
       'EMP' || employee_id || '.png' AS photo_object_key, {_VALIDITY_COLUMNS}
FROM history LEFT JOIN links USING (employee_id, is_current)
"""

TERRITORY_HISTORY = f"""
SELECT {_key_columns_sql("territory")}, {_TERRITORY_COLUMNS}, {_VALIDITY_COLUMNS} FROM {_TERRITORY_VERSIONS}
"""

SHIPPERS = f"""
SELECT row_number() OVER (ORDER BY min(start_date), shipper_id) AS shipper_key, shipper_id,
       arg_max_null(company_name, start_date) AS company_name,
       arg_max_null(phone, start_date) AS phone, count(*) AS writes, max(start_date) AS written_on
FROM {scd2_versions_sql("src_shippers", "shipper_id", "company_name, phone")} GROUP BY shipper_id
"""

EMPLOYEE_TERRITORY_PAIRS = f"""
SELECT a.employee_id, e.start_date AS employee_start_date,
       a.territory_id, t.start_date AS territory_start_date,
       (max(a.extract_date) < (SELECT max(extract_date) FROM src_employees))::INT AS is_deleted
FROM (SELECT employee_id, extract_date, unnest(territory_ids) AS territory_id FROM src_employees) a
ASOF JOIN {_EMPLOYEE_VERSIONS} e
    ON a.employee_id = e.employee_id AND a.extract_date >= e.start_date
ASOF JOIN {_TERRITORY_VERSIONS} t
    ON a.territory_id = t.territory_id AND a.extract_date >= t.start_date
GROUP BY 1, 2, 3, 4
"""

_START_DATES_BY_JOB = {
    "dim_geography_load": f"SELECT start_date FROM ({GEOGRAPHY})",
    "dim_suppliers_load": f"SELECT start_date FROM {SUPPLIER_VERSIONS}",
    "dim_customer_load": f"SELECT start_date FROM ({CUSTOMER_HISTORY})",
    "dim_products_load": f"SELECT start_date FROM ({PRODUCT_HISTORY})",
    "dim_employees_load": f"SELECT start_date FROM {_EMPLOYEE_VERSIONS}",
    "dim_territories_load": f"SELECT start_date FROM {_TERRITORY_VERSIONS}",
    "dim_shippers_load": "SELECT min(extract_date) FROM src_shippers GROUP BY shipper_id",
    "employee_territories_load": f"""
        SELECT min(extract_date) FROM ({EMPLOYEE_TERRITORY_PAIRS})
        JOIN src_employees USING (employee_id)
        WHERE extract_date >= greatest(employee_start_date, territory_start_date)
          AND list_contains(territory_ids, territory_id)
        GROUP BY employee_id, employee_start_date, territory_id, territory_start_date""",
}
_EXTRACT_DATES = " UNION ".join(
    f"SELECT extract_date FROM {table}" for table in MASTER_TABLES
)

GROWTH_BY_RUN_DATE = " UNION ALL ".join(
    f"""SELECT extract_date AS run_date, '{job}' AS job, count(night) AS total_rows,
               count(night) FILTER (night = extract_date) AS new_rows
        FROM ({_EXTRACT_DATES}) LEFT JOIN ({start_dates_sql}) starts(night) ON night <= extract_date
        GROUP BY extract_date""" for job, start_dates_sql in _START_DATES_BY_JOB.items()
)

PRODUCT_KEY_MAP = """
SELECT product_id, row_number() OVER (ORDER BY min(extract_date), product_id) AS product_key,
       min(extract_date) AS assigned_on
FROM src_products GROUP BY product_id
"""

PLACEHOLDER_RESOLUTION = " UNION ALL ".join(
    f"""SELECT '{dimension}' AS dimension, id::VARCHAR AS member_id,
               (SELECT min(extract_date) FROM {relation}) AS inferred_on, orders, healed_on,
               if(healed_on IS NULL, 'Unknown', name) AS healed_name,
               (coalesce(healed_on, (SELECT max(extract_date) FROM {relation}))
                   - (SELECT min(extract_date) FROM {relation}))::INT AS days_open,
               healed_on IS NULL OR '{dimension}' = 'shipper' AS key_is_current
        FROM (SELECT {foreign_key} AS id, count(*) AS orders FROM {ORDER_ROWS} GROUP BY 1)
        LEFT JOIN (SELECT {dimension}_id AS id, min(extract_date) AS healed_on,
                          arg_min_null(company_name, extract_date) AS name
                   FROM {relation} GROUP BY 1) USING (id)
        WHERE id IS NOT NULL
          AND healed_on IS DISTINCT FROM (SELECT min(extract_date) FROM {relation})"""
    for dimension, relation, foreign_key in (
        ("customer", CUSTOMER_ROWS, "customer_id"),
        ("shipper", "src_shippers", "ship_via"),
    )
)

CUSTOMER_CHANGES = f"""
SELECT customer_id, extract_date, row_hash, lag(row_hash) OVER nights AS previous_hash,
       CASE WHEN row_number() OVER nights = 1 THEN 'new'
            WHEN tracked IS NOT DISTINCT FROM lag(tracked) OVER nights THEN 'same'
            ELSE 'changed' END AS action
FROM (SELECT *, [{CONTACT_COLUMNS}, phone, {GEOGRAPHY_COLUMNS}] AS tracked,
             sha256(array_to_string([coalesce(v, '__NULL__') FOR v IN tracked], '||')) AS row_hash
      FROM {CUSTOMER_ROWS})
WINDOW nights AS (PARTITION BY customer_id ORDER BY extract_date)
"""

DELETED_MEMBERS = " UNION ALL ".join(
    f"""FROM (
        SELECT '{dimension}' AS dimension, rtrim({dimension}_id::VARCHAR, ' ') AS member_id,
               extract_date AS last_seen,
               (SELECT min(extract_date) FROM src_{dimension}s
                WHERE extract_date > m.extract_date) AS end_date,
               (SELECT min(extract_date) FROM src_{dimension}s
                WHERE extract_date > m.extract_date AND {dimension}_id = m.{dimension}_id) AS returned_on,
               {name_col} AS name
        FROM src_{dimension}s m) WHERE end_date IS DISTINCT FROM returned_on"""
    for dimension, name_col in (
        ("customer", "company_name"),
        ("supplier", "company_name"),
        ("product", "product_name"),
        ("employee", "last_name"),
    )
)

CUSTOMERS_AFTER_SOFT_DELETE = f"""
SELECT customer_key, customer_id, company_name, start_date,
       coalesce(gone.end_date, h.end_date) AS end_date, (member_id IS NULL)::INT AS is_current
FROM ({CUSTOMER_HISTORY}) h
LEFT JOIN ({DELETED_MEMBERS}) gone
    ON dimension = 'customer' AND member_id = customer_id AND returned_on IS NULL
WHERE h.is_current = 1
"""
