"""DuckDB reference SQL for the queries in ``sales``."""

from starloom.functions.places import ISO3_CODES
from starloom.queries.shared_sql import (
    EXTRACTED_LINES,
    IN_CALENDAR_RANGE,
    TERRITORY_ROWS,
    date_key,
    latest_rows_sql,
    named,
)

_SALES_CTE = f"""
WITH RECURSIVE lines AS (
    FROM {named(EXTRACTED_LINES)} WHERE order_date BETWEEN DATE '1996-01-01' AND DATE '1998-12-31'),
headers AS (
    SELECT DISTINCT order_id, month, freight, required_date, shipped_date, known_shipper,
           shipper_name, if(shipped_date {IN_CALENDAR_RANGE}, shipped_date - order_date, NULL) AS days
    FROM lines),
staff AS (FROM src_employees WHERE extract_date = (SELECT max(extract_date) FROM src_employees)),
employees AS (
    SELECT e.employee_id, m.employee_id AS manager_id,
           coalesce((SELECT sum(line_total) FROM lines WHERE employee_id = e.employee_id), 0) AS own
    FROM staff e LEFT JOIN staff m ON m.employee_id = e.reports_to),
chain(employee_id, above, next, ids) AS (
    SELECT employee_id, employee_id, manager_id, [employee_id] FROM employees
    UNION ALL
    SELECT c.employee_id, m.employee_id, m.manager_id, list_prepend(m.employee_id, ids)
    FROM chain c JOIN employees m ON m.employee_id = c.next WHERE NOT list_contains(ids, c.next))
"""

_RUNNING_WINDOW = "OVER (ORDER BY month)"


def _top_ten_sql(group_by: str, measures: str = "", rows: str = "lines") -> str:
    return f"""{_SALES_CTE}
        SELECT (row_number() OVER (ORDER BY sum(line_total) DESC, {group_by}))::INT AS position, {group_by},
               sum(line_total) AS revenue, {measures}
        FROM {rows} GROUP BY {group_by} ORDER BY 1 LIMIT 10"""


def _new_and_total_counts_sql(column: str, suffix: str) -> str:
    def count_distinct_sql(comparison: str) -> str:
        return f"(SELECT count(DISTINCT {column}) FROM lines WHERE month {comparison} m.month)"

    return f"{count_distinct_sql('<=')} - {count_distinct_sql('<')} AS new_{suffix}, {count_distinct_sql('<=')} AS total_{suffix}"


def _running_members_sql(dimension: str) -> str:
    return f"""{_SALES_CTE}
        SELECT month, {_new_and_total_counts_sql(f"known_{dimension}", f"{dimension}s")},
               sum(sum(line_total)) {_RUNNING_WINDOW}
                   / (SELECT nullif(count(DISTINCT known_{dimension}), 0) FROM lines)
                   AS revenue_per_{dimension}
        FROM lines m GROUP BY month"""


RUNNING_TOTALS = f"""{_SALES_CTE}
SELECT month, sum(sum(line_total)) {_RUNNING_WINDOW} AS total_revenue,
       (SELECT count(*) FROM headers WHERE month <= m.month) AS total_orders,
       (sum(sum(quantity)) {_RUNNING_WINDOW})::BIGINT AS total_quantity,
       (SELECT sum(freight) FROM headers WHERE month <= m.month) AS total_freight,
       sum(sum(line_total)) {_RUNNING_WINDOW} / (SELECT count(*) FROM headers) AS avg_order_value
FROM lines m GROUP BY month
"""

YEAR_OVER_YEAR_GROWTH = f"""{_SALES_CTE}
SELECT sum(line_total) FILTER (year(order_date) = 1996) AS revenue_before,
       sum(line_total) FILTER (year(order_date) = 1997) AS revenue_after,
       round_even(100 * (revenue_after - revenue_before) / nullif(revenue_before, 0), 2)
           AS growth_pct
FROM lines
"""

MONTHLY_REVENUE = f"""{_SALES_CTE}
SELECT month, sum(line_total) AS revenue, count(DISTINCT order_id) AS orders,
       sum(line_total) / count(DISTINCT order_id) AS avg_order_value
FROM lines GROUP BY month
"""

REVENUE_BY_PERIOD = f"""{_SALES_CTE}
SELECT 'year' AS grain, 'CY ' || year(month) AS label, sum(line_total) AS revenue
FROM lines GROUP BY 2
UNION ALL SELECT 'quarter', 'Q' || quarter(month), sum(line_total) FROM lines GROUP BY 2
"""

DAILY_SALES = f"""{_SALES_CTE}
SELECT full_date, {date_key("full_date")} AS date_key, day(full_date)::INT AS day,
       month(full_date)::INT AS month, monthname(full_date) AS month_name,
       quarter(full_date)::INT AS quarter, year(full_date)::INT AS year,
       isodow(full_date)::INT AS day_of_week, dayname(full_date) AS day_name,
       (isodow(full_date) > 5)::INT AS is_weekend,
       count(DISTINCT order_id) AS orders, coalesce(sum(line_total), 0) AS revenue
FROM (SELECT range::DATE AS full_date
      FROM range(DATE '1996-01-01', DATE '1999-01-01', INTERVAL 1 DAY))
LEFT JOIN lines ON order_date = full_date GROUP BY full_date
"""

LEADERS = f"""{_SALES_CTE}
SELECT kind, name, sum(line_total) AS revenue
FROM (SELECT unnest(['product', 'category', 'customer', 'employee', 'country']) AS kind,
             unnest([product_name, category_name, customer_name, employee_name, country]) AS name,
             line_total
      FROM lines)
GROUP BY kind, name
QUALIFY row_number() OVER (PARTITION BY kind ORDER BY sum(line_total) DESC, name) = 1
"""

ORDER_TOTALS = f"""
SELECT order_id, count(*) AS line_count, max(freight) AS freight,
       sum(freight) AS freight_over_lines, sum(quantity)::BIGINT AS units,
       sum(line_total) AS revenue
FROM {named(EXTRACTED_LINES)} GROUP BY order_id
"""

RUNNING_ASSORTMENT = f"""{_SALES_CTE}
SELECT month, {_new_and_total_counts_sql("known_product", "products")},
       {_new_and_total_counts_sql("category_name", "categories")}
FROM lines m GROUP BY month
"""

REVENUE_BY_CATEGORY = f"""{_SALES_CTE}
SELECT category_name, sum(line_total) AS revenue,
       sum(line_total) / (SELECT nullif(sum(line_total), 0) FROM lines) AS share
FROM lines GROUP BY category_name
"""

DISCOUNT_BY_CATEGORY = f"""{_SALES_CTE}
SELECT category_name, avg(discount::DECIMAL(10, 4)) AS avg_discount,
       sum(discount::DECIMAL(10, 4) - 0.06) >= 0 AS is_high
FROM lines GROUP BY category_name
"""

TOP_PRODUCTS = _top_ten_sql(
    "product_name",
    "sum(quantity)::BIGINT AS units_sold, avg(unit_price) AS avg_unit_price",
)
TOP_CUSTOMERS = _top_ten_sql("customer_name")
TOP_REGIONS = _top_ten_sql("ship_region", rows="lines WHERE region IS NOT NULL")

RUNNING_CUSTOMERS = _running_members_sql("customer")
RUNNING_EMPLOYEES = _running_members_sql("employee")

REVENUE_BY_ISO3 = f"""{_SALES_CTE}
SELECT coalesce(code, 'unknown') AS iso3, sum(line_total) AS revenue
FROM lines LEFT JOIN (VALUES {", ".join(map(str, ISO3_CODES.items()))}) codes(country, code)
    USING (country)
GROUP BY 1
"""

CUSTOMERS_BY_COUNTRY = f"""{_SALES_CTE}
SELECT (row_number() OVER (ORDER BY count(DISTINCT known_customer) DESC, country))::INT AS position,
       country, count(DISTINCT known_customer) AS customers
FROM lines GROUP BY country ORDER BY 1 LIMIT 10
"""

EMPLOYEE_PERFORMANCE = f"""{_SALES_CTE}
SELECT employee_name, sum(line_total) AS revenue, count(DISTINCT order_id) AS orders
FROM lines GROUP BY employee_name
"""

EMPLOYEE_DIRECTORY = f"""
SELECT employee_id, first_name || ' ' || last_name AS employee_name, title,
       'http://localhost:9002/employee-photos/EMP' || employee_id || '.png' AS photo_url,
       'EMP' || employee_id || '.png' AS photo_object_key
FROM {latest_rows_sql("src_employees", "employee_id")} ORDER BY employee_id
"""

TERRITORY_REVENUE = f"""{_SALES_CTE}
SELECT territory_id, region_description, count(*) AS employees, sum(own) AS full_revenue,
       sum(own / pairs) AS shared_revenue
FROM (SELECT *, count(*) OVER (PARTITION BY employee_id) AS pairs
      FROM (SELECT DISTINCT employee_id, unnest(territory_ids) AS territory_id FROM staff)
      JOIN {latest_rows_sql(TERRITORY_ROWS, "territory_id")} USING (territory_id)
      JOIN employees USING (employee_id))
GROUP BY territory_id, region_description
"""

MANAGER_CHAINS = f"""{_SALES_CTE}
SELECT e.employee_id, manager_id,
       CASE WHEN ids IS NOT NULL THEN 'rooted'
            WHEN e.employee_id IN (SELECT employee_id FROM chain WHERE next = employee_id)
            THEN 'in_ring' ELSE 'under_ring' END AS status,
       above AS root_id, (len(ids) - 1)::INT AS depth, array_to_string(ids, '/') AS path,
       (SELECT count(*) FROM employees
        WHERE manager_id = e.employee_id AND manager_id <> employee_id) AS direct_reports
FROM employees e LEFT JOIN (FROM chain WHERE next IS NULL) USING (employee_id)
"""

TEAM_REVENUE = f"""{_SALES_CTE}
SELECT above AS employee_id, max(own) FILTER (chain.employee_id = above) AS own_revenue,
       count(*) AS team_size, sum(own) AS team_revenue
FROM chain JOIN employees USING (employee_id) GROUP BY above
"""

RUNNING_FULFILMENT = f"""{_SALES_CTE}
SELECT DISTINCT month, count(*) {_RUNNING_WINDOW} AS total_orders,
       count(shipped_date) {_RUNNING_WINDOW} AS total_shipped,
       100 * total_shipped / total_orders AS pct_shipped, avg(days) {_RUNNING_WINDOW} AS avg_days_to_ship
FROM headers
"""

REVENUE_BY_SHIPPER = f"""{_SALES_CTE}
SELECT shipper_name, sum(line_total) AS revenue FROM lines GROUP BY shipper_name
"""

SHIPPED_AND_PENDING = f"""{_SALES_CTE}
SELECT count(shipped_date) AS shipped, count(*) - count(shipped_date) AS pending FROM headers
"""

DAYS_TO_SHIP_BY_SHIPPER = f"""{_SALES_CTE}
SELECT shipper_name, count(*) AS orders,
       (round_even(10 * sum(days) / count(*), 0) / 10)::DECIMAL(10, 1) AS avg_days
FROM headers WHERE days IS NOT NULL AND known_shipper IS NOT NULL GROUP BY shipper_name
"""

ON_TIME_SHIPPING = f"""{_SALES_CTE}
SELECT shipper_name, month, count(*) FILTER (shipped_date <= required_date) AS on_time,
       count(*) FILTER (shipped_date > required_date) AS late,
       count(*) - count(shipped_date) AS pending,
       count(*) - on_time - late - pending AS no_deadline,
       100 * on_time / nullif(on_time + late, 0) AS on_time_pct
FROM headers GROUP BY shipper_name, month
"""

DEMAND_TREND = f"""{_SALES_CTE}
SELECT product_id, sum(units)::BIGINT AS total_units, count(sold)::INT AS active_months,
       round(regr_slope(units, step), 6) AS slope,
       round(greatest(regr_intercept(units, step) + 37 * regr_slope(units, step), 0), 6)
           AS forecast_units
FROM (SELECT product_id, step, sold, coalesce(sold, 0) AS units
      FROM (SELECT DISTINCT product_id, unnest(range(1, 37)) AS step FROM lines)
      LEFT JOIN (SELECT product_id, datediff('month', DATE '1995-12-01', month) AS step,
                        coalesce(sum(quantity), 0) AS sold
                 FROM lines GROUP BY 1, 2) USING (product_id, step))
GROUP BY product_id
"""

EXACT_DISTINCT_BY_MONTH = f"""{_SALES_CTE}
SELECT month, count(*) AS line_count, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers, count(DISTINCT product_id) AS products,
       (SELECT count(DISTINCT customer_id) FROM lines WHERE month <= m.month) AS running_customers,
       (SELECT count(DISTINCT product_id) FROM lines WHERE month <= m.month) AS running_products
FROM lines m GROUP BY month
"""

# Estimates have no fixed expected result, so they are validated against these exact values.
EXACT_DISTINCT_COUNTS = f"""{_SALES_CTE}
SELECT month, count(*), count(DISTINCT order_id), count(DISTINCT customer_id),
       count(DISTINCT product_id),
       (SELECT count(DISTINCT customer_id) FROM lines WHERE month <= m.month),
       (SELECT count(DISTINCT product_id) FROM lines WHERE month <= m.month)
FROM lines m GROUP BY month ORDER BY month
"""

LINES_PER_PRODUCT = (
    "SELECT product_id, count(*) FROM src_order_details GROUP BY product_id"
)

TRAINING_MEDIAN = """
SELECT median(shipped_date - order_date) FROM src_orders
WHERE order_date < DATE '1998-01-01' AND shipped_date - order_date BETWEEN 0 AND 120
"""
