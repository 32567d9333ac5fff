"""Clean source extracts and conform them to the warehouse model, across all extract dates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import date_key
from starloom.functions.places import (
    LOCATION_COLUMNS,
    normalize_location_columns,
    sales_region,
)
from starloom.operators.lookups import lookup
from starloom.sources.readers import Source

ORDER_DATES = ("order_date", "required_date", "shipped_date")


def customers(source: Source) -> DataFrame:
    """Read customers, trimming their fixed-width ids and normalizing location columns."""
    return source.table("src_customers").withColumns(
        {"customer_id": F.rtrim("customer_id"), **normalize_location_columns()}
    )


def suppliers(source: Source) -> DataFrame:
    """Read suppliers, keeping location values only for rows that have a city."""
    return source.table("src_suppliers").withColumns(normalize_location_columns())


def employees(source: Source) -> DataFrame:
    """Read employees, keeping location values only for rows that have a city."""
    return source.table("src_employees").withColumns(normalize_location_columns())


def shippers(source: Source) -> DataFrame:
    """Read shippers, which need no cleaning."""
    return source.table("src_shippers")


def products(source: Source) -> DataFrame:
    """Read products and join the category name from the same extract date."""
    join_keys = ["category_id", "extract_date"]
    categories = source.table("src_categories").select(*join_keys, "category_name")
    enriched = lookup(source.table("src_products"), categories, join_keys)
    return enriched.withColumn("discontinued", F.expr("int(discontinued)"))


def territories(source: Source) -> DataFrame:
    """Read territories and add the sales region name."""
    return in_sales_region(source.table("src_territories"))


def in_sales_region(territory_rows: DataFrame) -> DataFrame:
    """Add the region name, right-trim the description and drop territories without a region."""
    return territory_rows.withColumns(
        {
            "territory_description": F.rtrim("territory_description"),
            "region_description": sales_region("region_id"),
        }
    ).filter("region_description IS NOT NULL")


def assignments(employee_rows: DataFrame) -> DataFrame:
    """Return the distinct employee-territory pairs for each extract date."""
    territory_expr = (
        "explode(array_distinct(array_compact(territory_ids))) AS territory_id"
    )
    return employee_rows.selectExpr("employee_id", territory_expr, "extract_date")


def orders(source: Source) -> DataFrame:
    """Read order headers from the orders extract."""
    return build_order_headers(source.table("src_orders"))


def build_order_headers(order_rows: DataFrame) -> DataFrame:
    """Conform order rows from an extract or CDC to the warehouse columns and add date keys."""
    column_renames = {
        "ship_via": "shipper_id",
        **{f"ship_{name}": name for name in LOCATION_COLUMNS},
    }
    date_keys = {f"{name}_key": date_key(name) for name in ORDER_DATES}
    return order_rows.withColumnsRenamed(column_renames).withColumns(
        {"customer_id": F.rtrim("customer_id"), **date_keys}
    )


# Maps each dimension name to the function that extracts its members.
DIMENSION_EXTRACTORS = {
    "customer": customers,
    "supplier": suppliers,
    "employee": employees,
    "shipper": shippers,
    "product": products,
    "territory": territories,
}
