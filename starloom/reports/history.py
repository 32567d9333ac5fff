"""Reports on master data changes across extracts."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.measures import line_total
from starloom.operators.lookups import lookup_as_of
from starloom.sources import extracts
from starloom.sources.readers import Source
from starloom.warehouse.model import CUSTOMER, PRODUCT, Dimension

# Maps each dimension to its source table and member name column.
_MEMBER_NAME_SOURCES = {
    "customer": ("src_customers", "company_name"),
    "supplier": ("src_suppliers", "company_name"),
    "product": ("src_products", "product_name"),
    "employee": ("src_employees", "last_name"),
}


def find_deleted_members(source: Source) -> DataFrame:
    """Return each member deletion between consecutive extracts, with any reappearance date."""
    member_snapshots = reduce(
        DataFrame.union,
        (
            source.table(table).selectExpr(
                f"'{dimension}' AS dimension",
                f"rtrim(string({dimension}_id)) AS member_id",
                "extract_date AS last_seen",
                f"{name_column} AS name",
            )
            for dimension, (table, name_column) in _MEMBER_NAME_SOURCES.items()
        ),
    )
    next_extract_date = F.lead("last_seen").over(
        Window.partitionBy("dimension").orderBy("last_seen")
    )
    extract_dates = member_snapshots.select("dimension", "last_seen").distinct()
    member_window = Window.partitionBy("dimension", "member_id").orderBy("last_seen")
    # The extract dates are small enough to broadcast: at most four rows per calendar day.
    return (
        member_snapshots.withColumn(
            "returned_on", F.lead("last_seen").over(member_window)
        )
        .join(
            F.broadcast(extract_dates.withColumn("end_date", next_extract_date)),
            ["dimension", "last_seen"],
        )
        .filter("returned_on IS DISTINCT FROM end_date")
        .select(
            "dimension", "member_id", "last_seen", "end_date", "returned_on", "name"
        )
    )


def get_point_in_time_lines(source: Source) -> DataFrame:
    """Return each line with its product and customer as of the order date, plus their current names.

    Members that had not appeared in any extract by then get the dimension's placeholder values.
    """
    products = _build_validity_intervals(
        source.table("src_products"), PRODUCT, "product_name", "unit_price"
    )
    customers = _build_validity_intervals(
        extracts.customers(source), CUSTOMER, "company_name"
    )
    orders = lookup_as_of(
        extracts.orders(source), customers, ["customer_id"], "order_date"
    )
    lines = source.table("src_order_details").withColumn("line_total", line_total())
    lines = lookup_as_of(
        lines.join(orders, "order_id"), products, ["product_id"], "order_date"
    )

    def attribute_sql(dimension: Dimension, suffix: str, attribute: str) -> str:
        struct_column = f"{dimension.name}_{suffix}"
        placeholder = dimension.placeholder[attribute]
        is_unknown = f"{struct_column} IS NULL AND {dimension.name}_id IS NOT NULL"
        return f"IF({is_unknown}, {placeholder}, {struct_column}.{attribute})"

    return lines.selectExpr(
        "order_id",
        "product_id",
        "order_date",
        f"{attribute_sql(PRODUCT, 'then', 'product_name')} AS product_name_then",
        f"{attribute_sql(PRODUCT, 'then', 'unit_price')} AS list_price_then",
        f"{attribute_sql(CUSTOMER, 'then', 'company_name')} AS customer_name_then",
        f"{attribute_sql(PRODUCT, 'now', 'product_name')} AS product_name_now",
        f"{attribute_sql(CUSTOMER, 'now', 'company_name')} AS customer_name_now",
        "line_total",
    )


def _build_validity_intervals(
    snapshots: DataFrame, dimension: Dimension, *attributes: str
) -> DataFrame:
    """Build each member's validity intervals for ``attributes``, with its latest values attached.

    The first interval covers the time before the member's first extract and has null attributes.
    """
    (business_key,) = dimension.business_key
    member_window = f"PARTITION BY {business_key} ORDER BY extract_date"
    unbounded_window = (
        f"{member_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    return (
        snapshots.selectExpr(
            business_key, "extract_date", f"struct({', '.join(attributes)}) AS state"
        )
        .selectExpr("*", f"lag(state) OVER ({member_window}) AS previous")
        .filter("state IS DISTINCT FROM previous")
        .selectExpr(
            "*",
            f"lead(extract_date) OVER ({member_window}) AS next_change",
            f"last(state) OVER ({unbounded_window}) AS {dimension.name}_now",
        )
        .selectExpr(
            "*",
            "stack(2, extract_date, next_change, state, NULL, extract_date, NULL) "
            f"AS (valid_from, valid_to, {dimension.name}_then)",
        )
        .filter("valid_from IS NOT NULL OR previous IS NULL")
        .drop("extract_date", "state", "previous", "next_change")
    )
