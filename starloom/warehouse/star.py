"""Star schema interface for reports, backed by either the warehouse or the source extracts."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import DateRange, from_date_key
from starloom.functions.measures import line_total
from starloom.functions.places import normalize_location_columns
from starloom.functions.text import PHOTO_BASE_URL, full_name, photo_links
from starloom.operators.lookups import lookup, prunable_lookup
from starloom.operators.versions import get_latest_records
from starloom.sources import extracts
from starloom.sources.extracts import ORDER_DATES
from starloom.sources.readers import Source
from starloom.storage.table import Table
from starloom.warehouse import model
from starloom.warehouse.calendar import build_date_dimension
from starloom.warehouse.model import (
    CUSTOMER,
    EMPLOYEE,
    GEOGRAPHY,
    PRODUCT,
    SHIPPER,
    TERRITORY,
)
from starloom.warehouse.tables import Warehouse

FLAT_VIEW = "order_lines_flat"

_FLAT_VIEW_TABLES = {
    "fact_orders",
    *(dimension.table_name for dimension in model.FACT_DIMENSIONS),
}

# The tracked columns used to build each dimension's display names.
_LABEL_COLUMNS = {
    PRODUCT: ("product_name", "category_name"),
    CUSTOMER: ("company_name",),
    EMPLOYEE: ("first_name", "last_name"),
    SHIPPER: ("company_name",),
    GEOGRAPHY: (),
}

_FLAT_COLUMNS = (
    "order_id",
    "product_id",
    "order_date_key",
    "order_date",
    "order_year",
    "order_quarter",
    "order_month_name",
    "product_name",
    "category_name",
    "customer_id",
    "customer_name",
    "employee_id",
    "employee_name",
    "shipper_id",
    "shipper_name",
    "ship_name",
    "ship_country",
    "ship_city",
    "ship_region",
    "unit_price",
    "quantity",
    "discount",
    "freight",
    "line_total",
    "inserted_at",
)


class StarSchema(ABC):
    """Read interface for active order lines and their dimensions.

    Facts include ``product_key``, ``customer_key``, ``employee_key`` and ``shipper_key``, the three
    order dates, ``freight`` and the ship-to location. To avoid join skew, reports aggregate by key
    before looking up names, which reduces a hot product or customer key to a single row.
    """

    @abstractmethod
    def lines(self, period: DateRange | None = None) -> DataFrame:
        """Return the lines of orders placed in the period, with their ``line_total``."""

    @abstractmethod
    def orders(self, period: DateRange | None = None) -> DataFrame:
        """Return orders that have lines, with ``line_count``, ``units`` and ``revenue``.

        Freight is repeated on every line, so it must be summed at this grain.
        """

    @abstractmethod
    def sales(self, period: DateRange | None = None) -> DataFrame:
        """Return order-level keys and ``revenue`` at line or order grain, whichever is cheaper."""

    @abstractmethod
    def members(self, dimension: model.Dimension) -> DataFrame:
        """Return the dimension's rows, one per key."""

    @abstractmethod
    def calendar(self) -> DataFrame:
        """Return the date dimension."""

    @abstractmethod
    def assignments(self) -> DataFrame:
        """Return the active ``employee_key`` and ``territory_key`` pairs."""

    @abstractmethod
    def reporting_lines(self) -> DataFrame:
        """Return ``employee_id`` and ``manager_id`` for the current employee hierarchy."""

    def names(self, dimension: model.Dimension) -> DataFrame:
        """Return the dimension's key, business key and display names."""
        match dimension:
            case model.PRODUCT:
                label_cols = ["product_name", "category_name"]
            case model.EMPLOYEE:
                label_cols = [full_name().alias("employee_name")]
            case _:
                label_cols = [F.col("company_name").alias(f"{dimension.name}_name")]
        return self.members(dimension).select(
            dimension.key, *dimension.business_key, *label_cols
        )

    def named(self, df: DataFrame, *dimensions: model.Dimension) -> DataFrame:
        """Left join each dimension's business key and display names (null for unknown members)."""
        for dimension in dimensions:
            labels_df = self.names(dimension)
            df = df.drop(*dimension.business_key).join(labels_df, dimension.key, "left")
        return df


@dataclass(frozen=True)
class WarehouseStarSchema(StarSchema):
    """Warehouse-backed star schema. Lines reference the dimension versions resolved at load time."""

    warehouse: Warehouse

    def live_rows(self, period: DateRange | None = None) -> DataFrame:
        """Return the latest fact row for each order line, excluding deleted lines."""
        active_df = self.warehouse.fact.read().filter("is_deleted = 0")
        return (
            active_df.filter(period.holds_key("order_date_key"))
            if period
            else active_df
        )

    def lines(self, period: DateRange | None = None) -> DataFrame:
        return self._dated_and_placed(self.live_rows(period)).withColumn(
            "line_total", line_total()
        )

    def orders(self, period: DateRange | None = None) -> DataFrame:
        key_cols = [dimension.key for dimension in model.HEADER_DIMENSIONS]
        header_cols = [*key_cols, *(f"{name}_key" for name in ORDER_DATES), "freight"]
        header_aggs = [F.expr(f"max({name}) AS {name}") for name in header_cols]
        order_totals_df = (
            self.live_rows(period)
            .groupBy("order_id")
            .agg(*header_aggs, *_line_aggregates())
        )
        return self._dated_and_placed(order_totals_df)

    def sales(self, period: DateRange | None = None) -> DataFrame:
        return self.lines(period).withColumnRenamed("line_total", "revenue")

    def members(self, dimension: model.Dimension) -> DataFrame:
        return self.warehouse[dimension].read()

    def calendar(self) -> DataFrame:
        return self.warehouse.calendar()

    def assignments(self) -> DataFrame:
        return self.warehouse.bridge.read().filter("is_deleted = 0")

    def reporting_lines(self) -> DataFrame:
        active_ids_df = self.warehouse.staff.read()
        employees_df = (
            self.warehouse[EMPLOYEE]
            .current()
            .join(active_ids_df, "employee_id", "left_semi")
        )
        managers_df = employees_df.selectExpr(
            "employee_key AS manager_key", "employee_id AS manager_id"
        )
        return lookup(employees_df, managers_df, ["manager_key"]).select(
            "employee_id", "manager_id"
        )

    def with_names(
        self, df: DataFrame, lookup_dfs: Mapping[model.Dimension, DataFrame]
    ) -> DataFrame:
        """Join dimension lookups to fact rows, broadcasting where possible to avoid a shuffle.

        Lookups too large to broadcast are joined first, so their shuffles do not include the
        columns added by the broadcast joins.
        """
        can_broadcast = {
            dim: self.warehouse[dim].can_broadcast(_LABEL_COLUMNS[dim])
            for dim in lookup_dfs
        }
        for dimension in sorted(lookup_dfs, key=can_broadcast.get):
            df = prunable_lookup(
                df, lookup_dfs[dimension], dimension.key, can_broadcast[dimension]
            )
        return df

    def flat(self) -> DataFrame:
        """Denormalize active lines with their six dimensions. Unused joins are pruned per query.

        Dates outside the date dimension are null. So are the IDs of unknown members, except
        ``product_id``, which is part of the line's key.
        """
        dates_df = self.calendar().selectExpr(
            "date_key AS order_date_key",
            "full_date AS order_date",
            "year AS order_year",
            "quarter AS order_quarter",
            "month_name AS order_month_name",
        )
        lookup_dfs = {
            dimension: self.names(dimension).drop("product_id")
            for dimension in (CUSTOMER, EMPLOYEE, SHIPPER, PRODUCT)
        }
        df = self.live_rows().drop("customer_id", "employee_id", "shipper_id")
        df = self.with_names(df, {GEOGRAPHY: self._places(), **lookup_dfs})
        df = df.withColumn("line_total", line_total())
        # The date dimension has a fixed 14,975 rows, so it is safe to broadcast.
        df = df.join(F.broadcast(dates_df), "order_date_key", "left")
        ship_to_renames = {
            name: f"ship_{name}" for name in ("country", "city", "region")
        }
        return df.withColumnsRenamed(ship_to_renames).select(*_FLAT_COLUMNS)

    def create_views(self, prefix: str = "") -> None:
        """Register the flat view and all tables as temporary views in the Spark session.

        The views refresh after every write this application commits. Call this again to pick up
        writes from other applications. Use ``prefix`` to avoid name collisions between warehouses.
        """

        def refresh_views(tables: list[Table]) -> None:
            for table in tables:
                # The writer may use a different Spark session, so reopen the table in this one.
                session_table = Table(
                    self.warehouse.root / table.folder.name, table.layout
                )
                session_table.read().createOrReplaceTempView(prefix + table.folder.name)
            if any(table.folder.name in _FLAT_VIEW_TABLES for table in tables):
                self.flat().createOrReplaceTempView(prefix + FLAT_VIEW)

        self.calendar().createOrReplaceTempView(f"{prefix}dim_date")
        self.warehouse.follow((self.warehouse.spark, prefix), refresh_views)

    def _places(self) -> DataFrame:
        location_cols = [
            column.alias(name) for name, column in normalize_location_columns().items()
        ]
        return self.members(GEOGRAPHY).select(GEOGRAPHY.key, *location_cols)

    def _dated_and_placed(self, df: DataFrame) -> DataFrame:
        date_cols = {name: from_date_key(f"{name}_key") for name in ORDER_DATES}
        return self.with_names(df, {GEOGRAPHY: self._places()}).withColumns(date_cols)


@dataclass(frozen=True)
class ExtractStarSchema(StarSchema):
    """Extract-backed star schema that gives the results of a full load without running one.

    Each member is the latest extracted row for its business key, which also serves as its
    dimension key.
    """

    source: Source
    photo_base_url: str = PHOTO_BASE_URL

    def lines(self, period: DateRange | None = None) -> DataFrame:
        lines_df = self.source.table("src_order_details").withColumns(
            {"product_key": F.col("product_id"), "line_total": line_total()}
        )
        return lines_df.join(self._headers(period), "order_id")

    def orders(self, period: DateRange | None = None) -> DataFrame:
        order_totals_df = (
            self.source.table("src_order_details")
            .groupBy("order_id")
            .agg(*_line_aggregates())
        )
        return order_totals_df.join(self._headers(period), "order_id")

    def sales(self, period: DateRange | None = None) -> DataFrame:
        return self.orders(period)

    def members(self, dimension: model.Dimension) -> DataFrame:
        (business_key,) = dimension.business_key
        extracted_df = extracts.DIMENSION_EXTRACTORS[dimension.name](self.source)
        latest_df = get_latest_records(extracted_df, [business_key], ["extract_date"])
        if dimension is EMPLOYEE:
            latest_df = latest_df.withColumns(photo_links(self.photo_base_url))
        flags = ["1 AS is_current", "0 AS is_inferred"]
        return latest_df.selectExpr("*", f"{business_key} AS {dimension.key}", *flags)

    def calendar(self) -> DataFrame:
        return build_date_dimension(self.source.spark)

    def assignments(self) -> DataFrame:
        assignments_df = extracts.assignments(
            self.source.latest_extract("src_employees")
        )
        keyed_df = assignments_df.selectExpr(
            "employee_id AS employee_key", "territory_id AS territory_key"
        )
        return keyed_df.join(self.members(TERRITORY), TERRITORY.key, "left_semi")

    def reporting_lines(self) -> DataFrame:
        employees_df = self.source.latest_extract("src_employees")
        return employees_df.selectExpr("employee_id", "reports_to AS manager_id")

    def _headers(self, period: DateRange | None) -> DataFrame:
        orders_df = self.source.table("src_orders")
        if period:
            orders_df = orders_df.filter(period.holds("order_date"))
        key_cols = {
            f"{name}_key": F.col(f"{name}_id")
            for name in ("customer", "employee", "shipper")
        }
        return extracts.build_order_headers(orders_df).withColumns(
            {**key_cols, **normalize_location_columns()}
        )


def _line_aggregates() -> list[Column]:
    return [
        F.expr("count(*) AS line_count"),
        F.expr("sum(quantity) AS units"),
        F.sum(line_total()).alias("revenue"),
    ]
