"""Load the dimensions and the employee-territory bridge from nightly extracts.

Each load merges unprocessed extracts up to ``run_date`` (all of them if None) and returns the
number of rows written. A load usually covers one extract date. A backlog is also merged in a single
pass and produces the same rows and keys. The high-water mark is committed with the rows, so
resuming an interrupted load writes no duplicates. If there is no new extract, the load reprocesses
the last one and writes any additions or corrections.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import DateRange, utc_now
from starloom.functions.places import LOCATION_COLUMNS
from starloom.functions.text import PHOTO_BASE_URL, photo_links
from starloom.operators.lookups import lookup, lookup_as_of
from starloom.sources import extracts
from starloom.sources.readers import Source
from starloom.storage.table import Snapshot
from starloom.warehouse.dimension import DimensionTable
from starloom.warehouse.model import (
    CUSTOMER,
    EMPLOYEE,
    GEOGRAPHY,
    UNKNOWN_MEMBER_KEY,
    PRODUCT,
    SHIPPER,
    SUPPLIER,
    TERRITORY,
)
from starloom.warehouse.tables import Warehouse

ADDRESS_TABLES = ("src_customers", "src_employees", "src_suppliers")
LOCATION_TABLES = (*ADDRESS_TABLES, "src_orders")


def load_geography(
    source: Source,
    warehouse: Warehouse,
    run_date: date | None = None,
    tables: Sequence[str] = LOCATION_TABLES,
) -> int:
    """Append locations from ``tables`` that are not yet in the geography dimension.

    Orders have no extract date, so they are assigned the source's latest one.
    """
    geography = warehouse[GEOGRAPHY]
    extract_dates = source.nights(
        *(ADDRESS_TABLES if "src_orders" in tables else tables)
    )
    extract_dates = extract_dates or [run_date or utc_now().date()]

    def read_locations(table: str, pending: DateRange) -> DataFrame:
        df = source.table(table)
        if table == "src_orders":
            df = extracts.build_order_headers(df).withColumn(
                "extract_date", F.lit(extract_dates[-1])
            )
        return df.filter(pending.holds("extract_date")).select(
            *LOCATION_COLUMNS, "extract_date"
        )

    def apply_changes(snapshot: Snapshot) -> int:
        pending_by_table = {
            table: pending
            for table in tables
            if (
                pending := _get_pending_date_range(
                    extract_dates, snapshot.notes.get(table), run_date
                )
            )
        }
        if not pending_by_table:
            return 0
        locations = reduce(
            DataFrame.union,
            map(read_locations, pending_by_table, pending_by_table.values()),
        )
        high_water_marks = {
            table: str(pending.last) for table, pending in pending_by_table.items()
        }
        return geography.merge(
            snapshot, locations.filter("city IS NOT NULL"), **high_water_marks
        )

    return geography.update(apply_changes)


def load_suppliers(
    source: Source, warehouse: Warehouse, run_date: date | None = None
) -> int:
    """Load the supplier dimension (SCD Type 2). Geography must be loaded first."""
    df = _with_geography_key(extracts.suppliers(source), warehouse)
    return merge_nightly_extracts(
        warehouse[SUPPLIER], df, source.nights("src_suppliers"), run_date
    )


def load_customers(
    source: Source, warehouse: Warehouse, run_date: date | None = None
) -> int:
    """Load the customer dimension (SCD Type 2). Geography must be loaded first."""
    df = _with_geography_key(extracts.customers(source), warehouse)
    return merge_nightly_extracts(
        warehouse[CUSTOMER], df, source.nights("src_customers"), run_date
    )


def load_products(
    source: Source, warehouse: Warehouse, run_date: date | None = None
) -> int:
    """Load the product dimension (SCD Type 2). Suppliers must be loaded first.

    A product references its supplier's version as of the extract date, so a new supplier version
    creates a new product version, as does a renamed category.
    """
    suppliers = warehouse[SUPPLIER].key_history()
    df = lookup_as_of(
        extracts.products(source), suppliers, ["supplier_id"], "extract_date"
    )
    df = df.fillna(UNKNOWN_MEMBER_KEY, SUPPLIER.key)
    return merge_nightly_extracts(
        warehouse[PRODUCT], df, source.nights("src_products"), run_date
    )


def load_territories(
    source: Source, warehouse: Warehouse, run_date: date | None = None
) -> int:
    """Load the sales territory dimension (SCD Type 2)."""
    df = extracts.territories(source)
    return merge_nightly_extracts(
        warehouse[TERRITORY], df, source.nights("src_territories"), run_date
    )


def load_shippers(
    source: Source, warehouse: Warehouse, run_date: date | None = None
) -> int:
    """Upsert shippers (SCD Type 1), preserving existing surrogate keys."""
    df = extracts.shippers(source)
    return merge_nightly_extracts(
        warehouse[SHIPPER], df, source.nights("src_shippers"), run_date
    )


def load_employees(
    source: Source,
    warehouse: Warehouse,
    run_date: date | None = None,
    photo_base_url: str | None = PHOTO_BASE_URL,
) -> int:
    """First pass: load the employee dimension (SCD Type 2). Geography must be loaded first.

    Versions are written without a manager, whose key may not exist yet; see ``link_managers``.
    Without ``photo_base_url`` the photo links stay empty until a catalogue supplies them.
    """
    df = _with_geography_key(extracts.employees(source), warehouse)
    df = df.withColumns(photo_links(photo_base_url))
    return merge_nightly_extracts(
        warehouse[EMPLOYEE], df, source.nights("src_employees"), run_date
    )


def link_managers(
    source: Source, warehouse: Warehouse, run_date: date | None = None
) -> int:
    """Second pass: link current employees to the current version of their manager.

    ``manager_key`` reflects the hierarchy in the last loaded extract, up to ``run_date``. It is
    null for closed versions and for employees missing from that extract. Only rows whose manager
    key changes are written, and they keep their surrogate keys.
    """
    employees = warehouse[EMPLOYEE]

    def apply_changes(snapshot: Snapshot) -> int:
        loaded_through = snapshot.notes.get("loaded_through")
        extract_dates = [date.fromisoformat(loaded_through)] if loaded_through else []
        pending = _get_pending_date_range(
            extract_dates, snapshot.notes.get("linked_through"), run_date
        )
        if not pending:
            return 0
        managers = employees.keys().toDF("reports_to", "new_manager_key")
        extract_df = source.table("src_employees").filter(pending.holds("extract_date"))
        if snapshot.notes.get(
            "linked_through"
        ) != loaded_through or _has_employee_changes(warehouse, extract_df):
            warehouse.staff.replace(extract_df)
        manager_links = lookup(extract_df, managers, ["reports_to"]).selectExpr(
            "employee_id", "1 AS is_current", "new_manager_key"
        )
        changes = (
            lookup(snapshot.read(), manager_links, ["employee_id", "is_current"])
            .filter("manager_key IS DISTINCT FROM new_manager_key")
            .withColumn("manager_key", F.col("new_manager_key"))
        )
        return snapshot.append(
            snapshot.write(changes.drop("version")), linked_through=loaded_through
        )

    return employees.update(apply_changes)


def load_bridge(
    source: Source, warehouse: Warehouse, run_date: date | None = None
) -> int:
    """Load the bridge between employee and territory versions. Load both dimensions first.

    Pairs in the latest extract are active. All others are soft-deleted.
    """
    extract_dates = source.nights("src_employees")
    key_cols = [EMPLOYEE.key, TERRITORY.key]

    def apply_changes(snapshot: Snapshot) -> int:
        pending = _get_pending_date_range(
            extract_dates, snapshot.notes.get("loaded_through"), run_date
        )
        if not pending:
            return 0
        df = extracts.assignments(source.table("src_employees"))
        for dimension in (EMPLOYEE, TERRITORY):
            versions = warehouse[dimension].key_history()
            df = lookup_as_of(
                df, versions, list(dimension.business_key), "extract_date"
            )
        extracted_pairs = (
            df.filter(pending.holds("extract_date"))
            .dropna(subset=key_cols)
            .groupBy(*key_cols)
            .agg(
                F.expr("min(extract_date) AS first_seen"),
                F.expr("max(extract_date) AS last_seen"),
            )
        )
        is_deleted = f"int(last_seen IS DISTINCT FROM DATE'{pending.last}')"
        changes = (
            extracted_pairs.join(snapshot.read(), key_cols, "full")
            .filter(f"is_deleted IS DISTINCT FROM {is_deleted}")
            .selectExpr(
                *key_cols,
                "coalesce(start_date, first_seen) AS start_date",
                f"{is_deleted} AS is_deleted",
            )
        )
        return snapshot.append(
            snapshot.write(changes), loaded_through=str(pending.last)
        )

    return warehouse.bridge.update(apply_changes)


def merge_nightly_extracts(
    table: DimensionTable,
    df: DataFrame,
    extract_dates: Sequence[date],
    run_date: date | None,
) -> int:
    """Merge the rows for pending ``extract_dates``, up to ``run_date``, into the dimension."""
    target_cols = [name for name in df.columns if name in table.layout.columns]

    def apply_changes(snapshot: Snapshot) -> int:
        pending = _get_pending_date_range(
            extract_dates, snapshot.notes.get("loaded_through"), run_date
        )
        if not pending:
            return 0
        pending_df = df.filter(pending.holds("extract_date")).select(
            *target_cols, "extract_date"
        )
        return table.merge(snapshot, pending_df, loaded_through=str(pending.last))

    return table.update(apply_changes)


def close_missing_members(source: Source, table: DimensionTable) -> int:
    """Soft-delete members missing from the last loaded extract, which a merge leaves current.

    Each is closed on the first extract date after it was last seen. Inferred members stay open
    because they never appeared in an extract. Does nothing if the source no longer has the last
    loaded extract.
    """
    business_key = list(table.dimension.business_key)
    loaded_through = table.snapshot().notes.get("loaded_through")
    df = extracts.DIMENSION_EXTRACTORS[table.dimension.name](source)
    df = df.filter(F.col("extract_date") <= F.lit(loaded_through).cast("date"))
    extract_dates = sorted(
        day for (day,) in df.select("extract_date").distinct().collect()
    )
    if not extract_dates or str(extract_dates[-1]) != loaded_through:
        return 0
    last_seen_df = df.groupBy(*business_key).agg(
        F.max("extract_date").alias("last_seen")
    )
    later_dates = F.filter(
        F.lit(extract_dates), lambda day: day > F.coalesce("last_seen", "start_date")
    )
    return table.retire(
        lookup(table.current().filter("is_inferred = 0"), last_seen_df, business_key)
        .filter(f"last_seen IS DISTINCT FROM DATE'{loaded_through}'")
        .withColumn(
            "deleted_on", F.coalesce(F.get(later_dates, 0), F.lit(extract_dates[-1]))
        )
    )


def _get_pending_date_range(
    extract_dates: Sequence[date], loaded_through: str | None, run_date: date | None
) -> DateRange | None:
    """Return the range of extract dates after ``loaded_through``, up to ``run_date``.

    If there are none, fall back to ``loaded_through`` itself so that it is reprocessed.
    """
    pending = [
        day
        for day in extract_dates
        if str(day) >= (loaded_through or "") and day <= (run_date or day)
    ]
    pending = [day for day in pending if str(day) != loaded_through] or pending
    return DateRange(pending[0], pending[-1]) if pending else None


def _has_employee_changes(warehouse: Warehouse, extract_df: DataFrame) -> bool:
    employee_ids = warehouse.staff.read().union(extract_df.select("employee_id"))
    return not employee_ids.groupBy("employee_id").count().filter("count = 1").isEmpty()


def _with_geography_key(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    return lookup(df, warehouse[GEOGRAPHY].keys(), LOCATION_COLUMNS).fillna(
        UNKNOWN_MEMBER_KEY, GEOGRAPHY.key
    )
