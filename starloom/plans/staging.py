"""The nightly full extract of the order system into staging tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.places import LOCATION_COLUMNS
from starloom.operators.counting import find_invalid_keys
from starloom.session import run_in_parallel
from starloom.sources import extracts
from starloom.sources.readers import Source
from starloom.sources.schemas import EXTRACT_TABLES, MASTER_TABLES, GEOGRAPHY_SCHEMA
from starloom.storage.files import Location
from starloom.storage.load_log import LoadLog, LoadResult
from starloom.storage.table import TableLayout, Snapshot, Table

LOAD_TYPE = "full_truncate_load"

# Baseline tables that subsequent CDC changes are applied on top of.
_CDC_TABLES = ("stg_orders", "stg_order_details")
_EMPLOYEE_TERRITORY_COLUMNS = {"employee_id": "bigint", "territory_id": "string"}


class InvalidKeyError(Exception):
    """Raised when an extract has a null or duplicate key."""


@dataclass(frozen=True)
class _StagingSpec:
    layout: TableLayout
    extract: Callable[[Source], DataFrame]


def _build_copy_spec(
    table: str,
    *key_cols: str,
    clean: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> _StagingSpec:
    def extract(source: Source) -> DataFrame:
        read = source.latest_extract if table in MASTER_TABLES else source.table
        return clean(read(table))

    return _StagingSpec(
        TableLayout(EXTRACT_TABLES[table], key_cols, nullable_key=False), extract
    )


def _trim_customer_id(rows: DataFrame) -> DataFrame:
    return rows.withColumn("customer_id", F.rtrim("customer_id"))


def _extract_employee_territories(source: Source) -> DataFrame:
    return extracts.assignments(source.latest_extract("src_employees"))


def _places(source: Source) -> DataFrame:
    address_dfs = [
        *map(
            source.latest_extract, ("src_customers", "src_employees", "src_suppliers")
        ),
        extracts.orders(source),
    ]
    locations = reduce(
        DataFrame.union, (df.select(*LOCATION_COLUMNS) for df in address_dfs)
    )
    return locations.filter("city IS NOT NULL").distinct()


_STAGING_TABLES = {
    "stg_categories": _build_copy_spec("src_categories", "category_id"),
    "stg_shippers": _build_copy_spec("src_shippers", "shipper_id"),
    "stg_territories": _build_copy_spec(
        "src_territories", "territory_id", clean=extracts.in_sales_region
    ),
    "stg_customers": _build_copy_spec(
        "src_customers", "customer_id", clean=_trim_customer_id
    ),
    "stg_suppliers": _build_copy_spec("src_suppliers", "supplier_id"),
    "stg_products": _build_copy_spec("src_products", "product_id"),
    "stg_employees": _build_copy_spec("src_employees", "employee_id"),
    "stg_orders": _build_copy_spec("src_orders", "order_id", clean=_trim_customer_id),
    "stg_order_details": _build_copy_spec(
        "src_order_details", "order_id", "product_id"
    ),
    "stg_employee_territories": _StagingSpec(
        TableLayout(
            _EMPLOYEE_TERRITORY_COLUMNS,
            [*_EMPLOYEE_TERRITORY_COLUMNS],
            nullable_key=False,
        ),
        _extract_employee_territories,
    ),
    "stg_geography": _StagingSpec(
        TableLayout(GEOGRAPHY_SCHEMA, LOCATION_COLUMNS), _places
    ),
}


class StagingArea(Source):
    """The staging tables, exposed as a ``Source`` so that loads do not query the order system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = Location(spark, path)
        self.load_log = LoadLog(self._root / "load_log")

    def __getitem__(self, name: str) -> Table:
        return Table(self._root / name, _STAGING_TABLES[name].layout)

    def table(self, name: str) -> DataFrame:
        return self._staged(name.replace("src_", "stg_", 1)).read()

    def log_position(self) -> str:
        return min(self._staged(name).notes["log_position"] for name in _CDC_TABLES)

    def _staged(self, name: str) -> Snapshot:
        snapshot = self[name].snapshot()
        if not snapshot.notes:
            raise FileNotFoundError(f"{name} was never staged in {self._root.path}")
        return snapshot


def stage_extracts(source: Source, staging: StagingArea) -> list[LoadResult]:
    """Overwrite every staging table with the source's latest extract, and log each load.

    If a load fails, its table keeps the previous data and the other loads continue.
    """

    def load_table(name: str) -> LoadResult:
        overwrite = partial(_overwrite_staging_table, name, source)
        return staging.load_log.run(
            name, LOAD_TYPE, lambda: staging[name].update(overwrite)
        )

    return run_in_parallel(
        source.spark, *(partial(load_table, name) for name in _STAGING_TABLES)
    )


def count_rows(
    source: Source, tables: Sequence[str] = tuple(EXTRACT_TABLES)
) -> DataFrame:
    """Return each table's row count as a pre-load smoke test. An unreadable table fails the job."""
    counts = (
        source.table(name).agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name in tables
    )
    return reduce(DataFrame.union, counts)


def _overwrite_staging_table(table: str, source: Source, snapshot: Snapshot) -> int:
    """Write the extract, and commit it only if the written data passes key validation."""
    spec = _STAGING_TABLES[table]
    log_position = source.log_position() if table in _CDC_TABLES else None
    part = snapshot.write(spec.extract(source))
    key_cols = spec.layout.key
    keys_df = snapshot.log(parts=[part]).select(*key_cols)
    if invalid_key := find_invalid_keys(
        keys_df, part.count, spec.layout.nullable_key
    ).first():
        raise InvalidKeyError(f"null or repeated key, such as {invalid_key.asDict()}")
    return snapshot.replace(part, log_position=log_position)
