"""Table definitions for the star schema."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import Enum

from starloom.functions.dates import OPEN_END_DATE
from starloom.functions.places import LOCATION_COLUMNS
from starloom.operators.scd import DimensionColumns
from starloom.sources.schemas import MONEY_TYPE
from starloom.storage.parquet import Columns
from starloom.storage.table import TableLayout

UNKNOWN_MEMBER_KEY = 0
UNKNOWN = "'Unknown'"


class ScdType(Enum):
    """Slowly changing dimension (SCD) strategy for handling attribute changes."""

    APPEND_ONLY = "append_only"
    OVERWRITE = "type_1"
    VERSIONED = "type_2"


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension's schema and SCD strategy.

    Changes to ``tracked`` columns trigger a write; ``carried`` columns never create a new version.
    ``placeholder`` maps required columns to SQL defaults for inferred members, which are known
    only from a fact row.
    """

    name: str
    table_name: str
    history: ScdType
    business_key: Columns
    tracked: Columns = field(default_factory=dict)
    carried: Columns = field(default_factory=dict)
    placeholder: Mapping[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        """The surrogate key column."""
        return f"{self.name}_key"

    @property
    def identity(self) -> DimensionColumns:
        """The key and tracked columns used by the SCD operators."""
        return DimensionColumns(self.key, list(self.business_key), list(self.tracked))

    @property
    def layout(self) -> TableLayout:
        """The storage layout of the dimension table."""
        columns = {
            self.key: "bigint",
            **self.business_key,
            **self.tracked,
            **self.carried,
        }
        order_cols = list(self.business_key)
        return TableLayout(
            {**columns, **_METADATA_COLUMNS},
            [self.key],
            defaults=_DEFAULTS,
            order=order_cols,
        )


# is_latest marks a member's latest version. is_current is also set unless it was soft-deleted.
# If a CDC message deleted the member, deleted_lsn holds that message's LSN.
_METADATA_COLUMNS = {
    "start_date": "date",
    "end_date": "date",
    "is_current": "int",
    "is_latest": "int",
    "is_inferred": "int",
    "deleted_lsn": "string",
    "version": "bigint",
}
_DEFAULTS = {
    "end_date": f"DATE'{OPEN_END_DATE}'",
    "is_current": "1",
    "is_latest": "1",
    "is_inferred": "0",
    "photo_object_key": "''",
    "photo_url": "''",
}
_CONTACT_COLUMNS = {
    "company_name": "string",
    "contact_name": "string",
    "contact_title": "string",
}
_LOCATION_COLUMNS = dict.fromkeys(LOCATION_COLUMNS, "string")

GEOGRAPHY = Dimension(
    "geography", "dim_geography", ScdType.APPEND_ONLY, business_key=_LOCATION_COLUMNS
)

SUPPLIER = Dimension(
    "supplier",
    "dim_suppliers",
    ScdType.VERSIONED,
    business_key={"supplier_id": "bigint"},
    tracked={
        **_CONTACT_COLUMNS,
        "address": "string",
        "phone": "string",
        "geography_key": "bigint",
    },
)

CUSTOMER = Dimension(
    "customer",
    "dim_customer",
    ScdType.VERSIONED,
    business_key={"customer_id": "string"},
    tracked={**_CONTACT_COLUMNS, "phone": "string", "geography_key": "bigint"},
    placeholder={"company_name": UNKNOWN, "geography_key": "0"},
)

PRODUCT = Dimension(
    "product",
    "dim_products",
    ScdType.VERSIONED,
    business_key={"product_id": "bigint"},
    tracked={
        "product_name": "string",
        "supplier_key": "bigint",
        "category_id": "bigint",
        "category_name": "string",
        "quantity_per_unit": "string",
        "unit_price": MONEY_TYPE,
        "discontinued": "int",
    },
    placeholder={
        "product_name": UNKNOWN,
        "supplier_key": "0",
        "unit_price": "0",
        "discontinued": "0",
    },
)

EMPLOYEE = Dimension(
    "employee",
    "dim_employees",
    ScdType.VERSIONED,
    business_key={"employee_id": "bigint"},
    tracked={
        "last_name": "string",
        "first_name": "string",
        "title": "string",
        "title_of_courtesy": "string",
        "birth_date": "date",
        "hire_date": "date",
        "geography_key": "bigint",
    },
    carried={
        "manager_key": "bigint",
        "photo_object_key": "string",
        "photo_url": "string",
    },
    placeholder={"last_name": UNKNOWN, "first_name": UNKNOWN, "geography_key": "0"},
)

TERRITORY = Dimension(
    "territory",
    "dim_territories",
    ScdType.VERSIONED,
    business_key={"territory_id": "string"},
    tracked={"region_description": "string", "territory_description": "string"},
)

SHIPPER = Dimension(
    "shipper",
    "dim_shippers",
    ScdType.OVERWRITE,
    business_key={"shipper_id": "bigint"},
    tracked={"company_name": "string", "phone": "string"},
    carried={"writes": "bigint", "written_on": "date"},
    placeholder={"company_name": UNKNOWN, "writes": "1", "written_on": "start_date"},
)

DIMENSIONS = (GEOGRAPHY, SUPPLIER, CUSTOMER, PRODUCT, EMPLOYEE, TERRITORY, SHIPPER)
HEADER_DIMENSIONS = (CUSTOMER, EMPLOYEE, SHIPPER, GEOGRAPHY)
FACT_DIMENSIONS = (PRODUCT, *HEADER_DIMENSIONS)

LINE_KEY = ["order_id", "product_id"]

# Order IDs increase over time and changes cluster on recent orders. Partition by ranges of about
# a million IDs so that a batch of changes reads only the affected partitions.
ORDER_SHARD = "pmod(order_id DIV 1048576, 4096)"

LINE_COLUMNS = {"unit_price": MONEY_TYPE, "quantity": "int", "discount": "float"}

# Store business keys alongside surrogate keys so that orders retain the IDs of unknown members.
_ORDER_COLUMNS = {
    "customer_id": "string",
    "employee_id": "bigint",
    "shipper_id": "bigint",
    "ship_name": "string",
    "order_date_key": "int",
    "required_date_key": "int",
    "shipped_date_key": "int",
    "freight": MONEY_TYPE,
}
HEADER_COLUMNS = {**_ORDER_COLUMNS, **_LOCATION_COLUMNS}

# Keyed by product_id, not product_key: a new product version must not duplicate an order line.
FACT = TableLayout(
    {
        **dict.fromkeys(LINE_KEY, "bigint"),
        **{dimension.key: "bigint" for dimension in FACT_DIMENSIONS},
        **_ORDER_COLUMNS,
        **LINE_COLUMNS,
        "is_deleted": "int",
        "line_position": "string",
        "header_position": "string",
        "version": "bigint",
        "inserted_at": "timestamp_ntz",
    },
    LINE_KEY,
    nullable_key=False,
    shard=ORDER_SHARD,
    plain=["order_id", "employee_id", CUSTOMER.key, EMPLOYEE.key, GEOGRAPHY.key],
)

# Source state that cannot be derived from the fact table: every order header (null product_id)
# and the latest change to each line, including deletes.
ROW_IMAGES = TableLayout(
    {
        **dict.fromkeys(LINE_KEY, "bigint"),
        "position": "string",
        "is_removed": "boolean",
        **HEADER_COLUMNS,
        **LINE_COLUMNS,
    },
    LINE_KEY,
    precedence=["position"],
    defaults={"is_removed": "false"},
    shard=ORDER_SHARD,
)

BRIDGE = TableLayout(
    {
        "employee_key": "bigint",
        "territory_key": "bigint",
        "start_date": "date",
        "is_deleted": "int",
        "version": "bigint",
    },
    ["employee_key", "territory_key"],
)

# Employees in the latest nightly load. Former employees remain current in the dimension.
EMPLOYEE_IDS = TableLayout({"employee_id": "bigint"}, ["employee_id"])

PHOTO_CATALOG = TableLayout(
    {
        "employee_code": "string",
        "employee_id": "bigint",
        "object_key": "string",
        "url": "string",
        "content_type": "string",
        "size_bytes": "bigint",
        "uploaded_on": "date",
        "version": "bigint",
    },
    ["employee_code"],
    precedence=["uploaded_on", "version"],
)
