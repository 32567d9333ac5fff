"""Schemas of the source order system's tables."""

MONEY_TYPE = "decimal(19,4)"

GEOGRAPHY_SCHEMA = {
    "city": "string",
    "region": "string",
    "postal_code": "string",
    "country": "string",
}

_COMPANY_COLUMNS = {
    "extract_date": "date",
    "company_name": "string",
    "contact_name": "string",
    "contact_title": "string",
    "address": "string",
    **GEOGRAPHY_SCHEMA,
    "phone": "string",
    "fax": "string",
}

ORDER_VALUE_COLUMNS = {
    "customer_id": "string",
    "employee_id": "bigint",
    "order_date": "date",
    "required_date": "date",
    "shipped_date": "date",
    "ship_via": "bigint",
    "freight": MONEY_TYPE,
    "ship_name": "string",
    "ship_address": "string",
    "ship_city": "string",
    "ship_region": "string",
    "ship_postal_code": "string",
    "ship_country": "string",
}

_LINE_VALUE_COLUMNS = {
    "unit_price": MONEY_TYPE,
    "quantity": "smallint",
    "discount": "float",
}

# Master data arrives as appended full snapshots, with one row per id and extract_date.
MASTER_TABLES = {
    "src_categories": {
        "category_id": "bigint",
        "extract_date": "date",
        "category_name": "string",
        "description": "string",
        "picture": "binary",
    },
    "src_shippers": {
        "shipper_id": "bigint",
        "extract_date": "date",
        "company_name": "string",
        "phone": "string",
    },
    "src_territories": {
        "territory_id": "string",
        "extract_date": "date",
        "territory_description": "string",
        "region_id": "int",
    },
    "src_customers": {"customer_id": "string", **_COMPANY_COLUMNS},
    "src_suppliers": {
        "supplier_id": "bigint",
        **_COMPANY_COLUMNS,
        "homepage": "string",
    },
    "src_products": {
        "product_id": "bigint",
        "extract_date": "date",
        "product_name": "string",
        "supplier_id": "bigint",
        "category_id": "bigint",
        "quantity_per_unit": "string",
        "unit_price": MONEY_TYPE,
        "units_in_stock": "smallint",
        "units_on_order": "smallint",
        "reorder_level": "smallint",
        "discontinued": "boolean",
    },
    "src_employees": {
        "employee_id": "bigint",
        "extract_date": "date",
        "last_name": "string",
        "first_name": "string",
        "title": "string",
        "title_of_courtesy": "string",
        "birth_date": "date",
        "hire_date": "date",
        "address": "string",
        **GEOGRAPHY_SCHEMA,
        "home_phone": "string",
        "extension": "string",
        "photo": "binary",
        "notes": "string",
        "reports_to": "bigint",
        "photo_path": "string",
        "territory_ids": "array<string>",
    },
}

EXTRACT_TABLES = {
    **MASTER_TABLES,
    "src_orders": {"order_id": "bigint", **ORDER_VALUE_COLUMNS},
    "src_order_details": {
        "order_id": "bigint",
        "product_id": "bigint",
        **_LINE_VALUE_COLUMNS,
    },
}

TABLE_SCHEMAS = {
    **EXTRACT_TABLES,
    "cdc_changes": {
        "lsn": "string",
        "seqval": "string",
        "op": "int",
        "source_table": "string",
        "commit_ts": "timestamp_ntz",
        "order_id": "bigint",
        "product_id": "bigint",
        "supplier_id": "bigint",
        **ORDER_VALUE_COLUMNS,
        **_LINE_VALUE_COLUMNS,
    },
    "cdc_messages": {
        "offset_no": "bigint",
        "partition_no": "int",
        "msg_key": "string",
        "payload": "string",
        "received_at": "timestamp_ntz",
        # Record header added by this library's publisher; null for other publishers.
        "sequence": "string",
        "topic": "string",
    },
    "fact_versions": {
        "write_no": "bigint",
        "order_id": "bigint",
        "product_id": "bigint",
        "customer_id": "string",
        "employee_id": "bigint",
        "shipper_id": "bigint",
        "ship_name": "string",
        "ship_country": "string",
        "order_date_key": "int",
        "required_date_key": "int",
        "shipped_date_key": "int",
        "freight": MONEY_TYPE,
        **_LINE_VALUE_COLUMNS,
        "is_deleted": "int",
        "version": "bigint",
        "inserted_at": "timestamp_ntz",
    },
}
