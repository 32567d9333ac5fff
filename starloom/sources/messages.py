"""Encode and decode CDC messages: JSON ``{"op", "table", "lsn", "ts", "after"}`` on three topics."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import elapsed_ms
from starloom.functions.json_fields import cast_json_field, with_json_object
from starloom.functions.places import map_values
from starloom.functions.positions import sequence
from starloom.sources import changes
from starloom.sources.changes import LINES, ORDERS, SUPPLIERS
from starloom.sources.schemas import MONEY_TYPE, TABLE_SCHEMAS

ORDER_TOPIC = "cdc.orders"
LINE_TOPIC = "cdc.order_details"
SUPPLIER_TOPIC = "cdc.suppliers"
TOPICS = {ORDERS: ORDER_TOPIC, LINES: LINE_TOPIC, SUPPLIERS: SUPPLIER_TOPIC}

TARGET_LATENCY_MS = 6000

OP_CODES = {
    changes.DELETE: "D",
    changes.INSERT: "I",
    changes.AFTER_UPDATE: "U",
    changes.MERGE: "U",
}

# Maps each table's row image fields to their column names.
IMAGE_FIELDS = {
    ORDERS: {
        "OrderID": "order_id",
        "CustomerID": "customer_id",
        "EmployeeID": "employee_id",
        "OrderDate": "order_date",
        "RequiredDate": "required_date",
        "ShippedDate": "shipped_date",
        "ShipVia": "ship_via",
        "Freight": "freight",
        "ShipName": "ship_name",
        "ShipAddress": "ship_address",
        "ShipCity": "ship_city",
        "ShipRegion": "ship_region",
        "ShipPostalCode": "ship_postal_code",
        "ShipCountry": "ship_country",
    },
    LINES: {
        "OrderID": "order_id",
        "ProductID": "product_id",
        "UnitPrice": "unit_price",
        "Quantity": "quantity",
        "Discount": "discount",
    },
    SUPPLIERS: {"SupplierID": "supplier_id"},
}

_FIELD_TYPES = {**TABLE_SCHEMAS["cdc_changes"], "quantity": "int"}

_IMAGE_COLUMNS = {
    name: column for image in IMAGE_FIELDS.values() for name, column in image.items()
}

# Ids must be JSON integers. String fields are parsed as variants to preserve their JSON type;
# all other fields are parsed as strings and then cast.
_PARSE_TYPES = {"bigint": "bigint", "string": "variant"}

_REJECT_REASON_SQL = f"""CASE
    WHEN NOT is_object THEN 'undecodable'
    WHEN source_table IS NULL THEN 'no_table'
    WHEN source_table NOT IN {tuple(TOPICS)} THEN 'unknown_table'
    WHEN (op IN ('I', 'U', 'D')) IS NOT TRUE THEN 'bad_op'
    WHEN NOT has_lsn THEN 'bad_lsn'
    WHEN NOT ({changes.HAS_KEY}) THEN 'bad_id'
END"""


def encode(change_rows: DataFrame, timestamp_col: str) -> DataFrame:
    """Encode each change that has a key as a keyed message, timestamped from ``timestamp_col``.

    Lines and headers are both keyed by order id, so an order's messages share a partition.
    ``sequence`` is the change's position within its transaction, which the JSON does not carry.
    """
    envelope = [
        map_values("op", OP_CODES).alias("op"),
        F.col("source_table").alias("table"),
        "lsn",
        F.expr(
            f"concat(replace(left(string({timestamp_col}), 19), ' ', 'T'), 'Z') AS ts"
        ),
    ]
    payloads = [
        F.when(
            F.col("source_table") == table,
            F.to_json(
                F.struct(*envelope, _build_after_image(table)),
                {"ignoreNullFields": "false"},
            ),
        )
        for table in TOPICS
    ]
    return (
        change_rows.filter(
            f"op IN {tuple(OP_CODES)} AND source_table IN {tuple(TOPICS)}"
        )
        .select(
            map_values("source_table", TOPICS).alias("topic"),
            F.expr(
                f"string(IF(source_table = '{SUPPLIERS}', supplier_id, order_id)) AS msg_key"
            ),
            F.coalesce(*payloads).alias("payload"),
            "lsn",
            sequence().alias("sequence"),
        )
        .filter("msg_key IS NOT NULL")
    )


def decode(
    records: DataFrame, image_columns: Collection[str] | None = None
) -> DataFrame:
    """Parse payloads into envelope and row image columns, using the source column names.

    ``image_columns`` selects the row image columns to decode; the default is all of them.
    ``reason`` is the rejection reason, or null if the message can be applied. ``is_object`` and
    ``has_lsn`` hold the results of two of the validation checks, and the ``message`` struct holds
    the raw values. Malformed payloads never raise an error.
    """
    fields = {
        name: column
        for name, column in _IMAGE_COLUMNS.items()
        if image_columns is None or column in image_columns
    }
    field_ddls = (
        f"{name} {_PARSE_TYPES.get(_FIELD_TYPES[column], 'string')}"
        for name, column in fields.items()
    )
    schema = f"op string, table string, lsn variant, ts string, after struct<{', '.join(field_ddls)}>"
    lsn = "string(message.lsn)"
    is_valid_lsn = rf"schema_of_variant(message.lsn) = 'STRING' AND {lsn} RLIKE r'^[0-9a-f]{{20}}\z'"
    columns = {
        "is_object": F.expr("message IS NOT NULL"),
        "op": F.col("message.op"),
        "source_table": F.col("message.table"),
        "lsn": F.expr(lsn),
        "has_lsn": F.expr(f"({is_valid_lsn}) IS TRUE"),
        "event_ts": cast_json_field("message.ts", "timestamp_ntz"),
        **{
            column: cast_json_field(f"message.after.{name}", _FIELD_TYPES[column])
            for name, column in fields.items()
        },
    }
    parsed = with_json_object(records, "payload", schema, "message")
    return parsed.withColumns(columns).withColumn("reason", F.expr(_REJECT_REASON_SQL))


def decode_envelope(records: DataFrame) -> DataFrame:
    """Decode the envelope and only the id columns of the row image. See ``decode``."""
    return decode(records, changes.ID_COLUMNS)


def order_events(records: DataFrame) -> DataFrame:
    """Decode the two order topics, keep records with an event time and add ``latency_ms``."""
    return (
        decode_envelope(records.filter(F.col("topic").isin(ORDER_TOPIC, LINE_TOPIC)))
        .filter("event_ts IS NOT NULL")
        .withColumn(
            "latency_ms",
            F.round(elapsed_ms("event_ts", "received_at"), 2).cast("double"),
        )
    )


def processing_status() -> Column:
    """Return the consumer's status for a decoded record. Unknown tables are ignored, not errors."""
    return F.expr(
        "CASE WHEN NOT is_object THEN 'skipped' "
        "WHEN reason <> 'unknown_table' THEN 'error' ELSE 'success' END"
    )


def lsn_version() -> Column:
    """Convert the first eight bytes of ``lsn`` to an unsigned number, for numeric-version stores.

    Two commits can share this value, so the warehouse itself orders changes by the full LSN.
    """
    return F.expr("CAST(conv(left(lsn, 16), 16, 10) AS DECIMAL(20, 0))")


def _build_after_image(table: str) -> Column:
    format_templates = {MONEY_TYPE: "string({})", "date": "concat({}, ' 00:00:00')"}
    fields = [
        f"{format_templates.get(_FIELD_TYPES[column], '{}').format(column)} AS {name}"
        for name, column in IMAGE_FIELDS[table].items()
    ]
    return F.expr(f"struct({', '.join(fields)}) AS after")
