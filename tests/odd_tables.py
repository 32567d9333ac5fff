"""Generate random synthetic source tables covering edge cases and data quality problems.

Values come from small pools, so nulls, ties, near-duplicate strings and orphaned keys are common.
"""

from collections.abc import Iterable, Iterator
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from starloom.sources.messages import IMAGE_FIELDS, TOPICS
from starloom.sources.schemas import MASTER_TABLES, MONEY_TYPE, TABLE_SCHEMAS
from tests.source_folder import (
    EXTRACT_DATES,
    SourceFolder,
    lsn,
    make_payload,
    make_broker_record,
)

_SKEWED_ORDER_ID = 7
_CUSTOMER_IDS = [
    text.ljust(10) for text in ("A", "a", " A", "B", "C", "D", "E", "ABCDEFGHIJ", "")
]
_TERRITORY_IDS = ["01", "1", "02", "03", "04", "05"]

# Daylight saving time started in North America during the first night of the feeds.
_FEED_START = datetime(1999, 4, 3, 22)

_VALUES_BY_TYPE = {
    "string": [
        "",
        " ",
        "Acme",
        "acme",
        "Acme ",
        "a||b",
        "__NULL__",
        "Unknown",
        "ﬁ",
        "𝒳",
        'q"\n\\',
    ],
    "bigint": range(-1, 14),
    "int": [19970101, 19981231],
    "smallint": [0, 1, 3, 12, 32767],
    "boolean": [True, False],
    "float": [0.0, 0.05, 0.06, 0.25, 1.0],
    "binary": [b"", b"no picture", b"wrapper BM cut short"],
    MONEY_TYPE: [
        Decimal(text) for text in ("0", "0.005", "8.44", "20", "-3.5", "999999.9999")
    ],
    "date": [
        *EXTRACT_DATES,
        *(date(year, 1, 1) for year in (199, 1896, 1990, 1996, 1998, 1999, 2031)),
        *(date(year, 12, 31) for year in (1989, 1995, 1996, 1997, 1998, 2030, 9999)),
        *(date(1997, 2, day) for day in (1, 2, 5, 28)),
    ],
    "array<string>": [
        [],
        [None],
        ["01", "01", "1"],
        ["02", "99", None],
        _TERRITORY_IDS,
    ],
}
_VALUES_BY_COLUMN = {
    "customer_id": [*_CUSTOMER_IDS, "NEW       "],
    "order_id": [*range(-2, 50), 2**40, *[_SKEWED_ORDER_ID] * 20],
    "product_id": [*range(-1, 40), *[3] * 15],
    "region_id": [1, 2, 3, 4, 5],
    "city": ["Bern", "bern", "Bern ", ""],
    "region": ["BE", ""],
    "postal_code": ["3000"],
    "country": ["Switzerland", "UK", "uk"],
}
_BUSINESS_KEYS_BY_TABLE = {
    "src_customers": _CUSTOMER_IDS,
    "src_territories": _TERRITORY_IDS,
    "src_products": range(30),
}


def populate_edge_case_rows(tables: SourceFolder, seed: int) -> None:
    """Populate all tables. Each of the three feeds is shuffled and split into three files."""
    random = Random(seed)
    for table in MASTER_TABLES:
        tables.add(table, *_generate_extracts(random, table))
    tables.add(
        "src_orders", *_deduplicate(_random_rows(random, "src_orders", 150), "order_id")
    )
    order_lines = _random_rows(random, "src_order_details", 300)
    tables.add(
        "src_order_details", *_deduplicate(order_lines, "order_id", "product_id")
    )
    feed_generators = {
        "cdc_changes": _generate_cdc_rows,
        "cdc_messages": _generate_broker_records,
        "fact_versions": _generate_fact_versions,
    }
    for table, generate_rows in feed_generators.items():
        rows = list(generate_rows(random))
        random.shuffle(rows)
        for start in range(3):
            tables.add(table, *rows[start::3])


def _random_value(random: Random, column: str, data_type: str) -> object:
    pool = _VALUES_BY_COLUMN.get(column.removeprefix("ship_")) or _VALUES_BY_TYPE.get(
        data_type
    )
    return random.choice(pool) if pool and random.random() > 0.12 else None


def _random_rows(random: Random, table: str, count: int) -> list[dict]:
    columns = TABLE_SCHEMAS[table].items()
    return [
        {name: _random_value(random, name, data_type) for name, data_type in columns}
        for _ in range(count)
    ]


def _deduplicate(rows: Iterable[dict], *key_columns: str) -> list[dict]:
    rows_by_key = {tuple(row[name] for name in key_columns): row for row in rows}
    return [row for key, row in rows_by_key.items() if None not in key]


def _random_boundary_timestamp(random: Random) -> datetime:
    """Return a timestamp at or near a boundary of a window ending 26 hours after the feed start."""
    minutes = random.choice(
        [0, 30, 119, 120, 150, 270, 1499, 1500, 1501, 1555, 1559, 1560]
    )
    return _FEED_START + timedelta(minutes=minutes, seconds=random.choice([0, 29, 30]))


def _generate_extracts(random: Random, table: str) -> Iterator[dict]:
    """Yield extract rows with inserts, updates, deletes and reinserts, skipping one extract date."""
    key_column, _, *attribute_columns = TABLE_SCHEMAS[table]
    extract_dates = sorted(random.sample(EXTRACT_DATES, len(EXTRACT_DATES) - 1))
    for business_key in _BUSINESS_KEYS_BY_TABLE.get(table, range(12)):
        (row,) = _random_rows(random, table, 1)
        for extract_date in extract_dates:
            changed_column = random.choice(attribute_columns)
            row[changed_column] = _random_value(
                random, changed_column, TABLE_SCHEMAS[table][changed_column]
            )
            if random.random() < 0.75:
                yield {**row, key_column: business_key, "extract_date": extract_date}


def _generate_cdc_rows(random: Random) -> list[dict]:
    rows = _random_rows(random, "cdc_changes", 200)
    for row in rows:
        row["lsn"], row["seqval"] = lsn(random.randrange(60)), lsn(random.randrange(3))
        row["op"] = random.choice([0, 1, 1, 2, 2, 3, 4, 4, 5])
        row["source_table"] = random.choice(
            [*TOPICS, "Orders", "OrderDetails", "orders"]
        )
        row["commit_ts"] = _random_boundary_timestamp(random)
    return _deduplicate(rows, "lsn", "seqval", "op")


def _generate_broker_records(random: Random) -> Iterator[dict]:
    """Yield broker records whose LSNs overlap the CDC rows. Some are malformed or duplicated."""
    for index, row in enumerate(_random_rows(random, "cdc_changes", 200)):
        table = random.choice([*TOPICS, "Orders", "OrderDetails"])
        after = {
            name: _to_json_value(row[column])
            for name, column in IMAGE_FIELDS[table].items()
        }
        published_at = _random_boundary_timestamp(random)
        payload = make_payload(
            random.randrange(30, 90),
            random.choice("IUUD"),
            table,
            published_at,
            **after,
        )
        delay = timedelta(
            microseconds=random.choice([-5, 0, 1234565, 6000000, 6000005, 10**10])
        )
        record = make_broker_record(
            2 * index - 9,
            _corrupt_payload(random, payload) if random.random() < 0.2 else payload,
            topic=random.choice([TOPICS[table]] * 8 + ["cdc.other"]),
            partition_no=random.randrange(2),
            received_at=published_at + delay,
        )
        yield from [record] * random.choice([1, 1, 1, 2])


def _to_json_value(value: object) -> object:
    if isinstance(value, date):
        return f"{value} 00:00:00"
    return str(value) if isinstance(value, Decimal) else value


def _corrupt_payload(random: Random, payload: str) -> str | None:
    field = random.choice(["op", "table", "lsn", "ts"])
    return random.choice(
        [
            None,
            "",
            payload[:-1],
            f"{payload} x",
            f"[{payload}]",
            payload.replace(f'"{field}"', f'"{field.upper()}"'),
            payload.replace(f'"{field}": "', f'"{field}": "x'),
            payload.replace('ID": ', 'ID": "x", "Other": '),
            payload.replace('"after": ', '"after": 5, "before": '),
        ]
    )


def _generate_fact_versions(random: Random) -> Iterator[dict]:
    for write_no, row in enumerate(_random_rows(random, "fact_versions", 200)):
        yield {
            **row,
            "write_no": write_no,
            "order_id": random.randrange(10),
            "product_id": random.randrange(8),
            "is_deleted": random.choice([0, 0, 1]),
            "version": random.choice([-1, 1, 2, 2**40]),
            "inserted_at": _random_boundary_timestamp(random),
        }
