"""Helpers for building source tables from synthetic test rows."""

import json
import os
import time
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.sources.readers import FolderSource
from starloom.sources.schemas import TABLE_SCHEMAS
from starloom.storage.parquet import to_ddl

EXTRACT_DATES = (
    date(1997, 1, 1),
    date(1997, 6, 30),
    date(1998, 6, 30),
    date(1999, 1, 8),
)
NOON = datetime(1999, 1, 11, 12)


class SourceFolder:
    """Source tables stored as directories. Each ``add`` writes one file, read as one micro-batch."""

    def __init__(self, spark: SparkSession, path: Path):
        self.spark = spark
        self.path = str(path)
        self._files = 0
        self._clock = time.time() - 1000
        for table in TABLE_SCHEMAS:
            Path(path, f"{table}.parquet").mkdir(parents=True)

    def add(self, table: str, *rows: dict) -> None:
        """Append rows to a table; omitted columns are null."""
        self._files += 1
        file_path = Path(self.path, f"{table}.parquet", f"{self._files:04d}.parquet")
        temp_path = file_path.with_name(f"_{file_path.name}")
        pq.write_table(pa.Table.from_pylist(rows, arrow_schema(table)), temp_path)
        os.utime(temp_path, (self._clock + self._files,) * 2)
        temp_path.rename(file_path)

    def extract(self, table: str, extract_date: date, *rows: dict) -> None:
        """Append a nightly extract to a master table."""
        self.add(table, *({**row, "extract_date": extract_date} for row in rows))

    def source(self) -> FolderSource:
        """Return a source over the current table contents that streams one file per batch."""
        return FolderSource(self.spark, self.path, files_per_batch=1)


def arrow_schema(table: str) -> pa.Schema:
    """Return the declared schema of a source table as an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(to_ddl(TABLE_SCHEMAS[table])))


def lsn(number: int) -> str:
    """Format an integer as a log sequence number (LSN)."""
    return f"{number:020x}"


def make_order_line(order_id: int, product_id: int, quantity: int = 1) -> dict:
    """Build an order line with a unit price of 10 and no discount."""
    return {
        "order_id": order_id,
        "product_id": product_id,
        "unit_price": Decimal(10),
        "quantity": quantity,
        "discount": 0.0,
    }


def make_cdc_row(commit_number: int, op: int, table: str, **values: object) -> dict:
    """Build a CDC row, by default the only change in its commit."""
    commit_metadata = {"lsn": lsn(commit_number), "seqval": lsn(1), "commit_ts": NOON}
    return {**commit_metadata, "op": op, "source_table": table, **values}


def make_payload(
    commit_number: int,
    op: str,
    table: str,
    published_at: datetime = NOON,
    **after: object,
) -> str:
    """Build the JSON payload of a change event with the given commit number and publish time."""
    ts = f"{published_at:%Y-%m-%dT%H:%M:%S}Z"
    return json.dumps(
        {"op": op, "table": table, "lsn": lsn(commit_number), "ts": ts, "after": after}
    )


def make_broker_record(
    offset_no: int, raw_payload: str | None, **values: object
) -> dict:
    """Build a broker record with the given offset and payload."""
    metadata = {"topic": "cdc.orders", "partition_no": 0, "offset_no": offset_no}
    return {**metadata, "payload": raw_payload, "received_at": NOON, **values}
