"""Warehouse tables, cursors and logs under a single root directory."""

import logging
from collections.abc import Callable, Hashable
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

from starloom.storage.cursor import LsnCursor
from starloom.storage.files import Location
from starloom.storage.journal import Journal
from starloom.storage.load_log import LoadLog
from starloom.storage.table import Table
from starloom.warehouse import calendar, model
from starloom.warehouse.dimension import DimensionTable

# This application's change listeners: listener ID -> (warehouse root path, callback).
_listeners: dict[Hashable, tuple[str, Callable[[list[Table]], None]]] = {}
_lock = RLock()

logger = logging.getLogger(__name__)


class Warehouse:
    """Access to the warehouse tables, which are created on first write and read as empty before."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = root = Location(spark, path)
        self.fact = Table(root / "fact_orders", model.FACT, self._changed)
        self.images = Table(root / "order_images", model.ROW_IMAGES, self._changed)
        self.bridge = Table(root / "employee_territories", model.BRIDGE, self._changed)
        self.photo_catalog = Table(
            root / "photo_catalog", model.PHOTO_CATALOG, self._changed
        )
        self.staff = Table(root / "staff", model.EMPLOYEE_IDS, self._changed)
        self.batch_cursor = LsnCursor(root / "batch_cursor")
        self.nights_done = Journal(root / "nights_done")
        self.load_log = LoadLog(root / "load_log")

    def __getitem__(self, dimension: model.Dimension) -> DimensionTable:
        return DimensionTable(
            self.root / dimension.table_name, dimension, self._changed
        )

    def calendar(self) -> DataFrame:
        """Return the date dimension, writing it on first use."""
        table = Table(self.root / "dim_date", calendar.CALENDAR_LAYOUT)
        if not table.snapshot().parts:
            table.replace(calendar.build_date_dimension(self.spark))
        return table.read()

    def dimensions(self) -> list[DimensionTable]:
        """Return all dimension tables except the date dimension."""
        return [self[dimension] for dimension in model.DIMENSIONS]

    def star_tables(self) -> list[Table]:
        """Return the dimension, bridge and fact tables."""
        return [*self.dimensions(), self.bridge, self.fact]

    def tables(self) -> list[Table]:
        """Return all tables written by the loads."""
        return [*self.star_tables(), self.images, self.photo_catalog, self.staff]

    def follow(
        self, listener_id: Hashable, callback: Callable[[list[Table]], None]
    ) -> None:
        """Register a change listener, replacing any existing one with the same ``listener_id``.

        ``callback`` is called immediately with all tables, then with each table that this
        application changes.
        """
        with _lock:
            _listeners[listener_id] = self.root.path, callback
            callback(self.tables())

    def _changed(self, table: Table) -> None:
        with _lock:
            for path, callback in _listeners.values():
                try:
                    if path == self.root.path:
                        callback([table])
                except Exception:
                    # The write is already committed; a broken listener session must not fail it.
                    logger.warning("a follower of %s is behind", path, exc_info=True)
