"""Storage and update operations for slowly changing dimensions (SCDs).

The nightly load and streaming queries may write concurrently, so writes use optimistic
concurrency control. Each write derives its rows and keys from one snapshot and commits only if
that snapshot is still the latest. This prevents surrogate key collisions and multiple current
versions of a member.
"""

import json
from collections.abc import Callable, Collection
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators import scd
from starloom.operators.numbering import assign_surrogate_keys
from starloom.storage.checkpoints import BYTES_PER_FIELD, fits_in_memory, freeze
from starloom.storage.files import Location
from starloom.storage.parquet import conform_to_schema
from starloom.storage.table import Part, Snapshot, Table
from starloom.warehouse.model import Dimension, ScdType

_SCD_HANDLERS = {
    ScdType.APPEND_ONLY: scd.new_members,
    ScdType.OVERWRITE: scd.overwrites,
    ScdType.VERSIONED: scd.new_and_closed_versions,
}


class DimensionTable(Table):
    """A dimension table. Surrogate keys start at 1, have no gaps and are never reused."""

    def __init__(
        self, folder: Location, dimension: Dimension, on_change: Callable[[Table], None]
    ):
        super().__init__(folder, dimension.layout, on_change)
        self.dimension = dimension
        self._key = dimension.key
        self._business_key = list(dimension.business_key)

    def current(self) -> DataFrame:
        """Return the current version of each member, excluding soft-deleted members."""
        return self.read().filter("is_current = 1")

    def newest(self) -> DataFrame:
        """Return the latest version of each member, including soft-deleted members."""
        return _read_latest_rows(self.snapshot())

    def keys(self) -> DataFrame:
        """Return each member's business key and the surrogate key of its latest version."""
        return self.newest().select(*self._business_key, self._key)

    def key_history(self) -> DataFrame:
        """Return each version's business key, surrogate key and validity for ``lookup_as_of``."""
        return self.read().selectExpr(
            *self._business_key,
            self._key,
            "start_date AS valid_from",
            "IF(is_current = 1, NULL, end_date) AS valid_to",
        )

    def can_broadcast(self, tracked_cols: Collection[str] = ()) -> bool:
        """Check whether the keys and ``tracked_cols`` of all versions are known to fit in memory."""
        snapshot = self.snapshot()
        columns = [self._key, *self._business_key, *tracked_cols]
        if (text_bytes := snapshot.notes.get("text_bytes")) is None:
            return False
        field_count = get_max_surrogate_key(snapshot) * len(columns)
        size_bytes = field_count * BYTES_PER_FIELD + sum(
            text_bytes.get(name, 0) for name in columns
        )
        return fits_in_memory(self.folder.spark, size_bytes)

    def join_side(
        self, members_df: DataFrame, tracked_cols: Collection[str] = ()
    ) -> DataFrame:
        """Broadcast ``members_df`` (keys and ``tracked_cols``) if it fits, to avoid a shuffle."""
        return (
            F.broadcast(members_df) if self.can_broadcast(tracked_cols) else members_df
        )

    def merge(self, snapshot: Snapshot, extracts_df: DataFrame, **notes: Any) -> int:
        """Merge the extracts, with ``notes`` as commit metadata; return the number of rows written."""
        find_changes = _SCD_HANDLERS[self.dimension.history]
        changes = freeze(
            find_changes(
                _read_latest_rows(snapshot), extracts_df, self.dimension.identity
            ),
            new=F.expr(f"count_if({self._key} IS NULL)"),
        )
        if not changes.count:
            snapshot.note(**notes)
            return 0
        max_key = get_max_surrogate_key(snapshot)
        keyed_df = assign_surrogate_keys(
            changes, self._key, ["start_date", *self._business_key], max_key
        )
        part = snapshot.write(keyed_df, **self._text_sizes())
        return snapshot.append(
            part,
            **_updated_size_stats(snapshot, part, changes.measures["new"]),
            **notes,
        )

    def amend(self, compute_updates: Callable[[DataFrame], DataFrame]) -> int:
        """Update rows, preserving their surrogate keys, and return the number of rows written.

        ``compute_updates`` receives all versions and returns only the updated rows.
        """

        def commit_updates(snapshot: Snapshot) -> int:
            return snapshot.append(
                snapshot.write(compute_updates(snapshot.read().drop("version")))
            )

        rows_written = self.update(commit_updates)
        self.tidy()
        return rows_written

    def retire(self, deletions_df: DataFrame) -> int:
        """Soft-delete members as of ``deleted_on`` and return the number of rows written.

        A deletion with an ``lsn`` never closes a version newer than the deletion.
        """
        columns = {**self.dimension.business_key, "deleted_on": "date", "lsn": "string"}
        deletions_df = conform_to_schema(deletions_df, columns)
        return self.amend(
            lambda df: scd.close_deleted_members(
                df, deletions_df, self.dimension.identity
            )
        )

    def add_placeholders(
        self, snapshot: Snapshot, members_df: DataFrame, start_date: date
    ) -> None:
        """Insert inferred members. Their keys must continue from the snapshot's maximum key."""
        defaults = {
            "start_date": f"DATE'{start_date}'",
            "is_inferred": "1",
            **self.dimension.placeholder,
        }
        default_exprs = (f"{sql} AS {name}" for name, sql in defaults.items())
        inferred_df = members_df.selectExpr(
            self._key, *self._business_key, *default_exprs
        )
        part = snapshot.write(inferred_df, **self._text_sizes())
        snapshot.append(part, **_updated_size_stats(snapshot, part, part.count))
        self.tidy()

    def _text_sizes(self) -> dict[str, Column]:
        columns = {**self.dimension.business_key, **self.dimension.tracked}
        size_exprs = (
            f"'{name}', coalesce(sum(octet_length({name})), 0)"
            for name, data_type in columns.items()
            if data_type == "string"
        )
        return {"text_bytes": F.expr(f"to_json(map({', '.join(size_exprs)}))")}


def get_max_surrogate_key(snapshot: Snapshot) -> int:
    """Return the highest surrogate key assigned in the dimension."""
    return snapshot.notes.get("last_key", 0)


def _updated_size_stats(
    snapshot: Snapshot, part: Part, new_key_count: int
) -> dict[str, Any]:
    """Return size statistics including ``part``. Omit text sizes if earlier parts lack them."""
    stats = {"last_key": get_max_surrogate_key(snapshot) + new_key_count}
    previous_bytes = snapshot.notes.get("text_bytes", None if snapshot.parts else {})
    if previous_bytes is None:
        return stats
    added_bytes = json.loads(part.measures["text_bytes"])
    return {
        **stats,
        "text_bytes": {
            name: previous_bytes.get(name, 0) + added_bytes[name]
            for name in added_bytes
        },
    }


def _read_latest_rows(snapshot: Snapshot) -> DataFrame:
    return snapshot.read().filter("is_latest = 1").drop("version")
