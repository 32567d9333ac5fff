"""Versioned, append-only Parquet tables that resolve the latest row per key on read.

A plain Parquet append exposes partial output if a job fails. Here each write goes to its own
directory (a part), which becomes visible only once committed to the table's journal. The same entry
holds the writer's metadata (notes), such as the last load date, so data and progress are committed
atomically.
"""

import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.lookups import without, anti_join_large
from starloom.operators.versions import get_latest_records
from starloom.storage.checkpoints import BYTES_PER_FIELD, is_small
from starloom.storage.files import Location
from starloom.storage.journal import JournalEntry, Journal
from starloom.storage.parquet import (
    Columns,
    conform_to_schema,
    read_folders,
    write_folder,
)

T = TypeVar("T")

MAX_APPENDED = 32

# Keys are unique across the base parts. All other parts are newer deltas.
BASE = "base"
APPENDED = "appended"
BUNDLED = "bundled"


@dataclass(frozen=True)
class TableLayout:
    """The schema, key and physical layout of a table.

    For each ``key``, the row with the highest ``precedence`` is current. This defaults to the write
    ``version``, in which case keys must be unique within each write. ``shard`` is a numeric SQL
    expression that partitions each part into directories and must be the same for all rows of a
    key. Sharding and sorting files by ``order`` enable data skipping on key lookups. Keys declared
    non-nullable join faster. ``plain`` lists high-cardinality columns with short runs of values,
    which compress better without dictionary encoding.
    """

    columns: Columns
    key: Sequence[str]
    precedence: Sequence[str] = ("version",)
    defaults: Mapping[str, str] = field(default_factory=dict)
    nullable_key: bool = True
    shard: str | None = None
    order: Sequence[str] = ()
    plain: Sequence[str] = ()


@dataclass(frozen=True)
class Part:
    """The output directory of a single write, and its active ``shards``."""

    name: str
    version: int
    count: int
    shards: list[int]
    role: str = APPENDED
    measures: Mapping[str, Any] = field(default_factory=dict, compare=False)

    def listing(self) -> list:
        """Serialize this part for the journal as a list of constructor arguments."""
        return [self.name, self.version, self.count, self.shards, self.role]

    def without(self, shards: Collection[int]) -> "Part":
        """Return a copy of this part without the given rewritten or expired shards."""
        return replace(
            self, shards=[shard for shard in self.shards if shard not in shards]
        )


class Table:
    """A versioned table in a directory. ``on_change`` is called whenever its parts change."""

    def __init__(
        self,
        folder: Location,
        layout: TableLayout,
        on_change: Callable[["Table"], None] | None = None,
    ):
        self.folder = folder
        self.layout = layout
        self.on_change = on_change
        self.journal = Journal(folder / "_journal")

    def snapshot(self) -> "Snapshot":
        """Return a snapshot of the current table state, isolated from later writes."""
        return Snapshot(self, self.journal.head())

    def update(self, attempt: Callable[["Snapshot"], T]) -> T:
        """Call ``attempt`` with the latest snapshot, retrying on commit conflicts."""
        return self.journal.update(lambda entry: attempt(Snapshot(self, entry)))

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self.snapshot().read()

    def append(self, rows: DataFrame) -> int:
        """Append rows that do not depend on the table's contents and return the row count."""
        return self.update(lambda snapshot: snapshot.append(snapshot.write(rows)))

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table with ``rows`` and return the row count."""
        return self.update(lambda snapshot: snapshot.replace(snapshot.write(rows)))

    def compact(self) -> None:
        """Compact changed shards to one row per key without blocking concurrent writers."""
        snapshot = self.snapshot()
        if snapshot.newer:
            self._rewrite(snapshot, snapshot.parts, BASE)

    def tidy(self) -> None:
        """Run a minor compaction once there are more than ``MAX_APPENDED`` appended parts.

        They are merged into one part, which stays separate from the base until ``compact`` runs.
        """
        snapshot = self.snapshot()
        appended_parts = [part for part in snapshot.parts if part.role == APPENDED]
        if len(appended_parts) > MAX_APPENDED:
            self._rewrite(snapshot, appended_parts, BUNDLED)

    def unlisted_parts(self) -> list[str]:
        """Return the paths of unreferenced part directories.

        A retention job may delete those that predate all running jobs.
        """
        snapshot = self.snapshot()
        active_names = {part.name for part in snapshot.parts}
        next_prefix = _version_prefix(snapshot.next_version)
        candidates = (
            folder for folder in self.folder.glob("part-*") if folder.name < next_prefix
        )
        return [folder.path for folder in candidates if folder.name not in active_names]

    def _rewrite(self, snapshot: "Snapshot", parts: Sequence[Part], role: str) -> None:
        """Compact ``parts``, preserving concurrent appends. Skip the commit if the base changed."""
        shards = {shard for part in parts if part.role != BASE for shard in part.shards}
        latest_df = get_latest_records(
            snapshot.log(shards, parts), self.layout.key, self.layout.precedence
        )
        compacted_part = replace(snapshot.write(latest_df), role=role)

        def commit_rewrite(current: Snapshot) -> None:
            if current.base == snapshot.base:
                remaining_parts = [
                    part.without(shards) if part in parts else part
                    for part in current.parts
                ]
                current.commit([*remaining_parts, compacted_part])

        self.update(commit_rewrite)


class Snapshot:
    """A table as of one journal entry. Allows one commit, which fails if the snapshot is stale."""

    def __init__(self, table: Table, entry: JournalEntry):
        self._table = table
        self._layout = table.layout
        self._entry = entry
        self.notes = entry.state
        self.next_version = entry.number + 1
        self.parts = [Part(*part_args) for part_args in entry.state.get("parts", [])]
        self.base = [part for part in self.parts if part.role == BASE]
        self.newer = [part for part in self.parts if part.role != BASE]

    def log(
        self, shards: Collection[int] | None = None, parts: Sequence[Part] | None = None
    ) -> DataFrame:
        """Return all rows, including superseded ones, optionally filtered by shard and part."""
        folder = self._table.folder
        paths = [
            f"{folder.path}/{part.name}"
            + (f"/shard={shard}" if self._layout.shard else "")
            for part in (self.parts if parts is None else parts)
            for shard in part.shards
            if shards is None or shard in shards
        ]
        return read_folders(folder.spark, self._layout.columns, paths)

    def read(self, shards: Collection[int] | None = None) -> DataFrame:
        """Return the latest row for each key, optionally limited to ``shards``.

        With last-write-wins precedence, the base only needs an anti join against the delta keys.
        The base holds nearly all rows and is not shuffled if those keys are small enough to
        broadcast. Otherwise, a table with non-nullable keys shuffles only the base rows whose keys
        are close to a delta key.
        """
        key = self._layout.key
        precedence = tuple(self._layout.precedence)
        if not self.newer:
            return self.log(shards)
        if precedence != ("version",):
            return get_latest_records(self.log(shards), key, precedence)
        base_df = self.log(shards, self.base)
        delta_df = self.log(shards, self.newer)
        if self._layout.nullable_key:
            unchanged_df = without(base_df, delta_df, key)
        elif is_small(
            sum(part.count for part in self.newer) * len(key) * BYTES_PER_FIELD
        ):
            unchanged_df = base_df.join(
                F.broadcast(delta_df), list(key), "left_anti"
            ).select(base_df.columns)
        else:
            unchanged_df = anti_join_large(base_df, delta_df, key)
        return unchanged_df.union(
            get_latest_records(delta_df, key, precedence)
            if len(self.newer) > 1
            else delta_df
        )

    def write(
        self, rows: DataFrame, in_place: bool = False, **measures: Column
    ) -> Part:
        """Write an uncommitted part and compute the ``measures`` aggregates in the same pass.

        With ``in_place``, rows are written without a shuffle; see ``write_folder``.
        """
        layout, version = self._layout, self.next_version
        name = f"{_version_prefix(version)}-{uuid.uuid4().hex[:12]}"
        shards = F.collect_set(F.expr(layout.shard or "0"))
        shard_schema = (
            {"shard": "bigint"} if in_place and "shard" in rows.columns else {}
        )
        defaults = {"version": str(version), **layout.defaults}
        metrics = write_folder(
            conform_to_schema(rows, {**layout.columns, **shard_schema}, defaults),
            (self._table.folder / name).path,
            layout.shard,
            layout.order or (layout.key if layout.shard else ()),
            {"rows": F.count("*"), "shards": shards, **measures},
            in_place,
            layout.plain,
        )
        return Part(name, version, metrics["rows"], metrics["shards"], measures=metrics)

    def append(self, part: Part, **notes: Any) -> int:
        """Commit ``part`` as an append to this snapshot and return its row count."""
        is_base = not self.parts and tuple(self._layout.precedence) == ("version",)
        self.commit(
            [*self.parts, replace(part, role=BASE) if is_base else part], **notes
        )
        return part.count

    def replace(self, part: Part, **notes: Any) -> int:
        """Commit ``part`` as a full overwrite of the table and return its row count."""
        self.commit([replace(part, role=BASE)], **notes)
        return part.count

    def note(self, **notes: Any) -> None:
        """Commit ``notes`` as a metadata-only update."""
        self.commit(self.parts, **notes)

    def commit(self, parts: Sequence[Part], **notes: Any) -> None:
        """Commit ``parts`` as the table's contents, together with the metadata in ``notes``."""
        parts = [part for part in parts if part.shards]
        self._table.journal.publish(
            self._entry, {"parts": [*map(Part.listing, parts)], **notes}
        )
        if self._table.on_change and parts != self.parts:
            self._table.on_change(self._table)


def _version_prefix(version: int) -> str:
    return f"part-{version:012d}"
