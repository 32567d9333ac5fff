"""A commit log of numbered JSON entries for small shared state, with optimistic concurrency."""

import json
from collections.abc import Callable, Mapping
from contextlib import suppress
from dataclasses import dataclass, field
from typing import Any, TypeVar

from starloom.storage.files import Location

T = TypeVar("T")

_ENTRY_FILE = "entry.json"
_ENTRIES_PER_FOLDER = 1000


class CommitConflictError(Exception):
    """Raised when another writer has committed since this writer read the journal."""


@dataclass(frozen=True)
class JournalEntry:
    """The journal state after ``number`` commits."""

    number: int = 0
    state: Mapping[str, Any] = field(default_factory=dict)


def retry_on_conflict(attempt: Callable[[], T]) -> T:
    """Call ``attempt``, retrying indefinitely on ``CommitConflictError``."""
    while True:
        with suppress(CommitConflictError):
            return attempt()


class Journal:
    """A log that commits by directory rename, so only one writer can claim each entry number."""

    def __init__(self, folder: Location):
        self._folder = folder

    def head(self) -> JournalEntry:
        """Return the latest entry, or an empty entry if nothing has been committed."""
        for bucket_dir in self._folder.glob("[0-9]*"):
            for entry_dir in bucket_dir.glob("[0-9]*"):
                return JournalEntry(**json.loads((entry_dir / _ENTRY_FILE).read_text()))
        return JournalEntry()

    def publish(self, after: JournalEntry, changes: Mapping[str, Any]) -> JournalEntry:
        """Commit the entry following ``after``, or raise ``CommitConflictError`` if it exists."""
        entry = JournalEntry(after.number + 1, {**after.state, **changes})
        bucket_dir = self._folder / f"{entry.number // _ENTRIES_PER_FOLDER:09d}"
        bucket_dir.make_folder()
        target = bucket_dir / f"{entry.number:012d}"
        with self._folder.draft() as staging_dir:
            (staging_dir / _ENTRY_FILE).write_text(json.dumps(vars(entry)))
            if staging_dir.rename(target):
                return entry
        raise (
            CommitConflictError(target.path)
            if target.exists()
            else OSError(f"cannot write {target.path}")
        )

    def update(self, attempt: Callable[[JournalEntry], T]) -> T:
        """Call ``attempt`` with the latest entry, retrying on commit conflicts."""
        return retry_on_conflict(lambda: attempt(self.head()))

    def note(self, changes: Mapping[str, Any]) -> None:
        """Commit changes that do not depend on the current state."""
        self.update(lambda entry: self.publish(entry, changes))
