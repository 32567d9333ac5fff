"""Track a job's position in the source change log."""

from starloom.storage.files import Location
from starloom.storage.journal import Journal

INITIAL_LSN = ""


class LsnCursor:
    """A persisted log sequence number (LSN). ``INITIAL_LSN`` sorts before every real LSN."""

    def __init__(self, folder: Location):
        self._journal = Journal(folder)

    def read(self) -> str | None:
        """Return the last processed LSN, or None if the cursor was never set."""
        return self._journal.head().state.get("lsn")

    def seed(self, lsn: str | None) -> None:
        """Set the cursor to ``lsn`` regardless of its current position."""
        self._journal.note({"lsn": lsn})

    def advance(self, lsn: str) -> None:
        """Move the cursor forward to ``lsn``; it never moves back."""
        self._journal.update(
            lambda entry: self._journal.publish(
                entry, {"lsn": max(lsn, entry.state.get("lsn") or lsn)}
            )
        )
