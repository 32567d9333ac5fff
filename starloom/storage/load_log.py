"""An audit log with one entry per load, whether or not it succeeded."""

import json
import logging
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from starloom.functions.dates import utc_now
from starloom.storage.files import Location
from starloom.storage.parquet import to_ddl

SUCCESS = "success"
FAILED = "failed"
SKIPPED = "skipped"
MAX_MESSAGE_LENGTH = 2000

LOAD_LOG_COLUMNS = {
    "table_name": "string",
    "load_type": "string",
    "started_at": "timestamp_ntz",
    "finished_at": "timestamp_ntz",
    "status": "string",
    "rows_loaded": "bigint",
    "message": "string",
    "run_date": "date",
}

logger = logging.getLogger(__name__)


class LoadFailedError(Exception):
    """Raised when at least one load in a run did not succeed."""


@dataclass(frozen=True)
class LoadResult:
    """The result of a single table load."""

    table_name: str
    load_type: str
    started_at: datetime
    finished_at: datetime
    status: str
    rows_loaded: int = 0
    message: str | None = None


class LoadLog:
    """A directory with one JSON file per load. New entries carry the nightly ``run_date``."""

    def __init__(self, folder: Location, run_date: date | None = None):
        self.folder = folder
        self._run_date = run_date

    def run(
        self, table_name: str, load_type: str, load_fn: Callable[[], int]
    ) -> LoadResult:
        """Run ``load_fn`` and log the row count it returns. Failures are logged, not raised."""
        started_at = utc_now()
        try:
            result_fields = {"status": SUCCESS, "rows_loaded": load_fn()}
        except Exception as error:
            logger.exception("loading %s failed", table_name)
            message = f"{type(error).__name__}: {error}"
            result_fields = {"status": FAILED, "message": message[:MAX_MESSAGE_LENGTH]}
        return self.add(
            LoadResult(table_name, load_type, started_at, utc_now(), **result_fields)
        )

    def skip(self, table_name: str, load_type: str, reason: str) -> LoadResult:
        """Log a skipped load."""
        now = utc_now()
        return self.add(
            LoadResult(table_name, load_type, now, now, SKIPPED, message=reason)
        )

    def add(self, result: LoadResult) -> LoadResult:
        """Append ``result`` to the log and return it."""
        logger.info(
            "%s: %s, %d rows", result.table_name, result.status, result.rows_loaded
        )
        entry = {**asdict(result), "run_date": self._run_date}
        with self.folder.draft() as staging_file:
            staging_file.write_text(
                json.dumps(entry, default=lambda value: value.isoformat())
            )
            staging_file.rename(self.folder / f"{uuid.uuid4().hex}.json")
        return result

    def read(self) -> DataFrame:
        """Return all log entries."""
        self.folder.make_folder()
        return self.folder.spark.read.schema(to_ddl(LOAD_LOG_COLUMNS)).json(
            self.folder.path
        )


def require_success(results: Iterable[LoadResult]) -> None:
    """Raise ``LoadFailedError`` unless every load succeeded."""
    errors = [
        f"{r.table_name} {r.status}: {r.message}"
        for r in results
        if r.status != SUCCESS
    ]
    if errors:
        raise LoadFailedError("\n".join(errors))
