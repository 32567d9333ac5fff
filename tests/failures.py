"""Fault injection that simulates an application crash at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from starloom.storage.files import Location

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stop_before_commit(folder_name: str, commits_allowed: int = 0) -> Iterator[None]:
    """Fail commits under a folder after the first ``commits_allowed``; expect the job to raise."""
    original_rename = Location.rename
    commit_counter = count()

    def rename_or_fail(staging: Location, target: Location) -> bool:
        if (
            f"/{folder_name}/" in target.path
            and next(commit_counter) >= commits_allowed
        ):
            raise OSError(INJECTED_FAILURE_MESSAGE)
        return original_rename(staging, target)

    with patch.object(Location, "rename", rename_or_fail), pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        yield
