"""Command-line interface with one command per job, intended to be called by a scheduler."""

import logging
from collections.abc import Sequence

from starloom.cli.arguments import build_parser
from starloom.session import build_session
from starloom.storage.load_log import LoadFailedError

logger = logging.getLogger("starloom")
