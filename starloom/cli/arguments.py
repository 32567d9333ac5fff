"""The commands' arguments."""

import json
from argparse import ArgumentParser
from collections.abc import Callable
from datetime import date
from functools import partial
from pathlib import Path

from starloom.cli import commands
from starloom.functions.text import PHOTO_BASE_URL
from starloom.plans.incremental import RUNS_PER_WINDOW
from starloom.plans.nightly import LOADS
from starloom.reports.catalog import AUDITS, REPORT_NAMES
from starloom.reports.common import DASHBOARD_PERIOD
from starloom.sources.schemas import EXTRACT_TABLES, TABLE_SCHEMAS
from starloom.streaming.runner import POLL_SECONDS, TOPIC_POLL_SECONDS


def build_parser() -> ArgumentParser:
    """The parsed arguments' ``command`` is the function of ``commands`` to call."""
    parser = ArgumentParser(
        prog="starloom", description="Load and query the order warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *shared: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        subparser = subparsers.add_parser(name, help=purpose, description=purpose)
        subparser.set_defaults(command=command)
        for add_arguments in shared:
            add_arguments(subparser)
        return subparser

    smoke = add(commands.smoke, _source)
    smoke.add_argument(
        "--tables", nargs="+", choices=TABLE_SCHEMAS, default=list(EXTRACT_TABLES)
    )

    stage = add(commands.stage, _source)
    stage.add_argument("--staging", required=True, help="the staging area's folder")

    nightly = add(commands.nightly, _source, _warehouse)
    nightly.add_argument("--loads", nargs="+", choices=LOADS, default=list(LOADS))
    nightly.add_argument(
        "--catch-up", action="store_true", help="take all due nights in one pass"
    )

    retire = add(commands.retire_vanished, _source, _warehouse)
    retire.add_argument("dimensions", nargs="+", choices=commands.VERSIONED_DIMENSIONS)

    add(commands.initial_load, _source, _warehouse, _extract_lsn)

    incremental = add(commands.incremental, _source, _warehouse)
    incremental.add_argument(
        "--after-lsn", help="take changes again from here (default: cursor)"
    )
    incremental.add_argument("--to-lsn", help="the last lsn to take (default: all)")
    incremental.add_argument("--runs-per-window", type=int, default=RUNS_PER_WINDOW)

    add(commands.batch, _source, _warehouse, _extract_lsn)

    outside = add(commands.export, partial(_source, required=False), _warehouse)
    outside.add_argument(
        "--name", default="default", help="tells the progress of targets apart"
    )
    targets = outside.add_mutually_exclusive_group(required=True)
    targets.add_argument("--to", help="a folder for one Parquet table each")
    targets.add_argument(
        "--to-database", type=_json_file, help="a JSON file with JDBC 'options'"
    )

    add(commands.publish, _source, _stream)
    for reader in (commands.consume, commands.monitor):
        add(reader, _warehouse, _stream).set_defaults(poll_seconds=TOPIC_POLL_SECONDS)

    relay = add(commands.relay, _warehouse, _stream)
    relay.add_argument(
        "--source", required=True, help="a folder of Parquet source tables"
    )

    export = add(commands.export_photos, _source)
    export.add_argument("--lake", required=True, help="where objects and catalogues go")
    export.add_argument(
        "--base-url", default=PHOTO_BASE_URL, help="where the objects are served"
    )

    link = add(commands.link_photos, _warehouse)
    link.add_argument("catalogs", nargs="+", help="JSON catalogue files or folders")
    link.add_argument(
        "--arrays", action="store_true", help="each file is one array of entries"
    )

    compact = add(commands.compact, _warehouse)
    compact.add_argument(
        "--keep-log-days", type=int, help="give up older days (default: none)"
    )

    report = add(commands.report, _warehouse, _output)
    report.add_argument(
        "name", choices=REPORT_NAMES, metavar="name", help="%(choices)s"
    )
    report.add_argument(
        "--first-day", type=date.fromisoformat, default=DASHBOARD_PERIOD.first
    )
    report.add_argument(
        "--last-day", type=date.fromisoformat, default=DASHBOARD_PERIOD.last
    )

    add(commands.audit, _source, _warehouse, _output).add_argument(
        "name", choices=AUDITS
    )
    add(commands.sql, _warehouse, _output).add_argument("statement")
    return parser


def _source(parser: ArgumentParser, required: bool = True) -> None:
    kinds = parser.add_mutually_exclusive_group(required=required)
    kinds.add_argument("--source", help="a folder of Parquet source tables")
    kinds.add_argument("--staged", help="the folder of a staging area")
    kinds.add_argument(
        "--database",
        type=_json_file,
        help="a JSON file with JDBC 'options' and 'relations'",
    )
    parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="the last night to load, and the date of a database's extract (default: the latest)",
    )


def _warehouse(parser: ArgumentParser) -> None:
    parser.add_argument("--warehouse", required=True, help="the warehouse's folder")


def _extract_lsn(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--extract-lsn", help="the extract's last commit (default: ask the source)"
    )


def _stream(parser: ArgumentParser) -> None:
    kinds = parser.add_mutually_exclusive_group(required=True)
    kinds.add_argument("--kafka", help="Kafka bootstrap servers")
    kinds.add_argument(
        "--topics", help="a folder of records that stands for the topics"
    )
    parser.add_argument(
        "--kafka-options",
        type=_json_file,
        default={},
        help="a JSON file with connector options",
    )
    parser.add_argument(
        "--progress", required=True, help="where the streams keep their progress"
    )
    pace = parser.add_mutually_exclusive_group()
    pace.add_argument("--poll-seconds", type=float, default=POLL_SECONDS)
    pace.add_argument(
        "--once", action="store_true", help="take what is there, then end"
    )


def _output(parser: ArgumentParser) -> None:
    kinds = parser.add_mutually_exclusive_group()
    kinds.add_argument("--rows", type=int, default=50, help="how many rows to print")
    kinds.add_argument("--output", help="write all rows to this new Parquet folder")
    kinds.add_argument(
        "--output-database",
        type=_json_file,
        help="append all rows to a table, given a JSON file with JDBC 'options'",
    )


def _json_file(path: str) -> dict:
    """Settings come from a file, which keeps passwords off the command line."""
    return json.loads(Path(path).read_text())
