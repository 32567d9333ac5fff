"""Shared fixtures, including the Spark session and the source data folders."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starloom.session import build_session
from starloom.storage.files import Location
from starloom.streaming.runner import StreamRunner
from starloom.warehouse.tables import Warehouse
from tests.odd_tables import populate_edge_case_rows
from tests.source_folder import SourceFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "4g",
            # Test jobs are too small to benefit from large pages, verbose plans or the C2 JIT.
            "spark.buffer.pageSize": "1m",
            "spark.sql.ui.explainMode": "simple",
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            # Use an unusual session time zone, since results must not depend on it.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_path(name: str) -> str:
    if not (folder := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(folder, name))


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Path to the smallest sample dataset."""
    return _sample_path("sf0.001")


@pytest.fixture(scope="session")
def large_folder() -> str:
    """Path to a sample dataset large enough for approximate results to differ from exact ones."""
    return _sample_path("sf0.1")


@pytest.fixture(scope="session")
def odd_folder(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to small tables with nulls, ties, cycles, orphaned keys and malformed payloads."""
    tables = SourceFolder(spark, tmp_path_factory.mktemp("odd"))
    populate_edge_case_rows(tables, seed=1)
    return tables.path


@pytest.fixture(scope="session")
def empty_folder(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a dataset in which every source table is empty."""
    return SourceFolder(spark, tmp_path_factory.mktemp("empty")).path


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """A function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    set_conf(dict(original_conf))


@pytest.fixture
def tables(spark: SparkSession, tmp_path: Path) -> SourceFolder:
    """Empty source tables for a single test to populate."""
    return SourceFolder(spark, tmp_path / "source")


@pytest.fixture
def root(spark: SparkSession, tmp_path: Path) -> Location:
    return Location(spark, str(tmp_path / "target"))


@pytest.fixture
def warehouse(root: Location) -> Warehouse:
    return Warehouse(root.spark, root.path)


@pytest.fixture
def once(root: Location) -> StreamRunner:
    """A stream runner that processes the available input, resuming from the last checkpoint."""
    return StreamRunner(root / "progress", poll_seconds=None)
