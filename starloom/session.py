"""Spark session setup for warehouse jobs and helpers for running independent jobs concurrently."""

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Lookup joins rely on AQE to split partitions skewed by a hot customer or product key.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streams checkpoint intermediate results in every micro-batch; clean them up once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Every batch repeats the same plans, which need more generated classes than the default 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

logger = logging.getLogger(__name__)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one, using the ``spark-submit`` master by default.

    For an active session, defaults apply only to unset keys, while ``settings`` override existing
    values. Keys that cannot be modified at runtime are skipped with a warning.
    """
    if spark := SparkSession.getActiveSession():
        missing_defaults = {
            key: DEFAULT_SPARK_CONF[key]
            for key in DEFAULT_SPARK_CONF
            if spark.conf.get(key, None) is None
        }
        for key, value in {**missing_defaults, **(settings or {})}.items():
            if spark.conf.isModifiable(key):
                spark.conf.set(key, value)
            else:
                logger.warning("the running session cannot take %s=%s", key, value)
        return spark
    builder = SparkSession.builder.appName("starloom").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def submit(pool: Executor, spark: SparkSession, job: Callable[[], Any]) -> Future:
    """Run ``job`` in the pool, with its own copy of this thread's job group and local properties."""
    return pool.submit(inheritable_thread_target(spark)(job))


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    All jobs run to completion before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [submit(pool, spark, job) for job in jobs]
    return [future.result() for future in futures]
