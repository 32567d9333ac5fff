"""Test Spark session configuration and parallel job execution."""

from functools import partial
from threading import Barrier

import pytest

from starloom.session import build_session, run_in_parallel


def test_existing_session_gets_defaults_only_for_unset_configs(spark):
    skew_join_conf = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    time_zone_conf = "spark.sql.session.timeZone"
    spark.conf.unset(skew_join_conf)
    build_session()
    assert (spark.conf.get(skew_join_conf), spark.conf.get(time_zone_conf)) == (
        "true",
        "America/St_Johns",
    )


def test_parallel_jobs_inherit_properties_without_sharing_them(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=30)

    def run_job(name):
        sc.setLocalProperty("test.job", name)
        barrier.wait()
        return sc.getLocalProperty("test.caller"), sc.getLocalProperty("test.job")

    sc.setLocalProperty("test.caller", "main")
    results = run_in_parallel(spark, partial(run_job, "a"), partial(run_job, "b"))
    assert results == [("main", "a"), ("main", "b")]


def test_job_failure_is_raised_after_other_jobs_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
