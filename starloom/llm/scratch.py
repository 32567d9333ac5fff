"""Scratch storage for the intermediate tables of corpus jobs."""

from pyspark.sql import DataFrame

from starloom.storage.checkpoints import materialize_as_table

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_to_scratch(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a table in shared storage, where it survives executor loss.

    Upstream shuffle files can be larger than the corpus, so shuffle cleanup is temporarily enabled
    to delete them once the table is written instead of at the next garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_as_table(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
