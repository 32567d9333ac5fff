"""Materialize intermediate results to shared storage so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType

from starloom.operators.lookups import semi_join
from starloom.storage.files import Location

BROADCAST_BYTES = 32 * 1024 * 1024

_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampNTZType)
BYTES_PER_FIELD = 16

# A lookup table may use BROADCAST_BYTES per heap unit: 1/12 of the heap, capped at 1 GB.
_HEAP_UNIT_BYTES = 384 * 1024 * 1024
_MAX_HEAP_UNITS = 32


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="starloom-"))
    return configured_dir or sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table of known size, deleted on application exit."""
    path = new_temp_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    Location(rows.sparkSession, path).remove_on_exit()
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def is_small(size_bytes: int) -> bool:
    """Return whether data of this size is safe to broadcast on any cluster."""
    return size_bytes <= BROADCAST_BYTES


def fits_in_memory(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether this cluster can broadcast a table of this size alongside a few others."""
    sc = spark.sparkContext
    roles = (
        ["driver"] if sc.master.partition("[")[0] == "local" else ["driver", "executor"]
    )
    heap_bytes = min(
        _parse_heap_bytes(sc.getConf().get(f"spark.{role}.memory", "1g"))
        for role in roles
    )
    return size_bytes <= BROADCAST_BYTES * min(
        heap_bytes / _HEAP_UNIT_BYTES, _MAX_HEAP_UNITS
    )


def _parse_heap_bytes(setting: str) -> int:
    number, unit = re.match(r"([0-9]+)([bkmgtp]?)", setting.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "m")


@dataclass(frozen=True)
class MaterializedFrame:
    """A materialized DataFrame with its row count, estimated size and observed metrics."""

    rows: DataFrame
    count: int
    size_bytes: int
    measures: dict[str, Any]

    @property
    def is_small(self) -> bool:
        """Whether the estimated size is within the broadcast threshold."""
        return is_small(self.size_bytes)

    def join_side(self, projected_df: DataFrame) -> DataFrame:
        """Broadcast a projection of this frame if the frame is small; otherwise let it shuffle."""
        return F.broadcast(projected_df) if self.is_small else projected_df

    def matching(self, other_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Return the rows of ``other_df`` that match this frame on ``join_keys``.

        Keys are deduplicated before any shuffle because Spark cannot split skewed partitions on
        the right side of a semi join.
        """
        keys_df = self.rows.select(*join_keys)
        return semi_join(
            other_df,
            F.broadcast(keys_df) if self.is_small else keys_df.distinct(),
            join_keys,
        )


def freeze(rows: DataFrame, **measures: Column) -> MaterializedFrame:
    """Checkpoint ``rows`` and compute the ``measures`` aggregates in the same pass."""
    get_checkpoint_dir(rows.sparkSession)
    fields = rows.schema.fields
    size_exprs = [str(BYTES_PER_FIELD * len(fields))] + [
        f"coalesce(octet_length(string({field.name})), 0)"
        for field in fields
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    observation = Observation()
    checkpointed_df = rows.observe(
        observation,
        F.expr("count(*) AS row_count"),
        F.expr(f"coalesce(sum({' + '.join(size_exprs)}), 0) AS size_bytes"),
        *(measure.alias(name) for name, measure in measures.items()),
    ).checkpoint()
    metrics = dict(observation.get)
    return MaterializedFrame(
        checkpointed_df, metrics.pop("row_count"), metrics.pop("size_bytes"), metrics
    )
