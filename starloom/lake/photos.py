"""Export employee photos to the data lake and link them to the employee dimension."""

import uuid
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.functions.dates import utc_now
from starloom.functions.text import (
    PHOTO_BASE_URL,
    employee_code,
    photo_object_key,
    photo_url,
)
from starloom.lake import images
from starloom.operators.versions import get_latest_records
from starloom.storage.files import Location
from starloom.storage.parquet import to_ddl
from starloom.warehouse.model import EMPLOYEE
from starloom.warehouse.tables import Warehouse

CATALOG_COLUMNS = {
    "employee_id": "bigint",
    "employee_code": "string",
    "object_key": "string",
    "url": "string",
    "content_type": "string",
    "source": "string",
    "picture_bytes": "bigint",
    "width": "int",
    "height": "int",
    "size_bytes": "bigint",
    "uploaded_on": "date",
}

_UPLOAD_PRECEDENCE = ("uploaded_on", "url", "size_bytes")

# This is the only Python code executors run. Pickle it by value so they don't need it installed.
cloudpickle.register_pickle_by_value(images)


@dataclass(frozen=True)
class PhotoExportResult:
    """An export's catalog path and its counts of decoded photos and fallback avatars."""

    catalog_path: str
    decoded: int
    fallbacks: int


@dataclass(frozen=True)
class PhotoLinkResult:
    """Counts of catalog entries loaded and employee rows updated with a new link."""

    entries: int
    employees: int


def derive_catalog_columns(base_url: str = PHOTO_BASE_URL) -> dict[str, Column]:
    """Return the catalog columns that can be derived from ``employee_id``."""
    return {
        "employee_code": employee_code(),
        "object_key": photo_object_key(),
        "url": photo_url(base_url),
        "content_type": F.lit("image/png"),
    }


def export_photos(
    employees_df: DataFrame, lake: Location, base_url: str = PHOTO_BASE_URL
) -> PhotoExportResult:
    """Write one PNG per employee to ``lake/objects`` and a JSON catalog to ``lake/catalogs``.

    Undecodable photos fall back to an avatar. Reruns overwrite the objects and add a new catalog.
    """
    objects_dir = lake / "objects"
    objects_dir.make_folder()
    entries_df = (
        employees_df.select(
            "employee_id", photo_object_key().alias("object_key"), "photo"
        )
        .mapInArrow(
            partial(images.store_photos, objects_dir.uri()),
            from_arrow_schema(images.STORED_COLUMNS),
        )
        .withColumns(
            {**derive_catalog_columns(base_url), "uploaded_on": F.lit(utc_now().date())}
        )
        .select(*CATALOG_COLUMNS)
    )
    observation = Observation()
    catalog_path = (lake / "catalogs" / uuid.uuid4().hex).path
    entries_df.observe(
        observation,
        F.expr("count_if(source = 'real_photo') AS decoded"),
        F.expr("count_if(source <> 'real_photo') AS fallbacks"),
    ).write.json(catalog_path)
    return PhotoExportResult(catalog_path, **observation.get)


def read_catalog(spark: SparkSession, *paths: str, arrays: bool = False) -> DataFrame:
    """Read catalog entries as JSON Lines, or as one JSON array per file if ``arrays`` is set."""
    reader = spark.read.schema(to_ddl(CATALOG_COLUMNS))
    return reader.json(
        list(paths), multiLine=arrays, mode="FAILFAST", recursiveFileLookup=True
    )


def link_photos(
    entries_df: DataFrame, warehouse: Warehouse, today: date | None = None
) -> PhotoLinkResult:
    """Append entries to the warehouse catalog and link current employees to their latest photo.

    Missing upload dates default to ``today``. Updating a link does not create a new SCD version.
    """
    uploaded_on = F.coalesce("uploaded_on", F.lit(today or utc_now().date()))
    dated_df = entries_df.withColumn("uploaded_on", uploaded_on)
    loaded_count = warehouse.photo_catalog.append(
        get_latest_records(dated_df, ["employee_code"], _UPLOAD_PRECEDENCE)
    )
    latest_entries_df = _get_latest_catalog_entries(warehouse)

    def build_link_updates(employees_df: DataFrame) -> DataFrame:
        return (
            employees_df.where("is_current = 1")
            .join(
                latest_entries_df.select("employee_id", "object_key", "url"),
                "employee_id",
            )
            .where("NOT (photo_object_key <=> object_key AND photo_url <=> url)")
            .withColumns(
                {"photo_object_key": F.col("object_key"), "photo_url": F.col("url")}
            )
        )

    return PhotoLinkResult(loaded_count, warehouse[EMPLOYEE].amend(build_link_updates))


def get_employees_with_photos(warehouse: Warehouse) -> DataFrame:
    """Return current employees with their photo links and latest catalog metadata."""
    latest_entries_df = _get_latest_catalog_entries(warehouse)
    employees_df = (
        warehouse[EMPLOYEE].current().join(latest_entries_df, "employee_id", "left")
    )
    return employees_df.select(
        "employee_id",
        "last_name",
        "photo_object_key",
        "photo_url",
        "employee_code",
        "size_bytes",
        "uploaded_on",
    )


def _get_latest_catalog_entries(warehouse: Warehouse) -> DataFrame:
    return get_latest_records(
        warehouse.photo_catalog.read(), ["employee_id"], _UPLOAD_PRECEDENCE
    )
