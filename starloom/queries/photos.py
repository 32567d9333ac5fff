"""Export employee photos to the data lake."""

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.text import PHOTO_BASE_URL
from starloom.lake.photos import export_photos, read_catalog
from starloom.queries.workspace import new_temp_location
from starloom.sources.readers import FolderSource


def photo_lake_export(
    spark: SparkSession, folder: str, base_url: str = PHOTO_BASE_URL
) -> DataFrame:
    """Export photos from the latest employee extract as PNG objects and return their catalog."""
    employees_df = FolderSource(spark, folder).latest_extract("src_employees")
    export = export_photos(employees_df, new_temp_location(spark), base_url)
    return read_catalog(spark, export.catalog_path).drop("uploaded_on")
