"""The static date dimension."""

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.dates import CALENDAR_RANGE, date_key
from starloom.storage.table import TableLayout

CALENDAR_LAYOUT = TableLayout(
    {
        "date_key": "int",
        "full_date": "date",
        "day": "int",
        "month": "int",
        "month_name": "string",
        "quarter": "int",
        "year": "int",
        "day_of_week": "int",
        "day_name": "string",
        "is_weekend": "int",
    },
    ["date_key"],
)


def build_date_dimension(spark: SparkSession) -> DataFrame:
    """Build one row per day in ``CALENDAR_RANGE``, with English names and Monday as weekday 1."""
    day_offsets_df = spark.range(
        (CALENDAR_RANGE.last - CALENDAR_RANGE.first).days + 1, numPartitions=1
    )
    return (
        day_offsets_df.selectExpr(
            f"date_add(DATE'{CALENDAR_RANGE.first}', int(id)) AS full_date"
        )
        .withColumn("date_key", date_key("full_date"))
        .selectExpr(
            "date_key",
            "full_date",
            "day(full_date) AS day",
            "month(full_date) AS month",
            "date_format(full_date, 'MMMM') AS month_name",
            "quarter(full_date) AS quarter",
            "year(full_date) AS year",
            "weekday(full_date) + 1 AS day_of_week",
            "date_format(full_date, 'EEEE') AS day_name",
            "int(weekday(full_date) >= 5) AS is_weekend",
        )
    )
