"""Source table readers for Parquet folders and JDBC databases."""

import re
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.schemas import TABLE_SCHEMAS
from starloom.storage.cursor import INITIAL_LSN
from starloom.storage.files import Location
from starloom.storage.parquet import Columns, conform_to_schema, to_ddl

_JDBC_FETCH_SIZE = 10_000
# Strings that are safe to use as quoted literals in any SQL dialect.
_PLAIN_TEXT_PATTERN = re.compile(r"[A-Za-z0-9 _.-]+")


class Source(ABC):
    """Base class for reading the order system's tables with the columns declared in ``schemas``."""

    spark: SparkSession

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Read all rows of the table."""

    @abstractmethod
    def log_position(self) -> str:
        """Return an LSN up to which subsequent reads of orders and lines reflect every commit."""

    def extracts(self, *names: str) -> DataFrame:
        """Return the distinct (``table_name``, ``extract_date``) pairs of the given master tables."""
        date_dfs = (
            self.table(name).select(F.lit(name), "extract_date") for name in names
        )
        return (
            reduce(DataFrame.union, date_dfs)
            .toDF("table_name", "extract_date")
            .distinct()
        )

    def nights(self, *names: str) -> list[date]:
        """Return the distinct extract dates across the given master tables, oldest first."""
        return sorted({row.extract_date for row in self.extracts(*names).collect()})

    def latest_extract(self, name: str) -> DataFrame:
        """Return a master table's rows for its latest extract date."""
        latest_date = max(self.nights(name), default=None)
        return self.table(name).filter(F.col("extract_date") == F.lit(latest_date))


@dataclass(frozen=True)
class FolderSource(Source):
    """A source backed by a folder with one ``<table>.parquet`` file or directory per table.

    Create one instance per run. Extract dates are cached per table, so all loads in the run see
    the same dates even if a new extract lands mid-run. An optional ``extract_lsn`` text file holds
    the extract's LSN; without it, all CDC changes are assumed to be newer than the extract.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None
    _nights: dict[str, set[date]] = field(
        default_factory=dict, init=False, compare=False
    )

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
            self._location(name).path
        )

    def log_position(self) -> str:
        lsn_file = Location(self.spark, self.folder) / "extract_lsn"
        return lsn_file.read_text().strip() if lsn_file.exists() else INITIAL_LSN

    def nights(self, *names: str) -> list[date]:
        if uncached_tables := [name for name in names if name not in self._nights]:
            extract_rows = self.extracts(*uncached_tables).collect()
            for name in uncached_tables:
                self._nights.setdefault(
                    name,
                    {
                        extract_date
                        for table, extract_date in extract_rows
                        if table == name
                    },
                )
        return sorted(
            {extract_date for name in names for extract_date in self._nights[name]}
        )

    def stream(self, name: str) -> DataFrame:
        """Read the table as a file stream, oldest file first."""
        return read_file_stream(
            self._location(name), TABLE_SCHEMAS[name], self.files_per_batch
        )

    def _location(self, name: str) -> Location:
        return Location(self.spark, self.folder) / f"{name}.parquet"


@dataclass(frozen=True)
class DatabaseSource(Source):
    """A JDBC source whose current contents are treated as the extract for ``extract_date``.

    ``options`` are Spark's JDBC options, such as ``url``. ``relations`` maps a source table to the
    table, view or subquery that provides its declared columns, where the name differs. Tables are
    range-partitioned on their first column and read over up to ``connections`` parallel
    connections. Databases without arrays may return ``territory_ids`` as a comma-separated string.
    """

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    extract_date: date
    relations: Mapping[str, str] = field(default_factory=dict)
    connections: int = 16
    _cuts: dict[str, list[str]] = field(default_factory=dict, init=False, compare=False)

    def table(self, name: str) -> DataFrame:
        columns = TABLE_SCHEMAS[name]
        relation = self.relations.get(name, name)
        key, key_type = next(iter(columns.items()))
        df = (self._in_id_ranges if key_type == "bigint" else self._in_text_ranges)(
            relation, key
        )
        df = df.toDF(*(column.lower() for column in df.columns))
        if missing := columns.keys() - {"extract_date", *df.columns}:
            raise ValueError(f"{relation} lacks the columns {sorted(missing)}")
        if ("territory_ids", "string") in df.dtypes:
            df = df.withColumn("territory_ids", F.split("territory_ids", ","))
        return conform_to_schema(
            df, columns, {"extract_date": f"DATE'{self.extract_date}'"}
        )

    def nights(self, *names: str) -> list[date]:
        return [self.extract_date]

    def log_position(self) -> str:
        cdc_relation = self.relations.get("cdc_changes", "cdc_changes")
        (max_lsn,) = self._read(
            query=f"SELECT MAX(lsn) AS last_lsn FROM {cdc_relation}"
        ).first()
        return max_lsn or INITIAL_LSN

    def _in_id_ranges(self, relation: str, key: str) -> DataFrame:
        bounds_query = f"SELECT MIN({key}) AS low, MAX({key}) AS high FROM {relation}"
        low, high = self._read(query=bounds_query).first()
        partition_options = {
            "partitionColumn": key,
            "lowerBound": low or 0,
            "upperBound": high or 0,
        }
        return self._read(
            dbtable=relation, numPartitions=self.connections, **partition_options
        )

    def _in_text_ranges(self, relation: str, key: str) -> DataFrame:
        """Read a relation range-partitioned on a string key.

        The database computes the partition boundaries using its own collation. They are cached
        and remain valid as the table grows.
        """
        if relation not in self._cuts:
            ntile_expr = f"NTILE({self.connections}) OVER (ORDER BY {key})"
            subquery = f"(SELECT {key}, {ntile_expr} AS tile FROM {relation}) tiles"
            bounds_df = self._read(
                query=f"SELECT tile, MIN({key}) AS low FROM {subquery} GROUP BY tile"
            )
            lower_bounds = (low for _, low in sorted(bounds_df.collect())[1:])
            self._cuts[relation] = [
                low for low in lower_bounds if _PLAIN_TEXT_PATTERN.fullmatch(low or "")
            ]
        if not (boundaries := self._cuts[relation]):
            return self._read(dbtable=relation)
        predicates = [
            f"{key} IS NULL OR {key} < '{boundaries[0]}'",
            *(
                f"{key} >= '{low}' AND {key} < '{high}'"
                for low, high in pairwise(boundaries)
            ),
            f"{key} >= '{boundaries[-1]}'",
        ]
        options = {"fetchsize": str(_JDBC_FETCH_SIZE), **self.options}
        return self.spark.read.jdbc(
            options["url"], relation, predicates=predicates, properties=options
        )

    def _read(self, **options: object) -> DataFrame:
        jdbc_options = {"fetchsize": _JDBC_FETCH_SIZE, **self.options, **options}
        return self.spark.read.load(format="jdbc", **jdbc_options)


def read_file_stream(
    location: Location, schema: Columns, files_per_batch: int | None
) -> DataFrame:
    """Stream the Parquet files at ``location``, which may be a directory or a single file."""
    reader = location.spark.readStream.schema(to_ddl(schema))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Spark only streams directories and globs, so convert a single file's path to a glob.
    path = location.path
    return reader.parquet(f"{path[:-1]}[{path[-1]}]" if location.is_file() else path)
