"""Helpers for building small test corpora. All texts are synthetic."""

from collections import Counter
from collections.abc import Iterable
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "  One\ttwo\r\nthree  ",
    "no\xa0break spaces\x1cor\x85others\x00",
    "𝒳 🙂 ǅ İ ß é 漢字",
    "1234 5678 ...",
    "x" * 100_000,
    "again " * 3000,
]

# Column names that the operators use internally or in their output.
_CONFLICTING_COLUMNS = (
    "doc original digest block cell bitmap serial keys cut words windows nearest shares stratum "
    "cutoffs identity size weight target reach quota shard epoch kept keep_id text_key spans value "
    "rejected score n_words n_shingles component_id stays rows content page payload turns first"
).split()


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame in up to three partitions, padding short rows with nulls."""
    padded_rows = [(*row, *[None] * (4 - len(row))) for row in rows]
    return spark.createDataFrame(padded_rows, DOCUMENTS_SCHEMA).coalesce(3)


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return each edge-case text twice, plus a duplicate row, an id with two texts and null ids."""
    rows = list(enumerate(EDGE_CASE_TEXTS * 2, first_id))
    return [*rows, rows[3], (first_id + 4, "another text"), (None, "one"), (None, None)]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with operator columns, and a map column whose name needs quoting."""
    extra_columns = {name: F.lit(f"my {name}") for name in _CONFLICTING_COLUMNS}
    return df.withColumns({**extra_columns, "a.b c": F.create_map(F.lit(1), F.lit(2))})


def generate_words(
    rng: Random, count: int, syllables: str = "ta ri mo ne lu sa ko di pe vu"
) -> list[str]:
    """Generate random words of one to four syllables."""
    pool = syllables.split()
    return ["".join(rng.choices(pool, k=rng.randint(1, 4))) for _ in range(count)]


def split_words(text: str | None) -> list[str]:
    """Split a text into words, as bytes so that only ASCII whitespace is a delimiter."""
    return [word.decode() for word in (text or "").encode().split()]


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns as a multiset of tuples, ignoring row order."""
    return Counter(map(tuple, df.select(*columns).collect()))


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that ``df`` has the columns and rows of the SQL run over the folder's documents."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_same_rows(df.collect(), expected.fetchall())
