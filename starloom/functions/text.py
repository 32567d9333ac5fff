"""Column expressions for names, display labels and row hashes."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiter and null placeholder used to serialize values before hashing.
HASH_SEPARATOR = "||"
HASH_NULL = "__NULL__"

PHOTO_BASE_URL = "http://localhost:9002/employee-photos/"


def full_name() -> Column:
    """Concatenate ``first_name`` and ``last_name`` with a space; null if either is null."""
    return F.expr("concat(first_name, ' ', last_name)")


def format_with_thousands_separator(amount_col: str) -> Column:
    """Format an amount as an integer with comma separators, rounding half to even."""
    return F.format_number(F.bround(amount_col, 0), 0)


def row_hash(columns: Sequence[str]) -> Column:
    """Return a SHA-256 hash of the columns.

    Values that contain the separator can collide, so loads compare the values directly and
    the hash is only used to compare rows across systems.
    """
    string_values = [
        F.coalesce(F.col(name).cast("string"), F.lit(HASH_NULL)) for name in columns
    ]
    return F.sha2(F.concat_ws(HASH_SEPARATOR, *string_values), 256)


def employee_code() -> Column:
    """Build the employee's data lake identifier from ``employee_id``."""
    return F.expr("concat('EMP', employee_id)")


def photo_object_key() -> Column:
    """Return the object key of the employee's photo."""
    return F.concat(employee_code(), F.lit(".png"))


def photo_url(base_url: str = PHOTO_BASE_URL) -> Column:
    """Return the URL of the employee's photo."""
    return F.concat(F.lit(base_url), photo_object_key())


def photo_links(base_url: str | None) -> dict[str, Column]:
    """Return the photo object key and URL columns, or empty strings if ``base_url`` is None."""
    if base_url is None:
        return {"photo_object_key": F.lit(""), "photo_url": F.lit("")}
    return {"photo_object_key": photo_object_key(), "photo_url": photo_url(base_url)}
