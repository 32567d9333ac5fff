"""Shared column expressions for text cleaning and word tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are separated by ASCII whitespace. These patterns behave identically in Java and Python.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(col_name: str = "text") -> Column:
    """Return the column with nulls replaced by the empty string."""
    return F.coalesce(F.col(col_name), F.lit(""))


def valid_utf8_text(col_name: str = "text") -> Column:
    """Like ``text_or_empty``, but replace invalid UTF-8 with U+FFFD so Python can decode it."""
    return F.make_valid_utf8(text_or_empty(col_name))


def split_words(text: Column) -> Column:
    """Split text into an array of words, preserving their order."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def word_count(text: Column) -> Column:
    """Return the number of words in the text."""
    return F.size(split_words(text)).cast("long")
