"""Column expressions and small helpers that the corpus operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.sources.tables import table_path


def char_class(chars: str, negate: bool = False) -> str:
    """A regular-expression class that names every ASCII character of
    ``chars`` by itself. Java looks such a class up in a bit table, which is
    several times faster than a chain of ranges."""
    return f"[{'^' if negate else ''}{''.join(f'\\x{ord(c):02X}' for c in chars)}]"


# White space between words: space, tab, line feed, vertical tab, form feed, return.
SPACE = " \t\n\v\f\r"
# ASCII characters that are no lower-case letter or digit. Everything beyond ASCII counts as part of a word.
NOT_WORD = "".join(chr(c) for c in range(128) if chr(c) not in string.ascii_lowercase + string.digits)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only, so that no other letter changes or merges."""
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def space_word_count(text: Column) -> Column:
    """Number of words divided by white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(char_class(SPACE, negate=True) + "+")), F.lit(0)).cast("long")


def plain_words(text: Column) -> Column:
    """The lower-cased runs of letters, digits and non-ASCII characters; an
    empty array for null."""
    parts = F.split(ascii_lower(F.coalesce(text, F.lit(""))), char_class(NOT_WORD) + "+")
    return F.filter(parts, lambda w: w != "")
