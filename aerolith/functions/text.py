"""Text column functions: tokens, lengths, letter classes and words.

All are built-in Spark string functions, so they run inside generated code
on whole texts; lengths count Unicode code points, not bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters counted as vowels: exactly the lower-case a, e, i, o, u.
VOWELS = "aeiou"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def space_tokens(text: str | Column) -> Column:
    """Split on every single U+0020 space; empty tokens are kept, so
    ``'a  b '`` gives ``a, '', b, ''`` and an empty text one empty token."""
    return F.split(_c(text), " ", -1)


def token_count(text: str | Column) -> Column:
    return F.size(space_tokens(text))


def char_count(text: str | Column) -> Column:
    """Number of Unicode code points."""
    return F.char_length(_c(text))


def vowel_count(text: str | Column) -> Column:
    """Number of characters that are exactly ``a, e, i, o`` or ``u``."""
    t = _c(text)
    return F.char_length(t) - F.char_length(F.translate(t, VOWELS, ""))


def letter_words(text: str | Column) -> Column:
    """Maximal runs of Unicode letters, lower-cased with full case mapping."""
    words = F.regexp_extract_all(_c(text), F.lit(r"(\p{L}+)"), 1)
    return F.transform(words, lambda w: F.lower(w))
