"""Text helpers expressed as built-in Spark column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (Java's \s under UNICODE_CHARACTER_CLASS
# is the Unicode White_Space property).  Spark's trim() only removes spaces.
_EDGE_WHITESPACE = r"(?U)^\s+|\s+\z"


def utrim(col: Column) -> Column:
    """Trim Unicode white space (tabs, CR, NBSP, ideographic space...) from both ends."""
    return F.regexp_replace(col, _EDGE_WHITESPACE, "")


def is_blank(col: Column) -> Column:
    """True when the text holds nothing but Unicode white space; stops at the first other character."""
    return ~col.rlike(r"(?U)\S")


def extension_of(name: Column) -> Column:
    """Text from the last '.' of a file name (dot included), or '' without a dot."""
    return F.regexp_extract(name, r"(\.[^.]*)$", 1)


def head(col: Column, n: int) -> Column:
    """The first ``n`` code points of the text."""
    return F.substring(col, 1, n)


def count_literal(text: Column, needle: str) -> Column:
    """Number of non-overlapping occurrences of a literal string."""
    removed = F.length(F.replace(text, F.lit(needle), F.lit("")))
    return F.coalesce(((F.length(text) - removed) / F.lit(len(needle))).cast("long"), F.lit(0).cast("long"))
