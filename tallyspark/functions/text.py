"""Text cleaning that matches what users type and spreadsheets write."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters, tabs and line breaks included.  Spark's
# trim() removes only spaces unless it is given the characters.
WHITESPACE = ("\t\n\x0b\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B)))
              + "\u2028\u2029\u202f\u205f\u3000")


def strip(c: Column) -> Column:
    """Remove outer white space of any Unicode kind, keeping case."""
    return F.btrim(c, F.lit(WHITESPACE))


def empty_to_null(c: Column) -> Column:
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def stripped_or_null(c: Column) -> Column:
    """Stripped text, with an empty result as null."""
    return empty_to_null(strip(c))


def is_blank(c: Column) -> Column:
    """True when the text is null or only white space."""
    return c.isNull() | (strip(c) == F.lit(""))
