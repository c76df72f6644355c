"""Typing of text fields read from CSV files.

Every parser returns null for text it cannot read, so a malformed field never
fails a job (ANSI casts would otherwise raise).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.functions.text import strip
from tallyspark.schema import MONEY

# A plain or exponent decimal number with an optional sign: 12, -0.5, .5, 12., 1e3.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_DATE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?$"
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _number_text(c: Column) -> Column:
    s = strip(c)
    return F.when(s.rlike(NUMBER_PATTERN), s)


def parse_money(c: Column) -> Column:
    """A number rounded half up to cents; null when empty or malformed."""
    return _number_text(c).try_cast(MONEY)


def parse_whole(c: Column) -> Column:
    """A whole number (``12.0`` is 12) as a long; null when malformed or fractional."""
    d = _number_text(c).try_cast("decimal(38,18)")
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def parse_int_flag(c: Column) -> Column:
    """A number as an int, truncating like a float-to-int conversion; null if malformed."""
    d = _number_text(c).try_cast("decimal(38,18)")
    return d.try_cast("int")


def parse_iso_date(c: Column) -> Column:
    """``yyyy-MM-dd``, optionally followed by a time that is dropped; else null."""
    s = strip(c)
    day = F.when(s.rlike(ISO_DATE_PATTERN) | s.rlike(ISO_DATE_TIME_PATTERN), F.substring(s, 1, 10))
    return F.to_date(F.try_to_timestamp(day, F.lit("yyyy-MM-dd")))


def parse_timestamp(c: Column) -> Column:
    """ISO-8601 date-time text without a zone; else null."""
    s = strip(c)
    return F.when(s.rlike(ISO_DATE_TIME_PATTERN) | s.rlike(ISO_DATE_PATTERN),
                  s.try_cast("timestamp_ntz"))


def parse_statement_date(c: Column, extra_formats: tuple[str, ...] = ()) -> Column:
    """A bank statement date: ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` (time
    dropped) or ``M/d/yyyy``, then any ``extra_formats`` (Spark datetime
    patterns) in order.  Impossible dates do not parse."""
    s = strip(c)
    parsed = (F.when(s.rlike(ISO_DATE_PATTERN), F.try_to_timestamp(s, F.lit("yyyy-MM-dd")))
              .when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
                    F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss")))
              .when(s.rlike(US_DATE_PATTERN), F.try_to_timestamp(s, F.lit("M/d/yyyy"))))
    for fmt in extra_formats:
        parsed = F.coalesce(parsed, F.try_to_timestamp(s, F.lit(fmt)))
    return F.to_date(parsed)
