"""Calendar months: bounds, labels and a month spine."""

from __future__ import annotations

import calendar
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A budget period as stored: four-digit year, dash, two-digit month 01-12.
PERIOD_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"


def month_bounds(year: int, month: int) -> tuple[date, date]:
    """First and last day of a calendar month."""
    return date(year, month, 1), date(year, month, calendar.monthrange(year, month)[1])


def period_label(year: int, month: int) -> str:
    return f"{year:04d}-{month:02d}"


def naive_timestamp(moment: datetime) -> Column:
    """A naive date-time as a TIMESTAMP_NTZ literal, the same wall-clock time
    whatever the session or machine time zone."""
    return F.lit(moment.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def period_of(date_col: Column) -> Column:
    """The ``YYYY-MM`` label of a date column."""
    return F.date_format(date_col, "yyyy-MM")


def month_spine(spark: SparkSession, year: int, month: int, months: int) -> DataFrame:
    """The last ``months`` calendar months ending with year-month, oldest first.

    Columns: period (``YYYY-MM``), start (first day) and end (last day).  Zero
    or fewer months give no rows.
    """
    schema = T.StructType([
        T.StructField("period", T.StringType()),
        T.StructField("start", T.DateType()),
        T.StructField("end", T.DateType()),
    ])
    if months <= 0:
        return spark.createDataFrame([], schema)
    last = F.lit(date(year, month, 1))
    first = F.add_months(last, 1 - months)
    starts = spark.range(1).select(
        F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("start"))
    return starts.select(period_of(F.col("start")).alias("period"), "start",
                         F.last_day("start").alias("end"))
