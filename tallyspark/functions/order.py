"""Sort keys that one aggregate can compare."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last(*columns: str) -> Column:
    """A struct that sorts by the columns in turn, nulls last, and keeps each under its name."""
    return F.struct(*[part for c in columns for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
