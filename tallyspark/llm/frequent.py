"""Pick the most frequent rows of a count table, within a size that can be broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequency_floor(counts: DataFrame, count: str, limit: int) -> float:
    """A count that at most ``limit`` rows reach, found from a histogram with eight steps per doubling."""
    step = F.floor(F.log2(count) * 8)
    steps = counts.groupBy(step.alias("step")).agg(F.count("*").alias("n")).where("step IS NOT NULL").collect()
    floor, total = float("inf"), 0
    for row in sorted(steps, reverse=True):
        total += row.n
        if total > limit:
            break
        floor = 2 ** (row.step / 8) * (1 - 1e-12)
    return floor
