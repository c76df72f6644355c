"""Cut lineage with a table in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyspark.session import new_output_dir


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write a frame as compressed Parquet where every executor can reach it, and read it back."""
    path = new_output_dir(frame.sparkSession, label)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
