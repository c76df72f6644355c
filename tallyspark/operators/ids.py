"""Consecutive ids without moving rows to one partition.

A global ``row_number()`` would pull every row into one task.  Instead the
rows are range-partitioned by their order and sorted within each partition;
each row's place in its partition comes from ``monotonically_increasing_id``
(consecutive within a partition), a small table of per-partition counts
and first ids (one row per partition, plus the current largest id) gives
each partition its offset, and the offsets are broadcast back: at most
(groups x partitions) rows, a size fixed by the configuration.  The staged rows are checkpointed to the shared checkpoint
folder once, so the counts and the numbering see exactly the same
partitioning even if an executor is lost and tasks rerun.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def consecutive_ids(df: DataFrame, order: list[Column | str], existing: DataFrame | None,
                    name: str = "id", existing_col: str = "id", buckets: int | None = None,
                    group: str | None = None) -> DataFrame:
    """Number the rows 1, 2, ... in ``order``, after the largest ``existing_col`` of ``existing``.

    ``existing`` may be None (numbering starts at 1).  With ``group``, each
    value of that column is numbered on its own, after the largest id of the
    ``existing`` rows with the same ``group`` value, all in one pass.  Ties in
    the order get distinct, consecutive numbers.  The result does not depend
    on how the input is split or stored.  Unless ``buckets`` fixes the number of
    partitions, adaptive execution sizes them by the rows to number.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    keys = ([F.col(group)] if group else []) + order_cols
    grp = F.col(group) if group else F.lit(0)
    staged = ((df.repartitionByRange(buckets, *keys) if buckets else df.repartitionByRange(*keys))
              .sortWithinPartitions(*keys)
              .withColumn("_grp", grp)
              .withColumn("_bucket", F.spark_partition_id())
              .withColumn("_rowid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = (staged.groupBy("_grp", "_bucket")
              .agg(F.count(F.lit(1)).cast("bigint").alias("_n"), F.min("_rowid").alias("_first")))
    if existing is not None:
        egrp = F.col(group) if group else F.lit(0)
        base = (existing.groupBy(egrp.alias("_grp"))
                .agg(F.coalesce(F.max(existing_col), F.lit(0)).cast("bigint").alias("_n"))
                .select("_grp", F.lit(-1).alias("_bucket"), "_n", F.lit(None).cast("bigint").alias("_first")))
        counts = counts.unionByName(base)
    # One row per group and bucket: a window over this table is cheap.
    before = Window.partitionBy("_grp").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counts.select("_grp", "_bucket", "_first",
                             F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
               .where(F.col("_bucket") >= 0))
    position = F.col("_rowid") - F.col("_first") + F.lit(1)
    return (staged.join(F.broadcast(offsets), ["_grp", "_bucket"])
            .withColumn(name, (F.col("_offset") + position).cast("bigint"))
            .drop("_grp", "_bucket", "_rowid", "_offset", "_first"))
