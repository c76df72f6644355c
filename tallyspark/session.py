"""Where jobs put the tables they write.

Every job that writes takes an explicit output folder.  When none is given,
it makes a fresh folder under the shared checkpoint folder that the cluster
names in ``spark.checkpoint.dir``, so that outputs and cut lineage live on
storage every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session."""
    root = None
    try:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if not root:
            root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: give the job an output folder or "
            "configure a shared checkpoint folder for the session")
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A folder name under the checkpoint root that no earlier run used."""
    return f"{checkpoint_root(spark)}/tallyspark/{label}-{uuid.uuid4().hex[:12]}"
