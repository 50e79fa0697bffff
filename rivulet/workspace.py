"""Shared scratch locations for jobs that must cut lineage or stage output.

Every job that writes intermediate data (stream checkpoints, per-batch
folders, reliable checkpoints of numbered rows) puts it under the folder the
cluster names in ``spark.checkpoint.dir``.  That folder is shared by all
executors, so a lost executor never takes intermediate data with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured for this session.

    Reads ``spark.checkpoint.dir``, then the folder set with
    ``SparkContext.setCheckpointDir``.  When neither is set it uses
    ``_checkpoints`` under the session's warehouse folder (``spark.sql.
    warehouse.dir``, which clusters keep on shared storage) and registers it
    as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_checkpoints"
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/rivulet/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back, which cuts its lineage."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
