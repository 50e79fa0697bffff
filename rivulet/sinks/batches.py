"""Replay-safe per-batch output folders for streaming jobs.

``foreachBatch`` is at-least-once: after a failure Spark may run a batch
again.  Writing each batch into its own folder, named by batch id, with
overwrite mode makes a replay rewrite the same folder instead of adding
duplicates.  Readers take only folders whose write committed (``_SUCCESS``
present), so a batch that failed half-way is never seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BATCH_COLUMN = "batch"


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COLUMN}={batch_id:012d}"


def write_batch(df: DataFrame, root: str, batch_id: int, format: str = "parquet",
                options: dict[str, str] | None = None) -> None:
    """Write one micro-batch's rows into its own folder (overwriting a replay)."""
    df.write.mode("overwrite").format(format).options(**(options or {})).save(
        batch_folder(root, batch_id))


def committed_batches(spark: SparkSession, root: str) -> list[str]:
    """Batch folders under ``root`` whose write committed, in batch order.

    Lists folder names only (file-system metadata, one entry per batch).
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(f"{BATCH_COLUMN}="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(st.getPath().toString())
    return sorted(out)


def read_batches(spark: SparkSession, root: str, schema: T.StructType | str,
                 format: str = "parquet", latest_only: bool = False,
                 before: int | None = None) -> DataFrame:
    """Rows of all committed batches (or only the newest), with a ``batch`` column.

    ``before`` leaves out that batch and later ones.
    """
    from pyspark.sql import functions as F
    folders = committed_batches(spark, root)
    if before is not None:
        name = batch_folder("", before).lstrip("/")
        folders = [f for f in folders if f.rsplit("/", 1)[-1] < name]
    if latest_only:
        folders = folders[-1:]
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
    if not folders:
        return spark.createDataFrame([], full)
    df = spark.read.format(format).schema(schema).load(folders)
    name = F.regexp_extract(F.col("_metadata.file_path"), f"{BATCH_COLUMN}=([0-9]+)", 1)
    return df.withColumn(BATCH_COLUMN, name.cast("bigint"))
