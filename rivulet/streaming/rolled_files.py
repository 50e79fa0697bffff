"""Message archives in delimited files that roll at a size.

A record is one line with ``|`` between its fields.  In a field, ``%``, ``|``
and line ends are written as ``%25``, ``%7C``, ``%0A`` and ``%0D``, and ``%-``
stands for null, so every record reads back unchanged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.text import decode_utf8
from rivulet.sinks.batches import batch_folder, committed_batches
from rivulet.streaming.runner import foreach_batch, run_stream

FIELDS = {"shard": "int", "offset": "bigint", "key": "string", "tag": "string", "text": "string"}
_CODES = [("%", "%25"), ("|", "%7C"), ("\n", "%0A"), ("\r", "%0D")]


def encode_field(name: str) -> F.Column:
    coded = reduce(lambda c, x: F.replace(c, F.lit(x[0]), F.lit(x[1])), _CODES, F.col(name).cast("string"))
    return F.coalesce(coded, F.lit("%-"))


def decode_field(c: F.Column) -> F.Column:
    plain = reduce(lambda c, x: F.replace(c, F.lit(x[1]), F.lit(x[0])), reversed(_CODES), c)
    return F.when(c != "%-", plain)


def archive_in_files(stream: DataFrame, topic: str, root: str, checkpoint: str,
                     max_bytes: int = 5 * 1024 * 1024, writers: int | None = None,
                     trigger: str | None = None) -> DataFrame:
    """Archive a topic's messages; returns the records of all files, as :func:`read_archive` does.

    In each batch, ``writers`` tasks fill one file after another; a file takes
    no further record once it holds ``max_bytes``.  Unless given, their number
    follows from the bytes of the batch, so that each fills about four files.  A batch has its own folder,
    which counts once it is complete and which a replay writes anew.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        messages = batch.where(F.col("topic") == topic).withColumn("text", decode_utf8("value"))
        lines = messages.select("shard", "offset", F.concat_ws(
            "|", *[encode_field(c) for c in FIELDS]).alias("value"))
        groups = writers
        if groups is None:
            total = lines.agg(F.sum(F.octet_length("value") + F.lit(1))).first()[0] or 0
            groups = max(1, -(-total // (4 * max_bytes)))
        lines = lines.withColumn("writer", F.pmod(F.xxhash64("shard", "offset"), F.lit(groups)))
        before = (Window.partitionBy("writer").orderBy("shard", "offset")
                  .rowsBetween(Window.unboundedPreceding, -1))
        filled = F.coalesce(F.sum(F.octet_length("value") + F.lit(1)).over(before), F.lit(0))
        (lines.withColumn("roll", F.floor(filled / max_bytes)).select("writer", "roll", "value")
         .write.mode("overwrite").partitionBy("writer", "roll").option("lineSep", "\n")
         .text(batch_folder(root, batch_id)))

    run_stream(foreach_batch(stream, write), checkpoint, trigger)
    return read_archive(stream.sparkSession, root)


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """``file`` and the five fields of every record in the committed files."""
    folders = committed_batches(spark, root)
    if not folders:
        return spark.createDataFrame([], "file STRING, " + ", ".join(f"{c} {t}" for c, t in FIELDS.items()))
    parts = F.split("value", "\\|", -1)
    return (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folders)
            .select(F.col("_metadata.file_path").alias("file"),
                    *[decode_field(F.get(parts, F.lit(i))).cast(t).alias(c)
                      for i, (c, t) in enumerate(FIELDS.items())]))
