"""Batch readers for files: text lines, positioned lines, delimited rows,
headed CSV, LIBSVM samples and stream-job result files."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_lines(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """Lines of text files as ``value STRING``.

    Lines end at ``\\n`` only, so a carriage return stays inside its line.
    ``min_partitions`` is a split hint: the reader only repartitions when the
    files yield fewer splits than asked for (a single large unsplittable file),
    never to shrink parallelism.
    """
    df = spark.read.option("lineSep", "\n").text(path)
    if min_partitions and df.rdd.getNumPartitions() < min_partitions:
        df = df.repartition(min_partitions)
    return df


def read_lines_with_offset(spark: SparkSession, path: str,
                           min_partitions: int | None = None,
                           file_column: str | None = None) -> DataFrame:
    """Lines with the UTF-8 byte offset at which each starts in its file.

    Columns: ``file_name STRING, byte_offset BIGINT, value STRING``.  Lines
    end at ``\\n`` only, so a trailing ``\\r`` stays in the value.

    Offsets come from a distributed prefix sum: within one file split rows
    keep file order, so each split's byte total is summed per split, the
    splits of a file are accumulated in block order, and each line adds its
    own position within its split.  No file is ever gathered into one task,
    however large it is.  A byte-order mark isn't part of the first line, but
    counts in the offsets of the others.  ``file_column`` names a partition
    column to report as the file name instead of the file's path.
    """
    reader = spark.read.option("lineSep", "\n")
    if file_column:
        reader = reader.schema(f"value STRING, `{file_column}` STRING")
    df = (reader.text(path)
          .select("*", F.col("_metadata.file_path").alias("_path"),
                  F.col("_metadata.file_block_start").alias("_block"),
                  F.col("_metadata.file_size").alias("_file_size"),
                  F.monotonically_increasing_id().alias("_seq")))
    size = F.octet_length("value").cast("bigint") + F.lit(1)
    df = df.withColumn("_size", size)
    # The reader drops a mark of 3 bytes; only then do a plain file's lines fall short of its size.
    missing = F.col("_file_size") - F.sum("_bytes").over(Window.partitionBy("_path"))
    plain = ~F.col("_path").rlike("\\.(gz|bz2|lz4|snappy|deflate|zst)$")
    blocks = (df.groupBy("_path", "_block")
              .agg(F.sum("_size").alias("_bytes"), F.max("_file_size").alias("_file_size"))
              .withColumn("_mark", F.when(plain & (missing > 0), 3).otherwise(0))
              .withColumn("_start", F.coalesce(
                  F.sum("_bytes").over(Window.partitionBy("_path").orderBy("_block")
                                       .rowsBetween(Window.unboundedPreceding, -1)),
                  F.lit(0).cast("bigint"))))
    within = F.sum("_size").over(Window.partitionBy("_path", "_block").orderBy("_seq")
                                 .rowsBetween(Window.unboundedPreceding, -1))
    name = F.col(file_column) if file_column else F.col("_path")
    out = (df.join(blocks.select("_path", "_block", "_start", "_mark"), ["_path", "_block"])
           .withColumn("_at", F.col("_start") + F.coalesce(within, F.lit(0).cast("bigint")))
           .select(name.alias("file_name"),
                   F.when(F.col("_at") > 0, F.col("_at") + F.col("_mark")).otherwise(F.col("_at"))
                   .alias("byte_offset"),
                   "value"))
    return out.repartition(min_partitions) if min_partitions else out


def read_text_with_file(spark: SparkSession, path: str) -> DataFrame:
    """Lines with their source file: ``source_file STRING, value STRING``."""
    return (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
            .select(F.input_file_name().alias("source_file"), "value"))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | str,
                   sep: str = "\t") -> DataFrame:
    """Headerless delimited rows, with no quoting.

    An empty field, or one that is not valid for its type, reads as null, and
    a short row is padded with nulls.  A text in the last column keeps any
    further separators; after a column of another type they end the row.
    Empty lines are left out.  Rows end at ``\\n`` only, so a carriage return
    stays in its field.
    """
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ends_in_text = isinstance(schema.fields[-1].dataType, T.StringType)
    fields = F.split("value", re.escape(sep), len(schema) + (not ends_in_text))
    return (spark.read.option("lineSep", "\n").text(path).where(F.col("value") != "")
            .select(*[F.nullif(F.get(fields, F.lit(i)), F.lit("")).try_cast(f.dataType).alias(f.name)
                      for i, f in enumerate(schema.fields)]))


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header; every column is read as text (no inference)."""
    return spark.read.option("header", "true").option("inferSchema", "false").csv(path)


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """LIBSVM files as ``label DOUBLE, features VECTOR`` (indexes 1-based)."""
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", str(num_features))
    return reader.load(path)


def read_result_logs(spark: SparkSession, root: str, layout: str = "both") -> DataFrame:
    """Lines of a stream job's result files under ``root``.

    ``layout`` is ``flat`` (``*.txt`` files), ``batches`` (``*/part-*`` files,
    one folder per micro-batch) or ``both``.  Columns: ``source_file, value``.
    """
    root = root.rstrip("/")
    globs = {"flat": [f"{root}/*.txt"], "batches": [f"{root}/*/part-*"]}
    paths = [g for g in globs.get(layout, globs["flat"] + globs["batches"]) if _matches(spark, g)]
    if not paths:
        return spark.createDataFrame([], "source_file STRING, value STRING")
    return (spark.read.option("lineSep", "\n").text(paths)
            .select(F.input_file_name().alias("source_file"), "value"))


def _matches(spark: SparkSession, pattern: str) -> bool:
    """Whether a path glob matches at least one file (a file-system listing)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(path)
    return found is not None and len(found) > 0
