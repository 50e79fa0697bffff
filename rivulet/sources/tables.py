"""Catalog tables: declaring external tables over files, scanning tables,
partitions and key ranges, and describing columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def _literal(v) -> str:
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_external_table(spark: SparkSession, name: str, schema: str, path: str,
                            sep: str = "\t", replace: bool = True) -> DataFrame:
    """Declare a typed table over existing delimited files and return it.

    Any earlier definition is dropped first; dropping an external table
    keeps its files.  Fields invalid for their type read as null, short rows
    are padded with nulls and extra fields are ignored.
    """
    if replace:
        drop_table(spark, name)
    spark.sql(
        f"CREATE TABLE {_quote(name)} ({schema}) USING csv "
        f"OPTIONS (sep {_literal(sep)}, quote '', escape '', header 'false', "
        f"mode 'PERMISSIVE') LOCATION {_literal(path)}")
    return spark.table(name)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table definition if it exists (files of external tables stay)."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")


def read_table(spark: SparkSession, name: str, format: str | None = None,
               options: Mapping[str, str] | None = None,
               num_partitions: int | None = None) -> DataFrame:
    """Scan a catalog table, or a source given by ``format`` and ``options``.

    ``num_partitions`` asks for that many parallel splits: more splits are
    made by a round-robin repartition, fewer by coalescing without a shuffle.
    """
    if format:
        df = spark.read.format(format).options(**(options or {})).load()
    else:
        df = spark.table(name)
    if num_partitions:
        current = df.rdd.getNumPartitions()
        if num_partitions > current:
            df = df.repartition(num_partitions)
        elif num_partitions < current:
            df = df.coalesce(num_partitions)
    return df


def convert_records(df: DataFrame, fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a record conversion written as a DataFrame transformation."""
    return df.transform(fn)


def select_positions(df: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Columns by 0-based position."""
    cols = df.columns
    return df.select(*[F.col(f"`{cols[i]}`") for i in positions])


def partition_filter(spec: Mapping[str, str]) -> Column:
    cond = F.lit(True)
    for k, v in spec.items():
        cond = cond & (F.col(k) == F.lit(v))
    return cond


def read_partition(spark: SparkSession, name: str, spec: Mapping[str, str],
                   positions: Sequence[int] | None = None) -> DataFrame:
    """Scan one partition of a partitioned table, optionally only some data columns.

    ``positions`` index the data columns (partition columns excluded), as
    the table lists them.  The partition filter is applied to the scan, so
    only that partition's files are read.
    """
    df = spark.table(name).where(partition_filter(spec))
    if positions is None:
        return df
    data_cols = [c["name"] for c in table_columns(spark, name) if not c["is_partition"]]
    return df.select(*[F.col(f"`{data_cols[i]}`") for i in positions])


def table_columns(spark: SparkSession, name: str) -> list[dict]:
    """Columns of a table with type, partition flag and position.

    ``position`` counts data columns and partition columns separately.
    """
    out, data_i, part_i = [], 0, 0
    for c in spark.catalog.listColumns(name):
        if c.isPartition:
            pos, part_i = part_i, part_i + 1
        else:
            pos, data_i = data_i, data_i + 1
        out.append({"name": c.name, "type": c.dataType.lower(),
                    "is_partition": bool(c.isPartition), "position": pos})
    return out


def column_at(spark: SparkSession, name: str, i: int, partition: bool = False) -> str:
    """Name of the ``i``-th data (or partition) column."""
    cols = [c["name"] for c in table_columns(spark, name) if c["is_partition"] == partition]
    return cols[i]


def key_range_scan(df: DataFrame, key: str, start=None, end=None, where: Column | None = None,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Rows whose key lies in ``[start, end)``; either bound may be open.

    The range and the optional filter are plain comparisons, so they reach
    the Parquet scan as pushed filters and prune row groups by statistics.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(key) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(key) < F.lit(end))
    if where is not None:
        cond = cond & where
    out = df.where(cond)
    return out.select(*columns) if columns else out


def sequence_table(spark: SparkSession, n: int) -> DataFrame:
    """Rows ``a = 1..n`` with ``b`` the text of ``a - 3``."""
    return spark.range(1, n + 1).select(F.col("id").cast("int").alias("a"),
                                        (F.col("id") - 3).cast("string").alias("b"))
