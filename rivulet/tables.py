"""Loading the named input tables of a table folder.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
Jobs that take a folder read their inputs through :func:`load`, so filters
and column selections reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))
