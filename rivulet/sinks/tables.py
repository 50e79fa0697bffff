"""Writing catalog tables: replacing contents and writing one partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from rivulet.sources.tables import _literal, _quote


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def overwrite_table(df: DataFrame, name: str, path: str | None = None,
                    format: str = "parquet") -> None:
    """Replace a table's contents with ``df``; create the table when absent.

    ``path`` places a new table's files (use a folder every executor can
    reach).  An existing table keeps its definition and only its rows change;
    columns are matched by name.
    """
    spark = df.sparkSession
    if table_exists(spark, name):
        df.select(*spark.table(name).columns).write.insertInto(name, overwrite=True)
    else:
        writer = df.write.format(format).mode("errorifexists")
        if path:
            writer = writer.option("path", path)
        writer.saveAsTable(name)


def create_partitioned_table(spark: SparkSession, name: str, schema: str,
                             partition_cols: Sequence[str], path: str,
                             format: str = "parquet") -> None:
    """Create an empty partitioned table at ``path`` unless it exists."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({schema}) USING {format} "
        f"PARTITIONED BY ({', '.join(_quote(c) for c in partition_cols)}) "
        f"LOCATION {_literal(path)}")


def write_partition(df: DataFrame, name: str, spec: Mapping[str, str],
                    overwrite: bool = False) -> None:
    """Insert ``df`` (data columns only, in table order) into one partition.

    With ``overwrite`` only the named partition is replaced; other
    partitions keep their rows.
    """
    spark = df.sparkSession
    view = f"_rows_{abs(hash((name, tuple(spec.items())))) % 10**9}"
    df.createOrReplaceTempView(view)
    part = ", ".join(f"{_quote(k)} = {_literal(v)}" for k, v in spec.items())
    mode = "OVERWRITE" if overwrite else "INTO"
    try:
        spark.sql(f"INSERT {mode} {_quote(name)} PARTITION ({part}) SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
