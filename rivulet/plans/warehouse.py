"""Warehouse-table jobs: replace a table, write and read one partition, list
columns, scan key ranges, read the newest cell versions and pack rows.

Tables are created at explicit locations under the shared checkpoint folder,
so their files are reachable from every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.windows import latest_versions
from rivulet.sinks.tables import create_partitioned_table, overwrite_table, write_partition
from rivulet.sources.tables import (convert_records, key_range_scan, read_partition,
                                    read_table, table_columns)
from rivulet.workspace import scratch_path

WAREHOUSE_DATA_SCHEMA = "id BIGINT, amount DOUBLE, flag BOOLEAN, day DATE, note STRING"
WAREHOUSE_COLUMNS = ["id", "amount", "flag", "day", "note", "pt"]


def row_to_long_array(df: DataFrame, name: str = "values") -> DataFrame:
    """Pack every column into one ``ARRAY<BIGINT>`` in column order.

    Text becomes a number only when it is an optionally signed base-10
    integer (surrounding whitespace allowed) that fits in 64 bits; anything
    else becomes null inside the list.
    """
    def as_long(field):
        c = F.col(f"`{field.name}`")
        if field.dataType.typeName() == "string":
            ok = c.rlike("^\\s*[+-]?[0-9]+\\s*\\z")
            return F.when(ok, F.trim(c).try_cast("bigint"))
        return c.try_cast("bigint")
    return df.select(F.array(*[as_long(f) for f in df.schema.fields]).alias(name))


def save_partitioned(df: DataFrame, name: str, path: str, partition_col: str = "pt") -> None:
    """Save ``df`` as a table partitioned by ``partition_col`` at ``path``."""
    (df.write.partitionBy(partition_col).format("parquet")
     .option("path", path).saveAsTable(name))


def _table_name(prefix: str, path: str) -> str:
    return f"{prefix}_{path.rsplit('-', 1)[-1]}"


# Entry points over a table folder holding warehouse_rows, rating_log, cell_puts.

def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    from rivulet.tables import load
    return load(spark, tables_dir, "warehouse_rows").select(*WAREHOUSE_COLUMNS)


PARTITION_TO_WRITE = "20260210"
PARTITION_TO_READ = "20260215"


def write_partition_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert one partition's rows, then overwrite that partition with them again."""
    rows = _rows(spark, tables_dir)
    path = scratch_path(spark, "partitioned-table")
    name = _table_name("warehouse_parts", path)
    create_partitioned_table(spark, name, WAREHOUSE_DATA_SCHEMA + ", pt STRING", ["pt"], path)
    part = rows.where(F.col("pt") == PARTITION_TO_WRITE).drop("pt")
    write_partition(part, name, {"pt": PARTITION_TO_WRITE})
    write_partition(part, name, {"pt": PARTITION_TO_WRITE}, overwrite=True)
    return spark.table(name).select(*WAREHOUSE_COLUMNS)


def _partitioned(spark: SparkSession, tables_dir: str, prefix: str) -> str:
    path = scratch_path(spark, prefix)
    name = _table_name(prefix.replace("-", "_"), path)
    save_partitioned(_rows(spark, tables_dir), name, path)
    return name


def read_partition_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    name = _partitioned(spark, tables_dir, "read-partition")
    return read_partition(spark, name, {"pt": PARTITION_TO_READ}, positions=[0, 4])


def table_columns_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    name = _partitioned(spark, tables_dir, "table-columns")
    cols = table_columns(spark, name)
    return spark.createDataFrame(
        [(c["name"], c["type"], c["is_partition"], c["position"]) for c in cols],
        "name STRING, type STRING, is_partition BOOLEAN, position INT")


def key_range_scan_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_range_scan(_rows(spark, tables_dir), "id", start=100, end=50000,
                          where=F.col("id") > F.lit(-1000), columns=["id", "amount"])


def warehouse_table_scan(df: DataFrame, num_splits: int) -> DataFrame:
    """Count records and sum their first column after a per-record conversion."""
    first = df.columns[0]
    converted = convert_records(df, lambda d: d.select(F.col(f"`{first}`").alias("value")))
    return converted.agg(F.count(F.lit(1)).alias("row_count"),
                         F.sum("value").cast("bigint").alias("id_sum"))


def warehouse_table_scan_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    from rivulet.tables import table_path
    df = read_table(spark, "", format="parquet",
                    options={"path": table_path(tables_dir, "warehouse_rows")}, num_partitions=16)
    return warehouse_table_scan(df, 16)


def latest_cell_versions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    from rivulet.tables import load
    cells = load(spark, tables_dir, "cell_puts")
    return latest_versions(cells, ["row_key", "family", "qualifier"])


def row_to_long_array_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    from rivulet.tables import load
    return row_to_long_array(load(spark, tables_dir, "rating_log")
                             .select("userid", "movieid", "rating", "unixtime"))


WRITE_PARTITION_SQL = ("SELECT id, amount, flag, day, note, pt FROM warehouse_rows "
                       "WHERE pt = '20260210'")
READ_PARTITION_SQL = "SELECT id, note FROM warehouse_rows WHERE pt = '20260215'"
KEY_RANGE_SCAN_SQL = ("SELECT id, amount FROM warehouse_rows "
                      "WHERE id >= 100 AND id < 50000 AND id > -1000")
WAREHOUSE_TABLE_SCAN_SQL = ("SELECT count(*) AS row_count, CAST(sum(id) AS BIGINT) AS id_sum "
                            "FROM warehouse_rows")
LATEST_CELL_VERSIONS_SQL = """
WITH m AS (SELECT row_key, family, qualifier, max(version) AS version
           FROM cell_puts GROUP BY row_key, family, qualifier)
SELECT m.row_key, m.family, m.qualifier, m.version, max(c.value) AS value
FROM m JOIN cell_puts c
  ON c.row_key = m.row_key AND c.family = m.family AND c.qualifier = m.qualifier
 AND c.version = m.version
GROUP BY m.row_key, m.family, m.qualifier, m.version
"""
ROW_TO_LONG_ARRAY_SQL = r"""
SELECT [userid, movieid, CAST(rating AS BIGINT),
        CASE WHEN regexp_full_match(unixtime, '\s*[+-]?[0-9]+\s*')
             THEN TRY_CAST(trim(unixtime) AS BIGINT) END] AS "values"
FROM rating_log
"""
TABLE_COLUMNS_SQL = """
SELECT * FROM (VALUES ('id', 'bigint', false, 0), ('amount', 'double', false, 1),
  ('flag', 'boolean', false, 2), ('day', 'date', false, 3), ('note', 'string', false, 4),
  ('pt', 'string', true, 0)) t(name, type, is_partition, position)
"""


def table_round_trip(df: DataFrame, name: str, path: str) -> DataFrame:
    """Overwrite table ``name`` with ``df``, read it back and compare every row.

    Returns one row: ``rows_written, rows_read, missing, extra`` where
    ``missing`` counts written rows absent from the read-back (with
    multiplicity) and ``extra`` the reverse; both are 0 for an exact trip.
    """
    spark = df.sparkSession
    overwrite_table(df, name, path)
    back = spark.table(name).select(*df.columns)
    cols = [F.col(f"`{c}`") for c in df.columns]
    both = (df.select(*cols, F.lit(1).alias("_side"))
            .unionByName(back.select(*cols, F.lit(-1).alias("_side"))))
    # Per distinct row (nulls compare equal), how often it was written and read.
    per_row = both.groupBy(*cols).agg(F.count_if(F.col("_side") == 1).alias("_w"),
                                      F.count_if(F.col("_side") == -1).alias("_r"))
    return per_row.agg(
        F.coalesce(F.sum("_w"), F.lit(0)).cast("bigint").alias("rows_written"),
        F.coalesce(F.sum("_r"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce(F.sum(F.greatest(F.col("_w") - F.col("_r"), F.lit(0))), F.lit(0))
        .cast("bigint").alias("missing"),
        F.coalesce(F.sum(F.greatest(F.col("_r") - F.col("_w"), F.lit(0))), F.lit(0))
        .cast("bigint").alias("extra"))


def warehouse_round_trip_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = scratch_path(spark, "round-trip")
    return table_round_trip(_rows(spark, tables_dir), _table_name("round_trip", path), path)


WAREHOUSE_ROUND_TRIP_SQL = ("SELECT count(*) AS rows_written, count(*) AS rows_read, "
                            "0::BIGINT AS missing, 0::BIGINT AS extra FROM warehouse_rows")
