"""Time-weighted averages of the cells of a versioned store.

A cell's versions are first looked at day by day, so that a cell with very many
versions is spread over tasks.  One summary row per cell and day then tells how
long the last value of a day stood.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.tables import load

TIME_WEIGHTED_AVERAGES_SQL = """
WITH puts AS (
  SELECT row_key, family, qualifier, version, max(value) AS value FROM cell_puts GROUP BY ALL
), stood AS (
  SELECT *, coalesce(lead(version) OVER (PARTITION BY row_key, family, qualifier ORDER BY version),
                     (SELECT max(version) FROM cell_puts)) - version AS ms
  FROM puts
)
SELECT row_key, family, qualifier, count(*) AS versions,
       coalesce(sum(ms) FILTER (value IS NOT NULL), 0)::BIGINT AS known_ms,
       sum(value::HUGEINT * ms)::DOUBLE / nullif(sum(ms) FILTER (value IS NOT NULL), 0) AS average
FROM stood GROUP BY ALL
"""

CELL = ("row_key", "family", "qualifier")


def time_weighted_averages(puts: DataFrame, day_ms: int = 86_400_000) -> DataFrame:
    """``row_key, family, qualifier, versions, known_ms, average`` of ``..., version, value``.

    ``version`` is a time in milliseconds.  A value stands until the cell's next
    version, the last one until the greatest version of the table.  Of several puts
    to one version the greatest value counts.  Time during which the value is null is
    left out; ``average`` is null if no time is left.
    """
    def weight(value: Column, ms: Column) -> Column:
        return value.cast("decimal(19,0)") * ms.cast("decimal(19,0)")

    last_of_all = puts.agg(F.max("version").alias("end"))  # a single row
    day = F.floor(F.col("version") / F.lit(day_ms))
    # One shuffle serves both the grouping of repeats and the window below.
    values = (puts.where(F.col("version").isNotNull()).withColumn("day", day).repartition(*CELL, "day")
              .groupBy(*CELL, "day", "version").agg(F.max("value").alias("value")))
    in_day = Window.partitionBy(*CELL, "day").orderBy("version")
    ms = F.when(F.col("value").isNotNull(), F.lead("version").over(in_day) - F.col("version"))
    days = (values.withColumn("ms", ms).groupBy(*CELL, "day")
            .agg(F.count("*").alias("versions"), F.sum("ms").alias("ms"),
                 F.sum(weight(F.col("value"), F.col("ms"))).alias("total"),
                 F.min("version").alias("first"), F.max(F.struct("version", "value")).alias("last"),
                 F.min("value").alias("low"), F.max("value").alias("high")))

    by_day = Window.partitionBy(*CELL).orderBy("day")
    until = F.coalesce(F.lead("first").over(by_day), F.col("end"))
    rest = F.when(F.col("last.value").isNotNull(), until - F.col("last.version"))
    known = F.coalesce(F.sum("ms"), F.lit(0)) + F.coalesce(F.sum("rest"), F.lit(0))
    total = (F.coalesce(F.sum("total"), F.lit(0))
             + F.coalesce(F.sum(weight(F.col("last.value"), F.col("rest"))), F.lit(0)))
    average = F.when(F.col("known_ms") > 0, F.col("total").cast("double") / F.col("known_ms"))
    # Rounding must not carry an average past the cell's own values.
    inside = F.greatest(F.col("low").cast("double"), F.least(F.col("high").cast("double"), average))
    return (days.join(F.broadcast(last_of_all)).withColumn("rest", rest).groupBy(*CELL)
            .agg(F.sum("versions").alias("versions"), known.alias("known_ms"), total.alias("total"),
                 F.min("low").alias("low"), F.max("high").alias("high"))
            .select(*CELL, "versions", "known_ms",
                    F.when(average.isNotNull(), inside).alias("average")))


def time_weighted_averages_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return time_weighted_averages(load(spark, tables_dir, "cell_puts"))
