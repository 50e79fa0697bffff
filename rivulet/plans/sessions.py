"""Search sessions: a user's queries up to a pause of half an hour.

Each user's queries are first looked at hour by hour, so a user with a large
share of the log is spread over many tasks.  One summary row per user and hour
then tells which session an hour's first queries continue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.text import fold_case, is_url_or_blank, valid_compact_time
from rivulet.tables import load


def compact_seconds(time: str) -> F.Column:
    """Epoch seconds of ``yyMMddHHmmss`` text (20yy, UTC); null if there is no such time."""
    year, month, day, hour, minute, second = (
        F.substring(time, 1 + 2 * i, 2).try_cast("int") for i in range(6))
    moment = F.try_make_timestamp(year + 2000, month, day, hour, minute, second, F.lit("UTC"))
    return F.when(valid_compact_time(time) & (second < 60), F.unix_seconds(moment))


def queries_in_sessions(log: DataFrame, pause_seconds: int = 1800) -> DataFrame:
    """``user, hour, at, query, start``: every cleaned query with the start of its session.

    Times are epoch seconds and ``hour`` counts hours since the epoch.  See
    :func:`search_sessions` for what a session is.
    """
    rows = (log.where(~is_url_or_blank("query"))
            .select("user", compact_seconds("time").alias("at"), fold_case("query").alias("query"))
            .where(F.col("at").isNotNull()).distinct()
            .withColumn("hour", F.floor(F.col("at") / 3600)))
    in_hour = Window.partitionBy("user", "hour").orderBy("at")
    pause = F.col("at") - F.lag("at").over(in_hour) > pause_seconds
    rows = (rows.withColumn("opened", F.when(pause, F.col("at")))
            .withColumn("start", F.max("opened").over(in_hour)))

    hours = rows.groupBy("user", "hour").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.max("opened").alias("opened"))
    by_hour = Window.partitionBy("user").orderBy("hour")
    before = by_hour.rowsBetween(Window.unboundedPreceding, -1)
    continues = F.col("first") - F.lag("last").over(by_hour) <= pause_seconds
    hours = (hours.withColumn("fresh", F.when(~F.coalesce(continues, F.lit(False)), F.col("first")))
             .withColumn("carried", F.coalesce(
                 "fresh", F.max(F.greatest("fresh", "opened")).over(before)))
             .select(F.col("user").alias("u"), F.col("hour").alias("h"), "carried"))

    placed = rows.join(hours, rows.user.eqNullSafe(hours.u) & (rows.hour == hours.h))
    return placed.select("user", "hour", "at", "query", F.coalesce("start", "carried").alias("start"))


def search_sessions(log: DataFrame, pause_seconds: int = 1800) -> DataFrame:
    """One row per session of a query log ``user, time, query``.

    Queries are cleaned as for phrase popularity; repeats of a query in the
    same second count once.  A session ends where more than ``pause_seconds``
    pass until the user's next query.  Of several queries in its first (last)
    second, the smallest (greatest) is the first (last) query.
    """
    return (queries_in_sessions(log, pause_seconds).groupBy("user", "start")
            .agg(F.max("at").alias("end"), F.count("*").alias("queries"),
                 F.count_distinct("query").alias("distinct_queries"),
                 F.min(F.struct("at", "query")).alias("first"),
                 F.max(F.struct("at", "query")).alias("last"))
            .select("user", F.timestamp_seconds("start").alias("session_start"),
                    F.timestamp_seconds("end").alias("session_end"), "queries", "distinct_queries",
                    F.col("first.query").alias("first_query"), F.col("last.query").alias("last_query")))


def search_sessions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_sessions(load(spark, tables_dir, "query_log"))
