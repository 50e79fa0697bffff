"""Related searches: what users searched for right after a query.

Follow-ups are paired hour by hour, and one summary row per user and hour joins
the hours up, so a user with a large share of the log is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.text import words
from rivulet.plans.phrases import LOWER_QUERY
from rivulet.plans.sessions import queries_in_sessions
from rivulet.tables import load


def follow_ups(log: DataFrame, pause_seconds: int = 1800) -> DataFrame:
    """``user, query, suggestion``: each query of a session with the next one, if they differ.

    Queries are compared by their words; those without a word are left out.
    Queries of the same second are taken in the order of their text.
    """
    rows = (queries_in_sessions(log, pause_seconds)
            .withColumn("query", F.array_join(words("query"), " ")).where(F.col("query") != ""))
    by_time = Window.partitionBy("user", "hour").orderBy("at", "query")
    inside = rows.select("user", "start", "query", F.lead("query").over(by_time).alias("suggestion"),
                         F.lead("start").over(by_time).alias("next_start"))

    place = F.struct("at", "query", "start")
    hours = rows.groupBy("user", "hour").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    by_hour = Window.partitionBy("user").orderBy("hour")
    between = hours.select("user", "last.start", "last.query",
                           F.lead("first.query").over(by_hour).alias("suggestion"),
                           F.lead("first.start").over(by_hour).alias("next_start"))
    return (inside.unionByName(between)
            .where((F.col("start") == F.col("next_start")) & (F.col("query") != F.col("suggestion")))
            .select("user", "query", "suggestion"))


def query_suggestions(log: DataFrame, k: int = 10) -> DataFrame:
    """``query, rank, suggestion, users``: the ``k`` follow-ups of a query that most users made.

    A user counts once for a pair.  Ties go to the smaller text.
    """
    users = follow_ups(log).distinct().groupBy("query", "suggestion").agg(F.count("*").alias("users"))
    best = Window.partitionBy("query").orderBy(F.desc("users"), "suggestion")
    return (users.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query", "rank", "suggestion", "users"))


def query_suggestions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return query_suggestions(load(spark, tables_dir, "query_log"))


QUERY_SUGGESTIONS_SQL = r"""
WITH clean AS (
  SELECT DISTINCT "user", epoch(try_strptime('20' || "time", '%Y%m%d%H%M%S'))::BIGINT AS second,
         """ + LOWER_QUERY + r""" AS query
  FROM query_log
  WHERE regexp_full_match("time", '[0-9]{12}') AND query IS NOT NULL
    AND NOT regexp_full_match(query, '[ \t\n\x0B\f\r]*')
    AND NOT regexp_matches(lower(query), '^[ \t\n\x0B\f\r]*(https?:|www\.)')
), gaps AS (
  SELECT *, second - lag(second) OVER (PARTITION BY "user" ORDER BY second) > 1800 AS pause
  FROM clean WHERE second IS NOT NULL
), placed AS (
  SELECT "user", second, array_to_string(regexp_extract_all(query, '[\p{L}\p{Nd}_]+'), ' ') AS query,
         count(*) FILTER (pause) OVER (PARTITION BY "user" ORDER BY second) AS session
  FROM gaps
), pairs AS (
  SELECT "user", query,
         lead(query) OVER (PARTITION BY "user", session ORDER BY second, query) AS suggestion
  FROM placed WHERE query <> ''
), counted AS (
  SELECT query, suggestion, count(DISTINCT coalesce("user", '')) AS users
  FROM pairs WHERE query <> suggestion GROUP BY ALL
)
SELECT query, (row_number() OVER (PARTITION BY query ORDER BY users DESC, suggestion))::INT AS rank,
       suggestion, users
FROM counted QUALIFY rank <= 10
"""
