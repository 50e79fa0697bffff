"""Reports over a table of film ratings.

The ratings report declares a typed external table over tab-separated
files, reports the row count, previews rows and lists the films rated by the
most users.  Each part is also available on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.counts import count_non_null_by
from rivulet.sinks.files import write_delimited
from rivulet.sources.tables import register_external_table
from rivulet.workspace import scratch_path

RATINGS_SCHEMA = "userid BIGINT, movieid BIGINT, rating INT, unixtime STRING"


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """All rows, repeats and rows with nulls included."""
    return df.agg(F.count(F.lit(1)).alias(name))


def first_rows(df: DataFrame, n: int = 100) -> DataFrame:
    """Up to ``n`` rows in no particular order."""
    return df.limit(n)


def raters_per_movie(ratings: DataFrame) -> DataFrame:
    """Per film, the ratings that name a user (repeats count): ``movieid, usercount``."""
    return count_non_null_by(ratings, "movieid", "userid", "usercount")


def top_k(df: DataFrame, by: str, k: int, tie_break: str) -> DataFrame:
    """The ``k`` rows with the greatest ``by``, ties broken by smaller ``tie_break``.

    Planned as a per-task top-k followed by a merge of ``k`` rows per task.
    """
    return df.orderBy(F.col(by).desc(), F.col(tie_break).asc()).limit(k)


def top_rated_movies(ratings: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` films with the most ratings naming a user."""
    return top_k(raters_per_movie(ratings), "usercount", k, "movieid")


def distinct_raters(ratings: DataFrame) -> DataFrame:
    """Distinct userid values, null counting as one more value: ``users``."""
    users = F.count_distinct("userid") + F.max(F.col("userid").isNull().cast("int"))
    return ratings.agg(F.coalesce(users, F.lit(0)).cast("bigint").alias("users"))


def ratings_report(spark: SparkSession, input_path: str, table: str = "ratings",
                   k: int = 50, preview: int = 100) -> dict:
    """Job: declare ``table`` over tab-separated files at ``input_path`` and report.

    Prints the row count and ``preview`` rows and returns
    ``{"row_count": int, "preview": DataFrame, "top": DataFrame}``.
    """
    ratings = register_external_table(spark, table, RATINGS_SCHEMA, input_path)
    n = row_count(ratings).collect()[0][0]
    print(f"row count: {n}")
    ratings.show(preview, truncate=False)
    return {"row_count": n, "preview": first_rows(ratings, preview),
            "top": top_rated_movies(ratings, k)}


def external_table_round_trip(ratings: DataFrame, table: str, path: str) -> DataFrame:
    """Write rows as headerless tab-separated text, declare a table over it, read it back."""
    write_delimited(ratings, path, sep="\t")
    return register_external_table(ratings.sparkSession, table, RATINGS_SCHEMA, path).select(
        "userid", "movieid", "rating", "unixtime")


# Entry points over a table folder holding rating_log.

def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    from rivulet.tables import load
    return load(spark, tables_dir, "rating_log")


def ratings_report_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_rated_movies(_ratings(spark, tables_dir), 50)


def ratings_row_count_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return row_count(_ratings(spark, tables_dir))


def ratings_first_rows_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_rows(_ratings(spark, tables_dir), 100)


def raters_per_movie_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raters_per_movie(_ratings(spark, tables_dir))


def distinct_rater_count_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_raters(_ratings(spark, tables_dir))


def external_table_round_trip_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = scratch_path(spark, "ratings-tsv")
    name = "ratings_" + path.rsplit("-", 1)[-1]
    return external_table_round_trip(_ratings(spark, tables_dir), name, path)


RATINGS_REPORT_SQL = """
SELECT movieid, count(userid) AS usercount FROM rating_log
GROUP BY movieid ORDER BY usercount DESC, movieid LIMIT 50
"""
RATINGS_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM rating_log"
RATERS_PER_MOVIE_SQL = "SELECT movieid, count(userid) AS usercount FROM rating_log GROUP BY movieid"
DISTINCT_RATER_COUNT_SQL = "SELECT count(*) AS users FROM (SELECT DISTINCT userid FROM rating_log)"
EXTERNAL_TABLE_ROUND_TRIP_SQL = """
SELECT userid, movieid, rating, CASE WHEN unixtime = '' THEN NULL ELSE unixtime END AS unixtime
FROM rating_log
"""
