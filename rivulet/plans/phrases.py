"""Phrase popularity over a search engine's query log.

Finds query words and word pairs whose number of distinct users in some hour
of the day stands far above their average over the hours in which they occur.

Steps: drop malformed times and empty or URL queries, lower-case, extract
words (runs of Unicode letters, digits and underscores), build 1- and 2-grams,
count distinct users per (n-gram, hour of day), score each hour's count
against the n-gram's counts over its hours, and keep scores strictly above a
threshold.

Plan shape: one shuffle on (n-gram, hour, user) removes repeats (with
map-side deduplication first, so a crawler that repeats a query costs one
row per task), and one shuffle on the n-gram gathers its 24 hourly counts
into a fixed-width row with partial aggregation.  A hot n-gram therefore
never gathers its users in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import (extract_hour, fold_case, is_url_or_blank, ngrams,
                                    valid_compact_time, words)
from rivulet.operators.frequent import frequent_values
from rivulet.operators.scores import above_threshold, score_profile
from rivulet.sinks.files import write_delimited
from rivulet.sources.files import read_delimited

HOURS = [f"{h:02d}" for h in range(24)]
QUERY_LOG_SCHEMA = "user STRING, time STRING, query STRING"


def clean_queries(log: DataFrame) -> DataFrame:
    """Rows with a well-formed ``yyMMddHHmmss`` time and a non-URL, non-blank query.

    Returns ``user, hour, query`` with the query lower-cased and otherwise
    unchanged; repeated rows stay repeated.
    """
    return (log.where(valid_compact_time("time") & ~is_url_or_blank("query"))
            .select("user", extract_hour("time").alias("hour"),
                    fold_case("query").alias("query")))


def ngram_users(clean: DataFrame, max_n: int = 2) -> DataFrame:
    """Distinct (n-gram, hour, user) triples of cleaned queries.

    Words are extracted once in a projection; the n-grams are built from
    that column, so the regular expression runs once per query.
    """
    with_words = clean.select("user", "hour", words("query").alias("_words"))
    grams = F.array_distinct(ngrams("_words", max_n))
    return (with_words.select("user", "hour", F.explode(grams).alias("ngram"))
            .distinct())


def ngram_hour_counts(log: DataFrame, max_n: int = 2) -> DataFrame:
    """Distinct users per (n-gram, hour of day): ``ngram, hour, count``."""
    return (ngram_users(clean_queries(log), max_n)
            .groupBy("ngram", "hour").agg(F.count(F.lit(1)).alias("count")))


def _hour_profile(log: DataFrame, max_n: int) -> DataFrame:
    """One row per n-gram with the array of its 24 hourly distinct-user counts."""
    triples = ngram_users(clean_queries(log), max_n)
    return triples.groupBy("ngram").agg(
        F.array(*[F.count_if(F.col("hour") == F.lit(h)) for h in HOURS]).alias("_counts"))


def ngram_hour_scores(log: DataFrame, max_n: int = 2) -> DataFrame:
    """Every (n-gram, hour) count scored against the n-gram's counts, no threshold.

    Columns: ``ngram, hour, count, mean, score``.  N-grams seen in one hour
    only, or with equal counts in all their hours, give no rows.
    """
    scored = score_profile(_hour_profile(log, max_n), "ngram", "hour", HOURS)
    return scored.select("ngram", "hour", "count", "mean", "score")


def hourly_query_volume(log: DataFrame) -> DataFrame:
    """Cleaned queries and distinct users per hour of day: ``hour, queries, users``.

    The distinct count is planned in two aggregation phases keyed first on
    (hour, user), so a user issuing a large share of all queries is combined
    map-side before any shuffle.
    """
    return (clean_queries(log).groupBy("hour")
            .agg(F.count(F.lit(1)).alias("queries"), F.count_distinct("user").alias("users")))


def phrase_popularity(log: DataFrame, threshold: float = 2.0, max_n: int = 2) -> DataFrame:
    """Hours in which an n-gram's distinct-user count scores strictly above ``threshold``.

    Columns: ``hour, ngram, score, count, mean``, sorted by hour then score.
    The threshold test is exact, so a score of exactly the threshold is dropped.
    """
    scored = score_profile(_hour_profile(log, max_n), "ngram", "hour", HOURS)
    kept = scored.where(above_threshold(F.col("_deviation"), F.col("_spread"), threshold))
    return (kept.select("hour", "ngram", "score", "count", "mean")
            .orderBy("hour", "score", "ngram"))


def run_phrase_popularity(spark: SparkSession, input_path: str, results_path: str,
                          threshold: float = 2.0) -> DataFrame:
    """Job entry point: tab-separated log files in, tab-separated results out.

    Reads ``user, time, query`` text fields, writes ``hour, ngram, score,
    count, mean`` lines sorted by hour then score, and returns the result.
    """
    log = read_delimited(spark, input_path, QUERY_LOG_SCHEMA, sep="\t")
    result = phrase_popularity(log, threshold)
    write_delimited(result, results_path, sep="\t")
    return result


# DuckDB statement of the same computation, used as a test oracle over a
# view named query_log.  DuckDB's lower() lacks the Unicode final-sigma rule
# (a capital sigma ending a word lower-cases to the final form), so the
# statements apply it before lowering.
LOWER_QUERY = r"lower(regexp_replace(query, '(\p{L})Σ([^\p{L}]|$)', '\1ς\2', 'g'))"

NGRAM_HOUR_COUNTS_SQL = r"""
WITH clean AS (
  SELECT "user", substr("time", 7, 2) AS hour, """ + LOWER_QUERY + r""" AS query
  FROM query_log
  WHERE regexp_full_match("time", '[0-9]{12}') AND substr("time", 7, 2) <= '23'
    AND query IS NOT NULL
    AND NOT regexp_full_match(query, '[ \t\n\x0B\f\r]*')
    AND NOT regexp_matches(lower(query), '^[ \t\n\x0B\f\r]*(https?:|www\.)')
), w AS (
  SELECT "user", hour, regexp_extract_all(query, '[\p{L}\p{Nd}_]+') AS ws FROM clean
), g AS (
  SELECT "user", hour, unnest(ws) AS ngram FROM w
  UNION ALL
  SELECT "user", hour, unnest(list_transform(range(1, len(ws)), lambda i: ws[i] || ' ' || ws[i + 1]))
  FROM w
)
SELECT ngram, hour, count(DISTINCT "user") AS count FROM g GROUP BY ngram, hour
"""

NGRAM_HOUR_SCORES_SQL = r"""
WITH c AS (""" + NGRAM_HOUR_COUNTS_SQL + r"""),
s AS (
  SELECT ngram, hour, count,
         count(*) OVER (PARTITION BY ngram) AS n,
         sum(count) OVER (PARTITION BY ngram) AS s1,
         sum(count::HUGEINT * count) OVER (PARTITION BY ngram) AS s2
  FROM c
)
SELECT ngram, hour, count, s1 / n AS mean,
       (n * count - s1) / sqrt((n * s2 - s1 * s1)::DOUBLE) AS score
FROM s WHERE n * s2 - s1 * s1 > 0
"""

PHRASE_POPULARITY_SQL = r"""
WITH c AS (""" + NGRAM_HOUR_COUNTS_SQL + r"""),
s AS (
  SELECT ngram, hour, count,
         count(*) OVER (PARTITION BY ngram)::HUGEINT AS n,
         sum(count) OVER (PARTITION BY ngram)::HUGEINT AS s1,
         sum(count::HUGEINT * count) OVER (PARTITION BY ngram) AS s2
  FROM c
)
SELECT hour, ngram, (n * count - s1) / sqrt((n * s2 - s1 * s1)::DOUBLE) AS score,
       count, s1 / n AS mean
FROM s
WHERE n * s2 - s1 * s1 > 0 AND n * count - s1 > 0
  AND (n * count - s1) * (n * count - s1) > 4 * (n * s2 - s1 * s1)
"""


# Entry points over a table folder holding query_log.parquet.

def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    from rivulet.tables import load
    return load(spark, tables_dir, "query_log").select("user", "time", "query")


def phrase_popularity_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return phrase_popularity(_log(spark, tables_dir), 2.0)


def clean_queries_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_queries(_log(spark, tables_dir))


def ngram_hour_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ngram_hour_counts(_log(spark, tables_dir))


def ngram_hour_scores_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ngram_hour_scores(_log(spark, tables_dir))


def hourly_query_volume_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_query_volume(_log(spark, tables_dir))


CLEAN_QUERIES_SQL = r"""
SELECT "user", substr("time", 7, 2) AS hour, """ + LOWER_QUERY + r""" AS query
FROM query_log
WHERE regexp_full_match("time", '[0-9]{12}') AND substr("time", 7, 2) <= '23'
  AND query IS NOT NULL
  AND NOT regexp_full_match(query, '[ \t\n\x0B\f\r]*')
  AND NOT regexp_matches(lower(query), '^[ \t\n\x0B\f\r]*(https?:|www\.)')
"""


def phrase_popularity_sql_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SQL form of :func:`phrase_popularity` over a view of query_log."""
    import uuid

    from rivulet.functions.sql import phrase_popularity_sql
    view = f"query_log_{uuid.uuid4().hex[:8]}"
    _log(spark, tables_dir).createOrReplaceTempView(view)
    return phrase_popularity_sql(spark, view, 2.0)


HOURLY_QUERY_VOLUME_SQL = "SELECT hour, count(*) AS queries, count(DISTINCT \"user\") AS users FROM (" + \
    CLEAN_QUERIES_SQL + ") GROUP BY hour"


def frequent_searches(log: DataFrame, one_in: int = 200) -> DataFrame:
    """``hour, query, count, total``: cleaned queries that are at least one in ``one_in`` of their hour of day."""
    return frequent_values(clean_queries(log), "hour", "query", one_in)


def frequent_searches_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frequent_searches(_log(spark, tables_dir))


FREQUENT_SEARCHES_SQL = "WITH c AS (" + CLEAN_QUERIES_SQL + """)
SELECT hour, query, count(*) AS count, any_value(total) AS total
FROM (SELECT *, count(*) OVER (PARTITION BY hour) AS total FROM c)
GROUP BY hour, query HAVING count(*) * 200 >= any_value(total)
"""
