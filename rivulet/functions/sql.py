"""SQL functions for queries written in Spark SQL.

:func:`register_functions` defines session-scoped SQL functions whose bodies
are SQL expressions, so they are inlined into the plan and keep whole-stage
code generation (no Python per row):

* ``rv_valid_time(t)``  – ``yyMMddHHmmss`` text with an hour 00-23
* ``rv_hour(t)``        – the hour characters of such text
* ``rv_is_query(q)``    – not null, not blank, not a URL
* ``rv_ngrams(q, ...)`` – words and adjacent word pairs of lower-cased text
"""

from __future__ import annotations

from pyspark.sql import SparkSession

FUNCTIONS = {
    "rv_valid_time": (
        "t STRING", "BOOLEAN",
        "coalesce(t rlike '^[0-9]{12}\\\\z' AND substring(t, 7, 2) <= '23', false)"),
    "rv_hour": ("t STRING", "STRING", "substring(t, 7, 2)"),
    "rv_is_query": (
        "q STRING", "BOOLEAN",
        "coalesce(NOT (q rlike '^[ \\\\t\\\\n\\\\x0B\\\\f\\\\r]*\\\\z') "
        "AND NOT (lower(q) rlike '^[ \\\\t\\\\n\\\\x0B\\\\f\\\\r]*(https?:|www\\\\.)'), false)"),
    "rv_ngrams": (
        "q STRING", "ARRAY<STRING>",
        "flatten(array("
        "regexp_extract_all(lower(q), '[\\\\p{L}\\\\p{Nd}_]+', 0), "
        "zip_with("
        "slice(regexp_extract_all(lower(q), '[\\\\p{L}\\\\p{Nd}_]+', 0), 1, "
        "greatest(size(regexp_extract_all(lower(q), '[\\\\p{L}\\\\p{Nd}_]+', 0)) - 1, 0)), "
        "slice(regexp_extract_all(lower(q), '[\\\\p{L}\\\\p{Nd}_]+', 0), 2, "
        "greatest(size(regexp_extract_all(lower(q), '[\\\\p{L}\\\\p{Nd}_]+', 0)) - 1, 0)), "
        "(a, b) -> concat(a, ' ', b))))"),
}


def register_functions(spark: SparkSession) -> list[str]:
    """Create (or replace) the SQL functions above for this session."""
    for name, (args, returns, body) in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({args}) "
                  f"RETURNS {returns} RETURN {body}")
    return list(FUNCTIONS)


# Phrase popularity as one Spark SQL statement over a view named query_log.
PHRASE_POPULARITY_SPARK_SQL = """
WITH clean AS (
  SELECT `user`, rv_hour(`time`) AS hour, lower(query) AS query
  FROM query_log WHERE rv_valid_time(`time`) AND rv_is_query(query)
), grams AS (
  SELECT `user`, hour, array_distinct(rv_ngrams(query)) AS gs FROM clean
), triples AS (
  SELECT DISTINCT `user`, hour, g AS ngram FROM grams LATERAL VIEW explode(gs) t AS g
), counts AS (
  SELECT ngram, hour, count(*) AS c FROM triples GROUP BY ngram, hour
), stats AS (
  SELECT ngram, hour, c,
         CAST(count(*) OVER w AS DECIMAL(38, 0)) AS n,
         CAST(sum(c) OVER w AS DECIMAL(38, 0)) AS s1,
         sum(CAST(c AS DECIMAL(38, 0)) * c) OVER w AS s2
  FROM counts WINDOW w AS (PARTITION BY ngram)
)
SELECT hour, ngram, CAST(n * c - s1 AS DOUBLE) / sqrt(CAST(n * s2 - s1 * s1 AS DOUBLE)) AS score,
       c AS count, CAST(s1 AS DOUBLE) / CAST(n AS DOUBLE) AS mean
FROM stats
WHERE n * s2 - s1 * s1 > 0 AND n * c - s1 > 0
  AND (n * c - s1) * (n * c - s1) > {t2} * (n * s2 - s1 * s1)
ORDER BY hour, score
"""


def phrase_popularity_sql(spark: SparkSession, log_view: str = "query_log",
                          threshold: float = 2.0):
    """Run the SQL form of phrase popularity over a registered view."""
    from decimal import Decimal
    register_functions(spark)
    t = Decimal(repr(float(threshold)))
    if t < 0:
        raise ValueError("the SQL form takes a non-negative threshold")
    sql = PHRASE_POPULARITY_SPARK_SQL.replace("query_log", log_view).replace("{t2}", str(t * t))
    return spark.sql(sql)
