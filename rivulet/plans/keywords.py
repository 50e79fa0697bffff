"""Words that set each text file apart from the others of a collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.text import fold_case, words
from rivulet.tables import load


def file_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each file with the greatest ``count * ln(files / files with the word)``.

    ``lines`` has ``file_name`` and ``value``.  Words are runs of letters,
    digits and underscores in lower case; ties go to the smaller word.  Files
    without a word are neither counted nor returned.
    """
    counts = (lines.select("file_name", F.explode(words(fold_case("value"))).alias("word"))
              .groupBy("file_name", "word").agg(F.count("*").alias("count")))
    spread = counts.groupBy("word").agg(F.count("*").alias("files"))
    total = counts.select("file_name").distinct().agg(F.count("*")).scalar()
    scored = counts.join(spread, "word").withColumn(
        "score", F.round(F.col("count") * F.log(total / F.col("files")), 9))
    best = Window.partitionBy("file_name").orderBy(F.desc("score"), "word")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("file_name", "rank", "word", "count", "files", "score"))


def file_keywords_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_keywords(load(spark, tables_dir, "corpus_lines"))


FILE_KEYWORDS_SQL = r"""
WITH w AS (
  SELECT file_name, unnest(regexp_extract_all(
    lower(regexp_replace(value, '(\p{L})Σ([^\p{L}]|$)', '\1ς\2', 'g')), '[\p{L}\p{Nd}_]+')) AS word
  FROM corpus_lines
), c AS (SELECT file_name, word, count(*) AS count FROM w GROUP BY ALL),
s AS (
  SELECT *, count(*) OVER (PARTITION BY word) AS files,
         (SELECT count(DISTINCT coalesce(file_name, '')) FROM c) AS n
  FROM c
), r AS (SELECT *, round(count * ln(n / files), 9) AS score FROM s)
SELECT file_name, (row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word))::INT AS rank,
       word, count, files, score
FROM r QUALIFY rank <= 10
"""
