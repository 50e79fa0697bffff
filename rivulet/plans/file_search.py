"""Full-text search: the text files that match each search of a query log best.

Files are ranked by BM25.  Searches and files are scored in blocks: a task takes
some of the searches and the words of some of the files, adds up the weights in
arrays and passes on the best files of each search only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.text import fold_case, words
from rivulet.operators.windows import dense_index
from rivulet.plans.phrases import LOWER_QUERY, clean_queries
from rivulet.tables import load
from rivulet.workspace import stored

#: Scores held at once by a task.  If every file has a word of every search, ranking takes about ten times their size.
_CELLS = 1 << 18


def word_weights(lines: DataFrame) -> DataFrame:
    """``file_name, word, weight``: what each word of a file adds to its score (BM25, k 1.2, b 0.75)."""
    counts = stored(lines.select("file_name", F.explode(words(fold_case("value"))).alias("word"))
                    .groupBy("file_name", "word").agg(F.count("*").alias("count")), "file-words")
    lengths = counts.groupBy("file_name").agg(F.sum("count").alias("length"))
    files, mean = lengths.agg(F.count("*"), F.avg("length")).first()
    spread = counts.groupBy("word").agg(F.count("*").alias("files"))
    rarity = F.log(1 + (F.lit(files) - F.col("files") + 0.5) / (F.col("files") + 0.5))
    norm = 1.2 * (0.25 + 0.75 * F.col("length") / F.lit(mean))
    return (counts.join(lengths, "file_name").join(spread, "word")
            .select("file_name", "word", (rarity * 2.2 * F.col("count") / (F.col("count") + norm)).alias("weight")))


def _best_files(k: int):
    """Score a block of searches against a block of files."""
    def run(searches: pa.Table, weights: pa.Table) -> pa.Table:
        if not len(searches) or not len(weights):  # none of these files' words is searched for
            return pa.table({"query": pa.array([], "string"), "place": pa.array([], "int64"),
                             "score": pa.array([], "float64")})
        weights = weights.sort_by("word")
        files = np.sort(pc.unique(weights.column("place")).to_numpy())
        file = np.searchsorted(files, weights.column("place").to_numpy()).astype("i4")
        weight = weights.column("weight").to_numpy()
        runs = pc.run_end_encode(weights.column("word").combine_chunks())
        ends = runs.run_ends.to_numpy().astype("i8")
        sizes = np.diff(ends, prepend=0)

        wanted = searches.column("words").combine_chunks()
        owner = np.repeat(np.arange(len(searches)), wanted.value_lengths().to_numpy())
        word = pc.index_in(wanted.flatten(), value_set=runs.values)
        known = word.is_valid().to_numpy(zero_copy_only=False)
        owner, word = owner[known], word.drop_null().to_numpy()
        found = []
        at_once = max(_CELLS // max(len(files), 1), 1)
        for first in range(0, len(searches), at_once):
            a, b = np.searchsorted(owner, [first, first + at_once])
            scores = np.zeros((min(at_once, len(searches) - first), len(files)))
            for who, w in zip(owner[a:b] - first, word[a:b]):
                part = slice(ends[w] - sizes[w], ends[w])
                scores[who, file[part]] += weight[part]
            who, which = np.nonzero(scores)
            score = np.round(scores[who, which], 9)
            order = np.lexsort((which, -score, who))
            starts = np.searchsorted(who, who)  # nonzero() returns searches in order
            order = order[np.arange(len(order)) - starts < k]
            found.append((who[order] + first, files[which[order]], score[order]))
        who, place, score = (np.concatenate(x) for x in zip(*found))
        return pa.table({"query": searches.column("query").take(pa.array(who)), "place": place, "score": score})

    return run


def search_files(log: DataFrame, lines: DataFrame, k: int = 10, searches_at_once: int = 50_000,
                 files_at_once: int = 500) -> DataFrame:
    """``query, rank, file_name, score``: the ``k`` files with the greatest score for each search.

    A search is the words of a cleaned query; those without a word are left out, and
    equal ones are answered once.  Ties go to the smaller file name, and a file without
    any of the words is never returned.  A task holds the words of ``files_at_once``
    files that occur in searches, and about ``searches_at_once`` searches.
    """
    searches = stored(clean_queries(log).select(F.array_join(words("query"), " ").alias("query"))
                      .where(F.col("query") != "").distinct()
                      .withColumn("words", F.array_distinct(F.split("query", " "))), "searches")
    asked = searches.select(F.explode("words").alias("word")).distinct()
    weights = word_weights(lines).join(asked, "word", "left_semi")
    names = stored(dense_index(lines.select("file_name").distinct(), ["file_name"], "place"), "file-places")
    file_parts = -(-names.count() // files_at_once)
    parts = -(-searches.count() // searches_at_once)
    if not file_parts or not parts:
        return searches.sparkSession.createDataFrame([], "query STRING, rank INT, file_name STRING, score DOUBLE")

    # Both sides' block numbers need the same type, or equal ones would go to different tasks.
    part = F.pmod(F.xxhash64("query"), F.lit(parts)).cast("int").alias("part")
    left = searches.select("query", "words", part, F.explode(
        F.sequence(F.lit(0), F.lit(file_parts - 1))).alias("file_part"))
    right = weights.join(names, "file_name").select(
        "word", F.col("place").cast("long").alias("place"), "weight",
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
        F.floor(F.col("place") / files_at_once).cast("int").alias("file_part"))
    found = left.groupBy("part", "file_part").cogroup(right.groupBy("part", "file_part")).applyInArrow(
        _best_files(k), "query string, place long, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "place")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .join(names, "place").select("query", "rank", "file_name", "score"))


def search_files_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_files(load(spark, tables_dir, "query_log"), load(spark, tables_dir, "corpus_lines"))


SEARCH_FILES_SQL = r"""
WITH q AS (
  SELECT DISTINCT regexp_extract_all(""" + LOWER_QUERY + r""", '[\p{L}\p{Nd}_]+') AS ws
  FROM query_log
  WHERE regexp_full_match("time", '[0-9]{12}') AND substr("time", 7, 2) <= '23'
    AND NOT regexp_matches(lower(query), '^[ \t\n\x0B\f\r]*(https?:|www\.)')
), s AS (
  SELECT array_to_string(ws, ' ') AS query, unnest(list_distinct(ws)) AS word FROM q
), c AS (
  SELECT file_name, word, count(*) AS c FROM (
    SELECT file_name, unnest(regexp_extract_all(
      lower(regexp_replace(value, '(\p{L})Σ([^\p{L}]|$)', '\1ς\2', 'g')), '[\p{L}\p{Nd}_]+')) AS word
    FROM corpus_lines)
  GROUP BY ALL
), l AS (SELECT file_name, sum(c) AS len FROM c GROUP BY ALL),
t AS (SELECT count(*) AS total, avg(len) AS mean FROM l),
w AS (
  SELECT file_name, word, c, len, total, mean, count(*) OVER (PARTITION BY word) AS n
  FROM c JOIN l USING (file_name), t
), r AS (
  SELECT query, file_name, round(sum(
    ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * c / (c + 1.2 * (0.25 + 0.75 * len / mean))), 9) AS score
  FROM s JOIN w USING (word) GROUP BY ALL
)
SELECT query, (row_number() OVER (PARTITION BY query ORDER BY score DESC, file_name))::INT AS rank,
       file_name, score
FROM r QUALIFY rank <= 10
"""
