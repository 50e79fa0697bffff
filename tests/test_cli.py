from __future__ import annotations

import os

from pyspark.sql import functions as F

from rivulet import cli


def test_cli_runs_file_jobs(spark, sf_small, tmp_dir):
    text = os.path.join(tmp_dir, "text")
    spark.read.parquet(os.path.join(sf_small, "corpus_lines.parquet")).select("value") \
        .write.option("lineSep", "\n").text(text)
    counts = cli.run(spark, ["word-count", text, os.path.join(tmp_dir, "wc"), "4"])
    assert counts.agg(F.sum("count")).collect()[0][0] > 0
    lines = cli.run(spark, ["copy-with-offsets", text, os.path.join(tmp_dir, "copy")])
    assert lines.count() == spark.read.option("lineSep", "\n").text(text).count()
    log = os.path.join(tmp_dir, "log")
    spark.read.parquet(os.path.join(sf_small, "query_log.parquet")) \
        .select(F.concat_ws("\t", "user", "time", F.regexp_replace("query", "\t", " "))) \
        .write.text(log)
    result = cli.run(spark, ["phrase-popularity", log, os.path.join(tmp_dir, "phrases")])
    assert result.columns == ["hour", "ngram", "score", "count", "mean"]
