"""End-to-end jobs over files written from the test tables."""

from __future__ import annotations

import os

from rivulet.operators.udfs import cast_columns
from rivulet.plans import ratings
from tests.oracle import duck, same_rows


def test_ratings_report_job(spark, sf_small, tmp_dir):
    src = os.path.join(tmp_dir, "ratings")
    df = spark.read.parquet(os.path.join(sf_small, "rating_log.parquet"))
    from rivulet.sinks.files import write_delimited
    write_delimited(df, src)
    report = ratings.ratings_report(spark, src, table="ratings_job_test")
    assert report["row_count"] == df.count()
    assert same_rows([tuple(r) for r in report["top"].collect()],
                     duck(sf_small, ratings.RATINGS_REPORT_SQL))
    spark.sql("DROP TABLE ratings_job_test")
    assert os.listdir(src)


def test_cast_columns(spark):
    df = spark.createDataFrame([("1.5", "x"), ("NA", "2")], "a string, b string")
    assert [tuple(r) for r in cast_columns(df, "double").collect()] == [(1.5, None), (None, 2.0)]
