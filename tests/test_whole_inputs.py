"""Jobs keep every row: wide models, odd field contents, failing scripts, reordered columns."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.models.linear import fit_linear_gd, train_test_split
from rivulet.plans.latency import read_settings
from rivulet.sinks.tables import overwrite_table
from rivulet.sources.files import read_delimited


@pytest.mark.parametrize("width", [8, 100, 2_000])
def test_gradient_descent_at_any_width(spark, width):
    rng = np.random.default_rng(width)
    x = rng.normal(size=(60, width)) / np.sqrt(width)
    y = x @ rng.normal(size=width)
    rows = spark.createDataFrame([(float(b), a.tolist()) for a, b in zip(x, y)],
                                 "label double, features array<double>").repartition(3)
    expected = np.zeros(width)
    for t in range(1, 6):
        expected -= x.T @ (x @ expected - y) / len(y) / np.sqrt(t)
    assert fit_linear_gd(rows, width, iterations=5, reg="none") == pytest.approx(expected, abs=1e-9)


def test_split_ignores_partitioning_and_splits_repeats(spark):
    rows = spark.range(300).select((F.col("id") % 3).alias("k"), F.lit("x").alias("v"))
    parts = [sorted(r.k for r in train_test_split(rows.repartition(n))[1].collect()) for n in (1, 4, 8)]
    assert parts[0] == parts[1] == parts[2] and 30 < len(parts[0]) < 90


def test_long_settings_and_carriage_returns(spark, tmp_dir):
    with open(f"{tmp_dir}/settings", "w") as f:
        f.writelines(f"k{i}=v\n" for i in range(10_050))
    assert len(read_settings(spark, f"{tmp_dir}/settings")) == 10_050
    with open(f"{tmp_dir}/log", "w", newline="") as f:
        f.write("u1\ta\rb\nu2\tc\n")
    got = read_delimited(spark, f"{tmp_dir}/log", "user string, query string").collect()
    assert [tuple(r) for r in got] == [("u1", "a\rb"), ("u2", "c")]


def test_overwrite_matches_columns_by_name(spark, tmp_dir):
    rows = spark.createDataFrame([(1, 2)], "a int, b int")
    overwrite_table(rows, "reordered", f"{tmp_dir}/t")
    overwrite_table(rows.select("b", "a"), "reordered")
    assert tuple(spark.table("reordered").select("a", "b").first()) == (1, 2)
    spark.sql("DROP TABLE reordered")
