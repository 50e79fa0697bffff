"""Gradient descent on sparse samples against the fit on dense ones."""

from __future__ import annotations

import numpy as np
import pytest

from rivulet.models.linear import fit_linear_gd, parse_libsvm
from rivulet.models.wide_linear import fit_wide_gd, parse_sparse, wide_error


@pytest.mark.parametrize("reg", ["none", "l1", "l2"])
def test_equals_the_dense_fit(spark, sf_small, reg):
    lines = spark.read.parquet(f"{sf_small}/svm_lines.parquet").repartition(5)
    dense = fit_linear_gd(parse_libsvm(lines, 8), 8, 4, reg=reg)
    samples = parse_sparse(lines).persist()
    assert np.allclose(fit_wide_gd(samples, 8, 4, reg=reg), dense, rtol=1e-9, atol=1e-12)
    labels = np.array([r[0] for r in samples.select("label").collect()])
    rows, mse, _ = wide_error(samples, np.zeros(8)).first()
    assert rows == len(labels) and mse == pytest.approx(np.mean(labels ** 2))


def test_odd_lines(spark):
    lines = spark.createDataFrame([("1 2:3 x:4 0:5 3:y",), ("",), (None,), ("2",)], "value string")
    got = [tuple(r) for r in parse_sparse(lines).collect()]
    assert got[0] == (1.0, [2], [3.0]) and got[3] == (2.0, [], [])
    assert np.allclose(fit_wide_gd(parse_sparse(lines), 3, 1, reg="none"), [0, 1.5, 0])
    assert not fit_wide_gd(parse_sparse(lines.limit(0)), 3, 2).any()
