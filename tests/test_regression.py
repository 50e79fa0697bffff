from __future__ import annotations

import os

import numpy as np
import pyarrow.parquet as pq

from rivulet.models.linear import fit_linear_gd


def _samples_np(sf):
    xs, ys = [], []
    for line in pq.read_table(os.path.join(sf, "svm_lines.parquet")).column("value").to_pylist():
        parts = line.split()
        x = np.zeros(8)
        for p in parts[1:]:
            k, v = p.split(":")
            x[int(k) - 1] = float(v)
        xs.append(x)
        ys.append(float(parts[0]))
    return np.array(xs), np.array(ys)


def _gd_numpy(x, y, iters, step, reg, lam):
    w = np.zeros(x.shape[1])
    for t in range(1, iters + 1):
        g = x.T @ (x @ w - y) / len(y)
        eta = step / np.sqrt(t)
        if reg == "l2":
            new = w * (1 - eta * lam) - eta * g
        else:
            new = w - eta * g
            if reg == "l1":
                new = np.sign(new) * np.maximum(np.abs(new) - eta * lam, 0)
        delta = np.linalg.norm(new - w)
        w = new
        if delta < 0.001 * max(np.linalg.norm(w), 1):
            break
    return w


def test_gradient_descent_small_case(spark):
    # Three steps of size 1 on four rows; weights match the update rules exactly.
    rows = [(1.0, [1.0, 0.0]), (2.0, [0.0, 1.0]), (3.0, [1.0, 1.0]), (1.5, [0.5, 0.5])]
    df = spark.createDataFrame(rows, "label double, features array<double>")
    exp = {"none": (1.228776, 1.700475), "l1": (1.217617, 1.689316), "l2": (1.217845, 1.685833)}
    for reg, w in exp.items():
        got = fit_linear_gd(df, 2, iterations=3, step=1.0, reg=reg, reg_param=0.01)
        assert np.allclose(got, w, atol=1e-6)


def test_gradient_descent_matches_mllib(spark):
    from pyspark.mllib.linalg import Vectors
    from pyspark.mllib.regression import LabeledPoint, LinearRegressionWithSGD
    rows = [(1.0, [1.0, 0.0]), (2.0, [0.0, 1.0]), (3.0, [1.0, 1.0]), (1.5, [0.5, 0.5])]
    rdd = spark.sparkContext.parallelize([LabeledPoint(y, Vectors.dense(x)) for y, x in rows])
    ref = LinearRegressionWithSGD.train(rdd, iterations=3, step=1.0, regType="l2", regParam=0.01,
                                        miniBatchFraction=1.0, intercept=False)
    df = spark.createDataFrame(rows, "label double, features array<double>")
    got = fit_linear_gd(df, 2, iterations=3, step=1.0, reg="l2", reg_param=0.01)
    assert np.allclose(got, ref.weights.toArray(), atol=1e-9)
