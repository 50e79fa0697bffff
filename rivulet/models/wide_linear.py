"""Gradient descent for samples with very many features, few of them set in each row.

The steps and the stopping rule are those of :mod:`rivulet.models.linear`.  Every step
reads the samples once: each task adds up its own gradient, and the gradients are added
in two stages, cut into stretches of features.  A task and Spark's driver each hold a few
vectors of one number per feature, never a matrix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.models.linear import steps_down, train_test_split

_STRETCH, _SPREAD = 8192, 64


def parse_sparse(lines: DataFrame, column: str = "value") -> DataFrame:
    """``label, indexes, values`` from ``label idx:val ...`` text; indexes count from 1.

    Entries without a whole-number index of at least 1 or without a numeric value are left out.
    """
    tokens = F.array_remove(F.split(F.trim(F.col(column)), "[ \\t]+", -1), "")
    pairs = F.transform(tokens, lambda t: F.struct(
        F.regexp_extract(t, "^([0-9]+):", 1).try_cast("int").alias("k"),
        F.substring_index(t, ":", -1).try_cast("double").alias("v")))
    known = F.filter(pairs, lambda p: (p["k"] > 0) & p["v"].isNotNull())
    return (lines.select(F.try_element_at(tokens, F.lit(1)).try_cast("double").alias("label"), known.alias("known"))
            .select("label", F.col("known.k").alias("indexes"), F.col("known.v").alias("values")))


def _errors(batch: pa.RecordBatch, weights: np.ndarray):
    """Entries of a batch as ``row, feature, value``, and each row's prediction error."""
    row = np.repeat(np.arange(batch.num_rows), batch.column("indexes").value_lengths().to_numpy())
    feature = batch.column("indexes").flatten().to_numpy() - 1
    value = batch.column("values").flatten().to_numpy()
    inside = feature < len(weights)
    row, feature, value = row[inside], feature[inside], value[inside]
    predicted = np.bincount(row, value * weights[feature], batch.num_rows)
    return row, feature, value, predicted - batch.column("label").to_numpy()


def _gradient(df: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Mean over all rows of error times features."""
    sent = df.sparkSession.sparkContext.broadcast(weights)
    d = len(weights)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(d), 0
        for batch in batches:
            row, feature, value, error = _errors(batch, sent.value)
            np.add.at(total, feature, value * error[row])
            n += batch.num_rows
        part = TaskContext.get().partitionId() % _SPREAD
        if n:
            yield pa.RecordBatch.from_pydict({"i": pa.array([-1], "i4"), "part": pa.array([part], "i4"),
                                              "sums": [[float(n)]]})
        for i in range(0, d, _STRETCH):
            if total[i:i + _STRETCH].any():
                yield pa.RecordBatch.from_pydict({"i": pa.array([i], "i4"), "part": pa.array([part], "i4"),
                                                  "sums": [total[i:i + _STRETCH]]})

    def added(rows: pa.Table) -> pa.Table:
        sums = np.asarray(rows.column("sums").combine_chunks().flatten()).reshape(len(rows), -1)
        return pa.table({"i": rows.column("i")[:1], "part": rows.column("part")[:1],
                         "sums": pa.array([sums.sum(axis=0)])})

    schema = "i int, part int, sums array<double>"
    parts = (df.mapInArrow(partial, schema).groupBy("i", "part").applyInArrow(added, schema)
             .groupBy("i").applyInArrow(added, schema).collect())
    sent.unpersist()
    total, n = np.zeros(d), 0.0
    for r in parts:
        if r["i"] < 0:
            n = r["sums"][0]
        else:
            total[r["i"]:r["i"] + len(r["sums"])] = r["sums"]
    return total / max(n, 1.0)


def fit_wide_gd(df: DataFrame, num_features: int, iterations: int = 100, step: float = 1.0,
                reg: str = "l2", reg_param: float = 0.01) -> np.ndarray:
    """Weights for ``label, indexes, values``; rows without a label are left out.

    Persist ``df`` or read it from a table, as every step reads it again.
    """
    known = df.where("label IS NOT NULL").select("label", "indexes", "values")
    return steps_down(lambda w: _gradient(known, w), num_features, iterations, step, reg, reg_param)


def wide_error(df: DataFrame, weights: np.ndarray) -> DataFrame:
    """``rows, mse, rmse`` of the predictions for labelled rows."""
    sent = df.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"error": _errors(batch, sent.value)[3]})

    errors = df.where("label IS NOT NULL").select("label", "indexes", "values").mapInArrow(run, "error double")
    return errors.agg(F.count("*").alias("rows"), F.avg(F.col("error") * F.col("error")).alias("mse")).withColumn(
        "rmse", F.sqrt("mse"))


def train_and_evaluate_wide(df: DataFrame, num_features: int, iterations: int = 100, step: float = 1.0,
                            reg: str = "l2", reg_param: float = 0.01, seed: int = 42) -> DataFrame:
    """Split 80/20, fit, and return ``train_rows, test_rows, mse, rmse`` of the test part."""
    df = df.persist()
    train, test = train_test_split(df, (0.8, 0.2), seed)
    train = train.persist()
    weights = fit_wide_gd(train, num_features, iterations, step, reg, reg_param)
    found = wide_error(test, weights).first()
    row = (train.count(), *found)
    train.unpersist()
    df.unpersist()
    return df.sparkSession.createDataFrame([row], "train_rows BIGINT, test_rows BIGINT, mse DOUBLE, rmse DOUBLE")
