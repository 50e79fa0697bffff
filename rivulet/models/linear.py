"""Linear regression on DataFrames: LIBSVM parsing, random splits, full-batch
gradient descent, scoring and error.

Gradient descent minimises ``½·mean((x·w − y)²)`` from ``w = 0`` with no
intercept or scaling.  At step ``t`` the full-batch gradient is
``g = Xᵀ(Xw − y)/n`` and the step ``η = step/√t``:

* no penalty: ``w ← w − ηg``
* L2: ``w ← w(1 − ηλ) − ηg``
* L1: the plain step, then each weight shrinks toward zero by ``ηλ``.

It stops after ``iterations`` steps, or after the first step whose change
``‖Δw‖`` is below ``0.001·max(‖w‖, 1)``.

The gradient is linear in ``w``: ``Xᵀ(Xw − y) = (XᵀX)w − Xᵀy``.  With few
features the job therefore reads the data once, computing ``XᵀX``, ``Xᵀy``
and ``n`` in one aggregate with partial aggregation, and runs the steps on
those ``d × d`` sums.  For many features, :mod:`rivulet.models.wide_linear` runs
one aggregate per step instead.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def parse_libsvm(lines: DataFrame, num_features: int, column: str = "value",
                 keep: Column | None = None) -> DataFrame:
    """``label DOUBLE, features ARRAY<DOUBLE>`` from ``label idx:val ...`` text.

    Indexes are 1-based; absent indexes hold 0.0.  ``keep`` adds a column.
    """
    tokens = F.array_remove(F.split(F.trim(F.col(column)), "[ \\t]+", -1), "")
    pairs = F.transform(F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0))),
                        lambda t: F.struct(F.substring_index(t, ":", 1).try_cast("int").alias("k"),
                                           F.substring_index(t, ":", -1).try_cast("double").alias("v")))
    m = F.map_from_entries(F.filter(pairs, lambda p: p["k"].isNotNull()))
    feats = F.transform(F.sequence(F.lit(1), F.lit(num_features)),
                        lambda i: F.coalesce(F.try_element_at(m, i), F.lit(0.0)))
    return lines.select(F.try_element_at(tokens, F.lit(1)).try_cast("double").alias("label"),
                        feats.alias("features"), *([] if keep is None else [keep]))


def train_test_split(df: DataFrame, weights=(0.8, 0.2), seed: int = 42,
                     key: list[str] | None = None) -> list[DataFrame]:
    """Random split; each row goes to exactly one part, reproducible for a seed.

    A row's part follows a seeded hash of its ``key`` columns, so the split is
    the same however the input is partitioned.  Without ``key`` the hash takes
    all columns and the number of the repeat, so equal rows are split
    independently of one another.
    """
    columns = df.columns
    if not key:
        row = F.xxhash64(*[F.col(c) for c in columns])
        repeats = Window.partitionBy("_row").orderBy("_row")
        df = df.withColumn("_row", row).withColumn("_repeat", F.row_number().over(repeats))
        key = ["_row", "_repeat"]
    total = float(sum(weights))
    u = (F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in key]), F.lit(1 << 30))
         / F.lit(float(1 << 30)))
    parts, low = [], 0.0
    for w in weights:
        high = low + w / total
        cond = (u >= F.lit(low)) & (u < F.lit(high)) if high < 1.0 else (u >= F.lit(low))
        parts.append(df.where(cond).select(*columns))
        low = high
    return parts


def dot(features: str, weights) -> Column:
    """``features · weights`` as a Column; the weights become literals."""
    products = F.zip_with(features, F.array(*[F.lit(float(w)) for w in weights]), lambda x, w: x * w)
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)


def _gram(df: DataFrame, d: int, features: str, label: str):
    """Row count, ``XᵀX`` and ``Xᵀy``: partial sums per task, added up by row of the matrix."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((d + 1, d)), 0
        for batch in batches:
            if batch.num_rows:
                x = np.asarray(batch.column(0).flatten(), "f8").reshape(-1, d)
                total[:d] += x.T @ x
                total[d] += np.asarray(batch.column(1), "f8") @ x
                n += batch.num_rows
        if n:
            yield pa.RecordBatch.from_pydict({"i": np.arange(d + 1, dtype="i4"), "n": np.full(d + 1, n),
                                              "sums": list(total)})

    def added(rows: pa.Table) -> pa.Table:
        sums = np.asarray(rows.column("sums").combine_chunks().flatten()).reshape(len(rows), d)
        return pa.table({"i": rows.column("i")[:1].cast(pa.int32()),
                         "n": pa.array([sum(rows.column("n").to_pylist())]),
                         "sums": pa.array([sums.sum(axis=0)])})

    schema = "i int, n long, sums array<double>"
    rows = (df.where(F.col(label).isNotNull()).select(features, label).mapInArrow(partial, schema)
            .groupBy("i").applyInArrow(added, schema).orderBy("i").collect())
    if not rows:
        return 0, np.zeros((d, d)), np.zeros(d)
    sums = np.array([r["sums"] for r in rows])
    return rows[0]["n"], sums[:d], sums[d]


def _step(w, g, eta, reg, lam):
    if reg == "l2":
        return w * (1 - eta * lam) - eta * g
    new = w - eta * g
    if reg == "l1":
        new = np.sign(new) * np.maximum(np.abs(new) - eta * lam, 0.0)
    return new


def fit_linear_gd(df: DataFrame, num_features: int, iterations: int = 100, step: float = 1.0,
                  reg: str = "l2", reg_param: float = 0.01, features: str = "features",
                  label: str = "label") -> np.ndarray:
    """Weights of least squares fitted by full-batch gradient descent (see module doc)."""
    return descend(*_gram(df, num_features, features, label), iterations, step, reg, reg_param)


def descend(n: int, xx: np.ndarray, xy: np.ndarray, iterations: int = 100, step: float = 1.0,
            reg: str = "l2", reg_param: float = 0.01) -> np.ndarray:
    """Gradient descent on ``n`` rows given by their sums ``XᵀX`` and ``Xᵀy``."""
    if n == 0:
        return np.zeros(len(xy))
    return steps_down(lambda w: (xx @ w - xy) / n, len(xy), iterations, step, reg, reg_param)


def steps_down(gradient: Callable[[np.ndarray], np.ndarray], d: int, iterations: int, step: float,
               reg: str, reg_param: float) -> np.ndarray:
    """Follow ``gradient`` from zero for ``iterations`` steps or until weights hardly change."""
    reg = (reg or "none").lower()
    w = np.zeros(d)
    for t in range(1, iterations + 1):
        eta = step / math.sqrt(t)
        new = _step(w, gradient(w), eta, reg, reg_param)
        delta = np.linalg.norm(new - w)
        w = new
        if delta < 0.001 * max(np.linalg.norm(w), 1.0):
            break
    return w


def compare_penalties(df: DataFrame, num_features: int, folds: int = 5, fold: str = "fold") -> DataFrame:
    """Cross-validated error and weights of the fits without, with L1 and with L2 penalty.

    ``df`` has ``label``, ``features`` and the number of each row's fold.  The
    sums of all folds but one are those of all rows less those of that fold,
    so each fold is read once however many fits there are.  ``best`` marks
    the smallest error, the first one if several are equal.
    """
    parts = [_gram(df.where(F.col(fold) == k), num_features, "features", "label") for k in range(folds)]
    total = [sum(p[i] for p in parts) for i in range(3)]
    fits = {}
    for reg in ("none", "l1", "l2"):
        fits[reg] = [descend(*(t - x for t, x in zip(total, p)), reg=reg) for p in parts]
    errors = []
    for weights in fits.values():
        own = F.get(F.array(*[F.array(*[F.lit(float(x)) for x in w]) for w in weights]), F.col(fold))
        predicted = F.aggregate(F.zip_with("features", own, lambda x, w: x * w), F.lit(0.0),
                                lambda a, x: a + x)
        errors.append(F.sqrt(F.avg(F.pow(predicted - F.col("label"), 2))))
    found = list(df.agg(*[e.alias(reg) for e, reg in zip(errors, fits)]).first())
    known = [e for e in found if e is not None]
    best = found.index(min(known)) if known else None
    return df.sparkSession.createDataFrame(
        [(reg, rmse, descend(*total, reg=reg).tolist(), i == best)
         for i, (reg, rmse) in enumerate(zip(fits, found))],
        "penalty STRING, rmse DOUBLE, weights ARRAY<DOUBLE>, best BOOLEAN")


def weights_frame(spark: SparkSession, w) -> DataFrame:
    """``feature INT (1-based), weight DOUBLE``."""
    return spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(w)],
                                 "feature INT, weight DOUBLE")


def predict(df: DataFrame, weights, features: str = "features", name: str = "prediction") -> DataFrame:
    """Rows with ``prediction = features · weights``, paired with their own label."""
    return df.withColumn(name, dot(features, weights))


def regression_error(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``rows, mse, rmse`` of predictions against labels."""
    mse = F.avg(F.pow(F.col(prediction) - F.col(label), 2))
    return df.agg(F.count(F.lit(1)).alias("rows"), mse.alias("mse")).withColumn(
        "rmse", F.sqrt("mse"))


def train_and_evaluate(df: DataFrame, num_features: int, num_partitions: int | None = None,
                       iterations: int = 100, step: float = 1.0, reg: str = "l2",
                       reg_param: float = 0.01, seed: int = 42) -> DataFrame:
    """Split 80/20, fit on the training part, report sizes and test error.

    Returns one row ``train_rows, test_rows, mse, rmse`` and prints the error.
    """
    if num_partitions:
        df = df.repartition(num_partitions)
    # Persisted so that both parts come from one evaluation of the input.
    df = df.persist()
    train, test = train_test_split(df, (0.8, 0.2), seed)
    w = fit_linear_gd(train, num_features, iterations, step, reg, reg_param)
    row = regression_error(predict(test, w)).collect()[0]
    train_rows = train.count()
    df.unpersist()
    print(f"training rows {train_rows}, test rows {row['rows']}, test RMSE {row['rmse']}")
    return df.sparkSession.createDataFrame(
        [(train_rows, row["rows"], row["mse"], row["rmse"])],
        "train_rows BIGINT, test_rows BIGINT, mse DOUBLE, rmse DOUBLE")
