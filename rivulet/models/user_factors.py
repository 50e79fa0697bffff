r"""Second-order factorization of ratings by user and film genres, with users in a table.

The features of a rating are a one-hot user and the film's multi-hot genres ``G``, so

    ŷ = b + a_u + Σ_G w_g + v_u·s + ½ (|s|² - Σ_G |v_g|²),   s = Σ_G v_g

With the genres' parameters given, the best ``a_u, v_u`` of a user solve a small
least-squares problem over the user's own ratings.  So the parameters of a million users
never meet: a pass over the table solves each user where the user's row lies, and
adds up the equations of one Gauss-Newton step for the genres, whose number is that
of the vocabulary.  Only those sums reach Spark's driver.

Ratings that share user and genres count as one weighted observation.  A user thus has
at most as many of them as there are different genre lists, however many ratings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.models.persistence import _versions, load_latest, save_parameters
from rivulet.workspace import scratch_path


@dataclass
class GenreParameters:
    bias: float
    weights: np.ndarray  # (genres, 1 + factors): w_g, then v_g


@dataclass
class FactorModel:
    genres: GenreParameters
    users: DataFrame  # user, params array<double>: a_u, then v_u


def observations(rows: DataFrame, user: str, genres: str, rating: str) -> DataFrame:
    """``user, seen``: each user's genre lists with the number and the sum of their ratings."""
    known = rows.where(F.col(user).isNotNull() & F.col(rating).isNotNull())
    return (known.groupBy(F.col(user).alias("user"), F.array_distinct(F.coalesce(
                genres, F.array().cast("array<int>"))).alias("genres"))
            .agg(F.count("*").cast("double").alias("n"), F.sum(F.col(rating).cast("double")).alias("total"))
            .groupBy("user").agg(F.collect_list(F.struct("genres", "n", "total")).alias("seen")))


def _hot(lists: pa.ListArray, size: int) -> np.ndarray:
    out = np.zeros((len(lists), size))
    out[np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()] = 1.0
    return out


def _without_user(hot: np.ndarray, p: GenreParameters) -> tuple[np.ndarray, np.ndarray]:
    """What the genres alone predict, and the sum ``s`` of their factors."""
    v = p.weights[:, 1:]
    s = hot @ v
    return p.bias + hot @ p.weights[:, 0] + (np.sum(s * s, 1) - hot @ np.sum(v * v, 1)) / 2, s


def genre_effects(genres: pa.ListArray, p: GenreParameters) -> tuple[np.ndarray, np.ndarray]:
    """For lists of different genres: what they predict for anyone, and the factors a user's are applied to."""
    return _without_user(_hot(genres, len(p.weights)), p)


def _solve_users(x: np.ndarray, n: np.ndarray, target: np.ndarray, starts: np.ndarray,
                 penalty: np.ndarray) -> np.ndarray:
    """Ridge regression for each user; ``starts`` are the users' first observations."""
    left = np.add.reduceat(n[:, None, None] * x[:, :, None] * x[:, None, :], starts)
    right = np.add.reduceat((n * target)[:, None] * x, starts)
    return np.linalg.solve(left + np.diag(penalty), right[:, :, None])[:, :, 0]


def _pieces(batches: Iterator[pa.RecordBatch], most: int = 20_000) -> Iterator[pa.RecordBatch]:
    """Whole users with about ``most`` observations together."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sums = np.cumsum(batch.column("seen").value_lengths().to_numpy())
        cuts = np.searchsorted(sums, np.arange(most, sums[-1], most)) + 1
        edges = np.unique([0, *cuts, batch.num_rows])
        yield from (batch.slice(a, b - a) for a, b in zip(edges, edges[1:]))


def _fit_piece(batch: pa.RecordBatch, p: GenreParameters, penalty: np.ndarray):
    seen = batch.column("seen")
    sizes = seen.value_lengths().to_numpy()
    lists, n, total = seen.flatten().flatten()
    hot, n = _hot(lists, len(p.weights)), n.to_numpy()
    y = total.to_numpy() / n
    base, s = _without_user(hot, p)
    x = np.column_stack([np.ones(len(s)), s])
    users = _solve_users(x, n, y - base, np.cumsum(sizes) - sizes, penalty)
    own = np.repeat(users, sizes, axis=0)
    return users, own, hot, n, y - base - np.sum(x * own, 1), s


def _list_sums(hot: np.ndarray, values: np.ndarray) -> Iterator[tuple[bytes, np.ndarray]]:
    """The sum of ``values`` over each different row of ``hot``, which is named by its bits."""
    bits = np.packbits(hot.astype(bool), axis=1)
    names, which = np.unique(bits.view(f"V{bits.shape[1]}").ravel(), return_inverse=True)
    order = np.argsort(which, kind="stable")
    sums = np.add.reduceat(values[order], np.searchsorted(which[order], np.arange(len(names))))
    return zip((name.tobytes() for name in names), sums)


def _equations(p: GenreParameters, penalty: np.ndarray):
    """Sums of one Gauss-Newton step for bias and genres, by position.

    With the genres of an observation given, its slopes are linear in ``(1, v_u)``.  So the
    products of these few numbers are added up for each genre list, and only their sums
    are spread over the equations of the list's genres.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        genres, width = p.weights.shape
        size = 1 + p.weights.size
        left, right = np.zeros((size, size)), np.zeros(size)
        lists: dict[bytes, np.ndarray] = {}
        for batch in _pieces(batches):
            _, own, hot, n, error, _ = _fit_piece(batch, p, penalty)
            z = np.column_stack([np.ones(len(n)), own[:, 1:]])
            products = (z * n[:, None])[:, :, None] * np.column_stack([z, error])[:, None, :]
            for name, sums in _list_sums(hot, products.reshape(len(n), -1)):
                lists[name] = lists[name] + sums if name in lists else sums
        for name, sums in lists.items():
            listed = np.flatnonzero(np.unpackbits(np.frombuffer(name, "u1"), count=genres))
            v = p.weights[listed, 1:]
            slope = np.tile(np.eye(width), (len(listed), 1, 1))
            slope[:, 1:, 0] = v.sum(0) - v
            slope = np.concatenate([np.eye(1, width), slope.reshape(-1, width)])
            at = np.append(0, (1 + listed[:, None] * width + np.arange(width)).ravel())
            sums = sums.reshape(width, width + 1)
            left[np.ix_(at, at)] += slope @ sums[:, :-1] @ slope.T
            right[at] += slope @ sums[:, -1]
        values = np.append(left.ravel(), right)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)],
                                         names=["at", "value"])

    return run


def fit_user_factors(rows: DataFrame, genres: int, factors: int = 10, steps: int = 8, seed: int = 0,
                     user_penalty: float = 5.0, factor_penalty: float = 5.0, model_root: str | None = None,
                     user: str = "userid", genre_indexes: str = "genre_indexes",
                     rating: str = "rating") -> FactorModel:
    """Fit to rows of a user, genre numbers below ``genres`` and a rating.

    Rows without user or rating are left out; null genres count as none.  With
    ``model_root`` the model is saved there, and fitting starts from the genres' newest
    saved parameters if there are any.  Users always get their parameters from ``rows``.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "observations")
    observations(rows, user, genre_indexes, rating).write.parquet(path)
    seen = spark.read.parquet(path)
    saved = f"{model_root}/genres" if model_root else None
    if saved and _versions(spark, saved):
        known = {r["genre"]: r["params"] for r in load_latest(spark, saved).collect()}
        p = GenreParameters(known.pop(-1)[0], np.zeros((genres, 1 + factors)))
        for genre, params in known.items():
            if genre < genres:
                p.weights[genre] = params
    else:
        totals = seen.select(F.explode("seen").alias("s")).agg(F.sum("s.total"), F.sum("s.n")).first()
        weights = np.random.default_rng(seed).normal(0.0, 0.3, (genres, 1 + factors))
        weights[:, 0] = 0.0
        p = GenreParameters(totals[0] / totals[1] if totals[1] else 0.0, weights)
    penalty = np.append(user_penalty, np.full(factors, factor_penalty))
    size = 1 + p.weights.size
    for _ in range(steps):
        sums = (seen.mapInArrow(_equations(p, penalty), "at long, value double")
                .groupBy("at").agg(F.sum("value").alias("value")).toPandas())  # fixed by the vocabulary
        values = np.zeros(size * size + size)
        values[sums["at"]] = sums["value"]
        ridge = np.append(1e-6, np.full(size - 1, factor_penalty))
        now = np.append(0.0, p.weights.ravel())
        step = np.linalg.solve(values[:size * size].reshape(size, size) + np.diag(ridge),
                               values[size * size:] - ridge * now)
        p = GenreParameters(p.bias + float(step[0]), p.weights + step[1:].reshape(p.weights.shape))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("user"), pa.array(_fit_piece(batch, p, penalty)[0].tolist(), pa.list_(pa.float64()))],
                names=["user", "params"])

    kind = seen.schema["user"].dataType.simpleString()
    users = seen.mapInArrow(run, f"user {kind}, params array<double>")
    root = model_root or scratch_path(spark, "factor-model")
    table = [(-1, [p.bias]), *((g, w.tolist()) for g, w in enumerate(p.weights))]
    save_parameters(spark.createDataFrame(table, "genre int, params array<double>"), f"{root}/genres")
    save_parameters(users, f"{root}/users")
    return FactorModel(p, load_latest(spark, f"{root}/users"))


def predict_ratings(rows: DataFrame, model: FactorModel, user: str = "userid",
            genre_indexes: str = "genre_indexes") -> DataFrame:
    """``rows`` with a ``prediction``; a user the model doesn't know gets what the genres say."""
    p = model.genres
    known = model.users.select(F.col("user").alias("_user"), F.col("params").alias("_params"))
    joined = rows.join(known, F.col(user) == F.col("_user"), "left").drop("_user").withColumn(
        "_params", F.coalesce("_params", F.array_repeat(F.lit(0.0), p.weights.shape[1]))).withColumn(
        "_genres", F.array_distinct(F.coalesce(genre_indexes, F.array().cast("array<int>"))))

    @F.arrow_udf("double")
    def predicted(genres: pa.Array, params: pa.Array) -> pa.Array:
        base, s = genre_effects(genres, p)
        own = params.flatten().to_numpy().reshape(len(params), -1)
        return pa.array(base + own[:, 0] + np.sum(s * own[:, 1:], 1))

    return joined.withColumn("prediction", predicted("_genres", "_params")).drop("_params", "_genres")
