"""The factorization with users in a table, on made-up ratings."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rivulet.models.user_factors import GenreParameters, _equations, fit_user_factors, predict_ratings

GENRES, SCHEMA = 6, "userid string, genre_indexes array<int>, rating double"


@pytest.fixture(scope="module")
def ratings():
    """Tastes by user and genre plus noise; one user gives a third of all ratings."""
    rng = np.random.default_rng(4)
    users, genres = rng.normal(size=(40, 2)), rng.normal(size=(GENRES, 2))
    rows = []
    for i in range(6000):
        u = 0 if i % 3 == 0 else int(rng.integers(40))
        held = sorted(rng.choice(GENRES, rng.integers(1, 4), replace=False).tolist())
        rows.append((f"u{u}", held, float(3 + users[u] @ genres[held].sum(0) + rng.normal(0, 0.2))))
    return rows


def error(rows) -> float:
    return rows.agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2)))).first()[0]


def plain(model, users, user, held):
    p, own = model.genres, users.get(user, [0.0] * model.genres.weights.shape[1])
    x = [(own[0], np.array(own[1:]))] + [(p.weights[g, 0], p.weights[g, 1:]) for g in set(held or [])]
    return p.bias + sum(w for w, _ in x) + sum(a @ b for i, (_, a) in enumerate(x) for _, b in x[:i])


def test_learns_tastes_and_resumes(spark, ratings, tmp_dir):
    train = spark.createDataFrame(ratings[:5000], SCHEMA).repartition(3)
    test = spark.createDataFrame(ratings[5000:] + [("new", [1], 3.0), (None, None, 3.0)], SCHEMA)
    model = fit_user_factors(train, GENRES, factors=3, user_penalty=0.1, factor_penalty=0.1, model_root=tmp_dir)
    predicted = predict_ratings(test, model)
    spread = float(np.std([r[2] for r in ratings]))
    assert error(predicted) < 0.3 * spread
    users = {r.user: r.params for r in model.users.collect()}
    assert len(users) == 40
    for r in predicted.collect()[::50] + predicted.where("userid is null or userid = 'new'").collect():
        assert r.prediction == pytest.approx(plain(model, users, r.userid, r.genre_indexes))
    again = fit_user_factors(train, GENRES, factors=3, steps=0, user_penalty=0.1, factor_penalty=0.1,
                             model_root=tmp_dir)
    assert np.allclose(again.genres.weights, model.genres.weights)
    assert error(predict_ratings(test, again)) == pytest.approx(error(predicted))


def test_rows_without_user_or_rating(spark):
    rows = spark.createDataFrame([(None, [0], 1.0), ("a", [0], None)], SCHEMA)
    model = fit_user_factors(rows, 1, factors=2, steps=1)
    assert model.users.count() == 0 and np.isfinite(model.genres.weights).all()


def test_work_of_a_rating_does_not_grow_with_the_vocabulary():
    def peak(genres: int) -> int:
        rng = np.random.default_rng(1)
        seen = [[{"genres": [int(g)], "n": 1.0, "total": 3.0} for g in rng.integers(0, genres, 10)] for _ in range(1500)]
        kind = pa.list_(pa.struct([("genres", pa.list_(pa.int32())), ("n", pa.float64()), ("total", pa.float64())]))
        batch = pa.RecordBatch.from_arrays([pa.array(range(1500)), pa.array(seen, kind)], names=["user", "seen"])
        p = GenreParameters(3.0, rng.normal(size=(genres, 11)))
        tracemalloc.start()
        list(_equations(p, np.ones(11))(iter([batch])))
        top = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return top

    assert peak(60) < 2.5 * peak(10)
