"""Film recommendations against a search of all pairs."""

from __future__ import annotations

import time
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from rivulet.operators.best_products import _search, best_products


@pytest.mark.parametrize("at_once", [700, 200_000])
def test_equals_a_search_of_all_pairs(spark, at_once):
    rng = np.random.default_rng(1)
    items, users = 2500, 60
    score, factors = np.round(rng.normal(size=items), 1), rng.integers(-2, 3, (items, 3)) / 4.0
    params = rng.integers(-4, 5, (users, 4)) / 4.0  # exact sums, so that ties are real
    seen = [sorted(rng.choice(items, 0 if u == 1 else items - 3 if u == 2 else 50 * (u % 9), replace=False).tolist())
            for u in range(users)]
    got = defaultdict(list)
    for r in best_products(
            spark.createDataFrame([(u, params[u].tolist(), seen[u] + [10**9]) for u in range(users)],
                                  "user long, params array<double>, seen array<long>"),
            spark.createDataFrame([(i, float(score[i]), factors[i].tolist()) for i in range(items)],
                                  "item long, score double, factors array<double>"), 5, at_once).collect():
        got[r.user].append((r.rank, r.item, r.value))
    for u in range(users):
        value = params[u, 0] + score + factors @ params[u, 1:]
        best = sorted((-value[i], i) for i in set(range(items)) - set(seen[u]))[:5]
        assert [(n, i) for n, i, _ in sorted(got[u])] == [(n + 1, i) for n, (_, i) in enumerate(best)]
        assert [v for *_, v in sorted(got[u])] == pytest.approx([-v for v, _ in best])


def test_items_with_equal_factors_are_searched_together():
    rng = np.random.default_rng(1)
    factors = rng.normal(size=(5, 3))[rng.integers(0, 5, 200_000)]
    users = pa.RecordBatch.from_pydict({
        "user": np.arange(1024), "params": list(rng.normal(size=(1024, 4))), "seen": [[7]] * 1024,
        "best": pa.array([[]] * 1024, pa.list_(pa.struct([("value", pa.float64()), ("item", pa.int64())])))})
    start = time.process_time()
    found, = _search(np.arange(200_000), np.linspace(0.001, 0, 200_000), factors, 10)(iter([users]))
    assert time.process_time() - start < 6
    assert set(found["best"].value_lengths().to_pylist()) == {10}
