"""Approximate nearest neighbours by collision counting.

Every random line (one Gaussian projection) keeps the vectors of a block in
projected order.  A query opens a window around its own projection on each
line; a vector that lies in enough of the windows is compared exactly.  Windows
widen step by step, which is the same as hashing again with wider buckets,
until the best candidates are closer than the windows' radius: anything as
close would have collided by then.

Vectors and queries are cut into blocks, so each task's memory is bounded, and
only a query's best candidates of each block leave the task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.common import saved


class CollisionIndex:
    """Sorted projections of vectors, all of length 1.

    ``width`` is half a window at radius 1, in standard deviations of the
    projected distance; ``share`` is the part of the lines on which a vector
    must collide.  At distance ``r`` and radius ``r`` a line collides with
    probability 0.87, and 70 % of 48 lines do in all but 1 of 1,000 cases.
    """

    def __init__(self, unit: np.ndarray, lines: int = 48, width: float = 1.5, share: float = 0.7,
                 seed: int = 0):
        self.unit, self.width, self.enough = unit, width, int(np.ceil(share * lines))
        self.normals = np.random.default_rng(seed).normal(size=(unit.shape[1], lines))
        places = unit @ self.normals
        self.order = np.argsort(places, axis=0).T.copy()
        self.places = np.take_along_axis(places, self.order.T, 0).T.copy()

    def candidates(self, query: np.ndarray, k: int, radius: float = 0.2,
                   growth: float = 1.3) -> np.ndarray:
        """Rows that hold the ``k`` nearest to a unit vector, and others."""
        at = query @ self.normals
        count = np.zeros(len(self.unit), "i4")
        low = np.array([np.searchsorted(p, a) for p, a in zip(self.places, at)])
        high = low.copy()
        while True:
            reach = self.width * radius
            new = []
            for i, (order, places) in enumerate(zip(self.order, self.places)):
                a, b = np.searchsorted(places, (at[i] - reach, at[i] + reach))
                new += [order[a:low[i]], order[high[i]:b]]
                low[i], high[i] = min(a, low[i]), max(b, high[i])
            count += np.bincount(np.concatenate(new), minlength=len(count)).astype("i4")
            found = np.flatnonzero(count >= self.enough)
            if radius > 2 or len(found) == len(count):  # no two unit vectors are farther apart
                return found
            if len(found) >= k:
                nearest = np.partition(self.unit[found] @ query, len(found) - k)[len(found) - k]
                if 2 - 2 * nearest <= radius * radius:
                    return found
            radius *= growth


def _search(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    def matrix(table: pa.Table) -> np.ndarray:
        values = table.column("v").combine_chunks()
        return np.asarray(values.flatten(), "f8").reshape(len(table), -1)

    out = {"query_id": [], "vec_id": [], "score": []}
    if len(queries) and len(vectors):
        x, q = matrix(vectors), matrix(queries)
        ids, names = vectors.column("vec_id").to_numpy(), queries.column("vec_id").to_numpy()
        norms = np.sqrt((x * x).sum(axis=1))
        index = CollisionIndex(x / norms[:, None])
        for name, v in zip(names, q):
            norm = np.sqrt((v * v).sum())
            rows = index.candidates(v / norm, k + 1)
            rows = rows[ids[rows] != name]
            score = (x[rows] * v).sum(axis=1) / (norms[rows] * norm)
            best = np.lexsort((ids[rows], -score))[:k]
            out["query_id"] += [name] * len(best)
            out["vec_id"] += ids[rows][best].tolist()
            out["score"] += score[best].tolist()
    return pa.table({"query_id": pa.array(out["query_id"], pa.int64()),
                     "vec_id": pa.array(out["vec_id"], pa.int64()),
                     "score": pa.array(out["score"], pa.float64())})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, vec_id: str = "vec_id",
            embedding: str = "embedding", block: int = 20_000, query_block: int = 2_000) -> DataFrame:
    """The ``k`` vectors with the largest cosine to each query, other than itself.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller id.  Both inputs have an id and an array of numbers; all usable
    vectors have the same length.  Vectors that are null, zero or hold a null,
    NaN or infinite component take no part.  Each ``block`` of vectors is
    searched for each ``query_block`` of queries in one task.
    """
    def usable(df: DataFrame, name: str) -> DataFrame:
        v = F.transform(embedding, lambda x: x.cast("double"))
        fine = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return saved(df.select(F.col(vec_id).cast("long").alias("vec_id"), v.alias("v"))
                     .where(F.col("vec_id").isNotNull() & fine & F.exists("v", lambda x: x != 0)), name)

    def blocks(df: DataFrame, size: int) -> int:
        return max(1, -(-df.count() // size))

    rows, asked = usable(vectors, "vectors"), usable(queries, "queries")
    n, m = blocks(rows, block), blocks(asked, query_block)
    place = F.xxhash64("vec_id")
    left = asked.withColumns({"j": F.pmod(place, F.lit(m)),
                              "i": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))})
    right = rows.withColumns({"i": F.pmod(place, F.lit(n)),
                              "j": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long")))})
    found = left.groupBy("i", "j").cogroup(right.groupBy("i", "j")).applyInArrow(
        lambda a, b: _search(a, b, k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
