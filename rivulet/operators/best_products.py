"""The items with the greatest product of factors for each user, searched block by block."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.windows import dense_index
from rivulet.workspace import scratch_path

_BLOCK = 1024


def _search(ids: np.ndarray, scores: np.ndarray, factors: np.ndarray, k: int):
    """Merge the best of these items into each user's list ``best`` of at most ``k``.

    Items stand in order of falling score.  Those with equal factors form a group, in which
    a user prefers them in that order.  So a user's best items are found from the first
    unseen item of each group, and only groups whose first one is good enough are entered.
    A block of groups is skipped for the users whose ``k``-th value lies above the greatest
    score and the longest factors in it.
    """
    shared, leader, group = np.unique(factors, axis=0, return_index=True, return_inverse=True)
    by_score = np.argsort(leader)
    shared, group = shared[by_score], np.argsort(by_score)[group]
    order = np.argsort(group, kind="stable")
    ids, scores, group = ids[order], scores[order], group[order]
    starts = np.searchsorted(group, np.arange(len(shared) + 1))
    by_id = np.argsort(ids)
    lengths = np.sqrt(np.sum(shared * shared, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, _BLOCK):
                yield merged(whole.slice(first, _BLOCK))

    def merged(batch: pa.RecordBatch) -> pa.RecordBatch:
        n = batch.num_rows
        own = batch.column("params").flatten().to_numpy().reshape(n, -1)
        length = np.sqrt(np.sum(own[:, 1:] ** 2, 1))
        items, values = np.full((n, k), np.iinfo("i8").max), np.full((n, k), -np.inf)
        best = batch.column("best")
        row, at = _positions(best.value_lengths().to_numpy())
        value, item = best.flatten().flatten()
        items[row, at], values[row, at] = item.to_numpy(), value.to_numpy()
        seen = batch.column("seen")
        who = np.repeat(np.arange(n), seen.value_lengths().to_numpy())
        held = seen.flatten().to_numpy()
        place = by_id[np.minimum(np.searchsorted(ids, held, sorter=by_id), len(ids) - 1)]
        known = ids[place] == held
        order = np.argsort(place[known], kind="stable")
        who, place = who[known][order], place[known][order]
        for a in range(0, len(shared), _BLOCK):
            b = min(a + _BLOCK, len(shared))
            # A little above the true bound, as sums of floating-point numbers may round up.
            bound = own[:, 0] + scores[starts[a]] + length * lengths[a:b].max() * (1 + 1e-9) + 1e-9
            open_ = np.flatnonzero(bound >= values[:, -1])
            if not len(open_):
                continue
            number = np.full(n, -1)
            number[open_] = np.arange(len(open_))
            x, y = np.searchsorted(place, [starts[a], starts[b]])
            user = number[who[x:y]]
            taken = np.unique(user[user >= 0] * len(ids) + place[x:y][user >= 0])
            user, spot = np.divmod(taken, len(ids))
            cell = user * (b - a) + group[spot] - a
            leading = spot - starts[group[spot]] == np.arange(len(cell)) - np.searchsorted(cell, cell)
            shape = len(open_), b - a
            many, lead = (np.bincount(c, minlength=shape[0] * shape[1]).reshape(shape)
                          for c in (cell, cell[leading]))

            next_ = starts[a:b] + lead
            left = starts[a + 1:b + 1] - next_
            product = own[open_, 1:] @ shared[a:b].T
            found = own[open_, :1] + scores[np.minimum(next_, len(ids) - 1)] + product
            found[left == 0] = -np.inf
            least = values[open_, -1]
            if b - a >= k:
                least = np.maximum(least, np.partition(found, b - a - k, axis=1)[:, b - a - k])
            enter = np.nonzero((left > 0) & (found >= least[:, None]))
            pair, depth = _positions(np.minimum(left[enter], k + many[enter] - lead[enter]))
            user, spot = enter[0][pair], next_[enter][pair] + depth
            value = own[open_[user], 0] + scores[spot] + product[enter][pair]
            new = (value >= least[user]) & ~np.isin(user * len(ids) + spot, taken)

            user = np.concatenate([np.repeat(np.arange(len(open_)), k), user[new]])
            value = np.concatenate([values[open_].ravel(), value[new]])
            item = np.concatenate([items[open_].ravel(), ids[spot[new]]])
            order = np.lexsort((item, -value, user))
            row, at = _positions(np.bincount(user))
            order, row, at = (v[at < k] for v in (order, row, at))
            values[open_[row], at], items[open_[row], at] = value[order], item[order]
        real = values > -np.inf
        lists = pa.ListArray.from_arrays(
            pa.array(np.append(0, np.cumsum(real.sum(1))).astype("i4")),
            pa.StructArray.from_arrays([pa.array(values[real]), pa.array(items[real])], names=["value", "item"]))
        return pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("user", "params", "seen")), lists],
                                          names=["user", "params", "seen", "best"])

    return run


def _positions(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For lists of these sizes end to end: each element's list, and its position there."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def best_products(users: DataFrame, items: DataFrame, k: int = 10, at_once: int = 200_000) -> DataFrame:
    """``user, rank, item, value``: each user's ``k`` best items that they haven't seen.

    ``users`` has ``user``, ``params`` (an offset, then factors) and ``seen`` (items);
    ``items`` has ``item``, ``score`` and ``factors``.  The value of a pair is offset +
    score + product of factors; ties go to the smaller item.  A pass over the users
    takes in ``at_once`` items, the highest scores first, which is what tasks hold.
    """
    kind = users.schema["user"].dataType.simpleString()
    empty = "array<struct<value:double,item:bigint>>"
    found = users.select("user", "params", "seen", F.array().cast(empty).alias("best"))
    ranked = dense_index(items.select((-F.col("score")).alias("low"), "item", "factors"), ["low", "item"], "place")
    ranked = ranked.withColumn("part", F.floor(F.col("place") / at_once))
    last = ranked.agg(F.max("part")).first()[0]
    for part in range(0 if last is None else last + 1):
        rows = ranked.where(F.col("part") == part).orderBy("place").select("item", "low", "factors").toPandas()
        found = found.mapInArrow(
            _search(rows["item"].to_numpy(), -rows["low"].to_numpy(), np.stack(rows["factors"]), k),
            f"user {kind}, params array<double>, seen array<bigint>, best {empty}")
        path = scratch_path(users.sparkSession, "best-items")
        found.write.parquet(path)
        found = users.sparkSession.read.parquet(path)
    return found.select("user", F.posexplode("best").alias("rank", "b")).select(
        "user", (F.col("rank") + 1).alias("rank"), "b.item", "b.value")
