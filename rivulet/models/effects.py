"""Separate the effects of two kinds of keys on a value, such as users and films on ratings.

A value is taken as mean + effect of its group + effect of its item.  The effects
minimise the squared errors plus ``penalty`` times the squared effects.  For given
item effects the best group effects are plain sums, so only the items' equations
are solved, by conjugate gradients.  Each step is two joins and two sums over the
distinct pairs; the effects stay in tables and the driver holds a few numbers.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.workspace import stored


def _shared(cells: DataFrame, amount: F.Column, penalty: float) -> DataFrame:
    """``item, taken``: the part of the items' sums that the group effects explain.

    ``amount`` is what a pair of group and item adds to its group's sum.
    """
    groups = cells.groupBy("group").agg((F.sum(amount) / (F.sum("n") + F.lit(penalty))).alias("effect"))
    return (cells.select("group", "item", "n").join(groups, "group")
            .groupBy("item").agg(F.sum(F.col("n") * F.col("effect")).alias("taken")))


def item_effects(rows: DataFrame, group: str, item: str, value: str, penalty: float = 5.0,
                 accuracy: float = 1e-5, max_steps: int = 500) -> DataFrame:
    """``item, n, mean, score`` for every item: rows, plain mean, and overall mean + effect.

    Rows with a null in one of the three columns are left out.  Scores are off by at
    most ``accuracy``; the job fails if ``max_steps`` steps don't reach it.
    """
    known = rows.select(F.col(group).alias("group"), F.col(item).alias("item"),
                        F.col(value).cast("double").alias("value")).dropna()
    cells = stored(known.groupBy("group", "item").agg(F.count("*").alias("n"), F.sum("value").alias("sum")),
                   "effect-cells")
    mean = cells.agg(F.sum("sum") / F.sum("n")).first()[0] or 0.0
    above = F.col("sum") - F.col("n") * F.lit(mean)
    weight = F.col("n") + F.lit(penalty)
    items = (cells.groupBy("item").agg(F.sum("n").alias("n"), F.sum("sum").alias("sum"))
             .join(_shared(cells, above, penalty), "item")
             .select("item", "n", "sum", F.lit(0.0).alias("effect"), (above - F.col("taken")).alias("rest"))
             .withColumn("step", F.col("rest") / weight))
    items = stored(items, "effects")
    for _ in range(max_steps):
        steps = cells.join(items.select("item", "step"), "item")
        change = weight * F.col("step") - F.col("taken")
        items = stored(items.join(_shared(steps, F.col("n") * F.col("step"), penalty), "item")
                       .withColumn("change", change).drop("taken"), "effect-steps")
        rest, change = F.col("rest"), F.col("change")
        rr, rc, cc, scaled_rr, scaled_rc, scaled_cc, curve = (x or 0.0 for x in items.agg(
            *[F.sum(a * b) for a, b in ((rest, rest), (rest, change), (change, change))],
            *[F.sum(a * b / weight) for a, b in ((rest, rest), (rest, change), (change, change))],
            F.sum(F.col("step") * change)).first())
        if curve <= 0:  # nothing is left to explain
            break
        size = scaled_rr / curve
        left = max(scaled_rr - 2 * size * scaled_rc + size * size * scaled_cc, 0.0)
        items = (items.withColumn("effect", F.col("effect") + F.lit(size) * F.col("step"))
                 .withColumn("rest", rest - F.lit(size) * change)
                 .withColumn("step", F.col("rest") / weight + F.lit(left / scaled_rr) * F.col("step"))
                 .drop("change"))
        # The equations' smallest eigenvalue is at least the penalty, which bounds the error.
        if math.sqrt(max(rr - 2 * size * rc + size * size * cc, 0.0)) <= accuracy * penalty:
            break
    else:
        raise RuntimeError(f"effects not within {accuracy} after {max_steps} steps")
    return items.select("item", "n", (F.col("sum") / F.col("n")).alias("mean"),
                        (F.lit(mean) + F.col("effect")).alias("score"))
