"""Mix sources to target weights with hash thresholds.

Every document has a seeded hash.  A source's documents below a threshold are
taken once more than the others, so thresholds nest: a larger budget keeps all
that a smaller one took.  To find a threshold, sizes are summed by source and
hash bucket; the bucket in which the running sum passes the budget is summed
again in finer buckets, until it is a single hash.  Nothing is sorted, and no
task sees more than the bucket sums of a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.common import WORD, saved, text_or_empty

HASH_BITS, LEVEL_BITS = 60, 12
_SPREAD = 64


def words(text: str = "text") -> Column:
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float,
                   most: float) -> DataFrame:
    """Targets of sources given as ``source, source_size``, one row each.

    ``share`` times the total is dealt by weight; a source's target stops at
    ``most`` times its size, and the excess is dealt again by weight among the
    others.  That ends with ``min(most * size, level * weight)`` for the
    greatest ``level`` that any order of filling up reaches.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy(most * F.col("source_size") / F.col("weight"), "place")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    full = F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0.0))
    level = ((share * F.sum("source_size").over(everything) - full)
             / F.sum("weight").over(rest))
    return (sizes.withColumn("place", F.row_number().over(by_name) - 1)
            .withColumn("weight", F.element_at(
                F.array(*[F.lit(float(w)) for w in weights]),
                (F.col("place") % len(weights) + 1).cast("int")))
            .withColumn("level", level)
            .select("source", "source_size", F.least(
                most * F.col("source_size"),
                F.max("level").over(everything) * F.col("weight")).alias("target")))


def mix(docs: DataFrame, size: Column | None = None, source: str = "source",
        key: str = "doc_id", weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
        most: float = 2.0, seed: int = 0, max_broadcast: int = 8 << 20) -> DataFrame:
    """All columns of ``docs`` plus ``size``, ``source_size``, ``target`` and ``copies``.

    ``copies`` says how often the mix takes a document (0 to ``most``, rounded
    up), such that each source's copies add up to its target, give or take one
    document.  Sources are weighted in order of their names' code points, null
    last, and a null source is a source of its own.  ``size`` defaults to the
    number of words.  The same input and seed give the same copies.  Columns
    of the input that have the name of an added one are replaced.

    Each source's plan is sent to all executors if all plans together take no more
    than about ``max_broadcast`` bytes; otherwise documents are joined to them, with
    every source spread over many tasks.  The result is the same.
    """
    size = words() if size is None else size
    place = F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit((1 << HASH_BITS) - 1))
    slim = saved(docs.select(F.col(source).alias("source"), size.alias("size"),
                             place.alias("place")), "mix")
    sizes = slim.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = saved(source_targets(sizes, weights, share, most), "targets")

    held = targets.agg(F.sum(F.coalesce(F.octet_length("source"), F.lit(0)) + 100)).first()[0] or 0

    def by_source(rows: DataFrame, plans: DataFrame, name: str) -> DataFrame:
        same = rows.source.eqNullSafe(F.col(name))
        if held <= max_broadcast:
            return rows.join(F.broadcast(plans), same)
        part = F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1)))
        return rows.join(plans.withColumn("part", part), same & (F.col("place") % _SPREAD == F.col("part")))

    times = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
    cut = (targets.withColumn("times", times)
           .select("source", F.lit(0).cast("long").alias("cut"),
                   (F.col("target") - F.col("times") * F.col("source_size")).alias("need"))
           .where("need > 0"))
    by_place = (Window.partitionBy("source").orderBy("bucket")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for bits in range(HASH_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        c = cut.withColumnRenamed("source", "s")
        inside = by_source(slim, c, "s").where(F.shiftright("place", bits + LEVEL_BITS) == F.col("cut"))
        cut = (inside.groupBy("source", "need", F.shiftright("place", bits).alias("bucket"))
               .agg(F.sum("size").alias("n"))
               .withColumn("upto", F.sum("n").over(by_place))
               .where((F.col("need") < F.col("upto")) & (F.col("need") >= F.col("upto") - F.col("n")))
               .select("source", F.col("bucket").alias("cut"),
                       (F.col("need") - F.col("upto") + F.col("n")).alias("need"), "n"))
    last = cut.select(F.col("source").alias("s"), F.col("cut")
                      + (F.col("need") >= F.col("n") / 2).cast("long")).toDF("s", "below")
    plan = (targets.join(last, targets.source.eqNullSafe(last.s), "left")
            .select(F.struct(F.col("source").alias("name"), "source_size", "target",
                             times.alias("times"), "below").alias("plan")))
    added = ("size", "source_size", "target", "copies")
    kept = [c for c in docs.columns if c not in added]
    rows = docs.select(F.struct(*kept).alias("doc"), F.col(source).alias("source"),
                       size.alias("size"), place.alias("place"))
    extra = F.coalesce(F.col("place") < F.col("plan.below"), F.lit(False)).cast("int")
    return (by_source(rows, plan, "plan.name")
            .select("doc.*", "size", "plan.source_size", "plan.target",
                    (F.coalesce(F.col("plan.times"), F.lit(0)) + extra).cast("int").alias("copies")))
