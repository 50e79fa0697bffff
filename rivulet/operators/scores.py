"""Scoring a count against the same key's counts across buckets.

For a key observed in ``n`` buckets with counts ``c``, ``s1 = Σc`` and
``s2 = Σc²``:

    mean  = s1 / n
    score = (n·c − s1) / sqrt(n·s2 − s1²)

which is the count's distance from the mean in population standard
deviations.  Keys whose counts are all equal (``n·s2 = s1²``) are dropped.
A threshold is decided in exact integer arithmetic, never on the rounded
score, so a count exactly at the threshold is never let through.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BIG = "decimal(38,0)"


def _score_columns(n: Column, s1: Column, s2: Column, c: Column) -> tuple[Column, Column, Column]:
    """(spread, deviation, score) where spread = n·s2 − s1², deviation = n·c − s1."""
    spread = n.cast(_BIG) * s2.cast(_BIG) - s1.cast(_BIG) * s1.cast(_BIG)
    deviation = n.cast(_BIG) * c.cast(_BIG) - s1.cast(_BIG)
    score = deviation.cast("double") / F.sqrt(spread.cast("double"))
    return spread, deviation, score


def above_threshold(deviation: Column, spread: Column, threshold: float) -> Column:
    """Exact test of ``deviation / sqrt(spread) > threshold`` for ``spread > 0``."""
    t = Decimal(repr(float(threshold)))
    t2 = F.lit(t * t).cast("decimal(38,18)")
    d2 = deviation * deviation
    if t >= 0:
        return (deviation > 0) & (d2 > t2 * spread)
    return (deviation >= 0) | (d2 < t2 * spread)


def score_buckets(counts: DataFrame, key: str, bucket: str, count: str = "count",
                  domain: Sequence[str] | None = None) -> DataFrame:
    """Score each (key, bucket) count against the key's counts across buckets.

    Returns ``key, bucket, count, mean, score`` plus the exact helper columns
    ``_deviation`` and ``_spread`` for thresholding.

    With a known, small bucket ``domain`` (such as the 24 hours of a day) the
    counts are gathered into one fixed-width row per key by a hash aggregate
    with partial aggregation, which needs one shuffle on ``key`` and keeps
    hot keys cheap.  Otherwise a window over ``key`` computes the sums.
    """
    if domain is None:
        w = Window.partitionBy(key)
        n = F.count(F.lit(1)).over(w)
        s1 = F.sum(F.col(count)).over(w)
        s2 = F.sum(F.col(count).cast(_BIG) * F.col(count).cast(_BIG)).over(w)
        spread, deviation, score = _score_columns(n, s1, s2, F.col(count))
        out = counts.select(key, bucket, count,
                            (s1 / n).alias("mean"), score.alias("score"),
                            deviation.alias("_deviation"), spread.alias("_spread"))
        return out.where(F.col("_spread") > 0)

    profile = counts.groupBy(key).agg(
        F.array(*[F.sum(F.when(F.col(bucket) == F.lit(b), F.col(count)).otherwise(F.lit(0)))
                  for b in domain]).alias("_counts"))
    return score_profile(profile, key, bucket, domain)


def score_profile(profile: DataFrame, key: str, bucket: str, domain: Sequence[str]) -> DataFrame:
    """Score a per-key array ``_counts`` aligned with ``domain``; see score_buckets."""
    cs = F.col("_counts")
    n = F.size(F.filter(cs, lambda x: x > 0))
    s1 = F.aggregate(cs, F.lit(0).cast("bigint"), lambda a, x: a + x)
    s2 = F.aggregate(cs, F.lit(0).cast(_BIG), lambda a, x: a + x.cast(_BIG) * x.cast(_BIG))
    stats = profile.select(key, cs, n.alias("_n"), s1.alias("_s1"), s2.alias("_s2"))
    names = F.array(*[F.lit(b) for b in domain])
    exploded = stats.select(
        key, "_n", "_s1", "_s2",
        F.inline(F.arrays_zip(names.alias("b"), cs.alias("c"))))
    exploded = exploded.where(F.col("c") > 0)
    spread, deviation, score = _score_columns(F.col("_n"), F.col("_s1"), F.col("_s2"), F.col("c"))
    out = exploded.select(
        F.col(key), F.col("b").alias(bucket), F.col("c").cast("bigint").alias("count"),
        (F.col("_s1") / F.col("_n")).alias("mean"), score.alias("score"),
        deviation.alias("_deviation"), spread.alias("_spread"))
    return out.where(F.col("_spread") > 0)


def popularity_score(counts: DataFrame, key: str, bucket: str, count: str = "count",
                     threshold: float | None = None,
                     domain: Sequence[str] | None = None) -> DataFrame:
    """Scores with an optional strict threshold; see :func:`score_buckets`."""
    scored = score_buckets(counts, key, bucket, count, domain)
    if threshold is not None:
        scored = scored.where(above_threshold(F.col("_deviation"), F.col("_spread"), threshold))
    return scored.drop("_deviation", "_spread")
