"""Quality scores that combine a document's text with where it was published.

A logistic regression on text statistics gives each document's own evidence.
Sites then get a posterior share of good documents by hierarchical empirical
Bayes: a site's mean is drawn towards the global mean, and a section's mean
towards its site's, the more so the fewer documents it has and the less such
groups differ.  A document's score is its own evidence with the global prior
replaced by its section's.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import saved
from rivulet.llm.divergence import measured


def _features() -> Column:
    """Shares of character classes and common words, repetition, and word length."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    sums = [F.aggregate(x, F.lit(0).cast("long"), lambda a, b: a + b) for x in ("classes", "words")]
    shares = F.transform("classes", lambda x: x / F.greatest(sums[0], F.lit(1)))
    return F.concat(shares, F.array(
        sums[1] / words, F.col("n_repeat_words") / words, F.col("n_symbols") / words,
        F.col("n_dup_lines") / words, F.least(F.col("word_chars") / words, F.lit(50)) / 10))


def _logit(p: Column) -> Column:
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(p / (1 - p))


def text_evidence(measures: DataFrame, labels: DataFrame, doc_id: str, label: str) -> Column:
    """Probability that a text is good, from a model fitted on all labelled rows.

    Without labels of both kinds there is no evidence: 0.5.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(
        F.col(doc_id).alias("labelled"), F.col(label).cast("double").alias("label"))
    rows = saved(measures.join(known, F.col(doc_id) == F.col("labelled"))
                 .select(array_to_vector(_features()).alias("features"), "label"), "labelled")
    if rows.select("label").distinct().count() < 2:
        return F.lit(0.5)
    model = LogisticRegression(regParam=1e-3, maxIter=50).fit(rows)
    weights = F.array(*[F.lit(float(w)) for w in model.coefficients])
    margin = F.aggregate(F.zip_with(_features(), weights, lambda x, w: x * w),
                         F.lit(float(model.intercept)), lambda a, x: a + x)
    return 1 / (1 + F.exp(-margin))


def site_posteriors(scores: DataFrame, levels: list[str]) -> DataFrame:
    """Posterior mean of ``evidence`` for each group of ``levels``, the last one finest.

    Returns the level columns, ``mean`` (the global mean) and ``prior``.  The
    weight of a group's parent, in documents, is the spread of the evidence
    within groups divided by the spread between them.
    """
    groups = (scores.groupBy(*levels)
              .agg(F.count("*").alias("n"), F.sum("evidence").alias("good"),
                   F.sum(F.col("evidence") * F.col("evidence")).alias("squares")))
    groups = saved(groups, "sites")
    total = groups.agg((F.sum("good") / F.sum("n")).alias("mean"))
    parent = total.withColumn("prior", F.col("mean"))
    for depth in range(1, len(levels) + 1):
        keys, above = levels[:depth], levels[:depth - 1]
        level = groups.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("n", "good", "squares")])
        up = parent.select(*[F.col(c).alias(f"up_{c}") for c in above], "mean", "prior")
        same = F.lit(True)
        for c in above:
            same = same & F.col(c).eqNullSafe(F.col(f"up_{c}"))
        level = level.join(up, same)
        off = F.col("good") / F.col("n") - F.col("prior")
        spread = level.agg(
            (F.sum(F.col("squares") - F.col("good") * F.col("good") / F.col("n"))
             / F.greatest(F.sum(F.col("n") - 1), F.lit(1))).alias("within"),
            (F.sum(F.col("n") * off * off) / F.sum("n")).alias("between"),
            (F.count("*") / F.sum("n")).alias("noise"))
        weight = F.col("within") / F.greatest(
            F.col("between") - F.col("within") * F.col("noise"), F.lit(1e-3) * F.col("within") + 1e-9)
        parent = saved(level.join(F.broadcast(spread)).select(  # spread is a single row
            *keys, "mean", ((F.col("good") + weight * F.col("prior"))
                            / (F.col("n") + weight)).alias("prior")), "posteriors")
    return parent


def score(docs: DataFrame, labels: DataFrame, levels: tuple[str, ...] = ("source", "lang"),
          threshold: float = 0.5, label: str = "quality", doc_id: str = "doc_id",
          text: str = "text") -> DataFrame:
    """``doc_id``, ``evidence``, ``site_prior``, ``score`` (0 to 1) and ``accepted``.

    ``labels`` has a ``label`` of 1 (good) or 0 for some ids; other values are
    ignored.  ``levels`` name the site and its sections, coarsest first; a null
    is a group of its own.  Null and empty texts are scored like any other.
    A document is accepted if its score is at least ``threshold``.  An empty
    table gives no rows.
    """
    measures = saved(measured(docs, text, (doc_id, *levels)), "measures")
    evidence = text_evidence(measures, labels, doc_id, label)
    scores = measures.select(doc_id, *levels, evidence.alias("evidence"))
    sites = site_posteriors(scores, list(levels))
    sites = sites.select(*[F.col(c).alias(f"site_{c}") for c in levels], "mean", "prior")
    same = F.lit(True)
    for c in levels:
        same = same & F.col(c).eqNullSafe(F.col(f"site_{c}"))
    margin = _logit(F.col("evidence")) + _logit(F.col("prior")) - _logit(F.col("mean"))
    return (scores.join(sites, same)
            .select(doc_id, "evidence", F.col("prior").alias("site_prior"),
                    (1 / (1 + F.exp(-margin))).alias("score"))
            .withColumn("accepted", F.col("score") >= threshold))
