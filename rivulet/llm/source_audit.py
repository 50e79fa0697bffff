r"""How the sources of each language differ in their vocabulary.

Every source of a language gives each term a smoothed rate per billion terms.
Two rates ``p`` and ``q`` diverge by ``(p - q)² / q``.  The audit sums that over
all terms for each pair of sources, and ranks the terms that a source uses more
than its language does.  All arithmetic is on whole numbers.

A divergence depends on two counts only, and few pairs of counts occur, however
many terms there are.  So terms are grouped into cells of equal counts, the
divergence is worked out once for each cell, and only the cells that hold the
first ranks are opened again to name their terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.common import saved, slices

_IN_TERM = np.zeros(256, bool)
_IN_TERM[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_FOLD = np.arange(256, dtype="u1")
_FOLD[0x41:0x5B] += 32


def _terms(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """The text number of every term, and the terms."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, "i8")[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", "u1")[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = _IN_TERM[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    held = _FOLD[data[inside]]
    ends = np.append((np.cumsum(inside) - 1)[starts], len(held)).astype("i8")
    terms = pa.Array.from_buffers(pa.large_string(), len(starts),
                                  [None, pa.py_buffer(ends), pa.py_buffer(held)])
    return np.searchsorted(offsets, starts, "right") - 1, terms.dictionary_encode()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, batch by batch."""
    for batch in slices(batches, "text", 16 << 20):
        doc, terms = _terms(batch.column("text"))
        size = max(1, len(terms.dictionary))
        groups = pa.StructArray.from_arrays([batch.column("lang"), batch.column("source")],
                                            names=["lang", "source"]).to_pylist()
        names = {}
        group = np.array([names.setdefault((g["lang"], g["source"]), len(names)) for g in groups])
        per_doc, n = np.unique(doc * size + terms.indices.to_numpy(), return_counts=True)
        keys, at = np.unique(group[per_doc // size] * size + per_doc % size, return_inverse=True)
        langs, sources = (pa.array([x[i] for x in names], pa.string()) for i in (0, 1))
        yield pa.RecordBatch.from_arrays(
            [langs.take(pa.array(keys // size)), sources.take(pa.array(keys // size)),
             terms.dictionary.take(pa.array(keys % size)).cast(pa.string()),
             pa.array(np.bincount(at, n, len(keys)).astype("i8")),
             pa.array(np.bincount(at, minlength=len(keys)).astype("i8"))],
            names=["lang", "source", "term", "n", "docs"])


def term_counts(docs: DataFrame, min_docs: int, text: str = "text", lang: str = "lang",
                source: str = "source") -> DataFrame:
    """``lang, term, total, sources`` for terms found in ``min_docs`` documents of a language.

    ``sources`` lists ``(source, n)`` in source order, one entry for each source with the term.
    """
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(a)
              for c, a in ((text, "text"), (lang, "lang"), (source, "source"))]
    counts = docs.select(*fields).mapInArrow(
        _count, "lang string, source string, term string, n long, docs long")
    by_source = counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"),
                                                             F.sum("docs").alias("docs"))
    return (by_source.groupBy("lang", "term")
            .agg(F.sum("docs").alias("docs"), F.sum("n").alias("total"),
                 F.array_sort(F.collect_list(F.struct("source", "n"))).alias("sources"))
            .where(F.col("docs") >= min_docs).drop("docs"))


def _rate(count: Column | str, size: Column | str, terms: Column | str) -> Column:
    """Smoothed occurrences in a billion, exact for any count; null without terms."""
    count, size, terms = (F.col(c) if isinstance(c, str) else c for c in (count, size, terms))
    share = F.call_function("div", (count + 1).cast("decimal(19,0)") * F.lit(10**9).cast("decimal(10,0)"),
                            F.nullif(size + terms, F.lit(0)).cast("decimal(19,0)"))
    return share + 1


def _divergence(p: Column | str, q: Column | str) -> Column:
    p, q = (F.col(c) if isinstance(c, str) else c for c in (p, q))
    return F.call_function("div", (p - q) * (p - q), q)


def _pairs(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """Summed divergence of every source from every other one of its language.

    Most terms are missing from most sources.  So each pair starts from all terms
    missing from both, then corrects for those one of them has, then for those both have.
    """
    left = groups.select("lang", "source", F.col("size").alias("p_size"), "terms")
    right = groups.select("lang", F.col("source").alias("item"), F.col("size").alias("q_size"))
    pairs = left.join(right, "lang").where("source <> item")

    def f(a: str | int, b: str | int) -> Column:
        a, b = (F.lit(x).cast("long") if isinstance(x, int) else F.col(x) for x in (a, b))
        return _divergence(_rate(a, F.col("p_size"), F.col("terms")),
                           _rate(b, F.col("q_size"), F.col("terms"))).cast("decimal(20,0)")

    one = kept.select("lang", F.explode("sources").alias("s")).groupBy(
        "lang", F.col("s.source").alias("a_source"), F.col("s.n").alias("a")).agg(
        F.count("*").alias("m"))
    alike = kept.groupBy("lang", "sources").agg(F.count("*").alias("m"))
    both = (alike.withColumn("x", F.explode("sources")).withColumn("y", F.explode("sources"))
            .where("x.source <> y.source")
            .groupBy("lang", F.col("x.source").alias("source"), F.col("y.source").alias("item"),
                     F.col("x.n").alias("a"), F.col("y.n").alias("b")).agg(F.sum("m").alias("m")))
    parts = [
        pairs.withColumn("part", F.coalesce(F.col("terms") * f(0, 0), F.lit(0).cast("decimal(20,0)"))),
        pairs.join(one.withColumnRenamed("a_source", "source"), ["lang", "source"])
        .withColumn("part", F.col("m") * (f("a", 0) - f(0, 0))),
        pairs.join(one.withColumnRenamed("a_source", "item"), ["lang", "item"])
        .withColumn("part", F.col("m") * (f(0, "a") - f(0, 0))),
        pairs.join(both, ["lang", "source", "item"])
        .withColumn("part", F.col("m") * (f("a", "b") - f("a", 0) - f(0, "b") + f(0, 0)))]
    rows = None
    for part in parts:
        part = part.select("lang", "source", "item", F.col("part").cast("decimal(38,0)").alias("part"))
        rows = part if rows is None else rows.union(part)
    sums = rows.groupBy("lang", "source", "item").agg(F.sum("part").cast("long").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return sums.select("lang", "source", F.lit("pair").alias("part"), "item", "value",
                       F.row_number().over(order).alias("rank"))


def _typical_terms(kept: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The ``top`` terms of each source that diverge most from its language's rate."""
    terms = kept.select("lang", "term", "total", F.explode("sources").alias("s")).select(
        "lang", F.col("s.source").alias("source"), "term", F.col("s.n").alias("n"), "total")
    cells = (terms.groupBy("lang", "source", "n", "total").agg(F.count("*").alias("m"))
             .join(groups, ["lang", "source"])
             .withColumn("p", _rate("n", "size", "terms"))
             .withColumn("q", _rate("total", "lang_size", "terms"))
             .where("p > q").withColumn("value", _divergence("p", "q")))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    before = F.sum("m").over(by_value.rowsBetween(Window.unboundedPreceding, -1))
    # Each value has a term at least, so the first ranks lie within the first ``top`` values.
    opened = (cells.groupBy("lang", "source", "value").agg(F.sum("m").alias("m"))
              .withColumn("place", F.row_number().over(by_value)).where(F.col("place") <= top)
              .withColumn("before", F.coalesce(before, F.lit(0))).where(F.col("before") < top)
              .select("lang", "source", "value"))
    named = terms.join(cells.join(opened, ["lang", "source", "value"])
                       .select("lang", "source", "n", "total", "value"), ["lang", "source", "n", "total"])
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "term")
    return (named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                    "value", "rank"))


def audit(docs: DataFrame, min_docs: int = 3, top: int = 200, text: str = "text",
          lang: str = "lang", source: str = "source") -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Part ``pair`` ranks all other sources of the language by summed divergence,
    part ``term`` the source's ``top`` terms.  Ties go to the smaller item in
    UTF-8 order.  Terms are runs of letters A-Z and characters beyond ASCII, with
    A-Z in lower case; a term counts if ``min_docs`` rows of the language hold it.

    Null texts, languages and sources count as empty ones, and each row is a
    document.  A source without terms still takes part in the pairs; a language without kept terms gives
    pairs of value 0, an empty table no row.  Other columns are ignored.  The
    result has a row for every pair of sources, so ``source`` should name
    collections rather than single sites.
    """
    kept = saved(term_counts(docs, min_docs, text, lang, source), "terms")
    named = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(a)
                          for c, a in ((lang, "lang"), (source, "source")))).distinct()
    sizes = kept.select("lang", F.explode("sources").alias("s")).groupBy(
        "lang", F.col("s.source").alias("source")).agg(F.sum("s.n").alias("size"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_size"))
    zero = F.lit(0).cast("long")
    groups = saved(named.join(sizes, ["lang", "source"], "left").join(langs, "lang", "left").select(
        "lang", "source", *(F.coalesce(c, zero).alias(c) for c in ("size", "terms", "lang_size"))),
        "groups")
    return _pairs(kept, groups).union(_typical_terms(kept, groups, top))
