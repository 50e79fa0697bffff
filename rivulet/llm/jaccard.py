"""Documents whose sets of word shingles are similar: a size-aware join.

Documents with equal sets are taken together first.  Then the sets are split
by size, at the boundary that a cost comparison gives:

* Small sets enumerate their subsets.  Two sets of ``n <= m`` shingles are
  similar exactly if they share a subset of a size that follows from ``n`` and
  ``m``, so equal subsets are links, without any comparison.
* Large sets scan inverted lists.  Only sets most of whose smallest hashes
  occur elsewhere can have a partner.  Their rarest shingles (prefixes) tie
  possible partners together, and each such cluster is joined by counting
  common shingles along the inverted lists of the cluster.  Clusters that
  exceed a task's memory are joined block by block.

Tasks return enough links to connect what is similar, not every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import saved, slices
from rivulet.llm.components import components
from rivulet.llm.spans import TextBlock

#: Smallest hashes kept of each set.  Of the 64 smallest in the union of two
#: similar sets, fewer than 25 are common with a probability below 1e-9.
SKETCH, COMMON = 64, 25
LARGEST_ENUMERATED = 16


def needed_overlap(n: int, m: int, percent: int) -> int:
    """Least intersection of sets of ``n`` and ``m`` with that Jaccard similarity."""
    return -(-percent * (n + m) // (100 + percent))


def _sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each distinct shingle, sorted by both."""
    block = TextBlock(texts, fold=True)
    first, h = block.shingles(size)
    doc = block.doc[first]
    short = np.flatnonzero((block.n_words > 0) & (block.n_words < size))
    if len(short):
        begin = (np.cumsum(block.n_words) - block.n_words)[short]
        words = block.hashes(block.starts, block.ends)
        whole = np.zeros(len(short), "u8")
        for i in range(size - 1):
            more = i < block.n_words[short]
            word = words[np.minimum(begin + i, len(words) - 1)]
            whole[more] = (whole[more] ^ whole[more] >> np.uint64(31)) * np.uint64(0xA24BAED4963EE407) \
                + word[more]
        doc, h = np.concatenate([doc, short]), np.concatenate([h, whole])
    h = h.view("i8")
    order = np.lexsort((h, doc))
    doc, h = doc[order], h[order]
    new = np.ones(len(h), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (h[1:] != h[:-1])
    return doc[new], h[new]


def shingle_sets(docs: DataFrame, size: int = 5, smallest: int | None = None,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n, f1, f2, shingles``: set size, fingerprint and sorted hashes.

    ``smallest`` keeps that many hashes of each set; the rest is unaffected.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, 2 << 20):
            doc, h = _sets(batch.column(text), size)
            n = np.bincount(doc, minlength=batch.num_rows)
            ends = np.cumsum(n)
            prints = []
            for salt in (0x8CB92BA72F3D8DD7, 0xDB4F0B9175AE2165):
                mixed = (h.view("u8") ^ np.uint64(salt)) * np.uint64(salt)
                sums = np.zeros(len(h) + 1, "u8")
                np.cumsum(mixed ^ mixed >> np.uint64(32), out=sums[1:])
                prints.append(pa.array((sums[ends] - sums[ends - n]).view("i8")))
            if smallest:
                h = h[np.arange(len(h)) - (ends - n)[doc] < smallest]
                ends = np.cumsum(np.minimum(n, smallest))
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype("i4")), pa.array(h))
            yield pa.RecordBatch.from_arrays(
                [batch.column(doc_id), pa.array(n.astype("i4")), *prints, lists],
                names=["doc_id", "n", "f1", "f2", "shingles"])

    return docs.select(doc_id, text).mapInArrow(
        run, "doc_id long, n int, f1 long, f2 long, shingles array<long>")


def subset_count(n: int, boundary: int, percent: int) -> int:
    """Subsets that a set of ``n`` enumerates to meet all sets up to ``boundary``."""
    return sum(comb(n, o) for m in range(1, boundary + 1)
               if (o := needed_overlap(n, m, percent)) <= min(n, m))


def _small_links(sets: DataFrame, boundary: int, percent: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(7).integers(1, 2**63, 64, "u8") | np.uint64(1)
        for batch in batches:
            for i in range(0, batch.num_rows, 200):
                part = batch.slice(i, 200)
                rows = []
                for doc, x in zip(part.column("doc_id").to_pylist(), part.column("shingles")):
                    x = np.asarray(x.values).view("u8")
                    n = len(x)
                    for m in range(1, boundary + 1):
                        o = needed_overlap(n, m, percent)
                        if o > min(n, m):
                            continue
                        picks = np.array(list(combinations(range(n), o)))
                        keys = [((x[picks] ^ r) * r >> np.uint64(9)).sum(axis=1, dtype="u8").view("i8")
                                for r in rng[:2]]
                        rows += [(doc, n, min(n, m), max(n, m), a, b)
                                 for a, b in zip(*(k.tolist() for k in keys))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(
                        zip(*rows) if rows else [[]] * 6,
                        [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64()])],
                    names=["doc_id", "n", "lo", "hi", "k1", "k2"])

    subsets = sets.where(F.col("n").between(1, boundary)).select("doc_id", "shingles").mapInArrow(
        run, "doc_id long, n int, lo int, hi int, k1 long, k2 long")
    key = ["lo", "hi", "k1", "k2"]
    # A set of the smaller size is similar to every other set with the same subset.
    hubs = (subsets.groupBy(*key).agg(F.min(F.when(F.col("n") == F.col("lo"), F.col("doc_id"))).alias("hub"),
                                      F.count("*").alias("sets"))
            .where("sets > 1 and hub is not null"))
    return subsets.join(hubs, key).select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))


def _joined(table: pa.Table, percent: int) -> pa.Table:
    """Links that connect similar sets of one group, by scanning its inverted lists."""
    ids = table.column("doc_id").to_numpy()
    lists = table.column("shingles").combine_chunks()
    size = lists.value_lengths().to_numpy().astype("i8")
    n_docs = len(ids)
    doc = np.repeat(np.arange(n_docs), size)
    _, code, count = np.unique(np.asarray(lists.flatten()), return_inverse=True, return_counts=True)
    shared = count[code] > 1
    doc, code = doc[shared], code[shared]
    by_code = doc[np.argsort(code, kind="stable")]
    lengths = np.bincount(code, minlength=len(count))
    begins = np.cumsum(lengths) - lengths
    ends = np.cumsum(np.bincount(doc, minlength=n_docs))
    label, links = np.arange(n_docs), []
    for d in range(1, n_docs):
        mine = code[ends[d - 1]:ends[d]]
        if not len(mine):
            continue
        steps = lengths[mine]
        at = np.repeat(begins[mine] - (np.cumsum(steps) - steps), steps) + np.arange(steps.sum())
        common = np.bincount(by_code[at], minlength=n_docs)[:d]
        similar = np.flatnonzero((100 + percent) * common >= percent * (size[d] + size[:d]))
        if len(similar):
            groups, where = np.unique(label[similar], return_index=True)
            links += [(d, similar[w]) for w in where]
            label[np.isin(label, groups)] = groups[0]
            label[d] = groups[0]
    a, b = np.array(links, "i8").reshape(-1, 2).T
    return pa.table({"a": pa.array(ids[a], pa.int64()), "b": pa.array(ids[b], pa.int64())})


def _large_links(docs: DataFrame, sets: DataFrame, lists: DataFrame, size: int, percent: int,
                 block: int) -> DataFrame:
    """Links among ``sets``; ``lists`` has the shared hashes of their sketches."""
    common = F.least(F.lit(COMMON), F.ceil(F.col("n") * percent / 100))
    likely = (sets.select("doc_id", "n", F.explode("shingles").alias("h")).join(lists, "h")
              .groupBy("doc_id").agg(F.count("*").alias("shared"), F.first("n").alias("n"))
              .where(F.col("shared") >= common).select(F.col("doc_id").alias("likely")))
    texts = docs.join(likely, docs.doc_id == F.col("likely")).select("doc_id", "text")
    full = saved(shingle_sets(texts, size).select("doc_id", "n", "shingles"), "sets")

    postings = full.select("doc_id", "n", F.explode("shingles").alias("h"))
    held = (postings.groupBy("h").agg(F.count("*").alias("df"), F.min("doc_id").alias("hub"))
            .where("df > 1"))
    prefix = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    rare = (postings.join(held, "h").groupBy("doc_id", "n")
            .agg(F.sort_array(F.collect_list(F.struct("df", "h", "hub"))).alias("x"))
            .withColumn("take", (prefix - F.col("n") + F.size("x")).cast("int")).where("take > 0"))
    ties = rare.select(F.col("doc_id").alias("a"),
                       F.explode(F.array_distinct(F.slice("x", F.lit(1), F.col("take"))["hub"])).alias("b"))
    clusters = components(ties)

    members = full.join(clusters, full.doc_id == clusters.node).select(
        "doc_id", "n", "shingles", "component")
    weights = (members.groupBy("component").agg(F.sum("n").alias("weight"))
               .withColumnRenamed("component", "c"))
    weights = saved(weights, "weights")
    groups = max(1, -(-(weights.agg(F.sum("weight")).first()[0] or 0) // block))
    parts = F.ceil(F.col("weight") / block).cast("int")
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    blocks = (members.join(weights, members.component == weights.c).withColumn("parts", parts)
              .withColumn("part", part)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              # Small clusters share a group; only sets of one cluster can be similar.
              .select("doc_id", "shingles",
                      F.when(F.col("parts") == 1, F.pmod(F.xxhash64("component"), F.lit(groups)))
                      .otherwise(F.col("component")).alias("g"),
                      (F.col("parts") > 1).alias("large"),
                      F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j")))
    return blocks.groupBy("g", "large", "i", "j").applyInArrow(
        lambda table: _joined(table, percent), "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 75, block: int = 2_000_000,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Words are runs of characters other than ASCII white space, A-Z in lower
    case.  A document's set is its distinct ``size``-word shingles, or all its
    words as one if there are fewer.  Documents link when the Jaccard
    similarity of their sets is at least ``percent``; the component is the
    smallest id reachable by links.  Null texts and texts without a word have
    an empty set and no links.  Ids are whole numbers; rows with a null id link
    with nothing, but get the component of an equal set.  ``block`` is the
    number of shingles that a task joins in memory.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    found = saved(shingle_sets(docs, size, SKETCH), "sketches")
    sets = saved(found.where("n > 0 and doc_id is not null").groupBy("f1", "f2")
                 .agg(F.min(F.struct("doc_id", "n", "shingles")).alias("x"))
                 .select("f1", "f2", "x.*"), "distinct")

    lists = (sets.select(F.explode("shingles").alias("h")).groupBy("h")
             .agg(F.count("*").alias("df")).where("df > 1"))
    lists = saved(lists, "lists")
    met = lists.agg(F.sum(F.col("df") * F.col("df")) / F.sum("df")).first()[0] or 1
    boundary = max(n for n in range(1, LARGEST_ENUMERATED + 1)
                   if n == 1 or subset_count(n, n, percent) <= n * met)
    large = sets.where(F.col("n") * 100 >= percent * (boundary + 1))
    links = _small_links(sets, boundary, percent).union(
        _large_links(docs, large, lists.select("h"), size, percent, block))
    joined = components(links)
    named = (sets.select("f1", "f2", F.col("doc_id").alias("first"))
             .join(joined, F.col("first") == joined.node, "left")
             .select("f1", "f2", F.coalesce("component", "first").alias("component")))
    return (found.select("doc_id", F.col("n").cast("long").alias("n_shingles"), "f1", "f2")
            .join(named, ["f1", "f2"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component"))
                    .otherwise(F.col("doc_id")).alias("component_id")))
