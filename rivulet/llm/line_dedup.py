"""Drop lines that many documents share, by one sort of line hashes.

Line hashes are range partitioned and sorted by hash, document and position.
Equal lines then stand together with their first occurrence in front, and one
pass over each partition finds the lines to drop.  Only hashes, document ids
and positions are sorted, never text.  The result is a compressed bitmap per
document that says which of its lines to keep.

A very common line fills several partitions.  Each partition then knows only
its own share of the line's documents, so a partition's first and last lines
are settled afterwards from the sums over the partitions, a few rows each.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from rivulet.llm.common import SPACES, lower_ascii, pair_hash, saved, text_or_empty

_FOUND = "doc_id long, line int, h1 long, h2 long, documents long"


def line_hashes(docs: DataFrame, min_chars: int, doc_id: str, text: str) -> DataFrame:
    lines = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("doc_id"), F.posexplode(
        F.split(text_or_empty(text), "\n")).alias("line", "value"))
    h1, h2 = pair_hash("value")
    return (lines.withColumn("value", lower_ascii(F.btrim("value", F.lit(SPACES))))
            .where(F.char_length("value") >= min_chars)
            .select(h1.alias("h1"), h2.alias("h2"), "doc_id", "line"))


def _scan(min_docs: int, keep_first: bool):
    """Find the lines to drop in sorted rows, holding back what isn't decided yet.

    Rows of a partition's first and last hash come with the hash; their first
    row also has the number of documents seen (at most ``min_docs``).
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 4), "i8")
        hot, first_key, any_rows = False, None, False
        for last, batch in _with_last(batches):
            new = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False).astype("i8")
                                   for i in range(4)]) if batch is not None else held[:0]
            if not len(new) and not last:
                continue
            rows = np.concatenate([held, new]) if len(held) else new
            if not len(rows):
                continue
            if not any_rows:
                first_key, any_rows = tuple(rows[0, :2]), True
            changes = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
            begins = np.concatenate([[0], changes])
            sizes = np.diff(np.append(begins, len(rows)))
            new_doc = np.ones(len(rows), "i8")
            new_doc[1:] = rows[1:, 2] != rows[:-1, 2]
            new_doc[begins] = 1
            documents = np.add.reduceat(new_doc, begins)
            if hot:  # the held row continues a run that is already decided
                documents[0] = min_docs
            edge = (rows[begins, :2] == first_key).all(axis=1)
            edge[-1] |= True  # the last run may go on in the next partition
            many = documents >= min_docs
            open_run = not last and not many[-1]
            run = np.repeat(np.arange(len(begins)), sizes)
            is_first = np.zeros(len(rows), bool)
            is_first[begins] = True
            if hot:
                is_first[0] = False
            asked = edge[run] & (~many[run] | is_first)
            out = (many[run] & ~(is_first & keep_first)) | asked
            if hot:
                out[0] = False  # given out before
            if open_run:
                out[begins[-1]:] = False
            take = np.flatnonzero(out)
            for i in range(0, len(take), 100_000):
                t = take[i:i + 100_000]
                plain = ~asked[t]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows[t, 2]), pa.array(rows[t, 3].astype("i4")),
                     pa.array(rows[t, 0], mask=plain), pa.array(rows[t, 1], mask=plain),
                     pa.array(np.where(is_first[t], np.minimum(documents[run[t]], min_docs), 0))],
                    names=["doc_id", "line", "h1", "h2", "documents"])
            hot = not open_run
            held = rows[begins[-1]:] if open_run else rows[-1:]

    return found


def _with_last(batches):
    for batch in batches:
        yield False, batch
    yield True, None


@F.arrow_udf(BinaryType())
def _bitmap(lines: pa.Array) -> pa.Array:
    out = []
    for x in lines:
        at = np.asarray(x.values)
        keep = np.ones(-(-(at.max() + 1) // 8) * 8, bool)
        keep[at] = False
        out.append(zlib.compress(np.packbits(keep).tobytes()))
    return pa.array(out, pa.binary())


@F.arrow_udf(StringType())
def _kept_text(text: pa.Array, keep: pa.Array) -> pa.Array:
    out = []
    for t, k in zip(text, keep):
        if k.is_valid and t.is_valid:
            bits = np.unpackbits(np.frombuffer(zlib.decompress(k.as_py()), "u1"))
            lines = t.as_py().split("\n")
            out.append("\n".join(x for i, x in enumerate(lines) if i >= len(bits) or bits[i]))
        else:
            out.append(t.as_py())
    return pa.array(out, pa.string())


# Filters on its result would otherwise run it once more, in a worker of their own.
_kept_text = _kept_text.asNondeterministic()


def keep_bitmaps(docs: DataFrame, min_docs: int = 10, min_chars: int = 1,
                 keep_first: bool = False, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``doc_id, n_dropped, keep`` for each document that loses lines.

    Lines are compared without white space at their ends and with A-Z in lower
    case.  A line of at least ``min_chars`` characters found in at least
    ``min_docs`` documents is dropped wherever it occurs, except for its first
    occurrence if ``keep_first``.  An id must name one text: rows that repeat both
    count as one document, and rows without an id are left out.  ``keep`` is a
    compressed bitmap, most significant bit first; lines after its end stay.
    A null or empty text is one empty line.
    """
    hashes = line_hashes(docs, min_chars, doc_id, text)
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = saved(hashes.repartitionByRange(partitions, "h1", "h2", "doc_id")
                  .sortWithinPartitions("h1", "h2", "doc_id", "line")
                  .mapInArrow(_scan(min_docs, keep_first), _FOUND), "lines")
    asked = found.where("h1 is not null")
    sums = (asked.groupBy("h1", "h2")
            .agg(F.sum("documents").alias("total"), F.min(F.struct("doc_id", "line")).alias("first"))
            .where(F.col("total") >= min_docs))
    settled = asked.join(sums, ["h1", "h2"])
    if keep_first:
        settled = settled.where(F.struct("doc_id", "line") != F.col("first"))
    dropped = found.where("h1 is null").select("doc_id", "line").union(
        settled.select("doc_id", "line"))
    return (dropped.groupBy("doc_id").agg(F.collect_set("line").alias("lines"))
            .select("doc_id", F.size("lines").cast("long").alias("n_dropped"),
                    _bitmap("lines").alias("keep")))


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1,
                      keep_first: bool = False, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """``docs`` with the kept lines as ``text``, plus ``n_dropped``.

    See :func:`keep_bitmaps`.  A null text stays null, a row without an id keeps all
    its lines, and a column already named ``n_dropped`` is replaced.
    """
    # Written first, so that no task needs two Python workers at once.
    marks = saved(keep_bitmaps(docs, min_docs, min_chars, keep_first, doc_id, text), "bitmaps")
    marks = marks.select(F.struct("doc_id", "n_dropped", "keep").alias("mark"))
    columns = [_kept_text(F.col(text), F.col("mark.keep")).alias(c) if c == text else F.col(c)
               for c in docs.columns if c != "n_dropped"]
    # Merged at every size: the bitmaps grow with the input, and so would a broadcast.
    return (docs.join(marks.hint("merge"), docs[doc_id] == F.col("mark.doc_id"), "left")
            .select(*columns, F.coalesce("mark.n_dropped", F.lit(0)).alias("n_dropped")))
