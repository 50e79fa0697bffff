"""Pack documents into training sequences with minimum bin slack.

A document becomes its token ids plus an end id.  Documents longer than a
sequence are cut into full sequences and a rest.  The rests are then packed by
minimum bin slack: the longest piece left opens a sequence, and a subset-sum
dynamic programme over the remaining lengths (bit ``s`` of an integer tells
whether some pieces sum to ``s``) picks the multiset that fills it closest to
capacity.  A multiset found once is used as often as the pieces allow.

Each task packs blocks of documents on its own: there is no shuffle, memory is
bounded by a block, and what a block leaves unfilled is about one sequence.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from rivulet.llm.common import slices
from rivulet.llm.tokens import encoder

SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


def fullest_multiset(counts: dict[int, int], room: int) -> Counter:
    """The lengths, each used at most ``counts[length]`` times, that sum closest to ``room``."""
    reach, steps = 1, []
    inside = (1 << (room + 1)) - 1
    for length in sorted(counts, reverse=True):
        left, times = min(counts[length], room // length), 1
        while left > 0 and not reach >> room & 1:
            take = min(times, left)
            steps.append((reach, length, take))
            reach |= reach << length * take & inside
            left, times = left - take, times * 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, Counter()
    for before, length, take in reversed(steps):
        if not before >> total & 1:
            chosen[length] += take
            total -= length * take
    return chosen


def minimum_slack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset in it for each length; every length is at most ``capacity``."""
    order = np.argsort(lengths, kind="stable")
    values, firsts, sizes = np.unique(lengths[order], return_index=True, return_counts=True)
    left = dict(zip(values.tolist(), sizes.tolist()))
    taken = dict(zip(values.tolist(), firsts.tolist()))
    bins, offsets, used = np.zeros(len(lengths), "i8"), np.zeros(len(lengths), "i8"), 0
    while left:
        longest = max(left)
        rest = {k: n - (k == longest) for k, n in left.items() if n > (k == longest)}
        group = fullest_multiset(rest, capacity - longest) if capacity > longest else Counter()
        group[longest] += 1
        repeats = min(left[k] // n for k, n in group.items())
        at = 0
        for k, n in group.items():
            rows = order[taken[k]:taken[k] + n * repeats].reshape(repeats, n)
            bins[rows] = used + np.arange(repeats)[:, None]
            offsets[rows] = at + k * np.arange(n)
            at, taken[k], left[k] = at + k * n, taken[k] + n * repeats, left[k] - n * repeats
            if not left[k]:
                del left[k]
        used += repeats
    return bins, offsets


def pack(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 2,
         block_tokens: int = 2_000_000, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every token of every document in exactly one sequence.

    Returns one row per piece: ``doc_id``; ``start``, the ids of its document
    before it; ``length``; ``ids``, little-endian unsigned 32-bit;
    ``doc_tokens`` with the end id; ``sequence_id`` and ``offset`` in that
    sequence, gapless from 0.  Sequences hold at most ``capacity`` ids.

    ``tokenizer`` is the path of a tokenizers file on every executor.  A null
    or empty text is an end id alone.  Repeated rows are packed as often as
    they occur.  Other columns are ignored; an empty table gives no rows.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, np.asarray([end_id], "<u4").tobytes()
        base, names, data, held = TaskContext.get().partitionId() << 33, [], [], 0
        for batch in slices(batches, text):
            found = encode(batch.column(text).to_pylist())
            names += batch.column(doc_id).to_pylist()
            data += [x + end for x in found]
            held += sum(map(len, found)) // 4 + len(found)
            if held >= block_tokens:
                base = yield from placed(names, data, base)
                names, data, held = [], [], 0
        if names:
            yield from placed(names, data, base)

    def placed(names: list, data: list[bytes], base: int):
        totals = np.array([len(x) // 4 for x in data])
        pieces = -(-totals // capacity)
        doc = np.repeat(np.arange(len(data)), pieces)
        start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
        length = np.minimum(capacity, totals[doc] - start)
        sequence, offset = minimum_slack(length, capacity)
        for i in range(0, len(doc), 2_000):
            part = slice(i, i + 2_000)
            ids = [data[d][4 * s:4 * (s + n)]
                   for d, s, n in zip(doc[part].tolist(), start[part].tolist(), length[part].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([names[d] for d in doc[part]], pa.int64()), pa.array(start[part]),
                 pa.array(length[part]), pa.array(ids, pa.binary()), pa.array(totals[doc[part]]),
                 pa.array(base + sequence[part]), pa.array(offset[part])],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
        return base + int(sequence.max()) + 1

    return docs.select(doc_id, text).mapInArrow(blocks, SCHEMA)
