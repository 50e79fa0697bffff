"""Token files compressed by grammar (Re-Pair), with random access.

Documents are tokenized in ascending id order and cut into blocks of whole
documents.  In a block, pairs of neighbouring symbols that occur often are
replaced by new symbols, again and again, until no pair is frequent.  A block
keeps the remaining symbols, the pair behind each new symbol, and how many ids
each one stands for, so any range of ids is decoded without the rest.

The files are Parquet, one row per block:

* ``shard``, ``first``: file order, and the ids before the block in its shard
* ``doc_ids``, ``lengths``: the documents, and the ids of each
* ``terminals``: symbols from this number on are new ones
* ``rules``: two symbols for each new one; ``spans``: how many ids it stands
  for (little-endian unsigned 32-bit)
* ``symbols``: the low 16 bits of every symbol, then their high 8 bits
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.common import slices
from rivulet.llm.tokens import encoder

_FILE = ("shard int, first long, doc_ids array<long>, lengths array<long>, terminals int, "
         "rules binary, spans binary, symbols binary")
_SLOT_BITS, _SYMBOLS = 20, 1 << 24


def repair(ids: np.ndarray, terminals: int,
           least: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Replace frequent pairs; returns the symbols and the pair of each new symbol.

    A round counts pairs by hash and replaces all those found at least
    ``least`` times, from left to right where they overlap.  Pairs with the same
    hash can hide each other, so a round that finds none is followed by one that
    counts exactly; when that finds none either, no pair is frequent.

    Only a replacement makes new pairs, and only next to itself; all others can
    just become rarer.  So a place whose pair is rare is looked at again only when
    a neighbour was replaced.
    """
    symbols, rules = ids.astype("u4"), [np.empty((0, 2), "u4")]
    places, size, exact = np.arange(len(symbols) - 1), terminals, False
    while len(places):
        pair = symbols[places].astype("u8") << np.uint64(32) | symbols[places + 1]
        if exact:
            held, slot = np.unique(pair, return_inverse=True)
        else:
            bits = min(_SLOT_BITS, max(8, len(places).bit_length()))
            slot = (pair * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)).astype("i8")
            held = np.zeros(1 << bits, "u8")
            held[slot] = pair
        maybe = (np.bincount(slot, minlength=len(held)) >= least)[slot]
        places, pair, slot = places[maybe], pair[maybe], slot[maybe]
        same = held[slot] == pair
        often = np.bincount(slot[same], minlength=len(held)) >= least
        often &= np.cumsum(often) <= _SYMBOLS - size
        chosen = same & often[slot]
        hit, slot = places[chosen], slot[chosen]
        if not len(hit):
            if exact:
                break
            exact = True
            continue
        exact = False
        run = np.ones(len(hit), bool)
        run[1:] = np.diff(hit) > 1
        begin = np.maximum.accumulate(np.where(run, np.arange(len(hit)), 0))
        apart = (np.arange(len(hit)) - begin) % 2 == 0
        hit, slot = hit[apart], slot[apart]
        new = np.flatnonzero(often)
        number = np.zeros(len(held), "u4")
        number[new] = size + np.arange(len(new))
        symbols[hit] = number[slot]
        keep, look = np.ones(len(symbols), bool), np.zeros(len(symbols), bool)
        keep[hit + 1] = False
        look[places] = look[hit] = look[np.maximum(hit, 1) - 1] = True
        symbols, places = symbols[keep], np.flatnonzero(look[keep][:-1])
        rules.append(np.stack([held[new] >> np.uint64(32), held[new] & np.uint64(0xFFFFFFFF)],
                              axis=1).astype("u4"))
        size += len(new)
    return symbols, np.concatenate(rules)


def spans_of(rules: np.ndarray, terminals: int) -> np.ndarray:
    """How many ids each new symbol stands for."""
    spans = np.zeros(len(rules), "u4")
    while len(left := np.flatnonzero(spans == 0)):
        parts = [np.where(s < terminals, 1, spans[np.maximum(s, terminals) - terminals])
                 for s in rules[left].astype("i8").T]
        ready = (parts[0] > 0) & (parts[1] > 0)
        spans[left[ready]] = (parts[0] + parts[1])[ready]
    return spans


def expand(symbols: np.ndarray, rules: np.ndarray, terminals: int) -> np.ndarray:
    """The ids behind some symbols."""
    while (new := symbols >= terminals).any():
        at = np.cumsum(1 + new) - 1 - new
        out = np.empty(len(symbols) + int(new.sum()), "u4")
        out[at[~new]] = symbols[~new]
        pairs = rules[symbols[new] - terminals]
        out[at[new]], out[at[new] + 1] = pairs[:, 0], pairs[:, 1]
        symbols = out
    return symbols


def expand_all(symbols: np.ndarray, rules: np.ndarray, spans: np.ndarray, terminals: int) -> np.ndarray:
    """The ids behind a whole block, each rule's ids being worked out once."""
    table = np.concatenate([np.arange(terminals, dtype="u4"), expand(
        np.arange(terminals, terminals + len(rules), dtype="u4"), rules, terminals)])
    sizes = np.concatenate([np.ones(terminals, "i8"), spans])
    starts = np.cumsum(sizes) - sizes
    length = sizes[symbols]
    ends = np.cumsum(length)
    return table[np.repeat(starts[symbols] - ends + length, length) + np.arange(length.sum())]


def _unpack(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n = len(row["symbols"]) // 3
    symbols = (np.frombuffer(row["symbols"], "<u2", n).astype("u4")
               | np.frombuffer(row["symbols"], "u1", n, 2 * n).astype("u4") << np.uint32(16))
    return (symbols, np.frombuffer(row["rules"], "<u4").reshape(-1, 2),
            np.frombuffer(row["spans"], "<u4"))


def decode_range(row: dict, start: int, length: int) -> np.ndarray:
    """Ids ``start`` to ``start + length`` of a block, decoding only the symbols they lie in."""
    symbols, rules, spans = _unpack(row)
    new = symbols >= row["terminals"]
    sizes = np.ones(len(symbols), "i8")
    sizes[new] = spans[symbols[new] - row["terminals"]]
    ends = np.cumsum(sizes)
    a = int(np.searchsorted(ends, start, "right"))
    b = int(np.searchsorted(ends, start + length, "left")) + 1
    before = int(ends[a - 1]) if a else 0
    return expand(symbols[a:b], rules, row["terminals"])[start - before:start - before + length]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2,
                 block_tokens: int = 2_000_000, doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the ids of all documents, each with ``end_id`` appended, in ascending id order.

    ``tokenizer`` is the path of a tokenizers file on every executor.  A null
    or empty text is an end id alone; a null document id comes first.  Other
    columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_encoder, end = encoder(tokenizer), np.asarray([end_id], "<u4").tobytes()
        shard, first, names, data, held = TaskContext.get().partitionId(), 0, [], [], 0
        for batch in slices(batches, text, 8 << 20):
            found = text_encoder.encode(batch.column(text).to_pylist())
            for name, ids in zip(batch.column(doc_id).to_pylist(), found):
                names.append(name)
                data.append(ids + end)
                held += len(ids) // 4 + 1
                if held >= block_tokens:
                    yield block(shard, first, names, data, text_encoder.terminals)
                    first, names, data, held = first + held, [], [], 0
        if names:
            yield block(shard, first, names, data, text_encoder.terminals)

    def block(shard: int, first: int, names: list, data: list[bytes], terminals: int):
        symbols, rules = repair(np.frombuffer(b"".join(data), "<u4"), terminals)
        packed = (symbols & np.uint32(0xFFFF)).astype("<u2").tobytes() + \
            (symbols >> np.uint32(16)).astype("u1").tobytes()
        return pa.RecordBatch.from_pylist([{
            "shard": shard, "first": first, "doc_ids": names, "lengths": [len(x) // 4 for x in data],
            "terminals": terminals, "rules": rules.astype("<u4").tobytes(),
            "spans": spans_of(rules, terminals).astype("<u4").tobytes(), "symbols": packed}],
            schema=pa.schema([("shard", pa.int32()), ("first", pa.int64()),
                              ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                              ("terminals", pa.int32()), ("rules", pa.binary()),
                              ("spans", pa.binary()), ("symbols", pa.binary())]))

    spark = docs.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col(doc_id).cast("long").alias(doc_id), text).repartitionByRange(shards, doc_id)
     .sortWithinPartitions(doc_id).mapInArrow(run, _FILE)
     .write.option("compression", "zstd").parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of each document in token files.

    ``start`` counts the ids of all documents before it.  ``ids`` are
    little-endian unsigned 32-bit.
    """
    blocks = spark.read.schema(_FILE).parquet(path)
    total = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shard, however large the shards are.
    starts = (blocks.groupBy("shard").agg(F.sum(total).alias("n"))
              .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = expand_all(*_unpack(row), row["terminals"]).astype("<u4").tobytes()
                lengths = np.asarray(row["lengths"])
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()),
                     pa.array(row["before"] + row["first"] + ends - lengths), pa.array(lengths),
                     pa.array([ids[4 * a:4 * b] for a, b in
                               zip((ends - lengths).tolist(), ends.tolist())], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return blocks.join(F.broadcast(starts), "shard").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids binary")
