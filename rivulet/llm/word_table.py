r"""Token ids of whole texts through one table of the corpus's distinct words.

Texts are cut before white space, where byte-level byte-pair encoding never merges,
so a text's ids are the ids of its words in order.  The work then goes by word:

1. Documents are cut into words, block by block.  A block keeps the number of the
   word at every position, and deals its distinct words into buckets by their hash.
2. Each bucket gathers the words of all blocks and encodes each distinct one once.
3. The ids return to their blocks and take the places of the word numbers.

Decoding joins every id with its piece of text.
"""

from __future__ import annotations

import functools
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import slices
from rivulet.workspace import scratch_path

#: Words are dealt into so many buckets; that many tasks at most share the encoding.
BUCKETS = 1024
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers below 2**32, byte by byte, as small ones leave most bytes zero."""
    return zstd.compress(values.astype("<u4").view("u1").reshape(-1, 4).T.tobytes(), 3)


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstd.decompress(data), "u1").reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words begin in the UTF-8 bytes of texts: at each text, and where white space follows none.

    A space after white space beyond ASCII, such as U+3000, belongs to the run before it.
    """
    at = np.flatnonzero(_SPACE[data[1:]] & (data[:-1] > 0x20) & (data[:-1] != 0x7F)) + 1
    wide = np.flatnonzero(data[at - 1] >= 0x80)  # the character before ends at - 1
    last, middle, first = (data[np.maximum(at[wide] - i, 0)] for i in (1, 2, 3))
    blank = ((middle == 0xC2) & np.isin(last, [0x85, 0xA0])
             | (first == 0xE1) & (middle == 0x9A) & (last == 0x80)
             | (first == 0xE2) & (middle == 0x80) & ((last <= 0x8A) | np.isin(last, [0xA8, 0xA9, 0xAF]))
             | (first == 0xE2) & (middle == 0x81) & (last == 0x9F)
             | (first == 0xE3) & (middle == 0x80) & (last == 0x80))
    cuts = np.zeros(len(data) + 1, bool)
    cuts[np.delete(at, wide[blank])] = True
    cuts[offsets] = True
    return np.flatnonzero(cuts[:-1])


def _cut(doc_id: str, text: str, block_bytes: int, kind: pa.DataType):
    """Rows of words (``bucket`` from 0) and one of positions (``bucket`` -1) for each block."""
    schema = pa.schema([("block", pa.string()), ("bucket", pa.int32()), ("sizes", pa.binary()),
                        ("data", pa.binary()), ("ids", pa.list_(kind)), ("counts", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()
        for number, batch in enumerate(slices(batches, text, block_bytes)):
            texts = batch.column(text).cast(pa.large_binary()).fill_null(b"")
            _, offsets, data = texts.buffers()
            offsets = np.frombuffer(offsets, "i8")[texts.offset:texts.offset + len(texts) + 1]
            data = np.frombuffer(data or b"", "u1")[offsets[0]:offsets[-1]]
            offsets = offsets - offsets[0]
            starts = word_starts(data, offsets) if len(data) else np.zeros(0, "i8")
            words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(
                np.append(starts, len(data)).astype("i8")), pa.py_buffer(data)]).dictionary_encode()
            at, words = words.indices.to_numpy(), words.dictionary
            counts = np.bincount(at, minlength=len(words))
            bucket = np.fromiter((zlib.crc32(w) % BUCKETS for w in words.to_pylist()), "i8", len(words))
            order = np.lexsort((-counts, bucket))
            rank = np.empty(len(order), "i8")
            rank[order[np.argsort(-counts[order], kind="stable")]] = np.arange(len(order))
            block = f"{partition}-{number}"
            per_doc = np.diff(np.searchsorted(starts, offsets))
            rows = [{"block": block, "bucket": -1, "sizes": _pack(per_doc), "data": _pack(rank[at]),
                     "ids": batch.column(doc_id).to_pylist(), "counts": _pack(counts[order])}]
            words = words.take(pa.array(order)).to_pylist()
            edges = np.searchsorted(bucket[order], np.arange(BUCKETS + 1))
            for i in np.flatnonzero(np.diff(edges)):
                part = words[edges[i]:edges[i + 1]]
                rows.append({"block": block, "bucket": int(i), "data": zstd.compress(b"".join(part), 3),
                             "sizes": _pack(np.fromiter(map(len, part), "u4"))})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return run


@functools.lru_cache(maxsize=1)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_words(path: str):
    """The ids of each bucket's words, which stand together; each distinct word is encoded once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, bucket, known = _tokenizer(path), None, {}
        for batch in batches:
            sizes, data = [], []
            for row in batch.select(["bucket", "sizes", "data"]).to_pylist():
                if row["bucket"] != bucket:
                    bucket, known = row["bucket"], {}
                ends = np.cumsum(_unpack(row["sizes"]), dtype="i8").tolist()
                joined = zstd.decompress(row["data"])
                words = [joined[a:b] for a, b in zip([0, *ends], ends)]
                new = [w for w in words if w not in known]
                found = tokenizer.encode_batch([w.decode() for w in new], add_special_tokens=False)
                known.update((w, np.asarray(x.ids, "<u4").tobytes()) for w, x in zip(new, found))
                ids = [known[w] for w in words]
                sizes.append(_pack(np.fromiter((len(x) // 4 for x in ids), "u4")))
                data.append(_pack(np.frombuffer(b"".join(ids), "<u4")))
            yield pa.RecordBatch.from_arrays([batch.column("block"), batch.column("bucket"),
                                              pa.array(sizes, pa.binary()), pa.array(data, pa.binary())],
                                             names=["block", "bucket", "sizes", "data"])

    return run


def _assemble(doc_id: str, kind: pa.DataType):
    """Put ids in the place of a block's word numbers, which count its buckets' words in order."""
    def documents(block: dict, parts: list[dict]) -> pa.RecordBatch:
        sizes = np.concatenate([np.zeros(0, "i8"), *(_unpack(p["sizes"]).astype("i8") for p in parts)])
        ids = np.concatenate([np.zeros(0, "<u4"), *(_unpack(p["data"]) for p in parts)])
        by_count = np.argsort(-_unpack(block["counts"]).astype("i8"), kind="stable")
        table = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(
            np.append(0, 4 * np.cumsum(sizes)).astype("i8")), pa.py_buffer(ids.tobytes())])
        placed = table.take(pa.array(by_count[_unpack(block["data"])]))
        ends = np.frombuffer(placed.buffers()[1], "i8")[:len(placed) + 1] if len(placed) else np.zeros(1, "i8")
        edges = ends[np.append(0, np.cumsum(_unpack(block["sizes"]), dtype="i8"))]
        texts = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [
            None, pa.py_buffer(edges.astype("i8")), placed.buffers()[2] if len(placed) else pa.py_buffer(b"")])
        return pa.RecordBatch.from_arrays([pa.array(block["ids"], kind), pa.array(np.diff(edges) // 4),
                                           texts.cast(pa.binary())], names=[doc_id, "n_tokens", "ids"])

    def run(blocks: pa.Table, words: pa.Table) -> pa.Table:
        parts = sorted(words.to_pylist(), key=lambda part: part["bucket"])
        return pa.Table.from_batches([documents(block, parts) for block in blocks.to_pylist()])

    return run


def _filed(blocks: DataFrame) -> DataFrame:
    """Write blocks once, in files by block, so that ids can join them where they lie."""
    spark = blocks.sparkSession
    name = f"blocks_{uuid.uuid4().hex}"
    (blocks.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "block")
     .option("path", scratch_path(spark, "blocks")).saveAsTable(name))
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the files stay, as they have a path of their own
    return table


def encode(docs: DataFrame, tokenizer: str, block_bytes: int = 16 << 20, doc_id: str = "doc_id",
           text: str = "text") -> DataFrame:
    """``doc_id, n_tokens, ids`` of every whole text, ids as little-endian unsigned 32-bit numbers.

    ``tokenizer`` is the path, on every executor, of a tokenizers file with byte-level
    byte-pair encoding.  The ids are those of the library without added special tokens;
    a special token's string within a text becomes that token.  Null and empty texts have
    no ids, each row gives a row whatever its id, and other columns are ignored.  A task
    holds a block of ``block_bytes`` of text, or one longer text.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    field = docs.schema[doc_id].dataType
    name, kind = field.simpleString(), to_arrow_type(field)
    # Written once, so that positions and words stay in step when a lost task runs again.
    blocks = _filed(docs.select(doc_id, text).mapInArrow(
        _cut(doc_id, text, block_bytes, kind),
        f"block string, bucket int, sizes binary, data binary, ids array<{name}>, counts binary"))
    words = (blocks.where("bucket >= 0").select("block", "bucket", "sizes", "data")
             .repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(_encode_words(tokenizer), "block string, bucket int, sizes binary, data binary"))
    return blocks.where("bucket < 0").groupBy("block").cogroup(words.groupBy("block")).applyInArrow(
        _assemble(doc_id, kind), f"{doc_id} {name}, n_tokens long, ids binary")


def pieces(tokenizer: str) -> list[bytes]:
    """The bytes behind each id; an id without a token has none."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    vocabulary = _tokenizer(tokenizer).get_vocab(with_added_tokens=True)
    out = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        out[i] = bytes(byte_of[c] for c in token) if byte_of.keys() >= set(token) else token.encode()
    return out


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with the ``text`` behind its ``ids``, special tokens included.

    Bytes that aren't valid UTF-8 become U+FFFD, ids beyond the vocabulary nothing, and
    null ids a null text.  A column already named ``text`` is replaced.
    """
    table = pieces(tokenizer)  # one entry for each id of the vocabulary
    kept = encoded.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = pa.array([*table, b""], pa.large_binary())
        for batch in slices(batches, "ids", 8 << 20):
            texts = []
            for x in batch.column("ids"):
                ids = np.frombuffer(x.as_py() or b"", "<u4")
                found = piece.take(pa.array(np.minimum(ids, len(table))))
                data = found.buffers()[2].to_pybytes() if len(ids) else b""
                texts.append(data.decode(errors="replace") if x.is_valid else None)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=[*batch.schema.names, "text"])

    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema]
    return kept.mapInArrow(run, ", ".join([*columns, "text string"]))
