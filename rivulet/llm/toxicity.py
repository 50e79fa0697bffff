"""Toxicity by compression distance between two zstandard dictionaries.

One dictionary is trained on ordinary text, the other on toxic text.  A window
of a toxic text compresses better with the toxic dictionary, because it holds
the words that set such texts apart.  The bytes saved over all windows of a
text, against a calibrated threshold, give its score.

To tell an abusive word from one that a copied text happens to repeat, training
counts the different neighbours a word has, not its occurrences.  Words that take
many forms are too rare one by one, so parts of words are compared as well.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import slices
from rivulet.llm.spans import TextBlock

_TRIM = b".,;:!?\"'()#*$%&|<>"


@dataclass(frozen=True)
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    weights: tuple[float, float, float]  # of the bytes saved, of the best window, and a constant


def _neighbours(texts: list[str]) -> dict[bytes, int]:
    """How many different pairs of neighbours each word has."""
    found = defaultdict(set)
    for text in texts:
        words = [b"", *(w.strip(_TRIM) for w in text.encode().lower().split()), b""]
        for before, word, after in zip(words, words[1:], words[2:]):
            found[word].add(hash((before, after)))
    return {w: len(x) for w, x in found.items() if w}


def _parts(word: bytes, size: int = 5) -> set[str]:
    """The runs of ``size`` characters in a word, its borders included as spaces."""
    text = f" {word.decode(errors='replace')} "
    return {text[i:i + size] for i in range(len(text) - size + 1)}


def _often(k: int, other: int, share: float, times: float = 4.0) -> bool:
    """Whether the rate behind ``k`` is ``times`` that behind ``other``, whatever the class sizes."""
    return k * (1 - share) > times * share * other


def _telling(here: dict, there: dict, share: float) -> dict:
    """What occurs significantly more often ``here`` than its ``share``, with its deviance."""
    found = {}
    for item, k in here.items():
        expected = (k + there.get(item, 0)) * share
        if k >= 4 and _often(k, there.get(item, 0), share):
            found[item] = 2 * (k * np.log(k / expected) - (k - expected))
    return {item: x for item, x in found.items() if x > 25}


def train_dictionaries(toxic: list[str], ordinary: list[str], common_words: int = 4000,
                       toxic_words: int = 1000) -> tuple[bytes, bytes]:
    """Contents of the ordinary and of the toxic dictionary, the most frequent words last.

    Both end up with the common words of ordinary text; the toxic one adds the
    words that toxic texts use significantly more often, and those of their
    words, however rare, that hold a part they use significantly more often.
    """
    here, there = _neighbours(toxic), _neighbours(ordinary)
    share = sum(here.values()) / max(1, sum(here.values()) + sum(there.values()))
    parts = []
    for counts in (here, there):
        parts.append(defaultdict(int))
        for word, k in counts.items():
            for part in _parts(word):
                parts[-1][part] += k
    words, marks = _telling(here, there, share), _telling(*parts, share).keys()
    added = sorted((w for w, k in here.items() if w in words or (
        _often(k, there.get(w, 0), share) and not marks.isdisjoint(_parts(w)))),
        key=lambda w: (here[w], w))
    common = sorted((w for w in there if w not in words), key=lambda w: (there[w], w))
    plain = b" " + b" ".join(common[-common_words:]) + b" "
    return plain, plain + b" ".join(added[-toxic_words:]) + b" "


@functools.lru_cache(maxsize=2)
def _compressors(dictionaries: tuple[bytes, bytes]) -> list[zstd.ZstdCompressor]:
    options = zstd.ZstdCompressionParameters.from_level(
        3, format=zstd.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_checksum=0,
        write_dict_id=0, min_match=6, strategy=zstd.STRATEGY_GREEDY)
    made = []
    for content in dictionaries:
        data = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(compression_params=options)
        made.append(zstd.ZstdCompressor(dict_data=data, compression_params=options))
    return made


def saved_bytes(texts: pa.Array, dictionaries: tuple[bytes, bytes],
                window: int = 16) -> np.ndarray:
    """Per text: bytes saved for its length, and the most saved in one window."""
    block = TextBlock(texts, fold=True)
    begin = np.cumsum(block.n_words) - block.n_words
    at = np.arange(len(block.starts)) - begin[block.doc]
    opens = np.flatnonzero(at % window == 0)
    doc = block.doc[opens]
    closes = np.minimum(opens + window, (begin + block.n_words)[doc]) - 1
    starts = np.maximum(block.starts[opens] - 1, block.offsets[doc])
    spans = np.stack([starts, block.ends[closes] - starts], axis=1).astype("u8")
    out = np.zeros((block.n, 2))
    if len(spans):
        source = zstd.BufferWithSegments(block.data.tobytes(), spans.tobytes())
        sizes = [np.fromiter(map(len, c.multi_compress_to_buffer(source, threads=1)), "i8")
                 for c in _compressors(dictionaries)]
        gain = np.maximum(sizes[0] - sizes[1] - 2, 0)
        windows = np.bincount(doc, minlength=block.n)
        out[:, 0] = np.bincount(doc, gain, block.n) / np.maximum(windows, 1) ** 0.7
        np.maximum.at(out[:, 1], doc, gain)
    return out


def _probability(features: np.ndarray, weights) -> np.ndarray:
    margin = features @ np.asarray(weights[:2]) + weights[2]
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _calibrate(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-2) -> tuple[float, ...]:
    """Logistic regression by Newton's method."""
    x = np.column_stack([features, np.ones(len(features))])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(3),
                               x.T @ (labels - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(w.tolist())


def train(docs: DataFrame, labels: DataFrame, sample: int = 3000, max_chars: int = 20_000,
          label: str = "toxic", doc_id: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Train on a bounded sample of labelled texts, drawn by a hash of their ids.

    The sample is at most ``sample`` toxic and twice as many ordinary ids of
    ``labels``, without those of texts above ``max_chars`` characters.  Four fifths train the dictionaries, and
    the rest, which they haven't seen, the threshold.  Without texts of both
    kinds every score is 0.
    """
    known = labels.select(F.col(doc_id).alias("id"), F.col(label).alias("label"))
    place = F.xxhash64("id")
    ids = (known.where("label = 1").orderBy(place, "id").limit(sample)
           .union(known.where("label = 0").orderBy(place, "id").limit(2 * sample)))
    rows = (docs.join(F.broadcast(ids), docs[doc_id] == F.col("id"))  # 3 * sample ids at most
            .where(F.char_length(text) <= max_chars)
            .select(place.alias("place"), F.col(text).alias("text"), "label").collect())
    drawn = {x: [r.text for r in sorted(rows) if r.label == x] for x in (0, 1)}
    if not drawn[0] or not drawn[1]:
        return ToxicityModel(b" ", b" ", (0.0, 0.0, -30.0))
    fit = {x: [t for i, t in enumerate(texts) if i % 5] or texts for x, texts in drawn.items()}
    check = {x: texts[::5] for x, texts in drawn.items()}
    ordinary, toxic = train_dictionaries(fit[1], fit[0])
    features = saved_bytes(pa.array(check[1] + check[0]), (ordinary, toxic))
    labels = np.repeat([1.0, 0.0], [len(check[1]), len(check[0])])
    return ToxicityModel(ordinary, toxic, _calibrate(features, labels))


def score(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id",
          text: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) of each whole text.

    Null and empty texts save no bytes and get the lowest score.  Other
    columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, 2 << 20):
            features = saved_bytes(batch.column(text), (model.ordinary, model.toxic))
            yield pa.RecordBatch.from_arrays(
                [batch.column(doc_id), pa.array(_probability(features, model.weights))],
                names=["doc_id", "score"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(run, f"doc_id {kind}, score double")
