"""Quality rules by distribution divergence from language references.

Two histograms describe a text: its character classes, and which of the common
words of a few languages it uses, with all its other words as one more class, so
that a text without any common word is far from every language.  A language's
reference is the sum of the histograms of all documents in that language, if there
are enough of them.  A text whose Jensen-Shannon distance to the nearest reference
is too large doesn't read like any of them.
Short texts have rough histograms, so only longer ones are judged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import saved, slices
from rivulet.llm.spans import TextBlock, repeated

#: The most common words of English, German, French and Spanish.
COMMON_WORDS = """
the of and to a in is that it for was on are as with he be by this at
der die und das von den mit ist für auf ein eine nicht sich zu des im dem es auch
de la le et les des en un une du que est pour dans qui par sur au il pas
el los las y que en un una por con para del se su al no es lo como más
""".split()

_CLASSES = {"lower": range(97, 123), "upper": range(65, 91), "digit": range(48, 58),
            "space": [32, *range(9, 14)], "stop": b".,;:'\"-()", "loud": b"!?",
            "symbol": b"#*$%&|<>", "letter": range(0xC3, 0xF8)}
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SCHEMA = ", ".join(f"{x} long" for x in STATISTICS) + ", classes array<long>, words array<long>"


def _common() -> tuple[np.ndarray, np.ndarray]:
    words = sorted(set(COMMON_WORDS))
    block = TextBlock(pa.array(words))
    h = block.hashes(block.starts, block.ends)
    return np.sort(h), np.argsort(h)


def _measure(texts: pa.Array, common: tuple[np.ndarray, np.ndarray]) -> dict[str, np.ndarray]:
    block = TextBlock(texts)
    n, data, doc = block.n, block.data, block.doc
    table = np.full(256, len(_CLASSES), "u1")
    for i, chars in enumerate(_CLASSES.values()):
        table[list(chars)] = i
    kind = table[data]
    classes = np.stack([block.count(kind == i) for i in range(len(_CLASSES))], axis=1)
    characters = block.count((data & 0xC0) != 0x80)

    line_doc, a, b = block.lines()
    _, later = repeated(line_doc, block.hashes(a, b))
    first, shingle = block.shingles(5)
    many, _ = repeated(doc[first], shingle)
    cover = np.zeros(len(doc) + 6, "i8")
    np.add.at(cover, first[many], 1)
    np.add.at(cover, first[many] + 5, -1)
    covered = np.cumsum(cover)[:len(doc)] > 0

    folded = TextBlock(texts, fold=True)
    h = folded.hashes(folded.starts, folded.ends)
    hashes, names = common
    at = np.minimum(np.searchsorted(hashes, h), len(hashes) - 1)
    hit = hashes[at] == h
    word = np.where(hit, names[at], len(names))
    words = np.bincount(doc * (len(names) + 1) + word, minlength=n * (len(names) + 1))
    return {"n_words": block.n_words, "word_chars": characters - classes[:, 3],
            "n_symbols": block.count(_SYMBOL[data]),
            "n_dup_lines": np.bincount(line_doc[later], minlength=n),
            "n_repeat_words": np.bincount(doc[covered], minlength=n),
            "classes": classes, "words": words.reshape(n, len(names) + 1)}


def measured(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    r"""The columns ``keep`` and the statistics and histograms of each whole text.

    Words are runs of characters other than ASCII white space.  ``word_chars``
    counts the characters in them, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` lines with a word that equal an earlier line, and
    ``n_repeat_words`` words in 5-word windows that the text repeats.
    """
    common = _common()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, 2 << 20):
            found = _measure(batch.column(text), common)
            columns = [batch.column(c) for c in keep]
            for x in found.values():
                flat = pa.array(np.ascontiguousarray(x, "i8").ravel())
                columns.append(flat if x.ndim == 1 else pa.ListArray.from_arrays(
                    pa.array(np.arange(0, x.size + 1, x.shape[1], dtype="i4")), flat))
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, *found])

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    return docs.select(*keep, text).mapInArrow(run, f"{kept}, {_SCHEMA}")


def _shares(histogram: Column) -> Column:
    total = F.aggregate(histogram, F.lit(0.0), lambda a, x: a + x)
    return F.transform(histogram, lambda x: F.when(total > 0, x / total).otherwise(0.0))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) of two arrays of shares."""
    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)
    terms = F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2))


def language_references(measures: DataFrame, lang: str = "lang", min_docs: int = 20,
                        min_words: int = 1000) -> DataFrame:
    """``lang, classes, words``: the summed histograms of each language as shares.

    A language with fewer than ``min_docs`` documents or ``min_words`` words gives no
    reference: a few odd texts under a name of their own would otherwise vouch for
    themselves.
    """
    def total(name: str, width: int) -> Column:
        return F.array(*[F.sum(F.col(name)[i]).cast("double") for i in range(width)])
    return (measures.where(F.col(lang).isNotNull()).groupBy(lang)
            .agg(F.count("*").alias("docs"), F.sum("n_words").alias("n_words"),
                 total("classes", len(_CLASSES)).alias("classes"),
                 total("words", len(set(COMMON_WORDS)) + 1).alias("words"))
            .where((F.col("docs") >= min_docs) & (F.col("n_words") >= min_words))
            .select(lang, _shares(F.col("classes")).alias("classes"),
                    _shares(F.col("words")).alias("words")))


def judge(docs: DataFrame, max_class_distance: float = 0.27, max_word_distance: float = 0.3,
          min_words: int = 50, doc_id: str = "doc_id", text: str = "text",
          lang: str = "lang", min_reference_docs: int = 20,
          min_reference_words: int = 1000) -> DataFrame:
    """``doc_id``, the statistics, ``class_distance``, ``word_distance`` and ``diverges``.

    Distances are those to the nearest language reference, by their sum.  A
    document of at least ``min_words`` words diverges when either distance is
    above its limit; shorter ones never do.  Documents without a language, or in
    one with fewer than ``min_reference_docs`` documents or ``min_reference_words``
    words, are judged too but add to no reference; without any reference, distances
    are null and nothing diverges.  Other columns are ignored.
    """
    measures = saved(measured(docs, text, (doc_id, lang)), "measures")
    # One row per language; collected into a single row that joins every document.
    references = language_references(
        measures, lang, min_reference_docs, min_reference_words).agg(
        F.collect_list(F.struct("classes", "words")).alias("references"))
    classes, words = _shares(F.col("classes")), _shares(F.col("words"))
    distances = F.transform("references", lambda r: F.struct(
        js_distance(F.col("p"), r["classes"]).alias("c"),
        js_distance(F.col("q"), r["words"]).alias("w")))
    nearest = F.array_min(F.transform(distances, lambda d: F.struct(
        (d["c"] + d["w"]).alias("sum"), d["c"].alias("class_distance"),
        d["w"].alias("word_distance"))))
    return (measures.withColumns({"p": classes, "q": words}).join(F.broadcast(references))
            .withColumn("nearest", nearest)
            .select(doc_id, *STATISTICS, "nearest.class_distance", "nearest.word_distance")
            .withColumn("diverges", F.coalesce(
                (F.col("n_words") >= min_words)
                & ((F.col("class_distance") > max_class_distance)
                   | (F.col("word_distance") > max_word_distance)), F.lit(False))))
