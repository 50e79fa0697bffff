r"""Group the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced character separates them.
They are found through an index of grams of variable length.  A gram starts at
every character of a word and grows while it is frequent, up to ``longest``
characters, so common beginnings get long, telling grams and rare ones stay short.

A change of one character touches only the grams that cover it.  If no character
of a word is covered by more than ``k`` grams, any near word shares all but ``k``
of its grams, and so one at least of its ``k + 1`` rarest.  Only the lists of those
are merged: words meet where a rare gram stands at the same place.  Most meetings end
at a comparison of 64-bit signatures of all neighbouring letters; the rest is verified.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import lower_ascii, saved

#: Letters A-Z and the code points from U+00C0 to U+00FF.
LETTER = "[A-Za-zÀ-ÿ]"
_OPEN, _CLOSE = "^", "$"  # no letters, so they mark a word's ends
_GRAMS = "word string, n long, sign long, grams array<struct<gram:string,at:int>>"


def corpus_words(docs: DataFrame, min_chars: int = 7, min_count: int = 2,
                 text: str = "text") -> DataFrame:
    """``word, n``: runs of letters, A-Z in lower case, with their occurrences."""
    runs = F.regexp_extract_all(text, F.lit(f"{LETTER}{{{min_chars},}}"), F.lit(0))
    return (docs.select(F.explode(runs).alias("word")).groupBy(lower_ascii(F.col("word")).alias("word"))
            .agg(F.count("*").alias("n")).where(F.col("n") >= min_count))


def gram_dictionary(words: DataFrame, longest: int = 4, share: float = 5e-5) -> dict[str, int]:
    """Grams of 2 to ``longest - 1`` characters that make up more than ``share`` of their length's.

    That is at most ``1 / share`` grams of each length, however many words there are.
    """
    marked = F.concat(F.lit(_OPEN), "word", F.lit(_CLOSE))
    places = words.select(marked.alias("word"), F.explode(F.sequence(
        F.lit(1), F.char_length(marked) - 1)).alias("at"))
    counts = (places.select(F.explode(F.array_distinct(F.array([
        F.substring("word", F.col("at"), F.lit(size)) for size in range(2, longest)]))).alias("gram"))
              .groupBy(F.char_length("gram").alias("size"), "gram").agg(F.count("*").alias("n")))
    least = counts.groupBy("size").agg((F.sum("n") * share).alias("least"))
    return {r.gram: r.n for r in counts.join(least, "size").where("n > least").collect()}


def grams_of(word: str, frequent: dict[str, int], longest: int) -> list[tuple[str, int]]:
    """Every gram of a word with its place."""
    marked, out = _OPEN + word + _CLOSE, []
    for i in range(len(marked) - 1):
        end = i + 2
        while end - i < longest and end < len(marked) and marked[i:end] in frequent:
            end += 1
        out.append((marked[i:end], i))
    return out


def touched(grams: list[tuple[str, int]]) -> int:
    """The most grams that cover one character, and so the most that one change can touch."""
    cover = [0] * (len(grams) + 1)
    for gram, i in grams:
        for j in range(i, i + len(gram)):
            cover[j] += 1
    return max(cover)


def signature(word: str, bits: dict[str, int]) -> int:
    """64 bits, one set for each two neighbouring characters; ``bits`` remembers which.

    A change of one character takes away two such pairs at most and adds two at most.
    """
    marked, out = _OPEN + word + _CLOSE, 0
    for i in range(len(marked) - 1):
        pair = marked[i:i + 2]
        if pair not in bits:
            bits[pair] = 1 << zlib.crc32(pair.encode()) % 64
        out |= bits[pair]
    return out - (1 << 64) if out >> 63 else out


def _rarity(gram: str, frequent: dict[str, int]) -> float:
    """Expected count of a gram from its parts; the same for every word that holds it."""
    parts = [gram[i:i + 3] for i in range(len(gram) - 2)] or [gram]
    expected = 1.0
    for i, part in enumerate(parts):
        expected *= frequent.get(part, 1) / (frequent.get(part[:2], 1) if i else 1)
    return expected


def _rare_grams(frequent: dict[str, int], longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity: dict[str, float] = {}
        bits: dict[str, int] = {}
        for batch in batches:
            out, signs = [], []
            for word in batch.column("word").to_pylist():
                grams = grams_of(word, frequent, longest)
                for gram, _ in grams:
                    if gram not in rarity:
                        rarity[gram] = _rarity(gram, frequent)
                grams.sort(key=lambda x: (rarity[x[0]], x))
                out.append([{"gram": g, "at": i} for g, i in grams[:touched(grams) + 1]])
                signs.append(signature(word, bits))
            if len(rarity) > 500_000:
                rarity.clear()
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), batch.column("n"), pa.array(signs, pa.int64()), pa.array(out, pa.list_(
                    pa.struct([("gram", pa.string()), ("at", pa.int32())])))],
                names=["word", "n", "sign", "grams"])

    return run


def near_pairs(words: DataFrame, longest: int = 4) -> DataFrame:
    """``a, a_n, b, b_n`` for every two words one change apart, each pair once.

    ``words`` holds distinct words as ``word`` and their counts as ``n``.  Words
    need ``longest`` characters, so that a near word always shares a gram.
    """
    index = words.select("word", "n").mapInArrow(_rare_grams(gram_dictionary(words, longest), longest), _GRAMS)
    held = index.select("word", "n", "sign", F.char_length("word").alias("size"), F.explode("grams").alias("g"))

    def key(at, size):
        return F.xxhash64("g.gram", at, size)

    at, size = F.col("g.at"), F.col("size")
    here = held.select(key(at, size).alias("key"), F.col("word").alias("a"),
                       F.col("n").alias("a_n"), F.col("sign").alias("a_sign"))
    # A longer word has the gram at the same place before the new character, one later after it.
    there = held.select(F.explode(F.array(key(at, size), key(at, size + 1), key(at + 1, size + 1)))
                        .alias("key"), F.col("word").alias("b"), F.col("n").alias("b_n"), F.col("sign").alias("b_sign"))
    alike = F.bit_count(F.col("a_sign").bitwiseXOR(F.col("b_sign"))) <= 4
    once = (F.char_length("a") > F.char_length("b")) | (F.col("a") < F.col("b"))
    return (here.join(there, "key").where(alike & once & (F.levenshtein("a", "b", 1) == 1))
            .select("a", "a_n", "b", "b_n").distinct())


def group_variants(words: DataFrame, ratio: int = 10, longest: int = 4) -> DataFrame:
    """``word, form, root, n, n_near, form_n``: the usual spelling behind each word.

    A word's ``form`` is its most frequent near word (ties: the first in code-point
    order), if that occurs ``ratio`` times as often; otherwise null.  ``root`` follows
    forms to the last one, and is the word itself where it has none.  ``words`` is as
    for :func:`near_pairs`; an empty table gives an empty one.
    """
    words = saved(words.select("word", "n"), "words")
    pairs = near_pairs(words, longest)
    both = pairs.select(F.col("a").alias("word"), F.struct((-F.col("b_n")).alias("n"), F.col("b").alias("form")).alias("near")).union(
        pairs.select(F.col("b"), F.struct(-F.col("a_n"), F.col("a"))))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("near"))
    usual = -F.col("near.n") >= ratio * F.col("n")
    found = saved(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("near.form")).alias("form"), F.when(usual, -F.col("near.n")).alias("form_n")), "forms")
    # Each step multiplies the count by the ratio, which bounds the chain; a round doubles its reach.
    low, high = found.agg(F.min("n"), F.max("n")).first()
    steps = int(math.log(high / low, ratio)) + 1 if low else 1
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(ahead, "root", "left")
                      .select("word", F.coalesce("next", "root").alias("root")), "roots")
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, min_chars: int = 7, min_count: int = 2, ratio: int = 10,
                      text: str = "text") -> DataFrame:
    """:func:`group_variants` for the words of whole texts.

    Null and empty texts have no words; repeated rows count each time; other columns are ignored.
    """
    return group_variants(corpus_words(docs, min_chars, min_count, text), ratio)
