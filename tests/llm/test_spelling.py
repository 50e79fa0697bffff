"""Spelling groups against a comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

pytest.importorskip("rivulet.llm")

from rivulet.llm import spelling
from tests.llm.corpus import LOWER, SCHEMA


def changed(word: str, rng: random.Random, letters: str) -> str:
    i = rng.randrange(len(word))
    return rng.choice([word[:i] + word[i + 1:], word[:i] + rng.choice(letters) + word[i:],
                       word[:i] + rng.choice(letters) + word[i + 1:]])


def made_up_texts(seed: int, letters: str) -> list[str | None]:
    rng = random.Random(seed)
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(7, 11))) for _ in range(60)]
    weights = [300.0] * len(words)
    for weight in (15.0, 0.8):  # variants of variants, each far rarer
        words += [changed(w, rng, letters) for w in words]
        weights += [weight] * len(weights)
    texts = [" ".join(rng.choice((w, w.upper())) for w in rng.choices(words, weights, k=1500))
             for _ in range(30)]
    return [*texts, None, "", "short", "é" * 9 + "×" + "é" * 9 + "-abcdefg1abcdefg", "abcdefgh " * 30]


def one_change(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:])


def plain_groups(texts, ratio=10):
    words = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in words.items() if len(w) >= 7 and n >= 2}
    out, forms = {}, {}
    for w, n in words.items():
        near = sorted((-words[x], x) for x in words if one_change(w, x))
        usual = bool(near) and -near[0][0] >= ratio * n
        forms[w] = near[0][1] if usual else None
        out[w] = (n, len(near), -near[0][0] if usual else None)
    rows = []
    for w, (n, n_near, form_n) in out.items():
        root = w
        while forms[root]:
            root = forms[root]
        rows.append((w, forms[w], root, n, n_near, form_n))
    return sorted(rows, key=lambda r: r[0])


@pytest.mark.parametrize("seed, letters", [(1, "abc"), (2, "aeiouéßlrstn")])
def test_equals_a_comparison_of_all_words(spark, seed, letters):
    texts = made_up_texts(seed, letters)
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(4)
    expected = plain_groups(texts)
    assert any(r[1] for r in expected) and any(r[1] != r[2] for r in expected if r[1])
    got = spelling.spelling_variants(docs).collect()
    assert sorted(map(tuple, got), key=lambda r: r[0]) == expected


def test_a_change_touches_no_more_grams_than_stated():
    rng = random.Random(3)
    frequent = {"ab": 9, "ba": 9, "aba": 5, "^a": 4, "a$": 3, "bab": 2}
    for _ in range(3000):
        word = "".join(rng.choice("abc") for _ in range(rng.randint(7, 12)))
        other = changed(word, rng, "abc")
        grams = spelling.grams_of(word, frequent, 4)
        left = Counter(g for g, _ in grams)
        shared = sum((left & Counter(g for g, _ in spelling.grams_of(other, frequent, 4))).values())
        assert shared >= len(grams) - spelling.touched(grams) >= 1


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], SCHEMA)).collect() == []


def test_frequent_grams_are_counted_by_length(spark):
    words = spark.createDataFrame([("ababab",), ("abcdef",)], "word string")
    grams = Counter(w[i:i + k] for w in ("^ababab$", "^abcdef$") for k in (2, 3) for i in range(len(w) - k + 1))
    found = spelling.gram_dictionary(words, 4, share=0.1)
    assert found == {g: n for g, n in grams.items() if n > 0.1 * (14, 12)[len(g) - 2]}
