"""Quality rules: references of languages, and distances against a plain version."""

from __future__ import annotations

import math
from collections import Counter

import pytest

divergence = pytest.importorskip("rivulet.llm.divergence")

from tests.llm.corpus import LOWER, WORD, rows

SCHEMA = "doc_id long, text string, lang string"
CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\n\x0b\x0c\r",
           ".,;:'\"-()", "!?", "#*$%&|<>"]


def test_odd_texts_in_a_language_of_their_own_diverge(spark):
    prose = "the cat and the dog went to the river and it was a good day for all of them in that town "
    junk = "%%zq ##xw |||kkj <<vv>> $$$ qqx&& " * 20  # made up: no prose at all
    made = [(i, prose * 5, "en") for i in range(30)] + [(100, junk, "zz"), (101, junk + "%", "en")]
    judged = divergence.judge(spark.createDataFrame(made, SCHEMA)).collect()
    assert {r.doc_id for r in judged if r.diverges} == {100, 101}


def test_no_language_has_enough_documents(spark):
    few = spark.createDataFrame([(1, "%% ## " * 100, "en"), (2, None, None)], SCHEMA)
    for docs, n in ((few, 2), (few.limit(0), 0)):
        judged = divergence.judge(docs).collect()
        assert len(judged) == n
        assert all(r.class_distance is None and not r.diverges for r in judged)


def histograms(text: str) -> tuple[Counter, Counter]:
    classes = Counter(next((i for i, c in enumerate(CLASSES) if x in c), 7 if x >= "\u00c0" else -1)
                      for x in text)
    del classes[-1]
    known = set(divergence.COMMON_WORDS)
    return classes, Counter(w if w in known else "" for w in WORD.findall(text.translate(LOWER)))


def distance(p: Counter, q: Counter) -> float:
    total = 0.0
    for k in p.keys() | q.keys():
        x, y = p[k] / p.total(), q[k] / q.total()
        total += sum(a * math.log2(2 * a / (x + y)) for a in (x, y) if a)
    return math.sqrt(max(0.0, total / 2))


def test_distances_equal_a_plain_version(spark):
    docs = [(r[0], f"{r[1]} the and of #{r[0]}" if r[1] else r[1], r[2]) for r in rows(n=40)]
    measured = {i: histograms(t) for i, t, _ in docs if t and WORD.search(t)}
    reference = [sum((measured[i][k] for i, _, lang in docs if lang and i in measured), Counter())
                 for k in (0, 1)]
    checked = 0
    for r in divergence.judge(spark.createDataFrame(docs, SCHEMA)).collect():
        if r.doc_id in measured:
            wanted = [distance(measured[r.doc_id][k], reference[k]) for k in (0, 1)]
            assert [r.class_distance, r.word_distance] == pytest.approx(wanted, abs=1e-6)
            assert r.n_symbols == measured[r.doc_id][0][6]
            assert r.diverges == (r.n_words >= 50 and (wanted[0] > 0.27 or wanted[1] > 0.3))
            checked += 1
    assert checked > 60
