"""The source audit against a plain count of every term."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

pytest.importorskip("rivulet.llm")

from rivulet.llm import source_audit
from tests.llm.corpus import LOWER, SCHEMA, rows

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_audit(docs, min_docs, top):
    counts, holds, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in docs:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        counts[lang, source].update(terms)
        holds[lang].update(set(terms))
    out = []
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in holds[lang].items() if n >= min_docs]
        sources = sorted(s for x, s in groups if x == lang)
        whole = sum((counts[lang, s] for s in sources), Counter())

        def rates(count):
            size = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (size + len(kept)) for t in kept}

        q = rates(whole)
        p = {s: rates(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode())
                     for o in sources if o != s]
            terms = [(-((p[s][t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept
                     if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, i + 1)
                        for i, (value, item) in enumerate(found)]
    return sorted(out)


@pytest.mark.parametrize("min_docs, top", [(3, 7), (1, 200), (1000, 5)])
def test_equals_a_plain_count(spark, min_docs, top):
    made_up = [(r[1], ("en", "de", None)[r[0] % 3], r[3]) for r in rows()]
    made_up += [("Straße ÄÖ \U0001f600x the THE", "de", "s9"), (None, "xx", "a"), ("1 2 3", "xx", "b"),
                ("", "", ""), (None, "de", "empty")]
    docs = spark.createDataFrame(made_up, "text string, lang string, source string").repartition(5)
    got = source_audit.audit(docs, min_docs, top).collect()
    assert sorted(map(tuple, got)) == plain_audit(made_up, min_docs, top)


def test_empty_table_and_clashing_columns(spark):
    assert source_audit.audit(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = spark.createDataFrame([("a b", "en", "s", 1, "x")],
                                 "text string, lang string, source string, n int, term string")
    assert source_audit.audit(docs, 1).count() == 0  # a source alone never differs from its language
