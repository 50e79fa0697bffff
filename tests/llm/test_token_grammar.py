"""The grammar of compressed token files."""

from __future__ import annotations

import numpy as np
import pytest

token_files = pytest.importorskip("rivulet.llm.token_files")


def test_no_frequent_pair_remains():
    rng = np.random.default_rng(1)
    ids = rng.integers(0, 3_000, 60_000).astype("u4")
    for at in rng.choice(6_000, 20, replace=False) * 10:  # a rare passage among random ids
        ids[at:at + 4] = [1, 2, 3, 4]
    symbols, rules = token_files.repair(ids, 3_000)
    _, counts = np.unique(np.stack([symbols[:-1], symbols[1:]]), axis=1, return_counts=True)
    assert counts.max() < 12 and len(rules)
    assert (token_files.expand(symbols, rules, 3_000) == ids).all()
    spans = token_files.spans_of(rules, 3_000)
    assert (token_files.expand_all(symbols, rules, spans, 3_000) == ids).all()


@pytest.mark.parametrize("ids", [[], [5], [5] * 1000, [1, 2] * 500 + [2, 1] * 500])
def test_short_and_uniform_blocks(ids):
    ids = np.asarray(ids, "u4")
    symbols, rules = token_files.repair(ids, 10)
    spans = token_files.spans_of(rules, 10)
    assert (token_files.expand_all(symbols, rules, spans, 10) == ids).all()
