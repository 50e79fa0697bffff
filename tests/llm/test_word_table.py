"""Ids and texts through the word table against the tokenizers library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

pytest.importorskip("rivulet.llm")

from tokenizers import Tokenizer

from rivulet.llm import word_table
from tests.llm.corpus import SCHEMA, rows

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def odd_texts() -> list[str]:
    """Made-up runs of white space, letters, marks and special tokens, in any order."""
    rng = random.Random(5)
    parts = [" ", "  ", "\n", "\t", "\r\n", "\x0b", "\x1c", "\x7f", "\x85", "\xa0", "\u1680", "\u2003",
             "\u2028", "\u202f", "\u205f", "\u3000", "\u200b", "\ufeff", "a", "word", "It's", "'ll", "\u00e9",
             "\u4e2d\u6587", "\u2014", "\u201cx\u201d", "\U0001f600", "12", "...", "<|endoftext|>", "<|end", "\0"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(3000)]


@pytest.mark.parametrize("block_bytes", [500, 16 << 20])
def test_same_ids_and_texts_as_the_library(spark, block_bytes):
    made_up = [r[1] for r in rows()] + odd_texts()
    docs = spark.createDataFrame([(i % 900, t, "x") for i, t in enumerate(made_up)],
                                 "doc_id long, text string, block string").repartition(3)
    tokenizer = Tokenizer.from_file(PATH)
    expected = []
    for i, t in enumerate(made_up):
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids
        expected.append((i % 900, len(ids), np.asarray(ids, "<u4").tobytes(),
                         tokenizer.decode(ids, skip_special_tokens=False)))
    got = word_table.decode(word_table.encode(docs, PATH, block_bytes), PATH).collect()
    assert sorted((r.doc_id, r.n_tokens, bytes(r.ids), r.text) for r in got) == sorted(expected)


def test_decoding_ids_that_form_no_text(spark):
    broken = np.asarray([50256, 99, 160, 222, 10**6, 64], "<u4").tobytes()
    df = spark.createDataFrame([(1, bytearray(broken), "old"), (2, None, "old"), (3, bytearray(), "old")],
                               "doc_id long, ids binary, text string")
    got = {r.doc_id: r.text for r in word_table.decode(df, PATH).collect()}
    library = Tokenizer.from_file(PATH).decode([50256, 99, 160, 222, 64], skip_special_tokens=False)
    assert got == {1: library, 2: None, 3: ""}


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert word_table.decode(word_table.encode(empty, PATH), PATH).collect() == []


def test_positions_of_words_are_not_shuffled(spark):
    docs = spark.createDataFrame([(1, "a word"), (2, None), (3, "a  word\n")], "doc_id long, text string")
    encoded = word_table.encode(docs, PATH)
    plan = encoded._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.split("FileScan")[0]  # the first scan reads the positions
    assert sorted((r.doc_id, r.n_tokens) for r in encoded.collect())[1] == (2, 0)
