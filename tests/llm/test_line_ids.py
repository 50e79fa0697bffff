"""Common lines with repeated rows, missing ids and no rows at all."""

from __future__ import annotations

import pytest

pytest.importorskip("rivulet.llm")

from rivulet.llm import line_dedup
from tests.llm.corpus import SCHEMA

BIG = 2**62 + 1  # a floating-point number can't hold it


def test_repeated_and_missing_ids(spark):
    rows = [(BIG + i, f"shared\nown {i}") for i in range(3)] * 2 + [(None, "shared\nown x"), (7, "twice"), (7, "twice")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(line_dedup.drop_common_lines(docs, 3).collect(), key=str)
    expected = [(BIG + i, f"own {i}", 1) for i in range(3)] * 2 + [(None, "shared\nown x", 0)] + [(7, "twice", 0)] * 2
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert line_dedup.drop_common_lines(docs, 4).agg({"n_dropped": "sum"}).first()[0] == 0


def test_empty_table(spark):
    assert line_dedup.drop_common_lines(spark.createDataFrame([], SCHEMA)).collect() == []
