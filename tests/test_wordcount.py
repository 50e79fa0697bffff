from __future__ import annotations

import os

from rivulet.functions.text import tokenize
from rivulet.sources.files import read_lines_with_offset


def _tok(spark, mode, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(tokenize("v", mode)).collect()]


def test_tokenizer_modes(spark):
    values = ["a  b ", " a", "", " "]
    assert _tok(spark, "space", values) == [["a", "", "b"], ["", "a"], [""], []]
    assert _tok(spark, "space_keep", values) == [["a", "", "b", ""], ["", "a"], [""], ["", ""]]
    assert _tok(spark, "whitespace", values) == [["a", "b"], ["", "a"], [""], []]
    assert _tok(spark, "words", values) == [["a", "b"], ["a"], [], []]
    assert _tok(spark, "words", ["a\tb\r\nc\fd"]) == [["a", "b", "c", "d"]]


def test_offsets_of_written_files(spark, tmp_dir):
    path = os.path.join(tmp_dir, "book.txt")
    lines = ["first line", "", "  spaced\r", "ünïcode ✓", "last"]
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines) + "\n")
    got = sorted((r["byte_offset"], r["value"]) for r in
                 read_lines_with_offset(spark, path).collect())
    expected, pos = [], 0
    for line in lines:
        expected.append((pos, line))
        pos += len(line.encode("utf-8")) + 1
    assert got == expected


def test_offsets_across_splits(spark, tmp_dir):
    path = os.path.join(tmp_dir, "big.txt")
    lines = [f"line {i} " + "x" * (i % 37) for i in range(20000)]
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = read_lines_with_offset(spark, path)
        got = sorted((r["byte_offset"], r["value"]) for r in df.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    pos, expected = 0, []
    for line in lines:
        expected.append((pos, line))
        pos += len(line) + 1
    assert got == expected
