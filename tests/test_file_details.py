"""Offsets, delimited fields and script jobs on made-up files."""

from __future__ import annotations

import json
import os
from rivulet.sources.files import read_delimited, read_lines_with_offset
from rivulet.sources.messages import starting_offsets


def test_offsets_count_a_byte_order_mark(spark, tmp_dir):
    for name, data in {"marked": b"\xef\xbb\xbfone\ntwo\r\nthree", "plain": b"one\n\ntwo\n"}.items():
        path = os.path.join(tmp_dir, name)
        with open(path, "wb") as f:
            f.write(data)
        rows = read_lines_with_offset(spark, path).collect()
        assert len(rows) == 3
        for r in rows:
            assert data[r.byte_offset:].removeprefix(b"\xef\xbb\xbf").startswith(r.value.encode())
        assert len({r.byte_offset for r in rows}) == 3


def test_last_text_field_keeps_separators(spark, tmp_dir):
    with open(os.path.join(tmp_dir, "log"), "w", newline="") as f:
        f.write("u\t1\ta\tb\r\n\nv\tx\n")
    got = read_delimited(spark, tmp_dir, "user STRING, n INT, query STRING").collect()
    assert {tuple(r) for r in got} == {("u", 1, "a\tb\r"), ("v", None, None)}
    got = read_delimited(spark, tmp_dir, "user STRING, n INT").collect()
    assert {tuple(r) for r in got} == {("u", 1), ("v", None)}


def test_kafka_starts_need_every_shard():
    assert json.loads(starting_offsets("t", {1: 5}, 3)) == {"t": {"0": -2, "1": 5, "2": -2}}
