"""Change feeds, rolled files and counts per tag and batch on made-up messages."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest

from rivulet.sources.messages import ENVELOPE_SCHEMA, read_envelope_stream
from rivulet.streaming.counts import micro_batch_counts, running_counts_by_tag
from rivulet.streaming.current_rows import apply_change_feed
from rivulet.streaming.rolled_files import archive_in_files


def _stream(spark, folder, batches):
    """Messages arriving in several files, read one file at a time."""
    for rows in batches:
        full = [(t, s, o, k, g, None if v is None else bytearray(v), None) for t, s, o, k, g, v in rows]
        spark.createDataFrame(full, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return read_envelope_stream(spark, folder, max_files_per_trigger=1)


def _change(seq, op, pk, after="none", table="t"):
    record = {"seq": seq, "op": op, "table": table, "pk": pk}
    return json.dumps(record | ({} if after == "none" else {"after": after})).encode()


def test_change_feed_keeps_the_newest_record(spark, tmp_dir, capsys):
    # Made-up change records, some of them malformed on purpose.
    good = [[_change(5, "update", 1, {"balance": 2.5, "status": "ok"}), _change(9, "delete", 2)],
            [_change(3, "insert", 1, {"balance": 1}), _change(7, "insert", 2, {"status": "late"})],
            [_change(1, "insert", 3, {"status": None}), _change(1, "insert", 3, {"status": None})]]
    bad = [None, b"", b"[1]", b"\xff{}", _change(8, "update", 1) + b" x", _change(8, "update", 1),
           _change("8", "update", 1, {}), _change(8.5, "update", 1, {}), _change(8, "drop", 1, {}),
           _change(2**64, "update", 1, {}), _change(8, "update", 1, {}, table=4),
           _change(8, "update", 1, {}) + _change(9, "update", 1, {})]
    batches = [[("db_changes", 0, 10 * b + i, None, None, v) for i, v in enumerate(values)]
               for b, values in enumerate(good)] + [
        [("db_changes", 1, i, None, None, v) for i, v in enumerate(bad)]]
    rows = apply_change_feed(_stream(spark, f"{tmp_dir}/in", batches), f"{tmp_dir}/out", f"{tmp_dir}/c")
    assert {tuple(r) for r in rows.collect()} == {("t", 1, 5, 2.5, "ok"), ("t", 3, 1, None, None)}
    assert f"malformed change records: {len(bad)}" in capsys.readouterr().out


@pytest.mark.parametrize("max_bytes", [1, 60, 10_000])
def test_rolled_files_read_back_unchanged(spark, tmp_dir, max_bytes):
    texts = ["a|b", "", None, "%7C", "%", "%-", "x\ny\r", 'q"\\', "\t", "é"] * 3
    rows = [("weblogs", i % 3, i, t, None, None if t is None else t.encode()) for i, t in enumerate(texts)]
    back = archive_in_files(_stream(spark, f"{tmp_dir}/in", [rows[:20], rows[20:] + rows[-1:]]), "weblogs",
                            f"{tmp_dir}/out", f"{tmp_dir}/c", max_bytes=max_bytes, writers=2).collect()
    want = Counter((s, o, k, g, k) for _, s, o, k, g, _ in rows + rows[-1:])
    assert Counter(tuple(r)[1:] for r in back) == want
    files = Counter(r.file for r in back)
    if max_bytes == 1:
        assert set(files.values()) == {1}
    if max_bytes == 10_000:
        assert len(files) <= 4


def test_larger_batches_have_more_writers(spark, tmp_dir):
    rows = [("weblogs", i % 3, i, None, None, b"x" * 20) for i in range(2_000)]
    back = archive_in_files(_stream(spark, f"{tmp_dir}/in", [rows]), "weblogs",
                            f"{tmp_dir}/out", f"{tmp_dir}/c", max_bytes=1_000).collect()
    assert len(back) == 2_000
    assert len({r.file.split("/writer=")[1].split("/")[0] for r in back}) > 8


def test_counts_by_tag_and_batch(spark, tmp_dir):
    batches = [[("weblogs", 0, 1, "7", "a", b"x y x"), ("weblogs", 0, 2, "no", None, b"x")],
               [("weblogs", 0, 3, "5", "a", b"x "), ("other", 0, 1, "9", "a", b"x"),
                ("weblogs", 0, 4, None, "a", None)]]
    stream = _stream(spark, f"{tmp_dir}/in", batches)
    by_tag = running_counts_by_tag(stream, "weblogs", f"{tmp_dir}/tags", f"{tmp_dir}/c1").collect()
    assert {tuple(r) for r in by_tag} == {("a", "x", 3), ("a", "y", 1), (None, "x", 1)}
    by_batch = defaultdict(set)
    for batch, *row in micro_batch_counts(stream, "weblogs", f"{tmp_dir}/b", f"{tmp_dir}/c2").collect():
        by_batch[batch].add(tuple(row))
    assert list(by_batch.values()) == [{("x", 3, 7), ("y", 1, 7)}, {("x", 1, 5)}] or \
        list(by_batch.values()) == [{("x", 1, 5)}, {("x", 3, 7), ("y", 1, 7)}]
