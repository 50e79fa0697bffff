"""Hand-written edge cases for readers, counts, lengths and count windows."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from rivulet.functions.text import decode_utf8, text_length
from rivulet.plans import ratings
from rivulet.sources.messages import ENVELOPE_SCHEMA
from rivulet.sources.tables import register_external_table
from rivulet.streaming import count_windows
from rivulet.workspace import scratch_path


def test_external_table_reading_rules(spark, tmp_dir):
    path = os.path.join(tmp_dir, "tsv")
    os.makedirs(path)
    with open(os.path.join(path, "part-0"), "w") as f:
        f.write("x\t1\t3\t100\n\\N\t2\t4\t200\n7\t3\n8\t4\t5\t300\textra\n")
    got = [tuple(r) for r in register_external_table(
        spark, "edge_ratings", ratings.RATINGS_SCHEMA, path).collect()]
    assert got == [(None, 1, 3, "100"), (None, 2, 4, "200"), (7, 3, None, None), (8, 4, 5, "300")]
    spark.sql("DROP TABLE edge_ratings")
    assert os.path.exists(os.path.join(path, "part-0"))


def test_raters_count_repeats_not_nulls(spark):
    df = spark.createDataFrame([(1, 9), (1, 9), (None, 9)], "userid bigint, movieid bigint")
    assert [tuple(r) for r in ratings.raters_per_movie(df).collect()] == [(9, 2)]


def test_lengths_and_byte_repair(spark):
    df = spark.createDataFrame([("a😀",)], "t string")
    assert df.select(text_length("t"), text_length("t", "codepoints")).first() == (3, 2)
    # Deliberately broken UTF-8, made up for the test.
    raw = spark.createDataFrame([(bytearray(b"a\xff"),), (bytearray(b"\xff\xfe"),), (None,),
                                 (bytearray(b""),)], "v binary")
    assert [r[0] for r in raw.select(decode_utf8("v")).collect()] == ["a�", "��",
                                                                       None, ""]


def _messages(spark, n):
    t0 = datetime.datetime(2026, 2, 2)
    rows = [("weblogs", 0, i, str(i), "info", f"m{i + 1}".encode(), t0) for i in range(n)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_sliding_count_windows_table(spark):
    msgs = _messages(spark, 7).select("shard", "offset", decode_utf8("value").alias("text"))
    got = {}
    for r in count_windows.count_window_messages_table(msgs, length=4, slide=2).collect():
        got.setdefault(r["window"], []).append(r["text"])
    assert {k: sorted(v) for k, v in got.items()} == {
        1: ["m1", "m2"], 2: ["m1", "m2", "m3", "m4"], 3: ["m3", "m4", "m5", "m6"]}


def test_sliding_count_windows_stream_across_batches(spark):
    base = scratch_path(spark, "edge-windows")
    inbox = f"{base}/inbox"
    msgs = _messages(spark, 7)
    for lo, hi in ((0, 3), (3, 7)):
        msgs.where((F.col("offset") >= lo) & (F.col("offset") < hi)).coalesce(1) \
            .write.mode("append").parquet(inbox)
    from rivulet.sources.messages import read_envelope_stream
    sdf = read_envelope_stream(spark, inbox, max_files_per_trigger=1)
    got = count_windows.count_window_stream(sdf, "weblogs", f"{base}/out", f"{base}/ck",
                                            length=4, slide=2)
    rows = sorted((r["window"], r["word"], r["count"]) for r in got.collect())
    assert rows == [(1, "m1", 1), (1, "m2", 1),
                    (2, "m1", 1), (2, "m2", 1), (2, "m3", 1), (2, "m4", 1),
                    (3, "m3", 1), (3, "m4", 1), (3, "m5", 1), (3, "m6", 1)]


def test_batch_counts_reset_per_micro_batch(spark):
    from rivulet.sources.messages import read_envelope_stream
    from rivulet.streaming.counts import batch_record_counts, batch_word_counts
    base = scratch_path(spark, "edge-batches")
    t0 = datetime.datetime(2026, 2, 2)
    for i, text in enumerate([b"a b a", b"a c"]):
        spark.createDataFrame([("weblogs", 0, i, "1", "info", text, t0)], ENVELOPE_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(f"{base}/inbox")
    sdf = read_envelope_stream(spark, f"{base}/inbox", max_files_per_trigger=1)
    words = batch_word_counts(sdf, "weblogs", f"{base}/w", f"{base}/wc")
    per_batch = {}
    for r in words.collect():
        per_batch.setdefault(r["batch"], {})[r["word"]] = r["count"]
    assert sorted(sorted(d.items()) for d in per_batch.values()) == [
        [("a", 1), ("c", 1)], [("a", 2), ("b", 1)]]
    sdf = read_envelope_stream(spark, f"{base}/inbox", max_files_per_trigger=1)
    recs = batch_record_counts(sdf, f"{base}/r", f"{base}/rc")
    assert sorted(r["records"] for r in recs.collect()) == [1, 1]


def test_key_split_is_partition_independent(spark):
    from rivulet.models.linear import train_test_split
    df = spark.range(2000).withColumnRenamed("id", "k")
    a = [sorted(r[0] for r in p.collect()) for p in train_test_split(df.repartition(3), key=["k"])]
    b = [sorted(r[0] for r in p.collect()) for p in train_test_split(df.repartition(7), key=["k"])]
    assert a == b and len(a[0]) + len(a[1]) == 2000 and 300 < len(a[1]) < 500


def test_case_folding_uses_the_final_sigma_rule(spark):
    from rivulet.functions.text import fold_case
    df = spark.createDataFrame([("ΓΞΔΣ SILQUTOR",), ("ΣΑ",), ("İ",)], "q string")
    got = [r[0] for r in df.select(fold_case("q")).collect()]
    assert got == ["γξδς silqutor", "σα", "i̇"]


def test_count_windows_survive_a_restart(spark):
    from rivulet.sources.messages import read_envelope_stream
    base = scratch_path(spark, "edge-restart")
    msgs = _messages(spark, 7)
    # First run sees messages 1-3, the restarted run the rest.
    msgs.where(F.col("offset") < 3).coalesce(1).write.parquet(f"{base}/inbox")
    count_windows.count_window_stream(read_envelope_stream(spark, f"{base}/inbox"), "weblogs",
                                      f"{base}/out", f"{base}/ck", length=4, slide=2)
    msgs.where(F.col("offset") >= 3).coalesce(1).write.mode("append").parquet(f"{base}/inbox")
    got = count_windows.count_window_stream(read_envelope_stream(spark, f"{base}/inbox"),
                                            "weblogs", f"{base}/out", f"{base}/ck",
                                            length=4, slide=2)
    rows = sorted((r["window"], r["word"]) for r in got.collect())
    assert rows == [(1, "m1"), (1, "m2"), (2, "m1"), (2, "m2"), (2, "m3"), (2, "m4"),
                    (3, "m3"), (3, "m4"), (3, "m5"), (3, "m6")]


def test_repeated_messages_keep_their_place_in_count_windows(spark):
    from rivulet.sources.messages import read_envelope_stream
    base = scratch_path(spark, "edge-repeats")
    msgs = _messages(spark, 7)
    early = msgs.where(F.col("offset") < 4)
    early.union(early).coalesce(1).write.parquet(f"{base}/inbox")
    msgs.where(F.col("offset") >= 2).coalesce(1).write.mode("append").parquet(f"{base}/inbox")
    sdf = read_envelope_stream(spark, f"{base}/inbox", max_files_per_trigger=1)
    got = count_windows.count_window_stream(sdf, "weblogs", f"{base}/out", f"{base}/ck", length=3, slide=3)
    assert sorted(tuple(r)[1:] for r in got.collect()) == [
        (1, "m1", 1), (1, "m2", 1), (1, "m3", 1), (2, "m4", 1), (2, "m5", 1), (2, "m6", 1)]


def test_replayed_batch_replaces_its_output(spark):
    from rivulet.sinks.batches import read_batches, write_batch
    root = scratch_path(spark, "edge-replay")
    write_batch(spark.createDataFrame([("a", 1)], "word string, count bigint"), root, 0)
    write_batch(spark.createDataFrame([("b", 2)], "word string, count bigint"), root, 1)
    # A replay of batch 1 after a failure writes the same batch again.
    write_batch(spark.createDataFrame([("b", 2)], "word string, count bigint"), root, 1)
    got = sorted(tuple(r) for r in read_batches(spark, root, "word string, count bigint").collect())
    assert got == [("a", 1, 0), ("b", 2, 1)]


def test_long_running_counts_can_be_read_while_running(spark):
    from rivulet.sources.messages import read_envelope_stream
    from rivulet.streaming.counts import latest_complete_counts, start_running_counts
    base = scratch_path(spark, "edge-long-running")
    t0 = datetime.datetime(2026, 2, 2)
    spark.createDataFrame([("weblogs", 0, 0, "1", "info", b"a b a", t0)], ENVELOPE_SCHEMA) \
        .write.parquet(f"{base}/inbox")
    q = start_running_counts(read_envelope_stream(spark, f"{base}/inbox"), "weblogs",
                             f"{base}/out", f"{base}/ck", trigger="500 milliseconds")
    try:
        q.processAllAvailable()
        got = {r["word"]: r["count"] for r in latest_complete_counts(spark, f"{base}/out").collect()}
        assert got == {"a": 2, "b": 1}
        assert q.isActive
    finally:
        q.stop()
