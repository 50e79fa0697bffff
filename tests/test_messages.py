from __future__ import annotations

import collections
import datetime
import os
import re

import pyarrow.parquet as pq

from rivulet.plans import messages
from tests.oracle import rows_of, same_rows


def _msgs(sf):
    return pq.read_table(os.path.join(sf, "message_log.parquet")).to_pylist()


def _text(v):
    return None if v is None else bytes(v).decode("utf-8", "replace")


def _space_tokens(t):
    if t is None:
        return []
    if t == "":
        return [""]
    s = t.rstrip(" ")
    return [] if s == "" else s.split(" ")


def _sec(ts):
    return ts.replace(microsecond=0)


def test_decode_payloads(spark, odd_dir):
    got = rows_of(messages.decode_payloads_from_tables(spark, odd_dir))
    exp = [(m["topic"], m["shard"], m["offset"], m["key"], m["tag"], m["event_time"],
            _text(m["value"])) for m in _msgs(odd_dir)]
    assert same_rows(got, exp)


def test_selection_streams(spark, sf_small, odd_dir):
    for sf in (sf_small, odd_dir):
        ms = _msgs(sf)
        got = rows_of(messages.subscribe_by_tag_from_tables(spark, sf))
        exp = [(m["shard"], m["offset"], m["tag"], _text(m["value"])) for m in ms
               if m["topic"] == "weblogs" and m["tag"] in ("error", "warn")]
        assert same_rows(got, exp)
        got = rows_of(messages.union_topics_from_tables(spark, sf))
        exp = [(m["topic"], m["shard"], m["offset"], _text(m["value"])) for m in ms
               if m["topic"] in ("weblogs", "task_queue")]
        assert same_rows(got, exp)
        got = rows_of(messages.keyed_list_entries_from_tables(spark, sf))
        exp = [(m["key"], _text(m["value"])) for m in ms
               if m["topic"] == "device_feed" and m["key"] in messages.DEVICE_KEYS]
        assert same_rows(got, exp)
        got = rows_of(messages.log_stream_from_offsets_from_tables(spark, sf))
        exp = [(m["shard"], m["offset"], _text(m["value"])) for m in ms
               if m["topic"] == "weblogs"
               and m["offset"] >= messages.LOG_START_OFFSETS.get(m["shard"], 0)]
        assert same_rows(got, exp)
        got = rows_of(messages.archive_stream_from_tables(spark, sf))
        exp = [(m["shard"], m["offset"], _text(m["value"]) or "") for m in ms
               if m["topic"] == "weblogs"]
        assert same_rows(got, exp)


def test_per_second_counts(spark, odd_dir):
    ms = _msgs(odd_dir)
    words = collections.Counter()
    records = collections.Counter()
    lengths = collections.defaultdict(set)
    for m in ms:
        records[(m["topic"], _sec(m["event_time"]))] += 1
        if m["topic"] == "weblogs":
            t = _text(m["value"])
            for w in _space_tokens(t):
                words[(_sec(m["event_time"]), w)] += 1
            if t is not None:
                lengths[_sec(m["event_time"])].add(len(t.encode("utf-16-le")) // 2)
    got = rows_of(messages.per_second_word_counts_from_tables(spark, odd_dir))
    assert same_rows(got, [(k[0], k[1], v) for k, v in words.items()])
    got = rows_of(messages.per_second_record_counts_from_tables(spark, odd_dir))
    assert same_rows(got, [(k[0], k[1], v) for k, v in records.items()])
    got = rows_of(messages.per_second_distinct_lengths_from_tables(spark, odd_dir))
    assert same_rows(got, [(k, len(v)) for k, v in lengths.items()])


def test_running_and_stateful_counts(spark, odd_dir):
    ms = [m for m in _msgs(odd_dir) if m["topic"] == "weblogs"]
    space = collections.Counter(w for m in ms for w in _space_tokens(_text(m["value"])))
    got = rows_of(messages.running_word_counts_from_tables(spark, odd_dir))
    assert same_rows(got, list(space.items()))

    def ws_tokens(t):
        if t is None:
            return []
        if t == "":
            return [""]
        parts = re.split(r"[ \t\n\x0b\f\r]+", t)
        while parts and parts[-1] == "":
            parts.pop()
        return parts
    ws = collections.Counter(w for m in ms for w in ws_tokens(_text(m["value"])))
    got = rows_of(messages.stateful_word_counts_from_tables(spark, odd_dir))
    assert same_rows(got, list(ws.items()))
    got = rows_of(messages.transactional_word_counts_from_tables(spark, odd_dir))
    assert same_rows(got, list(ws.items()))


def test_word_count_and_latest(spark, odd_dir):
    acc = {}
    for m in _msgs(odd_dir):
        if m["topic"] != "weblogs" or m["value"] is None or m["key"] is None:
            continue
        if not re.fullmatch(r"[+-]?[0-9]+", m["key"]):
            continue
        ms = int(m["key"])
        for w in re.split(r"[ \t\n\x0b\f\r]+", _text(m["value"])):
            if w:
                c, latest = acc.get(w, (0, ms))
                acc[w] = (c + 1, max(latest, ms))
    got = rows_of(messages.word_count_and_latest_from_tables(spark, odd_dir))
    assert same_rows(got, [(w, c, latest) for w, (c, latest) in acc.items()])


def test_count_windows_stream_equals_table(spark, sf_small, odd_dir):
    for sf in (sf_small, odd_dir):
        stream = rows_of(messages.count_window_word_counts_from_tables(spark, sf))
        table = rows_of(messages.count_window_word_counts_table(spark, sf))
        assert same_rows(stream, table)


def test_count_window_brute_force(spark, sf_small):
    ms = sorted([m for m in _msgs(sf_small) if m["topic"] == "weblogs"],
                key=lambda m: (m["shard"], m["offset"]))
    by_shard = collections.defaultdict(list)
    for m in {(m["shard"], m["offset"]): m for m in ms}.values():  # repeats count once
        by_shard[m["shard"]].append(_text(m["value"]))
    exp = collections.Counter()
    for shard, texts in by_shard.items():
        for k in range(1, len(texts) // 10 + 1):
            for t in texts[max(1, 10 * k - 9) - 1: 10 * k]:
                for w in re.split(r"[ \t\n\x0b\f\r]+", t or ""):
                    if w:
                        exp[(shard, k, w)] += 1
    got = rows_of(messages.count_window_word_counts_table(spark, sf_small))
    assert same_rows(got, [(*k, v) for k, v in exp.items()])


def test_change_feed_devices_and_lengths(spark, odd_dir):
    import json
    ms = _msgs(odd_dir)
    got = rows_of(messages.render_change_feed_from_tables(spark, odd_dir))
    exp = []
    for m in ms:
        if m["topic"] != "db_changes" or m["value"] is None:
            continue
        try:
            rec = json.loads(_text(m["value"]))
        except ValueError:
            continue
        if isinstance(rec, dict):
            exp.append(rec)
    assert len(got) == len(exp)
    for row in got:
        assert json.loads(row[4])["seq"] == row[0]
    prof = rows_of(messages.message_length_profile_from_tables(spark, odd_dir))
    lens = collections.Counter(len(_text(m["value"]).encode("utf-16-le")) // 2 for m in ms
                               if m["topic"] == "weblogs" and m["value"] is not None)
    assert same_rows(prof, list(lens.items()))
    dev = rows_of(messages.device_readings_from_tables(spark, odd_dir))
    assert len(dev) == sum(1 for m in ms if m["topic"] == "device_feed")


def test_stamps_and_relay(spark, sf_small):
    start = int(datetime.datetime.now(datetime.timezone.utc).timestamp() * 1000)
    ms = [m for m in _msgs(sf_small) if m["topic"] == "weblogs"]
    stamps = rows_of(messages.latency_stamps_from_tables(spark, sf_small))
    assert len(stamps) == len(ms)
    assert all(f >= start for _, f in stamps)
    relayed = rows_of(messages.relay_stamps_to_topic_from_tables(spark, sf_small))
    assert sorted(v.split(",")[0] for _, _, v in relayed) == sorted((m["key"] or "") for m in ms)
    assert all(t == "results" and k is None for t, k, _ in relayed)


def test_publish_table_rows(spark, sf_small):
    import json
    got = rows_of(messages.publish_table_rows_from_tables(spark, sf_small))
    keys = [r[3] for r in got]
    assert len(set(keys)) == len(keys)
    per_shard = collections.defaultdict(list)
    for topic, tag, shard, key, id_, body in got:
        assert shard == id_ % 4 and json.loads(bytes(body))["id"] == id_
        per_shard[shard].append((id_, int(key.split("-")[1])))
    for rows in per_shard.values():
        rows.sort()
        assert [c for _, c in rows] == list(range(len(rows)))


def test_device_readings_queue_counts_and_projection(spark, odd_dir):
    import json
    ms = _msgs(odd_dir)
    exp = []
    for m in ms:
        if m["topic"] != "device_feed":
            continue
        rec = None
        if m["value"] is not None:
            try:
                rec = json.loads(_text(m["value"]))
            except ValueError:
                rec = None
        if not isinstance(rec, dict):
            rec = {}
        reading = rec.get("reading")
        exp.append((m["shard"], m["offset"], rec.get("device_id"), rec.get("metric"),
                    None if reading is None else float(reading)))
    got = rows_of(messages.device_readings_from_tables(spark, odd_dir))
    assert same_rows(got, exp)

    words = collections.Counter()
    for m in ms:
        if m["topic"] == "task_queue":
            for w in _space_tokens(_text(m["value"])):
                words[(_sec(m["event_time"]), w)] += 1
    got = rows_of(messages.queue_word_counts_from_tables(spark, odd_dir))
    assert same_rows(got, [(k[0], k[1], v) for k, v in words.items()])

    proj = []
    for m in ms:
        if m["topic"] == "weblogs":
            t = _text(m["value"])
            proj.append((t, None if t is None else len(t.encode("utf-16-le")) // 2))
    got = rows_of(messages.continuous_projection_from_tables(spark, odd_dir))
    assert same_rows(got, proj)


def test_kafka_rows_map_to_the_envelope(spark):
    from rivulet.sources.messages import ENVELOPE_COLUMNS, envelope_to_kafka, kafka_to_envelope
    # Made-up records shaped like Spark's Kafka source rows.
    schema = ("key binary, value binary, topic string, partition int, offset bigint, "
              "timestamp timestamp, timestampType int, "
              "headers array<struct<key:string,value:binary>>")
    t = datetime.datetime(2026, 2, 2, 1, 2, 3)
    raw = spark.createDataFrame([
        (bytearray(b"1769990000000"), bytearray(b"a b"), "weblogs", 3, 7, t, 0,
         [("tag", bytearray(b"warn")), ("other", bytearray(b"x"))]),
        (None, None, "task_queue", 0, 1, t, 0, []),
    ], schema)
    env = kafka_to_envelope(raw)
    assert env.columns == ENVELOPE_COLUMNS
    rows = [tuple(r) for r in env.collect()]
    assert rows == [("weblogs", 3, 7, "1769990000000", "warn", bytearray(b"a b"), t),
                    ("task_queue", 0, 1, None, None, None, t)]
    back = envelope_to_kafka(env).collect()
    assert back[0]["partition"] == 3 and back[0]["headers"][0]["value"] == bytearray(b"warn")
    assert back[1]["headers"] == []


def test_stamp_and_report_latency(spark, odd_dir):
    ms = [m for m in _msgs(odd_dir) if m["topic"] == "weblogs"]
    stamped = sum(1 for m in ms if m["key"] is not None and re.fullmatch(r"[+-]?[0-9]+", m["key"]))
    rows = rows_of(messages.stamp_and_report_latency_from_tables(spark, odd_dir))
    assert len(rows) == 9
    assert all(r[4] == stamped for r in rows)
    assert sum(r[3] for r in rows) == stamped


def test_sliding_count_windows_brute_force(spark, odd_dir):
    ms = sorted([m for m in _msgs(odd_dir) if m["topic"] == "weblogs"],
                key=lambda m: (m["shard"], m["offset"]))
    by_shard = collections.defaultdict(list)
    for m in {(m["shard"], m["offset"]): m for m in ms}.values():  # repeats count once
        by_shard[m["shard"]].append(_text(m["value"]))
    exp = collections.Counter()
    for shard, texts in by_shard.items():
        for k in range(1, len(texts) // 5 + 1):
            for t in texts[max(1, 5 * k - 9) - 1: 5 * k]:
                for w in re.split(r"[ \t\n\x0b\f\r]+", t or ""):
                    if w:
                        exp[(shard, k, w)] += 1
    got = rows_of(messages.count_window_word_counts_sliding_from_tables(spark, odd_dir))
    assert same_rows(got, [(*k, v) for k, v in exp.items()])
