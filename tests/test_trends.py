"""Sessions, keywords, delay trends and penalty comparison on made-up and table rows."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timezone

import numpy as np

from rivulet.models.linear import compare_penalties, fit_linear_gd
from rivulet.plans.keywords import FILE_KEYWORDS_SQL, file_keywords_from_tables
from rivulet.plans.latency_trends import (latency_percentiles_by_hour, latency_report_by_topic,
                                          message_delays)
from rivulet.plans.sessions import search_sessions
from tests.oracle import assert_matches


def _plain_sessions(rows):
    found = defaultdict(set)
    for user, time, query in rows:
        moment = datetime.strptime("20" + time, "%Y%m%d%H%M%S").replace(tzinfo=timezone.utc)
        found[user].add((int(moment.timestamp()), query.lower()))
    out = []
    for user, queries in found.items():
        session = []
        for row in sorted(queries) + [(math.inf, "")]:
            if session and row[0] - session[-1][0] > 1800:
                first = min(q for t, q in session if t == session[0][0])
                out.append((user, session[0][0], session[-1][0], len(session),
                            len({q for _, q in session}), first, session[-1][1]))
                session = []
            session.append(row)
    return out


def test_search_sessions(spark):
    # Made-up log: pauses of about half an hour, across hours, days and users.
    rng = random.Random(3)
    rows = []
    for user in ("a", "b", None):
        at = datetime(2026, 2, 28, 22, 0, tzinfo=timezone.utc).timestamp()
        for _ in range(150):
            at += rng.choice([0, 0, 5, 600, 1799, 1800, 1801, 7200])
            time = datetime.fromtimestamp(at, timezone.utc).strftime("%y%m%d%H%M%S")
            rows.append((user, time, rng.choice(["Red", "red", "blue", "green sea"])))
    odd = [("a", "260230101010", "no such day"), ("a", "260228101060", "no such second"),
           ("a", "26022810101", "short"), ("a", None, "x"), ("a", "260228101010", " ")]
    log = spark.createDataFrame(rows + rows[:9] + odd, "user STRING, time STRING, query STRING")
    got = search_sessions(log).selectExpr(
        "user", "unix_seconds(session_start)", "unix_seconds(session_end)", "queries",
        "distinct_queries", "first_query", "last_query").collect()
    assert Counter(map(tuple, got)) == Counter(_plain_sessions(rows))


def test_file_keywords(spark, sf_small):
    assert_matches(file_keywords_from_tables(spark, sf_small), sf_small, FILE_KEYWORDS_SQL)


def test_percentiles_are_nearest_ranks(spark):
    rng = random.Random(5)
    stamps = [(s, s + rng.randint(-5, 400)) for s in (rng.randint(-7_200_000, 7_200_000) for _ in range(500))]
    lines = [(f"{s},{e}",) for s, e in stamps] + [("1,",), (" 1,2",), (None,)]
    delays = defaultdict(list)
    for s, e in stamps:
        delays[s // 3_600_000].append(e - s)
    want = {}
    for hour, found in delays.items():
        found.sort()
        at = [found[-(-p * len(found) // 100) - 1] for p in (50, 95, 99)]
        want[hour] = (len(found), *at, found[-1])
    got = latency_percentiles_by_hour(spark.createDataFrame(lines, "value STRING")).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want


def test_delays_by_topic(spark, capsys):
    # Made-up messages: one delivered twice, one never arrived, one with an unreadable key.
    sent = spark.createDataFrame(
        [("weblogs", 0, 1, "1000", None), ("weblogs", 0, 1, "1000", None), ("weblogs", 0, 2, "x", None),
         ("other", 0, 1, None, datetime(1970, 1, 1, 0, 0, 1)), ("other", 0, 2, None, None),
         ("silent", 0, 1, "5", None)],
        "topic STRING, shard INT, offset BIGINT, key STRING, event_time TIMESTAMP")
    came = spark.createDataFrame(
        [("weblogs", 0, 1, 1350), ("weblogs", 0, 1, 1350), ("weblogs", 0, 2, 1), ("other", 0, 1, 999)],
        "topic STRING, shard INT, offset BIGINT, arrival_ms BIGINT")
    rows = latency_report_by_topic(message_delays(sent, came)).collect()
    assert len(rows) == 27
    assert {(r.topic, r.bucket, r.lower_ms, r.upper_ms) for r in rows if r.messages} == {
        ("weblogs", 3, 300, 500), ("other", 1, None, 0)}
    assert {(r.topic, r.total, r.fraction) for r in rows if r.bucket == 1} == {
        ("weblogs", 1, 0.0), ("other", 1, 1.0), ("silent", 0, None)}
    assert "messages of weblogs without a delay: 1" in capsys.readouterr().out


def test_penalties_match_separate_fits(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(200, 3))
    y = x @ [1.0, -2.0, 0.0] + rng.normal(size=200)
    rows = [(float(b), a.tolist(), i % 5) for i, (a, b) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "label DOUBLE, features ARRAY<DOUBLE>, fold INT").persist()
    got = compare_penalties(df, 3).collect()
    assert [r.penalty for r in got] == ["none", "l1", "l2"]
    assert [r.best for r in got].count(True) == 1
    for r in got:
        assert np.allclose(r.weights, fit_linear_gd(df, 3, reg=r.penalty))
        off = []
        for k in range(5):
            w = fit_linear_gd(df.where(f"fold <> {k}"), 3, reg=r.penalty)
            off += ((x[k::5] @ w - y[k::5]) ** 2).tolist()
        assert math.isclose(r.rmse, math.sqrt(np.mean(off)), rel_tol=1e-9)
    df.unpersist()
