"""Query suggestions, file search and fair film scores on made-up and table rows."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rivulet.models.effects import item_effects
from rivulet.plans.file_search import SEARCH_FILES_SQL, _best_files, search_files, search_files_from_tables
from rivulet.plans.film_scores import fair_film_scores, fair_film_scores_from_tables
from rivulet.plans.suggestions import (QUERY_SUGGESTIONS_SQL, query_suggestions,
                                       query_suggestions_from_tables)
from tests.oracle import assert_matches, rows_of, same_rows

LOG = "user STRING, time STRING, query STRING"


def test_suggestions_follow_sessions(spark):
    # Made-up log: across an hour, after a pause, in one second, repeated words and no words.
    rows = [("a", "260202105900", "Red"), ("a", "260202110100", "blue?"), ("a", "260202110101", "BLUE"),
            ("a", "260202110102", "?!"), ("a", "260202110103", "green sea"), ("a", "260202130000", "red"),
            ("b", "260202100000", "red"), ("b", "260202100000", "blue"), ("b", "260202100001", "green"),
            ("c", "260202100000", "red"), ("c", "260202100100", "blue"), ("c", "260202100200", "red"),
            ("c", "260202100300", "blue")]
    got = rows_of(query_suggestions(spark.createDataFrame(rows + rows[:3], LOG)))
    assert sorted(got) == [("blue", 1, "red", 2), ("blue", 2, "green sea", 1),
                           ("red", 1, "blue", 2), ("red", 2, "green", 1)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_suggestions_match_sql(spark, data_root, folder):
    sf = os.path.join(data_root, folder)
    assert_matches(query_suggestions_from_tables(spark, sf), sf, QUERY_SUGGESTIONS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_file_search_matches_sql(spark, data_root, folder):
    sf = os.path.join(data_root, folder)
    assert_matches(search_files_from_tables(spark, sf), sf, SEARCH_FILES_SQL)


def test_file_search_is_the_same_in_small_blocks(spark, sf_small):
    log, lines = (spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("query_log", "corpus_lines"))
    lines = lines.selectExpr("concat(file_name, '-', byte_offset % 7) AS file_name", "value")
    whole = rows_of(search_files(log, lines))
    # Small shuffles must stay in several partitions, as large ones do.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        blocks = rows_of(search_files(log, lines, searches_at_once=300, files_at_once=4))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert whole and same_rows(blocks, whole)
    assert rows_of(search_files(log.limit(0), lines)) == rows_of(search_files(log, lines.limit(0))) == []


def test_scoring_a_block_takes_little_memory():
    numbers = [str(i) for i in range(20_000)]
    searches = pa.table({"query": [f"sea {i}" for i in numbers], "words": [["sea", i] for i in numbers]})
    weights = pa.table({"word": ["sea"] * 500, "place": range(500), "weight": [1.0 + i % 7 for i in range(500)]})
    tracemalloc.start()
    try:
        found = _best_files(3)(searches, weights)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found.column("place").to_pylist() == [6, 13, 20] * 20_000
    assert peak < 64 << 20


def _plain_scores(rows, penalty=5.0):
    """The same least squares as one dense system."""
    users, u = np.unique([r[0] for r in rows], return_inverse=True)
    films, f = np.unique([r[1] for r in rows], return_inverse=True)
    y = np.array([r[2] for r in rows], float)
    n = len(users) + len(films)
    a, b = penalty * np.eye(n), np.zeros(n)
    at = np.stack([u, len(users) + f])
    for i in at:
        np.add.at(b, i, y - y.mean())
        for j in at:
            np.add.at(a, (i, j), 1.0)
    return dict(zip(films.tolist(), y.mean() + np.linalg.solve(a, b)[len(users):]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_film_scores_equal_a_dense_solution(spark, data_root, folder):
    sf = os.path.join(data_root, folder)
    table = pq.read_table(os.path.join(sf, "rating_log.parquet")).to_pylist()
    rows = [(r["userid"], r["movieid"], r["rating"]) for r in table
            if None not in (r["userid"], r["movieid"], r["rating"])]
    exp = _plain_scores(rows)
    got = {r[0]: r for r in rows_of(fair_film_scores_from_tables(spark, sf))}
    assert got.keys() == exp.keys()
    for film, score in exp.items():
        own = [r[2] for r in rows if r[1] == film]
        assert got[film][1] == len(own) and got[film][2] == pytest.approx(np.mean(own))
        assert got[film][3] == pytest.approx(score, abs=2e-5)


def test_film_scores_of_few_rows(spark):
    kind = "userid BIGINT, movieid BIGINT, rating INT"
    assert rows_of(fair_film_scores(spark.createDataFrame([(None, 1, 3), (1, 1, None)], kind))) == []
    same = rows_of(fair_film_scores(spark.createDataFrame([(1, 1, 4), (2, 7, 4)], kind)))
    assert sorted(same) == [(1, 1, 4.0, 4.0), (7, 1, 4.0, 4.0)]
    rows = [(1, 1, 5), (1, 2, 4), (2, 1, 2), (2, 3, 1), (3, 3, 3)]
    low, high = (dict((r[0], r[3]) for r in rows_of(fair_film_scores(
        spark.createDataFrame([(u, f, r + more) for u, f, r in rows], kind)))) for more in (0, 1))
    assert all(high[f] == pytest.approx(low[f] + 1, abs=3e-5) for f in low)


def test_effects_fail_rather_than_stop_early(spark):
    rows = spark.range(200).selectExpr("id % 13 AS a", "id % 17 AS b", "id % 5 AS v")
    with pytest.raises(RuntimeError):
        item_effects(rows, "a", "b", "v", max_steps=1)
