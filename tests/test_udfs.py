from __future__ import annotations

import os
import random
from collections import Counter

import pandas as pd
import pytest

from rivulet.operators.frequent import frequent_values
from rivulet.operators.udfs import apply_groups, flat_map, merge_groups
from rivulet.plans.phrases import FREQUENT_SEARCHES_SQL, frequent_searches_from_tables
from tests.oracle import assert_matches


def test_flat_map_and_groups(spark):
    df = spark.createDataFrame([("a b", 1), ("c", 2), ("", 3)], "text string, n int")
    out = flat_map(df, lambda r: [{"word": w, "n": r["n"]} for w in r["text"].split()],
                   "word string, n int")
    assert sorted(tuple(r) for r in out.collect()) == [("a", 1), ("b", 1), ("c", 2)]

    def total(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"word": [pdf["word"].iloc[0]], "n": [int(pdf["n"].sum())]})
    grouped = apply_groups(out.unionByName(out), ["word"], total, "word string, n long")
    assert sorted(tuple(r) for r in grouped.collect()) == [("a", 2), ("b", 2), ("c", 4)]


def test_merged_summaries_see_every_row_once(spark):
    # One group has most rows, and two keys differ in a null only; ids are beyond exact doubles.
    big = 2 ** 60 + 1
    rows = [(big, "x", i) for i in range(5000)] + [(big, None, 7), (None, "x", 8), (None, None, 9), (None, None, 1)]
    df = spark.createDataFrame(rows, "a bigint, b string, v bigint").repartition(20)

    def summarize(part: pd.DataFrame) -> dict:
        assert len(part) < 2000  # a task's own rows only
        return {"n": len(part), "top": int(part["v"].max())}

    def merge(parts: pd.DataFrame) -> dict:
        return {"n": int(parts["n"].sum()), "top": int(parts["top"].max())}

    out = merge_groups(df, ["a", "b"], summarize, merge, "n bigint, top bigint")
    assert {tuple(r) for r in out.collect()} == {
        (big, "x", 5000, 4999), (big, None, 1, 7), (None, "x", 1, 8), (None, None, 2, 9)}
    assert merge_groups(df.limit(0), ["a"], summarize, merge, "n bigint, top bigint").collect() == []


def test_frequent_values_equal_full_counts(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["a", "a", "a", None]), rng.choice([None, "", str(int(rng.paretovariate(0.7)))]))
            for _ in range(6000)]
    totals, counts = Counter(g for g, _ in rows), Counter(rows)
    exp = {(g, v, n, totals[g]) for (g, v), n in counts.items() if v is not None and n * 20 >= totals[g]}
    df = spark.createDataFrame(rows, "g string, v string").repartition(9)
    assert {tuple(r) for r in frequent_values(df, "g", "v", 20).collect()} == exp and len(exp) > 4


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_frequent_searches_match_sql(spark, data_root, folder):
    sf = os.path.join(data_root, folder)
    assert_matches(frequent_searches_from_tables(spark, sf), sf, FREQUENT_SEARCHES_SQL)
