"""Property tests: laws that hold for any input."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

ALPHABET = st.sampled_from(list("ab ") + ["\t", "\r", "é", "😀"])
LINES = st.lists(st.text(alphabet=ALPHABET, max_size=12), max_size=30)
SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(counts=st.lists(st.tuples(st.sampled_from(["a", "b", "c"]),
                                 st.integers(min_value=0, max_value=23),
                                 st.integers(min_value=1, max_value=50)),
                       max_size=40, unique_by=lambda t: (t[0], t[1])))
def test_scores_sum_to_zero_and_squares_to_hours(spark, counts):
    from rivulet.operators.scores import popularity_score
    from rivulet.plans.phrases import HOURS
    rows = [(k, f"{h:02d}", c) for k, h, c in counts]
    df = spark.createDataFrame(rows, "ngram string, hour string, count bigint")
    for domain in (None, HOURS):
        got = popularity_score(df, "ngram", "hour", domain=domain).collect()
        by_key = {}
        for r in got:
            by_key.setdefault(r["ngram"], []).append(r["score"])
        for key, scores in by_key.items():
            n = sum(1 for k, _, _ in counts if k == key)
            assert abs(sum(scores)) < 1e-9
            assert abs(sum(s * s for s in scores) - n) < 1e-9
