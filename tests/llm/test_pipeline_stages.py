"""Stages of the corpus pipeline on made-up documents."""

from __future__ import annotations

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_copies_with_blank_lines_go_with_their_lines(spark):
    text = "The first line of a copied text.\n\n \t\nThe second line of a copied text.\n"
    rows = [(i, text, "en", "s", len(text)) for i in range(12)] + [(20, "\n\n", "en", "s", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.without_common_lines(spark, docs, "").collect()
    assert {r.doc_id: r.text for r in kept} == {0: text, 20: "\n\n"}
