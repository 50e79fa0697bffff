"""Site quality by the host and path of pages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

site_quality = pytest.importorskip("rivulet.llm.site_quality")


def test_host_and_path_are_levels(spark, sf_small):
    pages = spark.read.parquet(f"{sf_small}/pages.parquet").select(
        F.col("page_id").alias("doc_id"), F.col("html").alias("text"),
        F.expr("try_parse_url(url, 'HOST')").alias("host"),
        F.split(F.expr("try_parse_url(url, 'PATH')"), "/")[1].alias("path"))
    # Made-up labels: the table of labels doesn't cover pages.
    labels = pages.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    scored = site_quality.score(pages, labels, levels=("host", "path")).join(pages, "doc_id").toPandas()
    assert len(scored) == pages.count() and scored.host.nunique() > 1
    priors = scored.groupby(["host", "path"], dropna=False).site_prior
    assert (priors.max() - priors.min()).max() < 1e-12
    assert scored.score.between(0, 1).all()
