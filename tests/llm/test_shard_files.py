"""The files of shuffled shards."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

pytest.importorskip("rivulet.llm")

from rivulet.llm import queries, sharding


def test_files_hold_their_shard_in_slot_order(spark, tmp_dir):
    docs = spark.range(3_000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), 20).alias("text"))
    sharding.write_shards(sharding.shuffle_into_shards(docs, n_shards=4, bucket_bytes=5_000), f"{tmp_dir}/shards")
    shards = sorted(Path(tmp_dir, "shards").glob("shard=*"))
    assert len(shards) == 4
    for shard in shards:
        files = [pq.ParquetFile(f).read(["slot"])["slot"].to_pylist() for f in shard.glob("*.parquet")]
        assert len(files) > 1
        assert all(slots == sorted(slots) for slots in files)
        # Each bucket is a run of slots, and the runs follow each other.
        assert sorted(s for slots in files for s in slots) == list(range(sum(map(len, files))))


def test_query_reads_the_written_shards(spark, sf_small):
    found = queries.shuffled_shards(spark, sf_small)
    assert all("/shard=" in f for f in found.inputFiles())
    assert found.count() == spark.read.parquet(f"{sf_small}/documents.parquet").count()
