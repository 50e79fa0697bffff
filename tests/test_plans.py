"""Physical plans: filters and partitions reach the scan, top-k stays a top-k,
columns are pruned, and aggregations combine before shuffling."""

from __future__ import annotations

import os

from rivulet.plans import phrases, ratings, warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_key_range_filters_reach_the_scan(spark, sf_small):
    plan = _plan(warehouse.key_range_scan_from_tables(spark, sf_small))
    assert "PushedFilters: [IsNotNull(id), GreaterThanOrEqual(id,100), LessThan(id,50000)" in plan
    assert "ReadSchema: struct<id:bigint,amount:double>" in plan


def test_partition_read_prunes_partitions(spark, sf_small):
    plan = _plan(warehouse.read_partition_from_tables(spark, sf_small))
    assert "PartitionFilters: [isnotnull(pt" in plan and "(pt#" in plan and "= 20260215)" in plan
    assert "ReadSchema: struct<id:bigint,note:string>" in plan


def test_top_k_is_planned_as_take_ordered(spark, sf_small):
    plan = _plan(ratings.ratings_report_from_tables(spark, sf_small))
    assert "TakeOrderedAndProject" in plan
    assert "partial_count" in plan


def test_phrase_scan_reads_three_columns_and_combines_map_side(spark, sf_small):
    df = phrases.phrase_popularity(
        spark.read.parquet(os.path.join(sf_small, "query_log.parquet")))
    df.explain()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<user:string,time:string,query:string>" in plan
    # Map-side deduplication happens before each of the two shuffles.
    assert plan.count("HashAggregate") >= 4
