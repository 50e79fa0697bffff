from __future__ import annotations

import os

from rivulet.plans.warehouse import save_partitioned
from rivulet.sources.files import read_csv
from rivulet.sources.tables import column_at, read_table, select_positions, sequence_table
from rivulet.workspace import scratch_path


def test_sequence_table(spark):
    rows = [tuple(r) for r in sequence_table(spark, 5).collect()]
    assert rows == [(1, "-2"), (2, "-1"), (3, "0"), (4, "1"), (5, "2")]


def test_columns_by_position_and_splits(spark, sf_small):
    rows = spark.read.parquet(os.path.join(sf_small, "warehouse_rows.parquet"))
    path = scratch_path(spark, "positions")
    name = "positions_" + path.rsplit("-", 1)[-1]
    save_partitioned(rows, name, path)
    assert column_at(spark, name, 4) == "note"
    assert column_at(spark, name, 0, partition=True) == "pt"
    assert select_positions(rows, [0, 4]).columns == ["id", "note"]
    assert read_table(spark, name, num_partitions=3).rdd.getNumPartitions() <= 3
    assert read_table(spark, name, num_partitions=40).rdd.getNumPartitions() == 40
    assert read_table(spark, name, num_partitions=40).count() == rows.count()


def test_csv_reads_every_field_as_text(spark, tmp_dir):
    path = os.path.join(tmp_dir, "h.csv")
    with open(path, "w") as f:
        f.write("ID,crim,medv\n1, 0.5 ,NA\n2,,24\n")
    df = read_csv(spark, path)
    assert df.dtypes == [("ID", "string"), ("crim", "string"), ("medv", "string")]
    assert [tuple(r) for r in df.orderBy("ID").collect()] == [("1", " 0.5 ", "NA"), ("2", None, "24")]
