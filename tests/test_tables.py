from __future__ import annotations

from rivulet.plans import ratings, warehouse
from rivulet.sources.tables import key_range_scan
from tests.oracle import assert_matches, duck, rows_of


def test_ratings_queries_match_sql(spark, sf_mid, odd_dir):
    for sf in (sf_mid, odd_dir):
        assert_matches(ratings.ratings_report_from_tables(spark, sf), sf, ratings.RATINGS_REPORT_SQL)
        assert_matches(ratings.ratings_row_count_from_tables(spark, sf), sf,
                       ratings.RATINGS_ROW_COUNT_SQL)
        assert_matches(ratings.raters_per_movie_from_tables(spark, sf), sf,
                       ratings.RATERS_PER_MOVIE_SQL)
        assert_matches(ratings.distinct_rater_count_from_tables(spark, sf), sf,
                       ratings.DISTINCT_RATER_COUNT_SQL)
        assert_matches(ratings.external_table_round_trip_from_tables(spark, sf), sf,
                       ratings.EXTERNAL_TABLE_ROUND_TRIP_SQL)


def test_first_rows_are_a_sub_multiset(spark, sf_small):
    got = rows_of(ratings.ratings_first_rows_from_tables(spark, sf_small))
    assert len(got) == 100
    table = duck(sf_small, "SELECT * FROM rating_log")
    for r in set(got):
        assert got.count(r) <= table.count(r)


def test_warehouse_queries_match_sql(spark, sf_mid, odd_dir):
    for sf in (sf_mid, odd_dir):
        for fn, sql in [
            (warehouse.write_partition_from_tables, warehouse.WRITE_PARTITION_SQL),
            (warehouse.read_partition_from_tables, warehouse.READ_PARTITION_SQL),
            (warehouse.key_range_scan_from_tables, warehouse.KEY_RANGE_SCAN_SQL),
            (warehouse.warehouse_table_scan_from_tables, warehouse.WAREHOUSE_TABLE_SCAN_SQL),
            (warehouse.latest_cell_versions_from_tables, warehouse.LATEST_CELL_VERSIONS_SQL),
            (warehouse.row_to_long_array_from_tables, warehouse.ROW_TO_LONG_ARRAY_SQL),
            (warehouse.table_columns_from_tables, warehouse.TABLE_COLUMNS_SQL),
        ]:
            assert_matches(fn(spark, sf), sf, sql)


def test_key_range_is_half_open_and_splits(spark):
    df = spark.createDataFrame([(k,) for k in (1, 2, 3)], "id bigint")
    assert sorted(r[0] for r in key_range_scan(df, "id", 1, 3).collect()) == [1, 2]
    whole = sorted(r[0] for r in key_range_scan(df, "id", None, None).collect())
    parts = sorted(r[0] for r in key_range_scan(df, "id", None, 2).collect()) + \
        sorted(r[0] for r in key_range_scan(df, "id", 2, None).collect())
    assert whole == sorted(parts)


def test_round_trip_counts(spark, sf_small, odd_dir):
    for sf in (sf_small, odd_dir):
        assert_matches(warehouse.warehouse_round_trip_from_tables(spark, sf), sf,
                       warehouse.WAREHOUSE_ROUND_TRIP_SQL)


def test_overwrite_replaces_earlier_rows(spark):
    from rivulet.sinks.tables import overwrite_table
    from rivulet.workspace import scratch_path
    path = scratch_path(spark, "overwrite-test")
    name = "overwrite_" + path.rsplit("-", 1)[-1]
    overwrite_table(spark.createDataFrame([(1, "old")], "id bigint, note string"), name, path)
    new = spark.createDataFrame([(2, "new"), (3, None)], "id bigint, note string")
    overwrite_table(new, name)
    overwrite_table(new, name)
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [(2, "new"), (3, None)]
