from __future__ import annotations

import os
from rivulet.plans import latency
from tests.oracle import assert_matches


def test_latency_queries_match_sql(spark, sf_mid, odd_dir):
    for sf in (sf_mid, odd_dir):
        assert_matches(latency.latency_durations_from_tables(spark, sf), sf,
                       latency.LATENCY_DURATIONS_SQL)
        assert_matches(latency.latency_report_from_tables(spark, sf), sf,
                       latency.LATENCY_REPORT_SQL)
        assert_matches(latency.delay_histogram_by_file_from_tables(spark, sf), sf,
                       latency.DELAY_HISTOGRAM_BY_FILE_SQL)


def test_duration_parsing(spark):
    values = ["100,350", "5,3", "1,2,", "1,", "1,2,3", "a,b", " 1,2", "1,2\r", "",
              "-9223372036854775808,9223372036854775807", "+1,2", "1.0,2"]
    df = spark.createDataFrame([("f", v) for v in values], "source_file string, value string")
    got = [r["delay_ms"] for r in latency.latency_durations(df).collect()]
    assert got == [250, -2, 1, None, None, None, None, None, None, None, None, None]


def test_settings_job_reads_both_layouts(spark, tmp_dir):
    root = os.path.join(tmp_dir, "results", "app")
    os.makedirs(os.path.join(root, "batch-000001"))
    with open(os.path.join(root, "stamps-000000.txt"), "w") as f:
        f.write("100,350\nbad\n")
    with open(os.path.join(root, "batch-000001", "part-00000"), "w") as f:
        f.write("0,5000\n")
    settings = os.path.join(tmp_dir, "bench.properties")
    with open(settings, "w") as f:
        f.write(f"# result files\nfilename.prefix={tmp_dir}/results/\nbenchmark.app.name=app\n")
    out = latency.run_latency_report(spark, settings)
    assert out["total"] == 2 and out["malformed"] == 1
    assert out["fractions"][1] == 0.5 and out["fractions"][8] == 0.5


def test_report_reads_a_single_layout(spark, tmp_dir):
    from rivulet.sources.files import read_result_logs
    root = os.path.join(tmp_dir, "flat-only")
    os.makedirs(root)
    with open(os.path.join(root, "stamps-000001.txt"), "w") as f:
        f.write("10,20\n")
    assert [r["value"] for r in read_result_logs(spark, root).collect()] == ["10,20"]
    assert read_result_logs(spark, os.path.join(tmp_dir, "nothing")).count() == 0
