"""Latency reports over the result files of a stream job.

Each result line is ``start_ms,end_ms``.  Malformed lines are set aside and
counted; valid delays (``end - start``) are bucketed into nine ``[low, high)``
buckets with open ends, and the report gives each bucket's share of the valid
lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.stamps import duration_fields
from rivulet.operators.counts import bucket_index, histogram, observed_value
from rivulet.sources.files import read_result_logs

# Inner bucket edges of the delay histogram, in milliseconds.
DEFAULT_EDGES = [0, 300, 500, 800, 900, 1000, 2000, 3000]


def latency_durations(lines: DataFrame, column: str = "value") -> DataFrame:
    """Every line with ``valid`` and, for valid lines, ``start_ms, end_ms, delay_ms``."""
    d = duration_fields(column)
    return lines.select("*", d.isNotNull().alias("valid"),
                        d["start_ms"].alias("start_ms"), d["end_ms"].alias("end_ms"),
                        d["delay_ms"].alias("delay_ms"))


def split_malformed(parsed: DataFrame, flag: str = "valid") -> tuple[DataFrame, DataFrame]:
    """(good, bad) rows of a parsed frame."""
    return parsed.where(F.col(flag)), parsed.where(~F.col(flag))


def latency_report(lines: DataFrame, edges: list[int] = DEFAULT_EDGES,
                   column: str = "value") -> DataFrame:
    """``bucket, lower_ms, upper_ms, lines, total, fraction`` over valid lines."""
    good, _ = split_malformed(latency_durations(lines, column))
    return histogram(good, F.col("delay_ms"), edges)


def folder_of(path) -> F.Column:
    """Text before the last ``/`` of a path."""
    return F.regexp_extract(path, "^(.*)/[^/]*$", 1)


def delay_histogram_by_file(lines: DataFrame, edges: list[int] = DEFAULT_EDGES) -> DataFrame:
    """Valid delays per (folder, bucket), all buckets present for every folder.

    One aggregate per folder gathers a fixed-width row of bucket counts,
    which is then unfolded, so no cross join with the bucket table is needed.
    """
    parsed = latency_durations(lines).select(
        folder_of(F.col("source_file")).alias("folder"), "valid",
        bucket_index(F.col("delay_ms"), edges).alias("bucket"))
    nb = len(edges) + 1
    per_folder = parsed.groupBy("folder").agg(F.array(*[
        F.count_if(F.col("valid") & (F.col("bucket") == F.lit(b))) for b in range(1, nb + 1)
    ]).alias("_counts"))
    return per_folder.select("folder", F.posexplode("_counts").alias("_i", "lines")).select(
        "folder", (F.col("_i") + 1).cast("int").alias("bucket"),
        F.col("lines").cast("bigint").alias("lines"))


def read_settings(spark: SparkSession, path: str) -> dict[str, str]:
    """``key=value`` lines of a small settings file (comments start with ``#``)."""
    out = {}
    for row in spark.read.text(path).collect():
        line = row[0].strip()
        if line and not line.startswith("#") and "=" in line:
            k, v = line.split("=", 1)
            out[k.strip()] = v.strip()
    return out


def run_latency_report(spark: SparkSession, settings_path: str) -> dict:
    """Job: locate result files from a settings file and report delays.

    Settings: ``filename.prefix`` and ``benchmark.app.name`` name the result
    root; ``from.spark.streaming`` picks per-batch ``*/part-*`` files (true)
    or flat ``*.txt`` files (false); without it both layouts are read.
    Prints the total and the nine fractions, and returns them together with
    the number of malformed lines.
    """
    s = read_settings(spark, settings_path)
    root = s.get("filename.prefix", "") + s.get("benchmark.app.name", "")
    flag = s.get("from.spark.streaming")
    layout = "both" if flag is None else ("batches" if flag.lower() == "true" else "flat")
    lines = read_result_logs(spark, root, layout)
    # Malformed lines are counted as a side result of the same pass.
    obs = Observation("malformed")
    parsed = latency_durations(lines).observe(
        obs, F.count_if(~F.col("valid")).alias("malformed"))
    good, _ = split_malformed(parsed)
    report = histogram(good, F.col("delay_ms"), DEFAULT_EDGES).orderBy("bucket").collect()
    malformed = int(observed_value(obs, "malformed"))
    total = report[0]["total"] if report else 0
    print(f"total:{total}")
    for r in report:
        print(r["fraction"])
    return {"total": total, "malformed": malformed,
            "fractions": [r["fraction"] for r in report]}


# Entry points over a table folder holding latency_log.

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    from rivulet.tables import load
    return load(spark, tables_dir, "latency_log").select("source_file", "value")


def latency_report_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latency_report(_lines(spark, tables_dir))


def latency_durations_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latency_durations(_lines(spark, tables_dir))


def delay_histogram_by_file_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delay_histogram_by_file(_lines(spark, tables_dir))


LATENCY_DURATIONS_SQL = r"""
WITH f AS (
  SELECT source_file, value,
         string_split(regexp_replace(value, ',+$', ''), ',') AS parts
  FROM latency_log
), p AS (
  SELECT source_file, value,
         CASE WHEN len(parts) = 2 AND regexp_full_match(parts[1], '-?[0-9]+')
                   AND regexp_full_match(parts[2], '-?[0-9]+')
              THEN TRY_CAST(parts[1] AS BIGINT) END AS s,
         CASE WHEN len(parts) = 2 AND regexp_full_match(parts[1], '-?[0-9]+')
                   AND regexp_full_match(parts[2], '-?[0-9]+')
              THEN TRY_CAST(parts[2] AS BIGINT) END AS e
  FROM f
), q AS (
  SELECT source_file, value, s, e,
         CASE WHEN s IS NOT NULL AND e IS NOT NULL
                   AND e::HUGEINT - s BETWEEN -9223372036854775808 AND 9223372036854775807
              THEN e - s END AS d
  FROM p
)
SELECT source_file, value, d IS NOT NULL AS valid,
       CASE WHEN d IS NOT NULL THEN s END AS start_ms,
       CASE WHEN d IS NOT NULL THEN e END AS end_ms, d AS delay_ms
FROM q
"""

_BUCKET = """CASE WHEN delay_ms < 0 THEN 1 WHEN delay_ms < 300 THEN 2 WHEN delay_ms < 500 THEN 3
     WHEN delay_ms < 800 THEN 4 WHEN delay_ms < 900 THEN 5 WHEN delay_ms < 1000 THEN 6
     WHEN delay_ms < 2000 THEN 7 WHEN delay_ms < 3000 THEN 8 ELSE 9 END"""

_BUCKETS = """(VALUES (1, NULL, 0), (2, 0, 300), (3, 300, 500), (4, 500, 800), (5, 800, 900),
  (6, 900, 1000), (7, 1000, 2000), (8, 2000, 3000), (9, 3000, NULL)) b(bucket, lower_ms, upper_ms)"""

LATENCY_REPORT_SQL = f"""
WITH d AS ({LATENCY_DURATIONS_SQL}),
c AS (SELECT {_BUCKET} AS bucket, count(*) AS n FROM d WHERE valid GROUP BY 1),
r AS (SELECT b.bucket, b.lower_ms, b.upper_ms, coalesce(c.n, 0) AS n
      FROM {_BUCKETS} LEFT JOIN c ON b.bucket = c.bucket)
SELECT bucket::INTEGER AS bucket, lower_ms::BIGINT AS lower_ms, upper_ms::BIGINT AS upper_ms,
       n::BIGINT AS lines, (sum(n) OVER ())::BIGINT AS total,
       CASE WHEN sum(n) OVER () > 0 THEN n / sum(n) OVER () END AS fraction
FROM r
"""

DELAY_HISTOGRAM_BY_FILE_SQL = f"""
WITH d AS ({LATENCY_DURATIONS_SQL}),
f AS (SELECT DISTINCT regexp_extract(source_file, '^(.*)/[^/]*$', 1) AS folder FROM d),
fb AS (SELECT folder, unnest(range(1, 10)) AS bucket FROM f),
c AS (SELECT regexp_extract(source_file, '^(.*)/[^/]*$', 1) AS folder, {_BUCKET} AS bucket,
             count(*) AS n
      FROM d WHERE valid GROUP BY 1, 2)
SELECT fb.folder, fb.bucket::INTEGER AS bucket, coalesce(c.n, 0)::BIGINT AS lines
FROM fb LEFT JOIN c ON c.folder = fb.folder AND c.bucket = fb.bucket
"""
