"""Delays over time and by topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.stamps import INTEGER_FIELD
from rivulet.operators.counts import bucket_index
from rivulet.plans.latency import DEFAULT_EDGES, latency_durations
from rivulet.sources.messages import ENVELOPE_SCHEMA
from rivulet.tables import load, table_path
from rivulet.workspace import scratch_path


def latency_percentiles_by_hour(lines: DataFrame) -> DataFrame:
    """Exact 50th, 95th and 99th percentile and maximum delay by hour of the start time.

    ``lines`` has ``start_ms,end_ms`` lines in ``value``; malformed ones are
    left out.  ``hour`` counts whole hours since 1970 in UTC.  A percentile is
    the smallest delay that at least that share of the hour's lines don't
    exceed.  Lines are first counted by delay, so a busy hour is one row per
    distinct delay.
    """
    start = "start_ms div 3600000 - if(start_ms % 3600000 < 0, 1, 0)"
    counts = (latency_durations(lines).where("valid")
              .groupBy(F.expr(start).alias("hour"), "delay_ms").agg(F.count("*").alias("n")))
    hour = Window.partitionBy("hour")
    upto = hour.orderBy("delay_ms").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select("hour", "delay_ms", "n", F.sum("n").over(upto).alias("upto"),
                           F.sum("n").over(hour).alias("total"))
    return ranked.groupBy("hour").agg(
        F.sum("n").alias("lines"),
        *[F.min(F.when(100 * F.col("upto") >= p * F.col("total"), F.col("delay_ms"))).alias(f"p{p}_ms")
          for p in (50, 95, 99)],
        F.max("delay_ms").alias("max_ms"))


def message_delays(messages: DataFrame, arrivals: DataFrame, keyed_topic: str = "weblogs") -> DataFrame:
    """``topic, delay_ms`` of each message, however often it was delivered.

    ``arrivals`` has ``topic, shard, offset, arrival_ms``.  Messages of
    ``keyed_topic`` carry their event time in the key, in epoch milliseconds;
    others in ``event_time``.  Without both times, or beyond 64 bits, the delay
    is null.
    """
    place = ["topic", "shard", "offset"]
    keyed = F.when(F.col("key").rlike(INTEGER_FIELD), F.col("key").try_cast("bigint"))
    event = F.when(F.col("topic") == keyed_topic, keyed).otherwise(F.unix_millis("event_time"))
    sent = messages.groupBy(*place).agg(F.min(event).alias("event_ms"))
    came = arrivals.groupBy(*place).agg(F.min("arrival_ms").alias("arrival_ms"))
    return (sent.join(came, place, "left")
            .select("topic", F.try_subtract("arrival_ms", "event_ms").alias("delay_ms")))


def latency_report_by_topic(delays: DataFrame, edges: list[int] = DEFAULT_EDGES) -> DataFrame:
    """Messages of each topic by delay bucket, from ``topic, delay_ms``; prints those without a delay."""
    bucket = bucket_index(F.col("delay_ms"), edges)
    known = F.col("delay_ms").isNotNull()
    path = scratch_path(delays.sparkSession, "topic-delays")
    delays.groupBy("topic").agg(
        F.count("delay_ms").alias("total"), F.count_if(~known).alias("without"),
        F.array(*[F.count_if(known & (bucket == b)) for b in range(1, len(edges) + 2)]).alias("counts")
    ).write.parquet(path)
    topics = delays.sparkSession.read.parquet(path)
    for row in topics.select("topic", "without").collect():  # one row per topic
        print(f"messages of {row.topic} without a delay: {row.without}")
    bounds = F.array(*[F.lit(x).cast("bigint") for x in (None, *edges, None)])
    return (topics.select("topic", "total", F.posexplode("counts").alias("i", "messages"))
            .select("topic", (F.col("i") + 1).alias("bucket"), F.get(bounds, F.col("i")).alias("lower_ms"),
                    F.get(bounds, F.col("i") + 1).alias("upper_ms"), "messages", "total",
                    F.when(F.col("total") > 0, F.col("messages") / F.col("total")).alias("fraction")))


def latency_percentiles_by_hour_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latency_percentiles_by_hour(load(spark, tables_dir, "latency_log"))


def latency_report_by_topic_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages = spark.read.schema(ENVELOPE_SCHEMA).parquet(table_path(tables_dir, "message_log"))
    return latency_report_by_topic(message_delays(messages, load(spark, tables_dir, "message_arrivals")))
