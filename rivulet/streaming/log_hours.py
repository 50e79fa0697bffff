"""Message counts per hour and tag of a log, published once each hour is complete.

In a shard, an hour closes at the first message whose event time lies ``delay``
or more after the hour's end.  Its counts are then published and never change:
messages of that hour with a greater offset are late and go to a table of their
own.  Between batches the job keeps the counts of open hours only, and for each
shard its last offset and its newest closed hour.

No task holds a whole shard.  The offset at which an hour closes comes from the
smallest offset of each closing hour, which is one row per shard and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.sinks.batches import read_batches, write_batch
from rivulet.streaming.runner import foreach_batch, run_stream

SHARD_SCHEMA = "shard INT, last_offset BIGINT, closed_hour TIMESTAMP"
COUNT_SCHEMA = "shard INT, hour_start TIMESTAMP, tag STRING, messages BIGINT"
LATE_SCHEMA = "shard INT, offset BIGINT, hour_start TIMESTAMP, tag STRING"


def _closing_offsets(fresh: DataFrame) -> DataFrame:
    """``shard, hour_start, closing``: where a batch closes each of its hours (null: nowhere)."""
    closers = fresh.groupBy("shard", F.col("closes").alias("hour_start")).agg(
        F.min("offset").alias("closing"))
    hours = fresh.select("shard", "hour_start", F.lit(None).cast("bigint").alias("closing")).distinct()
    this_or_later = Window.partitionBy("shard").orderBy(F.col("hour_start").desc())
    return (closers.unionByName(hours)
            .withColumn("closing", F.min("closing").over(this_or_later))
            .groupBy("shard", "hour_start").agg(F.min("closing").alias("closing")))


def close_log_hours(messages: DataFrame, root: str, checkpoint: str, delay: str = "10 minutes",
                    trigger: str | None = None) -> DataFrame:
    """Count a stream ``shard, offset, tag, event_time`` by hour; returns :func:`hour_counts`.

    Shards deliver in offset order, so whatever arrives at or below a shard's last
    offset is a repeat.  Messages without an event time are ignored.  Every batch
    writes folders of its own under ``root`` (``published``, ``late``, ``open`` and
    ``shards``), which a repeated batch writes again.
    """
    wait = F.expr(f"INTERVAL {delay}")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        shards = read_batches(spark, f"{root}/shards", SHARD_SCHEMA, latest_only=True,
                              before=batch_id).drop("batch")
        still_open = read_batches(spark, f"{root}/open", COUNT_SCHEMA, latest_only=True,
                                  before=batch_id).drop("batch")
        # One row per shard: bounded by the number of shards.
        fresh = (batch.where(F.col("event_time").isNotNull())
                 .join(F.broadcast(shards), "shard", "left")
                 .where(F.col("last_offset").isNull() | (F.col("offset") > F.col("last_offset")))
                 .dropDuplicates(["shard", "offset"])
                 .select("shard", "offset", "tag", "closed_hour",
                         F.date_trunc("hour", "event_time").alias("hour_start"),
                         (F.date_trunc("hour", F.col("event_time") - wait)
                          - F.expr("INTERVAL 1 hour")).alias("closes"))
                 .persist())
        reached = shards.unionByName(fresh.select(
            "shard", F.col("offset").alias("last_offset"), F.col("closes").alias("closed_hour")))
        write_batch(reached.groupBy("shard").agg(F.max("last_offset").alias("last_offset"),
                                                 F.max("closed_hour").alias("closed_hour")),
                    f"{root}/shards", batch_id)

        late = (F.coalesce(F.col("hour_start") <= F.col("closed_hour"), F.lit(False))
                | F.coalesce(F.col("offset") > F.col("closing"), F.lit(False)))
        judged = fresh.join(_closing_offsets(fresh), ["shard", "hour_start"]).withColumn("late", late)
        write_batch(judged.where("late").select("shard", "offset", "hour_start", "tag"),
                    f"{root}/late", batch_id)

        counts = (judged.where("NOT late").groupBy("shard", "hour_start", "tag")
                  .agg(F.count("*").alias("messages")).unionByName(still_open)
                  .groupBy("shard", "hour_start", "tag").agg(F.sum("messages").alias("messages")))
        now = read_batches(spark, f"{root}/shards", SHARD_SCHEMA, latest_only=True,
                           before=batch_id + 1).select("shard", "closed_hour")
        closed = F.col("hour_start") <= F.col("closed_hour")
        counts = counts.join(F.broadcast(now), "shard").withColumn("closed", closed).persist()
        for folder, rows in (("published", counts.where("closed")), ("open", counts.where("NOT closed"))):
            write_batch(rows.select("shard", "hour_start", "tag", "messages"), f"{root}/{folder}", batch_id)
        counts.unpersist()
        fresh.unpersist()

    run_stream(foreach_batch(messages.select("shard", "offset", "tag", "event_time"), write),
               checkpoint, trigger)
    return hour_counts(messages.sparkSession, root)


def hour_counts(spark: SparkSession, root: str) -> DataFrame:
    """``shard, hour_start, tag, messages, late, closed`` of all hours seen so far."""
    none = F.lit(0).cast("bigint")
    published = read_batches(spark, f"{root}/published", COUNT_SCHEMA)
    still_open = read_batches(spark, f"{root}/open", COUNT_SCHEMA, latest_only=True)
    late = read_batches(spark, f"{root}/late", LATE_SCHEMA)
    parts = [rows.select("shard", "hour_start", "tag", messages.alias("messages"), n.alias("late"),
                         F.lit(closed).alias("closed"))
             for rows, messages, n, closed in (
                 (published, F.col("messages"), none, True),
                 (still_open, F.col("messages"), none, False),
                 (late, none, F.lit(1).cast("bigint"), True))]
    return (parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("shard", "hour_start", "tag")
            .agg(F.sum("messages").alias("messages"), F.sum("late").alias("late"),
                 F.max("closed").alias("closed")))
