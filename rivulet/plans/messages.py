"""Message-bus jobs over a table folder holding ``message_log``.

Streaming jobs read ``message_log`` as a stream of envelope files from the
folder, run to completion (``availableNow``) with a checkpoint under the
shared checkpoint folder, and return the committed output read back as a
batch DataFrame.  Batch jobs read the same table directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.text import decode_utf8, text_length
from rivulet.operators.counts import length_profile
from rivulet.operators.windows import dense_index
from rivulet.plans.latency import latency_report
from rivulet.sources.files import read_result_logs
from rivulet.sources.messages import (ENVELOPE_COLUMNS, ENVELOPE_SCHEMA, decode_payload, read_change_feed,
                                      read_envelope_stream, read_keyed_lists, read_queue,
                                      read_shards, subscribe, union_all)
from rivulet.sources.record_log import consume, read_record_log
from rivulet.sinks.batches import read_batches, write_batch
from rivulet.streaming import count_windows, counts, relay
from rivulet.streaming.alerts import reading_alerts
from rivulet.streaming.current_rows import apply_change_feed
from rivulet.streaming.log_hours import close_log_hours
from rivulet.streaming.rolled_files import archive_in_files
from rivulet.streaming.runner import foreach_batch, run_stream
from rivulet.tables import table_path
from rivulet.workspace import scratch_path

MESSAGE_FILE = "message_log.parquet"
DEVICE_SCHEMA = T.StructType([T.StructField("device_id", T.StringType()),
                              T.StructField("metric", T.StringType()),
                              T.StructField("reading", T.DoubleType()),
                              T.StructField("unit", T.StringType())])


def _table(spark: SparkSession, tables_dir: str) -> DataFrame:
    from rivulet.tables import load
    return load(spark, tables_dir, "message_log").select(*ENVELOPE_COLUMNS)


def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_envelope_stream(spark, tables_dir, file_glob=MESSAGE_FILE)


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def publish_rows(df: DataFrame, key: str, topic: str, tag: str, shards: int) -> DataFrame:
    """Envelope messages for table rows: shard ``key mod shards``, counter per shard.

    Within a shard rows are numbered 0, 1, ... in ``key`` order with a
    distributed prefix count; the message key is ``<shard>-<counter>`` and the
    body the row as UTF-8 JSON with nulls kept.
    """
    cols = df.columns
    shard = F.pmod(F.col(key), F.lit(shards)).cast("int")
    numbered = dense_index(df.withColumn("_shard", shard), ["_shard", key], "_g")
    # One row per shard: bounded by the shard count.
    first = numbered.groupBy("_shard").agg(F.min("_g").alias("_first"))
    body = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).cast("binary")
    return (numbered.join(F.broadcast(first), "_shard")
            .select(F.lit(topic).alias("topic"), F.lit(tag).alias("tag"),
                    F.col("_shard").alias("shard"),
                    F.concat_ws("-", F.col("_shard").cast("string"),
                                (F.col("_g") - F.col("_first")).cast("string")).alias("key"),
                    F.col(key).alias(key), body.alias("body")))


# Batch jobs.

def decode_payloads_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_payload(_table(spark, tables_dir))


def message_length_profile_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    msgs = _table(spark, tables_dir).where(F.col("topic") == F.lit("weblogs"))
    return length_profile(msgs, text_length(decode_utf8("value")), "messages")


def to_envelopes(messages: DataFrame, event_time=None) -> DataFrame:
    """Published messages in the envelope layout; the per-shard counter is the offset."""
    counter = F.split(F.col("key"), "-", 2).getItem(1).cast("bigint")
    when = event_time if event_time is not None else F.current_timestamp()
    return messages.select("topic", "shard", counter.alias("offset"), "key", "tag",
                           F.col("body").alias("value"), when.alias("event_time"))


def publish_table_rows_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish warehouse rows as envelope files, then read the messages back."""
    from rivulet.tables import load
    rows = load(spark, tables_dir, "warehouse_rows")
    path = scratch_path(spark, "published")
    to_envelopes(publish_rows(rows, "id", "warehouse", "row", 4)).write.parquet(path)
    sent = spark.read.schema(ENVELOPE_SCHEMA).parquet(path)
    body_id = F.get_json_object(F.col("value").cast("string"), "$.id").cast("bigint")
    return sent.select("topic", "tag", "shard", "key", body_id.alias("id"), F.col("value").alias("body"))


def count_window_word_counts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table form of the count-window word count (exact offset order per shard)."""
    msgs = (_table(spark, tables_dir).where(F.col("topic") == F.lit("weblogs"))
            .select("shard", "offset", decode_utf8("value").alias("text")))
    return count_windows.window_word_counts(count_windows.count_window_messages_table(msgs))


# Streaming jobs.

def subscribe_by_tag_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _paths(spark, "subscribe")
    sel = subscribe(_stream(spark, tables_dir), "weblogs", ["error", "warn"])
    return relay.run_to_files(spark, sel, out, ckpt)


def queue_word_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _paths(spark, "queue-counts")
    queue = read_queue(_stream(spark, tables_dir), "task_queue")
    return counts.per_second_word_counts(queue, "task_queue", out, ckpt)


def device_readings(sdf: DataFrame, root: str, checkpoint: str, shard: int | None = None,
                    trigger: str | None = None) -> DataFrame:
    """Device readings from the ``device_feed`` shards, with per-batch record counts.

    Each micro-batch writes its rows to ``root/rows`` and its record count to
    ``root/records`` (both replay-safe batch folders).  Returns the rows.
    """
    rows = read_shards(sdf, "device_feed", DEVICE_SCHEMA, shard).drop("unit")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{root}/rows", batch_id)
        write_batch(batch.agg(F.count(F.lit(1)).alias("records")), f"{root}/records", batch_id)
    run_stream(foreach_batch(rows, write), checkpoint, trigger)
    return read_batches(sdf.sparkSession, f"{root}/rows",
                        "shard INT, offset BIGINT, device_id STRING, metric STRING, "
                        "reading DOUBLE").drop("batch")


def device_readings_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _paths(spark, "device-readings")
    return device_readings(_stream(spark, tables_dir), out, ckpt)


def render_change_feed_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _paths(spark, "change-feed")
    return relay.run_to_files(spark, read_change_feed(_stream(spark, tables_dir)), out, ckpt)


DEVICE_KEYS = ["dev-000-0173", "dev-001-0007", "DEV-000-0173", " dev-002-0100"]


def keyed_list_entries_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _paths(spark, "keyed-lists")
    sel = read_keyed_lists(_stream(spark, tables_dir), "device_feed", DEVICE_KEYS)
    return relay.run_to_files(spark, sel, out, ckpt)


def union_topics_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _paths(spark, "union-topics")

    def one(topic: str) -> DataFrame:
        s = _stream(spark, tables_dir).where(F.col("topic") == F.lit(topic))
        return s.select("topic", "shard", "offset", decode_utf8("value").alias("text"))
    return relay.run_to_files(spark, union_all(one("weblogs"), one("task_queue")), out, ckpt)


def _batch_size(records: int) -> int:
    """10,000 records, or a twentieth of a long log (a million at most), as each batch has a cost of its own."""
    return min(max(10_000, records // 20), 1_000_000)


def _log(spark: SparkSession, tables_dir: str, topic: str, group: str, start: dict[int, int] | None = None,
         max_records: int | None = None) -> DataFrame:
    """One topic of the stored log in offset order, ``max_records`` (or :func:`_batch_size`) a batch at most."""
    last, records = (_table(spark, tables_dir).where(F.col("topic") == topic)
                     .agg(F.max("shard"), F.count("*")).first())
    return read_record_log(spark, table_path(tables_dir, "message_log"), topic, group, shards=(last or 0) + 1,
                           start=start, max_records=max_records or _batch_size(records))


LOG_START_OFFSETS = {0: 100, 1: 0, 2: 250}


def log_stream_from_offsets_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the web log as a consumer group of its own, 10,000 records a batch at most."""
    group = scratch_path(spark, "log-group")
    log = _log(spark, tables_dir, "weblogs", group, LOG_START_OFFSETS, max_records=10_000)
    return consume(log.select("shard", "offset", decode_utf8("value").alias("text")), group)


def close_log_hours_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    group = scratch_path(spark, "log-hours")
    return close_log_hours(_log(spark, tables_dir, "weblogs", group), f"{group}/out",
                           f"{group}/checkpoint", trigger="0 seconds")


def device_alerts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    group = scratch_path(spark, "device-alerts")
    readings = read_shards(_log(spark, tables_dir, "device_feed", group), "device_feed", DEVICE_SCHEMA)
    return consume(reading_alerts(readings), group)


def per_second_word_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _paths(spark, "second-words")
    return counts.per_second_word_counts(_stream(spark, tables_dir), "weblogs", out, ckpt)


def per_second_record_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _paths(spark, "second-records")
    return counts.per_second_record_counts(_stream(spark, tables_dir), out, ckpt)


def per_second_distinct_lengths_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _paths(spark, "second-lengths")
    return counts.per_second_distinct_lengths(_stream(spark, tables_dir), "weblogs", out, ckpt)


def running_word_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _paths(spark, "running-words")
    return counts.running_counts(_stream(spark, tables_dir), "weblogs", out, ckpt)


def stateful_word_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _paths(spark, "stateful-words")
    return counts.stateful_counts(_stream(spark, tables_dir), "weblogs", out, ckpt)


def transactional_word_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _paths(spark, "transactional-words")
    return counts.stateful_counts(_stream(spark, tables_dir), "weblogs", out, ckpt)


def word_count_and_latest_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _paths(spark, "words-latest")
    return counts.word_count_and_latest(_stream(spark, tables_dir), "weblogs", out, ckpt)


def count_window_word_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _paths(spark, "count-windows")
    return count_windows.count_window_stream(_stream(spark, tables_dir), "weblogs", out, ckpt)


def count_window_word_counts_sliding_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count windows of the last 10 messages every 5 messages of a shard (overlapping)."""
    out, ckpt = _paths(spark, "count-windows-sliding")
    return count_windows.count_window_stream(_stream(spark, tables_dir), "weblogs", out, ckpt,
                                             length=10, slide=5)


def continuous_projection_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _paths(spark, "projection")
    proj = relay.continuous_projection(_stream(spark, tables_dir), "weblogs")
    return relay.run_to_files(spark, proj, out, ckpt)


def archive_stream_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _paths(spark, "archive")
    return relay.archive_stream(_stream(spark, tables_dir), "weblogs", out, ckpt)


def latency_stamps_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _paths(spark, "stamps")
    relay.latency_stamps(_stream(spark, tables_dir), "weblogs", out, ckpt,
                         max_records_per_file=1000)
    return counts.read_stamps(spark, out)


def relay_stamps_to_topic_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _paths(spark, "relay")
    relay.write_topic(relay.relay_stamps(_stream(spark, tables_dir), "weblogs"), ckpt, path=out)
    return spark.read.schema("topic STRING, key STRING, value STRING").parquet(out)


def stamp_and_report_latency_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stamp weblogs messages, write per-batch folders, then report the delay histogram."""
    out, ckpt = _paths(spark, "stamp-report")
    relay.write_batch_dirs(relay.stamp_lines(_stream(spark, tables_dir), "weblogs"), out, ckpt)
    return latency_report(read_result_logs(spark, out, "batches"))


def running_word_counts_by_tag_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _paths(spark, "tag-words")
    return counts.running_counts_by_tag(_stream(spark, tables_dir), "weblogs", out, ckpt)


def micro_batch_word_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _paths(spark, "batch-words")
    return counts.micro_batch_counts(_stream(spark, tables_dir), "weblogs", out, ckpt)


def apply_change_feed_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _paths(spark, "current-rows")
    return apply_change_feed(_stream(spark, tables_dir), out, ckpt)


def rolling_message_files_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _paths(spark, "rolled-files")
    return archive_in_files(_stream(spark, tables_dir), "weblogs", out, ckpt)


CLOSE_LOG_HOURS_SQL = """
WITH messages AS (
  SELECT shard, "offset", any_value(tag) AS tag, any_value(event_time) AS event_time
  FROM message_log WHERE topic = 'weblogs' GROUP BY ALL
), seen AS (
  SELECT *, date_trunc('hour', event_time) AS hour_start,
         max(event_time) OVER (PARTITION BY shard ORDER BY "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before,
         max(event_time) OVER (PARTITION BY shard) AS newest
  FROM messages
), judged AS (
  SELECT *, coalesce(before >= hour_start + INTERVAL 70 MINUTE, false) AS is_late,
         newest >= hour_start + INTERVAL 70 MINUTE AS closed
  FROM seen
)
SELECT shard, hour_start, tag, count(*) FILTER (NOT is_late) AS messages,
       count(*) FILTER (is_late) AS late, closed
FROM judged GROUP BY shard, hour_start, tag, closed
"""

PER_SECOND_RECORD_COUNTS_SQL = """
SELECT topic, date_trunc('second', event_time) AS window_start, count(*) AS records
FROM message_log GROUP BY 1, 2
"""
