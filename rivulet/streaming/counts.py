"""Streaming counts over message envelopes.

* Per-second counts (:func:`per_second_counts`) reset for every one-second
  window of event time.  Each micro-batch writes its own partial counts per
  (window, key) into a folder named by batch id; the result is the sum of
  the partials.  The stream keeps no state, late messages still count in
  their own window, and a replayed batch rewrites its folder.
* Running counts (:func:`running_counts`) keep one count per word in the
  checkpointed state store and emit the complete table on every trigger.
* Stateful counts (:func:`stateful_counts`) emit only changed counts per
  trigger and write a per-message ``event_ms,finish_ms`` stamp as a second
  output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.stamps import parse_epoch_ms, processing_clock
from rivulet.functions.text import decode_utf8, tokenize
from rivulet.operators.counts import observed_value
from rivulet.sinks.batches import read_batches, write_batch
from rivulet.streaming.runner import finish_stream, foreach_batch, run_stream, to_files

WINDOW_START = "window_start"


def second_of(c: Column | str = "event_time") -> Column:
    """Start of the one-second tumbling window holding the event time."""
    return F.date_trunc("second", F.col(c) if isinstance(c, str) else c)


def topic_text(sdf: DataFrame, topic: str | None) -> DataFrame:
    """Messages of ``topic`` (all when None) with the body decoded to ``text``."""
    df = sdf if topic is None else sdf.where(F.col("topic") == F.lit(topic))
    return df.withColumn("text", decode_utf8("value"))


def start_partial_counts(sdf: DataFrame, keys: Callable[[DataFrame], DataFrame], root: str,
                         checkpoint: str, trigger: str | None = None):
    """Start a stream writing per-batch partial counts of ``keys(batch)`` rows.

    ``keys`` maps a micro-batch to one row per counted item with the
    grouping columns; each batch writes ``<keys>, count`` to its folder.
    Returns the running query; read results any time with
    :func:`merge_partial_counts`.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = keys(batch)
        write_batch(rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("count")),
                    root, batch_id)
    return run_stream(foreach_batch(sdf, write), checkpoint, trigger, wait=False)


def per_second_counts(sdf: DataFrame, keys: Callable[[DataFrame], DataFrame], root: str,
                      checkpoint: str, trigger: str | None = None) -> None:
    """Run :func:`start_partial_counts` until the available input is processed."""
    finish_stream(start_partial_counts(sdf, keys, root, checkpoint, trigger), trigger)


def merge_partial_counts(spark: SparkSession, root: str, schema: str, keys: list[str],
                         name: str = "count") -> DataFrame:
    """Sum the per-batch partial counts written by :func:`per_second_counts`."""
    parts = read_batches(spark, root, schema)
    return parts.groupBy(*keys).agg(F.sum("count").cast("bigint").alias(name))


def window_words(mode: str = "space") -> Callable[[DataFrame], DataFrame]:
    """Rows ``window_start, word`` for every token of every message in a batch."""
    def keys(batch: DataFrame) -> DataFrame:
        return batch.select(second_of().alias(WINDOW_START),
                            F.explode(tokenize("text", mode)).alias("word"))
    return keys


def per_second_word_counts(sdf: DataFrame, topic: str, root: str, checkpoint: str,
                           trigger: str | None = None) -> DataFrame:
    """Word counts per one-second window of event time: ``window_start, word, count``."""
    per_second_counts(topic_text(sdf, topic), window_words("space"), root, checkpoint, trigger)
    return merge_partial_counts(sdf.sparkSession, root,
                                f"{WINDOW_START} TIMESTAMP, word STRING, count BIGINT",
                                [WINDOW_START, "word"])


def per_second_record_counts(sdf: DataFrame, root: str, checkpoint: str,
                             trigger: str | None = None) -> DataFrame:
    """Messages per topic and one-second window: ``topic, window_start, records``."""
    def keys(batch: DataFrame) -> DataFrame:
        return batch.select("topic", second_of().alias(WINDOW_START))
    per_second_counts(sdf, keys, root, checkpoint, trigger)
    return merge_partial_counts(sdf.sparkSession, root,
                                f"topic STRING, {WINDOW_START} TIMESTAMP, count BIGINT",
                                ["topic", WINDOW_START], "records")


def per_second_distinct_lengths(sdf: DataFrame, topic: str, root: str, checkpoint: str,
                                trigger: str | None = None) -> DataFrame:
    """Distinct message lengths (UTF-16 units) per one-second window: ``window_start, lengths``.

    Each batch writes its distinct (window, length) pairs; the result counts
    distinct lengths over the union, so windows spanning batches stay exact.
    """
    from rivulet.functions.text import text_length

    def keys(batch: DataFrame) -> DataFrame:
        return (batch.where(F.col("text").isNotNull())
                .select(second_of().alias(WINDOW_START), text_length("text").alias("length")))
    per_second_counts(topic_text(sdf, topic), keys, root, checkpoint, trigger)
    parts = read_batches(sdf.sparkSession, root,
                         f"{WINDOW_START} TIMESTAMP, length INT, count BIGINT")
    return parts.groupBy(WINDOW_START).agg(F.count_distinct("length").cast("bigint").alias("lengths"))


def word_stream(sdf: DataFrame, topic: str, mode: str) -> DataFrame:
    """One row per token of the topic's messages (null bodies give none)."""
    return topic_text(sdf, topic).select(F.explode(tokenize("text", mode)).alias("word"))


def running_counts(sdf: DataFrame, topic: str, root: str, checkpoint: str,
                   trigger: str | None = None, mode: str = "space") -> DataFrame:
    """Cumulative word counts; the complete table is written on every trigger.

    Returns the newest complete table: ``word, count``.
    """
    finish_stream(start_running_counts(sdf, topic, root, checkpoint, trigger, mode), trigger)
    return latest_complete_counts(sdf.sparkSession, root)


def start_running_counts(sdf: DataFrame, topic: str, root: str, checkpoint: str,
                         trigger: str | None = None, mode: str = "space"):
    """Start the cumulative word count; every trigger writes the complete table.

    Returns the running query; read the newest table with
    :func:`latest_complete_counts`.
    """
    counts = word_stream(sdf, topic, mode).groupBy("word").agg(F.count(F.lit(1)).alias("count"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, root, batch_id)
    return run_stream(foreach_batch(counts, write, "complete"), checkpoint, trigger, wait=False)


def latest_complete_counts(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete count table written by :func:`running_counts`."""
    return read_batches(spark, root, "word STRING, count BIGINT", latest_only=True).drop("batch")


def running_counts_by_tag(sdf: DataFrame, topic: str, root: str, checkpoint: str,
                          trigger: str | None = None, mode: str = "space") -> DataFrame:
    """Cumulative word counts for each tag, null included: ``tag, word, count``.

    Every trigger writes the complete table; the newest one is returned.
    """
    counts = (topic_text(sdf, topic).select("tag", F.explode(tokenize("text", mode)).alias("word"))
              .groupBy("tag", "word").agg(F.count(F.lit(1)).alias("count")))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, root, batch_id)
    run_stream(foreach_batch(counts, write, "complete"), checkpoint, trigger)
    return read_batches(sdf.sparkSession, root, "tag STRING, word STRING, count BIGINT",
                        latest_only=True).drop("batch")


def micro_batch_counts(sdf: DataFrame, topic: str, root: str, checkpoint: str,
                       trigger: str | None = None, mode: str = "space") -> DataFrame:
    """Word counts that start afresh in every micro-batch: ``batch, word, count, latest_ms``.

    ``latest_ms`` is the greatest message key with the word, read as epoch
    milliseconds.  The number of messages in each batch is printed, counted
    in the same pass.  A replayed batch replaces its own rows.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        seen = Observation()
        messages = topic_text(batch, topic).observe(seen, F.count(F.lit(1)).alias("messages"))
        words = messages.select(parse_epoch_ms("key").alias("event_ms"),
                                F.explode(tokenize("text", mode)).alias("word"))
        write_batch(words.groupBy("word").agg(F.count(F.lit(1)).alias("count"),
                                              F.max("event_ms").alias("latest_ms")), root, batch_id)
        print(f"batch {batch_id}: {observed_value(seen, 'messages')} messages")
    run_stream(foreach_batch(sdf, write), checkpoint, trigger)
    return batch_latest_by_word(sdf.sparkSession, root)


def stateful_counts(sdf: DataFrame, topic: str, root: str, checkpoint: str,
                    trigger: str | None = None, mode: str = "whitespace",
                    stamp_format: str = "text") -> DataFrame:
    """Running counts emitting changed words per trigger, plus per-message stamps.

    Two queries share the source: an update-mode aggregation whose changed
    rows go to per-batch folders under ``root/counts``, and a stamp query
    writing ``event_ms,finish_ms`` lines to ``root/stamps`` through the file
    sink's commit log.  Returns the final count per word (the newest emitted
    count, which is also the greatest since counts only grow).
    """
    spark = sdf.sparkSession
    counts = word_stream(sdf, topic, mode).groupBy("word").agg(F.count(F.lit(1)).alias("count"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{root}/counts", batch_id)

    msgs = sdf.where(F.col("topic") == F.lit(topic))
    event_ms = parse_epoch_ms("key")
    stamps = msgs.select(F.concat(F.coalesce(event_ms.cast("string"), F.lit("")), F.lit(","),
                                  processing_clock("offset").cast("string")).alias("value"))
    # Both queries run side by side, each with its own checkpoint.
    running = [
        run_stream(foreach_batch(counts, write, "update"), f"{checkpoint}/counts", trigger,
                   wait=False),
        run_stream(to_files(stamps, f"{root}/stamps", stamp_format), f"{checkpoint}/stamps",
                   trigger, wait=False),
    ]
    for q in running:
        finish_stream(q, trigger)

    emitted = read_batches(spark, f"{root}/counts", "word STRING, count BIGINT")
    return emitted.groupBy("word").agg(F.max("count").alias("count"))


def read_stamps(spark: SparkSession, path: str) -> DataFrame:
    """``event_ms, finish_ms`` from stamp lines written by a stream."""
    parts = F.split(F.col("value"), ",", -1)
    return spark.read.text(path).select(
        F.try_element_at(parts, F.lit(1)).try_cast("bigint").alias("event_ms"),
        F.try_element_at(parts, F.lit(2)).try_cast("bigint").alias("finish_ms"))


def word_count_and_latest(sdf: DataFrame, topic: str, root: str, checkpoint: str,
                          trigger: str | None = None) -> DataFrame:
    """Per word, occurrences and the latest event time (epoch ms) from message keys.

    Messages whose key is not a base-10 integer, or whose body is null, are
    skipped.  Each batch writes partial counts and maxima; the result merges
    them (sum and max), so batch boundaries do not matter.
    """
    from rivulet.functions.text import non_whitespace_runs

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.where(F.col("topic") == F.lit(topic))
                .select(parse_epoch_ms("key").alias("event_ms"),
                        decode_utf8("value").alias("text"))
                .where(F.col("event_ms").isNotNull() & F.col("text").isNotNull())
                .select("event_ms", F.explode(non_whitespace_runs("text")).alias("word")))
        write_batch(rows.groupBy("word").agg(F.count(F.lit(1)).alias("count"),
                                             F.max("event_ms").alias("latest_ms")),
                    root, batch_id)
    run_stream(foreach_batch(sdf, write), checkpoint, trigger)
    parts = read_batches(sdf.sparkSession, root, "word STRING, count BIGINT, latest_ms BIGINT")
    return parts.groupBy("word").agg(F.sum("count").cast("bigint").alias("count"),
                                     F.max("latest_ms").alias("latest_ms"))


def batch_counts(sdf: DataFrame, keys: Callable[[DataFrame], DataFrame], root: str,
                 checkpoint: str, trigger: str | None = None) -> None:
    """Counts that start afresh for every micro-batch (processing-time batches).

    Each batch writes ``<keys>, count`` into its own folder; the ``batch``
    column of :func:`rivulet.sinks.batches.read_batches` tells the batches
    apart.  Batches without input write nothing.
    """
    per_second_counts(sdf, keys, root, checkpoint, trigger)


def batch_word_counts(sdf: DataFrame, topic: str, root: str, checkpoint: str,
                      trigger: str | None = None, mode: str = "space") -> DataFrame:
    """Word counts per micro-batch: ``batch, word, count``."""
    def keys(batch: DataFrame) -> DataFrame:
        return batch.select(F.explode(tokenize("text", mode)).alias("word"))
    batch_counts(topic_text(sdf, topic), keys, root, checkpoint, trigger)
    return read_batches(sdf.sparkSession, root, "word STRING, count BIGINT").select(
        "batch", "word", "count")


def batch_record_counts(sdf: DataFrame, root: str, checkpoint: str,
                        trigger: str | None = None) -> DataFrame:
    """Messages per micro-batch and topic: ``batch, topic, records``."""
    def keys(batch: DataFrame) -> DataFrame:
        return batch.select("topic")
    batch_counts(sdf, keys, root, checkpoint, trigger)
    return read_batches(sdf.sparkSession, root, "topic STRING, count BIGINT").select(
        "batch", "topic", F.col("count").alias("records"))


def batch_latest_by_word(spark: SparkSession, root: str) -> DataFrame:
    """Per micro-batch and word, the count and latest event time written by
    :func:`word_count_and_latest`: ``batch, word, count, latest_ms``."""
    return read_batches(spark, root, "word STRING, count BIGINT, latest_ms BIGINT").select(
        "batch", "word", "count", "latest_ms")
