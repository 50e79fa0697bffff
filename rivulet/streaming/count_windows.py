"""Windows measured in messages rather than seconds.

Per shard, messages are numbered 1, 2, ... by offset; a message delivered again
(same shard and offset) keeps its number and counts once.  With length ``L`` and
slide ``S``, window ``k >= 1`` covers positions ``max(1, kS - L + 1)`` to ``kS``
and exists once position ``kS`` exists; an unfinished tail emits nothing.  Word
counts are then taken per (shard, window).

Numbering is a distributed prefix count, so no task holds a whole shard:

* :func:`count_window_messages_table` numbers a whole table;
* :func:`count_window_stream` numbers each micro-batch after the ones before it.
  Between batches it keeps, per shard, only the messages that later windows
  still need.  A shard delivers in offset order, so whatever arrives at or below
  its last offset is a repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import decode_utf8, non_whitespace_runs
from rivulet.operators.windows import dense_index
from rivulet.sinks.batches import read_batches, write_batch
from rivulet.streaming.runner import finish_stream, foreach_batch, run_stream

RECENT_SCHEMA = "shard INT, offset BIGINT, text STRING, position BIGINT"


def _numbered(messages: DataFrame) -> DataFrame:
    """``shard, offset, text, position``: each distinct message's place in its shard, from 1."""
    once = messages.groupBy("shard", "offset").agg(F.min("text").alias("text"))
    numbered = dense_index(once, ["shard", "offset"], "_g")
    # One row per shard: bounded by the number of shards.
    first = numbered.groupBy(F.col("shard").alias("_shard")).agg(F.min("_g").alias("_first"))
    return (numbered.join(F.broadcast(first), F.col("shard").eqNullSafe(F.col("_shard")))
            .select("shard", "offset", "text", (F.col("_g") - F.col("_first") + 1).alias("position")))


def _in_windows(messages: DataFrame, length: int, slide: int, before: Column, total: Column) -> DataFrame:
    """``shard, window, text`` for the windows completed after position ``before``, up to ``total``."""
    lo = F.greatest(F.ceil(F.col("position") / F.lit(slide)), F.floor(before / F.lit(slide)) + 1)
    hi = F.least(F.floor((F.col("position") + F.lit(length - 1)) / F.lit(slide)),
                 F.floor(total / F.lit(slide)))
    return (messages.where(hi >= lo)
            .select("shard", F.explode(F.sequence(lo.cast("bigint"), hi.cast("bigint"))).alias("window"),
                    "text"))


def _with_totals(messages: DataFrame) -> DataFrame:
    """Add ``total``, the last position of each shard (one broadcast row per shard)."""
    totals = messages.groupBy(F.col("shard").alias("_shard")).agg(F.max("position").alias("total"))
    return messages.join(F.broadcast(totals), F.col("shard").eqNullSafe(F.col("_shard"))).drop("_shard")


def count_window_messages_table(df: DataFrame, length: int = 10, slide: int = 10) -> DataFrame:
    """``shard, window, text`` for every (message, window) pair of a table."""
    numbered = _with_totals(_numbered(df.select("shard", "offset", "text")))
    return _in_windows(numbered, length, slide, F.lit(0), F.col("total"))


def window_word_counts(windows: DataFrame) -> DataFrame:
    """``shard, window, word, count`` over non-whitespace tokens."""
    return (windows.select("shard", "window", F.explode(non_whitespace_runs("text")).alias("word"))
            .groupBy("shard", "window", "word").agg(F.count(F.lit(1)).alias("count")))


def count_window_stream(sdf: DataFrame, topic: str, root: str, checkpoint: str,
                        length: int = 10, slide: int = 10, trigger: str | None = None) -> DataFrame:
    """Run the count-window word count on a stream; return ``shard, window, word, count``.

    Each completed window is emitted once, in the batch where its last
    message arrives, so each batch's counts are final and go to that
    batch's folder.  Batch sizes, repeated deliveries and restarts change nothing.
    """
    finish_stream(start_count_windows(sdf, topic, root, checkpoint, length, slide, trigger), trigger)
    return read_count_windows(sdf.sparkSession, root)


def start_count_windows(sdf: DataFrame, topic: str, root: str, checkpoint: str,
                        length: int = 10, slide: int = 10, trigger: str | None = None):
    """Start the count-window word count; returns the running query."""
    msgs = (sdf.where(F.col("topic") == F.lit(topic))
            .select("shard", "offset", decode_utf8("value").alias("text")))

    def write(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch starts from the same earlier messages as its first run.
        recent = read_batches(batch.sparkSession, f"{root}/recent", RECENT_SCHEMA, latest_only=True,
                              before=batch_id).drop("batch")
        # One row per shard: bounded by the number of shards.
        reached = F.broadcast(recent.groupBy(F.col("shard").alias("_shard")).agg(
            F.max("position").alias("_position"), F.max("offset").alias("_offset")))
        same_shard = F.col("shard").eqNullSafe(F.col("_shard"))
        before = F.coalesce(F.col("_position"), F.lit(0))
        fresh = (batch.join(reached, same_shard, "left")
                 .where(F.col("_offset").isNull() | (F.col("offset") > F.col("_offset")))
                 .select("shard", "offset", "text"))
        arrived = _numbered(fresh).join(reached, same_shard, "left").select(
            "shard", "offset", "text", (F.col("position") + before).alias("position"))
        known = _with_totals(arrived.unionByName(recent)).join(reached, same_shard, "left")
        write_batch(window_word_counts(_in_windows(known, length, slide, before, F.col("total"))),
                    f"{root}/counts", batch_id)
        needed = (F.floor(F.col("total") / F.lit(slide)) + 1) * slide - length + 1
        kept = known.where((F.col("position") >= needed) | (F.col("position") == F.col("total")))
        write_batch(kept.select("shard", "offset", "text", "position"), f"{root}/recent", batch_id)
    return run_stream(foreach_batch(msgs, write), checkpoint, trigger, wait=False)


def read_count_windows(spark, root: str) -> DataFrame:
    """Counts of every window emitted so far: ``shard, window, word, count``."""
    return read_batches(spark, f"{root}/counts",
                        "shard INT, window BIGINT, word STRING, count BIGINT").drop("batch")
