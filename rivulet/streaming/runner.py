"""Starting and running Structured Streaming queries.

Every query runs with a checkpoint location, so source offsets, state and
sink commits survive a restart: a restarted query resumes after the last
committed batch and replays an uncommitted one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def apply_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``available_now`` (default: process what is there, then stop),
    ``once``, ``continuous:<interval>`` or a processing-time interval such as
    ``1 second``."""
    if trigger is None or trigger == "available_now":
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    if trigger.startswith("continuous:"):
        return writer.trigger(continuous=trigger.split(":", 1)[1])
    return writer.trigger(processingTime=trigger)


def run_stream(writer: DataStreamWriter, checkpoint: str, trigger: str | None = None,
               name: str | None = None, wait: bool = True,
               timeout_s: float | None = None) -> StreamingQuery:
    """Start ``writer`` with a checkpoint and trigger; wait for a bounded run to end."""
    w = apply_trigger(writer.option("checkpointLocation", checkpoint), trigger)
    if name:
        w = w.queryName(name)
    q = w.start()
    if wait:
        finish_stream(q, trigger, timeout_s)
    return q


def finish_stream(q: StreamingQuery, trigger: str | None = None,
                  timeout_s: float | None = None) -> StreamingQuery:
    """Wait for a bounded run to end, or drain an unbounded one and stop it.

    Raises the query's failure, if any.
    """
    if trigger in (None, "available_now", "once"):
        q.awaitTermination(timeout_s)
    else:
        q.processAllAvailable()
        q.stop()
    if q.exception() is not None:
        raise q.exception()
    return q


def foreach_batch(sdf: DataFrame, fn: Callable[[DataFrame, int], None],
                  output_mode: str = "append") -> DataStreamWriter:
    """A writer that hands each micro-batch and its id to ``fn``."""
    return sdf.writeStream.outputMode(output_mode).foreachBatch(fn)


def to_files(sdf: DataFrame, path: str, format: str = "parquet",
             options: dict[str, str] | None = None) -> DataStreamWriter:
    """Append rows to files; the sink's commit log makes each batch visible once."""
    return (sdf.writeStream.outputMode("append").format(format)
            .options(**(options or {})).option("path", path))
