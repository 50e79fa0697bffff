"""Current rows of database tables, kept from a stream of change records.

Every micro-batch writes the whole table of newest records, made from the
table of the batch before and the batch's own records.  A replayed batch
starts from the same table and writes the same rows again.  Deleted rows stay
in that table as records, so that an older change arriving late changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sinks.batches import read_batches, write_batch
from rivulet.streaming.runner import foreach_batch, run_stream

RECORD = ("table_name STRING, pk BIGINT, seq BIGINT, shard INT, offset BIGINT, op STRING, "
          "balance DOUBLE, status STRING")
_END = "end of the record"


def change_records(messages: DataFrame, topic: str = "db_changes") -> DataFrame:
    """The change record in each message of ``topic``: its fields, ``value`` and ``valid``.

    A valid value is one JSON object, with nothing after it, that has whole
    numbers ``seq`` and ``pk``, a text ``table``, ``op`` insert, update or
    delete and, unless it deletes, an object ``after``.
    """
    text = F.col("value").cast("string")
    # The parser stops after one value, so the record is put into a list with a known end.
    listed = F.concat(F.lit("["), text, F.lit(f',"{_END}"]'))
    parsed = (messages.where(F.col("topic") == topic).select(
        "shard", "offset", "value",
        F.when(F.is_valid_utf8(text), F.try_parse_json(listed)).alias("v")))

    def kind(path: str) -> F.Column:
        return F.schema_of_variant(F.try_variant_get("v", f"$[0]{path}", "variant"))

    def field(path: str, type: str) -> F.Column:
        return F.try_variant_get("v", f"$[0].{path}", type)

    valid = ((F.try_variant_get("v", "$[1]", "string") == _END) & kind("").startswith("OBJECT")
             & (kind(".seq") == "BIGINT") & (kind(".pk") == "BIGINT") & (kind(".table") == "STRING")
             & (kind(".op") == "STRING") & field("op", "string").isin("insert", "update", "delete")
             & ((field("op", "string") == "delete")
                | F.coalesce(kind(".after").startswith("OBJECT"), F.lit(False))))
    return parsed.select(
        field("table", "string").alias("table_name"), field("pk", "bigint").alias("pk"),
        field("seq", "bigint").alias("seq"), "shard", "offset", field("op", "string").alias("op"),
        field("after.balance", "double").alias("balance"),
        field("after.status", "string").alias("status"), "value",
        F.coalesce(valid, F.lit(False)).alias("valid"))


def newest(records: DataFrame) -> DataFrame:
    """The record with the greatest ``seq`` (then shard, then offset) of each row."""
    rest = ["seq", "shard", "offset", "op", "balance", "status"]
    return (records.groupBy("table_name", "pk").agg(F.max(F.struct(*rest)).alias("x"))
            .select("table_name", "pk", "x.*"))


def apply_change_feed(stream: DataFrame, root: str, checkpoint: str, topic: str = "db_changes",
                      trigger: str | None = None) -> DataFrame:
    """Replay change records; returns ``table_name, pk, seq, balance, status`` of the current rows.

    Malformed records go to ``root/malformed``, and their number is printed.
    """
    spark = stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        records = change_records(batch, topic).persist()
        write_batch(records.where("not valid").select("shard", "offset", "value"),
                    f"{root}/malformed", batch_id)
        before = read_batches(batch.sparkSession, f"{root}/rows", RECORD, latest_only=True,
                              before=batch_id).drop("batch")
        write_batch(newest(records.where("valid").select(before.columns).union(before)),
                    f"{root}/rows", batch_id)
        records.unpersist()

    run_stream(foreach_batch(stream, write), checkpoint, trigger)
    malformed = read_batches(spark, f"{root}/malformed", "shard INT, offset BIGINT, value BINARY")
    print(f"malformed change records: {malformed.count()}")
    return current_rows(spark, root)


def current_rows(spark: SparkSession, root: str) -> DataFrame:
    """The rows that exist after the newest committed batch."""
    return (read_batches(spark, f"{root}/rows", RECORD, latest_only=True).where("op <> 'delete'")
            .select("table_name", "pk", "seq", "balance", "status"))
