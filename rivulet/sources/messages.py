"""Message-bus sources normalised to one envelope.

Every stream operator takes DataFrames (batch or streaming) with the columns

    topic STRING, shard INT, offset BIGINT, key STRING, tag STRING,
    value BINARY, event_time TIMESTAMP

whatever the transport: a Kafka topic, a folder of envelope files, or any
other Spark source mapped to these columns.  The selection and decoding
operators below are plain Column expressions, so the same code runs on a
static table and on a stream.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.text import decode_utf8

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("shard", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("event_time", T.TimestampType()),
])
_LIST_END = "end of the record"
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]


def read_envelope_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream envelope rows from Parquet files arriving in ``folder``.

    ``file_glob`` restricts the files read (for example one table's file in
    a folder of tables); ``max_files_per_trigger`` caps each micro-batch.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder).select(*ENVELOPE_COLUMNS)


def read_topic(spark: SparkSession, brokers: str, topics: str | Sequence[str],
               start: str = "earliest", options: Mapping[str, str] | None = None,
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Stream a Kafka topic (or list of topics) as envelopes.

    ``start`` is ``earliest``, ``latest`` or a JSON offsets map; ``options``
    passes ``kafka.*`` settings such as SASL.  The record's partition becomes
    ``shard``, its timestamp ``event_time``, and a ``tag`` header, when
    present, the tag.  Needs the Spark Kafka connector on the class path.
    """
    names = topics if isinstance(topics, str) else ",".join(topics)
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", names)
              .option("startingOffsets", start)
              .option("includeHeaders", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return kafka_to_envelope(reader.load())


def kafka_to_envelope(raw: DataFrame) -> DataFrame:
    """Map Kafka source rows to the envelope.

    Kafka's ``partition`` becomes ``shard``, the record ``timestamp`` becomes
    ``event_time``, the key bytes become text, and the value of a header
    named ``tag`` (if any) becomes ``tag``.
    """
    tag = F.filter("headers", lambda h: h["key"] == F.lit("tag"))
    return raw.select(
        "topic", F.col("partition").alias("shard"), "offset",
        make_text(F.col("key")).alias("key"),
        make_text(F.try_element_at(tag, F.lit(1))["value"]).alias("tag"),
        "value", F.col("timestamp").alias("event_time"))


def make_text(c: Column) -> Column:
    """Bytes to text with invalid UTF-8 repaired (null stays null)."""
    return F.make_valid_utf8(c.cast("string"))


def envelope_to_kafka(df: DataFrame) -> DataFrame:
    """Envelope rows as Kafka sink rows: ``topic, key, value, partition, headers``."""
    headers = F.when(F.col("tag").isNull(), F.array().cast("array<struct<key:string,value:binary>>")) \
        .otherwise(F.array(F.struct(F.lit("tag").alias("key"), F.col("tag").cast("binary").alias("value"))))
    return df.select("topic", F.col("key").cast("binary").alias("key"), "value",
                     F.col("shard").alias("partition"), headers.alias("headers"))


def decode_payload(df: DataFrame, text: str = "text") -> DataFrame:
    """Envelope with the body decoded as UTF-8 into ``text`` (U+FFFD for bad bytes)."""
    return df.select("topic", "shard", "offset", "key", "tag", "event_time",
                     decode_utf8("value").alias(text))


def tag_filter(tags: str | Iterable[str] | None) -> Column:
    """``*`` (or None) matches every tag, null included; otherwise an exact set."""
    if tags is None or tags == "*":
        return F.lit(True)
    names = [tags] if isinstance(tags, str) else list(tags)
    return F.coalesce(F.col("tag").isin(names), F.lit(False))


def subscribe(df: DataFrame, topic: str, tags: str | Iterable[str] | None = "*") -> DataFrame:
    """Messages of one topic whose tag is in ``tags``: ``shard, offset, tag, text``."""
    return (df.where((F.col("topic") == F.lit(topic)) & tag_filter(tags))
            .select("shard", "offset", "tag", decode_utf8("value").alias("text")))


def read_queue(df: DataFrame, queue: str) -> DataFrame:
    """Messages of a named queue (a topic), envelope columns unchanged."""
    return df.where(F.col("topic") == F.lit(queue))


def json_object_text(text: Column) -> Column:
    """``text`` when it is one JSON object and nothing else, otherwise null.

    Spark's JSON parsers stop after the first value, so an object followed by
    another one or by stray text would otherwise parse.  Here the text is put
    into a list with a known end, which must then be the second element.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{_LIST_END}"]')), "array<string>")
    whole = ((F.size(listed) == 2) & F.element_at(listed, 1).startswith("{")
             & text.rlike(r"^[ \t\n\r]*\{") & (F.element_at(listed, 2) == _LIST_END))
    return F.when(whole, text)


def read_shards(df: DataFrame, topic: str, schema: T.StructType,
                shard: int | None = None) -> DataFrame:
    """Structured JSON records of a topic's shards (all, or one ``shard``).

    Returns ``shard, offset`` and the schema's fields; a value that is null,
    empty or not a JSON object gives nulls.
    """
    cond = F.col("topic") == F.lit(topic)
    if shard is not None:
        cond = cond & (F.col("shard") == F.lit(shard))
    parsed = F.from_json(json_object_text(decode_utf8("value")), schema, {"mode": "PERMISSIVE"})
    return (df.where(cond).select("shard", "offset", parsed.alias("_r"))
            .select("shard", "offset", *[F.col("_r")[f.name].alias(f.name) for f in schema.fields]))


def read_change_feed(df: DataFrame, topic: str = "db_changes") -> DataFrame:
    """Database change records rendered as one line of JSON each, never applied.

    Returns ``seq, op, table_name, pk, rendered``.  Values that do not parse
    as a JSON object are skipped.  ``rendered`` is the record re-serialised
    from Spark's semi-structured VARIANT type, so every field and value,
    nested ones included, survives the round trip.
    """
    text = json_object_text(decode_utf8("value"))
    parsed = (df.where(F.col("topic") == F.lit(topic))
              .select(F.try_parse_json(text).alias("_v")))
    objects = parsed.where(F.col("_v").isNotNull()
                           & F.schema_of_variant("_v").startswith("OBJECT"))
    return objects.select(
        F.try_variant_get("_v", "$.seq", "bigint").alias("seq"),
        F.try_variant_get("_v", "$.op", "string").alias("op"),
        F.try_variant_get("_v", "$.table", "string").alias("table_name"),
        F.try_variant_get("_v", "$.pk", "bigint").alias("pk"),
        F.to_json("_v").alias("rendered"))


def read_keyed_lists(df: DataFrame, topic: str, keys: Sequence[str]) -> DataFrame:
    """Entries pushed under the given keys (exact match): ``key, value`` as text."""
    return (df.where((F.col("topic") == F.lit(topic))
                     & F.coalesce(F.col("key").isin(list(keys)), F.lit(False)))
            .select("key", decode_utf8("value").alias("value")))


def from_offsets(df: DataFrame, start: Mapping[int, int]) -> DataFrame:
    """Messages at or after each shard's starting offset (others from 0)."""
    if not start:
        return df.where(F.col("offset") >= 0)
    first = F.lit(0).cast("bigint")
    for shard, off in start.items():
        first = F.when(F.col("shard") == F.lit(shard), F.lit(off).cast("bigint")).otherwise(first)
    return df.where(F.col("offset") >= first)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union by column name, keeping duplicates (batch or streaming)."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def unpack_entries(c: Column | str) -> Column:
    """Entries of a map column as an array of ``key, value`` structs."""
    return F.map_entries(F.col(c) if isinstance(c, str) else c)


def starting_offsets(topic: str, start: Mapping[int, int], shards: int) -> str:
    """Kafka's offsets map for all shards; -2 stands for the earliest record."""
    return json.dumps({topic: {str(s): start.get(s, -2) for s in range(shards)}})


def read_log_stream(spark: SparkSession, source: str, topic: str, start: Mapping[int, int] | None = None,
                    max_per_trigger: int | None = None, brokers: str | None = None,
                    file_glob: str | None = None, shards: int | None = None) -> DataFrame:
    """A log stream from per-shard starting offsets, with a cap per trigger.

    With ``brokers`` the source is the Kafka topic ``topic`` and the cap
    counts records (``maxOffsetsPerTrigger``); otherwise ``source`` is a
    folder of envelope files and the cap counts files.  Messages before each
    shard's start offset are dropped.  Kafka needs an offset for every shard:
    with the number of ``shards`` it starts reading at the offsets given,
    otherwise at the earliest record.
    """
    if brokers:
        first = starting_offsets(topic, start or {}, shards) if shards else "earliest"
        sdf = read_topic(spark, brokers, [topic], first, max_offsets_per_trigger=max_per_trigger)
    else:
        sdf = read_envelope_stream(spark, source, file_glob, max_per_trigger)
    return from_offsets(sdf.where(F.col("topic") == F.lit(topic)), start or {})
