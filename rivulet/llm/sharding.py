"""Shuffle a corpus into shards with a two-pass external shuffle.

Pass one scatters records by seeded hashes: a record's shard is the one whose
hash with the record's key is greatest, and a second hash picks one of the
shard's buckets, sized to fit in memory.  Pass two gives every bucket to one
task, which shuffles it (Fisher-Yates, by Spark's ``shuffle``) and numbers its
rows after those of the shard's earlier buckets.  The data cross the network once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def shard_of(key: str, n_shards: int, seed: int = 0) -> Column:
    """The shard of a key; a further shard takes rows only into itself."""
    scored = F.transform(F.sequence(F.lit(0), F.lit(n_shards - 1)), lambda s: F.struct(
        F.xxhash64(F.lit(seed), F.col(key), s).alias("score"), s.alias("shard")))
    return F.array_max(scored)["shard"]


def shuffle_into_shards(rows: DataFrame, key: str = "doc_id", text: str = "text",
                        n_shards: int = 16, seed: int = 0,
                        bucket_bytes: int = 32 << 20) -> DataFrame:
    """All columns of ``rows`` plus ``shard`` (int) and ``slot`` (long).

    Slots count from 0 without gaps in each shard, in shuffled order.  The key
    and the number of shards alone decide a row's shard; rows of a null key
    share one.  ``bucket_bytes`` is how much text a task shuffles in memory.
    Columns already named ``shard`` or ``slot`` are replaced.
    """
    total = rows.agg(F.sum(F.octet_length(text) + F.lit(1))).first()[0] or 0
    per_shard = max(1, -(-total // (n_shards * bucket_bytes)))
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    spread = F.xxhash64(F.lit(seed + 1), F.col(key))
    bucket = (shard_of(key, n_shards, seed) * F.lit(per_shard)
              + F.pmod(spread, F.lit(per_shard)).cast("int"))
    scattered = rows.select(bucket.alias("bucket"), spread.alias("spread"),
                            F.struct(*kept).alias("record"))

    in_shard = (Window.partitionBy(F.floor(F.col("bucket") / per_shard)).orderBy("bucket")
                .rowsBetween(Window.unboundedPreceding, -1))
    starts = (rows.select(bucket.alias("bucket")).groupBy("bucket").agg(F.count("*").alias("n"))
              .select("bucket", F.coalesce(F.sum("n").over(in_shard), F.lit(0)).alias("first")))
    shuffled = (scattered.repartitionById(n_shards * per_shard, F.col("bucket"))
                .sortWithinPartitions("bucket", "spread")
                .groupBy("bucket").agg(F.collect_list("record").alias("records"))
                # A row for each bucket_bytes of input: under a millionth of its size.
                .join(F.broadcast(starts), "bucket")
                .select("bucket", "first", F.posexplode(F.shuffle("records", seed))))
    return shuffled.select("col.*", F.floor(F.col("bucket") / per_shard).cast("int").alias("shard"),
                           (F.col("first") + F.col("pos")).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder ``shard=N`` per shard, its rows in slot order within each file."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
