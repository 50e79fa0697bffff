"""The corpus operators applied to the tables of a table folder.

Each function takes a session and a folder that holds ``documents``, ``labels``
and ``embeddings`` as Parquet, and returns a row for each document (piece,
neighbour) with a digest of what the operator made of it.  The tokenizers'
folder comes from the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import (divergence, jaccard, line_dedup, mixing, neighbours, packing, sharding,
                         site_quality, source_audit, token_files, toxicity, word_table)
from rivulet.llm.common import text_or_empty
from rivulet.tables import load
from rivulet.workspace import scratch_path


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of each document in the files of 16 shuffled shards, and its shard among 17."""
    placed = sharding.shuffle_into_shards(load(spark, tables_dir, "documents"), n_shards=16)
    path = scratch_path(spark, "shards")
    sharding.write_shards(placed, path)
    return spark.read.schema(placed.schema).parquet(path).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text_or_empty("text").cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        "shard", "slot", sharding.shard_of("doc_id", 17).alias("grown_shard"))


def common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the lines that 10 or more documents share."""
    docs = load(spark, tables_dir, "documents").select(
        "doc_id", text_or_empty("text").alias("text"), F.size(F.split(
            text_or_empty("text"), "\n")).cast("long").alias("n_lines"))
    kept = line_dedup.drop_common_lines(docs, min_docs=10, min_chars=1)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    pieces = packing.pack(load(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def compressed_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position and checksum of each document's ids, read back from compressed token files."""
    path = scratch_path(spark, "tokens")
    token_files.write_tokens(load(spark, tables_dir, "documents"), path,
                             tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def diverging_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics, and whether repetition or divergence from its language fails a document."""
    judged = divergence.judge(load(spark, tables_dir, "documents"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select("doc_id", *divergence.STATISTICS, failed.alias("base_failed"),
                         (~failed & ~F.col("diverges")).alias("kept"), "class_distance", "word_distance")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of 150 % of the corpus takes, by source weights."""
    mixed = mixing.mix(load(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard.near_duplicates(load(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest vectors of every 50th vector."""
    vectors = load(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document from its text, its source and its source's section."""
    return site_quality.score(load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document; a fifth of the labels is held out from training."""
    docs, labels = load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = toxicity.score(docs, toxicity.train(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ, and each source's 200 most typical terms."""
    return source_audit.audit(load(spark, tables_dir, "documents"), min_docs=3, top=200)


def encoded_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each text's token ids and of the text decoded from them."""
    path = tokenizer_file("byte_bpe_50k.json")
    texts = word_table.decode(word_table.encode(load(spark, tables_dir, "documents"), path), path)
    return texts.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))
