"""Turn raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, tables_dir)``.  A stage's rows are
written as Parquet under the shared checkpoint folder and read again as the
next one's ``docs``.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import jaccard, line_dedup, mixing, packing, site_quality
from rivulet.llm.common import WORD, saved
from rivulet.llm.queries import tokenizer_file
from rivulet.tables import load


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    scores = site_quality.score(docs, load(spark, tables_dir, "labels"))
    accepted = scores.where("accepted").select("doc_id")
    return docs.join(accepted, "doc_id", "left_semi")


def without_common_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep only the first occurrence of lines that 10 or more documents share.

    A document that has no word left this way goes.
    """
    kept = line_dedup.drop_common_lines(docs, min_docs=10, keep_first=True)
    emptied = (F.col("n_dropped") > 0) & ~F.col("text").rlike(WORD)
    return (kept.where(~F.coalesce(emptied, F.lit(False))).drop("n_dropped")
            .withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of every group of near copies."""
    groups = jaccard.near_duplicates(docs)
    first = groups.where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi")


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    copies = F.explode(F.array_repeat(F.lit(1), F.col("copies")))
    return mixing.mix(docs).withColumn("copy", copies).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, placed in sequences of 4096."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_common_lines),
    ("near duplicates", one_of_each_group),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = load(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
