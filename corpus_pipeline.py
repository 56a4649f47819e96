"""From raw documents to packed training sequences.

Rejects documents of low quality, keeps one of equal texts and one of each group
of near duplicates, removes passages that earlier documents have, and packs what
is left into sequences, whose bytes are in the result. Each stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sanpulse.llm import exact_dedup, packing, quality, repeats, simhash
from sanpulse.llm.common import read_table, written


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return quality.keep_good(docs, read_table(spark, tables_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return simhash.keep_one_of_each(docs, shingle_words=3, most_bits=3)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return repeats.shorten_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return packing.packed_contents(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", without_copies),
    ("near-duplicate dedup", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
