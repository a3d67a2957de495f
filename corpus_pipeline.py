"""Preparing the documents of a corpus for training, stage by stage.

Each stage takes all rows that the stage before it kept, is written as Parquet
and read again, so an interrupted run repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakefold.llm import packing, quality_classifier, quality_rules, secret_scan, text_links
from lakefold.llm.encoding import vocabulary_file
from lakefold.llm.tables import read_table, stored


def classify(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality_classifier.keep_good(docs, read_table(spark, folder, "labels"))


def apply_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents far outside what is usual for their language and source."""
    return quality_rules.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies."""
    return text_links.keep_one_each(docs, words=5, least=0.8)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts."""
    return secret_scan.mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay out all documents as training sequences."""
    return packing.pack_texts(docs, vocabulary_file(packing.BYTE_VOCABULARY))


STAGES = [
    ("quality classifier", classify),
    ("quality rules", apply_rules),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
