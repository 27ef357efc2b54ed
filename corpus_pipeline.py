"""From raw documents to the token IDs a model trains on.

Each stage takes the documents that the one before kept, whole, and its result is
stored as Parquet before the next one reads it. Only the last one's stays. Documents with
a null text, or none at all, pass through like others; the quality rules reject texts of
few words. ``spark-submit`` runs it as a program:

    spark-submit --py-files itemsift.zip corpus_pipeline.py INPUT_FOLDER OUTPUT_PATH
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from itemsift.llm import byte_pairs, host_rules, importance, mixing, near_copies
from itemsift.llm.storage import new_path, passing_tables, remove, table


def select_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that read like those labelled good."""
    return importance.resample(docs, table(spark, folder, "labels"))


def apply_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules themselves or by their source."""
    return host_rules.keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents until each source has its share of words."""
    return mixing.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token IDs of each document."""
    return byte_pairs.with_tokens(docs, byte_pairs.default_codec(), ["doc_id", "source"])


STAGES = [
    ("quality classifier", select_quality),
    ("quality rules", apply_rules),
    ("near-copy removal", drop_copies),
    ("source mixing", mix_sources),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of ``folder``."""
    docs, before = table(spark, folder, "documents"), []
    for name, stage in STAGES:
        path = new_path(spark, name.replace(" ", "-"))
        with passing_tables(spark):
            stage(spark, docs, folder).write.parquet(path)
        remove(spark, before)
        docs, before = spark.read.parquet(path), [path]
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
