"""Prepare a training corpus from ``documents``, in stages.

Each stage takes the documents that the stage before kept, as a table reread
from Parquet, and returns those that it keeps. All stages but the last return
the columns of ``documents``; the mix may repeat a document, and the last adds
the shard that each row belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwise.llm import decontamination, mixing, near_duplicates, sharding
from stockwise.llm import quality_rules as rules
from stockwise.llm.queries import SHARDS, SHARE, WEIGHTS, table
from stockwise.llm.storage import new_folder


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return rules.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of nearly equal texts."""
    return near_duplicates.keep_one(docs)


def untested_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.remove_contaminated(docs, table(spark, root, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents drawn so that each source has its target share."""
    return mixing.mixed_documents(docs, WEIGHTS, SHARE)


def sharded_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with their shard, in shards of nearly equal bytes."""
    return sharding.add_shards(docs, SHARDS)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", untested_documents),
    ("source mix", mixed_documents),
    ("shards", sharded_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` in the folder ``root``; each stage's table stays in the shared folder."""
    docs, folder = table(spark, root, "documents"), new_folder(spark, "corpus")
    for at, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{at}")
        docs = spark.read.parquet(f"{folder}/{at}")
    return docs
