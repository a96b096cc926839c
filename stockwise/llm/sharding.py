"""Cut a corpus into shards of nearly equal bytes, in one global order.

Documents are ordered by a hash of their text and then by ``doc_id``, so equal
texts stand together. Each partition of that order is summed; the sums of the
partitions before it give every row its place among all bytes. Shard ends lie
at equal targets of the total. An end that falls into a group of equal texts
moves to the nearer side of the group, unless the group is larger than the share
``keep_whole`` of a shard: larger groups are cut, so that shards stay balanced.

Null texts count one byte and are grouped together. Repeated rows are rows like
any other. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.llm.storage import saved
from stockwise.llm.text import free_name

KEEP_WHOLE = 0.01


def placed(docs: DataFrame) -> DataFrame:
    """``text_key``, ``doc_id``, ``size`` and ``text_crc32`` of each row, sorted within ordered partitions."""
    text = F.col("text")
    rows = docs.select(
        F.xxhash64(text).alias("text_key"), "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce(text, F.lit("")), "utf-8")).alias("text_crc32"),
    )
    return rows.repartitionByRange("text_key", "doc_id").sortWithinPartitions("text_key", "doc_id").transform(saved)


def shard_starts(rows: DataFrame, before: dict[int, int], total: int, shards: int, keep_whole: float) -> list[tuple[int, int | None]]:
    """Where each shard but the first starts: a text key, and the first ``doc_id`` if a group is cut."""
    targets = [total * s // shards for s in range(1, shards)]

    def crossing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at = None
        for b in batches:
            at = before[int(b["part"].iloc[0])] if at is None else at
            ends = at + b["size"].to_numpy().cumsum()
            for target in targets:
                if at <= target < ends[-1]:
                    yield b.iloc[[np.searchsorted(ends, target, side="right")]][["text_key", "doc_id"]].assign(target=target)
            at = ends[-1]

    found = rows.withColumn("part", F.spark_partition_id()).mapInPandas(crossing, "text_key long, doc_id long, target long").collect()
    cut = {r["target"]: r for r in found}
    keys = sorted({r["text_key"] for r in found})
    sums = [F.sum(F.when(F.col("text_key") < k, F.col("size"))).alias(f"below_{i}") for i, k in enumerate(keys)]
    sums += [F.sum(F.when(F.col("text_key") == k, F.col("size"))).alias(f"in_{i}") for i, k in enumerate(keys)]
    groups = rows.agg(F.count("*"), *sums).first()
    starts = []
    for target in targets:
        key, i = cut[target]["text_key"], keys.index(cut[target]["text_key"])
        below, size = groups[f"below_{i}"] or 0, groups[f"in_{i}"]
        if size > keep_whole * total / shards:
            starts.append((key, cut[target]["doc_id"]))
        else:
            starts.append((key if target - below <= size / 2 else key + 1, None))
    return starts


def shard_of(text_key: Column, doc_id: Column, starts: list[tuple[int, int | None]]) -> Column:
    """The number of shards that start at or before a row."""
    shard = F.lit(0)
    for key, first in starts:
        passed = text_key >= key if first is None else (text_key > key) | ((text_key == key) & F.coalesce(doc_id >= first, F.lit(False)))
        shard = shard + passed.cast("int")
    return shard


def plan_shards(docs: DataFrame, shards: int, keep_whole: float) -> tuple[DataFrame, list[tuple[int, int | None]], dict[int, int]]:
    """The ordered rows, where shards start, and how many rows come before each partition."""
    rows = placed(docs)
    sums = rows.groupBy(F.spark_partition_id().alias("part")).agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    size_before, rows_before, size, n = {}, {}, 0, 0
    for r in sorted(sums, key=lambda r: r["part"]):
        size_before[r["part"]], rows_before[r["part"]] = size, n
        size, n = size + r["size"], n + r["n"]
    return rows, shard_starts(rows, size_before, size, shards, keep_whole) if sums else [], rows_before


def assign_shards(docs: DataFrame, shards: int, keep_whole: float = KEEP_WHOLE) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``, the row's place in its shard from 0."""
    rows, starts, rows_before = plan_shards(docs, shards, keep_whole)
    sharded = rows.withColumn("shard", shard_of(F.col("text_key"), F.col("doc_id"), starts))
    counts = {r["shard"]: r["count"] for r in sharded.groupBy("shard").count().collect()}
    first = np.concatenate([[0], np.cumsum([counts.get(s, 0) for s in range(shards)])])

    def numbered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at = None
        for b in batches:
            at = rows_before[int(b["part"].iloc[0])] if at is None else at
            slot = at + np.arange(len(b)) - first[b["shard"]]
            at += len(b)
            yield b.drop(columns="part").assign(slot=slot)

    fields = "doc_id long, size long, text_crc32 long, shard int, slot long"
    return sharded.select("doc_id", "size", "text_crc32", "shard", F.spark_partition_id().alias("part")).mapInPandas(numbered, fields)


def add_shards(docs: DataFrame, shards: int, keep_whole: float = KEEP_WHOLE) -> DataFrame:
    """All columns of ``docs`` and its ``shard``, without moving any text. If that name is taken, underscores are added to it."""
    _, starts, _ = plan_shards(docs, shards, keep_whole)
    return docs.select("*", shard_of(F.xxhash64(docs["text"]), docs["doc_id"], starts).alias(free_name(docs, "shard")))
