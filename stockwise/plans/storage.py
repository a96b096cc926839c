"""Where a run keeps its persisted stages and published tables.

On a cluster the location is the shared folder named by the session's
``spark.checkpoint.dir``; callers may pass their own instead, as a path or URI.

Each write of a table goes to a new folder, its version, and then records for
which countries and as-of dates that version is the current one. So a rerun
replaces exactly the countries and dates it covers, even those that have no
rows any more, and a DataFrame returned earlier keeps reading its own version.
Old versions are left in place; remove them when nothing reads them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import time
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder, the same one in each session."""
    own = spark.sparkContext.getCheckpointDir()  # a new folder under the one that was set
    return spark.conf.get("spark.checkpoint.dir", None) or (os.path.dirname(own) if own else None)


def output_root(spark: SparkSession, out: str | None = None) -> str:
    """The folder for a run's tables: ``out`` if given, else under the shared checkpoint
    folder, else under the session's warehouse folder."""
    return out or os.path.join(checkpoint_root(spark) or spark.conf.get("spark.sql.warehouse.dir"), "stockwise")


def run_folder(spark: SparkSession, source_root: str, out: str | None = None) -> str:
    """Folder for one source folder's runs, so runs over different data never mix."""
    key = source_root if "://" in source_root else os.path.abspath(source_root)
    tag = hashlib.sha1(key.encode()).hexdigest()[:12]
    return os.path.join(output_root(spark, out), f"src-{tag}")


def write_partitioned(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write a table, replacing only the partitions present in ``df``."""
    with joins_by_sku(df.sparkSession):
        (
            df.hint("rebalance", *partition_by).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "zstd")
            .partitionBy(*partition_by)
            .parquet(path)
        )


def replace(df: DataFrame, path: str, countries: Sequence[str], dates: Iterable[dt.date],
            partition_by: Sequence[str] = ("country",), rebalanced: bool = True) -> DataFrame:
    """Write ``df`` as the current rows of the countries and dates; return them read back.

    Unless ``rebalanced``, rows are written where they are: for large tables, whose tasks fill a file of each partition.
    Files of all countries are then open at once, so that rows aren't sorted by country first.
    """
    spark = df.sparkSession
    version = f"{time.time_ns():020d}-{uuid4().hex}"
    # Rebalancing gives each partition few files, and splits a large one over several tasks.
    rows = df.hint("rebalance", *partition_by) if rebalanced and partition_by else df
    with joins_by_sku(spark, 0 if rebalanced else len(countries)):
        rows.write.partitionBy(*partition_by).option("compression", "zstd").parquet(os.path.join(path, "data", version))
    covered = [(c, d, version, df.schema.json()) for c in countries for d in sorted(set(dates))]
    fields = "country string, as_of date, version string, fields string"
    spark.createDataFrame(covered, fields).coalesce(1).write.mode("append").parquet(
        os.path.join(path, "versions")
    )
    return read_version(spark, path, version, df.schema.json())


def read_version(spark: SparkSession, path: str, version: str, fields: str) -> DataFrame:
    """One version of a table; ``fields`` is its schema, as a version without rows has no file to tell it."""
    schema = StructType.fromJson(json.loads(fields))
    return spark.read.schema(schema).parquet(os.path.join(path, "data", version)).select(*schema.fieldNames())


def current(spark: SparkSession, path: str, countries: Sequence[str], dates: Iterable[dt.date],
            date_column: str | None = "as_of") -> DataFrame:
    """The current rows of the countries and dates. ``date_column`` is None for tables without dates."""
    asked = spark.read.parquet(os.path.join(path, "versions")).where(
        F.col("country").isin(list(countries)) & F.col("as_of").isin(sorted(set(dates)))
    )
    newest = asked.groupBy("country", "as_of").agg(F.max(F.struct("version", "fields")).alias("v")).select("country", "as_of", "v.*").collect()
    parts = []
    for version, fields in sorted({(r["version"], r["fields"]) for r in newest}):
        mine = [r for r in newest if r["version"] == version]
        rows = read_version(spark, path, version, fields)
        keep = F.lit(False)
        for r in mine:
            here = F.col("country") == r["country"]
            keep = keep | (here & (F.col(date_column) == F.lit(r["as_of"])) if date_column else here)
        parts.append(rows.where(keep))
    return reduce(DataFrame.unionByName, parts)


def latest(spark: SparkSession, path: str) -> DataFrame:
    """The rows that were written last, whatever they cover."""
    newest = spark.read.parquet(os.path.join(path, "versions")).agg(F.max(F.struct("version", "fields"))).first()[0]
    return read_version(spark, path, *newest)


def saved(df: DataFrame, by: Sequence[str] = (), then: Sequence[str] = ()) -> DataFrame:
    """``df`` written beside the runs' tables and read from there, so that plans that use it often read only the columns they need.

    With ``by``, rows are kept together by these columns and in order of them and ``then``: groupings and joins by them
    find their rows where they are, instead of moving and sorting them for each.
    """
    spark = df.sparkSession
    path = os.path.join(output_root(spark), "saved", uuid4().hex)
    if not by:
        with joins_by_sku(spark):
            df.write.option("compression", "zstd").parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"spark_catalog.default.saved_{uuid4().hex}"
    with joins_by_sku(spark):
        # One task has all rows of a bucket, so each bucket is one file and stays in order.
        df.repartition(buckets, *by).write.option("compression", "zstd").option("path", path).bucketBy(buckets, *by).sortBy(*by, *then).saveAsTable(table)
    rows = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # only the name: the files lie outside the warehouse and stay
    return rows


@contextmanager
def joins_by_sku(spark: SparkSession, open_files: int = 0) -> Iterator[None]:
    """Let rows that lie together by SKU be joined by SKU and day where they are, for plans that are run inside.

    Otherwise each change between joins by SKU and joins by SKU and day sends all rows through a shuffle.
    Lists are collected from rows in their order too, instead of in a table of groups that is sorted again once it is full,
    and saved rows count as sorted. A task that writes several partitions keeps up to ``open_files`` open instead of sorting its rows.
    """
    inside = {
        "spark.sql.requireAllClusterKeysForCoPartition": "false",
        "spark.sql.execution.useObjectHashAggregateExec": "false",
        "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
        "spark.sql.maxConcurrentOutputFileWriters": str(open_files),
    }
    before = {name: spark.conf.get(name) for name in inside}
    for name, value in inside.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
