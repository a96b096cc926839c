"""State of a stream, kept in tables that batches add to and read by key.

Each batch adds a part with its own rows. Parts are merged as digits carry in
binary counting: batch 4 merges with batch 3, and both with batches 1 and 2. So
``n`` batches lie in at most ``log2(n) + 1`` parts, and a row is written again at
most ``log2(n)`` times. Parts are cut into buckets by key, and a batch reads the
buckets of the keys that it touches.

The batch's number alone decides which part it writes, from parts of earlier
batches. A batch that is repeated after a failure replaces its own part, so
that no row is lost or counted twice. Merged parts are left in place.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.sources.tables import names_in

BUCKETS = 64


def spans(batches: int) -> list[tuple[int, int]]:
    """First batch and end of each part that holds the first so many batches, oldest first."""
    parts, end = [], batches
    while end:
        start = end & (end - 1)
        parts.append((start, end))
        end = start
    return parts[::-1]


class MergedTable:
    """Rows of ``fields``, found by ``key``; ``merge`` reduces rows of several batches to fewer that say the same."""

    def __init__(self, spark: SparkSession, path: str, fields: str, key: Sequence[str],
                 merge: Callable[[DataFrame], DataFrame], buckets: int = BUCKETS):
        self.spark, self.path, self.fields, self.key = spark, path, fields, list(key)
        self.merge, self.buckets = merge, buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")

    def _part(self, span: tuple[int, int]) -> str:
        return os.path.join(self.path, f"part={span[0]}-{span[1]}")

    def _read(self, parts: Sequence[tuple[int, int]]) -> DataFrame:
        fields = f"{self.fields}, part string, bucket int"
        if not parts:
            return self.spark.createDataFrame([], fields)
        return self.spark.read.schema(fields).option("basePath", self.path).parquet(*map(self._part, parts))

    def add(self, rows: DataFrame, batch: int) -> None:
        """Add the rows of a batch; batches are numbered from 0 and each adds once, rows or none."""
        span = spans(batch + 1)[-1]
        carried = self._read([s for s in spans(batch) if s[0] >= span[0]]).drop("part", "bucket")
        both = self.merge(carried.unionByName(rows.select(*carried.columns))).withColumn("bucket", self._bucket())
        # Rebalancing gives a bucket few files, and splits a large one over several tasks.
        both.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(self._part(span))

    def rows(self) -> DataFrame:
        """All rows, merged."""
        ends = [int(name.rpartition("-")[2]) for name in names_in(self.spark, self.path)]
        return self.merge(self._read(spans(max(ends, default=0))).drop("part", "bucket"))

    def of(self, keys: DataFrame, batch: int) -> DataFrame:
        """Merged rows of the keys after a batch; null is a key like any other."""
        keys = keys.select(*self.key).distinct()
        touched = [r[0] for r in keys.select(self._bucket()).distinct().collect()]  # at most one a bucket
        rows = self._read(spans(batch + 1)).where(F.col("bucket").isin(touched)).drop("part", "bucket")
        asked = keys.toDF(*[f"_{k}" for k in self.key])
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in self.key]
        return self.merge(rows.join(asked, same, "left_semi"))
