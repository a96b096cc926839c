"""Tables that hold a stream's state: few parts, equal sums, repeated batches, and reads by key."""

import os

import pytest
from pyspark.sql import functions as F

from stockwise.streaming.merged import MergedTable, spans


def summed(rows):
    return rows.groupBy("k").agg(F.sum("n").alias("n"))


def test_parts_hold_each_batch_once():
    for n in range(200):
        parts = spans(n)
        assert [b for start, end in parts for b in range(start, end)] == list(range(n))
        assert len(parts) <= n.bit_length()


@pytest.fixture
def table(spark, scratch):
    return MergedTable(spark, os.path.join(scratch, "sums"), "k string, n bigint", ["k"], summed, buckets=4)


def test_batches_are_merged_and_a_repeated_one_counts_once(spark, table):
    want = {}
    assert table.rows().count() == 0
    for batch, rows in enumerate([{"a": 1, None: 2}, {}, {"a": 4, "b": 8}, {None: 16}, {"c": 32}]):
        frame = spark.createDataFrame(list(rows.items()), "k string, n bigint")
        for _ in range(2):  # the second time as after a failure
            table.add(frame, batch)
        for k, n in rows.items():
            want[k] = want.get(k, 0) + n
        assert dict(map(tuple, table.rows().collect())) == want
    asked = spark.createDataFrame([("a",), (None,), ("unknown",), ("a",)], "k string")
    assert dict(map(tuple, table.of(asked, 4).collect())) == {"a": 5, None: 18}


def test_only_buckets_of_the_keys_are_read(spark, table):
    table.add(spark.range(1000).select(F.col("id").cast("string").alias("k"), F.lit(1).cast("long").alias("n")), 0)
    plan = table.of(spark.createDataFrame([("7",)], "k string"), 0)._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan
