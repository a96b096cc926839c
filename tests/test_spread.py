"""Joins of keys that hold most rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from stockwise.operators import ledger
from stockwise.operators.spread import spread_left_join
from stockwise.plans.inputs import RunInputs
from world import purchase, together, write_tables


@pytest.mark.parametrize("hot_left,hot_right", [(300, 1), (1, 300), (60, 40), (50, 0)])
def test_a_spread_join_equals_a_plain_one(spark, hot_left, hot_right):
    left = [("hot", i) for i in range(hot_left)] + [("few", 1), ("few", 1), ("none", 2), (None, 3), (None, 3)]
    right = [("hot", i) for i in range(hot_right)] + [("few", 7), ("few", 7), ("other", 8), (None, 9)]
    a = spark.createDataFrame(left, "k string, x int")
    b = spark.createDataFrame(right, "k string, y int")
    counts = a.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    got = spread_left_join(a.withColumn("at", F.monotonically_increasing_id()), b.withColumn("row", F.monotonically_increasing_id()),
                           ["k"], counts, ["at"], ["row"], crowd=40).select("k", "x", "y")
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, a.join(b, "k", "left").collect()))


def test_a_sku_repeated_on_one_order_is_shared_by_tasks(spark, scratch):
    hot = purchase(1, "hot", 20, ordered=15, confirmed=5, received=9, got=5)
    rows = together(hot, purchase(2, "a", 20), purchase(3, "b", 20, ordered=10, confirmed=1))
    rows["purchase_request_sku"] += hot["purchase_request_sku"] * 39
    rows["purchase_order_sku"] += hot["purchase_order_sku"] * 4
    rows["inbound_sku"] += [{**hot["inbound_sku"][0], "inbound_id": f"more {i}"} for i in range(29)]
    inp = RunInputs(spark, write_tables(spark, scratch + "/t", **rows), ["MY"])
    tables = [inp.raw(t) for t in ("purchase_request", "purchase_request_sku", "purchase_order", "purchase_order_sku", "inbound_sku")]
    whole, spread = (ledger.procurement_ledger(*tables, ["MY"], crowd=n) for n in (10**7, 100))
    rows = spread.withColumn("task", F.spark_partition_id()).collect()
    assert Counter(tuple(r)[:-1] for r in rows) == Counter(map(tuple, whole.collect()))
    shares = Counter(r.task for r in rows if r.sku_id == "hot")
    assert sum(shares.values()) == 40 * 5 * 30 and len(shares) > 4 and max(shares.values()) < 3000
