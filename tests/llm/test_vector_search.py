"""Exact vector search against all products, on random vectors."""

import math
import random

import pytest
from pyspark.sql import functions as F

from stockwise.llm import vector_search

FIELDS = "vec_id long, embedding array<float>, rank string"


def plain_search(rows, k, every):
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v, _ in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for at, (i, q) in enumerate(whole):
        if i % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), j) for n, (j, v) in enumerate(whole) if n != at and len(v) == len(q))
            out += [(i, n + 1, j, -s) for n, (s, j) in enumerate(scores[:k])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Random vectors, with ties, repeated ids, other lengths, an outlier and unusable ones; sixteenths are exact as floats."""
    rng = random.Random(1)
    vector = lambda n: [round(rng.gauss(0, 2) * 16) / 16 + 1 / 1024 for _ in range(n)]
    rows = [(i, vector(12), None) for i in range(700)] + [(i, [0.5] * 12, "x") for i in range(700, 740)]
    rows += [(10, vector(12), None)] * 2 + [(2**60, [900.0] * 12, None), (800, [], None), (801, [], None), (810, vector(3), None)]
    return rows + [(820, None, None), (None, vector(12), None), (830, [None] * 12, None), (840, [math.nan] * 12, None), (850, [math.inf] + [0.0] * 11, None)]


def test_results_equal_all_products(spark, rows, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERIES", 30)
    got = vector_search.nearest(spark.createDataFrame(rows, FIELDS), F.col("vec_id") % 10 == 0)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == plain_search(rows, 5, 10)


def test_few_rows_give_all_others(spark, rows):
    few = rows[:4]
    got = vector_search.nearest(spark.createDataFrame(few, FIELDS), F.lit(True), k=9)
    assert sorted(map(tuple, got.collect())) == plain_search(few, 9, 1)
    assert vector_search.nearest(spark.createDataFrame([], FIELDS), F.lit(True)).collect() == []
