"""Exact search for the vectors with the largest inner product, by a vector-approximation file.

Components are turned into whole numbers. The range of each is cut into ``CELLS``
cells of equal width, and every vector is stored with the cells that it lies in, a
byte a component. The cells alone bound its product with a query from both sides.
A search scans them, leaves out every vector whose upper bound is below the
``k``-th lower bound, and reads the exact vectors of the rest, highest upper bound
first, until the ``k``-th best product found is above all bounds that follow.

Vectors and queries meet in blocks: each task gets one block of both, whatever their
number, and returns ``k`` results a query, of which the best are chosen in the end.

Vectors that are null or hold null, NaN or infinite components take no part, nor do
those without an id. Vectors are compared with others of their length only. Rows with
equal ids are rows like any other: each is a query of its own and only leaves out
itself. An empty table gives an empty result. Components so large that products
would not be exact fail the search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from stockwise.llm.storage import saved

CELLS = 64  # of each component's range
ROWS, QUERIES = 200_000, 20_000  # most vectors and queries of a block
COMPARED = 1 << 22  # pairs whose bounds are in memory at once
FOUND = "query long, query_id long, vec_id long, score long"
Marks = dict[int, tuple[np.ndarray, np.ndarray]]  # by length: where the first cell of each component starts, and the cells' width


def whole_numbers(vectors: DataFrame, asked: Column, scale: int) -> DataFrame:
    """``vec_id``, ``asked``, ``vector`` and its ``size``, for the vectors that take part."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select("vec_id", F.coalesce(asked, F.lit(False)).alias("asked"), F.transform("embedding", lambda x: x.cast("double")).alias("v"))
    rows = rows.filter(F.col("vec_id").isNotNull() & F.col("v").isNotNull() & F.forall("v", finite))
    return rows.select("vec_id", "asked", F.transform("v", lambda x: F.floor(x * scale)).alias("vector"), F.size("v").alias("size"))


def cell_marks(rows: DataFrame) -> Marks:
    ranges = rows.select("size", F.posexplode("vector")).groupBy("size", "pos").agg(F.min("col").alias("low"), F.max("col").alias("high"))
    found: dict[int, list] = {0: []}
    for r in sorted(ranges.collect()):
        found.setdefault(r["size"], []).append((r["low"], (r["high"] - r["low"]) // CELLS + 1))
    return {size: tuple(np.array(m, np.int64).reshape(-1, 2).T) for size, m in found.items()}


def approximation_file(rows: DataFrame, marks: Marks) -> DataFrame:
    """The vectors with their ``cells``, both as bytes."""

    def quantised(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            vectors = [np.asarray(v, np.int64) for v in b.pop("vector")]
            cells = [((v - marks[len(v)][0]) // marks[len(v)][1]).astype(np.uint8).tobytes() for v in vectors]
            yield b.assign(cells=cells, vector=[v.tobytes() for v in vectors])

    return rows.select("vec_id", "asked", "size", "vector").mapInPandas(quantised, "vec_id long, asked boolean, size int, cells binary, vector binary")


def best_of(vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, upper: np.ndarray, gap: float, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and products of the ``k`` best vectors, from upper bounds that are at most ``gap`` too high."""
    least = np.partition(upper, -k)[-k] - gap if len(upper) > k else -np.inf
    order = np.flatnonzero((upper >= least) & (upper > -np.inf))
    order = order[np.argsort(-upper[order], kind="stable")]
    scores, step = np.zeros(0, np.int64), 4 * k
    while len(scores) < len(order):
        if len(scores) >= k and upper[order[len(scores)]] < np.partition(scores, -k)[-k]:
            break
        scores = np.concatenate([scores, vectors[order[len(scores) : len(scores) + step]] @ query])
        step *= 2
    read = order[: len(scores)]
    first = np.lexsort((ids[read], -scores))[:k]
    return read[first], scores[first]


def search_block(marks: Marks, k: int):
    """A function that finds the best vectors of one block for the queries of another."""

    def table(column: pd.Series, kind: type, size: int) -> np.ndarray:
        return np.frombuffer(b"".join(column), kind).reshape(len(column), size)

    def search(key: tuple, queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or rows.empty:
            return pd.DataFrame({"query": [], "query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
        size = int(key[0])
        low, width = (m.astype(float) for m in marks[size])
        cells, vectors = table(rows["cells"], np.uint8, size).astype(float), table(rows["vector"], np.int64, size)
        asked, ids, own = table(queries["vector"], np.int64, size), rows["vec_id"].to_numpy(), rows["row"].to_numpy()
        place = {row: i for i, row in enumerate(own)}
        if (np.abs(asked).astype(float) @ np.abs(vectors).max(axis=0).astype(float)).max() >= 2**50:
            raise ValueError("The products are too large to be exact; use a smaller scale")
        found = []
        many = max(1, COMPARED // len(rows))
        for at in range(0, len(asked), many):
            some = asked[at : at + many].astype(float)
            # In its cell a component lies 0 to width - 1 above the cell's start.
            highest = some @ low + np.maximum(some, 0) @ (width - 1)
            upper = (some * width) @ cells.T + highest[:, None]
            gaps = np.abs(some) @ (width - 1)
            for i, bounds in enumerate(upper, at):
                if (me := place.get(queries["row"].iat[i])) is not None:
                    bounds[me] = -np.inf
                best, scores = best_of(vectors, ids, asked[i], bounds, gaps[i - at], k)
                found.append((np.full(len(best), queries["row"].iat[i]), np.full(len(best), queries["vec_id"].iat[i]), ids[best], scores))
        return pd.DataFrame(dict(zip(("query", "query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    return search


def nearest(vectors: DataFrame, asked: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the largest product with each vector that is ``asked`` for, itself left out.

    Columns: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the product of ``floor(scale * x)``
    over all components. Ties go to the smaller ``vec_id``.
    """
    rows = whole_numbers(vectors, asked, scale)
    marks = cell_marks(rows)
    file = approximation_file(rows, marks).transform(saved).withColumn("row", F.monotonically_increasing_id())
    total, queries = file.agg(F.count("*"), F.count_if("asked")).first()
    # Every core gets a block, however few vectors there are.
    parts = max(-(-total // ROWS), file.sparkSession.sparkContext.defaultParallelism)
    blocks = max(1, -(-queries // QUERIES))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    spread = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    held = file.select("row", "vec_id", "size", "cells", "vector", spread(parts).alias("part"), each(blocks).alias("block"))
    sought = file.filter("asked").select("row", "vec_id", "size", "vector", spread(blocks).alias("block"), each(parts).alias("part"))
    keys = ["size", "part", "block"]
    found = sought.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(search_block(marks, k), FOUND)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
