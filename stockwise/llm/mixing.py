"""Draw a training mix in which each source has its target share of words.

Sources are weighed; each gets a share of the mix by weight, but no more than
``REPEATS`` times its own words, and what it can't use goes to the others. A
target of 1.3 times a source means one complete epoch, then a weighted sample
without replacement of three tenths of its words. The sample is Efraimidis and
Spirakis': each document draws an exponential key divided by its quality, and
the lowest keys are taken until the budget is full.

The sum over keys is taken in two steps, so that no source is ever sorted as a
whole: a histogram of key bins tells in which bin the budget runs out, and only
that bin is sorted. With as many bins as the square root of the documents, both
stay small. The gap left by the last document is filled by the document
that fits it best.

Keys come from a hash of ``doc_id`` and text, so reruns agree. Null and empty
texts have no words and are never drawn. A null source is a source of its own.
Repeated rows are drawn alike; rows that share only their ``doc_id`` are not. An
empty table gives an empty mix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwise.llm.storage import saved
from stockwise.llm.text import let, words

REPEATS = 2
LEAST = 0.25  # quality weight of the poorest text


def quality(tokens: Column) -> Column:
    """Weight from ``LEAST`` to 1: the share of distinct words, doubled and clipped."""
    variety = 2 * F.size(F.array_distinct(tokens)) / F.greatest(F.size(tokens), F.lit(1))
    return F.greatest(F.least(variety, F.lit(1.0)), F.lit(LEAST))


def row_hash() -> Column:
    """Tells rows apart; only repeated rows share one."""
    return F.xxhash64("doc_id", "text")


def drawn_keys(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``row``, ``size`` in words and the sampling ``key`` (0 to 1, low keys first)."""
    hashed = row_hash().bitwiseAND((1 << 53) - 1)
    sized = docs.select("doc_id", "source", row_hash().alias("row"), ((hashed + 0.5) / 2.0**53).alias("u"), let(
        words(F.col("text")), lambda w: F.struct(F.size(w).cast("long").alias("size"), quality(w).alias("weight"))).alias("t"))
    # 1 - exp(-LEAST * exponential key / weight): in the order of the keys, and spread evenly over bins.
    key = 1 - F.pow("u", LEAST / F.col("t.weight"))
    return sized.select("doc_id", "source", "row", "t.size", key.alias("key"))


def targets(sizes: list[tuple[str | None, int]], weights: tuple[float, ...], share: float) -> dict[str | None, float]:
    """Words that the mix takes of each source. Sources in code point order, null last, weigh ``weights`` in turn."""
    ordered = sorted(sizes, key=lambda s: (s[0] is None, s[0] or ""))
    weight = {name: weights[i % len(weights)] for i, (name, _) in enumerate(ordered)}
    most = {name: REPEATS * float(size) for name, size in ordered}
    left, open_, out = share * sum(size for _, size in ordered), set(most), {}
    while open_:
        each = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if each * weight[s] > most[s]}
        if not full:
            return out | {s: each * weight[s] for s in open_}
        out |= {s: most[s] for s in full}
        left, open_ = left - sum(most[s] for s in full), open_ - full
    return out


def mix(docs: DataFrame, weights: tuple[float, ...], share: float) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``row``, its hash, one row a document."""
    spark = docs.sparkSession
    keyed = drawn_keys(docs).transform(saved)
    sums = keyed.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sizes = [(r["source"], r["size"]) for r in sums]
    keyed = keyed.withColumn("bin", (F.col("key") * math.isqrt(sum(r["n"] for r in sums))).cast("int"))
    wanted = targets(sizes, weights, share)
    plan = []
    for name, size in sizes:
        epochs = min(REPEATS, int(wanted[name] // size)) if size else 0
        plan.append((name, size, wanted[name], epochs, int(round(wanted[name] - epochs * size))))
    # One row a source; a corpus mixes at most some thousands of them.
    plan = F.broadcast(spark.createDataFrame(plan, "name string, source_size long, target double, epochs int, budget long"))
    planned = keyed.join(plan, keyed["source"].eqNullSafe(plan["name"]))

    by_bin = Window.partitionBy("name").orderBy("bin")
    bins = planned.groupBy("name", "budget", "bin").agg(F.sum("size").alias("size"))
    last = bins.withColumn("upto", F.sum("size").over(by_bin)).filter("upto > budget").groupBy("name").agg(
        F.min_by(F.struct("bin", (F.col("budget") - F.col("upto") + F.col("size")).alias("left")), "bin").alias("last"))
    last = last.select(F.col("name").alias("of"), F.col("last.bin").alias("last_bin"), "last.left").transform(saved)
    ends = planned.join(F.broadcast(last), F.col("name").eqNullSafe(F.col("of")), "left")

    in_order = Window.partitionBy("name").orderBy("key", "doc_id")
    edge = ends.filter("bin = last_bin").withColumn("upto", F.sum("size").over(in_order))
    cut = edge.groupBy("name", "left").agg(
        F.max(F.when(F.col("upto") <= F.col("left"), F.struct("key", "doc_id"))).alias("cut"),
        F.max(F.when(F.col("upto") <= F.col("left"), F.col("upto"))).alias("used"))
    cut = cut.select(F.col("name").alias("of"), "cut", (F.col("left") - F.coalesce("used", F.lit(0))).alias("gap")).transform(saved)

    taken = F.col("last_bin").isNull() & (F.col("budget") > 0) | (F.col("bin") < F.col("last_bin"))
    taken = taken | ((F.col("bin") == F.col("last_bin")) & (F.struct("key", "doc_id") <= F.col("cut")))
    chosen = ends.drop("of").join(F.broadcast(cut), F.col("name").eqNullSafe(F.col("of")), "left").drop("of")
    chosen = chosen.withColumn("taken", F.coalesce(taken, F.lit(False)))
    off = F.abs(F.col("size") - F.col("gap"))
    best = chosen.filter(~F.col("taken") & (off < F.col("gap"))).groupBy("name").agg(F.min(F.struct(off.alias("off"), "key", "doc_id")).alias("best"))
    best = best.select(F.col("name").alias("of"), "best").transform(saved)
    filled = chosen.join(F.broadcast(best), F.col("name").eqNullSafe(F.col("of")), "left")
    fills = F.coalesce((F.col("best.key") == F.col("key")) & F.col("best.doc_id").eqNullSafe(F.col("doc_id")), F.lit(False))
    copies = F.when(F.col("size") > 0, F.col("epochs") + (F.col("taken") | fills).cast("int")).otherwise(0)
    return filled.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), "row")


def mixed_documents(docs: DataFrame, weights: tuple[float, ...], share: float) -> DataFrame:
    """The mix itself: each row of ``docs`` as many times as it is drawn."""
    copies = mix(docs, weights, share).filter("copies > 0").select("row", F.col("source").alias("of"), "copies").distinct()
    rows = docs.select(F.struct("*").alias("own"), "source", row_hash().alias("row"))
    drawn = rows.join(copies, (rows["row"] == copies["row"]) & rows["source"].eqNullSafe(copies["of"]))
    return drawn.select("own", F.explode(F.sequence(F.lit(1), "copies"))).select("own.*")
