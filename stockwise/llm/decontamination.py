"""Find training documents that hold passages of benchmark items.

Every run of 13 benchmark words is hashed into a set that each task holds in
memory; the words of the documents are scanned for the same runs. An item of
fewer than 13 words is one shorter run. Words are compared without regard to
case (A to Z) or ASCII punctuation. A document counts as contaminated when at
least a twentieth of its words lie in such runs.

Hashes only point to runs that may match: the words of each such run are then
compared with those of the benchmark. Null and empty texts have no words
and are clean, as is every document when the benchmark is empty. Repeated rows
are judged one by one and alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.llm.storage import saved
from stockwise.llm.text import ascii_lower, let

RUN = 13
IN_MEMORY = 5_000_000  # hashes of benchmark runs, 12 bytes each, that a task may hold; more of them are joined by a shuffle
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text: Column) -> Column:
    """Lower-cased words without ASCII punctuation; none for null."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATOR), "")


def runs(hashes: Column, length: int) -> Column:
    """Array of every ``length`` consecutive word hashes: ``at``, ``h`` and ``length``.

    Hashes of 2, 4, 8 words are built from halves, so a run costs a few hashes
    whatever its length.
    """

    def build(by_size: dict[int, Column], size: int) -> Column:
        top = by_size[size]
        if 2 * size <= length:
            double = F.transform(top, lambda x, i: F.xxhash64(x, F.get(top, i + size)))
            return let(double, lambda d: build({**by_size, 2 * size: d}, 2 * size))
        parts, at = [], size
        for part in sorted(by_size, reverse=True):
            if at + part <= length:
                parts.append((by_size[part], at))
                at += part

        def run(x: Column, i: Column) -> Column:
            whole = F.xxhash64(x, *[F.get(a, i + offset) for a, offset in parts]) if parts else x
            return F.struct(i.alias("at"), whole.alias("h"), F.lit(length).alias("length"))

        return F.transform(F.slice(top, 1, F.greatest(F.size(hashes) - (length - 1), F.lit(0))), run)

    return build({1: hashes}, 1)


def word_hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def spelled(words: Column, at: Column, length: Column) -> Column:
    """The words of one run, joined by spaces."""
    return F.array_join(F.slice(words, at + 1, length), " ")


def benchmark_runs(benchmark: DataFrame) -> DataFrame:
    """``run``, ``h``, ``length`` of each run in the benchmark and the ``items`` that hold it."""
    items = benchmark.select("item_id", plain_words(F.col("text")).alias("w")).filter(F.size("w") > 0)

    def of_length(rows: DataFrame, length: int) -> DataFrame:
        found = F.transform(runs(word_hashes(F.col("w")), length),
                            lambda r: F.struct(spelled(F.col("w"), r["at"], r["length"]).alias("run"), r["h"].alias("h"), r["length"].alias("length")))
        return rows.select("item_id", F.explode(found).alias("r"))

    full = of_length(items, RUN)
    for length in range(1, RUN):
        full = full.unionAll(of_length(items.filter(F.size("w") == length), length))
    return full.groupBy("r.run", "r.h", "r.length").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))


def hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit``, ``items`` and ``contaminated``, one row a document."""
    known = benchmark_runs(benchmark).transform(saved)
    sizes = {r["length"]: r["count"] for r in known.groupBy("length").count().collect()}
    hashes = known.select("h", "length", F.lit(True).alias("likely")).distinct()

    def every(w: Column) -> Column:
        found = let(word_hashes(w), lambda h: F.concat(*[runs(h, length) for length in sorted(sizes) or [RUN]]))
        return F.struct(w.alias("words"), found.alias("runs"))

    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", let(plain_words(F.col("text")), every).alias("t"))
    tested = texts.select("row", "doc_id", "t.words", F.explode_outer("t.runs").alias("r")).select(
        "row", "doc_id", F.size("words").cast("long").alias("n_words"), "words", "r.*"
    )
    run = spelled(F.col("words"), F.col("at"), F.col("length"))
    if sum(sizes.values()) <= IN_MEMORY:
        likely = tested.join(F.broadcast(hashes), ["h", "length"], "left").withColumn("run", F.when(F.col("likely"), run))
    else:  # rows that are shuffled carry their own run, not the whole text
        likely = tested.withColumn("run", run).drop("words").join(hashes, ["h", "length"], "left")
    # A document's first run stays without a hit too, so that every document has a row. It matches
    # nothing, as no run begins with a space, and its number spreads such rows over the tasks.
    likely = likely.filter(F.col("likely") | F.coalesce(F.col("at") == 0, F.lit(True))).select(
        "row", "doc_id", "n_words", "at", "length",
        F.when(F.col("likely"), F.col("run")).otherwise(F.concat(F.lit(" "), F.col("row").cast("string"))).alias("run"),
    )
    found = likely.join(known.select("run", "items"), "run", "left")
    span = F.struct("at", (F.col("at") + F.col("length")).alias("end"))
    one = found.groupBy("row", "doc_id", "n_words").agg(
        F.sort_array(F.collect_set(F.when(F.col("items").isNotNull(), span))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    return one.select("doc_id", "n_words", covered(F.col("spans")).alias("n_hit"), "items").withColumn(
        "contaminated", F.expr("n_hit > 0 AND 20 * n_hit >= n_words")
    )


def covered(spans: Column) -> Column:
    """Words in the union of sorted ``(at, end)`` spans."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))

    def add(seen: Column, s: Column) -> Column:
        fresh = F.greatest(s["end"] - F.greatest(s["at"], seen["end"]), F.lit(0))
        return F.struct(F.greatest(seen["end"], s["end"]).alias("end"), (seen["n"] + fresh).alias("n"))

    return F.aggregate(spans, start, add, lambda seen: seen["n"])


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that are contaminated; rows that share a ``doc_id`` go together."""
    bad = hits(docs, benchmark).filter("contaminated").select(F.col("doc_id").alias("bad_id")).distinct()
    return docs.join(bad, docs["doc_id"].eqNullSafe(bad["bad_id"]), "left_anti")
