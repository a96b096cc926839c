"""Group documents whose texts are nearly the same, at any size of group.

Texts are compared as weighted sets of five-word shingles; two are linked when
their weighted Jaccard similarity is at least 0.8, and linked texts share a
class. The steps:

1. Signatures. DartMinHash: each shingle throws hashed darts into the region
   under its weight. A dart has a rank and one of 64 coordinates; the earliest
   dart of each coordinate is kept. Shingles whose first dart comes too late to
   matter cost one hash, so a signature takes time linear in the text.
2. Exact copies become one representative, with plain aggregation.
3. Banding. Sixteen bands of four coordinates put representatives in buckets:
   texts at similarity 0.8 miss all common buckets once in 5,000 times. Within a
   bucket texts are compared with its hub, the text that shares most buckets with
   others, never with all others.
4. Candidates are verified on their whole shingle sets. Connected components of
   the verified links are the classes.
5. What is still apart is searched through single shingles, rarest first. Similar
   texts share one among the few rarest of each, so all texts that have such a
   shingle in common are compared: first with the one that has the fewest shingles
   of its own, which links most, then each with all in other classes whose length
   and place of the shingle still allow them to be similar.

The last step loses no link between texts that have a bucket in common with any text.

A text of fewer than five words is one shingle. Null texts and texts without
words are never duplicates. Repeated rows fall into one class.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.llm.components import components
from stockwise.llm.storage import saved

SHINGLE = 5
SIMILAR = 0.8
DARTS = 64  # coordinates of a signature
BAND = 4  # coordinates of a band
SIZE_STEPS = 20  # sizes are told apart in steps of a twentieth
AT_ONCE = 500_000  # shingles whose darts are thrown together

GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: a 64-bit hash of each 64-bit number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: list[bytes]) -> np.ndarray:
    """Sorted hashes of a text's shingles; one that occurs again gets another hash for each occurrence.

    A shingle of weight n thus becomes n elements of weight one, and the
    weighted Jaccard similarity of two texts is the plain one of these sets.
    """
    w = np.fromiter(map(crc32, words), np.uint64, len(words))
    n = min(SHINGLE, len(w))
    h = np.zeros(len(w) - n + 1, np.uint64)
    for k in range(n):
        h = mixed(h * GOLDEN + w[k : len(w) - n + 1 + k] + np.uint64(1))
    h.sort()
    again = np.flatnonzero(h[1:] == h[:-1]) + 1
    if len(again):
        place = np.arange(len(h))
        first = place.copy()
        first[again] = 0
        occurrence = (place - np.maximum.accumulate(first)).astype(np.uint64)
        h = np.where(occurrence > 0, mixed(h + occurrence * GOLDEN), h)
        h.sort()
    return h


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of ``DARTS`` hashes for each set: at each coordinate, the dart of the lowest rank.

    Every element throws darts at random coordinates, with ranks that grow by
    exponential steps. Only ranks under a limit matter: one that leaves about ten
    darts to a coordinate, doubled for the few sets with a coordinate still empty.
    """
    out = np.zeros((len(sets), DARTS), np.uint64)
    todo, limit = np.arange(len(sets)), DARTS * (np.log(DARTS) + 5) / np.array([max(1, len(s)) for s in sets])
    while len(todo):
        element = np.concatenate([sets[i] for i in todo])
        owner = np.repeat(np.arange(len(todo)), [len(sets[i]) for i in todo])
        rank, found, step = np.zeros(len(element)), [], 0
        while len(element):
            step += 1
            dart = mixed(element + np.uint64(step * int(GOLDEN) % 2**64))
            rank = rank - np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
            near = rank < limit[todo[owner]]
            element, owner, rank, dart = element[near], owner[near], rank[near], mixed(dart[near])
            found.append((owner * DARTS + (dart % np.uint64(DARTS)).astype(np.int64), rank, dart))
        place, rank, dart = (np.concatenate(x) for x in zip(*found))
        late_first = np.argsort(-rank, kind="stable")
        flat, hit = np.zeros(len(todo) * DARTS, np.uint64), np.zeros(len(todo) * DARTS, bool)
        flat[place[late_first]] = dart[late_first]  # the last to be written, of the lowest rank, stays
        hit[place] = True
        full = hit.reshape(-1, DARTS).all(axis=1)
        out[todo[full]] = flat.reshape(-1, DARTS)[full]
        todo = todo[~full]
        limit[todo] *= 2
    return out


def buckets(signature: np.ndarray) -> np.ndarray:
    """The bucket keys of each signature, one a band."""
    bands = signature.reshape(len(signature), -1, BAND)
    key = np.zeros(bands.shape[:2], np.uint64) + np.arange(bands.shape[1], dtype=np.uint64)
    for k in range(BAND):
        key = mixed(key * GOLDEN + bands[:, :, k])
    return key.view(np.int64)


def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``doc_id``, ``words_hash`` and ``buckets`` of each text; the last two are null if it has no word."""
    ids, hashes, sets, size = [], [], [], 0

    def flushed() -> pd.DataFrame:
        return pd.DataFrame({"doc_id": ids, "words_hash": hashes, "buckets": list(buckets(signatures(sets)))})

    for batch in batches:
        wordless = [doc_id for doc_id, text in zip(batch["doc_id"], batch["text"]) if not (text and text.strip())]
        yield pd.DataFrame({"doc_id": wordless, "words_hash": None, "buckets": None})
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            if words := (text or b"").lower().split():
                ids.append(doc_id)
                hashes.append(hashlib.md5(b" ".join(words), usedforsecurity=False).digest())
                sets.append(shingles(words))
                size += len(words)
            if size >= AT_ONCE:
                yield flushed()
                ids, hashes, sets, size = [], [], [], 0
    if ids:
        yield flushed()


def shingled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``doc_id`` and ``shingles`` of each text."""
    for batch in batches:
        for at in range(0, len(batch), 200):
            some = batch.iloc[at : at + 200]
            yield pd.DataFrame({"doc_id": some["doc_id"], "shingles": [shingles(t.lower().split()).view(np.int64) for t in some["text"]]})


def crowded(members: DataFrame) -> DataFrame:
    """Members ``doc_id``, ``class_id``, ``bucket`` of buckets with several classes, and the number ``n`` in each."""
    several = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("class_id").alias("low"), F.max("class_id").alias("high"))
    return members.join(several.filter("low < high").select("bucket", "n"), "bucket")


def to_hubs(members: DataFrame, rank: Column) -> DataFrame:
    """Pairs ``a``, ``b`` of a text and its bucket's hub, the one of the highest rank, if that is of another class."""
    hubs = members.groupBy("bucket").agg(F.max_by(F.struct("doc_id", "class_id"), F.struct(rank, "doc_id")).alias("hub"))
    pairs = members.join(hubs, "bucket").filter("class_id <> hub.class_id")
    return pairs.select(F.col("doc_id").alias("a"), F.col("hub.doc_id").alias("b")).distinct()


def links(pairs: DataFrame, sets: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """The pairs whose whole shingle sets are similar enough."""
    a, b = (sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"of_{x}")) for x in "ab")
    both = F.size(F.array_intersect("of_a", "of_b"))
    alike = both >= similar * (F.size("of_a") + F.size("of_b") - both)
    return pairs.join(a, "a").join(b, "b").filter(alike).select("a", "b").transform(saved)


def rarest(sets: DataFrame) -> DataFrame:
    """The rarest shingles of each text, as ``bucket``, as many as it takes to share one with every similar text.

    ``shared`` counts the text's shingles that other texts have too, and ``rest`` those
    from this one on. Texts with too few shared shingles are similar to none.
    """
    each = sets.select("doc_id", F.size("shingles").alias("size"), F.explode("shingles").alias("bucket"))
    again = each.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    ordered = each.join(again, "bucket").groupBy("doc_id", "size").agg(F.sort_array(F.collect_list(F.struct("n", "bucket"))).alias("order"))
    placed = ordered.select("doc_id", "size", F.size("order").alias("shared"), F.posexplode("order").alias("at", "of"))
    rest = placed.select("doc_id", "size", "shared", (F.col("shared") - F.col("at")).alias("rest"), F.col("of.bucket").alias("bucket"))
    return rest.filter(F.col("rest") >= SIMILAR * F.col("size") - 1e-6)


def across(members: DataFrame) -> DataFrame:
    """All pairs ``a``, ``b`` of texts in different classes that may be similar, by the shingles that ``rarest`` gives.

    The first shingle that two texts share bounds how many they can share at all, and
    so how large a text may be to be similar: ``most``. Texts meet only where the
    size of each is within the other's bound. So pages with a common template that
    is too small to make them similar never meet, however many they are.
    """
    most = F.col("rest") * ((1 + SIMILAR) / SIMILAR) - F.col("size") + 1e-6
    step = lambda size: F.floor(F.ln(size) * SIZE_STEPS).cast("int")
    steps = lambda low, high: F.explode(F.sequence(step(low), step(high)))
    of = lambda x: [F.col(c).alias(f"{c}_{x}") for c in ("doc_id", "class_id", "size", "most")]
    members, size, most = members.withColumn("most", most), F.col("size"), F.col("most")
    small = members.filter(most >= size).select("bucket", *of("a"), step(size).alias("small"), steps(size, most).alias("large"))
    large = members.filter(most >= SIMILAR * size).select(
        "bucket", *of("b"), step(size).alias("large"), steps(SIMILAR * size, F.least(size, most)).alias("small"))
    pairs = small.join(large, ["bucket", "small", "large"]).filter("class_id_a <> class_id_b AND size_a <= most_b AND size_b <= most_a")
    return pairs.select(F.least("doc_id_a", "doc_id_b").alias("a"), F.greatest("doc_id_a", "doc_id_b").alias("b")).distinct()


def classes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest ``doc_id`` of its class, one row a document."""
    own = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    signed = own.mapInPandas(sign, "doc_id long, words_hash binary, buckets array<long>").transform(saved)
    texts = signed.filter("words_hash IS NOT NULL").groupBy("words_hash").agg(F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets")).transform(saved)
    alone = texts.select("doc_id", F.col("doc_id").alias("class_id"), F.explode("buckets").alias("bucket"))
    members = crowded(alone).transform(saved)
    known = members.groupBy("doc_id").agg(F.sum("n").alias("known"))
    asked = own.join(known.select("doc_id"), "doc_id", "left_semi")
    sets = asked.mapInPandas(shingled, "doc_id long, shingles array<long>").transform(saved)

    linked = links(to_hubs(members.join(known, "doc_id"), F.col("known")), sets)
    rare = rarest(sets).transform(saved)
    apart = crowded(classed(rare, components(linked)))
    linked = linked.union(links(to_hubs(apart, F.col("shared") / F.col("size")), sets))
    apart = crowded(classed(rare, components(linked))).transform(saved)
    roots = components(linked.union(links(across(apart), sets)))
    grouped = classed(texts, roots).select("words_hash", "class_id")
    return signed.select("doc_id", "words_hash").join(grouped, "words_hash", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def classed(texts: DataFrame, roots: DataFrame) -> DataFrame:
    """``texts`` with the ``class_id`` of each; one without links is a class of its own."""
    roots = roots.select(F.col("node").alias("doc_id"), "root")
    return texts.join(roots, "doc_id", "left").withColumn("class_id", F.coalesce("root", "doc_id")).drop("root")


def keep_one(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class, the one of the smallest ``doc_id``.

    Rows that share both ``doc_id`` and text count as one document. Rows that
    share a ``doc_id`` but not a text stay if one of them does.
    """
    rows = classes(docs).groupBy("doc_id").agg(F.max(F.col("doc_id").eqNullSafe(F.col("class_id"))).alias("stays"), F.count("*").alias("n")).transform(saved)
    gone = rows.filter("NOT stays").select(F.col("doc_id").alias("gone_id"))
    kept = docs.join(gone, docs["doc_id"].eqNullSafe(gone["gone_id"]), "left_anti")
    return kept if rows.filter("n > 1").isEmpty() else kept.dropDuplicates(["doc_id", "text"])
