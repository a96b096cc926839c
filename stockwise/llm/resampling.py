"""Draw documents that resemble a target collection, by importance resampling.

Texts are bags of hashed features: all runs of one to three words, each counted in
the bucket of its checksum. A bucket's gain compares its share of the target with
its share of the corpus, and a document weighs the gains of all its features.
Random noise from a Gumbel distribution is added, so that taking the highest
scores draws documents without replacement in proportion to their weights.

The cutoff is found without sorting the scores. A quantile sketch proposes a
bracket of scores around it, and an exact count of the scores above and inside
tells whether the cutoff lies there; if not, the bracket is widened. Only the
rows inside are sorted. Drawn documents get their ranks from a sort over ordered
partitions, whose sizes add up to each partition's first rank.

A checksum of several words follows from those of the single words, so features
are never built as texts.

Null and empty texts have no features and weigh 0. Repeated rows get equal scores
and ranks of their own. An empty table gives an empty result; with an empty
target, frequent features only count against a document.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.llm.storage import saved

BUCKETS = 10_000
RUN = 3  # words of the longest feature
BLOCK = 4 << 20  # bytes of text whose features a task holds at once
MARGIN = 0.002  # of all documents: how far the first bracket reaches to each side
CAPITALS = range(ord("A"), ord("Z") + 1)
KEPT = {*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)}
IN_WORD = {*KEPT, *CAPITALS}
PLAIN = bytes(c + 32 if c in CAPITALS else c if c in KEPT else ord(" ") for c in range(256))
NEAR = 32  # zero bytes that one look into the table adds to a checksum


def zero_bytes_table() -> np.ndarray:
    """What each value of each byte of a checksum turns into when 0 to ``NEAR`` zero bytes follow the text."""
    one = np.array([crc32(bytes([b])) ^ crc32(b"\0") for b in range(256)], np.uint32)  # the checksum's own table
    table = np.empty((NEAR + 1, 4, 256), np.uint32)
    table[0] = np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], np.uint32)
    for n in range(NEAR):
        table[n + 1] = one[table[n] & 255] ^ (table[n] >> 8)
    return table.reshape(-1)


TABLE = zero_bytes_table()


def moved(sums: np.ndarray, by: np.ndarray) -> np.ndarray:
    """Checksums of texts, as they count in a longer text that goes on for ``by`` bytes."""
    at = np.minimum(by, NEAR) << 10
    out = TABLE[at + (sums & 255)] ^ TABLE[at + 256 + ((sums >> 8) & 255)] ^ TABLE[at + 512 + ((sums >> 16) & 255)] ^ TABLE[at + 768 + (sums >> 24)]
    far = np.flatnonzero(by > NEAR)
    if len(far):
        out[far] = moved(out[far], by[far] - NEAR)
    return out


def joined(first: np.ndarray, rest: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Checksums of texts that consist of two parts, from those of the parts; ``size`` is the bytes of the rest."""
    return moved(first, size) ^ rest


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all features, the text that each belongs to, and the words of each text."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    line, counts = [], np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        at = 0
        while at < len(text):  # a long text in slices, so that its words are never all in memory
            end = at + BLOCK
            while end < len(text) and text[end] in IN_WORD:
                end += 1
            words = text[at:end].translate(PLAIN).split()
            line.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
            counts[i] += len(words)
            at = end
    words = list(numbers)
    line = np.concatenate([*line, np.zeros(0, np.int32)])
    size = np.array([len(w) for w in words], np.int64)[line]
    own = np.array([crc32(w) for w in words], np.int64)[line]
    blank = np.array([crc32(b" " + w) for w in words], np.int64)[line]
    text = np.repeat(np.arange(len(texts)), counts)
    sums, buckets, owners = own, [own % BUCKETS], [text]
    for n in range(1, RUN):
        sums = joined(sums[:-1], blank[n:], size[n:] + 1).astype(np.int64)
        inside = text[n:] == text[: len(text) - n]
        buckets.append(sums[inside] % BUCKETS)
        owners.append(text[n:][inside])
    return np.concatenate(buckets), np.concatenate(owners), counts


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many features of all texts lie in each bucket."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for texts in blocks(list(batch["text"])):
                total += np.bincount(features(texts)[0], minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    texts = docs.select(F.col("text").cast("binary").alias("text")).filter("text IS NOT NULL")
    total = np.zeros(BUCKETS, np.int64)
    for r in texts.mapInPandas(counted, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[r["bucket"]] = r["n"]
    return total


def blocks(texts: list[bytes]) -> Iterator[list[bytes]]:
    """The texts in order, some ``BLOCK`` bytes at a time."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= BLOCK:
            yield part
            part, size = [], 0
    if part:
        yield part


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much more often each bucket occurs in the target than in the corpus: a logarithm, in thousandths."""
    above, below = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * above / ((s + 1) * below))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(doc_id: Column, seed: int) -> Column:
    """A draw from the Gumbel distribution in thousandths, the same for a document in each run."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.ln(-F.ln(share)))


def weigh(docs: DataFrame, gain: np.ndarray, seed: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of each row."""
    doc_id = docs.schema["doc_id"].dataType

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for texts in blocks([t or b"" for t in batch.column("text").to_pylist()]):
                buckets, owners, words = features(texts)
                weights = np.bincount(owners, gain[buckets], len(texts)).astype(np.int64)  # exact up to 2^53
                found.append(np.stack([words, np.bincount(owners, minlength=len(texts)), weights]))
            numbers = np.concatenate([*found, np.zeros((3, 0), np.int64)], axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, numbers)], ["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    fields = f"doc_id {doc_id.simpleString()}, n_words long, n_features long, weight long"
    return rows.mapInArrow(weighed, fields).withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))


def numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with their ``rank`` by highest score, then smallest ``doc_id``; no task sorts more than its part of them."""
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).transform(saved)
    rows = rows.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("at"))
    before, starts = 0, []
    for r in sorted(rows.groupBy("part").count().collect()):
        starts.append((r["part"], before))
        before += r["count"]
    starts = rows.sparkSession.createDataFrame(starts, "part int, before long")  # one row a partition
    return rows.join(F.broadcast(starts), "part").withColumn("rank", F.col("before") + F.col("at") + 1).drop("part", "at", "before")


def cutoff(rows: DataFrame, wanted: int, margin: float = MARGIN) -> tuple[int, int | None] | None:
    """Score and ``doc_id`` of the row that has the rank ``wanted``; None if there is no such rank."""
    total = rows.count()
    if not 0 < wanted <= total:
        return None
    while True:
        shares = [max(0.0, 1 - wanted / total - margin), min(1.0, 1 - wanted / total + margin)]
        low, high = rows.agg(F.percentile_approx("score", shares, 10_000)).first()[0]
        # The sketch is exact for neither end: 0 and 1 are the only shares that are sure to take all rows in.
        low, high = (low if shares[0] > 0 else None), (high if shares[1] < 1 else None)
        over = F.lit(False) if high is None else F.col("score") > high
        under = F.lit(False) if low is None else F.col("score") < low
        above, inside = rows.agg(F.count_if(over), F.count_if(~over & ~under)).first()
        if above < wanted <= above + inside:
            bracket = numbered(rows.filter(~over & ~under).select("score", "doc_id"))
            return tuple(bracket.filter(F.col("rank") == wanted - above).select("score", "doc_id").first())
        margin *= 4


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents with ``least`` words or more, such as resemble the texts of ``target``.

    Columns: ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score``, and ``rank``, which is null for the rest.
    """
    rows = weigh(docs, gains(bucket_counts(docs), bucket_counts(target)), seed).transform(saved)
    fit = rows.filter(F.col("n_words") >= least)
    wanted = percent * fit.count() // 100
    last = cutoff(fit, wanted)
    if last is None:
        return rows.withColumn("rank", F.lit(None).cast("long"))
    score, doc_id = last
    not_after = F.lit(True) if doc_id is None else F.coalesce(F.col("doc_id") <= doc_id, F.lit(False))
    drawn = (F.col("n_words") >= least) & ((F.col("score") > score) | ((F.col("score") == score) & not_after))
    # Repeated rows may share the last place: only as many as are wanted get a rank.
    ranked = numbered(rows.filter(drawn)).withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return rows.filter(~drawn).withColumn("rank", F.lit(None).cast("long")).unionByName(ranked)
