"""Find collocations: words of a language that stand together more often than their parts suggest.

The counts of all phrases of up to four words come from a suffix tree that is
never built as a whole. Its leaves are the suffixes of the text, cut off after
four words or at the end of a piece. They are ordered by their words, and this
order is cut into groups of about ``budget`` leaves, each a range of word
prefixes. A frequent word has several groups, split by the words that follow.
Each group's subtrees are built on their own, and the count of a phrase is the
total of the leaves below it. The few phrases whose leaves lie on both sides of
a cut are added up in the end, so every count is exact, however the cuts fall.

Tasks pass leaves on in blocks: each a list of words and, in columns, the
leaves as numbers of those words. Equal leaves of a block are one with a count.

Null and empty texts have no words. Repeated rows count each time. A null
language is ``und``. An empty table gives an empty result.
"""

from __future__ import annotations

import struct
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from stockwise.llm.storage import saved

DEPTH = 4  # words of the longest phrase
BUDGET = 1_500_000  # leaves whose subtrees a task builds at once
BLOCK = 8 << 20  # bytes of text that a task turns into leaves at once
SAMPLED = 60  # leaves looked at for each cut between groups
STRIDE = 128  # of so many leaves in a row, sampled texts give one
WORD_BYTES = 6  # of a word and its blank, about; only the number of groups depends on it
STOP = b"\xff"  # ends a piece; no UTF-8 text has this byte
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + 10 * STOP)
LEAVES = "lang string, part int, words binary, leaves binary"
Leaf = tuple[bytes, ...]


def word_numbers(texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """The sorted words of the texts, and each word in turn as its place among them from 1; 0 ends a piece."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    numbers[STOP]
    found = []
    for text in texts:
        at = 0
        while at < len(text):  # a long text in slices, so that its words are never all in memory
            end = text.find(b" ", at + BLOCK)
            end = len(text) if end < 0 else end
            words = text[at:end].translate(PLAIN).replace(STOP, b" \xff ").split()
            found.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
            at = end
        found.append(np.zeros(1, np.int32))
    del numbers[STOP]
    vocabulary = sorted(numbers)
    place = np.zeros(len(vocabulary) + 1, np.int32)
    place[[numbers[w] for w in vocabulary]] = np.arange(1, len(vocabulary) + 1)
    return vocabulary, place[np.concatenate([*found, np.zeros(0, np.int32)])]


def suffixes(line: np.ndarray) -> np.ndarray:
    """The leaf that starts at each word, as ``DEPTH`` rows of word numbers; 0 after its end."""
    line = np.concatenate([line, np.zeros(DEPTH, np.int32)])
    rows = [line[: len(line) - DEPTH]]
    for k in range(1, DEPTH):
        rows.append(np.where(rows[-1] == 0, 0, line[k : len(line) - DEPTH + k]))
    return np.stack(rows)[:, rows[0] != 0]


def merged(leaves: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The leaves in order, equal ones as one with the sum of their counts."""
    if not leaves.shape[1]:
        return leaves, counts
    wide = leaves.astype(np.int64)
    order = np.lexsort(((wide[2] << 32) | wide[3], (wide[0] << 32) | wide[1]))
    leaves = leaves[:, order]
    first = starts(leaves)
    return leaves[:, first], np.add.reduceat(counts[order], first)


def starts(leaves: np.ndarray) -> np.ndarray:
    """Where sorted leaves differ from the one before."""
    return np.flatnonzero(np.concatenate([[True], (leaves[:, 1:] != leaves[:, :-1]).any(axis=0)]))


def cut_at(leaves: np.ndarray, vocabulary: list[bytes], bound: Leaf) -> int:
    """How many of the sorted leaves come before ``bound``."""
    low, high = 0, leaves.shape[1]
    for row, word in zip(leaves, bound):
        at = bisect_left(vocabulary, word)
        known = at < len(vocabulary) and vocabulary[at] == word
        low, high = low + np.searchsorted(row[low:high], at + 1), low + np.searchsorted(row[low:high], at + 1, "right")
        if not known:
            break
    return int(low)


def packed(vocabulary: list[bytes], leaves: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes]:
    """A block of leaves with only the words it needs; bytes of equal weight stand together, which compresses well."""
    used, numbers = np.unique(leaves, return_inverse=True)
    if used[0] != 0:  # 0 always means the end
        used, numbers = np.concatenate([[0], used]), numbers + 1
    table = np.vstack([numbers.reshape(leaves.shape), counts]).astype("<u4")
    planes = table.view(np.uint8).reshape(*table.shape, 4).transpose(2, 0, 1).tobytes()
    return b" ".join([vocabulary[i - 1] for i in used[1:]]), struct.pack("<q", len(planes)) + pa.compress(planes, "zstd", asbytes=True)


def unpacked(block: bytes) -> np.ndarray:
    """The leaves of a block and, as the last row, their counts."""
    planes = pa.decompress(block[8:], struct.unpack("<q", block[:8])[0], "zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(4, DEPTH + 1, -1).transpose(1, 2, 0).copy().view("<u4")[..., 0]


def blocks_of_text(batches: Iterator[pd.DataFrame]) -> Iterator[dict[str, list[bytes]]]:
    """The texts of each language, some ``BLOCK`` bytes at a time."""
    waiting, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            waiting[lang].append(text)
            size += len(text)
            if size >= BLOCK:
                yield waiting
                waiting, size = defaultdict(list), 0
    yield waiting


def leaf_blocks(bounds: dict[str, list[Leaf]]):
    """A function for ``mapInPandas`` that turns texts into blocks of leaves, one for each group."""

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for waiting in blocks_of_text(batches):
            for lang, texts in waiting.items():
                vocabulary, line = word_numbers(texts)
                leaves = suffixes(line)
                leaves, counts = merged(leaves, np.ones(leaves.shape[1], np.int64))
                cuts = [0, *[cut_at(leaves, vocabulary, b) for b in bounds[lang]], leaves.shape[1]]
                out = [(lang, i, *packed(vocabulary, leaves[:, a:b], counts[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                yield pd.DataFrame(out, columns=["lang", "part", "words", "leaves"])

    return blocks


def group_bounds(texts: DataFrame, budget: int) -> dict[str, list[Leaf]]:
    """For each language, the first leaf of every group but the first, so that groups have about ``budget`` leaves.

    They are read off a sample of the leaves. How well it fits changes the size of the groups, but no count.
    """
    sizes = texts.groupBy("lang").agg(F.sum(F.length("text")).alias("size")).collect()
    groups = {r["lang"]: 1 + (r["size"] or 0) // (WORD_BYTES * budget) for r in sizes}
    rate = F.lit(0.0)  # of the leaves that are looked at
    for r in sizes:
        if groups[r["lang"]] > 1:
            rate = F.when(F.col("lang") == r["lang"], SAMPLED * groups[r["lang"]] * WORD_BYTES / r["size"]).otherwise(rate)

    def some_leaves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for waiting in blocks_of_text(batches):
            for lang, part in waiting.items():
                vocabulary, line = word_numbers(part)
                leaves = suffixes(line)[:, STRIDE // 2 :: STRIDE].T
                yield pd.DataFrame({"lang": lang, "leaf": [b" ".join([vocabulary[i - 1] for i in leaf if i]) for leaf in leaves]})

    if max(groups.values(), default=1) == 1:
        return {lang: [] for lang in groups}
    sample = texts.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < rate * STRIDE * (1 << 20))
    found = defaultdict(list)
    for r in sample.mapInPandas(some_leaves, "lang string, leaf binary").collect():
        found[r["lang"]].append(tuple(bytes(r["leaf"]).split(b" ")))
    bounds = {}
    for lang, n in groups.items():
        seen = sorted(found[lang])
        bounds[lang] = sorted({seen[i * len(seen) // n] for i in range(1, n)}) if seen else []
    return bounds


def phrase_counts(texts: DataFrame, least: int, budget: int = BUDGET) -> DataFrame:
    """``lang``, ``phrase``, ``size`` (its words) and ``f`` of all phrases found ``least`` times; the empty one counts all words."""
    bounds = group_bounds(texts, budget)

    def subtrees(key: tuple, blocks: pd.DataFrame) -> pd.DataFrame:
        """Phrases with their leaf totals. Those that a cut may divide are passed on, however rare."""
        lang, part = key
        numbers: defaultdict[bytes, int] = defaultdict()
        numbers.default_factory = lambda: len(numbers) + 1
        tables = []
        for words, block in zip(blocks["words"], blocks["leaves"]):
            own = np.array([0, *[numbers[w] for w in words.split(b" ")]], np.int32)
            table = unpacked(block)
            tables.append((own[table[:DEPTH]], table[DEPTH].astype(np.int64)))
        leaves, counts = merged(np.concatenate([t[0] for t in tables], axis=1), np.concatenate([t[1] for t in tables]))
        vocabulary = [b"", *numbers]
        edges = bounds[lang][max(part - 1, 0) : part + 1]
        divided = {edge[:k] for edge in edges for k in range(1, DEPTH)}
        rows = [(b"", 0, int(counts.sum()))]
        for size in range(1, DEPTH + 1):
            first = starts(leaves[:size])
            totals = np.add.reduceat(counts, first)
            keep = leaves[size - 1, first] != 0
            on_edge = np.zeros(len(first), bool)
            for node in divided:
                if len(node) == size and all(w in numbers for w in node):
                    on_edge |= (leaves[:size, first] == np.array([[numbers[w]] for w in node])).all(axis=0)
            for i in np.flatnonzero(keep & ((totals >= least) | on_edge)):
                rows.append((b" ".join([vocabulary[w] for w in leaves[:size, first[i]]]), size, int(totals[i])))
        return pd.DataFrame(rows, columns=["phrase", "size", "f"]).assign(lang=lang)[["lang", "phrase", "size", "f"]]

    parts = texts.mapInPandas(leaf_blocks(bounds), LEAVES).groupBy("lang", "part").applyInPandas(subtrees, "lang string, phrase binary, size int, f long")
    whole = parts.groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "size").agg(F.sum("f").alias("f"))
    return whole.filter((F.col("f") >= least) | (F.col("size") == 0))


def words_between(phrase: Column, first: Column | int, n: Column | int) -> Column:
    """``n`` words of a phrase, from its word number ``first``."""
    return F.array_join(F.slice(F.split(phrase, " "), first, n), " ")


def best(rows: DataFrame, by: list[str], most: int) -> DataFrame:
    """The first ``most`` rows of each language with their ``rank``; ``by`` orders them."""
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # A language is cut down in 64 parts first, so that no task sorts all its rows.
    piece = Window.partitionBy(*by, F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    rows = rows.withColumn("rank", F.row_number().over(piece)).filter(F.col("rank") <= most)
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).filter(F.col("rank") <= most)


def collocations(docs: DataFrame, least: int = 30, most: int = 2000, budget: int = BUDGET) -> DataFrame:
    """The ``most`` strongest phrases of two to four words in each language.

    Columns: ``lang``, ``rank``, ``phrase``, its count ``a``, the counts ``l`` and ``r``
    of its two parts, ``n`` words of the language and ``score``, twice the share of the
    parts' occurrences that lie in the phrase, in millionths. A phrase is cut where that is
    lowest. Phrases found fewer than ``least`` times are left out, as are those with at
    least 80 of 100 occurrences inside one longer phrase.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text")).filter("text IS NOT NULL")
    counts = phrase_counts(texts, least, budget).transform(saved)
    found = counts.filter("size > 1").withColumnRenamed("f", "a")
    cuts = found.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumns({"first": words_between(F.col("phrase"), 1, F.col("k")), "rest": words_between(F.col("phrase"), F.col("k") + 1, F.col("size") - F.col("k"))})
    part = lambda name, f: counts.select("lang", F.col("phrase").alias(name), F.col("f").alias(f))
    scored = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).withColumn(
        "score", F.expr("CAST(2000000 * CAST(a AS DECIMAL(20)) DIV (CAST(l AS DECIMAL(20)) + r) AS LONG)")
    )
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("c")).select("lang", "phrase", "c.*")
    # What lies inside a phrase of two more words also lies inside one of one more, which is at least as frequent.
    longer = found.filter("size > 2").select(
        "lang", F.explode(F.array(words_between(F.col("phrase"), 1, F.col("size") - 1), words_between(F.col("phrase"), 2, F.col("size") - 1))).alias("phrase"), "a",
    ).groupBy("lang", "phrase").agg(F.max("a").alias("inside"))
    free = lowest.join(longer, ["lang", "phrase"], "left").filter(F.expr("inside IS NULL OR 100 * CAST(inside AS DECIMAL(20)) < 80 * CAST(a AS DECIMAL(20))"))
    n = counts.filter("size = 0").select("lang", F.col("f").alias("n"))
    return best(free, ["lang"], most).join(n, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
