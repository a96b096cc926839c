"""Score texts with a maximum-entropy language model over hashed contexts.

The probability of a word has two factors: that of its class, given the words
before it, and its share of the class. Frequent words are classes of their own;
others share one of 48 classes by their ending. A softmax over the classes has
a row of weights for each hashed feature of the context: the word before, the two
words before, and the word before those skipped over.

All training texts count words, and all train the weights: each partition takes
gradient steps over its texts, and the weights of the partitions are averaged,
each row by how often a partition has used it.

Counts of the corpus grow with it. Words that make up at least one in two million
tokens, of which there can't be more than two million, are looked up in memory;
the counts of all other words are joined.

A text ends with an end token, so null and empty texts have one token. Repeated
rows get equal scores. Without training texts every word is equally new.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.llm.storage import saved

IN_MEMORY = 2_000_000  # most words that a task holds
ALONE, ENDINGS = 16, 48  # classes of one frequent word, and classes by ending
CLASSES = ALONE + ENDINGS
ROWS = 1 << 13  # weight rows that contexts are hashed into; one more holds the bias
BATCH = 4096  # tokens scored together
STEP, RATE = 1024, 0.5  # tokens of a gradient step, and its rate at first
COUNTED = 300_000  # distinct words counted together before they are passed on
END = b""  # no word is empty


def tokens(text: bytes | None) -> list[bytes]:
    """Words in lower case (A to Z), and the end."""
    return [*(text or b"").lower().split(), END]


def ending(word: bytes) -> int:
    """Class of a word by its last three bytes, closing marks apart."""
    return ALONE + crc32(word.rstrip(b".,;:!?\"')")[-3:]) % ENDINGS


def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter[bytes] = Counter()
    frame = lambda: pd.DataFrame({"word": list(counts.keys()), "n": list(counts.values())})
    for batch in batches:
        for text in batch["text"]:
            counts.update(tokens(text))
            if len(counts) > COUNTED:
                yield frame()
                counts.clear()
    yield frame()


class Vocabulary:
    """Frequent words with their counts and classes, most frequent first; any other word is known by its ending only."""

    def __init__(self, words: list[bytes], counts: list[int]):
        self.ids = {w: i for i, w in enumerate(words)}
        self.counts = np.array(counts, np.int64)
        own = [i if i < ALONE else ending(w) for i, w in enumerate(words)]
        self.classes = np.array(own + list(range(CLASSES)), np.int64)  # the id of a rare word is its class, after all others
        self.nothing = len(self.classes)  # stands before the first word

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
        """Ids of the words, and those that are rare."""
        ids = np.fromiter(map(self.ids.get, words, repeat(-1)), np.int64, len(words))
        rare = [words[i] for i in np.flatnonzero(ids < 0)]
        ids[ids < 0] = [len(self.ids) + ending(w) for w in rare]
        return ids, rare

    def examples(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Weight rows of each token's context (three a token), and its class."""
        before = np.array([self.nothing] * 2)
        line = np.concatenate([x for ids in texts for x in (before, ids)])
        at = np.flatnonzero(line != self.nothing)
        one, two = line[at - 1] + 1, line[at - 2] + 1
        mixed = np.stack([one * 2654435761, one * 2654435761 + two * 40503 * 65537, two * 2246822519 + 77])
        return ((mixed ^ (mixed >> 15)) % ROWS).astype(np.uint16), self.classes[line[at]]  # short numbers sort fastest


def class_probabilities(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    odds = weights.take(rows[0], axis=0)
    for part in (weights.take(rows[1], axis=0), weights.take(rows[2], axis=0), weights[ROWS]):
        odds += part
    odds -= odds.max(axis=1, keepdims=True)
    np.exp(odds, out=odds)
    odds /= odds.sum(axis=1, keepdims=True)
    return odds


def step(weights: np.ndarray, used: np.ndarray, squares: np.ndarray, rows: np.ndarray, classes: np.ndarray) -> None:
    """One gradient step on a batch of tokens, with a rate that falls for each row as it is used."""
    wrong = class_probabilities(weights, rows)
    wrong[np.arange(len(classes)), classes] -= 1
    for part in rows:
        order = np.argsort(part, kind="stable")
        sorted_part = part[order]
        first = np.concatenate([[0], np.flatnonzero(sorted_part[1:] != sorted_part[:-1]) + 1])
        row = sorted_part[first]
        slope = np.add.reduceat(wrong.take(order, axis=0), first, axis=0)
        squares[row] += np.einsum("ij,ij->i", slope, slope) / CLASSES
        used[row] += np.diff(first, append=len(part))
        slope *= (RATE / np.sqrt(squares[row] + 1))[:, None]
        weights[row] -= slope
    slope = wrong.sum(axis=0)
    squares[ROWS] += (slope**2).mean()
    used[ROWS] += len(classes)
    weights[ROWS] -= RATE * slope / np.sqrt(squares[ROWS] + 1)


def batched(texts: Iterator[tuple], size: int) -> Iterator[list[tuple]]:
    """Groups of texts whose first members, arrays, have about ``size`` elements together."""
    group, n = [], 0
    for text in texts:
        group.append(text)
        n += len(text[0])
        if n >= size:
            yield group
            group, n = [], 0
    if group:
        yield group


def averaged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row of weights from many, each of their rows weighed by its use."""
    total, used = np.zeros((ROWS + 1, CLASSES), np.float32), np.zeros(ROWS + 1, np.float32)
    for batch in batches:
        for weights, n in zip(batch["weights"], batch["used"]):
            n = np.frombuffer(n, np.float32)
            total += np.frombuffer(weights, np.float16).reshape(total.shape) * n[:, None]
            used += n
    yield packed(total / np.maximum(used, 1)[:, None], used)


def packed(weights: np.ndarray, used: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"weights": [weights.astype(np.float16).tobytes()], "used": [used.astype(np.float32).tobytes()]})


def train(texts: DataFrame, vocabulary, bias: np.ndarray) -> np.ndarray:
    """Weights learned from all ``texts``, starting with a bias alone; ``vocabulary`` is a broadcast variable."""

    def learned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        v = vocabulary.value
        weights, used, squares = np.zeros((ROWS + 1, CLASSES), np.float32), np.zeros(ROWS + 1), np.zeros(ROWS + 1, np.float32)
        weights[ROWS] = bias
        encoded = ((v.encode(tokens(t))[0],) for b in batches for t in b["text"])
        for group in batched(encoded, 16 * BATCH):
            rows, classes = v.examples([ids for ids, in group])
            for at in range(0, len(classes), STEP):
                step(weights, used, squares, rows[:, at : at + STEP], classes[at : at + STEP])
        if used.any():
            yield packed(weights, used)

    fields = "weights binary, used binary"
    parts = texts.mapInPandas(learned, fields).transform(saved)
    n = parts.count()
    while n > 8:  # a few at a time, so that no task and no driver holds them all
        n = -(-n // 8)
        parts = parts.repartition(n).mapInPandas(averaged, fields).transform(saved)
    if not n:
        return np.vstack([np.zeros((ROWS, CLASSES)), bias]).astype(np.float32)
    rows = parts.toPandas()
    mean = next(averaged(iter([rows])))
    return np.frombuffer(mean["weights"][0], np.float16).reshape(ROWS + 1, CLASSES).astype(np.float32)


def score_texts(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Counts, the log10 probability by word counts alone and by the model, one row a document.

    Columns: ``doc_id``, ``n_tokens``, ``n_known`` (seen in training),
    ``train_tokens``, ``base_score`` and ``score``. ``learn_from`` tells which rows train.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.filter(learn_from).select(F.col("text").cast("binary").alias("text"))
    counts = texts.mapInPandas(count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).transform(saved)
    sums = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    frequent = counts.filter(F.col("n") >= max(1, sums["n"] / IN_MEMORY)).toPandas().sort_values(["n", "word"], ascending=[False, True])
    own = Vocabulary([bytes(w) for w in frequent["word"]], list(frequent["n"]))
    vocabulary = context.broadcast(own)

    def class_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = np.zeros((2, CLASSES))
        for b in batches:
            v = vocabulary.value
            of = v.classes[v.encode([bytes(w) for w in b["word"]])[0]]
            size += np.bincount(of, b["n"], CLASSES), np.bincount(of, minlength=CLASSES)
        yield pd.DataFrame({"class": range(CLASSES), "size": size.sum(axis=0)})

    in_class = counts.mapInPandas(class_sums, "class int, size double").groupBy("class").agg(F.sum("size").alias("size")).collect()
    room = np.ones(CLASSES)  # tokens and distinct words of each class, and one for a new word
    for r in in_class:
        room[r["class"]] += r["size"]
    weights = context.broadcast(train(texts, vocabulary, np.log(room / room.sum())))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        v, w, log_room = vocabulary.value, weights.value, np.log10(room)
        log_count = np.concatenate([np.log10(v.counts + 1), np.zeros(CLASSES)])
        encoded = ((*v.encode(tokens(text)), row, doc_id) for b in batches for row, doc_id, text in zip(b["row"], b["doc_id"], b["text"]))
        for group in batched(encoded, BATCH):
            rows, classes = v.examples([g[0] for g in group])
            log_p = np.empty(len(classes))
            for at in range(0, len(classes), BATCH):
                part = slice(at, at + BATCH)
                p = class_probabilities(w, rows[:, part])
                log_p[part] = np.log10(p[np.arange(len(p)), classes[part]]) - log_room[classes[part]]
            starts = np.cumsum([0] + [len(g[0]) for g in group[:-1]])
            yield pd.DataFrame({
                "row": [g[2] for g in group], "doc_id": [g[3] for g in group], "n_tokens": [len(g[0]) for g in group],
                "counted": [log_count[g[0]].sum() for g in group], "by_class": np.add.reduceat(log_p, starts), "rare": [g[1] for g in group],
            })

    kind = dict(docs.dtypes)["doc_id"]
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("binary").alias("text"))
    fields = f"row long, doc_id {kind}, n_tokens long, counted double, by_class double, rare array<binary>"
    most = rows.mapInPandas(scored, fields).transform(saved)
    rare = most.select("row", F.explode("rare").alias("word")).join(counts, "word")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("rare_counted"), F.count("*").alias("n_rare_known"))
    whole = most.join(rare, "row", "left").withColumn("counted", F.col("counted") + F.coalesce("rare_counted", F.lit(0.0)))
    return whole.select(
        "doc_id", "n_tokens", (F.col("n_tokens") - F.size("rare") + F.coalesce("n_rare_known", F.lit(0))).alias("n_known"),
        F.lit(sums["n"]).cast("long").alias("train_tokens"),
        (F.col("counted") - F.col("n_tokens") * float(np.log10(sums["n"] + sums["v"] + 1))).alias("base_score"),
        (F.col("counted") + F.col("by_class")).alias("score"),
    )
