"""Score the quality of texts with an additive model of lookup tables.

Each feature of a text is put into one of 32 bins, and each bin adds a number to
the log-odds of good quality; so does each cell of a few pairs of features. The
tables are learned by boosting: in turn, each gets a small step from a tree of
at most four leaves that reduces what is still wrong. Scoring looks numbers up
and adds them.

Null and empty texts have features of zero and are scored like any text. Repeated
rows get equal scores. Without labelled rows every score is 0.5.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.llm.samples import bounded_sample
from stockwise.llm.storage import saved

SAMPLE = 20_000  # labelled rows of each label that the model is fitted on
BINS, COARSE = 32, 8  # bins of a feature alone, and in a pair
ROUNDS, RATE, PAIRS = 150, 0.1, 6
ENOUGH = 0.3  # score from which a text counts as good

CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".,;:", b"!?", b"#*$%&|<>", bytes(range(128, 256)))
BELONGS = np.array([[b in c for b in range(256)] for c in CLASSES], float)
NAMES = ("words", "word_length", "distinct", "commonest", "doubled", "line_words", "repeated_lines",
         "capitals", "small", "digits", "stops", "shouts", "symbols", "beyond_ascii")


def features(text: bytes) -> np.ndarray:
    """The numbers in ``NAMES``, as shares where they are counts of words, lines or bytes."""
    words = text.split()
    if not words:
        return np.zeros(len(NAMES))
    n, lines, counts = len(words), text.split(b"\n"), Counter(words)
    doubled = sum(a == b for a, b in zip(words, words[1:]))
    kinds = BELONGS @ np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(text)
    own = (np.log(n), len(text) / n, len(counts) / n**0.8, max(counts.values()) / n, doubled / n, n / len(lines), 1 - len(set(lines)) / len(lines))
    return np.concatenate([own, kinds])


def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"], "features": [features(t or b"") for t in batch["text"]]})


@dataclass
class Model:
    """Bin edges and table of each feature, pairs of features with their tables, and the log-odds to start from."""

    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]
    base: float

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, column, side="right") for e, column in zip(self.edges, x.T)])

    def score(self, x: np.ndarray) -> np.ndarray:
        bins = self.bins(x)
        odds = self.base + sum(table[b] for table, b in zip(self.tables, bins))
        for (i, j), table in self.pairs.items():
            odds = odds + table[bins[i] * COARSE // BINS, bins[j] * COARSE // BINS]
        return 1 / (1 + np.exp(-odds))


def leaf(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g / (h + 1)


def tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """Step for each bin from its summed gradient and curvature: constant on up to 2^depth runs of bins."""
    if depth and len(g) > 1:
        left_g, left_h = g.cumsum()[:-1], h.cumsum()[:-1]
        gain = left_g**2 / (left_h + 1) + (g.sum() - left_g) ** 2 / (h.sum() - left_h + 1)
        cut = int(gain.argmax()) + 1
        return np.concatenate([tree(g[:cut], h[:cut], depth - 1), tree(g[cut:], h[cut:], depth - 1)])
    return np.full(len(g), leaf(g.sum(), h.sum()))


def quarters(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and steps of the best cut of a table into four quarters."""
    best = (-1.0, np.zeros_like(g))
    for a in range(1, len(g)):
        for b in range(1, len(g)):
            cells = [(s, t) for s in (slice(a), slice(a, None)) for t in (slice(b), slice(b, None))]
            sums = [(g[c].sum(), h[c].sum()) for c in cells]
            gain = sum(x * x / (y + 1) for x, y in sums)
            if gain > best[0]:
                step = np.zeros_like(g)
                for c, (x, y) in zip(cells, sums):
                    step[c] = leaf(x, y)
                best = (gain, step)
    return best


def fit(x: np.ndarray, y: np.ndarray) -> Model:
    """Learn the tables: first of single features in turn, then of the pairs that explain most of the rest."""
    if not len(y):
        return Model([np.empty(0)] * len(NAMES), [np.zeros(1)] * len(NAMES), {}, 0.0)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    share = (y.sum() + 1) / (len(y) + 2)
    model = Model(edges, [np.zeros(BINS) for _ in edges], {}, float(np.log(share / (1 - share))))
    bins, odds = model.bins(x), np.full(len(y), model.base)

    def summed(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-odds))
        return np.bincount(at, y - p, size), np.bincount(at, p * (1 - p), size)

    for _ in range(ROUNDS):
        for table, b in zip(model.tables, bins):
            step = RATE * tree(*summed(b, BINS))
            table += step
            odds += step[b]
    coarse = bins * COARSE // BINS
    cell = {(i, j): coarse[i] * COARSE + coarse[j] for i, j in combinations(range(len(edges)), 2)}
    square = lambda pair: quarters(*(s.reshape(COARSE, COARSE) for s in summed(cell[pair], COARSE**2)))
    for pair in sorted(cell, key=lambda p: -square(p)[0])[:PAIRS]:
        model.pairs[pair] = np.zeros((COARSE, COARSE))
    for _ in range(ROUNDS // 10):
        for pair, table in model.pairs.items():
            step = RATE * square(pair)[1]
            table += step
            odds += step.ravel()[cell[pair]]
    return model


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` for each document; ``labels`` has ``doc_id`` and ``quality`` to learn from."""
    own = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    kind = dict(own.dtypes)["doc_id"]
    measured = own.mapInPandas(measure, f"doc_id {kind}, features array<double>").transform(saved)
    sample = bounded_sample(labels.filter("quality IS NOT NULL").select("doc_id", "quality"), "quality", SAMPLE)
    rows = measured.join(sample, "doc_id").select("features", "quality").toPandas()
    model = fit(np.array(rows["features"].tolist()).reshape(-1, len(NAMES)), rows["quality"].to_numpy(float))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            score = model.score(np.array(b["features"].tolist()).reshape(-1, len(NAMES)))
            yield pd.DataFrame({"doc_id": b["doc_id"], "score": score, "predicted": (score >= ENOUGH).astype(int)})

    return measured.mapInPandas(scored, f"doc_id {kind}, score double, predicted int")
