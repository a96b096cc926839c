"""Tell the language of texts with a recurrent network that reads their bytes in both directions.

A text is cut into segments of 96 bytes. Two gated recurrent networks read each
segment, one from either end; at every byte their states together give
probabilities of the languages. Their mean over all bytes of the text decides.
The whole text is read. The network is trained on the driver by backpropagation
through time, on a bounded sample of segments of labelled texts.

Null texts and those without a letter are ``und``, with score 0. So is every text
when there is nothing to learn from. Repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.llm.samples import bounded_sample

SAMPLE = 2_000  # texts of each language that the network is trained on
SEGMENT, HIDDEN = 96, 8
STEPS, BATCH, RATE = 250, 256, 0.02
AT_ONCE = 4096  # segments read side by side
UNKNOWN = "und"

Weights = dict[str, np.ndarray]


def segments(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``SEGMENT`` bytes, how many of them are text, and the text that each row belongs to."""
    rows = np.array([-(-len(t) // SEGMENT) for t in texts])
    padded = b"".join(t.ljust(n * SEGMENT, b"\0") for t, n in zip(texts, rows))
    owner = np.repeat(np.arange(len(texts)), rows)
    length = np.full(len(owner), SEGMENT)
    length[rows.cumsum() - 1] = [len(t) - (n - 1) * SEGMENT for t, n in zip(texts, rows)]
    return np.frombuffer(padded, np.uint8).reshape(-1, SEGMENT), length, owner


def start(rng: np.random.Generator, languages: int) -> Weights:
    """Random weights: ``f`` reads forwards, ``b`` backwards; the output layer sees both states."""
    w = {f"{d}_in": rng.normal(0, 0.3, (256, 3 * HIDDEN)) for d in "fb"}
    w |= {f"{d}_state": rng.normal(0, 0.3, (HIDDEN, 3 * HIDDEN)) for d in "fb"}
    w |= {f"{d}_out": rng.normal(0, 0.3, (HIDDEN, languages)) for d in "fb"} | {"out": np.zeros(languages)}
    return {k: v.astype(np.float32) for k, v in w.items()}


def read(x: np.ndarray, live: np.ndarray, w: Weights, d: str) -> Iterator[tuple[int, np.ndarray, tuple]]:
    """Position, state and gates after each byte, in reading order. Bytes that aren't ``live`` leave the state at zero."""
    h = np.zeros((len(x), HIDDEN), np.float32)
    for t in range(x.shape[1])[:: 1 if d == "f" else -1]:
        a, s = w[f"{d}_in"][x[:, t]], h @ w[f"{d}_state"]
        gates = 0.5 + 0.5 * np.tanh(0.5 * (a[:, : 2 * HIDDEN] + s[:, : 2 * HIDDEN]))
        keep, reset, inner = gates[:, :HIDDEN], gates[:, HIDDEN:], s[:, 2 * HIDDEN :]
        new = np.tanh(a[:, 2 * HIDDEN :] + reset * inner)
        before, h = h, (new + keep * (h - new)) * live[:, t, None]
        yield t, h, (before, keep, reset, inner, new)


def probabilities(x: np.ndarray, live: np.ndarray, w: Weights) -> np.ndarray:
    """Of each language, at each position of each segment."""
    odds = np.empty((x.shape[1], len(x), len(w["out"])), np.float32)
    for t, h, _ in read(x, live, w, "f"):
        odds[t] = h @ w["f_out"] + w["out"]
    for t, h, _ in read(x, live, w, "b"):
        odds[t] += h @ w["b_out"]
    np.exp(odds - odds.max(axis=2, keepdims=True), out=odds)
    return odds / odds.sum(axis=2, keepdims=True)


def gradient(x: np.ndarray, live: np.ndarray, y: np.ndarray, w: Weights) -> Weights:
    """Gradient of the mean cross-entropy over all positions, by backpropagation through time."""
    steps = {d: list(read(x, live, w, d)) for d in "fb"}
    wrong = probabilities(x, live, w)
    wrong[:, np.arange(len(y)), y] -= 1
    wrong *= live.T[:, :, None] / live.sum()
    g = {k: np.zeros_like(v) for k, v in w.items()}
    g["out"] = wrong.sum(axis=(0, 1))
    for d in "fb":
        carried = np.zeros((len(x), HIDDEN), np.float32)
        for t, h, (before, keep, reset, inner, new) in reversed(steps[d]):
            g[f"{d}_out"] += h.T @ wrong[t]
            dh = (carried + wrong[t] @ w[f"{d}_out"].T) * live[:, t, None]
            d_new = dh * (1 - keep) * (1 - new**2)
            d_keep = dh * (before - new) * keep * (1 - keep)
            d_reset = d_new * inner * reset * (1 - reset)
            to_state = np.hstack([d_keep, d_reset, d_new * reset])
            g[f"{d}_state"] += before.T @ to_state
            np.add.at(g[f"{d}_in"], x[:, t], np.hstack([d_keep, d_reset, d_new]))
            carried = dh * keep + to_state @ w[f"{d}_state"].T
    return g


def alive(length: np.ndarray) -> np.ndarray:
    return (np.arange(SEGMENT) < length[:, None]).astype(np.float32)


def train(texts: list[bytes], labels: np.ndarray, languages: int) -> Weights:
    """Fit the network to segments drawn from the texts, with Adam."""
    rng = np.random.default_rng(0)
    x, length, owner = segments(texts)
    w = start(rng, languages)
    mean, spread = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    by_language = [np.flatnonzero(labels[owner] == k) for k in range(languages)]
    for step in range(1, STEPS + 1):
        rows = np.concatenate([rng.choice(r, BATCH // languages + 1) for r in by_language])
        g = gradient(x[rows], alive(length[rows]), labels[owner[rows]], w)
        for k in w:
            mean[k] = 0.9 * mean[k] + 0.1 * g[k]
            spread[k] = 0.99 * spread[k] + 0.01 * g[k] ** 2
            w[k] -= RATE * (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-8)
    return w


def pooled(texts: list[bytes], w: Weights) -> np.ndarray:
    """Mean probability of each language over all bytes of each text."""
    x, length, owner = segments(texts)
    out = np.zeros((len(texts), len(w["out"])))
    for at in range(0, len(x), AT_ONCE):
        part = slice(at, at + AT_ONCE)
        live = alive(length[part])
        np.add.at(out, owner[part], (probabilities(x[part], live, w) * live.T[:, :, None]).sum(axis=0))
    return out / np.array([[len(t)] for t in texts])


def identify(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for each document; ``labelled`` has ``doc_id``, ``text`` and ``lang`` to learn from."""
    known = bounded_sample(labelled.select("doc_id", "text", "lang").filter("lang IS NOT NULL AND length(text) > 0"), "lang", SAMPLE)
    # A stretch of each sampled text, from a place that depends on its id.
    place = 1 + F.pmod(F.hash("doc_id"), F.greatest(F.length("text") - 4 * SEGMENT, F.lit(1)))
    sample = known.select("lang", F.substring("text", place, F.lit(4 * SEGMENT)).cast("binary").alias("text")).toPandas()
    names = sorted(sample["lang"].unique())
    weights = train(list(sample["text"].map(bytes)), np.searchsorted(names, sample["lang"]), len(names)) if names else None

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                b = batch.iloc[at : at + 500]
                out = pd.DataFrame({"doc_id": b["doc_id"], "lang_pred": UNKNOWN, "score": 0.0})
                real = b["text"].notna().to_numpy()
                if real.any() and weights is not None:
                    p = pooled(list(b["text"][real]), weights)
                    out.loc[real, "lang_pred"] = np.array(names, dtype=object)[p.argmax(axis=1)]
                    out.loc[real, "score"] = p.max(axis=1).clip(0, 1)
                yield out

    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.col("text").cast("binary"))
    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", lettered.alias("text")).mapInPandas(judged, f"doc_id {kind}, lang_pred string, score double")
