"""The learned models: gradients, exact counts and held-out accuracy, on texts made up for the tests."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockwise.llm import language_id, language_model, quality_model
from test_filters import prose


def test_backpropagation_gives_the_slope_of_the_loss():
    rng = np.random.default_rng(1)
    w = {k: v.astype(float) for k, v in language_id.start(rng, 3).items()}
    x, y, live = rng.integers(0, 256, (5, 7)).astype(np.uint8), np.array([0, 1, 2, 1, 0]), np.ones((5, 7))
    live[2, 4:] = 0
    loss = lambda: -(np.log(language_id.probabilities(x, live, w)[:, np.arange(5), y]) * live.T).sum() / live.sum()
    for k, slope in language_id.gradient(x, live, y, w).items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        old, ends = w[k][at], []
        for step in (0.01, -0.01):
            w[k][at] = old + step
            ends.append(loss())
        w[k][at] = old
        assert slope[at] == pytest.approx((ends[0] - ends[1]) / 0.02, rel=1e-3)


def test_languages_of_held_out_texts(spark):
    sounds = {"aa": ["ka", "to", "mi", "ra"], "bb": ["schl", "ung", "öt", "en"], "cc": ["ción", "el", "ña", "os"]}
    rng = random.Random(1)
    say = lambda lang, n: " ".join("".join(rng.choices(sounds[lang], k=rng.randint(1, 3))) for _ in range(n))
    rows = [(i, say(lang, 5 + i % 60), lang) for i, lang in enumerate(list(sounds) * 80)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 34 !", "bb"), (902, "", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language_id.identify(docs, docs.where("doc_id < 120")).collect()}
    assert len(got) == 243
    assert np.mean([got[i].lang_pred == lang for i, _, lang in rows[120:]]) > 0.97
    assert {got[i].lang_pred for i in (900, 901, 902)} == {"und"} and all(0 <= r.score <= 1 for r in got.values())


def test_quality_of_held_out_texts(documents):
    texts = {i: prose(i, 60) if i % 3 else " ".join(prose(i, 6).split() * 10) for i in range(400)}
    docs = documents(texts | {900: None, 901: ""})
    labels = docs.where("doc_id < 200").select("doc_id", F.when(F.col("doc_id") % 3 > 0, 1).otherwise(0).alias("quality"))
    got = {r.doc_id: r for r in quality_model.score_quality(docs, labels).collect()}
    assert len(got) == 402 and all(0 <= r.score <= 1 for r in got.values())
    assert np.mean([got[i].predicted == (i % 3 > 0) for i in range(200, 400)]) > 0.98
    assert {r.score for r in quality_model.score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_text_scores(documents):
    rng = random.Random(2)
    common = [["the", "and", "of"], ["der", "und", "ein"]]

    def text(kind):
        return " ".join(rng.choice(common[kind]) if rng.random() < 0.5 else f"{'xy'[kind]}{rng.randint(0, 300)}" for _ in range(80))

    texts = {i: text(i % 2) for i in range(1500)} | {9000: None, 9001: "", 9002: "NEW words ÄÖ"}
    rows = language_model.score_texts(documents(texts), F.col("doc_id") % 5 > 0).collect()
    words = {i: [*(t or "").encode().lower().split(), b""] for i, t in texts.items()}
    seen = Counter(w for i in texts if i % 5 for w in words[i])
    n, v = sum(seen.values()), len(seen)
    assert len(rows) == len(texts)
    for r in rows:
        own = words[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in seen for w in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in own))
    held = [r for r in rows if r.doc_id % 5 == 0 and r.doc_id < 1500]
    # Words before tell which half of the vocabulary follows: the model must gain from them.
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.1 * sum(r.n_tokens for r in held)
