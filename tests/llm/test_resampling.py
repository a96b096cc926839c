"""Importance resampling against plain arithmetic, on texts made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from stockwise.llm import resampling

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def buckets(text):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [crc32(" ".join(words[i : i + k]).encode()) % 10000 for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def plain_rows(docs, target, percent, least):
    s, t = Counter(b for _, x in docs for b in buckets(x)[1]), Counter(b for x in target for b in buckets(x)[1])
    above, below = s.total() + 10000, t.total() + 10000
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * above / ((s[b] + 1) * below)))
    rows = {}
    for i, text in docs:
        words, found = buckets(text)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        rows[i] = [words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    fit = sorted((-r[3], i) for i, r in rows.items() if r[0] >= least)
    for rank, (_, i) in enumerate(fit[: percent * len(fit) // 100]):
        rows[i][4] = rank + 1
    return rows


def prose(rng, words, n):
    return "".join(rng.choice(words) + rng.choice([" ", " ", ", ", "\n"]) for _ in range(n))


@pytest.mark.parametrize("percent", [5, 40, 100])
def test_draws_equal_plain_arithmetic(spark, percent):
    rng = random.Random(4)
    words = ["the", "Of", "é", "größer", "x" * 45, "z" * 200, "42", "a_b", "Ωmega"] + [f"w{i}" for i in range(300)]
    docs = [(i, prose(rng, words, rng.choice([0, 3, 25, 60]))) for i in range(400)]
    docs += [(1000, None), (1001, ""), (1002, "long " * 20_000), (2**60 + 1, prose(rng, words, 50))]
    target = [prose(rng, words[:40], 50) for _ in range(20)] + [None, ""]
    rows = spark.createDataFrame([(*d, 7) for d in docs], "doc_id long, text string, rank int").repartition(4)
    got = resampling.resample(rows, spark.createDataFrame([(x,) for x in target], "text string"), percent).collect()
    assert len(got) == len(docs)
    assert {r.doc_id: [r.n_words, r.n_features, r.weight, r.score, r["rank"]] for r in got} == plain_rows(docs, target, percent, 20)


def test_the_bracket_is_widened_until_it_holds_the_cutoff(spark):
    rows = spark.createDataFrame([(i, i // 40) for i in range(2000)], "doc_id long, score long")
    plain = sorted(((i // 40, i) for i in range(2000)), key=lambda r: (-r[0], r[1]))
    for wanted in (1, 39, 40, 41, 1000, 2000):
        assert resampling.cutoff(rows, wanted, margin=1e-9) == plain[wanted - 1]
    assert resampling.cutoff(rows, 0) is None and resampling.cutoff(rows.limit(0), 1) is None


def test_repeated_rows_share_the_places_that_are_left(spark):
    docs = spark.createDataFrame([(1, "w " * 30)] * 10 + [(None, None)], "doc_id long, text string")
    got = resampling.resample(docs, docs.limit(0).select("text"), percent=30)
    assert sorted(r["rank"] for r in got.collect() if r["rank"]) == [1, 2, 3]
    assert got.count() == 11


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(docs, docs.select("text")).collect() == []
