"""Collocations against a plain count of all phrases, on texts made up for the tests."""

import random
import re
from collections import Counter

import pytest

from stockwise.llm import phrases

WORDS = re.compile(r"[^\x20\x09]+")


def plain_counts(rows):
    """Words and phrases of one to four words of each language."""
    n, f = Counter(), Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = WORDS.findall(piece)
            n[lang or "und"] += len(words)
            f.update((lang or "und", tuple(words[i : i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    return n, f


def plain_collocations(rows, least, most):
    n, f = plain_counts(rows)
    found = {}
    for (lang, p), a in f.items():
        if len(p) > 1 and a >= least:
            cuts = [(2000000 * a // (f[lang, p[:k]] + f[lang, p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            found[lang, p] = (a, f[lang, p[:k]], f[lang, p[k:]], n[lang], score)
    inside = {(lang, p[i : i + k]) for (lang, p), (a, *_) in found.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
              if 100 * a >= 80 * f[lang, p[i : i + k]]}
    out = []
    for lang in n:
        mine = [(-v[4], -v[0], " ".join(p).encode(), v) for (x, p), v in found.items() if x == lang and (x, p) not in inside]
        out += [(lang, i + 1, p.decode(), *v) for i, (_, _, p, v) in enumerate(sorted(mine)[:most])]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["the", "of", "New", "York", "é", "a", "\x00", "ß", "x y", "Zug", "the", "the"]
    rows = [("".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", ", ", "\n", "  "]) for _ in range(rng.randint(0, 60))), rng.choice(["en", "en", "de", None])) for _ in range(300)]
    rows += [("New York is the place to be.", "en")] * 40 + [("the " * 30_000, "en"), (None, "en"), ("", None), (" . ", "xx"), ("a\x0bb " * 50, "en")]
    return rows


@pytest.mark.parametrize("budget", [50, 1_000_000])
def test_collocations_equal_a_plain_count(spark, texts, budget):
    docs = spark.createDataFrame([(i, t, lang, 1) for i, (t, lang) in enumerate(texts)], "doc_id long, text string, lang string, rank int").repartition(40)
    got = phrases.collocations(docs, least=12, most=70, budget=budget)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == plain_collocations(texts, 12, 70)


def test_a_long_text_is_read_in_slices(monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK", 7)
    words, line = phrases.word_numbers([b"one Two, three four  five", b"six"])
    assert [words[i - 1] if i else None for i in line] == [b"one", b"two", None, b"three", b"four", b"five", None, b"six", None]


def test_an_empty_table_has_no_phrases(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert phrases.collocations(docs).collect() == []
