"""Allow or block URLs: by rules on host and path, and by a learned model where no rule fits.

The model is a logistic regression on hashed character n-grams of host and path.
It is trained from a small table of labelled URLs; ``EXAMPLES`` is the table used
when none is given.

Null URLs and those without ``://`` have an empty host and path; they fit no rule
and the model sees no n-gram, so its intercept decides. Repeated rows get equal
verdicts.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.llm.text import ascii_lower

GRAMS = (3, 4, 5)
BLOCK = 0.6  # score from which a URL is blocked
FEATURES = 1 << 18

# Made-up URLs of sites that a text corpus wants (0) or not (1).
EXAMPLES = [
    (f"https://{host}/{path}", label)
    for label, hosts in (
        (1, ("casino-royal.test", "online-casino.test", "win-casino-bonus.test", "bet-now.test", "sports-bets.test", "free-bets-today.test",
             "cheap-meds.test", "pills-online.test", "buy-cheap-pills.test", "adult-video.test", "adult-cams.test", "xxx-adult.test",
             "ads-server.test", "track-ads.test", "click-track.test", "spam-links.test", "link-farm.test", "seo-spam-farm.test",
             "free-win-prize.test", "poker-slots-win.test")),
        (0, ("news.daily-post.test", "www.library.test", "blog.gardening.test", "docs.python-guide.test", "en.encyclopedia.test", "www.university.test",
             "weather.today.test", "recipes.kitchen.test", "www.museum.test", "forum.cycling.test", "history.archive.test", "www.city-council.test",
             "science.journal.test", "blog.travel-notes.test", "www.hospital.test", "books.review.test", "m.localnews.test", "www.therapist.test",
             "music.school.test", "nation.theatre.test")),
    )
    for host in hosts
    for path in ("", "en/12", "de/page/7.html", "fr/431")
]


def parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both empty if it has no ``://``."""
    pick = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return ascii_lower(pick(1)), pick(2)


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null. A rule is a host and the start of a path, and holds for subdomains too."""
    rule = F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, rest = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        rule = F.when(fits, text).otherwise(rule)
    return rule


def features(host: str, path: str) -> np.ndarray:
    """Buckets of the distinct n-grams of host and path, told apart by a prefix."""
    grams = set()
    for kind, text in ((b"h", host), (b"p", path)):
        if text:
            raw = b"^" + text.encode() + b"$"
            grams.update(kind + raw[i : i + n] for n in GRAMS for i in range(len(raw) - n + 1))
    return np.array(sorted({crc32(g) % FEATURES for g in grams}), dtype=np.int64)


def train(examples: list[tuple[str, str, int]], rounds: int = 300, rate: float = 0.5, shrink: float = 1e-3) -> np.ndarray:
    """Weights of the features and, last, the intercept, by gradient descent on ``(host, path, blocked)`` rows."""
    rows = [features(host, path) for host, path, _ in examples]
    flat, owner = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    value = np.repeat([1 / max(1, len(r)) ** 0.5 for r in rows], [len(r) for r in rows])
    label, w = np.array([y for *_, y in examples], float), np.zeros(FEATURES + 1)
    for _ in range(rounds):
        odds = np.bincount(owner, w[flat] * value, len(rows)) + w[-1]
        error = label - 1 / (1 + np.exp(-odds))
        w[:-1] += rate * (np.bincount(flat, error[owner] * value, FEATURES) - shrink * w[:-1])
        w[-1] += rate * error.mean()
    return w


def judge_urls(pages: DataFrame, rules: dict[str, str], labelled: DataFrame | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the model's ``score`` (1: block).

    ``rules`` gives a verdict to rules like ``example.com/en/``. ``labelled`` has
    columns ``url`` and ``blocked``; it is small and is learned from on the driver.
    """
    if labelled is None:
        labelled = pages.sparkSession.createDataFrame(EXAMPLES, "url string, blocked int")
    host, path = parts(F.col("url"))
    weights = train([tuple(r) for r in labelled.select(host, path, "blocked").collect()])

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            odds = [weights[f].sum() / max(1, len(f)) ** 0.5 + weights[-1] for f in map(features, b["host"], b["path"])]
            yield b.assign(score=1 / (1 + np.exp(-np.array(odds, float))))

    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    split = split.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    kind = dict(split.dtypes)["page_id"]
    judged = split.mapInPandas(scored, f"page_id {kind}, host string, path string, rule string, score double")
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, verdict).otherwise(by_rule)
    by_model = F.when(F.col("score") >= BLOCK, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_model).alias("verdict"), "score")
