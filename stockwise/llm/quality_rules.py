"""Keep or reject documents by weak supervision over simple quality rules.

Each rule votes accept or reject, or abstains. How far each rule can be
trusted is not set by hand: expectation-maximisation over the counts of vote
patterns estimates it, together with the share of good documents. A document
is kept when its votes make "good" likelier than not, so one mild complaint
does not reject a document that all other rules accept.

Two checks come first and always reject: fewer than ten words, and more than a
fifth of the words in repeated five-word windows.

Null and empty texts have no words and are rejected. Repeated rows are judged
one by one and alike; an empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.llm.storage import saved
from stockwise.llm.text import count_of, let, total, words

WINDOW = 5
ROUNDS = 50
SYMBOLS = "[^#*$%&|<>]"
PLAIN = r"^\p{L}+[.,;:!?]?$"  # letters and at most one mark
NOT_CAPITAL = r"[^\p{Lu}]"

# Rule: (rejects when, accepts when). Between the two it abstains. A rule against one
# kind of junk never accepts: that a text has no stray symbols doesn't make it good.
RULES = {
    "length": ("n_words < 10", "n_words >= 50"),
    "variety": ("n_distinct * n_distinct < 4 * n_words", "n_distinct * n_distinct >= 12 * n_words"),
    "plain_words": ("10 * n_plain < 6 * n_words", "10 * n_plain >= 8 * n_words"),
    "repeated_words": ("10 * n_repeat_words > n_words", "false"),
    "repeated_lines": ("2 * n_dup_lines > n_lines", "false"),
    "word_length": ("word_chars < 2 * n_words OR word_chars > 15 * n_words", "false"),
    "symbols": ("10 * n_symbols > n_words", "false"),
    "capitals": ("10 * n_capitals > 4 * word_chars", "false"),
}
# Before any document is seen: share of good documents, how often a rule accepts or
# rejects a good one and a bad one, and how many documents this belief is worth.
GOOD, ACCEPTS, REJECTS, BELIEF = 0.8, (0.8, 0.6), (0.005, 0.2), 10.0


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """Words that lie in a window of ``window`` words found at least twice in the array.

    Windows are compared by a 64-bit hash; equal ones meet by sorting, so a
    long text costs n log n and no rows leave their document.
    """

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(p: Column) -> Column:
            again = F.filter(p, lambda x, i: (F.get(p, i - 1)["h"] == x["h"]) | (F.get(p, i + 1)["h"] == x["h"]))
            return F.sort_array(F.transform(again, lambda x: x["i"]))

        def length(s: Column) -> Column:
            return total(F.transform(s, lambda at, i: F.least(F.coalesce(F.get(s, i + 1) - at, F.lit(window)), F.lit(window)).cast("long")))

        return let(placed, lambda p: let(starts(p), length))

    every = F.transform(tokens, lambda w, i: F.xxhash64(w, *[F.get(tokens, i + k) for k in range(1, window)]))
    whole = F.slice(every, 1, F.greatest(F.size(tokens) - (window - 1), F.lit(0)))
    return let(whole, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(covered(h)))


def measures(text: Column) -> Column:
    """Struct of the counts that the rules look at."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^ \t-\r]"))

    def of(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            count_of(text, SYMBOLS).alias("n_symbols"),
            let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
            repeated_words(w).alias("n_repeat_words"),
            F.size(lines).cast("long").alias("n_lines"),
            count_of(text, NOT_CAPITAL).alias("n_capitals"),
            F.size(F.array_distinct(w)).cast("long").alias("n_distinct"),
            F.size(F.filter(w, lambda x: x.rlike(PLAIN))).cast("long").alias("n_plain"),
        )

    return let(words(text), of)


def votes() -> list[Column]:
    """One column a rule: 1 accepts, -1 rejects, 0 abstains."""
    return [F.expr(f"CASE WHEN {no} THEN -1 WHEN {yes} THEN 1 ELSE 0 END").alias(name) for name, (no, yes) in RULES.items()]


def failed() -> Column:
    """The two checks that reject whatever the rules say."""
    return F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")


def learn(patterns: list[tuple[tuple[int, ...], int]], rounds: int = ROUNDS) -> tuple[float, list[dict[int, float]]]:
    """Log-odds of a good document, and what each vote of each rule adds to them.

    ``patterns`` are vote patterns with their counts, at most 3^rules of them
    whatever the size of the corpus. An accept never counts against a document
    and a reject never for it: rules are taken to be no worse than chance.
    """
    share = GOOD
    start = {1: ACCEPTS, -1: REJECTS, 0: tuple(1 - a - r for a, r in zip(ACCEPTS, REJECTS))}
    rates = [start] * len(RULES)  # of each vote: how often it falls on good and on bad documents

    def weights() -> tuple[float, list[dict[int, float]]]:
        adds = [{v: math.log(good / bad) for v, (good, bad) in rate.items()} for rate in rates]
        return math.log(share / (1 - share)), [{1: max(0.0, a[1]), -1: min(0.0, a[-1]), 0: a[0]} for a in adds]

    for _ in range(rounds):
        base, adds = weights()
        good = bad = BELIEF
        seen = [{v: [BELIEF * x for x in pair] for v, pair in start.items()} for _ in RULES]
        for pattern, count in patterns:
            p = 1 / (1 + math.exp(-base - sum(add[v] for v, add in zip(pattern, adds))))
            good, bad = good + count * p, bad + count * (1 - p)
            for votes_seen, v in zip(seen, pattern):
                votes_seen[v][0] += count * p
                votes_seen[v][1] += count * (1 - p)
        share = good / (good + bad)
        rates = [{v: (g / good, b / bad) for v, (g, b) in votes_seen.items()} for votes_seen in seen]
    return weights()


def posterior(model: tuple[float, list[dict[int, float]]]) -> Column:
    """Probability that a document is good, from its vote columns."""
    base, adds = model
    odds = F.lit(base)
    for name, add in zip(RULES, adds):
        odds = odds + F.when(F.col(name) > 0, add[1]).when(F.col(name) < 0, add[-1]).otherwise(add[0])
    return 1 / (1 + F.exp(-odds))


def learn_from(voted: DataFrame) -> tuple[float, list[dict[int, float]]]:
    """Count the vote patterns of a table with vote columns and learn from them."""
    counted = voted.groupBy(*RULES).count().collect()
    return learn([(tuple(r)[:-1], r["count"]) for r in counted])


def judge_quality(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measures, ``base_failed``, ``kept``, ``quality`` and each rule's vote, one row a document.

    The texts are read once: the measures, some hundred bytes a document, are
    checkpointed before the votes are counted.
    """
    measured = docs.select("doc_id", measures(F.col("text")).alias("m")).select("doc_id", "m.*").transform(saved)
    voted = measured.select("*", failed().alias("base_failed"), *votes())
    return voted.withColumn("quality", posterior(learn_from(voted))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("quality") >= 0.5)).alias("kept"), "quality", *RULES,
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns.

    The rules are learned in a first pass over the texts. The second measures
    each text again rather than shuffling texts to join them with verdicts.
    Each row travels in a struct, so its columns may have any names.
    """
    measured = docs.select(F.struct("*").alias("row"), measures(F.col("text")).alias("m")).select("row", "m.*")
    voted = measured.select("row", failed().alias("base_failed"), *votes())
    good = posterior(learn_from(voted)) >= 0.5
    return voted.filter(~F.col("base_failed") & good).select("row.*")
