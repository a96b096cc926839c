"""Quality rules, decontamination, pseudonyms and URL verdicts, on texts made up for the tests."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stockwise.llm import decontamination, pseudonyms, quality_rules, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n)]
    return " ".join(w + "." * (i % 9 == 8) for i, w in enumerate(words))


def counted(text):
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    seen = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    again = {k for i in range(len(words) - 4) if seen[tuple(words[i : i + 5])] > 1 for k in range(i, i + 5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)


def test_counts_equal_a_plain_count(documents):
    rng = random.Random(5)
    texts = {i: "".join(rng.choice("ab é#|\n\t ") for _ in range(rng.randint(0, 400))) for i in range(40)}
    texts |= {100: None, 101: "", 102: " \n ", 103: "a b c d e a b c d e", 104: "x " * 30_000}
    rows = quality_rules.judge_quality(documents(texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counted(texts[r.doc_id]), r.doc_id


def test_junk_is_rejected_and_prose_kept(documents):
    good = {i: prose(i, 80) for i in range(200)}
    junk = {1000 + i: " ".join(w + "%%%" for w in prose(i, 80).split()) for i in range(15)}
    junk |= {2000 + i: " ".join(w.upper() + "!!" for w in prose(i, 80).split()) for i in range(15)}
    junk |= {3000: None, 3001: "too short"}
    docs = documents(good | junk).withColumns({"kept": F.lit(1), "n_words": F.lit(1), "row": F.lit(1)})
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(good)


def test_benchmark_passages_are_found_as_by_brute_force(spark, documents):
    items = {"7": prose(1, 30), "12": prose(2, 20), "3": "Alpha, beta!", "4": None, "5": "...", "9": prose(1, 30)}
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    texts = {1: prose(9, 50), 2: prose(8, 30) + " " + prose(1, 30).upper() + " x", 3: "so alpha beta then", 4: None, 5: "",
             6: prose(2, 20).rsplit(" ", 8)[0], 7: prose(7, 2000) + " alpha (beta) " + prose(6, 9)}
    plain = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    got = {r.doc_id: r for r in decontamination.hits(documents(texts), benchmark).collect()}
    assert len(got) == len(texts)
    for i, text in texts.items():
        words, hit, found = plain(text), set(), set()
        for item, passage in items.items():
            w = plain(passage)
            n = min(13, len(w))
            runs = {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} if n else set()
            for k in range(len(words) - n + 1):
                if tuple(words[k : k + n]) in runs:
                    hit.update(range(k, k + n))
                    found.add(item)
        r = got[i]
        assert (r.n_words, r.n_hit, r["items"]) == (len(words), len(hit), sorted(found)), i
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))
    left = decontamination.remove_contaminated(documents(texts), benchmark)
    assert {r.doc_id for r in left.collect()} == {i for i, r in got.items() if not r.contaminated}
    assert decontamination.hits(documents(texts), benchmark.limit(0)).where("contaminated").isEmpty()


@pytest.mark.parametrize("in_memory", [decontamination.IN_MEMORY, 0])
def test_runs_with_equal_hashes_but_other_words_are_no_hits(spark, documents, monkeypatch, in_memory):
    monkeypatch.setattr(decontamination, "IN_MEMORY", in_memory)
    monkeypatch.setattr(decontamination, "word_hashes", lambda words: F.transform(words, lambda w: F.xxhash64(F.length(w))))
    benchmark = spark.createDataFrame([("1", "red fox"), ("2", prose(1, 15))], "item_id string, text string")
    got = {r.doc_id: r for r in decontamination.hits(documents({1: "a big dog", 2: "a Red fox", 3: prose(1, 14), 4: None}), benchmark).collect()}
    assert {i: (r.n_words, r.n_hit, r["items"]) for i, r in got.items()} == {
        1: (3, 0, []), 2: (3, 2, ["1"]), 3: (14, 14, ["2"]), 4: (0, 0, [])
    }


def luhn(digits):
    twice = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in twice) % 10 == 0


def test_pseudonyms_keep_format_and_links(documents):
    # All values are made up for the test.
    texts = {
        1: "card 4539 1488 0343 6467, call +1 (212) 555-0147", 2: "again 4539148803436467.", 3: "not a card: 4539148803436468",
        4: "from 10.20.30.40 or 300.1.1.1", 5: "born 1990-02-28, not 1990-02-30", 6: "write to jo.doe@mail.test!", 7: None, 8: "", 9: "plain",
    }
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(documents(texts), "key").collect()}
    card = re.search(r"card (\d{4} \d{4} \d{4} \d{4}), call \+1 \((\d{3})\) \d{3}-\d{4}$", got[1].text)
    assert card and luhn(card[1].replace(" ", "")) and card[1] != "4539 1488 0343 6467"
    assert got[2].text == f"again {card[1].replace(' ', '')}."
    assert [got[i].text for i in (3, 7, 8, 9)] == [texts[i] for i in (3, 7, 8, 9)]
    assert got[4].text.endswith(" or 300.1.1.1") and "10.20.30.40" not in got[4].text
    assert re.fullmatch(r"born \d{4}-\d{2}-\d{2}, not 1990-02-30", got[5].text) and "1990-02-28" not in got[5].text
    assert re.fullmatch(r"write to [a-p]+@mail\.test!", got[6].text)
    assert {i: r.n_replaced for i, r in got.items()} == {1: 2, 2: 1, 3: 0, 4: 1, 5: 1, 6: 1, 7: 0, 8: 0, 9: 0}


def test_cards_beside_other_numbers_are_replaced(documents):
    # All values are made up for the test.
    card, other = "4111 1111 1111 1111", "4539148803436467"
    texts = {0: card, 1: f"{card} 123", 2: f"{card} 12/27", 3: f"12 {card.replace(' ', '')}", 4: f"77 1234 {card}-9", 5: f"{card} {other}",
             6: f"{card} 1990-02-28", 7: "1 2 3 4 5 6 7 8 9 " * 2000, 8: other,
             9: f"pay {card.replace(' ', '.')}.", 10: "4111.1111.1111.1112"}
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(documents(texts), "key").collect()}
    new, new_other = got[0].text, got[8].text
    assert luhn(new.replace(" ", "")) and new != card
    assert [got[i].text for i in range(1, 6)] == [f"{new} 123", f"{new} 12/27", f"12 {new.replace(' ', '')}", f"77 1234 {new}-9", f"{new} {new_other}"]
    assert got[6].text.startswith(f"{new} ") and "1990-02-28" not in got[6].text and got[7].text == texts[7]
    assert got[9].text == f"pay {new.replace(' ', '.')}." and got[10].text == texts[10]
    assert [got[i].n_replaced for i in range(10)] == [1, 1, 1, 1, 1, 2, 2, 0, 1, 1]


@pytest.fixture(scope="module")
def renewed(documents):
    """Replaces the values in each of some texts."""
    def run(texts: list[str]) -> dict[str, str]:
        rows = pseudonyms.pseudonymise(documents(dict(enumerate(texts))), "key").collect()
        return {texts[r.doc_id]: r.text for r in rows}

    return run


def test_phones_of_many_layouts_are_replaced(renewed):
    # All numbers are made up for the test.
    phones = ["(555) 123-4567", "555-123-4567", "555.123.4567", "1-555-123-4567", "+44 20 7946 0958", "+49 30 1234567", "+33 1 23 45 67 89",
              "+442079460958", "+44 (0)20 7946 0958", "030 1234567", "(030) 1234567", "020 7946 0958", "01 23 45 67 89", "0171/1234567"]
    got = renewed([f"call {p}, or {p}." for p in phones])
    shape = lambda text: re.sub(r"\d", "0", text)
    for phone, (old, new) in zip(phones, got.items()):
        assert phone not in new and shape(new) == shape(old), old
    assert got["call +49 30 1234567, or +49 30 1234567."].startswith("call +49 ")
    both = renewed(["(555) 123-4567", "+1 555 123 4567", "4111 1111 1111 1111 555-123-4567"])
    digits = [re.sub(r"\D", "", new)[-10:] for new in both.values()]
    assert len(set(digits)) == 1 and not both["4111 1111 1111 1111 555-123-4567"].startswith("4111 1111 1111 1111")
    others = ["0-306-40615-2", "version 1.2.3", "1,000 2,000", "0.123 4567 891", "5551234567", "pages 12-14, 100-200"]
    assert all(old == new for old, new in renewed(others).items())


def test_dates_of_many_orders_are_replaced(renewed):
    dates = ["31.12.2024", "12/31/2024", "31/12/2024", "31-12-2024", "1.2.2024", "2024/12/31", "2024-12-31", "12.31.2024"]
    got = renewed(dates)
    assert all(old != new for old, new in got.items())
    year_last = {old: [int(x) for x in re.fullmatch(r"(\d+)[./-](\d+)[./-]\d{4}", new).groups()] for old, new in got.items() if old[:4] != "2024"}
    for old, (first, second) in year_last.items():
        assert (first if old[:3] in ("12/", "12.") else second) <= 12, old
    assert year_last["31/12/2024"][0] > 12 and year_last["12.31.2024"][1] > 12
    assert got["2024/12/31"] == got["2024-12-31"].replace("-", "/")
    assert all(old == new for old, new in renewed(["32.12.2024", "13/13/2024", "30.02.2024", "1/2"]).items())
    year = [f"{a:02d}/{b:02d}/2024" for a in range(1, 32) for b in range(1, 32)]
    assert len(set(renewed(year).values())) == len(year)


def test_digit_pseudonyms_are_a_permutation(spark):
    every = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("d"))
    new = every.select(pseudonyms.permuted_digits(F.col("d"), F.lit("key")).alias("n")).distinct().collect()
    assert sorted(r.n for r in new) == [f"{i:03d}" for i in range(1000)]


RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/fr/": "block"}


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("https://WWW.Example.com/en/1?x=/fr/", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
    ("http://m.example.com/en/2#top", "m.example.com", "/en/2", "example.com/en/", "block"),
    ("http://notexample.com/en/2", "notexample.com", "/en/2", "com/", "allow"),
    ("http://a.net/fr/x", "a.net", "/fr/x", "net/fr/", "block"),
    ("http://example.com", "example.com", "", None, None),
    ("no address", "", "", None, None),
    (None, "", "", None, None),
])
def test_the_longest_fitting_rule_decides(spark, url, host, path, rule, verdict):
    got = url_filter.judge_urls(spark.createDataFrame([(1, url)], "page_id long, url string"), RULES).first()
    assert (got.host, got.path, got.rule) == (host, path, rule)
    assert got.verdict == verdict if verdict else got.verdict in ("allow", "block")


def test_the_url_model_tells_sites_that_it_has_not_seen(spark):
    urls = {"https://casino-slots.test/en/3": "block", "https://cheap-pills-now.test/": "block", "https://spam-links-farm.test/x": "block",
            "https://www.public-library.test/en/3": "allow", "https://docs.history-journal.test/a": "allow"}
    got = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), {}).collect()
    assert {list(urls)[r.page_id]: r.verdict for r in got} == urls


def test_the_key_is_in_no_plan(documents):
    new = pseudonyms.pseudonymise(documents({1: "write to ann@example.org"}), "Made-up-key-7")
    assert "Made-up-key-7" not in new._jdf.queryExecution().toString()
    other = pseudonyms.pseudonymise(documents({1: "write to ann@example.org"}), "another")
    assert new.first().text != other.first().text != "write to ann@example.org"
