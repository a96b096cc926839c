"""Replace personal values in texts by pseudonyms of the same format.

Card numbers, phone and social security numbers, IPv4 addresses and dates are
numbers within a format. A keyed Feistel network permutes them within it: a valid
card number becomes another valid one, a date another date. Equal values get
equal pseudonyms in all documents, different values different ones, and who
holds the key can undo them. E-mail names and long hexadecimal secrets get a keyed
hash of the same length instead.

Numbers are validated first: a row of digits that fails the card checksum or an
address with a part over 255 stays. A card number may stand beside other numbers,
such as its security code: if a row of digits isn't valid as a whole, the valid numbers
in it that start and end at its blanks or hyphens are replaced. With dots, it is found in
the groups in which cards are printed.

Phone numbers are found with a country code in any grouping, as area and number
like (555) 123-4567, and with a leading zero in two groups or more. Dates are
found as numbers with a four-digit year first or last. 03/04/2024 is read month
first, 03.04.2024 and 03-04-2024 day first, each the other way round if only that is a
date. National numbers without any mark, two-digit years and months in words can't
be told from other text and stay. Everything else in a text stays as it is.
A null text stays null. Repeated rows get equal results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.llm.text import let, total

ROUNDS = 8
FIRST_DAY, DAYS = "1900-01-01", (250, 292)  # 73,000 days, up to November 2099

EMAIL = r"(?<![\w.+-])[\w.+-]{1,64}+@[A-Za-z0-9-]{1,63}+(?:\.[A-Za-z0-9-]{1,63}+)+"
LONG_PHONE = r"(?<![\w+])\+\d{1,3}[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\d)"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)"
DATE = (
    r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])|(?<![\d./-])(?:\d{4}(?:/\d{2}/|\.\d{2}\.)\d{2}"
    r"|\d{1,2}(?:/\d{1,2}/|\.\d{1,2}\.|-\d{1,2}-)\d{4})(?!\d|[./-]\d)"
)
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
AREA_PHONE = r"(?<![\w+.-])(?:1[ .-])?(?:\([2-9]\d{2}\)[ .-]?|[2-9]\d{2}[ .-])\d{3}[ .-]\d{4}(?!\d|[.-]\d)"
ZERO_PHONE = r"(?<![\w+.,/-])(?=\(?0(?:[ ()/.-]{0,2}\d){8,11}(?![ /.-]?\d))(?:\(0\d{1,4}\) ?|0\d{1,4}[ /.-])\d{2,8}(?:[ .-]\d{2,5}){0,4}(?![ /.-]?\d)"
SECRET = r"(?<![0-9A-Za-z])(?=[0-9]*[A-Fa-f])[0-9A-Fa-f]{32,64}(?![0-9A-Za-z])"
OTHER = "|".join((DATE, SOCIAL, AREA_PHONE))  # may follow another number after a blank
WORLD_PHONE = rf"(?<![\w+])\+[1-9](?:(?:[ ./()-](?!{OTHER})){{0,3}}\d){{6,14}}(?!\d)"
COUNTRY = "^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|...)"  # its code, at the start of the digits
CARD = rf"(?<!\d)\d(?:(?:[ -](?!{OTHER}))?\d){{12,}}+"  # and the numbers beside it
DOTTED_CARD = r"(?<![\d.])\d{4}\.(?:\d{4}\.\d{4}\.\d{4}|\d{6}\.\d{5})(?!\d|\.\d)"
ANY = "|".join((EMAIL, LONG_PHONE, WORLD_PHONE, ADDRESS, DATE, SOCIAL, AREA_PHONE, ZERO_PHONE, SECRET, DOTTED_CARD, CARD))


def keyed_hex(key: Column, *parts: Column) -> Column:
    """256 keyed bits of some values, as hexadecimal text."""
    return F.sha2(F.concat_ws("|", key, *[p.cast("string") for p in parts]), 256)


def permuted(left: Column, right: Column, sizes: tuple[Column, Column], key: Column) -> Column:
    """``left`` and ``right``, numbers below ``sizes``, permuted as one number; a struct ``l``, ``r``."""

    def step(s: Column, i: Column) -> Column:
        def add(to: Column, other: Column, size: Column) -> Column:
            noise = F.conv(F.substring(keyed_hex(key, i, size, other), 1, 12), 16, 10).cast("long")
            return (to + noise % size) % size

        odd = i % 2 == 1
        return F.struct(F.when(odd, s["l"]).otherwise(add(s["l"], s["r"], sizes[0])).alias("l"),
                        F.when(odd, add(s["r"], s["l"], sizes[1])).otherwise(s["r"]).alias("r"))

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)


def permuted_digits(digits: Column, key: Column) -> Column:
    """Text of 2 to 18 digits, permuted among all texts of its length."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    sizes = tuple(F.pow(F.lit(10.0), n).cast("long") for n in (half, rest))
    number = permuted(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest), sizes, key)
    return let(number, lambda s: F.concat(F.lpad(s["l"].cast("string"), half, "0"), F.lpad(s["r"].cast("string"), rest, "0")))


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def refilled(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in turn by ``digits``."""
    mark = F.split(value, "")
    at = lambda i: F.length(digits_of(F.substring(value, F.lit(1), i + 1)))
    return F.array_join(F.transform(mark, lambda c, i: F.when(c.rlike(r"^\d$"), F.substring(digits, at(i), F.lit(1))).otherwise(c)), "")


def checksum(digits: Column) -> Column:
    """Luhn's sum of the digits; valid card numbers give a multiple of ten."""
    backwards = F.split(F.reverse(digits), "")

    def part(c: Column, i: Column) -> Column:
        d = c.cast("long") * (1 + i % 2)
        return F.when(d > 9, d - 9).otherwise(d)

    return total(F.transform(backwards, part))


def is_card(value: Column) -> Column:
    return let(digits_of(value), lambda d: F.when(F.length(d).between(13, 19), checksum(d) % 10 == 0).otherwise(False))


def new_card(value: Column, key: Column) -> Column:
    """A valid card number's pseudonym: the checksum digit follows from the others, which are permuted."""
    digits = digits_of(value)

    def checked(body: Column) -> Column:
        check = (10 - checksum(F.concat(body, F.lit("0"))) % 10) % 10
        return refilled(value, F.concat(body, check.cast("string")))

    return let(permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key), checked)


def new_cards(value: Column, key: Column) -> Column:
    """A row of numbers with its card numbers replaced, as a struct ``text``, ``n``.

    From left to right, the longest valid number that starts at a part of the row is
    taken. One of several parts has at least three digits in each, as cards
    are printed; else columns of small figures would be full of valid numbers.
    """

    def replaced(parts: Column) -> Column:
        def joined(i: Column, last: Column) -> Column:
            return F.array_join(F.slice(parts, i + 1, last - i + 1), "")

        def card_at(i: Column, last: Column) -> Column:
            printed = (i == last) | ~joined(i, last).rlike(r"(?<!\d)\d{1,2}(?!\d)")
            return F.when(printed, is_card(joined(i, last))).otherwise(False)

        def step(s: Column, i: Column) -> Column:
            ends = F.filter(F.sequence(i, F.least(i + 6, F.size(parts) - 1)), lambda last: card_at(i, last))

            def taken(last: Column) -> Column:
                number = joined(i, last)
                new = F.concat(new_card(F.rtrim(number, F.lit(" -")), key), F.regexp_extract(number, "[ -]?$", 0))
                found = F.struct(F.concat(s["text"], new).alias("text"), (s["n"] + 1).alias("n"), (last + 1).alias("next"))
                kept = F.struct(F.concat(s["text"], F.get(parts, i)).alias("text"), s["n"].alias("n"), s["next"].alias("next"))
                return F.when(last.isNotNull(), found).otherwise(kept)

            return F.when(i < s["next"], s).otherwise(let(F.array_max(ends), taken))

        start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("n"), F.lit(0).alias("next"))
        return F.aggregate(F.sequence(F.lit(0), F.size(parts) - 1), start, step, lambda s: F.struct(s["text"], s["n"]))

    whole = F.struct(new_card(value, key).alias("text"), F.lit(1).cast("long").alias("n"))
    return F.when(is_card(value), whole).otherwise(let(F.split(value, r"(?<=[ -])"), replaced))


def new_tail(value: Column, head: Column, key: Column) -> Column:
    """All digits after the first ``head`` permuted: the country of a phone number or the area of a social number stays."""
    digits = digits_of(value)
    tail = F.substring(digits, head + 1, F.length(digits) - head)
    return refilled(value, F.concat(F.substring(digits, F.lit(1), head), permuted_digits(tail, key)))


def new_address(value: Column, key: Column) -> Column:
    p = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))
    number = permuted(F.get(p, F.lit(0)) * 256 + F.get(p, F.lit(1)), F.get(p, F.lit(2)) * 256 + F.get(p, F.lit(3)), (F.lit(65536), F.lit(65536)), key)
    new = let(number, lambda s: F.concat_ws(".", *[x.cast("string") for n in (s["l"], s["r"]) for x in (F.shiftright(n, 8), n % 256)]))
    return F.when(F.array_max(p) <= 255, new).otherwise(value)


def new_date(value: Column, key: Column) -> Column:
    """Another date in the same order, with the same marks.

    Dates that can only be read in the less usual order have a day after the 12th,
    and so have their pseudonyms: these are permuted on until that is so.
    """
    start, days = F.lit(FIRST_DAY).cast("date"), DAYS[0] * DAYS[1]
    mark, padded = F.regexp_extract(value, "[./-]", 0), ~value.rlike(r"(?<!\d)\d(?!\d)")
    part = [F.get(F.split(value, "[./-]"), F.lit(i)) for i in range(3)]
    year_first, month_first = F.length(part[0]) == 4, mark == "/"

    def day(year: Column, month: Column, of_month: Column) -> Column:
        text = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(of_month, 2, "0"))
        return F.datediff(F.try_to_date(text, "yyyy-MM-dd"), start)

    by_month, by_day = day(part[2], part[0], part[1]), day(part[2], part[1], part[0])
    usual = F.when(year_first, day(*part)).when(month_first, by_month).otherwise(by_day)
    read = F.struct(usual.isNull().alias("turned"), F.coalesce(usual, F.when(~year_first, F.when(month_first, by_day).otherwise(by_month))).alias("day"))

    def permuted_day(n: Column) -> Column:
        number = permuted(F.floor(n / DAYS[1]), n % DAYS[1], (F.lit(DAYS[0]), F.lit(DAYS[1])), key)
        return let(number, lambda s: (s["l"] * DAYS[1] + s["r"]).cast("int"))

    def renewed(r: Column) -> Column:
        again = F.sequence(F.lit(1), F.when(r["turned"], 60).otherwise(1))  # two in five go on each time
        fits = lambda n: ~r["turned"] | (F.dayofmonth(F.date_add(start, n)) > 12)
        new = F.aggregate(again, permuted_day(r["day"]), lambda n, _: F.when(fits(n), n).otherwise(permuted_day(n)))
        return F.when(r["day"].between(0, days - 1), let(F.date_add(start, new), lambda d: written(d, r["turned"]))).otherwise(value)

    def written(date: Column, turned: Column) -> Column:
        year, month, of_month = [F.date_format(date, f) for f in ("yyyy", "MM", "dd")]
        short = lambda x: F.when(padded, x).otherwise(F.regexp_replace(x, "^0", ""))
        first, second = [F.when(month_first != turned, x).otherwise(y) for x, y in ((month, of_month), (of_month, month))]
        return F.when(year_first, F.concat(year, mark, month, mark, of_month)).otherwise(F.concat(short(first), mark, short(second), mark, year))

    return let(read, renewed)


def new_email(value: Column, key: Column) -> Column:
    name = F.substring_index(value, "@", 1)
    new = F.translate(F.substring(keyed_hex(key, F.lower(value)), F.lit(1), F.greatest(F.length(name), F.lit(8))), "0123456789", "ghijklmnop")
    return F.concat(new, F.lit("@"), F.substring_index(value, "@", -1))


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of a value that ``ANY`` found, or the value itself if it isn't valid; a struct ``text``, ``n`` replaced."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    single = (
        F.when(value.contains("@"), new_email(value, key))
        .when(whole(LONG_PHONE), new_tail(value, F.length(digits_of(value)) - 10, key))
        .when(whole(WORLD_PHONE), new_tail(value, F.length(F.regexp_extract(digits_of(value), COUNTRY, 0)), key))
        .when(whole(ADDRESS), new_address(value, key))
        .when(whole(DATE), new_date(value, key))
        .when(whole(SOCIAL), new_tail(value, F.lit(3), key))
        .when(whole(AREA_PHONE), new_tail(value, F.length(digits_of(value)) - 10, key))
        .when(whole(ZERO_PHONE), new_tail(value, F.lit(1), key))
        .when(whole(SECRET), F.substring(keyed_hex(key, F.lower(value)), F.lit(1), F.length(value)))
    )
    counted = let(single, lambda new: F.when(new.isNotNull(), F.struct(new.alias("text"), (new != value).cast("long").alias("n"))))
    return let(counted, lambda c: F.coalesce(c, new_cards(value, key)))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``doc_id``, the new ``text`` and ``n_replaced``, the values replaced in it.

    The key joins the documents as a table of one row. As a literal it would
    stand in query plans, and so in event logs.
    """
    secret = docs.sparkSession.createDataFrame([(key,)], "key string")
    docs = docs.select("doc_id", "text").join(F.broadcast(secret))
    text, key = F.col("text"), F.col("key")

    def renewed(old: Column) -> Column:
        def joined(new: Column) -> Column:
            parts = F.zip_with(F.split(text, ANY), new, lambda between, value: F.concat(between, F.coalesce(value["text"], F.lit(""))))
            return F.struct(F.array_join(parts, "").alias("text"), total(F.transform(new, lambda v: v["n"])).alias("n_replaced"))

        return let(F.transform(old, lambda v: pseudonym(v, key)), joined)

    # Every value has a digit, an @ or is a long hexadecimal word; other texts are not searched.
    found = F.when(text.rlike("[0-9@]|[A-Fa-f]{32}"), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))
    plain = F.struct(text.alias("text"), F.lit(0).cast("long").alias("n_replaced"))
    new = let(found, lambda old: F.when(F.size(old) > 0, renewed(old)).otherwise(plain))
    return docs.select("doc_id", new.alias("t")).select("doc_id", "t.*")
