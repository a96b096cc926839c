"""Column expressions for words, lines and letters that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[ \t-\r]"  # the six ASCII blanks that part words
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words(text: Column) -> Column:
    """The words of a text, parted by ASCII blanks; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other letter as it is."""
    plain = ~text.rlike(r"[^\x00-\x7F]")
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, CAPITALS, SMALL))


def count_of(text: Column, others: str) -> Column:
    """Number of characters left when all that match the class ``others`` are taken out."""
    return F.length(F.regexp_replace(F.coalesce(text, F.lit("")), f"{others}+", "")).cast("long")


def total(numbers: Column) -> Column:
    """Sum of an array of integers."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, b: a + b)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
