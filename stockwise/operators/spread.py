"""A left join whose crowded keys are shared by several tasks."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CROWD = 10_000_000  # joined rows of one key that a single task may produce


def spread_left_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_counts: DataFrame,
                     left_row: Sequence[str], right_row: Sequence[str], crowd: int = CROWD) -> DataFrame:
    """``left`` left-joined to ``right`` on ``keys``; keys that yield more than ``crowd`` rows are cut up.

    The rows of such a key are split on either side into parts of about
    sqrt(crowd) rows, and each pair of parts is joined on its own. All other
    keys are joined as usual, and rows without a key are spread freely, as they
    match nothing.

    ``left_counts`` holds ``keys`` and the number ``n`` of their rows in ``left``,
    which callers can often count without building ``left``. ``left_row`` and
    ``right_row`` name columns that tell rows apart and are the same whenever a
    lost task is run again; those of ``right_row`` are dropped.

    The list of crowded keys is broadcast: it has at most one key for every
    ``crowd`` rows of the inputs and the result.
    """
    side = math.isqrt(crowd)
    right_counts = right.groupBy(*keys).agg(F.count(F.lit(1)).alias("_in_right"))
    in_left, in_right = (F.greatest(F.coalesce(F.col(c), F.lit(1)), F.lit(1)) for c in ("n", "_in_right"))
    crowded = F.broadcast(
        left_counts.join(right_counts, list(keys), "full_outer")
        .where(in_left.cast("double") * in_right > crowd)
        .select(*keys, F.ceil(in_left / side).alias("_left_parts"), F.ceil(in_right / side).alias("_right_parts"))
    )

    def parts(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(1).cast("long"))

    def every(c: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), parts(c) - 1))

    keyless = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    spot = F.xxhash64(*left_row)
    cut_left = (
        left.join(crowded, list(keys), "left")
        .withColumn("_left_part", F.when(keyless, spot).otherwise(F.pmod(spot, parts("_left_parts"))))
        .withColumn("_right_part", every("_right_parts"))
    )
    cut_right = (
        right.join(crowded, list(keys), "left")
        .withColumn("_right_part", F.pmod(F.xxhash64(*right_row), parts("_right_parts")))
        .withColumn("_left_part", every("_left_parts"))
        .withColumn("_matched", F.lit(True))
        .drop("_left_parts", "_right_parts", *[c for c in right_row if c not in keys])
    )
    joined = cut_left.join(cut_right, [*keys, "_left_part", "_right_part"], "left")
    # A key with several parts on the right has matches, so a row that found none in one part has them in another.
    return joined.where(F.col("_matched") | (parts("_right_parts") == 1)).drop(
        "_left_part", "_right_part", "_left_parts", "_right_parts", "_matched"
    )
