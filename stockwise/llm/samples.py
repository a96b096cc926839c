"""Bounded samples of labelled rows, for models that are trained on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICES = 1_000_000


def bounded_sample(rows: DataFrame, label: str, most: int) -> DataFrame:
    """About ``most`` rows for each value of ``label``, or all if there are fewer; the same ones in each run.

    Rows are chosen by a hash of ``doc_id``. Labels are few, such as languages or classes.
    """
    shares = {r[label]: most / r["count"] for r in rows.groupBy(label).count().collect()}
    share = F.lit(0.0)
    for value, part in shares.items():
        share = F.when(F.col(label) == value, part).otherwise(share)
    return rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)) < share * SLICES)
