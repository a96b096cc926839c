"""Supplier information: one row per SKU and day, supplier lead times, clean text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.functions.columns import strip_control_chars

SUPPLY_TEXT = ("supplier_name", "item_name", "model_name", "merchandiser")


def dedupe_supply_info(supply: DataFrame) -> DataFrame:
    """One row per (country, sku_id, day): the most active sourcing status wins.

    The preference is a total order over every column (nulls last), taken as
    the minimum of a struct in a grouped aggregation: partial aggregation
    keeps duplicates from travelling, and tied rows are identical, so the
    result does not depend on row order or partitioning. Text decides last, so
    ``supply`` may come without it: the other columns are the same.
    """
    order = [c for c in ("sourcing_status", "supplier_id", "avg_lead_time", "stddev_lead_time", *SUPPLY_TEXT) if c in supply.columns]
    key = F.struct(*[x for c in order for x in (F.col(c).isNull().alias(f"_n_{c}"), F.col(c))])
    best = supply.groupBy("country", "sku_id", "day").agg(F.min(key).alias("_b"))
    return best.select(*[
        F.col(f"_b.{c}").alias(c) if c in order else F.col(c) for c in supply.columns
    ])


def supplier_lead_time(supply: DataFrame) -> DataFrame:
    """Each supplier's stated average lead time from its latest row (ties: lowest SKU).

    A grouped ``max_by`` over a struct key keeps this a partial aggregation, so
    a supplier serving a large share of SKUs is combined map-side first.
    """
    return (
        supply.where(F.col("supplier_id").isNotNull())
        .groupBy("country", "supplier_id")
        .agg(
            F.min_by(
                F.col("avg_lead_time"),
                F.struct((-F.unix_date(F.col("day"))).alias("newest"), F.col("sku_id")),
            ).alias("avg_lead_time"),
        )
    )


def strip_supply_text(supply: DataFrame) -> DataFrame:
    """Supplier and item text without the control characters spreadsheets reject."""
    return supply.select(
        "sku_id", "day", "country", *[strip_control_chars(c).alias(c) for c in SUPPLY_TEXT]
    )
