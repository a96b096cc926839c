"""Availability facts from the daily rows: the snapshot spine, stock-outs, cover."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwise.functions.columns import coverage_days, is_out_of_stock, yes_no
from stockwise.policy import DEFAULT_POLICY, Policy


def listed_on(core: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """The spine: one row per (country, sku_id, as_of) with a core row on that date.

    Carries purchasable_today ('n' if any row of the day is out of stock) and
    the day's row with the largest be_stock (category, shopid, forecast).
    """
    rows = core.where(F.col("day").isin(sorted(set(dates))))
    day_row = F.max(F.struct("be_stock", "l30d_forecast", "category", "shopid"))
    agg = rows.groupBy("country", "sku_id", F.col("day").alias("as_of")).agg(
        F.max(is_out_of_stock("real_sales")).alias("_oos"), day_row.alias("_row")
    )
    return agg.select(
        "country",
        "sku_id",
        "as_of",
        yes_no(F.col("_oos"), "n", "y").alias("purchasable_today"),
        F.col("_row.category").alias("category"),
        F.col("_row.shopid").alias("shopid"),
        F.col("_row.be_stock").alias("be_stock"),
        F.col("_row.l30d_forecast").alias("l30d_forecast"),
    )


def listed_from_profile(profile: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """The spine from the per-day profile of ``demand.daily_sales`` (same columns as ``listed_on``).

    Deriving it from the profile lets a plan scan and shuffle the daily rows once.
    """
    return profile.where(F.col("day").isin(sorted(set(dates)))).select(
        "country",
        "sku_id",
        F.col("day").alias("as_of"),
        yes_no(F.col("oos"), "n", "y").alias("purchasable_today"),
        F.col("day_row.category").alias("category"),
        F.col("day_row.shopid").alias("shopid"),
        F.col("day_row.be_stock").alias("be_stock"),
        F.col("day_row.l30d_forecast").alias("l30d_forecast"),
    )


def days_since_purchasable(frame: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Adds days_since_purchasable from last_purchasable_date per (country, as_of).

    A missing date falls back to the earliest one of the same country and
    as-of date. That minimum has one row per country and date, so it is broadcast.
    ``dates`` has the same rows' dates if they are cheaper to read than ``frame``.
    """
    earliest = (frame if dates is None else dates).groupBy("country", "as_of").agg(F.min("last_purchasable_date").alias("_earliest"))
    return frame.join(F.broadcast(earliest), ["country", "as_of"], "left").withColumn(
        "days_since_purchasable",
        F.datediff(F.col("as_of"), F.coalesce(F.col("last_purchasable_date"), F.col("_earliest"))),
    ).drop("_earliest")


def stockout_onsets(core: DataFrame, yesterday: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Days on which a SKU went out of stock right after a row with recorded sales.

    Rows are first cut to the last four weeks, so a SKU's first row there is
    never an onset. The previous row is the previous row present, not the
    previous calendar day.
    """
    start = yesterday - dt.timedelta(days=policy.onset_days - 1)
    rows = core.where(F.col("day") >= F.lit(start)).select("country", "sku_id", "day", "real_sales").distinct()
    w = Window.partitionBy("country", "sku_id").orderBy("day", F.col("real_sales").asc_nulls_first())
    prev = F.lag("real_sales").over(w)
    return (
        rows.withColumn("_prev", prev)
        .where(
            (F.col("real_sales") == F.lit("x")) & F.col("_prev").isNotNull() & (F.col("_prev") != F.lit("x"))
        )
        .select("country", "sku_id", F.col("day").alias("onset_day"))
        .distinct()
    )


def oos_before_window(core: DataFrame, before: dt.date) -> DataFrame:
    """1 if the SKU's latest core day before ``before`` had an out-of-stock row, else 0.

    Null for SKUs whose rows all fall on or after that date.
    """
    per_day = core.where(F.col("day") < F.lit(before)).groupBy("country", "sku_id", "day").agg(
        F.max(is_out_of_stock("real_sales")).alias("_oos")
    )
    last = per_day.groupBy("country", "sku_id").agg(F.max_by("_oos", "day").alias("_oos"))
    skus = core.select("country", "sku_id").distinct()
    return skus.join(last, ["country", "sku_id"], "left").select(
        "country", "sku_id", F.col("_oos").cast("int").alias("previous_date_oos")
    )


def stock_history(profile: DataFrame, before: dt.date, yesterday: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per SKU, from one pass over the per-day profile of ``demand.daily_sales``: first_onset (the earliest of
    ``stockout_onsets``), previous_date_oos (``oos_before_window``) and total_90d_sales (``demand.sales_90d``)."""
    day = F.col("day")
    recent = day >= F.lit(yesterday - dt.timedelta(days=policy.onset_days - 1))
    sold_before = F.lag(F.when(recent, F.col("ends_sold"))).over(Window.partitionBy("country", "sku_id").orderBy("day"))
    onset = recent & F.col("oos") & F.coalesce("after_sales", "_sold_before", F.lit(False))
    counted = day.between(F.lit(yesterday - dt.timedelta(days=policy.sales_total_days - 1)), F.lit(yesterday))
    return profile.withColumn("_sold_before", sold_before).groupBy("country", "sku_id").agg(
        F.min(F.when(onset, day)).alias("first_onset"),
        F.max(F.when(day < F.lit(before), F.struct("day", "oos")))["oos"].cast("int").alias("previous_date_oos"),
        F.sum(F.when(counted, F.col("units"))).alias("total_90d_sales"),
    )


def coverage_on_date(core: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Days of cover by the stored 30-day forecast per (country, sku_id, day).

    Where one day has differing rows, the row with the largest be_stock counts.
    """
    per_day = core.groupBy("country", "sku_id", "day").agg(F.max(F.struct("be_stock", "l30d_forecast")).alias("_r"))
    return per_day.select(
        "country",
        "sku_id",
        "day",
        coverage_days(F.col("_r.be_stock"), F.col("_r.l30d_forecast"), policy).alias("coverage"),
    )


def coverage_from_profile(profile: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``coverage_on_date`` computed from the per-day profile of ``demand.daily_sales``."""
    return profile.select(
        "country",
        "sku_id",
        "day",
        coverage_days(F.col("day_row.be_stock"), F.col("day_row.l30d_forecast"), policy).alias("coverage"),
    )


def purchasable_flag(core: DataFrame, day: dt.date) -> DataFrame:
    return listed_on(core, [day]).select("country", "sku_id", "purchasable_today")
