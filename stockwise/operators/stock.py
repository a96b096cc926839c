"""Warehouse stock: stock on a day, flash-sale reservations, sellable stock, stock colour."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.functions.columns import day_end, sellable_stock, sku_key
from stockwise.operators.ledger import as_of_dates
from stockwise.policy import DEFAULT_POLICY, Policy


def stock_on_date(mart: DataFrame, day: dt.date) -> DataFrame:
    """Distinct stock, colour and cost rows of exactly one day; nothing carried forward."""
    return (
        mart.where(F.col("day") == F.lit(day))
        .select("country", "sku_id", "color", "stock_on_hand", "cogs")
        .distinct()
    )


def stock_by_day(mart: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Per (country, sku_id, as_of): the smallest cost and stock on hand of that day."""
    return (
        mart.where(F.col("day").isin(sorted(set(dates))))
        .groupBy("country", "sku_id", F.col("day").alias("as_of"))
        .agg(F.min("cogs").alias("cogs"), F.min("stock_on_hand").alias("stock_on_hand"))
    )


def flash_reserved_stock(flash: DataFrame, countries: Sequence[str], run_date: dt.date) -> DataFrame:
    """Stock reserved by flash sales starting after the run date; end times are ignored."""
    return (
        flash.where(F.col("country").isin(list(countries)) & (F.col("start_time") >= day_end(run_date)))
        .groupBy("country", sku_key("itemid", "modelid").alias("sku_id"))
        .agg(F.sum("stock").alias("reserved_stock"))
    )


def sellable(frame: DataFrame, reserved: DataFrame) -> DataFrame:
    """Adds reserved_stock and sellable_stock; a missing stock_on_hand becomes 0."""
    out = frame.join(reserved, ["country", "sku_id"], "left").withColumn(
        "stock_on_hand", F.coalesce(F.col("stock_on_hand"), F.lit(0).cast("bigint"))
    )
    return out.withColumn("sellable_stock", sellable_stock("stock_on_hand", "reserved_stock"))


def stock_color_flag(mart: DataFrame, dates: Sequence[dt.date], policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """'yes' per (country, sku_id, as_of) when a problem colour showed in the past week.

    Each problem row is attached only to the as-of dates whose week contains it.
    """
    rows = mart.where(F.col("color").isin(list(policy.problem_colors))).select("country", "sku_id", "day")
    rows = as_of_dates(rows, dates, F.col("day")).where(
        F.col("as_of") <= F.date_add(F.col("day"), policy.color_days - 1)
    )
    return rows.groupBy("country", "sku_id", "as_of").agg(F.lit("yes").alias("red_black_grey_lst_wk"))
