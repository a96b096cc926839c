"""Scans that cut each source to a run's countries and date windows.

All of them are plain filters and projections, so Catalyst pushes the country
and date predicates into the Parquet scan (and prunes partitions when the
sources are partitioned by country).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.policy import DEFAULT_POLICY, Policy


def _since(run_date: dt.date, days: int) -> dt.date:
    return run_date - dt.timedelta(days=days)


def scan_daily_core(core: DataFrame, countries: Sequence[str], run_date: dt.date,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Retail-contract daily rows from the lookback start on, with no upper bound."""
    return core.where(
        F.col("country").isin(list(countries))
        & F.col("contract_type").isin(list(policy.contracts))
        & (F.col("day") >= F.lit(_since(run_date, policy.core_lookback)))
    )


def scan_supply_info(supply: DataFrame, countries: Sequence[str], run_date: dt.date,
                     policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return supply.where(
        F.col("country").isin(list(countries))
        & (F.col("day") >= F.lit(_since(run_date, policy.supply_lookback)))
    )


def scan_stock_mart(mart: DataFrame, countries: Sequence[str], run_date: dt.date,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return mart.where(
        F.col("country").isin(list(countries))
        & (F.col("day") >= F.lit(_since(run_date, policy.mart_lookback)))
    )


def scan_category_map(category_map: DataFrame, countries: Sequence[str]) -> DataFrame:
    return category_map.where(F.col("country").isin(list(countries)))


def scan_item_profile(items: DataFrame, countries: Sequence[str]) -> DataFrame:
    """Business-to-consumer item models; the shop name bytes become valid UTF-8 text."""
    return items.where(F.col("country").isin(list(countries)) & (F.col("is_b2c") == 1)).select(
        "itemid",
        "modelid",
        "country",
        F.make_valid_utf8(F.col("shop_name").cast("string")).alias("shop_name"),
        "item_price",
        "main_cat",
        "brand",
    )


def align_to_common_date(core: DataFrame, supply: DataFrame) -> DataFrame:
    """Hold daily rows back to the last day supplier information has reached, per country.

    The per-country maximum has one row per country, so broadcasting it is safe
    whatever the data size.
    """
    latest = supply.groupBy("country").agg(F.max("day").alias("_supply_day"))
    return (
        core.join(F.broadcast(latest), "country", "inner")
        .where(F.col("day") <= F.col("_supply_day"))
        .select(*core.columns)
    )


def latest_snapshot_date(core: DataFrame, countries: Sequence[str]) -> DataFrame:
    """Latest loaded day per country, whatever the contract type."""
    return (
        core.where(F.col("country").isin(list(countries)))
        .groupBy("country")
        .agg(F.max("day").alias("latest_day"))
    )


def has_snapshot(core: DataFrame, mart: DataFrame, countries: Sequence[str], day: dt.date,
                 policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Whether the day's retail rows already have warehouse stock rows, per country."""
    listed = core.where(
        F.col("country").isin(list(countries))
        & (F.col("day") == F.lit(day))
        & F.col("contract_type").isin(list(policy.contracts))
    ).select("country", "sku_id")
    stocked = mart.where(F.col("country").isin(list(countries)) & (F.col("day") == F.lit(day))).select(
        "country", "sku_id"
    )
    found = listed.join(stocked, ["country", "sku_id"], "left_semi").groupBy("country").agg(
        F.lit(True).alias("has_snapshot")
    )
    spark = core.sparkSession
    wanted = spark.createDataFrame([(c,) for c in countries], "country string")
    return wanted.join(F.broadcast(found), "country", "left").select(
        "country",
        F.lit(day).alias("day"),
        F.coalesce(F.col("has_snapshot"), F.lit(False)).alias("has_snapshot"),
    )
