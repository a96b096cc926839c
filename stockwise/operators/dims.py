"""Descriptive lookups: category clusters, brands and purchase types of SKUs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.functions.columns import day_end, item_of_sku, sku_key
from stockwise.policy import report_dates


def item_cluster(items: DataFrame, category_map: DataFrame) -> DataFrame:
    """Every business-to-consumer item model with its category cluster (distinct rows).

    The category map does not grow with the data; the planner broadcasts it
    when its measured size is under the broadcast threshold.
    """
    cats = category_map.select("country", F.col("catid").alias("main_cat"), "cluster")
    return (
        items.join(cats, ["country", "main_cat"], "left")
        .select(
            "country",
            sku_key("itemid", "modelid").alias("sku_id"),
            "itemid",
            "modelid",
            "shop_name",
            "item_price",
            "main_cat",
            "cluster",
        )
        .distinct()
    )


def sku_brand(core: DataFrame, items: DataFrame, countries: Sequence[str], run_date: dt.date) -> DataFrame:
    """Brands of the SKUs seen on the three report dates (any country or contract)."""
    days = list(report_dates(run_date).values())
    skus = (
        core.where(F.col("day").isin(days))
        .select("sku_id")
        .distinct()
        .withColumn("itemid", item_of_sku("sku_id"))
        .where(F.col("itemid").isNotNull())
    )
    profile = items.where(F.col("country").isin(list(countries))).select("itemid", "country", "brand").distinct()
    return skus.join(profile, "itemid", "inner").select("country", "sku_id", "brand").distinct()


def sku_purchase_type(links: DataFrame, countries: Sequence[str], day: dt.date) -> DataFrame:
    """Alphabetically first purchase type among a SKU's links created by ``day``."""
    return (
        links.where(F.col("country").isin(list(countries)) & (F.col("ctime") < day_end(day)))
        .groupBy("country", "sku_id")
        .agg(F.min("purchase_type").alias("purchase_type"))
    )
