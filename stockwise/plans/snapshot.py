"""The availability snapshot at any set of as-of dates, as one lazy plan.

As-of date is an ordinary key column: one date (a daily snapshot), the three
report dates, or a whole backfill range all run through the same joins and
the same single window pass, instead of a loop per date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.operators import availability, demand, ledger as ledger_ops, reorder, stock
from stockwise.plans.inputs import RunInputs

KEY = ["country", "sku_id", "as_of"]

SUPPLY_FIELDS = (
    "supplier_id", "supplier_name", "merchandiser", "item_name", "model_name",
    "sourcing_status", "avg_lead_time", "stddev_lead_time",
)

REPORT_COLUMNS = (
    "country", "as_of",
    "cluster", "category", "shopid", "shop_name", "supplier_id", "supplier_name", "merchandiser",
    "brand", "sku_id", "item_name", "model_name", "purchasable_today", "item_price", "cogs",
    "prior_recommendation", "stock_on_hand", "reserved_stock", "sellable_stock",
    "sourcing_status", "be_stock", "incoming_stock", "last_purchasable_date",
    "days_since_purchasable", "pr_creation_date", "days_pr_to_oos", "po_creation_date",
    "days_pr_to_po", "pr_age_days", "po_age_days", "last_rejected_pr_date", "last_inbound_date",
    "pr_in_progress", "po_in_progress", "stddev_lead_time", "vol_days_sales", "safety_stock",
    "avg_lead_time", "internal_lead_time", "reorder_point", "l30d_adis", "coverage",
    "reorder_recommendation", "l8w_adis", "w12_adis", "w11_adis", "w10_adis", "w9_adis", "w8_adis",
    "w7_adis", "w6_adis", "w5_adis", "w4_adis", "w3_adis", "w2_adis", "w1_adis", "purchase_type",
    "pr_generated", "po_generated", "last_pr_id", "last_order_id", "organic_sales",
    "stock_sync_issue", "oos_14_days_no_pr", "pr_but_no_po", "po_but_no_wh_stock",
    "oos_more_than_14_days_no_pr", "cancelled_pr_po", "red_black_grey_lst_wk",
)

SNAPSHOT_COLUMNS = (
    "country", "as_of", "sku_id", "purchasable_today", "stock_on_hand", "reserved_stock",
    "sellable_stock", "sourcing_status", "incoming_stock", "last_purchasable_date",
    "days_since_purchasable", "pr_creation_date", "po_creation_date", "l30d_adis",
    "vol_days_sales", "safety_stock", "internal_lead_time", "reorder_point", "coverage",
    "reorder_recommendation", "prior_recommendation", "stock_sync_issue", "oos_14_days_no_pr",
    "pr_but_no_po", "po_but_no_wh_stock", "oos_more_than_14_days_no_pr",
)

SNAPSHOT_SCHEMA = (
    "country string, as_of date, sku_id string, purchasable_today string, stock_on_hand bigint, "
    "reserved_stock bigint, sellable_stock bigint, sourcing_status int, incoming_stock bigint, "
    "last_purchasable_date date, days_since_purchasable int, pr_creation_date date, po_creation_date date, "
    "l30d_adis double, vol_days_sales double, safety_stock double, internal_lead_time int, "
    "reorder_point double, coverage double, reorder_recommendation string, prior_recommendation string, "
    "stock_sync_issue int, oos_14_days_no_pr int, pr_but_no_po int, po_but_no_wh_stock int, "
    "oos_more_than_14_days_no_pr int"
)


def supply_on(inp: RunInputs, dates: Sequence[dt.date]) -> DataFrame:
    return inp.supply.where(F.col("day").isin(sorted(set(dates)))).select(
        "country", "sku_id", F.col("day").alias("as_of"), *SUPPLY_FIELDS
    )


def item_lookup(inp: RunInputs) -> DataFrame:
    """One cluster, shop name and price per SKU (a row with a cluster preferred)."""
    pick = F.min(F.struct(F.col("cluster").isNull().alias("_nc"), "cluster", "shop_name", "item_price"))
    return inp.item_clusters.groupBy("country", "sku_id").agg(pick.alias("_i")).select(
        "country", "sku_id", "_i.cluster", "_i.shop_name", "_i.item_price"
    )


def brand_lookup(inp: RunInputs) -> DataFrame:
    return inp.brands.groupBy("country", "sku_id").agg(F.min("brand").alias("brand"))


def by_sku(df: DataFrame) -> DataFrame:
    return df.repartition("country", "sku_id")


def enriched_spine(inp: RunInputs, dates: Sequence[dt.date]) -> DataFrame:
    """Every SKU listed on each date with its descriptive and supply attributes."""
    spine = availability.listed_from_profile(by_sku(inp.profile), dates)
    costs = stock.stock_by_day(by_sku(inp.mart), dates)
    return (
        spine.join(supply_on(inp, dates), KEY, "left")
        .join(costs, KEY, "left")
        .join(inp.purchase_types, ["country", "sku_id"], "left")
        .join(item_lookup(inp), ["country", "sku_id"], "left")
        .join(brand_lookup(inp), ["country", "sku_id"], "left")
    )


def demand_features(inp: RunInputs, spine: DataFrame, weekly: bool = True) -> tuple[DataFrame, DataFrame | None]:
    """Demand features for the spine rows and, optionally, the weekly readings.

    Both come out of ONE pass over the daily rows: the weekly anchors (per
    country, not per as-of date) are extra probes next to the spine's rows.
    Returns (per spine row: l30d_adis, vol_days_sales, organic_sales,
    last_purchasable_date; per (country, sku_id): w12_adis .. w1_adis).
    Inputs that are kept for reuse keep these features too, as both frames are read from them.
    """
    policy = inp.policy
    probes = spine.select(*KEY, F.lit(None).cast("int").alias("week"))
    if weekly:
        anchors = demand.weekly_anchors(inp.profile, policy)
        skus = spine.select("country", "sku_id").distinct()
        probes = probes.unionByName(
            skus.join(F.broadcast(anchors), "country").select(
                "country", "sku_id", F.col("anchor").alias("as_of"), "week"
            )
        )
    evaluated = inp.kept(demand.sales_windows(
        inp.profile, probes, policy, organic=True, last_purchasable=True, saved=inp.materialize
    ), "as_of")
    at_dates = evaluated.where(F.col("week").isNull()).drop("week")
    if not weekly:
        return at_dates, None
    wide = evaluated.where(F.col("week").isNotNull()).groupBy("country", "sku_id").agg(
        *[
            F.max(F.when(F.col("week") == k, F.col("l30d_adis"))).alias(f"w{k}_adis")
            for k in range(policy.weeks, 0, -1)
        ]
    )
    return at_dates, wide


def snapshot_rows(inp: RunInputs, dates: Sequence[dt.date], weekly: bool = True, every_day: bool = False) -> DataFrame:
    """Unrounded snapshot rows of every sourced SKU at each date (all report columns)."""
    policy = inp.policy
    base = enriched_spine(inp, dates)
    spine = availability.listed_from_profile(inp.profile, dates)
    feats, weeks = demand_features(inp, spine, weekly)
    if every_day:
        facts = ledger_ops.request_facts_by_day(inp.facts_ledger, spine, policy)
    else:
        facts = ledger_ops.request_facts(inp.facts_ledger, dates, policy)
    colors = stock.stock_color_flag(by_sku(inp.mart), dates, policy)
    frame = base.join(feats, KEY, "left")
    frame = ledger_ops.attach_request_facts(frame, facts)
    frame = frame.join(colors, KEY, "left").withColumn(
        "red_black_grey_lst_wk", F.coalesce(F.col("red_black_grey_lst_wk"), F.lit("no"))
    )
    frame = stock.sellable(frame, inp.flash_reserved)
    frame = availability.days_since_purchasable(frame, feats)
    frame = frame.where(F.col("sourcing_status").isNotNull())
    frame = reorder.decide(frame, "pr_in_progress", policy)
    frame = reorder.classify_stockout(frame, policy)
    frame = reorder.document_ages(frame, policy)
    if weeks is not None:
        # Readings that end after the snapshot's day are left out; old snapshots have fewer than eight.
        offset = F.greatest(F.ceil((F.datediff(F.lit(inp.run_date), F.col("as_of")) - 1) / 7).cast("int"), F.lit(0))
        frame = frame.join(weeks, ["country", "sku_id"], "left").withColumn(
            "l8w_adis", demand.eight_week_demand(offset, policy)
        )
    return frame.withColumns({
        "internal_lead_time": F.lit(policy.internal_lead_time),
        "prior_recommendation": F.lit(None).cast("string"),
    })
