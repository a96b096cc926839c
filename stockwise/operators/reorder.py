"""Reorder decisions: cover, safety stock, reorder point, stock-out causes, ages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.functions.columns import (
    coverage_days,
    reorder_point,
    reorder_recommendation,
    round_half_even,
    safety_stock,
)
from stockwise.policy import DEFAULT_POLICY, Policy


def decide(frame: DataFrame, in_progress: str = "pr_in_progress", policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Adds coverage, safety_stock, reorder_point and reorder_recommendation, unrounded.

    Needs be_stock, l30d_adis, vol_days_sales, avg_lead_time, stddev_lead_time
    and the in-progress column (a 'y'/'n' text or a boolean).
    """
    busy = F.col(in_progress)
    if dict(frame.dtypes)[in_progress] == "boolean":
        busy = F.when(busy, F.lit("y")).otherwise(F.lit("n"))
    return (
        frame.withColumn("coverage", coverage_days("be_stock", "l30d_adis", policy))
        .withColumn("safety_stock", safety_stock("stddev_lead_time", "vol_days_sales"))
        .withColumn("reorder_point", reorder_point("safety_stock", "avg_lead_time", policy))
        .withColumn("reorder_recommendation", reorder_recommendation(busy, "coverage", "reorder_point"))
    )


STOCKOUT_FLAGS = (
    "stock_sync_issue",
    "oos_14_days_no_pr",
    "pr_but_no_po",
    "po_but_no_wh_stock",
    "oos_more_than_14_days_no_pr",
)


def classify_stockout(frame: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Five exclusive 0/1 root-cause flags for sourced SKUs that cannot be bought.

    Needs sourcing_status, purchasable_today, stock_on_hand (absent as 0),
    pr_in_progress, po_in_progress and days_since_purchasable.
    """
    soh = F.coalesce(F.col("stock_on_hand"), F.lit(0))
    eligible = (
        (F.col("sourcing_status") == 0) & (F.col("purchasable_today") == F.lit("n")) & (soh >= 0)
    )
    eligible = F.coalesce(eligible, F.lit(False))
    pr, po = F.col("pr_in_progress") == F.lit("y"), F.col("po_in_progress") == F.lit("y")
    none = (~pr) & (~po)
    empty = eligible & (soh == 0)
    days = F.col("days_since_purchasable")
    rules: dict[str, Column] = {
        "stock_sync_issue": eligible & (soh > 0),
        "oos_14_days_no_pr": empty & none & (days >= 0) & (days <= policy.stockout_recent_days),
        "pr_but_no_po": empty & pr & ~po,
        "po_but_no_wh_stock": empty & pr & po,
        "oos_more_than_14_days_no_pr": empty & none & (days > policy.stockout_recent_days),
    }
    return frame.withColumns(
        {name: F.coalesce(rule, F.lit(False)).cast("int") for name, rule in rules.items()}
    )


def document_ages(frame: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Signed day counts between last purchasable day, last request, last order and as-of."""
    p, r, o, d = (F.col(c) for c in ("last_purchasable_date", "pr_creation_date", "po_creation_date", "as_of"))
    return frame.withColumns({
        "days_pr_to_oos": F.datediff(p, r),
        "days_pr_to_po": F.datediff(o, r),
        "pr_age_days": F.datediff(d, r),
        "po_age_days": F.coalesce(F.datediff(d, o), F.lit(policy.no_order_age)),
    })


ROUND_DAYS = ("stddev_lead_time", "avg_lead_time", "vol_days_sales", "safety_stock", "reorder_point", "coverage")
ROUND_CENTS = ("item_price", "cogs", "l30d_adis", "l8w_adis", *[f"w{k}_adis" for k in range(12, 0, -1)])


def format_report(frame: DataFrame) -> DataFrame:
    """Round published figures, halves to even: whole days, and cents for money and demand."""
    present = set(frame.columns)
    rounded = {c: round_half_even(c, 0) for c in ROUND_DAYS if c in present}
    rounded.update({c: round_half_even(c, 2) for c in ROUND_CENTS if c in present})
    return frame.withColumns(rounded)
