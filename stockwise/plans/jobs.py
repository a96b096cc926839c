"""Runnable queries: each takes a session and the folder of source tables.

Every function reads the sources under ``root`` for the given countries and
run date and returns a lazy DataFrame; nothing is collected to the driver.
The defaults are the six countries and the run date of the shipped data.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.operators import availability, demand, ledger as ledger_ops, reorder, stock, summaries, supply
from stockwise.plans import snapshot as snap, storage
from stockwise.plans.inputs import RunInputs
from stockwise.policy import DEFAULT_COUNTRIES, DEFAULT_POLICY, DEFAULT_RUN_DATE, Policy
from stockwise.sources import scans

Countries = Sequence[str]


def _inputs(spark: SparkSession, root: str, countries: Countries, run_date: dt.date,
            policy: Policy = DEFAULT_POLICY) -> RunInputs:
    return RunInputs(spark, root, countries, run_date, policy)


def _as_of(run_date: dt.date, as_of: dt.date | None) -> dt.date:
    return as_of or run_date - dt.timedelta(days=1)


def _spine(inp: RunInputs, d: dt.date) -> DataFrame:
    return availability.listed_from_profile(inp.profile, [d])


def _demand_at(inp: RunInputs, spine: DataFrame, d: dt.date, organic: bool = False,
               last_purchasable: bool = False) -> DataFrame:
    """Demand features at d for the spine's SKUs, from the shared per-day profile."""
    feats = demand.sales_at(inp.profile, spine.select(*snap.KEY), inp.policy, organic=organic)
    if last_purchasable:
        feats = feats.join(demand.last_purchasable_dates(inp.profile, [d]), snap.KEY, "left")
    return feats


def _facts_at(inp: RunInputs, spine: DataFrame, d: dt.date) -> DataFrame:
    facts = ledger_ops.request_facts(inp.facts_ledger, [d], inp.policy)
    return ledger_ops.attach_request_facts(spine.select(*snap.KEY), facts)


# Scans and preparation.

def scan_daily_core(spark, root, countries=DEFAULT_COUNTRIES, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    return _inputs(spark, root, countries, run_date).core_scan


def scan_supply_info(spark, root, countries=DEFAULT_COUNTRIES, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    return _inputs(spark, root, countries, run_date).supply_scan


def scan_stock_mart(spark, root, countries=DEFAULT_COUNTRIES, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    return _inputs(spark, root, countries, run_date).mart


def scan_category_map(spark, root, countries=DEFAULT_COUNTRIES) -> DataFrame:
    return _inputs(spark, root, countries, DEFAULT_RUN_DATE).category_map


def scan_item_profile(spark, root, countries=DEFAULT_COUNTRIES) -> DataFrame:
    return _inputs(spark, root, countries, DEFAULT_RUN_DATE).items


def align_to_common_date(spark, root, countries=DEFAULT_COUNTRIES, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    return _inputs(spark, root, countries, run_date).core


def latest_snapshot_date(spark, root, countries=DEFAULT_COUNTRIES) -> DataFrame:
    inp = _inputs(spark, root, countries, DEFAULT_RUN_DATE)
    return scans.latest_snapshot_date(inp.raw("daily_core"), countries)


def has_snapshot(spark, root, countries=DEFAULT_COUNTRIES, day: dt.date | None = None) -> DataFrame:
    inp = _inputs(spark, root, countries, DEFAULT_RUN_DATE)
    d = day or inp.yesterday
    return scans.has_snapshot(inp.raw("daily_core"), inp.raw("stock_mart"), countries, d)


def purchasable_flag(spark, root, countries=DEFAULT_COUNTRIES, run_date=DEFAULT_RUN_DATE, as_of=None) -> DataFrame:
    inp = _inputs(spark, root, countries, run_date)
    return _spine(inp, _as_of(run_date, as_of)).select("country", "sku_id", "purchasable_today")


def dedupe_supply_info(spark, root, countries=DEFAULT_COUNTRIES, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    return _inputs(spark, root, countries, run_date).supply


def strip_control_chars(spark, root, countries=DEFAULT_COUNTRIES, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    return supply.strip_supply_text(_inputs(spark, root, countries, run_date).supply_scan)


def supplier_lead_time(spark, root, countries=DEFAULT_COUNTRIES, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    return supply.supplier_lead_time(_inputs(spark, root, countries, run_date).supply)


def procurement_ledger(spark, root, countries=DEFAULT_COUNTRIES, run_date=DEFAULT_RUN_DATE, out=None) -> DataFrame:
    """The flat ledger, written as a table by country and read back."""
    ledger = _inputs(spark, root, countries, run_date).ledger_all
    path = os.path.join(storage.run_folder(spark, root, out), "procurement_ledger")
    return storage.replace(ledger, path, countries, [run_date])


def ledger_labels(spark, root, countries=DEFAULT_COUNTRIES) -> DataFrame:
    return ledger_ops.ledger_labels(_inputs(spark, root, countries, DEFAULT_RUN_DATE).ledger)


def fulfillment_rate(spark, root, countries=DEFAULT_COUNTRIES) -> DataFrame:
    return _inputs(spark, root, countries, DEFAULT_RUN_DATE).fulfillment


def item_cluster(spark, root, countries=DEFAULT_COUNTRIES) -> DataFrame:
    return _inputs(spark, root, countries, DEFAULT_RUN_DATE).item_clusters


def sku_brand(spark, root, countries=DEFAULT_COUNTRIES, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    return _inputs(spark, root, countries, run_date).brands


def sku_purchase_type(spark, root, countries=DEFAULT_COUNTRIES, day=DEFAULT_RUN_DATE) -> DataFrame:
    return _inputs(spark, root, countries, day).purchase_types


def flash_reserved_stock(spark, root, countries=DEFAULT_COUNTRIES, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    return _inputs(spark, root, countries, run_date).flash_reserved


def stock_on_date(spark, root, countries=DEFAULT_COUNTRIES, run_date=DEFAULT_RUN_DATE, day=None) -> DataFrame:
    inp = _inputs(spark, root, countries, run_date)
    return stock.stock_on_date(inp.mart, _as_of(run_date, day))


def coverage_on_date(spark, root, countries=DEFAULT_COUNTRIES, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    inp = _inputs(spark, root, countries, run_date)
    return availability.coverage_from_profile(inp.profile, inp.policy)


# Per-SKU features at one as-of date.

def trimmed_demand(spark, root, countries=DEFAULT_COUNTRIES, run_date=DEFAULT_RUN_DATE, as_of=None) -> DataFrame:
    inp = _inputs(spark, root, countries, run_date)
    d = _as_of(run_date, as_of)
    return _demand_at(inp, _spine(inp, d), d).select("country", "sku_id", "l30d_adis")


def demand_volatility(spark, root, countries=DEFAULT_COUNTRIES, run_date=DEFAULT_RUN_DATE, as_of=None) -> DataFrame:
    inp = _inputs(spark, root, countries, run_date)
    d = _as_of(run_date, as_of)
    return _demand_at(inp, _spine(inp, d), d).select("country", "sku_id", "vol_days_sales")


def organic_sales(spark, root, countries=DEFAULT_COUNTRIES, run_date=DEFAULT_RUN_DATE, as_of=None) -> DataFrame:
    inp = _inputs(spark, root, countries, run_date)
    d = _as_of(run_date, as_of)
    return _demand_at(inp, _spine(inp, d), d, organic=True).select("country", "sku_id", "organic_sales")


def days_since_purchasable(spark, root, countries=DEFAULT_COUNTRIES, run_date=DEFAULT_RUN_DATE,
                           as_of=None) -> DataFrame:
    inp = _inputs(spark, root, countries, run_date)
    d = _as_of(run_date, as_of)
    feats = _demand_at(inp, _spine(inp, d), d, last_purchasable=True)
    return availability.days_since_purchasable(feats).select(
        "country", "sku_id", "last_purchasable_date", "days_since_purchasable"
    )


def weekly_demand(spark, root, countries=DEFAULT_COUNTRIES, run_date=DEFAULT_RUN_DATE, as_of=None) -> DataFrame:
    inp = _inputs(spark, root, countries, run_date)
    d = _as_of(run_date, as_of)
    spine = _spine(inp, d)
    _, weeks = snap.demand_features(inp, spine, weekly=True)
    cols = [f"w{k}_adis" for k in range(inp.policy.weeks, 0, -1)]
    return spine.select("country", "sku_id").join(weeks, ["country", "sku_id"], "left").select(
        "country", "sku_id", *cols
    )


def eight_week_demand(spark, root, countries=DEFAULT_COUNTRIES, run_date=DEFAULT_RUN_DATE,
                      week_offset: int = 0) -> DataFrame:
    inp = _inputs(spark, root, countries, run_date)
    d = run_date - dt.timedelta(days={0: 1, 2: 14, 4: 28}[week_offset])
    spine = _spine(inp, d)
    _, weeks = snap.demand_features(inp, spine, weekly=True)
    return spine.select("country", "sku_id").join(weeks, ["country", "sku_id"], "left").select(
        "country", "sku_id", demand.eight_week_demand(F.lit(week_offset), inp.policy).alias("l8w_adis")
    )


def sales_90d(spark, root, countries=DEFAULT_COUNTRIES, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    inp = _inputs(spark, root, countries, run_date)
    return demand.sales_90d(inp.core, inp.yesterday, inp.policy)


def stock_color_flag(spark, root, countries=DEFAULT_COUNTRIES, run_date=DEFAULT_RUN_DATE, as_of=None) -> DataFrame:
    inp = _inputs(spark, root, countries, run_date)
    d = _as_of(run_date, as_of)
    flags = stock.stock_color_flag(inp.mart, [d], inp.policy)
    return _spine(inp, d).join(flags, snap.KEY, "left").select(
        "country", "sku_id", F.coalesce(F.col("red_black_grey_lst_wk"), F.lit("no")).alias("red_black_grey_lst_wk")
    )


def sellable_stock(spark, root, countries=DEFAULT_COUNTRIES, run_date=DEFAULT_RUN_DATE, as_of=None) -> DataFrame:
    inp = _inputs(spark, root, countries, run_date)
    d = _as_of(run_date, as_of)
    frame = _spine(inp, d).select(*snap.KEY).join(stock.stock_by_day(inp.mart, [d]), snap.KEY, "left")
    return stock.sellable(frame, inp.flash_reserved).select(
        "country", "sku_id", "stock_on_hand", "reserved_stock", "sellable_stock"
    )


def enrich_skus(spark, root, countries=DEFAULT_COUNTRIES, run_date=DEFAULT_RUN_DATE, as_of=None) -> DataFrame:
    inp = _inputs(spark, root, countries, run_date)
    d = _as_of(run_date, as_of)
    return snap.enriched_spine(inp, [d]).select(*ENRICH_COLUMNS)


ENRICH_COLUMNS = (
    "country", "sku_id", "cluster", "category", "shopid", "shop_name", "supplier_id", "supplier_name",
    "merchandiser", "brand", "item_name", "model_name", "item_price", "cogs", "stock_on_hand",
    "sourcing_status", "be_stock", "avg_lead_time", "stddev_lead_time", "purchase_type",
)


def _ledger_fact(columns: tuple[str, ...]):
    def run(spark, root, countries=DEFAULT_COUNTRIES, run_date=DEFAULT_RUN_DATE, as_of=None) -> DataFrame:
        inp = _inputs(spark, root, countries, run_date)
        d = _as_of(run_date, as_of)
        return _facts_at(inp, _spine(inp, d), d).select("country", "sku_id", *columns)

    return run


last_request = _ledger_fact(("pr_creation_date", "last_pr_id", "incoming_stock"))
last_order = _ledger_fact(("po_creation_date", "last_order_id"))
last_rejected_request = _ledger_fact(("last_rejected_pr_date",))
last_inbound_date = _ledger_fact(("last_inbound_date",))
generated_flags = _ledger_fact(("pr_generated", "po_generated"))
in_progress_flags = _ledger_fact(("pr_in_progress", "po_in_progress"))
cancelled_flag = _ledger_fact(("cancelled_pr_po",))


def document_ages(spark, root, countries=DEFAULT_COUNTRIES, run_date=DEFAULT_RUN_DATE, as_of=None) -> DataFrame:
    inp = _inputs(spark, root, countries, run_date)
    d = _as_of(run_date, as_of)
    spine = _spine(inp, d)
    feats = availability.days_since_purchasable(_demand_at(inp, spine, d, last_purchasable=True))
    frame = _facts_at(inp, spine, d).join(feats, snap.KEY, "left")
    return reorder.document_ages(frame, inp.policy).select(
        "country", "sku_id", "days_pr_to_oos", "days_pr_to_po", "pr_age_days", "po_age_days"
    )


def reorder_recommendation(spark, root, countries=DEFAULT_COUNTRIES, run_date=DEFAULT_RUN_DATE,
                           as_of=None) -> DataFrame:
    """Which sourced SKUs to reorder at d: cover, safety stock, reorder point, decision."""
    inp = _inputs(spark, root, countries, run_date)
    d = _as_of(run_date, as_of)
    spine = _spine(inp, d).join(snap.supply_on(inp, [d]), snap.KEY, "inner").where(
        F.col("sourcing_status").isNotNull()
    )
    frame = (
        spine.join(_demand_at(inp, spine, d), snap.KEY, "left")
        .join(_facts_at(inp, spine, d), snap.KEY, "left")
    )
    return reorder.decide(frame, "pr_in_progress", inp.policy).select(
        "country", "sku_id", "l30d_adis", "coverage", "safety_stock", "reorder_point", "reorder_recommendation"
    )


def classify_stockout(spark, root, countries=DEFAULT_COUNTRIES, run_date=DEFAULT_RUN_DATE, as_of=None) -> DataFrame:
    inp = _inputs(spark, root, countries, run_date)
    d = _as_of(run_date, as_of)
    spine = _spine(inp, d)
    feats = availability.days_since_purchasable(_demand_at(inp, spine, d, last_purchasable=True))
    frame = (
        spine.join(snap.supply_on(inp, [d]).select(*snap.KEY, "sourcing_status"), snap.KEY, "left")
        .join(stock.stock_by_day(inp.mart, [d]), snap.KEY, "left")
        .join(_facts_at(inp, spine, d), snap.KEY, "left")
        .join(feats, snap.KEY, "left")
    )
    frame = stock.sellable(frame, inp.flash_reserved)
    return reorder.classify_stockout(frame, inp.policy).select("country", "sku_id", *reorder.STOCKOUT_FLAGS)


def format_report(spark, root, countries=DEFAULT_COUNTRIES, run_date=DEFAULT_RUN_DATE, as_of=None) -> DataFrame:
    inp = _inputs(spark, root, countries, run_date)
    d = _as_of(run_date, as_of)
    rows = snap.snapshot_rows(inp, [d])
    return reorder.format_report(rows).select("country", "as_of", "sku_id", *FORMAT_COLUMNS)


FORMAT_COLUMNS = (
    "stddev_lead_time", "avg_lead_time", "vol_days_sales", "safety_stock", "reorder_point", "coverage",
    "item_price", "cogs", "l30d_adis", "l8w_adis", *[f"w{k}_adis" for k in range(12, 0, -1)],
)


def atp_snapshot_frame(spark, root, countries=DEFAULT_COUNTRIES, run_date=DEFAULT_RUN_DATE,
                       as_of=None) -> DataFrame:
    """The full, rounded report rows of the availability snapshot at d."""
    inp = _inputs(spark, root, countries, run_date)
    d = _as_of(run_date, as_of)
    return reorder.format_report(snap.snapshot_rows(inp, [d])).select(*snap.REPORT_COLUMNS)


# Lead-time statistics and availability counts.

def _receipts(inp: RunInputs) -> DataFrame:
    supply_y = inp.supply.where(F.col("day") == F.lit(inp.yesterday))
    return summaries.receipt_days(inp.facts_ledger, supply_y, inp.policy)


def supplier_lead_time_scorecard(spark, root, countries=DEFAULT_COUNTRIES, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    inp = _inputs(spark, root, countries, run_date)
    return summaries.supplier_lead_time_scorecard(_receipts(inp), supply.supplier_lead_time(inp.supply))


def approx_lead_time_quantiles(spark, root, countries=DEFAULT_COUNTRIES, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    return summaries.approx_lead_time_quantiles(_receipts(_inputs(spark, root, countries, run_date)))


def approx_distinct_active_skus(spark, root, countries=DEFAULT_COUNTRIES, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    return summaries.approx_distinct_active_skus(_inputs(spark, root, countries, run_date).core)


def stockout_onsets(spark, root, countries=DEFAULT_COUNTRIES, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    inp = _inputs(spark, root, countries, run_date)
    return availability.stockout_onsets(inp.core, inp.yesterday, inp.policy)


def oos_before_window(spark, root, countries=DEFAULT_COUNTRIES, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    inp = _inputs(spark, root, countries, run_date)
    return availability.oos_before_window(inp.core, run_date - dt.timedelta(days=28))
