"""What happened after a reorder signal: the tracker and the request reports.

The four-weeks-ago snapshot is the cohort. Its recommended SKUs are followed
through requests, orders and receipts; the 56-day replay of decisions gives
the reorder triggers that the request and receipt reports measure.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.functions.columns import coverage_days
from stockwise.operators import availability, demand, history, ledger as ledger_ops, reorder, supply
from stockwise.plans.inputs import RunInputs
from stockwise.policy import report_dates

COHORT_COLUMNS = (
    "country", "sku_id", "reorder_date", "pr_id", "pr_date", "pr_quantity", "order_id", "po_date",
    "inbound_id", "inbound_time", "inbound_quantity",
)

LEG_COLUMNS = ("lead_time_rop_to_pr", "lead_time_pr_to_po", "lead_time_po_to_inbound", "lead_time_rop_to_inbound")

# Columns the tracker takes from the published W4 snapshot.
W4_CARRIED = (
    "country", "sku_id", "cluster", "category", "shopid", "shop_name", "supplier_id", "supplier_name",
    "merchandiser", "brand", "item_name", "model_name", "item_price", "cogs", "reorder_recommendation",
    "purchase_type", "avg_lead_time", "be_stock", "coverage", "reorder_point",
)

TRACKER_COLUMNS = (
    "country", "cluster", "category", "shopid", "shop_name", "supplier_id", "supplier_name",
    "merchandiser", "brand", "sku_id", "item_name", "model_name", "item_price", "cogs", "purchasable",
    "rop_to_oos", "reorder_recommendation", "adis_yesterday", "coverage_at_rop", "lead_time_rop_to_pr",
    "lead_time_pr_to_po", "lead_time_po_to_inbound", "lead_time_rop_to_inbound", "coverage_at_pr",
    "purchase_type", "previous_date_oos", "fulfillment_pct", "avg_lead_time", "total_90d_sales",
    "cancelled_pr_po", "be_stock", "coverage", "reorder_point",
)


def cohort_requests(inp: RunInputs, w4: DataFrame) -> DataFrame:
    """SKUs recommended at W4 with the active requests and live orders raised since.

    ``w4`` is the unrounded W4 snapshot (one row per SKU). A SKU without such a
    request keeps one row with empty request fields.
    """
    p = inp.policy
    dates = report_dates(inp.run_date)
    start, end = dates["W4"], dates["Y"]
    cohort = w4.where(F.col("reorder_recommendation") == "yes").select(
        "country", "sku_id", F.col("as_of").alias("reorder_date")
    )
    def in_range(c: str):
        return (F.col(c) >= F.lit(start)) & (F.col(c) < F.lit(end))

    reqs = inp.facts_ledger.where(
        F.col("pr_status").isin(list(p.active_pr))
        & in_range("pr_date")
        & (F.col("po_date").isNull() | (in_range("po_date") & F.col("po_status").isin(list(p.live_po))))
    ).select(*[c for c in COHORT_COLUMNS if c not in ("reorder_date",)])
    return cohort.join(reqs, ["country", "sku_id"], "left").select(*COHORT_COLUMNS).distinct()


def day_rows(profile: DataFrame) -> DataFrame:
    """One row per (country, sku_id, day): the day's row with the largest be_stock."""
    return profile.select(
        "country", "sku_id", "day", F.col("day_row.be_stock").alias("be_stock"),
        F.col("day_row.l30d_forecast").alias("l30d_forecast"),
    )


def coverage_after_request(inp: RunInputs, cohort: DataFrame) -> DataFrame:
    """Cover on the request date counting the requested quantity."""
    reqs = cohort.where(F.col("pr_id").isNotNull()).select(
        "country", "sku_id", "pr_id", "pr_date", "pr_quantity"
    ).distinct()
    rows = day_rows(inp.profile).withColumnRenamed("day", "pr_date")
    out = reqs.join(rows, ["country", "sku_id", "pr_date"], "left")
    return out.select(
        "country", "sku_id", "pr_id", "pr_date", "pr_quantity",
        coverage_days(F.col("be_stock") + F.col("pr_quantity"), F.col("l30d_forecast"), inp.policy).alias(
            "coverage_at_pr"
        ),
    )


def earliest_request(cohort_legs: DataFrame) -> DataFrame:
    """Per cohort SKU, the row whose request followed the signal soonest."""
    rank = F.struct(
        *[
            x
            for c in ("lead_time_rop_to_pr", "po_date", "inbound_time", "pr_id", "order_id", "inbound_id")
            for x in (F.col(c).isNull().alias(f"_n_{c}"), F.col(c))
        ],
        *[F.col(c) for c in ("pr_date", "pr_quantity", "lead_time_pr_to_po", "lead_time_po_to_inbound",
                             "lead_time_rop_to_inbound", "reorder_date")],
    )
    best = cohort_legs.groupBy("country", "sku_id").agg(F.min(rank).alias("_b"))
    return best.select(
        "country", "sku_id",
        *[F.col(f"_b.{c}").alias(c) for c in ("reorder_date", "pr_id", "pr_date", "pr_quantity", "order_id",
                                             "po_date", "inbound_id", "inbound_time", *LEG_COLUMNS)],
    )


def tracker_skus(inp: RunInputs, w4: DataFrame) -> DataFrame:
    """W4 snapshot SKUs whose supply row on yesterday has sourcing status 0."""
    y = report_dates(inp.run_date)["Y"]
    active = inp.supply_terms.where((F.col("day") == F.lit(y)) & (F.col("sourcing_status") == 0)).select(
        "country", "sku_id"
    )
    return w4.join(active, ["country", "sku_id"], "left_semi")


def stock_history(inp: RunInputs) -> DataFrame:
    dates = report_dates(inp.run_date)
    return availability.stock_history(inp.profile, dates["W4"], dates["Y"], inp.policy)


def days_to_stockout(inp: RunInputs, tracked: DataFrame, purch_y: DataFrame) -> DataFrame:
    """Days from W4 to the first stock-out, for W4 'yes' SKUs out of stock yesterday."""
    frame = tracked.select("country", "sku_id", "reorder_recommendation").join(
        purch_y, ["country", "sku_id"], "left"
    ).join(stock_history(inp), ["country", "sku_id"], "left")
    return frame.select("country", "sku_id", rop_to_oos(inp))


def rop_to_oos(inp: RunInputs) -> Column:
    ok = (F.col("reorder_recommendation") == "yes") & (F.col("purchasable_today") == "n") & F.col("first_onset").isNotNull()
    days = F.datediff("first_onset", F.lit(report_dates(inp.run_date)["W4"]))
    return F.when(ok, F.greatest(days, F.lit(0))).alias("rop_to_oos")


def replenishment_tracker(inp: RunInputs, w4: DataFrame) -> DataFrame:
    """Follow every W4 snapshot SKU still actively sourced yesterday (32 report columns).

    ``w4`` is the published (rounded) W4 snapshot; its text decision equals
    the unrounded one, since decisions are taken before rounding.
    """
    p = inp.policy
    dates = report_dates(inp.run_date)
    tracked = tracker_skus(inp, w4).select(*W4_CARRIED)
    cohort = history.lead_time_legs(cohort_requests(inp, w4))
    best = earliest_request(cohort)
    after = coverage_after_request(inp, cohort)
    fill = inp.fulfillment
    cov_w4 = availability.coverage_from_profile(inp.profile.where(F.col("day") == F.lit(dates["W4"])), p).select(
        "country", "sku_id", F.col("coverage").alias("coverage_at_rop")
    )
    followed = (
        best.join(after, ["country", "sku_id", "pr_id", "pr_date", "pr_quantity"], "left")
        .join(fill, ["country", "sku_id", "pr_id", "order_id"], "left")
        .join(cov_w4, ["country", "sku_id"], "left")
        .select("country", "sku_id", "coverage_at_rop", *LEG_COLUMNS, "coverage_at_pr", "fulfillment_pct")
    )
    purch_y = availability.listed_from_profile(inp.profile, [dates["Y"]]).select(
        "country", "sku_id", "purchasable_today", F.col("l30d_forecast").alias("adis_yesterday")
    )
    facts_y = ledger_ops.request_facts(inp.facts_ledger, [dates["Y"]], p).select("country", "sku_id", "cancelled_pr_po")
    frame = (
        tracked
        .join(purch_y, ["country", "sku_id"], "left")
        .join(followed, ["country", "sku_id"], "left")
        .join(stock_history(inp), ["country", "sku_id"], "left")
        .join(facts_y, ["country", "sku_id"], "left")
    )
    return frame.select(
        *[
            F.col("purchasable_today").alias("purchasable") if c == "purchasable"
            else F.coalesce(F.col(c), F.lit("no")).alias(c) if c == "cancelled_pr_po"
            else rop_to_oos(inp) if c == "rop_to_oos"
            else F.col(c)
            for c in TRACKER_COLUMNS
        ]
    )


def reorder_history(inp: RunInputs, skus: DataFrame) -> DataFrame:
    """The reorder decision replayed for every core day of the last 56 days, for ``skus``.

    Demand windows come from one pass over the SKUs' daily rows;
    in-progress is the open-supply test, with no age limit. Only the columns that
    a step needs are sent to it.
    """
    p = inp.policy
    y = report_dates(inp.run_date)["Y"]
    first = y - dt.timedelta(days=p.history_days - 1)
    keys = skus.select("country", "sku_id").distinct()
    rows = day_rows(inp.profile.where(F.col("day").between(F.lit(first), F.lit(y)))).join(keys, ["country", "sku_id"], "left_semi")
    feats = demand.sales_windows(
        inp.profile.where(F.col("day") <= F.lit(y)), rows.select("country", "sku_id", F.col("day").alias("as_of")), p,
        saved=inp.materialize,
    )
    sup = inp.supply_terms.select("country", "sku_id", "day", "avg_lead_time", "stddev_lead_time")
    ledger = inp.facts_ledger.join(keys, ["country", "sku_id"], "left_semi")
    frame = (
        rows.join(feats.withColumnRenamed("as_of", "day"), ["country", "sku_id", "day"], "left")
        .join(sup, ["country", "sku_id", "day"], "left")
    )
    frame = history.open_supply_by_day(frame, ledger, first, y, p)
    decided = reorder.decide(frame, "open_supply", p)
    return inp.kept(decided.select(
        "country", "sku_id", F.col("day").alias("reorder_date"), "reorder_recommendation", "reorder_point"
    ), "reorder_date")


def matched_triggers(inp: RunInputs, tracker: DataFrame) -> DataFrame:
    """Triggers (end of a 'yes' run) of tracked SKUs matched to the request that followed."""
    y = report_dates(inp.run_date)["Y"]
    hist = reorder_history(inp, tracker)
    trig = history.reorder_triggers(hist, "end")
    ledger = inp.facts_ledger.join(tracker.select("country", "sku_id"), ["country", "sku_id"], "left_semi")
    return history.match_trigger_to_request(trig, ledger, y, inp.policy)


def trigger_measures(inp: RunInputs, tracker: DataFrame, matches: DataFrame) -> DataFrame:
    """Per matched trigger: lead times, cover at signal and at request, and tracker attributes."""
    cov = availability.coverage_from_profile(inp.profile, inp.policy)
    at_rop = cov.select("country", "sku_id", F.col("day").alias("reorder_date"), F.col("coverage").alias("coverage_at_rop"))
    at_pr = cov.select("country", "sku_id", F.col("day").alias("pr_date"), F.col("coverage").alias("coverage_at_pr"))
    attrs = tracker.select("country", "sku_id", "supplier_name", "supplier_id", "cluster", "purchase_type")
    return (
        history.lead_time_legs(matches)
        .join(at_rop, ["country", "sku_id", "reorder_date"], "left")
        .join(at_pr, ["country", "sku_id", "pr_date"], "left")
        .join(attrs, ["country", "sku_id"], "left")
    )


def request_modes(measures: DataFrame) -> DataFrame:
    keys = ["country", "pr_id"]
    return history.mode_per(measures, keys, "cluster").join(
        history.mode_per(measures, keys, "purchase_type"), keys, "full"
    )


def _non_null(frame: DataFrame, keys: list[str]) -> DataFrame:
    for k in keys:
        frame = frame.where(F.col(k).isNotNull())
    return frame


def rop_to_pr_report(measures: DataFrame) -> DataFrame:
    """Per request and supplier: mean days from signal to request and cover at both moments."""
    keys = ["country", "pr_id", "supplier_name", "supplier_id"]
    means = _non_null(measures, keys).groupBy(*keys).agg(
        F.avg("lead_time_rop_to_pr").alias("lead_time_rop_to_pr"),
        F.avg("coverage_at_rop").alias("coverage_at_rop"),
        F.avg("coverage_at_pr").alias("coverage_at_pr"),
    )
    return means.join(request_modes(measures), ["country", "pr_id"], "left").select(
        *keys, "lead_time_rop_to_pr", "coverage_at_rop", "coverage_at_pr", "cluster", "purchase_type"
    )


def inbound_report(inp: RunInputs, measures: DataFrame) -> DataFrame:
    """Per request and order: the fastest receipt's lead times with the supplier's stated lead time."""
    y = report_dates(inp.run_date)["Y"]
    first = y - dt.timedelta(days=inp.policy.history_days - 1)
    rows = measures.where((F.col("inbound_time") >= F.lit(first)) & (F.col("inbound_time") <= F.lit(y)))
    keys = ["country", "pr_id", "order_id", "inbound_id", "supplier_name", "supplier_id"]
    groups = _non_null(rows, keys).groupBy(*keys).agg(
        F.avg("coverage_at_pr").alias("coverage_at_pr"),
        *[F.avg(c).alias(c) for c in LEG_COLUMNS],
    )
    pick = F.struct(
        F.col("lead_time_po_to_inbound").isNull().alias("_n"), "lead_time_po_to_inbound", "inbound_id",
        "supplier_id", "supplier_name", "coverage_at_pr", *[c for c in LEG_COLUMNS if c != "lead_time_po_to_inbound"],
    )
    best = groups.groupBy("country", "pr_id", "order_id").agg(F.min(pick).alias("_b")).select(
        "country", "pr_id", "order_id",
        *[F.col(f"_b.{c}").alias(c) for c in ("inbound_id", "supplier_name", "supplier_id", "coverage_at_pr",
                                             *LEG_COLUMNS)],
    )
    lead = supply.supplier_lead_time(inp.supply_terms)
    return (
        best.join(request_modes(measures), ["country", "pr_id"], "left")
        .join(lead, ["country", "supplier_id"], "left")
        .select(
            "country", "pr_id", "order_id", "inbound_id", "supplier_name", "supplier_id", "coverage_at_pr",
            *LEG_COLUMNS, "cluster", "purchase_type", "avg_lead_time",
        )
    )
