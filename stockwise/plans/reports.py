"""Published reports: snapshots, the tracker and the request reports, persisted per run.

Each report is computed as one lazy plan over all countries, written as a
Parquet table partitioned by run date, country and as-of date, and read back.
Reading back cuts the lineage (a lost executor recomputes from the table,
not from the sources) and lets later stages use the persisted snapshot.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwise.functions.columns import strip_control_chars
from stockwise.operators import availability, history, reorder, stock
from stockwise.plans import snapshot as snap, storage, tracker as trk
from stockwise.plans.inputs import RunInputs
from stockwise.policy import DEFAULT_COUNTRIES, DEFAULT_POLICY, DEFAULT_RUN_DATE, Policy, report_dates

def _persist(inp: RunInputs, df: DataFrame, name: str, out: str | None,
             dates: Sequence[dt.date] | None = None, rebalanced: bool = True) -> DataFrame:
    """Write ``df`` as this run's table ``name`` and return the rows read back.

    ``dates`` are the as-of dates written (default: yesterday).
    """
    return storage.replace(df, product_path(inp, name, out), inp.countries, dates or [inp.yesterday], rebalanced=rebalanced)


def product_path(inp: RunInputs, name: str, out: str | None) -> str:
    """Folder of one of a run's tables."""
    return os.path.join(storage.run_folder(inp.spark, inp.root, out), name, inp.run_date.isoformat())


def publish_table(inp: RunInputs, out: str | None, report: str, df: DataFrame, as_of: dt.date) -> DataFrame:
    """Publish a report with clean text, by country and as-of date; return the rows read back."""
    clean = df.withColumns({c: strip_control_chars(c) for c, t in df.dtypes if t == "string" and c != "country"})
    path = os.path.join(storage.run_folder(inp.spark, inp.root, out), "published", report)
    return storage.replace(clean, path, inp.countries, [as_of], ["country", "as_of"])


def _prior(rows: DataFrame, previous: dict[dt.date, dt.date]) -> DataFrame:
    """prior_recommendation: the same SKU's decision in the previous snapshot, if any."""
    days = Window.partitionBy("country", "sku_id").orderBy(F.unix_date("as_of"))
    prior = F.lit(None).cast("string")
    for gap in sorted({(d - p).days for d, p in previous.items()}):
        dates = sorted(d for d, p in previous.items() if (d - p).days == gap)
        then = F.max("reorder_recommendation").over(days.rangeBetween(-gap, -gap))
        prior = F.when(F.col("as_of").isin(dates), then).otherwise(prior)
    return rows.withColumn("prior_recommendation", prior)


def snapshot_reports(inp: RunInputs, dates: Sequence[dt.date], previous: dict[dt.date, dt.date],
                     out: str | None = None, name: str | None = "atp_snapshot", every_day: bool = False) -> DataFrame:
    """Rounded full report rows at each date, linked to the previous snapshot.

    They are persisted as the table ``name``, with the dates' costs beside it, unless that is None.
    """
    rows = snap.snapshot_rows(inp, dates, every_day=every_day)
    rows = _prior(rows, previous) if previous else rows
    report = reorder.format_report(rows).select(*snap.REPORT_COLUMNS)
    if name is None:
        return report
    _persist(inp, day_costs(inp, dates), f"{name}_costs", out, dates)
    return _persist(inp, report, name, out, dates, rebalanced=not every_day)


def day_costs(inp: RunInputs, dates: Sequence[dt.date]) -> DataFrame:
    """Each day's cost per SKU."""
    return stock.stock_by_day(inp.mart, dates).select("country", "sku_id", "as_of", "cogs")


def _inputs(spark, root, countries, run_date, policy=DEFAULT_POLICY) -> RunInputs:
    """A report's plan reads the daily profile and the ledger in many places: both are saved once."""
    return RunInputs(spark, root, countries, run_date, policy).materialized()


def atp_snapshot(spark: SparkSession, root: str, countries: Sequence[str] = DEFAULT_COUNTRIES,
                 run_date: dt.date = DEFAULT_RUN_DATE, as_of: dt.date | None = None,
                 out: str | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The availability snapshot at d: full report rows are written, the key columns returned."""
    inp = _inputs(spark, root, countries, run_date, policy)
    d = as_of or inp.yesterday
    return snapshot_reports(inp, [d], {}, out).select(*snap.SNAPSHOT_COLUMNS)


def snapshot_costs(spark: SparkSession, root: str, countries: Sequence[str] = DEFAULT_COUNTRIES,
                   run_date: dt.date = DEFAULT_RUN_DATE, as_of: dt.date | None = None) -> DataFrame:
    """The day's per-SKU cost that accompanies a snapshot."""
    inp = _inputs(spark, root, countries, run_date)
    d = as_of or inp.yesterday
    return day_costs(inp, [d])


def series(inp: RunInputs, out: str | None = None) -> DataFrame:
    """Snapshots at W4, W2 and Y, each linked to the previous one; persisted."""
    dates = report_dates(inp.run_date)
    previous = {dates["W2"]: dates["W4"], dates["Y"]: dates["W2"]}
    return snapshot_reports(inp, [dates["W4"], dates["W2"], dates["Y"]], previous, out, "atp_snapshot_series")


def atp_snapshot_series(spark: SparkSession, root: str, countries: Sequence[str] = DEFAULT_COUNTRIES,
                        run_date: dt.date = DEFAULT_RUN_DATE, out: str | None = None) -> DataFrame:
    """The linked snapshots of the three report dates; those of W2 and Y are published."""
    inp = _inputs(spark, root, countries, run_date)
    rows = series(inp, out)
    publish_snapshots(inp, out, rows)
    return rows.select(*snap.SNAPSHOT_COLUMNS)


def publish_snapshots(inp: RunInputs, out: str | None, rows: DataFrame) -> dict[str, DataFrame]:
    """Publish the W2 and Y snapshots of a series."""
    dates = {"atp_w2": report_dates(inp.run_date)["W2"], "atp_y": inp.yesterday}
    return {name: publish_table(inp, out, name, published_snapshot(rows.where(F.col("as_of") == F.lit(d))), d)
            for name, d in dates.items()}


def with_purchasable_dates(rows: DataFrame) -> DataFrame:
    """A snapshot whose missing last purchasable dates are the earliest of their country and day."""
    earliest = rows.groupBy("country", "as_of").agg(F.min("last_purchasable_date").alias("_e"))
    return rows.join(F.broadcast(earliest), ["country", "as_of"], "left").withColumn(
        "last_purchasable_date", F.coalesce(F.col("last_purchasable_date"), F.col("_e"))
    ).drop("_e")


def published_snapshot(rows: DataFrame) -> DataFrame:
    """The published copy of a snapshot: no document ids, backfilled dates."""
    return with_purchasable_dates(rows).drop("last_pr_id", "last_order_id")


def backfill_purchasable_date(spark: SparkSession, root: str, countries: Sequence[str] = DEFAULT_COUNTRIES,
                              run_date: dt.date = DEFAULT_RUN_DATE, out: str | None = None) -> DataFrame:
    inp = _inputs(spark, root, countries, run_date)
    dates = report_dates(run_date)
    rows = series(inp, out).where(F.col("as_of").isin([dates["W2"], dates["Y"]]))
    return published_snapshot(rows).select("country", "as_of", "sku_id", "last_purchasable_date")


def w4_snapshot(inp: RunInputs, out: str | None = None) -> DataFrame:
    """The snapshot of four weeks before the run, computed and persisted."""
    w4 = report_dates(inp.run_date)["W4"]
    return snapshot_reports(inp, [w4], {}, out, "atp_snapshot_w4")


def _tracker(inp: RunInputs, out: str | None = None, w4: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    w4 = w4_snapshot(inp, out) if w4 is None else w4
    report = trk.replenishment_tracker(inp, w4).withColumn("as_of", F.lit(inp.yesterday))
    persisted = _persist(inp, report, "replenishment_tracker", out).drop("as_of")
    return w4, persisted


def replenishment_tracker(spark: SparkSession, root: str, countries: Sequence[str] = DEFAULT_COUNTRIES,
                          run_date: dt.date = DEFAULT_RUN_DATE, out: str | None = None) -> DataFrame:
    inp = _inputs(spark, root, countries, run_date)
    return _tracker(inp, out)[1]


def persist_measures(inp: RunInputs, tracker: DataFrame, out: str | None = None) -> DataFrame:
    """Matched triggers with their lead times and cover, written once and read back.

    Both request reports aggregate these rows several ways; reading them from
    a table keeps the replay and the as-of match from being recomputed for
    each branch.
    """
    inp = inp.materialized()
    measures = trk.trigger_measures(inp, tracker, trk.matched_triggers(inp, tracker))
    stamped = measures.withColumn("as_of", F.lit(inp.yesterday))
    return _persist(inp, stamped, "trigger_measures", out).drop("as_of")


def _measures(inp: RunInputs, out: str | None = None) -> DataFrame:
    _, tracker = _tracker(inp, out)
    return persist_measures(inp, tracker, out)


def rop_to_pr_report(spark: SparkSession, root: str, countries: Sequence[str] = DEFAULT_COUNTRIES,
                     run_date: dt.date = DEFAULT_RUN_DATE, out: str | None = None) -> DataFrame:
    inp = _inputs(spark, root, countries, run_date)
    report = trk.rop_to_pr_report(_measures(inp, out)).withColumn("as_of", F.lit(inp.yesterday))
    return _persist(inp, report, "rop_to_pr_report", out).drop("as_of")


def inbound_report(spark: SparkSession, root: str, countries: Sequence[str] = DEFAULT_COUNTRIES,
                   run_date: dt.date = DEFAULT_RUN_DATE, out: str | None = None) -> DataFrame:
    inp = _inputs(spark, root, countries, run_date)
    report = trk.inbound_report(inp, _measures(inp, out)).withColumn("as_of", F.lit(inp.yesterday))
    return _persist(inp, report, "inbound_report", out).drop("as_of")


# Intermediate tracker steps, each as its own query.

def cohort_requests(spark, root, countries=DEFAULT_COUNTRIES, run_date=DEFAULT_RUN_DATE, out=None) -> DataFrame:
    inp = _inputs(spark, root, countries, run_date)
    return trk.cohort_requests(inp, w4_snapshot(inp, out))


def coverage_after_request(spark, root, countries=DEFAULT_COUNTRIES, run_date=DEFAULT_RUN_DATE,
                           out=None) -> DataFrame:
    inp = _inputs(spark, root, countries, run_date)
    return trk.coverage_after_request(inp, trk.cohort_requests(inp, w4_snapshot(inp, out)))


def lead_time_legs(spark, root, countries=DEFAULT_COUNTRIES, run_date=DEFAULT_RUN_DATE, out=None) -> DataFrame:
    inp = _inputs(spark, root, countries, run_date)
    legs = history.lead_time_legs(trk.cohort_requests(inp, w4_snapshot(inp, out)))
    return legs.select("country", "sku_id", "pr_id", "order_id", "inbound_id", *trk.LEG_COLUMNS)


def earliest_request(spark, root, countries=DEFAULT_COUNTRIES, run_date=DEFAULT_RUN_DATE, out=None) -> DataFrame:
    inp = _inputs(spark, root, countries, run_date)
    legs = history.lead_time_legs(trk.cohort_requests(inp, w4_snapshot(inp, out)))
    return trk.earliest_request(legs).select(
        "country", "sku_id", "pr_id", "order_id", "inbound_id", *trk.LEG_COLUMNS
    )


def days_to_stockout(spark, root, countries=DEFAULT_COUNTRIES, run_date=DEFAULT_RUN_DATE, out=None) -> DataFrame:
    inp = _inputs(spark, root, countries, run_date)
    tracked = trk.tracker_skus(inp, w4_snapshot(inp, out))
    purch_y = availability.listed_from_profile(inp.profile, [inp.yesterday]).select(
        "country", "sku_id", "purchasable_today"
    )
    return trk.days_to_stockout(inp, tracked, purch_y)


def reorder_history(spark, root, countries=DEFAULT_COUNTRIES, run_date=DEFAULT_RUN_DATE, out=None) -> DataFrame:
    inp = _inputs(spark, root, countries, run_date)
    tracked = trk.tracker_skus(inp, w4_snapshot(inp, out))
    return trk.reorder_history(inp, tracked)


def reorder_triggers(spark, root, countries=DEFAULT_COUNTRIES, run_date=DEFAULT_RUN_DATE, edge: str = "end",
                     out=None) -> DataFrame:
    return history.reorder_triggers(reorder_history(spark, root, countries, run_date, out), edge)


def latest_reorder_block(spark, root, countries=DEFAULT_COUNTRIES, run_date=DEFAULT_RUN_DATE,
                         out=None) -> DataFrame:
    return history.latest_reorder_block(reorder_history(spark, root, countries, run_date, out))


def match_trigger_to_request(spark, root, countries=DEFAULT_COUNTRIES, run_date=DEFAULT_RUN_DATE,
                             out=None) -> DataFrame:
    inp = _inputs(spark, root, countries, run_date)
    tracked = trk.tracker_skus(inp, w4_snapshot(inp, out))
    trig = history.reorder_triggers(trk.reorder_history(inp, tracked), "end")
    return history.match_trigger_to_request(trig, inp.facts_ledger, inp.yesterday, inp.policy)


def open_supply_by_day(spark, root, countries=DEFAULT_COUNTRIES, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    inp = _inputs(spark, root, countries, run_date)
    y = inp.yesterday
    first = y - dt.timedelta(days=inp.policy.history_days - 1)
    days = inp.core.where((F.col("day") >= F.lit(first)) & (F.col("day") <= F.lit(y))).select(
        "country", "sku_id", "day"
    ).distinct()
    return history.open_supply_by_day(days, inp.facts_ledger, first, y, inp.policy)
