"""Extraction, publication and the whole resumable daily run.

A rerun, or a run restarted after a stop, replaces exactly the countries and
dates it covers and leaves other runs and countries untouched. All stages after
the extraction read the extracts, so a restart goes on from the same state of
the sources.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.operators import summaries
from stockwise.operators.reorder import STOCKOUT_FLAGS
from stockwise.plans import reports, storage, tracker as trk
from stockwise.plans.inputs import RunInputs
from stockwise.plans.snapshot import SNAPSHOT_COLUMNS
from stockwise.policy import DEFAULT_COUNTRIES, DEFAULT_POLICY, DEFAULT_RUN_DATE, report_dates
from stockwise.sources.csv import read_csv_extract, write_csv_extract

EXCEPTION_COMMON = (
    "country", "sku_id", "cluster", "category", "shopid", "shop_name", "supplier_id", "supplier_name",
    "merchandiser", "brand", "item_name", "model_name", "purchase_type", "stock_on_hand", "organic_sales",
    "be_stock",
)
OOS_LISTS = ("oos_14_days_no_pr", "oos_more_than_14_days_no_pr")


def exception_rows(snapshot: DataFrame) -> DataFrame:
    """One row per (list, country, sku_id) whose stock-out flag is set. Missing dates are filled as in the published snapshot."""
    entries = F.array(*[
        F.struct(F.lit(flag).alias("list"), (F.col(flag) == 1).alias("hit")) for flag in STOCKOUT_FLAGS
    ])
    rows = reports.with_purchasable_dates(snapshot).withColumn("_e", F.explode(entries)).where(F.col("_e.hit"))
    lst = F.col("_e.list")
    oos = lst.isin(list(OOS_LISTS))
    return rows.select(
        lst.alias("list"),
        *EXCEPTION_COMMON,
        F.when(oos, F.col("last_purchasable_date")).alias("last_purchasable_date"),
        F.when(oos, F.col("cancelled_pr_po")).alias("cancelled_pr_po"),
        F.when(oos, F.col("red_black_grey_lst_wk")).alias("red_black_grey_lst_wk"),
        F.when(lst == "pr_but_no_po", F.col("pr_creation_date"))
        .when(lst == "po_but_no_wh_stock", F.col("po_creation_date")).alias("doc_date"),
        F.when(lst == "pr_but_no_po", F.col("last_pr_id"))
        .when(lst == "po_but_no_wh_stock", F.col("last_order_id")).alias("doc_id"),
    )


def exception_lists(spark: SparkSession, root: str, countries: Sequence[str] = DEFAULT_COUNTRIES,
                    run_date: dt.date = DEFAULT_RUN_DATE, out: str | None = None) -> DataFrame:
    """The five action lists of yesterday's snapshot; each list is published as its own table."""
    inp = RunInputs(spark, root, countries, run_date).materialized()
    y = inp.yesterday
    rows = exception_rows(reports.snapshot_reports(inp, [y], {}, out))
    for flag in STOCKOUT_FLAGS:
        part = rows.where(F.col("list") == flag).withColumn("as_of", F.lit(y))
        reports.publish_table(inp, out, flag, part, y)
    return rows


def _load(inp: RunInputs, out: str | None, name: str, dates: Iterable[dt.date]) -> DataFrame:
    """A table that an earlier stage of the run has written."""
    return storage.current(inp.spark, reports.product_path(inp, name, out), inp.countries, dates)


REPORTS = (
    "atp_w2", "atp_y", *STOCKOUT_FLAGS, "replenishment_tracker", "rop_to_pr_report", "inbound_report",
)


def publish(inp: RunInputs, out: str | None, series: DataFrame, tracker: DataFrame, rop: DataFrame,
            inbound: DataFrame) -> DataFrame:
    """Publish the ten report tables of a run and count the rows per report and country."""
    y = inp.yesterday
    lists = exception_rows(series.where(F.col("as_of") == F.lit(y)))
    tables = {flag: lists.where(F.col("list") == flag) for flag in STOCKOUT_FLAGS}
    tables |= {"replenishment_tracker": tracker, "rop_to_pr_report": rop, "inbound_report": inbound}
    written = reports.publish_snapshots(inp, out, series)
    for name, table in tables.items():
        written[name] = reports.publish_table(inp, out, name, table.withColumn("as_of", F.lit(y)), y)
    return published_rows(inp, written)


def published_rows(inp: RunInputs, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per report and country, with 0 for a country without any."""
    counts = [t.groupBy("country").count().select(F.lit(name).alias("report"), "country", F.col("count").alias("rows"))
              for name, t in tables.items()]
    grid = inp.spark.createDataFrame([(r, c) for r in REPORTS for c in inp.countries], "report string, country string")
    as_of = F.when(F.col("report") == "atp_w2", F.lit(report_dates(inp.run_date)["W2"])).otherwise(F.lit(inp.yesterday))
    return grid.join(reduce(DataFrame.unionByName, counts), ["report", "country"], "left").select(
        "report", "country", as_of.alias("as_of"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def publish_report_tables(spark: SparkSession, root: str, countries: Sequence[str] = DEFAULT_COUNTRIES,
                          run_date: dt.date = DEFAULT_RUN_DATE, out: str | None = None) -> DataFrame:
    inp = RunInputs(spark, root, countries, run_date).materialized()
    series = reports.series(inp, out)
    _, tracker = reports._tracker(inp, out, series.where(F.col("as_of") == F.lit(report_dates(run_date)["W4"])))
    measures = reports.persist_measures(inp, tracker, out)
    rop = trk.rop_to_pr_report(measures)
    inbound = trk.inbound_report(inp, measures)
    return publish(inp, out, series, tracker, rop, inbound)


# Extract: the run input that it holds.
EXTRACTS = {
    "scan_daily_core": "core_scan",
    "scan_supply_info": "supply_scan",
    "scan_stock_mart": "mart",
    "scan_category_map": "category_map",
    "scan_item_profile": "items",
    "procurement_ledger": "ledger_all",
    "sku_purchase_type": "purchase_types",
    "sku_brand": "brands",
    "flash_reserved_stock": "flash_reserved",
}
# Read from files and only cut: written by the tasks that read them, without a shuffle.
LARGE_EXTRACTS = ("scan_daily_core", "scan_supply_info", "scan_stock_mart")
# Copied whole, as ledger facts are built from them and they have no country column.
LEDGER_SOURCES = ("purchase_request", "purchase_request_sku", "purchase_order", "purchase_order_sku", "inbound_sku")


def _extract_path(inp: RunInputs, out: str | None, name: str) -> str:
    return os.path.join(storage.run_folder(inp.spark, inp.root, out), "extracts", inp.run_date.isoformat(), name)


def extract_country_inputs(spark: SparkSession, root: str, countries: Sequence[str] = DEFAULT_COUNTRIES,
                           run_date: dt.date = DEFAULT_RUN_DATE, out: str | None = None) -> DataFrame:
    """Write one table per extract, partitioned by country; count rows per extract and country.

    Sources are read with declared schemas, so an unreadable date fails the run.
    """
    inp = RunInputs(spark, root, countries, run_date)
    counts = []
    for name, frame in EXTRACTS.items():
        back = storage.replace(getattr(inp, frame), _extract_path(inp, out, name), countries, [run_date],
                               rebalanced=name not in LARGE_EXTRACTS)
        counts.append(back.groupBy("country").count().select(F.lit(name).alias("extract"), "country", F.col("count").alias("rows")))
    grid = spark.createDataFrame([(e, c) for e in EXTRACTS for c in countries], "extract string, country string")
    return grid.join(reduce(DataFrame.unionByName, counts), ["extract", "country"], "left").select(
        "extract", "country", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def copy_ledger_sources(inp: RunInputs, out: str | None) -> None:
    """Copy the purchase tables beside the extracts, so that later stages see one state of all sources."""
    for name in LEDGER_SOURCES:
        storage.replace(inp.raw(name), _extract_path(inp, out, name), inp.countries, [inp.run_date], [])


def extracted_inputs(inp: RunInputs, out: str | None) -> RunInputs:
    """The run's inputs as they were extracted, whatever has happened to the sources since."""
    read = lambda name: storage.current(inp.spark, _extract_path(inp, out, name), inp.countries, [inp.run_date], None)
    whole = lambda name: storage.latest(inp.spark, _extract_path(inp, out, name))
    prepared = {frame: read(name) for name, frame in EXTRACTS.items()} | {name: whole(name) for name in LEDGER_SOURCES}
    return RunInputs(inp.spark, inp.root, inp.countries, inp.run_date, inp.policy, prepared=prepared).materialized()


STAGES = ("extract", "series", "tracker", "rop_to_pr_report", "inbound_report", "publish")


def _marker(inp: RunInputs, out: str | None, stage: str) -> str:
    return os.path.join(storage.run_folder(inp.spark, inp.root, out), "stages", inp.run_date.isoformat(), stage)


def _done(inp: RunInputs, out: str | None, stage: str) -> bool:
    try:
        got = inp.spark.read.parquet(_marker(inp, out, stage)).where(
            F.col("country").isin(list(inp.countries))
        ).select("country").distinct().count()
    except AnalysisException:
        return False
    return got == len(set(inp.countries))


def _mark(inp: RunInputs, out: str | None, stage: str) -> None:
    marks = summaries.country_grid(inp.spark, inp.countries).select("country").withColumn(
        "finished", F.current_timestamp()
    )
    storage.write_partitioned(marks, _marker(inp, out, stage), ["country"])


def daily_report_run(spark: SparkSession, root: str, countries: Sequence[str] = DEFAULT_COUNTRIES,
                     run_date: dt.date = DEFAULT_RUN_DATE, skip: Sequence[str] = (),
                     out: str | None = None) -> DataFrame:
    """The whole daily run. A stage in ``skip`` whose output for the run date is
    persisted is reused; each stage marks itself done only after its tables are
    written, so a run restarted after a stop redoes at most the stage it was in.
    """
    inp = RunInputs(spark, root, countries, run_date, DEFAULT_POLICY)
    dates = report_dates(run_date)
    y = dates["Y"]

    def reuse(stage: str) -> bool:
        return stage in skip and _done(inp, out, stage)

    if reuse("publish"):
        return published_rows(inp, {
            name: storage.current(spark, os.path.join(storage.run_folder(spark, root, out), "published", name), countries,
                                  [dates["W2"] if name == "atp_w2" else y]) for name in REPORTS
        })
    if not reuse("extract"):
        extract_country_inputs(spark, root, countries, run_date, out)
        copy_ledger_sources(inp, out)
        _mark(inp, out, "extract")
    inp = extracted_inputs(inp, out)
    if not reuse("series"):
        reports.series(inp, out)
        _mark(inp, out, "series")
    series = _load(inp, out, "atp_snapshot_series", dates.values())
    if not reuse("tracker"):
        reports._tracker(inp, out, series.where(F.col("as_of") == F.lit(dates["W4"])))
        _mark(inp, out, "tracker")
    tracker = _load(inp, out, "replenishment_tracker", [y]).drop("as_of")
    if not (reuse("rop_to_pr_report") and reuse("inbound_report")):
        measures = reports.persist_measures(inp, tracker, out)
        for stage, report in (("rop_to_pr_report", trk.rop_to_pr_report), ("inbound_report", partial(trk.inbound_report, inp))):
            if not reuse(stage):
                reports._persist(inp, report(measures).withColumn("as_of", F.lit(y)), stage, out)
                _mark(inp, out, stage)
    rop = _load(inp, out, "rop_to_pr_report", [y]).drop("as_of")
    inbound = _load(inp, out, "inbound_report", [y]).drop("as_of")
    result = publish(inp, out, series, tracker, rop, inbound)
    _mark(inp, out, "publish")
    return result


def csv_extract_roundtrip(spark: SparkSession, root: str, countries: Sequence[str] = DEFAULT_COUNTRIES,
                          run_date: dt.date = DEFAULT_RUN_DATE, out: str | None = None) -> DataFrame:
    """Write the supply extract as CSV (nulls as n.a.) and read it back with its schema."""
    inp = RunInputs(spark, root, countries, run_date)
    df = inp.supply_scan
    path = os.path.join(storage.run_folder(spark, root, out), "csv", run_date.isoformat(), "scan_supply_info")
    write_csv_extract(df, path)
    return read_csv_extract(spark, path, df.schema)


def rolling_atp_backfill(spark: SparkSession, root: str, countries: Sequence[str] = DEFAULT_COUNTRIES,
                         run_date: dt.date = DEFAULT_RUN_DATE, first: dt.date | None = None,
                         last: dt.date | None = None, out: str | None = None) -> DataFrame:
    """Snapshots for every day of [first, last] in one plan, each linked to the one 14 days earlier.

    Writing replaces only the days in the range.
    """
    inp = RunInputs(spark, root, countries, run_date).materialized()
    last = last or inp.yesterday
    first = first or run_date - dt.timedelta(days=inp.policy.history_days)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    previous = {d: d - dt.timedelta(days=14) for d in days if d - dt.timedelta(days=14) >= first}
    rows = reports.snapshot_reports(inp, days, previous, out, "atp_backfill", every_day=True)
    return rows.select(*SNAPSHOT_COLUMNS)


def stockout_cause_counts(spark: SparkSession, root: str, countries: Sequence[str] = DEFAULT_COUNTRIES,
                          run_date: dt.date = DEFAULT_RUN_DATE, as_of: dt.date | None = None,
                          out: str | None = None) -> DataFrame:
    inp = RunInputs(spark, root, countries, run_date).materialized()
    d = as_of or inp.yesterday
    return summaries.stockout_cause_counts(reports.snapshot_reports(inp, [d], {}, out), countries, d)


def tracker_country_metrics(spark: SparkSession, root: str, countries: Sequence[str] = DEFAULT_COUNTRIES,
                            run_date: dt.date = DEFAULT_RUN_DATE, out: str | None = None) -> DataFrame:
    inp = RunInputs(spark, root, countries, run_date).materialized()
    _, tracker = reports._tracker(inp, out)
    return summaries.tracker_country_metrics(tracker, countries, inp.yesterday)


# Snapshot metrics compared across countries: seven shown on their own, the
# rest summed into one "others" line, for each of the three report dates.
MAIN_METRICS = (
    "sourced_skus", "purchasable_skus", "reorder_yes", "stock_sync_issue", "oos_14_days_no_pr",
    "pr_but_no_po", "po_but_no_wh_stock",
)
OTHER_METRICS = (
    "oos_more_than_14_days_no_pr", "cancelled_pr_po", "red_black_grey_lst_wk", "pr_in_progress",
    "po_in_progress", "pr_generated",
)


def regional_atp_summary(spark: SparkSession, root: str, countries: Sequence[str] = DEFAULT_COUNTRIES,
                         run_date: dt.date = DEFAULT_RUN_DATE, out: str | None = None) -> DataFrame:
    """Per report date and metric, one column per country in the fixed order; minor metrics as 'others'."""
    inp = RunInputs(spark, root, countries, run_date).materialized()
    series = reports.series(inp, out)
    yes = {"purchasable_skus": ("purchasable_today", "y"), "reorder_yes": ("reorder_recommendation", "yes"),
           "cancelled_pr_po": ("cancelled_pr_po", "yes"), "red_black_grey_lst_wk": ("red_black_grey_lst_wk", "yes"),
           "pr_in_progress": ("pr_in_progress", "y"), "po_in_progress": ("po_in_progress", "y"),
           "pr_generated": ("pr_generated", "y")}
    counts = {"sourced_skus": F.count(F.lit(1))}
    for m in (*MAIN_METRICS, *OTHER_METRICS):
        if m in yes:
            c, v = yes[m]
            counts[m] = F.count(F.when(F.col(c) == v, 1))
        elif m != "sourced_skus":
            counts[m] = F.sum(F.col(m))
    per = series.groupBy("country", "as_of").agg(*[e.cast("bigint").alias(m) for m, e in counts.items()])
    metrics = {m: F.col(m) for m in MAIN_METRICS}
    metrics["others"] = sum((F.col(m) for m in OTHER_METRICS[1:]), F.col(OTHER_METRICS[0]))
    long = summaries.unpivot_metrics(per, ["country", "as_of"], metrics)
    wide = summaries.side_by_side(long, ["as_of", "metric"], countries)
    return wide.select("as_of", "metric", *[F.col(c).cast("bigint").alias(c) for c in countries])


def regional_replenishment_summary(spark: SparkSession, root: str, countries: Sequence[str] = DEFAULT_COUNTRIES,
                                   run_date: dt.date = DEFAULT_RUN_DATE, out: str | None = None) -> DataFrame:
    """Twelve tracker metrics per country side by side with the report date; no report stays empty."""
    inp = RunInputs(spark, root, countries, run_date).materialized()
    _, tracker = reports._tracker(inp, out)
    per = tracker.groupBy("country").agg(
        F.count(F.lit(1)).alias("tracked_skus"),
        F.count(F.when(F.col("reorder_recommendation") == "yes", 1)).alias("recommended"),
        F.count("lead_time_rop_to_pr").alias("requested"),
        F.count("lead_time_po_to_inbound").alias("received"),
        F.count(F.when(F.col("purchasable") == "n", 1)).alias("out_of_stock_yesterday"),
        F.count("rop_to_oos").alias("stocked_out_after_signal"),
        F.count(F.when(F.col("cancelled_pr_po") == "yes", 1)).alias("cancelled"),
        *[F.avg(src).alias(name) for name, src in summaries.TRACKER_MEANS.items()],
    )
    metric_names = [c for c in per.columns if c != "country"]
    long = summaries.unpivot_metrics(per, ["country"], {m: F.col(m) for m in metric_names})
    wide = summaries.side_by_side(long, ["metric"], countries)
    for c in countries:
        if c not in wide.columns:
            wide = wide.withColumn(c, F.lit(None).cast("double"))
    return wide.select(F.lit(inp.yesterday).alias("report_date"), "metric", *countries)
