"""Laws the reports must obey whatever the data: bounds, exclusivity, isolation, plan shape."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stockwise.operators.reorder import STOCKOUT_FLAGS
from stockwise.plans import jobs, reports
from stockwise.plans.inputs import RunInputs


def test_trimmed_demand_never_exceeds_plain_mean(spark, sf001):
    inp = RunInputs(spark, sf001)
    d = inp.yesterday
    rows = inp.core.where(
        (F.col("day") >= F.date_sub(F.lit(d), 29)) & (F.col("day") <= F.lit(d)) & F.col("sales").isNotNull()
        & ~F.coalesce(F.col("real_sales") == "x", F.lit(False))
    )
    plain = rows.groupBy("country", "sku_id").agg(F.avg("sales").alias("m"))
    trimmed = jobs.trimmed_demand(spark, sf001)
    bad = trimmed.join(plain, ["country", "sku_id"]).where(F.col("l30d_adis") > F.col("m") + 1e-9)
    assert bad.count() == 0


def test_snapshot_keys_unique_and_flags_exclusive(spark, sf001):
    snap = reports.atp_snapshot_series(spark, sf001)
    assert snap.count() == snap.select("country", "as_of", "sku_id").distinct().count()
    total = sum((F.col(f) for f in STOCKOUT_FLAGS[1:]), F.col(STOCKOUT_FLAGS[0]))
    assert snap.where(total > 1).count() == 0


def test_po_in_progress_implies_pr_in_progress(spark, sf001):
    flags = jobs.in_progress_flags(spark, sf001)
    assert flags.where((F.col("po_in_progress") == "y") & (F.col("pr_in_progress") != "y")).count() == 0


def test_prior_recommendation_links_the_previous_snapshot(spark, sf001):
    snap = reports.atp_snapshot_series(spark, sf001)
    dates = sorted(r.as_of for r in snap.select("as_of").distinct().collect())
    assert len(dates) == 3
    assert snap.where((F.col("as_of") == dates[0]) & F.col("prior_recommendation").isNotNull()).count() == 0
    prev = snap.where(F.col("as_of") == dates[1]).select(
        "country", "sku_id", F.col("reorder_recommendation").alias("want")
    )
    last = snap.where(F.col("as_of") == dates[2]).join(prev, ["country", "sku_id"], "left")
    assert last.where(~F.col("prior_recommendation").eqNullSafe(F.col("want"))).count() == 0


def test_countries_are_independent(spark, sf001):
    together = jobs.reorder_recommendation(spark, sf001)
    apart = None
    for c in ("MY", "TH", "TW", "ID", "VN", "PH"):
        one = jobs.reorder_recommendation(spark, sf001, countries=[c])
        apart = one if apart is None else apart.unionByName(one)
    assert together.exceptAll(apart).count() == 0
    assert apart.exceptAll(together).count() == 0


def test_results_ignore_partition_count(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        three = jobs.reorder_recommendation(spark, sf001).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        seventeen = jobs.reorder_recommendation(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, three)) == sorted(map(tuple, seventeen))


def test_replayed_demand_equals_the_snapshot_demand(spark, sf001):
    """The 56-day replay and the one-date plan agree on yesterday's decision."""
    hist = reports.reorder_history(spark, sf001)
    inp = RunInputs(spark, sf001)
    y = inp.yesterday
    one = jobs.trimmed_demand(spark, sf001)
    replay_days = hist.where(F.col("reorder_date") == F.lit(y)).select("country", "sku_id")
    assert replay_days.count() > 0
    # Same windows: the replay's demand is the single-date demand, so its
    # reorder point uses the same volatility; compare on the shared SKUs.
    snap = jobs.reorder_recommendation(spark, sf001).select("country", "sku_id", "reorder_point")
    both = hist.where(F.col("reorder_date") == F.lit(y)).join(
        snap.withColumnRenamed("reorder_point", "rp"), ["country", "sku_id"]
    )
    assert both.where(F.abs(F.col("reorder_point") - F.col("rp")) > 1e-9).count() == 0
    assert one.count() > 0


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["reorder_recommendation", "trimmed_demand", "in_progress_flags"])
def test_plans_have_no_python_or_cartesian_steps(spark, sf001, name):
    plan = _plan_text(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_filters_reach_the_scan(spark, sf001):
    plan = _plan_text(jobs.scan_daily_core(spark, sf001))
    assert "PushedFilters" in plan and "contract_type" in plan


def test_odd_rows_run_through_the_snapshot(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables next to the scale folders")
    snap = reports.atp_snapshot(spark, odd)
    assert snap.count() == snap.select("country", "sku_id").distinct().count()


def test_shop_names_decode_like_utf8_with_replacement(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "item_profile.parquet")).to_pylist()
    want = sorted((
        (r["itemid"], r["modelid"], r["country"],
         None if r["shop_name"] is None else bytes(r["shop_name"]).decode("utf-8", errors="replace"))
        for r in table if r["is_b2c"] == 1
    ), key=str)
    got = sorted(((r.itemid, r.modelid, r.country, r.shop_name)
                  for r in jobs.scan_item_profile(spark, sf001).collect()), key=str)
    assert got == want
