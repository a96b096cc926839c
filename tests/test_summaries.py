"""Country and supplier summaries of small hand-worked tables."""

from stockwise.operators import summaries
from stockwise.plans import reports
from world import ago, write_tables


def test_tracker_metrics_of_each_country(spark):
    rows = [("MY", "yes", 4, 2, 3, 9, 0.5), ("MY", "yes", 6, None, None, None, None), ("MY", "no", None, None, None, None, None)]
    schema = "country string, reorder_recommendation string, lead_time_rop_to_pr int, lead_time_pr_to_po int, lead_time_po_to_inbound int, " \
             "lead_time_rop_to_inbound int, fulfillment_pct double"
    got = summaries.tracker_country_metrics(spark.createDataFrame(rows, schema), ["TH", "MY"], ago(1)).collect()
    assert {tuple(r) for r in got} == {
        ("MY", ago(1), 3, 2, 2, 1, 5.0, 2.0, 3.0, 9.0, 0.5), ("TH", ago(1), 0, 0, 0, 0, None, None, None, None, None)
    }


def test_quantiles_of_receipts(spark):
    days = [("MY", 1, n) for n in range(1, 101)] + [("MY", 2, -3)]
    got = summaries.approx_lead_time_quantiles(spark.createDataFrame(days, "country string, supplier_id bigint, days int")).collect()
    found = {r.supplier_id: r for r in got}
    assert tuple(found[2])[2:] == (1, -3, -3) and found[1].receipts == 100
    assert abs(found[1].p50_days - 50) <= 2 and abs(found[1].p90_days - 90) <= 2


def test_distinct_skus_of_a_day(spark):
    rows = [("MY", ago(1), f"s{n}", "x" if n % 4 == 0 else None if n % 4 == 1 else "5") for n in range(2000)] * 2
    rows += [("MY", ago(1), "s0", "3"), ("MY", ago(2), "s0", "x")]
    core = spark.createDataFrame(rows, "country string, day date, sku_id string, real_sales string")
    got = {r.day: r for r in summaries.approx_distinct_active_skus(core).collect()}
    assert got[ago(1)].listed_skus == 2000 and abs(got[ago(1)].purchasable_skus - 1501) <= 75
    assert (got[ago(2)].listed_skus, got[ago(2)].purchasable_skus) == (1, 0)


def test_countries_side_by_side(spark):
    rows = [("a", "TH", 2.0), ("a", "MY", 1.0), ("b", "TH", 3.0), ("b", "SG", 9.0)]
    got = summaries.side_by_side(spark.createDataFrame(rows, "metric string, country string, value double"), ["metric"], ["MY", "TH"])
    assert got.columns == ["metric", "MY", "TH"] and {tuple(r) for r in got.collect()} == {("a", 1.0, 2.0), ("b", None, 3.0)}


def test_costs_are_the_smallest_of_the_day(spark, scratch):
    stock = [{"sku_id": "1_0", "day": ago(n), "cogs": c} for n, c in ((1, 3.0), (1, 2.0), (2, 1.0))]
    got = reports.snapshot_costs(spark, write_tables(spark, scratch + "/t", stock_mart=stock), ["MY"]).collect()
    assert [(r.sku_id, r.cogs) for r in got] == [("1_0", 2.0)]
