"""Recommendations followed to request, order and receipt, and facts of single SKUs, on hand-worked histories."""

import pytest
from pyspark.sql import functions as F

from stockwise.plans import jobs, publication, reports, tracker
from stockwise.plans.inputs import RunInputs
from world import ago, purchase, sold, supplied, together, write_tables

LEAD = {"avg_lead_time": 7.5, "stddev_lead_time": 2.0, "supplier_id": 9, "supplier_name": "A"}
LEGS = ("lead_time_rop_to_pr", "lead_time_pr_to_po", "lead_time_po_to_inbound", "lead_time_rop_to_inbound")


def by_sku(df, *columns):
    return {r.sku_id: tuple(r[c] for c in columns) for r in df.collect()}


@pytest.fixture(scope="module")
def followed(spark, tmp_path_factory):
    """Four weeks ago 1_0, 2_0 and 4_0 were to be reordered; 4_0 ran out ten days ago; 3_0 has plenty."""
    low = {"be_stock": 10, "l30d_forecast": 4.0}
    core = sold("1_0", 85, 1, 3, **low) + sold("2_0", 85, 1, 3, **low) + sold("3_0", 85, 1, 3, be_stock=1000, l30d_forecast=4.0)
    core += sold("4_0", 85, 11, 3, **low) + sold("4_0", 10, 1, 3, real_sales="x", **low)
    orders = together(
        purchase(1, "1_0", 20, ordered=15, order_status=2, confirmed=8, received=9, got=5),
        purchase(2, "1_0", 12),
        purchase(3, "1_0", 26, status=2),  # no longer active
        purchase(4, "1_0", 1),  # too recent
        purchase(5, "3_0", 20), purchase(6, "2_0", 25, reason="Re-Inbound"),
    )
    supply = [row for sku in ("1_0", "2_0", "3_0", "4_0") for row in supplied(sku, 28, 1, **LEAD)]
    folder = str(tmp_path_factory.mktemp("followed"))
    return write_tables(spark, folder + "/t", daily_core=core, supply_info=supply, **orders), folder + "/out"


def test_requests_of_the_recommended_skus(spark, followed):
    root, out = followed
    got = reports.cohort_requests(spark, root, ["MY"], out=out).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("MY", "1_0", ago(28), "R1", ago(20), 10, "O1", ago(15), "I1", ago(9), 5),
        ("MY", "1_0", ago(28), "R2", ago(12), 10) + (None,) * 5,
        ("MY", "2_0", ago(28)) + (None,) * 8,
        ("MY", "4_0", ago(28)) + (None,) * 8,
    ], key=str)
    cover = reports.coverage_after_request(spark, root, ["MY"], out=out).collect()
    assert sorted((r.pr_id, r.coverage_at_pr) for r in cover) == [("R1", 5.0), ("R2", 5.0)]
    first = by_sku(reports.earliest_request(spark, root, ["MY"], out=out), "pr_id", "order_id", "inbound_id", *LEGS)
    assert first == {"1_0": ("R1", "O1", "I1", 8, 5, 6, 19), "2_0": (None,) * 7, "4_0": (None,) * 7}


def test_tracker_rows(spark, followed):
    root, out = followed
    columns = ("reorder_recommendation", "purchasable", "rop_to_oos", *LEGS, "coverage_at_rop", "coverage_at_pr", "fulfillment_pct", "total_90d_sales")
    got = by_sku(reports.replenishment_tracker(spark, root, ["MY"], out=out), *columns)
    nothing = (None,) * 4
    assert got["1_0"] == ("yes", "y", None, 8, 5, 6, 19, 2.5, 5.0, 0.5, 255)
    assert got["2_0"] == ("yes", "y", None, *nothing, 2.5, None, None, 255)
    assert got["3_0"] == ("no", "y", None, *nothing, None, None, None, 255)
    assert got["4_0"][:7] == ("yes", "n", 18, *nothing)


def test_request_and_receipt_means(spark, followed):
    inp = RunInputs(spark, followed[0], ["MY"])
    schema = ("country string, sku_id string, pr_id string, order_id string, inbound_id string, inbound_time date, supplier_name string, "
              "supplier_id bigint, coverage_at_rop double, coverage_at_pr double, cluster string, purchase_type string, ") + ", ".join(f"{c} int" for c in LEGS)
    measures = spark.createDataFrame([
        ("MY", "a", "R", "O", "I1", ago(5), "A", 9, 2.0, 1.0, "x", "p", 2, 1, 9, 12),
        ("MY", "b", "R", "O", "I1", ago(5), "A", 9, None, 3.0, "y", None, 4, 1, 5, 10),
        ("MY", "c", "R", "O", "I2", ago(4), "A", 9, 4.0, None, "y", None, 6, 1, 6, 13),
        ("MY", "d", "R", "O", "I3", ago(57), "A", 9, 4.0, None, "x", None, 8, 1, 1, 10),  # received too long ago
        ("MY", "e", "R", "O", "I4", ago(4), None, 9, 4.0, 9.0, None, "q", 9, 1, 1, 11),  # no supplier name
    ], schema)
    # Both clusters are named twice: the lower one counts.
    assert [tuple(r) for r in tracker.rop_to_pr_report(measures).collect()] == [("MY", "R", "A", 9, 5.0, 10 / 3, 2.0, "x", "p")]
    assert [tuple(r) for r in tracker.inbound_report(inp, measures).collect()] == [
        ("MY", "R", "O", "I2", "A", 9, None, 6.0, 1.0, 6.0, 13.0, "x", "p", 7.5)
    ]


def test_counts_of_causes_and_supplier_figures(spark, followed):
    root, out = followed
    counts = {r.country: r for r in publication.stockout_cause_counts(spark, root, ["MY", "TH"], out=out).collect()}
    assert (counts["MY"].sourced_skus, counts["MY"].oos_14_days_no_pr, counts["MY"].pr_but_no_po) == (4, 1, 0)
    assert counts["TH"].sourced_skus == counts["TH"].reorder_yes == 0
    card = jobs.supplier_lead_time_scorecard(spark, root, ["MY"]).collect()
    assert [tuple(r) for r in card] == [("MY", 9, 1, 6.0, 7.5, -1.5)]


def test_weekly_readings_and_ages_of_documents(spark, scratch):
    core = sold("1_0", 90, 36, 10) + sold("1_0", 35, 1, 20) + sold("2_0", 40, 5) + sold("2_0", 4, 1, real_sales="x")
    stock = [{"sku_id": "1_0", "day": ago(2), "cogs": 1.0}, {"sku_id": "2_0", "day": ago(1), "country": "TH"}]
    root = write_tables(spark, scratch + "/t", daily_core=core, supply_info=supplied("1_0", 1) + supplied("2_0", 1), stock_mart=stock,
                        **purchase(1, "2_0", 20, ordered=15))
    weeks = by_sku(jobs.weekly_demand(spark, root, ["MY"]), "w1_adis", "w2_adis", "w12_adis")
    assert weeks["1_0"] == pytest.approx((20.0, 580 / 30, 10.0)) and weeks["2_0"] == (10.0, 10.0, None)
    ages = by_sku(jobs.document_ages(spark, root, ["MY"]), "days_pr_to_oos", "days_pr_to_po", "pr_age_days", "po_age_days")
    assert ages == {"1_0": (None, None, None, 90), "2_0": (15, 5, 19, 14)}
    probe = lambda n: {r.country: r.has_snapshot for r in jobs.has_snapshot(spark, root, ["MY", "TH"], ago(n)).collect()}
    assert probe(1) == {"MY": False, "TH": False} and probe(2) == {"MY": True, "TH": False}


def test_attributes_of_a_sku(spark, scratch):
    core = sold("1_0", 3, 2, be_stock=1, shopid=5) + sold("1_0", 1, 1, be_stock=7, shopid=5) + sold("1_0", 1, 1, be_stock=9, shopid=6) + sold("2_0", 1, 1)
    stock = [{"sku_id": "1_0", "day": ago(n), "cogs": c, "stock_on_hand": s} for n, c, s in ((1, 3.0, 4), (1, 2.0, 8), (2, 1.0, 1))]
    root = write_tables(spark, scratch + "/t", daily_core=core, supply_info=supplied("1_0", 1, item_name="pen", **LEAD) + supplied("2_0", 2), stock_mart=stock)
    columns = ("supplier_id", "item_name", "avg_lead_time", "be_stock", "shopid", "cogs", "stock_on_hand", "brand")
    got = by_sku(jobs.enrich_skus(spark, root, ["MY"]), *columns)
    assert got == {"1_0": (9, "pen", 7.5, 9, 6, 2.0, 4, None), "2_0": (None,) * 8}
