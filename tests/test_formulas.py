"""Worked cases of the decision formulas and windows, on small hand-built rows."""

import datetime as dt
import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from stockwise.functions import columns as C
from stockwise.operators import availability, demand, dims, history, ledger as ledger_ops, reorder
from stockwise.plans import tracker
from stockwise.policy import DEFAULT_POLICY

D = dt.date(2026, 5, 31)
CORE_SCHEMA = (
    "sku_id string, day date, country string, contract_type string, category string, shopid bigint, "
    "sales bigint, flash_sales bigint, real_sales string, be_stock bigint, l30d_forecast double"
)


def core_rows(spark, values, sku="1_0", end=D, real=None):
    """Daily rows ending on ``end``, one per value, oldest first."""
    rows = []
    n = len(values)
    for i, v in enumerate(values):
        day = end - dt.timedelta(days=n - 1 - i)
        rs = real[i] if real is not None else (None if v is None else str(v))
        rows.append((sku, day, "MY", "B2C", "c", 1, v, 0, rs, 10, 1.0))
    return spark.createDataFrame(rows, CORE_SCHEMA)


def windows_at(spark, core, d=D, **kw):
    probes = spark.createDataFrame([("MY", r.sku_id, d) for r in core.select("sku_id").distinct().collect()],
                                   "country string, sku_id string, as_of date")
    return {r.sku_id: r for r in demand.sales_windows(demand.daily_sales(core), probes, **kw).collect()}


def test_trimmed_demand_examples(spark):
    nine = windows_at(spark, core_rows(spark, [10] * 9 + [100]))["1_0"]
    assert nine.l30d_adis == pytest.approx(10.0)
    four = windows_at(spark, core_rows(spark, [10] * 4 + [100]))["1_0"]
    assert four.l30d_adis == pytest.approx(28.0)
    one = windows_at(spark, core_rows(spark, [5]))["1_0"]
    assert one.l30d_adis == pytest.approx(5.0) and one.vol_days_sales == 0.0


def test_only_out_of_stock_days_give_nulls(spark):
    core = core_rows(spark, [3, 4], real=["x", "x"])
    got = windows_at(spark, core)["1_0"]
    assert got.l30d_adis is None and got.vol_days_sales is None


def test_null_marker_counts_as_purchasable_and_repeats_count(spark):
    core = core_rows(spark, [2, 4], real=[None, "4"])
    doubled = core.unionByName(core)
    got = windows_at(spark, doubled)["1_0"]
    # Values 2, 2, 4, 4: nothing is above mean + 2 sd.
    assert got.l30d_adis == pytest.approx(3.0)


def test_volatility_examples(spark):
    got = windows_at(spark, core_rows(spark, [2, 4, 6]))["1_0"]
    assert got.vol_days_sales == pytest.approx(0.5)
    capped = windows_at(spark, core_rows(spark, [0] * 84 + [90]))["1_0"]
    assert capped.vol_days_sales == pytest.approx(7.0)
    zeros = windows_at(spark, core_rows(spark, [0, 0, 0]))["1_0"]
    assert zeros.vol_days_sales == 0.0
    # Negative sales only: zero mean is impossible here, the ratio keeps its sign.
    neg = windows_at(spark, core_rows(spark, [-2, -4, -6]))["1_0"]
    assert neg.vol_days_sales == pytest.approx(-0.5)


def test_windows_ignore_rows_outside_the_frame(spark):
    # A spike 30 days back is outside the 30-day frame but inside the 85-day one.
    got = windows_at(spark, core_rows(spark, [1000] + [10] * 30))["1_0"]
    assert got.l30d_adis == pytest.approx(10.0)
    assert got.vol_days_sales > 0


def test_organic_sales_zeroes_a_spike(spark):
    got = windows_at(spark, core_rows(spark, [10] * 9 + [100]), organic=True)["1_0"]
    assert got.organic_sales == 0
    kept = windows_at(spark, core_rows(spark, [10, 11, 12]), organic=True)["1_0"]
    assert kept.organic_sales == 12


def _eval(spark, schema, rows, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_coverage_days(spark):
    got = _eval(spark, "s bigint, r double", [(100, 10.0), (100, 0.0), (0, None), (1000, 1.0), (5, None),
                                            (-5, 0.0)], C.coverage_days("s", "r"))
    assert got == [10.0, 91.0, 0.0, 1000.0, None, None]


def test_safety_stock(spark):
    got = _eval(spark, "sd double, v double", [(None, None), (None, 2.0), (3.0, 4.0), (3.0, None), (None, -2.0)],
                C.safety_stock("sd", "v"))
    assert got == [0.0, 2.0, 5.0, None, 2.0]


def test_reorder_point(spark):
    got = _eval(spark, "s double, a double", [(5.0, 7.0), (5.0, None), (None, 7.0)], C.reorder_point("s", "a"))
    assert got == [15.0, 8.0, None]


def test_recommendation(spark):
    got = _eval(spark, "p string, c double, r double",
                [("n", 15.0, 15.0), ("n", 15.4, 15.2), ("y", 0.0, 15.0), ("n", None, 15.0)],
                C.reorder_recommendation("p", "c", "r"))
    assert got == ["yes", "no", "no", "yes"]


def test_sellable_stock(spark):
    got = _eval(spark, "h bigint, r bigint", [(10, 4), (3, 4), (None, 4), (10, None), (-3, 1)],
                C.sellable_stock("h", "r"))
    assert got == [6, 0, 0, 10, 0]


def test_round_half_even_on_doubles(spark):
    got = _eval(spark, "x double", [(2.5,), (3.5,), (None,)], C.round_half_even("x", 0))
    assert got == [2.0, 4.0, None]
    assert _eval(spark, "x double", [(1.015,)], C.round_half_even("x", 2)) == [1.01]


def test_strip_control_chars(spark):
    # Made-up supplier text with bell and escape characters for the test.
    got = _eval(spark, "t string", [("A\u0007B\u001bC\tD\nE\rF",), (None,)], C.strip_control_chars("t"))
    assert got == ["ABC\tD\nE\rF", None]


LEDGER_SCHEMA = (
    "sku_id string, pr_reason string, pr_quantity bigint, pr_date date, country string, pr_id string, "
    "sourcing_status int, pr_status int, status_text string, order_id string, po_status int, po_date date, "
    "po_quantity bigint, inbound_time date, inbound_quantity bigint, inbound_id string"
)


def ledger_row(sku="1_0", pr_date=None, pr_status=1, po_date=None, po_status=None, inbound=None, reason="Replenish",
               pr_id="PR1", order_id=None, qty=10, received=None, inbound_id=None):
    return (sku, reason, qty, pr_date, "MY", pr_id, 0, pr_status, "t", order_id, po_status, po_date, qty,
            inbound, received, inbound_id)


def facts(spark, rows, d=D):
    led = spark.createDataFrame(rows, LEDGER_SCHEMA)
    return {(r.sku_id): r for r in ledger_ops.request_facts(led, [d]).collect()}


def test_in_progress_window_edges(spark):
    got = facts(spark, [ledger_row("a", D - dt.timedelta(days=14)), ledger_row("b", D - dt.timedelta(days=15))])
    assert got["a"].pr_in_progress == "y"
    assert got["b"].pr_in_progress == "n"


def test_po_in_progress_implies_pr_in_progress(spark):
    got = facts(spark, [ledger_row("a", D - dt.timedelta(days=30), pr_status=2, po_date=D - dt.timedelta(days=2),
                                   po_status=1, order_id="O1")])
    assert got["a"].po_in_progress == "y" and got["a"].pr_in_progress == "y"


def test_cancelled_flag_edges(spark):
    got = facts(spark, [ledger_row("a", D - dt.timedelta(days=13), pr_status=4),
                        ledger_row("b", D - dt.timedelta(days=14), pr_status=4)])
    assert got["a"].cancelled_pr_po == "yes"
    assert got["b"].cancelled_pr_po == "no"


def test_reinbound_is_excluded_but_null_reason_kept(spark):
    led = spark.createDataFrame([ledger_row("a", D, reason="Re-Inbound"), ledger_row("b", D, reason=None),
                                 ledger_row("c", D, reason="re-inbound")], LEDGER_SCHEMA)
    kept = sorted(r.sku_id for r in ledger_ops.exclude_reinbound(led).collect())
    assert kept == ["b", "c"]


def test_fulfillment_counts_request_on_each_receipt(spark):
    led = spark.createDataFrame([
        ledger_row(pr_date=D, order_id="O1", qty=100, received=60, inbound_id="I1", inbound=D),
        ledger_row(pr_date=D, order_id="O1", qty=100, received=40, inbound_id="I2", inbound=D),
    ], LEDGER_SCHEMA)
    assert ledger_ops.fulfillment_rate(led).first().fulfillment_pct == pytest.approx(0.5)


def test_lead_time_legs(spark):
    row = spark.createDataFrame(
        [(dt.date(2026, 4, 2), dt.date(2026, 4, 4), dt.date(2026, 4, 5), dt.date(2026, 4, 12))],
        "reorder_date date, pr_date date, po_date date, inbound_time date",
    )
    got = history.lead_time_legs(row).first()
    assert (got.lead_time_rop_to_pr, got.lead_time_pr_to_po, got.lead_time_po_to_inbound,
            got.lead_time_rop_to_inbound) == (2, 1, 7, 10)


def _history(spark, answers):
    start = dt.date(2026, 5, 1)
    rows = [("MY", "1_0", start + dt.timedelta(days=i), a, 1.0) for i, a in enumerate(answers)]
    return spark.createDataFrame(
        rows, "country string, sku_id string, reorder_date date, reorder_recommendation string, reorder_point double"
    )


def test_trigger_edges(spark):
    hist = _history(spark, ["no", "yes", "yes", "no", "yes", "yes"])
    end = [r.reorder_date.day for r in history.reorder_triggers(hist, "end").collect()]
    start = sorted(r.reorder_date.day for r in history.reorder_triggers(hist, "start").collect())
    assert end == [3]
    assert start == [2, 5]


def test_latest_reorder_block(spark):
    got = history.latest_reorder_block(_history(spark, ["no", "yes", "yes", "no", "yes", "yes"])).first()
    assert got.reorder_date.day == 5 and got.keep == 1
    first = history.latest_reorder_block(_history(spark, ["yes", "yes", "no"])).first()
    assert first.reorder_date.day == 1 and first.keep == 1
    none = history.latest_reorder_block(_history(spark, ["no", "no"])).first()
    assert none.reorder_date.day == 1 and none.keep == 0


def test_match_trigger_to_first_request_on_or_after(spark):
    y = D
    trig = spark.createDataFrame([("MY", "1_0", y - dt.timedelta(days=10))],
                                 "country string, sku_id string, reorder_date date")
    led = spark.createDataFrame([
        ledger_row(pr_date=y - dt.timedelta(days=11), pr_id="P2"),
        ledger_row(pr_date=y - dt.timedelta(days=9), pr_id="P4"),
        ledger_row(pr_date=y - dt.timedelta(days=4), pr_id="P9"),
    ], LEDGER_SCHEMA)
    got = history.match_trigger_to_request(trig, led, y).collect()
    assert [r.pr_id for r in got] == ["P4"]


def test_open_supply_has_no_age_limit(spark):
    days = spark.createDataFrame([("MY", "1_0", D)], "country string, sku_id string, day date")
    led = spark.createDataFrame([ledger_row(pr_date=D - dt.timedelta(days=40), pr_status=3)], LEDGER_SCHEMA)
    got = history.open_supply_by_day(days, led, D - dt.timedelta(days=55), D).first()
    assert got.open_supply is True
    closed = spark.createDataFrame([ledger_row(pr_date=D - dt.timedelta(days=40), pr_status=3, inbound=D)],
                                   LEDGER_SCHEMA)
    assert history.open_supply_by_day(days, closed, D - dt.timedelta(days=55), D).first().open_supply is False


def test_stockout_onsets_need_a_recorded_previous_row(spark):
    y = D
    core = core_rows(spark, [0, 3, 0, 0, None, 0], end=y - dt.timedelta(days=22), real=["x", "3", "x", "x", None, "x"])
    got = [r.onset_day for r in availability.stockout_onsets(core, y).collect()]
    assert got == [y - dt.timedelta(days=25)]


def test_classify_stockout_flags_are_exclusive(spark):
    rows = [
        ("MY", "a", D, 0, "n", 5, "n", "n", 3),
        ("MY", "b", D, 0, "n", 0, "n", "n", 14),
        ("MY", "c", D, 0, "n", 0, "n", "n", 15),
        ("MY", "d", D, 0, "n", 0, "y", "n", 1),
        ("MY", "e", D, 0, "n", 0, "y", "y", 1),
        ("MY", "f", D, 0, "y", 0, "n", "n", 1),
        ("MY", "g", D, 0, "n", -1, "n", "n", 1),
        ("MY", "h", D, 1, "n", 0, "n", "n", 1),
    ]
    frame = spark.createDataFrame(rows, "country string, sku_id string, as_of date, sourcing_status int, "
                                        "purchasable_today string, stock_on_hand bigint, pr_in_progress string, "
                                        "po_in_progress string, days_since_purchasable int")
    got = {r.sku_id: tuple(r[f] for f in reorder.STOCKOUT_FLAGS) for r in reorder.classify_stockout(frame).collect()}
    assert got["a"] == (1, 0, 0, 0, 0)
    assert got["b"] == (0, 1, 0, 0, 0)
    assert got["c"] == (0, 0, 0, 0, 1)
    assert got["d"] == (0, 0, 1, 0, 0)
    assert got["e"] == (0, 0, 0, 1, 0)
    for k in "fgh":
        assert got[k] == (0, 0, 0, 0, 0)


def test_eight_week_demand_skips_nulls(spark):
    vals = {f"w{k}_adis": (float(k) if k % 2 else None) for k in range(1, 13)}
    frame = spark.createDataFrame([tuple(vals.values())], ", ".join(f"{k} double" for k in vals))
    got = frame.select(demand.eight_week_demand(F.lit(0)).alias("x")).first().x
    assert got == pytest.approx((1 + 3 + 5 + 7) / 4)


def test_eight_week_demand_of_old_snapshots_uses_earlier_readings_only(spark):
    frame = spark.createDataFrame([tuple(float(k) for k in range(1, 13))], ", ".join(f"w{k}_adis double" for k in range(1, 13)))
    mean = lambda offset: frame.select(demand.eight_week_demand(F.lit(offset)).alias("x")).first().x
    assert mean(4) == pytest.approx(sum(range(5, 13)) / 8)
    assert mean(10) == pytest.approx((11 + 12) / 2)
    assert mean(12) is None


def test_days_to_stockout_is_null_without_a_stockout(spark):
    stocked = core_rows(spark, [3] * 40, sku="1_0")
    emptied = core_rows(spark, [3] * 40, sku="2_0", real=["3"] * 30 + ["x"] * 10)
    inp = SimpleNamespace(run_date=D + dt.timedelta(days=1), profile=demand.daily_sales(stocked.unionByName(emptied)), policy=DEFAULT_POLICY)
    tracked = spark.createDataFrame([("MY", "1_0", "yes"), ("MY", "2_0", "yes")], "country string, sku_id string, reorder_recommendation string")
    empty = tracked.select("country", "sku_id", F.lit("n").alias("purchasable_today"))
    got = {r.sku_id: r.rop_to_oos for r in tracker.days_to_stockout(inp, tracked, empty).collect()}
    assert got == {"1_0": None, "2_0": 18}  # out of stock from 22 May, 18 days after 4 May


def test_stock_history_equals_the_facts_from_daily_rows(spark):
    rng, before = random.Random(5), D - dt.timedelta(days=27)
    rows = [
        ("MY", str(rng.randint(0, 60)), D - dt.timedelta(days=rng.choice([rng.randint(0, 95), rng.randint(0, 30)])),
         rng.choice([None, 0, 3]), rng.choice([None, 2]), rng.choice([None, "0", "3", "x", "x", "y"]), 1, 1.0, "c", 1)
        for _ in range(1500)
    ]
    core = spark.createDataFrame(rows, "country string, sku_id string, day date, sales bigint, flash_sales bigint, real_sales string, "
                                       "be_stock bigint, l30d_forecast double, category string, shopid bigint")
    key = ["country", "sku_id"]
    onsets = availability.stockout_onsets(core, D).groupBy(*key).agg(F.min("onset_day").alias("first_onset"))
    want = onsets.join(availability.oos_before_window(core, before), key, "full").join(demand.sales_90d(core, D), key, "full")
    got = availability.stock_history(demand.daily_sales(core), before, D)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert want.where("first_onset IS NOT NULL").count() > 20


def test_a_receipt_without_a_quantity_counts_but_an_empty_one_does_not(spark):
    day = D - dt.timedelta(days=9)
    row = lambda sku, received: ledger_row(sku, day, pr_status=4, po_date=day, po_status=3, inbound=D, order_id="O", received=received, inbound_id="I")
    got = facts(spark, [row("unrecorded", None), row("empty", 0), row("full", 5)])
    assert {k: v.last_inbound_date for k, v in got.items()} == {"unrecorded": D, "empty": None, "full": D}


def test_brands_come_from_every_model_of_an_item(spark):
    items = spark.createDataFrame([(1, "MY", "Acme"), (1, "MY", "Acme"), (1, "MY", None), (2, "MY", "Other"), (1, "SG", "Far")],
                                  "itemid long, country string, brand string")
    got = dims.sku_brand(core_rows(spark, [1], sku="1_7"), items, ["MY"], D + dt.timedelta(days=1)).collect()
    assert sorted(map(tuple, got), key=str) == [("MY", "1_7", "Acme"), ("MY", "1_7", None)]


def test_purchase_type_ignores_links_made_after_the_day(spark):
    noon = int(dt.datetime(2026, 5, 31, 12, tzinfo=dt.timezone.utc).timestamp())
    links = spark.createDataFrame([("1_0", "MY", "Outright", noon), ("1_0", "MY", "Consignment", noon + 43200)],
                                  "sku_id string, country string, purchase_type string, ctime long")
    assert [r.purchase_type for r in dims.sku_purchase_type(links, ["MY"], D).collect()] == ["Outright"]


def test_clusters_keep_items_of_unmapped_categories(spark):
    items = spark.createDataFrame([(1, 0, "MY", "s", 2.0, 9), (2, 0, "MY", "s", 2.0, 8)],
                                  "itemid long, modelid long, country string, shop_name string, item_price double, main_cat long")
    cats = spark.createDataFrame([(9, "MY", "Home"), (8, "TH", "Toys")], "catid long, country string, cluster string")
    assert {r.sku_id: r.cluster for r in dims.item_cluster(items, cats).collect()} == {"1_0": "Home", "2_0": None}


def test_sales_total_counts_flash_sales_and_stops_after_90_days(spark):
    core = core_rows(spark, [100] + [1] * 90).withColumn("flash_sales", F.lit(1))
    assert demand.sales_90d(core, D).first().total_90d_sales == 180
