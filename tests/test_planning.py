"""Planning queries on hand-worked histories, and laws that they keep on whole tables."""

import pytest
from pyspark.sql import functions as F

from stockwise.operators import availability, ledger as ledger_ops
from stockwise.plans import publication, purchasing, reports
from stockwise.plans.inputs import RunInputs
from world import ago, purchase, sold, supplied, together, write_tables


def rows(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.collect()}


def test_late_lines_and_layers_of_stock(spark, scratch):
    orders = together(
        purchase(1, "1_0", 40, ordered=31, confirmed=100, received=12, got=30), purchase(2, "1_0", 40, ordered=9, confirmed=5),
        purchase(3, "1_0", 90, ordered=80, confirmed=40, received=31, got=40), purchase(4, "2_0", 40, ordered=3, confirmed=1),
    )
    orders["inbound_sku"] *= 2
    root = write_tables(
        spark, scratch + "/t", supply_info=supplied("1_0", 1, avg_lead_time=9.2, supplier_id=7) + supplied("2_0", 1),
        stock_mart=[{"sku_id": "1_0", "day": ago(1), "stock_on_hand": 50, "cogs": 2.0}, {"sku_id": "2_0", "day": ago(1), "stock_on_hand": 4}], **orders,
    )
    late = rows(purchasing.overdue_orders(spark, root), "order_id")
    assert {k: tuple(r)[5:] for k, r in late.items()} == {"O1": (ago(31), ago(21), 21, 100, 30), "O4": (ago(3), None, None, 1, 0)}
    layers = sorted((tuple(r) for r in purchasing.stock_ageing(spark, root).collect()), key=str)
    assert layers == [("MY", "1_0", ago(31), 30, 20, 40.0), ("MY", "1_0", ago(12), 11, 30, 60.0), ("MY", "2_0", None, None, 4, None)]


def test_rows_set_aside_leave_the_ledger_as_it_is(spark, sf001):
    inp = RunInputs(spark, sf001)
    names = ("purchase_request", "purchase_request_sku", "purchase_order", "purchase_order_sku", "inbound_sku")
    lost = purchasing.unplaced_purchase_rows(spark, sf001).cache()
    tables = dict(zip(names, map(inp.raw, names)))
    ids = {"purchase_request_sku": "pr_id", "purchase_order": "order_id", "purchase_order_sku": "order_id", "inbound_sku": "inbound_id"}
    for name, doc_id in ids.items():
        gone = lost.where(F.col("source") == name).select(F.col("doc_id").alias("_id"), F.col("sku_id").alias("_sku")).distinct()
        same = (tables[name][doc_id].cast("string") == gone["_id"]) & (tables[name]["sku_id"].eqNullSafe(gone["_sku"]) if name != "purchase_order" else F.lit(True))
        left = tables[name].join(gone, same, "left_anti")
        assert tables[name].count() - left.count() == lost.where(F.col("source") == name).count()
        tables[name] = left
    before, after = (ledger_ops.procurement_ledger(*t, inp.countries) for t in (map(inp.raw, names), tables.values()))
    assert lost.count() > 0 and before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()


def test_ledger_facts_by_day_equal_those_of_single_dates(spark, sf001):
    inp = RunInputs(spark, sf001)
    days = [ago(n) for n in range(1, 57, 5)]
    spine = availability.listed_from_profile(inp.profile, days).select("country", "sku_id", "as_of")
    single = ledger_ops.attach_request_facts(spine, ledger_ops.request_facts(inp.facts_ledger, days))
    running = ledger_ops.request_facts_by_day(inp.facts_ledger, spine).select(*single.columns)
    assert sorted(map(str, single.collect())) == sorted(map(str, running.collect()))


def test_action_lists_fill_missing_dates_as_published(spark, scratch):
    core = sold("1_0", 40, 5) + sold("1_0", 4, 1, real_sales="x") + sold("2_0", 9, 1, None, real_sales="x") + sold("3_0", 40, 1)
    root = write_tables(spark, scratch + "/t", daily_core=core, supply_info=supplied("1_0", 1) + supplied("2_0", 1) + supplied("3_0", 1))
    lists = rows(publication.exception_lists(spark, root, countries=["MY"], out=scratch + "/o"), "list", "sku_id")
    assert {k: r.last_purchasable_date for k, r in lists.items()} == {("oos_14_days_no_pr", "1_0"): ago(5), ("oos_14_days_no_pr", "2_0"): ago(5)}
    published = reports.backfill_purchasable_date(spark, root, countries=["MY"], out=scratch + "/o").where(F.col("as_of") == ago(1))
    assert rows(published, "sku_id")["2_0"].last_purchasable_date == ago(5)


def plain_replay(days, usual, wait):
    """The lowest point and its loss, one SKU, point and day at a time."""
    for point in range(92):
        stock, lost, coming = (point + 30) * usual, 0.0, []
        for day, units in enumerate(days):
            stock += 30 * usual * coming.count(day)
            coming = [d for d in coming if d > day]
            lost += max(units - stock, 0)
            stock = max(stock - units, 0)
            if stock + 30 * usual * len(coming) <= point * usual + 1e-6:
                coming.append(day + wait)
        if lost <= 0.05 * sum(days) + 1e-6:
            return point, pytest.approx(lost)
    return None, None
