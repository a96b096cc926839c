"""Snapshots do their work in one pass, however many days there are."""

import os
import re

from pyspark.sql import functions as F

from stockwise.operators import demand, summaries
from stockwise.plans import estimates, publication, reports, storage
from world import ago, sold, supplied, write_tables


def test_earlier_decisions_are_found_without_joining_the_snapshot_to_itself(spark):
    rows = spark.createDataFrame(
        [("MY", "a", ago(28), "yes", None), ("MY", "a", ago(14), "no", None), ("MY", "a", ago(1), "yes", None), ("MY", "b", ago(1), "no", None)],
        "country string, sku_id string, as_of date, reorder_recommendation string, prior_recommendation string",
    )
    linked = reports._prior(rows, {ago(14): ago(28), ago(1): ago(14)})
    assert "Join" not in linked._jdf.queryExecution().optimizedPlan().toString()
    got = {(r.sku_id, r.as_of): r.prior_recommendation for r in linked.collect()}
    assert got == {("a", ago(28)): None, ("a", ago(14)): "yes", ("a", ago(1)): "no", ("b", ago(1)): None}


def test_rows_that_lie_together_by_sku_are_joined_by_day_where_they_are(spark):
    name = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(name)
    number = F.col("id")
    days = spark.range(50).select(
        (number % 2).cast("string").alias("country"), number.cast("string").alias("sku_id"), F.date_add(F.lit(ago(1)), number.cast("int")).alias("as_of")
    )
    by_sku = days.repartition("country", "sku_id")
    with storage.joins_by_sku(spark):
        joined = by_sku.select("*", F.lit(1).alias("x")).hint("merge").join(by_sku.select("*", F.lit(2).alias("y")), ["country", "sku_id", "as_of"])
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() == 50
    assert "SortMergeJoin" in plan and "ENSURE_REQUIREMENTS" not in plan
    assert spark.conf.get(name) == before


def test_lists_are_collected_from_rows_in_order_without_a_second_sort(spark):
    values = spark.range(50).select((F.col("id") % 5).alias("k"), "id").groupBy("k").agg(F.collect_list("id").alias("ids"))
    with storage.joins_by_sku(spark):
        plan = values.select("*")._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" in plan and "ObjectHashAggregate" not in plan


def test_saved_days_are_grouped_and_joined_by_sku_where_they_are(spark):
    days = spark.range(600).select(
        F.lit("MY").alias("country"), (F.col("id") % 20).cast("string").alias("sku_id"), F.date_sub(F.lit(ago(1)), (F.col("id") / 20).cast("int")).alias("day"),
        F.array(F.struct(F.lit(3).cast("bigint").alias("v"), F.lit(1).cast("bigint").alias("c"))).alias("vals"),
        F.lit(3).cast("bigint").alias("day_sales"), F.lit(True).alias("purchasable"),
    )
    saved = storage.saved(days, ["country", "sku_id"], ["day"])
    assert sorted(saved.collect()) == sorted(days.collect())
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("saved")]
    with storage.joins_by_sku(spark):
        windows = demand.sales_windows(saved, saved.select("country", "sku_id", F.col("day").alias("as_of")), saved=True)
        plan = windows._jdf.queryExecution().executedPlan().toString()
        assert {r.l30d_adis for r in windows.collect()} == {3.0} and windows.count() == 600
    assert "SortMergeJoin" in plan and "Exchange" not in plan and not re.search(r"\bSort \[", plan)


def test_large_extracts_are_written_without_a_shuffle(spark, scratch, monkeypatch):
    src = write_tables(spark, os.path.join(scratch, "src"), daily_core=sold("a", 3, 1) + sold("b", 2, 1, country="TH"), supply_info=supplied("a", 1))
    written, replace = {}, storage.replace
    monkeypatch.setattr(storage, "replace", lambda df, path, *a, **more: written.update({os.path.basename(path): more}) or replace(df, path, *a, **more))
    got = {(r.extract, r.country): r.rows for r in publication.extract_country_inputs(spark, src, ["MY", "TH"], out=scratch).collect()}
    assert (got["scan_daily_core", "MY"], got["scan_daily_core", "TH"], got["scan_supply_info", "MY"]) == (3, 2, 1)
    assert {name for name, more in written.items() if not more["rebalanced"]} == {"scan_daily_core", "scan_supply_info", "scan_stock_mart"}


def test_replayed_decisions_are_read_from_a_table(spark, scratch):
    src = write_tables(spark, os.path.join(scratch, "src"), daily_core=sold("a", 90, 1), supply_info=supplied("a", 28, 1))
    got = reports.reorder_history(spark, src)
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Aggregate" not in plan
    assert got.count() == 56


def test_trimmed_mean_is_exact_at_the_limit_and_for_large_values(spark):
    cases = {"few": ([10] * 4 + [100], 28.0), "many": ([10] * 9 + [100], 10.0), "one": ([7], 7.0), "equal": ([3] * 6, 3.0),
             "large": ([10**8] * 9 + [10**9], 1e8)}
    rows = [(k, [(v, 1) for v in vals], len(vals), sum(vals), sum(v * v for v in vals)) for k, (vals, _) in cases.items()]
    frame = spark.createDataFrame(rows, "k string, vals array<struct<v:bigint,c:bigint>>, n bigint, s bigint, ss bigint")
    got = frame.select("k", demand.trimmed_mean(*map(F.col, ("vals", "n", "s", "ss"))).alias("m")).collect()
    assert {r.k: r.m for r in got} == {k: want for k, (_, want) in cases.items()}


def test_skus_are_counted_without_a_sketch_for_each(spark):
    rows = [("MY", ago(1), "a", "x"), ("MY", ago(1), "a", "3"), ("MY", ago(1), "b", "x"), ("MY", ago(1), "c", None), ("MY", ago(2), "b", "x")]
    got = summaries.approx_distinct_active_skus(spark.createDataFrame(rows, "country string, day date, sku_id string, real_sales string"))
    assert {r.day: (r.purchasable_skus, r.listed_skus) for r in got.collect()} == {ago(1): (2, 3), ago(2): (0, 1)}
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"keys=\[[^]]*sku_id[^]]*\], functions=\[[^]]*approx_count_distinct", plan)


def test_forecast_reads_its_examples_from_a_table(spark, scratch):
    src = write_tables(spark, os.path.join(scratch, "src"), daily_core=sold("a", 90, 1), supply_info=supplied("a", 1))
    got = estimates.forecast_l30d_demand(spark, src)
    assert "Window" not in got._jdf.queryExecution().optimizedPlan().toString()
    row = got.first()
    assert (row.trimmed_30d, row.mean_7d, row.mean_30d) == (10.0, 10.0, 10.0) and abs(row.l30d_forecast - 10) < 0.01
