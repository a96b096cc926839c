"""Round trips and reruns: CSV extracts, partitioned publication, resumable streams."""

import datetime as dt
import os
import shutil

import pytest
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from stockwise.operators import ledger as ledger_ops
from stockwise.plans import jobs, publication, reports, storage
from stockwise.plans.inputs import RunInputs
from stockwise.sources.csv import read_csv_extract, write_csv_extract
from stockwise.sources.tables import SCHEMAS
from stockwise.streaming import daily_demand, open_supply
from world import purchase, sold, supplied, together, write_tables


def test_csv_round_trip_keeps_nulls_quotes_and_text(spark, scratch):
    # Made-up supplier rows with awkward text for the test.
    rows = [
        ("1_0", dt.date(2026, 5, 1), "TH", 7, 'He said "hi", ok', "line1\nline2", "  padded  ", None, 0, 1.5, None),
        ("2_0", dt.date(2026, 5, 2), "VN", None, "", "Quạt mini, 扇子", "ทดสอบ", "a\tb", None, None, 0.25),
        ("3_0", dt.date(2026, 5, 3), "TW", 9, None, None, None, None, 1, -2.0, 1e-7),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["supply_info"])
    path = os.path.join(scratch, "extract")
    write_csv_extract(df, path)
    back = read_csv_extract(spark, path, SCHEMAS["supply_info"])
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_csv_reader_ignores_a_byte_order_mark(spark, scratch):
    path = os.path.join(scratch, "bom")
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w", encoding="utf-8-sig") as f:
        f.write('"catid","country","cluster"\n"1","MY","n.a."\n"2","TH","Home"\n')
    back = read_csv_extract(spark, path, SCHEMAS["category_map"]).orderBy("catid").collect()
    assert [tuple(r) for r in back] == [(1, "MY", None), (2, "TH", "Home")]


def test_csv_extract_query_round_trips_whole_table(spark, sf001):
    back = publication.csv_extract_roundtrip(spark, sf001)
    want = jobs.scan_supply_info(spark, sf001)
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


Y, W2, RUN = dt.date(2026, 5, 31), dt.date(2026, 5, 18), dt.date(2026, 6, 1)
COUNTRIES = ("MY", "TH", "TW", "ID", "VN", "PH")


def _published(spark, root, out, name):
    path = os.path.join(storage.run_folder(spark, root, out), "published", name)
    return storage.current(spark, path, COUNTRIES, [W2 if name == "atp_w2" else Y])


def _rows(df):
    return sorted(map(str, df.collect()))


def test_publication_is_idempotent_and_clean(spark, sf0001, scratch):
    first = publication.publish_report_tables(spark, sf0001, out=scratch).collect()
    before = {name: _rows(_published(spark, sf0001, scratch, name)) for name in publication.REPORTS}
    again = publication.publish_report_tables(spark, sf0001, out=scratch).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    assert len(first) == 10 * 6
    for name in publication.REPORTS:
        rows = _published(spark, sf0001, scratch, name)
        assert _rows(rows) == before[name]
        assert len(before[name]) == sum(r.rows for r in first if r.report == name)
        for column, kind in rows.dtypes:
            if kind == "string":
                assert rows.where(F.col(column).rlike(r"[\x00-\x08\x0B\x0C\x0E-\x1F]")).isEmpty(), (name, column)


def test_a_country_without_rows_replaces_its_old_ones(spark, scratch):
    days = [Y]
    both = spark.createDataFrame([("MY", Y, 1), ("TH", Y, 2)], "country string, as_of date, n int")
    first = storage.replace(both, scratch, ["MY", "TH"], days)
    storage.replace(both.where("country = 'TH'").limit(0), scratch, ["MY"], days)
    assert [r.country for r in storage.current(spark, scratch, ["MY", "TH"], days).collect()] == ["TH"]
    assert first.count() == 2  # an earlier result still reads its own version


def test_a_single_snapshot_leaves_the_linked_series_intact(spark, sf0001, scratch):
    series = reports.atp_snapshot_series(spark, sf0001, out=scratch)
    before = _rows(series)
    reports.atp_snapshot(spark, sf0001, out=scratch)
    assert _rows(series) == before
    assert series.where("prior_recommendation IS NOT NULL").count() > 0
    assert _published(spark, sf0001, scratch, "atp_w2").count() == series.where(F.col("as_of") == F.lit(W2)).count()


def test_extract_rerun_leaves_other_countries(spark, sf0001, scratch):
    publication.extract_country_inputs(spark, sf0001, out=scratch).collect()
    counts = publication.extract_country_inputs(spark, sf0001, countries=["MY"], out=scratch)
    assert {r.country for r in counts.collect()} == {"MY"}
    path = os.path.join(storage.run_folder(spark, sf0001, scratch), "extracts", "2026-06-01", "scan_daily_core")
    assert storage.current(spark, path, COUNTRIES, [RUN], None).select("country").distinct().count() == 6


def test_a_stopped_run_goes_on_from_the_extracted_sources(spark, sf0001, scratch, monkeypatch):
    src = os.path.join(scratch, "src")
    shutil.copytree(sf0001, src, copy_function=shutil.copyfile)
    full = publication.daily_report_run(spark, src, out=os.path.join(scratch, "full")).collect()

    out = os.path.join(scratch, "stopped")

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(publication.reports, "persist_measures", stop)
        with pytest.raises(RuntimeError):
            publication.daily_report_run(spark, src, out=out)
    # The sources change before the run goes on.
    stock = pq.read_table(os.path.join(src, "stock_mart.parquet"))
    pq.write_table(stock.slice(0, 0), os.path.join(src, "stock_mart.parquet"))
    resumed = publication.daily_report_run(spark, src, out=out, skip=publication.STAGES).collect()
    assert sorted(map(tuple, full)) == sorted(map(tuple, resumed))
    # Nothing is left to do: the published tables are only counted.
    again = publication.daily_report_run(spark, src, out=out, skip=publication.STAGES).collect()
    assert sorted(map(tuple, full)) == sorted(map(tuple, again))


def _split_table(src_root, dst_root, name, parts, reverse=False):
    """Write a table as several files, optionally newest rows first (late arrivals)."""
    table = pq.read_table(os.path.join(src_root, f"{name}.parquet"))
    if "day" in table.column_names:
        table = table.sort_by([("day", "descending" if reverse else "ascending")])
    os.makedirs(os.path.join(dst_root, name), exist_ok=True)
    n = table.num_rows
    step = max(1, -(-n // parts))
    for i in range(0, n, step):
        pq.write_table(table.slice(i, step), os.path.join(dst_root, name, f"part-{i:08d}.parquet"))


def test_streamed_demand_equals_batch_with_late_rows(spark, sf0001, scratch):
    src = os.path.join(scratch, "src")
    # Daily rows arrive newest first, so earlier days come late.
    _split_table(sf0001, src, "daily_core", 3, reverse=True)
    _split_table(sf0001, src, "supply_info", 2)
    got = daily_demand.streaming_daily_demand(spark, src, out=os.path.join(scratch, "out"), files_per_trigger=1)
    want = jobs.trimmed_demand(spark, sf0001).join(jobs.demand_volatility(spark, sf0001), ["country", "sku_id"])
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    # A restart finds nothing new and keeps the same answer.
    again = daily_demand.streaming_daily_demand(spark, src, out=os.path.join(scratch, "out"))
    assert again.exceptAll(want).count() == 0
    # Paths may be URIs.
    by_uri = daily_demand.streaming_daily_demand(spark, f"file://{src}", out=f"file://{scratch}/uri", files_per_trigger=1)
    assert by_uri.exceptAll(want).count() == 0 and want.exceptAll(by_uri).count() == 0


def test_streamed_flags_equal_batch_with_out_of_order_tables(spark, sf0001, scratch):
    src = os.path.join(scratch, "src")
    for name, parts in (("purchase_request", 2), ("purchase_request_sku", 3), ("purchase_order", 2),
                        ("purchase_order_sku", 1), ("inbound_sku", 2)):
        _split_table(sf0001, src, name, parts)
    got = open_supply.streaming_open_supply(spark, src, out=os.path.join(scratch, "out"), files_per_trigger=1)
    inp = RunInputs(spark, sf0001)
    keys = inp.ledger.where(F.col("sku_id").isNotNull()).select("country", "sku_id").distinct()
    facts = ledger_ops.attach_request_facts(
        keys.withColumn("as_of", F.lit(inp.yesterday)), ledger_ops.request_facts(inp.ledger, [inp.yesterday])
    ).select("country", "sku_id", *open_supply.FLAGS)
    assert got.exceptAll(facts).count() == 0 and facts.exceptAll(got).count() == 0


def test_a_late_receipt_ends_the_progress_of_its_order_alone(spark, scratch):
    both = together(purchase(1, "a", 9, ordered=5), purchase(2, "a", 30, ordered=28), purchase(3, "b", 4), purchase(4, "c", -3))
    src = write_tables(spark, os.path.join(scratch, "src"), **both)

    def flags():
        got = open_supply.streaming_open_supply(spark, src, out=os.path.join(scratch, "out"), buckets=4)
        return {r.sku_id: "".join(r[f] for f in open_supply.FLAGS) for r in got.collect()}

    assert flags() == {"a": "yyyy", "b": "ynyn", "c": "nnnn"}
    # The stream stops, a receipt arrives, and the stream goes on.
    receipt = purchase(1, "a", 9, received=2, got=10)["inbound_sku"][0]
    rows = spark.createDataFrame([tuple(receipt.get(c) for c in SCHEMAS["inbound_sku"].fieldNames())], SCHEMAS["inbound_sku"])
    rows.write.mode("append").parquet(os.path.join(src, "inbound_sku"))
    assert flags() == {"a": "nnyy", "b": "ynyn", "c": "nnnn"}


def test_many_small_files_arrive_in_one_batch(spark, scratch):
    src = write_tables(spark, os.path.join(scratch, "src"), daily_core=sold("a", 10, 1), supply_info=supplied("a", 1))
    for more in range(3):
        rows = spark.read.parquet(os.path.join(src, "daily_core")).limit(0)
        extra = spark.createDataFrame([tuple({"country": "MY", **r}.get(c) for c in rows.columns) for r in sold(f"b{more}", 5, 1)], rows.schema)
        extra.coalesce(1).write.mode("append").parquet(os.path.join(src, "daily_core"))
    got = daily_demand.streaming_daily_demand(spark, src, out=os.path.join(scratch, "out"), buckets=2)
    assert {r.sku_id: r.l30d_adis for r in got.collect()} == {"a": 10.0, "b0": 10.0, "b1": 10.0, "b2": 10.0}
    commits = [f for _, _, files in os.walk(os.path.join(scratch, "out")) for f in files if f.isdigit()]
    assert set(commits) == {"0"}
