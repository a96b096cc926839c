"""Trimmed demand and volatility per SKU kept current as daily rows stream in.

Daily sales and supplier information arrive as streams; rows may be late or
repeated. The state holds how often each sales value occurs per SKU and day. A
batch adds its counts, then recomputes the demand of the SKUs that it touches
from their merged days. Supplier rows only move the day that a country's
information has reached, which decides whether its SKUs are shown.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.operators import demand
from stockwise.plans import storage
from stockwise.policy import DEFAULT_COUNTRIES, DEFAULT_POLICY, DEFAULT_RUN_DATE
from stockwise.sources import scans
from stockwise.streaming.merged import BUCKETS, MergedTable
from stockwise.streaming.staging import run_stream

SKU = ("country", "sku_id")
COUNTS = (
    "country string, sku_id string, day date, sales bigint, _oos boolean, _c bigint, _flash bigint, "
    "_row struct<be_stock:bigint,l30d_forecast:double,category:string,shopid:bigint>, _blank boolean, _below boolean, _above boolean"
)
RESULTS = "country string, sku_id string, l30d_adis double, vol_days_sales double, batch bigint"


def newest(results: DataFrame) -> DataFrame:
    values = F.max_by(F.struct("l30d_adis", "vol_days_sales"), "batch")
    return results.groupBy(*SKU).agg(values.alias("_v"), F.max("batch").alias("batch")).select(*SKU, "_v.*", "batch")


def latest_day(supply: DataFrame) -> DataFrame:
    return supply.groupBy("country").agg(F.max("day").alias("day"))


def streaming_daily_demand(spark: SparkSession, root: str, countries: Sequence[str] = DEFAULT_COUNTRIES,
                           run_date: dt.date = DEFAULT_RUN_DATE, out: str | None = None,
                           files_per_trigger: int | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Run the daily streams to the end of the available input; return demand at T-1 per listed SKU.

    ``buckets`` sets how finely the state is cut by SKU; keep it for the life of a state.
    """
    d, policy = run_date - dt.timedelta(days=1), DEFAULT_POLICY
    first = demand.window_start([d], policy.volatility_days)
    state = os.path.join(storage.run_folder(spark, root, out), "streaming", "sku_demand", run_date.isoformat())
    counts = MergedTable(spark, os.path.join(state, "counts"), COUNTS, SKU, demand.merged_counts, buckets)
    reached = MergedTable(spark, os.path.join(state, "reached"), "country string, day date", ["country"], latest_day, 1)
    results = MergedTable(spark, os.path.join(state, "results"), RESULTS, SKU, newest, buckets)

    def handle(arrived: dict[str, DataFrame], batch: int) -> None:
        reached.add(scans.scan_supply_info(arrived["supply_info"], countries, run_date, policy), batch)
        core = scans.scan_daily_core(arrived["daily_core"], countries, run_date, policy)
        core = core.where(F.col("day").between(F.lit(first), F.lit(d)))
        counts.add(demand.sales_counts(core), batch)
        profile = demand.profile_of_counts(counts.of(core, batch))
        listed = profile.where(F.col("day") == F.lit(d)).select(*SKU, F.col("day").alias("as_of"))
        results.add(demand.sales_at(profile, listed, policy).withColumn("batch", F.lit(batch).cast("bigint")), batch)

    run_stream(spark, root, ("daily_core", "supply_info"), state, handle, files_per_trigger)
    shown = reached.rows().where(F.col("day") >= F.lit(d))  # one row a country
    return results.rows().join(F.broadcast(shown), "country", "left_semi").select(*SKU, "l30d_adis", "vol_days_sales")
