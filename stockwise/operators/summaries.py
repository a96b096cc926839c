"""Country-level summaries and lead-time statistics.

All are grouped aggregates with partial (map-side) aggregation, so a hot
supplier or country is combined before the shuffle; country grids are built
from the run's country list, a parameter of a handful of values.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.operators.reorder import STOCKOUT_FLAGS
from stockwise.policy import DEFAULT_COUNTRIES, DEFAULT_POLICY, Policy


def country_grid(spark: SparkSession, countries: Sequence[str], **columns) -> DataFrame:
    """One row per listed country (with constant columns), the frame of country reports."""
    rows = [(c, i) for i, c in enumerate(countries)]
    grid = spark.createDataFrame(rows, "country string, country_order int")
    for name, value in columns.items():
        grid = grid.withColumn(name, F.lit(value))
    return grid


def stockout_cause_counts(snapshot: DataFrame, countries: Sequence[str], as_of: dt.date) -> DataFrame:
    """Per country: sourced SKUs, reorder recommendations and each stock-out cause."""
    counts = snapshot.groupBy("country").agg(
        F.count(F.lit(1)).alias("sourced_skus"),
        F.count(F.when(F.col("reorder_recommendation") == "yes", 1)).alias("reorder_yes"),
        *[F.sum(F.col(f)).cast("bigint").alias(f) for f in STOCKOUT_FLAGS],
    )
    grid = country_grid(snapshot.sparkSession, countries)
    out = grid.join(F.broadcast(counts), "country", "left")
    metrics = ["sourced_skus", "reorder_yes", *STOCKOUT_FLAGS]
    return out.select(
        "country", F.lit(as_of).alias("as_of"),
        *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in metrics],
    )


TRACKER_MEANS = {
    "mean_rop_to_pr": "lead_time_rop_to_pr",
    "mean_pr_to_po": "lead_time_pr_to_po",
    "mean_po_to_inbound": "lead_time_po_to_inbound",
    "mean_rop_to_inbound": "lead_time_rop_to_inbound",
    "mean_fulfillment_pct": "fulfillment_pct",
}


def tracker_country_metrics(tracker: DataFrame, countries: Sequence[str], report_date: dt.date) -> DataFrame:
    """Per country: tracked, recommended, requested and received SKUs, mean lead times, fill rate."""
    agg = tracker.groupBy("country").agg(
        F.count(F.lit(1)).alias("tracked_skus"),
        F.count(F.when(F.col("reorder_recommendation") == "yes", 1)).alias("recommended"),
        F.count("lead_time_rop_to_pr").alias("requested"),
        F.count("lead_time_po_to_inbound").alias("received"),
        *[F.avg(src).alias(name) for name, src in TRACKER_MEANS.items()],
    )
    grid = country_grid(tracker.sparkSession, countries)
    out = grid.join(F.broadcast(agg), "country", "left")
    return out.select(
        "country", F.lit(report_date).alias("report_date"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("tracked_skus", "recommended",
                                                                         "requested", "received")],
        *TRACKER_MEANS,
    )


def receipt_days(ledger: DataFrame, supply_y: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per received (country, sku_id, order_id, inbound_id): order-to-receipt days and supplier.

    The supplier is the one of the SKU's supply row on yesterday; receipts of
    SKUs without one are dropped.
    """
    rows = ledger.where(
        F.col("po_status").isin(list(policy.receivable_po))
        & F.col("po_date").isNotNull()
        & F.col("inbound_time").isNotNull()
        & F.col("sku_id").isNotNull()
    )
    receipts = rows.groupBy("country", "sku_id", "order_id", "inbound_id").agg(
        F.min(F.datediff("inbound_time", "po_date")).alias("days")
    )
    suppliers = supply_y.where(F.col("supplier_id").isNotNull()).select("country", "sku_id", "supplier_id")
    return receipts.join(suppliers, ["country", "sku_id"], "inner")


def supplier_lead_time_scorecard(receipts: DataFrame, stated: DataFrame) -> DataFrame:
    """Per supplier: receipts, mean order-to-receipt days, stated lead time and the gap."""
    agg = receipts.groupBy("country", "supplier_id").agg(
        F.count(F.lit(1)).alias("receipts"), F.avg("days").alias("mean_days")
    )
    return agg.join(stated.withColumnRenamed("avg_lead_time", "stated_lead_time"), ["country", "supplier_id"],
                    "left").select(
        "country", "supplier_id", "receipts", "mean_days", "stated_lead_time",
        (F.col("mean_days") - F.col("stated_lead_time")).alias("gap"),
    )


def approx_lead_time_quantiles(receipts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of order-to-receipt days per supplier.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    map-side, so a supplier with a large share of receipts costs no more memory.
    """
    return receipts.groupBy("country", "supplier_id").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.percentile_approx("days", [0.5, 0.9], accuracy).alias("_q"),
    ).select(
        "country", "supplier_id", "receipts",
        F.col("_q")[0].cast("int").alias("p50_days"), F.col("_q")[1].cast("int").alias("p90_days"),
    )


def approx_distinct_active_skus(core: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (country, day): approximate purchasable SKUs (HyperLogLog++) and exact listed SKUs."""
    purchasable = ~F.coalesce(F.col("real_sales") == F.lit("x"), F.lit(False))
    # One row a SKU first: counted together, the exact count would give every SKU a sketch of its own.
    skus = core.groupBy("country", "day", "sku_id").agg(F.max(purchasable).alias("_purchasable"))
    return skus.groupBy("country", "day").agg(
        F.approx_count_distinct(F.when(F.col("_purchasable"), F.col("sku_id")), rsd).alias("purchasable_skus"),
        F.count("sku_id").alias("listed_skus"),
    )


def side_by_side(metrics: DataFrame, keys: list[str], countries: Sequence[str] = DEFAULT_COUNTRIES,
                 value: str = "value") -> DataFrame:
    """Pivot (keys..., country, value) rows to one column per country in the given order."""
    return metrics.groupBy(*keys).pivot("country", list(countries)).agg(F.first(value))


def unpivot_metrics(frame: DataFrame, ids: list[str], metrics: dict[str, Column]) -> DataFrame:
    """(ids..., metric, value) rows from named metric columns."""
    wide = frame.select(*ids, *[c.cast("double").alias(n) for n, c in metrics.items()])
    return wide.unpivot(ids, list(metrics), "metric", "value")
