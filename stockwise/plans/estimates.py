"""Learned estimates: a 30-day demand forecast and expected receipt lead times.

Both are fitted with Spark aggregations. The demand model is a per-country
least-squares blend of recent demand signals: the sufficient statistics
(sums of products) are aggregated on the cluster and only a 4x4 system per
country reaches the driver. The lead-time model shrinks each SKU's observed
order-to-receipt days toward its supplier's mean, with the shrinkage learned
from the within- and between-SKU variance (empirical Bayes).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwise.operators import demand, summaries, supply
from stockwise.plans.inputs import RunInputs
from stockwise.policy import DEFAULT_COUNTRIES, DEFAULT_RUN_DATE

FEATURES = ("trimmed_30d", "mean_7d", "mean_30d")


def demand_examples(inp: RunInputs) -> DataFrame:
    """Per (country, sku_id, day): demand signals known on that day and the next 30 days' mean.

    The target is the mean of purchasable sales over the following 30 days
    (null when none is observed yet).
    """
    profile = inp.profile
    trimmed = demand.sales_windows(
        profile, profile.select("country", "sku_id", F.col("day").alias("as_of")), inp.policy
    ).select("country", "sku_id", F.col("as_of").alias("day"), F.col("l30d_adis").alias("trimmed_30d"))
    order = Window.partitionBy("country", "sku_id").orderBy(F.unix_date("day"))

    def mean_over(lo: int, hi: int):
        w = order.rangeBetween(lo, hi)
        return F.try_divide(F.sum(F.col("s1")).over(w).cast("double"), F.sum("n").over(w).cast("double"))

    stats = profile.select(
        "country", "sku_id", "day",
        mean_over(-6, 0).alias("mean_7d"),
        mean_over(-29, 0).alias("mean_30d"),
        mean_over(1, 30).alias("target"),
    )
    return stats.join(trimmed, ["country", "sku_id", "day"], "inner")


def fit_blend(examples: DataFrame) -> DataFrame:
    """Least-squares coefficients per country for target ~ 1 + FEATURES.

    Sums of products are aggregated on the cluster; each country's 4x4 normal
    equations are solved on the driver (one small row per country).
    """
    rows = examples.where(F.col("target").isNotNull())
    for c in FEATURES:
        rows = rows.where(F.col(c).isNotNull())
    xs = [F.lit(1.0), *[F.col(c) for c in FEATURES]]
    sums = [
        F.sum(xs[i] * xs[j]).alias(f"xx_{i}_{j}") for i in range(len(xs)) for j in range(i, len(xs))
    ] + [F.sum(xs[i] * F.col("target")).alias(f"xy_{i}") for i in range(len(xs))]
    per_country = rows.groupBy("country").agg(*sums).collect()
    k = len(xs)
    coefs = []
    for r in per_country:
        a = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                a[i, j] = a[j, i] = r[f"xx_{i}_{j}"]
        b = np.array([r[f"xy_{i}"] for i in range(k)])
        beta = np.linalg.lstsq(a + 1e-9 * np.eye(k), b, rcond=None)[0]
        coefs.append((r["country"], *[float(v) for v in beta]))
    schema = "country string, b0 double, " + ", ".join(f"b_{c} double" for c in FEATURES)
    return examples.sparkSession.createDataFrame(coefs, schema)


def apply_blend(examples: DataFrame, coefs: DataFrame) -> DataFrame:
    """Adds the forecast (never negative); a missing feature falls back to the trimmed demand."""
    pred = F.col("b0")
    for c in FEATURES:
        pred = pred + F.col(f"b_{c}") * F.col(c)
    fallback = F.coalesce(F.col("trimmed_30d"), F.col("mean_30d"))
    return examples.join(F.broadcast(coefs), "country", "left").withColumn(
        "forecast", F.greatest(F.coalesce(pred, fallback), F.lit(0.0))
    )


def forecast_l30d_demand(spark: SparkSession, root: str, countries: Sequence[str] = DEFAULT_COUNTRIES,
                         run_date: dt.date = DEFAULT_RUN_DATE, as_of: dt.date | None = None) -> DataFrame:
    """Per SKU listed on d: the learned 30-day daily demand forecast next to the stored one."""
    inp = RunInputs(spark, root, countries, run_date).materialized()
    d = as_of or inp.yesterday
    examples = inp.kept(demand_examples(inp))  # read to fit and to forecast
    coefs = fit_blend(examples.where(F.col("day") < F.lit(d - dt.timedelta(days=30))))
    scored = apply_blend(examples.where(F.col("day") == F.lit(d)), coefs)
    stored = inp.profile.where(F.col("day") == F.lit(d)).select(
        "country", "sku_id", F.col("day_row.l30d_forecast").alias("stored_l30d_forecast")
    )
    return scored.join(stored, ["country", "sku_id"], "left").select(
        "country", "sku_id", F.col("day").alias("as_of"), F.col("forecast").alias("l30d_forecast"),
        "stored_l30d_forecast", "trimmed_30d", "mean_7d", "mean_30d",
    )


def lead_time_model(receipts: DataFrame) -> DataFrame:
    """Expected order-to-receipt days per (country, supplier_id, sku_id), shrunk to the supplier mean.

    Per country: sigma2 is the pooled within-SKU variance, tau2 the variance of
    SKU means beyond what sigma2 explains; a SKU with n receipts keeps weight
    n / (n + sigma2 / tau2) on its own mean.
    """
    sku = receipts.groupBy("country", "supplier_id", "sku_id").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.avg("days").alias("mean_days"),
        F.var_samp("days").alias("_var"),
    )
    sup = receipts.groupBy("country", "supplier_id").agg(F.avg("days").alias("supplier_mean_days"))
    with_sup = sku.join(sup, ["country", "supplier_id"])
    pooled = with_sup.groupBy("country").agg(
        F.try_divide(
            F.sum(F.when(F.col("receipts") > 1, F.col("_var") * (F.col("receipts") - 1))),
            F.sum(F.when(F.col("receipts") > 1, F.col("receipts") - 1)).cast("double"),
        ).alias("_sigma2"),
        F.var_samp(F.col("mean_days") - F.col("supplier_mean_days")).alias("_between"),
        F.avg("receipts").alias("_n"),
    )
    pooled = pooled.withColumn(
        "_tau2", F.greatest(F.col("_between") - F.try_divide(F.col("_sigma2"), F.col("_n")), F.lit(1e-6))
    ).withColumn("_kappa", F.coalesce(F.try_divide(F.col("_sigma2"), F.col("_tau2")), F.lit(0.0)))
    out = with_sup.join(F.broadcast(pooled.select("country", "_kappa")), "country", "left")
    weight = F.col("receipts") / (F.col("receipts") + F.col("_kappa"))
    return out.select(
        "country", "supplier_id", "sku_id", "receipts", "mean_days", "supplier_mean_days",
        (weight * F.col("mean_days") + (1 - weight) * F.col("supplier_mean_days")).alias("expected_days"),
    )


def receipt_lead_time_model(spark: SparkSession, root: str, countries: Sequence[str] = DEFAULT_COUNTRIES,
                            run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Expected receipt days per supplier and SKU, with the supplier's stated lead time beside them."""
    inp = RunInputs(spark, root, countries, run_date)
    supply_y = inp.supply.where(F.col("day") == F.lit(inp.yesterday))
    receipts = summaries.receipt_days(inp.facts_ledger, supply_y, inp.policy)
    stated = supply.supplier_lead_time(inp.supply).withColumnRenamed("avg_lead_time", "stated_lead_time")
    return lead_time_model(receipts).join(stated, ["country", "supplier_id"], "left")
