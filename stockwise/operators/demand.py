"""Demand features from daily sales: trimmed demand, volatility, organic sales.

Plan shape
----------
1. ``daily_sales`` collapses core rows to one row per (country, sku_id, day):
   the count, sum and sum of squares of the day's purchasable sales, plus the
   day's distinct sales values with their multiplicities. Repeated rows are
   combined map-side by the partial aggregation, so duplicates never travel.
2. ``sales_windows`` brings each SKU's days and as-of dates together once, as two
   arrays in one row, and sums all windows of a batch of SKUs side by side. No
   daily row is copied for the dates that see it, so any set of as-of dates (one
   snapshot, twelve weekly anchors, a 56-day replay) costs the same single pass.
   A SKU has at most one element per calendar day, so no row grows with the data.

The spike test is exact for integer sales: a value x is dropped when
``n*x > S`` and ``(n*x - S)^2 * (n - 1) > 4n(n*SS - S^2)``, which is
``x > mean + 2 * sample_sd`` without floating-point error. Counts and sums
are 64-bit integers (fast, code-generated aggregation); only the products of
the test are widened to 38-digit decimals.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwise.functions.columns import OUT_OF_STOCK, is_out_of_stock
from stockwise.operators.totals import sales_totals
from stockwise.policy import DEFAULT_POLICY, Policy

EXACT = "decimal(38,0)"


def _dec(c: Column) -> Column:
    return c.cast(EXACT)


def _int(c: Column) -> Column:
    """Sums of integer sales stay exact in 64 bits; an overflow fails the query loudly."""
    return c.cast("bigint")


def spike_test(x: Column, n: Column, s: Column, ss: Column, sigmas: int = 2) -> Column:
    """True when x is strictly above mean + sigmas * sample_sd of (n, S, SS)."""
    nx_s = _dec(n) * _dec(x) - _dec(s)
    spread = _dec(n) * _dec(ss) - _dec(s) * _dec(s)
    return (nx_s > 0) & (nx_s * nx_s * (_dec(n) - 1) > _dec(F.lit(sigmas * sigmas)) * _dec(n) * spread)


def daily_sales(core: DataFrame) -> DataFrame:
    """One row per (country, sku_id, day) of core rows with the day's sales statistics.

    Columns: n, s1, s2 (count, sum, sum of squares of purchasable non-null
    sales, every repeated row counted), vals (array of (v, c): distinct
    purchasable values and their counts), day_sales (largest sales of the day,
    any row), purchasable (a row of the day is not out of stock), oos (a row of
    the day is out of stock), day_row (the day's row with the largest be_stock:
    be_stock, l30d_forecast, category, shopid), units (all units sold, flash sales
    and stock-out rows included), after_sales (a recorded value comes before the
    day's stock-out marker; null if that depends on the day before), ends_sold (the
    day's last value is recorded and no marker). Values of a day are in text order.
    """
    return profile_of_counts(sales_counts(core.repartition("country", "sku_id")))  # one shuffle for both groupings


def sales_counts(core: DataFrame) -> DataFrame:
    """How often each sales value occurs per (country, sku_id, day), out of stock or not, with its ``daily_sales`` day_row."""
    return core.groupBy("country", "sku_id", "day", "sales", is_out_of_stock("real_sales").alias("_oos")).agg(
        F.count(F.lit(1)).alias("_c"),
        F.sum("flash_sales").alias("_flash"),
        F.max(F.struct("be_stock", "l30d_forecast", "category", "shopid")).alias("_row"),
        F.max(F.col("real_sales").isNull()).alias("_blank"),
        F.max(F.col("real_sales") < OUT_OF_STOCK).alias("_below"),
        F.max(F.col("real_sales") > OUT_OF_STOCK).alias("_above"),
    )


def merged_counts(counts: DataFrame) -> DataFrame:
    """``sales_counts`` of several sets of rows together, from the counts of each."""
    return counts.groupBy("country", "sku_id", "day", "sales", "_oos").agg(
        *[F.sum(c).alias(c) for c in ("_c", "_flash")], *[F.max(c).alias(c) for c in ("_row", "_blank", "_below", "_above")]
    )


def profile_of_counts(counted: DataFrame) -> DataFrame:
    """``daily_sales`` from the ``sales_counts`` of the same rows."""
    use = (~F.col("_oos")) & F.col("sales").isNotNull()
    return counted.groupBy("country", "sku_id", "day").agg(
        F.coalesce(F.sum(F.when(use, F.col("_c"))), F.lit(0)).cast("bigint").alias("n"),
        F.coalesce(F.sum(F.when(use, _int(F.col("sales")) * F.col("_c"))), _int(F.lit(0))).alias("s1"),
        F.coalesce(
            F.sum(F.when(use, _int(F.col("sales")) * _int(F.col("sales")) * F.col("_c"))), _int(F.lit(0))
        ).alias("s2"),
        F.collect_list(F.when(use, F.struct(F.col("sales").alias("v"), F.col("_c").alias("c")))).alias("vals"),
        F.max("sales").alias("day_sales"),
        F.max(~F.col("_oos")).alias("purchasable"),
        F.max(F.col("_oos")).alias("oos"),
        F.max("_row").alias("day_row"),
        (F.coalesce(F.sum(F.col("sales") * F.col("_c")), F.lit(0)) + F.coalesce(F.sum("_flash"), F.lit(0))).alias("units"),
        F.when(F.max("_below"), True).when(F.max("_blank"), False).alias("after_sales"),
        F.coalesce(F.max("_above") | (F.max("_below") & ~F.max("_oos")), F.lit(False)).alias("ends_sold"),
    )


def trimmed_mean(vals: Column, n: Column, s: Column, ss: Column, sigmas: int = 2) -> Column:
    """Mean after dropping, once, the values above mean + sigmas * sample_sd."""
    # Values far enough from the limit are told apart by a plain comparison; those beside it by the exact test.
    size, total, squares = n.cast("double"), s.cast("double"), ss.cast("double")
    spread = F.greatest(size * squares - total * total, F.lit(0.0))
    limit = F.try_divide(total + sigmas * F.sqrt(size * F.try_divide(spread, size - 1)), size)
    error = 1 + 1e-6 * (F.abs(limit) + F.sqrt(squares))
    bounds = F.array(F.struct(
        F.coalesce(limit - error, F.lit(float("-inf"))).alias("low"), F.coalesce(limit + error, F.lit(float("inf"))).alias("high")
    ))
    kept = F.transform(bounds, lambda b: F.filter(  # an element of its own, so that bounds are computed once a row
        vals, lambda e: (e["v"] < b["low"]) | ((e["v"] <= b["high"]) & ~spike_test(e["v"], n, s, ss, sigmas))
    ))[0]
    kept_sum = F.aggregate(kept, _int(F.lit(0)), lambda acc, e: acc + _int(e["v"]) * _int(e["c"]))
    kept_n = F.aggregate(kept, F.lit(0).cast("bigint"), lambda acc, e: acc + e["c"])
    return F.when(kept_n > 0, F.try_divide(kept_sum.cast("double"), kept_n.cast("double")))


def coefficient_of_variation(n: Column, s: Column, ss: Column, cap: float) -> Column:
    """Sample sd over mean, capped; 0 for one value or no spread; cap for zero mean."""
    spread = _dec(n) * _dec(ss) - _dec(s) * _dec(s)
    var = F.try_divide(spread.cast("double"), n.cast("double") * (n - 1).cast("double"))
    mean = F.try_divide(s.cast("double"), n.cast("double"))
    sd = F.sqrt(var)
    return (
        F.when(n == 0, F.lit(None).cast("double"))
        .when((n == 1) | (spread == 0), F.lit(0.0))
        .when(s == 0, F.lit(cap))
        .otherwise(F.least(F.try_divide(sd, mean), F.lit(cap)))
    )


def sales_windows(profile: DataFrame, probes: DataFrame, policy: Policy = DEFAULT_POLICY,
                  organic: bool = False, last_purchasable: bool = False, saved: bool = False) -> DataFrame:
    """Evaluate demand windows at probe rows (country, sku_id, as_of, ...).

    Adds l30d_adis and vol_days_sales, and optionally organic_sales and
    last_purchasable_date. Probe columns other than the keys are carried.
    If the profile is ``saved`` by SKU, only the probes are brought to it; otherwise both are shuffled together.
    """
    carry = [c for c in probes.columns if c not in ("country", "sku_id", "as_of")]
    sku = ["country", "sku_id"]
    sold = profile.select(*sku, F.struct("day", "vals", "day_sales", "purchasable").alias("_sold"))
    asked = probes.select(*sku, F.struct("as_of", *carry).alias("_asked"))
    days, dates = F.collect_list("_sold").alias("_sold"), F.collect_list("_asked").alias("_asked")
    if saved:
        # Lists are much larger in memory than in the files by which the planner judges them, so they are never broadcast.
        skus = asked.groupBy(*sku).agg(dates).join(sold.groupBy(*sku).agg(days).hint("merge"), sku, "left")
        skus = skus.withColumn("_sold", F.coalesce("_sold", F.array()))
    else:
        skus = sold.unionByName(asked, allowMissingColumns=True).groupBy(*sku).agg(days, dates).where(F.size("_asked") > 0)
    totals = skus.select("country", "sku_id", "_asked", sales_totals(policy)("_sold", F.col("_asked.as_of")).alias("_totals"))
    rows = totals.select("country", "sku_id", F.inline(F.arrays_zip("_asked", "_totals"))).select(
        "country", "sku_id", "_asked.*", *[F.col(f"_totals.{c}").alias(f"_{c}") for c in ("n30", "s30", "n85", "s85", "ss85", "n31", "s31", "ss31", "v")],
        F.col("_totals.purchasable").alias("last_purchasable_date"),
    )
    mean = F.when(F.col("_n30") > 0, F.try_divide(F.col("_s30").cast("double"), F.col("_n30").cast("double")))
    return _features(rows, mean, carry, policy, organic, last_purchasable)


def sales_at(profile: DataFrame, probes: DataFrame, policy: Policy = DEFAULT_POLICY,
             organic: bool = False) -> DataFrame:
    """The same features as ``sales_windows``, for a few as-of dates per SKU.

    Each probe is joined to its SKU's daily rows inside its window (equality
    on the SKU plus a day range, so a probe meets at most one row per day of
    the window) and the windows become conditional aggregates of one grouped
    pass. Cheaper than sliding frames when each SKU has only a handful of
    as-of dates; ``sales_windows`` is the plan for more.
    """
    carry = [c for c in probes.columns if c not in ("country", "sku_id", "as_of")]
    p = probes.select("country", "sku_id", "as_of", *carry)
    prof = profile.select(
        F.col("country").alias("_pc"), F.col("sku_id").alias("_ps"), "day", "n", "s1", "s2", "vals", "day_sales"
    )
    cond = (
        (p["country"] == prof["_pc"]) & (p["sku_id"] == prof["_ps"])
        & (prof["day"] <= p["as_of"]) & (prof["day"] >= F.date_sub(p["as_of"], policy.volatility_days - 1))
    )
    joined = p.join(prof, cond, "left")
    age = F.datediff(F.col("as_of"), F.col("day"))

    def within(days: int, c: str):
        return F.when(age < days, F.col(c))

    aggs = [
        F.coalesce(F.sum(within(policy.demand_days, "n")), F.lit(0)).alias("_n30"),
        F.coalesce(F.sum(within(policy.demand_days, "s1")), _int(F.lit(0))).alias("_s30"),
        F.coalesce(F.sum(within(policy.demand_days, "s2")), _int(F.lit(0))).alias("_ss30"),
        F.flatten(F.collect_list(within(policy.demand_days, "vals"))).alias("_vals30"),
        F.coalesce(F.sum(within(policy.volatility_days, "n")), F.lit(0)).alias("_n85"),
        F.coalesce(F.sum(within(policy.volatility_days, "s1")), _int(F.lit(0))).alias("_s85"),
        F.coalesce(F.sum(within(policy.volatility_days, "s2")), _int(F.lit(0))).alias("_ss85"),
    ]
    if organic:
        aggs += [
            F.coalesce(F.sum(within(policy.organic_days, "n")), F.lit(0)).alias("_n31"),
            F.coalesce(F.sum(within(policy.organic_days, "s1")), _int(F.lit(0))).alias("_s31"),
            F.coalesce(F.sum(within(policy.organic_days, "s2")), _int(F.lit(0))).alias("_ss31"),
            F.max(within(1, "day_sales")).alias("_v"),
        ]
    grouped = joined.groupBy("country", "sku_id", "as_of", *carry).agg(*aggs)
    mean = trimmed_mean(F.col("_vals30"), F.col("_n30"), F.col("_s30"), F.col("_ss30"), policy.spike_sigmas)
    return _features(grouped, mean, carry, policy, organic, False)


def last_purchasable_dates(profile: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Per (country, sku_id, as_of): the latest purchasable day on or before each date.

    One grouped pass with one conditional maximum per date (a short list).
    """
    ds = sorted(set(dates))
    per = profile.where(F.col("purchasable")).groupBy("country", "sku_id").agg(
        *[F.max(F.when(F.col("day") <= F.lit(d), F.col("day"))).alias(f"_d{i}") for i, d in enumerate(ds)]
    )
    pairs = F.array(*[
        F.struct(F.lit(d).alias("as_of"), F.col(f"_d{i}").alias("last_purchasable_date")) for i, d in enumerate(ds)
    ])
    return per.select("country", "sku_id", F.explode(pairs).alias("_p")).select(
        "country", "sku_id", "_p.as_of", "_p.last_purchasable_date"
    )


def last_purchasable_by_day(profile: DataFrame) -> DataFrame:
    """``last_purchasable_dates`` for every day of the profile, in one pass."""
    so_far = Window.partitionBy("country", "sku_id").orderBy("day")
    return profile.select(
        "country", "sku_id", F.col("day").alias("as_of"),
        F.max(F.when(F.col("purchasable"), F.col("day"))).over(so_far).alias("last_purchasable_date"),
    )


def _features(rows: DataFrame, trimmed: Column, carry: list[str], policy: Policy, organic: bool,
              last_purchasable: bool) -> DataFrame:
    """Final demand columns from the trimmed mean and the window statistics (_n85 .. _v)."""
    out = [
        "country", "sku_id", "as_of", *carry,
        trimmed.alias("l30d_adis"),
        coefficient_of_variation(F.col("_n85"), F.col("_s85"), F.col("_ss85"), policy.volatility_cap).alias(
            "vol_days_sales"
        ),
    ]
    if organic:
        spike = F.col("_v").isNotNull() & (F.col("_n31") >= 2) & spike_test(
            F.col("_v"), F.col("_n31"), F.col("_s31"), F.col("_ss31"), policy.spike_sigmas
        )
        out.append(F.when(spike, F.lit(0).cast("bigint")).otherwise(F.col("_v")).alias("organic_sales"))
    if last_purchasable:
        out.append("last_purchasable_date")
    return rows.select(*out)


def window_start(dates: Sequence[dt.date], days: int) -> dt.date:
    """Earliest day any window of ``days`` ending on one of ``dates`` can reach."""
    return min(dates) - dt.timedelta(days=days - 1)


def weekly_anchors(core: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per country the weekly anchor days L - 7(k-1), k = 1..weeks, L its latest core day."""
    latest = core.groupBy("country").agg(F.max("day").alias("_latest"))
    return latest.select(
        "country",
        F.explode(F.sequence(F.lit(1), F.lit(policy.weeks))).alias("week"),
        "_latest",
    ).select("country", "week", F.date_sub(F.col("_latest"), (F.col("week") - 1) * 7).alias("anchor"))


def eight_week_demand(offset: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Mean of the non-null w(o+1) .. w(o+8) readings; ``offset`` is 0, 2 or 4."""
    picked = [
        F.when((offset + 1 <= k) & (k <= offset + policy.eight_weeks), F.col(f"w{k}_adis"))
        for k in range(1, policy.weeks + 1)
    ]
    vals = F.filter(F.array(*picked), lambda x: x.isNotNull())
    total = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(vals) > 0, total / F.size(vals))


def sales_90d(core: DataFrame, yesterday: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Units sold in the 90 days to yesterday, flash sales and stock-out days included."""
    start = yesterday - dt.timedelta(days=policy.sales_total_days - 1)
    return (
        core.where((F.col("day") >= F.lit(start)) & (F.col("day") <= F.lit(yesterday)))
        .groupBy("country", "sku_id")
        .agg(
            (F.coalesce(F.sum("sales"), F.lit(0)) + F.coalesce(F.sum("flash_sales"), F.lit(0)))
            .cast("bigint")
            .alias("total_90d_sales")
        )
    )
