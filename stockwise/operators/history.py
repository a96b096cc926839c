"""Replayed reorder decisions and the reorder triggers matched to requests.

Every step is keyed by SKU and bounded by the calendar: interval facts are
exploded only over the replayed days, windows run over at most one row per
SKU and day, and the as-of match keeps one candidate per SKU and request day
before it orders anything, so no SKU's work grows with its ledger volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwise.policy import DEFAULT_POLICY, Policy


def open_supply_by_day(days: DataFrame, ledger: DataFrame, first: dt.date, last: dt.date,
                       policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Adds open_supply to (country, sku_id, day) rows: any request or order still open.

    A ledger row is open from its request date (if active) or order date (if
    live), whichever is earlier, until the day before its receipt. Each row is
    exploded over the open days inside [first, last] only.
    """
    active = F.col("pr_status").isin(list(policy.active_pr))
    live = F.col("po_status").isin(list(policy.live_po))
    start = F.least(F.when(active, F.col("pr_date")), F.when(live, F.col("po_date")))
    end = F.coalesce(F.date_sub(F.col("inbound_time"), 1), F.lit(last))
    lo, hi = F.greatest(start, F.lit(first)), F.least(end, F.lit(last))
    open_days = (
        ledger.where(F.col("sku_id").isNotNull() & start.isNotNull())
        .select("country", "sku_id", lo.alias("_lo"), hi.alias("_hi"))
        .where(F.col("_lo") <= F.col("_hi"))
        .select("country", "sku_id", F.explode(F.sequence("_lo", "_hi")).alias("day"))
        .groupBy("country", "sku_id", "day")
        .agg(F.lit(True).alias("open_supply"))
    )
    return days.join(open_days, ["country", "sku_id", "day"], "left").withColumn(
        "open_supply", F.coalesce(F.col("open_supply"), F.lit(False))
    )


def _by_sku(order: Column) -> Window:
    return Window.partitionBy("country", "sku_id").orderBy(order)


def reorder_triggers(history: DataFrame, edge: str = "end") -> DataFrame:
    """Days where a run of 'yes' ends (next row 'no') or starts (previous row 'no')."""
    w = _by_sku(F.col("reorder_date"))
    if edge == "end":
        neighbour = F.lead("reorder_recommendation").over(w)
    elif edge == "start":
        neighbour = F.lag("reorder_recommendation").over(w)
    else:
        raise ValueError(f"edge must be 'end' or 'start', not {edge!r}")
    return (
        history.withColumn("_nb", neighbour)
        .where((F.col("reorder_recommendation") == "yes") & (F.col("_nb") == "no"))
        .select("country", "sku_id", "reorder_date")
    )


def latest_reorder_block(history: DataFrame) -> DataFrame:
    """First row of each SKU's most recent run of 'yes' rows (keep 1), else its oldest row (keep 0)."""
    w = _by_sku(F.col("reorder_date"))
    prev = F.lag("reorder_recommendation").over(w)
    marked = history.withColumn(
        "_start", (F.col("reorder_recommendation") == "yes") & F.coalesce(prev != "yes", F.lit(True))
    )
    row = F.struct("reorder_date", "reorder_recommendation", "reorder_point")
    picked = marked.groupBy("country", "sku_id").agg(
        F.max(F.when(F.col("_start"), row)).alias("_run"),
        F.min(row).alias("_oldest"),
    )
    chosen = F.coalesce(F.col("_run"), F.col("_oldest"))
    return picked.select(
        "country",
        "sku_id",
        chosen["reorder_date"].alias("reorder_date"),
        chosen["reorder_recommendation"].alias("reorder_recommendation"),
        chosen["reorder_point"].alias("reorder_point"),
        F.when(F.col("_run").isNotNull(), 1).otherwise(0).alias("keep"),
    )


MATCH_FIELDS = ("pr_id", "pr_date", "order_id", "po_date", "inbound_id", "inbound_time")


def match_trigger_to_request(triggers: DataFrame, ledger: DataFrame, yesterday: dt.date,
                             policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Forward as-of join: each trigger takes the first candidate request on or after it.

    Candidates are first reduced to the best one per (SKU, request day) by a
    partial aggregation; triggers and those candidates then form one stream per
    SKU ordered by day, and a trigger takes the next candidate in the stream.
    """
    first = yesterday - dt.timedelta(days=policy.history_days - 1)
    cands = ledger.where(
        F.col("sku_id").isNotNull()
        & F.col("pr_status").isin(list(policy.active_pr))
        & (F.col("pr_date") >= F.lit(first))
        & (F.col("pr_date") < F.lit(yesterday))
        & (F.col("po_status").isin(list(policy.live_po)) | F.col("po_status").isNull())
    )
    rank = F.struct(
        F.col("po_date").isNull().alias("_n1"), "po_date",
        F.col("inbound_time").isNull().alias("_n2"), "inbound_time",
        F.col("pr_id").isNull().alias("_n3"), "pr_id",
        F.col("order_id").isNull().alias("_n4"), "order_id",
        F.col("inbound_id").isNull().alias("_n5"), "inbound_id",
    )
    best = cands.groupBy("country", "sku_id", F.col("pr_date").alias("day")).agg(F.min(rank).alias("_m"))
    stream = best.select(
        "country", "sku_id", "day", F.lit(1).alias("_kind"),
        F.struct(
            F.col("_m.pr_id").alias("pr_id"), F.col("day").alias("pr_date"),
            F.col("_m.order_id").alias("order_id"), F.col("_m.po_date").alias("po_date"),
            F.col("_m.inbound_id").alias("inbound_id"), F.col("_m.inbound_time").alias("inbound_time"),
        ).alias("_cand"),
    ).unionByName(
        triggers.select(
            "country", "sku_id", F.col("reorder_date").alias("day"), F.lit(0).alias("_kind"),
            F.lit(None).cast(
                "struct<pr_id:string,pr_date:date,order_id:string,po_date:date,inbound_id:string,inbound_time:date>"
            ).alias("_cand"),
        )
    )
    w = (
        Window.partitionBy("country", "sku_id")
        .orderBy("day", "_kind")
        .rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    matched = stream.withColumn("_next", F.first("_cand", ignorenulls=True).over(w))
    return matched.where((F.col("_kind") == 0) & F.col("_next").isNotNull()).select(
        "country", "sku_id", F.col("day").alias("reorder_date"), *[F.col(f"_next.{c}").alias(c) for c in MATCH_FIELDS]
    )


def lead_time_legs(frame: DataFrame) -> DataFrame:
    """Signed days from reorder signal to request, request to order, order to receipt, total."""
    legs = {
        "lead_time_rop_to_pr": F.datediff("pr_date", "reorder_date"),
        "lead_time_pr_to_po": F.datediff("po_date", "pr_date"),
        "lead_time_po_to_inbound": F.datediff("inbound_time", "po_date"),
    }
    out = frame.withColumns(legs)
    return out.withColumn(
        "lead_time_rop_to_inbound",
        F.col("lead_time_rop_to_pr") + F.col("lead_time_pr_to_po") + F.col("lead_time_po_to_inbound"),
    )


def mode_per(frame: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Most frequent non-null value per key; ties go to the lowest value."""
    counts = frame.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(*keys).agg(F.min(F.struct((-F.col("_n")).alias("_n"), F.col(value))).alias("_m")).select(
        *keys, F.col(f"_m.{value}").alias(value)
    )
