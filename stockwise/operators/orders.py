"""Purchase orders and receipts by themselves: what is late, what stock consists of, what leads nowhere."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwise.functions.columns import day_end, epoch_to_date
from stockwise.policy import DEFAULT_POLICY, Policy


def received_before(receipts: DataFrame, day: dt.date) -> DataFrame:
    """Receipts of the days before ``day`` (UTC); identical rows are one."""
    return receipts.where(F.col("inbound_time") < day_end(day - dt.timedelta(days=1))).distinct()


def overdue_lines(orders: DataFrame, lines: DataFrame, receipts: DataFrame, supply: DataFrame, run_date: dt.date,
                  policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Lines of live orders that should have arrived by ``run_date`` and have not in full.

    ``supply`` has each SKU's supplier and lead time. Without a lead time a line has
    no due date and stays listed until it is received. Identical rows count once.
    """
    live = orders.where(F.col("status").isin(list(policy.live_po))).groupBy("order_id").agg(epoch_to_date(F.max("ctime")).alias("po_date"))
    ordered = lines.distinct().groupBy("order_id", "sku_id").agg(F.coalesce(F.sum("confirmed_quantity"), F.lit(0)).alias("ordered_units"))
    received = received_before(receipts, run_date).groupBy("order_id", "sku_id").agg(F.sum("quantity").alias("_received"))
    due = F.date_add("po_date", F.ceil("avg_lead_time").cast("int"))
    rows = ordered.join(live, "order_id").join(received, ["order_id", "sku_id"], "left").join(supply, "sku_id").withColumns({
        "received_units": F.coalesce("_received", F.lit(0)), "due_date": due, "days_overdue": F.datediff(F.lit(run_date), due),
    })
    late = F.col("due_date").isNull() | (F.col("due_date") < F.lit(run_date))
    return rows.where((F.col("received_units") < F.col("ordered_units")) & late).select(
        "country", "order_id", "sku_id", "supplier_id", "supplier_name", "po_date", "due_date", "days_overdue", "ordered_units", "received_units"
    )


def stock_layers(stock: DataFrame, receipts: DataFrame, as_of: dt.date) -> DataFrame:
    """The receipts that a SKU's stock on ``as_of`` came from, if older units are sold first.

    ``stock`` has ``stock_on_hand`` and ``cogs`` per (country, sku_id). What exceeds
    all receipts is a layer without a date, so that a SKU's layers add up to its stock.
    """
    held = stock.where(F.col("stock_on_hand") > 0).select("country", "sku_id", "stock_on_hand", "cogs")
    by_day = received_before(receipts, as_of + dt.timedelta(days=1)).where(F.col("quantity") > 0).groupBy(
        "sku_id", epoch_to_date("inbound_time").alias("received_date")
    ).agg(F.sum("quantity").alias("quantity"))
    unknown = held.withColumns({"received_date": F.lit(None).cast("date"), "quantity": F.col("stock_on_hand")})
    newest_first = Window.partitionBy("country", "sku_id").orderBy(F.desc_nulls_last("received_date")).rowsBetween(Window.unboundedPreceding, 0)
    rows = held.join(by_day, "sku_id").unionByName(unknown).withColumn("_newer", F.sum("quantity").over(newest_first) - F.col("quantity"))
    units = F.least(F.col("quantity"), F.col("stock_on_hand") - F.col("_newer"))
    return rows.withColumn("units", units).where(F.col("units") > 0).select(
        "country", "sku_id", "received_date", F.datediff(F.lit(as_of), "received_date").alias("age_days"), "units",
        (F.col("units") * F.col("cogs")).alias("value"),
    )


def unplaced_rows(requests: DataFrame, request_lines: DataFrame, orders: DataFrame, order_lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Rows of the purchase tables that no ledger row can hold, as often as they occur, and why.

    The ledger starts from requests. Lines and orders of requests that do not exist
    never join it, nor do order lines and receipts of SKUs that were not requested.
    """
    known = requests.select("id", "request_id")
    lost_lines = request_lines.join(known, request_lines["pr_id"] == known["id"], "left_anti")
    lost_orders = orders.join(known, "request_id", "left_anti")

    placed = orders.select("order_id", "request_id").distinct().join(known, "request_id", "left")
    by_order = placed.groupBy("order_id").agg(F.max(F.col("id").isNotNull()).alias("_requested"))
    asked = request_lines.select(F.col("pr_id").alias("id"), "sku_id").distinct()
    asked = placed.join(asked, "id").select("order_id", "sku_id").distinct()
    reason = F.when(F.col("_requested").isNull(), "unknown_order").when(~F.col("_requested"), "unknown_request").otherwise("sku_not_requested")

    def rows(df: DataFrame, source: str, why, doc_id: str, sku_id, units) -> DataFrame:
        return df.select(
            F.lit(source).alias("source"), why.alias("reason"), F.col(doc_id).cast("string").alias("doc_id"),
            sku_id.cast("string").alias("sku_id"), units.cast("bigint").alias("units"),
        )

    def lost(df: DataFrame) -> DataFrame:
        return df.join(asked, ["order_id", "sku_id"], "left_anti").join(by_order, "order_id", "left")

    gone = F.lit("unknown_request")
    return (
        rows(lost_lines, "purchase_request_sku", gone, "pr_id", F.col("sku_id"), F.col("quantity"))
        .unionByName(rows(lost_orders, "purchase_order", gone, "order_id", F.lit(None), F.lit(None)))
        .unionByName(rows(lost(order_lines), "purchase_order_sku", reason, "order_id", F.col("sku_id"), F.col("confirmed_quantity")))
        .unionByName(rows(lost(receipts), "inbound_sku", reason, "inbound_id", F.col("sku_id"), F.col("quantity")))
    )
