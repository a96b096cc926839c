"""Follow-up of purchase orders: late deliveries, the age of stock, and rows to repair."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.operators import orders, stock
from stockwise.plans import storage
from stockwise.plans.inputs import RunInputs
from stockwise.policy import DEFAULT_COUNTRIES, DEFAULT_RUN_DATE


def overdue_orders(spark: SparkSession, root: str, countries: Sequence[str] = DEFAULT_COUNTRIES,
                   run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Order lines that are not fully received by the date their supplier's lead time promises."""
    inp = RunInputs(spark, root, countries, run_date)
    supply = inp.supply.where(F.col("day") == F.lit(inp.yesterday)).select("country", "sku_id", "supplier_id", "supplier_name", "avg_lead_time")
    return orders.overdue_lines(
        inp.raw("purchase_order"), inp.raw("purchase_order_sku"), inp.raw("inbound_sku"), supply, run_date, inp.policy
    )


def stock_ageing(spark: SparkSession, root: str, countries: Sequence[str] = DEFAULT_COUNTRIES,
                 run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Yesterday's warehouse stock by the receipts it came from, with age and value."""
    inp = RunInputs(spark, root, countries, run_date)
    return orders.stock_layers(stock.stock_by_day(inp.mart, [inp.yesterday]), inp.raw("inbound_sku"), inp.yesterday)


def unplaced_purchase_rows(spark: SparkSession, root: str, run_date: dt.date = DEFAULT_RUN_DATE, out: str | None = None) -> DataFrame:
    """Purchase rows that the ledger leaves out, written to a quarantine table for repair and read back."""
    inp = RunInputs(spark, root, run_date=run_date)
    rows = orders.unplaced_rows(*map(inp.raw, ("purchase_request", "purchase_request_sku", "purchase_order", "purchase_order_sku", "inbound_sku")))
    path = os.path.join(storage.run_folder(spark, root, out), "quarantine", "purchase_rows")
    return storage.replace(rows, path, ["all"], [run_date], ["source"])
