"""Small source tables for worked cases: a test states the columns that matter, all others are null."""

from __future__ import annotations

import datetime as dt
import os

from stockwise.sources.tables import SCHEMAS

RUN = dt.date(2026, 6, 1)


def ago(days: int) -> dt.date:
    """The date so many days before the run."""
    return RUN - dt.timedelta(days=days)


def epoch(days: int) -> int:
    """Noon of that date, in epoch seconds."""
    return int(dt.datetime.combine(ago(days), dt.time(12), dt.timezone.utc).timestamp())


def write_tables(spark, folder: str, **tables: list[dict]) -> str:
    """Write every source table to ``folder``; those not given are empty."""
    for name, schema in SCHEMAS.items():
        rows = [tuple({"country": "MY", **row}.get(c) for c in schema.fieldNames()) for row in tables.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))
    return folder


def sold(sku: str, first: int, last: int, sales: int | None = 10, **more) -> list[dict]:
    """Daily rows of a SKU from ``first`` to ``last`` days ago."""
    row = {"sku_id": sku, "contract_type": "B2C", "sales": sales, "real_sales": None if sales is None else str(sales), **more}
    return [{**row, "day": ago(n)} for n in range(first, last - 1, -1)]


def supplied(sku: str, *days: int, **more) -> list[dict]:
    """Supply rows of a SKU on some days."""
    return [{"sku_id": sku, "day": ago(n), "sourcing_status": 0, **more} for n in days]


def purchase(number: int, sku: str, days: int, status: int = 1, reason: str | None = "Replenish", quantity: int | None = 10,
             ordered: int | None = None, order_status: int = 1, confirmed: int | None = None, received: int | None = None,
             got: int | None = None) -> dict[str, list[dict]]:
    """A request for one SKU, made ``days`` ago, with its order and receipt if they have a day."""
    tables = {
        "purchase_request": [{"id": number, "request_id": f"R{number}", "status": status, "status_text": "t", "ctime": epoch(days)}],
        "purchase_request_sku": [{"pr_id": number, "sku_id": sku, "reason": reason, "quantity": quantity, "sourcing_status": 0}],
    }
    if ordered is not None:
        tables["purchase_order"] = [{"order_id": f"O{number}", "request_id": f"R{number}", "status": order_status, "ctime": epoch(ordered)}]
        tables["purchase_order_sku"] = [{"order_id": f"O{number}", "sku_id": sku, "confirmed_quantity": confirmed}]
    if received is not None:
        tables["inbound_sku"] = [{"inbound_id": f"I{number}", "order_id": f"O{number}", "sku_id": sku, "inbound_time": epoch(received), "quantity": got}]
    return tables


def together(*parts: dict[str, list[dict]]) -> dict[str, list[dict]]:
    """Rows of several purchases, by table."""
    names = {name for part in parts for name in part}
    return {name: [row for part in parts for row in part.get(name, [])] for name in names}
