"""Request and order progress flags kept current as ledger rows stream in.

The five purchasing tables arrive as streams, in any order and batch size. The
state holds their distinct rows, found by each id that joins them. A batch looks
up the requests that its rows belong to, rebuilds the ledger of these requests
alone, and replaces their flags per request and SKU. A SKU's flag is set if it
is set for one of its requests.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.operators import ledger as ledger_ops
from stockwise.plans import storage
from stockwise.policy import DEFAULT_COUNTRIES, DEFAULT_POLICY, DEFAULT_RUN_DATE
from stockwise.sources.tables import SCHEMAS
from stockwise.streaming.merged import BUCKETS, MergedTable
from stockwise.streaming.staging import run_stream

# The ids by which rows of each table are looked up.
LOOKUPS = {
    "purchase_request": ("id", "request_id"),
    "purchase_request_sku": ("pr_id",),
    "purchase_order": ("order_id", "request_id"),
    "purchase_order_sku": ("order_id",),
    "inbound_sku": ("order_id",),
}
FLAGS = ("pr_in_progress", "po_in_progress", "pr_generated", "po_generated")
REQUEST = ("country", "sku_id", "pr_id")
RESULTS = ", ".join(f"{c} string" for c in (*REQUEST, *FLAGS)) + ", batch bigint"


def newest(results: DataFrame) -> DataFrame:
    values = F.max_by(F.struct(*FLAGS), "batch")
    return results.groupBy(*REQUEST).agg(values.alias("_v"), F.max("batch").alias("batch")).select(*REQUEST, "_v.*", "batch")


def streaming_open_supply(spark: SparkSession, root: str, countries: Sequence[str] = DEFAULT_COUNTRIES,
                          run_date: dt.date = DEFAULT_RUN_DATE, out: str | None = None,
                          files_per_trigger: int | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Run the ledger streams to the end of the available input and return the current flags.

    ``buckets`` sets how finely the state is cut by id; keep it for the life of a state.
    """
    d = run_date - dt.timedelta(days=1)
    state = os.path.join(storage.run_folder(spark, root, out), "streaming", "request_flags", run_date.isoformat())
    tables = {
        (name, key): MergedTable(
            spark, os.path.join(state, f"{name}-by-{key}"), ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS[name]),
            [key], DataFrame.distinct, buckets,
        )
        for name, keys in LOOKUPS.items() for key in keys
    }
    results = MergedTable(spark, os.path.join(state, "results"), RESULTS, REQUEST, newest, buckets)

    def handle(arrived: dict[str, DataFrame], batch: int) -> None:
        for (name, _), table in tables.items():
            table.add(arrived[name], batch)

        def found(name: str, key: str, ids: DataFrame) -> DataFrame:
            return tables[name, key].of(ids, batch)

        of_lines = found("purchase_request", "id", arrived["purchase_request_sku"].select(F.col("pr_id").alias("id")))
        order_ids = arrived["purchase_order_sku"].select("order_id").union(arrived["inbound_sku"].select("order_id"))
        touched = reduce(DataFrame.union, [rows.select("request_id") for rows in (
            arrived["purchase_request"], arrived["purchase_order"], of_lines, found("purchase_order", "order_id", order_ids)
        )])
        touched = storage.saved(touched.distinct())
        requests = found("purchase_request", "request_id", touched)
        orders = found("purchase_order", "request_id", touched)
        facts = ledger_ops.procurement_facts(
            requests, found("purchase_request_sku", "pr_id", requests.select(F.col("id").alias("pr_id"))),
            orders, found("purchase_order_sku", "order_id", orders), found("inbound_sku", "order_id", orders), countries,
        ).where(F.col("sku_id").isNotNull())
        flags = ledger_ops.request_facts(facts, [d], DEFAULT_POLICY, by=REQUEST).select(*REQUEST, *FLAGS)
        # Requests made later have no flags yet, but their SKUs are listed.
        listed = facts.select(*REQUEST).distinct().select("*", *[F.lit("n").alias(f) for f in FLAGS])
        flags = flags.union(listed).groupBy(*REQUEST).agg(*[F.max(f).alias(f) for f in FLAGS])
        results.add(flags.withColumn("batch", F.lit(batch).cast("bigint")), batch)

    run_stream(spark, root, tuple(LOOKUPS), state, handle, files_per_trigger)
    return results.rows().groupBy("country", "sku_id").agg(*[F.max(f).alias(f) for f in FLAGS])
