"""The inputs of one run: every source cut to the run's countries and dates.

``RunInputs`` reads each table once with its declared schema and exposes the
prepared frames lazily. For plans that read the per-SKU-day sales profile
and the procurement ledger many times (the 56-day replay and the request
reports), ``materialized()`` saves both once as tables in the session's shared
checkpoint folder: later steps read them instead of rescanning and
reshuffling the sources, and a lost executor reads them again.
"""

from __future__ import annotations

import copy
import datetime as dt
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.operators import demand, dims, ledger as ledger_ops, stock, supply as supply_ops
from stockwise.plans import storage
from stockwise.policy import DEFAULT_COUNTRIES, DEFAULT_POLICY, DEFAULT_RUN_DATE, Policy
from stockwise.sources import scans
from stockwise.sources.tables import SCHEMAS, read_table, status, table_path


class RunInputs:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        countries: Sequence[str] = DEFAULT_COUNTRIES,
        run_date: dt.date = DEFAULT_RUN_DATE,
        policy: Policy = DEFAULT_POLICY,
        allow_missing: bool = False,
        materialize: bool = False,
        prepared: Mapping[str, DataFrame] | None = None,
    ):
        """``prepared`` holds frames to use as they are: source tables or properties, by name."""
        self.prepared = prepared or {}
        self.allow_missing = allow_missing
        self.materialize = materialize
        self.spark = spark
        self.root = root
        self.countries = tuple(countries)
        self.run_date = run_date
        self.policy = policy

    def materialized(self) -> RunInputs:
        """The same inputs with the profile and ledger saved, for plans that reuse them often."""
        if self.materialize:
            return self
        twin = copy.copy(self)
        twin.materialize = True
        for name in ("profile", "facts_ledger"):
            twin.__dict__.pop(name, None)
        return twin

    @property
    def yesterday(self) -> dt.date:
        return self.run_date - dt.timedelta(days=1)

    def raw(self, name: str) -> DataFrame:
        """A source table; with ``allow_missing`` an absent table reads as empty
        (streams stage a table only once its first rows arrive)."""
        if name in self.prepared:
            return self.prepared[name]
        if self.allow_missing and not status(self.spark, table_path(self.spark, self.root, name)):
            return self.spark.createDataFrame([], SCHEMAS[name])
        return read_table(self.spark, self.root, name)

    # Scans.
    @cached_property
    def core_scan(self) -> DataFrame:
        if "core_scan" in self.prepared:
            return self.prepared["core_scan"]
        return scans.scan_daily_core(self.raw("daily_core"), self.countries, self.run_date, self.policy)

    @cached_property
    def supply_scan(self) -> DataFrame:
        if "supply_scan" in self.prepared:
            return self.prepared["supply_scan"]
        return scans.scan_supply_info(self.raw("supply_info"), self.countries, self.run_date, self.policy)

    @cached_property
    def mart(self) -> DataFrame:
        if "mart" in self.prepared:
            return self.prepared["mart"]
        return scans.scan_stock_mart(self.raw("stock_mart"), self.countries, self.run_date, self.policy)

    @cached_property
    def category_map(self) -> DataFrame:
        if "category_map" in self.prepared:
            return self.prepared["category_map"]
        return scans.scan_category_map(self.raw("category_map"), self.countries)

    @cached_property
    def items(self) -> DataFrame:
        if "items" in self.prepared:
            return self.prepared["items"]
        return scans.scan_item_profile(self.raw("item_profile"), self.countries)

    # Prepared frames.
    @cached_property
    def core(self) -> DataFrame:
        """Daily rows held back to the last day supplier information reached."""
        return scans.align_to_common_date(self.core_scan, self.supply_scan)

    def kept(self, df: DataFrame, *then: str) -> DataFrame:
        """Rows of SKUs, saved by SKU and in order of ``then`` if these inputs are kept for reuse."""
        return storage.saved(df, ["country", "sku_id"], then) if self.materialize else df

    @cached_property
    def profile(self) -> DataFrame:
        """One row per SKU and day with the day's sales statistics (see ``demand.daily_sales``)."""
        return self.kept(demand.daily_sales(self.core), "day")

    @cached_property
    def supply(self) -> DataFrame:
        """One supplier-information row per SKU and day."""
        return supply_ops.dedupe_supply_info(self.supply_scan.repartition("country", "sku_id"))

    @cached_property
    def supply_terms(self) -> DataFrame:
        """``supply`` without its text, which is most of it, for plans that read all days."""
        return supply_ops.dedupe_supply_info(self.supply_scan.drop(*supply_ops.SUPPLY_TEXT).repartition("country", "sku_id"))

    @cached_property
    def ledger_all(self) -> DataFrame:
        if "ledger_all" in self.prepared:
            return self.prepared["ledger_all"]
        return ledger_ops.procurement_ledger(
            self.raw("purchase_request"),
            self.raw("purchase_request_sku"),
            self.raw("purchase_order"),
            self.raw("purchase_order_sku"),
            self.raw("inbound_sku"),
            self.countries,
        )

    @cached_property
    def ledger(self) -> DataFrame:
        """Ledger rows without re-inbound requests, which every ledger rule ignores."""
        return ledger_ops.exclude_reinbound(self.ledger_all, self.policy)

    @cached_property
    def facts_ledger(self) -> DataFrame:
        """Distinct ledger combinations for the duplicate-insensitive per-SKU facts
        (everything but the fill rate and the row-level ledger outputs). Requests without a SKU have none."""
        return self.kept(ledger_ops.procurement_facts(
            self.raw("purchase_request"),
            self.raw("purchase_request_sku"),
            self.raw("purchase_order"),
            self.raw("purchase_order_sku"),
            self.raw("inbound_sku"),
            self.countries,
            self.policy,
        ).where(F.col("sku_id").isNotNull()))

    @cached_property
    def fulfillment(self) -> DataFrame:
        """Received over requested quantity per SKU, request and order (see ``ledger.fulfillment_rate``)."""
        return ledger_ops.fulfillment_from_tables(
            self.raw("purchase_request"),
            self.raw("purchase_request_sku"),
            self.raw("purchase_order"),
            self.raw("purchase_order_sku"),
            self.raw("inbound_sku"),
            self.countries,
            self.policy,
        )

    @cached_property
    def item_clusters(self) -> DataFrame:
        return dims.item_cluster(self.items, self.category_map)

    @cached_property
    def purchase_types(self) -> DataFrame:
        if "purchase_types" in self.prepared:
            return self.prepared["purchase_types"]
        return dims.sku_purchase_type(self.raw("supplier_sku"), self.countries, self.run_date)

    @cached_property
    def brands(self) -> DataFrame:
        if "brands" in self.prepared:
            return self.prepared["brands"]
        return dims.sku_brand(self.raw("daily_core"), self.raw("item_profile"), self.countries, self.run_date)

    @cached_property
    def flash_reserved(self) -> DataFrame:
        if "flash_reserved" in self.prepared:
            return self.prepared["flash_reserved"]
        return stock.flash_reserved_stock(self.raw("flash_sale_item"), self.countries, self.run_date)
