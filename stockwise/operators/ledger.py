"""The procurement ledger and every per-SKU fact derived from it.

The ledger is built once from the five purchasing tables. Its per-SKU facts
(latest request and order, in-progress and generated flags, rejections,
receipts, cancellations) are conditional aggregates of ONE grouped pass keyed
by (country, sku_id, as_of), so any number of as-of dates costs one shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwise.functions.columns import epoch_to_date, yes_no
from stockwise.operators.spread import CROWD, spread_left_join
from stockwise.policy import DEFAULT_POLICY, Policy

LEDGER_COLUMNS = (
    "sku_id", "pr_reason", "pr_quantity", "pr_date", "country", "pr_id", "sourcing_status",
    "pr_status", "status_text", "order_id", "po_status", "po_date", "po_quantity",
    "inbound_time", "inbound_quantity", "inbound_id",
)


def procurement_ledger(pr: DataFrame, pr_line: DataFrame, po: DataFrame, po_line: DataFrame,
                       receipt: DataFrame, countries: Sequence[str], crowd: int = CROWD) -> DataFrame:
    """Each request line with its request, orders, order lines and receipts.

    Left joins throughout, so a request without lines or orders still shows.
    An order attaches to every line of its request; order lines and receipts
    then match on the order and the line's SKU. A SKU that one order repeats so
    often that it yields more than ``crowd`` rows is shared by several tasks.
    """
    head = pr.where(F.col("country").isin(list(countries))).select(
        F.col("id").alias("_pr_key"),
        F.col("request_id").alias("pr_id"),
        "country",
        F.col("status").alias("pr_status"),
        "status_text",
        epoch_to_date("ctime").alias("pr_date"),
    )
    lines = pr_line.select(
        F.col("pr_id").alias("_pr_key"),
        "sku_id",
        F.col("reason").alias("pr_reason"),
        F.col("quantity").alias("pr_quantity"),
        "sourcing_status",
        F.monotonically_increasing_id().alias("_line"),
    )
    orders = po.select(
        F.col("request_id").alias("pr_id"),
        "order_id",
        F.col("status").alias("po_status"),
        epoch_to_date("ctime").alias("po_date"),
        F.monotonically_increasing_id().alias("_order"),
    )
    order_lines = po_line.select(
        "order_id",
        "sku_id",
        F.col("confirmed_quantity").alias("po_quantity"),
        F.monotonically_increasing_id().alias("_order_line"),
    ).withColumn("_row", F.col("_order_line"))
    receipts = receipt.select(
        "order_id",
        "sku_id",
        epoch_to_date("inbound_time").alias("inbound_time"),
        F.col("quantity").alias("inbound_quantity"),
        "inbound_id",
        F.monotonically_increasing_id().alias("_row"),
    )
    key = ["order_id", "sku_id"]
    ordered = (
        head.select("_pr_key", "pr_id")
        .join(pr_line.groupBy(F.col("pr_id").alias("_pr_key"), "sku_id").agg(F.count(F.lit(1)).alias("_lines")), "_pr_key")
        .join(po.groupBy(F.col("request_id").alias("pr_id"), "order_id").agg(F.count(F.lit(1)).alias("_orders")), "pr_id")
        .groupBy(*key)
        .agg(F.sum(F.col("_lines") * F.col("_orders")).alias("n"))
    )
    confirmed = ordered.join(po_line.groupBy(*key).agg(F.count(F.lit(1)).alias("_p")), key, "left").select(
        *key, (F.col("n") * F.coalesce("_p", F.lit(1))).alias("n")
    )
    joined = head.join(lines, "_pr_key", "left").join(orders, "pr_id", "left")
    joined = spread_left_join(joined, order_lines, key, ordered, ["_line", "_order"], ["_row"], crowd)
    joined = spread_left_join(joined, receipts, key, confirmed, ["_line", "_order", "_order_line"], ["_row"], crowd)
    return joined.select(*LEDGER_COLUMNS)


FACT_COLUMNS = (
    "country", "sku_id", "pr_id", "pr_date", "pr_status", "pr_quantity", "order_id", "po_status", "po_date",
    "po_quantity", "inbound_id", "inbound_time", "inbound_quantity", "complete",
)


def procurement_facts(pr: DataFrame, pr_line: DataFrame, po: DataFrame, po_line: DataFrame,
                      receipt: DataFrame, countries: Sequence[str], policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The distinct ledger combinations that per-SKU facts can see, without the join's product.

    Every fact except the fill rate is a maximum or an "any", so repeated
    combinations change nothing. Each table is first reduced to its distinct
    fact values (with a flag for "the rest of the row is recorded"), then the
    same left joins as ``procurement_ledger`` run. A request whose lines,
    order lines and receipts repeat a SKU many times no longer multiplies
    into one huge key: the reduction happens map-side, before any shuffle of
    the joined rows. Re-inbound lines are dropped here. ``complete`` is true
    when some underlying ledger row has every column recorded; ``po_quantity`` is
    the largest of the order's lines for the SKU.
    """
    head = pr.where(F.col("country").isin(list(countries))).select(
        F.col("id").alias("_pr_key"),
        F.col("request_id").alias("pr_id"),
        "country",
        F.col("status").alias("pr_status"),
        epoch_to_date("ctime").alias("pr_date"),
        F.col("status_text").isNotNull().alias("_h_ok"),
    )
    lines = (
        pr_line.where(~F.coalesce(F.col("reason") == F.lit(policy.excluded_reason), F.lit(False)))
        .groupBy(F.col("pr_id").alias("_pr_key"), "sku_id", F.col("quantity").alias("pr_quantity"))
        .agg(F.max(F.col("reason").isNotNull() & F.col("sourcing_status").isNotNull()).alias("_l_ok"))
    )
    orders = po.select(
        F.col("request_id").alias("pr_id"), "order_id", F.col("status").alias("po_status"),
        epoch_to_date("ctime").alias("po_date"),
    ).distinct()
    order_lines = po_line.groupBy("order_id", "sku_id").agg(
        F.max(F.col("confirmed_quantity").isNotNull()).alias("_o_ok"), F.max("confirmed_quantity").alias("po_quantity")
    )
    receipts = receipt.select(
        "order_id", "sku_id", "inbound_id", epoch_to_date("inbound_time").alias("inbound_time"),
        F.col("quantity").alias("inbound_quantity"),
    ).distinct()
    joined = (
        head.join(lines, "_pr_key", "left")
        .join(orders, "pr_id", "left")
        .join(order_lines, ["order_id", "sku_id"], "left")
        .join(receipts, ["order_id", "sku_id"], "left")
    )
    recorded = F.col("_h_ok") & F.col("_l_ok") & F.col("_o_ok")
    for c in ("sku_id", "pr_quantity", "pr_date", "pr_id", "pr_status", "order_id", "po_status", "po_date",
              "inbound_time", "inbound_id"):
        recorded = recorded & F.col(c).isNotNull()
    return joined.select(
        *[c for c in FACT_COLUMNS if c != "complete"], F.coalesce(recorded, F.lit(False)).alias("complete")
    )


def exclude_reinbound(ledger: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Drop re-inbound requests; a null reason or another spelling stays."""
    return ledger.where(~F.coalesce(F.col("pr_reason") == F.lit(policy.excluded_reason), F.lit(False)))


def as_of_dates(ledger: DataFrame, dates: Sequence[dt.date], start: Column) -> DataFrame:
    """Attach to each row every as-of date on or after ``start``.

    An equi-style explode over the requested dates (a short parameter list), so
    no row is paired with dates it cannot affect.
    """
    cal = F.array(*[F.lit(d) for d in sorted(set(dates))])
    return ledger.withColumn("as_of", F.explode(F.filter(cal, lambda x: x >= start)))


def _any(c: Column) -> Column:
    return F.coalesce(F.max(c), F.lit(False))


def request_facts(ledger: DataFrame, dates: Sequence[dt.date], policy: Policy = DEFAULT_POLICY,
                  by: Sequence[str] = ("country", "sku_id")) -> DataFrame:
    """Per (country, sku_id, as_of), or other columns than the first two: every ledger fact the snapshot needs.

    Columns: pr_in_progress, po_in_progress, pr_generated, po_generated,
    pr_creation_date, last_pr_id, incoming_stock, po_creation_date,
    last_order_id, last_rejected_pr_date, last_inbound_date, cancelled_pr_po.
    """
    d = F.col("as_of")
    is_ = _row_tests(ledger, policy)
    recent = policy.in_progress_days - 1

    def within(c: str, days_back: int) -> Column:
        return (F.col(c) <= d) & (F.col(c) >= F.date_sub(d, days_back))

    po_gen = is_["live"] & within("po_date", recent)
    pr_gen = is_["active"] & within("pr_date", recent)
    po_busy = po_gen & (F.col("inbound_time").isNull() | (F.col("inbound_time") > d))
    pr_busy = pr_gen & (F.col("po_date").isNull() | (F.col("po_date") > d))
    before = F.col("pr_date") < d

    rows = as_of_dates(
        ledger.where(F.col("sku_id").isNotNull()),
        dates,
        F.least(F.col("pr_date"), F.col("po_date")),
    )
    agg = rows.groupBy(*by, "as_of").agg(
        _any(po_busy).alias("_po_busy"),
        _any(pr_busy).alias("_pr_busy"),
        _any(po_gen).alias("_po_gen"),
        _any(pr_gen).alias("_pr_gen"),
        F.max(F.when(is_["request"] & within("pr_date", policy.document_days - 1), F.struct(*REQUEST))).alias("_req"),
        F.max(F.when(is_["live"] & within("po_date", policy.document_days - 1), F.struct(*ORDER))).alias("_ord"),
        F.max(F.when(is_["rejected"] & before, F.col("pr_date"))).alias("last_rejected_pr_date"),
        F.max(F.when(is_["received"] & before, F.col("inbound_time"))).alias("last_inbound_date"),
        _any(is_["cancelled"] & within("pr_date", policy.cancelled_days - 1)).alias("_cancelled"),
    )
    return _fact_columns(agg, by)


REQUEST = ("pr_date", "pr_id", "pr_quantity")
ORDER = ("po_date", "order_id")


def _row_tests(ledger: DataFrame, policy: Policy) -> dict[str, Column]:
    """What a ledger row counts as, whatever the as-of date."""
    active = F.col("pr_status").isin(list(policy.active_pr))
    live = F.col("po_status").isin(list(policy.live_po))
    if "complete" in ledger.columns:
        complete = F.col("complete")
    else:
        complete = F.lit(True)
        for c in LEDGER_COLUMNS:
            if c != "inbound_quantity":
                complete = complete & F.col(c).isNotNull()
    received = (
        (F.col("pr_status") == policy.approved_pr)
        & F.col("po_status").isin(list(policy.receivable_po))
        & F.coalesce(F.col("inbound_quantity") != 0, F.lit(True))  # an unrecorded quantity is a receipt
        & complete
    )
    return {
        "active": active, "live": live, "request": active & (live | F.col("po_date").isNull()),
        "rejected": F.col("pr_status").isin(list(policy.dead_pr)), "received": received,
        "cancelled": F.col("pr_status").isin(list(policy.cancelled_pr)),
    }


def _fact_columns(agg: DataFrame, by: Sequence[str] = ("country", "sku_id")) -> DataFrame:
    return agg.select(
        *by,
        "as_of",
        yes_no(F.col("_pr_busy") | F.col("_po_busy")).alias("pr_in_progress"),
        yes_no(F.col("_po_busy")).alias("po_in_progress"),
        yes_no(F.col("_pr_gen") | F.col("_po_gen")).alias("pr_generated"),
        yes_no(F.col("_po_gen")).alias("po_generated"),
        F.col("_req.pr_date").alias("pr_creation_date"),
        F.col("_req.pr_id").alias("last_pr_id"),
        F.col("_req.pr_quantity").alias("incoming_stock"),
        F.col("_ord.po_date").alias("po_creation_date"),
        F.col("_ord.order_id").alias("last_order_id"),
        "last_rejected_pr_date",
        "last_inbound_date",
        yes_no(F.col("_cancelled"), "yes", "no").alias("cancelled_pr_po"),
    )


def request_facts_by_day(ledger: DataFrame, spine: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``request_facts`` for each (country, sku_id, as_of) of ``spine``, for long runs of dates.

    Every fact is the latest, or the last to end, of what began by the as-of
    date. So each ledger row becomes at most three events, on the days from which
    it counts; events are reduced to one row per SKU and day, and a running
    maximum carries them forward. No ledger row is copied for the days after it.
    """
    is_ = _row_tests(ledger, policy)
    recent = policy.in_progress_days - 1

    def until(start: str, end: str) -> Column:
        """Last day on which a document is in progress: before ``end``, and no longer than a recent one may be."""
        return F.least(F.date_add(start, recent), F.date_sub(end, 1))

    # Days from which values count, and the values by name.
    events = [
        (F.col("pr_date"), {
            "_pr": F.when(is_["active"], F.col("pr_date")),
            "_pr_until": F.when(is_["active"], until("pr_date", "po_date")),
            "_req": F.when(is_["request"], F.struct(*REQUEST)),
            "_dropped": F.when(is_["cancelled"], F.col("pr_date")),
        }),
        (F.col("po_date"), {
            "_po": F.when(is_["live"], F.col("po_date")),
            "_po_until": F.when(is_["live"], until("po_date", "inbound_time")),
            "_ord": F.when(is_["live"], F.struct(*ORDER)),
        }),
        (F.date_add("pr_date", 1), {
            "last_rejected_pr_date": F.when(is_["rejected"], F.col("pr_date")),
            "last_inbound_date": F.when(is_["received"], F.col("inbound_time")),
        }),
    ]
    names = [name for _, values in events for name in values]
    # An event carries only the values that begin on its day.
    begins = F.array(*[F.struct(
        day.alias("as_of"), *[(values[name] if name in values else F.lit(None)).alias(name) for name in names]
    ) for day, values in events])
    at = ledger.where(F.col("sku_id").isNotNull()).select("country", "sku_id", F.inline(begins)).where(F.col("as_of").isNotNull())
    at = at.groupBy("country", "sku_id", "as_of").agg(*[F.max(name).alias(name) for name in names])
    asked = spine.select("country", "sku_id", "as_of", F.lit(True).alias("_asked"))
    so_far = Window.partitionBy("country", "sku_id").orderBy(F.unix_date("as_of")).rangeBetween(Window.unboundedPreceding, 0)
    rows = at.unionByName(asked, allowMissingColumns=True).withColumns({name: F.max(name).over(so_far) for name in names})
    rows = rows.where("_asked")

    def since(day: str, days_back: int) -> Column:
        return F.coalesce(F.col(day) >= F.date_sub("as_of", days_back), F.lit(False))

    return _fact_columns(rows.withColumns({
        "_po_busy": since("_po_until", 0), "_pr_busy": since("_pr_until", 0),
        "_po_gen": since("_po", recent), "_pr_gen": since("_pr", recent),
        "_req": F.when(since("_req.pr_date", policy.document_days - 1), F.col("_req")),
        "_ord": F.when(since("_ord.po_date", policy.document_days - 1), F.col("_ord")),
        "_cancelled": since("_dropped", policy.cancelled_days - 1),
    }))


# Defaults of the request facts for a SKU with no ledger rows at all.
FACT_DEFAULTS = {
    "pr_in_progress": "n",
    "po_in_progress": "n",
    "pr_generated": "n",
    "po_generated": "n",
    "cancelled_pr_po": "no",
}


def attach_request_facts(spine: DataFrame, facts: DataFrame) -> DataFrame:
    """Left-join the facts to a (country, sku_id, as_of) spine, filling flag defaults."""
    out = spine.join(facts, ["country", "sku_id", "as_of"], "left")
    for c, v in FACT_DEFAULTS.items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v)))
    return out


def fulfillment_rate(ledger: DataFrame) -> DataFrame:
    """Received over requested quantity per (country, sku_id, pr_id, order_id).

    The requested quantity repeats on every receipt row, as recorded.
    """
    keys = ["country", "sku_id", "pr_id", "order_id"]
    rows = ledger.where(F.col("inbound_quantity").isNotNull())
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    return rows.groupBy(*keys).agg(
        F.try_divide(
            F.sum("inbound_quantity").cast("double"),
            F.when(F.sum("pr_quantity") != 0, F.sum("pr_quantity")).cast("double"),
        ).alias("fulfillment_pct")
    )


def fulfillment_from_tables(pr: DataFrame, pr_line: DataFrame, po: DataFrame, po_line: DataFrame,
                            receipt: DataFrame, countries: Sequence[str],
                            policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``fulfillment_rate`` of the ledger without building the ledger's product.

    For one request header, SKU and order, the ledger holds every combination
    of the SKU's request lines (L of them, quantities summing to Q), the
    order's header copies (M), its order lines for the SKU (P, or one row when
    there are none) and its receipts for the SKU (R rows, quantities summing
    to S). Over the rows with a received quantity the sums are therefore
    L*M*P*S received and Q*M*P*R requested, so each table is aggregated on its
    own keys and only the small per-key counts are joined: a request that
    repeats a SKU on many lines costs a few counts, not their product.
    """
    head = pr.where(F.col("country").isin(list(countries))).select(
        F.col("id").alias("_pr_key"), F.col("request_id").alias("pr_id"), "country"
    )
    lines = (
        pr_line.where(~F.coalesce(F.col("reason") == F.lit(policy.excluded_reason), F.lit(False)))
        .groupBy(F.col("pr_id").alias("_pr_key"), "sku_id")
        .agg(F.count(F.lit(1)).alias("_l"), F.sum("quantity").alias("_q"))
    )
    orders = po.groupBy(F.col("request_id").alias("pr_id"), "order_id").agg(F.count(F.lit(1)).alias("_m"))
    order_lines = po_line.groupBy("order_id", "sku_id").agg(F.count(F.lit(1)).alias("_p"))
    receipts = receipt.where(F.col("quantity").isNotNull()).groupBy("order_id", "sku_id").agg(
        F.count(F.lit(1)).alias("_r"), F.sum("quantity").alias("_s")
    )
    combos = (
        head.join(lines, "_pr_key")
        .join(orders, "pr_id")
        .join(receipts, ["order_id", "sku_id"])
        .join(order_lines, ["order_id", "sku_id"], "left")
        .withColumn("_p", F.coalesce(F.col("_p"), F.lit(1)))
    )
    keys = ["country", "sku_id", "pr_id", "order_id"]
    for k in keys:
        combos = combos.where(F.col(k).isNotNull())
    sums = combos.groupBy(*keys).agg(
        F.sum(F.col("_l") * F.col("_m") * F.col("_p") * F.col("_s")).alias("_got"),
        F.sum(F.col("_q") * F.col("_m") * F.col("_p") * F.col("_r")).alias("_asked"),
    )
    return sums.select(
        *keys,
        F.try_divide(
            F.col("_got").cast("double"), F.when(F.col("_asked") != 0, F.col("_asked")).cast("double")
        ).alias("fulfillment_pct"),
    )


def ledger_labels(ledger: DataFrame) -> DataFrame:
    """Text labels of each ledger row: quantity_reason_request, then order facts."""
    pivot = F.concat_ws(
        "_", F.col("pr_quantity").cast("string"), F.col("pr_reason"), F.col("pr_id")
    )
    pivot = F.when(
        F.col("pr_quantity").isNotNull() & F.col("pr_reason").isNotNull() & F.col("pr_id").isNotNull(), pivot
    )

    def part(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit("n.a."))

    color = F.when(
        pivot.isNotNull(),
        F.concat_ws(
            "_",
            pivot,
            part(F.col("order_id")),
            part(F.col("inbound_quantity")),
            part(F.col("po_quantity")),
            part(F.date_format("pr_date", "yyyy-MM-dd")),
        ),
    )
    return ledger.select(
        "country", "sku_id", "pr_id", "order_id", pivot.alias("pivot_value"), color.alias("color_value")
    )
