"""Column builders for the replenishment formulas.

Each function returns a native Spark ``Column`` so the formulas stay inside
whole-stage code generation; none of them needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwise.policy import DEFAULT_POLICY, Policy


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sku_key(itemid: str | Column, modelid: str | Column) -> Column:
    """``itemid_modelid`` in decimal, the SKU id used by every table."""
    return F.concat_ws("_", col(itemid).cast("string"), col(modelid).cast("string"))


def item_of_sku(sku_id: str | Column) -> Column:
    """Item id of a SKU: the part before the first underscore, as a number."""
    return F.substring_index(col(sku_id), "_", 1).try_cast("bigint")


def epoch_to_date(seconds: str | Column) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(col(seconds) / F.lit(86400)).cast("int"))


def day_end(day: dt.date) -> int:
    """Epoch seconds at the end of a UTC day, to compare raw epoch columns with in a scan."""
    return ((day - dt.date(1970, 1, 1)).days + 1) * 86400


OUT_OF_STOCK = "x"  # stands in place of a day's sales


def is_out_of_stock(real_sales: str | Column = "real_sales") -> Column:
    """Out of stock is exactly the marker 'x'; null and any other text is purchasable."""
    return F.coalesce(col(real_sales) == F.lit(OUT_OF_STOCK), F.lit(False))


def yes_no(flag: Column, yes: str = "y", no: str = "n") -> Column:
    return F.when(flag, F.lit(yes)).otherwise(F.lit(no))


def coverage_days(stock: str | Column, rate: str | Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Days of cover: 0 for no stock, a marker for positive stock with zero demand.

    Null when an input is null, and when negative stock meets zero demand.
    """
    s, r = col(stock), col(rate)
    return (
        F.when(s == 0, F.lit(0.0))
        .when(s.isNull() | r.isNull(), F.lit(None).cast("double"))
        .when(r == 0, F.when(s > 0, F.lit(policy.no_demand_coverage)).otherwise(F.lit(None).cast("double")))
        .otherwise(F.try_divide(s.cast("double"), r.cast("double")))
    )


def safety_stock(sd_lead: str | Column, volatility: str | Column) -> Column:
    """Safety stock in days from lead-time deviation and demand volatility."""
    sd, v = col(sd_lead), col(volatility)
    return (
        F.when(sd.isNull() & v.isNull(), F.lit(0.0))
        .when(sd.isNull(), F.abs(v))
        .otherwise(F.sqrt(sd * sd + v * v))
    )


def reorder_point(safety: str | Column, avg_lead: str | Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Reorder point in days: internal lead time, safety stock and supplier lead time."""
    return F.lit(float(policy.internal_lead_time)) + col(safety) + F.coalesce(col(avg_lead), F.lit(0.0))


def reorder_recommendation(in_progress: str | Column, coverage: str | Column, rop: str | Column) -> Column:
    """'no' while a request is in progress or cover exceeds the reorder point, else 'yes'."""
    busy = F.coalesce(col(in_progress) == F.lit("y"), F.lit(False))
    covered = F.coalesce(col(coverage) > col(rop), F.lit(False))
    return F.when(busy | covered, F.lit("no")).otherwise(F.lit("yes"))


def sellable_stock(on_hand: str | Column, reserved: str | Column) -> Column:
    """Stock left after flash-sale reservations, never below zero."""
    h, r = col(on_hand), col(reserved)
    return (
        F.when(h.isNull() | (h == 0), F.lit(0).cast("bigint"))
        .otherwise(F.greatest(h - F.coalesce(r, F.lit(0).cast("bigint")), F.lit(0).cast("bigint")))
    )


def round_half_even(x: str | Column, places: int) -> Column:
    """Nearest integer of the double x * 10^places, halves to even, scaled back.

    Works on the binary double, so 1.015 (stored just below) rounds to 1.01.
    """
    c = col(x).cast("double")
    if places == 0:
        return F.rint(c)
    scale = float(10**places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


# Characters that spreadsheet writers reject: U+0000 to U+001F except tab, LF and CR.
ILLEGAL_TEXT_PATTERN = "[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F]"


def strip_control_chars(text: str | Column) -> Column:
    return F.regexp_replace(col(text), ILLEGAL_TEXT_PATTERN, "")


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Signed whole days from ``earlier`` to ``later``; null if either is null."""
    return F.datediff(col(later), col(earlier))
