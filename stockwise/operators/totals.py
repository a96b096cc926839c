"""Sums of a SKU's sales over the days before many as-of dates, for a batch of SKUs at once."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwise.policy import Policy

SPAN = 2**32  # places each SKU's days apart from all others' on one line
TOTALS = "n30 bigint, s30 bigint, n85 bigint, s85 bigint, ss85 bigint, n31 bigint, s31 bigint, ss31 bigint, v bigint, purchasable date"

# Tasks get these functions themselves, so that reports also run where this package isn't installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _flat(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """All elements, and the number of the list that each is from."""
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False)), lists.flatten()


def _place(sku: np.ndarray, day: pa.Array) -> np.ndarray:
    """SKU and day as one number. A missing day comes before all others of its SKU."""
    return sku * SPAN + day.cast(pa.int32()).fill_null(-(2**30)).to_numpy(zero_copy_only=False)


def highest_kept(n: np.ndarray, s: np.ndarray, ss: np.ndarray, sigmas: int) -> np.ndarray:
    """The largest whole number not above mean + sigmas * sample_sd of (n, S, SS), exactly."""
    if len(n) and float(sigmas * n.max()) ** 2 * float(ss.max()) >= 2**62:  # beyond 64 bits: Python's own integers
        n, s, ss = (x.astype(object) for x in (n, s, ss))
    square = sigmas**2 * n * (n * ss - s * s) // np.maximum(n - 1, 1)
    if square.dtype == object:
        root = np.array([math.isqrt(x) for x in square], dtype=object)
    else:
        root = np.sqrt(square.astype(float)).astype(np.int64)
        root -= root * root > square
        root += (root + 1) ** 2 <= square
    return ((s + root) // np.maximum(n, 1)).astype(np.int64)


def sales_totals(policy: Policy) -> Callable[..., Column]:
    """A function of a SKU's days (array of day, vals, day_sales, purchasable) and as-of dates (array).

    It gives ``TOTALS`` for each date: count and sum of the demand window's values without
    spikes; count, sum and sum of squares for volatility and for organic sales;
    the day's own sales; and the last purchasable day so far.
    """
    demand_days, volatility_days, organic_days, sigmas = (
        policy.demand_days, policy.volatility_days, policy.organic_days, policy.spike_sigmas
    )

    def totals(sold: pa.Array, asked: pa.Array) -> pa.Array:
        sku, days = _flat(sold)
        place = _place(sku, days.field("day"))
        of, values = _flat(days.field("vals"))
        order = np.argsort(place[of], kind="stable")
        at = place[of][order]
        v, c = (values.field(name).to_numpy(zero_copy_only=False)[order] for name in ("v", "c"))
        if len(v) and np.bincount(sku[of][order], v.astype(float) ** 2 * c).max() >= 2**63:
            raise OverflowError("the squares of a SKU's sales add up to more than 64 bits hold")
        running = [np.concatenate([[0], np.cumsum(x)]) for x in (c, v * c, v * v * c)]

        asker, dates = _flat(asked)
        now = _place(asker, dates)
        end = np.searchsorted(at, now, "right")

        def window(length: int) -> list[np.ndarray]:
            start = np.searchsorted(at, now - length, "right")
            return [x[end] - x[start] for x in running]

        n, s, ss = window(demand_days)
        highest = highest_kept(n, s, ss, sigmas)
        here = np.searchsorted(at, now - demand_days, "right")
        left = np.flatnonzero(here < end)
        while len(left):  # the next value of every window that has one
            spike = v[here[left]] > highest[left]
            hit, value = left[spike], here[left][spike]
            n[hit] -= c[value]
            s[hit] -= v[value] * c[value]
            here[left] += 1
            left = left[here[left] < end[left]]

        by_day = np.argsort(place)
        found = np.searchsorted(place[by_day], now)
        same = np.append(place[by_day], -1)[found] == now
        own = days.field("day_sales").take(pa.array(np.append(by_day, 0)[found], mask=~same))
        open_days = np.sort(place[days.field("purchasable").to_numpy(zero_copy_only=False).astype(bool)])
        last = np.append(open_days, -SPAN)[np.searchsorted(open_days, now, "right") - 1] - asker * SPAN
        last = pa.array(np.maximum(last, -(2**31)).astype(np.int32), mask=last <= -(2**30))

        columns = [pa.array(x) for x in (n, s, *window(volatility_days), *window(organic_days))]
        names = [field.split()[0] for field in TOTALS.split(", ")]
        ends = np.cumsum(asked.value_lengths().to_numpy(zero_copy_only=False))
        return pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], ends]).astype(np.int32)),
            pa.StructArray.from_arrays([*columns, own, last.cast(pa.date32())], names),
        )

    return F.arrow_udf(totals, f"array<struct<{TOTALS.replace(' ', ':').replace(',:', ',')}>>")
