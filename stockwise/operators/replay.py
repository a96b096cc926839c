"""Stock replayed under every reorder point at once, to find the lowest that would have served demand."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from stockwise.operators.projection import UNIT_ERROR

POINTS = 92  # reorder points of 0 to 91 days are tried
ORDER_DAYS = 30  # days of demand that each order brings
UNSERVED = 0.05  # share of demand that may be lost


def lost_by_point(demand: np.ndarray, rate: np.ndarray, wait: np.ndarray) -> np.ndarray:
    """Units lost by each SKU (row) under each reorder point (column).

    ``demand`` has a row per SKU and a column per day; ``rate`` is the SKU's usual
    demand a day, and ``wait`` the days from an order to its arrival, at least 1.
    On each day arrivals come first, then demand is met as far as stock allows, then
    an order is placed if stock and open orders cover no more days than the point.
    """
    skus, days = demand.shape
    rate = rate[:, None]
    lot, point = ORDER_DAYS * rate, np.arange(POINTS) * rate
    stock, lost, due = point + lot, np.zeros((skus, POINTS)), np.zeros((skus, POINTS))
    ordered = np.zeros((days, skus, POINTS), dtype=bool)
    for day in range(days):
        sent = day - wait
        arrived = ordered[np.maximum(sent, 0), np.arange(skus)] & (sent >= 0)[:, None]
        due -= arrived
        left = stock + arrived * lot - demand[:, day, None]
        lost += np.maximum(-left, 0)
        stock = np.maximum(left, 0)
        ordered[day] = stock + due * lot <= point + UNIT_ERROR
        due += ordered[day]
    return lost


@F.pandas_udf(StructType([StructField("point", IntegerType()), StructField("lost", DoubleType())]))
def lowest_point(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """The lowest reorder point that loses at most a twentieth of demand, and its loss; nulls if none does.

    Takes the demand of each day (an array of equal length in all rows), the usual demand and the days to wait.
    """
    for demand, rate, wait in batches:
        found = []
        for at in range(0, len(rate), 1000):  # bounds the memory for open orders
            part = slice(at, at + 1000)
            days, usual = np.stack(demand[part].to_list()).astype(float), rate[part].to_numpy(float)
            lost = lost_by_point(days, usual, wait[part].to_numpy(int))
            served = lost <= UNSERVED * days.sum(axis=1, keepdims=True) + UNIT_ERROR
            best = served.argmax(axis=1)
            known = served.any(axis=1) & (usual > 0)
            found.append(pd.DataFrame({
                "point": pd.Series(best, dtype="Int32").where(known), "lost": pd.Series(lost[np.arange(len(best)), best]).where(known)
            }))
        yield pd.concat(found, ignore_index=True) if found else pd.DataFrame({"point": pd.Series(dtype="Int32"), "lost": pd.Series(dtype=float)})
