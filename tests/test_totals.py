"""Demand windows of many dates copy no daily rows, and are exact for any whole numbers."""

import datetime as dt
import random
from fractions import Fraction

import numpy as np

from stockwise.operators import demand
from stockwise.operators.totals import highest_kept
from world import ago


def test_the_highest_kept_value_is_exact():
    draw = random.Random(5)
    for size in (1, 30, 10**9):
        cases = [[draw.randint(0, size) for _ in range(draw.randint(1, 8))] for _ in range(200)]
        n, s, ss = (np.array([sum(v**power for v in case) for case in cases]) for power in (0, 1, 2))
        for n_, s_, ss_, top in zip(n.tolist(), s.tolist(), ss.tolist(), highest_kept(n, s, ss, 2).tolist(), strict=True):
            def above(x):
                return n_ * x > s_ and Fraction(n_ * x - s_) ** 2 * (n_ - 1) > 4 * n_ * (n_ * ss_ - s_ * s_)
            assert not above(top) and (n_ == 1 or above(top + 1))


def test_many_dates_are_one_pass_and_equal_single_dates(spark):
    draw = random.Random(7)
    rows = [("MY", sku, ago(d), v, draw.choice("35xx") if sku == "a" else "3", 0, 1, 1.0, "c", 1)
            for sku in "abc" for d in range(1, 100, 1 if sku == "a" else 3) for v in draw.choices([0, 1, 2, 3, 60, None], k=2)]
    core = spark.createDataFrame(rows, "country string, sku_id string, day date, sales long, real_sales string, flash_sales long,"
                                       " be_stock long, l30d_forecast double, category string, shopid long")
    profile = demand.daily_sales(core).localCheckpoint()
    probes = spark.createDataFrame([("MY", sku, ago(d), d) for sku in "abcd" for d in range(-20, 130, 7)] + [("MY", "a", None, 0)],
                                   "country string, sku_id string, as_of date, mark int")
    many = demand.sales_windows(profile, probes, organic=True, last_purchasable=True)
    plan = many._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Window" not in plan
    want = demand.sales_at(profile, probes, organic=True)
    assert sorted(map(str, many.drop("last_purchasable_date").collect())) == sorted(map(str, want.collect()))
    open_days = {}
    for r in profile.where("purchasable").select("sku_id", "day").collect():
        open_days.setdefault(r.sku_id, []).append(r.day)
    for r in many.collect():
        assert r.last_purchasable_date == max((d for d in open_days.get(r.sku_id, []) if d <= (r.as_of or dt.date.min)), default=None)
