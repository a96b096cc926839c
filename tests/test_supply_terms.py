"""Supplier terms are the same whether or not the rows' text is read."""

import random

from stockwise.operators.supply import SUPPLY_TEXT, dedupe_supply_info
from world import ago


def test_terms_are_the_same_without_text(spark):
    draw = random.Random(3)
    rows = [("MY", draw.choice("abc"), ago(draw.randint(1, 3)), draw.choice([0, 1, None]), draw.choice([1, 2, None]),
             draw.choice([3.0, 4.0, None]), draw.choice([1.0, None]), *draw.choices(["p", "q", None], k=4)) for _ in range(200)]
    supply = spark.createDataFrame(rows, "country string, sku_id string, day date, sourcing_status int, supplier_id long, avg_lead_time double,"
                                         " stddev_lead_time double, supplier_name string, item_name string, model_name string, merchandiser string")
    whole, terms = dedupe_supply_info(supply), dedupe_supply_info(supply.drop(*SUPPLY_TEXT))
    assert sorted(map(str, terms.collect())) == sorted(map(str, whole.drop(*SUPPLY_TEXT).collect()))
    assert terms.count() == 9
