"""Products found by name, customers of any span and products bought together: SQL, brute force and answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re
from decimal import Decimal

import pytest

from sellscope.plans import matching, reach


@pytest.mark.parametrize("percent", [1, 34, 60, 80, 100])
def test_similar_names_equal_brute_force(spark, percent):
    rng = random.Random(percent)
    names = lambda: {" ".join(rng.choices("abcdefgh", k=rng.randint(0, 7))) for _ in range(80)} | {"", "-", "A b/C"}
    left, right = names(), names()
    words = lambda name: set(re.findall(r"\w+", name.lower()))
    expected = {}
    for a, b in itertools.product(left, right):
        shared, every = len(words(a) & words(b)), len(words(a) | words(b))
        if shared and shared * 100 >= every * percent:
            expected[a, b] = shared / every
    tables = [spark.createDataFrame([(n,) for n in sorted(side)], "name string") for side in (left, right)]
    found = matching.similar_names(*tables, percent).collect()
    assert len(found) == len(expected) and {(r.left_name, r.right_name): r.similarity for r in found} == expected


def test_unknown_products_find_their_catalogue_entry(spark):
    catalogue = [("1", "GOMAS UVA 90G"), ("1", "GOMAS UVA 90G"), ("2", "GOMAS UVA 25G"), ("3", "Balas Coco 15g"), ("4", None), (None, "PIRULITO")]
    sold = [("1", "GOMAS UVA 90G", 9), (None, "GOMAS UVA", 1), ("1.0", "GOMAS UVA", 2), ("7", "BALAS COCO - 15G", 4), (None, "PIRULITO", 5), (None, None, 6), ("4", "BALAS COCO 15G", 7)]
    found = matching.match_products(
        spark.createDataFrame(catalogue, "sku string, product_name string"),
        spark.createDataFrame([(s, n, Decimal(a)) for s, n, a in sold], "sku string, product_name string, amount decimal(24,6)"),
    )
    assert {tuple(r) for r in found.collect()} == {
        ("GOMAS UVA", 2, Decimal(3), "1", "GOMAS UVA 90G", 2 / 3),
        ("BALAS COCO - 15G", 1, Decimal(4), "3", "Balas Coco 15g", 1.0),
        ("PIRULITO", 1, Decimal(5), None, None, None),
    }


def test_customers_count_once_in_each_span(spark):
    month = lambda m: m and dt.date(2024, m, 1)
    bought = [("x", 1), ("x", 4), ("x", 4), ("y", 2), ("z", 4), (None, 3), ("z", None)]
    table = spark.createDataFrame([(c, month(m)) for c, m in bought], "customer string, month date")
    found = {(r.from_month.month, r.to_month.month): r.customers for r in reach.reach(table).collect()}
    assert found == {(1, 1): 1, (1, 2): 2, (1, 4): 3, (2, 2): 1, (2, 4): 3, (4, 4): 2}
    assert reach.reach(table.limit(0)).count() == 0
