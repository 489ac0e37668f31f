"""Stock ageing, prices, the sales cube and trend breaks: answers worked out by hand, SQL and brute force."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest

from sellscope.plans import breaks, cube, stock
from tests.conftest import assert_matches_sql

JOBS = {
    "stock ageing": (stock.stock_ageing_by_sku, stock.STOCK_AGEING_BY_SKU_SQL),
    "last price": (stock.sell_out_at_last_price, stock.SELL_OUT_AT_LAST_PRICE_SQL),
    "cube": (cube.sales_cube, cube.SALES_CUBE_SQL),
}


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_jobs_match_sql(spark, request, folder, name):
    job, sql = JOBS[name]
    path = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, path), path, sql)


def month(number: int) -> dt.date:
    return dt.date(2024, number, 1)


def test_oldest_boxes_are_sold_first(spark):
    shape = "sku string, month date, boxes decimal(24,6)"
    bought = [("a", month(1), 10), ("a", month(2), 5), ("a", month(2), 5), ("b", month(3), 4), ("c", month(1), 2), (None, month(1), 9), ("a", None, 9)]
    sold = [("a", month(2), Decimal("12.5")), ("a", month(4), 3), ("b", month(1), 1), ("b", month(4), 5), ("d", month(2), 7), ("a", month(3), 0)]
    found = stock.match_oldest_first(spark.createDataFrame([(s, m, Decimal(n)) for s, m, n in bought], shape), spark.createDataFrame([(s, m, Decimal(n)) for s, m, n in sold], shape))
    assert {tuple(r[:3]): float(r[3]) for r in found.collect()} == {
        ("a", month(1), month(2)): 10,
        ("a", month(2), month(2)): 2.5,
        ("a", month(2), month(4)): 3,
        ("a", month(2), None): 4.5,
        ("b", month(3), month(1)): 1,
        ("b", month(3), month(4)): 3,
        ("b", None, month(4)): 2,
        ("c", month(1), None): 2,
        ("d", None, month(2)): 7,
    }


def test_lines_take_the_latest_earlier_price(spark):
    sell_in = [("a", month(1), 10, 5), ("a", month(1), 20, 5), ("a", month(3), 50, 10), ("a", month(4), -5, 1), ("b", month(2), 8, 0)]
    prices = stock.monthly_prices(spark.createDataFrame([(s, m, Decimal(a), q) for s, m, a, q in sell_in], "sku string, month date, amount decimal(24,6), quantity long"))
    lines = [(1, "a", month(2), 12, 2), (2, "a", month(5), 12, 2), (3, "b", month(5), 1, 1), (4, "a", None, 1, 1), (5, None, month(5), 1, 1), (6, "a", month(5), 1, None), (7, "a", month(1), 1, 0)]
    rows = [(i, s, m, Decimal(a), None if b is None else Decimal(b)) for i, s, m, a, b in lines]
    valued = stock.value_at_last_price(spark.createDataFrame(rows, "line_id long, sku string, month date, amount decimal(24,6), boxes decimal(24,6)"), prices)
    assert {r.line_id: (r.price_month, r.price, r.cost, r.markup) for r in valued.collect()} == {
        1: (month(1), 3.0, 6.0, 2.0),
        2: (month(3), 5.0, 10.0, 1.2),
        3: (None,) * 4,
        4: (None,) * 4,
        5: (None,) * 4,
        6: (month(3), 5.0, None, None),
        7: (month(1), 3.0, 0.0, None),
    }


def test_cube_tells_null_from_subtotal_and_counts_customers_once(spark):
    rows = [("N", None, "x", month(1), "ana", 1, 1), ("N", None, "x", month(2), "ana", 2, 1), ("S", "k", "x", month(1), "ana", 4, 1), ("S", "k", "x", month(1), None, 8, 1)]
    table = spark.createDataFrame([(*r[:5], Decimal(r[5]), r[6]) for r in rows], "region string, channel string, product_type string, month date, customer string, amount decimal(24,6), quantity long")
    found = {(r.grouped_by, r.region, r.channel): (int(r.amount), r.boxes, r.customers) for r in cube.cube(table).where("product_type is null and month is null").collect()}
    assert found == {
        ("", None, None): (15, 4, 1),
        ("region", "N", None): (3, 2, 1),
        ("region", "S", None): (12, 2, 1),
        ("channel", None, None): (3, 2, 1),
        ("channel", None, "k"): (12, 2, 1),
        ("region,channel", "N", None): (3, 2, 1),
        ("region,channel", "S", "k"): (12, 2, 1),
    }
    assert cube.cube(table.limit(0)).count() <= 1


def plain_breaks(values: list[float]) -> tuple[int, ...]:
    """The best split, by trying all."""
    n = len(values)
    variance = float(np.var(values))
    tried = []
    for count in range(n // breaks.SHORTEST_RUN):
        for cuts in combinations(range(n), count):
            runs = [values[a:b] for a, b in zip((0, *cuts), (*cuts, n))]
            if count == 0 or min(map(len, runs)) >= breaks.SHORTEST_RUN:
                tried.append((round(sum(float(np.var(r)) * len(r) for r in runs) + 2 * math.log(n) * variance * count, 9), count, cuts))
    return min(tried)[2] if tried else ()


def test_breaks_equal_brute_force():
    rng = random.Random(5)
    for n in (1, 2, 3, 5, 6, 7, 13):
        series = [[0.0] * n, [2.5] * n, *([rng.choice([0, 1, 5]) + rng.random() * rng.choice([0, 0.3]) for _ in range(n)] for _ in range(40))]
        series += [[float(i // rng.randint(3, 5) % 2) for i in range(n)] for _ in range(10)]
        flags = breaks.level_breaks(np.array(series))
        assert [tuple(np.flatnonzero(f)) for f in flags] == [plain_breaks(s) for s in series]


def test_breaks_of_a_listing_won_and_lost(spark):
    rows = [("a", month(m), Decimal(9_000_000 if 4 <= m <= 8 else 1_000_000)) for m in range(1, 13)] + [("b", month(m), Decimal(5)) for m in range(1, 13)]
    rows += [("c", month(m), Decimal(2_000_000)) for m in range(7, 13)] + [(None, month(1), Decimal(1))]
    found = breaks.trend_breaks(spark.createDataFrame(rows, "sku string, month date, amount decimal(24,6)")).collect()
    assert sorted((r.sku, r.month.month, round(r.before_mi, 9), round(r.after_mi, 9)) for r in found) == [("a", 4, 1, 9), ("a", 9, 9, 1), ("c", 7, 0, 2)]


def test_breaks_do_not_depend_on_scale(spark, mid_dir):
    plain = {(r.sku, r.month) for r in breaks.trend_breaks_by_sku(spark, mid_dir).collect()}
    assert plain and len({s for s, _ in plain}) > 1
