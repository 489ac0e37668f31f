"""Elasticities, lost sell-out value and forecasts that add up: SQL, answers worked out by hand and plain least squares."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from sellscope.functions.numbers import grouped_decimal
from sellscope.plans import pricing, reconciliation
from sellscope.plans.etl import CLEAN_SELL_IN_SQL
from tests.conftest import assert_matches_sql, duck_rows

JOBS = {
    "elasticity": (pricing.price_elasticity_by_sku, pricing.PRICE_ELASTICITY_BY_SKU_SQL),
    "lost value": (pricing.sell_out_value_lost, pricing.SELL_OUT_VALUE_LOST_SQL),
}


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_jobs_match_sql(spark, request, folder, name):
    job, sql = JOBS[name]
    path = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, path), path, sql)


def test_elasticity_compares_distributors_only_with_themselves(spark):
    def rows(sku, distributor, prices, units):
        return [(sku, distributor, dt.date(2024, m, 1), Decimal(p) * u, u) for m, (p, u) in enumerate(zip(prices, units), 1)]

    # Units fall with the square of the price; y is ten times as dear as x and sells more.
    sold = rows("a", "x", [1, 2, 4], [1600, 400, 100]) + rows("a", "y", [10, 20, 40], [16000, 4000, 1000])
    sold += rows("b", "x", [1, 2], [10, 5]) + rows("c", "x", [3, 3, 3], [1, 2, 3]) + rows("c", "y", [7], [9])
    sold += [("d", "x", None, Decimal(1), 1), ("a", None, dt.date(2024, 1, 1), Decimal(1), 1), ("a", "x", dt.date(2024, 1, 1), Decimal(5), 0)]
    # 0.1 and 0.3 / 3 are one price.
    sold += [("e", "x", dt.date(2024, 1, 1), Decimal("0.1"), 1), ("e", "x", dt.date(2024, 2, 1), Decimal("0.3"), 3)]
    found = {r.sku: r for r in pricing.elasticity(spark.createDataFrame(sold, "sku string, distributor string, month date, amount decimal(24,6), units long")).collect()}
    assert {s: r.observations for s, r in found.items()} == {"a": 6, "b": 2, "c": 4, "e": 2}
    assert math.isclose(found["a"].elasticity, -2) and found["a"].std_error < 1e-12
    assert math.isclose(found["b"].elasticity, -1) and found["b"].std_error is None
    assert all(found[s].elasticity is None and found[s].std_error is None for s in "ce")


def test_thousands_separators_are_read(spark):
    texts = {"R$ 1.234,56": 1234.56, "-1.234.567": -1234567, "1.234": 1234, "12.34,5": None, "1234,5": None, "1.234,": None, "": None, None: None}
    table = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r[0]: r[1] and float(r[1]) for r in table.select("t", grouped_decimal(table.t)).collect()} == texts


def least_change(base: dict[tuple, float]) -> dict[tuple, float]:
    """Values that add up and change least, by least squares over the free skus; keys are (), (type,) and (type, sku)."""
    leaves = [k for k, b in base.items() if len(k) == 2 and b]
    adds = {k: np.array([float(leaf[: len(k)] == k) for leaf in leaves]) for k in base}
    fixed = np.array([adds[k] for k, b in base.items() if not b]).reshape(-1, len(leaves))
    _, sizes, axes = np.linalg.svd(fixed) if len(fixed) and leaves else (None, np.zeros(0), np.eye(len(leaves)))
    free = axes[int((sizes > 1e-9).sum()) :].T
    used = [k for k, b in base.items() if b]
    scale = np.array([abs(base[k]) ** -0.5 for k in used])
    left = np.array([adds[k] for k in used]).reshape(len(used), len(leaves)) @ free * scale[:, None]
    skus = free @ np.linalg.lstsq(left, np.array([base[k] for k in used]) * scale, rcond=None)[0]
    return {k: float(adds[k] @ skus) for k in base}


def key(row) -> tuple:
    return {"total": (), "type": (row.product_type,), "sku": (row.product_type, row.sku)}[row.level]


def test_reconciled_values_change_least(spark):
    rng = random.Random(4)
    cases = []
    for _ in range(12):
        values = [0.0, 1.0, 2.5, 7.0, *([-3.0] if rng.random() < 0.5 else [])]
        types = {t: [f"s{i}" for i in range(rng.randint(1, 4))] for t in (None, "a", "b")[: rng.randint(1, 3)]}
        cases.append({k: rng.choice(values) for k in [(), *((t,) for t in types), *((t, s) for t, skus in types.items() for s in skus)]})
    cases.append({(): 6.0, ("a",): 4.0, ("b",): 2.0, ("a", "x"): 1.0, ("a", None): 3.0, ("b", "x"): 2.0})
    names = ["total", "type", "sku"]
    rows = [(names[len(k)], *(k + (None, None))[:2], step, b) for step, case in enumerate(cases) for k, b in case.items()]
    table = spark.createDataFrame(rows, "level string, product_type string, sku string, step int, base_mi double")
    found = reconciliation.reconcile(table).collect()
    assert len(found) == len(rows)
    expected = [least_change(case) for case in cases]
    assert expected[-1] == pytest.approx(cases[-1])
    for r in found:
        assert r.forecast_mi == pytest.approx(expected[r.step][key(r)], abs=1e-9), (r, cases[r.step])


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_forecasts_follow_each_series_and_add_up(spark, request, folder):
    path = request.getfixturevalue(folder)
    _, rows = duck_rows(path, f"SELECT product_type, sku, month, sum(amount) FROM ({CLEAN_SELL_IN_SQL}) GROUP BY ALL")
    months = sorted({r[2] for r in rows})
    series = defaultdict(lambda: [Decimal(0)] * len(months))
    for kind, sku, month, amount in rows:
        for k in ((), (kind,), (kind, sku)):
            series[k][months.index(month)] += amount

    def forecast(values: list[float]) -> list[float]:
        def error(w: int) -> float:
            return sum(abs(values[t] - sum(values[t - w : t]) / w) for t in range(w, len(values))) / (len(values) - w)

        window = min(range(2, 13), key=error) if len(values) >= 13 else 3
        for _ in range(6):
            last = values[-window:]
            values = [*values, sum(last) / len(last)]
        return values[-6:]

    base = {k: forecast([float(v) / 1e6 for v in values]) for k, values in series.items()}
    found = reconciliation.reconciled_forecasts(spark, path).collect()
    assert len(found) == 6 * len(base)
    for r in found:
        assert r.base_mi == pytest.approx(base[key(r)][r.step - 1], abs=1e-9)
        ahead = months[-1].year * 12 + months[-1].month - 1 + r.step
        assert r.month == dt.date(ahead // 12, ahead % 12 + 1, 1)
    for step in (1, 6):
        expected = least_change({key(r): r.base_mi for r in found if r.step == step})
        assert all(r.forecast_mi == pytest.approx(expected[key(r)], abs=1e-8) for r in found if r.step == step)
