"""Customer churn and distributor coverage: by hand, and against reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from sellscope.plans import coverage
from tests.conftest import assert_matches_sql, data_dir


def test_churn_worked_out_by_hand(spark):
    month = lambda m: dt.date(2024, m, 1)
    # A buys in months 1, 2 and 7; B only in 1; C in 7 without a region. No rows exist in month 3.
    rows = [(month(1), "N", "A"), (month(1), "N", "A"), (month(2), "N", "A"), (month(1), "N", "B"), (month(7), "N", "A"), (month(7), None, "C")]
    rows += [(month(m), "N", None) for m in (4, 5, 6)]
    found = {(r.month.month, r.region): (r.buyers, r.gained, r.stopped) for r in coverage.churn(spark.createDataFrame(rows, "month date, region string, customer string")).collect()}
    assert found == {
        (1, "N"): (2, 2, 0), (2, "N"): (1, 0, 0), (4, "N"): (0, 0, 0), (5, "N"): (0, 0, 1), (6, "N"): (0, 0, 1), (7, "N"): (1, 1, 0),
        (1, None): (0, 0, 0), (2, None): (0, 0, 0), (4, None): (0, 0, 0), (5, None): (0, 0, 0), (6, None): (0, 0, 0), (7, None): (1, 1, 0),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, folder):
    assert_matches_sql(coverage.customer_churn_monthly(spark, data_dir(folder)), data_dir(folder), coverage.CUSTOMER_CHURN_MONTHLY_SQL)
    assert_matches_sql(coverage.distributor_coverage(spark, data_dir(folder)), data_dir(folder), coverage.DISTRIBUTOR_COVERAGE_SQL)
